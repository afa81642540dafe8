"""A fake HTTP service that replays recorded pages to the client. Its URLs are placeholders."""

import json
import sys
from dataclasses import field
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from skyledger.feeds import FEEDS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASE_URL = "recorded://{network_id}"
_FEED_BY_ENDPOINT = {feed.endpoint: name for name, feed in FEEDS.items()}
