"""Registry of weather service feeds: the endpoint, data type and document schema of each.

To download a new feed to the landing area, add it to ``FEEDS``. To load it as well, give it a ``data_type``.
"""

import logging
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.shapes import (
    AnyObject,
    FixedKeyMap,
    ListOf,
    Number,
    OptionalText,
    Record,
    Text,
    TextOrListMap,
)

log = logging.getLogger(__name__)

TOKEN_KEY = "paginationToken"
# Array fields that the service paginates. The first of these present in a document is the paginated one.
PAGED_LISTS = ("items", "records", "readings")
REGIONS = ("west", "east", "central", "south", "north")

# Maps each pollution index (PSI) metric to the parameter name it is stored under.
PSI_PARAMETERS = {
    "psi_twenty_four_hourly": "psi_24h",
    "pm25_twenty_four_hourly": "pm25_24h",
    "pm10_twenty_four_hourly": "pm10_24h",
    "so2_twenty_four_hourly": "so2_twenty_four_hourly",
    "o3_eight_hour_max": "o3_8h",
    "co_eight_hour_max": "co_8h",
    "no2_one_hour_max": "no2_one_hour_max",
    "co_sub_index": "co_subindex",
    "o3_sub_index": "o3_subindex",
    "pm10_sub_index": "pm10_subindex",
    "pm25_sub_index": "pm25_subindex",
    "so2_sub_index": "so2_subindex",
}

_TEXT, _NUMBER = Text(), Number()
_POINT = Record(latitude=_NUMBER, longitude=_NUMBER)
_PERIOD = Record(start=_TEXT, end=_TEXT, text=_TEXT)
_SKY_CONDITION = Record(code=OptionalText(), text=_TEXT)
_RANGE = Record(low=_NUMBER, high=_NUMBER, unit=_TEXT)
_ISSUE_FIELDS = {"date": _TEXT, "updatedTimestamp": _TEXT, "timestamp": _TEXT}
_OUTLOOK_FIELDS = {
    "temperature": _RANGE,
    "relativeHumidity": _RANGE,
    "wind": Record(speed=Record(low=_NUMBER, high=_NUMBER), direction=_TEXT),
    "forecast": _SKY_CONDITION,
}


def _document_schema(**fields) -> Record:
    return Record(**fields, **{TOKEN_KEY: OptionalText()})


def _air_quality_schema(metrics: Iterable[str]) -> Record:
    return _document_schema(
        regionMetadata=ListOf(Record(name=_TEXT, labelLocation=_POINT)),
        items=ListOf(
            Record(
                **_ISSUE_FIELDS,
                readings=FixedKeyMap(tuple(metrics), FixedKeyMap(REGIONS, _NUMBER)),
            )
        ),
    )


_STATION_READINGS_SCHEMA = _document_schema(
    stations=ListOf(Record(id=_TEXT, deviceId=_TEXT, name=_TEXT, location=_POINT)),
    readings=ListOf(Record(timestamp=_TEXT, data=ListOf(AnyObject()))),
    readingType=_TEXT,
    readingUnit=_TEXT,
)
_UNTYPED_RECORDS_SCHEMA = _document_schema(records=ListOf(AnyObject()))
_AREA_FORECASTS_SCHEMA = _document_schema(
    area_metadata=ListOf(Record(name=_TEXT, label_location=_POINT)),
    items=ListOf(AnyObject()),
)
_DAY_FORECASTS_SCHEMA = _document_schema(
    records=ListOf(
        Record(
            **_ISSUE_FIELDS,
            general=Record(**_OUTLOOK_FIELDS, validPeriod=_PERIOD),
            periods=ListOf(
                Record(timePeriod=_PERIOD, regions=FixedKeyMap(REGIONS, _SKY_CONDITION))
            ),
        )
    )
)
_DAILY_OUTLOOKS_SCHEMA = _document_schema(
    records=ListOf(TextOrListMap(Record(timestamp=_TEXT, day=_TEXT, **_OUTLOOK_FIELDS)))
)


@dataclass(frozen=True)
class Feed:
    """A feed definition. Feeds without a ``data_type`` are written to the landing area but never loaded."""

    endpoint: str
    shape: Record
    data_type: str | None


FEEDS = {
    "temperature": Feed("/air-temperature", _STATION_READINGS_SCHEMA, "reading"),
    "rainfall": Feed("/rainfall", _STATION_READINGS_SCHEMA, "reading"),
    "humidity": Feed("/relative-humidity", _STATION_READINGS_SCHEMA, "reading"),
    "wind-speed": Feed("/wind-speed", _STATION_READINGS_SCHEMA, "reading"),
    "wind-direction": Feed("/wind-direction", _STATION_READINGS_SCHEMA, "reading"),
    "pm25": Feed("/pm25", _air_quality_schema(["pm25_one_hourly"]), "reading"),
    "psi": Feed("/psi", _air_quality_schema(PSI_PARAMETERS), "reading"),
    "uv-index": Feed("/uv", _UNTYPED_RECORDS_SCHEMA, "reading"),
    "two-hour-forecast": Feed("/two-hr-forecast", _AREA_FORECASTS_SCHEMA, "forecast"),
    "twenty-four-hour-forecast": Feed(
        "/twenty-four-hr-forecast", _DAY_FORECASTS_SCHEMA, "forecast"
    ),
    "four-day-forecast": Feed("/four-day-outlook", _DAILY_OUTLOOKS_SCHEMA, "forecast"),
    "wbgt": Feed("/weather?api=wbgt", _UNTYPED_RECORDS_SCHEMA, None),
    "lightning": Feed("/weather?api=lightning", _UNTYPED_RECORDS_SCHEMA, None),
}

KNOWN_FEEDS = tuple(FEEDS)
DEFAULT_FEEDS = tuple(name for name, feed in FEEDS.items() if feed.data_type)
LANDING_ONLY_FEEDS = tuple(name for name, feed in FEEDS.items() if not feed.data_type)
STATION_FEEDS = tuple(
    name for name, feed in FEEDS.items() if feed.shape is _STATION_READINGS_SCHEMA
)

# Composite key of a feed-day: one feed of one network on one date.
FEED_DAY_KEY = ["network_id", "feed", "data_date"]


def select_feeds(requested: Iterable[str] | None) -> tuple[str, ...]:
    """Return the requested feeds, or the defaults if none are given. Unknown feeds are skipped with a warning."""
    names = tuple(dict.fromkeys(requested or DEFAULT_FEEDS))
    if unknown := [name for name in names if name not in FEEDS]:
        log.warning("Ignoring unknown feeds: %s", ", ".join(unknown))
    return tuple(name for name in names if name in FEEDS)


def group_feeds_by_schema(
    names: Iterable[str] = KNOWN_FEEDS,
) -> dict[Record, list[str]]:
    """Group feed names by document schema."""
    feeds_by_schema: dict[Record, list[str]] = {}
    for name in names:
        feeds_by_schema.setdefault(FEEDS[name].shape, []).append(name)
    return feeds_by_schema


def get_paged_list_key(schema: Record) -> str:
    return next(key for key in PAGED_LISTS if key in schema.fields)


def data_type_of(feed_col: str) -> Column:
    """Map a column of feed names to ``reading`` or ``forecast``, or to null for feeds that are not loaded."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN '{FEEDS[name].data_type}'" for name in DEFAULT_FEEDS
    )
    return F.expr(f"CASE {feed_col} {when_clauses} END")


def to_api_key_name(key: str) -> str:
    """Return the key unchanged, since landing files use the API's field names."""
    return key


def raw_spelling(key: str) -> str:
    """Convert a key to its raw table name: snake case, with ``label_location`` renamed to ``location``."""
    snake_case = re.sub("[A-Z]", lambda match: "_" + match[0].lower(), key)
    return "location" if snake_case == "label_location" else snake_case
