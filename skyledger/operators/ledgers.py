"""Query the three ledgers for completed work, pending work and inconsistencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.feeds import DEFAULT_FEEDS, FEED_DAY_KEY
from skyledger.functions import json_values as js
from skyledger.functions.clock import (
    ALL_TIME,
    DAY,
    DateRange,
    day_literal,
    date_sequence,
)
from skyledger.functions.sql import quote_literals
from skyledger.operators.facts import NETWORK_DAY
from skyledger.operators.files import file_date, standard_files
from skyledger.operators.merge import union_all
from skyledger.runtime import repartition_by_key, repartition_if_needed


def _parse_states(states: DataFrame) -> DataFrame:
    return repartition_if_needed(states, "network_id").selectExpr(
        "*", f"{js.parse('ledger_json')} AS state"
    )


def extract_downloads(states: DataFrame) -> DataFrame:
    """Return one row per feed-day in each network's JSON download state, ``{feed: {YYYYMMDD: time}}``.

    A day is included regardless of its value; ``downloaded_at`` is null if the value is not a valid timestamp.
    """
    days_by_feed = js.get("state", js.ROOT, "map<string,map<string,string>>")
    return (
        _parse_states(states)
        .selectExpr("network_id", f"explode({days_by_feed}) AS (feed, days)")
        .selectExpr("network_id", "feed", "explode(days) AS (day_key, stamp)")
        .selectExpr(
            "network_id",
            "feed",
            f"{js.as_compact_date('day_key')} AS data_date",
            f"{js.as_time('stamp')} AS downloaded_at",
        )
        .filter("data_date IS NOT NULL")
    )


def validate_states(states: DataFrame) -> DataFrame:
    """Add a ``readable`` flag to each download state. A state that is not a JSON object yields no downloads."""
    return _parse_states(states).selectExpr(
        *states.columns, f"{js.is_object('state', js.ROOT)} AS readable"
    )


def explode_feeds(networks: DataFrame, feeds: Sequence[str]) -> DataFrame:
    return networks.selectExpr(
        "network_id",
        f"explode(CAST(array({quote_literals(feeds)}) AS ARRAY<STRING>)) AS feed",
    )


def plan_downloads(
    networks: DataFrame, ledger: DataFrame, days: DateRange, feeds: Sequence[str]
) -> DataFrame:
    """Return every feed-day in the range for each network, with a ``listed`` flag for those in the ledger.

    Each network can explode into thousands of rows, so the small set of IDs is repartitioned across all cores first.
    """
    expected = explode_feeds(
        repartition_by_key(networks, "network_id"), feeds
    ).withColumn("data_date", F.explode(days.days()))
    listed = ledger.selectExpr(*FEED_DAY_KEY, "true AS listed")
    return expected.join(listed, FEED_DAY_KEY, "left").fillna({"listed": False})


def find_pending_ranges(
    networks: DataFrame,
    ledger: DataFrame,
    files: DataFrame,
    days: DateRange,
    feeds: Sequence[str] = DEFAULT_FEEDS,
) -> DataFrame:
    """Return the date ranges missing from the ledger, with the number of days in each that already have a file.

    Ranges are derived from the gaps between listed days, so the pending days themselves are never enumerated.
    """
    in_scope = days.holds(F.col("data_date")) & F.col("feed").isin(*feeds)
    sentinels = explode_feeds(networks, feeds).withColumn(
        "data_date", day_literal(days.start - DAY)
    )
    listed_days = (
        ledger.filter(in_scope)
        .select(*FEED_DAY_KEY)
        .union(sentinels)
        .withColumn("listed", F.lit(True))
    )
    file_days = (
        standard_files(files).filter(in_scope).withColumn("listed", F.lit(False))
    )
    combined = listed_days.union(file_days).repartition("network_id", "feed")

    feed_window = Window.partitionBy("network_id", "feed")
    previous_listed_date = F.max(F.when(F.col("listed"), F.col("data_date"))).over(
        feed_window.orderBy("data_date")
    )
    next_listed_date = F.coalesce(
        F.lead("after").over(feed_window.orderBy("after")), day_literal(days.end + DAY)
    )
    return (
        combined.withColumn("after", previous_listed_date)
        .groupBy("network_id", "feed", "after")
        .agg(F.expr("count_if(data_date > after) AS days_with_file"))
        .withColumn("before", next_listed_date)
        .selectExpr(
            "network_id",
            "feed",
            "date_add(after, 1) AS first_date",
            "date_sub(before, 1) AS last_date",
            "CAST(datediff(before, after) - 1 AS BIGINT) AS pending_days",
            "days_with_file",
        )
        .filter("pending_days > 0")
    )


def feeds_per_day(raw: DataFrame) -> DataFrame:
    """Return the sorted ``feeds`` and the latest load time for each network-day in the raw table."""
    return raw.groupBy(*NETWORK_DAY).agg(
        F.expr("sort_array(collect_set(parameter)) AS feeds"),
        F.expr("max(ingestion_timestamp) AS last_loaded_at"),
    )


def raw_date_bounds(raw: DataFrame) -> DataFrame:
    """Return each network's ``first_date`` and ``last_date`` in the raw table."""
    return raw.groupBy("network_id").agg(
        F.expr("min(data_date) AS first_date"), F.expr("max(data_date) AS last_date")
    )


def plan_transform(
    raw: DataFrame,
    ledger: DataFrame,
    days: DateRange = ALL_TIME,
    networks: DataFrame | None = None,
) -> DataFrame:
    """Return each day in the range with its ``feeds`` and the ``reason`` it needs a transform (null if up to date).

    An open bound defaults to each network's first or last date. ``networks`` adds networks that have no documents.
    """
    network_days = raw.select(*NETWORK_DAY)
    if networks is not None:
        network_days = network_days.unionByName(
            networks.select("network_id"), allowMissingColumns=True
        )
    start_date = day_literal(days.start) if days.start else F.col("first_date")
    end_date = day_literal(days.end) if days.end else F.col("last_date")
    return (
        raw_date_bounds(network_days)
        .select(
            "network_id",
            F.explode(date_sequence(start_date, end_date)).alias("data_date"),
        )
        .join(feeds_per_day(raw), NETWORK_DAY, "left")
        .join(
            ledger.select(*NETWORK_DAY, "status", "completed_at"), NETWORK_DAY, "left"
        )
        .selectExpr(
            *NETWORK_DAY,
            "coalesce(feeds, array()) AS feeds",
            "last_loaded_at",
            """CASE WHEN status IS NULL THEN 'never_run' WHEN status = 'failed' THEN 'failed'
                WHEN status != 'completed' THEN 'interrupted'
                WHEN last_loaded_at > completed_at THEN 'reloaded' END AS reason""",
        )
    )


def pending_dates(
    raw: DataFrame, ledger: DataFrame, days: DateRange = ALL_TIME
) -> DataFrame:
    """Return the days that need a transform, with the reason and any missing default feeds."""
    missing_feeds = (
        f"array_except(array({quote_literals(sorted(DEFAULT_FEEDS))}), feeds)"
    )
    return (
        plan_transform(raw, ledger, days)
        .filter("reason IS NOT NULL")
        .selectExpr(
            *NETWORK_DAY,
            "reason",
            "CAST(size(feeds) AS BIGINT) AS feed_count",
            f"array_join({missing_feeds}, ',') AS missing_feeds",
        )
    )


def reconcile(
    downloads: DataFrame, files: DataFrame, load_ledger: DataFrame, raw: DataFrame
) -> DataFrame:
    """Return feed-days present in only some pipeline stages, with the most severe ``finding`` for each."""
    stages = {
        "downloaded": downloads,
        "landed": files.withColumns(
            {"feed": F.col("folder"), "data_date": file_date()}
        ),
        "ledgered": load_ledger.withColumnRenamed("parameter", "feed"),
        "stored": raw.withColumnRenamed("parameter", "feed"),
    }
    stage_records = union_all(
        df.selectExpr(*FEED_DAY_KEY, f"'{stage}' AS stage")
        for stage, df in stages.items()
    )
    finding_expr = """CASE
        WHEN ledgered AND NOT stored THEN 'ledger_without_data'
        WHEN stored AND NOT ledgered THEN 'data_without_ledger'
        WHEN landed AND NOT stored THEN 'not_loaded'
        WHEN NOT landed AND NOT stored THEN 'only_listed'
        WHEN NOT landed THEN 'file_gone'
        WHEN NOT downloaded THEN 'download_unrecorded' END"""
    return (
        stage_records.filter(
            f"data_date IS NOT NULL AND feed IN ({quote_literals(DEFAULT_FEEDS)})"
        )
        .groupBy(*FEED_DAY_KEY)
        .agg(*(F.expr(f"bool_or(stage = '{stage}') AS {stage}") for stage in stages))
        .selectExpr("*", f"{finding_expr} AS finding")
        .filter("finding IS NOT NULL")
    )
