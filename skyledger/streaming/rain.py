"""Streaming rainfall totals and rain sessions that handle late and corrected readings."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.analytics.rain import rain_sessions, filter_wet_readings
from skyledger.functions.clock import DAY, in_date_range
from skyledger.functions.weather import in_parameter_range
from skyledger.operators.merge import deduplicate_by_key
from skyledger.operators.series import STATION_KEY
from skyledger.plans.updates import HAS_READING, UPDATE_ORDER
from skyledger.sources.table import TableSpec
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.batches import for_each_batch
from skyledger.streaming.episodes import revise_episodes
from skyledger.streaming.readings import UPDATE_SOURCE

_READING_SCHEMA = """network_id bigint NOT NULL, station_id string NOT NULL, observed_at timestamp_ntz NOT NULL,
    value double NOT NULL"""

CURRENT_RAINFALL = TableSpec(
    "current_rainfall",
    f"{_READING_SCHEMA}, latest_source {UPDATE_SOURCE}",
    key=(*STATION_KEY, "observed_at"),
    dated_by="observed_at",
)
ROLLING_RAINFALL = TableSpec(
    "rolling_rainfall",
    """network_id bigint NOT NULL, station_id string NOT NULL, window_start timestamp_ntz NOT NULL,
    window_end timestamp_ntz NOT NULL, readings bigint NOT NULL, total_mm double NOT NULL, peak_mm double NOT NULL""",
    key=(*STATION_KEY, "window_start"),
    dated_by="window_start",
)
WET_REPORTS = TableSpec(
    "wet_reports",
    f"update_id bigint NOT NULL, {_READING_SCHEMA}",
    key=("update_id",),
    dated_by="observed_at",
)
RAIN_SESSIONS = TableSpec(
    "rain_sessions",
    """network_id bigint NOT NULL, first_wet_at timestamp_ntz NOT NULL, last_wet_at timestamp_ntz NOT NULL,
    reports bigint NOT NULL, gauges bigint NOT NULL, peak_mm double NOT NULL""",
    key=("network_id", "first_wet_at"),
    dated_by="first_wet_at",
)


def track_rolling_rainfall(
    warehouse: Warehouse, updates: DataFrame
) -> DataStreamWriter:
    """Maintain per-gauge totals over three-hour windows that slide hourly. Corrections replace or retract readings."""
    rainfall = updates.filter("parameter = 'rainfall'").filter(HAS_READING)

    def process_batch(batch: DataFrame) -> None:
        readings = warehouse[CURRENT_RAINFALL]
        changed_days = readings.days_of(batch)
        readings.upsert(
            deduplicate_by_key(batch, CURRENT_RAINFALL.key, UPDATE_ORDER, ["value"])
        )
        # Windows span midnight: also recompute those starting the previous day, and read one day past each start day.
        start_days = changed_days | {day - DAY for day in changed_days - {date.min}}
        totals = (
            readings.read(start_days | {day + DAY for day in start_days - {date.max}})
            .filter(in_parameter_range("value", "rainfall"))
            .groupBy(*STATION_KEY, F.window("observed_at", "3 hours", "1 hour"))
            .agg(
                F.expr("count(*) AS readings"),
                F.expr("sum(value) AS total_mm"),
                F.expr("max(value) AS peak_mm"),
            )
            .selectExpr(
                "* EXCEPT (window)",
                "window.start AS window_start",
                "window.end AS window_end",
            )
        )
        warehouse[ROLLING_RAINFALL].replace_days(
            totals.filter(in_date_range("window_start", start_days)), start_days
        )

    return for_each_batch(warehouse, "track_rolling_rainfall", rainfall, process_batch)


def track_rain_sessions(
    warehouse: Warehouse,
    updates: DataFrame,
    max_pause: timedelta = timedelta(minutes=45),
) -> DataStreamWriter:
    """Maintain sessions of rain at any gauge in a network, merging two sessions when a late report closes their gap."""
    wet_readings = filter_wet_readings(updates).filter(HAS_READING)

    def process_batch(batch: DataFrame) -> None:
        warehouse[WET_REPORTS].insert_new(batch)
        revise_episodes(
            episodes=warehouse[RAIN_SESSIONS],
            end="last_wet_at",
            grace=max_pause,
            readings=warehouse[WET_REPORTS],
            arrived=batch,
            find=lambda reports: rain_sessions(reports, max_pause),
        )

    return for_each_batch(warehouse, "track_rain_sessions", wet_readings, process_batch)
