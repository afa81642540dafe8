"""Apply late-arriving, duplicate and corrected readings to stored measurements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import tables
from skyledger.runtime import parquet_checkpoint, run_concurrently, task_count_for_rows
from skyledger.sources.table import TableSpec
from skyledger.sources.warehouse import Warehouse

READING_KEY = list(tables.WEATHER_MEASUREMENTS.key)
# Sort key that orders updates to the same reading from earliest to latest.
UPDATE_ORDER = ["received_at", "update_id"]
_REQUIRED_COLUMNS = ["observed_at", "station_id", "value", "units"]
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in _REQUIRED_COLUMNS)
# Matches updates with a timestamp, station and value; units may be null. NaN counts as a value.
HAS_READING = "observed_at IS NOT NULL AND station_id IS NOT NULL AND value IS NOT NULL"

REJECTED_UPDATES = TableSpec(
    "rejected_updates",
    """update_id bigint NOT NULL, network_id bigint NOT NULL, observed_at timestamp_ntz, station_id string,
    parameter string NOT NULL, value double, units string, received_at timestamp_ntz NOT NULL,
    reason string NOT NULL""",
    key=("update_id",),
    dated_by="received_at",
)


def record_rejects(warehouse: Warehouse, updates: DataFrame) -> None:
    """Insert each incomplete update into the rejects table once, with a ``reason`` listing its missing columns."""
    missing_cols_sql = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in _REQUIRED_COLUMNS
    )
    rejects = updates.filter(f"NOT ({IS_COMPLETE})").selectExpr(
        "*", f"concat('no ', concat_ws(', ', {missing_cols_sql})) AS reason"
    )
    warehouse[REJECTED_UPDATES].insert_new(rejects)


def compute_net_changes(updates: DataFrame) -> DataFrame:
    """Deduplicate complete updates and aggregate them into one row per reading.

    Each row has the latest ``value``, the earliest ``units`` and the update count in ``updates_applied``.
    """
    sort_key = F.struct(*UPDATE_ORDER)
    return (
        updates.filter(IS_COMPLETE)
        .repartition(
            task_count_for_rows(updates.sparkSession, updates.count()), *READING_KEY
        )
        .distinct()
        .groupBy(*READING_KEY)
        .agg(
            F.max_by("value", sort_key).alias("value"),
            F.min_by("units", sort_key).alias("units"),
            F.count("*").alias("updates_applied"),
        )
    )


def apply_updates(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Upsert a batch of updates into the measurement table, and return the net changes.

    ``updates_applied`` counts only the updates from the most recent batch that affected the reading.
    """

    def upsert_changes() -> DataFrame:
        net_changes = parquet_checkpoint(compute_net_changes(updates))
        warehouse[tables.WEATHER_MEASUREMENTS].upsert(net_changes)
        return net_changes

    return run_concurrently(
        warehouse.spark, upsert_changes, lambda: record_rejects(warehouse, updates)
    )[0]
