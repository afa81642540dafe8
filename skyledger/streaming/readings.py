"""Streaming jobs that upsert measurement updates and monitor their delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.feeds import STATION_FEEDS
from skyledger.functions.clock import HOUR, floor_time, seconds_between
from skyledger.operators.merge import deduplicate_by_key
from skyledger.operators.series import STATION_KEY
from skyledger.plans.updates import (
    IS_COMPLETE,
    READING_KEY,
    HAS_READING,
    UPDATE_ORDER,
    record_rejects,
)
from skyledger.runtime import checkpoint, run_concurrently
from skyledger.sources.table import TableSpec
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.batches import for_each_batch

UPDATE_SOURCE = "struct<received_at: timestamp_ntz, update_id: bigint>"

CURRENT_MEASUREMENTS = TableSpec(
    "current_measurements",
    f"""network_id bigint NOT NULL, observed_at timestamp_ntz NOT NULL, station_id string NOT NULL,
    parameter string NOT NULL, value double NOT NULL, units string NOT NULL,
    latest_source {UPDATE_SOURCE}, earliest_source {UPDATE_SOURCE}""",
    key=tuple(READING_KEY),
    dated_by="observed_at",
    kept=("units",),
    bucketed=True,
)
DELIVERIES = TableSpec(
    "deliveries",
    """hour_start timestamp_ntz NOT NULL, update_id bigint NOT NULL, network_id bigint NOT NULL,
    parameter string NOT NULL, complete boolean NOT NULL, lag_seconds double""",
    key=("hour_start", "update_id"),
    dated_by="hour_start",
)
DELIVERY_LAG = TableSpec(
    "delivery_lag",
    """network_id bigint NOT NULL, parameter string NOT NULL, hour_start timestamp_ntz NOT NULL,
    deliveries bigint NOT NULL, incomplete bigint NOT NULL, late bigint NOT NULL, early bigint NOT NULL,
    max_lag_seconds double""",
    key=("network_id", "parameter", "hour_start"),
    dated_by="hour_start",
)
STATION_BOARD = TableSpec(
    "station_board",
    """network_id bigint NOT NULL, station_id string NOT NULL, name string, last_observed_at timestamp_ntz,
    status string NOT NULL""",
    key=tuple(STATION_KEY),
)


def upsert_measurements(warehouse: Warehouse, updates: DataFrame) -> DataStreamWriter:
    """Upsert each reading's latest value and earliest units. Out-of-order updates never overwrite a newer value."""

    def process_batch(batch: DataFrame) -> None:
        deduplicated = deduplicate_by_key(
            batch.filter(IS_COMPLETE), READING_KEY, UPDATE_ORDER, ["value"], ["units"]
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse[CURRENT_MEASUREMENTS].upsert(deduplicated),
            lambda: record_rejects(warehouse, batch),
        )

    return for_each_batch(warehouse, "upsert_measurements", updates, process_batch)


def monitor_delivery(
    warehouse: Warehouse, updates: DataFrame, late_after_seconds: float = 3600
) -> DataStreamWriter:
    """Count total, incomplete, late and early updates per arrival hour."""
    deliveries = updates.select(
        floor_time("received_at", HOUR).alias("hour_start"),
        "update_id",
        "network_id",
        "parameter",
        F.expr(IS_COMPLETE).alias("complete"),
        seconds_between("observed_at", "received_at").alias("lag_seconds"),
    )

    def process_batch(batch: DataFrame) -> None:
        affected_days = warehouse[DELIVERIES].insert_new(batch)
        hourly_groups = (
            warehouse[DELIVERIES].read(affected_days).groupBy(*DELIVERY_LAG.key)
        )
        warehouse[DELIVERY_LAG].overwrite(
            hourly_groups.agg(
                F.expr("count(*) AS deliveries"),
                F.expr("count_if(NOT complete) AS incomplete"),
                F.expr(f"count_if(lag_seconds > {late_after_seconds}) AS late"),
                F.expr("count_if(lag_seconds < 0) AS early"),
                F.expr("max(lag_seconds) AS max_lag_seconds"),
            )
        )

    return for_each_batch(warehouse, "monitor_delivery", deliveries, process_batch)


def track_stations(
    warehouse: Warehouse,
    updates: DataFrame,
    stations: DataFrame,
    silent_after_hours: int = 3,
) -> DataStreamWriter:
    """Track each station's last report time and status: ``live``, ``silent``, ``unregistered`` or ``never_seen``.

    Inactivity is measured against the network's latest report. One row per station fits in Spark's state store.
    """
    reports = updates.filter(F.col("parameter").isin(*STATION_FEEDS)).filter(
        HAS_READING
    )
    last_reports = reports.groupBy(*STATION_KEY).agg(
        F.expr("max(observed_at) AS last_observed_at")
    )
    status = f"""CASE WHEN last_observed_at IS NULL THEN 'never_seen' WHEN name IS NULL THEN 'unregistered'
        WHEN network_time - last_observed_at > INTERVAL {silent_after_hours} HOURS THEN 'silent' ELSE 'live' END"""

    def process_batch(batch: DataFrame) -> None:
        last_seen = checkpoint(batch)
        network_time = last_seen.groupBy("network_id").agg(
            F.expr("max(last_observed_at) AS network_time")
        )
        station_activity = stations.select(*STATION_KEY, "name").join(
            last_seen.join(network_time, "network_id"), STATION_KEY, "full"
        )
        warehouse[STATION_BOARD].overwrite(
            station_activity.withColumn("status", F.expr(status))
        )

    return for_each_batch(
        warehouse, "track_stations", last_reports, process_batch
    ).outputMode("complete")
