"""Hourly and daily rollup tables of the measurements.

Wind direction is excluded because its arithmetic mean is not meaningful. Rollups for days expired by retention are
immutable, since the readings needed to recompute them have been deleted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    ALL_TIME,
    HOUR,
    DateRange,
    to_date,
    floor_time,
    in_date_range,
)
from skyledger.functions.weather import in_range
from skyledger.plans.retention import get_expired_days
from skyledger.plans.updates import IS_COMPLETE, READING_KEY, UPDATE_ORDER
from skyledger.runtime import scratch
from skyledger.sources.table import TableSpec
from skyledger.sources.warehouse import Warehouse

HOURLY_ROLLUP = TableSpec(
    "hourly_rollup",
    """network_id bigint NOT NULL, station_id string NOT NULL, parameter string NOT NULL,
    hour_start timestamp_ntz NOT NULL, readings bigint NOT NULL, min_value double, max_value double, sum_value double,
    mean_value double""",
    key=("network_id", "station_id", "parameter", "hour_start"),
    dated_by="hour_start",
)
DAILY_ROLLUP = TableSpec(
    "daily_rollup",
    """network_id bigint NOT NULL, parameter string NOT NULL, observed_on date NOT NULL, readings bigint NOT NULL,
    min_value double, max_value double, mean_value double, refreshed boolean NOT NULL""",
    key=("network_id", "parameter", "observed_on"),
    dated_by="observed_on",
)


def _aggregate_stats(readings: DataFrame, spec: TableSpec) -> DataFrame:
    return (
        readings.filter(in_range() & F.expr("parameter != 'wind-direction'"))
        .groupBy(*spec.key)
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("sum(value) AS sum_value"),
        )
        .selectExpr("*", "sum_value / readings AS mean_value")
    )


def _aggregate_daily_stats(readings: DataFrame, refreshed: bool) -> DataFrame:
    return (
        _aggregate_stats(readings, DAILY_ROLLUP)
        .drop("sum_value")
        .withColumn("refreshed", F.lit(refreshed))
    )


def _with_observed_date(readings: DataFrame) -> DataFrame:
    return readings.withColumn("observed_on", to_date("observed_at"))


def _replace_unexpired(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame, days: DateRange = ALL_TIME
) -> None:
    rollup = warehouse[spec]
    expired_days = get_expired_days(warehouse)
    rollup.replace_days(
        df.filter(~in_date_range(spec.dated_by, expired_days)),
        {d for d in rollup.days() if d in days} - expired_days,
    )


def build_hourly_rollup(
    warehouse: Warehouse, measurements: DataFrame, days: DateRange = ALL_TIME
) -> None:
    """Write statistics per station, parameter and clock hour, overwriting the partitions in ``days``."""
    hourly = measurements.filter(days.covers("observed_at")).withColumn(
        "hour_start", floor_time("observed_at", HOUR)
    )
    _replace_unexpired(
        warehouse, HOURLY_ROLLUP, _aggregate_stats(hourly, HOURLY_ROLLUP), days
    )


def build_daily_rollup(warehouse: Warehouse, measurements: DataFrame) -> None:
    """Write statistics per network, parameter and day as a full refresh."""
    _replace_unexpired(
        warehouse,
        DAILY_ROLLUP,
        _aggregate_daily_stats(_with_observed_date(measurements), refreshed=False),
    )


def refresh_daily_rollup(
    warehouse: Warehouse, measurements: DataFrame, updates: DataFrame
) -> None:
    """Recompute the groups affected by a batch of updates, overwriting only their date partitions.

    ``measurements`` must include all earlier batches and may or may not include this one. Groups are recomputed
    rather than adjusted by deltas, because a correction can replace the reading that was the maximum.
    """
    rollup = warehouse[DAILY_ROLLUP]
    group_cols = list(DAILY_ROLLUP.key)
    latest_updates = (
        updates.filter(IS_COMPLETE)
        .filter(~in_date_range("observed_at", get_expired_days(warehouse)))
        .groupBy(*READING_KEY)
        .agg(F.max_by("value", F.struct(*UPDATE_ORDER)).alias("value"))
    )
    with scratch(warehouse.spark) as stage:
        corrected = stage(_with_observed_date(latest_updates))
        affected_groups = stage(corrected.select(*group_cols).distinct())
        days = rollup.days_of(affected_groups)
        unchanged = (
            _with_observed_date(measurements.filter(in_date_range("observed_at", days)))
            .join(affected_groups, group_cols, "left_semi")
            .join(corrected.hint("merge"), READING_KEY, "left_anti")
            .select(*corrected.columns)
        )
        recomputed = _aggregate_daily_stats(unchanged.union(corrected), refreshed=True)
        rollup.replace_days(
            rollup.read(days)
            .join(affected_groups, group_cols, "left_anti")
            .unionByName(recomputed),
            days,
        )
