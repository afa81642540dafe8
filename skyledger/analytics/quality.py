"""Sensor data quality checks: outages, coverage, spikes and stuck values."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    HOUR,
    to_date,
    date_sequence,
    floor_time,
    seconds_between,
)
from skyledger.functions.sql import interval, over
from skyledger.functions.weather import in_range, is_usable_reading
from skyledger.operators.series import (
    SENSOR_KEY,
    STATION_KEY,
    find_runs,
    with_neighbours,
)
from skyledger.runtime import checkpoint, task_count_for_rows


def reading_gaps(
    measurements: DataFrame, gap_threshold: timedelta = 2 * HOUR
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between a sensor's usable readings and count the faulty ones in each.

    Readings are bucketed into slots of length ``gap_threshold``. A gap cannot fit inside one slot, so each slot is
    reduced to its first and last usable timestamps and its faulty reading counts. A gap's count is a difference of
    running totals, so the cost is independent of gap length.
    """
    slot_key = [*SENSOR_KEY, "slot"]
    num_partitions = task_count_for_rows(
        measurements.sparkSession, measurements.count()
    )
    bucketed = measurements.withColumn(
        "slot", floor_time("observed_at", gap_threshold)
    ).repartition(num_partitions, *slot_key)
    time_bounds = F.expr("min(observed_at) AS first_at"), F.expr(
        "max(observed_at) AS last_at"
    )
    slot_stats = (
        bucketed.filter(in_range())
        .groupBy(*slot_key)
        .agg(*time_bounds)
        .join(
            bucketed.filter(~in_range()).select(*slot_key, "observed_at"),
            slot_key,
            "full",
        )
        .groupBy(*slot_key, "first_at", "last_at")
        .agg(
            F.expr("count(observed_at) AS faulty"),
            F.expr("count_if(observed_at > first_at) AS after_first"),
            F.expr("count_if(observed_at > last_at) AS after_last"),
        )
    )
    sensor_window = over(*SENSOR_KEY, order="slot")
    last_usable = (
        "IF(last_at IS NULL, NULL, struct(last_at, so_far - after_last AS faulty))"
    )
    return (
        slot_stats.repartition(num_partitions, *SENSOR_KEY)
        .selectExpr("*", f"sum(faulty) {sensor_window} AS so_far")
        .selectExpr("*", f"lag({last_usable}) IGNORE NULLS {sensor_window} AS before")
        .filter(f"first_at - before.last_at > {interval(gap_threshold)}")
        .select(
            *SENSOR_KEY,
            F.expr("before.last_at AS gap_start"),
            F.expr("first_at AS gap_end"),
            seconds_between("before.last_at", "first_at").alias("gap_seconds"),
            F.expr("so_far - after_first - before.faulty AS faulty_readings"),
        )
    )


def daily_sensor_counts(measurements: DataFrame) -> DataFrame:
    """Count ``readings``, ``usable_readings`` and ``hours_covered`` (clock hours with usable data) per sensor and day."""
    hour_bitmask = "bit_or(IF(usable, shiftleft(1, hour(observed_at)), 0))"
    return (
        measurements.withColumn("usable", in_range())
        .groupBy(*SENSOR_KEY, to_date("observed_at").alias("observed_on"))
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("count_if(usable) AS usable_readings"),
            F.expr(f"CAST(bit_count({hour_bitmask}) AS BIGINT) AS hours_covered"),
        )
    )


def daily_completeness(measurements: DataFrame) -> DataFrame:
    """Compute the fraction of hours each sensor covered, for every day in its network's active date range."""
    daily_counts = checkpoint(daily_sensor_counts(measurements))
    date_ranges = daily_counts.groupBy("network_id").agg(
        F.expr("min(observed_on) AS opened"), F.expr("max(observed_on) AS closed")
    )
    date_spine = (
        daily_counts.select(*SENSOR_KEY)
        .distinct()
        .join(date_ranges, "network_id")
        .select(
            *SENSOR_KEY,
            F.explode(date_sequence(F.col("opened"), F.col("closed"))).alias(
                "observed_on"
            ),
        )
    )
    return (
        date_spine.join(daily_counts, [*SENSOR_KEY, "observed_on"], "left")
        .fillna(0)
        .selectExpr("*", "hours_covered / 24 AS coverage")
    )


def temperature_spikes(
    measurements: DataFrame, threshold: float = 5.05, max_gap: timedelta = HOUR
) -> DataFrame:
    """Find readings more than ``threshold`` above both neighbours or below both, with each within ``max_gap``."""
    deltas = with_neighbours(
        measurements.filter(is_usable_reading("temperature")), STATION_KEY
    ).selectExpr(
        "*",
        "value - earlier.value AS above_previous",
        "value - later.value AS above_next",
    )
    has_close_neighbours = f"observed_at - earlier.at <= {interval(max_gap)} AND later.at - observed_at <= {interval(max_gap)}"
    is_spike = f"least(above_previous, above_next) > {threshold}D OR greatest(above_previous, above_next) < -{threshold}D"
    return deltas.filter(f"{has_close_neighbours} AND ({is_spike})").select(
        *measurements.columns
    )


def stuck_sensor_runs(
    measurements: DataFrame, min_readings: int = 8, min_duration: timedelta = 3 * HOUR
) -> DataFrame:
    """Find long runs of a constant value. Rain gauges are excluded because they can legitimately read zero for days."""
    readings = measurements.filter(
        is_usable_reading("temperature", "humidity", "wind-speed", "wind-direction")
    )
    meets_min_duration = f"last_at - first_at >= {interval(min_duration)}"
    runs = find_runs(
        readings,
        SENSOR_KEY,
        label="value",
        min_readings=min_readings,
        keep=meets_min_duration,
    )
    return runs.selectExpr(
        *SENSOR_KEY,
        "first_at AS run_start",
        "last_at AS run_end",
        "readings",
        "label AS value",
    )
