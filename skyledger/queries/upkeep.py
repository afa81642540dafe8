"""Maintenance queries for the measurements table: rollups, retention, cleaning and sensor health."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import tables
from skyledger.analytics import coverage, quality
from skyledger.functions.clock import day_literal, to_date
from skyledger.functions.weather import in_range
from skyledger.operators.series import SENSOR_KEY
from skyledger.plans import cleaning, compaction, retention, rollups
from skyledger.plans.restore import restore
from skyledger.runtime import checkpoint
from skyledger.sources.snapshot import read_table
from skyledger.sources.warehouse import Warehouse


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the rollup table of statistics per station, parameter and hour."""
    warehouse = Warehouse.fresh(spark)
    rollups.build_hourly_rollup(warehouse, read_table(spark, data_dir, "measurements"))
    return warehouse[rollups.HOURLY_ROLLUP].read()


def refresh_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily rollup table, refresh it with pending updates, and return it."""
    warehouse = Warehouse.fresh(spark)
    measurements = read_table(spark, data_dir, "measurements")
    rollups.build_daily_rollup(warehouse, measurements)
    rollups.refresh_daily_rollup(
        warehouse, measurements, read_table(spark, data_dir, "measurement_updates")
    )
    return warehouse[rollups.DAILY_ROLLUP].read()


def retention_downsample(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 15)
) -> DataFrame:
    """Downsample days before the cutoff in a copy of the measurements table and return the retained history."""
    warehouse = restore(Warehouse.fresh(spark), data_dir, "measurements")
    retention.apply_retention(warehouse, cutoff)
    return retention.read_retained_history(warehouse, cutoff)


def compact_measurement_store(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 22), loads: int = 4
) -> DataFrame:
    """Write the measurements in uncompressed batches, compact days before the cutoff, and return daily statistics."""
    table = Warehouse.fresh(spark)[tables.WEATHER_MEASUREMENTS]
    measurements = read_table(spark, data_dir, "measurements")
    for load_index in range(loads):
        table.append(
            measurements.filter(f"pmod(measurement_id, {loads}) = {load_index}"), "none"
        )
    stats_before = checkpoint(compaction.get_file_stats(table)).toDF(
        "observed_on", "files_before", "bytes_before"
    )
    compaction.compact(table, cutoff)
    stats_after = compaction.get_file_stats(table).toDF(
        "observed_on", "files_after", "bytes_after"
    )
    grouped_by_day = table.read().groupBy(to_date("observed_at").alias("observed_on"))
    daily_totals = grouped_by_day.agg(
        F.count("*").alias("readings"),
        F.count_distinct(*SENSOR_KEY).alias("sensors"),
        F.sum(F.when(in_range(), F.col("value"))).alias("value_sum"),
    ).withColumn("compacted", F.col("observed_on") < day_literal(cutoff))
    report = daily_totals.join(stats_before, "observed_on").join(
        stats_after, "observed_on"
    )
    return report.select(
        *daily_totals.columns,
        "files_before",
        "files_after",
        "bytes_before",
        "bytes_after",
    )


def clean_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cleaned measurements table and return the quarantined readings."""
    warehouse = Warehouse.fresh(spark)
    cleaning.clean_measurements(warehouse, read_table(spark, data_dir, "measurements"))
    return warehouse[cleaning.QUARANTINED_MEASUREMENTS].read().drop("units")


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor outages longer than two hours."""
    return quality.reading_gaps(read_table(spark, data_dir, "measurements"))


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data completeness per sensor and day."""
    return quality.daily_completeness(read_table(spark, data_dir, "measurements"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs where a sensor reported the same value at least eight times over at least three hours."""
    return quality.stuck_sensor_runs(read_table(spark, data_dir, "measurements"))


def approx_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting station counts per parameter, by day and trailing week, from stored daily summaries."""
    summary_table = Warehouse.fresh(spark)[coverage.COVERAGE_SUMMARIES]
    summary_table.upsert(
        coverage.summarise_coverage(read_table(spark, data_dir, "measurements"))
    )
    return coverage.reporting_coverage(summary_table.read())
