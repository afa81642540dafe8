"""Queries that analyse issued forecasts."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import forecasts
from skyledger.operators.facts import (
    GENERAL_24H_FORECASTS,
    STATION_MEASUREMENTS,
    extract_valid_facts,
)
from skyledger.sources.snapshot import read_documents, read_table, read_tables


def forecast_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a timeline of the forecast in effect for each area."""
    return forecasts.build_forecast_timeline(
        read_table(spark, data_dir, "area_forecasts")
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each day's outlook changed between consecutive issue times."""
    return forecasts.forecast_revisions(read_table(spark, data_dir, "daily_outlooks"))


def two_hour_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each area's rain forecasts against its nearest rain gauge."""
    return forecasts.rain_forecast_skill(
        *read_tables(
            spark, data_dir, "area_forecasts", "areas", "stations", "measurements"
        )
    )


def four_day_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of forecast highs and lows by lead time."""
    return forecasts.outlook_error(
        *read_tables(spark, data_dir, "daily_outlooks", "measurements")
    )


def general_24h_forecast_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often readings fell within the 24-hour forecast ranges, directly from the raw documents."""
    documents = read_documents(spark, data_dir)
    return forecasts.check_general_forecasts(
        extract_valid_facts(documents, GENERAL_24H_FORECASTS),
        extract_valid_facts(documents, STATION_MEASUREMENTS),
    )
