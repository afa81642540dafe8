"""Queries that train the models and evaluate them on holdout data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import (
    anomalies,
    daily_cycle,
    downscaling,
    gap_filling,
    nowcast,
    station_effects,
    urban_heat,
)
from skyledger.sources.snapshot import read_table, read_tables
from skyledger.sources.warehouse import Warehouse

# Default train/test split: models are trained on earlier dates and evaluated from this date onward.
HOLDOUT_START = date(2024, 2, 22)


def adjusted_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean temperature, adjusted for missing hours."""
    return station_effects.adjusted_station_means(
        read_table(spark, data_dir, "measurements")
    )


def microclimate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their mean daily temperature curve."""
    return daily_cycle.microclimate_clusters(
        Warehouse.fresh(spark), read_table(spark, data_dir, "measurements")
    )


def daily_temperature_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three principal modes of variation in the daily temperature curves."""
    return daily_cycle.daily_temperature_modes(
        read_table(spark, data_dir, "measurements")
    )


def temperature_prediction(
    spark: SparkSession, data_dir: str, split: date = HOLDOUT_START
) -> DataFrame:
    """Return three-hour-ahead temperature predictions for each station, with the observed values."""
    return nowcast.backtest_temperature(
        Warehouse.fresh(spark), read_table(spark, data_dir, "measurements"), split
    )


def rain_prediction(
    spark: SparkSession, data_dir: str, split: date = HOLDOUT_START
) -> DataFrame:
    """Return the predicted rain probability per gauge and hour, with the observed outcome."""
    return nowcast.backtest_rain(
        Warehouse.fresh(spark), read_table(spark, data_dir, "measurements"), split
    )


def outlook_downscaling(
    spark: SparkSession, data_dir: str, split: date = HOLDOUT_START
) -> DataFrame:
    """Predict each station's daily high by downscaling its network's outlook."""
    outlooks, measurements = read_tables(
        spark, data_dir, "daily_outlooks", "measurements"
    )
    return downscaling.downscale_outlooks(
        Warehouse.fresh(spark), outlooks, measurements, split
    )


def temperature_gap_filling(
    spark: SparkSession, data_dir: str, split: date = HOLDOUT_START
) -> DataFrame:
    """Impute temperatures for each station's missing hours, and for holdout hours to evaluate accuracy."""
    return gap_filling.fill_gaps(
        Warehouse.fresh(spark), read_table(spark, data_dir, "measurements"), split
    )


def sensor_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each in-range reading for spikes, noisy periods, slow drift, spurious rainfall and stuck sensors."""
    return anomalies.score_readings(
        *read_tables(spark, data_dir, "measurements", "stations")
    )


def screen_provisional_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each reading pending quality control for anomalies and attach its spot-check result, if any."""
    screened = anomalies.screen_readings(
        *read_tables(
            spark, data_dir, "provisional_readings", "measurements", "stations"
        )
    )
    return anomalies.with_spot_checks(
        screened, read_table(spark, data_dir, "spot_checks")
    )


def building_density_heat_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the warming per 10 percentage points of building coverage within 1 km, by hour of day."""
    return urban_heat.estimate_density_heat_effect(
        *read_tables(spark, data_dir, "measurements", "stations", "buildings")
    )


def temperature_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each station's hourly temperature into trend, daily cycle and residual."""
    return daily_cycle.decompose_temperatures(
        read_table(spark, data_dir, "measurements")
    )
