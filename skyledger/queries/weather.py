"""Queries that analyse weather observations."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import tables
from skyledger.analytics import (
    air_quality,
    climate,
    correlation,
    geography,
    heat,
    rain,
    wind,
)
from skyledger.operators.dimensions import latest_regions
from skyledger.operators.facts import PSI_MEASUREMENTS, extract_valid_facts
from skyledger.runtime import checkpoint
from skyledger.sources.snapshot import read_documents, read_table, read_tables
from skyledger.sources.warehouse import Warehouse


def daily_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a wide-format climate summary with one row per station and day."""
    return climate.daily_station_summary(
        *read_tables(spark, data_dir, "measurements", "stations")
    )


def latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest valid reading, with its trend and staleness."""
    return climate.latest_conditions(read_table(spark, data_dir, "measurements"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the measured values per network and parameter."""
    return climate.value_quantiles(read_table(spark, data_dir, "measurements"))


def humid_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dew point and feels-like temperature for each temperature reading."""
    return heat.humid_heat(read_table(spark, data_dir, "measurements"))


def hot_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive days with a high of at least 33 degrees."""
    return heat.hot_spells(read_table(spark, data_dir, "measurements"))


def hottest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three hottest stations per network and day."""
    return heat.hottest_stations(
        *read_tables(spark, data_dir, "measurements", "stations")
    )


def heat_island_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's temperature difference from the rest of its network, by hour of day."""
    return heat.heat_island_profile(read_table(spark, data_dir, "measurements"))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and speed by direction for each station."""
    return wind.wind_rose(read_table(spark, data_dir, "measurements"))


def daily_wind_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevailing wind and its steadiness per station and day."""
    return wind.daily_wind_vector(read_table(spark, data_dir, "measurements"))


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gauge's rain events with their duration, total rainfall and peak."""
    return rain.rain_events(read_table(spark, data_dir, "measurements"))


def peak_rolling_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gauge's maximum rainfall over rolling 1-, 6- and 24-hour windows."""
    return rain.peak_rolling_rainfall(read_table(spark, data_dir, "measurements"))


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track storm systems across gauges and hours."""
    return rain.storm_systems(*read_tables(spark, data_dir, "measurements", "stations"))


def haze_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect episodes of unhealthy air quality in each region."""
    return air_quality.haze_episodes(read_table(spark, data_dir, "measurements"))


def dominant_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dominant PSI pollutant per region and day from the raw documents."""
    return air_quality.dominant_pollutant(
        extract_valid_facts(read_documents(spark, data_dir), PSI_MEASUREMENTS)
    )


def station_region_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's nearest region and forecast area, and upsert the station dimension with the region set."""
    stations, areas = read_tables(spark, data_dir, "stations", "areas")
    regions = checkpoint(latest_regions(read_documents(spark, data_dir)))
    assigned_stations = checkpoint(geography.assign_stations(stations, regions, areas))
    Warehouse.fresh(spark)[tables.STATIONS].upsert(assigned_stations)
    return assigned_stations.select(
        "network_id", "station_id", "region", "region_km", "area", "area_km"
    )


def area_temperature_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each forecast area's hourly temperature from stations within 10 km."""
    return geography.interpolate_area_temperatures(
        *read_tables(spark, data_dir, "measurements", "stations", "areas")
    )


def station_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature correlation and distance between pairs of stations."""
    return correlation.station_pair_correlation(
        *read_tables(spark, data_dir, "measurements", "stations")
    )


def microclimate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations with similar mean temperatures into contiguous zones."""
    return geography.microclimate_zones(
        *read_tables(spark, data_dir, "measurements", "stations")
    )
