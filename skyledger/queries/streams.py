"""Streaming queries that replay a table in batches, restart the job for each batch, and return the final state."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger import tables
from skyledger.sources.snapshot import read_table
from skyledger.sources.table import TableSpec
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import heat, landing, rain, readings
from skyledger.streaming.batches import StreamJob, replay


def _run_update_stream(
    spark: SparkSession, data_dir: str, job: StreamJob, result: TableSpec
) -> DataFrame:
    warehouse = Warehouse.fresh(spark)
    replay(
        warehouse,
        read_table(spark, data_dir, "measurement_updates"),
        "received_at",
        job,
    )
    return warehouse[result].read()


def stream_landing_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and transform landing files as they arrive, and return the resulting measurements."""
    warehouse = Warehouse.fresh(spark)
    replay(
        warehouse,
        read_table(spark, data_dir, "landing_files"),
        "modified_at",
        landing.files_to_tables,
    )
    return warehouse[tables.WEATHER_MEASUREMENTS].content()


def stream_measurement_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's current value with its first and last received timestamps."""
    return _run_update_stream(
        spark, data_dir, readings.upsert_measurements, readings.CURRENT_MEASUREMENTS
    ).selectExpr(
        *readings.CURRENT_MEASUREMENTS.content_columns,
        "earliest_source.received_at AS first_received_at",
        "latest_source.received_at AS last_received_at",
        "latest_source.update_id AS last_update_id",
    )


def stream_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, incomplete, late and early updates by arrival hour."""
    return _run_update_stream(
        spark, data_dir, readings.monitor_delivery, readings.DELIVERY_LAG
    )


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's last report time and flag inactive or unregistered stations."""
    job = partial(
        readings.track_stations, stations=read_table(spark, data_dir, "stations")
    )
    return _run_update_stream(spark, data_dir, job, readings.STATION_BOARD)


def stream_rolling_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling three-hour rainfall totals per gauge, with all corrections applied."""
    return _run_update_stream(
        spark, data_dir, rain.track_rolling_rainfall, rain.ROLLING_RAINFALL
    )


def stream_rain_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rain sessions: periods with rainfall at any gauge in a network."""
    return _run_update_stream(
        spark, data_dir, rain.track_rain_sessions, rain.RAIN_SESSIONS
    )


def stream_heat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heat alerts, which are raised at 33 degrees and cleared below 31."""
    return _run_update_stream(spark, data_dir, heat.track_heat_alerts, heat.HEAT_ALERTS)


def stream_dew_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dew point for each matching pair of temperature and humidity updates."""
    return _run_update_stream(spark, data_dir, heat.emit_dew_points, heat.DEW_POINTS)
