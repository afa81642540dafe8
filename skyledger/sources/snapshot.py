"""Readers for snapshots: read-only directories that store an installation's state as ``<table>.parquet`` tables."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.entries import raw_as_documents
from skyledger.operators.merge import union_all

SCHEMAS = {
    "api_pages": """response_id bigint, network_id bigint, feed string, data_date date, page_no int, http_status int,
        body string, fetched_at timestamp_ntz""",
    "landing_files": "network_id bigint, folder string, file_name string, content string, modified_at timestamp_ntz",
    "raw_documents": """network_id bigint, data_date date, data_type string, parameter string, validated_data string,
        ingestion_timestamp timestamp_ntz""",
    "download_ledger": "network_id bigint, ledger_json string",
    "load_ledger": """network_id bigint, data_date date, data_type string, parameter string, file_path string,
        file_hash string, load_timestamp timestamp_ntz""",
    "transform_ledger": """network_id bigint, data_date date, feeds_json string, started_at timestamp_ntz,
        completed_at timestamp_ntz, status string""",
    "measurements": """measurement_id bigint, network_id bigint, observed_at timestamp_ntz, station_id string,
        parameter string, value double, units string""",
    "measurement_updates": """update_id bigint, network_id bigint, observed_at timestamp_ntz, station_id string,
        parameter string, value double, units string, received_at timestamp_ntz""",
    "stations": """network_id bigint, station_id string, name string, latitude double, longitude double, region string,
        device_id string""",
    "areas": "network_id bigint, name string, latitude double, longitude double",
    "area_forecasts": """forecast_id bigint, network_id bigint, issued_at timestamp_ntz, valid_from timestamp_ntz,
        valid_to timestamp_ntz, area string, forecast_text string, forecast_code string""",
    "daily_outlooks": """outlook_id bigint, network_id bigint, issued_at timestamp_ntz, forecast_date timestamp_ntz,
        day_of_week string, temperature_low double, temperature_high double, humidity_low double, humidity_high double,
        wind_direction string, wind_speed_low double, wind_speed_high double, forecast_text string,
        forecast_code string""",
    "provisional_readings": """reading_id bigint, network_id bigint, observed_at timestamp_ntz, station_id string,
        parameter string, value double, units string""",
    "spot_checks": """network_id bigint, observed_at timestamp_ntz, station_id string, parameter string,
        reference_value double, allowed_error double""",
    "buildings": "building_id bigint, network_id bigint, latitude double, longitude double, footprint_km2 double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table as documents ready for flattening."""
    return raw_as_documents(read_table(spark, data_dir, "raw_documents"))


def read_networks(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Return the distinct ``network_id`` values across the named tables."""
    return union_all(
        df.select("network_id") for df in read_tables(spark, data_dir, *names)
    ).distinct()
