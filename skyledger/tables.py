"""Table definitions for the extract, load and transform stages."""

from skyledger.sources.table import TableSpec

# Lineage structs that identify a row's source document. Later documents compare greater.
_FACT_SOURCE = "struct<data_date: date, loaded_at: timestamp_ntz, file_name: string>"
_DIMENSION_SOURCE = (
    "struct<data_date: date, feed: string, loaded_at: timestamp_ntz, file_name: string>"
)
_FORECAST_TEXT_SCHEMA = "forecast_text string NOT NULL, forecast_code string"
_OUTLOOK_SCHEMA = f"""temperature_low double, temperature_high double, humidity_low double, humidity_high double,
    wind_direction string, wind_speed_low double, wind_speed_high double, {_FORECAST_TEXT_SCHEMA}"""

# Landing files imported as a table. A file in the landing area overrides the archived file of the same name.
LANDING_ARCHIVE = TableSpec(
    "landing_archive",
    """network_id bigint NOT NULL, folder string NOT NULL, file_name string NOT NULL, content string NOT NULL,
    modified_at timestamp_ntz NOT NULL""",
    key=("network_id", "folder", "file_name"),
)
RAW_DOCUMENTS = TableSpec(
    "raw_documents",
    """network_id bigint NOT NULL, data_date date NOT NULL, data_type string NOT NULL, parameter string NOT NULL,
    validated_data string NOT NULL, ingestion_timestamp timestamp_ntz, source_hash string""",
    key=("parameter", "network_id", "data_date"),
    dated_by="data_date",
    kept=("data_type",),
    clustered_by="parameter",
    bookkeeping=("source_hash",),
)

DOWNLOAD_LEDGER = TableSpec(
    "download_ledger",
    "network_id bigint NOT NULL, feed string NOT NULL, data_date date NOT NULL, downloaded_at timestamp_ntz",
    key=("network_id", "feed", "data_date"),
    dated_by="data_date",
)
LOAD_LEDGER = TableSpec(
    "load_ledger",
    """network_id bigint NOT NULL, data_date date NOT NULL, data_type string NOT NULL, parameter string NOT NULL,
    file_path string NOT NULL, file_hash string NOT NULL, load_timestamp timestamp_ntz, modified_at timestamp_ntz""",
    key=("network_id", "data_date", "parameter"),
    dated_by="data_date",
)
TRANSFORM_LEDGER = TableSpec(
    "transform_ledger",
    """network_id bigint NOT NULL, data_date date NOT NULL, feeds_json string NOT NULL,
    started_at timestamp_ntz NOT NULL, completed_at timestamp_ntz, status string NOT NULL""",
    key=("network_id", "data_date"),
    dated_by="data_date",
)

STATIONS = TableSpec(
    "stations",
    f"""network_id bigint NOT NULL, station_id string NOT NULL, name string NOT NULL, latitude double NOT NULL,
    longitude double NOT NULL, region string, device_id string, latest_source {_DIMENSION_SOURCE}""",
    key=("network_id", "station_id"),
)
REGIONS = TableSpec(
    "regions",
    f"""network_id bigint NOT NULL, region_id string NOT NULL, latitude double NOT NULL, longitude double NOT NULL,
    latest_source {_DIMENSION_SOURCE}""",
    key=("network_id", "region_id"),
)
AREAS = TableSpec(
    "areas",
    f"""network_id bigint NOT NULL, name string NOT NULL, latitude double NOT NULL, longitude double NOT NULL,
    latest_source {_DIMENSION_SOURCE}""",
    key=("network_id", "name"),
)
DIMENSIONS = (STATIONS, REGIONS, AREAS)

WEATHER_MEASUREMENTS = TableSpec(
    "weather_measurements",
    f"""measurement_id bigint NOT NULL, network_id bigint NOT NULL, observed_at timestamp_ntz NOT NULL,
    station_id string NOT NULL, parameter string NOT NULL, value double NOT NULL, units string NOT NULL,
    latest_source {_FACT_SOURCE}, earliest_source {_FACT_SOURCE}, updates_applied bigint""",
    key=("network_id", "observed_at", "station_id", "parameter"),
    dated_by="observed_at",
    kept=("units",),
    serial="measurement_id",
    bucketed=True,
    bookkeeping=("updates_applied",),
)
NATIONAL_MEASUREMENTS = TableSpec(
    "national_measurements",
    f"""measurement_id bigint NOT NULL, network_id bigint NOT NULL, observed_at timestamp_ntz NOT NULL,
    parameter string NOT NULL, value double NOT NULL, units string NOT NULL,
    latest_source {_FACT_SOURCE}, earliest_source {_FACT_SOURCE}""",
    key=("network_id", "observed_at", "parameter"),
    dated_by="observed_at",
    kept=("units",),
    serial="measurement_id",
)


def _forecast_table(name: str, columns: str, *key: str) -> TableSpec:
    return TableSpec(
        name,
        f"""forecast_id bigint NOT NULL, network_id bigint NOT NULL, issued_at timestamp_ntz NOT NULL, {columns},
        latest_source {_FACT_SOURCE}""",
        key=("network_id", "issued_at", *key),
        dated_by="issued_at",
        serial="forecast_id",
    )


TWO_HOUR_FORECASTS = _forecast_table(
    "two_hour_forecasts",
    f"area string NOT NULL, valid_from timestamp_ntz, valid_to timestamp_ntz, {_FORECAST_TEXT_SCHEMA}",
    "area",
)
REGIONAL_24H_FORECASTS = _forecast_table(
    "regional_24h_forecasts",
    f"region string NOT NULL, period_start timestamp_ntz NOT NULL, period_end timestamp_ntz, {_FORECAST_TEXT_SCHEMA}",
    "region",
    "period_start",
)
GENERAL_24H_FORECASTS = _forecast_table(
    "general_24h_forecasts",
    f"period_start timestamp_ntz NOT NULL, period_end timestamp_ntz, {_OUTLOOK_SCHEMA}",
    "period_start",
)
FOUR_DAY_FORECASTS = _forecast_table(
    "four_day_forecasts",
    f"forecast_date timestamp_ntz NOT NULL, day_of_week string, {_OUTLOOK_SCHEMA}",
    "forecast_date",
)
MEASUREMENT_FACTS = (WEATHER_MEASUREMENTS, NATIONAL_MEASUREMENTS)
FORECAST_FACTS = (
    TWO_HOUR_FORECASTS,
    REGIONAL_24H_FORECASTS,
    GENERAL_24H_FORECASTS,
    FOUR_DAY_FORECASTS,
)
FACTS = MEASUREMENT_FACTS + FORECAST_FACTS

# The report tables are audit logs: a row is retained after the issue is fixed, and its timestamp identifies the run.
DOWNLOAD_FAILURES = TableSpec(
    "download_failures",
    """reported_at timestamp_ntz NOT NULL, network_id bigint NOT NULL, feed string NOT NULL, data_date date NOT NULL,
    cause string NOT NULL""",
    key=("reported_at", "network_id", "feed", "data_date"),
    dated_by="reported_at",
)
DOWNLOAD_STATES = TableSpec(
    "imported_download_states",
    "network_id bigint NOT NULL, ledger_json string NOT NULL, readable boolean NOT NULL",
    key=("network_id",),
)
QUARANTINED_FILES = TableSpec(
    "quarantined_files",
    "network_id bigint NOT NULL, file_path string NOT NULL, modified_at timestamp_ntz NOT NULL, error string NOT NULL",
    key=("network_id", "file_path", "modified_at"),
    dated_by="modified_at",
)
REJECTED_ENTRIES = TableSpec(
    "rejected_entries",
    """network_id bigint NOT NULL, data_date date NOT NULL, feed string NOT NULL, file_name string NOT NULL,
    target string NOT NULL, position string NOT NULL, reason string NOT NULL, loaded_at timestamp_ntz""",
    key=("network_id", "data_date", "feed", "file_name", "target", "position"),
    dated_by="data_date",
)
RUN_METRICS = TableSpec(
    "run_metrics",
    """run_at timestamp_ntz NOT NULL, job string NOT NULL, network_id bigint NOT NULL, metric string NOT NULL,
    value bigint NOT NULL""",
    key=("run_at", "job", "network_id", "metric"),
    dated_by="run_at",
)
