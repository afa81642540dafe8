"""Queries that build facts and dimensions from the raw table and merge them into the warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger import tables
from skyledger.operators import dimensions, facts
from skyledger.plans.merges import FactBatch, merge_dimensions, merge_facts
from skyledger.plans.metrics import count_by_event_time
from skyledger.plans.restore import restore
from skyledger.plans.updates import apply_updates
from skyledger.runtime import checkpoint, run_concurrently, scratch
from skyledger.sources.database import Database
from skyledger.sources.snapshot import read_documents, read_table
from skyledger.sources.table import TableSpec
from skyledger.sources.warehouse import Warehouse


def _upsert_and_read_facts(
    spark: SparkSession, data_dir: str, target: facts.FactTarget
) -> DataFrame:
    """Upsert one fact type into an empty table, report the rejected days, and return the table's contents."""
    warehouse = Warehouse.fresh(spark)
    merge_facts(warehouse, read_documents(spark, data_dir), [target])
    return warehouse[target.table].content()


def station_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamped measurements for each station."""
    return _upsert_and_read_facts(spark, data_dir, facts.STATION_MEASUREMENTS)


def pm25_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly PM2.5 level for each region."""
    return _upsert_and_read_facts(spark, data_dir, facts.PM25_MEASUREMENTS)


def psi_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve Pollutant Standards Index (PSI) metrics for each region."""
    return _upsert_and_read_facts(spark, data_dir, facts.PSI_MEASUREMENTS)


def uv_index_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly UV index for each network."""
    return _upsert_and_read_facts(spark, data_dir, facts.UV_INDEX_MEASUREMENTS)


def two_hour_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one two-hour forecast per issue time and area."""
    return _upsert_and_read_facts(spark, data_dir, facts.TWO_HOUR_FORECASTS)


def regional_24h_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one 24-hour forecast per issue time, period and region."""
    return _upsert_and_read_facts(spark, data_dir, facts.REGIONAL_24H_FORECASTS)


def general_24h_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one network-wide 24-hour forecast per issue time."""
    return _upsert_and_read_facts(spark, data_dir, facts.GENERAL_24H_FORECASTS)


def four_day_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four-day outlooks, with one row per issue time and forecast day."""
    return _upsert_and_read_facts(spark, data_dir, facts.FOUR_DAY_FORECASTS)


def _upsert_and_read_dimension(
    spark: SparkSession, data_dir: str, spec: TableSpec, *restored: str
) -> DataFrame:
    warehouse = restore(Warehouse.fresh(spark), data_dir, *restored)
    merge_dimensions(warehouse, read_documents(spark, data_dir), [spec])
    return warehouse[spec].content()


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station dimension after upserting the stations from the raw documents."""
    return _upsert_and_read_dimension(spark, data_dir, tables.STATIONS, "stations")


def region_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the air-quality region dimension from the raw documents."""
    return _upsert_and_read_dimension(spark, data_dir, tables.REGIONS)


def area_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast area dimension after upserting the areas from the raw documents."""
    return _upsert_and_read_dimension(spark, data_dir, tables.AREAS, "areas")


def station_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of location, name and device changes for each station."""
    return dimensions.build_station_history(read_documents(spark, data_dir))


def constraint_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report documents that would fail their day's transform and write their invalid entries to the rejects table."""
    warehouse = Warehouse.fresh(spark)
    with scratch(spark) as stage:
        batch = FactBatch.of(read_documents(spark, data_dir), stage, facts.NETWORK_DAY)
        reject_counts, _ = run_concurrently(
            spark,
            lambda: checkpoint(
                facts.count_rejects(
                    facts.select_validation_results(batch.entries), batch.rejects
                )
            ),
            lambda: warehouse[tables.REJECTED_ENTRIES].upsert(batch.rejects),
        )
    return reject_counts.drop("file_name").withColumnRenamed("feed", "parameter")


def repeated_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station readings with duplicate keys in the raw documents."""
    return facts.find_duplicate_readings(read_documents(spark, data_dir))


def _merge_and_read_facts(
    spark: SparkSession, data_dir: str, stored: str, *targets: facts.FactTarget
) -> DataFrame:
    """Merge the raw documents into an existing table and return each row with its merge action.

    Deriving the action needs no join: inserted rows have new ids, and only upserted rows have source metadata.
    """
    warehouse = restore(Warehouse.fresh(spark), data_dir, stored)
    spec = targets[0].table
    is_existing = f"{spec.serial} <= {warehouse[spec].highest_id()}"
    merge_facts(warehouse, read_documents(spark, data_dir), targets)
    action_expr = f"IF({is_existing}, IF(latest_source.data_date IS NULL, 'kept', 'updated'), 'inserted')"
    merged = warehouse[spec].read()
    return merged.selectExpr(
        *spec.content_columns,
        f"{action_expr} AS action",
        f"IF({is_existing}, {spec.serial}, NULL) AS stored_id",
    )


def merge_weather_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurements table after merging in station, PM2.5 and PSI readings."""
    return _merge_and_read_facts(
        spark, data_dir, "measurements", *facts.WEATHER_TARGETS
    )


def merge_area_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-hour forecast table after merging in the forecasts from the raw table."""
    return _merge_and_read_facts(
        spark, data_dir, "area_forecasts", facts.TWO_HOUR_FORECASTS
    )


def upsert_measurement_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending updates into the measurements table and return each reading with its update count."""
    warehouse = restore(Warehouse.fresh(spark), data_dir, "measurements")
    table = warehouse[tables.WEATHER_MEASUREMENTS]
    max_existing_id = table.highest_id()
    apply_updates(warehouse, read_table(spark, data_dir, "measurement_updates"))
    return table.read().selectExpr(
        *table.spec.content_columns,
        f"measurement_id <= {max_existing_id} AS was_stored",
        "coalesce(updates_applied, 0) AS updates_applied",
    )


def publish_outlooks_to_database(
    spark: SparkSession, data_dir: str, table: str = "daily_outlooks"
) -> DataFrame:
    """Publish existing outlooks, then those from the raw table, to the session's database and read the result back."""
    spec = tables.FOUR_DAY_FORECASTS
    database = Database.from_settings(spark, or_embedded=True)
    existing_outlooks = read_table(spark, data_dir, "daily_outlooks").select(
        *spec.content_columns
    )
    _, new_outlooks = run_concurrently(
        spark,
        lambda: database.publish(existing_outlooks, table, spec.key),
        lambda: facts.extract_valid_facts(
            read_documents(spark, data_dir), facts.FOUR_DAY_FORECASTS
        ),
    )
    database.publish(new_outlooks, table, spec.key)
    return database.read(spark, table, split_by="network_id")


def fact_table_counts(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 2, 10),
    end: date = date(2024, 2, 20),
) -> DataFrame:
    """Count fact rows per network with both date bounds, only the start, only the end, and no bounds."""
    time_columns = {
        "measurements": "observed_at",
        "area_forecasts": "issued_at",
        "daily_outlooks": "issued_at",
    }
    return count_by_event_time(
        {
            name: (read_table(spark, data_dir, name), column)
            for name, column in time_columns.items()
        },
        start,
        end,
    )
