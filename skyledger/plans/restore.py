"""Migrate an existing installation by restoring a snapshot of its tables into a new warehouse."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from skyledger import tables
from skyledger.operators.ledgers import validate_states, extract_downloads
from skyledger.runtime import run_concurrently
from skyledger.sources.snapshot import read_table
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Snapshot tables that are copied as is, mapped to their target tables.
_COPIED_TABLES = {
    "raw_documents": tables.RAW_DOCUMENTS,
    "load_ledger": tables.LOAD_LEDGER,
    "transform_ledger": tables.TRANSFORM_LEDGER,
    "stations": tables.STATIONS,
    "areas": tables.AREAS,
    "measurements": tables.WEATHER_MEASUREMENTS,
    "area_forecasts": tables.TWO_HOUR_FORECASTS,
    "daily_outlooks": tables.FOUR_DAY_FORECASTS,
    "landing_files": tables.LANDING_ARCHIVE,
}
RESTORABLE_TABLES = ("download_ledger", *_COPIED_TABLES)


def import_download_states(warehouse: Warehouse, states: DataFrame) -> None:
    """Import JSON download states into the download ledger, and store the originals with a ``readable`` flag."""

    def store_states() -> None:
        states_table = warehouse[tables.DOWNLOAD_STATES]
        states_table.upsert(validate_states(states))
        if unreadable_count := states_table.read().filter("NOT readable").count():
            log.warning(
                "%d download states cannot be read and list nothing; see %s.",
                unreadable_count,
                states_table.folder,
            )

    run_concurrently(
        warehouse.spark,
        lambda: warehouse[tables.DOWNLOAD_LEDGER].upsert(extract_downloads(states)),
        store_states,
    )


def restore(warehouse: Warehouse, data_dir: str, *table_names: str) -> Warehouse:
    """Copy the given snapshot tables into empty warehouse tables, preserving fact IDs."""

    def restore_table(name: str) -> None:
        df = read_table(warehouse.spark, data_dir, name)
        if name == "download_ledger":
            import_download_states(warehouse, df)
        elif warehouse[_COPIED_TABLES[name]].days():
            raise ValueError(
                f"Cannot restore {name}: the warehouse already has such rows."
            )
        else:
            warehouse[_COPIED_TABLES[name]].append(
                df.withColumnRenamed("outlook_id", "forecast_id")
            )

    run_concurrently(
        warehouse.spark, *(partial(restore_table, name) for name in table_names)
    )
    return warehouse
