"""Incremental load and transform of landing files."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger import tables
from skyledger.feeds import DEFAULT_FEEDS, raw_spelling
from skyledger.operators.entries import DOCUMENT_KEY
from skyledger.operators.files import RAW_KEY, describe_files
from skyledger.operators.validation import validate_documents
from skyledger.plans.load import file_error, quarantine_files, store_files
from skyledger.plans.merges import FactBatch, merge_dimensions
from skyledger.runtime import (
    Stage,
    checkpoint_and_count,
    run_concurrently,
    scratch,
    repartition_by_key,
)
from skyledger.sources.landing import FILE_KEY, list_files, read_files
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.batches import run_available_now, for_each_batch

_FILE_VERSION_SCHEMA = (
    "network_id bigint, folder string, file_name string, modified_at timestamp_ntz"
)


def follow_landing_area(warehouse: Warehouse, files_per_batch: int = 100_000) -> None:
    """Run ``load_and_transform`` on every file added or modified since the last call.

    The landing area is listed on the executors, and new file versions are appended to a log that serves as the
    streaming source. Spark's built-in file source would skip empty and modified files, and hold all paths on the driver.
    """
    spark = warehouse.spark
    version_log = warehouse.root / "_streams/landed_versions"
    (version_log / "_README").write_text(
        "One row for each version of a landing file that has been handed to the stream.\n"
    )
    logged_versions = spark.read.schema(_FILE_VERSION_SCHEMA).parquet(version_log.uri)
    new_versions, count = checkpoint_and_count(
        list_files(spark, warehouse.landing_root).subtract(logged_versions)
    )
    if count:
        new_versions.repartition(math.ceil(count / files_per_batch)).write.mode(
            "append"
        ).parquet(version_log.uri)

    def process_batch(versions: DataFrame) -> None:
        load_and_transform(warehouse, read_files(versions, warehouse.landing_root))

    stream = (
        spark.readStream.schema(_FILE_VERSION_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(version_log.uri)
    )
    run_available_now(
        for_each_batch(warehouse, "follow_landing_area", stream, process_batch)
    )


def files_to_tables(warehouse: Warehouse, files: DataFrame) -> DataStreamWriter:
    """Update the raw table, load ledger, dimension tables and fact tables from a stream of landing files.

    Every valid file is processed, even if a feed has several for one day, and an invalid entry rejects only its own
    file. Precedence is by date, modification time and file name. These are stored with each row, so the result does
    not depend on arrival order.
    """

    def process_batch(batch: DataFrame) -> None:
        load_and_transform(warehouse, repartition_by_key(batch, *FILE_KEY))

    return for_each_batch(warehouse, "files_to_tables", files, process_batch)


def load_and_transform(warehouse: Warehouse, files: DataFrame) -> None:
    """Validate a batch of files and write it to the raw, dimension and fact tables."""
    candidates = describe_files(files).filter(
        "data_type IS NOT NULL AND endswith(file_name, '.json')"
    )
    with scratch(warehouse.spark) as stage:
        validation_results = stage(
            validate_documents(
                candidates, "folder", "content", DEFAULT_FEEDS, raw_spelling
            )
        )
        checked_files = validation_results.withColumn("error", file_error())
        valid_files = checked_files.filter("error IS NULL")
        documents = valid_files.withColumnsRenamed(
            {"folder": "feed", "modified_at": "loaded_at"}
        )
        run_concurrently(
            warehouse.spark,
            lambda: _write_facts(
                warehouse,
                FactBatch.of(documents, stage, DOCUMENT_KEY),
                checked_files.filter("error IS NOT NULL"),
            ),
            lambda: merge_dimensions(warehouse, documents),
            lambda: _store_latest_files(warehouse, valid_files, stage),
        )


def _write_facts(
    warehouse: Warehouse, batch: FactBatch, invalid_files: DataFrame
) -> None:
    """Write the fact batch, and quarantine files that have rejected entries or failed validation before flattening."""
    version_key = [*FILE_KEY, "modified_at"]
    rejects = batch.rejects.withColumnsRenamed(
        {"feed": "folder", "loaded_at": "modified_at"}
    )
    failed_files = invalid_files.select(*version_key, "error").union(
        rejects.groupBy(*version_key).agg(F.min("reason"))
    )
    run_concurrently(
        warehouse.spark,
        lambda: batch.write(warehouse),
        lambda: quarantine_files(warehouse, failed_files),
    )


def _store_latest_files(warehouse: Warehouse, files: DataFrame, stage: Stage) -> None:
    """Store the latest file per network, feed and day, unless the same or a newer version is already loaded."""
    ledger = warehouse[tables.LOAD_LEDGER]
    loaded_versions = ledger.read(ledger.days_of(files)).selectExpr(
        "network_id",
        "data_date",
        "parameter AS folder",
        "struct(modified_at, substr(file_path, length(parameter) + 2) AS file_name) AS loaded",
    )
    latest_versions = stage(
        files.groupBy(*RAW_KEY)
        .agg(F.expr("max(struct(modified_at, file_name)) AS newest"))
        .join(loaded_versions, RAW_KEY, "left")
        .filter("loaded IS NULL OR newest > loaded")
        .select("network_id", "folder", "newest.*")
    )
    store_files(
        warehouse, files.join(latest_versions, latest_versions.columns, "left_semi")
    )
