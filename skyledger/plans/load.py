"""Load: validate landing files and upsert the new and changed ones into the raw table."""

import logging
from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import tables
from skyledger.feeds import DEFAULT_FEEDS, raw_spelling
from skyledger.functions.clock import ALL_TIME, DateRange, local_now, timestamp_literal
from skyledger.operators.facts import NETWORK_DAY
from skyledger.operators.files import RAW_KEY, describe_files, file_date, file_path
from skyledger.operators.validation import validate_documents
from skyledger.runtime import (
    Stage,
    broadcast_if_small,
    checkpoint,
    run_concurrently,
    scratch,
    repartition_if_needed,
)
from skyledger.sources import landing
from skyledger.sources.landing import FILE_KEY
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

IS_WRITTEN = "outcome IN ('inserted', 'replaced')"


def load(
    warehouse: Warehouse,
    days: DateRange = ALL_TIME,
    feeds: Iterable[str] | None = None,
    archive: DataFrame | None = None,
) -> DataFrame:
    """Load the files for the given date range and feed folders, and return one row per file with its ``outcome``.

    Files are read from the warehouse's landing area and from ``archive``, which defaults to its archive table.
    The outcome is the first that applies:

    - ``unsupported``: the folder is not a supported feed.
    - ``undated``: the file name has no date to match against the range. Without a range, the file fails instead.
    - ``failed``: the file is quarantined with its ``error``.
    - ``superseded``: a newer valid file exists for the same feed and date.
    - ``unchanged``: the ledger already has this hash for the same feed and date.
    - ``replaced`` or ``inserted``: the payload is upserted into the raw table.
    """
    raw = warehouse[tables.RAW_DOCUMENTS]
    ledger = warehouse[tables.LOAD_LEDGER]
    run_concurrently(warehouse.spark, raw.create, ledger.create)
    archive = warehouse[tables.LANDING_ARCHIVE].read() if archive is None else archive
    with scratch(warehouse.spark) as stage:
        inspected = stage(
            _inspect_files(
                _list_candidate_files(
                    warehouse, archive, days, list(feeds or ()), stage
                )
            )
        )
        outcomes = checkpoint(
            _classify_load_outcomes(
                inspected.drop("payload"),
                raw.read(days),
                undated_fails=days == ALL_TIME,
            )
        )
        outcome_counts = dict(outcomes.groupBy("outcome").count().collect())

        def store_changed_files() -> None:
            if outcome_counts.keys() & {"inserted", "replaced"}:
                changed = inspected.filter(
                    "verdict = 'valid' AND data_date IS NOT NULL AND NOT in_ledger"
                )
                superseded = outcomes.filter("outcome = 'superseded'").select(*FILE_KEY)
                superseded = broadcast_if_small(
                    superseded, outcome_counts.get("superseded", 0)
                )
                store_files(warehouse, changed.join(superseded, FILE_KEY, "left_anti"))

        run_concurrently(
            warehouse.spark,
            store_changed_files,
            lambda: quarantine_files(warehouse, outcomes.filter("outcome = 'failed'")),
        )
    if "undated" in outcome_counts:
        log.warning(
            "Left out %d files whose names give no date.", outcome_counts["undated"]
        )
    log.info("Files by outcome: %s", outcome_counts)
    return outcomes


def store_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Upsert valid files, one per feed and date, into the raw table and then into the load ledger.

    With this write order, a failure in between only causes the next load to retry the files. The retry passes a null
    ``payload``, meaning that the raw table already has it, so only the load timestamp is updated.
    """
    loaded_at = local_now()
    now = timestamp_literal(loaded_at)
    key_cols = [
        "network_id",
        "data_date",
        "data_type",
        F.col("folder").alias("parameter"),
    ]
    metadata_cols = [
        *key_cols,
        now.alias("ingestion_timestamp"),
        F.col("file_hash").alias("source_hash"),
    ]

    def upsert_documents() -> None:
        raw = warehouse[tables.RAW_DOCUMENTS]
        already_stored = files.filter("payload IS NULL")
        raw.upsert(
            files.filter("payload IS NOT NULL").select(
                *metadata_cols, F.col("payload").alias("validated_data")
            )
        )
        if not already_stored.isEmpty():
            raw.upsert(already_stored.select(*metadata_cols))

    run_concurrently(
        warehouse.spark,
        upsert_documents,
        lambda: _backdate_completed_days(warehouse, files, loaded_at),
    )
    warehouse[tables.LOAD_LEDGER].upsert(
        files.select(
            *key_cols,
            file_path().alias("file_path"),
            "file_hash",
            "modified_at",
            now.alias("load_timestamp"),
        )
    )


def _backdate_completed_days(
    warehouse: Warehouse, files: DataFrame, loaded_at: datetime
) -> None:
    """Ensure ``completed_at`` precedes this load for the files' days, so that the transform reprocesses them.

    Only ledger rows with a null or future ``completed_at`` need updating.
    """
    ledger = warehouse[tables.TRANSFORM_LEDGER]
    before_load = timestamp_literal(loaded_at - timedelta(microseconds=1))
    if ledger.days():
        completed = ledger.read(ledger.days_of(files)).filter("status = 'completed'")
        to_backdate = completed.filter(
            F.col("completed_at").isNull() | (F.col("completed_at") > before_load)
        )
        ledger.upsert(
            to_backdate.join(files, NETWORK_DAY, "left_semi").withColumn(
                "completed_at", before_load
            )
        )


def file_error() -> Column:
    """Return the error message for a validated file, or null if the file can be loaded."""
    return F.expr("IF(data_date IS NULL, 'the file name gives no date', message)")


def quarantine_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Insert files and their ``error`` into the quarantine table, once per file version."""
    warehouse[tables.QUARANTINED_FILES].insert_new(
        files.select(
            "network_id", file_path().alias("file_path"), "modified_at", "error"
        )
    )


def clear_raw(warehouse: Warehouse) -> None:
    """Truncate the load ledger and then the raw table, so the ledger never references a deleted document."""
    warehouse[tables.LOAD_LEDGER].truncate()
    warehouse[tables.RAW_DOCUMENTS].truncate()


def _list_candidate_files(
    warehouse: Warehouse,
    archive: DataFrame,
    days: DateRange,
    folders: list[str],
    stage: Stage,
) -> DataFrame:
    """Return candidate files, filtered by name before any is opened.

    A ``landed`` file overrides an archived file with the same name. Each file is joined to the ledger and raw table
    metadata for its feed and date. These joins use only file names, to avoid shuffling file contents.
    """
    file_filter = F.col("file_name").endswith(".json") & (
        file_date().isNull() | days.holds(file_date())
    )
    if folders:
        file_filter &= F.col("folder").isin(folders)
    ledger = (
        warehouse[tables.LOAD_LEDGER]
        .read(days)
        .withColumnRenamed("parameter", "folder")
    )
    ledger_hashes = ledger.selectExpr(
        *RAW_KEY, "file_hash AS ledger_hash", "modified_at IS NOT NULL AS loaded_here"
    )
    raw = (
        warehouse[tables.RAW_DOCUMENTS]
        .read(days)
        .withColumnRenamed("parameter", "folder")
    )
    raw_hashes = raw.filter("source_hash IS NOT NULL").select(*RAW_KEY, "source_hash")

    def with_load_state(file_keys: DataFrame, is_landed: bool) -> DataFrame:
        dated = file_keys.withColumns(
            {"data_date": file_date(), "landed": F.lit(is_landed)}
        )
        return (
            dated.join(ledger_hashes, RAW_KEY, "left")
            .join(raw_hashes, RAW_KEY, "left")
            .drop("data_date")
        )

    def read_archived(file_keys: DataFrame) -> DataFrame:
        return repartition_if_needed(archive.filter(file_filter), *FILE_KEY).join(
            with_load_state(file_keys, False), FILE_KEY, "left"
        )

    archived_keys = archive.filter(file_filter).select(*FILE_KEY)
    if not warehouse.landing_root.exists():
        return read_archived(archived_keys)
    listing = stage(
        landing.list_files(warehouse.spark, warehouse.landing_root).filter(file_filter)
    )
    flagged_keys = archived_keys.join(
        listing.selectExpr(*FILE_KEY, "true AS replaced"), FILE_KEY, "left"
    )
    landing_files = landing.read_files(
        with_load_state(listing, True), warehouse.landing_root
    )
    return landing_files.unionByName(
        read_archived(flagged_keys).filter("replaced IS NULL").drop("replaced")
    )


def _inspect_files(files: DataFrame) -> DataFrame:
    """Hash and validate the files, and re-serialize those that are not in the ledger.

    Files previously stored by this job are not parsed again, even if that run failed before updating the ledger.
    Imported ledger rows, which have a null ``modified_at``, do not exempt a file from validation.
    """
    compared = (
        describe_files(files)
        .selectExpr("*", "file_hash <=> ledger_hash AS in_ledger")
        .selectExpr(
            "*", "in_ledger AND loaded_here OR file_hash = source_hash AS vouched"
        )
        .drop("ledger_hash", "loaded_here", "source_hash")
        .withColumn("content", F.expr("IF(vouched, NULL, content)"))
    )
    validated = validate_documents(
        compared, "folder", "content", DEFAULT_FEEDS, raw_spelling, "NOT in_ledger"
    )
    return validated.withColumns(
        {
            "verdict": F.expr("IF(vouched, 'valid', verdict)"),
            "message": F.expr("IF(vouched, NULL, message)"),
        }
    )


def _classify_load_outcomes(
    files: DataFrame, raw: DataFrame, undated_fails: bool
) -> DataFrame:
    latest_files = (
        files.filter("verdict = 'valid'")
        .groupBy(*RAW_KEY)
        .agg(
            F.expr(
                "max(struct(landed, modified_at, file_name)).file_name AS newest_name"
            )
        )
    )
    existing_keys = raw.withColumnRenamed("parameter", "folder").selectExpr(
        *RAW_KEY, "true AS in_raw_table"
    )
    outcome_sql = f"""CASE
        WHEN data_type IS NULL THEN 'unsupported'
        WHEN data_date IS NULL THEN IF({undated_fails}, 'failed', 'undated')
        WHEN verdict != 'valid' THEN 'failed'
        WHEN file_name != newest_name THEN 'superseded'
        WHEN in_ledger THEN 'unchanged'
        WHEN in_raw_table THEN 'replaced'
        ELSE 'inserted' END"""
    return (
        files.join(latest_files, RAW_KEY, "left")
        .join(existing_keys, RAW_KEY, "left")
        .withColumns({"outcome": F.expr(outcome_sql), "error": file_error()})
        .select(
            *FILE_KEY,
            "data_date",
            "data_type",
            "file_hash",
            "outcome",
            "modified_at",
            "error",
        )
    )
