"""Ingestion queries over API responses, landing files and ledgers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import tables
from skyledger.feeds import DEFAULT_FEEDS, FEED_DAY_KEY, KNOWN_FEEDS, raw_spelling
from skyledger.operators import files, ledgers, pages
from skyledger.operators.validation import validate_documents
from skyledger.plans.elt import BACKFILL_LOOKBACK_DAYS, recent_days
from skyledger.plans.load import quarantine_files
from skyledger.plans.restore import restore
from skyledger.runtime import checkpoint, repartition_if_needed
from skyledger.sources.landing import FILE_KEY
from skyledger.sources.snapshot import read_networks, read_table
from skyledger.sources.warehouse import Warehouse

# Default run date for the queries.
RUN_DATE = date(2024, 3, 11)


def unwrap_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload of each logged API response, or the reason it is missing."""
    return pages.unwrap_envelopes(read_table(spark, data_dir, "api_pages"))


def assemble_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine pages into one document per feed and day, stopping at the first break in the pagination tokens."""
    return pages.assemble_pages(
        pages.last_attempts(read_table(spark, data_dir, "api_pages"))
    ).drop("cause")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report JSON keys that the API returns but the load step drops."""
    return pages.schema_drift(read_table(spark, data_dir, "api_pages"))


def validate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every JSON file from a known feed, quarantine the invalid ones, and return the results."""
    landing_files = read_table(spark, data_dir, "landing_files")
    json_files = landing_files.filter(
        F.col("folder").isin(*KNOWN_FEEDS) & F.col("file_name").endswith(".json")
    )
    results = checkpoint(
        validate_documents(
            repartition_if_needed(json_files, *FILE_KEY), "folder", "content"
        )
    )
    quarantine_files(
        Warehouse.fresh(spark),
        results.filter("verdict != 'valid'").withColumnRenamed("message", "error"),
    )
    return results.select(*FILE_KEY, "verdict", "bad_keys", "message")


def normalize_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each loadable file to the raw table's format and extract summary fields from the resulting payload."""
    landing_files = read_table(spark, data_dir, "landing_files")
    loadable_files = repartition_if_needed(
        landing_files.filter(
            F.col("folder").isin(*DEFAULT_FEEDS) & files.file_date().isNotNull()
        ),
        *FILE_KEY,
    )
    latitude_exprs = (
        f"get_json_object(payload, '$.{metadata_key}[0].location.latitude')"
        for metadata_key in ("stations", "region_metadata", "area_metadata")
    )
    return (
        validate_documents(
            loadable_files, "folder", "content", DEFAULT_FEEDS, raw_spelling
        )
        .filter("verdict = 'valid'")
        .selectExpr(
            *FILE_KEY,
            "array_join(sort_array(json_object_keys(payload)), ',') AS top_keys",
            "main_list_length AS list_length",
            f"CAST(coalesce({', '.join(latitude_exprs)}) AS DOUBLE) AS first_latitude",
            "payload AS validated_data",
        )
    )


def changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing file with its feed, date and hash, and whether it differs from the loaded version."""
    return files.changed_files(
        read_table(spark, data_dir, "landing_files"),
        read_table(spark, data_dir, "load_ledger"),
    )


def import_download_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the JSON download state into a table with one row per downloaded feed and day."""
    ledger = restore(Warehouse.fresh(spark), data_dir, "download_ledger")[
        tables.DOWNLOAD_LEDGER
    ]
    return ledger.read().select(
        *FEED_DAY_KEY, F.col("feed").isin(*KNOWN_FEEDS).alias("known"), "downloaded_at"
    )


def pending_downloads(
    spark: SparkSession, data_dir: str, today: date = RUN_DATE
) -> DataFrame:
    """Find the date ranges in the past year that each feed still needs to backfill."""
    return ledgers.find_pending_ranges(
        networks=read_networks(spark, data_dir, "download_ledger", "landing_files"),
        ledger=ledgers.extract_downloads(
            read_table(spark, data_dir, "download_ledger")
        ),
        files=read_table(spark, data_dir, "landing_files"),
        days=recent_days(today=today, lookback=BACKFILL_LOOKBACK_DAYS),
    )


def raw_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's earliest and latest date in the raw table, the default date range for a transform."""
    return ledgers.raw_date_bounds(read_table(spark, data_dir, "raw_documents"))


def feeds_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feeds in the raw table for each network and day, with the latest load time."""
    daily_feeds = ledgers.feeds_per_day(read_table(spark, data_dir, "raw_documents"))
    return daily_feeds.withColumn("feeds", F.array_join("feeds", ","))


def pending_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates that still need a transform, with the reason and any missing feeds."""
    return ledgers.pending_dates(
        read_table(spark, data_dir, "raw_documents"),
        read_table(spark, data_dir, "transform_ledger"),
    )


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the download ledger, landing files, load ledger and raw table, by feed and day."""
    return ledgers.reconcile(
        downloads=ledgers.extract_downloads(
            read_table(spark, data_dir, "download_ledger")
        ),
        files=read_table(spark, data_dir, "landing_files"),
        load_ledger=read_table(spark, data_dir, "load_ledger"),
        raw=read_table(spark, data_dir, "raw_documents"),
    )
