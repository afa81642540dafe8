"""Transform: turn raw documents into three dimensions and six fact tables."""

from collections.abc import Container
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import tables
from skyledger.functions.clock import (
    ALL_TIME,
    DateRange,
    day_literal,
    local_now,
    timestamp_literal,
)
from skyledger.operators.entries import raw_as_documents
from skyledger.operators.facts import NETWORK_DAY
from skyledger.operators.ledgers import plan_transform
from skyledger.plans.merges import FactBatch, merge_dimensions
from skyledger.runtime import broadcast_if_small, checkpoint, run_concurrently, scratch
from skyledger.sources.warehouse import Warehouse

# Stores the watermark up to which the warehouse's raw documents have been merged into the dimensions.
_DIMENSIONS_WATERMARK_FILE = "_tables/dimensions_as_of.txt"


def transform(
    warehouse: Warehouse,
    days: DateRange = ALL_TIME,
    *,
    strict: bool = False,
    count_rows: bool = False,
    raw: DataFrame | None = None,
    networks: DataFrame | None = None,
) -> DataFrame:
    """Refresh the dimensions and upsert the facts for all pending days in the range in a single pass.

    A day is pending unless the ledger shows it completed since its documents were loaded. A day with an invalid entry
    (or, with ``strict``, a duplicate key) fails: it writes no facts and the entry goes to the rejects table. Days are
    marked started before any fact is written and completed after the last, so the next run retries interrupted days.

    ``raw`` overrides the warehouse's raw table as the input, and ``networks`` adds networks without documents. Returns
    one row per network and day with ``status`` and ``feeds``, plus fact counts if ``count_rows`` is set.
    """
    spark = warehouse.spark
    ledger = warehouse[tables.TRANSFORM_LEDGER]
    started_at = local_now()

    def read_raw(dates: Container[date]) -> DataFrame:
        return warehouse[tables.RAW_DOCUMENTS].read(dates) if raw is None else raw

    def update_dimensions() -> None:
        if raw is None:
            _refresh_dimensions(warehouse)
        else:
            merge_dimensions(warehouse, raw_as_documents(raw))

    def update_facts() -> DataFrame:
        with scratch(spark) as stage:
            plan = stage(
                plan_transform(read_raw(days), ledger.read(days), days, networks)
            )
            pending = plan.filter("reason IS NOT NULL")
            counts_by_day = dict(pending.groupBy("data_date").count().collect())
            pending_keys = broadcast_if_small(
                pending.select(*NETWORK_DAY), sum(counts_by_day.values())
            )
            pruned_raw = read_raw(counts_by_day).filter(
                F.col("data_date").isin(*map(day_literal, counts_by_day))
            )
            documents = raw_as_documents(pruned_raw).join(
                pending_keys, NETWORK_DAY, "left_semi"
            )
            batch, _ = run_concurrently(
                spark,
                lambda: FactBatch.of(documents, stage, NETWORK_DAY, strict=strict),
                lambda: ledger.upsert(
                    _build_ledger_rows(
                        pending.withColumn("status", F.lit("started")), started_at
                    )
                ),
            )
            statuses, _ = run_concurrently(
                spark,
                lambda: checkpoint(_compute_day_statuses(plan, batch, count_rows)),
                lambda: batch.write(warehouse),
            )
        ledger.upsert(
            _build_ledger_rows(statuses.filter("status != 'skipped'"), started_at)
        )
        return statuses.withColumn("feeds", F.array_join("feeds", ",")).drop(
            "last_loaded_at"
        )

    return run_concurrently(spark, update_facts, update_dimensions)[0]


def rebuild(
    warehouse: Warehouse,
    days: DateRange = ALL_TIME,
    *,
    strict: bool = False,
    raw: DataFrame | None = None,
) -> DataFrame:
    """Truncate all transformed tables and rerun the transform.

    The ledger is truncated first, so an interruption leaves every day pending.
    """
    (warehouse.root / _DIMENSIONS_WATERMARK_FILE).write_text("")
    warehouse[tables.TRANSFORM_LEDGER].truncate()
    output_tables = (*tables.DIMENSIONS, *tables.FACTS, tables.REJECTED_ENTRIES)
    run_concurrently(
        warehouse.spark, *(warehouse[spec].truncate for spec in output_tables)
    )
    return transform(warehouse, days, strict=strict, raw=raw)


def _refresh_dimensions(warehouse: Warehouse) -> None:
    """Refresh the dimensions incrementally, parsing only the raw documents loaded since the last watermark."""
    watermark_path = warehouse.root / _DIMENSIONS_WATERMARK_FILE
    started_at = local_now()
    documents = raw_as_documents(warehouse[tables.RAW_DOCUMENTS].read())
    if watermark := watermark_path.read_text():
        loaded_at = F.col("loaded_at")
        documents = documents.filter(
            loaded_at.isNull()
            | (loaded_at >= timestamp_literal(datetime.fromisoformat(watermark)))
        )
        if documents.isEmpty():
            return
    merge_dimensions(warehouse, documents)
    watermark_path.write_text(started_at.isoformat())


def _compute_day_statuses(
    plan: DataFrame, batch: FactBatch, count_rows: bool
) -> DataFrame:
    failed_days = (
        batch.rejects.select(*NETWORK_DAY).distinct().withColumn("faulty", F.lit(True))
    )
    statuses = plan.join(failed_days, NETWORK_DAY, "left").selectExpr(
        *NETWORK_DAY,
        "CASE WHEN reason IS NULL THEN 'skipped' WHEN faulty THEN 'failed' ELSE 'completed' END AS status",
        "feeds",
        "last_loaded_at",
    )
    return (
        statuses.join(batch.rows_per_day(), NETWORK_DAY, "left").fillna(0)
        if count_rows
        else statuses
    )


def _build_ledger_rows(days: DataFrame, started_at: datetime) -> DataFrame:
    """Build transform ledger rows for the given days.

    ``completed_at`` is never earlier than ``last_loaded_at``, so loader clock skew cannot cause repeated reprocessing.
    """
    completed_at = F.when(
        F.expr("status != 'started'"),
        F.greatest(timestamp_literal(local_now()), F.col("last_loaded_at")),
    )
    return days.select(
        *NETWORK_DAY,
        F.to_json("feeds").alias("feeds_json"),
        timestamp_literal(started_at).alias("started_at"),
        completed_at.alias("completed_at"),
        "status",
    )
