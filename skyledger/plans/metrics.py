"""Run metrics and table row counts."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import tables
from skyledger.functions.clock import ALL_TIME, DateRange, local_now, timestamp_literal
from skyledger.functions.sql import quote_literals
from skyledger.operators.merge import union_all
from skyledger.runtime import checkpoint
from skyledger.sources.table import TableSpec
from skyledger.sources.warehouse import Warehouse


def _count_exprs(column: str, **metrics: Sequence[str]) -> list[Column]:
    return [
        F.expr(f"count_if({column} IN ({quote_literals(values)})) AS {name}")
        for name, values in metrics.items()
    ]


def download_totals(
    outcomes: DataFrame, by: Sequence[str] = ("network_id",)
) -> DataFrame:
    return outcomes.groupBy(*by).agg(
        *_count_exprs(
            "outcome",
            downloaded_files=["downloaded"],
            skipped_files=["skipped"],
            download_failed=["failed"],
        )
    )


def load_totals(outcomes: DataFrame, by: Sequence[str] = ("network_id",)) -> DataFrame:
    return outcomes.groupBy(*by).agg(
        *_count_exprs(
            "outcome",
            processed_files=["inserted", "replaced"],
            processing_skipped=["unchanged", "superseded"],
            processing_failed=["failed"],
        )
    )


def day_totals(statuses: DataFrame) -> DataFrame:
    return statuses.groupBy("network_id").agg(
        *_count_exprs(
            "status",
            processed_dates=["completed"],
            skipped_dates=["skipped"],
            failed_dates=["failed"],
        )
    )


def _union_events(sources: Mapping[str, tuple[DataFrame, str | None]]) -> DataFrame:
    """Union tables into rows of ``network_id``, ``table_name`` and event time ``at``.

    ``sources`` maps each table name to its DataFrame and optional event time column.
    """
    return union_all(
        df.selectExpr(
            "network_id",
            f"'{name}' AS table_name",
            f"CAST({time_col or 'NULL'} AS TIMESTAMP_NTZ) AS at",
        )
        for name, (df, time_col) in sources.items()
    )


def _read_events(
    warehouse: Warehouse, specs: Sequence[TableSpec], days: DateRange = ALL_TIME
) -> DataFrame:
    return _union_events(
        {spec.name: (warehouse[spec].read(days), spec.dated_by) for spec in specs}
    )


def fact_totals(warehouse: Warehouse, days: DateRange = ALL_TIME) -> DataFrame:
    """Count stored rows per network and fact table for events in the given date range."""
    counts = _count_exprs(
        "table_name", **{f"{spec.name}_count": [spec.name] for spec in tables.FACTS}
    )
    return (
        _read_events(warehouse, tables.FACTS, days).groupBy("network_id").agg(*counts)
    )


def record_metrics(warehouse: Warehouse, job: str, *totals: DataFrame) -> DataFrame:
    """Combine totals into one row per network, append them to the metrics table with the run time, and return them."""
    combined = union_all(totals)
    metric_cols = [name for name in combined.columns if name != "network_id"]
    metrics = checkpoint(
        combined.groupBy("network_id")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .fillna(0)
    )
    run_cols = {"run_at": timestamp_literal(local_now()), "job": F.lit(job)}
    warehouse[tables.RUN_METRICS].append(
        metrics.unpivot("network_id", metric_cols, "metric", "value").withColumns(
            run_cols
        )
    )
    return metrics


def _fill_missing_counts(
    counts: DataFrame, networks: DataFrame, table_names: Iterable[str]
) -> DataFrame:
    """Return a row for every network and table, filling missing counts with zero."""
    all_pairs = networks.selectExpr(
        "network_id", f"explode(array({quote_literals(table_names)})) AS table_name"
    )
    return all_pairs.join(counts, ["network_id", "table_name"], "left").fillna(0)


def compute_table_stats(
    warehouse: Warehouse, specs: Sequence[TableSpec], networks: DataFrame
) -> DataFrame:
    """Compute ``row_count`` per network and table, with the first and last event time where available."""
    stats = (
        _read_events(warehouse, specs)
        .groupBy("network_id", "table_name")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(at) AS first_at"),
            F.expr("max(at) AS last_at"),
        )
    )
    return _fill_missing_counts(stats, networks, [spec.name for spec in specs])


def count_by_event_time(
    facts: Mapping[str, tuple[DataFrame, str]],
    start: date,
    end: date,
    whole_end_day: bool = True,
) -> DataFrame:
    """Count rows per network and table: between the two dates, from ``start``, up to ``end`` and in total.

    ``facts`` maps each table name to its DataFrame and event time column. If ``whole_end_day`` is false, the upper
    bound is midnight at the start of ``end``.
    """
    from_start = DateRange(start=start).covers("at")
    to_end = (
        DateRange(end=end).covers("at")
        if whole_end_day
        else F.col("at") <= timestamp_literal(end)
    )
    counts = checkpoint(
        _union_events(facts)
        .groupBy("network_id", "table_name")
        .agg(
            F.count_if(from_start & to_end).alias("rows_between"),
            F.count_if(from_start).alias("rows_from_start"),
            F.count_if(to_end).alias("rows_to_end"),
            F.count("*").alias("rows_total"),
        )
    )
    return _fill_missing_counts(counts, counts.select("network_id").distinct(), facts)


def count_rows(dfs_by_table: Mapping[str, DataFrame], count_col: str) -> DataFrame:
    """Return one row per ``table_name`` with its row count in ``count_col``."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", f"count(*) AS {count_col}")
        for name, df in dfs_by_table.items()
    )
