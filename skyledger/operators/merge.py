"""Deduplicate and upsert rows by key, with per-column conflict resolution.

Rows may track their source in two sortable columns. ``latest_source`` is the source of the last-write-wins columns,
and ``earliest_source`` is the source of the first-write-wins columns. With them, merges are idempotent and
independent of batch order. Without them, the incoming row is treated as the more recent one.
"""

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sql import over

LATEST = "latest_source"
EARLIEST = "earliest_source"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    source_cols: Sequence[str],
    update_cols: Sequence[str],
    kept: Sequence[str] = (),
    position: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key: ``update_cols`` from the latest source and position, ``kept`` from the first source."""

    def build_source_struct(alias: str) -> str:
        return (
            f"struct({', '.join(f'{alias}.{name} AS {name}' for name in source_cols)})"
        )

    aggregates = [
        F.expr(
            f"max(struct({', '.join([*source_cols, *position, *update_cols])})) AS newest"
        )
    ]
    columns = [
        *(f"newest.{name} AS {name}" for name in update_cols),
        f"{build_source_struct('newest')} AS {LATEST}",
    ]
    if kept:
        aggregates.append(
            F.expr(f"min(struct({', '.join([*source_cols, *kept])})) AS oldest")
        )
        columns += [
            *(f"oldest.{name} AS {name}" for name in kept),
            f"{build_source_struct('oldest')} AS {EARLIEST}",
        ]
    return df.groupBy(*key).agg(*aggregates).selectExpr(*key, *columns)


def union_stored_and_incoming(
    stored: DataFrame, incoming: DataFrame, position: Sequence[str] = ()
) -> DataFrame:
    """Union both sides using the stored schema plus ``position``, with an ``incoming`` flag marking the new rows."""
    shared_fields = [field for field in stored.schema if field.name in incoming.columns]
    cast_exprs = (
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in shared_fields
    )
    typed_incoming = incoming.selectExpr(*cast_exprs, *position, "true AS incoming")
    return union_all([stored.selectExpr("*", "false AS incoming"), typed_incoming])


def merge_rows(
    stacked: DataFrame,
    key: Sequence[str],
    supplied: Collection[str],
    kept: Sequence[str],
) -> DataFrame:
    """Upsert rows by key. Nulls can overwrite stored values and nothing is deleted. Keys must be unique on each side.

    Columns not in ``supplied`` keep their stored values and are null in new rows. If ``stacked`` is already
    partitioned by any subset of the key, no shuffle is needed and the output is sorted by key.
    """
    value_cols = [name for name in stacked.columns if name not in (*key, "incoming")]
    is_stale = f"{LATEST} < stored.{LATEST}" if LATEST in supplied else "false"
    is_earlier = f"{EARLIEST} < stored.{EARLIEST}" if EARLIEST in supplied else "false"

    def build_merge_expr(name: str) -> str:
        should_update = (
            is_earlier if name in (*kept, EARLIEST) else f"({is_stale}) IS NOT TRUE"
        )
        return f"IF(stored IS NULL OR {name in supplied} AND {should_update}, {name}, stored.{name}) AS {name}"

    key_window = over(*key, order="incoming")
    windowed = stacked.selectExpr(
        "*",
        f"lag(struct({', '.join(value_cols)})) {key_window} AS stored",
        f"lead(incoming) {key_window} AS replaced",
    )
    return windowed.filter("replaced IS NULL").selectExpr(
        *key, *map(build_merge_expr, value_cols)
    )


def merge_entries(
    stacked: DataFrame,
    key: Sequence[str],
    supplied: Collection[str],
    kept: Sequence[str],
    position: Sequence[str],
) -> DataFrame:
    """Deduplicate and upsert in a single sort. Equivalent to ``deduplicate_by_key`` followed by ``merge_rows``.

    Incoming rows may have duplicate keys, and each carries its source in ``latest_source``. Within a key, the stored
    row sorts first and the latest entry sorts last.
    """
    value_cols = [
        name for name in stacked.columns if name not in (*key, *position, "incoming")
    ]
    first_write_cols = [EARLIEST, *kept] if kept else []
    update_cols = [
        name
        for name in value_cols
        if name in supplied and name not in (LATEST, *first_write_cols)
    ]
    order = ", ".join(["incoming", LATEST, *position, *update_cols])
    # Most keys have a single row, for which this window frame is empty and nothing is copied.
    preceding_window = over(
        *key, order=order, frame="ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    window_exprs = [
        f"first({name}) {preceding_window} AS first_{name}"
        for name in (*value_cols, "incoming")
    ]
    if kept:
        candidate = (
            f"IF(incoming, struct({LATEST} AS {EARLIEST}, {', '.join(kept)}), NULL)"
        )
        window_exprs.append(
            f"least({candidate}, min({candidate}) {preceding_window}) AS oldest"
        )

    def build_merge_expr(name: str) -> str:
        if name in first_write_cols:
            should_update = f"oldest.{EARLIEST} < first_{EARLIEST}"
            value = f"IF(incoming, oldest.{name}, {name})"
        else:
            should_update = (
                f"{name in supplied} AND ({LATEST} < first_{LATEST}) IS NOT TRUE"
            )
            value = name
        return f"IF(first_incoming IS NOT FALSE OR {should_update}, {value}, first_{name}) AS {name}"

    windowed = stacked.selectExpr(
        "*", *window_exprs, f"lead(incoming) {over(*key, order=order)} AS replaced"
    )
    return windowed.filter("replaced IS NULL").selectExpr(
        *key, *map(build_merge_expr, value_cols)
    )
