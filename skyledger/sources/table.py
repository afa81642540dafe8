"""Keyed Parquet tables, partitioned by day and bucket so that updates read and rewrite only the affected partitions.

All data is written with Spark's built-in writer. A partition's old files stay in place until the job that replaces them
commits, so lost executors and failed jobs leave the table unchanged. Concurrent writes to a table are not supported.
"""

import json
import math
from collections import Counter
from collections.abc import Container, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skyledger.functions.clock import ALL_TIME
from skyledger.functions.sql import quote_literals
from skyledger.operators.merge import (
    EARLIEST,
    LATEST,
    merge_entries,
    merge_rows,
    union_stored_and_incoming,
)
from skyledger.runtime import (
    rows_per_task,
    run_concurrently,
    repartition_by_key,
    task_count,
    task_count_for_rows,
)
from skyledger.sources.filesystem import SharedPath

BUCKETS_SETTING = "spark.skyledger.buckets"

# Tables without a time column store all rows under this date, so they get the same partition overwrite guarantees.
_DEFAULT_PARTITION_DATE = date(1970, 1, 1)
_MIN_BUCKETS = 4
_DEFAULT_CODEC = "snappy"
_USUAL_PARTS, _MOST_PARTS = 2, 16
# Upper bound on the task count for writes where Spark splits large partitions adaptively.
_MAX_TASKS = 2**22
# Merges smaller than this fraction of the target rows per task are not worth balancing.
_SMALL_MERGE_RATIO = 0.1
# Sample one in this many incoming keys to estimate partition sizes when balancing a merge.
_KEY_SAMPLING_FACTOR = 64


@dataclass(frozen=True)
class TableSpec:
    """The schema, key and storage layout of a table.

    ``columns`` is Spark DDL whose NOT NULL constraints are enforced on every write. ``dated_by`` is the timestamp or
    date column to partition by; it must be determined by ``key`` so that equal keys land on the same day. ``kept``
    columns are preserved on update. ``serial`` is a surrogate ID column generated for new rows. Large daily partitions
    get separate files for each value of ``clustered_by``, which enables data skipping. A ``bucketed`` table
    subpartitions each day by key hash, so a late row rewrites only a small fraction of its day. ``bookkeeping``
    columns hold lineage metadata and are excluded from the content columns.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    dated_by: str | None = None
    kept: tuple[str, ...] = ()
    serial: str | None = None
    clustered_by: str | None = None
    bucketed: bool = False
    bookkeeping: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def content_columns(self) -> list[str]:
        """Column names excluding the surrogate ID and lineage metadata."""
        return [
            name
            for name in self.schema.names
            if name not in (self.serial, LATEST, EARLIEST, *self.bookkeeping)
        ]


class Table:
    """A table stored at ``<root>/<name>``. A metadata file in ``<root>/_tables`` marks it as owned by this library."""

    def __init__(self, spark: SparkSession, root: SharedPath, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.schema = spec.schema
        self.folder = root / spec.name
        self._note = root / f"_tables/{spec.name}.json"
        self._bucket_note = root / f"_tables/{spec.name}.buckets"
        self._merge_note = root / f"_tables/{spec.name}.merged"

    def days(self) -> list[date]:
        """Return the table's partition dates in ascending order."""
        return sorted({day for day, _ in self._folders()})

    def days_of(self, df: DataFrame) -> set[date]:
        """Return the partition dates for ``df``. Only distinct dates are collected, so the result stays small."""
        return {day for (day,) in df.selectExpr(self._day).distinct().collect()}

    def read(self, days: Container[date] = ALL_TIME) -> DataFrame:
        """Read the rows for a range or set of dates, without listing files in other partitions."""
        if paths := [
            path
            for day, path in self._folders()
            if day in days or not self.spec.dated_by
        ]:
            return self.spark.read.schema(self.schema).parquet(
                *paths, recursiveFileLookup=True
            )
        return self._empty()

    def files(self, days: Container[date] = ALL_TIME) -> DataFrame:
        """Return ``day``, ``file_path`` and ``file_size`` for each non-empty file, without reading data columns."""
        df = self.read(days)
        if not any(day in days for day in self.days()):
            df = df.selectExpr("struct('' AS file_path, 0L AS file_size) AS _metadata")
        files_df = df.select("_metadata.file_path", "_metadata.file_size").distinct()
        return files_df.withColumn(
            "day", F.regexp_extract("file_path", ".*/day=([^/]+)/", 1).cast("date")
        )

    def content(self, days: Container[date] = ALL_TIME) -> DataFrame:
        """Read the rows for the given dates, excluding the surrogate ID and lineage metadata."""
        return self.read(days).select(*self.spec.content_columns)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.folder.exists():
            self.truncate()

    def truncate(self) -> None:
        """Remove all rows, leaving an empty table whose schema any Parquet reader can still load."""
        self.begin_write()
        self._empty().write.mode("overwrite").parquet(self.folder.uri)

    def append(self, df: DataFrame, codec: str = _DEFAULT_CODEC) -> None:
        """Append rows without checking for existing keys. Missing columns are filled with null."""
        self._write(df, "append", codec=codec)

    def insert_new(self, df: DataFrame) -> set[date]:
        """Insert one row per new key and return the partition dates of all input rows."""
        self._recover()
        days = self.days_of(df)
        if days:
            key = list(self.spec.key)
            new_df = df.dropDuplicates(key).join(self.read(days), key, "left_anti")
            self._write(new_df, "append", days)
        return days

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows using ``merge_rows``. Input keys must be unique."""
        self._recover()
        if not self.days():
            self.overwrite(df)
        elif incoming_counts := self._partitions_of(df):
            self._merge(df, incoming_counts)

    def upsert_entries(self, entries: DataFrame, position: Sequence[str]) -> None:
        """Upsert rows that carry source metadata and may have duplicate keys, using ``merge_entries``.

        The merge is idempotent, so a partition is skipped if the table's last write successfully merged identical
        entries into it. This happens, for example, when retrying a run that failed at a later step.
        """
        self._recover()
        partition_stats = self._shares_of(entries)
        days = set(self.days())
        merged_digests = set(self._merge_note.read_text().split())
        incoming_counts = {
            name: count
            for name, count, digest in partition_stats
            if digest not in merged_digests or _parse_partition_date(name) not in days
        }
        if incoming_counts:
            if len(incoming_counts) < len(partition_stats):
                partitioned_df = entries.withColumns(self._layout)
                entries = partitioned_df.filter(
                    f"{self._partition_name} IN ({quote_literals(incoming_counts)})"
                ).drop(*self._layout)
            self._merge(entries, incoming_counts, position)
            self._merge_note.write_text(
                "\n".join(stats.digest for stats in partition_stats)
            )
        elif not days:
            self.overwrite(entries)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite only the partitions for which ``df`` has rows."""
        self._write(df, "overwrite")

    def rewrite(self, days: set[date], codec: str) -> None:
        """Compact the partitions for the given dates into a small number of sorted files."""
        self._recover()
        self._write(self.read(days), "overwrite", days, codec)

    def replace_days(self, df: DataFrame, days: Container[date] = ALL_TIME) -> None:
        """Replace the data for ``days`` with ``df``, clearing partitions that receive no rows.

        Those partitions are detected by checking whether an old file remains after the write, which avoids evaluating
        ``df`` twice.
        """
        paths = [
            self.folder / name
            for name in self._partitions_in(self.folder)
            if _parse_partition_date(name) in days
        ]
        old_files = {path: path.any_child("*.parquet") for path in paths}
        self.overwrite(df)
        self._clear(
            [path for path, file in old_files.items() if file and file.exists()]
        )

    def clear_days(self, days: Iterable[date]) -> None:
        """Truncate the partitions for the given dates."""
        self._clear(
            [self.folder / f"day={day}" for day in days], *list(self._layout)[1:]
        )

    def highest_id(self) -> int:
        """Return the surrogate ID high-water mark.

        The metadata file records the mark before the last write and that write's dates, so only those are scanned.
        """
        metadata = json.loads(self._note.read_text() or "{}")
        max_id = metadata.get("highest_id", 0)
        written_days = metadata.get("days_written_since")
        if not self.days():
            return max_id
        days_to_scan = (
            ALL_TIME
            if written_days is None
            else set(map(date.fromisoformat, written_days))
        )
        return max(
            max_id, self.read(days_to_scan).agg(F.max(self.spec.serial)).first()[0] or 0
        )

    def begin_write(self) -> None:
        """Mark the directory as owned by this table before any write, failing if it contains unmanaged files."""
        if not self._note.exists():
            if self.folder.names():
                raise FileExistsError(
                    f"{self.folder} is not empty and is no table of this warehouse."
                )
            self._note.write_text("{}")
        if self.spec.bucketed and not self._bucket_note.read_text():
            self._bucket_note.write_text(str(self._buckets))
        if self._merge_note.exists():
            self._merge_note.write_text("")
        if self._recover():
            raise RuntimeError(
                f"Partitions that a stopped run left out of {self.folder} are back in place; run again."
            )

    def _folders(self) -> list[tuple[date, str]]:
        """Return a ``(date, path)`` pair for each of the table's data directories."""
        committed_paths = {
            name: f"{self.folder}/{name}" for name in self.folder.names("day=*")
        }
        return [
            (_parse_partition_date(name), str(path))
            for name, path in (committed_paths | self._stranded()).items()
        ]

    def _partitions_in(self, path: SharedPath) -> list[str]:
        days = path.names("day=*")
        if self._buckets == 1:
            return days
        return [
            f"{day}/{bucket}"
            for day in days
            for bucket in (path / day).names("bucket=*")
        ]

    def _unfinished_swaps(self) -> list[SharedPath]:
        staging_dirs = (
            self.folder / name for name in self.folder.names(".spark-staging-*")
        )
        return [
            path
            for path in staging_dirs
            if (path / "_SUCCESS").exists() and not (path / "_RECOVERED").exists()
        ]

    def _stranded(self) -> dict[str, SharedPath]:
        """Map fully staged partitions that are missing from the table to their staging paths.

        Spark replaces a partition by deleting its directory and then moving the new one in. A run can fail in between.
        """
        staged_paths = {
            name: path / name
            for path in self._unfinished_swaps()
            for name in self._partitions_in(path)
        }
        return {
            name: staged_path
            for name, staged_path in staged_paths.items()
            if not (self.folder / name).exists()
        }

    def _recover(self) -> bool:
        """Restore missing partitions from staging after an interrupted commit, and return whether there were any."""
        recoverable_paths = self._stranded()
        for name, path in recoverable_paths.items():
            path.move_to(self.folder / name)
        for staging_dir in self._unfinished_swaps():
            (staging_dir / "_RECOVERED").write_text("")
        return bool(recoverable_paths)

    @cached_property
    def _buckets(self) -> int:
        """The bucket count, fixed on first write: the session setting, or half the cores (minimum ``_MIN_BUCKETS``)."""
        if not self.spec.bucketed:
            return 1
        default_buckets = max(
            _MIN_BUCKETS, self.spark.sparkContext.defaultParallelism // 2
        )
        fallback_buckets = (
            1
            if self.folder.names("day=*")
            else self.spark.conf.get(BUCKETS_SETTING, str(default_buckets))
        )
        return int(self._bucket_note.read_text() or fallback_buckets)

    @property
    def _layout(self) -> dict[str, Column]:
        """The partition columns. Hashes are type-sensitive, so keys are cast to their stored types before hashing."""
        key = ", ".join(
            f"CAST({name} AS {self.schema[name].dataType.simpleString()})"
            for name in self.spec.key
        )
        bucket = (
            {"bucket": F.expr(f"pmod(hash({key}), {self._buckets})")}
            if self._buckets > 1
            else {}
        )
        return {"day": F.expr(self._day), **bucket}

    @property
    def _partition_name(self) -> str:
        return f"concat_ws('/', {', '.join(f"concat('{name}=', {name})" for name in self._layout)})"

    @property
    def _day(self) -> str:
        return (
            f"CAST({self.spec.dated_by} AS DATE)"
            if self.spec.dated_by
            else f"DATE'{_DEFAULT_PARTITION_DATE}'"
        )

    def _empty(self) -> DataFrame:
        return self.spark.sql(
            f"SELECT {', '.join(f'{_typed_null(field)} AS {field.name}' for field in self.schema)} LIMIT 0"
        )

    def _reserve_ids(self, days: set[date] | None) -> int:
        """Record the high-water mark and the dates about to be written, if known, and return the next surrogate ID."""
        max_id = self.highest_id()
        written_days = sorted(map(str, days)) if days else None
        self._note.write_text(
            json.dumps({"highest_id": max_id, "days_written_since": written_days})
        )
        return max_id + 1

    def _part(self, num_splits: int) -> Column:
        return F.expr(f"pmod(xxhash64({', '.join(self.spec.key)}), {num_splits})")

    def _partitions_of(self, df: DataFrame) -> dict[str, int]:
        """Estimate the row count per target partition. At most one row per day and bucket is collected."""
        if not self.spec.dated_by and self._buckets == 1:
            return {f"day={_DEFAULT_PARTITION_DATE}": 1}
        sampled_key = F.when(
            self._part(_KEY_SAMPLING_FACTOR) == 0, F.xxhash64(*self.spec.key)
        ).alias("counted")
        sampled_df = df.withColumns(self._layout).select(
            F.expr(f"{self._partition_name} AS name"), sampled_key
        )
        return dict(
            sampled_df.distinct()
            .groupBy("name")
            .agg(F.count("counted") * _KEY_SAMPLING_FACTOR + 1)
            .collect()
        )

    def _shares_of(self, df: DataFrame) -> list[Row]:
        """Return the name, row count and order-independent ``digest`` for each target partition of ``df``."""
        # xxhash64 skips nulls, so include a null indicator for each column.
        row_hash = F.expr(
            f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in df.columns)})"
        )
        # Sum the signed 32-bit halves of each hash separately to avoid overflow.
        high_sum, low_sum = (
            F.sum(F.shiftright(F.shiftleft("hashed", bits), 32)) for bits in (0, 32)
        )
        hashed_df = df.withColumns({**self._layout, "hashed": row_hash})
        name = self._partition_name
        stats_df = hashed_df.groupBy(*self._layout).agg(
            F.count("*").alias("size"), high_sum.alias("high"), low_sum.alias("low")
        )
        return stats_df.selectExpr(
            name, "size", f"concat_ws(':', {name}, size, high, low) AS digest"
        ).collect()

    def _merge(
        self,
        df: DataFrame,
        incoming_counts: dict[str, int],
        position: Sequence[str] | None = None,
    ) -> None:
        """Merge rows into the affected partitions. Key matching and writing share a single shuffle and sort."""
        days = set(map(_parse_partition_date, incoming_counts))
        partition_cols = self._layout
        existing_df = self._empty()
        row_counts = Counter(incoming_counts)
        if paths := [path for day, path in self._folders() if day in days]:
            schema = StructType(
                [
                    *self.schema,
                    *(StructField(name, StringType()) for name in partition_cols),
                ]
            )
            existing_df = (
                self.spark.read.schema(schema)
                .option("basePath", self.folder.uri)
                .parquet(*paths)
            )
            existing_df = existing_df.filter(
                f"{self._partition_name} IN ({quote_literals(incoming_counts)})"
            )
            row_counts.update(
                dict(
                    existing_df.groupBy(*partition_cols)
                    .count()
                    .selectExpr(self._partition_name, "count")
                    .collect()
                )
            )

        combined_df = union_stored_and_incoming(
            existing_df.drop(*partition_cols), df, position or ()
        ).withColumns(partition_cols)
        shuffle_cols = [
            *partition_cols,
            *filter(None, [self.spec.clustered_by]),
            "part",
        ]
        merge_key = list(dict.fromkeys([*shuffle_cols, *self.spec.key]))
        if (
            self.spec.clustered_by
            or row_counts.total() < _SMALL_MERGE_RATIO * rows_per_task(self.spark)
        ):
            num_tasks = task_count(self.spark)
            combined_df = combined_df.withColumn(
                "part", self._part(math.ceil(num_tasks / len(incoming_counts)))
            )
            # Per-file overhead dominates with many small partitions, so Spark must not coalesce them into one task.
            shuffled_df = (
                repartition_by_key(combined_df, *shuffle_cols)
                if len(incoming_counts) >= num_tasks
                else combined_df.repartition(*shuffle_cols)
            )
        else:
            num_tasks = task_count_for_rows(self.spark, row_counts.total())
            shuffled_df = self._deal_evenly(combined_df, row_counts, num_tasks)
        merge_fn = (
            merge_rows
            if position is None
            else partial(merge_entries, position=position)
        )
        merged_df = merge_fn(shuffled_df, merge_key, df.columns, self.spec.kept)
        self._save(
            merged_df,
            "overwrite",
            days,
            max(num_tasks, int(self.spark.conf.get("spark.sql.shuffle.partitions"))),
        )

    def _deal_evenly(
        self, df: DataFrame, row_counts: Counter[str], num_tasks: int
    ) -> DataFrame:
        """Balance rows across tasks using cumulative partition sizes, storing each row's task index in ``part``.

        Large partitions are split across tasks by key hash, while small partitions share a task.
        """
        names = sorted(row_counts)
        offsets = accumulate((row_counts[name] for name in names), initial=0)
        values = ", ".join(
            f"('{name}', {offset}L, {row_counts[name]}L)"
            for name, offset in zip(names, offsets)
        )
        ranges_df = self.spark.sql(
            f"SELECT * FROM VALUES {values} AS extents(extent, extent_start, extent_rows)"
        )
        # Parse each partition name once instead of building a name for every row.
        join_condition = " AND ".join(
            f"{name} = CAST(str_to_map(extent, '/', '=')['{name}'] AS {df.schema[name].dataType.simpleString()})"
            for name in self._layout
        )
        row_offset = (
            f"extent_start + pmod(xxhash64({', '.join(self.spec.key)}), extent_rows)"
        )
        return (
            df.join(F.broadcast(ranges_df), F.expr(join_condition), "left")
            .selectExpr(
                *df.columns,
                f"CAST(coalesce({row_offset}, 0) * {num_tasks} DIV {row_counts.total()} AS INT) AS part",
            )
            .repartitionById(num_tasks, "part")
        )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        days: set[date] | None = None,
        codec: str = _DEFAULT_CODEC,
    ) -> None:
        """Write a small number of files per partition, sorted by key in overwrite mode.

        Rebalancing coalesces small partitions and splits large ones across tasks. When there are fewer partitions than
        cores, each is split further to use all cores.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        partition_cols = self._layout
        splits_per_day = (
            min(math.ceil(num_cores / len(days)), _MOST_PARTS) if days else _USUAL_PARTS
        )
        num_splits = math.ceil(splits_per_day / self._buckets)
        split_col = (
            F.col(self.spec.clustered_by)
            if self.spec.clustered_by
            else self._part(num_splits)
        )
        rebalanced_df = (
            df.select(*(name for name in self.schema.names if name in df.columns))
            .withColumns({**partition_cols, "part": split_col})
            .hint("rebalance", *partition_cols, "part")
            .sortWithinPartitions(
                *partition_cols, *(self.spec.key if mode == "overwrite" else ())
            )
        )
        self._save(rebalanced_df, mode, days, _MAX_TASKS, codec)

    def _save(
        self,
        df: DataFrame,
        mode: str,
        days: set[date] | None,
        max_tasks: int,
        codec: str = _DEFAULT_CODEC,
    ) -> None:
        """Write ``df``, which must include the partition columns and have at most ``max_tasks`` Spark partitions."""
        self.begin_write()
        input_cols = set(df.columns)
        partition_cols = list(self._layout)
        next_id = self._reserve_ids(days) if self.spec.serial else None

        def build_column_expr(field: StructField) -> str:
            expr = (
                f"CAST({field.name} AS {field.dataType.simpleString()})"
                if field.name in input_cols
                else _typed_null(field)
            )
            if field.name == self.spec.serial:
                # Generate IDs in the write task, whose output commits atomically, so retries cannot cause collisions.
                # IDs are interleaved across tasks to limit gaps in the sequence.
                row_index = "monotonically_increasing_id() - shiftleft(CAST(spark_partition_id() AS BIGINT), 33)"
                expr = f"coalesce({expr}, {next_id}L + ({row_index}) * {max_tasks} + spark_partition_id())"
            elif not field.nullable:
                expr = f"coalesce({expr}, raise_error('{self.spec.name}.{field.name} must not be null'))"
            return f"{expr} AS {field.name}"

        writer = df.selectExpr(
            *map(build_column_expr, self.schema), *partition_cols
        ).write.option("partitionOverwriteMode", "dynamic")
        writer.mode(mode).partitionBy(*partition_cols).parquet(
            self.folder.uri, compression=codec
        )

    def _clear(self, paths: list[SharedPath], *partition_cols: str) -> None:
        def clear_partition(path: SharedPath) -> None:
            empty_df = self._empty().withColumns(
                {name: F.lit(0) for name in partition_cols}
            )
            writer = empty_df.write.option("partitionOverwriteMode", "static")
            writer.mode("overwrite").partitionBy(*partition_cols).parquet(path.uri)

        self.begin_write()
        run_concurrently(
            self.spark, *(partial(clear_partition, path) for path in paths)
        )


def _parse_partition_date(partition: str) -> date:
    return date.fromisoformat(partition.removeprefix("day=").partition("/")[0])


def _typed_null(field: StructField) -> str:
    return f"CAST(NULL AS {field.dataType.simpleString()})"
