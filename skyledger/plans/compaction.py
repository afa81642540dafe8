"""Compact daily partitions fragmented by repeated loads into a few sorted, highly compressed files."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.table import Table

# Spark includes the codec in each file name. Only compaction uses this codec, so the name identifies compacted files.
COMPACT_CODEC = "zstd"


def compact(table: Table, cutoff: date) -> set[date]:
    """Compact partitions before ``cutoff`` that have uncompacted files, and return their dates. Rows are unchanged.

    There is no separate state to get out of sync with the data: an interrupted run leaves each partition either
    untouched or compacted, and the next run processes the rest.
    """
    eligible_files = table.files({day for day in table.days() if day < cutoff})
    pending = (
        eligible_files.filter(~F.col("file_path").endswith(f".{COMPACT_CODEC}.parquet"))
        .select("day")
        .distinct()
    )
    if days := {row.day for row in pending.collect()}:
        table.rewrite(days, COMPACT_CODEC)
    return days


def get_file_stats(table: Table) -> DataFrame:
    """Return the file count (``files``) and total size (``bytes``) for each non-empty ``day``."""
    return (
        table.files()
        .groupBy("day")
        .agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))
    )
