"""Spark execution utilities: shared temporary storage, checkpointing, partition sizing and concurrent steps."""

import math
import tempfile
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.filesystem import SharedPath

Stage = Callable[[DataFrame], DataFrame]

# Broadcast join threshold: tens of megabytes for rows with a few small columns.
MAX_BROADCAST_ROWS = 250_000
TASK_ROWS_SETTING = "spark.skyledger.rowsPerTask"

_DEFAULT_TASK_ROWS = 1_000_000
_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_MAX_CONCURRENT_STEPS = 16
_folder_lock = threading.Lock()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> SharedPath:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Without the setting, only a session that runs in a single process gets a temporary folder; any other is refused.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = (
            spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not is_local_mode(spark):
                raise RuntimeError(
                    f"Set {_CHECKPOINT_SETTING} to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="skyledger-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return SharedPath(spark, checkpoint_dir)


def new_temp_path(spark: SparkSession, label: str) -> SharedPath:
    """Return a unique path under the shared directory."""
    return get_shared_dir(spark).unused_child(label)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it is unaffected by executor loss or changes to its inputs.

    Small partitions are coalesced, as in a file scan. Otherwise Spark would launch a task for each on every later read.
    """
    spark = df.sparkSession
    get_shared_dir(spark)
    checkpointed = df.checkpoint()
    rdd = checkpointed._jdf.logicalPlan().rdd()
    partitions = max(
        spark.sparkContext.defaultParallelism,
        _estimate_partitions(spark, rdd.getCheckpointFile().get()),
    )
    return (
        checkpointed.coalesce(partitions)
        if rdd.getNumPartitions() > 2 * partitions
        else checkpointed
    )


def _estimate_partitions(spark: SparkSession, path: str) -> int:
    """Estimate the partition count for ``path`` from its total size and ``spark.sql.files.maxPartitionBytes``."""
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return math.ceil(SharedPath(spark, path).size() / max_partition_bytes)


def checkpoint_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and, in the same pass, count its rows, or only those matching ``condition`` if given."""
    metrics = Observation()
    result = checkpoint(
        df.observe(
            metrics,
            F.count_if(F.lit(True) if condition is None else condition).alias("rows"),
        )
    )
    return result, metrics.get["rows"]


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join if ``row_count`` is within the threshold, else a sort-merge join. Assumes narrow rows."""
    return df.hint("broadcast" if row_count <= MAX_BROADCAST_ROWS else "merge")


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow lookup table for a broadcast join if small, else a sort-merge join with skew handling."""
    return broadcast_if_small(*checkpoint_and_count(df))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that stages a DataFrame as Parquet in shared storage until the context exits.

    Unlike a checkpoint, a staged table supports column pruning. It also has accurate size statistics, so Spark
    broadcasts it when it is small and avoids shuffling the other side of the join.
    """
    with get_shared_dir(spark).temporary_child("scratch") as staging_dir:
        yield lambda df: _round_trip_parquet(df, staging_dir.unused_child("table"))


def parquet_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, which takes far less space than ``checkpoint`` for many narrow rows.

    Spark's ContextCleaner does not track these files, so they remain in the shared directory after the session ends.
    """
    return _round_trip_parquet(df, new_temp_path(df.sparkSession, "checkpoint"))


def _round_trip_parquet(df: DataFrame, path: SharedPath) -> DataFrame:
    df.write.parquet(path.uri)
    return df.sparkSession.read.schema(df.schema).parquet(path.uri)


def task_count(spark: SparkSession) -> int:
    """Return the largest of the default parallelism, the shuffle partition count and AQE's initial partition count."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(
        spark.sparkContext.defaultParallelism,
        int(shuffle_partitions or 0),
        int(initial_partitions or 0),
    )


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of narrow rows per task for sorts and aggregations."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def task_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a task count for ``row_count`` narrow rows that uses every core and limits the rows per task.

    Spark sizes tasks by compressed bytes, and readings compress so well that those tasks would exceed their memory.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / rows_per_task(spark)),
    )


def repartition_by_key(df: DataFrame, *key_columns: str) -> DataFrame:
    """Hash-partition ``df`` by ``key_columns`` across all cores.

    Use this for CPU-intensive work on small inputs, such as JSON parsing, which Spark would pack into too few tasks.
    """
    return df.repartition(task_count(df.sparkSession), *key_columns)


def repartition_if_needed(df: DataFrame, *key_columns: str) -> DataFrame:
    """Like ``repartition_by_key``, but skip the shuffle if the scan already has enough partitions to use every core."""
    spark = df.sparkSession
    input_files = df._jdf.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    scan_partitions = len(input_files)
    if scan_partitions < parallelism:
        scan_partitions = sum(
            _estimate_partitions(spark, unquote(file_uri)) for file_uri in input_files
        )
    return (
        df if scan_partitions >= parallelism else repartition_by_key(df, *key_columns)
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results. A failure is raised only after all steps finish."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
