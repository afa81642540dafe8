"""A uniform random shuffle into shards of exact sizes.

First, the number of rows each partition sends to each shard is sampled from the hypergeometric distribution implied by
a uniform permutation. Each partition then permutes its rows and routes them according to those counts, and each shard
permutes the rows it receives (Gustedt, "Efficient sampling of random permutations", 2008).

Partitions and permutations are derived from row hashes rather than physical layout, so assignments stay deterministic
when a task is retried after an executor failure.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.columns import unpack_row, pack_row
from skyledger.llm.running_totals import with_hash_bucket, with_exclusive_prefix_sum
from skyledger.runtime import checkpoint

# The matrix is broadcast, so its size is capped. At the cap, partitions get larger rather than more numerous.
MAX_MATRIX_CELLS = 1 << 20
_MIN_PARTITIONS = 1024
_ROWS_PER_PARTITION = 100_000


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: Sequence[str | Column] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive zero-based position within the shard.

    Shard sizes differ by at most one row, with larger shards first. The order is determined by ``seed`` and the ``key``
    columns, which may contain nulls. Rows with duplicate keys get distinct positions; duplicate texts with different
    ids are shuffled like any other rows. No task has to hold a whole shard.
    """
    if not 0 < n_shards <= MAX_MATRIX_CELLS:
        raise ValueError(
            f"The number of shards must be between 1 and {MAX_MATRIX_CELLS}."
        )
    n_partitions = min(
        max(_MIN_PARTITIONS, docs.count() // _ROWS_PER_PARTITION),
        MAX_MATRIX_CELLS // n_shards,
    )
    hashed = docs.select(pack_row(), F.xxhash64(F.lit(seed), *key).alias("draw"))
    hashed = hashed.withColumn("partition", F.pmod("draw", F.lit(n_partitions)))

    partition_sizes = np.zeros(n_partitions, np.int64)
    for partition, size in hashed.groupBy("partition").count().collect():
        partition_sizes[partition] = size
    routes = _build_routing_table(
        docs.sparkSession, communication_matrix(partition_sizes, n_shards, seed)
    )

    permuted = hashed.withColumn(
        "rank", F.row_number().over(Window.partitionBy("partition").orderBy("draw"))
    )
    routed = permuted.join(F.broadcast(routes), "partition").filter(
        "rank > after_rank AND rank <= last_rank"
    )
    bucketed = with_hash_bucket(
        routed.select("row", "shard", F.xxhash64("draw", "rank").alias("draw")), "draw"
    )
    indexed = with_exclusive_prefix_sum(bucketed, F.lit(1), F.col("draw"), "shard")
    return unpack_row(indexed.withColumnRenamed("before", "slot"), "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new directory. Each ``shard=N`` is in slot order when read by file name."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def communication_matrix(
    partition_sizes: Sequence[int], n_shards: int, seed: int
) -> np.ndarray:
    """Sample the number of rows each partition sends to each shard."""
    rng = np.random.default_rng(seed % 2**64)
    base_size, remainder = divmod(int(sum(partition_sizes)), n_shards)
    remaining_capacity = base_size + (np.arange(n_shards) < remainder)
    matrix = np.zeros((len(partition_sizes), n_shards), np.int64)
    for partition, size in enumerate(partition_sizes):
        matrix[partition] = _sample_without_replacement(rng, remaining_capacity, size)
        remaining_capacity -= matrix[partition]
    return matrix


def _sample_without_replacement(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample. NumPy's implementation is limited to a billion items.

    Binomial draws select roughly ``sample_size`` items, then add or remove items until the size is exact. Every item
    has the same selection probability, so every subset of the final size is equally likely.
    """
    sampled = np.zeros_like(population)
    while shortfall := sample_size - sampled.sum():
        pool = population - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def _build_routing_table(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Build a table of the rank range that each partition sends to each shard."""
    end_ranks = F.from_json(
        F.lit(json.dumps(matrix.cumsum(axis=1).tolist())), "array<array<bigint>>"
    )
    partitions = spark.range(1).select(
        F.posexplode(end_ranks).alias("partition", "ends")
    )
    routes = partitions.select(
        "partition", "ends", F.posexplode("ends").alias("shard", "last_rank")
    )
    routes = routes.withColumn(
        "after_rank", F.coalesce(F.get("ends", F.col("shard") - 1), F.lit(0))
    )
    return checkpoint(routes.filter("after_rank < last_rank").drop("ends"))
