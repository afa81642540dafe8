"""Running totals and ranks within groups that may be far too large for one task.

Each row has a ``bucket`` that is monotonic in the sort order. Its running total is the bucket's offset within the
group, computed from per-bucket aggregates, plus the sum of the preceding rows in the same bucket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.runtime import checkpoint, task_count

_BUCKETS_PER_TASK = 8


def with_hash_bucket(df: DataFrame, hash_column: str) -> DataFrame:
    """Add ``bucket`` from the leading bits of the uniform 64-bit hash that orders the rows."""
    n_bits = (_BUCKETS_PER_TASK * task_count(df.sparkSession)).bit_length()
    return df.withColumn("bucket", F.shiftright(hash_column, 64 - n_bits))


def with_range_bucket(df: DataFrame, order: Column) -> DataFrame:
    """Add ``bucket`` by range partitioning on ``order``. Boundaries are sampled, so a checkpoint keeps them stable."""
    return checkpoint(
        df.repartitionByRange(order).withColumn("bucket", F.spark_partition_id())
    )


def compute_bucket_offsets(
    df: DataFrame, amount: Column, *group_keys: str
) -> DataFrame:
    """Per group and bucket, compute ``bucket_total`` (sum of ``amount``) and ``bucket_start`` (sum of prior totals)."""
    totals = df.groupBy(*group_keys, "bucket").agg(F.sum(amount).alias("bucket_total"))
    running_total = F.sum("bucket_total").over(
        Window.partitionBy(*group_keys).orderBy("bucket")
    )
    return totals.withColumn("bucket_start", running_total - F.col("bucket_total"))


def with_exclusive_prefix_sum(
    df: DataFrame,
    amount: Column,
    order: Column,
    *group_keys: str,
    starts: DataFrame | None = None
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over the group's preceding rows. Ties are accumulated row by row.

    ``starts`` is an optional precomputed result of ``compute_bucket_offsets``. Any extra columns on it are carried to
    the output without an additional join.
    """
    starts = (
        compute_bucket_offsets(df, amount, *group_keys) if starts is None else starts
    )
    bucket_window = (
        Window.partitionBy(*group_keys, "bucket")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col("bucket_start") + F.sum(amount).over(bucket_window) - amount
    # The offsets table grows with the number of groups, so do not broadcast it. The window needs this shuffle anyway.
    return df.join(starts.hint("merge"), [*group_keys, "bucket"]).withColumn(
        "before", prefix_sum
    )
