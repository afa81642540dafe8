"""Helpers for processing micro-batches and replaying a stored log as a stream.

Readings can arrive weeks late and must still be processed, which rules out watermarks. Without a watermark, Spark's
state store would grow indefinitely, so jobs keep row-level history in tables partitioned by day and each micro-batch
reads only the affected days. All writes are idempotent, so replaying a batch is safe.
"""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.clock import timestamp_literal
from skyledger.sources.warehouse import Warehouse

# Takes a warehouse and a stream and returns a writer. The caller sets the trigger and starts the query.
StreamJob = Callable[[Warehouse, DataFrame], DataStreamWriter]


def for_each_batch(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer that checkpoints under ``name`` in the warehouse so it can resume on restart."""
    checkpoint_dir = warehouse.root / f"_streams/{name}"
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir.uri
    ).foreachBatch(lambda batch_df, _: process_batch(batch_df))


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    warehouse: Warehouse,
    log_df: DataFrame,
    arrival_col: str,
    job: StreamJob,
    num_batches: int = 3,
) -> None:
    """Replay a stored log through a job in batches ordered by ``arrival_col``, restarting the job for each batch."""
    input_path = (warehouse.root / "_inbox").uri
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        log_df.select(
            F.percentile_approx(arrival_col, percentiles, accuracy=100)
        ).first()[0]
        or []
    )
    split_points = sorted(set(upper_bounds[:-1]))
    for lower_bound, upper_bound in pairwise([None, *split_points, None]):
        batch_df = (
            log_df
            if lower_bound is None
            else log_df.filter(F.col(arrival_col) > timestamp_literal(lower_bound))
        )
        batch_df = (
            batch_df
            if upper_bound is None
            else batch_df.filter(F.col(arrival_col) <= timestamp_literal(upper_bound))
        )
        batch_df.hint("rebalance").write.mode("append").parquet(input_path)
        run_available_now(
            job(
                warehouse,
                warehouse.spark.readStream.schema(log_df.schema).parquet(input_path),
            )
        )
