"""Tests for retrying tasks that fail after producing their output, such as on executor loss."""

import json

from pyspark import TaskContext

from skyledger import tables


def fail_first_task_attempt(df):
    """Return the same rows, but make each task's first attempt fail after emitting all its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a loss made up for the test")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_upsert_task_retries_do_not_duplicate_rows_or_ids(spark, warehouse):
    table = warehouse[tables.NATIONAL_MEASUREMENTS]
    column_exprs = (
        "TIMESTAMP_NTZ'2024-03-01' AS observed_at",
        "'uv_index' AS parameter",
        "1D AS value",
        "'index' AS units",
    )
    for start_id in (0, 50):
        batch_df = spark.range(start_id, start_id + 100, numPartitions=2).selectExpr(
            "id AS network_id", *column_exprs
        )
        table.upsert(fail_first_task_attempt(batch_df))
    counts_df = table.read().selectExpr(
        "count(*)", "count(DISTINCT network_id)", "count(DISTINCT measurement_id)"
    )
    assert tuple(counts_df.first()) == (150, 150, 150)
