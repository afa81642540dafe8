"""Helpers for forcing small Spark tasks and measuring shuffle volume."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@contextmanager
def rows_per_task(spark: SparkSession, rows: int) -> Iterator[None]:
    spark.conf.set("spark.skyledger.rowsPerTask", rows)
    try:
        yield
    finally:
        spark.conf.unset("spark.skyledger.rowsPerTask")


def generate_regular_readings(
    spark: SparkSession, stations: int, rows_per_station: int, minutes: int = 30
) -> DataFrame:
    """Generate synthetic temperature readings for each station, ``minutes`` apart, starting on 1 February 2024."""
    return spark.range(stations * rows_per_station).selectExpr(
        "id AS measurement_id",
        # Avoid literals, which Spark would constant-fold out of join and window keys.
        "IF(id >= 0, 1L, NULL) AS network_id",
        f"TIMESTAMP_NTZ'2024-02-01' + INTERVAL {minutes} MINUTES * (id % {rows_per_station}) AS observed_at",
        f"concat('S', id DIV {rows_per_station}) AS station_id",
        "IF(id >= 0, 'temperature', NULL) AS parameter",
        "20 + pmod(hash(id), 100) / 10 AS value",
        "'deg C' AS units",
    )


def max_rows_per_task(rows: DataFrame) -> int:
    """Return the maximum number of rows output by any task in the final stage."""
    partition_ids = rows.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


def iter_executed_plan_nodes(rows: DataFrame) -> Iterator:
    """Run the query and yield the nodes of its executed physical plan."""
    rows.collect()
    stack = [rows._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack.extend(
                node.children().apply(index) for index in range(node.children().size())
            )
            yield node


def measure_shuffle_bytes(rows: DataFrame) -> int:
    exchanges = (
        node for node in iter_executed_plan_nodes(rows) if node.nodeName() == "Exchange"
    )
    return sum(
        node.metrics().apply("shuffleBytesWritten").value() for node in exchanges
    )
