"""Retention: downsample expired readings to daily summaries."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import tables
from skyledger.functions.clock import DAY, DateRange, to_date
from skyledger.functions.weather import in_range
from skyledger.operators.series import SENSOR_KEY
from skyledger.runtime import materialize_lookup
from skyledger.sources.table import TableSpec
from skyledger.sources.warehouse import Warehouse

_SENSOR_DAY = [*SENSOR_KEY, "observed_on"]
DAILY_SUMMARIES = TableSpec(
    "daily_summaries",
    """network_id bigint NOT NULL, station_id string NOT NULL, parameter string NOT NULL, observed_on date NOT NULL,
    slice bigint NOT NULL, source_rows bigint NOT NULL, usable_rows bigint NOT NULL, usable_sum double,
    microseconds array<bigint> NOT NULL""",
    key=(*_SENSOR_DAY, "slice"),
    dated_by="observed_on",
)
_TOTALS = ("source_rows", "usable_rows", "usable_sum")
_MICROSECOND_OF_DAY = """(hour(observed_at) * 60 + minute(observed_at)) * 60000000L
    + CAST(extract(SECOND FROM observed_at) * 1000000 AS BIGINT)"""


def apply_retention(
    warehouse: Warehouse, cutoff: date, readings_per_slice: int = 100_000
) -> None:
    """Aggregate measurements before ``cutoff`` into daily summaries, and only then clear their partitions.

    Each summary records the exact times of its readings, as ``microseconds`` of the day, for deduplication. This
    prevents double counting after an interrupted run, even one that left a day partially deleted, or after a
    transform rewrites an expired day's facts. Late-arriving readings with new timestamps are added by the next run.

    A sensor-day with more than ``readings_per_slice`` readings is split by hash into several rows with additive totals.
    """
    readings = warehouse[tables.WEATHER_MEASUREMENTS]
    summaries = warehouse[DAILY_SUMMARIES]
    key_cols = list(DAILY_SUMMARIES.key)
    if expired_days := readings.days_of(
        readings.read({day for day in readings.days() if day < cutoff})
    ):
        existing = summaries.read(expired_days)
        expired = readings.read(expired_days).withColumn(
            "observed_on", to_date("observed_at")
        )
        counted_times = existing.select(
            *_SENSOR_DAY, F.explode("microseconds").alias("microsecond")
        )
        row_counts = existing.select(*_SENSOR_DAY, "source_rows").union(
            expired.select(*_SENSOR_DAY, F.lit(1))
        )
        slice_counts = row_counts.groupBy(*_SENSOR_DAY).agg(
            F.ceil(F.sum("source_rows") / readings_per_slice).alias("slices")
        )
        new_summaries = (
            expired.withColumn("microsecond", F.expr(_MICROSECOND_OF_DAY))
            .join(
                counted_times.hint("merge"), [*_SENSOR_DAY, "microsecond"], "left_anti"
            )
            .join(
                materialize_lookup(slice_counts.filter("slices > 1")),
                _SENSOR_DAY,
                "left",
            )
            .withColumn(
                "slice", F.expr("pmod(xxhash64(microsecond), coalesce(slices, 1))")
            )
            .groupBy(*key_cols)
            .agg(
                F.count("*").alias("source_rows"),
                F.count_if(in_range()).alias("usable_rows"),
                F.sum(F.when(in_range(), F.col("value"))).alias("usable_sum"),
                F.collect_set("microsecond").alias("microseconds"),
            )
        )
        merged_times = F.sort_array(F.flatten(F.collect_list("microseconds"))).alias(
            "microseconds"
        )
        combined = (
            new_summaries.unionByName(existing)
            .groupBy(*key_cols)
            .agg(*(F.sum(n).alias(n) for n in _TOTALS), merged_times)
        )
        summaries.overwrite(combined)
        readings.clear_days(expired_days)


def get_expired_days(warehouse: Warehouse) -> set[date]:
    """Return the days whose readings have been downsampled to daily summaries."""
    return set(warehouse[DAILY_SUMMARIES].days())


def read_retained_history(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Return the full history at its retained ``grain``: daily rows before ``cutoff``, single readings from then on.

    The daily value is the sum for rainfall, null for wind direction and the mean otherwise.
    """
    daily_values = (
        warehouse[DAILY_SUMMARIES]
        .read(DateRange(end=cutoff - DAY))
        .groupBy(*_SENSOR_DAY)
        .agg(*(F.sum(name).alias(name) for name in _TOTALS))
        .selectExpr(
            *SENSOR_KEY,
            "CAST(observed_on AS TIMESTAMP_NTZ) AS period_start",
            "'day' AS grain",
            "source_rows",
            "usable_rows",
            """CASE parameter WHEN 'rainfall' THEN usable_sum WHEN 'wind-direction' THEN NULL
                ELSE try_divide(usable_sum, usable_rows) END AS value""",
        )
    )
    recent = warehouse[tables.WEATHER_MEASUREMENTS].read(DateRange(start=cutoff))
    return daily_values.union(
        recent.select(
            *SENSOR_KEY,
            "observed_at",
            F.lit("reading"),
            F.lit(1),
            in_range().cast("bigint"),
            "value",
        )
    )
