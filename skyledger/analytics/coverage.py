"""Daily and weekly counts of reporting stations, built from a compact summary per parameter and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.quality import daily_sensor_counts
from skyledger.functions.sql import over
from skyledger.sources.table import TableSpec

# 2^14 registers take 8 KB and give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14

COVERAGE_SUMMARIES = TableSpec(
    "coverage_summaries",
    """parameter string NOT NULL, observed_on date NOT NULL, readings bigint NOT NULL, stations_day bigint NOT NULL,
    station_hours_day bigint NOT NULL, station_sketch binary NOT NULL""",
    key=("parameter", "observed_on"),
)


def summarise_coverage(measurements: DataFrame) -> DataFrame:
    """Compute exact daily counts across all networks, plus a HyperLogLog station sketch for merging across days."""
    return (
        daily_sensor_counts(measurements)
        .filter("usable_readings > 0")
        .groupBy("parameter", "observed_on")
        .agg(
            F.expr("sum(usable_readings) AS readings"),
            F.expr("count(*) AS stations_day"),
            F.expr("sum(hours_covered) AS station_hours_day"),
            F.expr(
                f"hll_sketch_agg(xxhash64(network_id, station_id), {_HLL_LG_CONFIG_K}) AS station_sketch"
            ),
        )
    )


def reporting_coverage(summaries: DataFrame) -> DataFrame:
    """Return the daily counts with an approximate distinct station count over a trailing seven-day window."""
    week_window = over(
        "parameter",
        order="unix_date(observed_on)",
        frame="RANGE BETWEEN 6 PRECEDING AND CURRENT ROW",
    )
    weekly_station_count = F.expr(
        f"hll_sketch_estimate(hll_union_agg(station_sketch) {week_window})"
    )
    return summaries.withColumn("stations_week", weekly_station_count).drop(
        "station_sketch"
    )
