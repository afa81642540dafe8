"""Impute missing station temperatures from the other stations in the same network."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.climate import hourly_temperatures
from skyledger.functions.clock import to_date, timestamp_literal
from skyledger.functions.sql import over
from skyledger.models.linear import record_score
from skyledger.operators.series import NETWORK_HOUR, STATION_KEY, join_station_days
from skyledger.runtime import checkpoint, run_concurrently
from skyledger.sources.table import TableSpec
from skyledger.sources.warehouse import Warehouse

# Weight of the prior, in days, that shrinks each hour-of-day offset towards the station's overall offset.
_PRIOR_DAYS = 2

FILLED_TEMPERATURES = TableSpec(
    "filled_temperatures",
    """network_id bigint NOT NULL, station_id string NOT NULL, hour_start timestamp_ntz NOT NULL,
    temperature double NOT NULL, filled boolean NOT NULL""",
    key=(*STATION_KEY, "hour_start"),
    dated_by="hour_start",
)
_OFFSET_EXPR = "coalesce(by_hour[hour(hour_start)], overall, 0D)"


def _compute_offsets(deviations: DataFrame) -> DataFrame:
    station_window = over(*STATION_KEY)
    return (
        deviations.groupBy(*STATION_KEY, F.expr("hour(hour_start) AS hour_of_day"))
        .agg(F.expr("sum(departure) AS total"), F.expr("count(*) AS days"))
        .selectExpr(
            "*", f"sum(total) {station_window} / sum(days) {station_window} AS overall"
        )
        .selectExpr(
            "*", f"(total + {_PRIOR_DAYS} * overall) / (days + {_PRIOR_DAYS}) AS shrunk"
        )
        .groupBy(*STATION_KEY, "overall")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(hour_of_day, shrunk))) AS by_hour"
            )
        )
    )


def fit_offsets(hourly: DataFrame) -> DataFrame:
    """Estimate each station's temperature offset from its network baseline, ``overall`` and ``by_hour`` of day.

    The first pass uses the mean of the reporting stations as the baseline. The second pass corrects that baseline for
    which stations were reporting.
    """

    def compute_deviations(df: DataFrame, adjusted_expr: str) -> DataFrame:
        hour_window = over(*NETWORK_HOUR)
        deviation_expr = f"IF(count(*) {hour_window} > 1, temperature - avg(levelled) {hour_window}, NULL) AS departure"
        projected = df.selectExpr(
            *STATION_KEY, "hour_start", "temperature", f"{adjusted_expr} AS levelled"
        )
        return projected.selectExpr(*STATION_KEY, "hour_start", deviation_expr).dropna()

    initial_offsets = (
        compute_deviations(hourly, "temperature")
        .groupBy(*STATION_KEY)
        .agg(F.expr("avg(departure) AS rough"))
    )
    return _compute_offsets(
        compute_deviations(
            hourly.join(initial_offsets, STATION_KEY), "temperature - rough"
        )
    )


def estimate_temperatures(hourly: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return ``actual``, ``others_mean`` and a leave-one-out ``estimate`` for each station and network hour.

    Subtracting each station's own contribution from the network totals avoids a pairwise self-join of stations.
    """
    stations = checkpoint(
        hourly.select(*STATION_KEY).distinct().join(offsets, STATION_KEY, "left")
    )
    network_totals = checkpoint(
        hourly.join(stations, STATION_KEY)
        .groupBy(*NETWORK_HOUR, to_date("hour_start").alias("day"))
        .agg(
            F.expr("count(*) AS present"),
            F.expr("sum(temperature) AS total"),
            F.expr(f"sum({_OFFSET_EXPR}) AS total_offset"),
        )
    )
    return (
        join_station_days(stations, network_totals, "day")
        .selectExpr("* EXCEPT (by_hour, overall)", f"{_OFFSET_EXPR} AS own_offset")
        .join(
            hourly.withColumnRenamed("temperature", "actual"),
            [*STATION_KEY, "hour_start"],
            "left",
        )
        .selectExpr("*", "present - nvl2(actual, 1, 0) AS others")
        .selectExpr(
            "*", "try_divide(total - coalesce(actual, 0), others) AS others_mean"
        )
        .selectExpr(
            "*",
            "own_offset - try_divide(total_offset - nvl2(actual, own_offset, 0), others) AS warmer_by",
        )
        .selectExpr(
            *STATION_KEY,
            "hour_start",
            "actual",
            "others_mean",
            "others_mean + warmer_by AS estimate",
        )
    )


def fill_gaps(
    warehouse: Warehouse, measurements: DataFrame, split_date: date
) -> DataFrame:
    """Fill gaps in the hourly series using offsets fitted before ``split_date``, and store the result.

    Returns estimates for the gaps and for all hours from ``split_date`` on, a holdout set whose error is recorded.
    """
    hourly = checkpoint(hourly_temperatures(measurements))
    is_train = F.col("hour_start") < timestamp_literal(split_date)
    station_hours = checkpoint(
        estimate_temperatures(hourly, fit_offsets(hourly.filter(is_train)))
    )
    filled = station_hours.selectExpr(
        "*", "coalesce(actual, estimate) AS temperature", "actual IS NULL AS filled"
    )
    estimated = station_hours.filter("estimate IS NOT NULL").filter(
        F.col("actual").isNull() | ~is_train
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[FILLED_TEMPERATURES].replace_days(filled),
        lambda: record_score(
            warehouse,
            "gap_filling",
            estimated,
            "mean_absolute_error",
            "actual",
            "estimate",
            "others_mean",
        ),
    )
    return estimated
