"""Diurnal temperature patterns: seasonal decomposition, station clustering and PCA of daily curves."""

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.climate import hourly_temperatures
from skyledger.functions.sql import over
from skyledger.functions.weather import zero_if_tiny
from skyledger.models.kmeans import fit_kmeans, squared_distance, vectors_literal
from skyledger.operators.series import STATION_KEY
from skyledger.runtime import checkpoint
from skyledger.sources.table import TableSpec
from skyledger.sources.warehouse import Warehouse

CLUSTER_CENTRES = TableSpec(
    "cluster_centres",
    "cluster int NOT NULL, centre array<double> NOT NULL",
    key=("cluster",),
)
_MODES_SCHEMA = "component int, hour_of_day int, loading double, variance_share double, mean_temperature double, curves bigint"


def decompose_temperatures(measurements: DataFrame, min_hours: int = 20) -> DataFrame:
    """Decompose each station's hourly means into a ``trend``, a zero-sum ``daily_cycle`` and a ``remainder``.

    The trend is a centred 24-hour moving average with half weight on both endpoints, and requires data for
    ``min_hours`` of those 25 hours. All windows share one shuffle, with at most one row per station and hour.
    """

    def rolling_agg(agg_func: str, hours: int) -> str:
        frame = f"RANGE BETWEEN INTERVAL {hours} HOURS PRECEDING AND INTERVAL {hours} HOURS FOLLOWING"
        return f"{agg_func}(temperature) {over(*STATION_KEY, order='hour_start', frame=frame)}"

    moving_avg = f"({rolling_agg('sum', 12)} + {rolling_agg('sum', 11)}) / ({rolling_agg('count', 12)} + {rolling_agg('count', 11)})"
    hour_window = over(*STATION_KEY, "hour(hour_start)")
    station_window = over(*STATION_KEY)
    output_exprs = {name: name for name in ("temperature", "trend", "daily_cycle")}
    output_exprs["remainder"] = "temperature - trend - daily_cycle"
    return (
        hourly_temperatures(measurements)
        .selectExpr(
            "*",
            f"IF({rolling_agg('count', 12)} >= {min_hours}, {moving_avg}, NULL) AS trend",
        )
        .selectExpr(
            "*",
            f"avg(temperature - trend) {hour_window} AS effect",
            f"count(*) {hour_window} AS days",
        )
        .selectExpr("*", "IF(effect IS NULL, NULL, 1 / days) AS share")
        .selectExpr(
            "*",
            f"effect - sum(effect * share) {station_window} / sum(share) {station_window} AS daily_cycle",
        )
        .select(
            *STATION_KEY,
            "hour_start",
            *(zero_if_tiny(expr).alias(name) for name, expr in output_exprs.items()),
        )
    )


def _complete_daily_curves(hourly: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's mean temperatures by hour of day as ``curve``, dropping groups without all 24 hours.

    Means are rounded so that floating-point error from summation order does not make identical curves compare unequal.
    """
    hour_exprs = (
        f"round(avg(IF(hour_of_day = {hour}, temperature, NULL)), 10)"
        for hour in range(24)
    )
    grouped = hourly.selectExpr("*", "hour(hour_start) AS hour_of_day").groupBy(
        *group_cols
    )
    return grouped.agg(F.expr(f"array({', '.join(hour_exprs)}) AS curve")).filter(
        "size(array_compact(curve)) = 24"
    )


def microclimate_clusters(
    warehouse: Warehouse, measurements: DataFrame, n_clusters: int = 4
) -> DataFrame:
    """Cluster stations across all networks by their mean daily curve, and store the cluster centres."""
    profiles = checkpoint(
        _complete_daily_curves(hourly_temperatures(measurements), *STATION_KEY)
    )
    cluster_col, centres = fit_kmeans(profiles, "curve", 24, n_clusters)
    centres_sql = vectors_literal(centres)
    warehouse[CLUSTER_CENTRES].replace_days(
        warehouse.spark.sql(f"SELECT posexplode({centres_sql}) AS (cluster, centre)")
    )
    labelled = profiles.withColumn("cluster", cluster_col).selectExpr(
        "*", f"get({centres_sql}, cluster) AS centre"
    )
    return labelled.selectExpr(
        *STATION_KEY,
        "aggregate(curve, 0D, (total, hour) -> total + hour) / 24 AS profile_mean",
        "array_max(curve) - array_min(curve) AS profile_range",
        "cluster",
        f"sqrt({squared_distance('curve', 'centre', 24)}) AS centre_distance",
    )


def daily_temperature_modes(
    measurements: DataFrame, n_components: int = 3
) -> DataFrame:
    """Return the leading principal components of all complete station-day curves.

    The result is empty unless there are more than ``n_components`` distinct curves.
    """
    hourly = hourly_temperatures(measurements).selectExpr(
        "*", "CAST(hour_start AS DATE) AS day"
    )
    curves = checkpoint(
        _complete_daily_curves(hourly, *STATION_KEY, "day").select("curve")
    )
    rows = []
    if len(curves.distinct().take(n_components + 1)) > n_components:
        count, *means = curves.selectExpr(
            "count(*)", *(f"avg(curve[{hour}])" for hour in range(24))
        ).first()
        model = PCA(k=n_components, inputCol="curve").fit(
            curves.select(array_to_vector("curve").alias("curve"))
        )
        for component, (loadings, variance_share) in enumerate(
            zip(model.pc.toArray().T, model.explainedVariance), start=1
        ):
            oriented = loadings * np.sign(loadings[np.abs(loadings).argmax()])
            rows += [
                (
                    component,
                    hour,
                    float(oriented[hour]),
                    float(variance_share),
                    means[hour],
                    count,
                )
                for hour in range(24)
            ]
    return measurements.sparkSession.createDataFrame(rows, _MODES_SCHEMA)
