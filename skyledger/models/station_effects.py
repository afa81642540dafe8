"""Station mean temperatures adjusted for differences in time coverage.

Hourly means are fitted by least squares with a two-way fixed effects model: a station offset plus an hour effect.
Eliminating the hour effects leaves one linear equation per station. All connected components are solved together by
the conjugate gradient method, with one pass over the station-hours per iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.climate import hourly_temperatures
from skyledger.functions.sql import over
from skyledger.operators.components import assign_node_ids, with_components
from skyledger.operators.series import NETWORK_HOUR, STATION_KEY
from skyledger.runtime import checkpoint, checkpoint_and_count

_NETWORK_HOUR_WINDOW = over(*NETWORK_HOUR)
_NOT_CONVERGED = "abs(residual) / hours_observed > 1e-12"


def adjusted_station_means(measurements: DataFrame) -> DataFrame:
    """Estimate each station's mean as if it had reported in every hour covered by its connected component."""
    hourly = checkpoint(hourly_temperatures(measurements))
    means = hourly.groupBy(*STATION_KEY).agg(
        F.expr("count(*) AS hours_observed"), F.expr("avg(temperature) AS raw_mean")
    )
    nodes = assign_node_ids(means, *STATION_KEY)
    station_hours = checkpoint(
        hourly.join(nodes, STATION_KEY).select("node", *NETWORK_HOUR, "temperature")
    )
    edges = station_hours.selectExpr(
        "node", f"min(node) {_NETWORK_HOUR_WINDOW} AS companion"
    ).distinct()
    stations = _solve_offsets(with_components(nodes, edges), station_hours)
    mean_hour_effects = (
        station_hours.join(stations.select("node", "component", "offset"), "node")
        .groupBy("component", "hour_start")
        .agg(F.expr("avg(temperature - offset) AS level"))
        .groupBy("component")
        .agg(F.expr("avg(level) AS mean_level"))
    )
    fitted = stations.join(mean_hour_effects, "component")
    return fitted.selectExpr(
        *STATION_KEY,
        "hours_observed",
        "raw_mean",
        "offset + mean_level AS adjusted_mean",
    )


def _sum_hourly_deviations(
    station_hours: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Sum each station's deviations from the network's hourly mean. This is the system's matrix-vector product."""
    deviations = station_hours.selectExpr(
        "node", f"{value_col} - avg({value_col}) {_NETWORK_HOUR_WINDOW} AS departure"
    )
    return deviations.groupBy("node").agg(F.expr(f"sum(departure) AS {output_col}"))


def _solve_offsets(stations: DataFrame, station_hours: DataFrame) -> DataFrame:
    """Add each station's ``offset``, running preconditioned conjugate gradient iterations until convergence.

    The preconditioner is each station's observed hour count. The Chronopoulos and Gear (1989) variant needs only one
    aggregation per component in each iteration, and therefore only one checkpoint.
    """
    initial_cols = dict.fromkeys(
        ["offset", "direction", "pull", "size", "curvature"], F.lit(0.0)
    )
    state = stations.join(
        _sum_hourly_deviations(station_hours, "temperature", "residual"), "node"
    ).withColumns(initial_cols)
    while True:
        state, n_unconverged = checkpoint_and_count(state, F.expr(_NOT_CONVERGED))
        if not n_unconverged:
            return state
        preconditioned = state.selectExpr("node", "residual / hours_observed AS guess")
        with_matvec = state.join(
            _sum_hourly_deviations(
                station_hours.join(preconditioned, "node"), "guess", "guess_pull"
            ),
            "node",
        )
        coefficients = (
            with_matvec.groupBy("component")
            .agg(
                F.expr(f"bool_or({_NOT_CONVERGED}) AS moving"),
                F.expr("sum(residual * residual / hours_observed) AS size"),
                F.expr(
                    "sum(residual * guess_pull / hours_observed) AS guess_curvature"
                ),
                F.expr("max(size) AS old_size"),
                F.expr("max(curvature) AS old_curvature"),
            )
            .selectExpr("*", "IF(moving AND old_size > 0, size / old_size, 0D) AS turn")
            .selectExpr(
                "*", "guess_curvature - turn * turn * old_curvature AS curvature"
            )
            .selectExpr(
                "component",
                "size",
                "curvature",
                "turn",
                "IF(moving, size / curvature, 0D) AS step",
            )
        )
        direction_updates = {
            "direction": "residual / hours_observed + turn * direction",
            "pull": "guess_pull + turn * pull",
        }
        solution_updates = {
            "offset": "offset + step * direction",
            "residual": "residual - step * pull",
        }
        state = (
            with_matvec.drop("size", "curvature")
            .join(coefficients, "component")
            .withColumns(
                {name: F.expr(expr) for name, expr in direction_updates.items()}
            )
            .withColumns(
                {name: F.expr(expr) for name, expr in solution_updates.items()}
            )
            .select(*state.columns)
        )
