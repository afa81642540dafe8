"""Deterministic k-means whose result does not depend on how the input is partitioned.

MLlib's initialisation depends on partitioning and runs only once. This implementation picks the best of several runs,
using row hashes as the source of randomness. All runs share each pass over the data, and only centres and per-cluster
statistics are collected to the driver.
"""

from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.runtime import checkpoint

_N_INIT = 25
# A run has converged once an iteration reduces its sum of squared distances by less than this fraction.
_MIN_GAIN = 1e-3


@dataclass(frozen=True)
class _Clustering:
    """Result of assigning points to ``centres``: cluster ``means`` and the within-cluster sum of squares, ``cost``."""

    centres: np.ndarray
    means: np.ndarray
    cost: float


def vectors_literal(vectors: np.ndarray) -> str:
    sql_type = "array<" * vectors.ndim + "double" + ">" * vectors.ndim
    return f"from_json('{vectors.tolist()}', '{sql_type}')"


def squared_distance(a: str, b: str, n_dims: int) -> str:
    """Build SQL for the squared Euclidean distance between two arrays.

    The sum is unrolled because Spark generates code for arithmetic but interprets higher-order array functions.
    """
    return f"({' + '.join(f'pow({a}[{index}] - {b}[{index}], 2)' for index in range(n_dims))})"


def fit_kmeans(
    df: DataFrame, features_col: str, n_dims: int, n_clusters: int
) -> tuple[Column, np.ndarray]:
    """Fit k-means on an array column and return a cluster label expression and the cluster means.

    No cluster is empty. Fewer than ``n_clusters`` are returned only if there are fewer distinct points.
    """
    points = checkpoint(
        df.groupBy(F.col(features_col).alias("point")).agg(F.count("*").alias("copies"))
    )
    active_runs = dict(enumerate(_init_centres(points, n_dims, n_clusters)))
    results = {}
    if not active_runs[0].size:
        return F.lit(0), np.empty((0, n_dims))
    while active_runs:
        stats = _compute_cluster_stats(points, np.array([*active_runs.values()]))
        for (run_id, centres), (sizes, sse, shifts) in zip(
            list(active_runs.items()), stats
        ):
            del active_runs[run_id]
            if len(sizes) == len(centres):
                gain = sizes @ (shifts**2).sum(axis=1)
                results[run_id] = _Clustering(
                    centres, centres + shifts, sse.sum() - gain
                )
                if gain > _MIN_GAIN * sse.sum() and (centres + shifts != centres).any():
                    active_runs[run_id] = centres + shifts
    # Compare costs with a tolerance so that floating-point error from summation order cannot break ties.
    min_cost = min(result.cost for result in results.values())
    best = next(
        result
        for _, result in sorted(results.items())
        if result.cost <= min_cost + 1e-9 * abs(min_cost)
    )
    distance_lambda = f"(centre, k) -> struct({squared_distance(features_col, 'centre', n_dims)} AS distance, k AS cluster)"
    return (
        F.expr(
            f"array_min(transform({vectors_literal(best.centres)}, {distance_lambda})).cluster"
        ),
        best.means,
    )


def _with_distances(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Explode each point into one row per run (``seeding``), with squared ``distances`` to that run's ``centres``."""
    _, n_clusters, n_dims = centres.shape
    distances = ", ".join(
        squared_distance("point", f"centres[{k}]", n_dims) for k in range(n_clusters)
    )
    exploded = points.selectExpr(
        "*", f"posexplode({vectors_literal(centres)}) AS (seeding, centres)"
    )
    return exploded.selectExpr(
        "*", f"CAST(array({distances}) AS ARRAY<DOUBLE>) AS distances"
    )


def _init_centres(points: DataFrame, n_dims: int, n_clusters: int) -> np.ndarray:
    """Initialise centres with k-means++, weighting each point by its squared distance to the nearest chosen centre.

    Weighted sampling is done by picking the point with the smallest exponential variate divided by its weight.
    """
    centres = np.empty((_N_INIT, 0, n_dims))
    for k in range(n_clusters):
        variate = f"-ln((shiftrightunsigned(xxhash64(point, seeding, {k}), 11) + 1) / pow(2, 53))"
        sample_key = (
            f"try_divide({variate}, copies * coalesce(array_min(distances), 1D))"
        )
        samples = (
            _with_distances(points, centres)
            .groupBy("seeding")
            .agg(F.expr(f"min_by(point, {sample_key}) AS point"))
        )
        new_centres = [[row.point] for row in sorted(samples.collect()) if row.point]
        if len(new_centres) < _N_INIT:
            break
        centres = np.hstack([centres, new_centres])
    return centres


def _compute_cluster_stats(
    points: DataFrame, centres: np.ndarray
) -> list[list[np.ndarray]]:
    """Return the sizes, sums of squared distances and centre shifts of each run's non-empty clusters."""
    shifts = (
        f"sum(copies * (point[{i}] - centres[cluster][{i}])) / sum(copies)"
        for i in range(centres.shape[2])
    )
    stats = (
        _with_distances(points, centres)
        .selectExpr(
            "*",
            "CAST(array_position(distances, array_min(distances)) - 1 AS INT) AS cluster",
        )
        .groupBy("seeding", "cluster")
        .agg(
            F.sum("copies"),
            F.expr("sum(copies * distances[cluster])"),
            F.array(*map(F.expr, shifts)).alias("shift"),
        )
    )
    stats_by_run = groupby(sorted(stats.collect()), lambda row: row.seeding)
    return [[np.array(values) for values in zip(*rows)][2:] for _, rows in stats_by_run]
