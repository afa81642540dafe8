"""Pairwise temperature correlation between stations.

Each network's full correlation matrix is computed in tiles. Stations are hash-partitioned into blocks and time is
split into periods. A tile holds two blocks' series for one period, so its size is independent of the network's size,
and hourly rows are never materialized per station pair.
"""

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.climate import hourly_temperatures
from skyledger.functions import geo
from skyledger.functions.clock import floor_time
from skyledger.functions.sql import over
from skyledger.operators.series import STATION_KEY
from skyledger.operators.spatial import select_valid_locations
from skyledger.runtime import checkpoint, repartition_by_key

BLOCK_STATIONS = 64
PERIOD = timedelta(days=180)

_TILE_KEY = ["network_id", "period", "low_block", "high_block"]
_PAIR_KEY = ["network_id", "station_a", "station_b"]
# Per-pair statistics for a tile. ``aa``, ``bb`` and ``ab`` are sums of products of deviations from the two means.
_MOMENT_COLUMNS = [
    "hours",
    "apart",
    "ab",
    "mean_a",
    "low_a",
    "high_a",
    "aa",
    "mean_b",
    "low_b",
    "high_b",
    "bb",
]


def station_pair_correlation(
    measurements: DataFrame,
    stations: DataFrame,
    min_hours: int = 48,
    block_stations: int = BLOCK_STATIONS,
    period: timedelta = PERIOD,
) -> DataFrame:
    """Return the correlation, mean absolute difference and distance for each station pair in a network.

    Temperatures are compared as hourly means, over the hours in which both stations reported.
    """

    def select_sites(side: str) -> DataFrame:
        return select_valid_locations(
            stations, f"station_id AS station_{side}", into=f"site_{side}"
        )

    schema = "network_id bigint, station_a string, station_b string, " + ", ".join(
        f"{name} double" for name in _MOMENT_COLUMNS
    )
    tiles = repartition_by_key(
        _build_tiles(hourly_temperatures(measurements), block_stations, period),
        *_TILE_KEY,
    )
    pairs = _merge_period_moments(
        tiles.groupBy(*_TILE_KEY).applyInPandas(_compute_tile_moments, schema)
    )
    return (
        pairs.where(f"shared_hours >= {min_hours}")
        .join(select_sites("a"), ["network_id", "station_a"], "left")
        .join(select_sites("b"), ["network_id", "station_b"], "left")
        .select(
            *pairs.columns, geo.distance_km("site_a", "site_b").alias("distance_km")
        )
    )


def _build_tiles(
    hourly: DataFrame, block_stations: int, period: timedelta
) -> DataFrame:
    """Collect hourly means into one row of arrays per station and period, replicated to each tile of its block."""
    series = checkpoint(
        hourly.withColumn("period", floor_time("hour_start", period))
        .groupBy(*STATION_KEY, "period")
        .agg(
            F.expr(
                "collect_list(struct((hour_start - period) DIV INTERVAL 1 HOUR AS hour, temperature)) AS means"
            )
        )
        .select(*STATION_KEY, "period", "means.hour", "means.temperature")
    )
    block_counts = series.groupBy("network_id", "period").agg(
        F.expr(f"ceil(count(*) / {block_stations}) AS blocks")
    )
    return (
        series.join(block_counts, ["network_id", "period"])
        .selectExpr(
            "*",
            "pmod(xxhash64(station_id), blocks) AS block",
            "explode(sequence(0L, blocks - 1)) AS other",
        )
        .selectExpr(
            "*",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
        )
    )


def _compute_tile_moments(tile: pd.DataFrame) -> pd.DataFrame:
    """Compute moments for pairs with one station in each of the tile's blocks and at least one shared hour."""
    tile = tile.sort_values("station_id")
    station_ids, blocks, other_blocks = (
        tile[column].to_numpy() for column in ("station_id", "block", "other")
    )
    hours = np.unique(np.concatenate(tile["hour"].to_numpy()))
    means = np.full((len(tile), len(hours)), np.nan)
    for row, station_hours, temperatures in zip(
        means, tile["hour"], tile["temperature"]
    ):
        row[np.searchsorted(hours, station_hours)] = temperatures

    has_reading = (~np.isnan(means)).astype(np.float32)
    pair_mask = np.triu(
        (other_blocks[:, None] == blocks) & (has_reading @ has_reading.T > 0), k=1
    )
    moments = np.vstack(
        [
            _compute_moments(series, means[row_mask])
            for series, row_mask in zip(means, pair_mask)
        ]
    )
    idx_a, idx_b = np.nonzero(pair_mask)
    key_columns = {
        "network_id": tile["network_id"].iloc[0],
        "station_a": station_ids[idx_a],
        "station_b": station_ids[idx_b],
    }
    return pd.DataFrame(moments, columns=_MOMENT_COLUMNS).assign(**key_columns)


def _compute_moments(base_series: np.ndarray, other_series: np.ndarray) -> np.ndarray:
    """Compute ``_MOMENT_COLUMNS`` for one series against each of the others, skipping hours where either is NaN."""
    abs_diff = np.abs(base_series - other_series)
    reduce_kwargs = {"axis": 1, "where": ~np.isnan(abs_diff)}
    deviations, series_stats = [], []
    for series in (np.broadcast_to(base_series, other_series.shape), other_series):
        mean = series.mean(**reduce_kwargs)
        deviations.append(series - mean[:, None])
        extremes = series.min(**reduce_kwargs, initial=np.inf), series.max(
            **reduce_kwargs, initial=-np.inf
        )
        series_stats += [
            mean,
            *extremes,
            np.square(deviations[-1]).sum(**reduce_kwargs),
        ]
    pair_stats = (
        reduce_kwargs["where"].sum(axis=1),
        abs_diff.sum(**reduce_kwargs),
        np.multiply(*deviations).sum(**reduce_kwargs),
    )
    return np.column_stack([*pair_stats, *series_stats])


def _merge_period_moments(moments: DataFrame) -> DataFrame:
    """Merge each pair's moments across periods by adding the within-period and between-period sums of products."""

    def mean_shift_expr(side: str) -> str:
        return f"mean_{side} - sum(hours * mean_{side}) {over(*_PAIR_KEY)} / sum(hours) {over(*_PAIR_KEY)} AS shift_{side}"

    def pooled_sum_expr(x: str, y: str) -> str:
        return f"sum({x}{y} + hours * shift_{x} * shift_{y})"

    has_variance = "least(max(high_a) - min(low_a), max(high_b) - min(low_b)) >= 1e-6"
    correlation = f"try_divide({pooled_sum_expr('a', 'b')}, sqrt({pooled_sum_expr('a', 'a')} * {pooled_sum_expr('b', 'b')}))"
    return (
        moments.selectExpr("*", mean_shift_expr("a"), mean_shift_expr("b"))
        .groupBy(*_PAIR_KEY)
        .agg(
            F.expr("CAST(sum(hours) AS BIGINT) AS shared_hours"),
            F.expr(f"IF({has_variance}, {correlation}, NULL) AS correlation"),
            F.expr("sum(apart) / sum(hours) AS mean_abs_difference"),
        )
    )
