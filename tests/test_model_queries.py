"""Test sketch, graph and model queries against brute-force results where exact answers exist, else on held-out data."""

import math
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from skyledger import tables
from skyledger.models.daily_cycle import CLUSTER_CENTRES
from skyledger.models.gap_filling import FILLED_TEMPERATURES
from skyledger.models.linear import MODEL_SCORES, MODEL_WEIGHTS
from skyledger.queries import models, upkeep, weather
from skyledger.sources.warehouse import Warehouse
from tests.support.plain_geometry import (
    find_connected_components,
    distance_km,
    has_valid_coordinates,
)
from tests.support.plain_statistics import (
    compute_adjusted_means,
    compute_best_kmeans_cost,
)
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_rows,
    write_snapshot,
)

STATION_KEY = ["network_id", "station_id"]
SPLIT = datetime(2024, 2, 22)
HOUR = timedelta(hours=1)
UPPER_BOUNDS = {
    "temperature": 50,
    "rainfall": 200,
    "humidity": 100,
    "wind-speed": 150,
    "wind-direction": 360,
}


def load_valid_readings(data_dir: str) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir}/measurements.parquet")
    pdf = pdf[
        pdf.value.between(
            -10 * (pdf.parameter == "temperature"),
            pdf.parameter.map(UPPER_BOUNDS).fillna(1000),
        )
    ]
    return pdf.assign(hour=pdf.observed_at.dt.floor("h"), day=pdf.observed_at.dt.date)


def aggregate_hourly(
    data_dir: str, parameter: str = "temperature", agg_func: str = "mean"
) -> dict[tuple, float]:
    values = (
        load_valid_readings(data_dir)
        .query("parameter == @parameter")
        .groupby([*STATION_KEY, "hour"])
        .value.agg(agg_func)
    )
    return {
        (network, station, hour.to_pydatetime()): value
        for (network, station, hour), value in values.items()
    }


def find_stations_within(data_dir: str, radius_km: float) -> dict[tuple, list[str]]:
    locations = {
        row[:2]: row[3:5]
        for row in read_rows(data_dir, "stations")
        if has_valid_coordinates(row[3:5])
    }
    return {
        a: [
            b[1]
            for b in locations
            if a[0] == b[0] and distance_km(locations[a], locations[b]) <= radius_km
        ]
        for a in locations
    }


def compute_complete_diurnal_profiles(
    data_dir: str, per_day: bool
) -> dict[tuple, np.ndarray]:
    hourly_means = defaultdict(lambda: defaultdict(list))
    for (network, station, hour), mean in aggregate_hourly(data_dir).items():
        hourly_means[(network, station, hour.date())[: 2 + per_day]][hour.hour].append(
            mean
        )
    return {
        key: np.array([np.mean(means[h]) for h in range(24)])
        for key, means in hourly_means.items()
        if len(means) == 24
    }


@pytest.fixture(scope="module")
def real_weather(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture
def stored(monkeypatch, warehouse) -> Warehouse:
    """Return the warehouse that the test's first query writes its tables to."""
    unused_warehouses = [warehouse]
    original_fresh = Warehouse.fresh
    monkeypatch.setattr(
        Warehouse,
        "fresh",
        lambda spark: (
            unused_warehouses.pop() if unused_warehouses else original_fresh(spark)
        ),
    )
    return warehouse


def test_station_dimension_is_persisted_with_regions(spark, snapshot, stored):
    assigned_df = weather.station_region_assignment(spark, snapshot).select(
        *STATION_KEY, "region"
    )
    assert_same_rows(
        stored[tables.STATIONS].read().select(*STATION_KEY, "region"), assigned_df
    )
    assert not assigned_df.where("region IS NOT NULL").isEmpty()


def test_approx_quantiles_are_within_rank_error(spark, snapshot):
    groups = (
        load_valid_readings(snapshot)
        .query("parameter != 'wind-direction'")
        .groupby(["network_id", "parameter"])
        .value
    )
    result = collect_rows(weather.approx_value_quantiles(spark, snapshot))
    assert_same_rows(
        [row[:3] for row in result],
        [(*key, count) for key, count in groups.size().items()],
    )
    for network, parameter, count, *estimates in result:
        values = groups.get_group((network, parameter))
        for quantile, estimate in zip((0.05, 0.5, 0.95, 0.99), estimates, strict=True):
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (quantile + 0.002) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * count - 1


def test_approx_reporting_coverage_is_close_to_exact_counts(spark, snapshot):
    daily_groups = dict(
        list(load_valid_readings(snapshot).groupby(["parameter", "day"]))
    )
    stations = {
        key: set(zip(pdf.network_id, pdf.station_id))
        for key, pdf in daily_groups.items()
    }
    exact_counts = [
        (
            *key,
            len(pdf),
            len(stations[key]),
            pdf.groupby([*STATION_KEY, "hour"]).ngroups,
        )
        for key, pdf in daily_groups.items()
    ]
    result = collect_rows(upkeep.approx_reporting_coverage(spark, snapshot))
    assert_same_rows([row[:-1] for row in result], exact_counts)
    for parameter, day, *_, estimate in result:
        weekly_stations = set().union(
            *(
                stations.get((parameter, day - timedelta(days=lag)), ())
                for lag in range(7)
            )
        )
        assert abs(estimate - len(weekly_stations)) <= max(
            2, 0.05 * len(weekly_stations)
        )


def test_microclimate_zones(spark, snapshot):
    neighbours = find_stations_within(snapshot, 10)
    means = (
        load_valid_readings(snapshot)
        .query("parameter == 'temperature'")
        .groupby(STATION_KEY)
        .value.mean()
        .to_dict()
    )
    nodes = means.keys() & neighbours.keys()
    edges = [
        (a, (a[0], b))
        for a in nodes
        for b in neighbours[a]
        if abs(means[a] - means.get((a[0], b), math.inf)) <= 1.000001
    ]
    expected = [
        (
            *node,
            means[node],
            zone[0][1],
            len(zone),
            sum(map(means.get, zone)) / len(zone),
        )
        for zone in find_connected_components(nodes, edges)
        for node in zone
    ]
    assert_same_rows(weather.microclimate_zones(spark, snapshot), expected)


def test_storm_systems(spark, snapshot):
    neighbours = find_stations_within(snapshot, 8)
    expected = []
    rain_cells = {
        (n, hour, station): mm
        for (n, station, hour), mm in aggregate_hourly(
            snapshot, "rainfall", "sum"
        ).items()
        if mm > 0
    }
    edges = [
        ((n, hour, station), other)
        for n, hour, station in rain_cells
        for other in product(
            [n], [hour, hour + HOUR], neighbours.get((n, station), [station])
        )
    ]
    for storm in find_connected_components(rain_cells, edges):
        rainfall_mm = [rain_cells[cell] for cell in storm]
        expected.append(
            (
                *storm[0],
                storm[-1][1],
                len(storm),
                len({cell[2] for cell in storm}),
                sum(rainfall_mm),
                max(rainfall_mm),
            )
        )
    assert_same_rows(weather.storm_systems(spark, snapshot), expected)


def test_adjusted_station_means(spark, snapshot):
    assert_same_rows(
        models.adjusted_station_means(spark, snapshot),
        compute_adjusted_means(aggregate_hourly(snapshot)),
    )


def test_microclimate_clusters_are_near_optimal(spark, snapshot, stored):
    profiles = compute_complete_diurnal_profiles(snapshot, per_day=False)
    result = collect_rows(models.microclimate_clusters(spark, snapshot))
    labels = {row[:2]: row[4] for row in result}
    centroids = {
        k: np.mean([profiles[key] for key in labels if labels[key] == k], axis=0)
        for k in set(labels.values())
    }
    expected = [
        (*key, p.mean(), np.ptp(p), labels[key], math.dist(p, centroids[labels[key]]))
        for key, p in profiles.items()
    ]
    assert_same_rows(result, expected)
    assert_same_rows(
        stored[CLUSTER_CENTRES].read().selectExpr("cluster", "posexplode(centre)"),
        [
            (k, hour, mean)
            for k, centroid in centroids.items()
            for hour, mean in enumerate(centroid.tolist())
        ],
    )
    assert sorted(centroids) == list(range(min(4, len(profiles))))
    assert (
        sum(row[5] ** 2 for row in result)
        <= 1.05 * compute_best_kmeans_cost(np.array([*profiles.values()]), 4) + 1e-9
    )


def test_daily_temperature_modes(spark, snapshot):
    profiles = np.array(
        [*compute_complete_diurnal_profiles(snapshot, per_day=True).values()]
    )
    _, singular_values, components = np.linalg.svd(
        profiles - profiles.mean(axis=0), full_matrices=False
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    signs = [np.sign(max(component, key=abs)) for component in components]
    expected = [
        (
            k + 1,
            hour,
            signs[k] * components[k, hour],
            variance_ratios[k],
            profiles[:, hour].mean(),
            len(profiles),
        )
        for k, hour in product(range(3), range(24))
    ]
    assert_same_rows(
        models.daily_temperature_modes(spark, snapshot), expected, tolerance=1e-8
    )


def test_temperature_prediction_covers_all_held_out_samples(spark, snapshot):
    means = aggregate_hourly(snapshot)
    result = collect_rows(models.temperature_prediction(spark, snapshot))
    samples = [
        (n, s, hour, mean, means.get((n, s, hour - 3 * HOUR)))
        for (n, s, hour), mean in means.items()
    ]
    assert_same_rows(
        [row[:-1] for row in result],
        [sample for sample in samples if sample[2] >= SPLIT and None not in sample],
    )
    assert all(math.isfinite(row[-1]) for row in result)


def build_rain_labels(data_dir: str) -> list[tuple]:
    rain = aggregate_hourly(data_dir, "rainfall", "max")
    keys_with_features = (
        rain.keys()
        & aggregate_hourly(data_dir).keys()
        & aggregate_hourly(data_dir, "humidity").keys()
    )
    return [
        (n, s, hour, mm > 0)
        for (n, s, hour), mm in rain.items()
        if (n, s, hour - HOUR) in keys_with_features
    ]


def test_rain_prediction_covers_all_held_out_samples(spark, snapshot):
    result = collect_rows(models.rain_prediction(spark, snapshot))
    assert_same_rows(
        [row[:-1] for row in result],
        [sample for sample in build_rain_labels(snapshot) if sample[2] >= SPLIT],
    )
    assert all(0 <= row[-1] <= 1 for row in result)


def test_gap_filling_covers_every_gap_and_held_out_hour(spark, snapshot):
    observed_means = defaultdict(dict)
    stations = defaultdict(set)
    expected = []
    for (network, station, hour), mean in aggregate_hourly(snapshot).items():
        observed_means[network, hour][station] = mean
        stations[network].add(station)
    for (network, hour), means in observed_means.items():
        for station in stations[network]:
            other_means = [mean for other, mean in means.items() if other != station]
            if other_means and (station not in means or hour >= SPLIT):
                expected.append(
                    (
                        network,
                        station,
                        hour,
                        means.get(station),
                        sum(other_means) / len(other_means),
                    )
                )
    result = collect_rows(models.temperature_gap_filling(spark, snapshot))
    assert_same_rows([row[:-1] for row in result], expected)
    assert all(math.isfinite(row[-1]) for row in result)


def write_perturbed_measurements(data_dir: str, output_dir: Path, predicate) -> str:
    """Write a copy of the measurements, perturbing values in rows that match `predicate`, and return its path."""
    rows = [
        (*row[:5], row[5] * 0.8 + 1, row[6]) if predicate(row) else row
        for row in read_rows(data_dir, "measurements")
    ]
    return str(write_snapshot(output_dir, measurements=rows))


def compute_mae_ratio(rows: list[tuple]) -> float:
    """Return the ratio of model to baseline mean absolute error for rows ending in (actual, baseline, predicted)."""
    actual, baseline, predicted = np.array(
        [row[-3:] for row in rows if row[-3] is not None]
    ).T
    return np.abs(predicted - actual).mean() / np.abs(baseline - actual).mean()


def read_stored_mae_ratio(warehouse: Warehouse) -> float:
    [score] = warehouse[MODEL_SCORES].read().collect()
    return score.model_error / score.baseline_error


def test_temperature_prediction_beats_persistence_baseline_without_data_leakage(
    spark, real_weather, tmp_path, stored
):
    result = collect_rows(models.temperature_prediction(spark, real_weather))
    assert compute_mae_ratio(result) <= 0.6
    assert read_stored_mae_ratio(stored) == pytest.approx(compute_mae_ratio(result))
    assert not stored[MODEL_WEIGHTS].read().isEmpty()
    cutoff = SPLIT + 30 * HOUR
    perturbed_result = collect_rows(
        models.temperature_prediction(
            spark,
            write_perturbed_measurements(
                real_weather, tmp_path, lambda row: row[2] >= cutoff
            ),
        )
    )
    assert_same_rows(
        *(
            [(*row[:3], row[5]) for row in rows if row[2] < cutoff + 3 * HOUR]
            for rows in (perturbed_result, result)
        )
    )


def test_rain_prediction_beats_base_rate_without_data_leakage(
    spark, real_weather, tmp_path, stored
):
    result = collect_rows(models.rain_prediction(spark, real_weather))
    base_rate = np.mean(
        [sample[3] for sample in build_rain_labels(real_weather) if sample[2] < SPLIT]
    )
    labels, probabilities = np.array([row[3:] for row in result], dtype=float).T
    assert ((probabilities - labels) ** 2).mean() <= 0.8 * (
        (base_rate - labels) ** 2
    ).mean()
    assert stored[MODEL_SCORES].read().first().model_error == pytest.approx(
        ((probabilities - labels) ** 2).mean()
    )
    cutoff = SPLIT + 30 * HOUR
    perturbed_result = collect_rows(
        models.rain_prediction(
            spark,
            write_perturbed_measurements(
                real_weather, tmp_path, lambda row: row[2] >= cutoff
            ),
        )
    )
    assert_same_rows(
        *(
            [(*row[:3], row[4]) for row in rows if row[2] <= cutoff]
            for rows in (perturbed_result, result)
        )
    )


def test_gap_filling_beats_network_mean_without_target_leakage(
    spark, real_weather, tmp_path, stored
):
    result = collect_rows(models.temperature_gap_filling(spark, real_weather))
    assert compute_mae_ratio(result) <= 0.55
    assert read_stored_mae_ratio(stored) == pytest.approx(compute_mae_ratio(result))
    imputed = [(*row[:3], row[5], True) for row in result if row[3] is None]
    observed = [
        (*key, mean, False) for key, mean in aggregate_hourly(real_weather).items()
    ]
    assert_same_rows(stored[FILLED_TEMPERATURES].read(), imputed + observed)
    station_key = min(row[:2] for row in result)
    perturbed_dir = write_perturbed_measurements(
        real_weather,
        tmp_path,
        lambda row: (row[1], row[3]) == station_key and row[2] >= SPLIT,
    )
    perturbed_result = collect_rows(
        models.temperature_gap_filling(spark, perturbed_dir)
    )
    assert_same_rows(
        *(
            [(*row[:3], row[5]) for row in rows if row[:2] == station_key]
            for rows in (perturbed_result, result)
        )
    )


def test_anomaly_scores_cover_all_valid_readings_and_flag_stuck_sensors(
    spark, real_weather
):
    scores_pdf = models.sensor_anomaly_scores(spark, real_weather).toPandas()
    assert sorted(scores_pdf.measurement_id) == sorted(
        load_valid_readings(real_weather).measurement_id
    )
    assert np.isfinite(
        scores_pdf[["expected", "score", "drift_score", "stuck_score"]]
    ).all(axis=None)
    assert (scores_pdf.finding == "normal").groupby(
        scores_pdf.parameter
    ).mean().min() >= 0.95
    joined_pdf = scores_pdf.merge(
        upkeep.stuck_sensor_runs(spark, real_weather).toPandas()
    )
    assert (
        joined_pdf.query("run_start <= observed_at <= run_end").finding == "stuck"
    ).mean() >= 0.95


def test_density_effect_matches_within_network_regression(spark, real_weather):
    buildings = [
        row
        for row in read_rows(real_weather, "buildings")
        if row[4] is not None and 0 < row[4] <= 0.5
    ]
    valid_buildings = [
        row for row in buildings if None not in row and has_valid_coordinates(row[2:4])
    ]
    density_tenths = {
        row[:2]: 10
        / math.pi
        * sum(
            b[4]
            for b in valid_buildings
            if b[1] == row[0] and distance_km(b[2:4], row[3:5]) <= 1
        )
        for row in read_rows(real_weather, "stations")
        if has_valid_coordinates(row[3:5])
        and any(building[1] == row[0] for building in buildings)
    }
    means = pd.Series(aggregate_hourly(real_weather))
    deviations = means - means.groupby(level=[0, 2]).transform("mean")
    midnight_deviations = (
        deviations[deviations.index.get_level_values(2).hour == 0]
        .groupby(level=[0, 1])
        .mean()
    )
    points = pd.DataFrame(
        {"x": pd.Series(density_tenths), "y": midnight_deviations}
    ).dropna()
    points -= points.groupby(level=0).transform("mean")
    result = (
        models.building_density_heat_effect(spark, real_weather)
        .where("hour_of_day = 0")
        .first()
    )
    assert result.stations == len(points)
    assert result.degrees_per_tenth_built == pytest.approx(
        points.x @ points.y / (points.x @ points.x)
    )
