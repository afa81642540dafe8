"""Tests that use small inputs to exercise code paths normally reached only by large or skewed data."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from skyledger.analytics.correlation import station_pair_correlation
from skyledger.analytics.quality import reading_gaps
from skyledger.models.anomalies import score_readings
from skyledger.models.kmeans import fit_kmeans
from skyledger.models.station_effects import adjusted_station_means
from skyledger.models.urban_heat import estimate_density_heat_effect
from skyledger.operators.components import with_components
from skyledger.operators.series import SLICE_SETTING, with_slices
from skyledger.operators.spatial import (
    join_within_distance,
    select_valid_locations,
    find_nearest,
)
from skyledger.queries.catalog import all_queries
from skyledger.queries.statements import all_statements
from skyledger.sources.snapshot import read_tables
from tests.support.plain_geometry import (
    find_connected_components,
    distance_km,
    find_nearest_location,
)
from tests.support.plain_statistics import (
    compute_adjusted_means,
    compute_best_kmeans_cost,
)
from tests.support.tables import assert_same_rows, make_dataframe, collect_rows, run_sql

START = datetime(2024, 2, 1)
HOUR = timedelta(hours=1)


def make_hourly_measurements(spark, temperatures: dict[tuple, float]):
    rows = [
        (i, network, observed_at, station, "temperature", value, "C")
        for i, ((network, station, observed_at), value) in enumerate(
            temperatures.items()
        )
    ]
    return make_dataframe(spark, "measurements", rows)


@pytest.mark.parametrize(
    "name",
    [
        "stuck_sensor_runs",
        "haze_episodes",
        "humid_heat",
        "peak_rolling_rainfall",
        "clean_measurements",
    ],
)
def test_results_are_independent_of_slice_width(spark, snapshot, name):
    spark.conf.set(SLICE_SETTING, 1)
    try:
        assert_same_rows(
            all_queries()[name](spark, snapshot),
            run_sql(snapshot, all_statements()[name]),
        )
    finally:
        spark.conf.unset(SLICE_SETTING)


@pytest.mark.parametrize("count", [50_000, 500_000])
def test_slice_size_and_count_are_bounded_for_dense_series(spark, count):
    timestamp_expr = f"TIMESTAMP_NTZ'{START}' + INTERVAL 6 HOURS * (id / {count}) AS at"
    slice_sizes_df = (
        with_slices(
            spark.range(count).selectExpr("'mast' AS name", timestamp_expr),
            ["name"],
            "at",
        )
        .groupBy("slice")
        .count()
    )
    total_rows, max_slice_size, num_slices = slice_sizes_df.selectExpr(
        "sum(count)", "max(count)", "count(*)"
    ).first()
    assert total_rows == count and max(max_slice_size, num_slices) <= 11 * count**0.5


def test_reading_gaps_does_not_explode_long_gaps(spark):
    gap_start = datetime(1, 1, 2)
    values = {
        gap_start: 20.0,
        gap_start + HOUR / 2: -999.0,
        datetime(900, 1, 1): -999.0,
        START: 9999.0,
        START + HOUR: 21.0,
    }
    gaps_df = reading_gaps(
        make_hourly_measurements(
            spark,
            {(1, "S1", observed_at): value for observed_at, value in values.items()},
        )
    )
    assert "Generate" not in gaps_df._jdf.queryExecution().sparkPlan().toString()
    assert_same_rows(
        gaps_df.select("gap_start", "gap_end", "faulty_readings"),
        [(gap_start, START + HOUR, 3)],
    )


def test_correlation_with_small_blocks_matches_sql(spark, snapshot):
    tables = read_tables(spark, snapshot, "measurements", "stations")
    result_df = station_pair_correlation(*tables, block_stations=2, period=72 * HOUR)
    assert_same_rows(
        result_df, run_sql(snapshot, all_statements()["station_pair_correlation"])
    )


def test_connected_components_spanning_multiple_tasks(spark):
    rng = Random(0)
    shuffled_nodes = rng.sample(range(1000, 3000), 2000)
    edges = [
        *pairwise(range(900)),
        *pairwise(shuffled_nodes[:1200]),
        *((shuffled_nodes[-1], n) for n in shuffled_nodes[1300:]),
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "200")
    try:
        nodes_df = spark.range(3000).toDF("node")
        components_df = with_components(
            nodes_df,
            make_dataframe(spark, "a bigint, b bigint", edges),
            edges_held_at_once=200,
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert_same_rows(
        components_df,
        [
            (node, component[0])
            for component in find_connected_components(range(3000), edges)
            for node in component
        ],
    )


def test_distance_joins_handle_poles_and_antimeridian(spark):
    rng = Random(0)

    def make_random_location(name: str) -> tuple:
        latitude, longitude = rng.choice(
            [(90, 0), (-90, 0), (0, 180), (1.3, 103.8), (-1.3, -76.2)]
        )
        stddev = 10 ** rng.uniform(-4, 2)
        latitude = max(-90.0, min(90.0, latitude + rng.gauss(0, stddev)))
        return (
            rng.choice([1, 1, 1, 2]),
            name,
            latitude,
            (longitude + rng.gauss(0, stddev) + 180) % 360 - 180,
        )

    query_points = [make_random_location(f"s{i}") for i in range(300)] + [
        (3, "far", 0.0, 0.0),
        (4, "alone", 0.0, 0.0),
    ]
    candidates = [make_random_location(f"p{i}") for i in range(60)] + [
        (3, "opposite", 0.0, 180.0)
    ]
    left_df = select_valid_locations(
        make_dataframe(spark, "areas", query_points), "name AS seeker"
    )
    right_df = select_valid_locations(
        make_dataframe(spark, "areas", candidates), "name"
    )

    nearest_df = left_df.join(
        find_nearest(left_df, right_df, "name", tie_km=1e-6),
        ["network_id", "site"],
        "left",
    )
    expected = [
        (name, *find_nearest_location(candidates, network, coordinates))
        for network, name, *coordinates in query_points
    ]
    assert_same_rows(
        nearest_df.select("seeker", "name", "km"), expected, tolerance=1e-7
    )
    within_radius_df = join_within_distance(
        left_df, right_df.withColumnRenamed("site", "place"), "site", "place", 25
    ).select("seeker", "name")
    assert_same_rows(
        within_radius_df,
        [
            (a[1], b[1])
            for a in query_points
            for b in candidates
            if a[0] == b[0] and distance_km(a[2:], b[2:]) <= 25
        ],
    )


def test_adjusted_means_handle_disconnected_groups_and_long_chains(spark):
    rng = Random(0)
    hour_ranges = {
        (1, "A"): (0, 30),
        (1, "B"): (28, 40),
        (1, "C"): (39, 60),
        (1, "D"): (70, 80),
        (1, "E"): (75, 90),
        (2, "A"): (0, 5),
    }
    hour_ranges[1, "alone"] = (100, 103)
    hour_ranges |= {(3, f"link {i}"): (5 * i, 5 * i + 6) for i in range(30)}
    temperatures = {
        (*station, START + h * HOUR): rng.uniform(20, 35)
        for station, bounds in hour_ranges.items()
        for h in range(*bounds)
    }
    assert_same_rows(
        adjusted_station_means(make_hourly_measurements(spark, temperatures)),
        compute_adjusted_means(temperatures),
    )


def test_kmeans_finds_small_distant_cluster_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    cluster_sizes = {(0, 0): 3000, (12, 0): 1500, (0, 12): 500, (300, 300): 3}
    points = np.vstack(
        [rng.normal(centroid, 1, (size, 2)) for centroid, size in cluster_sizes.items()]
    )
    points_df = make_dataframe(spark, "x double, y double", points.tolist()).selectExpr(
        "x", "array(x, y) AS point"
    )
    assignments = [
        collect_rows(
            points_df.select(
                "x", fit_kmeans(points_df.repartition(num_partitions), "point", 2, 4)[0]
            )
        )
        for num_partitions in (1, 7)
    ]
    assert sorted(Counter(label for _, label in assignments[0]).values()) == sorted(
        cluster_sizes.values()
    )
    assert_same_rows(*assignments)


def test_kmeans_cost_is_near_optimal_for_overlapping_clusters(spark):
    points = np.random.default_rng(1).standard_t(3, (2500, 2)) * [3, 1]
    points_df = make_dataframe(spark, "x double, y double", points.tolist()).selectExpr(
        "array(x, y) AS point"
    )
    label_col, centroids = fit_kmeans(points_df, "point", 2, 4)
    cost = sum(
        ((point - centroids[cluster]) ** 2).sum()
        for point, cluster in collect_rows(points_df.select("point", label_col))
    )
    assert cost <= 1.05 * compute_best_kmeans_cost(points, 4)


def test_anomaly_scores_detect_injected_faults_across_parameters_with_few_false_positives(
    spark,
):
    rng, rows, injected_faults = Random(1), [], {}
    # Per parameter: (mean, weather stddev, sensor noise stddev, synthetic fault offset).
    signal_specs = {"humidity": (70, 5, 1, 12), "wind-direction": (0, 15, 5, 70)}
    signal_specs |= {"pm25": (60, 6, 1, 12), "ozone": (90, 6, 1, 12)}
    for parameter, (
        mean,
        weather_stddev,
        noise_stddev,
        fault_offset,
    ) in signal_specs.items():
        for hour in range(24 * 21):
            true_value = rng.gauss(mean, weather_stddev)
            for station in range(8):
                value = true_value + rng.gauss(0, noise_stddev)
                if station == 0 and hour % 50 == 49:
                    value, injected_faults[len(rows)] = value + fault_offset, "outlier"
                elif station == 1 and 100 <= hour < 110:
                    value, injected_faults[len(rows)] = mean + 1.0, "stuck"
                rows.append(
                    (
                        len(rows),
                        1,
                        START + hour * HOUR,
                        f"S{station}",
                        parameter,
                        value % 360,
                        "u",
                    )
                )
    for hour in range(24 * 21):
        rainfall_mm = [rng.expovariate(1) * (hour % 90 < 3) for _ in range(8)]
        rows += [
            (len(rows) + s, 1, START + hour * HOUR, f"S{s}", "rainfall", mm, "mm")
            for s, mm in enumerate(rainfall_mm)
        ]
    scores_df = score_readings(
        make_dataframe(spark, "measurements", rows),
        make_dataframe(spark, "stations", []),
    )
    findings = dict(collect_rows(scores_df.select("measurement_id", "finding")))
    assert len(findings) == len(rows)
    assert sum(
        findings[key] != fault_type for key, fault_type in injected_faults.items()
    ) <= 0.05 * len(injected_faults)
    assert sum(
        findings[key] != "normal" for key in findings.keys() - injected_faults.keys()
    ) <= 0.002 * len(rows)


def test_anomaly_scores_detect_sensor_drift_and_small_spike(spark):
    rng = Random(0)
    base_temperatures = [
        28 + 3 * np.sin(hour / 3.82) + rng.gauss(0, 1.5) for hour in range(24 * 28)
    ]
    temperatures = {
        (1, f"S{s}", START + h * HOUR): base_temperature + s / 2 + rng.gauss(0, 0.1)
        for s in range(8)
        for h, base_temperature in enumerate(base_temperatures)
    }
    # Inject two synthetic faults, both well within normal weather variation.
    spike_key = (1, "S1", START + 100 * HOUR)
    drift_keys = [(1, "S7", START + hour * HOUR) for hour in range(600, 672)]
    temperatures[spike_key] += 1.2
    for elapsed_hours, key in enumerate(drift_keys):
        temperatures[key] += elapsed_hours / 72
    stations_df = make_dataframe(
        spark,
        "stations",
        [(1, f"S{s}", "name", 1.3 + s / 100, 103.8, None, None) for s in range(7)],
    )
    scores_df = score_readings(
        make_hourly_measurements(spark, temperatures), stations_df
    )
    findings = {
        row[:3]: row[3]
        for row in collect_rows(
            scores_df.select("network_id", "station_id", "observed_at", "finding")
        )
    }
    assert findings.keys() == temperatures.keys()
    assert findings[spike_key] == "outlier"
    assert {findings[key] for key in drift_keys[-20:]} == {"drift"}
    assert {
        findings[key] for key in temperatures.keys() - {spike_key, *drift_keys}
    } == {"normal"}


def test_density_effect_controls_for_regional_climate(spark):
    densities = {
        (network, f"S{s}"): s / 20 + network / 10
        for network in (1, 2)
        for s in range(40)
    }
    temperatures = {
        (*key, START + h * HOUR): 30 - 9 * key[0] + (3 if h == 2 else 0) * density
        for key, density in densities.items()
        for h in (2, 14)
    }
    locations = {key: (int(key[1][1:]) / 10, 100.0) for key in densities}
    stations_df = make_dataframe(
        spark,
        "stations",
        [(*key, "name", *location, None, None) for key, location in locations.items()],
    )
    building_rows = [
        (key[0], *locations[key], density * np.pi / 20)
        for key, density in densities.items()
    ] * 20
    building_rows += [
        (1, *locations[1, "S3"], invalid_area)
        for invalid_area in (None, -1.0, 900.0, np.nan)
    ] + [(1, None, None, 0.1)]
    buildings_df = make_dataframe(
        spark,
        "network_id bigint, latitude double, longitude double, footprint_km2 double",
        building_rows,
    )
    effects_df = estimate_density_heat_effect(
        make_hourly_measurements(spark, temperatures), stations_df, buildings_df
    )
    assert_same_rows(
        effects_df.select("hour_of_day", "stations", "degrees_per_tenth_built"),
        [(2, 80, 0.3), (14, 80, 0.0)],
    )
