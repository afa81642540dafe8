"""Test fact, dimension and other raw-document queries against a plain Python reference implementation."""

import math
from collections import defaultdict
from itertools import groupby, zip_longest

import pytest

from skyledger.queries import facts, forecasts, weather
from tests.support import plain_json as pj
from tests.support.plain_elt import WEATHER_TARGETS, ReferencePipeline
from tests.support.plain_geometry import find_nearest_location
from tests.support.tables import assert_same_rows


@pytest.fixture(scope="module")
def state(snapshot) -> ReferencePipeline:
    return ReferencePipeline(snapshot)


def flatten_keyed_rows(rows_by_key: dict) -> list[tuple]:
    return [(*key, *values) for key, values in rows_by_key.items()]


@pytest.mark.parametrize("target", pj.TARGETS)
def test_flattened_facts(spark, snapshot, state, target):
    assert_same_rows(getattr(facts, target)(spark, snapshot), state.facts([target]))


def test_station_dimension(spark, snapshot, state):
    stored = {row[:2]: row[2:] for row in state.rows("stations")}
    for key, (name, device, latitude, longitude) in state.places("stations").items():
        stored[key] = (
            name,
            latitude,
            longitude,
            stored[key][3] if key in stored else None,
            device,
        )
    assert_same_rows(
        facts.station_dimension(spark, snapshot), flatten_keyed_rows(stored)
    )


def test_region_dimension(spark, snapshot, state):
    assert_same_rows(
        facts.region_dimension(spark, snapshot),
        flatten_keyed_rows(state.places("regions")),
    )


def test_area_dimension(spark, snapshot, state):
    stored = {row[:2]: row[2:] for row in state.rows("areas")}
    assert_same_rows(
        facts.area_dimension(spark, snapshot),
        flatten_keyed_rows(stored | state.places("areas")),
    )


def test_station_change_history(spark, snapshot, state):
    listings_by_station = defaultdict(dict)
    expected = []
    for network, day, station, name, device, latitude, longitude in state.listings(
        "stations"
    ):
        listings_by_station[network, station][day] = (name, latitude, longitude, device)
    for station, listings in listings_by_station.items():
        start_dates = [next(days) for _, days in groupby(listings, key=listings.get)]
        expected += [
            (*station, version, *period, *listings[period[0]])
            for version, period in enumerate(
                zip_longest(start_dates, start_dates[1:]), 1
            )
        ]
    assert_same_rows(facts.station_change_history(spark, snapshot), expected)


def test_constraint_rejects(spark, snapshot, state):
    entries_by_key = {
        (*key, target): pj.flatten(target, key[2], doc)
        for key, doc in state.raw.items()
        for target in pj.TARGETS
    }
    expected = [
        (*key, len(entries), entries.count(None))
        for key, entries in entries_by_key.items()
        if None in entries
    ]
    assert_same_rows(facts.constraint_rejects(spark, snapshot), expected)


def test_repeated_key_conflicts(spark, snapshot, state):
    occurrences_by_key = defaultdict(list)
    expected = []
    for (network, day, feed), document in sorted(state.raw.items()):
        document_with_dummy_unit = document and {**document, "reading_unit": "any"}
        for (row,) in filter(
            None, pj.flatten("station_measurements", feed, document_with_dummy_unit)
        ):
            occurrences_by_key[network, *row[:3]].append((day, row[3]))
    for key, occurrences in occurrences_by_key.items():
        days, values = zip(*occurrences)
        if len(days) > 1:
            expected.append(
                (
                    *key,
                    len(days),
                    len(set(days)),
                    len(set(days)) < len(days),
                    min(values),
                    max(values),
                    values[-1],
                )
            )
    assert_same_rows(facts.repeated_key_conflicts(spark, snapshot), expected)


def test_merge_weather_measurements(spark, snapshot, state):
    table = {row[1:5]: (*row[5:], "kept", row[0]) for row in state.rows("measurements")}
    for *key, value, units in state.facts(WEATHER_TARGETS):
        stored = table.get(tuple(key))
        table[tuple(key)] = (
            (value, stored[1], "updated", stored[3])
            if stored
            else (value, units, "inserted", None)
        )
    assert_same_rows(
        facts.merge_weather_measurements(spark, snapshot), flatten_keyed_rows(table)
    )


def test_merge_area_forecasts(spark, snapshot, state):
    stored = state.rows("area_forecasts")
    table = {
        (network, issued_at, area): (start, end, text, code, "kept", forecast_id)
        for forecast_id, network, issued_at, start, end, area, text, code in stored
    }
    for row in state.facts(["two_hour_forecasts"]):
        table[row[:3]] = (
            *row[3:],
            *(
                ("updated", table[row[:3]][-1])
                if row[:3] in table
                else ("inserted", None)
            ),
        )
    assert_same_rows(
        facts.merge_area_forecasts(spark, snapshot), flatten_keyed_rows(table)
    )


def test_publish_outlooks_to_database(spark, snapshot, state):
    rows = [row[1:] for row in state.rows("daily_outlooks")] + state.facts(
        ["four_day_forecasts"]
    )
    table = {
        row[:3]: [
            None if isinstance(v, float) and not math.isfinite(v) else v
            for v in row[3:]
        ]
        for row in rows
    }
    assert_same_rows(
        facts.publish_outlooks_to_database(spark, snapshot),
        flatten_keyed_rows(table),
        tolerance=0,
    )


def test_dominant_pollutant(spark, snapshot, state):
    daily_reports = defaultdict(lambda: defaultdict(dict))
    expected = []
    for network, observed_at, region, parameter, value, _ in state.facts(
        ["psi_measurements"]
    ):
        daily_reports[network, region, observed_at.date()][observed_at][
            parameter
        ] = value
    for key, reports in daily_reports.items():
        _, peak_at = min(
            (-report["psi_24h"], observed_at) for observed_at, report in reports.items()
        )
        subindices = {
            name: reports[peak_at][f"{name}_subindex"]
            for name in ("co", "o3", "pm10", "pm25", "so2")
        }
        expected.append(
            (
                *key,
                len(reports),
                reports[peak_at]["psi_24h"],
                peak_at,
                max(subindices, key=subindices.get),
                max(subindices.values()),
            )
        )
    assert_same_rows(weather.dominant_pollutant(spark, snapshot), expected)


def test_general_24h_forecast_check(spark, snapshot, state):
    limits = {"temperature": (-10, 50), "humidity": (0, 100)}
    readings = defaultdict(list)
    expected = []
    for network, observed_at, _, parameter, value, _ in state.facts(
        ["station_measurements"]
    ):
        if (
            parameter in limits
            and limits[parameter][0] <= value <= limits[parameter][1]
        ):
            readings[network, parameter].append((observed_at, value))
    for network, issued_at, start, end, *outlook in state.facts(
        ["general_24h_forecasts"]
    ):
        for parameter, (low, high) in zip(limits, (outlook[:2], outlook[2:4])):
            values = [
                value
                for observed_at, value in readings[network, parameter]
                if start <= observed_at < end
            ]
            counts = (
                len(values),
                sum(value < low for value in values),
                sum(value > high for value in values),
            )
            extremes = min(values, default=None), max(values, default=None)
            expected.append(
                (network, issued_at, start, parameter, low, high, *counts, *extremes)
            )
    assert_same_rows(forecasts.general_24h_forecast_check(spark, snapshot), expected)


def test_station_region_assignment(spark, snapshot, state):
    regions = flatten_keyed_rows(state.places("regions"))
    areas = state.rows("areas")
    expected = [
        (
            network,
            station,
            *find_nearest_location(regions, network, coordinates),
            *find_nearest_location(areas, network, coordinates),
        )
        for network, station, _, *coordinates, _, _ in state.rows("stations")
    ]
    assert_same_rows(weather.station_region_assignment(spark, snapshot), expected)
