"""Tests for quality screening of provisional readings, evaluated against held-out spot checks."""

import math
from datetime import datetime, timedelta
from random import Random

from skyledger.models.anomalies import score_readings, screen_readings, with_spot_checks
from skyledger.queries.models import screen_provisional_readings
from tests.support.tables import (
    assert_same_rows,
    make_dataframe,
    read_rows,
    collect_rows,
)
from tests.support.tasks import generate_regular_readings, measure_shuffle_bytes

START = datetime(2024, 2, 1)
HOUR = timedelta(hours=1)


def test_screening_flags_most_failed_spot_checks_with_few_false_positives(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.01")
    screened_df = screen_provisional_readings(spark, data_dir)
    rows = collect_rows(
        screened_df.selectExpr("reading_id", "check_failed", "finding != 'normal'")
    )
    assert sorted(row[0] for row in rows) == sorted(
        row[0] for row in read_rows(data_dir, "provisional_readings")
    )
    failed_check_flags, passed_check_flags = (
        [flagged for _, failed, flagged in rows if failed is label]
        for label in (True, False)
    )
    assert sum(failed_check_flags) >= 0.6 * len(failed_check_flags) > 0
    assert sum(passed_check_flags) <= 0.04 * len(passed_check_flags)


def test_screening_classifies_jitter_phantom_rain_and_out_of_range_values(spark):
    rng = Random(2)
    history = []
    provisional = []
    injected_faults = {}
    for hour in range(24 * 21):
        base_temperature, rows = rng.gauss(28, 2), (
            history if hour < 24 * 14 else provisional
        )
        for station in range(8):
            temperature = base_temperature + rng.gauss(0, 0.1)
            rain = rng.expovariate(1) * (hour % 90 < 3)
            # Inject synthetic faults.
            if station == 0 and 400 <= hour < 408:
                temperature, injected_faults[len(rows)] = (
                    temperature + 0.8 * (-1) ** hour,
                    "unrest",
                )
                rain, injected_faults[len(rows) + 1] = rng.uniform(1, 3), "phantom_rain"
            elif station == 1 and hour in (420, 421):
                temperature, injected_faults[len(rows)] = (
                    -999.0 if hour % 2 else math.nan
                ), "out_of_range"
            for parameter, value in (("temperature", temperature), ("rainfall", rain)):
                rows.append(
                    (
                        len(rows),
                        1,
                        START + hour * HOUR,
                        f"S{station}",
                        parameter,
                        value,
                        "u",
                    )
                )
    tables = {
        "provisional_readings": provisional,
        "measurements": history,
        "stations": [],
    }
    screened_df = screen_readings(
        *(make_dataframe(spark, name, rows) for name, rows in tables.items())
    )
    findings = collect_rows(screened_df.select("reading_id", "finding"))
    assert len(findings) == len(provisional)
    assert {
        key: finding for key, finding in findings if finding != "normal"
    } == injected_faults


def test_spot_checks_handle_wind_direction_wraparound_and_ignore_invalid_references(
    spark,
):
    cases = [
        ("wind-direction", 355.0, 2.0, False),
        ("wind-direction", 180.0, 2.0, True),
        ("humidity", 60.0, 70.0, False),
        ("humidity", math.nan, 70.0, True),
        ("humidity", 60.0, -999.0, None),
        ("humidity", 60.0, None, None),
    ]
    readings = [
        (n, 1, START, f"S{n}", parameter, value, "u")
        for n, (parameter, value, _, _) in enumerate(cases)
    ]
    checks = [
        (1, START, f"S{n}", parameter, reference, 10.0)
        for n, (parameter, _, reference, _) in enumerate(cases)
    ]
    checked_df = with_spot_checks(
        make_dataframe(spark, "provisional_readings", readings),
        make_dataframe(spark, "spot_checks", checks),
    )
    assert sorted(
        collect_rows(checked_df.select("reading_id", "check_failed"))
    ) == list(enumerate(case[3] for case in cases))


def test_screening_with_long_history_limits_shuffle_and_matches_full_scoring(spark):
    readings_df = generate_regular_readings(spark, 20, 1000)
    recent_filter = "day(observed_at) > 20"
    provisional_df = readings_df.filter(recent_filter).withColumnRenamed(
        "measurement_id", "reading_id"
    )
    screened_df = screen_readings(
        provisional_df,
        readings_df.filter(f"NOT {recent_filter}"),
        make_dataframe(spark, "stations", []),
    )
    assert measure_shuffle_bytes(screened_df) < 32 * readings_df.count()
    assert_same_rows(
        screened_df,
        score_readings(readings_df, make_dataframe(spark, "stations", [])).filter(
            recent_filter
        ),
    )
