"""Tests that anomaly scoring shuffles little data and gives the same scores regardless of partitioning."""

from skyledger.models.anomalies import score_readings
from tests.support.tables import assert_same_rows, make_dataframe, collect_rows
from tests.support.tasks import (
    generate_regular_readings,
    rows_per_task,
    measure_shuffle_bytes,
)


def test_scoring_limits_shuffle_size_and_is_consistent_for_skewed_stations(spark):
    stations = make_dataframe(
        spark,
        "stations",
        [(1, f"S{n}", "name", 1.3, 103 + n / 20, None, None) for n in range(18)],
    )
    readings = generate_regular_readings(spark, 20, 1000).filter(
        "station_id < 'S2' OR measurement_id % 5 > 0"
    )
    scores = score_readings(readings, stations)
    assert measure_shuffle_bytes(scores) < 60 * readings.count()
    expected = collect_rows(scores)
    assert len(expected) == readings.count()
    with rows_per_task(spark, 9000):
        assert_same_rows(score_readings(readings, stations), expected)
