"""Tests that gap detection scales with input size by adding tasks while keeping task size bounded."""

from skyledger.analytics.quality import reading_gaps
from tests.support.tasks import (
    max_rows_per_task,
    generate_regular_readings,
    rows_per_task,
)


def test_gap_detection_limits_rows_per_task(spark):
    with rows_per_task(spark, 200):
        gaps = reading_gaps(generate_regular_readings(spark, 2000, 5, minutes=180))
    assert max_rows_per_task(gaps) <= 400
    assert gaps.count() == 8000
