"""Tests that ordered time series operations scale by adding tasks rather than increasing task size."""

from functools import partial

import pytest

from skyledger.analytics.heat import humid_heat
from skyledger.operators.series import STATION_KEY, SUM_FOLD, fold_so_far
from tests.support.tasks import (
    max_rows_per_task,
    generate_regular_readings,
    rows_per_task,
)

running_total = partial(
    fold_so_far, series=STATION_KEY, time="observed_at", total=(SUM_FOLD, "value")
)


@pytest.mark.parametrize("work", [humid_heat, running_total])
def test_rows_sorted_per_task_are_bounded(spark, work):
    with rows_per_task(spark, 200):
        result_df = work(generate_regular_readings(spark, 2000, 5))
    assert max_rows_per_task(result_df) <= 400
    assert result_df.count() == 10_000
