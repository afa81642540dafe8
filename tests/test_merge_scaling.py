"""Tests that a merge splits a skewed day partition across enough tasks."""

import pyarrow.parquet as pq

from skyledger import tables
from skyledger.queries.facts import merge_weather_measurements
from skyledger.streaming.batches import replay
from skyledger.streaming.readings import CURRENT_MEASUREMENTS, upsert_measurements
from tests.support.tables import assert_same_rows, list_data_files, collect_rows
from tests.support.tasks import generate_regular_readings, rows_per_task


def max_rows_per_file(table) -> int:
    return max(
        pq.read_metadata(file).num_rows for file in list_data_files(table.folder)
    )


def test_streaming_upsert_splits_skewed_day_across_tasks(spark, warehouse):
    sparse_days_df = generate_regular_readings(spark, 20, 4, minutes=1440).filter(
        "day(observed_at) > 1"
    )
    readings_df = (
        generate_regular_readings(spark, 500, 24)
        .union(sparse_days_df)
        .drop("measurement_id")
    )
    updates_df = readings_df.selectExpr(
        "*", "explode(array(1L, 2L)) AS version"
    ).selectExpr(
        "* EXCEPT (value, version)",
        "IF(version = 2, value, 0) AS value",
        "xxhash64(station_id, observed_at, version) AS update_id",
        "TIMESTAMP_NTZ'2024-03-01' + INTERVAL 1 HOUR * version AS received_at",
    )
    with rows_per_task(spark, 1000):
        replay(warehouse, updates_df, "received_at", upsert_measurements)
    assert max_rows_per_file(warehouse[CURRENT_MEASUREMENTS]) <= 1000
    assert_same_rows(warehouse[CURRENT_MEASUREMENTS].content(), readings_df)


def test_upsert_counts_existing_rows_in_task_sizing_and_preserves_ids(spark, warehouse):
    table = warehouse[tables.WEATHER_MEASUREMENTS]
    readings_df = generate_regular_readings(spark, 1010, 24)
    existing_df = readings_df.filter("measurement_id < 24000")
    table.append(existing_df)
    with rows_per_task(spark, 1000):
        table.upsert(
            readings_df.filter("measurement_id >= 23900").drop("measurement_id")
        )
    assert max_rows_per_file(table) <= 1200
    assert_same_rows(table.content(), readings_df.drop("measurement_id"))
    assert_same_rows(
        table.read().filter("measurement_id < 24000").select(*existing_df.columns),
        existing_df,
    )
    assert (
        table.read().select("measurement_id").distinct().count() == readings_df.count()
    )


def test_merge_result_is_independent_of_task_size(spark, snapshot):
    expected = collect_rows(merge_weather_measurements(spark, snapshot))
    with rows_per_task(spark, sum(row[-2] != "kept" for row in expected) // 2):
        assert_same_rows(merge_weather_measurements(spark, snapshot), expected)
