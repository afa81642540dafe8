"""Tests for the data that the rollup, retention, compaction, cleaning and update jobs write and preserve."""

import math
from datetime import date, datetime

from skyledger import tables
from skyledger.plans import cleaning, compaction, retention, rollups, updates
from skyledger.plans.drill import run_until_blocked_write
from skyledger.plans.load import load
from skyledger.plans.transform import transform
from skyledger.queries import upkeep
from tests.support.documents import write_landing_file, make_station_document
from tests.support.tables import (
    assert_same_rows,
    list_data_files,
    make_dataframe,
    run_sql,
)

CUTOFF = date(2024, 2, 3)


def make_temperatures_df(spark, *readings: tuple[int, int, float]):
    """Build a DataFrame of February 2024 temperature measurements from (day, hour, value) tuples."""
    rows = [
        (
            day * 100 + hour,
            1,
            datetime(2024, 2, day, hour),
            "S1",
            "temperature",
            value,
            "C",
        )
        for day, hour, value in readings
    ]
    return make_dataframe(spark, "measurements", rows)


def make_corrections_df(spark, *readings: tuple[int, int, float | None]):
    received_at_expr = "TIMESTAMP_NTZ'2024-03-01' AS received_at"
    return (
        make_temperatures_df(spark, *readings)
        .withColumnRenamed("measurement_id", "update_id")
        .selectExpr("*", received_at_expr)
    )


def test_rollup_refresh_lowers_max_and_drops_day_without_rewriting_other_partitions(
    spark, warehouse
):
    measurements_df = make_temperatures_df(
        spark, (1, 0, 20.0), (2, 0, 20.0), (2, 1, 30.0), (3, 0, 20.0)
    )
    rollup_table = warehouse[rollups.DAILY_ROLLUP]
    rollups.build_daily_rollup(warehouse, measurements_df)
    unaffected_files = list_data_files(rollup_table.folder / "day=2024-02-01")
    rollups.refresh_daily_rollup(
        warehouse,
        measurements_df,
        make_corrections_df(spark, (2, 1, 22.0), (3, 0, math.nan), (1, 0, None)),
    )
    assert_same_rows(
        rollup_table.read().select("readings", "max_value", "refreshed"),
        [(1, 20.0, False), (2, 22.0, True)],
    )
    assert list_data_files(rollup_table.folder / "day=2024-02-01") == unaffected_files


def test_retention_recovers_from_failed_writes_and_includes_late_readings(
    spark, warehouse
):
    measurements_table = warehouse[tables.WEATHER_MEASUREMENTS]
    measurements_table.append(
        make_temperatures_df(
            spark, (1, 0, 20.0), (1, 1, 30.0), (1, 2, -999.0), (3, 0, 9999.0)
        )
    )
    for blocked_spec in (retention.DAILY_SUMMARIES, tables.WEATHER_MEASUREMENTS):
        assert run_until_blocked_write(
            warehouse, [blocked_spec], lambda wh: retention.apply_retention(wh, CUTOFF)
        )
        assert measurements_table.read().count() == 4
    retention.apply_retention(warehouse, CUTOFF)
    measurements_table.upsert(make_temperatures_df(spark, (1, 5, 40.0)))
    for _ in range(2):
        retention.apply_retention(warehouse, CUTOFF)
    history_df = retention.read_retained_history(warehouse, CUTOFF).select(
        "grain", "source_rows", "usable_rows", "value"
    )
    assert_same_rows(history_df, [("day", 4, 3, 30.0), ("reading", 1, 0, 9999.0)])
    assert measurements_table.read().count() == 1


def read_rainfall_history(warehouse):
    return (
        retention.read_retained_history(warehouse, CUTOFF)
        .filter("parameter = 'rainfall'")
        .select("source_rows", "value")
    )


def test_retention_restart_after_late_reading_does_not_double_count(spark, warehouse):
    def upsert_rainfall(*readings: tuple[int, int, float]) -> None:
        warehouse[tables.WEATHER_MEASUREMENTS].upsert(
            make_temperatures_df(spark, *readings).replace("temperature", "rainfall")
        )

    upsert_rainfall((1, 0, 10.0), (1, 1, 20.0))
    assert run_until_blocked_write(
        warehouse,
        [tables.WEATHER_MEASUREMENTS],
        lambda wh: retention.apply_retention(wh, CUTOFF),
    )
    upsert_rainfall((1, 2, 1.0))
    retention.apply_retention(warehouse, CUTOFF)
    assert_same_rows(read_rainfall_history(warehouse), [(3, 31.0)])


def upsert_subsecond_rainfall(spark, warehouse, *microseconds: int) -> None:
    rows = [
        (
            microsecond,
            1,
            datetime(2024, 2, 1, 10, 0, 0, microsecond),
            "S1",
            "rainfall",
            1.0,
            "mm",
        )
        for microsecond in microseconds
    ]
    warehouse[tables.WEATHER_MEASUREMENTS].upsert(
        make_dataframe(spark, "measurements", rows)
    )


def test_retention_restart_counts_late_readings_in_already_summarised_second(
    spark, warehouse
):
    upsert_subsecond_rainfall(spark, warehouse, 200_000)
    assert run_until_blocked_write(
        warehouse,
        [tables.WEATHER_MEASUREMENTS],
        lambda wh: retention.apply_retention(wh, CUTOFF),
    )
    upsert_subsecond_rainfall(spark, warehouse, 200_001, 700_000)
    retention.apply_retention(warehouse, CUTOFF)
    assert_same_rows(read_rainfall_history(warehouse), [(3, 3.0)])


def test_retention_summarises_high_volume_day_in_slices_without_double_counting(
    spark, warehouse
):
    for microseconds in (range(30), range(20, 50)):
        upsert_subsecond_rainfall(spark, warehouse, *microseconds)
        retention.apply_retention(warehouse, CUTOFF, readings_per_slice=10)
    assert warehouse[retention.DAILY_SUMMARIES].read().count() > 3
    assert_same_rows(read_rainfall_history(warehouse), [(50, 50.0)])


def test_retention_does_not_double_count_facts_reinserted_by_transform(warehouse):
    for feed in ("rainfall", "humidity"):
        write_landing_file(
            warehouse,
            feed,
            f"20240201_{feed}.json",
            make_station_document(("2024-02-01T08:00:00", "S1", 10)),
        )
        load(warehouse)
        transform(warehouse)
        retention.apply_retention(warehouse, CUTOFF)
    assert_same_rows(read_rainfall_history(warehouse), [(1, 10.0)])
    assert warehouse[retention.DAILY_SUMMARIES].read().count() == 2


def test_hourly_rollup_preserves_expired_hours_after_retention(spark, warehouse):
    measurements_table = warehouse[tables.WEATHER_MEASUREMENTS]
    measurements_table.append(
        make_temperatures_df(spark, (1, 0, 20.0), (1, 1, 21.0), (3, 0, 22.0))
    )
    rollups.build_hourly_rollup(warehouse, measurements_table.read())
    retention.apply_retention(warehouse, CUTOFF)
    measurements_table.upsert(make_temperatures_df(spark, (1, 1, 5.0), (3, 0, 23.0)))
    rollups.build_hourly_rollup(warehouse, measurements_table.read())
    assert_same_rows(
        warehouse[rollups.HOURLY_ROLLUP].read().select("mean_value"),
        [(20.0,), (21.0,), (23.0,)],
    )


def test_compaction_preserves_rows_and_processes_only_changed_partitions(
    spark, warehouse
):
    table = warehouse[tables.WEATHER_MEASUREMENTS]
    assert compaction.compact(table, CUTOFF) == set()
    batches = [[(1, 0, math.nan), (2, 0, 20.0), (3, 0, 20.0)], [(2, 1, -999.0)]]
    for readings, expected_days in zip(batches, ([1, 2], [2])):
        table.append(make_temperatures_df(spark, *readings))
        assert run_until_blocked_write(
            warehouse,
            [table.spec],
            lambda wh: compaction.compact(wh[table.spec], CUTOFF),
        )
        assert compaction.compact(table, CUTOFF) == {
            date(2024, 2, day) for day in expected_days
        }
    files_before = list_data_files(table.folder)
    assert (
        compaction.compact(table, CUTOFF) == set()
        and list_data_files(table.folder) == files_before
    )
    assert_same_rows(
        table.content(),
        make_temperatures_df(spark, *batches[0], *batches[1]).drop("measurement_id"),
    )


def test_compacted_partitions_have_fewer_files_and_bytes(spark, sample_data):
    snapshot = str(sample_data / "sf0.001")
    report = upkeep.compact_measurement_store(spark, snapshot).collect()
    counts_sql = "count(*), count(DISTINCT (network_id, station_id, parameter))"
    expected = run_sql(
        snapshot, f"SELECT observed_at::DATE, {counts_sql} FROM measurements GROUP BY 1"
    )
    assert_same_rows([row[:3] for row in report], expected)
    for partition in report:
        if partition.compacted:
            assert (
                partition.files_after < partition.files_before
                and partition.bytes_after < partition.bytes_before
            )
        else:
            assert (partition.files_after, partition.bytes_after) == (
                partition.files_before,
                partition.bytes_before,
            )


def test_cleaning_routes_each_reading_to_exactly_one_table(spark, warehouse):
    measurements_df = make_temperatures_df(
        spark, (1, 23, 20.0), (2, 0, 26.0), (2, 1, 20.0), (2, 2, math.nan), (2, 3, 26.0)
    )
    cleaning.clean_measurements(warehouse, measurements_df)
    quarantined_df = (
        warehouse[cleaning.QUARANTINED_MEASUREMENTS]
        .read()
        .select("measurement_id", "reason")
    )
    assert_same_rows(quarantined_df, [(200, "spike"), (202, "out_of_range")])
    assert_same_rows(
        warehouse[cleaning.CLEAN_MEASUREMENTS].read().select("measurement_id"),
        [(123,), (201,), (203,)],
    )


def test_apply_updates_is_idempotent_and_records_rejections_once(spark, warehouse):
    updates_df = make_corrections_df(
        spark, (1, 0, 21.0), (1, 0, 21.0), (1, 1, None), (1, 1, None)
    )
    for _ in range(2):
        updates.apply_updates(warehouse, updates_df)
    assert_same_rows(
        warehouse[tables.WEATHER_MEASUREMENTS].read().select("value"), [(21.0,)]
    )
    assert_same_rows(
        warehouse[updates.REJECTED_UPDATES].read().select("update_id", "reason"),
        [(101, "no value")],
    )
