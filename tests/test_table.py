"""Tests for keyed tables: upserts, surrogate keys, NOT NULL constraints and preservation of unaffected data."""

from datetime import date, datetime

import pytest

from skyledger import tables
from skyledger.functions.clock import DateRange
from skyledger.runtime import scratch, get_shared_dir
from skyledger.sources.snapshot import SCHEMAS
from skyledger.sources.table import TableSpec
from skyledger.sources.warehouse import Warehouse
from tests.support.tables import (
    assert_same_rows,
    list_data_files,
    make_dataframe,
    local_path,
    collect_rows,
)

READING_SCHEMA = SCHEMAS["measurements"].removeprefix("measurement_id bigint,")
NOTES_SPEC = TableSpec(
    "notes",
    "due date NOT NULL, id int NOT NULL, text string, latest_source int",
    ("due", "id"),
    "due",
)
FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (1, 2, 3))


def make_reading(
    day: int, station_id: str = "S1", value: float = 1.0, units: str = "deg C"
) -> tuple:
    return 1, datetime(2024, 3, day, 23, 59), station_id, "temperature", value, units


def make_notes_df(spark, *rows):
    return make_dataframe(
        spark, "due date, id int, text string, latest_source int", rows
    )


def test_upsert_updates_value_and_preserves_units_ids_and_other_partitions(
    spark, warehouse
):
    table = warehouse[tables.WEATHER_MEASUREMENTS]
    table.append(
        make_dataframe(
            spark, "measurements", [(900, *make_reading(1)), (7, *make_reading(2))]
        )
    )
    unaffected_files = list_data_files(table.folder / "day=2024-03-01")
    table.upsert(
        make_dataframe(
            spark,
            READING_SCHEMA,
            [make_reading(2, value=2.0, units="°C"), make_reading(3)],
        )
    )
    table.upsert(make_dataframe(spark, READING_SCHEMA, [make_reading(2, "S2")]))
    table.upsert(make_dataframe(spark, READING_SCHEMA, [make_reading(4)]))

    assert_same_rows(
        table.content(),
        [
            make_reading(1),
            make_reading(2, value=2.0),
            make_reading(2, "S2"),
            make_reading(3),
            make_reading(4),
        ],
    )
    ids = [
        row[0]
        for row in collect_rows(table.read().orderBy("observed_at", "station_id"))
    ]
    assert ids[:2] == [900, 7]
    assert min(ids[2:]) > 900 and len(set(ids)) == 5
    assert list_data_files(table.folder / "day=2024-03-01") == unaffected_files


def test_upsert_ignores_older_source_and_accepts_null_from_newer_source(
    spark, warehouse
):
    table = warehouse[NOTES_SPEC]
    table.upsert(make_notes_df(spark, (FIRST, 1, "kept", 5), (FIRST, 2, "gone", 5)))
    table.upsert(make_notes_df(spark, (FIRST, 1, "stale", 4), (FIRST, 2, None, 6)))
    assert_same_rows(table.content(), [(FIRST, 1, "kept"), (FIRST, 2, None)])


def test_not_null_violation_leaves_table_unchanged(spark, warehouse):
    table = warehouse[tables.WEATHER_MEASUREMENTS]
    table.upsert(make_dataframe(spark, READING_SCHEMA, [make_reading(1)]))
    with pytest.raises(Exception, match="weather_measurements.value must not be null"):
        table.upsert(
            make_dataframe(
                spark,
                READING_SCHEMA,
                [make_reading(1, value=3.0), make_reading(1, "S2", None)],
            )
        )
    assert_same_rows(table.content(), [make_reading(1)])


def test_recovers_partition_after_interrupted_overwrite(spark, warehouse):
    table = warehouse[NOTES_SPEC]
    table.upsert(make_notes_df(spark, (FIRST, 1, "a", 0)))
    # Simulate a crash after Spark deletes the old partition directory but before it moves the new one into place.
    staging_dir = local_path(table.folder) / ".spark-staging-died"
    staging_dir.mkdir()
    (staging_dir / "_SUCCESS").touch()
    (local_path(table.folder) / f"day={FIRST}").rename(staging_dir / f"day={FIRST}")
    assert_same_rows(table.content(), [(FIRST, 1, "a")])
    table.upsert(make_notes_df(spark, (FIRST, 2, "b", 0)))
    assert_same_rows(table.content(), [(FIRST, 1, "a"), (FIRST, 2, "b")])


def test_late_row_preserves_most_partition_files_and_keeps_id_gap_small(
    spark, warehouse
):
    table = warehouse[tables.WEATHER_MEASUREMENTS]
    existing_rows = [make_reading(1, f"S{i}") for i in range(200)]
    table.append(
        make_dataframe(
            spark, "measurements", [(i, *row) for i, row in enumerate(existing_rows)]
        )
    )
    files_before = list_data_files(table.folder)
    table.upsert(make_dataframe(spark, READING_SCHEMA, [make_reading(1, "late")]))
    assert len(files_before & list_data_files(table.folder)) >= 0.75 * len(files_before)
    assert_same_rows(table.content(), [*existing_rows, make_reading(1, "late")])
    assert 200 <= table.highest_id() < 300


def test_int_and_bigint_keys_map_to_same_buckets(spark, warehouse):
    table = warehouse[tables.WEATHER_MEASUREMENTS]
    rows = [make_reading(1, f"S{i}") for i in range(40)]
    table.upsert(make_dataframe(spark, READING_SCHEMA.replace("bigint", "int"), rows))
    for i in range(3):
        rows[i] = make_reading(1, f"S{i}", value=2.0)
        table.upsert(make_dataframe(spark, READING_SCHEMA, [rows[i]]))
    assert_same_rows(table.content(), rows)


def test_insert_new_adds_each_key_once(spark, warehouse):
    table = warehouse[NOTES_SPEC]
    table.insert_new(make_notes_df(spark, *[(FIRST, 1, "a", 0)] * 3))
    assert table.insert_new(
        make_notes_df(spark, (FIRST, 1, "b", 9), (SECOND, 1, "c", 0))
    ) == {FIRST, SECOND}
    assert_same_rows(table.content(), [(FIRST, 1, "a"), (SECOND, 1, "c")])


def test_replace_days_clears_partitions_in_range_without_new_rows(spark, warehouse):
    table = warehouse[NOTES_SPEC]
    table.append(
        make_notes_df(spark, *((day, 1, "old", 0) for day in (FIRST, SECOND, THIRD)))
    )
    table.replace_days(
        make_notes_df(spark, (THIRD, 2, "new", 0)), DateRange(start=SECOND)
    )
    assert_same_rows(table.content(), [(FIRST, 1, "old"), (THIRD, 2, "new")])


def test_upsert_handles_min_max_and_gregorian_cutover_dates(spark, warehouse):
    rows = [
        (date.min, 1, "first", 0),
        (date(1582, 10, 10), 1, "skipped once", 0),
        (date.max, 1, "last", 0),
    ]
    for _ in range(2):
        warehouse[NOTES_SPEC].upsert(make_notes_df(spark, *rows))
    assert_same_rows(warehouse[NOTES_SPEC].read(), rows)


def test_truncated_table_preserves_parquet_schema_and_accepts_new_rows(
    spark, warehouse
):
    table = warehouse[NOTES_SPEC]
    table.append(make_notes_df(spark, (FIRST, 1, "a", 0)))
    table.truncate()
    parquet_df = spark.read.parquet(table.folder.uri)
    assert (parquet_df.columns, parquet_df.count()) == (table.schema.names, 0)
    table.upsert(make_notes_df(spark, (SECOND, 1, "b", 0)))
    assert_same_rows(
        spark.read.parquet(table.folder.uri).select("day", "text"), [(SECOND, "b")]
    )


def test_refuses_to_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes/mine.txt").write_text("precious")
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path))[NOTES_SPEC].truncate()
    assert (tmp_path / "notes/mine.txt").read_text() == "precious"


def test_scratch_stages_rows_in_shared_dir_and_cleans_up_on_exit(spark):
    with scratch(spark) as stage:
        staged_df = stage(spark.range(3))
        scratch_dir = local_path(staged_df.inputFiles()[0]).parent.parent
        assert (
            scratch_dir.parent == local_path(get_shared_dir(spark))
            and staged_df.count() == 3
        )
    assert not scratch_dir.exists()
