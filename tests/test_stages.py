"""Tests for the outputs and rerun behaviour of the extract, load and transform stages."""

import json
import logging
from datetime import date, datetime

import pytest

from skyledger import tables
from skyledger.functions.clock import DateRange
from skyledger.operators.ledgers import pending_dates
from skyledger.plans.drill import run_until_blocked_write
from skyledger.plans.load import clear_raw, load
from skyledger.plans.metrics import count_by_event_time
from skyledger.plans.transform import rebuild, transform
from tests.support.documents import write_landing_file, make_station_document
from tests.support.tables import assert_same_rows, list_data_files, make_dataframe

DAYS = FIRST, SECOND, THIRD, FOURTH = [date(2024, 12, day) for day in range(1, 5)]


def make_temperature_document(day: int, value: object, **kwargs) -> dict:
    return make_station_document(
        (f"2024-12-{day:02}T00:01:00+08:00", "S1", value), **kwargs
    )


@pytest.fixture
def networks(spark):
    return make_dataframe(spark, "network_id bigint", [(1,)])


def test_load_reads_nested_directories_quarantines_failures_and_is_idempotent(
    warehouse,
):
    write_landing_file(
        warehouse,
        "temperature",
        "20241201_temperature.json",
        make_temperature_document(1, 26.5),
    )
    write_landing_file(warehouse, "temperature", "20241202_temperature.json", "")
    write_landing_file(
        warehouse, "temperature", "notes (old).json", make_temperature_document(1, 0)
    )
    write_landing_file(warehouse, "wbgt", "20241201_wbgt.json", {"records": []})

    in_range_df = load(warehouse, DateRange(SECOND, THIRD), ["temperature"]).select(
        "file_name", "outcome"
    )
    assert_same_rows(
        in_range_df,
        [("20241202_temperature.json", "failed"), ("notes (old).json", "undated")],
    )
    assert_same_rows(
        load(warehouse).groupBy("outcome").count(),
        [("inserted", 1), ("failed", 2), ("unsupported", 1)],
    )
    assert_same_rows(
        warehouse[tables.QUARANTINED_FILES].read().select("file_path", "error"),
        [
            ("temperature/20241202_temperature.json", "not a JSON object"),
            ("temperature/notes (old).json", "the file name gives no date"),
        ],
    )
    stored_doc = json.loads(
        warehouse[tables.RAW_DOCUMENTS].read().first().validated_data
    )
    assert (stored_doc["reading_unit"], stored_doc["stations"][0]["device_id"]) == (
        "deg C",
        "D1",
    )

    files_before = list_data_files(warehouse.root)
    assert load(warehouse).filter("outcome = 'unchanged'").count() == 1
    assert list_data_files(warehouse.root) == files_before


def test_load_ledger_only_lists_stored_documents(warehouse):
    def get_row_counts() -> list[int]:
        return [
            warehouse[spec].read().count()
            for spec in (tables.RAW_DOCUMENTS, tables.LOAD_LEDGER)
        ]

    clear_raw(warehouse)
    write_landing_file(
        warehouse,
        "temperature",
        "20241201_temperature.json",
        make_temperature_document(1, 26.5),
    )
    assert run_until_blocked_write(
        warehouse, [tables.RAW_DOCUMENTS], load
    ) and get_row_counts() == [0, 0]
    assert run_until_blocked_write(
        warehouse, [tables.LOAD_LEDGER], load
    ) and get_row_counts() == [1, 0]
    load(warehouse)
    assert get_row_counts() == [1, 1]
    assert run_until_blocked_write(
        warehouse, [tables.RAW_DOCUMENTS], clear_raw
    ) and get_row_counts() == [1, 0]


def test_load_marks_days_pending_despite_null_or_future_completion_time(
    spark, warehouse
):
    ledger = warehouse[tables.TRANSFORM_LEDGER]
    completion_times = [None, datetime(2999, 1, 1), None]
    ledger_rows = [
        (1, day, "[]", datetime(2024, 12, 5), completed_at, "completed")
        for day, completed_at in zip(DAYS, completion_times)
    ]
    ledger.append(make_dataframe(spark, "transform_ledger", ledger_rows))
    for day in (1, 2):
        write_landing_file(
            warehouse,
            "temperature",
            f"2024120{day}_temperature.json",
            make_temperature_document(day, 26.5),
        )
    load(warehouse)
    pending_df = pending_dates(
        warehouse[tables.RAW_DOCUMENTS].read(), ledger.read(), DateRange(FIRST, THIRD)
    )
    assert_same_rows(
        pending_df.select("data_date", "reason"),
        [(FIRST, "reloaded"), (SECOND, "reloaded")],
    )


def test_transform_reprocesses_only_interrupted_failed_and_reloaded_days(warehouse):
    def transform_and_get_statuses() -> list[str]:
        return [
            row.status for row in transform(warehouse).orderBy("data_date").collect()
        ]

    measurements = warehouse[tables.WEATHER_MEASUREMENTS]
    ledger = warehouse[tables.TRANSFORM_LEDGER]
    write_landing_file(
        warehouse,
        "temperature",
        "20241201_temperature.json",
        make_temperature_document(1, 26.5),
    )
    write_landing_file(
        warehouse,
        "temperature",
        "20241203_temperature.json",
        make_temperature_document(3, None, name="Renamed"),
    )
    write_landing_file(
        warehouse,
        "humidity",
        "20241203_humidity.json",
        make_temperature_document(3, 80),
    )
    write_landing_file(
        warehouse,
        "temperature",
        "20241204_temperature.json",
        make_temperature_document(1, 30, unit="°C", name="Newest"),
    )
    load(warehouse)

    assert run_until_blocked_write(warehouse, [tables.WEATHER_MEASUREMENTS], transform)
    assert_same_rows(
        ledger.read().select("status", "completed_at"), [("started", None)] * 4
    )
    assert transform_and_get_statuses() == [
        "completed",
        "completed",
        "failed",
        "completed",
    ]
    assert_same_rows(
        ledger.read({SECOND, THIRD}).select("feeds_json"),
        [("[]",), ('["humidity","temperature"]',)],
    )
    assert_same_rows(measurements.read().select("value", "units"), [(30.0, "deg C")])
    rejected_df = (
        warehouse[tables.REJECTED_ENTRIES]
        .read()
        .select("data_date", "feed", "position", "reason")
    )
    assert_same_rows(
        rejected_df, [(THIRD, "temperature", "[0][0]", "value is missing")]
    )

    write_landing_file(
        warehouse,
        "temperature",
        "20241201_temperature.json",
        make_temperature_document(1, 11, name="Revised"),
    )
    write_landing_file(
        warehouse,
        "temperature",
        "20241203_temperature.json",
        make_temperature_document(3, 28),
    )
    load(warehouse)
    assert transform_and_get_statuses() == [
        "completed",
        "skipped",
        "completed",
        "skipped",
    ]
    assert_same_rows(measurements.read().select("value"), [(30.0,), (28.0,), (80.0,)])
    assert warehouse[tables.STATIONS].read().first().name == "Newest"

    incremental_rows = measurements.content().collect()
    files_before = list_data_files(warehouse.root)
    assert transform_and_get_statuses() == ["skipped"] * 4
    assert list_data_files(warehouse.root) == files_before
    measurements.upsert(measurements.content().replace("S1", "stray"))
    rebuild(warehouse)
    assert_same_rows(measurements.content(), incremental_rows)
    assert warehouse[tables.STATIONS].read().count() == 1


def test_count_by_event_time_supports_cutoff_at_start_of_end_day(spark):
    event_times = [
        datetime(2024, 11, 30, 23, 59),
        datetime(2024, 12, 2),
        datetime(2024, 12, 2, 0, 1),
    ]
    facts = {
        "events": (
            make_dataframe(
                spark,
                "network_id bigint, seen_at timestamp_ntz",
                [(1, seen_at) for seen_at in event_times],
            ),
            "seen_at",
        )
    }
    assert_same_rows(
        count_by_event_time(facts, FIRST, SECOND), [(1, "events", 2, 2, 3, 3)]
    )
    assert_same_rows(
        count_by_event_time(facts, FIRST, SECOND, whole_end_day=False),
        [(1, "events", 1, 2, 2, 3)],
    )
