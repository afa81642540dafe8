"""Tests for streaming jobs with restarts, late-arriving data and duplicate rows."""

from datetime import datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from skyledger import tables
from skyledger.plans.drill import run_until_blocked_write
from skyledger.plans.updates import REJECTED_UPDATES
from skyledger.sources.snapshot import SCHEMAS
from skyledger.streaming import heat, rain, readings
from skyledger.streaming.batches import run_available_now
from skyledger.streaming.landing import follow_landing_area
from tests.support.documents import write_landing_file, make_station_document
from tests.support.tables import (
    assert_same_rows,
    list_data_files,
    make_dataframe,
    local_path,
)

MIDNIGHT = datetime(2024, 3, 1)
_ids = count()


def make_timestamp(minutes: int) -> datetime:
    return MIDNIGHT + timedelta(minutes=minutes)


def update(parameter: str, minutes: int, value: float, station_id: str = "S1") -> tuple:
    return (
        next(_ids),
        1,
        make_timestamp(minutes),
        station_id,
        parameter,
        value,
        "u",
        MIDNIGHT,
    )


def run_stream_with_rows(warehouse, job, *rows: tuple) -> None:
    """Append rows to the source directory and run the job from its checkpoint on all available data."""
    source_uri = (warehouse.root / "inbox").uri
    make_dataframe(warehouse.spark, "measurement_updates", rows).coalesce(1).write.mode(
        "append"
    ).parquet(source_uri)
    run_available_now(
        job(
            warehouse,
            warehouse.spark.readStream.schema(SCHEMAS["measurement_updates"]).parquet(
                source_uri
            ),
        )
    )


def test_late_reading_merges_two_rain_sessions(warehouse):
    sessions_table = warehouse[rain.RAIN_SESSIONS]
    early_update = update("rainfall", -45, 1.0)
    run_stream_with_rows(
        warehouse, rain.track_rain_sessions, early_update, update("rainfall", 45, 2.0)
    )
    assert sessions_table.read().count() == 2
    run_stream_with_rows(
        warehouse,
        rain.track_rain_sessions,
        early_update,
        update("rainfall", 0, 0.2, "S2"),
    )
    assert_same_rows(
        sessions_table.read(), [(1, make_timestamp(-45), make_timestamp(45), 3, 2, 2.0)]
    )


def test_open_alert_persists_across_restarts_and_is_updated_by_late_readings(warehouse):
    def run_alert_stream(*temperatures: tuple[int, float]):
        run_stream_with_rows(
            warehouse,
            heat.track_heat_alerts,
            *(update("temperature", *reading) for reading in temperatures)
        )
        return (
            warehouse[heat.HEAT_ALERTS]
            .read()
            .select("raised_at", "cleared_at", "readings")
        )

    assert_same_rows(run_alert_stream((10, 33.0)), [(make_timestamp(10), None, 1)])
    assert_same_rows(
        run_alert_stream((5000, 31.0), (5010, 34.0)), [(make_timestamp(10), None, 3)]
    )
    assert_same_rows(
        run_alert_stream((-10, 35.0), (20, 30.9), (10, 20.0)),
        [(make_timestamp(-10), make_timestamp(20), 2), (make_timestamp(5010), None, 1)],
    )


def test_late_reading_rewrites_only_partitions_with_changed_alerts(warehouse):
    daily_pattern = (9, 34.0), (60, 25.0)
    initial_updates = [
        update("temperature", 1440 * day + minute, value)
        for day in range(3)
        for minute, value in daily_pattern
    ]
    run_stream_with_rows(warehouse, heat.track_heat_alerts, *initial_updates)
    alerts_table = warehouse[heat.HEAT_ALERTS]
    files_before = list_data_files(alerts_table.folder)
    run_stream_with_rows(
        warehouse, heat.track_heat_alerts, update("temperature", 20, 36.0)
    )
    assert [
        file.parent.name for file in files_before - list_data_files(alerts_table.folder)
    ] == ["day=2024-03-01"]
    assert_same_rows(
        alerts_table.read().select("readings", "peak_temperature"),
        [(2, 36.0), (1, 34.0), (1, 34.0)],
    )


def test_update_batch_replay_is_idempotent_and_records_rejections_once(warehouse):
    batch = update("pm25", 0, 1.0), update("pm25", 0, 2.0), update("pm25", 5, None)
    with pytest.raises(StreamingQueryException):
        run_until_blocked_write(
            warehouse,
            [REJECTED_UPDATES],
            lambda wh: run_stream_with_rows(wh, readings.upsert_measurements, *batch),
        )
    run_stream_with_rows(warehouse, readings.upsert_measurements, batch[0], batch[2])
    assert_same_rows(
        warehouse[readings.CURRENT_MEASUREMENTS].read().select("observed_at", "value"),
        [(make_timestamp(0), 2.0)],
    )
    assert_same_rows(
        warehouse[REJECTED_UPDATES].read().select("update_id", "reason"),
        [(batch[2][0], "no value")],
    )


def test_correction_retracts_reading_from_rolling_totals(warehouse):
    run_stream_with_rows(
        warehouse, rain.track_rolling_rainfall, update("rainfall", 30, 1.0)
    )
    assert warehouse[rain.ROLLING_RAINFALL].read().count() == 3
    run_stream_with_rows(
        warehouse, rain.track_rolling_rainfall, update("rainfall", 30, -999.0)
    )
    assert warehouse[rain.ROLLING_RAINFALL].read().count() == 0


def test_replay_after_partial_batch_failure_emits_each_dew_point_once(warehouse):
    batch = update("temperature", 0, 25.0), update("humidity", 0, 100.0)
    with pytest.raises(StreamingQueryException):
        run_until_blocked_write(
            warehouse,
            [heat.DEW_POINTS],
            lambda wh: run_stream_with_rows(wh, heat.emit_dew_points, *batch),
        )
    run_stream_with_rows(warehouse, heat.emit_dew_points, *batch)
    assert_same_rows(warehouse[heat.DEW_POINTS].read().select("dew_point"), [(25.0,)])


def test_landing_stream_ranks_files_by_modification_time_not_arrival_order(warehouse):
    def make_document(value: object, unit: str) -> dict:
        return make_station_document(
            ("2024-03-01T00:00:00", "S1", value), unit=unit, name=unit
        )

    write_landing_file(
        warehouse,
        "temperature",
        "20240301_fix (2).json",
        make_document(2, "newer"),
        modified_at=make_timestamp(120),
    )
    follow_landing_area(warehouse)
    write_landing_file(
        warehouse,
        "temperature",
        "20240301_temperature.json",
        make_document(1, "older"),
        modified_at=make_timestamp(60),
    )
    write_landing_file(
        warehouse, "humidity", "20240301_humidity.json", make_document("n/a", "%")
    )
    follow_landing_area(warehouse)
    assert_same_rows(
        warehouse[tables.WEATHER_MEASUREMENTS].read().select("value", "units"),
        [(2.0, "older")],
    )
    assert_same_rows(warehouse[tables.STATIONS].read().select("name"), [("newer",)])
    loaded_df = (
        warehouse[tables.LOAD_LEDGER]
        .read()
        .filter("parameter = 'temperature'")
        .select("file_path", "modified_at")
    )
    assert_same_rows(
        loaded_df, [("temperature/20240301_fix (2).json", make_timestamp(120))]
    )
    quarantined_df = (
        warehouse[tables.QUARANTINED_FILES].read().select("file_path", "error")
    )
    assert_same_rows(
        quarantined_df, [("humidity/20240301_humidity.json", "value is unreadable")]
    )

    files_before = list_data_files(warehouse.root)
    follow_landing_area(warehouse)
    assert list_data_files(warehouse.root) == files_before


def test_landing_stream_quarantines_empty_file_and_reprocesses_modified_file(warehouse):
    for minute, value in ((1, 20), (2, 25)):
        document = make_station_document(("2024-03-01T00:00:00", "S1", value))
        write_landing_file(
            warehouse,
            "temperature",
            "20240301_temperature.json",
            document,
            modified_at=make_timestamp(minute),
        )
        if minute == 1:
            (
                local_path(warehouse.landing_root)
                / "1/temperature/20240302_temperature.json"
            ).touch()
        follow_landing_area(warehouse)
    assert_same_rows(
        warehouse[tables.WEATHER_MEASUREMENTS].read().select("value"), [(25.0,)]
    )
    quarantined_df = (
        warehouse[tables.QUARANTINED_FILES].read().select("file_path", "error")
    )
    assert_same_rows(
        quarantined_df, [("temperature/20240302_temperature.json", "not a JSON object")]
    )
