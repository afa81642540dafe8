"""End-to-end CLI tests, from an empty directory to published tables."""

from datetime import date, datetime

from skyledger import tables
from skyledger.cli import main
from skyledger.plans.retention import DAILY_SUMMARIES
from skyledger.plans.rollups import HOURLY_ROLLUP
from skyledger.sources.database import Database
from skyledger.sources.warehouse import Warehouse
from tests.support.documents import build_api_response, make_station_document
from tests.support.tables import assert_same_rows, write_snapshot


def test_run_publish_and_maintenance_commands(spark, tmp_path, capsys):
    body = build_api_response(
        make_station_document(("2024-12-01T00:01:00+08:00", "S1", 26.5))
    )
    pages = [
        (n, 1, feed, date(2024, 12, 1), 1, 200, body, datetime(2025, 1, 1))
        for n, feed in enumerate(["temperature", "humidity"])
    ]
    snapshot = str(write_snapshot(tmp_path, api_pages=pages))
    root = str(tmp_path / "my warehouse")
    warehouse = Warehouse(spark, root)

    main(
        [
            "run",
            root,
            "--replay",
            snapshot,
            "--start",
            "2024-12-01",
            "--end",
            "2024-12-02",
            "--feeds",
            "temperature",
        ]
    )
    assert "weather_measurements_count" in capsys.readouterr().out
    metrics = dict(
        warehouse[tables.RUN_METRICS]
        .read()
        .filter("value > 0")
        .select("metric", "value")
        .collect()
    )
    expected_counts = dict.fromkeys(
        [
            "downloaded_files",
            "download_failed",
            "processed_files",
            "weather_measurements_count",
        ],
        1,
    )
    assert metrics == {**expected_counts, "processed_dates": 2}

    database = Database.from_settings(spark, or_embedded=True)
    try:
        main(
            [
                "publish",
                root,
                "--start",
                "2024-12-01",
                "--conf",
                f"spark.skyledger.database.url={database.url}",
            ]
        )
    finally:
        spark.conf.unset("spark.skyledger.database.url")
    for spec in (tables.STATIONS, tables.WEATHER_MEASUREMENTS):
        assert_same_rows(
            database.read(spark, spec.name, "network_id"), warehouse[spec].content()
        )

    main(["roll-up", root])
    main(["retain", root, "2024-12-02"])
    main(["clear-raw", root])
    specs = (
        HOURLY_ROLLUP,
        DAILY_SUMMARIES,
        tables.WEATHER_MEASUREMENTS,
        tables.RAW_DOCUMENTS,
    )
    assert [warehouse[spec].read().count() for spec in specs] == [1, 1, 0, 0]


def test_query_command_writes_all_rows(spark, sample_data, tmp_path):
    main(
        [
            "query",
            "changed_files",
            str(sample_data / "sf0.001"),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    files = spark.read.parquet(str(sample_data / "sf0.001/landing_files.parquet"))
    assert spark.read.parquet(str(tmp_path / "result")).count() == files.count()
