"""Tests for publishing, using a Derby database embedded in the test JVM."""

import math
from dataclasses import replace
from datetime import datetime

import pytest

from skyledger.sources.database import Database
from tests.support.tables import assert_same_rows, make_dataframe

COLUMNS = "id bigint, noted_at timestamp_ntz, level double, text string"
KEY = ["id", "noted_at"]
NOTED_AT = datetime(2024, 3, 10, 2, 30, 0, 999999)


@pytest.fixture(scope="module")
def database(spark) -> Database:
    return replace(Database.from_settings(spark, or_embedded=True), batch_size=7)


def test_publish_upserts_without_creating_duplicates(spark, database):
    first_batch = [(row_id, NOTED_AT, row_id / 3, "old ") for row_id in range(30)]
    second_batch = [
        (row_id, NOTED_AT, math.nan, None if row_id % 2 else "é😀 " * 20_000)
        for row_id in range(25, 35)
    ]
    for rows in (first_batch, second_batch, second_batch + second_batch, []):
        database.publish(make_dataframe(spark, COLUMNS, rows), "notes", KEY)
    expected = first_batch[:25] + [
        (row_id, noted_at, None, text) for row_id, noted_at, _, text in second_batch
    ]
    assert_same_rows(
        database.read(spark, "notes", split_by="id"), expected, tolerance=0
    )


def test_constraint_violation_leaves_target_table_unchanged(spark, database):
    database.publish(
        make_dataframe(spark, COLUMNS, [(1, NOTED_AT, 1.0, "kept")]), "guarded", KEY
    )
    with pytest.raises(Exception, match="NULL"):
        database.publish(
            make_dataframe(
                spark,
                COLUMNS,
                [(1, NOTED_AT, 2.0, "changed"), (2, None, 2.0, "keyless")],
            ),
            "guarded",
            KEY,
        )
    assert_same_rows(
        database.read(spark, "guarded", split_by="id"), [(1, NOTED_AT, 1.0, "kept")]
    )


def test_from_settings_requires_database_url(spark):
    with pytest.raises(RuntimeError, match="spark.skyledger.database.url"):
        Database.from_settings(spark)


def test_publish_rejects_jvm_timezone_that_shifts_timestamps(spark, database):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("Europe/Paris"))
    try:
        with pytest.raises(Exception, match="user.timezone=UTC"):
            database.publish(
                make_dataframe(spark, COLUMNS, [(1, NOTED_AT, 1.0, "shifted")]),
                "zoned",
                KEY,
            )
    finally:
        timezone_class.setDefault(original_timezone)
