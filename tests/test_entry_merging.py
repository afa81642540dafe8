"""Tests that upserting entries takes a single shuffle and gives the same rows as deduplicating them first."""

from datetime import date

from pyspark.sql import DataFrameWriter

from skyledger import tables
from skyledger.operators import facts
from skyledger.operators.entries import POSITION_COLUMNS, raw_as_documents
from skyledger.plans.merges import merge_facts
from skyledger.sources.warehouse import Warehouse
from tests.support.tables import assert_same_rows, make_dataframe
from tests.test_plans import count_shuffles


def generate_entries(spark, seed: int):
    """Generate entries with low-cardinality keys and sources to cover every kind of tie, within and across batches."""

    def random_int_sql(salt: int, cardinality: int) -> str:
        return f"pmod(hash(id, {seed}, {salt}), {cardinality})"

    return spark.range(300, numPartitions=2).selectExpr(
        f"CAST({random_int_sql(1, 2)} AS BIGINT) AS network_id",
        f"TIMESTAMP_NTZ'2024-03-01' + INTERVAL 1 DAY * {random_int_sql(2, 2)} AS observed_at",
        f"concat('S', {random_int_sql(3, 30)}) AS station_id",
        "'temperature' AS parameter",
        f"CAST({random_int_sql(4, 99)} AS DOUBLE) AS value",
        f"concat('unit ', {random_int_sql(5, 9)}) AS units",
        f"DATE'2024-03-01' + {random_int_sql(6, 2)} AS data_date",
        f"IF({random_int_sql(7, 2)} = 0, NULL, TIMESTAMP_NTZ'2024-03-05') AS loaded_at",
        f"concat('file ', {random_int_sql(8, 2)}) AS file_name",
        f"{random_int_sql(9, 2)} AS outer_index",
        f"{random_int_sql(10, 2)} AS inner_index",
    )


def make_station_document(spark, *station_ids: str):
    """Build a synthetic document with one reading per station ID. Each ID is given as a JSON literal."""
    data = ", ".join(
        f'{{"stationId": {station_id}, "value": {index}}}'
        for index, station_id in enumerate(station_ids)
    )
    payload = f'{{"reading_unit": "mm", "readings": [{{"timestamp": "2024-03-01T10:00:00+08:00", "data": [{data}]}}]}}'
    return raw_as_documents(
        make_dataframe(
            spark,
            "raw_documents",
            [(1, date(2024, 3, 1), "reading", "rainfall", payload, None)],
        )
    )


def test_upserting_entries_matches_upserting_deduplicated_rows(spark):
    spec = tables.WEATHER_MEASUREMENTS
    actual_table = Warehouse.fresh(spark)[spec]
    expected_table = Warehouse.fresh(spark)[spec]
    existing_rows = facts.build_fact_rows(
        generate_entries(spark, 0).filter("value < 10"), spec
    ).selectExpr(
        *spec.content_columns,
        "-1 - pmod(hash(*), 1000000) AS measurement_id",
        "7 AS updates_applied",
    )
    actual_table.append(existing_rows)
    expected_table.append(existing_rows)
    for seed in (1, 2):
        entries = generate_entries(spark, seed)
        actual_table.upsert_entries(
            facts.select_valid_entries(entries, spec), POSITION_COLUMNS
        )
        expected_table.upsert(facts.build_fact_rows(entries, spec))
    projection = (
        "least(measurement_id, 0)",
        f"to_json(struct({', '.join(spec.schema.names[1:])}))",
    )
    assert_same_rows(
        actual_table.read().selectExpr(*projection),
        expected_table.read().selectExpr(*projection),
    )


def test_merge_facts_shuffles_entries_once(spark, warehouse, monkeypatch):
    plans, write_parquet = [], DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan())
        write_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    merge_facts(
        warehouse,
        make_station_document(spark, '"S1"', '"S1"'),
        [facts.STATION_MEASUREMENTS],
    )
    assert max(count_shuffles(plan, "station_id") for plan in plans) == 1
    assert_same_rows(
        warehouse[tables.WEATHER_MEASUREMENTS].read().select("station_id", "value"),
        [("S1", 1.0)],
    )


def test_only_strings_and_integers_are_read_as_text(spark):
    valid_ids = {
        '"S1"': "S1",
        '""': "",
        '"true"': "true",
        '"1.5"': "1.5",
        '"{}"': "{}",
        "-7": "-7",
        "9" * 25: "9" * 25,
    }
    invalid_ids = [
        "true",
        "false",
        "null",
        "1.5",
        "-0.5",
        "1e2",
        "1e999",
        "-1e999",
        "[]",
        "{}",
    ]
    entries = facts.STATION_MEASUREMENTS.flatten(
        make_station_document(spark, *valid_ids, *invalid_ids)
    ).orderBy("inner_index")
    assert [entry.station_id for entry in entries.collect()] == [
        *valid_ids.values(),
        *[None] * len(invalid_ids),
    ]
