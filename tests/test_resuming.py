"""Tests that a resumed run does not reparse or rewrite data already written by the interrupted run."""

from datetime import datetime

from skyledger import tables
from skyledger.operators import facts
from skyledger.plans import drill
from skyledger.plans import load as loading
from skyledger.plans.merges import merge_facts
from tests.support.tables import assert_same_rows, list_data_files, make_dataframe
from tests.test_entry_merging import make_station_document


def test_repeated_merge_rewrites_only_affected_files(spark, warehouse):
    table = warehouse[tables.WEATHER_MEASUREMENTS]
    stations = [f'"S{i}"' for i in range(41)]

    def merge_and_list_files(num_stations: int) -> set:
        merge_facts(
            warehouse,
            make_station_document(spark, *stations[:num_stations]),
            [facts.STATION_MEASUREMENTS],
        )
        assert_same_rows(
            table.read().select("station_id", "value"),
            [(f"S{n}", float(n)) for n in range(num_stations)],
        )
        return set(list_data_files(table.folder))

    initial_files = merge_and_list_files(40)
    assert merge_and_list_files(40) == initial_files
    assert set() < merge_and_list_files(41) & initial_files < initial_files
    table.upsert(table.content().selectExpr("* EXCEPT (value)", "-1 AS value"))
    merge_and_list_files(41)


def test_resumed_load_does_not_reparse_stored_files(spark, warehouse, monkeypatch):
    raw_table = warehouse[tables.RAW_DOCUMENTS]
    parsed_files = []
    original_validate = loading.validate_documents

    def make_archive(*payloads: str):
        files = [
            (1, "uv-index", f"2024030{day}.json", payload, datetime(2024, 3, 9))
            for day, payload in enumerate(payloads, 1)
        ]
        return make_dataframe(spark, "landing_files", files)

    def validate_spy(files_df, *args):
        parsed_files.extend(
            file.file_name for file in files_df.filter("content IS NOT NULL").collect()
        )
        return original_validate(files_df, *args)

    # Synthetic test documents.
    unchanged_doc, old_doc, new_doc = (
        f'{{"records": [{{"note": "{note}"}}]}}' for note in ("same", "old", "new")
    )
    warehouse[tables.LOAD_LEDGER].create()
    assert drill.run_until_blocked_write(
        warehouse,
        [tables.LOAD_LEDGER],
        lambda target_warehouse: loading.load(
            target_warehouse, archive=make_archive(unchanged_doc, old_doc)
        ),
    )
    first_ingested_at = raw_table.read().first().ingestion_timestamp
    monkeypatch.setattr(loading, "validate_documents", validate_spy)
    outcomes_df = loading.load(warehouse, archive=make_archive(unchanged_doc, new_doc))

    assert parsed_files == ["20240302.json"]
    assert [file.outcome for file in outcomes_df.collect()] == ["replaced", "replaced"]
    notes_df = raw_table.read().selectExpr(
        "day(data_date)", "get_json_object(validated_data, '$.records[0].note')"
    )
    assert_same_rows(notes_df, [(1, "same"), (2, "new")])
    assert all(
        document.ingestion_timestamp > first_ingested_at
        for document in raw_table.read().collect()
    )
    assert warehouse[tables.LOAD_LEDGER].read().count() == 2
