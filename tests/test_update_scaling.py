"""Test that the results of an update batch are read from the table without shuffling its rows again."""

from datetime import datetime

from skyledger.queries.facts import upsert_measurement_updates
from tests.support.tables import assert_same_rows, write_snapshot
from tests.support.tasks import iter_executed_plan_nodes


def test_upsert_result_is_read_without_join(spark, tmp_path):
    timestamp = datetime(2024, 2, 1)
    existing_rows = [
        (i, 1, timestamp, f"S{i}", "temperature", 20.0, "C") for i in (1, 2)
    ]
    updates = [
        (i, 1, timestamp, station_id, "temperature", 21.0 + i, "K", timestamp)
        for i, station_id in enumerate(["S2", "S2", "S3"])
    ]
    snapshot = write_snapshot(
        tmp_path, measurements=existing_rows, measurement_updates=updates * 2
    )
    result_df = upsert_measurement_updates(spark, str(snapshot))
    assert not any(
        "Join" in node.nodeName() for node in iter_executed_plan_nodes(result_df)
    )
    assert_same_rows(
        result_df.select(
            "station_id", "value", "units", "was_stored", "updates_applied"
        ),
        [
            ("S1", 20.0, "C", True, 0),
            ("S2", 22.0, "C", True, 2),
            ("S3", 23.0, "K", False, 1),
        ],
    )
