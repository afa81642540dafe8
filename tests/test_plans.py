"""Tests for the physical plan properties that determine whether a query scales on a large cluster."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from skyledger import tables
from skyledger.analytics.climate import get_latest_readings
from skyledger.operators.facts import ALL_TARGETS
from skyledger.queries.catalog import all_queries
from skyledger.runtime import checkpoint
from skyledger.sources.snapshot import read_documents, read_table
from tests.support.tables import make_dataframe

SLOW_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|EvalPython|InPandas|InArrow"


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def small(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.mark.parametrize("target", ALL_TARGETS, ids=lambda target: target.name)
def test_flatten_pushes_down_feed_filter_and_parses_json_once(
    spark, small, plan_of, target
):
    plan = plan_of(
        target.flatten(read_documents(spark, small)).where("problem IS NULL")
    )
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(parameter", plan)
    assert plan.count("parseJson") == 1
    assert not re.search(SLOW_OPERATORS, plan)


@pytest.mark.parametrize(
    "name",
    ["unwrap_envelopes", "assemble_pages", "normalize_payloads", "schema_drift_report"],
)
def test_document_queries_parse_json_once_and_avoid_slow_operators(
    spark, small, plan_of, name
):
    plan = plan_of(all_queries()[name](spark, small))
    assert plan.count("parseJson") == 1
    assert not re.search(SLOW_OPERATORS, plan)


@pytest.mark.parametrize(
    "name", ["stuck_sensor_runs", "rain_events", "haze_episodes", "humid_heat"]
)
def test_series_queries_push_down_filters_and_partition_by_time_slice(
    spark, small, plan_of, name
):
    plan = plan_of(all_queries()[name](spark, small))
    assert re.search(r"PushedFilters: .*EqualTo\(parameter", plan)
    assert "units" not in plan and "measurement_id" not in plan
    assert "slice#" in re.search(r"hashpartitioning\(.*", plan)[0]
    assert not re.search(SLOW_OPERATORS, plan)


def test_latest_readings_applies_window_group_limit_before_shuffle(
    spark, small, plan_of
):
    plan = plan_of(get_latest_readings(read_table(spark, small, "measurements")))
    assert plan.index("row_number(), 2, Partial") < plan.index("hashpartitioning")


def test_read_prunes_day_partitions(spark, warehouse):
    table = warehouse[tables.WEATHER_MEASUREMENTS]
    table.append(
        make_dataframe(
            spark,
            "measurements",
            [(d, 1, datetime(2024, 3, d), "S1", "pm25", 1.0, "u") for d in (1, 2)],
        )
    )
    assert {
        file.split("/")[-3] for file in table.read({date(2024, 3, 2)}).inputFiles()
    } == {"day=2024-03-02"}


@pytest.fixture
def plans_run(spark, monkeypatch):
    """Capture the physical plan of every Parquet write and checkpoint, with automatic broadcast joins disabled."""
    plans, dataframe_cls = [], type(spark.range(0))

    def with_plan_capture(method, get_df):
        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().executedPlan())
            return method(self, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        with_plan_capture(dataframe_cls.checkpoint, lambda df: df.select("*")),
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield plans
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def count_shuffles(plan, column_pattern: str) -> int:
    """Count the shuffles whose output includes a column matching `column_pattern`."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffles(plan.executedPlan(), column_pattern)
    is_matching_shuffle = plan.nodeName() == "Exchange" and bool(
        re.search(rf"\b({column_pattern})#", plan.output().toString())
    )
    return is_matching_shuffle + sum(
        count_shuffles(plan.children().apply(i), column_pattern)
        for i in range(plan.children().size())
    )


def test_upsert_shuffles_existing_rows_once(spark, small, warehouse, plans_run):
    table = warehouse[tables.WEATHER_MEASUREMENTS]
    readings_df = read_table(spark, small, "measurements")
    table.append(readings_df)
    table.upsert(readings_df.drop("measurement_id"))
    assert count_shuffles(plans_run[-1], "measurement_id") == 1
