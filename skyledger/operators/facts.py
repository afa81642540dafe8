"""Flatten documents into rows for the six fact tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import tables
from skyledger.feeds import PSI_PARAMETERS, REGIONS, STATION_FEEDS
from skyledger.functions.sql import over
from skyledger.operators.entries import (
    DOCUMENT_KEY,
    POSITION_COLUMNS,
    Field,
    Walk,
    number,
    position_label,
    text,
    time,
)
from skyledger.operators.merge import LATEST, deduplicate_by_key, union_all
from skyledger.runtime import checkpoint
from skyledger.sources.table import TableSpec

NETWORK_DAY = ["network_id", "data_date"]
# When two documents contain the same fact, the one that sorts last by these columns is the more recent.
_SOURCE = ["data_date", "loaded_at", "file_name"]


def _flatten_readings(root: Walk) -> DataFrame:
    return (
        root.each("readings")
        .read(observed_at=time("timestamp"))
        .each("data")
        .read(station_id=text("stationId"), value=number("value"))
        .entries(parameter="feed")
    )


def _flatten_station_readings(documents: DataFrame) -> DataFrame:
    return _flatten_readings(
        Walk.over(documents, STATION_FEEDS).read(units=text("reading_unit"))
    )


def _flatten_pm25(documents: DataFrame) -> DataFrame:
    return (
        Walk.over(documents, ["pm25"])
        .each("items")
        .read(observed_at=time("timestamp"))
        .members("readings.pm25_one_hourly", REGIONS, into="station_id")
        .read(value=number(""))
        .entries(parameter="'pm25'", units="'mcg/m3'")
    )


def _flatten_psi(documents: DataFrame) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN '{metric}' THEN '{parameter}'"
        for metric, parameter in PSI_PARAMETERS.items()
    )
    return (
        Walk.over(documents, ["psi"])
        .each("items")
        .read(observed_at=time("timestamp"))
        .members("readings", list(PSI_PARAMETERS), into="metric")
        .members(None, REGIONS, into="station_id")
        .read(value=number(""))
        .entries(parameter=f"CASE metric {when_clauses} END", units="'index'")
        .drop("metric")
    )


def _flatten_uv_index(documents: DataFrame) -> DataFrame:
    """Extract only the first (latest) hour of each record, since the rest repeat the day's earlier hours."""
    return (
        Walk.over(documents, ["uv-index"])
        .each("records")
        .read(observed_at=time("index[0].hour"), value=number("index[0].value"))
        .entries(parameter="'uv_index'", units="'index'")
    )


def _flatten_area_forecasts(documents: DataFrame) -> DataFrame:
    return (
        Walk.over(documents, ["two-hour-forecast"])
        .each("items")
        .read(
            issued_at=time("timestamp"),
            valid_from=time("valid_period.start", required=False),
            valid_to=time("valid_period.end", required=False),
        )
        .each("forecasts")
        .read(area=text("area"), forecast_text=text("forecast"))
        .entries(forecast_code="CAST(NULL AS STRING)")
    )


def _flatten_regional_forecasts(documents: DataFrame) -> DataFrame:
    return (
        Walk.over(documents, ["twenty-four-hour-forecast"])
        .each("records")
        .read(issued_at=time("timestamp"))
        .each("periods")
        .read(
            period_start=time("time_period.start"), period_end=time("time_period.end")
        )
        .members("regions", REGIONS, into="region")
        .read(forecast_text=text("text"), forecast_code=text("code", required=False))
        .entries()
    )


def _outlook_fields(prefix: str = "") -> dict[str, Field]:
    ranges = {
        "temperature": "temperature",
        "humidity": "relative_humidity",
        "wind_speed": "wind.speed",
    }
    return {
        **{
            f"{name}_{end}": number(f"{prefix}{path}.{end}")
            for name, path in ranges.items()
            for end in ("low", "high")
        },
        "wind_direction": text(f"{prefix}wind.direction"),
        "forecast_text": text(f"{prefix}forecast.text"),
        "forecast_code": text(f"{prefix}forecast.code", required=False),
    }


def _flatten_general_forecasts(documents: DataFrame) -> DataFrame:
    return (
        Walk.over(documents, ["twenty-four-hour-forecast"])
        .each("records")
        .read(
            issued_at=time("timestamp"),
            period_start=time("general.valid_period.start"),
            period_end=time("general.valid_period.end"),
        )
        .read(**_outlook_fields("general."))
        .entries()
    )


def _flatten_daily_outlooks(documents: DataFrame) -> DataFrame:
    return (
        Walk.over(documents, ["four-day-forecast"])
        .each("records")
        .read(issued_at=time("timestamp"))
        .each("forecasts")
        .read(
            forecast_date=time("timestamp"),
            day_of_week=text("day"),
            **_outlook_fields(),
        )
        .entries()
    )


@dataclass(frozen=True)
class FactTarget:
    """A fact type, with the function that flattens documents into its entries and its destination table."""

    name: str
    flatten: Callable[[DataFrame], DataFrame]
    table: TableSpec


STATION_MEASUREMENTS = FactTarget(
    "station_measurements", _flatten_station_readings, tables.WEATHER_MEASUREMENTS
)
PM25_MEASUREMENTS = FactTarget(
    "pm25_measurements", _flatten_pm25, tables.WEATHER_MEASUREMENTS
)
PSI_MEASUREMENTS = FactTarget(
    "psi_measurements", _flatten_psi, tables.WEATHER_MEASUREMENTS
)
UV_INDEX_MEASUREMENTS = FactTarget(
    "uv_index_measurements", _flatten_uv_index, tables.NATIONAL_MEASUREMENTS
)
TWO_HOUR_FORECASTS = FactTarget(
    "two_hour_forecasts", _flatten_area_forecasts, tables.TWO_HOUR_FORECASTS
)
REGIONAL_24H_FORECASTS = FactTarget(
    "regional_24h_forecasts", _flatten_regional_forecasts, tables.REGIONAL_24H_FORECASTS
)
GENERAL_24H_FORECASTS = FactTarget(
    "general_24h_forecasts", _flatten_general_forecasts, tables.GENERAL_24H_FORECASTS
)
FOUR_DAY_FORECASTS = FactTarget(
    "four_day_forecasts", _flatten_daily_outlooks, tables.FOUR_DAY_FORECASTS
)

WEATHER_TARGETS = (STATION_MEASUREMENTS, PM25_MEASUREMENTS, PSI_MEASUREMENTS)
ALL_TARGETS = (
    *WEATHER_TARGETS,
    UV_INDEX_MEASUREMENTS,
    TWO_HOUR_FORECASTS,
    REGIONAL_24H_FORECASTS,
    GENERAL_24H_FORECASTS,
    FOUR_DAY_FORECASTS,
)


def select_validation_results(
    entries_by_target: Mapping[FactTarget, DataFrame],
) -> DataFrame:
    """Return the document, position and validation error of each entry across targets, without the value columns."""
    results = (
        entries.selectExpr(
            *DOCUMENT_KEY,
            "loaded_at",
            f"'{target.name}' AS target",
            *POSITION_COLUMNS,
            "problem",
        )
        for target, entries in entries_by_target.items()
    )
    return union_all(results)


def flag_duplicates(entries: DataFrame, spec: TableSpec) -> DataFrame:
    """Mark an entry as invalid if its key already occurred in the same document, preserving any existing error.

    The UV feed republishes its latest hour, so its duplicates are only invalid if the value differs.
    """
    window = over(
        *dict.fromkeys([*DOCUMENT_KEY, *spec.key]), order=", ".join(POSITION_COLUMNS)
    )
    is_uv = spec == tables.NATIONAL_MEASUREMENTS
    is_duplicate = (
        f"value != first(value) {window}" if is_uv else f"row_number() {window} > 1"
    )
    return entries.withColumn(
        "problem",
        F.expr(f"coalesce(problem, IF({is_duplicate}, 'the key is repeated', NULL))"),
    )


def get_invalid_entries(validation_results: DataFrame) -> DataFrame:
    """Return one row per invalid entry, with ``position`` and ``reason``, however many facts it would produce."""
    return (
        validation_results.filter("problem IS NOT NULL")
        .groupBy(*DOCUMENT_KEY, "target", position_label().alias("position"))
        .agg(F.expr("min(problem) AS reason"), F.expr("max(loaded_at) AS loaded_at"))
    )


def count_rejects(validation_results: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return ``entry_count`` and ``bad_entries`` for each document and target that has rejects."""
    group_key = [*DOCUMENT_KEY, "target"]
    return (
        validation_results.join(rejects, group_key, "left_semi")
        .groupBy(*group_key, *POSITION_COLUMNS)
        .agg(F.expr("count(problem) > 0 AS bad"))
        .groupBy(*group_key)
        .agg(F.expr("count(*) AS entry_count"), F.expr("count_if(bad) AS bad_entries"))
    )


def build_fact_rows(entries: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate valid entries to one row per natural key of a fact table.

    Values come from the last position in the latest document. Only the units come from the earliest document.
    """
    update_cols = [
        name for name in spec.content_columns if name not in (*spec.key, *spec.kept)
    ]
    return deduplicate_by_key(
        entries, spec.key, _SOURCE, update_cols, spec.kept, POSITION_COLUMNS
    )


def select_valid_entries(entries: DataFrame, spec: TableSpec) -> DataFrame:
    """Project already validated entries onto a fact table's columns, plus their source document and position."""
    return entries.selectExpr(
        *spec.content_columns,
        f"struct({', '.join(_SOURCE)}) AS {LATEST}",
        *POSITION_COLUMNS,
    )


def extract_valid_facts(documents: DataFrame, target: FactTarget) -> DataFrame:
    """Build a target's fact rows directly from documents, excluding network-days where it has an invalid entry."""
    entries = checkpoint(target.flatten(documents))
    invalid_days = entries.filter("problem IS NOT NULL").select(*NETWORK_DAY).distinct()
    valid_facts = build_fact_rows(
        entries.join(invalid_days, NETWORK_DAY, "left_anti"), target.table
    )
    return valid_facts.select(*target.table.content_columns)


def find_duplicate_readings(documents: DataFrame) -> DataFrame:
    """Return station readings that are duplicated in raw documents, with their minimum, maximum and latest values."""
    key = tables.WEATHER_MEASUREMENTS.key
    readings = _flatten_readings(Walk.over(documents, STATION_FEEDS)).filter(
        "problem IS NULL"
    )
    daily_stats = readings.groupBy(*key, "data_date").agg(
        F.expr("count(*) AS times"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr(
            "max_by(value, shiftleft(CAST(outer_index AS BIGINT), 32) + inner_index) AS final"
        ),
    )
    key_stats = daily_stats.groupBy(*key).agg(
        F.expr("sum(times) AS occurrences"),
        F.expr("count(*) AS file_days"),
        F.expr("max(times) > 1 AS within_document"),
        F.expr("min(low) AS min_value"),
        F.expr("max(high) AS max_value"),
        F.expr("max_by(final, data_date) AS last_value"),
    )
    return key_stats.filter("occurrences > 1")
