"""Forecast timelines, revisions and verification against observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.climate import daily_extremes
from skyledger.functions.weather import finite_or_null, is_usable_reading, zero_if_tiny
from skyledger.operators.series import (
    LAST_FOLD,
    STATION_KEY,
    aggregate_preceding,
    interval_join,
    min_following,
)
from skyledger.operators.spatial import select_valid_locations, find_nearest
from skyledger.runtime import checkpoint

_AREA_KEY = ["network_id", "area"]


def _ascii_lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def build_forecast_timeline(forecasts: DataFrame) -> DataFrame:
    """Build each area's forecast timeline. A forecast is effective until it expires or a later one takes effect."""
    effective = forecasts.filter("valid_from IS NOT NULL").selectExpr(
        "forecast_id",
        *_AREA_KEY,
        "issued_at",
        "greatest(issued_at, valid_from) AS in_force_from",
        "valid_to",
        "forecast_text",
    )
    return (
        min_following(
            effective.filter("in_force_from < valid_to"),
            _AREA_KEY,
            "issued_at",
            replaced_at="in_force_from",
        )
        .selectExpr(
            "forecast_id",
            *_AREA_KEY,
            "issued_at",
            "in_force_from",
            "least(valid_to, replaced_at) AS in_force_to",
            "forecast_text",
        )
        .filter("in_force_from < in_force_to")
    )


def forecast_revisions(outlooks: DataFrame) -> DataFrame:
    """Summarise revisions to the forecast text and high temperature for each forecast date."""
    day_key = ["network_id", "forecast_date"]
    revisions = outlooks.select(
        *day_key,
        "issued_at",
        "forecast_text",
        F.expr(f"{_ascii_lower('trim(forecast_text)')} AS wording"),
        finite_or_null("temperature_high").alias("high"),
    )
    high_issued_at = "IF(high IS NULL, NULL, issued_at)"
    return (
        aggregate_preceding(
            revisions,
            day_key,
            "issued_at",
            earlier_wording=(LAST_FOLD, "wording"),
            earlier_high=(LAST_FOLD, "high"),
        )
        .groupBy(*day_key)
        .agg(
            F.expr("count(*) AS issues"),
            F.expr("count_if(wording != earlier_wording) AS text_changes"),
            F.expr("max_by(forecast_text, issued_at) AS final_text"),
            F.expr(f"min_by(high, {high_issued_at}) AS first_high"),
            F.expr(f"max_by(high, {high_issued_at}) AS last_high"),
            F.expr("max(abs(high - earlier_high)) AS largest_step"),
        )
    )


def rain_forecast_skill(
    forecasts: DataFrame, areas: DataFrame, stations: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Score each area's two-hour forecasts against its nearest gauge: hits, misses, false alarms and threat score."""
    rainfall = measurements.filter(is_usable_reading("rainfall")).select(
        *STATION_KEY, "observed_at", "value"
    )
    gauges = checkpoint(
        rainfall.groupBy(*STATION_KEY)
        .agg(
            F.expr("min(observed_at) AS first_at"),
            F.expr("max(observed_at) AS last_at"),
        )
        .join(select_valid_locations(stations, "station_id"), STATION_KEY)
    )
    centres = select_valid_locations(areas, "name AS area")
    nearest_gauges = (
        centres.join(
            find_nearest(centres, gauges, "station_id"), ["network_id", "site"]
        )
        .join(gauges.drop("site"), STATION_KEY)
        .select(*_AREA_KEY, "station_id", "first_at", "last_at")
    )
    # Clip periods to the gauge's observed time range to bound the join cost of extremely long forecast periods.
    periods = forecasts.join(nearest_gauges, _AREA_KEY, "left").selectExpr(
        "forecast_id",
        *_AREA_KEY,
        "station_id",
        "forecast_text RLIKE '(?i)rain|shower' AS says_wet",
        "IF(valid_from < first_at, first_at - INTERVAL 1 SECOND, valid_from) AS after",
        "CASE WHEN valid_to > last_at THEN last_at WHEN station_id IS NOT NULL THEN valid_to END AS until",
    )
    outcomes = (
        interval_join(
            periods,
            rainfall,
            STATION_KEY,
            "after",
            "until",
            "observed_at",
            closed="right",
        )
        .groupBy("forecast_id", *_AREA_KEY, "station_id", "says_wet")
        .agg(F.expr("max(value) > 0 AS was_wet"))
    )
    return (
        outcomes.groupBy(*_AREA_KEY, F.expr("station_id AS gauge_id"))
        .agg(
            F.expr("count_if(says_wet AND was_wet) AS hits"),
            F.expr("count_if(NOT says_wet AND was_wet) AS misses"),
            F.expr("count_if(says_wet AND NOT was_wet) AS false_alarms"),
            F.expr("count_if(NOT says_wet AND NOT was_wet) AS correct_dry"),
            F.expr("count_if(was_wet IS NULL) AS unverified"),
        )
        .selectExpr(
            "*", "try_divide(hits, hits + misses + false_alarms) AS threat_score"
        )
    )


def outlook_error(outlooks: DataFrame, measurements: DataFrame) -> DataFrame:
    """Compute the bias, MAE and RMSE of forecast highs and lows by lead time in days."""
    observed = (
        daily_extremes(measurements)
        .groupBy("network_id", "observed_on")
        .agg(F.expr("avg(high) AS high"), F.expr("avg(low) AS low"))
    )
    errors = (
        outlooks.selectExpr("*", "CAST(forecast_date AS DATE) AS observed_on")
        .join(observed, ["network_id", "observed_on"])
        .selectExpr(
            "network_id",
            "datediff(observed_on, CAST(issued_at AS DATE)) AS lead_days",
            "explode(map('high', temperature_high - high, 'low', temperature_low - low)) AS (measure, error)",
        )
        .filter(finite_or_null("error").isNotNull())
    )
    return errors.groupBy("network_id", "lead_days", "measure").agg(
        F.expr("count(*) AS forecasts"),
        zero_if_tiny("avg(error)").alias("bias"),
        zero_if_tiny("avg(abs(error))").alias("mae"),
        zero_if_tiny("sqrt(avg(error * error))").alias("rmse"),
    )


def check_general_forecasts(forecasts: DataFrame, measurements: DataFrame) -> DataFrame:
    """Count a network's readings below and above the range of each 24-hour forecast."""
    series_key = ["network_id", "parameter"]
    readings = checkpoint(
        measurements.filter(is_usable_reading("temperature", "humidity")).select(
            *series_key, "observed_at", "value"
        )
    )
    time_bounds = readings.groupBy(*series_key).agg(
        F.expr("min(observed_at) AS first_at"), F.expr("max(observed_at) AS last_at")
    )
    stack_args = ", ".join(
        f"'{name}', {name}_low, {name}_high" for name in ("temperature", "humidity")
    )
    forecast_columns = [
        "network_id",
        "issued_at",
        "period_start",
        "parameter",
        "forecast_low",
        "forecast_high",
    ]
    # Clip periods to the observed time range to bound the join cost of extremely long forecast periods.
    periods = (
        forecasts.selectExpr(
            "*", f"stack(2, {stack_args}) AS (parameter, forecast_low, forecast_high)"
        )
        .join(time_bounds, series_key, "left")
        .selectExpr(
            *forecast_columns,
            "greatest(period_start, first_at) AS since",
            "CASE WHEN period_end > last_at THEN last_at + INTERVAL 1 MICROSECOND"
            " WHEN last_at IS NOT NULL THEN period_end END AS before",
        )
    )
    return (
        interval_join(
            periods,
            readings,
            series_key,
            "since",
            "before",
            "observed_at",
            closed="left",
        )
        .groupBy(*forecast_columns)
        .agg(
            F.expr("count(value) AS readings"),
            F.expr("count_if(value < forecast_low) AS readings_below"),
            F.expr("count_if(value > forecast_high) AS readings_above"),
            F.expr("min(value) AS observed_low"),
            F.expr("max(value) AS observed_high"),
        )
    )
