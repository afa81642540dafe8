"""Downscale network-level next-day outlooks to a forecast high for each station."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.climate import daily_extremes
from skyledger.functions.clock import DAY, DateRange
from skyledger.functions.weather import in_parameter_range
from skyledger.operators.series import STATION_KEY, join_station_days
from skyledger.runtime import checkpoint
from skyledger.sources.table import TableSpec
from skyledger.sources.warehouse import Warehouse

STATION_REGRESSIONS = TableSpec(
    "station_lines",
    """network_id bigint NOT NULL, station_id string NOT NULL, training_days bigint NOT NULL, slope double NOT NULL,
    intercept double NOT NULL""",
    key=tuple(STATION_KEY),
)


def next_day_highs(outlooks: DataFrame) -> DataFrame:
    """Return ``forecast_high`` per network and day, from the latest in-range outlook issued the previous day."""
    is_next_day = (
        "forecast_date = CAST(date_add(CAST(issued_at AS DATE), 1) AS TIMESTAMP_NTZ)"
    )
    return (
        outlooks.filter(
            in_parameter_range("temperature_high", "temperature") & F.expr(is_next_day)
        )
        .groupBy("network_id", F.expr("CAST(forecast_date AS DATE) AS observed_on"))
        .agg(F.expr("max_by(temperature_high, issued_at) AS forecast_high"))
    )


def fit_station_regressions(
    forecast_highs: DataFrame, measurements: DataFrame, min_days: int = 5
) -> DataFrame:
    """Fit a linear regression of observed high on forecast high for each station.

    If the forecast high is constant, the slope is fixed at 1 and only the intercept is fitted.
    """
    slope = "IF(min(forecast_high) = max(forecast_high), 1D, coalesce(regr_slope(high, forecast_high), 1D))"
    return (
        daily_extremes(measurements)
        .join(forecast_highs, ["network_id", "observed_on"])
        .groupBy(*STATION_KEY)
        .agg(
            F.expr("count(*) AS training_days"),
            F.expr(f"{slope} AS slope"),
            F.expr(f"avg(high) - {slope} * avg(forecast_high) AS intercept"),
        )
        .filter(f"training_days >= {min_days}")
    )


def downscale_outlooks(
    warehouse: Warehouse, outlooks: DataFrame, measurements: DataFrame, split_date: date
) -> DataFrame:
    """Fit and store regressions on data before ``split_date``, then forecast each fitted station from that date on."""
    train_range = DateRange(end=split_date - DAY)
    forecast_range = DateRange(start=split_date)
    forecast_highs = checkpoint(next_day_highs(outlooks))
    warehouse[STATION_REGRESSIONS].replace_days(
        fit_station_regressions(
            forecast_highs, measurements.filter(train_range.covers("observed_at"))
        )
    )
    highs_to_downscale = forecast_highs.filter(
        forecast_range.holds(F.col("observed_on"))
    )
    return (
        join_station_days(
            warehouse[STATION_REGRESSIONS].read(), highs_to_downscale, "observed_on"
        )
        .join(
            daily_extremes(measurements.filter(forecast_range.covers("observed_at"))),
            [*STATION_KEY, "observed_on"],
            "left",
        )
        .selectExpr(
            *STATION_KEY,
            "observed_on AS forecast_day",
            "training_days",
            "forecast_high",
            "intercept + slope * forecast_high AS predicted_high",
            "high AS observed_high",
        )
    )
