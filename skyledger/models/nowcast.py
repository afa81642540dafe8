"""Station-level nowcasts: temperature three hours ahead and rain in the next hour.

Features use only the current and earlier hours. All windows run over hourly aggregates, so their size depends on the
time span or the number of stations in a network, never on a sensor's sampling rate.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.climate import readings_with_hour
from skyledger.functions.clock import timestamp_literal
from skyledger.functions.sql import over
from skyledger.models.linear import (
    fit_weights,
    record_score,
    store_weights,
    build_score_column,
)
from skyledger.operators.series import NETWORK_HOUR, STATION_KEY
from skyledger.runtime import checkpoint
from skyledger.sources.table import TableSpec
from skyledger.sources.warehouse import Warehouse

TEMPERATURE_MODEL = "temperature_in_three_hours"
RAIN_MODEL = "rain_in_next_hour"
_LEAD_HOURS = 3

STATION_CLIMATE = TableSpec(
    "station_climate",
    "network_id bigint NOT NULL, station_id string NOT NULL, usual map<int,double> NOT NULL",
    key=tuple(STATION_KEY),
)


def hourly_weather(measurements: DataFrame) -> DataFrame:
    """Return the mean and last value of temperature, humidity and rainfall per station and hour."""
    parameters = ("temperature", "humidity", "rainfall")
    agg_exprs = [
        F.expr(expr)
        for name in parameters
        for expr in (
            f"avg(IF(parameter = '{name}', value, NULL)) AS {name}",
            f"max_by(value, IF(parameter = '{name}', observed_at, NULL)) AS closing_{name}",
        )
    ]
    hourly = readings_with_hour(measurements, *parameters).groupBy(
        *STATION_KEY, "hour_start"
    )
    return hourly.agg(
        *agg_exprs, F.expr("max(IF(parameter = 'rainfall', value, NULL)) > 0 AS wet")
    ).selectExpr(
        "*",
        "hour(hour_start) AS hour_of_day",
        "unix_date(CAST(hour_start AS DATE)) * 24 + hour(hour_start) AS hour_no",
    )


def _hour_window(start: int, end: int) -> str:
    """Build a per-station range window from ``start`` to ``end`` hours relative to the current row."""
    return over(
        *STATION_KEY,
        order="hour_no",
        frame=f"RANGE BETWEEN {start} FOLLOWING AND {end} FOLLOWING",
    )


def _value_at_offset(column: str, offset_hours: int) -> str:
    return f"max({column}) {_hour_window(offset_hours, offset_hours)}"


def _feature_exprs(features: dict[str, str]) -> list[str]:
    return [
        f"coalesce(CAST({expression} AS DOUBLE), 0D) AS {name}"
        for name, expression in features.items()
    ]


_TEMPERATURE_FEATURES = {
    "usual_change": "usual_change",
    "anomaly": "anomaly",
    "network_anomaly": "network_anomaly",
    "anomaly_last_hour": _value_at_offset("anomaly", -1),
    "anomaly_last_day": f"avg(anomaly) {_hour_window(-23, 0)}",
    "anomaly_a_day_before_target": _value_at_offset("anomaly", _LEAD_HOURS - 24),
    "closing_trend": "closing_temperature - temperature",
    "raining": "wet",
}
_RAIN_FEATURES = {
    "raining": "wet",
    "still_raining": "closing_rainfall > 0",
    "closing_intensity": "log1p(closing_rainfall)",
    "rained_hour_before": _value_at_offset("wet", -1),
    "network_raining": "network_raining",
    "humidity": "humidity / 100",
    "humidity_above_day": f"(closing_humidity - avg(humidity) {_hour_window(-23, 0)}) / 10",
    "humidity_rise": f"(closing_humidity - {_value_at_offset('humidity', -1)}) / 10",
    "warmth_above_day": f"closing_temperature - avg(temperature) {_hour_window(-23, 0)}",
    "warming": f"closing_temperature - {_value_at_offset('temperature', -1)}",
    **{
        f"{trig_func}_{harmonic}": f"{trig_func}({harmonic} * pi() * hour_of_day / 12)"
        for trig_func in ("sin", "cos")
        for harmonic in (1, 2)
    },
}


def _build_temperature_features(hourly: DataFrame, climatology: DataFrame) -> DataFrame:
    """Build the temperature model's features for each station-hour.

    Stations with no climatology fall back to the mean daily cycle across all stations.
    """
    target_hour = f"(hour_of_day + {_LEAD_HOURS}) % 24"
    change_exprs = (
        f"coalesce(avg(usual[{(hour + _LEAD_HOURS) % 24}] - usual[{hour}]), 0D)"
        for hour in range(24)
    )
    default_changes = ", ".join(
        f"{change!r}D" for change in climatology.selectExpr(*change_exprs).first()
    )
    return (
        hourly.filter("temperature IS NOT NULL")
        .join(climatology, STATION_KEY, "left")
        .selectExpr(
            "* EXCEPT (usual)",
            "temperature - usual[hour_of_day] AS anomaly",
            f"coalesce(usual[{target_hour}] - usual[hour_of_day], array({default_changes})[hour_of_day]) AS usual_change",
        )
        .selectExpr("*", f"avg(anomaly) {over(*NETWORK_HOUR)} AS network_anomaly")
        .selectExpr(
            *STATION_KEY,
            f"hour_start + INTERVAL {_LEAD_HOURS} HOURS AS target_hour",
            f"{_value_at_offset('temperature', _LEAD_HOURS)} AS actual",
            "temperature AS persistence",
            *_feature_exprs(_TEMPERATURE_FEATURES),
        )
    )


def train_temperature(
    warehouse: Warehouse, hourly: DataFrame, split_date: date
) -> None:
    """Fit and store each station's hour-of-day climatology and the model weights, using data before ``split_date``."""
    training = hourly.filter(F.col("hour_start") < timestamp_literal(split_date))
    climatology = (
        training.filter("temperature IS NOT NULL")
        .groupBy(*STATION_KEY, "hour_of_day")
        .agg(F.expr("avg(temperature) AS mean"))
    )
    warehouse[STATION_CLIMATE].replace_days(
        climatology.groupBy(*STATION_KEY).agg(
            F.expr("map_from_entries(collect_list(struct(hour_of_day, mean))) AS usual")
        )
    )
    examples = _build_temperature_features(
        training, warehouse[STATION_CLIMATE].read()
    ).filter("actual IS NOT NULL")
    store_weights(
        warehouse,
        TEMPERATURE_MODEL,
        fit_weights(examples, list(_TEMPERATURE_FEATURES), "actual - persistence"),
    )


def predict_temperature(warehouse: Warehouse, hourly: DataFrame) -> DataFrame:
    """Apply the stored temperature model to every station-hour. ``actual`` is null if the target is not yet known."""
    predicted = F.round(
        F.col("persistence") + build_score_column(warehouse, TEMPERATURE_MODEL), 4
    )
    examples = _build_temperature_features(hourly, warehouse[STATION_CLIMATE].read())
    return examples.select(
        *STATION_KEY,
        "target_hour",
        "actual",
        "persistence",
        predicted.alias("predicted"),
    )


def backtest_temperature(
    warehouse: Warehouse, measurements: DataFrame, split_date: date
) -> DataFrame:
    """Train on data before ``split_date``, predict the rest, and record the error against a persistence baseline."""
    hourly = checkpoint(hourly_weather(measurements))
    train_temperature(warehouse, hourly, split_date)
    is_holdout = (F.col("target_hour") >= timestamp_literal(split_date)) & F.col(
        "actual"
    ).isNotNull()
    predictions = checkpoint(predict_temperature(warehouse, hourly).filter(is_holdout))
    record_score(
        warehouse,
        TEMPERATURE_MODEL,
        predictions,
        "mean_absolute_error",
        "actual",
        "predicted",
        "persistence",
    )
    return predictions


def build_rain_features(hourly: DataFrame) -> DataFrame:
    """Build the rain model's features for each station-hour with temperature, humidity and rainfall readings.

    The ``rained`` label indicates rain in the next hour and is null if unknown.
    """
    return (
        hourly.selectExpr(
            "*",
            f"avg(CAST(closing_rainfall > 0 AS INT)) {over(*NETWORK_HOUR)} AS network_raining",
        )
        .selectExpr(
            *STATION_KEY,
            "hour_start + INTERVAL 1 HOUR AS target_hour",
            f"{_value_at_offset('wet', 1)} AS rained",
            "temperature + humidity + rainfall IS NOT NULL AS equipped",
            *_feature_exprs(_RAIN_FEATURES),
        )
        .filter("equipped")
        .drop("equipped")
    )


def train_rain(warehouse: Warehouse, examples: DataFrame) -> None:
    store_weights(
        warehouse,
        RAIN_MODEL,
        fit_weights(examples, list(_RAIN_FEATURES), "rained", logistic=True),
    )


def predict_rain(warehouse: Warehouse, examples: DataFrame) -> DataFrame:
    """Predict the ``probability`` of rain for each row using the stored model."""
    probability = F.round(
        1 / (1 + F.exp(-build_score_column(warehouse, RAIN_MODEL))), 5
    )
    return examples.select(
        *STATION_KEY, "target_hour", "rained", probability.alias("probability")
    )


def backtest_rain(
    warehouse: Warehouse, measurements: DataFrame, split_date: date
) -> DataFrame:
    """Train on data before ``split_date``, predict the rest, and record the error against the training base rate."""
    examples = checkpoint(
        build_rain_features(hourly_weather(measurements)).filter("rained IS NOT NULL")
    )
    is_train = F.col("target_hour") < timestamp_literal(split_date)
    train_rain(warehouse, examples.filter(is_train))
    predictions = predict_rain(warehouse, examples.filter(~is_train))
    label = "CAST(rained AS DOUBLE)"
    base_rate = (
        examples.filter(is_train).selectExpr(f"coalesce(avg({label}), 0.5D)").first()[0]
    )
    record_score(
        warehouse,
        RAIN_MODEL,
        predictions,
        "mean_squared_error",
        label,
        "probability",
        f"{base_rate!r}D",
    )
    return predictions
