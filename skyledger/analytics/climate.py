"""Common aggregations over measurements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, to_date, floor_time, seconds_between
from skyledger.functions.sql import over
from skyledger.functions.weather import in_range, is_usable_reading
from skyledger.operators.series import SENSOR_KEY, STATION_KEY, time_of_peak
from skyledger.runtime import checkpoint

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def readings_with_hour(measurements: DataFrame, *parameters: str) -> DataFrame:
    """Filter to in-range readings of the given parameters and add an ``hour_start`` column."""
    return measurements.filter(is_usable_reading(*parameters)).withColumn(
        "hour_start", floor_time("observed_at", HOUR)
    )


def readings_with_day(measurements: DataFrame, *parameters: str) -> DataFrame:
    """Filter to in-range readings of the given parameters and add an ``observed_on`` date column."""
    return measurements.filter(is_usable_reading(*parameters)).withColumn(
        "observed_on", to_date("observed_at")
    )


def hourly_temperatures(measurements: DataFrame) -> DataFrame:
    """Average ``temperature`` per station and clock hour, so sensors get equal weight regardless of sampling rate."""
    return (
        readings_with_hour(measurements, "temperature")
        .groupBy(*STATION_KEY, "hour_start")
        .agg(F.expr("avg(value) AS temperature"))
    )


def daily_extremes(measurements: DataFrame) -> DataFrame:
    """Return the ``low`` and ``high`` temperature per station and day."""
    by_station_day = readings_with_day(measurements, "temperature").groupBy(
        *STATION_KEY, "observed_on"
    )
    return by_station_day.agg(F.expr("min(value) AS low"), F.expr("max(value) AS high"))


def daily_station_summary(measurements: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one wide row per station and day. A metric is null if its sensor had no usable readings that day."""

    def value_expr(parameter: str) -> str:
        return f"IF(parameter = '{parameter}', value, NULL)"

    aggregations = {
        "temperature_min": F.expr(f"min({value_expr('temperature')})"),
        "temperature_max": F.expr(f"max({value_expr('temperature')})"),
        "temperature_mean": F.expr(f"avg({value_expr('temperature')})"),
        "hottest_at": time_of_peak(value_expr("temperature"), "observed_at"),
        "humidity_mean": F.expr(f"avg({value_expr('humidity')})"),
        "rainfall_total": F.expr(f"sum({value_expr('rainfall')})"),
        "wind_speed_max": F.expr(f"max({value_expr('wind-speed')})"),
    }
    return (
        readings_with_day(
            measurements, "temperature", "humidity", "rainfall", "wind-speed"
        )
        .groupBy(*STATION_KEY, "observed_on")
        .agg(*(column.alias(name) for name, column in aggregations.items()))
        .join(stations.select(*STATION_KEY, "name"), STATION_KEY, "left")
        .select(*STATION_KEY, "observed_on", "name", *aggregations)
    )


def get_latest_readings(measurements: DataFrame) -> DataFrame:
    """Return the latest usable reading for each sensor, with its ``previous_value``.

    Spark pushes the limit of two rows per sensor down to each scan task, which avoids shuffling the full history.
    """
    recency_window = over(*SENSOR_KEY, order="observed_at DESC")
    return (
        measurements.filter(in_range())
        .selectExpr(
            *SENSOR_KEY,
            "observed_at",
            "value",
            "units",
            f"row_number() {recency_window} AS recency",
        )
        .filter("recency <= 2")
        .selectExpr("*", f"lead(value) {recency_window} AS previous_value")
        .filter("recency = 1")
        .drop("recency")
    )


def latest_conditions(measurements: DataFrame) -> DataFrame:
    """Return each sensor's latest reading and its age relative to the latest reading in its network."""
    latest = checkpoint(get_latest_readings(measurements))
    network_time = latest.groupBy("network_id").agg(
        F.expr("max(observed_at) AS network_time")
    )
    joined = latest.join(network_time, "network_id")
    return joined.withColumn(
        "age_seconds", seconds_between("observed_at", "network_time")
    ).drop("network_time")


def value_quantiles(measurements: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Compute approximate quantiles per network and parameter, using mergeable sketches with the given rank error."""
    probabilities = ", ".join(f"{probability}D" for probability in _QUANTILES.values())
    return (
        measurements.filter(in_range() & F.expr("parameter != 'wind-direction'"))
        .groupBy("network_id", "parameter")
        .agg(
            F.expr("count(*) AS readings"),
            F.expr(
                f"percentile_approx(value, array({probabilities}), {int(1 / rank_error)}) AS estimates"
            ),
        )
        .selectExpr(
            "network_id",
            "parameter",
            "readings",
            *(f"estimates[{i}] AS {name}" for i, name in enumerate(_QUANTILES)),
        )
    )
