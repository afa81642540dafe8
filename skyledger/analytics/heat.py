"""Heat analyses: humidex, hot spells, station rankings, heat islands and alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.climate import (
    readings_with_day,
    daily_extremes,
    hourly_temperatures,
)
from skyledger.functions.clock import span
from skyledger.functions.sql import over
from skyledger.functions.weather import (
    dew_point,
    humidex,
    is_usable_reading,
    zero_if_tiny,
)
from skyledger.operators.series import (
    LAST_FOLD,
    NETWORK_HOUR,
    STATION_KEY,
    aggregate_preceding,
    fold_so_far,
    time_of_peak,
    with_neighbours,
)
from skyledger.runtime import checkpoint


def filter_dew_point_inputs(readings: DataFrame) -> DataFrame:
    """Filter to usable temperature and non-zero humidity readings. The dew point is undefined at zero humidity."""
    return readings.filter(is_usable_reading("temperature", "humidity")).filter(
        "parameter = 'temperature' OR value > 0"
    )


def humid_heat(
    measurements: DataFrame, within: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Compute the dew point and humidex for each temperature reading.

    Uses the station's humidity reading that is nearest in time, preferring the earlier one on a tie.
    """
    paired_readings = (
        with_neighbours(
            filter_dew_point_inputs(measurements),
            STATION_KEY,
            among="parameter = 'humidity'",
        )
        .filter("parameter = 'temperature'")
        .selectExpr(
            *STATION_KEY,
            "observed_at",
            "value AS temperature",
            "IF(earlier IS NULL OR later.at - observed_at < observed_at - earlier.at, later, earlier) AS partner",
        )
    )
    humidity = F.when(
        F.expr("abs(partner.at - observed_at)") <= span(within), F.col("partner.value")
    )
    return (
        paired_readings.withColumn("humidity", humidity)
        .withColumns(
            {
                "dew_point": dew_point("temperature", "humidity"),
                "humidex": humidex("temperature", "humidity"),
            }
        )
        .drop("partner")
    )


def hot_spells(
    measurements: DataFrame, hot_threshold: float = 33, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days with a high of at least ``hot_threshold``, with their peak and highest low."""
    hot_day_number = f"row_number() {over(*STATION_KEY, order='observed_on')}"
    return (
        daily_extremes(measurements)
        .filter(f"high >= {hot_threshold}")
        .selectExpr("*", f"date_sub(observed_on, {hot_day_number}) AS spell")
        .groupBy(*STATION_KEY, "spell")
        .agg(
            F.expr("min(observed_on) AS first_date"),
            F.expr("max(observed_on) AS last_date"),
            F.expr("count(*) AS spell_days"),
            F.expr("max(high) AS peak_temperature"),
            F.expr("max(low) AS warmest_minimum"),
        )
        .filter(f"spell_days >= {min_days}")
        .drop("spell")
    )


def hottest_stations(
    measurements: DataFrame, stations: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` hottest stations per network and day, breaking ties by the earliest peak time."""
    rank_window = over(
        "network_id",
        "observed_on",
        order="temperature_max DESC, reached_at, station_id",
    )
    return (
        readings_with_day(measurements, "temperature")
        .groupBy(*STATION_KEY, "observed_on")
        .agg(
            F.expr("max(value) AS temperature_max"),
            time_of_peak("value", "observed_at").alias("reached_at"),
        )
        .selectExpr("*", f"row_number() {rank_window} AS place")
        .filter(f"place <= {top_n}")
        .join(stations.select(*STATION_KEY, "name"), STATION_KEY, "left")
        .select(
            "network_id",
            "observed_on",
            "place",
            "station_id",
            "name",
            "temperature_max",
            "reached_at",
        )
    )


def heat_island_profile(measurements: DataFrame) -> DataFrame:
    """Compute each station's temperature excess over the mean of its network's other stations, by hour of day."""
    hour_window = over(*NETWORK_HOUR)
    leave_one_out_mean = f"try_divide(sum(temperature) {hour_window} - temperature, count(*) {hour_window} - 1)"
    return (
        hourly_temperatures(measurements)
        .selectExpr("*", f"temperature - {leave_one_out_mean} AS excess")
        .filter("excess IS NOT NULL")
        .groupBy(*STATION_KEY, F.expr("hour(hour_start) AS hour_of_day"))
        .agg(
            F.expr("count(*) AS hours_compared"),
            F.expr("avg(temperature) AS mean_temperature"),
            zero_if_tiny("avg(excess)").alias("mean_excess"),
        )
    )


def heat_alerts(
    temperatures: DataFrame, raise_threshold: float = 33, clear_threshold: float = 31
) -> DataFrame:
    """Detect heat alerts with hysteresis: raised at ``raise_threshold``, cleared only below ``clear_threshold``.

    Expects one ``value`` per station and timestamp. Readings between the thresholds leave the alert state unchanged.
    """
    alert_state = f"CASE WHEN value >= {raise_threshold} THEN true WHEN value < {clear_threshold} THEN false END"
    readings = temperatures.select(*STATION_KEY, "observed_at", "value")
    alert_readings = checkpoint(
        aggregate_preceding(
            readings, STATION_KEY, "observed_at", was_open=(LAST_FOLD, alert_state)
        ).filter(f"was_open OR {alert_state}")
    )
    return (
        fold_so_far(
            alert_readings,
            STATION_KEY,
            "observed_at",
            raised_at=(LAST_FOLD, "IF(was_open, NULL, observed_at)"),
        )
        .groupBy(*STATION_KEY, "raised_at")
        .agg(
            F.expr(
                f"min(IF(value < {clear_threshold}, observed_at, NULL)) AS cleared_at"
            ),
            F.expr(f"count_if(value >= {clear_threshold}) AS readings"),
            F.expr("max(value) AS peak_temperature"),
        )
    )
