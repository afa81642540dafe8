"""Wind vector analytics based on speed and direction readings paired by station and timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import to_date
from skyledger.functions.sql import over
from skyledger.functions.weather import is_usable_reading
from skyledger.operators.series import STATION_KEY

CALM_SECTOR = -1
_EPSILON = "1e-6"


def pair_wind_readings(measurements: DataFrame) -> DataFrame:
    """Return one row per station and timestamp that has both a valid ``speed`` and a valid ``direction``."""
    return (
        measurements.filter(is_usable_reading("wind-speed", "wind-direction"))
        .groupBy(*STATION_KEY, "observed_at")
        .agg(
            F.expr("max(IF(parameter = 'wind-speed', value, NULL)) AS speed"),
            F.expr("max(IF(parameter = 'wind-direction', value, NULL)) AS direction"),
        )
        .dropna()
    )


def wind_rose(measurements: DataFrame, calm_threshold: float = 1) -> DataFrame:
    """Aggregate wind frequency and speed per station into 16 direction sectors, numbered clockwise from north."""
    sector = f"IF(speed < {calm_threshold}, {CALM_SECTOR}, CAST(floor((direction + 11.25D) / 22.5D) % 16 AS INT))"
    return (
        pair_wind_readings(measurements)
        .groupBy(*STATION_KEY, F.expr(f"{sector} AS sector"))
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr("avg(speed) AS mean_speed"),
            F.expr("max(speed) AS max_speed"),
        )
        .selectExpr(
            *STATION_KEY,
            "sector",
            "pairs",
            f"pairs / sum(pairs) {over(*STATION_KEY)} AS share",
            "mean_speed",
            "max_speed",
        )
    )


def daily_wind_vector(measurements: DataFrame) -> DataFrame:
    """Compute the daily mean wind vector for each station.

    ``steadiness`` is 1 if the direction is constant and 0 if the vectors cancel out.
    """
    return (
        pair_wind_readings(measurements)
        .groupBy(*STATION_KEY, to_date("observed_at").alias("observed_on"))
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr("avg(speed) AS mean_speed"),
            F.expr("avg(speed * sin(radians(direction))) AS east"),
            F.expr("avg(speed * cos(radians(direction))) AS north"),
        )
        .selectExpr(
            "*",
            f"IF(hypot(east, north) < {_EPSILON}, 0D, hypot(east, north)) AS resultant_speed",
            "degrees(atan2(east, north)) AS bearing",
        )
        .selectExpr(
            *STATION_KEY,
            "observed_on",
            "pairs",
            "mean_speed",
            "resultant_speed",
            f"""CASE WHEN resultant_speed = 0 THEN NULL WHEN abs(bearing) <= {_EPSILON} THEN 0D
                WHEN bearing < 0 THEN bearing + 360 ELSE bearing END AS resultant_direction""",
            "try_divide(resultant_speed, mean_speed) AS steadiness",
        )
    )
