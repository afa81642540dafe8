"""Air quality by region."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, to_date
from skyledger.functions.sql import quote_literals
from skyledger.functions.weather import is_usable_reading
from skyledger.operators.series import STATION_KEY, find_runs, interval_join

# Pollutants that have a sub-index, in tie-break order.
POLLUTANTS = ("co", "o3", "pm10", "pm25", "so2")


def haze_episodes(
    measurements: DataFrame, psi_threshold: float = 100, max_gap: timedelta = 3 * HOUR
) -> DataFrame:
    """Find runs of pollution index (PSI) readings above ``psi_threshold``, with each run's peak PSI and PM2.5."""
    psi_readings = measurements.filter(is_usable_reading("psi_24h"))
    episodes = find_runs(
        psi_readings, STATION_KEY, f"value > {psi_threshold}", max_gap, keep="label"
    ).selectExpr(
        *STATION_KEY,
        "first_at AS episode_start",
        "last_at AS episode_end",
        "readings",
        "peak AS peak_psi",
        "peak_at",
    )
    pm25_readings = measurements.filter(is_usable_reading("pm25")).select(
        *STATION_KEY, "observed_at", "value"
    )
    return (
        interval_join(
            episodes,
            pm25_readings,
            STATION_KEY,
            "episode_start",
            "episode_end",
            "observed_at",
        )
        .groupBy(*episodes.columns)
        .agg(F.expr("max(value) AS peak_pm25"))
        .withColumnRenamed("station_id", "region")
    )


def dominant_pollutant(indices: DataFrame) -> DataFrame:
    """Return the peak PSI per region and day, and the pollutant with the highest sub-index at that time."""

    def pivot_expr(parameter: str) -> str:
        return f"max(IF(parameter = '{parameter}', value, NULL))"

    sub_indices = [f"{pollutant}_subindex" for pollutant in POLLUTANTS]
    reports = (
        indices.filter(f"parameter IN ({quote_literals(['psi_24h', *sub_indices])})")
        .groupBy(*STATION_KEY, "observed_at")
        .agg(
            F.expr(f"{pivot_expr('psi_24h')} AS psi"),
            F.expr(f"array({', '.join(map(pivot_expr, sub_indices))}) AS parts"),
        )
    )
    daily_peaks = reports.groupBy(
        *STATION_KEY, to_date("observed_at").alias("observed_on")
    ).agg(
        F.expr("count(*) AS reports"),
        F.expr(
            "min_by(struct(psi, observed_at, parts), struct(-psi, observed_at)) AS peak"
        ),
    )
    dominant_position = "CAST(array_position(peak.parts, array_max(peak.parts)) AS INT)"
    return daily_peaks.selectExpr(
        "network_id",
        "station_id AS region",
        "observed_on",
        "reports",
        "peak.psi AS peak_psi",
        "peak.observed_at AS peak_at",
        f"element_at(array({quote_literals(POLLUTANTS)}), {dominant_position}) AS pollutant",
        "array_max(peak.parts) AS sub_index",
    )
