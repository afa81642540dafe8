"""Rainfall analyses: per-gauge events, peak rolling totals and storms across gauges."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, floor_time
from skyledger.functions.sql import interval, over
from skyledger.functions.weather import is_usable_reading
from skyledger.operators.components import assign_node_ids, with_components
from skyledger.operators.series import STATION_KEY, SUM_FOLD, find_runs, fold_so_far
from skyledger.operators.spatial import select_valid_locations, find_neighbouring_sites
from skyledger.runtime import checkpoint


def filter_wet_readings(readings: DataFrame) -> DataFrame:
    return readings.filter(is_usable_reading("rainfall")).filter("value > 0")


def rain_events(measurements: DataFrame, max_gap: timedelta = 2 * HOUR) -> DataFrame:
    """Group each gauge's wet readings into events, starting a new event after a gap longer than ``max_gap``."""
    return find_runs(
        filter_wet_readings(measurements), STATION_KEY, max_gap=max_gap
    ).selectExpr(
        *STATION_KEY,
        "first_at AS event_start",
        "last_at AS event_end",
        "readings AS wet_readings",
        "total AS total_mm",
        "peak AS peak_mm",
        "peak_at",
    )


def rain_sessions(
    wet_readings: DataFrame, max_gap: timedelta = timedelta(minutes=45)
) -> DataFrame:
    """Sessionize wet readings into periods with rain anywhere in a network.

    Readings are bucketed into slots of length ``max_gap``. A session-ending gap cannot fit inside one slot, so the
    window runs over slots, whose count is bounded by the time range rather than the data volume.
    """
    slot_key = ["network_id", "slot"]
    time_bounds = [
        F.expr("min(first_wet_at) AS first_wet_at"),
        F.expr("max(last_wet_at) AS last_wet_at"),
    ]
    gauge_slots = (
        wet_readings.withColumn("slot", floor_time("observed_at", max_gap))
        .groupBy(*slot_key, "station_id")
        .agg(
            F.expr("min(observed_at) AS first_wet_at"),
            F.expr("max(observed_at) AS last_wet_at"),
            F.expr("count(*) AS reports"),
            F.expr("max(value) AS peak_mm"),
        )
    )
    network_window = over("network_id", order="slot")
    is_new_session = (
        f"first_wet_at - lag(last_wet_at) {network_window} > {interval(max_gap)}"
    )
    sessions = (
        gauge_slots.groupBy(*slot_key)
        .agg(*time_bounds)
        .selectExpr(*slot_key, f"{is_new_session} AS paused")
        .selectExpr(*slot_key, f"count_if(paused) {network_window} AS session")
    )
    return (
        gauge_slots.join(sessions, slot_key)
        .groupBy("network_id", "session")
        .agg(
            *time_bounds,
            F.expr("sum(reports) AS reports"),
            F.expr("count(DISTINCT station_id) AS gauges"),
            F.expr("max(peak_mm) AS peak_mm"),
        )
        .drop("session")
    )


def peak_rolling_rainfall(
    measurements: DataFrame, window_hours: Sequence[int] = (1, 6, 24)
) -> DataFrame:
    """Return each gauge's peak rolling rainfall per window length, and the time it was first reached.

    A window sum is the difference between the running totals at its end and start, so the cost is independent of the
    number of readings in the window. Dry readings cannot increase a sum, so only wet readings and the gauge's first
    reading are candidate window ends.
    """
    window_lengths = f"array({', '.join(map(str, window_hours))})"
    window_key = [*STATION_KEY, "window_hours"]
    # Decimal totals are exact, so their differences are unaffected by summation order or accumulated rounding error.
    boundaries = (
        filter_wet_readings(measurements)
        .selectExpr(
            *STATION_KEY,
            "observed_at AS window_end",
            "value",
            f"explode(concat(array(0), {window_lengths})) AS hours_back",
        )
        .selectExpr(
            *STATION_KEY,
            "window_end",
            "hours_back",
            "window_end - make_dt_interval(0, hours_back) AS at",
            "IF(hours_back = 0, CAST(value AS DECIMAL(16, 13)), NULL) AS depth",
        )
    )
    running_totals = fold_so_far(
        boundaries, STATION_KEY, "at", total=(SUM_FOLD, "depth")
    )
    window_sums = ", ".join(
        f"{hours}, CAST(max(IF(hours_back = 0, total, NULL)) - max(IF(hours_back = {hours}, total, NULL)) AS DOUBLE)"
        for hours in window_hours
    )
    wet_windows = (
        running_totals.groupBy(*STATION_KEY, "window_end")
        .agg(F.expr(f"map({window_sums}) AS sums"))
        .selectExpr(*STATION_KEY, "window_end", "explode(sums) AS (window_hours, mm)")
    )
    first_windows = (
        measurements.filter(is_usable_reading("rainfall"))
        .groupBy(*STATION_KEY)
        .agg(F.expr("min(observed_at) AS window_end"))
        .selectExpr("*", f"explode({window_lengths}) AS window_hours", "0D AS mm")
    )
    windows = checkpoint(wet_windows.unionByName(first_windows))
    peaks = windows.groupBy(*window_key).agg(F.expr("max(mm) AS peak_mm"))
    peak_windows = windows.join(peaks, window_key).filter("mm >= peak_mm - 1e-6")
    return peak_windows.groupBy(*window_key, "peak_mm").agg(
        F.expr("min(window_end) AS window_end")
    )


def storm_systems(
    measurements: DataFrame, stations: DataFrame, max_km: float = 8
) -> DataFrame:
    """Find storms as connected components of wet station-hours within ``max_km`` in the same or adjacent hours.

    Co-located gauges collapse into one node so they add no extra edges. A gauge with no known location connects only
    to its own adjacent hours.
    """
    station_hours = checkpoint(
        filter_wet_readings(measurements)
        .withColumn("hour_start", floor_time("observed_at", HOUR))
        .groupBy(*STATION_KEY, "hour_start")
        .agg(F.expr("sum(value) AS mm"))
        .join(select_valid_locations(stations, "station_id"), STATION_KEY, "left")
        .selectExpr(
            "*", "struct(site, IF(site IS NULL, station_id, NULL) AS alone) AS spot"
        )
        .drop("site")
    )
    node_key = ["network_id", "hour_start", "spot"]
    nodes = assign_node_ids(station_hours.select(*node_key).distinct(), *node_key)
    nearby_sites = find_neighbouring_sites(
        select_valid_locations(stations), max_km
    ).selectExpr(
        "network_id",
        "struct(site, CAST(NULL AS STRING) AS alone) AS spot",
        "struct(other_site AS site, CAST(NULL AS STRING) AS alone) AS other_spot",
    )
    candidate_edges = nodes.join(
        nearby_sites, ["network_id", "spot"], "left"
    ).selectExpr(
        "node AS origin",
        "network_id",
        "explode(array(hour_start, hour_start + INTERVAL 1 HOUR)) AS hour_start",
        "coalesce(other_spot, spot) AS spot",
    )
    storms = with_components(
        nodes, candidate_edges.join(nodes, node_key).select("origin", "node")
    )
    return (
        station_hours.join(storms, node_key)
        .groupBy("network_id", "component")
        .agg(
            F.expr("min(hour_start) AS first_hour"),
            F.expr("min(struct(hour_start, station_id)).station_id AS first_station"),
            F.expr("max(hour_start) AS last_hour"),
            F.expr("count(*) AS cells"),
            F.expr("count(DISTINCT station_id) AS gauges"),
            F.expr("sum(mm) AS total_mm"),
            F.expr("max(mm) AS peak_hour_mm"),
        )
        .drop("component")
    )
