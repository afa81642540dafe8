"""Spatial analyses: station assignment, temperature interpolation and microclimate clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.climate import hourly_temperatures
from skyledger.functions import geo
from skyledger.functions.weather import is_usable_reading
from skyledger.operators.components import assign_node_ids, with_components
from skyledger.operators.series import STATION_KEY
from skyledger.operators.spatial import (
    join_within_distance,
    select_valid_locations,
    find_nearest,
)
from skyledger.runtime import checkpoint

_TIE_TOLERANCE_KM = 1e-6


def assign_stations(
    stations: DataFrame, regions: DataFrame, areas: DataFrame
) -> DataFrame:
    """Assign each station the ``region`` and ``area`` with the nearest label point, and add the distance to each."""
    label_points = select_valid_locations(
        regions, "'region' AS kind", "region_id AS label"
    ).union(select_valid_locations(areas, "'area' AS kind", "name AS label"))
    query_points = select_valid_locations(
        stations, "explode(array('region', 'area')) AS kind"
    )
    nearest_labels = (
        find_nearest(
            query_points, label_points, "label", _TIE_TOLERANCE_KM, by=["kind"]
        )
        .groupBy("network_id", "site")
        .agg(
            *(
                F.expr(f"max(IF(kind = '{kind}', {column}, NULL)) AS {kind}{suffix}")
                for kind in ("region", "area")
                for column, suffix in (("label", ""), ("km", "_km"))
            )
        )
    )
    return (
        stations.drop("region")
        .withColumn("site", geo.point())
        .join(nearest_labels, ["network_id", "site"], "left")
        .drop("site")
    )


def interpolate_area_temperatures(
    measurements: DataFrame,
    stations: DataFrame,
    areas: DataFrame,
    max_km: float = 10,
    min_km: float = 0.1,
) -> DataFrame:
    """Interpolate each area's hourly temperature from stations within ``max_km``.

    Uses inverse squared distance weighting, with distances clamped to at least ``min_km``.
    """
    centres = select_valid_locations(areas, "name AS area", into="centre")
    nearby_stations = join_within_distance(
        centres,
        select_valid_locations(stations, "station_id"),
        "centre",
        "site",
        max_km,
    )
    station_weights = nearby_stations.selectExpr(
        *STATION_KEY, "area", "km", f"1 / pow(greatest(km, {min_km}D), 2) AS weight"
    )
    return (
        hourly_temperatures(measurements)
        .join(station_weights, STATION_KEY)
        .groupBy("network_id", "area", "hour_start")
        .agg(
            F.expr("count(*) AS stations_used"),
            F.expr("min(km) AS nearest_km"),
            F.expr("sum(weight * temperature) / sum(weight) AS temperature"),
        )
    )


def microclimate_zones(
    measurements: DataFrame,
    stations: DataFrame,
    max_km: float = 10,
    max_difference: float = 1.000001,
) -> DataFrame:
    """Cluster nearby stations with similar mean temperatures into zones using connected components.

    Stations at the same site and in the same narrow temperature band are always connected, so they collapse into one
    node. Two nearby nodes share an edge if their closest station means differ by at most ``max_difference``.
    """
    node_key = ["network_id", "site", "band"]
    station_means = checkpoint(
        measurements.filter(is_usable_reading("temperature"))
        .groupBy(*STATION_KEY)
        .agg(F.expr("avg(value) AS mean_temperature"))
        .join(select_valid_locations(stations, "station_id"), STATION_KEY)
        .selectExpr("*", f"floor(mean_temperature / {0.99 * max_difference}D) AS band")
    )
    bands = station_means.groupBy(*node_key).agg(
        F.expr("min(mean_temperature) AS low"), F.expr("max(mean_temperature) AS high")
    )
    nodes = assign_node_ids(bands, *node_key)
    other_nodes = nodes.selectExpr(
        "network_id",
        *(f"{name} AS other_{name}" for name in ("node", "site", "low", "high")),
    )
    edges = join_within_distance(
        nodes, other_nodes, "site", "other_site", max_km
    ).filter(
        f"node < other_node AND greatest(low, other_low) - least(high, other_high) <= {max_difference}D"
    )
    station_components = checkpoint(
        station_means.join(
            with_components(nodes, edges.select("node", "other_node")), node_key
        )
    )
    zones = station_components.groupBy("component").agg(
        F.expr("min(station_id) AS zone_id"),
        F.expr("count(*) AS zone_size"),
        F.expr("avg(mean_temperature) AS zone_temperature"),
    )
    return station_components.join(zones, "component").select(
        *STATION_KEY, "mean_temperature", "zone_id", "zone_size", "zone_temperature"
    )
