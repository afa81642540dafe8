"""Estimate the relationship between surrounding building density and station temperature."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.climate import hourly_temperatures
from skyledger.functions.sql import over
from skyledger.operators.series import NETWORK_HOUR, STATION_KEY
from skyledger.operators.spatial import join_within_distance, select_valid_locations


def compute_building_coverage(
    stations: DataFrame,
    buildings: DataFrame,
    radius_km: float,
    max_footprint_km2: float,
) -> DataFrame:
    """Compute the fraction of the area within ``radius_km`` of each station that is covered by buildings.

    Only stations with a valid location, in networks with building data, are included.
    ``buildings`` has ``network_id``, ``latitude``, ``longitude`` and ``footprint_km2``, per building or per block.
    Footprints that are null, non-positive or above ``max_footprint_km2`` are dropped as mapping errors.
    """
    buildings = buildings.filter(
        f"footprint_km2 > 0 AND footprint_km2 <= {max_footprint_km2}D"
    )
    plots = select_valid_locations(buildings, "footprint_km2", into="plot").groupBy(
        "network_id", "plot"
    )
    sites = select_valid_locations(stations, "station_id").join(
        buildings.select("network_id").distinct(), "network_id", "left_semi"
    )
    nearby_plots = join_within_distance(
        sites,
        plots.agg(F.expr("sum(footprint_km2) AS built")),
        "site",
        "plot",
        radius_km,
    )
    coverage = nearby_plots.groupBy(*STATION_KEY).agg(
        (F.sum("built") / (math.pi * radius_km**2)).alias("built_share")
    )
    return (
        sites.select(*STATION_KEY)
        .join(coverage, STATION_KEY, "left")
        .fillna({"built_share": 0.0})
    )


def estimate_density_heat_effect(
    measurements: DataFrame,
    stations: DataFrame,
    buildings: DataFrame,
    radius_km: float = 1,
    max_footprint_km2: float = 0.5,
) -> DataFrame:
    """Estimate the warming associated with a 10 percentage point increase in building coverage, by hour of day.

    Stations are compared only within their own network to control for regional climate.
    """
    coverage_tenths = compute_building_coverage(
        stations, buildings, radius_km, max_footprint_km2
    ).selectExpr(*STATION_KEY, "10 * built_share AS x")
    regression_stats = (
        hourly_temperatures(measurements)
        .selectExpr(
            "*", f"temperature - avg(temperature) {over(*NETWORK_HOUR)} AS excess"
        )
        .groupBy(*STATION_KEY, F.expr("hour(hour_start) AS hour_of_day"))
        .agg(F.expr("avg(excess) AS y"))
        .join(coverage_tenths, STATION_KEY)
        .groupBy("network_id", "hour_of_day")
        .agg(
            F.expr("count(*) AS stations"),
            *(
                F.expr(f"regr_s{suffix}(y, x) AS {suffix}")
                for suffix in ("xx", "xy", "yy")
            ),
        )
        .groupBy("hour_of_day")
        .agg(
            F.expr("count(*) AS networks"),
            F.expr("sum(stations) AS stations"),
            F.expr("IF(sum(xx) > 1e-18, sum(xx), NULL) AS xx"),
            F.expr("sum(xy) AS xy"),
            F.expr("sum(yy) AS yy"),
        )
    )
    return regression_stats.selectExpr(
        "hour_of_day",
        "networks",
        "stations",
        "xy / xx AS degrees_per_tenth_built",
        "sqrt(try_divide(abs(yy - xy * xy / xx), xx * (stations - networks - 1))) AS standard_error",
        "try_divide(xy, sqrt(xx * yy)) AS correlation",
    )
