"""Spatial joins within a network. Locations are joined on grid cells to avoid a per-network cross join.

The joins are hinted as sort-merge because Spark's size estimates ignore the explosion of rows across cells, which
could cause it to broadcast far more data than the broadcast threshold allows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import geo

# Search radii from 250 m up to more than the Earth's diameter, each four times the previous one.
_SEARCH_RADII_KM = [0.25 * 4**step for step in range(9)]


def select_valid_locations(
    df: DataFrame, *columns: str, into: str = "site"
) -> DataFrame:
    """Select ``network_id``, the given columns and the point (as ``into``) for rows with valid coordinates."""
    return (
        df.withColumn(into, geo.point())
        .filter(f"{into} IS NOT NULL")
        .selectExpr("network_id", *columns, into)
    )


def join_within_distance(
    left: DataFrame, right: DataFrame, left_site: str, right_site: str, max_km: float
) -> DataFrame:
    """Join rows in the same network whose points are at most ``max_km`` apart, adding the distance as ``km``."""
    radius = f"{float(max_km)}D"
    left_cells = left.withColumn(
        "cell", F.explode(geo.neighbouring_grid_cells(left_site, radius))
    )
    right_cells = right.withColumn("cell", geo.grid_cell(right_site, radius))
    return (
        left_cells.join(right_cells.hint("merge"), ["network_id", "cell"])
        .withColumn("km", geo.distance_km(left_site, right_site))
        .filter(f"km <= {radius}")
        .drop("cell")
    )


def find_neighbouring_sites(locations: DataFrame, max_km: float) -> DataFrame:
    """Pair each distinct ``site`` with every distinct ``other_site`` within ``max_km``, including itself."""
    sites = locations.select("network_id", "site").distinct()
    return join_within_distance(
        sites,
        sites.withColumnRenamed("site", "other_site"),
        "site",
        "other_site",
        max_km,
    )


def find_nearest(
    queries: DataFrame,
    locations: DataFrame,
    id_col: str,
    tie_km: float = 0.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """For each distinct query ``site``, return the ``id_col`` and distance ``km`` of the network's nearest location.

    The search distance is unbounded. Locations within ``tie_km`` of the minimum distance are tied, and the smallest
    ``id_col`` breaks the tie. Columns in ``by`` partition both sides into independent searches.

    One representative location is taken from each non-empty cell at several grid resolutions. The closest one gives
    an upper bound on the nearest-neighbour distance, and only the finest grid covering that bound is fully searched.
    """
    group_key = ["network_id", *by]
    query_key = [*group_key, "site"]
    cell_key = [*group_key, "radius", "cell"]
    radii = f"array({', '.join(f'{radius}D' for radius in _SEARCH_RADII_KM)})"
    grid_index = (
        locations.groupBy(*group_key, F.col("site").alias("place"))
        .agg(F.min(id_col).alias(id_col))
        .selectExpr("*", f"explode({radii}) AS radius")
        .withColumn("cell", geo.grid_cell("place", "radius"))
    )

    def join_candidates(searches: DataFrame, candidates: DataFrame) -> DataFrame:
        search_cells = searches.withColumn(
            "cell", F.explode(geo.neighbouring_grid_cells("site", "radius"))
        )
        return search_cells.join(candidates.hint("merge"), cell_key).withColumn(
            "km", geo.distance_km("site", "place")
        )

    representatives = grid_index.groupBy(*cell_key).agg(F.min("place").alias("place"))
    initial_searches = (
        queries.select(*query_key)
        .distinct()
        .selectExpr("*", f"explode({radii}) AS radius")
    )
    covering_radius = (
        f"array_min(filter({radii}, radius -> radius >= bound + {tie_km:.12f}D))"
    )
    bounded_searches = (
        join_candidates(initial_searches, representatives)
        .groupBy(*query_key)
        .agg(F.min("km").alias("bound"))
        .selectExpr(
            *query_key,
            f"coalesce({covering_radius}, {_SEARCH_RADII_KM[-1]}D) AS radius",
        )
    )
    return (
        join_candidates(bounded_searches, grid_index)
        .withColumn("least_km", F.min("km").over(Window.partitionBy(*query_key)))
        .filter(f"km <= least_km + {tie_km:.12f}D")
        .groupBy(*query_key)
        .agg(F.min(id_col).alias(id_col), F.min_by("km", id_col).alias("km"))
    )
