"""Geometry on a spherical Earth. A point is a struct of ``latitude`` and ``longitude`` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def point() -> Column:
    """Return the row's coordinates as a point struct, or null if they are out of range."""
    return F.expr(
        "IF(abs(latitude) <= 90 AND abs(longitude) <= 180, struct(latitude, longitude), NULL)"
    )


def distance_km(a: str, b: str) -> Column:
    """Return the great-circle distance using the haversine formula, or null if either point is null."""
    haversine = f"""pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
        * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)"""
    # For antipodal points, floating-point error can push the sum just above 1, where asin returns NaN.
    return F.expr(f"2 * {EARTH_RADIUS_KM}D * nanvl(asin(sqrt({haversine})), pi() / 2)")


def _cartesian_km(point_col: str) -> list[str]:
    latitude = f"radians({point_col}.latitude)"
    longitude = f"radians({point_col}.longitude)"
    unit_vector = [
        f"cos({latitude}) * cos({longitude})",
        f"cos({latitude}) * sin({longitude})",
        f"sin({latitude})",
    ]
    return [f"{EARTH_RADIUS_KM}D * {coord}" for coord in unit_vector]


def _cell_edge_km(radius_km: str) -> str:
    return f"(2.001D * {radius_km})"


def grid_cell(point_col: str, radius_km: str) -> Column:
    """Return the cell that contains a point, in a spatial grid sized for the given search radius.

    The grid uses 3D Cartesian coordinates, so the poles and the antimeridian need no special handling.
    """
    x, y, z = (
        f"floor({coord} / {_cell_edge_km(radius_km)})"
        for coord in _cartesian_km(point_col)
    )
    return F.expr(f"named_struct('x', {x}, 'y', {y}, 'z', {z})")


def neighbouring_grid_cells(point_col: str, radius_km: str) -> Column:
    """Return the eight grid cells that together cover the search radius around a point."""
    x, y, z = (
        f"floor({coord} / {_cell_edge_km(radius_km)} - 0.5D)"
        for coord in _cartesian_km(point_col)
    )
    cell = f"named_struct('x', {x} + corner % 2, 'y', {y} + corner DIV 2 % 2, 'z', {z} + corner DIV 4)"
    return F.expr(f"transform(sequence(0, 7), corner -> {cell})")
