"""Brute-force reference implementations of distance, nearest-neighbour search and connected components."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence


def has_valid_coordinates(coords: Sequence[float]) -> bool:
    return abs(coords[0]) <= 90 and abs(coords[1]) <= 180


def distance_km(a: Sequence[float], b: Sequence[float]) -> float:
    def to_unit_vector(latitude, longitude):
        latitude = math.radians(latitude)
        longitude = math.radians(longitude)
        return (
            math.cos(latitude) * math.cos(longitude),
            math.cos(latitude) * math.sin(longitude),
            math.sin(latitude),
        )

    return (
        2
        * 6371
        * math.asin(min(1, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


def find_nearest_location(
    locations: Iterable[tuple], network: int, origin: Sequence[float]
) -> tuple:
    """Return the name and distance in km of the network's nearest location, given (network, name, lat, lon) rows."""
    if not has_valid_coordinates(origin):
        return None, None
    candidates = [
        (name, distance_km(origin, coords))
        for location_network, name, *coords in locations
        if location_network == network and has_valid_coordinates(coords)
    ]
    min_km = min((km for _, km in candidates), default=0)
    return min(
        (candidate for candidate in candidates if candidate[1] <= min_km + 1e-6),
        default=(None, None),
    )


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> list[list]:
    neighbours = defaultdict(set)
    unvisited = set(nodes)
    components = []
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += neighbours[node] & unvisited
            unvisited -= neighbours[node]
        components.append(sorted(component))
    return components
