"""Coordinates and distances on a spherical Earth."""

import math
from collections.abc import Iterable

EARTH_RADIUS_KM = 6371

HAS_POSITION = (
    "coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false)"
)

# Cartesian coordinates on the unit sphere avoid special cases at the poles and the antimeridian.
UNIT_VECTOR = {
    "x": "cos(radians(latitude)) * cos(radians(longitude))",
    "y": "cos(radians(latitude)) * sin(radians(longitude))",
    "z": "sin(radians(latitude))",
}

POINT = (
    "struct(latitude, longitude, "
    + ", ".join(f"{sql} AS {axis}" for axis, sql in UNIT_VECTOR.items())
    + ")"
)


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def chord_distance(a: str, b: str) -> str:
    """Return the Euclidean distance between two `POINT`s. Pairs sort in the same order as by `great_circle_km`."""
    return _euclidean_norm(f"{a}.{axis} - {b}.{axis}" for axis in UNIT_VECTOR)


def great_circle_km(a: str, b: str) -> str:
    """Return the haversine distance between two `POINT`s."""
    lat_term = f"pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)"
    lon_term = f"pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)"
    haversine = f"{lat_term} + cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * {lon_term}"
    return f"({2 * EARTH_RADIUS_KM} * asin(least(1D, sqrt({haversine}))))"


def bounding_box(point: str) -> str:
    """Aggregate `POINT`s into the axis-aligned bounding box of their unit vectors."""
    bounds = (
        f"{agg}({point}.{axis}) AS {agg}_{axis}"
        for axis in UNIT_VECTOR
        for agg in ("min", "max")
    )
    return f"struct({', '.join(bounds)})"


def min_chord_to_box(point: str, box: str) -> str:
    """Return a lower bound on the `chord_distance` from a point to any point inside a `bounding_box`."""
    return _euclidean_norm(
        f"greatest({box}.min_{a} - {point}.{a}, {point}.{a} - {box}.max_{a}, 0D)"
        for a in UNIT_VECTOR
    )


def max_chord_to_box(point: str, box: str) -> str:
    """Return an upper bound on the `chord_distance` from a point to any point inside a `bounding_box`."""
    return _euclidean_norm(
        f"greatest({point}.{a} - {box}.min_{a}, {box}.max_{a} - {point}.{a})"
        for a in UNIT_VECTOR
    )


def _euclidean_norm(components: Iterable[str]) -> str:
    return (
        "sqrt(" + " + ".join(f"pow({component}, 2)" for component in components) + ")"
    )
