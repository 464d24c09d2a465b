"""Points and great-circle distances on a spherical Earth.

A point struct holds Earth-centred Cartesian coordinates ``x``, ``y`` and ``z`` in kilometres. Chord
distance is monotonic in great-circle distance, so spatial searches can use axis-aligned cubes and
bounding boxes, with no special cases at the poles or the antimeridian and no per-pair trigonometry.

Functions that take and return ``str`` build SQL expressions for use in higher-order function
lambdas.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Coordinates have 14 decimal places, so in these fixed-point units they are integers and
# subtraction is exact.
UNITS_PER_DEGREE = 10**14
RADIANS_PER_UNIT = math.pi / 180 / UNITS_PER_DEGREE


def valid_coordinates(latitude: str, longitude: str) -> dict[str, Column]:
    """Return ``latitude`` and ``longitude`` columns, both null if either is null or out of range.

    (0, 0) is a placeholder for an unknown location, so it is also treated as invalid.
    """
    is_valid = (
        f"abs({latitude}) <= 90 AND abs({longitude}) <= 180"
        f" AND ({latitude} != 0 OR {longitude} != 0)"
    )
    return {
        "latitude": F.expr(f"if({is_valid}, {latitude}, NULL)"),
        "longitude": F.expr(f"if({is_valid}, {longitude}, NULL)"),
    }


def to_fixed_point(degrees: str) -> str:
    """Return SQL that converts a coordinate in degrees to a fixed-point integer."""
    return f"bigint({degrees} * {UNITS_PER_DEGREE}BD)"


def make_point() -> Column:
    """Build a point struct from the row's ``latitude`` and ``longitude``."""
    lat_fixed = to_fixed_point("latitude")
    lon_fixed = to_fixed_point("longitude")
    lat_rad = f"{lat_fixed} * {RADIANS_PER_UNIT}D"
    lon_rad = f"{lon_fixed} * {RADIANS_PER_UNIT}D"
    return F.expr(f"""named_struct(
            'x', {EARTH_RADIUS_KM}D * cos({lat_rad}) * cos({lon_rad}),
            'y', {EARTH_RADIUS_KM}D * cos({lat_rad}) * sin({lon_rad}),
            'z', {EARTH_RADIUS_KM}D * sin({lat_rad}),
            'north', {lat_fixed}, 'east', {lon_fixed}, 'cos_north', cos({lat_rad})
        )""")


def arc_to_chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length, in kilometres."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def _euclidean_norm(components: list[str]) -> str:
    sum_of_squares = " + ".join(f"pow({component}, 2)" for component in components)
    return f"sqrt({sum_of_squares})"


def chord_distance(a: str, b: str) -> str:
    """Return SQL for the Euclidean (chord) distance between two points."""
    return _euclidean_norm([f"{a}.{axis} - {b}.{axis}" for axis in AXES])


def min_chord_to_box(point: str, low: str, high: str) -> str:
    """Return SQL for the minimum chord distance from a point to a bounding box; 0 if inside."""
    return _euclidean_norm(
        [
            f"greatest({low}.{i} - {point}.{i}, {point}.{i} - {high}.{i}, 0D)"
            for i in AXES
        ]
    )


def max_chord_to_box(point: str, low: str, high: str) -> str:
    """Return SQL for the chord distance from a point to the farthest corner of a bounding box."""
    return _euclidean_norm(
        [f"greatest({point}.{i} - {low}.{i}, {high}.{i} - {point}.{i})" for i in AXES]
    )


def bounding_box(low: str, high: str) -> list[Column]:
    """Return aggregates for the ``low`` and ``high`` corners enclosing all boxes in a group."""
    min_fields = ", ".join(f"min({low}.{axis}) AS {axis}" for axis in AXES)
    max_fields = ", ".join(f"max({high}.{axis}) AS {axis}" for axis in AXES)
    return [
        F.expr(f"struct({min_fields}) AS low"),
        F.expr(f"struct({max_fields}) AS high"),
    ]


def haversine(a: str, b: str) -> str:
    """Return SQL for the haversine of the central angle between two points.

    Mirror-image pairs produce exactly equal values.
    """
    lon_diff = f"abs({a}.east - {b}.east)"
    wrapped_lon_diff = f"least({lon_diff}, {360 * UNITS_PER_DEGREE}L - {lon_diff})"
    half_radians_per_unit = RADIANS_PER_UNIT / 2
    return (
        f"pow(sin(({a}.north - {b}.north) * {half_radians_per_unit}D), 2)"
        f" + {a}.cos_north * {b}.cos_north * pow(sin({wrapped_lon_diff} * {half_radians_per_unit}D), 2)"
    )


def haversine_to_km(value: str) -> str:
    """Return SQL that converts a :func:`haversine` value to a great-circle distance in km."""
    return f"{2 * EARTH_RADIUS_KM}D * asin(sqrt(least({value}, 1D)))"


def z_order(point: str) -> str:
    """Return SQL for a point's Z-order (Morton) code, at a resolution of one microdegree."""

    def spread_bits(coordinate: str) -> str:
        # Parsing binary digits as base 4 interleaves them with zero bits.
        microdegrees = f"({coordinate} + {180 * UNITS_PER_DEGREE}L) DIV {UNITS_PER_DEGREE // 10**6}"
        return f"bigint(conv(bin({microdegrees}), 4, 10))"

    return f"2 * {spread_bits(f'{point}.north')} + {spread_bits(f'{point}.east')}"
