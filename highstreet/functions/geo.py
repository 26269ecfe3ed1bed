"""Geospatial functions on a spherical model of the Earth.

Spatial searches use Earth-centred Cartesian coordinates (x, y, z) in metres. Euclidean distance
increases with great-circle distance, and the poles and the antimeridian need no special handling.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000
AXES = ("x", "y", "z")


def position() -> Column:
    """Convert the ``latitude`` and ``longitude`` columns, in degrees, to an (x, y, z) struct."""
    return F.expr(f"""struct(
            {EARTH_RADIUS_METRES} * cos(radians(latitude)) * cos(radians(longitude)) AS x,
            {EARTH_RADIUS_METRES} * cos(radians(latitude)) * sin(radians(longitude)) AS y,
            {EARTH_RADIUS_METRES} * sin(radians(latitude)) AS z
        )""")


def great_circle_metres(
    start: tuple[Column, Column], end: tuple[Column, Column]
) -> Column:
    """Return the haversine distance between two (latitude, longitude) pairs given in degrees."""
    lat_term, lon_term = (F.sin(F.radians(b - a) / 2) ** 2 for a, b in zip(start, end))
    haversine = (
        lat_term + F.cos(F.radians(start[0])) * F.cos(F.radians(end[0])) * lon_term
    )
    half_angle = F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))
    return 2 * EARTH_RADIUS_METRES * half_angle


def chord_metres(arc_metres: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return 2 * EARTH_RADIUS_METRES * math.sin(arc_metres / (2 * EARTH_RADIUS_METRES))


def bounding_box(position_col: str) -> Column:
    """Aggregate positions into a bounding box struct with ``low`` and ``high`` corners."""
    low, high = (
        ", ".join(f"{agg_func}({position_col}.{axis}) AS {axis}" for axis in AXES)
        for agg_func in ("min", "max")
    )
    return F.expr(f"struct(struct({low}) AS low, struct({high}) AS high)")


def corners(box_col: str) -> tuple[str, str]:
    """Return the corner field paths of a :func:`bounding_box` column, for :func:`is_within`."""
    return f"{box_col}.low", f"{box_col}.high"


def is_within(
    metres: float | Column, left: str | tuple[str, str], right: str | tuple[str, str]
) -> Column:
    """Check whether two positions or boxes (corner pairs) are within a Euclidean distance."""
    (left_low, left_high), (right_low, right_high) = (
        (geom, geom) if isinstance(geom, str) else geom for geom in (left, right)
    )
    gaps = (
        f"greatest({left_low}.{axis} - {right_high}.{axis}, {right_low}.{axis} - {left_high}.{axis}, 0)"
        for axis in AXES
    )
    return F.expr(" + ".join(f"{gap} * {gap}" for gap in gaps)) <= metres**2
