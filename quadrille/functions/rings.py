"""Area, centroid, bounds and reprojection of closed rings stored as ``array<struct<x, y>>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadrille.functions.crs import CoordinateSystem, projection
from quadrille.functions.ellipsoid import GEODETIC_TO_AUTHALIC, WGS84
from quadrille.functions.formula import Formula, double

# Computes a ring's signed area and centroid; the centroid is null if the area is zero. The shoelace sums are
# relative to the first vertex to avoid losing precision on small cells far from the origin.
SHOELACE = Formula(
    shifted="transform($ring, _p -> named_struct('x', _p.x - $ring[0].x, 'y', _p.y - $ring[0].y))",
    sums="""aggregate(
        $shifted,
        named_struct('x', 0D, 'y', 0D, 'twice_area', 0D, 'x_moment', 0D, 'y_moment', 0D),
        (_a, _b) -> named_struct(
            'x', _b.x, 'y', _b.y,
            'twice_area', _a.twice_area + (_a.x * _b.y - _b.x * _a.y),
            'x_moment', _a.x_moment + (_a.x + _b.x) * (_a.x * _b.y - _b.x * _a.y),
            'y_moment', _a.y_moment + (_a.y + _b.y) * (_a.x * _b.y - _b.x * _a.y)))""",
    signed_area="$sums.twice_area / 2",
    centroid="""CASE WHEN $sums.twice_area != 0 THEN named_struct(
        'x', $ring[0].x + $sums.x_moment / (3 * $sums.twice_area),
        'y', $ring[0].y + $sums.y_moment / (3 * $sums.twice_area)) END""",
)

# Converts lat to the tangent of half the authalic (equal-area) latitude on WGS 84.
HALF_TANGENT = (
    Formula(geodetic="radians($lat)")
    + WGS84.conversion(GEODETIC_TO_AUTHALIC, "geodetic", "authalic")
    + Formula(half_tangent="tan(0.5D * $authalic)")
)


def area_under_edge_sql(lon1: str, tangent1: str, lon2: str, tangent2: str) -> str:
    """Return SQL for the signed area between an edge and the equator, in square metres.

    Summing over a ring's edges gives the area of the ring.
    """
    numerator = f"tan(0.5D * radians({lon2} - {lon1})) * ({tangent1} + {tangent2})"
    return f"{double(2 * WGS84.authalic_radius**2)} * atan2({numerator}, 1 + {tangent1} * {tangent2})"


def reprojected_ring_sql(
    ring: str, source: CoordinateSystem, target: CoordinateSystem
) -> str:
    """Return SQL that reprojects each vertex of a ring from ``source`` to ``target``."""
    point_template = "named_struct('x', ${}, 'y', ${})"
    to_degrees = (
        projection(source)
        .inverse()
        .inline(point_template.format("lon", "lat"), x="_p.x", y="_p.y")
    )
    to_target = (
        projection(target)
        .forward()
        .inline(point_template.format("x", "y"), lon="_p.x", lat="_p.y")
    )
    return f"transform(transform({ring}, _p -> {to_degrees}), _p -> {to_target})"


def bounds(points: Column) -> dict[str, Column]:
    """Return the bounding box of an array of points as ``xmin``, ``ymin``, ``xmax`` and ``ymax`` columns."""
    xs, ys = points["x"], points["y"]
    return {
        "xmin": F.array_min(xs),
        "ymin": F.array_min(ys),
        "xmax": F.array_max(xs),
        "ymax": F.array_max(ys),
    }
