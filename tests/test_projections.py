import math

import numpy as np
import pytest

from quadrille.functions.crs import BUILT_IN, projection, utm
from quadrille.functions.ellipsoid import Ellipsoid
from quadrille.functions.formula import Formula
from quadrille.functions.projections import ConformalConic, EqualAreaConic
from quadrille.grid import GridSpec
from quadrille.operators.geometry import (
    cell_areas,
    cell_corners,
    reproject_ring,
    ring_areas,
    ring_centroids,
)
from quadrille.sources.shapes import filter_single_ring_polygons
from quadrille.workspace import create_local_df
from tests.support import square_wkt

CLARKE_1866 = Ellipsoid(6378206.4, 294.9786982)
AMERICAN_LAMBERT = ConformalConic(
    lon0=-96, lat0=23, parallels=(33, 45), ellipsoid=CLARKE_1866
)
AMERICAN_ALBERS = EqualAreaConic(
    lon0=-96, lat0=23, parallels=(29.5, 45.5), ellipsoid=CLARKE_1866
)

# Worked examples (EPSG Guidance Note 7-2, Snyder, the British guide), origins, a grid edge and an integrated arc.
# Each entry is: projection, (x, y), (lon, lat), tolerance in metres (the precision of the source).
REFERENCE_POINTS = [
    (projection(3035), (4321000, 3210000), (10, 52), 1e-5),
    (projection(3035), (3962799.45, 2999718.85), (5, 50), 0.01),
    (projection(32740), (500000, 7677852.3617), (57, -21), 0.001),
    (projection(2154), (700000, 6600000), (3, 46.5), 1e-5),
    (
        projection(3857),
        (-11169055.58, 2800000.00),
        (-100 - 20 / 60, 24 + 22 / 60 + 54.433 / 3600),
        0.01,
    ),
    (projection(27700).projection, (577274.99, 69740.50), (0.5, 50.5), 0.01),
    (
        projection(27700),
        (422297.792, 412878.741),
        (-1 - 39 / 60 - 51.992 / 3600, 53 + 36 / 60 + 43.1653 / 3600),
        0.02,
    ),
    (projection(54009), (0.1788845 * 6378137, -0.9208758 * 6378137), (15, -50), 0.5),
    (projection(6933), (17367530.45 / 2, 7314540.83), (90, 85.0445664), 0.05),
    (AMERICAN_LAMBERT, (1894410.9, 1564649.5), (-75, 35), 0.1),
    (AMERICAN_ALBERS, (1885472.7, 1535925), (-75, 35), 0.1),
]


def convert(spark, formula: Formula, points, inputs, outputs):
    points_df = create_local_df(
        spark,
        [map(float, point) for point in points],
        ", ".join(f"{name} double" for name in inputs),
    )
    return (
        formula.apply(points_df, {name: name for name in (*inputs, *outputs)})
        .select(*outputs)
        .collect()
    )


@pytest.mark.parametrize(("system", "planar", "degrees", "metres"), REFERENCE_POINTS)
def test_projections_match_reference_points(spark, system, planar, degrees, metres):
    (forward,) = convert(spark, system.forward(), [degrees], ("lon", "lat"), "xy")
    (inverse,) = convert(spark, system.inverse(), [planar], "xy", ("lon", "lat"))
    assert tuple(forward) == pytest.approx(planar, abs=metres)
    assert tuple(inverse) == pytest.approx(degrees, abs=metres / 70_000)


@pytest.mark.parametrize(
    ("srid", "lon", "lat"),
    [
        (4326, 0, 0),
        (3035, -20, 64),
        (3034, 25, 38),
        (32601, -177, 55),
        (2193, 175, -41),
        (3577, 146, -35),
        (3978, -120, 60),
        (5070, -80, 30),
        (6931, 100, 70),
        (6932, -60, -70),
        (6933, 120, -50),
        (3395, -100, 60),
        (3413, 100, 80),
        (3031, -60, -70),
        (54009, 30, 2),
        (54009, -100, 80),
    ],
)
def test_round_trip(spark, srid, lon, lat):
    points = [
        (lon + east, lat + north) for east in (-2.5, 0, 2.5) for north in (-3, 0, 3)
    ]
    planar = convert(spark, projection(srid).forward(), points, ("lon", "lat"), "xy")
    assert np.allclose(
        convert(spark, projection(srid).inverse(), planar, "xy", ("lon", "lat")),
        points,
        0,
        1e-9,
    )
    (ax, ay), (bx, by) = np.subtract(planar[7], planar[4]), np.subtract(
        planar[5], planar[4]
    )
    assert ax * by - ay * bx > 0, "east must turn anticlockwise into north"


def test_datum_shift_round_trips_within_dropped_height_tolerance(spark):
    planar = convert(
        spark, projection(27700).forward(), [(-5, 50), (1, 59)], ("lon", "lat"), "xy"
    )
    degrees = convert(spark, projection(27700).inverse(), planar, "xy", ("lon", "lat"))
    assert np.allclose(degrees, [(-5, 50), (1, 59)], 0, 5e-8)


def test_rejects_unknown_srid_unless_registered():
    registry = BUILT_IN | {990001: utm(31)}
    assert 990001 in registry and projection(990001, registry) == projection(25831)
    with pytest.raises(ValueError, match="SRID 990001"):
        projection(990001)


@pytest.mark.parametrize(
    ("spec", "area"),
    [
        (GridSpec(3753000, 2880000, 50, 3035), 2500),
        (GridSpec(3753000, 2880000, 12800, 3035), 12800**2),
        (GridSpec(1000000, 2000000, 1000, 5070), 1000**2),
        (GridSpec(338000, 7690000, 200, 32740), 40006.09),
        (GridSpec(499900, 7690000, 200, 32740), (200 / 0.9996) ** 2),
    ],
)
def test_ellipsoidal_area_accounts_for_projection_scale(spark, spec, area):
    cell = cell_areas(
        cell_corners(create_local_df(spark, [(0, 0)], "i long, j long"), spec)
    ).first()
    outline = filter_single_ring_polygons(
        create_local_df(
            spark,
            [(1, square_wkt(0, 0, spec.size, spec.x0, spec.y0))],
            "fid int, geom string",
        )
    )
    shape = ring_areas(outline, "fid", spec.srid).first()
    assert (cell.area, shape.area, shape.area_projected) == pytest.approx(
        (area, area, spec.size**2), rel=1e-6
    )


def test_centroid_is_area_weighted(spark):
    shapes = [
        ("POLYGON((0 0,6 0,0 3,0 0))",),
        ("POLYGON((0 3,6 0,5 0,4 0,1 0,0 0,0 3))",),
        ("POLYGON((0 0,1 1,2 2,0 0))",),
    ]
    centroids = ring_centroids(
        filter_single_ring_polygons(create_local_df(spark, shapes, "geom string"))
    ).select("centre_x", "centre_y")
    assert centroids.collect() == [(2, 1), (2, 1)]


def test_rings_are_reprojected_per_vertex(spark):
    rings = filter_single_ring_polygons(
        create_local_df(spark, [(square_wkt(0, 0),)], "geom string")
    )
    degrees, mercator = rings.select(
        reproject_ring("ring", 3035, 4326), reproject_ring("ring", 3035, 3857)
    ).first()
    assert len(degrees) == 5 and tuple(degrees[0]) == pytest.approx(
        (2.2600742, 48.7645262), abs=1e-7
    )
    assert mercator[2].x == pytest.approx(6378137 * math.radians(degrees[2].x))
