"""Tests for forward and inverse coordinate transforms in SQL, across projections and datums."""

import math
from collections import defaultdict

import numpy as np
import pytest

from quadrille.functions.crs import BUILT_IN, Register, parse_projection
from quadrille.functions.families import get_projection_families, build_crs_table
from quadrille.functions.sql import register_geometry_functions
from quadrille.jobs import tiling
from quadrille.operators.reprojection import from_wgs84_by_srid, to_wgs84_by_srid
from quadrille.workspace import create_local_df
from tests.test_database_systems import EXAMPLES
from tests.test_sql_geometry import exact_centroid, parse_wkb

# A synthetic datum, given as a geocentric offset from WGS 84 in metres.
DATUM_SHIFT = (-168, -60, 320)

PROJ_STRINGS = {
    n: text.replace("+nadgrids=@null", "") for n, (text, *_) in enumerate(EXAMPLES, 1)
}
UNSHIFTED_REGISTER = Register(
    {n: parse_projection(text) for n, text in PROJ_STRINGS.items()}
)
COMBINED_REGISTER = UNSHIFTED_REGISTER | {
    -n: parse_projection("{} +towgs84={},{},{}".format(text, *DATUM_SHIFT))
    for n, text in PROJ_STRINGS.items()
}


def shift_to_wgs84(lon, lat, height, ellipsoid):
    """Apply the datum shift in geocentric coordinates, solving for the WGS 84 latitude iteratively."""
    lam = math.radians(lon)
    phi = math.radians(lat)
    e2 = ellipsoid.eccentricity**2
    up = np.array(
        [math.cos(phi) * math.cos(lam), math.cos(phi) * math.sin(lam), math.sin(phi)]
    )
    normal_radius = ellipsoid.radius / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    x, y, z = normal_radius * up * [1, 1, 1 - e2] + height * up + DATUM_SHIFT
    e2 = 1 - (1 - 1 / 298.257223563) ** 2
    for _ in range(20):
        normal_radius = 6378137 / math.sqrt(1 - e2 * math.sin(phi) ** 2)
        phi = math.atan2(z + e2 * normal_radius * math.sin(phi), math.hypot(x, y))
    return (
        math.degrees(math.atan2(y, x)),
        math.degrees(phi),
        math.hypot(x, y) / math.cos(phi) - normal_radius,
    )


def create_reference_points(spark):
    """Build a DataFrame of reference coordinates for transforms to and from WGS 84.

    Each transform assumes zero height on its source ellipsoid, so the input of the transform from
    WGS 84 differs slightly from the output of the transform to WGS 84.
    """
    rows = []
    for n, (_, projected, lon_lat) in enumerate(EXAMPLES, 1):
        *wgs84_output, height = shift_to_wgs84(
            *lon_lat, 0, COMBINED_REGISTER[-n].ellipsoid
        )
        *wgs84_input, _ = shift_to_wgs84(
            *lon_lat, -height, COMBINED_REGISTER[-n].ellipsoid
        )
        rows += [
            (n, *map(float, (*projected, *lon_lat, *lon_lat))),
            (-n, *map(float, (*projected, *wgs84_output, *wgs84_input))),
        ]
    schema = "srid int, x double, y double, lon double, lat double, back_lon double, back_lat double"
    return create_local_df(spark, rows, schema)


def assert_forward_and_inverse(rows):
    assert len(rows) == len(COMBINED_REGISTER)
    for row in rows:
        assert (row.new_lon, row.new_lat) == pytest.approx(
            (row.lon, row.lat), abs=3e-7
        ), row.srid
        assert (row.new_x, row.new_y) == pytest.approx(
            (row.x, row.y), abs=0.015
        ), row.srid


@pytest.fixture(scope="module")
def session(spark):
    new_session = spark.newSession()
    register_geometry_functions(new_session, used_by="transform_point() tile_box_in()")
    return new_session


def test_all_datums_share_one_formula(spark, capsys):
    assert (
        get_projection_families(COMBINED_REGISTER.values()).keys()
        == get_projection_families(UNSHIFTED_REGISTER.values()).keys()
    )
    wgs84_df = to_wgs84_by_srid(
        create_reference_points(spark),
        COMBINED_REGISTER,
        {"x": "x", "y": "y", "lon": "new_lon", "lat": "new_lat"},
    )
    wgs84_df.explain()
    assert capsys.readouterr().out.count("AS _off_axis") == 1
    projected_df = from_wgs84_by_srid(
        wgs84_df,
        COMBINED_REGISTER,
        {"lon": "back_lon", "lat": "back_lat", "x": "new_x", "y": "new_y"},
    )
    assert_forward_and_inverse(projected_df.collect())


def test_sql_transforms_any_projection_on_any_datum(session):
    query = """
        SELECT *, there.x AS new_lon, there.y AS new_lat, back.x AS new_x, back.y AS new_y
        FROM (
            SELECT p.*, to_degrees(struct(x, y), own.system) AS there,
                from_degrees(struct(back_lon, back_lat), own.system) AS back,
                transform_point(struct(x, y), own.system, web.system) AS metres
            FROM {points} p JOIN {systems} own USING (srid) JOIN {web} web ON web.srid = 3857
        )"""
    crs_tables = {
        "systems": build_crs_table(session, COMBINED_REGISTER),
        "web": build_crs_table(session, BUILT_IN.only([3857])),
    }
    rows = session.sql(
        query, points=create_reference_points(session), **crs_tables
    ).collect()
    assert_forward_and_inverse(rows)
    for row in rows:
        expected = 6378137 * math.radians(row.lon), 6378137 * math.asinh(
            math.tan(math.radians(row.lat))
        )
        assert tuple(row.metres) == pytest.approx(expected, abs=0.1)


def test_tile_bbox_accounts_for_curved_edges(session):
    query = """
        SELECT id, tile_outline_in(z, 8, 5, system) AS ring, tile_outline_in(z, 8, 5, system, 500) AS fine,
            tile_box_in(z, 8, 5, system) AS box
        FROM VALUES (0, 4326, 4), (1, 3035, 4), (2, 1, 4), (3, 3035, NULL) AS tiles(id, srid, z)
        LEFT JOIN {systems} USING (srid)"""
    wgs84_row, laea_row, *invalid_rows = sorted(
        session.sql(query, systems=build_crs_table(session, BUILT_IN)).collect()
    )
    south, north = 40.97989807, 55.77657302
    assert np.allclose(
        wgs84_row.ring,
        [(0, north), (0, south), (22.5, south), (22.5, north), (0, north)],
    )
    assert tuple(laea_row.box) == pytest.approx(
        [*np.min(laea_row.fine, 0), *np.max(laea_row.fine, 0)], abs=300
    )
    assert laea_row.box.ymin < min(corner.y for corner in laea_row.ring) - 50_000
    assert [row[1:] for row in invalid_rows] == [(None, None, None)] * 2


def test_tile_windows_contain_their_cell_centroids(runs):
    cells_by_id = {
        cell_id: (geom, pop)
        for cell_id, geom, pop in runs.sql(
            "SELECT cell_id, geom, pop FROM regional_cells"
        )
    }
    cells_by_tile = defaultdict(list)
    for row in runs(tiling.sql_any_geometry_tiles).rows:
        if row.source == "regional_cells" and row.x is not None:
            cells_by_tile[row.srid, row.x // 4, row.y // 4].append(
                cells_by_id[row.row_id]
            )
    windows = runs(tiling.regional_tile_windows).rows
    assert (
        sorted(row[:3] for row in windows) == sorted(cells_by_tile)
        and len({row.srid for row in windows}) > 4
    )
    for row in windows:
        geoms, pops = zip(*cells_by_tile[row[:3]])
        assert (row.row_count, row.pop or 0) == (len(geoms), sum(filter(None, pops)))
        assert max(row.xmax - row.xmin, row.ymax - row.ymin) < (
            0.09 if row.srid == 4326 else 12_000
        )
        for x, y in (exact_centroid(parse_wkb(geom)[0]) for geom in geoms):
            assert (
                row.xmin - 1e-6 <= x <= row.xmax + 1e-6
                and row.ymin - 1e-6 <= y <= row.ymax + 1e-6
            )
