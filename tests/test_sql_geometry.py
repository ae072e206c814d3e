"""Tests for the SQL functions on all geometry types. The malformed WKT and WKB inputs are synthetic."""

import io
import json
import math
import random
import re
import struct
from fractions import Fraction
from itertools import pairwise

import pytest

from quadrille.functions.crs import BUILT_IN
from quadrille.functions.families import build_crs_table
from quadrille.functions.sql import register_geometry_functions, register_sql_functions
from quadrille.jobs import tiling
from quadrille.operators.reprojection import from_wgs84_by_srid
from quadrille.sources.register import read_register
from quadrille.sources.tables import read_table
from quadrille.workspace import create_local_df

# A geometry is a (WKB type code, parts) tuple. Parts are coordinates for types 1-3 and child geometries otherwise.
WKT_TYPE_NAMES = [
    "POINT",
    "LINESTRING",
    "POLYGON",
    "MULTIPOINT",
    "MULTILINESTRING",
    "MULTIPOLYGON",
    "GEOMETRYCOLLECTION",
]


def extract_paths(geometry):
    """Return a (dimension, is_hole, points) tuple for each path in the geometry."""
    geom_type, parts = geometry
    if geom_type > 3:
        return [path for part in parts for path in extract_paths(part)]
    return [
        (geom_type - 1, n > 0, points)
        for n, points in enumerate(
            parts if geom_type == 3 else [parts] if parts else []
        )
    ]


def exact_centroid(geometry):
    paths = extract_paths(geometry)
    terms_by_dim = {0: [], 1: [], 2: []}
    for dimension, is_hole, points in paths:
        is_invalid_ring = dimension == 2 and (
            len(points) < 4 or points[0] != points[-1]
        )
        if is_invalid_ring or not all(map(math.isfinite, sum(points, ()))):
            return None
        edges = list(pairwise(tuple(map(Fraction, point)) for point in points))
        terms_by_dim[0] += [(1, *point) for point in points]
        terms_by_dim[1] += [
            (math.dist(a, b), (a[0] + b[0]) / 2, (a[1] + b[1]) / 2) for a, b in edges
        ]
        triangles = [
            (a[0] * b[1] - b[0] * a[1], (a[0] + b[0]) / 3, (a[1] + b[1]) / 3)
            for a, b in edges
        ]
        if dimension == 2 and (area := sum(weight for weight, _, _ in triangles)):
            terms_by_dim[2] += [
                (weight if (area > 0) != is_hole else -weight, x, y)
                for weight, x, y in triangles
            ]
    for terms in reversed(terms_by_dim.values()):
        if total_weight := sum(weight for weight, _, _ in terms):
            return tuple(
                float(sum(term[0] * term[axis] for term in terms) / total_weight)
                for axis in (1, 2)
            )
    return None


def random_geometry(rng, geom_type, depth=0):
    def random_points(count, spread):
        x = 340_000 + rng.randrange(99)
        y = -7_690_000 + rng.randrange(99)
        return [
            (x + rng.randrange(spread) / 4, y + rng.randrange(spread) / 4)
            for _ in range(count)
        ]

    count = rng.choice([0, 1, 1, 2, 3])
    if geom_type > 3:
        child_types = [
            geom_type - 3 if geom_type < 7 else rng.randint(1, 7 - (depth > 2))
            for _ in range(count)
        ]
        return geom_type, [
            random_geometry(rng, child_type, depth + 1) for child_type in child_types
        ]
    if geom_type == 3:
        rings = [
            random_points(
                rng.choice([2, *[3] * 9]), 9 if n else rng.choice([2, 400, 400])
            )
            for n in range(count)
        ]
        return geom_type, [ring + ring[: rng.choice([0, *[1] * 12])] for ring in rings]
    return geom_type, random_points(
        min(count, 1) if geom_type == 1 else 2 * count, rng.choice([1, 50])
    )


def to_wkt(geometry, rng, include_type=True, dim_suffix=None):
    geom_type, parts = geometry
    dim_suffix = (
        rng.choice(["", "", " Z", " M", " ZM"]) if dim_suffix is None else dim_suffix
    )

    def format_list(items):
        return (
            f"{rng.choice(['', ' '])}({rng.choice([',', ' ,\n']).join(items)} )"
            if items
            else " EMPTY"
        )

    def format_points(points):
        return format_list(
            [f"{x:.12e}\t{y}" + " 5" * len(dim_suffix.strip()) for x, y in points]
        )

    if geom_type > 3:
        body = format_list(
            [to_wkt(part, rng, geom_type == 7, dim_suffix) for part in parts]
        )
    else:
        body = (
            format_list(list(map(format_points, parts)))
            if geom_type == 3
            else format_points(parts)
        )
    return rng.choice([str.upper, str.lower])(
        (WKT_TYPE_NAMES[geom_type - 1] + dim_suffix) * include_type + body
    )


def to_wkb(geometry, rng, srid=None):
    (geom_type, parts), byte_order = geometry, rng.choice("<>")
    extra_dims, flags = rng.choice(
        [(0, 0), (0, 0), (1, 1000), (1, 2000), (2, 3000), (1, 1 << 31), (2, 3 << 30)]
    )

    def pack_with_count(items):
        return struct.pack(f"{byte_order}I", len(items)) + b"".join(items)

    def pack_points(points):
        return [
            struct.pack(
                f"{byte_order}{2 + extra_dims}d", *point, *[math.nan] * extra_dims
            )
            for point in points
        ]

    header = struct.pack(
        f"{byte_order}BI",
        byte_order == "<",
        geom_type + flags + (srid is not None) * 2**29,
    )
    header += b"" if srid is None else struct.pack(f"{byte_order}i", srid)
    if geom_type > 3:
        return header + pack_with_count([to_wkb(part, rng) for part in parts])
    if geom_type == 1:
        return header + pack_points(parts or [(math.nan, math.nan)])[0]
    return header + pack_with_count(
        pack_points(parts)
        if geom_type == 2
        else [pack_with_count(pack_points(ring)) for ring in parts]
    )


def parse_wkb(data):
    """Parse WKB by recursive descent. Return (geometry, SRID), or None if the input is not exactly one geometry."""

    def read_geometry():
        byte_order = {b"\0": ">", b"\1": "<"}[stream.read(1)]

        def read(fmt):
            return struct.unpack(
                byte_order + fmt, stream.read(struct.calcsize(byte_order + fmt))
            )

        (type_code,) = read("I")
        srids.append(read("i")[0] if type_code & 1 << 29 else None)
        iso_dim_code, geom_type = divmod(type_code % 2**29, 1000)
        point_fmt = f"{2 + (iso_dim_code + 1) // 2 + (type_code >> 30).bit_count()}d"

        def read_points(count):
            return [read(point_fmt)[:2] for _ in range(count)]

        if geom_type < 3:
            return geom_type, read_points(1 if geom_type == 1 else read("I")[0])
        return geom_type, [
            read_points(read("I")[0]) if geom_type == 3 else read_geometry()
            for _ in range(read("I")[0])
        ]

    try:
        stream = io.BytesIO(bytes.fromhex(data.decode()) if data[:1] == b"0" else data)
        srids = []
        parsed = read_geometry()
        return None if stream.read() else (parsed, srids[0])
    except (TypeError, KeyError, ValueError, struct.error):
        return None


def parse_wkt_polygons(wkt):
    def parse_ring(ring):
        return [tuple(map(float, point.split())) for point in ring]

    try:
        type_name, body = re.fullmatch(r"\s*(\w+)(.*)", wkt.upper(), re.DOTALL).groups()
        coords = json.loads(
            re.sub(r"\d[^(),]*", lambda match: json.dumps(match[0]), body).translate(
                {40: 91, 41: 93}
            )
        )
        return 6, [
            (3, list(map(parse_ring, rings)))
            for rings in ([coords] if type_name == "POLYGON" else coords)
        ]
    except (AttributeError, ValueError):
        return None


@pytest.fixture(scope="module")
def session(spark):
    new_session = spark.newSession()
    register_geometry_functions(new_session)
    return new_session


def test_centroids_of_random_geometries_as_wkt_wkb_and_hex(session):
    rng = random.Random(1)
    shapes = [random_geometry(rng, 1 + n % 7) for n in range(700)]
    rows = [
        (to_wkt(shape, rng), to_wkb(shape, rng, (None, -n)[n % 2]))
        for n, shape in enumerate(shapes)
    ]
    centroids = (
        "centroid(text)",
        "centroid(raw)",
        "centroid(lower(hex(raw)))",
        "centroid('srid=7; ' || text)",
    )
    actual = (
        create_local_df(session, rows, "text string, raw binary")
        .selectExpr("geometry_srid(raw)", *centroids)
        .collect()
    )
    expected = list(map(exact_centroid, shapes))
    assert 400 < len(list(filter(None, expected))) < 650
    for n, ((srid, *centroids), centroid) in enumerate(
        zip(actual, expected, strict=True)
    ):
        assert srid == (None, -n)[n % 2]
        assert [point and tuple(point) for point in centroids] == [
            centroid and pytest.approx(centroid, abs=1e-6)
        ] * 4, rows[n][0]


def test_malformed_geometry_returns_null(session):
    rng = random.Random(2)
    line = (2, [(1.0, 2.0), (3.0, 4.0)])
    shape = 7, [
        (1, [(1.0, 2.0)]),
        (6, [(3, [[(0.0, 0.0), (4.0, 0.0), (0.0, 4.0), (0.0, 0.0)]])]),
        (7, [line]),
    ]
    rows = [
        b"POINT(1)",
        b"POINT(1 2,3 4)",
        b"POINT(1 2)POINT(1 2)",
        b"POINT(1e999 0)",
        b"g",
        b"POINT(NaN 1)",
        None,
    ]
    rows += [
        to_wkb((4, [line]), rng),
        b"\x01\x02\0\0\0\xff\xff\xff\xff",
        b"\x01\x07\0\0\0\xff\xff\xff\xff",
        b"\xff",
    ]
    for encoded in (
        to_wkt(shape, rng).encode(),
        to_wkb(shape, rng, 4326),
        to_wkb(line, rng).hex().encode(),
    ):
        rows += [encoded + b"00", *(encoded[:end] for end in range(len(encoded)))]
    assert (
        create_local_df(session, zip(rows), "geom binary")
        .filter("centroid(geom) IS NOT NULL")
        .collect()
        == []
    )


def test_pixel_line_includes_all_parts_by_crs_and_by_srid(session):
    register_sql_functions(session, 4326)
    wkt = "GEOMETRYCOLLECTION(POLYGON((-91 -1,91 -1,91 1,-91 1,-91 -1),(10 .1,11 .1,11 .2,10 .1)),POINT(136 1))"
    query = """
        SELECT tile_x_in(geom, 3, system), tile_y_in(geom, 3, system), tile_pixel_line_in(geom, 0, system).px,
            tile_x(geom, 3), tile_y(geom, 3), tile_pixel_line(geom, 0).px
        FROM {shapes} JOIN {systems} USING (srid)"""
    shapes_df = create_local_df(session, [(wkt, 4326)], "geom string, srid int")
    actual = session.sql(
        query, shapes=shapes_df, systems=build_crs_table(session, BUILT_IN)
    ).first()
    expected_px = [
        math.floor((lon + 180) / 360 * 4096)
        for lon in (-91, 91, 91, -91, -91, 10, 11, 11, 10, 136)
    ]
    assert actual == (3, 4, expected_px) * 2


def test_tiling_job_computes_exact_centroid_for_every_row(runs):
    crs_register = read_register(
        read_table(runs.spark, runs.data_dir, "coordinate_systems")
    )
    expected = {
        ("island_shapes", n): (parse_wkt_polygons(geom), 32740)
        for n, _, geom in runs.sql("FROM island_shapes")
    }
    for cell_id, geom, srid in runs.sql(
        "SELECT cell_id, geom, srid FROM regional_cells"
    ):
        shape, embedded_srid = parse_wkb(geom) or (None, None)
        srid = srid if embedded_srid is None else embedded_srid
        expected["regional_cells", cell_id] = (
            shape if srid in crs_register else None
        ), srid

    run = runs(tiling.sql_any_geometry_tiles)
    column_mapping = {"lon": "lon", "lat": "lat", "x": "east", "y": "north"}
    projected_df = from_wgs84_by_srid(
        create_local_df(runs.spark, run.rows, run.result.schema),
        BUILT_IN | crs_register,
        column_mapping,
    )
    for row in projected_df.collect():
        shape, srid = expected.pop(row[:2])
        if centroid := shape and exact_centroid(shape):
            assert row.srid == srid
            assert (row.east, row.north) == pytest.approx(
                centroid, abs=1e-9 if srid == 4326 else 1e-4
            )
            y_fraction = 0.5 - math.asinh(math.tan(math.radians(row.lat))) / math.tau
            assert (row.x, row.y) == (
                int((row.lon + 180) / 360 * 2**14),
                int(y_fraction * 2**14),
            )
        else:
            assert set(row[2:]) == {None}
    assert not expected
