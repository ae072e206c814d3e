"""Tile and grid helpers as SQL functions. They expand to native Spark expressions, with no Python at run time."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import SparkSession

from quadrille.functions.crs import BUILT_IN, WEB_MERCATOR_SRID, Register, projection
from quadrille.functions.families import (
    DATUM_CHANGE,
    CRS_SCHEMA,
    get_projection_families,
)
from quadrille.functions.formula import Formula
from quadrille.functions.paths import (
    WKB_TO_PATHS,
    CENTROID,
    EMBEDDED_SRID,
    PATHS_SCHEMA,
    WKT_TO_PATHS,
    geometry_bytes_sql,
)
from quadrille.functions.projections import Projection
from quadrille.functions.rings import SHOELACE, reprojected_ring_sql
from quadrille.functions.tiles import EXTENT, TILE_BBOX, POINT_TO_TILE, TILE_BOUNDARY
from quadrille.functions.wkb import WKB_BOX_CORNERS
from quadrille.functions.wkt import (
    WKT_BOX_CORNERS,
    WKT_BOX_PREFIX,
    ONE_RING_POLYGON,
    box_wkt_sql,
    build_ring_parser,
)

_FUNCTION_CALL_PATTERN = re.compile(r"(\w+)\s*\(")
_POINT_SCHEMA = "STRUCT<x: DOUBLE, y: DOUBLE>"
_PARSE_RING = build_ring_parser(ONE_RING_POLYGON) + Formula(ring="$rings[0]")
_BOUNDS = Formula(
    x1="array_min($ring.x)",
    y1="array_min($ring.y)",
    x2="array_max($ring.x)",
    y2="array_max($ring.y)",
)

# A table function cannot pass its parameters to range(), so rows are generated round-robin by a fixed number of tasks.
_FISHNET = f"""
fishnet(
    row_count BIGINT, col_count BIGINT, width DOUBLE, height DOUBLE, x0 DOUBLE DEFAULT 0, y0 DOUBLE DEFAULT 0)
RETURNS TABLE (i BIGINT, j BIGINT, geom STRING)
RETURN
SELECT i, j, {box_wkt_sql("x0 + width * j", "y0 + height * (i - 1)", "x0 + width * (j + 1)", "y0 + height * i")}
FROM (
    SELECT i, explode(CASE WHEN col_count > 0 THEN sequence(0L, col_count - 1) END) AS j
    FROM (
        SELECT explode(CASE WHEN id < row_count THEN sequence(id, row_count - 1, {{tasks}}) END) AS i
        FROM range(0, {{tasks}}, 1, {{tasks}})
    )
)
"""


def register_geometry_functions(
    spark: SparkSession, used_by: str | None = None
) -> None:
    """Register the temporary SQL functions that embed no CRS and so behave the same for every job in a session.

    ``geom`` is WKT, EWKT, WKB or EWKB, as text, binary or hex. Any geometry type is accepted, including holes, multiple
    parts and Z coordinates. Empty or malformed geometry returns null. ``system`` is the column from `build_crs_table`.

    - ``geometry_paths(geom)``, ``geometry_srid(geom)``: the geometry's points, lines and rings, and its embedded SRID;
    - ``centroid(geom)``: the area-weighted centroid, falling back to length-weighted, then to the mean of the points;
    - ``polygon_ring(geom)``, ``polygon_centroid(geom)``, ``polygon_middle(geom)``: the vertices, centroid and
      bounding box centre, for single-ring WKT polygons only;
    - ``to_degrees(point, system)``, ``point_tile(lon, lat, z)``: a point in WGS 84, and the XYZ tile of a WGS 84 point;
    - ``from_degrees(place, system)``, ``transform_point(point, source, target)``: a point reprojected from WGS 84,
      or from one CRS to another;
    - ``tile_outline_in(z, x, y, system, steps)``: a tile's closed ring, with ``steps`` segments per side (default 1);
    - ``tile_box_in(z, x, y, system)``: the bounding box of that ring, using 16 steps to account for curved sides;
    - ``home_tile_in(geom, z, system)``, ``tile_x_in(...)``, ``tile_y_in(...)``: the tile containing the centroid;
    - ``tile_pixel_line_in(geom, z, system)``: all vertices in that tile's pixel coordinates (y up, floored, unclipped);
    - ``fishnet(row_count, col_count, width, height, x0, y0)``: a table function for a dense grid of ``i``, ``j``,
      ``geom``.

    Spark takes several seconds to analyse them all. Pass a SQL statement as ``used_by`` to register only the
    functions it depends on.
    """
    _create_temp_functions(
        spark, _build_geometry_functions() | _build_crs_functions(), used_by
    )


def register_sql_functions(
    spark: SparkSession,
    srid: int,
    *extra_srids: int,
    register: Register = BUILT_IN,
    used_by: str | None = None,
) -> None:
    """Like `register_geometry_functions`, but replace the functions that take a ``system`` with ``srid`` variants.

    The SRID may vary by row and defaults to the first one passed here. An SRID not passed here raises an error.
    The CRS definitions are compiled into the functions and stay in effect until this is called again in the session.

    - ``home_tile(geom, z, srid)``, ``tile_x(...)``, ``tile_y(...)``, ``tile_pixel_line(...)``;
    - ``position_tile(point, z, srid)``: the XYZ tile containing a point;
    - ``tile_outline(z, x, y, srid)``: a tile's corners;
    - ``tile_box(z, x, y, srid)``: the bounding box of those corners. Here ``srid`` defaults to Web Mercator.
    """
    projections = {code: projection(code, register) for code in (srid, *extra_srids)}
    _create_temp_functions(
        spark,
        _build_geometry_functions()
        | _build_centroid_functions(projections)
        | _build_bbox_functions(projections),
        used_by,
    )


def _create_temp_functions(
    spark: SparkSession, functions: Mapping[str, str], used_by: str | None
) -> None:
    """Create the functions that ``used_by`` depends on, or all of them if it is None.

    Functions only call those defined earlier, so a single reverse pass finds all transitive dependencies.
    """
    definitions = [
        f"{signature} RETURN {body}" for signature, body in functions.items()
    ]
    definitions.append(_FISHNET.format(tasks=spark.sparkContext.defaultParallelism))
    required = []
    called_names = set(_FUNCTION_CALL_PATTERN.findall((used_by or "").lower()))
    for definition in reversed(definitions):
        name, *dependencies = _FUNCTION_CALL_PATTERN.findall(definition)
        if used_by is None or name in called_names:
            required.append(definition)
            called_names.update(dependencies)
    for definition in reversed(required):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def _build_geometry_functions() -> dict[str, str]:
    """Return the SQL bodies of the geometry functions, keyed by signature.

    Spark evaluates a function's arguments only once, so the private helper functions avoid recomputation.
    """
    midpoint = "struct(($x1 + $x2) / 2 AS x, ($y1 + $y2) / 2 AS y)"
    box_centroid, box_midpoint = (
        f"if({cond}, {midpoint}, NULL)"
        for cond in ("$x1 != $x2 AND $y1 != $y2", "$box > ''")
    )
    prefix = WKT_BOX_PREFIX.written_out("$head", text="geom")
    centroid = (_PARSE_RING + SHOELACE).inline("$centroid", text="geom")
    ring_midpoint = (_PARSE_RING + _BOUNDS).inline(
        f"if($x1 IS NULL, NULL, {midpoint})", text="geom"
    )
    wkb_paths = WKB_TO_PATHS.inline("$paths", bytes="bytes")
    wkt_paths = WKT_TO_PATHS.inline("$paths", text="geom")
    wkb_hex = "if(ascii(geom) <= 1, hex(geom), geom)"
    wkb_midpoint = (Formula(text=wkb_hex) + WKB_BOX_CORNERS).inline(
        f"if($box IS NULL, NULL, {midpoint})"
    )
    tile = "if(lon + lat + z IS NULL, NULL, struct($x AS x, $y AS y))"
    pixel_fields = ", ".join(
        f"int(floor({EXTENT} * (_m.{axis} - ${axis}min) / $width)) AS p{axis}"
        for axis in "xy"
    )
    pixel_coords = (
        f"if(tile IS NULL, NULL, transform(metres, _m -> struct({pixel_fields})))"
    )
    return {
        "polygon_ring(geom STRING)": _PARSE_RING.written_out("$ring", text="geom"),
        "_box_centre(head STRING)": WKT_BOX_CORNERS.written_out(
            box_centroid, head="head"
        ),
        "_box_middle(head STRING)": WKT_BOX_CORNERS.written_out(
            box_midpoint, head="head"
        ),
        "polygon_centroid(geom STRING)": f"coalesce(_box_centre({prefix}), {centroid})",
        "polygon_middle(geom STRING)": f"coalesce(_box_middle({prefix}), {ring_midpoint})",
        "_paths(geom STRING, bytes BINARY)": f"if(bytes IS NULL, {wkt_paths}, {wkb_paths})",
        "geometry_paths(geom STRING)": f"_paths(geom, {geometry_bytes_sql('geom')})",
        "geometry_srid(geom STRING)": EMBEDDED_SRID.inline("$srid", text="geom"),
        f"_centroid(paths {PATHS_SCHEMA})": CENTROID.inline("$centroid", paths="paths"),
        f"_centroid_unless(known {_POINT_SCHEMA}, geom STRING)": (
            "coalesce(known, _centroid(geometry_paths(if(known IS NULL, geom, NULL))))"
        ),
        "centroid(geom STRING)": f"_centroid_unless(if(ascii(geom) <= 48, {wkb_midpoint}, _box_centre({prefix})), geom)",
        "point_tile(lon DOUBLE, lat DOUBLE, z INT)": POINT_TO_TILE.written_out(
            tile, lon="lon", lat="lat", z="z"
        ),
        f"_pixels(metres ARRAY<{_POINT_SCHEMA}>, z INT, tile STRUCT<x: BIGINT, y: BIGINT>)": (
            TILE_BBOX.written_out(pixel_coords, z="z", x="tile.x", y="tile.y")
        ),
    }


def _dispatch_by_family_sql(
    point: str, direction: str, inputs: Sequence[str], results: Sequence[str]
) -> str:
    """Return SQL that applies the forward or inverse formula of the projection family of ``system`` to a point."""
    bindings = {
        inputs[0]: f"{point}.x",
        inputs[1]: f"{point}.y",
        "constants": f"system.{direction}",
    }
    result = "struct(${} AS x, ${} AS y)".format(*results)
    cases = " ".join(
        f"WHEN {family_id}L THEN {getattr(family, direction).inline(result, **bindings)}"
        for family_id, family in get_projection_families(BUILT_IN.values()).items()
    )
    error_sql = "raise_error('SQL knows only the built-in families of projections')"
    return f"if({point} IS NULL OR system IS NULL, NULL, CASE system.family {cases} ELSE {error_sql} END)"


def _datum_shift_sql(point: str, constants: str) -> str:
    """Return SQL that applies a datum shift to a lon/lat point, or leaves it unchanged if ``constants`` is null."""
    bindings = {
        "source_lon": f"{point}.x",
        "source_lat": f"{point}.y",
        "constants": constants,
    }
    shifted = DATUM_CHANGE.inline("struct($lon AS x, $lat AS y)", **bindings)
    return f"if({point} IS NULL OR {constants} IS NULL, {point}, {shifted})"


def _transform_points_sql(points: str, *steps: str) -> str:
    """Return SQL that applies each step in order to an array of points. Steps refer to the element as ``_p``."""
    return reduce("transform({}, _p -> {})".format, steps, points)


def _build_crs_functions() -> dict[str, str]:
    inverse_sql = partial(
        _dispatch_by_family_sql,
        direction="inverse",
        inputs="xy",
        results=("lon", "lat"),
    )
    forward_sql = partial(
        _dispatch_by_family_sql,
        direction="forward",
        inputs=("lon", "lat"),
        results="xy",
    )
    to_mercator = (
        projection(WEB_MERCATOR_SRID)
        .forward()
        .inline("struct($x AS x, $y AS y)", lon="_p.x", lat="_p.y")
    )
    vertex = TILE_BOUNDARY.written_out(
        "struct($lon AS x, $lat AS y)", z="z", x="x", y="y", sides="_p / steps"
    )
    outline = _transform_points_sql(
        "sequence(0, 4 * steps)",
        vertex,
        _datum_shift_sql("_p", "system.from_wgs84"),
        forward_sql("_p"),
    )
    bounds = "if(ring IS NULL, NULL, struct($x1 AS xmin, $y1 AS ymin, $x2 AS xmax, $y2 AS ymax))"
    geom_params = f"geom STRING, z INT, system {CRS_SCHEMA}"
    tile_params = f"z INT, x BIGINT, y BIGINT, system {CRS_SCHEMA}"
    return {
        f"_unprojected(point {_POINT_SCHEMA}, system {CRS_SCHEMA})": inverse_sql(
            "point"
        ),
        f"_projected(place {_POINT_SCHEMA}, system {CRS_SCHEMA})": forward_sql("place"),
        f"_shifted(place {_POINT_SCHEMA}, constants ARRAY<DOUBLE>)": _datum_shift_sql(
            "place", "constants"
        ),
        f"to_degrees(point {_POINT_SCHEMA}, system {CRS_SCHEMA})": "_shifted(_unprojected(point, system), system.to_wgs84)",
        f"from_degrees(place {_POINT_SCHEMA}, system {CRS_SCHEMA})": "_projected(_shifted(place, system.from_wgs84), system)",
        f"transform_point(point {_POINT_SCHEMA}, source {CRS_SCHEMA}, target {CRS_SCHEMA})": (
            "from_degrees(to_degrees(point, source), target)"
        ),
        f"tile_outline_in({tile_params}, steps INT DEFAULT 1)": (
            f"if(steps > 0 AND z + x + y IS NOT NULL AND system IS NOT NULL, {outline}, NULL)"
        ),
        f"_bounds(ring ARRAY<{_POINT_SCHEMA}>)": _BOUNDS.written_out(
            bounds, ring="ring"
        ),
        f"tile_box_in({tile_params})": "_bounds(tile_outline_in(z, x, y, system, 16))",
        f"_degree_tile(place {_POINT_SCHEMA}, z INT)": "point_tile(place.x, place.y, z)",
        f"home_tile_in({geom_params})": "_degree_tile(to_degrees(centroid(geom), system), z)",
        f"tile_x_in({geom_params})": "home_tile_in(geom, z, system).x",
        f"tile_y_in({geom_params})": "home_tile_in(geom, z, system).y",
        f"_metres_in(paths {PATHS_SCHEMA}, system {CRS_SCHEMA})": (
            _transform_points_sql(
                "flatten(paths.points)",
                inverse_sql("_p"),
                _datum_shift_sql("_p", "system.to_wgs84"),
                to_mercator,
            )
        ),
        f"tile_pixel_line_in({geom_params})": (
            "_pixels(_metres_in(geometry_paths(geom), system), z, home_tile_in(geom, z, system))"
        ),
    }


def _dispatch_by_srid_sql(
    projections: Mapping[int, Projection], build_sql: Callable[[Projection], str]
) -> str:
    cases = " ".join(
        f"WHEN srid = {srid} THEN {build_sql(system)}"
        for srid, system in projections.items()
    )
    return f"CASE {cases} WHEN srid IS NOT NULL THEN raise_error('SRID ' || srid || ' is not registered for SQL') END"


def _to_degrees_sql(result: str, usual: Projection, system: Projection) -> str:
    """Return SQL for the longitude or latitude of ``point``.

    Only the default projection, ``usual``, is fully expanded. Expanding two would exceed the codegen method size limit.
    """
    formula = system.inverse()
    return (formula.written_out if system is usual else formula.inline)(
        result, x="point.x", y="point.y"
    )


def _build_centroid_functions(projections: Mapping[int, Projection]) -> dict[str, str]:
    default_srid = next(iter(projections))
    geom_params = f"geom STRING, z INT, {_srid(default_srid)}"
    lon, lat = (
        _dispatch_by_srid_sql(
            projections, partial(_to_degrees_sql, name, projections[default_srid])
        )
        for name in ("$lon", "$lat")
    )
    to_mercator = _dispatch_by_srid_sql(
        projections,
        lambda system: reprojected_ring_sql(
            "flatten(paths.points)", system, WEB_MERCATOR_SRID
        ),
    )
    return {
        f"position_tile(point {_POINT_SCHEMA}, z INT, {_srid(default_srid)})": f"point_tile({lon}, {lat}, z)",
        f"home_tile({geom_params})": "position_tile(centroid(geom), z, srid)",
        f"tile_x({geom_params})": "home_tile(geom, z, srid).x",
        f"tile_y({geom_params})": "home_tile(geom, z, srid).y",
        f"_metres(paths {PATHS_SCHEMA}, srid INT)": to_mercator,
        f"tile_pixel_line({geom_params})": "_pixels(_metres(geometry_paths(geom), srid), z, home_tile(geom, z, srid))",
    }


def _build_bbox_functions(projections: Mapping[int, Projection]) -> dict[str, str]:
    corners = [
        ("xmin", "ymax"),
        ("xmin", "ymin"),
        ("xmax", "ymin"),
        ("xmax", "ymax"),
        ("xmin", "ymax"),
    ]
    points = ", ".join(f"struct(${x} AS x, ${y} AS y)" for x, y in corners)
    bounds = "struct($xmin AS xmin, $ymin AS ymin, $xmax AS xmax, $ymax AS ymax)"
    bbox, ring = (
        TILE_BBOX.written_out(result, z="z", x="x", y="y")
        for result in (bounds, f"array({points})")
    )
    outline = _dispatch_by_srid_sql(
        projections,
        lambda system: reprojected_ring_sql(ring, WEB_MERCATOR_SRID, system),
    )
    outline_bbox = (
        Formula(ring=outline)
        + _BOUNDS.renamed(x1="xmin", y1="ymin", x2="xmax", y2="ymax")
    ).inline(bounds)
    tile_params = "z INT, x BIGINT, y BIGINT"
    return {
        f"tile_box({tile_params}, {_srid(WEB_MERCATOR_SRID)})": f"if(srid = {WEB_MERCATOR_SRID}, {bbox}, {outline_bbox})",
        f"tile_outline({tile_params}, {_srid(next(iter(projections)))})": outline,
    }


def _srid(default: int) -> str:
    return f"srid INT DEFAULT {default}"
