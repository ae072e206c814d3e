"""Helpers for building the DuckDB reference queries for the jobs.

They favour simplicity over speed: level-by-level aggregation, ``ntile``, pairwise joins and textbook
projection formulas. The query builders take a SQL string and return a new one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple


class Grid(NamedTuple):
    x0: int
    y0: int
    size: int
    srid: int


FINE = Grid(3753000, 2880000, 50, 3035)
MAINLAND = Grid(0, 0, 200, 3035)
ISLAND = Grid(0, 0, 200, 32740)
PACIFIC = Grid(819800, 8140000, 50, 32760)

GRID_CELLS = "SELECT * FROM grid_cells"
POSITIONS = "SELECT DISTINCT i, j, 50e0 AS cell_size FROM grid_cells"
READINGS = """
    SELECT DISTINCT *, ts::DATE AS reading_day, date_trunc('hour', ts) AS hour_start, 1 AS readings FROM cell_readings
"""
STREET_ZOOMS = [(16, 1), (15, 1), (14, 2), (13, 2), (12, 2), (11, 2)]
TICKET_SUMS = "sum(residents)::BIGINT AS residents, sum(rotatif)::BIGINT AS rotatif"
TILE_TABLE_ADDRESS = (
    "z AS zoom_level, x AS tile_column, (1::BIGINT << z) - 1 - y AS tile_row"
)

_INTEGER_MEASURES = (
    "jobs",
    "residents",
    "rotatif",
    "readings",
    "line_count",
    "cells",
    "points",
)


def halving(max_zoom: int, min_zoom: int) -> list[tuple[int, int]]:
    return [
        (zoom, 1 if zoom == max_zoom else 2)
        for zoom in range(max_zoom, min_zoom - 1, -1)
    ]


def sums(*measures: str) -> str:
    return ", ".join(
        f"sum({name}){'::BIGINT' * (name in _INTEGER_MEASURES)} AS {name}"
        for name in measures
    )


def tree_address(extension: str) -> str:
    return f"z, x, y, concat(z, '/', x, '/', y, '.{extension}') AS path"


def derive_columns(query: str, **columns: str) -> str:
    """Add derived columns in order. Columns prefixed with an underscore are temporary and dropped from the result."""
    for name, expr in columns.items():
        query = f"SELECT *, {expr} AS {name} FROM ({query})"
    temp_columns = [name for name in columns if name.startswith("_")]
    return (
        f"SELECT * EXCLUDE ({', '.join(temp_columns)}) FROM ({query})"
        if temp_columns
        else query
    )


def pyramid(
    query: str,
    schedule: Sequence[tuple[int, int]],
    columns: str = "",
    grid: Grid = FINE,
) -> str:
    """Aggregate each zoom level from the previous one. ``columns`` holds extra grouping keys and aggregates."""
    ctes = [f"level_0 AS ({query})"]
    level_queries = []
    cell_size = grid.size
    for level, (zoom, factor) in enumerate(schedule, 1):
        cell_size *= factor
        parent_select = f"SELECT * REPLACE (ceil(i / {factor})::BIGINT AS i, floor(j / {factor})::BIGINT AS j)"
        aggregated = f"SELECT DISTINCT i, j, {columns} FROM ({parent_select} FROM level_{level - 1}) GROUP BY ALL"
        ctes.append(f"level_{level} AS MATERIALIZED ({aggregated})")
        level_queries.append(
            f"SELECT {zoom} AS z, {cell_size}e0 AS cell_size, * FROM level_{level}"
        )
    return f"WITH {', '.join(ctes)} {' UNION ALL '.join(level_queries)}"


def breaks(
    levels: str, measures: Sequence[str], num_buckets: int, value_type: str = "DOUBLE"
) -> str:
    """Compute the row count and maximum value of each ``ntile`` bucket, per zoom and measure."""
    unpivoted = " UNION ALL ".join(
        f"SELECT z, '{m}' AS variable, {m}::{value_type} AS value FROM levels"
        for m in measures
    )
    return f"""
        WITH levels AS MATERIALIZED ({levels})
        SELECT z, variable, quantile::INTEGER AS quantile, count(*) AS bucket_size, max(value) AS value
        FROM (
            SELECT *, ntile({num_buckets}) OVER (PARTITION BY z, variable ORDER BY value NULLS LAST) AS quantile
            FROM ({unpivoted})
        )
        GROUP BY ALL
    """


_EARTH_RADIUS = 6378137.0
GRS80_E, WGS84_E = (
    math.sqrt(2 * f - f * f) for f in (1 / 298.257222101, 1 / 298.257223563)
)


def _double_literal(value: float) -> str:
    return f"({value:.17e})"


def _zone_area(sin_lat: float, e: float) -> float:
    return sin_lat / (1 - (e * sin_lat) ** 2) + math.atanh(e * sin_lat) / e


def authalic_sine(latitude: str, e: float) -> str:
    """Return SQL for the sine of the authalic latitude, given a geodetic latitude in radians."""
    sin_lat = f"sin({latitude})"
    ecc = _double_literal(e)
    return f"(({sin_lat} / (1 - pow({ecc} * {sin_lat}, 2)) + atanh({ecc} * {sin_lat}) / {ecc}) / {_double_literal(_zone_area(1, e))})"


def authalic_radius(e: float) -> float:
    return _EARTH_RADIUS * math.sqrt((1 - e * e) * _zone_area(1, e) / 2)


def _laea_europe_constants() -> list[str]:
    origin_lat = math.radians(52)
    sin0 = _zone_area(math.sin(origin_lat), GRS80_E) / _zone_area(1, GRS80_E)
    cos0 = math.sqrt(1 - sin0 * sin0)
    radius = authalic_radius(GRS80_E)
    scale = (
        _EARTH_RADIUS
        * math.cos(origin_lat)
        / math.sqrt(1 - (GRS80_E * math.sin(origin_lat)) ** 2)
        / (radius * cos0)
    )
    return [_double_literal(value) for value in (sin0, cos0, radius, scale)]


def _laea_europe_to_degrees(query: str, x: str, y: str) -> str:
    sin0, cos0, radius, scale = _laea_europe_constants()
    iterations = {
        f"_p{k + 1}": f"_p{k} + _p0 - asin({authalic_sine(f'_p{k}', GRS80_E)})"
        for k in range(6)
    }
    return derive_columns(
        query,
        _e=f"({x} - 4321000) / {scale}",
        _n=f"({y} - 3210000) * {scale}",
        _bearing="atan2(_e, _n)",
        _c=f"2 * asin(sqrt(_e * _e + _n * _n) / (2 * {radius}))",
        _p0=f"asin(cos(_c) * {sin0} + sin(_c) * cos(_bearing) * {cos0})",
        **iterations,
        lon=f"10 + degrees(atan2(sin(_c) * sin(_bearing), {cos0} * cos(_c) - {sin0} * sin(_c) * cos(_bearing)))",
        lat="degrees(_p6)",
    )


def mercator_to_laea_europe(query: str, x: str, y: str, prefix: str) -> str:
    """Reproject a Web Mercator point to EPSG:3035, adding ``<prefix>_x`` and ``<prefix>_y``."""
    sin0, cos0, radius, scale = _laea_europe_constants()
    return derive_columns(
        query,
        _l=f"{x} / {_EARTH_RADIUS} - radians(10)",
        _p=f"2 * atan(exp({y} / {_EARTH_RADIUS})) - pi() / 2",
        _b=f"asin({authalic_sine('_p', GRS80_E)})",
        _k=f"{radius} * sqrt(2 / (1 + {sin0} * sin(_b) + {cos0} * cos(_b) * cos(_l)))",
        **{
            f"{prefix}_x": f"4321000 + _k * {scale} * cos(_b) * sin(_l)",
            f"{prefix}_y": f"3210000 + _k / {scale} * ({cos0} * sin(_b) - {sin0} * cos(_b) * cos(_l))",
        },
    )


def _southern_utm_to_degrees(meridian: int, query: str, x: str, y: str) -> str:
    """Add ``lon`` and ``lat`` for a southern-hemisphere UTM point. Longitudes are not wrapped at 180 degrees."""
    # The inverse Krueger series coefficients and the rectifying radius are the published WGS 84 values.
    terms = list(
        enumerate(
            [
                8.377321640579486e-4,
                5.905870152220365e-8,
                1.67348266534382e-10,
                2.1647981104903e-13,
            ],
            1,
        )
    )
    scaled_radius = _double_literal(0.9996 * 6367449.145823415)
    e = _double_literal(WGS84_E)
    iterations = {
        f"_s{k + 1}": f"tanh(atanh(_s0) + {e} * atanh({e} * _s{k}))" for k in range(7)
    }
    return derive_columns(
        query,
        _n=f"({y} - 10000000) / {scaled_radius}",
        _e=f"({x} - 500000) / {scaled_radius}",
        _xi="_n"
        + "".join(
            f" - {_double_literal(c)} * sin({2 * k} * _n) * cosh({2 * k} * _e)"
            for k, c in terms
        ),
        _eta="_e"
        + "".join(
            f" - {_double_literal(c)} * cos({2 * k} * _n) * sinh({2 * k} * _e)"
            for k, c in terms
        ),
        _s0="sin(_xi) / cosh(_eta)",
        **iterations,
        lon=f"{meridian} + degrees(atan2(sinh(_eta), cos(_xi)))",
        lat="degrees(asin(_s7))",
    )


def add_reprojected_coords(query: str, x: str, y: str, grid: Grid = FINE) -> str:
    """Add ``lon``, ``lat``, ``merc_x`` and ``merc_y`` for a point in the grid's CRS."""
    utm_to_degrees = partial(_southern_utm_to_degrees, 6 * (grid.srid - 32700) - 183)
    with_lon_lat = (_laea_europe_to_degrees if grid.srid == 3035 else utm_to_degrees)(
        query, x, y
    )
    return derive_columns(
        with_lon_lat,
        merc_x=f"{_EARTH_RADIUS} * radians(lon)",
        merc_y=f"{_EARTH_RADIUS} * ln(tan(radians(45 + lat / 2)))",
    )


def add_tile_coords(points: str) -> str:
    """Add the tile coordinates ``x`` and ``y``, computed from ``z``, ``lon`` and ``lat``."""
    return derive_columns(
        points,
        x="floor(pow(2, z) * (lon + 180) / 360)::BIGINT",
        y="floor(pow(2, z) * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2)::BIGINT",
    )


def homes(levels: str, grid: Grid = FINE) -> str:
    """Add each cell's reprojected centre and its home tile, the tile that contains the centre."""
    centre = f"{grid.x0} + cell_size * (j + 0.5)", f"{grid.y0} + cell_size * (i - 0.5)"
    return add_tile_coords(add_reprojected_coords(levels, *centre, grid))


def explode_corners(levels: str, grid: Grid = FINE) -> str:
    """Explode each cell into one reprojected row per ``corner``, numbered anticlockwise by ``corner_no``."""
    corners = f"SELECT *, unnest(['NW', 'SW', 'SE', 'NE']) AS corner, unnest([1, 2, 3, 4]) AS corner_no FROM ({levels})"
    x = f"{grid.x0} + cell_size * (j + (corner LIKE '_E')::INTEGER)"
    y = f"{grid.y0} + cell_size * (i - (corner LIKE 'S_')::INTEGER)"
    return add_reprojected_coords(corners, x, y, grid)


def add_tile_bounds(tiles: str) -> str:
    """Add each tile's Web Mercator bounding box."""
    return derive_columns(
        tiles,
        _r="2 * 20037508.34e0 / pow(2, z)",
        xmin="-20037508.34e0 + x * _r",
        ymin="20037508.34e0 - (y + 1) * _r",
        xmax="-20037508.34e0 + (x + 1) * _r",
        ymax="20037508.34e0 - y * _r",
    )


def join_intersecting_tiles(levels: str, grid: Grid = FINE) -> str:
    """Join each cell to the tiles it intersects in its home tile's 3x3 neighbourhood. Cells must be smaller than tiles."""
    cross_template = "(xs[k % 4 + 1] - xs[k]) * ({y} - ys[k]) - (ys[k % 4 + 1] - ys[k]) * ({x} - xs[k])"
    cross_products = ", ".join(
        cross_template.format(x=x, y=y)
        for x in ("xmin", "xmax")
        for y in ("ymin", "ymax")
    )
    candidates = f"""
        SELECT * REPLACE (x + place % 3 - 1 AS x, y + place // 3 - 1 AS y), place = 4 AS is_home
        FROM (SELECT *, unnest(range(9)) AS place FROM ({homes("FROM cells", grid)}) JOIN outlines USING (z, i, j))
    """
    return f"""
        WITH cells AS MATERIALIZED ({levels}),
        outlines AS (
            SELECT z, i, j, list(merc_x ORDER BY corner_no) AS xs, list(merc_y ORDER BY corner_no) AS ys
            FROM ({explode_corners("FROM cells", grid)}) GROUP BY ALL
        ),
        candidates AS MATERIALIZED ({add_tile_bounds(candidates)})
        SELECT * FROM candidates
        WHERE list_min(xs) <= xmax AND list_max(xs) >= xmin AND list_min(ys) <= ymax AND list_max(ys) >= ymin
          AND list_min([greatest({cross_products}) FOR k IN [1, 2, 3, 4]]) >= 0
    """


def select_vector_tile_cells(levels: str, grid: Grid = FINE) -> str:
    """Select the cells in each vector tile, keeping only tiles that are the home tile of at least one cell."""
    return f"SELECT * FROM ({join_intersecting_tiles(levels, grid)}) QUALIFY bool_or(is_home) OVER (PARTITION BY z, x, y)"


NUMBER_PATTERN = r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?"
_RING = (
    rf"\({NUMBER_PATTERN} {NUMBER_PATTERN}(,{NUMBER_PATTERN} {NUMBER_PATTERN}){{3,}}\)"
)
_RINGS = rf"\({_RING}(,{_RING})*\)"


def shapes(query: str) -> str:
    """Parse the WKT in ``geom`` into ``kind``, ``rings``, ``xs``, ``ys`` and a bounding box, all null if malformed."""
    point_expr = "[try_cast(number AS DOUBLE) FOR number IN split(point, ' ')]"
    return derive_columns(
        query,
        _text=r"regexp_replace(trim(regexp_replace(upper(geom), '\s+', ' ', 'g')), ' ?([(),]) ?', '\1', 'g')",
        _rings=f"[[{point_expr} FOR point IN split(ring, ',')] FOR ring IN regexp_extract_all(_text, '[(]([^()]+)[)]', 1)]",
        kind=rf"""CASE
            WHEN NOT list_bool_and([ring[1] = ring[-1] FOR ring IN _rings]) THEN NULL
            WHEN regexp_full_match(_text, 'POLYGON{_RINGS}') THEN 'polygon'
            WHEN regexp_full_match(_text, 'MULTIPOLYGON\({_RINGS}(,{_RINGS})*\)') THEN 'multipolygon' END""",
        rings="CASE WHEN kind IS NOT NULL THEN _rings END",
        xs="[point[1] FOR point IN flatten(rings)]",
        ys="[point[2] FOR point IN flatten(rings)]",
        xmin="list_min(xs)",
        ymin="list_min(ys)",
        xmax="list_max(xs)",
        ymax="list_max(ys)",
    )


def select_single_ring_polygons(query: str) -> str:
    """Select single-ring polygons, adding ``twice_area`` and the centroid (``centre_x``, ``centre_y``)."""
    cross_product = "((xs[k] - xs[1]) * (ys[k + 1] - ys[1]) - (xs[k + 1] - xs[1]) * (ys[k] - ys[1]))"
    centroid_exprs = {f"centre_{axis}": f"""{axis}s[1] + list_sum(
            [({axis}s[k] + {axis}s[k + 1] - 2 * {axis}s[1]) * {cross_product} FOR k IN range(1, len(xs))]
        ) / nullif(3 * twice_area, 0)""" for axis in "xy"}
    polygons = f"WITH parsed AS MATERIALIZED ({shapes(query)}) FROM parsed WHERE kind = 'polygon' AND len(rings) = 1"
    return derive_columns(
        polygons,
        twice_area=f"list_sum([{cross_product} FOR k IN range(1, len(xs))])",
        **centroid_exprs,
    )


GRID_VALIDATION_RESULTS = f"""
    SELECT *, CASE
        WHEN kind IS DISTINCT FROM 'polygon' THEN 'not_polygon'
        WHEN len(xs) != 5 THEN 'not_five_points'
        WHEN xs[1] != xmin OR ys[1] != ymax THEN 'not_north_west_first'
        WHEN xmax - xmin != ymax - ymin THEN 'not_square'
        ELSE 'ok' END AS verdict
    FROM ({shapes(GRID_CELLS)})
"""
VALID_GRID = f"WITH checked AS MATERIALIZED ({GRID_VALIDATION_RESULTS}) FROM checked WHERE verdict = 'ok'"

CELL_LINES = rf"""
    SELECT line_id, status, fields[1] AS id, fields[2] AS idinspire, fields[3] AS idk,
        fields[4]::DOUBLE AS ind_c, fields[5]::DOUBLE AS nbcar
    FROM (
        SELECT line_id,
            CASE
                WHEN len(parts) != 5 THEN 'field_count'
                WHEN list_max([length(part) FOR part IN parts]) > 200 THEN 'too_long'
                WHEN NOT list_bool_and([regexp_full_match(part, '{NUMBER_PATTERN}') FOR part IN parts[4:5]]) THEN 'bad_number'
                ELSE 'ok' END AS status,
            CASE WHEN status = 'ok' THEN parts END AS fields
        FROM (SELECT line_id, [nullif(nullif(part, ''), '\N') FOR part IN split(line, ',')] AS parts FROM cell_lines)
    )
"""


def filter_located_cells(cells: str) -> str:
    """Keep census cells with a well-formed id, and parse the grid indices ``i`` and ``j`` from it."""
    pattern = "'^LAEA200M_N([0-9]{1,5})E([0-9]{1,5})$'"
    i, j = (
        f"try_cast(regexp_extract(id, {pattern}, {group}) AS BIGINT)"
        for group in (1, 2)
    )
    return f"SELECT *, {i} AS i, {j} AS j FROM ({cells}) WHERE regexp_matches(id, {pattern})"


def box_wkt_sql(west: str, south: str, east: str, north: str) -> str:
    """Return SQL that formats a bounding box as a WKT polygon with vertex order NW, SW, SE, NE, NW."""
    w, s, e, n = (
        rf"regexp_replace(({value})::VARCHAR, '\.0$', '')"
        for value in (west, south, east, north)
    )
    return f"format('POLYGON(({{0}} {{3}},{{0}} {{1}},{{2}} {{1}},{{2}} {{3}},{{0}} {{3}}))', {w}, {s}, {e}, {n})"


UPDATED_GRID = """
    WITH winners AS (
        FROM cell_updates QUALIFY row_number() OVER (PARTITION BY i, j ORDER BY changed_at DESC, update_id DESC) = 1
    )
    SELECT i, j, sum(pop) AS pop, sum(rev) AS rev, sum(jobs)::BIGINT AS jobs, NULL::BIGINT AS update_id
    FROM grid_cells ANTI JOIN winners USING (i, j) GROUP BY i, j
    UNION ALL
    SELECT i, j, pop, rev, jobs, update_id FROM winners WHERE NOT is_deleted
"""
