"""DuckDB SQL reference queries for the tiling jobs."""

from quadrille.jobs.inputs_sql import (
    GRID_CELLS,
    POSITIONS,
    STREET_ZOOMS,
    add_tile_bounds,
    select_vector_tile_cells,
    explode_corners,
    halving,
    homes,
    add_tile_coords,
    mercator_to_laea_europe,
    select_single_ring_polygons,
    add_reprojected_coords,
    pyramid,
    join_intersecting_tiles,
)

_LEVELS = pyramid(GRID_CELLS, halving(14, 6))

CELLS_SORTED_BY_TILE = (
    f"SELECT z, i, j, x, y, concat_ws('_', z, i, j) AS id FROM ({homes(_LEVELS)})"
)

_BOXES = add_tile_bounds(
    f"SELECT DISTINCT z, x, y, (1::BIGINT << z) - 1 - y AS tms_row FROM ({homes(_LEVELS)})"
)
_WEST_CORNERS = mercator_to_laea_europe(
    mercator_to_laea_europe(_BOXES, "xmin", "ymax", "nw"), "xmin", "ymin", "sw"
)
OCCUPIED_TILE_BOUNDS = mercator_to_laea_europe(
    mercator_to_laea_europe(_WEST_CORNERS, "xmax", "ymin", "se"), "xmax", "ymax", "ne"
)

CELL_TILE_PAIRS = (
    f"SELECT z, i, j, x, y, is_home FROM ({select_vector_tile_cells(_LEVELS)})"
)

_HOME_TILES = (
    f"SELECT z, i, j, cell_size, x, y FROM ({homes(pyramid(GRID_CELLS, [(14, 1)]))})"
)
HOME_TILE_PIXELS = f"""
    SELECT i, j, corner, x, y,
        floor(4096 * (merc_x - xmin) / (xmax - xmin))::INTEGER AS px,
        floor(4096 * (merc_y - ymin) / (ymax - ymin))::INTEGER AS py
    FROM ({explode_corners(add_tile_bounds(_HOME_TILES))})
"""

_CENTRES = add_reprojected_coords(
    f"SELECT *, 15 AS z FROM ({select_single_ring_polygons(GRID_CELLS)}) WHERE twice_area != 0",
    "centre_x",
    "centre_y",
)
_TOTALS = f"SELECT z, x, y, count(*) AS row_count, sum(pop) AS pop FROM ({add_tile_coords(_CENTRES)}) GROUP BY ALL"
SQL_TILE_FUNCTIONS = f"SELECT * EXCLUDE (z) FROM ({add_tile_bounds(_TOTALS)})"

TILE_LOAD_REPORT = f"""
    WITH loads AS (
        SELECT z, x, y, count(*) AS cells
        FROM ({homes(f"SELECT *, unnest(range(8, 17))::INTEGER AS z FROM ({POSITIONS})")}) GROUP BY ALL
    )
    SELECT z, count(*) AS tiles,
        list(cells ORDER BY cells)[(count(*) + 1) // 2] AS median_load,
        list(cells ORDER BY cells)[(95 * count(*) + 99) // 100] AS p95_load,
        max(cells) AS max_load,
        first(x ORDER BY cells DESC, x, y) AS fullest_x, first(y ORDER BY cells DESC, x, y) AS fullest_y,
        count(*) FILTER (cells > 500) AS overloaded
    FROM loads GROUP BY z
"""

SLIVER_TILE_AUDIT = f"""
    SELECT z, x, y, count(*) AS touching_cells, count(*) FILTER (is_home) AS home_cells, NOT bool_or(is_home) AS lost
    FROM ({join_intersecting_tiles(pyramid(GRID_CELLS, STREET_ZOOMS))}) GROUP BY ALL
"""

_CANDIDATES = f"SELECT i, j, cell_size, unnest(range(6, 17))::INTEGER AS z FROM ({pyramid(GRID_CELLS, halving(12, 0))})"
SCHEDULE_FIT = f"""
    WITH RECURSIVE fitting AS MATERIALIZED (
        SELECT z, (cell_size / 50)::BIGINT AS total_factor,
            sum(n)::BIGINT AS cells, count(*) AS tiles, max(n) AS max_load
        FROM (SELECT z, cell_size, x, y, count(*) AS n FROM ({homes(_CANDIDATES)}) GROUP BY ALL)
        GROUP BY ALL HAVING max(n) <= 500
    ),
    walk(z, total_factor, factor) AS (
        SELECT 17, 1::BIGINT, 1::BIGINT
        UNION ALL
        SELECT fitting.z, min(fitting.total_factor), min(fitting.total_factor // walk.total_factor)
        FROM walk JOIN fitting ON fitting.z = walk.z - 1 AND fitting.total_factor >= walk.total_factor
        GROUP BY fitting.z
    )
    SELECT z, total_factor, factor, cells, tiles, max_load FROM walk JOIN fitting USING (z, total_factor)
"""
