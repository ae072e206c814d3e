"""DuckDB reference queries for the expected results of the geometry jobs."""

from quadrille.jobs.inputs_sql import (
    ISLAND,
    POSITIONS,
    WGS84_E,
    authalic_radius,
    authalic_sine,
    explode_corners,
    add_tile_coords,
    select_single_ring_polygons,
    add_reprojected_coords,
    shapes,
)

CELL_CORNERS_REPROJECTED = (
    f"SELECT i, j, corner, lon, lat, merc_x, merc_y FROM ({explode_corners(POSITIONS)})"
)

GRID_CENTER_AND_BOUNDS = f"""
    WITH points AS (
        SELECT i, j, corner_no, lon, lat, lon - min(lon) OVER cell AS u, lat - min(lat) OVER cell AS v
        FROM ({explode_corners(POSITIONS)}) WINDOW cell AS (PARTITION BY i, j)
    ),
    cells AS (
        SELECT a.i, a.j, min(a.lon) AS west, min(a.lat) AS south, max(a.lon) AS east, max(a.lat) AS north,
            sum((a.u + b.u) * (a.u * b.v - b.u * a.v)) / (3 * sum(a.u * b.v - b.u * a.v)) AS centre_u,
            sum((a.v + b.v) * (a.u * b.v - b.u * a.v)) / (3 * sum(a.u * b.v - b.u * a.v)) AS centre_v
        FROM points a JOIN points b ON a.i = b.i AND a.j = b.j AND b.corner_no = a.corner_no % 4 + 1
        GROUP BY ALL
    )
    SELECT count(*) AS row_count, avg(west + centre_u) AS center_lon, avg(south + centre_v) AS center_lat,
        min(west) AS west, min(south) AS south, max(east) AS east, max(north) AS north
    FROM grid_cells JOIN cells USING (i, j)
"""

SHAPE_LOAD = f"""
    SELECT fid, coalesce(kind, 'unreadable') AS kind, len(rings)::INTEGER AS rings, len(xs)::INTEGER AS points,
        xmin, ymin, xmax, ymax,
        xmax - xmin = 200 AND ymax - ymin = 200 AND xmin % 200 = 0 AND ymin % 200 = 0
            AND xmax % 200 = 0 AND ymax % 200 = 0 AS on_grid
    FROM ({shapes("FROM island_shapes")})
"""

_RINGS = select_single_ring_polygons("FROM island_shapes")
_POINTS = f"""
    SELECT fid, twice_area, unnest(range(1, len(xs) + 1))::INTEGER AS vertex_no, unnest(xs) AS px, unnest(ys) AS py
    FROM ({_RINGS})
"""
_VERTICES = add_reprojected_coords(_POINTS, "px", "py", ISLAND)

SHAPE_VERTICES_REPROJECTED = (
    f"SELECT fid, vertex_no, lon, lat, merc_x, merc_y FROM ({_VERTICES})"
)

_CENTRES = add_reprojected_coords(
    f"SELECT *, 14 AS z FROM ({_RINGS}) WHERE twice_area != 0",
    "centre_x",
    "centre_y",
    ISLAND,
)
SHAPE_CENTROIDS = (
    f"SELECT fid, centre_x, centre_y, lon, lat, x, y FROM ({add_tile_coords(_CENTRES)})"
)

SHAPE_AREAS = f"""
    WITH vertices AS MATERIALIZED (
        SELECT *, tan(asin({authalic_sine("radians(lat)", WGS84_E)}) / 2) AS t FROM ({_VERTICES})
    )
    SELECT a.fid, abs(a.twice_area) / 2 AS area_projected,
        abs(sum(2 * atan(tan(radians(b.lon - a.lon) / 2) * (a.t + b.t) / (1 + a.t * b.t))))
            * pow({authalic_radius(WGS84_E)}, 2) AS area
    FROM vertices a JOIN vertices b ON a.fid = b.fid AND b.vertex_no = a.vertex_no + 1
    GROUP BY ALL
"""
