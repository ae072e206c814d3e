"""DuckDB reference queries for the expected results of the grid jobs."""

from quadrille.jobs.inputs_sql import VALID_GRID, GRID_VALIDATION_RESULTS, box_wkt_sql

GRID_SOURCE_SCAN = (
    "SELECT i AS cell_row, j AS cell_col, geom AS geometry, pop, rev FROM grid_cells"
)

GRID_VALIDATION = f"SELECT i, j, geom, verdict FROM ({GRID_VALIDATION_RESULTS})"

GRID_SPEC_INFERENCE = f"""
    SELECT *, row_number() OVER (ORDER BY row_count DESC, cell_size, x0, y0, srid) = 1 AS chosen
    FROM (
        SELECT xs[3] - xs[1] AS cell_size, xs[1] - j * (xs[3] - xs[1]) AS x0, ys[1] - i * (xs[3] - xs[1]) AS y0,
            coalesce(srid, 0) AS srid, count(*) AS row_count
        FROM ({VALID_GRID}) GROUP BY ALL
    )
"""

DISTINCT_FEATURES = (
    "SELECT i, j, geom, pop, rev, jobs, count(*) AS copies FROM grid_cells GROUP BY ALL"
)

FIRST_CELLS = """
    SELECT (row_number() OVER (ORDER BY i, j, pop NULLS LAST, rev NULLS LAST, jobs NULLS LAST))::INTEGER AS seq,
        i, j, pop, rev, jobs
    FROM grid_cells QUALIFY seq <= 10
"""

FISHNET_COVER = f"""
    WITH extent AS (
        SELECT 3753000 + 50 * min(j) AS w, 3753000 + 50 * (max(j) + 1) AS e,
            2880000 + 50 * (min(i) - 1) AS s, 2880000 + 50 * max(i) AS n
        FROM grid_cells
    ),
    net_rows AS (SELECT *, unnest(range(ceil((n - s) / 200)::BIGINT)) AS cell_row FROM extent),
    net AS (SELECT *, unnest(range(ceil((e - w) / 250)::BIGINT)) AS cell_col FROM net_rows)
    SELECT cell_row, cell_col, {box_wkt_sql("x", "y", "x + 250", "y + 200")} AS geom, 3035 AS srid
    FROM (SELECT *, w + 250 * cell_col AS x, s + 200 * cell_row AS y FROM net)
"""
