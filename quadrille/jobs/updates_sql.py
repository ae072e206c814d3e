"""DuckDB SQL reference queries for the update jobs, computed as full rebuilds from the updated grid."""

from quadrille.jobs.inputs_sql import (
    GRID_CELLS,
    TILE_TABLE_ADDRESS,
    UPDATED_GRID,
    select_vector_tile_cells,
    halving,
    homes,
    pyramid,
    sums,
)

GRID_UPSERT = UPDATED_GRID

_CELLS = f"SELECT i, j, pop, rev AS max_rev FROM ({UPDATED_GRID})"
PYRAMID_REFRESH = f"""
    SELECT z, i, j, pop, max_rev FROM ({pyramid(_CELLS, halving(14, 6), "sum(pop) AS pop, max(max_rev) AS max_rev")})
"""

TILE_TABLE_REFRESH = f"""
    WITH earlier AS (SELECT DISTINCT z, x, y FROM ({homes(pyramid(GRID_CELLS, halving(14, 6)))})),
    reached AS (SELECT DISTINCT z, x, y FROM ({homes(pyramid("FROM cell_updates", halving(14, 6)))})),
    later AS (
        SELECT z, x, y, count(*) AS cells, sum(pop) AS pop
        FROM ({homes(pyramid(UPDATED_GRID, halving(14, 6), sums("pop")))}) GROUP BY ALL
    )
    SELECT z, x, y, coalesce(cells, 0) AS features, pop, CASE
        WHEN earlier.z IS NULL THEN 'added'
        WHEN later.z IS NULL THEN 'removed'
        WHEN reached.z IS NOT NULL THEN 'rewritten'
        ELSE 'kept' END AS outcome
    FROM earlier FULL JOIN later USING (z, x, y) LEFT JOIN reached USING (z, x, y)
"""

STREAM_TILE_UPDATES = f"""
    SELECT {TILE_TABLE_ADDRESS}, count(*) AS features, sum(pop) AS pop
    FROM ({select_vector_tile_cells(pyramid(UPDATED_GRID, halving(14, 10), sums("pop")))}) GROUP BY ALL
"""
