"""DuckDB reference queries for the pyramid jobs."""

from quadrille.jobs.inputs_sql import (
    GRID_CELLS,
    box_wkt_sql,
    halving,
    homes,
    pyramid,
    sums,
)

_LEVELS = pyramid(GRID_CELLS, halving(14, 6), sums("pop", "rev", "jobs"))

COARSEN_GRID = """
    SELECT ceil(i / 5)::BIGINT AS i, floor(j / 5)::BIGINT AS j,
        sum(pop) AS pop_sum, avg(rev) AS rev_mean, min(jobs) AS jobs_min, max(jobs) AS jobs_max
    FROM grid_cells GROUP BY 1, 2
"""

GRID_PYRAMID = f"""
    SELECT z, i, j, cell_size, pop, rev, 3035 AS srid, {box_wkt_sql("x", "y - cell_size", "x + cell_size", "y")} AS geom
    FROM (SELECT *, 3753000 + cell_size * j AS x, 2880000 + cell_size * i AS y FROM ({_LEVELS}))
"""

OCCUPANCY_PYRAMID = f"SELECT z, i, j, cell_size FROM ({pyramid(GRID_CELLS, [(12, 3), (11, 1), (10, 5), (8, 4)])})"

_STEPPED_SCHEDULE = [
    (15, 1),
    (14, 1),
    (13, 1),
    (12, 2),
    (11, 1),
    (10, 1),
    (9, 4),
    (8, 1),
    (7, 1),
]
STEPPED_PYRAMID = f"SELECT z, i, j, cell_size, pop FROM ({pyramid(GRID_CELLS, _STEPPED_SCHEDULE, sums('pop'))})"

_CUSTOM_AGGREGATES = (
    "median(pop) AS pop, sqrt(avg(rev * rev)) AS rev, count(jobs) AS jobs"
)
CUSTOM_AGGREGATE_PYRAMID = f"SELECT z, i, j, pop, rev, jobs FROM ({pyramid(GRID_CELLS, halving(14, 10), _CUSTOM_AGGREGATES)})"

LEVEL_STATS = f"""
    SELECT z, variable, count(*) AS cells, count(DISTINCT (x, y)) AS tiles, count(*) - count(value) AS null_count,
        min(value) AS min_value, max(value) AS max_value, sum(value) AS total, avg(value) AS mean
    FROM (
        SELECT z, x, y, unnest(['pop', 'rev', 'jobs']) AS variable, unnest([pop, rev, jobs]) AS value
        FROM ({homes(_LEVELS)})
    )
    GROUP BY ALL
"""

VIEWPORT_EXTRACT = f"""
    WITH centres AS MATERIALIZED ({homes(_LEVELS)})
    SELECT z, i, j, lon, lat, pop, rev FROM centres WHERE lon BETWEEN 2.25 AND 2.60 AND lat BETWEEN 48.60 AND 48.78
"""
