"""DuckDB SQL reference queries for the census map jobs."""

from quadrille.jobs.census_loading_sql import (
    ISLAND_CENSUS_PREPARE,
    MAINLAND_CENSUS_PREPARE,
    MAINLAND_CELLS_WITH_ZONES,
)
from quadrille.jobs.inputs_sql import (
    CELL_LINES,
    ISLAND,
    MAINLAND,
    TILE_TABLE_ADDRESS,
    breaks,
    select_vector_tile_cells,
    halving,
    homes,
    filter_located_cells,
    pyramid,
    sums,
)

_SHARE_SUMS = sums("m25ans", "p65ans", "men_basr", "men", "men_coll", "men_prop")
_MAINLAND_MEASURES = f"{sums('pop', 'rev')}, {_SHARE_SUMS}"
_ISLAND_MEASURES = f"sum(pop) AS pop, avg(mrev) AS mrev, {_SHARE_SUMS}"
_MAINLAND_LEVELS = pyramid(
    MAINLAND_CENSUS_PREPARE, halving(11, 4), _MAINLAND_MEASURES, MAINLAND
)
_ISLAND_LEVELS = pyramid(
    ISLAND_CENSUS_PREPARE, halving(11, 6), _ISLAND_MEASURES, ISLAND
)
_LOCATED_CELLS = filter_located_cells("FROM mainland_cells")

MAINLAND_CENSUS_TILESET = f"""
    SELECT {TILE_TABLE_ADDRESS}, count(*) AS features, {_MAINLAND_MEASURES}
    FROM ({select_vector_tile_cells(_MAINLAND_LEVELS, MAINLAND)}) GROUP BY ALL
"""

ISLAND_CENSUS_TILESET = f"""
    SELECT {TILE_TABLE_ADDRESS}, count(*) AS features, {_ISLAND_MEASURES}
    FROM ({select_vector_tile_cells(_ISLAND_LEVELS, ISLAND)}) GROUP BY ALL
"""

TILE_TOTALS = f"""
    SELECT z, x, y, count(*) AS cells, {sums("pop", "rev")}
    FROM ({homes(_MAINLAND_LEVELS, MAINLAND)}) WHERE z >= 8 GROUP BY ALL
"""

TREE_METADATA = f"""
    SELECT z, variable, quantile, value, 11 AS maxzoom, 4 AS minzoom
    FROM ({breaks(_MAINLAND_LEVELS, ["pop", "rev"], 9)})
"""

_RATES = f"""
    SELECT i, j, ind_srf / nullif(ind_r, 0) AS chained_mean, chained_mean * ind_c AS income,
        CASE WHEN income IS NULL THEN 0 ELSE ind_c END AS weight
    FROM ({MAINLAND_CELLS_WITH_ZONES})
"""
WEIGHTED_INCOME_PYRAMID = f"""
    SELECT z, i, j, chained_mean, weight, income / nullif(weight, 0) AS weighted_mean
    FROM ({pyramid(_RATES, halving(11, 4), f"avg(chained_mean) AS chained_mean, {sums('weight', 'income')}")})
"""

_HOUSEHOLDS = f"""
    SELECT i, j, men_basr * ind_c / ind_r AS poor, men * ind_c / ind_r AS households
    FROM ({MAINLAND_CELLS_WITH_ZONES}) WHERE men_basr IS NOT NULL AND men > 0 AND ind_c > 0 AND ind_r > 0
"""
LOW_INCOME_CLASSES = f"""
    SELECT z, i, j, households, share, (min(bucket) OVER (PARTITION BY z, share))::INTEGER AS class_no
    FROM (
        SELECT *, round(poor / households, 9) AS share, ntile(9) OVER (PARTITION BY z ORDER BY share) AS bucket
        FROM ({pyramid(_HOUSEHOLDS, halving(11, 4), sums("poor", "households"))})
    )
"""

_EDITIONS = f"""
    SELECT i, j, coalesce(ind_c, 0) AS old_pop, 0e0 AS new_pop FROM ({_LOCATED_CELLS})
    UNION ALL
    SELECT i, j, 0e0, coalesce(ind_c, 0) FROM ({filter_located_cells(CELL_LINES)})
"""
CENSUS_CHANGE_PYRAMID = f"""
    SELECT z, i, j, old_pop, new_pop, new_pop - old_pop AS pop_change, pop_change / nullif(old_pop, 0) AS growth
    FROM ({pyramid(_EDITIONS, halving(11, 4), sums("old_pop", "new_pop"))})
"""

GRID_CENSUS_OVERLAY = f"""
    WITH fine AS (
        SELECT 14400 + ceil(g.i / 4)::BIGINT AS i, 18765 + floor(g.j / 4)::BIGINT AS j,
            count(DISTINCT (g.i, g.j)) AS cells, sum(pop) AS grid_pop, sum(jobs)::BIGINT AS grid_jobs
        FROM grid_cells g GROUP BY 1, 2
    ),
    census AS (SELECT i, j, sum(ind_c) AS census_pop FROM ({_LOCATED_CELLS}) GROUP BY ALL)
    SELECT i, j, CASE WHEN fine.i IS NULL THEN 'census' WHEN census.i IS NULL THEN 'grid' ELSE 'both' END AS found_in,
        coalesce(cells, 0) AS fine_cells, grid_pop, grid_jobs, census_pop, grid_pop - census_pop AS gap
    FROM fine FULL JOIN census USING (i, j)
"""

CENSUS_POPULATION = f"SELECT i, j, 1 AS cells, sum(coalesce(ind_c, 0)) AS pop FROM ({_LOCATED_CELLS}) GROUP BY i, j"

SMOOTHED_POPULATION = f"""
    SELECT i + place // 7 - 3 AS i, j + place % 7 - 3 AS j,
        sum(pop * weights[place // 7 + 1] * weights[place % 7 + 1] / 4096) AS pop
    FROM (SELECT *, [1, 6, 15, 20, 15, 6, 1] AS weights, unnest(range(49)) AS place FROM ({CENSUS_POPULATION}))
    GROUP BY 1, 2
"""

DISCLOSURE_BLOCKS = f"""
    WITH RECURSIVE blocks AS MATERIALIZED (
        SELECT (cell_size / 200)::INTEGER AS factor, i, j, cells, pop,
            ceil(i / 2)::BIGINT AS parent_i, floor(j / 2)::BIGINT AS parent_j
        FROM ({pyramid(CENSUS_POPULATION, halving(5, 0), sums("cells", "pop"), MAINLAND)})
    ),
    allowed AS MATERIALIZED (FROM blocks QUALIFY min(pop) OVER (PARTITION BY factor, parent_i, parent_j) >= 11),
    reached AS (
        FROM blocks WHERE factor = 32
        UNION ALL
        SELECT c.* FROM reached p JOIN allowed c ON 2 * c.factor = p.factor AND c.parent_i = p.i AND c.parent_j = p.j
    )
    SELECT factor, i, j, cells, pop, pop < 11 AS withheld
    FROM reached p ANTI JOIN allowed c ON 2 * c.factor = p.factor AND c.parent_i = p.i AND c.parent_j = p.j
"""
