"""DuckDB reference queries for the meter reading jobs."""

from quadrille.jobs.inputs_sql import (
    GRID_CELLS,
    READINGS,
    STREET_ZOOMS,
    TILE_TABLE_ADDRESS,
    TICKET_SUMS,
    VALID_GRID,
    breaks,
    select_vector_tile_cells,
    halving,
    homes,
    pyramid,
    sums,
    tree_address,
)

TEMPORAL_PYRAMID = f"""
    SELECT z, i, j, hour_start, residents, rotatif
    FROM ({pyramid(READINGS, halving(15, 11), f"hour_start, {TICKET_SUMS}")})
"""

TIME_VECTORS = f"""
    WITH vectors AS (
        SELECT z, i, j, list(reading_day ORDER BY reading_day) AS days,
            list(residents ORDER BY reading_day) AS residents, list(rotatif ORDER BY reading_day) AS rotatif
        FROM ({pyramid(READINGS, halving(15, 11), f"reading_day, {TICKET_SUMS}")}) GROUP BY ALL
    )
    SELECT z, i, j, pop, jobs,
        coalesce(days, []) AS days, coalesce(residents, []) AS residents, coalesce(rotatif, []) AS rotatif
    FROM vectors FULL JOIN ({pyramid(GRID_CELLS, halving(15, 11), sums("pop", "jobs"))}) USING (z, i, j)
"""

TEMPORAL_BREAKS = f"""
    SELECT z, variable, quantile, bucket_size AS cell_hours, value
    FROM ({breaks(TEMPORAL_PYRAMID, ["residents", "rotatif"], 6, "BIGINT")})
"""


def _series_sql(schedule: list[tuple[int, int]], period_col: str) -> str:
    return f"""
        SELECT z, i, j, cell_size, pop, count(*) AS steps, {TICKET_SUMS}
        FROM ({pyramid(READINGS, schedule, f"{period_col}, {TICKET_SUMS}")})
        LEFT JOIN ({pyramid(GRID_CELLS, schedule, sums("pop"))}) USING (z, i, j, cell_size)
        GROUP BY ALL
    """


_TOTALS = f"count(*) AS features, sum(steps)::BIGINT AS time_steps, {TICKET_SUMS}, {sums('pop')}"

TEMPORAL_POINT_TREE = f"""
    SELECT {tree_address("json")}, {_TOTALS} FROM ({homes(_series_sql(STREET_ZOOMS, "hour_start"))}) GROUP BY ALL
"""

TEMPORAL_MVT_TILE_TABLE = f"""
    SELECT {TILE_TABLE_ADDRESS}, {_TOTALS} FROM ({select_vector_tile_cells(_series_sql(halving(15, 11), "reading_day"))}) GROUP BY ALL
"""

_STEPPED_SCHEDULE = [(zoom, 2 if zoom == 12 else 1) for zoom in range(15, 6, -1)]
_EXACT_SERIES = f"""
    SELECT z, i, j, cell_size, pop, jobs, count(ts) AS steps, {TICKET_SUMS}
    FROM ({pyramid("FROM cell_readings", _STEPPED_SCHEDULE, f"ts, {TICKET_SUMS}")})
    FULL JOIN ({pyramid(VALID_GRID, _STEPPED_SCHEDULE, sums("pop", "jobs"))}) USING (z, i, j, cell_size)
    GROUP BY ALL
"""
CONFIGURED_TEMPORAL_EXPORT = f"""
    SELECT z, x, y, count(*) AS features, sum(steps)::BIGINT AS time_steps, {sums("pop", "jobs")}, {TICKET_SUMS}
    FROM ({homes(_EXACT_SERIES)}) GROUP BY ALL
"""

MERGEABLE_AGGREGATE_PYRAMID = f"""
    SELECT z::INTEGER AS z, ceil(i / pow(2, 15 - z))::BIGINT AS i, floor(j / pow(2, 15 - z))::BIGINT AS j,
        count(*) AS readings,
        list(rotatif ORDER BY rotatif NULLS LAST)[(9 * count(rotatif) + 9) // 10] AS rotatif_p90,
        entropy(hour(ts)) AS hour_entropy
    FROM (SELECT *, unnest(range(11, 16)) AS z FROM ({READINGS})) GROUP BY ALL
"""
