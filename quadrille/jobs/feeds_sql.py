"""DuckDB reference queries for the final tables of the streaming jobs, computed as a single batch."""

from quadrille.jobs.inputs_sql import (
    CELL_LINES,
    GRID_CELLS,
    READINGS,
    TICKET_SUMS,
    halving,
    homes,
    filter_located_cells,
    pyramid,
    sums,
)

DAILY_READINGS_MERGE = f"""
    SELECT i, j, reading_day, count(*) AS readings, {TICKET_SUMS}, max(received_at) AS last_received_at
    FROM ({READINGS}) GROUP BY ALL
"""

STREAM_TEMPORAL_PYRAMID = f"""
    SELECT z, i, j, reading_day, readings, residents, rotatif
    FROM ({pyramid(READINGS, halving(15, 11), f"reading_day, {sums('readings')}, {TICKET_SUMS}")})
"""

STREAM_TILE_ACTIVITY = f"""
    SELECT x, y, window_start, count(*) AS readings, {TICKET_SUMS}
    FROM (
        SELECT *, hour_start - to_hours(unnest([0, 1, 2])) AS window_start
        FROM ({homes(f"SELECT *, 14 AS z, 50e0 AS cell_size FROM ({READINGS})")})
    )
    GROUP BY ALL
"""

STREAM_LATE_READINGS = f"""
    SELECT i, j, hour_start, count(*) FILTER (timely) AS on_time, count(*) FILTER (NOT timely) AS late,
        (sum(residents) FILTER (timely))::BIGINT AS residents, (sum(rotatif) FILTER (timely))::BIGINT AS rotatif
    FROM (SELECT *, received_at < hour_start + INTERVAL 2 HOUR AS timely FROM ({READINGS})) GROUP BY ALL
"""

STREAM_DEMAND_PER_RESIDENT = f"""
    SELECT i, j, reading_day, residents, pop, residents / nullif(pop, 0) AS per_inhabitant
    FROM ({pyramid(READINGS, [(0, 8)], f"reading_day, {sums('residents')}")})
    LEFT JOIN ({pyramid(GRID_CELLS, [(0, 8)], sums("pop"))}) USING (i, j)
"""

_LINES = f"SELECT i, j, 1 AS line_count, ind_c AS pop FROM ({filter_located_cells(CELL_LINES)})"
STREAM_CELL_FILES = f"""
    SELECT z, i, j, line_count, pop FROM ({pyramid(_LINES, halving(11, 4), sums("line_count", "pop"))})
"""
