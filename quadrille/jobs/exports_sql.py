"""DuckDB reference queries for the expected results of the fine grid export jobs."""

from quadrille.jobs.geometry_sql import GRID_CENTER_AND_BOUNDS
from quadrille.jobs.inputs_sql import (
    GRID_CELLS,
    PACIFIC,
    STREET_ZOOMS,
    TILE_TABLE_ADDRESS,
    VALID_GRID,
    breaks,
    select_vector_tile_cells,
    halving,
    homes,
    pyramid,
    sums,
    tree_address,
)
from quadrille.jobs.legends_sql import FINE_LEVELS

_LEVELS = pyramid(VALID_GRID, halving(14, 6), sums("pop", "rev", "jobs"))
_UNMERGED_LEVELS = pyramid(VALID_GRID, [(10, 1), (8, 1)], sums("pop", "jobs"))
_STREET_LEVELS = pyramid(VALID_GRID, STREET_ZOOMS, sums("pop", "jobs"))


def _aggregate_by_tile(features_sql: str, tile_key_sql: str, *measures: str) -> str:
    return f"SELECT {tile_key_sql}, count(*) AS features, {sums(*measures)} FROM ({features_sql}) GROUP BY ALL"


GRID_TO_MVT_TILE_TABLE = _aggregate_by_tile(
    select_vector_tile_cells(_LEVELS), TILE_TABLE_ADDRESS, "pop", "rev"
)
GRID_TO_GEOJSON_TILE_TABLE = _aggregate_by_tile(
    homes(_STREET_LEVELS), TILE_TABLE_ADDRESS, "pop", "jobs"
)
GRID_TO_GEOJSON_TREE = _aggregate_by_tile(
    homes(_LEVELS), tree_address("json"), "pop", "rev"
)
GRID_TO_MVT_TREE = _aggregate_by_tile(
    select_vector_tile_cells(_LEVELS), tree_address("pbf"), "pop", "jobs"
)
FULL_DETAIL_TILESET = _aggregate_by_tile(
    select_vector_tile_cells(_UNMERGED_LEVELS), TILE_TABLE_ADDRESS, "pop", "jobs"
)
TILE_EXPORT_RESUME = _aggregate_by_tile(homes(_LEVELS), tree_address("json"), "pop")

# Compute tiles with x unwrapped east of the antimeridian, then wrap the tile columns modulo 2^z.
ANTIMERIDIAN_TILESET = f"""
    SELECT z AS zoom_level, x % (1::BIGINT << z) AS tile_column, (1::BIGINT << z) - 1 - y AS tile_row,
        count(*) AS features, count(*) FILTER (6378137 * pi() BETWEEN list_min(xs) AND list_max(xs)) AS crossing,
        {sums("pop", "rev")}
    FROM ({select_vector_tile_cells(pyramid(GRID_CELLS, halving(14, 6), sums("pop", "rev")), PACIFIC)}) GROUP BY ALL
"""

_VARIABILITY_AGGREGATES = (
    "stddev_samp(pop) AS pop, max(rev) - min(rev) AS rev, count(jobs) AS jobs"
)
CONFIGURED_AGGREGATE_EXPORT = _aggregate_by_tile(
    select_vector_tile_cells(
        pyramid(VALID_GRID, [(12, 4), (11, 2), (10, 2)], _VARIABILITY_AGGREGATES)
    ),
    TILE_TABLE_ADDRESS,
    "pop",
    "rev",
    "jobs",
)

TILESET_METADATA = f"""
    WITH extent AS MATERIALIZED ({GRID_CENTER_AND_BOUNDS}),
    numbers(name, items) AS (
        SELECT 'center', [center_lon, center_lat, 6] FROM extent
        UNION ALL SELECT 'bounds', [west, south, east, north] FROM extent
        UNION ALL VALUES ('maxzoom', [14]), ('minzoom', [6])
    ),
    texts(name, text_value) AS (
        VALUES ('name', 'grid'), ('type', 'overlay'), ('version', '0.2'), ('description', 'Grid tiles'),
            ('format', 'pbf')
    )
    SELECT name, 1 AS item, text_value, NULL::DOUBLE AS number_value FROM texts
    UNION ALL
    SELECT name, unnest(range(1, len(items) + 1))::INTEGER, NULL, unnest(items) FROM numbers
    UNION ALL
    SELECT concat(variable, ' variables ranges zoom ', z), quantile, NULL, value
    FROM ({breaks(FINE_LEVELS, ["pop", "rev"], 5)})
"""
