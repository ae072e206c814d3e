"""Jobs that assign grid cells to map tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrille.functions.crs import BUILT_IN, Register
from quadrille.functions.families import build_crs_table
from quadrille.functions.sql import register_geometry_functions, register_sql_functions
from quadrille.functions.tiles import feature_id, flip_row
from quadrille.grid import CELL_KEY, CORNER_OFFSETS, LEVEL_CELL_KEY, TILE_KEY
from quadrille.jobs.inputs import (
    FINE_GRID,
    FINE_ZOOMS,
    ISLAND_GRID,
    STREET_ZOOMS,
    build_fine_pyramid,
    read_distinct_positions,
)
from quadrille.operators import geojson, mvt, statistics, tiling
from quadrille.operators.clipping import clip_to_tile
from quadrille.operators.pyramid import as_zoom_level
from quadrille.sources.register import read_register
from quadrille.sources.tables import read_for_parsing, read_table
from quadrille.workspace import resolve_output_folder, write_parquet

# Example of a user query that calls the registered SQL functions.
POPULATION_PER_TILE = """
SELECT tile.x, tile.y, row_count, pop, box.*
FROM (
    SELECT *, tile_box(15, tile.x, tile.y) AS box
    FROM (
        SELECT tile, count(*) AS row_count, sum(pop) AS pop
        FROM (SELECT position_tile(polygon_centroid(geom), 15) AS tile, pop FROM {grid})
        GROUP BY tile
        HAVING count(tile) > 0
    )
)
"""

# Handles text and binary geometries of any type. CRS definitions are joined in as ordinary lookup tables.
TILE_PER_GEOMETRY = """
WITH centres AS (
    SELECT 'island_shapes' AS source, fid AS row_id, 32740 AS srid, centroid(geom) AS centre FROM {island}
    UNION ALL
    SELECT 'regional_cells', cell_id, coalesce(geometry_srid(geom), srid), centroid(geom) FROM {regional}
),
systems AS (
    SELECT 'island_shapes' AS source, * FROM {island_systems}
    UNION ALL
    SELECT 'regional_cells', * FROM {regional_systems}
),
located AS (
    SELECT source, row_id, srid, to_degrees(centre, system) AS place
    FROM centres LEFT JOIN systems USING (source, srid)
)
SELECT source, row_id, if(place IS NULL, NULL, srid) AS srid, place.x AS lon, place.y AS lat, tile.x, tile.y
FROM (SELECT *, point_tile(place.x, place.y, 14) AS tile FROM located)
"""

# Reprojects in both directions: from each row's CRS to its tile, then from the tile's bounds back to that CRS.
WINDOW_PER_TILE = """
WITH located AS (
    SELECT srid, pop, home_tile_in(geom, 12, system) AS tile
    FROM (SELECT coalesce(geometry_srid(geom), srid) AS srid, geom, pop FROM {regional}) JOIN {systems} USING (srid)
),
totals AS (
    SELECT srid, tile, count(*) AS row_count, sum(pop) AS pop FROM located GROUP BY srid, tile HAVING count(tile) > 0
)
SELECT srid, tile.x, tile.y, row_count, pop, box.*
FROM (SELECT *, tile_box_in(12, tile.x, tile.y, system) AS box FROM totals JOIN {systems} USING (srid))
"""


def cells_sorted_by_tile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every pyramid cell with its home tile and feature id to Parquet, sorted by tile."""
    tiled_df = tiling.assign_tiles(build_fine_pyramid(spark, data_dir), FINE_GRID)
    sorted_df = tiling.sort_by_tile(tiled_df).select(
        *LEVEL_CELL_KEY, "x", "y", feature_id().alias("id")
    )
    return write_parquet(
        sorted_df, f"{resolve_output_folder(spark, output, 'sorted-cells')}/cells"
    )


def occupied_tile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupied tiles with their Web Mercator bounding boxes and their corners in the grid's CRS."""
    bounds_df = tiling.tile_bounds(
        tiling.occupied_tiles(build_fine_pyramid(spark, data_dir), FINE_GRID)
    )
    corner_cols = [f"{corner}_{axis}" for corner in CORNER_OFFSETS for axis in "xy"]
    tms_row = flip_row("z", "y").alias("tms_row")
    return tiling.tile_corners(bounds_df, FINE_GRID.srid).select(
        *TILE_KEY, tms_row, *tiling.BBOX_COLUMNS, *corner_cols
    )


def cell_tile_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pyramid cell to every occupied tile that it intersects."""
    return tiling.cell_tile_join(build_fine_pyramid(spark, data_dir), FINE_GRID).select(
        *LEVEL_CELL_KEY, "x", "y", "is_home"
    )


def clipped_tile_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each cell to the buffered zoom 16 tiles that include it, returning rings in integer pixel coordinates."""
    pairs_df = tiling.cell_tile_join(
        as_zoom_level(read_distinct_positions(spark, data_dir), FINE_GRID, 16),
        FINE_GRID,
    )
    return clip_to_tile(pairs_df).select("x", "y", *CELL_KEY, "ring")


def home_tile_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each cell's corners to unclipped pixel coordinates in its zoom 14 home tile, with the y axis pointing up."""
    pixels_df = tiling.tile_pixels(
        as_zoom_level(read_distinct_positions(spark, data_dir), FINE_GRID, 14),
        FINE_GRID,
    )
    return pixels_df.select(*CELL_KEY, "corner", "x", "y", "px", "py")


def sql_tile_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw geometries by zoom 15 tile using Spark SQL."""
    register_sql_functions(
        spark, FINE_GRID.srid, ISLAND_GRID.srid, used_by=POPULATION_PER_TILE
    )
    return spark.sql(
        POPULATION_PER_TILE, grid=read_for_parsing(spark, data_dir, "grid_cells")
    )


def sql_any_geometry_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid and zoom 14 tile of each island shape and each database export row using Spark SQL."""
    register_geometry_functions(spark, used_by=TILE_PER_GEOMETRY)
    return spark.sql(
        TILE_PER_GEOMETRY,
        island=read_for_parsing(spark, data_dir, "island_shapes"),
        island_systems=build_crs_table(
            spark, Register({ISLAND_GRID.srid: BUILT_IN[ISLAND_GRID.srid]})
        ),
        regional=read_for_parsing(spark, data_dir, "regional_cells"),
        regional_systems=build_crs_table(
            spark, read_register(read_table(spark, data_dir, "coordinate_systems"))
        ),
    )


def regional_tile_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each grid in a database export, compute the bounding box of every occupied zoom 12 tile in the grid's CRS.

    A tile server can query the database with this bounding box, using the spatial index without reprojecting any
    geometry. ``row_count`` and ``pop`` aggregate the rows whose centroid lies in the tile. Rows with unparseable
    geometry or an unregistered SRID are excluded.
    """
    register_geometry_functions(spark, used_by=WINDOW_PER_TILE)
    crs_df = build_crs_table(
        spark, read_register(read_table(spark, data_dir, "coordinate_systems"))
    )
    return spark.sql(
        WINDOW_PER_TILE,
        regional=read_for_parsing(spark, data_dir, "regional_cells"),
        systems=crs_df,
    )


def geojson_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each pyramid tile as a GeoJSON document with population and income properties."""
    return geojson.geojson_tiles(
        build_fine_pyramid(spark, data_dir, "pop", "rev"), FINE_GRID, ["pop", "rev"]
    )


def mvt_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each pyramid tile as a Mapbox Vector Tile (MVT) with population and employment properties."""
    return mvt.mvt_tiles(
        build_fine_pyramid(spark, data_dir, "pop", "jobs"),
        FINE_GRID,
        ["pop", "jobs"],
        layer="grid",
    )


def point_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lightweight GeoJSON tiles that represent each cell by its centre point."""
    levels_df = build_fine_pyramid(spark, data_dir, "pop", "jobs")
    return geojson.point_tiles(levels_df, FINE_GRID, ["pop", "jobs"], totals=["pop"])


def tile_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many cells the tiles at zooms 16 to 8 would contain without downsampling."""
    return statistics.unmerged_load_report(
        read_table(spark, data_dir, "grid_cells"), FINE_GRID, 16, 8, limit=500
    )


def sliver_tile_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tiles that cells intersect, flagging those that are never written and so leave cells cut off on the map."""
    return statistics.report_sliver_tiles(
        build_fine_pyramid(spark, data_dir, schedule=STREET_ZOOMS), FINE_GRID
    )


def schedule_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the schedule for zooms 16 to 6 with the least downsampling that keeps every tile at or below 500 cells."""
    return statistics.fit_schedule(
        read_table(spark, data_dir, "grid_cells"), FINE_GRID, 16, 6, limit=500
    )


def approx_export_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cell and tile counts per zoom, to size an export before running it."""
    return statistics.approx_export_size(
        read_table(spark, data_dir, "grid_cells"), FINE_GRID, FINE_ZOOMS
    )
