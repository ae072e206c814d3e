"""Jobs that compute coordinates, centroids and areas of grid cells and polygons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.grid import CELL_KEY
from quadrille.jobs.inputs import FINE_GRID, ISLAND_GRID, read_distinct_positions
from quadrille.operators.geometry import (
    corner_rows,
    grid_extent,
    ring_areas,
    ring_centroids,
    ring_vertices,
    to_wgs84,
)
from quadrille.operators.tiling import BBOX_COLUMNS, assign_point_tiles
from quadrille.sources.shapes import (
    UNREADABLE,
    parse_polygons,
    filter_single_ring_polygons,
)
from quadrille.sources.tables import read_for_parsing, read_table
from quadrille.workspace import resolve_output_folder, write_parquet

_COORDINATE_COLUMNS = ["lon", "lat", "merc_x", "merc_y"]


def cell_corners_reprojected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four corners of each cell in WGS 84 and Web Mercator coordinates."""
    return corner_rows(read_distinct_positions(spark, data_dir), FINE_GRID).select(
        *CELL_KEY, "corner", *_COORDINATE_COLUMNS
    )


def grid_center_and_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid's center and bounds for the initial map view."""
    return grid_extent(read_table(spark, data_dir, "grid_cells"), FINE_GRID)


def shape_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the island polygons as coordinate rings and report which are unparseable or not aligned to the grid.

    The table is partitioned by ``kind`` so that parsed shapes can be read on their own. Unparseable shapes keep
    their raw geometry text.
    """
    parsed_df = parse_polygons(
        read_for_parsing(spark, data_dir, "island_shapes"), ISLAND_GRID.srid
    )
    parsed_df = parsed_df.withColumn(
        "geom", F.when(F.col("kind") == UNREADABLE, F.col("geom"))
    )
    shapes = write_parquet(
        parsed_df, f"{resolve_output_folder(spark, output, 'shapes')}/shapes", "kind"
    )
    cell_size = ISLAND_GRID.size
    is_grid_aligned = F.expr(
        f"xmax - xmin = {cell_size} AND ymax - ymin = {cell_size} AND xmin % {cell_size} = 0 AND ymin % {cell_size} = 0"
    )
    count_columns = [
        F.array_size("rings").alias("rings"),
        F.array_size(F.flatten("rings")).alias("points"),
    ]
    return shapes.select(
        "fid", "kind", *count_columns, *BBOX_COLUMNS, is_grid_aligned.alias("on_grid")
    )


def _read_island_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_single_ring_polygons(
        read_for_parsing(spark, data_dir, "island_shapes").select("fid", "geom")
    )


def shape_vertices_reprojected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices of the island's single-ring polygons in WGS 84 and Web Mercator coordinates."""
    return ring_vertices(_read_island_rings(spark, data_dir), ISLAND_GRID.srid).select(
        "fid", "vertex_no", *_COORDINATE_COLUMNS
    )


def shape_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area centroid of each single-ring polygon and the zoom 14 tile that contains it."""
    centroids_df = ring_centroids(_read_island_rings(spark, data_dir))
    tiled_df = assign_point_tiles(
        to_wgs84(centroids_df, "centre_x", "centre_y", ISLAND_GRID.srid), zoom="14"
    )
    return tiled_df.select("fid", "centre_x", "centre_y", "lon", "lat", "x", "y")


def shape_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projected and ellipsoidal area of each single-ring polygon."""
    return ring_areas(_read_island_rings(spark, data_dir), "fid", ISLAND_GRID.srid)
