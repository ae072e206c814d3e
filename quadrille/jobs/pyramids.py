"""Jobs that build aggregation pyramids from the fine grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.grid import CELL_KEY, LEVEL_CELL_KEY, Schedule
from quadrille.jobs.inputs import (
    FINE_GRID,
    FINE_ZOOMS,
    GRID_MEASURES,
    build_fine_pyramid,
)
from quadrille.operators import statistics
from quadrille.operators.geometry import cell_polygons
from quadrille.operators.pyramid import build_pyramid, coarsen, sum_measures
from quadrille.operators.viewport import Viewport, viewport_pyramid
from quadrille.sources.tables import read_table
from quadrille.workspace import resolve_output_folder, write_parquet


def coarsen_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the grid by a factor of five, using a different aggregate function for each measure."""
    cells_df = read_table(spark, data_dir, "grid_cells").selectExpr(
        *CELL_KEY,
        "pop AS pop_sum",
        "rev AS rev_mean",
        "jobs AS jobs_min",
        "jobs AS jobs_max",
    )
    return coarsen(
        cells_df,
        5,
        {"pop_sum": "sum", "rev_mean": "mean", "jobs_min": "min", "jobs_max": "max"},
    )


def grid_pyramid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the population and income pyramid with cell polygons to Parquet, partitioned by zoom."""
    levels_df = cell_polygons(
        build_fine_pyramid(spark, data_dir, "pop", "rev"), FINE_GRID
    )
    return write_parquet(
        levels_df, f"{resolve_output_folder(spark, output, 'pyramid')}/levels", "z"
    )


def occupancy_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a pyramid of occupied cells on an irregular schedule that downsamples at its first zoom and skips zoom 9."""
    return build_fine_pyramid(
        spark, data_dir, schedule=Schedule([(12, 3), (11, 1), (10, 5), (8, 4)])
    )


def stepped_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a population pyramid for zooms 15 to 7, changing resolution only at zooms 12 and 9."""
    return build_fine_pyramid(
        spark, data_dir, "pop", schedule=Schedule.stepped(15, [(12, 2), (9, 4)], 7)
    )


def root_mean_square(values: Column) -> Column:
    return F.sqrt(F.avg(values * values))


def custom_aggregate_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a pyramid with named and callable aggregates (median, root mean square, count), applied level by level."""
    measures = {"pop": "median", "rev": root_mean_square, "jobs": "count"}
    cells_df = read_table(spark, data_dir, "grid_cells")
    return build_pyramid(cells_df, FINE_GRID, Schedule.halving(14, 10), measures).drop(
        "cell_size"
    )


def level_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cell and tile counts per zoom, with each measure's null count, min, max, sum and mean."""
    return statistics.level_stats(
        build_fine_pyramid(spark, data_dir, *GRID_MEASURES), FINE_GRID, GRID_MEASURES
    )


def viewport_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells at every zoom whose centre lies in a viewport. Sums cover the whole cell, without clipping."""
    viewport = Viewport(west=2.25, south=48.60, east=2.60, north=48.78)
    cells_df = read_table(spark, data_dir, "grid_cells")
    levels_df = viewport_pyramid(
        cells_df, FINE_GRID, FINE_ZOOMS, sum_measures("pop", "rev"), viewport
    )
    return levels_df.select(*LEVEL_CELL_KEY, "lon", "lat", "pop", "rev")
