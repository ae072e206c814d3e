"""Jobs that compute colour classes and class breaks for map legends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrille.jobs.inputs import GRID_MEASURES, build_fine_pyramid
from quadrille.operators import quantiles
from quadrille.operators.jenks import jenks_natural_breaks
from quadrille.workspace import materialize


def quantile_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six exact quantile breaks per zoom and measure. Nulls sort last and count towards bucket sizes."""
    levels_df = materialize(
        build_fine_pyramid(spark, data_dir, *GRID_MEASURES).select("z", *GRID_MEASURES)
    )
    return quantiles.quantile_breaks(levels_df, GRID_MEASURES).drop("bucket_size")


def quantile_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cell to a population quintile within its zoom level."""
    return quantiles.quantile_classes(
        build_fine_pyramid(spark, data_dir, "pop").drop("cell_size"), "pop", 5
    )


def approx_quantile_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six quantile breaks per zoom and measure within 0.1% rank error, for grids too large to rank exactly."""
    return quantiles.approx_quantile_breaks(
        build_fine_pyramid(spark, data_dir, *GRID_MEASURES), GRID_MEASURES
    )


def natural_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five population classes per zoom using Jenks natural breaks."""
    return jenks_natural_breaks(
        build_fine_pyramid(spark, data_dir, "pop"), "pop", classes=5
    )
