"""Generate fishnets: dense grids of rectangular cells."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.functions.formula import double
from quadrille.functions.wkt import box_wkt_sql
from quadrille.grid import GridSpec
from quadrille.operators.geometry import set_srid

_CELLS_PER_TASK = 2_000_000


def fishnet(
    spark: SparkSession,
    n_rows: int,
    n_cols: int,
    width: float,
    height: float,
    x0: float = 0,
    y0: float = 0,
) -> DataFrame:
    """Generate a grid of cells with zero-based indices ``i`` and ``j`` and a WKT ``geom``.

    The north-west corner of each cell is (x0 + width*j, y0 + height*i).
    """
    n_cells = max(n_rows, 0) * max(n_cols, 0)
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_cells // _CELLS_PER_TASK
    )
    cells = spark.range(0, n_cells, 1, n_partitions).selectExpr(
        f"id div {n_cols} AS i", f"id % {n_cols} AS j"
    )
    west, east = (
        f"{double(x0)} + {double(width)} * {column}" for column in ("j", "(j + 1)")
    )
    south, north = (
        f"{double(y0)} + {double(height)} * {row}" for row in ("(i - 1)", "i")
    )
    return cells.withColumn("geom", F.expr(box_wkt_sql(west, south, east, north)))


def covering_fishnet(
    cells: DataFrame, spec: GridSpec, width: float, height: float
) -> DataFrame:
    """Generate a fishnet that covers the cells' extent, anchored at its south-west corner."""
    south_row, north_row, west_column, east_column = cells.agg(
        F.min("i"), F.max("i"), F.min("j"), F.max("j")
    ).first()
    if south_row is None:
        return set_srid(fishnet(cells.sparkSession, 0, 0, width, height), spec.srid)
    n_rows = math.ceil((north_row - south_row + 1) * spec.size / height)
    n_cols = math.ceil((east_column - west_column + 1) * spec.size / width)
    west = spec.x0 + spec.size * west_column
    south = spec.y0 + spec.size * (south_row - 1)
    return set_srid(
        fishnet(
            cells.sparkSession, n_rows, n_cols, width, height, west, south + height
        ),
        spec.srid,
    )
