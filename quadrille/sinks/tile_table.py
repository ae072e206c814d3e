"""Tile tables: ``zoom_level``, ``tile_column``, ``tile_row`` (TMS) and gzipped ``tile_data``, as in MBTiles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quadrille.functions.tiles import flip_row
from quadrille.grid import TILE_TABLE_KEY, TILE_KEY
from quadrille.operators.payloads import bounded_batches
from quadrille.sinks.layouts import TILE_REGION_LAYOUT
from quadrille.sinks.stored_table import StoredTable


def xyz_to_tms(tiles: DataFrame) -> DataFrame:
    """Convert XYZ coordinates to the TMS key columns of a tile table."""
    return tiles.withColumn("y", flip_row("z", "y")).withColumnsRenamed(
        dict(zip(TILE_KEY, TILE_TABLE_KEY))
    )


def tms_to_xyz(tiles: DataFrame) -> DataFrame:
    """Convert the TMS key columns of a tile table to XYZ coordinates."""
    return tiles.withColumnsRenamed(dict(zip(TILE_TABLE_KEY, TILE_KEY))).withColumn(
        "y", flip_row("z", "y")
    )


def to_tile_table_rows(tiles: DataFrame) -> DataFrame:
    """Convert gzipped tiles of either format to the tile table schema."""
    return xyz_to_tms(tiles.selectExpr(*TILE_KEY, "tile AS tile_data"))


def write_tile_table(tiles: DataFrame, path: str, replace: bool = False) -> StoredTable:
    """Write gzipped tiles to a table partitioned by zoom and region."""
    with bounded_batches(tiles.sparkSession):
        return StoredTable(tiles.sparkSession, path, TILE_REGION_LAYOUT).create(
            to_tile_table_rows(tiles), replace
        )
