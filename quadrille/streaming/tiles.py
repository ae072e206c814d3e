"""Incrementally update a tile table from a stream of cell changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from quadrille.grid import GridSpec
from quadrille.plans.refresh import LiveTileset, StoredGrid
from quadrille.sinks.layouts import REGION_CELLS
from quadrille.sinks.stored_table import Batch
from quadrille.streaming.feeds import RETAINED_STATES
from quadrille.tileset import Tileset
from quadrille.workspace import run_concurrently


class TileUpdateSink:
    """A sink that merges cell updates into a stored grid and rebuilds the affected tiles.

    Tiles are rebuilt from the grid's state rather than from the updates themselves, so late updates and
    replayed batches produce the same table. ``cells`` is the initial grid, with one row per position; it is
    only read if the output has not been initialized yet.
    """

    def __init__(
        self,
        output: str,
        cells: DataFrame,
        spec: GridSpec,
        tileset: Tileset,
        region_cells: int = REGION_CELLS,
    ):
        spark = cells.sparkSession
        self.grid = StoredGrid(
            spark, f"{output}/grid", list(tileset.measures), region_cells
        )
        self.live = LiveTileset(spark, output, spec, tileset, region_cells)
        if not (self.grid.table.exists() and self.live.tiles.exists()):
            run_concurrently(
                spark,
                *(
                    partial(store.create, cells, replace=True)
                    for store in (self.grid, self.live)
                ),
            )

    def __call__(self, updates: DataFrame, batch: Batch) -> None:
        merged = self.grid.settle(updates)
        run_concurrently(
            updates.sparkSession,
            lambda: self.grid.store(merged, batch),
            lambda: self.live.apply(merged),
        )
        self.reclaim(RETAINED_STATES)

    def reclaim(self, keep: int = 0) -> None:
        self.grid.table.reclaim(keep)
        self.live.reclaim(keep)
