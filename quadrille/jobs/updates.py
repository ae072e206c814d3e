"""Jobs that apply the change feed to the stored grid, its pyramid and its tiles.

New tables are partitioned into square regions of ``region_cells`` cells per side. A region is the smallest unit that
an update rewrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrille.grid import TILE_KEY, Schedule
from quadrille.jobs.inputs import (
    FINE_GRID,
    FINE_ZOOMS,
    GRID_MEASURES,
    summarize_stored_tiles,
    stream_table,
)
from quadrille.operators.pyramid import coarsen, sum_measures
from quadrille.plans.refresh import (
    LiveTileset,
    StoredGrid,
    StoredPyramid,
    get_latest_changes,
)
from quadrille.sinks.layouts import REGION_CELLS
from quadrille.sinks.stored_table import Batch, StoredTable
from quadrille.sinks.tile_table import tms_to_xyz
from quadrille.sources.tables import read_table
from quadrille.streaming.feeds import BATCH_BYTES, RETAINED_STATES
from quadrille.streaming.tiles import TileUpdateSink
from quadrille.tileset import Tileset
from quadrille.workspace import materialize, resolve_output_folder, scratch_scope


def _read_base_cells(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    return coarsen(
        read_table(spark, data_dir, "grid_cells"), 1, sum_measures(*measures)
    )


def grid_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    region_cells: int = REGION_CELLS,
) -> DataFrame:
    """Upsert new change feed files into the stored grid, one micro-batch at a time in arrival order."""
    output = resolve_output_folder(spark, output, "grid-upsert")
    grid = StoredGrid(spark, f"{output}/grid", GRID_MEASURES, region_cells)
    if not grid.table.exists():
        grid.create(_read_base_cells(spark, data_dir, *GRID_MEASURES))

    def upsert_batch(updates_df: DataFrame, batch: Batch) -> None:
        grid.merge(updates_df, batch)
        grid.table.reclaim(RETAINED_STATES)

    stream_table(
        spark,
        data_dir,
        "cell_updates",
        "received_at",
        upsert_batch,
        output,
        batch_bytes,
    )
    grid.table.reclaim()
    return grid.read()


@scratch_scope()
def pyramid_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    region_cells: int = REGION_CELLS,
) -> DataFrame:
    """Incrementally refresh a stored pyramid of total population and maximum income from the change feed."""
    path = f"{resolve_output_folder(spark, output, 'pyramid-refresh')}/pyramid"
    measures = {"pop": "sum", "max_rev": "max"}
    pyramid = StoredPyramid(spark, path, FINE_GRID, FINE_ZOOMS, measures, region_cells)
    if not pyramid.table.exists():
        pyramid.create(
            _read_base_cells(spark, data_dir, "pop", "rev").withColumnRenamed(
                "rev", "max_rev"
            )
        )
    updates_df = read_table(spark, data_dir, "cell_updates").withColumnRenamed(
        "rev", "max_rev"
    )
    pyramid.refresh(materialize(get_latest_changes(updates_df, list(measures))))
    pyramid.table.reclaim()
    return pyramid.read().drop("cell_size")


@scratch_scope()
def tile_table_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    region_cells: int = REGION_CELLS,
) -> DataFrame:
    """Rewrite only the GeoJSON tiles affected by the change feed, and record them for cache invalidation."""
    output = resolve_output_folder(spark, output, "tile-refresh")
    live_tileset = LiveTileset(
        spark,
        output,
        FINE_GRID,
        Tileset(FINE_ZOOMS, sum_measures("pop"), tile_format="json"),
        region_cells,
    )
    if not live_tileset.tiles.exists():
        live_tileset.create(read_table(spark, data_dir, "grid_cells"), replace=True)
    expired_table = StoredTable(spark, f"{output}/expired")
    live_tileset.apply(
        materialize(
            get_latest_changes(read_table(spark, data_dir, "cell_updates"), ["pop"])
        ),
        expired_table,
    )
    live_tileset.update_metadata()
    live_tileset.reclaim()
    tiles_df = tms_to_xyz(summarize_stored_tiles(spark, live_tileset.tileset, output))
    outcomes_df = expired_table.read_last_write().drop("refresh")
    return tiles_df.join(outcomes_df, TILE_KEY, "full").fillna(
        {"features": 0, "outcome": "kept"}
    )


def stream_tile_updates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    region_cells: int = REGION_CELLS,
) -> DataFrame:
    """Stream the change feed into a vector tile table to keep it up to date."""
    output = resolve_output_folder(spark, output, "live-tiles")
    tileset = Tileset(Schedule.halving(14, 10), sum_measures("pop"))
    sink = TileUpdateSink(
        output,
        _read_base_cells(spark, data_dir, "pop"),
        FINE_GRID,
        tileset,
        region_cells,
    )
    stream_table(
        spark, data_dir, "cell_updates", "received_at", sink, output, batch_bytes
    )
    sink.reclaim()
    return summarize_stored_tiles(spark, tileset, output)
