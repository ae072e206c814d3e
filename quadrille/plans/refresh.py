"""Incremental refresh of a stored grid, its pyramid and its tiles.

Tables are partitioned by region, so localized changes read and rewrite only a few partitions.
Every step recomputes from the stored state and is therefore idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.grid import CELL_KEY, LEVEL_CELL_KEY, TILE_KEY, GridSpec, Level, Schedule
from quadrille.operators.pyramid import (
    Measures,
    build_pyramid,
    can_skip_levels,
    coarsen,
    map_to_covering_cells,
    explode_numbers,
    aggregate_by_keys,
    parent,
    zoom_lookup_sql,
    union_all,
)
from quadrille.operators.statistics import max_cells_across_tile
from quadrille.plans.encoding import encode_assigned_cells, assign_cells_to_tiles
from quadrille.plans.export import Pyramid
from quadrille.sinks.layouts import (
    REGION_CELLS,
    TILE_REGION_LAYOUT,
    cell_region_layout,
    level_region_layout,
)
from quadrille.sinks.stored_table import Batch, StoredTable
from quadrille.sinks.tile_table import to_tile_table_rows, xyz_to_tms, tms_to_xyz
from quadrille.tileset import Tileset
from quadrille.workspace import fingerprint, materialize, run_concurrently

# Neighbourhoods of changed cells are tracked in blocks of 2^7 cells per side, which never cross a region boundary.
_BLOCK_BITS = 7

_VERSION_COLUMNS = ["changed_at", "update_id"]


def get_latest_changes(updates: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the latest update per cell by (``changed_at``, ``update_id``), with ``is_deleted`` and its measures."""
    latest = F.max(F.struct(*_VERSION_COLUMNS, "is_deleted", *measures))
    return (
        updates.groupBy(*CELL_KEY)
        .agg(latest.alias("latest"))
        .select(*CELL_KEY, "latest.*")
    )


class StoredGrid:
    """A table with one row per cell. Deletes leave tombstones so late-arriving older updates cannot undo them."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        measures: Sequence[str],
        region_cells: int = REGION_CELLS,
    ):
        self.table = StoredTable(spark, path, cell_region_layout(region_cells))
        self.measures = list(measures)

    def create(self, cells: DataFrame, replace: bool = False) -> None:
        """Write the initial cells with null versions, so any update takes precedence."""
        unversioned = [
            "CAST(NULL AS timestamp_ntz) AS changed_at",
            "bigint(NULL) AS update_id",
            "false AS is_deleted",
        ]
        self.table.create(
            cells.select(*CELL_KEY, *map(F.expr, unversioned), *self.measures), replace
        )

    def settle(self, updates: DataFrame) -> DataFrame:
        """Resolve the latest state of each updated cell, including tombstones, without modifying the table."""
        updates = updates.select(
            *CELL_KEY, *_VERSION_COLUMNS, "is_deleted", *self.measures
        )
        stored = self.table.read_near(updates).join(
            updates.select(*CELL_KEY).distinct(), CELL_KEY, "left_semi"
        )
        return materialize(
            get_latest_changes(stored.unionByName(updates), self.measures)
        )

    def store(self, resolved_cells: DataFrame, batch: Batch | None = None) -> None:
        """Upsert the result of `settle`."""
        self.table.replace_rows(resolved_cells.select(*CELL_KEY), resolved_cells, batch)

    def merge(self, updates: DataFrame, batch: Batch | None = None) -> None:
        """Apply updates idempotently, regardless of arrival order."""
        if not self.table.has(batch):
            self.store(self.settle(updates), batch)

    def read(self) -> DataFrame:
        """Return the non-deleted cells, with the ``update_id`` that last changed them."""
        return (
            self.table.read()
            .filter(~F.col("is_deleted"))
            .select(*CELL_KEY, *self.measures, "update_id")
        )


class StoredPyramid:
    """A table of all pyramid levels, starting with the base grid."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: GridSpec,
        schedule: Schedule,
        measures: Measures,
        region_cells: int = REGION_CELLS,
    ):
        if schedule.levels[0].factor != 1:
            raise ValueError(
                "a pyramid that takes cell changes must start with the unmerged grid"
            )
        self.table = StoredTable(spark, path, level_region_layout(region_cells))
        self.spec = spec
        self.schedule = schedule
        self.measures = measures

    def create(self, cells: DataFrame, replace: bool = False) -> None:
        self.table.create(
            build_pyramid(cells, self.spec, self.schedule, self.measures), replace
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def stale_cells(self, positions: DataFrame) -> DataFrame:
        """Return the cells at every level that cover the given positions."""
        return map_to_covering_cells(
            positions.select(*CELL_KEY), self.spec, self.schedule
        ).distinct()

    def refresh(self, changes: DataFrame) -> None:
        """Upsert or delete base cells (one row each, with ``is_deleted``) and recompute only their ancestors.

        Each ancestor is re-aggregated from the changed cells and the stored values of unchanged children. The
        cost therefore scales with the number of changes, and a maximum can decrease as well as increase.
        """
        stale = materialize(self.stale_cells(changes).select(*LEVEL_CELL_KEY))

        def replace_stale_cells(stored: DataFrame) -> DataFrame:
            unchanged = stored.join(stale, LEVEL_CELL_KEY, "left_anti")
            rebuilt = self._rebuild(
                changes.filter(~F.col("is_deleted")), self._below(unchanged, stale)
            )
            cell_size = zoom_lookup_sql(
                {zoom: self.spec.size * total for zoom, _, total in self.schedule}
            )
            return unchanged.unionByName(
                rebuilt.withColumn("cell_size", F.expr(cell_size))
            )

        self.table.rewrite(
            self._children(stale).unionByName(stale), replace_stale_cells
        )

    def read_around(self, cells: DataFrame) -> DataFrame:
        """Read the stored cells that could share a tile with any of the given cells at the same zoom."""
        radius = zoom_lookup_sql(
            {
                zoom: max_cells_across_tile(self.spec, zoom, total)
                for zoom, _, total in self.schedule
            }
        )
        block_cols = [
            F.expr(f"shiftright({axis}, {_BLOCK_BITS}) AS block_{axis}")
            for axis in CELL_KEY
        ]
        blocks = cells.select("z", *block_cols).distinct()
        margin = f"ceil({radius} / {2**_BLOCK_BITS})"
        for name in ("block_i", "block_j"):
            blocks = blocks.withColumn(
                name, F.expr(f"explode(sequence({name} - {margin}, {name} + {margin}))")
            )
        blocks = materialize(blocks)
        corners = blocks.select(
            "z",
            *(
                F.shiftleft(f"block_{axis}", _BLOCK_BITS).alias(axis)
                for axis in CELL_KEY
            ),
        )
        stored = self.table.read_near(corners)
        return (
            stored.select("*", *block_cols)
            .join(blocks, blocks.columns, "left_semi")
            .select(*stored.columns)
        )

    def _children(self, cells: DataFrame) -> DataFrame:
        """Return all child positions of the given cells at the next finer level, including empty ones."""
        finer_levels = (self.schedule.levels[0], *self.schedule)
        child_zoom = zoom_lookup_sql(
            {
                level.zoom: finer.zoom
                for level, finer in zip(self.schedule, finer_levels)
            }
        )
        factor = f"bigint({zoom_lookup_sql({level.zoom: level.factor for level in self.schedule})})"
        return (
            cells.filter(f"z < {self.schedule.maxzoom}")
            .selectExpr(
                "z",
                f"explode(sequence((i - 1) * {factor} + 1, i * {factor})) AS i",
                "j",
            )
            .selectExpr(
                "z",
                "i",
                f"explode(sequence(j * {factor}, (j + 1) * {factor} - 1)) AS j",
            )
            .selectExpr(f"int({child_zoom}) AS z", *CELL_KEY)
        )

    def _below(self, stored: DataFrame, parents: DataFrame) -> DataFrame:
        """Return the stored rows whose parent cell is in ``parents``."""
        coarser = (*self.schedule.levels[1:], Level(zoom=-1, factor=1, total_factor=1))
        parent_zoom = zoom_lookup_sql(
            {level.zoom: coarse.zoom for level, coarse in zip(self.schedule, coarser)}
        )
        position = parent(
            zoom_lookup_sql(
                {
                    level.zoom: coarse.factor
                    for level, coarse in zip(self.schedule, coarser)
                }
            )
        )
        join_keys = {
            "_z": F.expr(f"int({parent_zoom})"),
            "_i": position["i"],
            "_j": position["j"],
        }
        return stored.withColumns(join_keys).join(
            parents.toDF(*join_keys), list(join_keys), "left_semi"
        )

    def _rebuild(self, changed: DataFrame, siblings: DataFrame) -> DataFrame:
        """Recompute the stale cells that still exist from the changed base cells and the unchanged children."""
        columns = [*CELL_KEY, *self.measures]
        if not can_skip_levels(self.measures):
            levels, cells = [], changed
            for level in self.schedule:
                coarsened = coarsen(cells, level.factor, self.measures)
                levels.append(coarsened.withColumn("z", F.lit(level.zoom)))
                cells = coarsened.unionByName(
                    siblings.filter(F.col("z") == level.zoom).select(columns)
                )
            return union_all(levels)
        total_factor = zoom_lookup_sql(
            {level.zoom: level.total_factor for level in self.schedule}
        )
        inputs = changed.select(
            *columns,
            F.lit(self.schedule.maxzoom + 1).alias("_below"),
            F.lit(1.0).alias("_own"),
        )
        inputs = inputs.union(siblings.select(*columns, "z", F.expr(total_factor)))
        exploded = inputs.withColumn(
            "z", explode_numbers(level.zoom for level in self.schedule)
        ).filter("z < _below")
        return aggregate_by_keys(
            exploded.withColumns(parent(f"{total_factor} / _own")),
            LEVEL_CELL_KEY,
            self.measures,
        )


class LiveTileset:
    """An updatable tile table and its source pyramid, stored under ``tiles``, ``pyramid`` and ``metadata``."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        spec: GridSpec,
        tileset: Tileset,
        region_cells: int = REGION_CELLS,
    ):
        if tileset.storage != "table" or tileset.temporal_measures:
            raise ValueError(
                "only a tile table of static measures can take cell changes"
            )
        self.spec, self.tileset = spec, tileset
        self.pyramid = StoredPyramid(
            spark,
            f"{output}/pyramid",
            spec,
            tileset.schedule,
            tileset.measures,
            region_cells,
        )
        self.tiles = StoredTable(
            spark, f"{output}/{tileset.directory}", TILE_REGION_LAYOUT
        )
        self.metadata = StoredTable(spark, f"{output}/metadata")

    def create(self, cells: DataFrame, replace: bool = False) -> None:
        self.pyramid.create(cells, replace)
        self.tiles.create(
            to_tile_table_rows(self._current().tiles().whole(self.tileset.gzip_level)),
            replace,
        )

    def apply(self, changes: DataFrame, expiry_log: StoredTable | None = None) -> None:
        """Re-encode the tiles affected by the changes and delete those that become empty.

        Before any tile is modified, the affected tile keys are appended to ``expiry_log`` with their ``outcome`` and
        the ``refresh`` number. Retrying the same changes, for example after a failure, leaves the log unchanged.
        """
        stale = self.pyramid.stale_cells(changes)
        affected_keys, _ = run_concurrently(
            changes.sparkSession,
            lambda: materialize(
                assign_cells_to_tiles(stale, self.spec, self.tileset)
                .select(*TILE_KEY)
                .distinct()
            ),
            lambda: self.pyramid.refresh(changes),
        )
        assigned_cells = assign_cells_to_tiles(
            self.pyramid.read_around(stale), self.spec, self.tileset
        ).join(affected_keys, TILE_KEY, "left_semi")
        tiles = encode_assigned_cells(assigned_cells, self.spec, self.tileset).whole(
            self.tileset.gzip_level
        )
        if expiry_log is not None:
            tiles = materialize(tiles)
            self._list_expired(affected_keys, tiles, expiry_log, fingerprint(changes))
        self.tiles.replace_rows(xyz_to_tms(affected_keys), to_tile_table_rows(tiles))

    def reclaim(self, keep: int = 0) -> None:
        for table in (self.pyramid.table, self.tiles, self.metadata):
            table.reclaim(keep)

    def update_metadata(self) -> None:
        """Recompute centre, bounds and legends. Exact breaks depend on all cells, so this scans the pyramid."""
        self.metadata.create(self._current().metadata(), replace=True)

    def _list_expired(
        self,
        tile_keys: DataFrame,
        tiles: DataFrame,
        expiry_log: StoredTable,
        changes_id: str,
    ) -> None:
        last_batch = expiry_log.last_batch() if expiry_log.exists() else None
        if last_batch and last_batch.feed == changes_id:
            return
        batch = Batch(changes_id, last_batch.number + 1 if last_batch else 1)
        stored = tms_to_xyz(self.tiles.read_near(xyz_to_tms(tile_keys))).join(
            tile_keys, TILE_KEY, "left_semi"
        )
        joined = stored.selectExpr(*TILE_KEY, "true AS was").join(
            tiles.selectExpr(*TILE_KEY, "true AS stays"), TILE_KEY, "full"
        )
        outcome = (
            F.when(F.isnull("was"), "added")
            .when(F.isnull("stays"), "removed")
            .otherwise("rewritten")
        )
        log_entries = joined.select(
            F.lit(batch.number).alias("refresh"), *TILE_KEY, outcome.alias("outcome")
        )
        expiry_log.declare(log_entries).append(log_entries, batch)

    def _current(self) -> Pyramid:
        levels = self.pyramid.read()
        return Pyramid(
            self.tileset,
            self.spec,
            levels.filter(F.col("z") == self.tileset.schedule.maxzoom),
            levels,
        )
