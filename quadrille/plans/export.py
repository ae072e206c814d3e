"""Export a grid table as a stored tile set.

The output folder contains ``tiles`` (a tile table, or a tree with its ``metadata.json``), ``metadata`` for a
tile table, and ``quarantine`` for rejected rows. The start marker ``export.json`` is written before the tiles and the
metadata after them, so a marker without metadata indicates an incomplete export, which a rerun completes.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.files import Folder, qualify_path
from quadrille.formats.deflate import iter_decompressed_blocks
from quadrille.formats.sections import (
    SPLIT_MARKER_COLUMNS,
    smaller_collections,
    tile_sections,
)
from quadrille.functions.crs import BUILT_IN, Register
from quadrille.grid import (
    TILE_TABLE_KEY,
    CELL_KEY,
    LEVEL_CELL_KEY,
    TILE_KEY,
    GridSpec,
    MultiGridSpec,
)
from quadrille.operators.decoding import geojson_properties, section_properties
from quadrille.operators.geometry import grid_extent
from quadrille.operators.joins import join_levels
from quadrille.operators.payloads import flat_map_rows
from quadrille.operators.pyramid import at_every_zoom, build_pyramid, union_all
from quadrille.operators.quantiles import quantile_breaks
from quadrille.operators.tile_stream import TileStream
from quadrille.operators.validation import infer_grid_spec, validate_grid
from quadrille.plans.encoding import (
    encode_assigned_cells,
    encode_with_vectors,
    assign_cells_to_tiles,
    vector_schedule,
)
from quadrille.sinks.metadata import (
    TREE_METADATA,
    Legends,
    collect_legends,
    build_metadata_table,
    write_tree_metadata,
)
from quadrille.sinks.stored_table import StoredTable, quarantine
from quadrille.sinks.tile_table import write_tile_table
from quadrille.sinks.tile_tree import read_tile_tree, write_tile_tree
from quadrille.tileset import Tileset
from quadrille.workspace import (
    fingerprint,
    materialize,
    require_shared_folder,
    run_concurrently,
    scratch_scope,
    spread,
    repartition_if_few_splits,
    tasks_for,
)

_START_MARKER = "export.json"

# Target size of the stored tiles decoded by one task.
PORTION_BYTES = 8 << 20


@dataclass(frozen=True)
class Pyramid:
    """A tile set before encoding: its computed levels, and the input rows that determine its centre and bounds."""

    tileset: Tileset
    spec: GridSpec | MultiGridSpec
    rows: DataFrame
    levels: DataFrame
    temporal_levels: DataFrame | None = None

    @classmethod
    def build(
        cls,
        cells: DataFrame,
        spec: GridSpec,
        tileset: Tileset,
        readings: DataFrame | None = None,
    ) -> Pyramid:
        """Build and materialize all levels. ``readings`` has ``i``, ``j``, ``time`` and the temporal measures.

        Temporal levels are built only for the zooms in the `vector_schedule`.
        """

        def build_static() -> DataFrame:
            return materialize(
                build_pyramid(cells, spec, tileset.schedule, tileset.measures)
            )

        def build_temporal() -> DataFrame:
            schedule = vector_schedule(tileset)
            return materialize(
                build_pyramid(
                    readings, spec, schedule, tileset.temporal_measures, ["time"]
                )
            )

        if not tileset.temporal_measures:
            return cls(tileset, spec, cells.select(*CELL_KEY), build_static())
        if readings is None:
            raise ValueError("a tile set with temporal measures needs readings")
        return cls(
            tileset,
            spec,
            cells.select(*CELL_KEY),
            *run_concurrently(cells.sparkSession, build_static, build_temporal),
        )

    def features(self) -> DataFrame:
        """Return the cells to render with their static measures, including any cells that have temporal readings."""
        if self.temporal_levels is None:
            return self.levels
        static_df = self.levels.filter(
            F.col("z").isin([level.zoom for level in vector_schedule(self.tileset)])
        )
        temporal_cells_df = self.temporal_levels.select(
            *LEVEL_CELL_KEY, "cell_size"
        ).distinct()
        join_type = "full" if self.tileset.cells_without_readings else "left"
        return self._at_every_zoom(join_levels(temporal_cells_df, static_df, join_type))

    def placed(self) -> DataFrame:
        """Return the features with their assigned tiles."""
        return assign_cells_to_tiles(self.features(), self.spec, self.tileset)

    def tiles(self) -> TileStream:
        if self.temporal_levels is None:
            return encode_assigned_cells(self.placed(), self.spec, self.tileset)
        return encode_with_vectors(
            self.levels, self.temporal_levels, self.spec, self.tileset
        )

    def legends(self) -> Legends:
        """Compute quantile breaks for each zoom and measure. Breaks for a temporal measure span all times."""
        static_measures = self.tileset.measures
        temporal_measures = self.tileset.temporal_measures
        quantiles = self.tileset.quantiles
        breaks = (
            [quantile_breaks(self.levels, list(static_measures), quantiles)]
            if static_measures
            else []
        )
        if temporal_measures:
            breaks.append(
                self._at_every_zoom(
                    quantile_breaks(
                        self.temporal_levels, list(temporal_measures), quantiles
                    )
                )
            )
        return collect_legends(union_all(breaks)) if breaks else {}

    def metadata(self) -> DataFrame:
        """Build the rows of the metadata table."""
        spark = self.levels.sparkSession
        extent, legends = run_concurrently(
            spark, lambda: grid_extent(self.rows, self.spec).first(), self.legends
        )
        return build_metadata_table(spark, self.tileset, extent, legends)

    def _at_every_zoom(self, temporal_df: DataFrame) -> DataFrame:
        return at_every_zoom(
            temporal_df, vector_schedule(self.tileset), self.tileset.schedule
        )


def load_validated_grid(
    rows: DataFrame,
    measures: Sequence[str],
    output: str,
    assumed: GridSpec | None = None,
    tolerance: float = 0,
    register: Register = BUILT_IN,
) -> tuple[DataFrame, GridSpec]:
    """Return the valid rows of a grid table and their inferred grid spec, and quarantine the invalid rows.

    Geometry is parsed once, and its text is retained only for rejected rows.
    """
    is_rejected = F.col("verdict") != "ok"
    validated_df = validate_grid(
        rows.select(*CELL_KEY, "geom", "srid", *measures), tolerance
    )
    validated_df = materialize(
        validated_df.withColumn("geom", F.when(is_rejected, F.col("geom")))
    )
    rejected_df = validated_df.filter(is_rejected).select(
        *CELL_KEY, "geom", "srid", *measures, F.col("verdict").alias("reason")
    )
    spec, _ = run_concurrently(
        rows.sparkSession,
        lambda: infer_grid_spec(validated_df, assumed, tolerance),
        lambda: quarantine(rejected_df, output),
    )
    return validated_df.filter(~is_rejected).select(
        *CELL_KEY, *measures
    ), spec.defined_by(register)


def is_export_complete(spark: SparkSession, tileset: Tileset, output: str) -> bool:
    if tileset.storage == "table":
        return StoredTable(spark, f"{output}/metadata").exists()
    return Folder(qualify_path(spark, output)).exists(
        f"{tileset.directory}/{TREE_METADATA}"
    )


def require_writable_output(
    spark: SparkSession, tileset: Tileset, output: str, replace: bool = False
) -> None:
    """Fail fast if the output holds tiles, unless they belong to an incomplete export or a table being replaced.

    A tree cannot be replaced atomically, so each new edition must be written to a new folder.
    """
    folder = Folder(require_shared_folder(spark, output))
    was_started = _started(folder).get("tiles") == [tileset.storage, tileset.directory]
    if was_started and not is_export_complete(spark, tileset, output):
        return
    if tileset.storage == "table":
        if not replace and StoredTable(spark, f"{output}/{tileset.directory}").exists():
            raise FileExistsError(
                f"{output} already holds a tile set; pass replace=True to supersede it"
            )
    elif folder.names(tileset.directory):
        raise FileExistsError(
            f"{output}/{tileset.directory} is not empty; write the tree to a new folder"
        )


@scratch_scope()
def export_grid(
    rows: DataFrame,
    tileset: Tileset,
    output: str,
    replace: bool = False,
    assumed: GridSpec | None = None,
    register: Register = BUILT_IN,
) -> None:
    """Run the full export for a table with ``i``, ``j``, ``geom``, measures and an ``srid`` defined in ``register``."""
    require_writable_output(rows.sparkSession, tileset, output, replace)
    cells_df, spec = load_validated_grid(
        rows, list(tileset.measures), output, assumed, tileset.tolerance, register
    )
    publish(Pyramid.build(cells_df, spec, tileset), output, replace)


@scratch_scope()
def publish(pyramid: Pyramid, output: str, replace: bool = False) -> None:
    """Write the tiles and compute their metadata concurrently, then write the metadata last."""
    spark = pyramid.levels.sparkSession
    tileset = pyramid.tileset
    require_writable_output(spark, tileset, output, replace)
    _write_start_marker(pyramid, output)
    tiles_path = f"{output}/{tileset.directory}"
    encode_tiles = pyramid.tiles
    if tileset.storage == "tree":
        _, legends = run_concurrently(
            spark,
            lambda: write_tile_tree(encode_tiles(), tiles_path, tileset.tile_format),
            pyramid.legends,
        )
        write_tree_metadata(spark, tiles_path, tileset.schedule, legends)
    else:
        _, metadata_df = run_concurrently(
            spark,
            lambda: write_tile_table(
                encode_tiles().whole(tileset.gzip_level), tiles_path, replace=True
            ),
            pyramid.metadata,
        )
        StoredTable(spark, f"{output}/metadata").create(metadata_df, replace=True)


def _started(output: Folder) -> dict:
    return (
        json.loads(output.read(_START_MARKER)) if output.exists(_START_MARKER) else {}
    )


def _write_start_marker(pyramid: Pyramid, output: str) -> None:
    """Write the start marker. A rerun of an incomplete tree must write the same files, or stale ones would remain."""
    tileset = pyramid.tileset
    folder = Folder(qualify_path(pyramid.levels.sparkSession, output))
    marker = {"tiles": [tileset.storage, tileset.directory]}
    if tileset.storage == "tree":
        cells_df = union_all(
            [
                df.select(LEVEL_CELL_KEY)
                for df in (pyramid.levels, pyramid.temporal_levels)
                if df
            ]
        )
        marker |= {
            "settings": tileset.describe(),
            "grid": repr(pyramid.spec),
            "cells": fingerprint(cells_df),
        }
    if folder.names(tileset.directory) and _started(folder) not in ({}, marker):
        raise FileExistsError(
            f"{output} holds tiles of other cells or settings; write these to a new folder"
        )
    folder.write(_START_MARKER, json.dumps(marker).encode())


def read_features(
    spark: SparkSession,
    tileset: Tileset,
    output: str,
    types: Mapping[str, str],
    spread_sections: bool = False,
) -> DataFrame:
    """Decode a stored tile set into one row per feature, with its tile address and the properties in ``types``.

    Tiles are streamed, so a task holds only a few megabytes of a tile at a time. Features with longer vectors are split
    across rows, so tile sets with vectors also return the `SPLIT_MARKER_COLUMNS`, which are null for unsplit features.

    With ``spread_sections``, the task that reads a tile only splits it, and the sections are repartitioned for decoding.
    This costs a shuffle of the tiles, and suits skewed tile sets in which a few tiles hold most of the cells.
    """
    tiles_path = f"{output}/{tileset.directory}"
    is_geojson = tileset.tile_format == "json"
    types = {**types, **(SPLIT_MARKER_COLUMNS if tileset.vectors else {})}
    split_tile = (
        smaller_collections
        if is_geojson
        else partial(tile_sections, vectors=tileset.vectors)
    )
    if tileset.storage == "tree":
        key_cols = [*TILE_KEY, "path"]
        sections_df = read_tile_tree(spark, tiles_path, split_tile)
    else:
        key_cols = TILE_TABLE_KEY
        tiles_df = _repartition_for_decoding(StoredTable(spark, tiles_path).read())
        if not (is_geojson or spread_sections):
            return section_properties(
                tiles_df,
                key_cols,
                "tile_data",
                types,
                lambda data: split_tile(iter_decompressed_blocks(data)),
            )
        sections_df = flat_map_rows(
            tiles_df,
            lambda data: zip(split_tile(iter_decompressed_blocks(data))),
            ["tile_data"],
            "tile binary",
            key_cols,
        )
    if spread_sections:
        sections_df = spread(sections_df, *key_cols, "tile")
    return (geojson_properties if is_geojson else section_properties)(
        sections_df, key_cols, "tile", types
    )


def _repartition_for_decoding(tiles: DataFrame) -> DataFrame:
    """Limit partition size, since Spark sends Python thousands of tiles per batch and a lazy result cannot cap that."""
    num_partitions = tasks_for(tiles, PORTION_BYTES)
    return (
        tiles.repartition(num_partitions, *TILE_TABLE_KEY)
        if num_partitions
        else repartition_if_few_splits(tiles, splits_per_core=2)
    )
