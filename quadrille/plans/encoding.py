"""Encode pyramid levels in a tile set's format, distributing oversized tiles across the cluster."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.functions.tiles import tile_width
from quadrille.grid import LEVEL_CELL_KEY, GridSpec, MultiGridSpec, Schedule
from quadrille.operators.fragments import (
    OVERSIZED_TILE_FRAGMENTS,
    FEATURE_BYTES,
    split_oversized_tiles,
)
from quadrille.operators.geojson import (
    as_json,
    collection_fragments,
    feature_collections,
    point_features,
    polygon_features,
)
from quadrille.operators.long_vectors import (
    as_members,
    as_values,
    append_vector_fragments,
)
from quadrille.operators.mvt import encode_vector_tiles, vector_tile_fragments
from quadrille.operators.pyramid import at_every_zoom, can_skip_levels
from quadrille.operators.temporal import build_chunked_time_vectors
from quadrille.operators.tile_stream import TileStream
from quadrille.operators.tiling import assign_tiles, touched_tiles
from quadrille.tileset import Tileset
from quadrille.workspace import materialize, repartition_if_large

# Approximate upper bound on the size of one vector element serialized as text.
_ELEMENT_BYTES = 32


def assign_cells_to_tiles(
    levels_df: DataFrame, spec: GridSpec | MultiGridSpec, tileset: Tileset
) -> DataFrame:
    """Return one row per cell and tile: every tile the cell touches for vector tiles, otherwise only its primary tile."""
    return (
        touched_tiles(levels_df, spec)
        if tileset.tile_format == "pbf"
        else assign_tiles(levels_df, spec)
    )


def encode_assigned_cells(
    assigned_df: DataFrame,
    spec: GridSpec | MultiGridSpec,
    tileset: Tileset,
    long_vectors_df: DataFrame | None = None,
) -> TileStream:
    """Encode the output of `assign_cells_to_tiles`. GeoJSON with time vectors represents cells as points.

    Vector columns hold JSON text, or null for cells whose rendered chunks are in ``long_vectors_df``. Classifying a
    tile as oversized affects only which tasks render it, never its content.
    """
    oversized_df = None
    gzip_level = _fragment_gzip_level(tileset)
    vector_cols = tileset.vectors
    if _can_have_hot_tiles(spec, tileset):
        assigned_df, oversized_df = split_oversized_tiles(
            assigned_df, tileset.fragment_bytes
        )
    if tileset.tile_format == "pbf":
        layer_args = [*tileset.scalars, *vector_cols], tileset.layer
        tiles = encode_vector_tiles(assigned_df, *layer_args)
        fragments = oversized_df and vector_tile_fragments(
            oversized_df, *layer_args, gzip_level, vector_cols
        )
    else:
        build_features = (
            partial(point_features, vectors=vector_cols)
            if vector_cols
            else polygon_features
        )
        tiles = feature_collections(build_features(assigned_df, spec, tileset.scalars))
        fragments = oversized_df and collection_fragments(
            build_features(oversized_df, spec, tileset.scalars), gzip_level
        )
    if long_vectors_df is not None:
        fragments = append_vector_fragments(
            fragments, long_vectors_df, oversized_df.filter(F.isnull(vector_cols[0]))
        )
    return replace(tiles, crowded=fragments)


def vector_schedule(tileset: Tileset) -> Schedule:
    """Return the zooms to build time vectors for: one per cell size if a factor of 1 leaves all measures unchanged."""
    can_reuse_levels = can_skip_levels(
        {**tileset.measures, **tileset.temporal_measures}
    )
    return tileset.schedule.resolutions() if can_reuse_levels else tileset.schedule


def encode_with_vectors(
    static_df: DataFrame, temporal_df: DataFrame, spec: GridSpec, tileset: Tileset
) -> TileStream:
    """Encode a static pyramid together with a temporal pyramid built on the `vector_schedule`.

    Each vector is rendered once for all zooms that use it. Long vectors are chunked by time and rendered in parallel.
    """
    schedule = vector_schedule(tileset)
    vector_cols = tileset.vectors
    static_df = static_df.filter(F.col("z").isin([level.zoom for level in schedule]))
    max_length = max(tileset.fragment_bytes // (_ELEMENT_BYTES * len(vector_cols)), 1)
    keep_empty = tileset.cells_without_readings
    cells_df, chunks_df = build_chunked_time_vectors(
        temporal_df, static_df, vector_cols[0], vector_cols[1:], max_length, keep_empty
    )

    # Give each chunked cell a size large enough to mark its tile as oversized and to end its fragment.
    size_bytes = F.coalesce(
        sum(map(F.octet_length, vector_cols)),
        F.lit(OVERSIZED_TILE_FRAGMENTS * tileset.fragment_bytes),
    )
    json_df = cells_df.withColumns(
        {name: as_json(F.col(name)) for name in vector_cols}
    ).withColumn("_bytes", size_bytes)
    render = as_values if tileset.tile_format == "pbf" else as_members
    expand_zooms = partial(at_every_zoom, built=schedule, shown=tileset.schedule)
    long_vectors_df = chunks_df and expand_zooms(
        render(chunks_df, vector_cols, _fragment_gzip_level(tileset))
    )
    # A shuffle buffers each task's output, so repartition the JSON before replicating it across zooms.
    assigned_df = assign_cells_to_tiles(
        expand_zooms(repartition_if_large(materialize(json_df), *LEVEL_CELL_KEY)),
        spec,
        tileset,
    )
    return encode_assigned_cells(assigned_df, spec, tileset, long_vectors_df)


def _can_have_hot_tiles(spec: GridSpec | MultiGridSpec, tileset: Tileset) -> bool:
    """Return whether a tile could be oversized. Most schedules merge cells fast enough that detection can be skipped."""
    if tileset.vectors or isinstance(spec, MultiGridSpec):
        return True
    cell_metres = spec.size * spec.projection.metres_per_unit
    max_cells_per_side = max(
        tile_width(level.zoom) / (cell_metres * level.total_factor)
        for level in tileset.schedule
    )
    return (
        max_cells_per_side**2 * FEATURE_BYTES
        > OVERSIZED_TILE_FRAGMENTS * tileset.fragment_bytes
    )


def _fragment_gzip_level(tileset: Tileset) -> int:
    """Return the gzip level for fragments. Tables store them as is; trees compress them only for the shuffle."""
    return tileset.gzip_level if tileset.storage == "table" else 1
