"""Mapbox Vector Tile (MVT) encoding. Spark assigns cells to tiles, sorts, projects and clips; Arrow serialises."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegralType,
    MapType,
    NumericType,
    StructField,
    StructType,
)

from quadrille.formats.mvt import (
    count_values,
    encode_features,
    encode_layer_header,
    encode_tile_header,
)
from quadrille.formats.wire import offsets_of
from quadrille.functions.tiles import EXTENT, feature_id
from quadrille.grid import TILE_KEY, GridSpec
from quadrille.operators.clipping import clip_to_tile
from quadrille.operators.fragments import (
    FRAGMENT_KEY,
    Fragments,
    TileChunk,
    repartition_by_tile,
    sort_within_tiles,
    key_runs,
    map_fragments,
    render_fragments,
)
from quadrille.operators.geojson import as_json, with_geojson_geometry
from quadrille.operators.tile_stream import TileStream
from quadrille.operators.tiling import touched_tiles
from quadrille.workspace import materialize

# Approximate bytes of string data per chunk of a large tile. Each chunk has its own section of the layer's value table.
CHUNK_BYTES = 4 << 20


def mvt_tiles(
    levels: DataFrame, spec: GridSpec, measures: Sequence[str], layer: str
) -> DataFrame:
    """Return one uncompressed vector tile per occupied tile, as ``z``, ``x``, ``y``, ``features`` and ``tile``.

    A tile includes every cell that intersects it. Besides the measures, each feature has the tile's ``x`` and ``y``,
    its ``area`` in the grid's projection, its ``id`` and its unclipped polygon as ``geojson``. Nulls are omitted.
    """
    return encode_vector_tiles(touched_tiles(levels, spec), measures, layer).whole()


def encode_vector_tiles(
    tile_cells: DataFrame, measures: Sequence[str], layer: str
) -> TileStream:
    """Encode the output of `touched_tiles`, for all tiles or a subset, as described in `mvt_tiles`.

    A single shuffle of numeric data also determines which tiles are occupied. Tile size is unbounded: Spark's sort
    and window spill to disk, and the encoder holds only the current chunk and compressed copies of earlier ones.
    """
    tile_window = "PARTITION BY z, x, y ORDER BY i, j ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    occupied_df = (
        repartition_by_tile(tile_cells)
        .selectExpr("*", f"max(is_home) OVER ({tile_window}) AS _occupied")
        .filter("_occupied")
    )
    features = _features(occupied_df, measures)
    property_names = _property_names(measures)
    chunk_bytes = CHUNK_BYTES
    header = encode_layer_header(layer, property_names, EXTENT)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[TileChunk]:
        """Yield tile chunks. Layers are length-prefixed, so chunks after the first are compressed and buffered."""
        for tile_key, chunks in groupby(
            _encode_chunks(batches, property_names, chunk_bytes), itemgetter(0)
        ):
            _, count, first_chunk = next(chunks)
            buffered = [(n, len(data), zlib.compress(data, 1)) for _, n, data in chunks]
            yield tile_key, count, encode_tile_header(
                len(header) + len(first_chunk) + sum(size for _, size, _ in buffered)
            ) + header + first_chunk
            yield from (
                (tile_key, n, zlib.decompress(compressed))
                for n, _, compressed in buffered
            )

    return TileStream(features, encode)


def vector_tile_fragments(
    crowded: DataFrame,
    measures: Sequence[str],
    layer: str,
    level: int,
    vectors: Sequence[str] = (),
) -> Fragments:
    """Encode the cells of oversized tiles like `encode_vector_tiles`, but with each fragment encoded independently.

    Features reference values by index into the layer's value table. A first pass therefore counts each fragment's
    distinct values, and a running sum of the counts gives its offset in that table. Measures listed in ``vectors``
    may be null in a fragment's last cell, in which case that cell's long vectors must be appended after the fragment.
    """
    property_names = _property_names(measures)

    def find_deferred_indices(rows: pa.RecordBatch) -> list[int]:
        return [
            property_names.index(name)
            for name in vectors
            if not rows[name][-1].is_valid
        ]

    def count_fragment_values(rows: pa.RecordBatch) -> tuple[int]:
        return (
            count_values(rows.select(property_names).columns)
            + len(find_deferred_indices(rows)),
        )

    properties = _features(repartition_by_tile(crowded), measures, "_fragment").drop(
        "ring"
    )
    value_counts = map_fragments(properties, "values bigint", count_fragment_values)
    offset_col = F.sum("values").over(
        Window.partitionBy(*TILE_KEY).orderBy("_fragment")
    ) - F.col("values")
    cells_with_offsets = crowded.join(
        materialize(value_counts.select(*FRAGMENT_KEY, offset_col.alias("_listed"))),
        FRAGMENT_KEY,
    )

    def render(rows: pa.RecordBatch) -> bytes:
        value_offset = rows["_listed"][0].as_py()
        row_offsets = np.array([0, len(rows)])
        (encoded,), _ = encode_features(
            row_offsets,
            rows["ring"],
            rows.select(property_names).columns,
            value_offset,
            find_deferred_indices(rows),
        )
        return encoded.as_py()

    header = encode_layer_header(layer, property_names, EXTENT)
    rendered_df = render_fragments(
        _features(
            repartition_by_tile(cells_with_offsets), measures, "_fragment", "_listed"
        ),
        render,
        level,
    )
    return Fragments(
        rendered_df, lambda size: (encode_tile_header(len(header) + size) + header, b"")
    )


def _property_names(measures: Sequence[str]) -> list[str]:
    return ["x", "y", "area", *measures, "id", "geojson"]


def _features(
    partitioned_df: DataFrame, measures: Sequence[str], *keep: str
) -> DataFrame:
    return with_geojson_geometry(
        clip_to_tile(sort_within_tiles(partitioned_df))
    ).select(
        "ring",
        *TILE_KEY,
        F.expr("cell_size * cell_size AS area"),
        *(
            _to_mvt_value(field).alias(field.name)
            for field in partitioned_df.select(*measures).schema
        ),
        feature_id().alias("id"),
        "geojson",
        *keep,
    )


def _to_mvt_value(field: StructField) -> Column:
    """Cast a column to a supported MVT value type. Arrays, maps and structs are serialised as JSON."""
    column = F.col(field.name)
    if isinstance(field.dataType, IntegralType):
        return column.cast("long")
    if isinstance(field.dataType, NumericType):
        return column.cast("double")
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return as_json(column)
    return column if isinstance(field.dataType, BooleanType) else column.cast("string")


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], property_names: list[str], chunk_bytes: int
) -> Iterator[TileChunk]:
    """Encode sorted rows. Thousands of small tiles are encoded in one call, while a large tile is split into chunks.

    Chunk boundaries depend only on the tile's own rows, so the output is independent of batch boundaries.
    """
    rows, previous_key, value_offset = None, None, 0
    for batch in chain(batches, [None]):
        if batch is not None:
            rows = batch if rows is None else pa.concat_batches([rows, batch])
        while rows and (
            runs := _completed_runs(rows, chunk_bytes, more_to_come=batch is not None)
        ):
            completed_rows = rows[: runs[-1][2]]
            rows = rows[runs[-1][2] :]
            row_offsets = np.array([0, *(end for _, _, end in runs)])
            is_same_tile = runs[0][0] == previous_key
            encoded, value_offset = encode_features(
                row_offsets,
                completed_rows["ring"],
                completed_rows.select(property_names).columns,
                value_offset * is_same_tile,
            )
            previous_key = runs[-1][0]
            yield from (
                (tile_key, end - start, data.as_py())
                for (tile_key, start, end), data in zip(runs, encoded)
            )


def _completed_runs(
    rows: pa.RecordBatch, chunk_bytes: int, more_to_come: bool
) -> list[tuple]:
    """Return the `key_runs` up to the end of the first full chunk, or else those that no later batch can extend."""
    string_cols = (
        column
        for column in rows.columns
        if column.type in (pa.string(), pa.large_string())
    )
    byte_offsets = offsets_of(
        sum(pc.binary_length(column).fill_null(0).to_numpy() for column in string_cols)
    )
    runs = key_runs(rows)
    for index, (tile_key, start, end) in enumerate(runs):
        if byte_offsets[end] - byte_offsets[start] >= chunk_bytes:
            return [
                *runs[:index],
                (
                    tile_key,
                    start,
                    int(
                        np.searchsorted(byte_offsets, byte_offsets[start] + chunk_bytes)
                    ),
                ),
            ]
    return runs[:-1] if more_to_come else runs
