"""Render time vectors that are too long for one task as tile fragments, one per range.

A cell with long vectors is the last cell of its fragment, and its ranges are appended after it. In GeoJSON they
complete the cell's feature. In a vector tile they are the next string values in the layer's value table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.formats.deflate import DeflatedChunk
from quadrille.formats.mvt import encode_string_value_header
from quadrille.grid import CELL_KEY, LEVEL_CELL_KEY
from quadrille.operators.fragments import DEFLATED_SCHEMA, FRAGMENT_KEY, Fragments
from quadrille.operators.geojson import as_json, json_member_prefixes
from quadrille.operators.payloads import flat_map_rows
from quadrille.workspace import materialize


def as_members(ranges: DataFrame, vectors: Sequence[str], level: int) -> DataFrame:
    """Render `build_chunked_time_vectors` ranges as a GeoJSON feature's last properties and closing braces."""
    return _render_vector_ranges(
        ranges, vectors, level, json_member_prefixes(vectors), "}}"
    )


def as_values(ranges: DataFrame, vectors: Sequence[str], level: int) -> DataFrame:
    """Render the ranges as one MVT string value per vector, prefixed with the total length of its ranges."""
    chunks = _render_vector_ranges(ranges, vectors, level, [""] * len(vectors), "")
    lengths = chunks.groupBy(
        *LEVEL_CELL_KEY, F.slice("place", 1, 1).alias("place")
    ).agg(F.sum("size").alias("length"))

    def encode_header(length: int) -> list[tuple]:
        return [DeflatedChunk.of(encode_string_value_header(length), level)]

    return chunks.union(
        flat_map_rows(
            lengths,
            encode_header,
            ["length"],
            DEFLATED_SCHEMA,
            [*LEVEL_CELL_KEY, "place"],
        )
    )


def _render_vector_ranges(
    ranges: DataFrame,
    vectors: Sequence[str],
    level: int,
    prefixes: Sequence[str],
    suffix: str,
) -> DataFrame:
    """Render the ranges as compressed chunks of JSON arrays, with ``place`` as the sort key.

    Each array is preceded by its entry in ``prefixes``, and the last array is followed by ``suffix``.
    """
    json_structs = []
    for name, prefix in zip(vectors, prefixes, strict=True):
        opening = F.when(F.col("is_first"), f"{prefix}[").otherwise(",")
        closing = F.when(
            F.col("is_last"), f"]{suffix}" if name == vectors[-1] else "]"
        ).otherwise("")
        json_structs.append(
            F.struct(
                opening.alias("opening"),
                as_json(F.col(name)).alias("array"),
                closing.alias("closing"),
            )
        )
    exploded_df = ranges.select(
        *LEVEL_CELL_KEY,
        "range_no",
        F.posexplode(F.array(*json_structs)).alias("vector", "text"),
    )

    def compress(opening: bytes, array: bytes, closing: bytes) -> list[tuple]:
        return [DeflatedChunk.of(opening + array[1:-1] + closing, level)]

    binary_cols = [
        F.col(f"text.{part}").cast("binary") for part in ("opening", "array", "closing")
    ]
    keyed_df = exploded_df.withColumn(
        "place", F.array(F.col("vector").cast("bigint"), "range_no")
    )
    return materialize(
        flat_map_rows(
            keyed_df, compress, binary_cols, DEFLATED_SCHEMA, [*LEVEL_CELL_KEY, "place"]
        )
    )


def append_vector_fragments(
    fragments: Fragments, rendered_ranges: DataFrame, cells: DataFrame
) -> Fragments:
    """Append rendered ranges to the fragments of every tile that contains their cell."""
    tile_ranges = rendered_ranges.join(
        cells.select(*FRAGMENT_KEY, *CELL_KEY), LEVEL_CELL_KEY
    )
    fragment_cols = {
        "place": F.array_prepend("place", F.col("_fragment")),
        "features": F.lit(0).cast("bigint"),
    }
    return replace(
        fragments,
        rows=fragments.rows.unionByName(
            tile_ranges.withColumns(fragment_cols).drop("_fragment", *CELL_KEY)
        ),
    )
