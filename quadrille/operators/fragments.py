"""Mitigate data skew by splitting oversized tiles across tasks.

An oversized tile's cells are ordered by position and split into fragments of a few megabytes. Fragments are rendered
and compressed in parallel, and the task that writes the tile only concatenates their bytes. All other tiles are
encoded by the task that writes them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrille.formats.deflate import DeflatedChunk, concat_as_gzip
from quadrille.grid import CELL_KEY, TILE_KEY
from quadrille.operators.payloads import map_batches
from quadrille.workspace import (
    materialize,
    repartition_if_large,
    estimate_sort_partitions,
)

FRAGMENT_KEY = [*TILE_KEY, "_fragment"]
DEFLATED_SCHEMA = "size bigint, checksum bigint, blocks binary"

# Approximate size of an encoded feature without vectors.
FEATURE_BYTES = 320

# A tile is oversized if it would need more than this many fragments.
OVERSIZED_TILE_FRAGMENTS = 4

# ((z, x, y), number of features the chunk adds, bytes). Chunks of the same tile are contiguous.
TileChunk = tuple[tuple[int, int, int], int, bytes]


def split_oversized_tiles(
    tiled_cells: DataFrame, fragment_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the cells of regular tiles and the cells of oversized tiles (None if there are none).

    An optional ``_bytes`` column adds to a cell's estimated size. Cells of oversized tiles gain ``_fragment`` and
    ``_offset``, their estimated byte offset within the tile. The running sum is computed within each grid row and
    over the row totals, so no window partition is longer than a tile's side.
    """
    size = F.lit(FEATURE_BYTES) + (
        F.col("_bytes") if "_bytes" in tiled_cells.columns else 0
    )
    is_home = F.col("is_home") if "is_home" in tiled_cells.columns else F.lit(True)
    row_key = [*TILE_KEY, "i"]
    tile_window = Window.partitionBy(*TILE_KEY)
    sizes = repartition_if_large(
        tiled_cells.select(*row_key, size.alias("size"), is_home.alias("is_home")),
        *row_key,
    )
    row_totals = sizes.groupBy(*row_key).agg(
        F.sum("size").alias("size"), F.max("is_home").alias("is_home")
    )
    is_oversized = (
        F.sum("size").over(tile_window) > OVERSIZED_TILE_FRAGMENTS * fragment_bytes
    ) & F.max("is_home").over(tile_window)
    offset = F.when(
        is_oversized, F.sum("size").over(tile_window.orderBy("i")) - F.col("size")
    )
    row_offsets = materialize(
        repartition_if_large(row_totals, *TILE_KEY)
        .select(*row_key, offset.alias("_offset"))
        .dropna()
    )
    if row_offsets.isEmpty():
        return tiled_cells, None
    oversized_tiles = materialize(row_offsets.select(*TILE_KEY).distinct())
    oversized_cells = repartition_if_large(
        tiled_cells.join(oversized_tiles, TILE_KEY, "left_semi"), *row_key
    )
    row_window = (
        Window.partitionBy(*row_key)
        .orderBy(*_position_columns(tiled_cells))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = oversized_cells.join(row_offsets, row_key).withColumn(
        "_offset", F.col("_offset") + F.sum(size).over(row_window) - size
    )
    with_fragments = with_offsets.withColumn(
        "_fragment", F.expr(f"_offset div {fragment_bytes}")
    )
    return tiled_cells.join(oversized_tiles, TILE_KEY, "left_anti"), materialize(
        with_fragments
    )


def _position_columns(cells: DataFrame) -> list[str]:
    return [*CELL_KEY, *{"srid"} & set(cells.columns)]


def repartition_by_tile(cells: DataFrame) -> DataFrame:
    """Repartition cells by tile, or by fragment if they have a ``_fragment`` column.

    Each task sorts all the cells of its tiles, so the partition count scales with the input. Fragments always get an
    explicit partition count so that they are not coalesced, however small their cells are before rendering.
    """
    num_partitions = estimate_sort_partitions(cells)
    if "_fragment" not in cells.columns:
        return (
            cells.repartition(num_partitions, *TILE_KEY)
            if num_partitions
            else cells.repartition(*TILE_KEY)
        )
    return cells.repartition(
        num_partitions
        or int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *FRAGMENT_KEY,
    )


def sort_within_tiles(cells: DataFrame) -> DataFrame:
    """Sort each partition by tile and cell position, so that the encoded bytes are deterministic."""
    return cells.sortWithinPartitions(*TILE_KEY, *_position_columns(cells))


def key_runs(
    batch: pa.RecordBatch, key_columns: list[str] = TILE_KEY
) -> list[tuple[tuple[int, ...], int, int]]:
    """Return (key, start, exclusive end) for each run of consecutive rows with equal integer key columns."""
    keys = np.column_stack([batch[name].to_numpy() for name in key_columns])
    starts = np.flatnonzero(np.diff(keys, axis=0, prepend=~keys[:1]).any(axis=1))
    return [
        (tuple(key), *span)
        for key, span in zip(
            keys[starts].tolist(), pairwise([*starts.tolist(), len(batch)])
        )
    ]


def map_fragments(
    cells: DataFrame, results: str, func: Callable[[pa.RecordBatch], tuple]
) -> DataFrame:
    """Apply ``func`` to all the cells of each fragment and return one row per fragment, with its key and the output.

    ``cells`` must be sorted by `sort_within_tiles`. ``results`` is the DDL schema of the values ``func`` returns.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        runs = (
            (key, batch[start:end])
            for batch in batches
            for key, start, end in key_runs(batch, FRAGMENT_KEY)
        )
        for key, group in groupby(runs, itemgetter(0)):
            yield [
                [value]
                for value in (
                    *key,
                    *func(pa.concat_batches([rows for _, rows in group])),
                )
            ]

    return map_batches(
        cells,
        f"z int, x bigint, y bigint, _fragment bigint, {results}",
        process_partition,
    )


def render_fragments(
    cells: DataFrame, render: Callable[[pa.RecordBatch], bytes], gzip_level: int
) -> DataFrame:
    """Render and compress each fragment, returning the ``rows`` of `Fragments`."""
    result_schema = f"features bigint, {DEFLATED_SCHEMA}"
    rendered = map_fragments(
        cells,
        result_schema,
        lambda batch: (len(batch), *DeflatedChunk.of(render(batch), gzip_level)),
    )
    return rendered.withColumn("place", F.array("_fragment")).drop("_fragment")


@dataclass(frozen=True)
class Fragments:
    """Tiles stored as separately compressed fragments.

    ``rows`` has the tile key, an array sort key ``place``, ``features`` and the fields of `DeflatedChunk`.
    ``frame`` takes the total size of a tile's fragments and returns its header and footer bytes.
    """

    rows: DataFrame
    frame: Callable[[int], tuple[bytes, bytes]]

    def by_tile(self) -> DataFrame:
        """Partition and sort fragments by tile. Size-only rows sort first, so writing the header needs no look-ahead."""
        size_row = (
            "struct(NULL AS place, features, size, NULL AS checksum, NULL AS blocks)"
        )
        with_size_rows = self.rows.selectExpr(
            *TILE_KEY,
            f"inline(array({size_row}, struct(place, features, size, checksum, blocks)))",
        )
        return (
            with_size_rows.repartition(*TILE_KEY)
            .sortWithinPartitions(*TILE_KEY, "place")
            .drop("place")
        )

    def joiner(
        self, gzipped: bool
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[TileChunk]]:
        """Return a function that assembles a partition of `by_tile` into chunks of plain or gzipped tiles."""
        frame = self.frame

        def assemble_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[TileChunk]:
            rows = (
                tuple(value.as_py() for value in row)
                for batch in batches
                for row in zip(*batch.columns)
            )
            for tile_key, tile_rows in groupby(rows, itemgetter(0, 1, 2)):
                feature_count = size = 0
                while (row := next(tile_rows))[-1] is None:
                    feature_count, size = feature_count + row[3], size + row[4]
                header, footer = (DeflatedChunk.of(data, 1) for data in frame(size))
                chunks = chain(
                    [header],
                    (
                        DeflatedChunk(*fragment[4:])
                        for fragment in chain([row], tile_rows)
                    ),
                    [footer],
                )
                yield tile_key, feature_count, b""
                for data in (
                    concat_as_gzip(chunks)
                    if gzipped
                    else map(DeflatedChunk.inflated, chunks)
                ):
                    yield tile_key, 0, data

        return assemble_tiles
