"""Chunked tile encoding, so that a task never holds all features of an oversized tile in memory."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.grid import TILE_KEY
from quadrille.operators.fragments import Fragments, TileChunk, key_runs
from quadrille.operators.payloads import BATCH_BYTES, map_batches

_GZIP_WBITS = 31


@dataclass(frozen=True)
class TileStream:
    """A lazily encoded stream of tile chunks.

    ``rows`` is sorted by tile within partitions, and ``encode`` converts a partition's batches into chunks.
    ``crowded`` holds additional, oversized tiles whose rendering is split across multiple tasks.
    """

    rows: DataFrame
    encode: Callable[[Iterator[pa.RecordBatch]], Iterator[TileChunk]]
    crowded: Fragments | None = None

    @classmethod
    def of(cls, tiles: DataFrame) -> TileStream:
        """Create a stream from already encoded tiles, one per row."""

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[TileChunk]:
            for batch in batches:
                yield from (
                    (address, 0, batch["tile"][start].as_py())
                    for address, start, _ in key_runs(batch)
                )

        return cls(tiles.select(*TILE_KEY, F.col("tile").cast("binary")), encode)

    def map(
        self,
        schema: str,
        consume: Callable[[Iterator[TileChunk]], Iterable[list]],
        gzip_level: int | None = None,
    ) -> DataFrame:
        """Apply ``consume`` to each partition's tile chunks using `map_batches`.

        If ``gzip_level`` is set, the chunks of each tile form a gzip stream.
        """
        encode = self.encode

        def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[TileChunk]:
            return (
                encode(batches)
                if gzip_level is None
                else _gzip_pieces(encode(batches), gzip_level)
            )

        results = map_batches(
            self.rows, schema, lambda batches: consume(iter_chunks(batches))
        )
        if self.crowded is None:
            return results
        joiner = self.crowded.joiner(gzipped=gzip_level is not None)
        return map_batches(
            self.crowded.by_tile(), schema, lambda batches: consume(joiner(batches))
        ).union(results)

    def whole(self, gzip_level: int | None = None) -> DataFrame:
        """Assemble one row per tile with ``z``, ``x``, ``y``, ``features`` and ``tile``.

        With gzip enabled, a complete tile is held in memory only in compressed form.
        """
        return self.map(
            "z int, x long, y long, features long, tile binary",
            _assemble_tiles,
            gzip_level,
        )


def _gzip_pieces(pieces: Iterator[TileChunk], level: int) -> Iterator[TileChunk]:
    for address, tile_chunks in groupby(pieces, itemgetter(0)):
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        yield from (
            (address, count, compressor.compress(data))
            for _, count, data in tile_chunks
        )
        yield address, 0, compressor.flush()


def _assemble_tiles(pieces: Iterator[TileChunk]) -> Iterator[list]:
    tiles, buffered_bytes = [], 0
    for address, tile_chunks in groupby(pieces, itemgetter(0)):
        _, counts, parts = zip(*tile_chunks)
        tiles.append((*address, sum(counts), b"".join(parts)))
        buffered_bytes += len(tiles[-1][-1])
        if buffered_bytes > BATCH_BYTES:
            yield list(zip(*tiles))
            tiles, buffered_bytes = [], 0
    if tiles:
        yield list(zip(*tiles))
