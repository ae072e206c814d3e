"""Directory trees of ``z/x/y.json`` or ``z/x/y.pbf`` files, written, listed and read on the executors."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.files import Folder, qualify_path
from quadrille.operators.fragments import TileChunk
from quadrille.operators.payloads import bounded_batches, flat_map_rows
from quadrille.operators.tile_stream import TileStream
from quadrille.workspace import spread

_TILE_NAME_PATTERN = re.compile(r"([0-9]+)\.(json|pbf)")

# Splits a file's stream of blocks into independently decodable parts.
TileSplitter = Callable[[Iterator[bytes]], Iterator[bytes]]


class _TreeRootCache(dict):
    """A per-task cache of `Folder` objects, keyed by tree root."""

    def __missing__(self, root: str) -> Folder:
        return self.setdefault(root, Folder(root, drafts_outside=True))


def write_tile_tree(tiles: TileStream | DataFrame, root: str, tile_format: str) -> None:
    """Write one uncompressed file per tile, streaming it in chunks. Task retries are idempotent."""
    stream = tiles if isinstance(tiles, TileStream) else TileStream.of(tiles)
    folders, root = _TreeRootCache(), qualify_path(stream.rows.sparkSession, root)

    def write_chunks(chunks: Iterator[TileChunk]) -> list:
        for (z, x, y), tile_chunks in groupby(chunks, itemgetter(0)):
            folders[root].write(
                f"{z}/{x}/{y}.{tile_format}", (data for _, _, data in tile_chunks)
            )
        return []

    with bounded_batches(stream.rows.sparkSession):
        stream.map("path string", write_chunks).write.format("noop").mode(
            "append"
        ).save()


def write_files(files: DataFrame) -> None:
    """Write each row's ``tile`` to ``path`` under the fully qualified ``root``. Task retries are idempotent."""
    folders = _TreeRootCache()

    def write_file(root: str, path: str, content: bytes) -> tuple:
        folders[root].write(path, content)
        return ()

    written = flat_map_rows(
        files,
        write_file,
        ["root", "path", F.col("tile").cast("binary")],
        "path string",
        [],
    )
    written.write.format("noop").mode("append").save()


def read_tile_tree(
    spark: SparkSession, root: str, splitter: TileSplitter | None = None
) -> DataFrame:
    """Read ``z``, ``x``, ``y``, ``path`` and ``tile`` bytes for each tile, or each part if ``splitter`` is given."""
    tree = spark.range(1, numPartitions=1).select(
        F.lit(qualify_path(spark, root)).alias("root")
    )
    return read_tile_trees(tree, splitter).drop("root")


def read_tile_trees(
    trees: DataFrame, splitter: TileSplitter | None = None
) -> DataFrame:
    """Read the tile tree at each row's fully qualified ``root``, as in `read_tile_tree`.

    Spark's file sources would hold the entire file listing on the driver. Instead, each task lists and reads a
    subset of the tile columns.
    """
    folders = _TreeRootCache()

    def list_columns(root: str) -> Iterator[tuple]:
        for z in filter(str.isdecimal, folders[root].names()):
            yield from (
                (int(z), int(x)) for x in folders[root].names(z) if x.isdecimal()
            )

    def read_column(root: str, z: int, x: int) -> Iterator[tuple]:
        for match in filter(
            None, map(_TILE_NAME_PATTERN.fullmatch, folders[root].names(f"{z}/{x}"))
        ):
            path = f"{z}/{x}/{match[0]}"
            for content in (
                splitter(folders[root].blocks(path))
                if splitter
                else [folders[root].read(path)]
            ):
                yield int(match[1]), path, content

    columns = spread(
        flat_map_rows(trees, list_columns, ["root"], "z int, x long", trees.columns),
        "root",
        "z",
        "x",
    )
    return flat_map_rows(
        columns,
        read_column,
        ["root", "z", "x"],
        "y long, path string, tile binary",
        columns.columns,
    )
