"""Python transforms for rows that each hold a whole tile: compression and Arrow helpers shared with file I/O."""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

GZIP_MAGIC = b"\x1f\x8b"

# Size in bytes of the batches Python sends to an executor. `bound_batches` applies it to input batches too.
BATCH_BYTES = 3 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> bool:
    """Limit Arrow batches sent to Python to `BATCH_BYTES`. If a limit is already set, keep it and return False.

    Default batches are tens of megabytes, and the executor and the Python worker each hold several copies off-heap.
    """
    if was_unset := spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    return was_unset


@contextmanager
def bounded_batches(spark: SparkSession) -> Iterator[None]:
    """Apply `bound_batches` within the context and restore the session config on exit."""
    was_unset = bound_batches(spark)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(BATCH_SETTING)


def map_batches(
    df: DataFrame,
    schema: StructType | str,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns, casting them to ``schema``."""
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)

    def to_arrow_array(values: pa.Array | Sequence, dtype: pa.DataType) -> pa.Array:
        if isinstance(values, pa.Array):
            return values.cast(options=pc.CastOptions(dtype, allow_invalid_utf8=True))
        return pa.array(values, dtype)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.record_batch(
                [
                    to_arrow_array(*pair)
                    for pair in zip(columns, arrow_schema.types, strict=True)
                ],
                schema=arrow_schema,
            )

    return df.mapInArrow(process_batches, spark_schema)


def find_key_run_starts(keys: pa.RecordBatch) -> np.ndarray:
    """Return the start index of each run of equal keys. Keys may be of any type and may be null."""
    run_ends = [pc.run_end_encode(column).run_ends.to_numpy() for column in keys]
    return np.unique(np.concatenate([[0], *run_ends]))[:-1]


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str | Column],
    results: str,
    keep: Sequence[str],
) -> DataFrame:
    """Call ``func`` on each row and emit the ``keep`` and ``results`` (DDL) columns for every tuple it yields.

    A UDF's output batch has as many rows as its input batch. This splits output batches by byte size instead, so
    payloads that grow a hundredfold do not exhaust a worker's memory.
    """
    schema = StructType(
        df.select(*keep).schema.fields + StructType.fromDDL(results).fields
    )
    num_keep_cols = len(keep)

    def build_output_columns(
        batch: pa.RecordBatch, source_indices: list[int], rows: list[tuple]
    ) -> list:
        return [
            *(column.take(source_indices) for column in batch.columns[:num_keep_cols]),
            *zip(*rows),
        ]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            source_indices, rows, buffered_bytes = [], [], 0
            for source_index, values in enumerate(zip(*batch.columns[num_keep_cols:])):
                for row in func(*(value.as_py() for value in values)):
                    source_indices.append(source_index)
                    rows.append(row)
                    buffered_bytes += 256 + (
                        len(row[-1]) if isinstance(row[-1], bytes) else 0
                    )
                    if buffered_bytes > BATCH_BYTES:
                        yield build_output_columns(batch, source_indices, rows)
                        source_indices, rows, buffered_bytes = [], [], 0
            if rows:
                yield build_output_columns(batch, source_indices, rows)

    input_exprs = [
        (F.col(c) if isinstance(c, str) else c).alias(f"_argument_{i}")
        for i, c in enumerate(input_cols)
    ]
    return map_batches(df.select(*keep, *input_exprs), schema, process_batches)


def compress_payload(content: bytes, level: int = 9) -> bytes:
    """Gzip ``content`` without a timestamp so that the output is deterministic."""
    return gzip.compress(content, level, mtime=0)


def decompress_payload(payload: bytes | None) -> tuple[str, bytes | None]:
    """Return a payload's status ('missing', 'broken', 'gzip' or 'plain') and content (None if missing or broken)."""
    if payload is None:
        return "missing", None
    if not payload.startswith(GZIP_MAGIC):
        return "plain", payload
    try:
        return "gzip", gzip.decompress(payload)
    except (OSError, EOFError, zlib.error):
        return "broken", None


def compress_tiles(tiles: DataFrame, column: str = "tile", level: int = 9) -> DataFrame:
    """Gzip a string or binary column, preserving nulls."""

    def compress(content: bytes | None) -> list[tuple]:
        return [(None if content is None else compress_payload(content, level),)]

    other_cols = [name for name in tiles.columns if name != column]
    return flat_map_rows(
        tiles, compress, [F.col(column).cast("binary")], f"{column} binary", other_cols
    )


def decompress_tiles(tiles: DataFrame, column: str = "tile_data") -> DataFrame:
    """Replace a payload column with the ``status`` and ``content`` returned by `decompress_payload`."""
    other_cols = [name for name in tiles.columns if name != column]
    return flat_map_rows(
        tiles,
        lambda data: [decompress_payload(data)],
        [column],
        "status string, content binary",
        other_cols,
    )
