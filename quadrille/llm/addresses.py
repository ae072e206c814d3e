"""Join annotations to text rows by physical row address, without shuffling the text.

An operator computes its results on narrow rows, then needs the wide rows again to filter, compare or write them.
A regular join would shuffle all the text once those results are too large to broadcast. Instead, each narrow row
carries the address of its wide row in the table's files. The results are stored as annotations in the shared directory,
keyed by address, and a task that scans a block of text reads only that block's annotations. This works the same way
at any scale and is unaffected by key skew.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadrille.files import locate
from quadrille.llm.arrays import (
    lengths_to_offsets,
    owners,
    chunk_ranges,
    ranges,
    run_start_mask,
)
from quadrille.llm.frames import CHUNK_BYTES, iter_chunks, share, sizes
from quadrille.operators.payloads import map_batches
from quadrille.workspace import materialize

# Number of consecutive file rows per block. A task holds one block's annotations in memory at a time.
BLOCK_ROWS = 1 << 14

# Annotations are read one whole row group at a time, so keep row groups small.
_ROW_GROUP_BYTES = 1 << 20

# Number of files whose size and modification time each task checks.
_VERIFIED_FILES_PER_TASK = 1000


def _is_parquet_scan(rows: DataFrame) -> bool:
    """Return whether each row maps deterministically to a distinct row of a Parquet file."""
    plan = rows._jdf.queryExecution().analyzed()
    while (
        plan.nodeName() in ("Project", "Filter", "SubqueryAlias")
        and plan.deterministic()
    ):
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation":
        return False
    try:
        rows.select(rows.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        return False
    files_read = plan.relation().inputFiles()
    distinct_files = rows._jdf.inputFiles()
    return len(files_read) == len(distinct_files)


def addressed(rows: DataFrame) -> DataFrame:
    """Add an ``address`` column that uniquely identifies each row, including duplicates.

    A projection or filter over Parquet files is read in place, and the read fails if a source file has been replaced.
    Any other DataFrame is materialized first, so it is computed only once.
    """
    return (
        _with_file_change_check(_with_address(rows))
        if _is_parquet_scan(rows)
        else _with_address(materialize(rows))
    )


def _with_file_change_check(scan_df: DataFrame) -> DataFrame:
    """Return the same rows, appending tasks to each scan that fail if a file's size or modification time has changed.

    The ``binaryFile`` source provides both sides of the comparison: its metadata comes from the initial file listing,
    while its columns are looked up when the task runs.
    """
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
        for uri in scan_df.inputFiles()
    ]
    if not escaped_paths:
        return scan_df
    reader = scan_df.sparkSession.read.format("binaryFile").options(
        recursiveFileLookup=True, ignoreMissingFiles=False
    )
    is_unchanged = "length = _metadata.file_size AND modificationTime = _metadata.file_modification_time"
    check_df = reader.load(escaped_paths).where(
        f"if({is_unchanged}, false, raise_error(path || ' changed between two scans'))"
    )
    empty_df = check_df.select(
        [F.lit(None).cast(field.dataType) for field in scan_df.schema.toNullable()]
    )
    return scan_df.union(
        empty_df.coalesce(math.ceil(len(escaped_paths) / _VERIFIED_FILES_PER_TASK))
    )


def _with_address(scan_df: DataFrame) -> DataFrame:
    metadata = scan_df.metadataColumn("_metadata")
    row_in_block = metadata["row_index"] % BLOCK_ROWS
    block_id = F.xxhash64(metadata["file_path"], metadata["row_index"] - row_in_block)
    return scan_df.select(
        "*",
        F.struct(block_id.alias("block"), row_in_block.cast("int").alias("row")).alias(
            "address"
        ),
    )


@dataclass(frozen=True)
class BucketedAnnotations:
    """Stored annotations keyed by ``block`` and ``row``, bucketed by block. ``files`` maps each bucket to its files."""

    schema: pa.Schema
    buckets: int
    files: Broadcast

    def beside(
        self, batches: Iterable[pa.RecordBatch], wide_col: str
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.RecordBatch]]:
        """Look up the annotations for batches of `addressed` rows inside a task.

        Yields each chunk of rows, the row index in that chunk of each annotation, and the annotations.
        """
        read_block = lru_cache(1)(self.of_block)
        for chunk in iter_chunks(batches, wide_col):
            block_ids, rows = (field.to_numpy() for field in chunk["address"].flatten())
            for start, stop in pairwise(
                [*np.flatnonzero(run_start_mask(block_ids)), len(chunk)]
            ):
                annotated_rows, annotations = read_block(int(block_ids[start]))
                match_starts, match_ends = (
                    np.searchsorted(annotated_rows, rows[start:stop], side)
                    for side in ("left", "right")
                )
                block_chunk = chunk.slice(start, stop - start).drop_columns("address")
                counts = match_ends - match_starts
                yield block_chunk, owners(lengths_to_offsets(counts)), annotations.take(
                    ranges(match_starts, counts)
                )

    def of_block(self, block_id: int) -> tuple[np.ndarray, pa.RecordBatch]:
        """Read a block's annotations and return their row indices and the annotations, both sorted by row."""
        matches = [pa.RecordBatch.from_pylist([], self.schema)]
        for file_system, path in map(
            locate, self.files.value.get(block_id % self.buckets, [])
        ):
            with pq.ParquetFile(path, filesystem=file_system) as file:
                block_stats = (
                    file.metadata.row_group(i).column(0).statistics
                    for i in range(file.num_row_groups)
                )
                row_groups = [
                    i
                    for i, stats in enumerate(block_stats)
                    if stats is None or stats.min <= block_id <= stats.max
                ]
                for batch in file.iter_batches(
                    row_groups=row_groups, use_threads=False
                ):
                    matches.append(
                        batch.filter(batch["block"].to_numpy() == block_id).cast(
                            self.schema
                        )
                    )
        annotations = pa.concat_batches(matches).sort_by("row")
        return annotations["row"].to_numpy(), annotations.drop_columns(["block", "row"])


def store_annotations(annotations_df: DataFrame) -> BucketedAnnotations:
    """Store a narrow DataFrame with any number of rows per ``address``, using one bucket per shuffle partition."""
    spark = annotations_df.sparkSession
    flat_df = annotations_df.select(
        "address.*", *annotations_df.drop("address").columns
    )
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files_by_bucket = defaultdict(list)
    bucketed_df = flat_df.withColumn("bucket", F.pmod("block", num_buckets))
    sorted_df = bucketed_df.repartition("bucket").sortWithinPartitions(
        "bucket", "block"
    )
    for uri in map(
        unquote,
        materialize(sorted_df, "bucket", row_group_bytes=_ROW_GROUP_BYTES).inputFiles(),
    ):
        files_by_bucket[int(uri.split("/")[-2].removeprefix("bucket="))].append(uri)
    return BucketedAnnotations(
        to_arrow_schema(flat_df.schema.toNullable()),
        num_buckets,
        share(spark, dict(files_by_bucket)),
    )


def join_by_address(
    rows: DataFrame, annotations_df: DataFrame, wide_col: str
) -> DataFrame:
    """Inner join `addressed` rows with annotations on ``address`` and drop it. Only the annotations are shuffled.

    Rows are chunked by the size of ``wide_col`` to bound each task's memory use.
    """
    stored_annotations = store_annotations(annotations_df)

    def join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk, row_indices, annotations in stored_annotations.beside(
            batches, wide_col
        ):
            for start, stop in chunk_ranges(
                lengths_to_offsets(sizes(chunk[wide_col])[row_indices]), CHUNK_BYTES
            ):
                yield [
                    *chunk.take(row_indices[start:stop]).columns,
                    *annotations.slice(start, stop - start).columns,
                ]

    return map_batches(
        rows,
        StructType(
            [*rows.drop("address").schema, *annotations_df.drop("address").schema]
        ),
        join_batches,
    )
