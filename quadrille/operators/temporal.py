"""Per-cell time series for time-varying measures."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.grid import LEVEL_CELL_KEY
from quadrille.operators.fragments import key_runs
from quadrille.operators.joins import join_levels
from quadrille.operators.payloads import map_batches
from quadrille.workspace import (
    materialize,
    repartition_if_large,
    estimate_sort_partitions,
)


class ChunkedVectors(NamedTuple):
    """Time vectors with oversized series split into chunks.

    ``cells`` matches the output of `build_time_vectors`, except that vectors too long for one row are null.

    ``ranges`` holds the chunks of those vectors, or is None if there are none. Each row has the cell's ``z``, ``i``
    and ``j``, a ``range_no`` that increases with time, ``is_first`` and ``is_last`` flags for the cell's first and
    last chunk, and a slice of each vector.
    """

    cells: DataFrame
    ranges: DataFrame | None


def build_time_vectors(
    temporal: DataFrame,
    static: DataFrame,
    time_col: str,
    measures: Sequence[str],
    keep_static_only: bool = True,
) -> DataFrame:
    """Join two pyramids into one row per cell with static measures, ascending times and an aligned vector per measure.

    ``temporal`` is a pyramid grouped by the time column, so vectors have one element per distinct time regardless of
    the number of readings. Nulls are preserved in position. Cells without readings get empty vectors, or are dropped
    if ``keep_static_only`` is false. This suits daily or hourly data; for raw timestamps use
    `build_chunked_time_vectors`.
    """
    vector_cols = [time_col, *measures]
    return _join_static_measures(
        _collect_time_series(temporal, vector_cols),
        static,
        vector_cols,
        keep_static_only,
    )


def build_chunked_time_vectors(
    temporal: DataFrame,
    static: DataFrame,
    time_col: str,
    measures: Sequence[str],
    longest: int,
    keep_static_only: bool = True,
) -> ChunkedVectors:
    """Build vectors like `build_time_vectors`, splitting long series into chunks of at most ``longest`` elements.

    ``temporal`` is scanned several times, so it should be materialized.
    """
    vector_cols = [time_col, *measures]
    timestamp = F.col(time_col)
    earliest = F.when(F.count(timestamp) == F.count("*"), F.min(timestamp))
    series_stats = temporal.groupBy(*LEVEL_CELL_KEY, "cell_size").agg(
        F.count("*").alias("_times"),
        earliest.alias("_earliest"),
        F.max(timestamp).alias("_latest"),
    )
    oversized = materialize(series_stats.filter(F.col("_times") > longest))
    if oversized.isEmpty():
        return ChunkedVectors(
            build_time_vectors(temporal, static, time_col, measures, keep_static_only),
            None,
        )

    short_series = _collect_time_series(
        temporal.join(oversized, LEVEL_CELL_KEY, "left_anti"), vector_cols
    )
    placeholders = oversized.select(
        *LEVEL_CELL_KEY, "cell_size", F.lit(True).alias("_has_readings")
    )
    series = short_series.unionByName(placeholders, allowMissingColumns=True)
    flags = {
        "is_first": timestamp.eqNullSafe(F.col("_earliest")),
        "is_last": timestamp.eqNullSafe(F.col("_latest")),
    }
    readings = (
        temporal.join(oversized, LEVEL_CELL_KEY)
        .withColumns(flags)
        .select(*LEVEL_CELL_KEY, *flags, *vector_cols)
    )
    return ChunkedVectors(
        _join_static_measures(series, static, vector_cols, keep_static_only),
        _chunk_by_time_range(readings, vector_cols, longest),
    )


def _collect_time_series(temporal: DataFrame, vectors: Sequence[str]) -> DataFrame:
    sorted_readings = F.sort_array(F.collect_list(F.struct(*vectors))).alias("_steps")
    grouped = repartition_if_large(temporal, *LEVEL_CELL_KEY).groupBy(
        *LEVEL_CELL_KEY, "cell_size"
    )
    return grouped.agg(sorted_readings, F.lit(True).alias("_has_readings"))


def _join_static_measures(
    series: DataFrame, static: DataFrame, vectors: Sequence[str], keep_static_only: bool
) -> DataFrame:
    cells = join_levels(series, static, "full" if keep_static_only else "left")
    vector_exprs = (
        F.when(F.col("_has_readings"), F.col("_steps")[v]).otherwise(F.array()).alias(v)
        for v in vectors
    )
    return cells.select(*static.columns, *vector_exprs)


def _chunk_by_time_range(
    readings: DataFrame, vectors: Sequence[str], longest: int
) -> DataFrame:
    """Split each cell's time-ordered readings into arrays of at most ``longest`` elements.

    Range partitioning balances rows across tasks even when the timestamps are skewed.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            starts = [
                pos
                for _, start, end in key_runs(batch, LEVEL_CELL_KEY)
                for pos in range(start, end, longest)
            ]
            offsets = np.array([*starts, len(batch)], np.int32)
            arrays = [
                pa.ListArray.from_arrays(offsets, batch[name]) for name in vectors
            ]
            is_last = batch["is_last"].take(offsets[1:] - 1)
            yield [
                *batch.select([*LEVEL_CELL_KEY, "is_first"]).take(starts),
                is_last,
                *arrays,
            ]

    sort_cols = [*LEVEL_CELL_KEY, vectors[0]]
    num_partitions = estimate_sort_partitions(readings)
    partitioned = (
        readings.repartitionByRange(num_partitions, *sort_cols)
        if num_partitions
        else readings.repartitionByRange(*sort_cols)
    )
    schema = readings.withColumns({name: F.array(name) for name in vectors}).schema
    chunks = map_batches(
        partitioned.sortWithinPartitions(*sort_cols), schema, chunk_batches
    )
    return chunks.withColumn("range_no", F.monotonically_increasing_id())
