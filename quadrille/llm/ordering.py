"""Global row numbering without a single-partition sort."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.workspace import materialize

# Number of low bits of monotonically_increasing_id that hold the row index within a partition.
_ROW_BITS = 33


def constants(values: Iterable[int]) -> Column:
    """Build an integer array column that the optimizer constant-folds into one literal, regardless of length."""
    return F.from_json(F.lit(json.dumps(list(map(int, values)))), "array<bigint>")


def bisect_right(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements of ``sorted_values`` that are less than or equal to ``value``, using binary search."""
    lookup = constants(sorted_values)
    steps = F.array(
        *(F.lit(1 << bit) for bit in range(len(sorted_values).bit_length(), -1, -1))
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: F.when(
            F.get(lookup, low + step - 1) <= value, low + step
        ).otherwise(low),
    )


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a gapless, zero-based global row number in ``order_by`` order. Tied rows get consecutive numbers.

    Each range partition is sorted and numbered independently, then offset by the row count of the preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered_df = materialize(
        sorted_df.withColumn(rank_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(rank_col, _ROW_BITS).cast("int")
    row_counts = dict(numbered_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(n, 0) for n in range(max(row_counts, default=0))), initial=0
    )
    return numbered_df.withColumn(
        rank_col, constants(offsets)[partition_id] + F.col(rank_col) % (1 << _ROW_BITS)
    )
