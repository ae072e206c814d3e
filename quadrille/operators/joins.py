"""Join helpers that keep tasks small for large tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.grid import LEVEL_CELL_KEY
from quadrille.workspace import estimate_sort_partitions


def join_aggregated(
    df: DataFrame, aggregated_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a table that was aggregated by the join key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. The join
    would otherwise reuse the aggregate's output partitioning and prevent that, so the aggregate is rebalanced first.
    Spark decides whether to broadcast either side from its own size statistics.
    """
    return df.join(aggregated_df.hint("rebalance"), list(on), how)


def join_levels(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join tables with one row per zoom and cell. Each task sorts both sides, so larger inputs get more partitions."""
    join_keys = [*LEVEL_CELL_KEY, "cell_size"]
    cell_size = F.col("cell_size")
    joined_df = left.join(right, join_keys, how)
    if not (num_partitions := estimate_sort_partitions(joined_df)):
        return joined_df
    # With a floating-point join key, Spark would replace these shuffles with its own and ignore the partition count.
    left, right = (
        df.withColumn("cell_size", cell_size.cast("string")).repartition(
            num_partitions, *join_keys
        )
        for df in (left, right)
    )
    return left.join(right, join_keys, how).withColumn(
        "cell_size", cell_size.cast(joined_df.schema["cell_size"].dataType)
    )
