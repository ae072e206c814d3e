"""Jenks natural breaks: legend classes that minimise the within-class sum of squared deviations.

Spark aggregates each zoom level's values into bins, and Fisher's dynamic programming algorithm finds the optimal
split between bins. Let W be the within-bin sum of squares and C the cost of that split with every value replaced by
its bin mean. The split then costs C + W, and by the triangle inequality no split costs less than
(sqrt(C) - sqrt(W))^2. Bins with a large sum of squares are subdivided until the two bounds are close, so every
result is guaranteed to be within the tolerance. Only bin summaries are collected to the driver; their number depends
on the tolerance, not on the row count.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.workspace import materialize

_NEW_BINS_PER_PASS = 400


def jenks_natural_breaks(
    levels: DataFrame, measure: str, classes: int = 5, tolerance: float = 0.05
) -> DataFrame:
    """Return the ``low``, ``high`` and ``mean`` value and the number of ``cells`` per ``z`` and ``class_no``.

    A zoom level with fewer distinct values than ``classes`` gets one class per distinct value.
    """
    if classes < 1 or tolerance <= 0:
        raise ValueError("the number of classes and the tolerance must be positive")
    values_df = materialize(
        levels.select("z", F.col(measure).cast("double").alias("value")).dropna()
    )
    class_edges: dict[int, np.ndarray] = {}
    binned_df = values_df.withColumn("bin", F.lit(0))
    while True:
        bin_edges = {}
        for zoom, bins in (
            _summarise_bins(binned_df)
            .toArrow()
            .to_pandas()
            .sort_values("low")
            .groupby("z")
        ):
            class_starts, converged = _best_split(bins, classes, tolerance)
            if converged:
                class_edges[zoom] = bins["low"].to_numpy()[class_starts]
            else:
                bin_edges[zoom] = _refine_bin_edges(bins)
        if not bin_edges:
            break
        binned_df = _with_bins(
            values_df.where(F.col("z").isin(list(bin_edges))), bin_edges
        )
    class_stats = _summarise_bins(_with_bins(values_df, class_edges))
    return class_stats.select(
        "z", F.col("bin").alias("class_no"), "low", "high", "mean", "cells"
    )


def _summarise_bins(binned_df: DataFrame) -> DataFrame:
    return binned_df.groupBy("z", "bin").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.avg("value").alias("mean"),
        F.count("*").alias("cells"),
        F.expr("if(min(value) < max(value), var_pop(value) * count(*), 0D) AS spread"),
    )


def _with_bins(df: DataFrame, edges_by_zoom: Mapping[int, np.ndarray]) -> DataFrame:
    """Add ``bin``, the number of the zoom level's bin edges that are less than or equal to the value."""
    edges_by_zoom = dict(edges_by_zoom)

    @F.arrow_udf("int")
    def assign_bins(zooms: pa.Array, values: pa.Array) -> pa.Array:
        zooms = zooms.to_numpy()
        values = values.to_numpy()
        bins = np.zeros(len(zooms), np.int32)
        for zoom, zoom_edges in edges_by_zoom.items():
            mask = zooms == zoom
            bins[mask] = np.searchsorted(zoom_edges, values[mask], side="right")
        return pa.array(bins)

    return df.withColumn("bin", assign_bins("z", "value"))


def _refine_bin_edges(bins: pd.DataFrame) -> np.ndarray:
    """Subdivide each bin in proportion to the cube root of its sum of squares, which minimises the residual."""
    weights = np.where(
        bins["low"] < bins["high"],
        np.cbrt(bins["spread"].clip(np.finfo(float).tiny)),
        0,
    )
    sub_bin_counts = 1 + (_NEW_BINS_PER_PASS * weights / weights.sum()).astype(int)
    sub_bin_counts[np.argsort(-weights)[: _NEW_BINS_PER_PASS // 10]] += 1
    edges = [
        np.linspace(low, high, count + 1)[:-1]
        for low, high, count in zip(bins["low"], bins["high"], sub_bin_counts)
    ]
    return np.unique(
        np.concatenate([*edges, bins["high"].to_numpy()[[weights.argmax()]]])
    )


def _best_split(
    bins: pd.DataFrame, classes: int, tolerance: float
) -> tuple[list[int], bool]:
    """Return the index of each class's first bin, and whether the split is guaranteed to be within the tolerance."""
    means = bins["mean"].to_numpy()
    counts = bins["cells"].to_numpy()
    within_bin_cost = bins["spread"].sum()
    if len(bins) <= classes:
        return list(range(len(bins))), (bins["low"] == bins["high"]).all()
    # cost[k, end] is the minimum cost of k classes over the bins before `end`; the last class starts at start[k, end].
    cost = np.full((classes + 1, len(bins) + 1), np.inf)
    cost[0, 0] = 0
    start = np.zeros(cost.shape, int)
    for end in range(1, len(bins) + 1):
        weight = counts[:end][::-1]
        offset = means[:end][::-1] - means[end - 1]
        last_class_cost = np.cumsum(weight * offset**2) - np.cumsum(
            weight * offset
        ) ** 2 / np.cumsum(weight)
        candidates = cost[:-1, :end] + last_class_cost[::-1].clip(0)
        cost[1:, end], start[1:, end] = candidates.min(axis=1), candidates.argmin(
            axis=1
        )
    class_starts = [len(bins)]
    for k in range(classes, 0, -1):
        class_starts.insert(0, start[k, class_starts[0]])
    between_bin_cost = cost[-1, -1]
    lower_bound = max(math.sqrt(between_bin_cost) - math.sqrt(within_bin_cost), 0) ** 2
    return (
        class_starts[:-1],
        between_bin_cost + within_bin_cost <= (1 + tolerance) * lower_bound,
    )
