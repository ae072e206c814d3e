"""Deterministic k-means whose result does not depend on partitioning.

MLlib samples its initial centroids per partition, so repartitioning the same table can change the clusters and
recolour a published map. This implementation initializes Lloyd's algorithm from equal-count buckets in a given sort
order. Each iteration is one scan with map-side aggregation, and never increases the total squared distance.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.functions.formula import double, add_codegen_barrier
from quadrille.operators.quantiles import assign_equal_count_buckets

Centroids = Mapping[int, Sequence[float]]


def kmeans(
    points: DataFrame,
    features: Sequence[str],
    n_clusters: int,
    seed_order: Sequence[str],
    tolerance: float = 0.01,
) -> DataFrame:
    """Add a 1-based cluster ID column, ``group_no``. Features must be non-null.

    Iteration stops when at most a ``tolerance`` fraction of rows is closer to another cluster's mean than to its own.
    """
    initial = assign_equal_count_buckets(
        points, seed_order, n_clusters
    ).withColumnRenamed("quantile", "group_no")
    centroids, _ = _compute_centroids(initial, features)
    means, _ = _compute_centroids(
        _with_nearest_centroid(points, features, centroids), features
    )
    while True:
        assigned = _with_nearest_centroid(
            _with_nearest_centroid(points, features, centroids, "earlier_no"),
            features,
            means,
        )
        next_means, reassigned_fraction = _compute_centroids(
            assigned, features, "earlier_no"
        )
        if reassigned_fraction <= tolerance:
            return _with_nearest_centroid(points, features, centroids)
        centroids, means = means, next_means


def summarise_clusters(assigned: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the row count (``members``) and feature means for each ``group_no``."""
    return assigned.groupBy("group_no").agg(
        F.count("*").alias("members"), *(F.avg(f).alias(f) for f in features)
    )


def _compute_centroids(
    assigned: DataFrame, features: Sequence[str], previous_col: str = "group_no"
) -> tuple[Centroids, float]:
    """Return each cluster's centroid and the fraction of rows whose cluster differs from ``previous_col``."""
    mean = F.expr(f"array({', '.join(f'avg({name})' for name in features)}) AS mean")
    counts = [
        F.count("*").alias("members"),
        F.expr(f"count_if(group_no != {previous_col}) AS moved"),
    ]
    clusters = assigned.groupBy("group_no").agg(mean, *counts).collect()
    reassigned_fraction = sum(cluster.moved for cluster in clusters) / max(
        sum(cluster.members for cluster in clusters), 1
    )
    return {cluster.group_no: cluster.mean for cluster in clusters}, reassigned_fraction


def _with_nearest_centroid(
    points: DataFrame,
    features: Sequence[str],
    centroids: Centroids,
    output_col: str = "group_no",
) -> DataFrame:
    """Assign each row x to the nearest centroid c by minimizing |c|^2 / 2 - dot(c, x). Ties go to the lowest ID."""
    scores = []
    for cluster_id, centroid in centroids.items():
        dot_product = " + ".join(
            f"{double(c)} * coalesce({feature}, 0D)"
            for c, feature in zip(centroid, features)
        )
        scores.append(
            f"struct({double(sum(c * c for c in centroid) / 2)} - ({dot_product}) AS score, {cluster_id} AS number)"
        )
    nearest_expr = f"array_min(array({', '.join(scores)})).number" if scores else "1"
    return add_codegen_barrier(points.withColumn(output_col, F.expr(nearest_expr)))
