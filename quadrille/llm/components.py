"""Connected components of an edge list, computed by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.llm.arrays import union_clusters
from quadrille.operators.payloads import map_batches
from quadrille.workspace import materialize

# Re-rank the vertices after this many passes, because a chain sorted by rank only shrinks at its end.
_PASSES_PER_RANKING = 3


def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each vertex in ``column`` with its root, leaving vertices missing from ``roots`` unchanged."""
    lookup = roots.select(
        F.col("vertex").alias(column), F.col("root").alias("replacement")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("replacement", column))
        .drop("replacement")
    )


def compose_roots(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose the vertex-to-root mappings of two contractions, where ``second`` was applied after ``first``."""
    return second.join(first, "vertex", "anti").unionByName(
        relabel(first, "root", second)
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Reduce each batch of edges to a spanning forest of stars, each centered on its component's smallest vertex."""
    for batch in batches:
        vertices, endpoints = np.unique(
            [batch["a"].to_numpy(), batch["b"].to_numpy()], return_inverse=True
        )
        roots = np.arange(len(vertices))
        union_clusters(roots, *endpoints.reshape(2, -1))
        is_leaf = vertices[roots] != vertices
        yield [vertices[roots[is_leaf]], vertices[is_leaf]]


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``vertex`` to the ``root`` of its component, given edges between integer vertices ``a`` and ``b``.

    Vertices missing from the result are their own root. Each pass first contracts every bounded batch of edges into
    stars, without a shuffle. It then merges each vertex into the lowest-ranked of itself and its neighbors, and drops
    self-loops. Stars collapse in one pass, and chains that span batches take a number of passes logarithmic in their
    length. No data is collected to the driver.
    """
    remaining = materialize(input_edges.select("a", "b"))
    contractions = []
    while not (
        edges := materialize(
            map_batches(remaining, "a bigint, b bigint", _contract_to_stars)
        )
    ).isEmpty():
        rank_seed = len(contractions) // _PASSES_PER_RANKING
        a_rank, b_rank, root_rank = (
            F.xxhash64(name, F.lit(rank_seed)) if rank_seed else F.col(name)
            for name in ("a", "b", "root")
        )
        higher, lower = (
            F.when(a_rank > b_rank, F.col(first)).otherwise(F.col(second))
            for first, second in ("ab", "ba")
        )
        directed_edges = edges.select(higher.alias("vertex"), lower.alias("root"))
        contraction = materialize(
            directed_edges.groupBy("vertex").agg(
                F.min_by("root", root_rank).alias("root")
            )
        )
        remaining = relabel(relabel(edges, "a", contraction), "b", contraction).filter(
            F.col("a") != F.col("b")
        )
        contractions.append(contraction)
    roots = contractions.pop() if contractions else edges.toDF("vertex", "root")
    for earlier in reversed(contractions):
        roots = materialize(compose_roots(earlier, roots))
    return roots
