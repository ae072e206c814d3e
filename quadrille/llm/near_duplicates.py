"""Near-duplicate detection with a chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Documents with identical shingle sets are collapsed into one vertex. Each tree node picks some positions of the MinHash
sketch and partitions its vertices into child nodes by their tokens at those positions. Similar sets tend to land in the
same child, while dissimilar sets are separated. Small nodes are compared exhaustively, first by sketch and then by full
text, and enough independent trees are built to reach the target recall.

Branching cannot split a large cluster of near-duplicates. Members of oversized nodes are therefore first compared with
a few anchors, and each connected component gets one label. A node's size then counts only the members outside its most
common label. Each task holds at most a bounded tile of a node, and the only pairs stored are edges that span clusters.

Pages built from the same template, with similarity just below the threshold, are neither split nor merged under one
label. Members of nodes that are still oversized at the maximum depth are therefore regrouped by their rarest shingles.
This prefix filter (Xiao et al., 2008) is exact and separates all pages with enough unique words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrille.llm.addresses import addressed, join_by_address
from quadrille.llm.arrays import to_list_array
from quadrille.llm.components import compose_roots, connected_components, relabel
from quadrille.llm.frames import (
    AliasedFrame,
    add_computed_columns,
    document_key,
    iter_group_chunks,
)
from quadrille.llm.shingles import (
    SKETCH_TOKENS,
    TOKEN_BYTES,
    verify_candidate_links,
    hash_shingle_sets,
    find_candidate_clusters,
    sketch,
)
from quadrille.operators.joins import join_aggregated
from quadrille.operators.payloads import map_batches
from quadrille.workspace import materialize, scratch_scope

# Sketch tokens hashed per branch, so that a single shuffle descends several tree levels.
_TOKENS_PER_BRANCH = 4

_ANCHORS = 4

# A vertex's load is its shingle count, floored at this value. This bounds both the member count and text size of a tile.
_MIN_LOAD = 4096


@dataclass(frozen=True)
class ChosenPathConfig:
    """Join settings. Sets of ``width``-word shingles match if their Jaccard similarity is at least ``percent`` / 100.

    Nodes with more than ``leaf_size`` members are split, up to ``max_depth`` levels; any that remain oversized are
    joined exactly. ``recall`` is a lower bound on the probability of finding a pair. The worst case is a pair exactly
    at the threshold whose nodes are all split to the maximum depth. Other pairs are far more likely to be found.
    """

    width: int = 5
    percent: int = 80
    recall: float = 0.999
    leaf_size: int = 256
    max_depth: int = 3
    seed: int = 0

    def __post_init__(self):
        sizes = self.width, self.leaf_size, self.max_depth
        if not (50 <= self.percent <= 100 and 0 < self.recall < 1 and min(sizes) > 0):
            raise ValueError(
                f"percent must be 50 to 100, recall between 0 and 1, and the sizes positive: {self}"
            )

    @property
    def min_matches(self) -> int:
        """Minimum matching sketch tokens for a candidate pair. This filter uses 1% of the false negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._match_chances()), (1 - self.recall) / 100, "right"
            )
        )

    @property
    def branches(self) -> int:
        """Branching factor at which a pair at the threshold is expected to share slightly more than one child."""
        return math.ceil(1.2 / (self.percent / 100) ** _TOKENS_PER_BRANCH)

    @property
    def trees(self) -> int:
        matches = np.arange(SKETCH_TOKENS + 1)
        collision_prob, hit_prob = (
            matches / SKETCH_TOKENS
        ) ** _TOKENS_PER_BRANCH, matches >= self.min_matches
        for _ in range(self.max_depth):
            hit_prob = 1 - (1 - collision_prob * hit_prob) ** self.branches
        match_pmf = self._match_chances()
        return next(
            n_trees
            for n_trees in count(1)
            if match_pmf @ (1 - hit_prob) ** n_trees <= 1 - self.recall
        )

    def _match_chances(self) -> np.ndarray:
        """Return the binomial distribution of the number of matching tokens for a pair at the threshold."""
        p, n = self.percent / 100, SKETCH_TOKENS
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


class _SimilarityJoin:
    """Self-join of ``sets_df``, which has ``vertex``, ``n_shingles``, ``tokens`` and a row ``address`` in ``texts``."""

    def __init__(
        self, sets_df: DataFrame, texts: DataFrame, settings: ChosenPathConfig
    ):
        self._sets = sets_df
        self._texts = texts
        self._settings = settings
        self._leaf_load = settings.leaf_size * _MIN_LOAD

    def roots(self) -> DataFrame:
        """Return the `connected_components` of the similarity graph."""
        load = F.greatest("n_shingles", F.lit(_MIN_LOAD)).alias("load")
        root_members = self._sets.select(
            F.lit(self._settings.seed).alias("path"), "vertex", load, "tokens"
        )
        members = _branch_members(
            root_members, self._settings.trees * self._settings.branches
        )
        nodes = members.groupBy("path").agg(
            F.count("*").alias("size"), F.sum("load").alias("total")
        )
        nodes = materialize(nodes.filter(F.col("size") > 1))
        members = materialize(members.join(nodes, "path", "semi"))

        oversized_nodes = nodes.filter(F.col("total") > self._leaf_load)
        anchor_roots = connected_components(
            self._links(self._anchor_tiles(members, oversized_nodes))
        )
        labelled_members = materialize(
            relabel(members.withColumn("label", F.col("vertex")), "label", anchor_roots)
        )
        return compose_roots(
            anchor_roots,
            connected_components(self._links(_tiles(self._leaves(labelled_members)))),
        )

    def _slices(self, load: Column) -> Column:
        """Return the slice count for a load, rounded up to a power of two so similar-sized nodes are sliced alike."""
        return F.pow(2, F.ceil(F.log2(F.ceil(load / self._leaf_load)))).cast("bigint")

    def _anchor_tiles(self, members: DataFrame, crowded: DataFrame) -> DataFrame:
        """Assign each vertex to a slice of its smallest and largest oversized node, along with that node's anchors."""
        oversized_members = materialize(members.join(materialize(crowded), "path"))
        node = F.struct("total", "path")
        sampled_anchors = F.array(
            *(
                F.min_by("vertex", F.xxhash64(F.lit(n), "vertex"))
                for n in range(_ANCHORS)
            )
        )
        anchors = materialize(
            oversized_members.groupBy("path").agg(sampled_anchors.alias("anchors"))
        )
        vertex_nodes = oversized_members.groupBy("vertex").agg(
            F.array(F.min(node), F.max(node)).alias("nodes")
        )
        tile_id = F.xxhash64(
            "path", F.pmod(F.xxhash64("vertex"), self._slices(F.col("total")))
        ).alias("tile")
        tile_vertex = F.explode(F.array_append("anchors", F.col("vertex"))).alias(
            "vertex"
        )
        tiles = (
            vertex_nodes.select("vertex", F.inline("nodes"))
            .join(anchors, "path")
            .select(tile_id, tile_vertex)
        )
        return tiles.withColumns({"slices": F.col("tile"), "label": F.col("vertex")})

    def _leaves(self, members: DataFrame) -> DataFrame:
        """Split oversized nodes and return the leaf members. Single-label nodes are already connected, so are dropped."""
        leaves, is_oversized = [], F.col("rest") > 1
        members = members.withColumn("is_passive", F.lit(False))
        for depth in range(1, self._settings.max_depth + 1):
            nodes = self._nodes(members)
            leaves.append(members.join(nodes.filter(~is_oversized), "path"))
            if nodes.filter(is_oversized).isEmpty():
                break
            oversized_members = members.join(nodes.filter(is_oversized), "path", "semi")
            if depth < self._settings.max_depth:
                with_tokens = oversized_members.join(
                    self._sets.select("vertex", "tokens"), "vertex"
                )
                members = materialize(
                    _branch_members(with_tokens, self._settings.branches)
                )
            else:
                members = materialize(
                    self._by_rarest_shingles(
                        oversized_members.select("vertex", "load", "label").distinct()
                    )
                )
                leaves.append(members.join(self._nodes(members), "path"))
        return reduce(DataFrame.unionByName, leaves)

    def _nodes(self, members: DataFrame) -> DataFrame:
        """Return the nodes that have pairs to compare, with slice counts for the ``lead`` group and the ``rest``.

        Members of the lead group need not be compared with each other. The group is either the members with
        ``lead_label`` or, when that is null, the passive members, whichever has the greater load.
        """
        passive_load = F.sum(F.col("load") * F.col("is_passive").cast("int")).alias(
            "passive"
        )
        label_stats = members.groupBy("path", "label").agg(
            F.sum("load").alias("load"),
            passive_load,
            F.bit_xor(F.xxhash64("vertex")).alias("content"),
        )
        max_label_load = F.max("load")
        total_passive_load = F.sum("passive")
        node_stats = label_stats.groupBy("path").agg(
            F.when(
                max_label_load >= total_passive_load, F.max_by("label", "load")
            ).alias("lead_label"),
            F.greatest(max_label_load, total_passive_load).alias("lead"),
            (F.sum("load") - F.greatest(max_label_load, total_passive_load)).alias(
                "rest"
            ),
            F.bit_xor("content").alias("content"),
        )
        slice_counts = {name: self._slices(F.col(name)) for name in ("lead", "rest")}
        return materialize(
            node_stats.filter(F.col("rest") > 0).withColumns(slice_counts)
        )

    def _by_rarest_shingles(self, vertices: DataFrame) -> DataFrame:
        """Apply the prefix filter: assign each vertex to one node for each of its rarest shingles.

        In rarest-first order, the first shingle shared by two matching sets lies in the prefix of both: the suffix
        starting there covers at least ``percent`` of each set, and even more of the smaller one. Members whose suffix
        is too short for them to be the smaller set are marked ``is_passive``.
        """
        width = self._settings.width
        percent = self._settings.percent

        def compute_shingles(texts: pa.Array) -> list:
            shingles, offsets = hash_shingle_sets(texts, width)
            return [to_list_array(shingles.view(np.int64), offsets)]

        vertices = materialize(
            vertices.join(
                self._sets.select("vertex", "n_shingles", "address"), "vertex"
            )
        )
        texts = join_by_address(
            self._texts, vertices.select("address", "vertex"), "text"
        )
        shingle_sets = materialize(
            add_computed_columns(
                texts, "text", "paths array<bigint>", compute_shingles, keep=["vertex"]
            )
        )
        postings = shingle_sets.select("vertex", F.explode("paths").alias("path"))
        shared_postings = join_aggregated(
            postings,
            postings.groupBy("path").count().filter(F.col("count") > 1),
            ["path"],
        )
        suffix_length = (
            F.row_number()
            .over(Window.partitionBy("vertex").orderBy(F.desc("count"), "path"))
            .cast("bigint")
        )
        ranked_postings = shared_postings.withColumn("behind", suffix_length).join(
            vertices, "vertex"
        )
        is_passive = F.expr(
            f"{100 + percent} * behind < {2 * percent} * n_shingles AS is_passive"
        )
        prefix_postings = ranked_postings.filter(
            f"100 * behind >= {percent} * n_shingles"
        )
        return prefix_postings.select("path", "vertex", "load", "label", is_passive)

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Return edges (``a``, ``b``) that span the labels connected within each ``tile``."""
        width = self._settings.width
        percent = self._settings.percent
        min_matches = self._settings.min_matches

        def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for rows, offsets in iter_group_chunks(batches, "tile", "tokens"):
                clusters = find_candidate_clusters(rows, offsets, percent, min_matches)
                matched = np.flatnonzero(np.bincount(clusters)[clusters] > 1)
                yield [
                    rows["vertex"].take(clusters[matched]),
                    *rows.select(["slices", "label", "address"]).take(matched),
                ]

        def compare_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for rows, offsets in iter_group_chunks(batches, "cluster", "text"):
                yield np.array(
                    list(verify_candidate_links(rows, offsets, percent, width)),
                    np.int64,
                ).reshape(-1, 2).T

        sketches = tiles.distinct().join(
            self._sets.select("vertex", "n_shingles", "tokens", "address"), "vertex"
        )
        by_tile = sketches.repartition("tile").sortWithinPartitions("tile", "vertex")
        candidate_schema = by_tile.select(
            F.col("vertex").alias("first"), "slices", "label", "address"
        ).schema
        candidates = map_batches(by_tile, candidate_schema, compare_sketches)

        # Different trees mostly find the same clusters. Keying them by first vertex shuffles most texts only once.
        cluster_id = F.xxhash64("first", "slices").alias("cluster")
        texts = join_by_address(
            self._texts,
            candidates.select("address", cluster_id, "label").distinct(),
            "text",
        )
        by_cluster = texts.repartition("cluster").sortWithinPartitions(
            "cluster", "label"
        )
        return map_batches(by_cluster, "a bigint, b bigint", compare_texts)


def _branch_members(members: DataFrame, n_branches: int) -> DataFrame:
    """Assign each member to one child per branch. The path picks sketch positions, whose tokens pick the child."""
    positions = (
        F.pmod(F.xxhash64("path", "branch", F.lit(n)), SKETCH_TOKENS)
        for n in range(_TOKENS_PER_BRANCH)
    )
    tokens = (
        F.substring("tokens", (position * TOKEN_BYTES + 1).cast("int"), TOKEN_BYTES)
        for position in positions
    )
    branched = members.withColumn(
        "branch", F.explode(F.sequence(F.lit(1), F.lit(n_branches)))
    )
    return branched.withColumn("path", F.xxhash64("path", "branch", *tokens)).drop(
        "branch", "tokens"
    )


def _tiles(leaves: DataFrame) -> DataFrame:
    """Split each leaf into tiles (pairs of slices) so any two members share a tile unless both are in the lead group.

    The ``rest`` slices are numbered first, followed by the ``lead`` slices. Most leaves have one of each and so form a
    single tile. Leaves with identical members produce identical tiles, regardless of which tree they belong to.
    """
    n_rest = F.col("rest")
    n_lead = F.col("lead")
    vertex_hash = F.xxhash64("vertex")
    is_lead = F.coalesce(F.col("label") == F.col("lead_label"), "is_passive")
    own_slice = F.when(is_lead, n_rest + F.pmod(vertex_hash, n_lead)).otherwise(
        F.pmod(vertex_hash, n_rest)
    )
    other_slice = F.explode(
        F.sequence(
            F.lit(0).cast("bigint"),
            F.when(is_lead, n_rest).otherwise(n_rest + n_lead) - 1,
        )
    )
    slice_pairs = leaves.select(
        "content", "vertex", "label", own_slice.alias("own"), other_slice.alias("other")
    ).filter("own != other")
    pair_hash = F.xxhash64(F.least("own", "other"), F.greatest("own", "other"))
    return slice_pairs.select(
        F.xxhash64("content", pair_hash).alias("tile"),
        pair_hash.alias("slices"),
        "vertex",
        "label",
    )


def _assign_representatives(texts: DataFrame, settings: ChosenPathConfig) -> DataFrame:
    """For `addressed` rows with a ``key``, replace ``text`` with ``n_shingles`` and ``keeper``, the cluster's min key."""
    sketch_schema = "n_shingles bigint, digest binary, tokens binary"
    width = settings.width
    non_text_cols = texts.drop("text").columns
    with scratch_scope() as outlive:
        sketches = materialize(
            add_computed_columns(
                texts,
                "text",
                sketch_schema,
                lambda chunk: sketch(chunk, width),
                keep=non_text_cols,
            )
        )
        distinct_sets = (
            sketches.filter(F.col("n_shingles") > 0)
            .groupBy("digest", "n_shingles")
            .agg(
                F.min("key").alias("key"),
                F.first("address").alias("address"),
                F.first("tokens").alias("tokens"),
            )
        )
        sets_df = materialize(
            distinct_sets.withColumn("vertex", F.monotonically_increasing_id())
        )
        roots = _SimilarityJoin(
            sets_df, texts.select("address", "text"), settings
        ).roots()
        clustered_sets = materialize(
            relabel(sets_df.select("vertex", "digest", "key"), "vertex", roots)
        )
        representatives = materialize(
            clustered_sets.groupBy("vertex").agg(F.min("key").alias("keeper"))
        )
        digest_lookup = materialize(
            clustered_sets.join(representatives, "vertex").select("digest", "keeper")
        )
        assignments = sketches.join(digest_lookup, "digest", "left")
        return outlive(
            assignments.select(
                *non_text_cols,
                "n_shingles",
                F.coalesce("keeper", "key").alias("keeper"),
            )
        )


def find_near_duplicates(
    docs: DataFrame,
    settings: ChosenPathConfig = ChosenPathConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster documents into connected components by full-text similarity. Returns each row's id and:

    - ``n_shingles``: the size of its shingle set. A text shorter than the shingle width counts as one shingle;
    - ``component_id``: the smallest id in its cluster;
    - ``kept``: whether ``component_id`` equals its own id.

    A null or blank text has an empty set and forms its own cluster. The similarity threshold is inclusive. Duplicate
    rows get identical results, while rows that share only an id are separate documents. ``component_id`` is null only
    if all ids in the cluster are null. Empty input produces empty output. Other columns are ignored. A text over 2 MB
    is processed in one piece and needs tens of times its size in task memory.
    """
    texts = addressed(
        docs.select(document_key(doc_id, text).alias("key"), F.col(text).alias("text"))
    )
    return _assign_representatives(texts, settings).select(
        F.col("key.id").alias(doc_id),
        "n_shingles",
        F.col("keeper.id").alias("component_id"),
        F.col("key.id").eqNullSafe(F.col("keeper.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: ChosenPathConfig = ChosenPathConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate by keeping the row with the smallest id in each `find_near_duplicates` cluster, with all its columns.

    Ties on id are broken by a hash of the text, and only one copy of exact duplicate rows is kept.
    """
    aliased = AliasedFrame(docs)
    addressed_df = addressed(aliased.rows)
    text_col = aliased[text]
    key = document_key(aliased[doc_id], text_col).alias("key")
    tiebreaker = F.xxhash64(
        F.to_json(F.struct(*(name for name in aliased.names if name != text_col)))
    ).alias("rest")
    assignments = _assign_representatives(
        addressed_df.select(key, tiebreaker, "address", F.col(text_col).alias("text")),
        settings,
    )
    representatives = (
        assignments.filter("key = keeper")
        .groupBy("key")
        .agg(F.min_by("address", "rest").alias("address"))
    )
    return aliased.restore(
        join_by_address(addressed_df, representatives.select("address"), text_col)
    )
