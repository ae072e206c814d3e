from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadrille.llm import jobs
from quadrille.llm.mixing import (
    MixConfig,
    mix_sources,
    named_weights,
    explode_copies,
    temperature_weights,
    cyclic_weights,
)
from quadrille.workspace import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    random_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)


def exact_targets(sizes):
    """Allocate 150% of all words by cyclic weights 5, 2, 1, capping sources at two copies and redistributing the excess."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets, remaining = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        allocations = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            capped := [
                name for name in allocations if allocations[name] > 2 * sizes[name]
            ]
        ):
            return targets | allocations
        for name in capped:
            targets[name], remaining = 2 * sizes[name], remaining - 2 * sizes[name]
            del weights[name]


def corpus(spark, rows):
    return create_local_df(
        spark, rows, "doc_id bigint, source string, lang string, text string"
    )


def test_job_meets_exact_targets_within_half_a_document(spark, corpus_dir):
    docs = {
        row["doc_id"]: (row["source"], len(split_words(row["text"])))
        for row in read_table_rows(corpus_dir, "documents")
    }
    sizes = defaultdict(list)
    sampled_words = Counter()
    rows = jobs.source_mix(spark, corpus_dir).collect()
    for source, size in docs.values():
        sizes[source].append(size)
    targets = exact_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    )
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        source, size = docs[row.doc_id]
        assert row[1:4] == (
            size,
            sum(sizes[source]),
            pytest.approx(targets[source], rel=1e-12),
        )
        assert row.taken in (0, size, 2 * size) and abs(row.copies - row.rate) < 1
        assert row.rate == pytest.approx(row.target / row.source_size, rel=1e-8)
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= max(sizes[source]) / 2 + 0.01
        for source, target in targets.items()
    )


def test_skewed_source_rounding_is_accurate_and_partition_independent(
    spark, many_partitions
):
    text_expr = "repeat('w ', int(1 + id % 7)) AS text"
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id % 10)) AS source", text_expr
    )
    config = MixConfig(cyclic_weights(5, 2, 1), volume=1.5, max_copies=2)
    first, second = (mix_sources(df, config) for df in (docs, docs.repartition(5)))
    assert sorted(first.select("doc_id", "copies").collect()) == sorted(
        second.select("doc_id", "copies").collect()
    )
    totals = (
        explode_copies(first)
        .groupBy("source", "source_size", "target")
        .agg(F.sum("size").alias("taken"))
        .collect()
    )
    targets = exact_targets({row.source: row.source_size for row in totals})
    assert len({row.target / row.source_size for row in totals}) > 3
    assert all(abs(row.taken - targets[row.source]) <= 3.51 for row in totals)


def test_rates_with_cross_source_constraints_match_iterative_scaling(spark):
    rows = [
        (n, "ab"[n % 2], ("en", "en", "en", "fr", None)[n // 2 % (4 + n % 2)])
        for n in range(240)
    ]
    rows = [(*row, random_text(0, 5 + row[0] % 3)) for row in rows]
    config = MixConfig(
        named_weights({"a": 3, "b": 2}),
        max_copies=2,
        means=[(F.col("lang") == "fr", 0.44)],
    )
    mixed = mix_sources(corpus(spark, rows), config).toPandas()

    size = mixed["size"].to_numpy()
    exponent = np.zeros(len(mixed))
    constraints = [
        (mixed.source == "a", 0.6),
        (mixed.source == "b", 0.4),
        (mixed.lang == "fr", 0.44),
    ]
    for mask, fraction in constraints * 3000:
        exponent[mask] += np.log(
            fraction * size.sum() / (np.minimum(np.exp(exponent), 2) * size)[mask].sum()
        )
    assert mixed.rate.max() == 2 and mixed.rate.nunique() == 4
    assert np.allclose(mixed.rate, np.minimum(np.exp(exponent), 2), 1e-6)


def test_rejects_infeasible_targets(spark):
    docs = corpus(
        spark, [(n, "a", "fr" if n == 0 else "en", "one two") for n in range(10)]
    )
    with pytest.raises(ValueError, match="cannot all be met"):
        mix_sources(
            docs,
            MixConfig(
                temperature_weights(1),
                max_copies=2,
                means=[(F.col("lang") == "fr", 0.9)],
            ),
        )
    with pytest.raises(ValueError, match="does not fit"):
        MixConfig(temperature_weights(1), volume=3, max_copies=2)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(n, None, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "twins", None, "the same")] * 6 + [
        (1, "silent", None, ""),
        (2, "unwanted", None, "a b c"),
    ]
    docs = with_conflicting_columns(
        corpus(spark, rows), "size", "rate", "uniform", "features", "lot"
    )
    mixed = mix_sources(
        docs, MixConfig(named_weights({None: 4, "twins": 1, "silent": 9}), volume=0.7)
    ).collect()
    assert Counter((row.text, row.size) for row in mixed) == Counter(
        (row[3], len(split_words(row[3]))) for row in rows
    )
    assert_passed_through(mixed[0])
    assert mixed[0].uniform == mixed[0].lot == "mine"
    outcomes = {
        name: {(r.target > 0, r.copies) for r in mixed if r.source == name}
        for name in ("silent", "unwanted")
    }
    assert outcomes == {"silent": {(False, 0)}, "unwanted": {(False, 0)}}
    assert len({row.copies for row in mixed if row.source == "twins"}) == 1


def test_counts_all_words_in_20_mb_document(spark):
    text_expr = "repeat('word ', int(1 + id * 4e6)) AS text"
    docs = spark.range(2).selectExpr("id AS doc_id", "string(id) AS source", text_expr)
    mixed = mix_sources(
        docs, MixConfig(temperature_weights(1), volume=2), keep=["doc_id"]
    )
    assert sorted(mixed.select("size", "copies").collect()) == [(1, 2), (4_000_001, 2)]


def test_handles_empty_table(spark, empty_dir):
    assert jobs.source_mix(spark, empty_dir).count() == 0
