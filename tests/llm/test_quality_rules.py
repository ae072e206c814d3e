import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quadrille.llm import jobs
from quadrille.llm.boosted_trees import fit_forest
from quadrille.llm.frames import sample_labelled_docs
from quadrille.llm.quality_rules import apply_quality_rules, fit_quality_rules
from quadrille.workspace import create_local_df
from tests.llm.support import (
    assert_passed_through,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    num_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_statistics_match_brute_force(spark, corpus_dir, texts):
    rows = jobs.quality_verdicts(spark, corpus_dir).collect()
    assert sorted(row[:7] for row in rows) == sorted(
        (doc_id, *brute_force(text)) for doc_id, text in texts.items()
    )
    assert all(row.kept == (not row.base_failed and row.quality >= 0.5) for row in rows)


def test_model_rejects_held_out_low_quality_docs_missed_by_base_rules(
    spark, corpus_dir
):
    docs = jobs.read_table(spark, corpus_dir, "documents")
    labels = jobs.read_quality_labels(spark, corpus_dir)
    forest = fit_quality_rules(docs, labels.filter(F.col("doc_id") % 2 == 0))
    held_out_df = apply_quality_rules(
        docs.join(labels.filter(F.col("doc_id") % 2 == 1), "doc_id"), forest
    )
    confusion_matrix = Counter(
        (row.label, row.kept) for row in held_out_df.filter("not base_failed").collect()
    )
    assert confusion_matrix[False, False] >= 8 and confusion_matrix[False, True] <= 1
    assert confusion_matrix[True, False] <= 0.02 * confusion_matrix[True, True]


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = (
        np.sin(9 * features[:, 0])
        + 2 * features[:, 0]
        - features[:, 1]
        + np.cos(9 * features[:, 2])
        > 0.5
    )

    def score_deltas(forest, feature):
        grid = np.repeat(rng.random((40, 1, 3)), 50, axis=1)
        grid[:, :, feature] = np.linspace(0, 1, 50)
        return np.diff(forest.probabilities(grid.reshape(-1, 3)).reshape(40, 50))

    constrained = fit_forest(features, labels, [1, -1, 0])
    unconstrained = fit_forest(features, labels, [0, 0, 0])
    assert (
        score_deltas(constrained, 0).min() >= -1e-12
        and score_deltas(constrained, 1).max() <= 1e-12
    )
    assert (
        score_deltas(constrained, 0).max() > 0.05
        and score_deltas(constrained, 2).min() < -0.05
        and score_deltas(unconstrained, 0).min() < -0.05
    )
    assert np.mean((unconstrained.probabilities(features) > 0.5) == labels) > 0.97


def test_sample_respects_size_limit_and_skips_invalid_labels(spark):
    label_rows = [
        (0, True),
        (0, False),
        (1, None),
        (None, True),
        (99, True),
        *((n, True) for n in range(2, 10)),
    ]
    docs = documents(spark, list("abcdefghij"))
    labels = create_local_df(spark, label_rows, "doc_id bigint, label boolean")
    assert sample_labelled_docs(docs, labels, 4, "doc_id", "text").count() == 4
    sample = dict(sample_labelled_docs(docs, labels, 50, "doc_id", "text").collect())
    assert sample == {"a": False} | dict.fromkeys("cdefghij", True)


def test_only_base_rules_reject_without_labels(spark, empty_dir):
    boundary_text = f"{random_text(1, 9)} {random_text(2, 42)} {random_text(1, 9)}"
    texts = [
        random_text(0, 19),
        random_text(0, 20),
        boundary_text,
        boundary_text.replace(random_text(2, 2), "x"),
        None,
        random_text(0, 20),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 3, None, 1]), "kept", "features"
    )
    rows = apply_quality_rules(
        docs, fit_quality_rules(docs, jobs.read_quality_labels(spark, empty_dir))
    ).collect()
    assert [row.kept for row in rows] == [False, True, True, False, False, True]
    assert_passed_through(rows[0])
    assert jobs.quality_verdicts(spark, empty_dir).count() == 0


def test_flattened_tree_scores_match_recursive_traversal():
    features = np.random.default_rng(1).integers(0, 9, (300, 3)).astype(float)
    forest = fit_forest(
        features, features[:, 0] * features[:, 1] > 3 * features[:, 2], [1, 0, -1]
    )

    def traverse(node, row):
        left, right = forest.children[node]
        if left == node:
            return forest.value[node]
        return traverse(
            right if row[forest.feature[node]] > forest.threshold[node] else left, row
        )

    boundary_features = features + 0.5
    margins = np.array(
        [
            forest.prior + sum(traverse(root, row) for root in forest.roots)
            for row in boundary_features
        ]
    )
    assert np.ptp(margins) > 5 and np.allclose(
        forest.probabilities(boundary_features), 1 / (1 + np.exp(-margins))
    )
