from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadrille.llm import frames, jobs
from quadrille.llm.decontamination import find_contamination, remove_contamination
from quadrille.llm.fm_index import FmIndex, suffix_array
from quadrille.workspace import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force(texts, items, window=10):
    """Yield the word count, contaminated word count and matching benchmark item IDs for each text."""
    phrases = defaultdict(set)
    for item_id, text in items:
        words = split_words(text, WORD_PATTERN, lower=True)
        for start in range(max(len(words) - window + 1, bool(words))):
            phrases[tuple(words[start : start + window])] |= {str(item_id)} - {"None"}
    for text in texts:
        words = split_words(text, WORD_PATTERN, lower=True)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, phrases)):
            for start in range(len(words) - length + 1):
                if (phrase := tuple(words[start : start + length])) in phrases:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= phrases[phrase]
        yield len(words), len(hit_positions), sorted(matched_ids)


def benchmark(spark, items):
    return create_local_df(spark, items, jobs.SCHEMAS["benchmark"])


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 4), min_size=1, max_size=200),
    st.lists(st.integers(0, 4), min_size=1, max_size=4),
)
def test_fm_index_finds_all_occurrences(sequence, pattern):
    terminated = [*sequence, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda n: terminated[n:]
    )
    index = FmIndex(np.array(sequence), sampling=5)
    query = np.array([s * (s in sequence) for s in pattern])
    (row,), (count,) = index.search(query, np.array([0]), np.array([len(pattern)]))
    expected = [
        n for n in range(len(sequence)) if sequence[n : n + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(row, row + count))) == expected


def test_job_matches_brute_force(spark, corpus_dir, texts):
    items = [tuple(row.values()) for row in read_table_rows(corpus_dir, "benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(matched_ids),
            sha256(",".join(matched_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, matched_ids) in zip(
            texts, brute_force(texts.values(), items)
        )
    ]
    assert sorted(
        row[:6] for row in jobs.benchmark_contamination(spark, corpus_dir).collect()
    ) == sorted(expected)
    assert sum(row[-1] for row in expected) > 5


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_handles_overlapping_short_and_edge_case_items(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    texts = [*EDGE_CASE_TEXTS, *(random_text(n, n, vocabulary=5) for n in range(60))]
    items = [(n % 15, random_text(100 + n, 2 + n % 7, vocabulary=5)) for n in range(20)]
    items += [
        (None, "word"),
        (50, None),
        (51, "..."),
        (52, "TWO, words"),
        (53, "école"),
        (54, "word two"),
    ]
    result = find_contamination(
        documents(spark, texts), benchmark(spark, items), window=4, shard_bytes=300
    )
    assert [row[2:5] for row in result.orderBy("doc_id").collect()] == list(
        brute_force(texts, items, window=4)
    )


def test_spans_are_merged_and_use_code_point_offsets(spark):
    text = "é😀 A b, c d! x b c d"
    docs = with_conflicting_columns(
        documents(spark, [text, text], [None, None]), "SPANS", "n_hit"
    )
    first, second = find_contamination(
        docs, benchmark(spark, [(1, "a b c"), (2, "b c d")]), window=3
    ).collect()
    assert [text[start:end] for start, end in first.spans] == ["A b, c d", "b c d"]
    assert first == second and first.n_hit == 7 and "SPANS" not in first.asDict()
    assert_passed_through(first)


def test_removal_repeats_until_no_matches_remain(spark):
    docs = documents(spark, ["Keep a a b b this.", None, "clean", "a b"]).coalesce(1)
    cleaned = (
        remove_contamination(docs, benchmark(spark, [(1, "a b")]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:] for row in cleaned] == [
        ("Keep  this.", 4),
        (None, 0),
        ("clean", 0),
        ("", 2),
    ]


def test_handles_empty_tables(spark, empty_dir):
    assert jobs.benchmark_contamination(spark, empty_dir).count() == 0
    assert {
        row.n_hit
        for row in find_contamination(
            documents(spark, EDGE_CASE_TEXTS), benchmark(spark, [])
        ).collect()
    } == {0}
