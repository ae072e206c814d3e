import random
from collections import Counter, defaultdict

import pytest

from quadrille.llm import frames, jobs, near_duplicates
from quadrille.llm.components import connected_components
from quadrille.llm.near_duplicates import (
    ChosenPathConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from quadrille.workspace import create_local_df
from tests.llm.support import (
    assert_passed_through,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)


def brute_force(texts: dict, width: int) -> list[tuple]:
    shingle_sets, inverted_index, groups = (
        {},
        defaultdict(list),
        {doc_id: {doc_id} for doc_id in texts},
    )
    for doc_id, text in texts.items():
        words = split_words(text, lower=True)
        shingles = shingle_sets[doc_id] = {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if (
                100 * overlap
                >= 80 * (len(shingles) + len(shingle_sets[other_id]) - overlap)
                and other_id not in groups[doc_id]
            ):
                merged = groups[doc_id] | groups[other_id]
                groups |= dict.fromkeys(merged, merged)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return sorted(
        (n, len(shingle_sets[n]), min(groups[n]), n == min(groups[n])) for n in texts
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_near_duplicate_groups_match_brute_force(spark, corpus_dir, texts):
    expected = brute_force(texts, width=4)
    assert (
        sorted(map(tuple, jobs.near_duplicate_groups(spark, corpus_dir).collect()))
        == expected
    )
    assert sum(not kept for *_, kept in expected) > len(texts) - len(
        set(texts.values())
    )


def test_oversized_nodes_preserve_recall(spark, monkeypatch):
    """A small leaf size forces anchors, deeper branching and tiling, with broadcast joins disabled."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    dense_cluster = [
        apply_random_edits(random_text(1, 200), n, 1 + n % 7) for n in range(150)
    ]
    sparse_cluster = [
        apply_random_edits(random_text(2, 200), n, 2 + n % 2) for n in range(40)
    ]
    shared_prefix_texts = [
        f"{random_text(3, 100)} {random_text(100 + n // 2, 30)} {n}" for n in range(80)
    ]
    sliding_windows = [
        " ".join(random_text(4, 400).split()[start : start + 100])
        for start in range(0, 300, 10)
    ]
    texts = (
        dense_cluster
        + sparse_cluster
        + shared_prefix_texts
        + sliding_windows
        + [random_text(5, 50)] * 150
    )
    random.Random(0).shuffle(texts)
    result_df = find_near_duplicates(
        documents(spark, texts), ChosenPathConfig(leaf_size=8, max_depth=2)
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force(
        dict(enumerate(texts)), width=5
    )


def test_templated_pages_avoid_all_pairs_comparison_and_preserve_recall(
    spark, monkeypatch
):
    """Most pages have too many unique words to match. Some have a near-duplicate, and a few are almost all boilerplate."""
    suffixes = [random_text(100 + n, 30) for n in range(600)] + [
        f"{random_text(100 + n, 30)} twin" for n in range(20)
    ]
    suffixes += [random_text(900 + n, 14 + 2 * n) for n in range(8)]
    texts = [f"{random_text(1, 170)} {suffix}" for suffix in suffixes]
    tile_row_counts = []
    original_tiles = near_duplicates._tiles

    def spy_tiles(leaves):
        tile_row_counts.append(original_tiles(leaves).distinct().count())
        return original_tiles(leaves)

    monkeypatch.setattr(near_duplicates, "_tiles", spy_tiles)
    result_df = find_near_duplicates(
        documents(spark, texts), ChosenPathConfig(leaf_size=8, max_depth=1)
    )
    expected = brute_force(dict(enumerate(texts)), width=5)
    assert (
        sorted(map(tuple, result_df.collect())) == expected
        and sum(not kept for *_, kept in expected) > 24
    )
    assert sum(tile_row_counts) < 10 * len(texts)


def test_matches_pairs_at_similarity_threshold_but_not_below(spark):
    texts = [
        random_text(n // 2, 104 if n % 2 else 84 if n % 4 else 83) for n in range(2000)
    ]
    rows = find_near_duplicates(documents(spark, texts)).collect()
    assert {row.doc_id for row in rows if not row.kept} == set(range(3, 2000, 4))


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 100)
    other_text = random_text(2, 100)
    input_rows = [
        (5, long_text),
        (5, long_text),
        (5, other_text),
        (None, long_text.upper()),
        (9, f"{long_text} more"),
        (None, "a b"),
    ]
    input_rows += [
        (1, None),
        (2, None),
        (3, " "),
        (7, "one TWO"),
        (8, " one\ntwo "),
        (6, "one two three"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [text for _, text in input_rows], [n for n, _ in input_rows]),
        "kept",
        "vertex",
        "place",
    )
    expected = [(5, 96, 5, True)] * 3 + [
        (None, 96, 5, False),
        (9, 97, 5, False),
        (None, 1, None, True),
    ]
    expected += [(n, 0, n, True) for n in (1, 2, 3)] + [
        (7, 1, 7, True),
        (8, 1, 7, False),
        (6, 1, 6, True),
    ]
    assert Counter(map(tuple, find_near_duplicates(docs).collect())) == Counter(
        expected
    )
    deduplicated_rows = drop_near_duplicates(docs).collect()
    assert Counter(row[:2] for row in deduplicated_rows) == Counter(
        input_rows[n] for n in (0, 2, 5, 6, 7, 8, 9, 11)
    )
    assert_passed_through(deduplicated_rows[0])


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert jobs.near_duplicate_groups(spark, empty_dir).count() == 0


@pytest.mark.parametrize("links_per_batch", ["1", "7", "10000"])
def test_sorted_chain_forms_single_component(spark, configure, links_per_batch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch})
    edges = [(n, n + 1) for n in range(60)] + [(100, 101), (101, 100), (200, 200)]
    roots = dict(
        connected_components(
            create_local_df(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert sorted(
        Counter(roots.get(n, n) for n in [*range(61), 100, 101, 200]).values()
    ) == [1, 2, 61]


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPathConfig(recall=0.9).trees
        < ChosenPathConfig().trees
        < ChosenPathConfig(percent=70).trees
    )
    assert ChosenPathConfig(percent=100).trees == 1
    with pytest.raises(ValueError):
        ChosenPathConfig(recall=1)
