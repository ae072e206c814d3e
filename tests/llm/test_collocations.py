import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from quadrille.llm import collocations, jobs
from quadrille.llm.collocations import (
    CollocationConfig,
    count_frequent_phrases,
    mine_collocations,
    score_phrases,
)
from quadrille.llm.fingerprints import Phrases
from quadrille.workspace import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)


def count_ngrams(rows, max_words):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words, lang_counts = (
                re.findall(r"[^\x20\x09]+", segment),
                counts["und" if lang is None else lang],
            )
            lang_counts[()] += len(words)
            lang_counts.update(
                gram
                for n in range(1, max_words + 1)
                for gram in zip(*(words[k:] for k in range(n)))
            )
    return counts


def brute_force(rows, config=CollocationConfig()):
    report = []
    for lang, freq in count_ngrams(rows, config.max_words).items():
        candidates = {
            gram
            for gram, count in freq.items()
            if len(gram) > 1 and count >= config.min_count
        }
        subsumed = {
            gram[k : k + n]
            for gram in candidates
            for n in range(2, len(gram))
            for k in range(len(gram) - n + 1)
            if 100 * freq[gram] >= config.absorbed_percent * freq[gram[k : k + n]]
        }
        scored = []
        for gram in candidates - subsumed:
            score, k = min(
                (10**6 * freq[gram] ** 2 // (freq[gram[:k]] * freq[gram[k:]]), k)
                for k in range(1, len(gram))
            )
            scored.append(
                (
                    " ".join(gram),
                    freq[gram],
                    freq[gram[:k]],
                    freq[gram[k:]],
                    freq[()],
                    score,
                    k,
                )
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        report += [
            (lang, rank, *row) for rank, row in enumerate(scored[: config.top], 1)
        ]
    return sorted(report)


def corpus(spark, rows):
    return create_local_df(spark, rows, "lang string, text string")


ROWS = [
    *(
        (("en", None, "und", "a\nb", "")[n % 5], random_text(n, 300, vocabulary=6))
        for n in range(30)
    ),
    *(
        ("en", text)
        for text in [
            *EDGE_CASE_TEXTS,
            "New York\tCITY. new york, city é 😀 ￿ z",
            "la la la la la",
        ]
        * 3
    ),
]


def test_job_matches_brute_force(spark, corpus_dir):
    rows = [
        (row["lang"], row["text"]) for row in read_table_rows(corpus_dir, "documents")
    ]
    expected = brute_force(rows)
    assert max(rank for _, rank, *_ in expected) > 500
    assert sorted(jobs.phrase_collocations(spark, corpus_dir).collect()) == expected


@pytest.mark.parametrize("bits", [64, 3])
def test_handles_edge_case_rows_ties_and_fingerprint_collisions(
    spark, many_partitions, bits
):
    config = CollocationConfig(
        4,
        min_count=3,
        top=60,
        chunk_bytes=2500,
        bucket_bytes=2000,
        fingerprint_bits=bits,
    )
    docs = with_conflicting_columns(
        corpus(spark, ROWS), "group", "address", "seed", "phrase", "rank"
    ).repartition(3)
    assert sorted(mine_collocations(docs, config).collect()) == brute_force(
        ROWS, config
    )


def test_counts_are_exact_when_scans_use_different_chunk_boundaries(spark, monkeypatch):
    original_fn = collocations._spelled
    config = CollocationConfig(min_count=2, chunk_bytes=5000)
    monkeypatch.setattr(
        collocations, "_spelled", lambda *args: original_fn(*args[:-1], 1900)
    )
    counts = count_ngrams(ROWS, 3)
    expected = [
        (lang, " ".join(gram), n)
        for lang in counts
        for gram, n in counts[lang].items()
        if n >= 2
    ]
    assert sorted(
        count_frequent_phrases(corpus(spark, ROWS).coalesce(1), config).collect()
    ) == sorted(expected)


def test_fingerprint_depends_on_words_and_group_but_not_position():
    def count_bigrams(text, seed):
        ngram_counts = Phrases(pa.array([text]), pa.array(["en"])).tally(
            2, np.array([seed]), 64
        )
        fingerprints, _, counts = list(ngram_counts)[1]
        return dict(zip(fingerprints.tolist(), counts.tolist()))

    (fingerprint,) = count_bigrams("red fox", 1)
    assert count_bigrams("a RED fox saw a red. fox and red\tfox", 1)[fingerprint] == 2
    assert fingerprint not in count_bigrams("fox red", 1) | count_bigrams("red fox", 2)


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 3 * 10**13
    left_count = 3 * 10**13 + 1
    right_count = 6 * 10**13
    rows = [
        ("en", "x y", phrase_count),
        ("en", "x", left_count),
        ("en", "y", right_count),
    ]
    scored = score_phrases(
        create_local_df(spark, rows, "group string, phrase string, count bigint")
    )
    assert scored.select("score").collect() == [(499_999,)]


def test_handles_20_mb_document(spark):
    rows = mine_collocations(
        corpus(spark, [("en", "again and again " * 1_250_000)])
    ).collect()
    assert {row.phrase: row.a for row in rows} == {
        "again and again": 1_250_000,
        "and again again": 1_249_999,
        "again again and": 1_249_999,
    }


def test_handles_empty_input_and_rejects_invalid_config(spark, empty_dir):
    assert jobs.phrase_collocations(spark, empty_dir).count() == 0
    with pytest.raises(ValueError, match="two words"):
        replace(CollocationConfig(), max_words=1)
