import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from quadrille.llm import jobs
from quadrille.llm.language_id import (
    design_codewords,
    fit_language_model,
    identify_language,
)
from quadrille.workspace import create_local_df
from tests.llm.support import (
    assert_passed_through,
    documents,
    read_table_rows,
    with_conflicting_columns,
    split_words,
    write_tables,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def synthetic_text(language: int, seed: int, n_words: int = 40) -> str:
    """Generate text in a synthetic language whose syllables are sampled from a shared pool."""
    syllables = random.Random(language).sample(
        [c + v for c in "bdgklmnprst" for v in "aeiouä"], 12
    )
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def twelve_languages(spark):
    rows = [(n, synthetic_text(n % 12, n), f"l{n % 12:02d}") for n in range(600)]
    return fit_language_model(
        create_local_df(spark, rows, LABELLED_SCHEMA), per_language=30, buckets=1 << 16
    )


@pytest.mark.parametrize("n_languages", [2, 4, 6, 7, 40])
def test_codewords_have_large_hamming_distance(n_languages):
    codewords = design_codewords(n_languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(n_languages, 1)
    ]
    assert (
        distances.min() > 0.3 * codewords.shape[1]
        and (np.ptp(codewords, axis=0) == 2).all()
    )


def ngrams(text):
    padded = (
        f" {word.lower()} "
        for word in split_words(text, r"[a-z\x80-\U0010FFFF]+", lower=True)
    )
    return [
        w[k : k + n]
        for w in padded
        for n in range(1, 6)
        for k in range(len(w) - n + 1)
        if w[k : k + n] != " "
    ]


def test_predictions_match_reference_ngram_counts_and_decoding(spark):
    rows = [(n, synthetic_text(n % 3, n, 3), "abc"[n % 3]) for n in range(12)]
    counts = defaultdict(Counter)
    for _, text, language in rows:
        counts[language].update(ngrams(text))
    buckets = 1 << 22
    texts = [synthetic_text(n % 4, 50 + n, 1 + n % 2).title() + "!" for n in range(12)]
    model = fit_language_model(
        create_local_df(spark, rows, LABELLED_SCHEMA).coalesce(1), buckets=buckets
    )

    def max_log_prob(gram, signs, sign):
        probs = (
            counts[lang][gram] / counts[lang].total()
            for lang, lang_sign in zip("abc", signs)
            if lang_sign == sign
        )
        return math.log(max(probs) + 0.01 / buckets)

    for text, row in zip(
        texts,
        identify_language(documents(spark, texts).coalesce(1), model).collect(),
        strict=True,
    ):
        grams, losses = ngrams(text), Counter()
        for signs, (slope, offset), weights in zip(
            model.codewords.T, model.calibration, model.reliability.T
        ):
            log_ratio = sum(
                max_log_prob(gram, signs, 1) - max_log_prob(gram, signs, -1)
                for gram in grams
            )
            log_odds = (slope * log_ratio + offset * len(grams)) / (len(grams) + 40)
            for lang, sign, weight in zip("abc", signs, weights):
                losses[lang] += weight * math.log1p(math.exp(-sign * log_odds))
        best, second, _ = sorted(losses, key=losses.get)
        score = 1 / sum(math.exp(3 * (losses[best] - loss)) for loss in losses.values())
        assert row[2:] == (
            best,
            pytest.approx(score, abs=1e-4),
            second,
            losses[second] - losses[best] < 1,
        )


def test_held_out_accuracy(spark, corpus_dir, texts):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(corpus_dir, "documents")
    }
    rows = jobs.document_languages(spark, corpus_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id]
        for row in rows
        if row.held_out and labels[row.doc_id]
    ]
    assert (
        len(rows) == len(texts) and len(is_correct) > 300 and np.mean(is_correct) > 0.98
    )
    for row in rows:
        assert 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, texts[row.doc_id] or ""))
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [
        row.id for row in spark.range(30).filter("crc32(string(id)) % 3 = 1").collect()
    ]
    rows = [
        (n, synthetic_text(n in held_out, n), "secret" if n in held_out else "only")
        for n in range(30)
    ]
    predictions = jobs.document_languages(
        spark, write_tables(tmp_path, documents=rows)
    ).collect()
    assert {row[2:] for row in predictions} == {("only", 1.0, None, False)}
    assert sorted(row.doc_id for row in predictions if row.held_out) == held_out


def test_corrects_bit_errors(spark, twelve_languages):
    docs = documents(spark, [synthetic_text(n % 12, 1000 + n) for n in range(120)])
    flipped = (
        twelve_languages.calibration
        * np.where(np.arange(len(twelve_languages.calibration)) < 4, -1, 1)[:, None]
    )
    for model in (twelve_languages, replace(twelve_languages, calibration=flipped)):
        assert all(
            row.lang_pred == f"l{row.doc_id % 12:02d}"
            for row in identify_language(docs, model).collect()
        )


def test_mixed_language_texts_are_ambiguous(spark, twelve_languages):
    texts = [
        synthetic_text(3, 1),
        f"{synthetic_text(3, 1)} {synthetic_text(7, 2)}",
        None,
        synthetic_text(3, 1),
    ]
    docs = with_conflicting_columns(documents(spark, texts, [1, 2, None, 1]), "score")
    monolingual, mixed, null, duplicate = identify_language(
        docs, twelve_languages
    ).collect()
    assert (
        not monolingual.ambiguous
        and monolingual.score > 0.99
        and monolingual == duplicate
    )
    assert mixed.ambiguous and {mixed.lang_pred, mixed.runner_up} == {"l03", "l07"}
    assert null[-4:] == ("und", 0.0, None, False)
    assert_passed_through(monolingual)


def test_ties_are_broken_alphabetically(spark):
    model = fit_language_model(
        create_local_df(
            spark,
            [(1, "same", "b"), (2, "same", "a"), (None, None, None)],
            LABELLED_SCHEMA,
        )
    )
    assert identify_language(documents(spark, ["same"]), model).first()[2:] == (
        "a",
        0.5,
        "b",
        True,
    )


def test_handles_empty_tables(spark, empty_dir):
    assert jobs.document_languages(spark, empty_dir).count() == 0
    model = fit_language_model(create_local_df(spark, [], LABELLED_SCHEMA))
    assert identify_language(documents(spark, ["text"]), model).first()[2:] == (
        "und",
        0.0,
        None,
        False,
    )
