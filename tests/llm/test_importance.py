import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadrille.llm import jobs
from quadrille.llm.importance import (
    ResamplingConfig,
    count_ngrams,
    fit_log_ratios,
    fit_to_labels,
    filter_resampled,
    resample,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)


def ngrams(text):
    tokens = split_words(
        text,
        r"[0-9a-z\x80-\U0010FFFF]+|[^0-9a-z\x80-\U0010FFFF\x20\x09-\x0D]+",
        lower=True,
    )
    return [*tokens, *zip([None, *tokens], tokens)]


@pytest.mark.parametrize("nominal_tokens", [512, None])
def test_weights_match_unhashed_models(spark, nominal_tokens):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n, 30, vocabulary=4 + n % 3) for n in range(20)),
    ]
    target = texts[::3]
    config = ResamplingConfig(
        buckets=1 << 22, smoothing=2, nominal_tokens=nominal_tokens
    )
    target_counts, raw_counts = (
        Counter(gram for text in corpus for gram in ngrams(text))
        for corpus in (target, texts)
    )
    scale = target_counts.total() / raw_counts.total()

    ratios = fit_log_ratios(documents(spark, target), documents(spark, texts), config)
    rows = (
        resample(documents(spark, texts), ratios, 0.3, config).orderBy("draw").collect()
    )
    for row in rows:
        grams = ngrams(texts[row.doc_id])
        total = sum(
            math.log((target_counts[gram] + 2) / (scale * raw_counts[gram] + 2))
            for gram in grams
        )
        length_scale = 1024 / len(grams) if grams and nominal_tokens else 1
        assert row.log_weight == (
            pytest.approx(total * length_scale) if grams else None
        )
    priorities = [row.priority for row in rows[:-3]]
    assert priorities == sorted(priorities, reverse=True)
    assert [(row.draw, row.kept) for row in rows] == [
        (n, n < 10) for n in range(len(texts))
    ]


def test_documents_are_sampled_in_proportion_to_weight(spark, many_partitions):
    config = ResamplingConfig(nominal_tokens=1)
    triple_weight_ratios = (
        count_ngrams(documents(spark, ["heavy"]), config.buckets) * math.log(3) / 2
    )
    docs = documents(spark, ["heavy", "light"] * 20_000)

    def sample_ids(df, seed):
        sampled_df = resample(
            df,
            triple_weight_ratios,
            0.025,
            ResamplingConfig(nominal_tokens=1, seed=seed),
        ).filter("kept")
        return {row.doc_id for row in sampled_df.collect()}

    ids = sample_ids(docs, 0)
    assert len(ids) == 1000 and 700 < sum(doc_id % 2 == 0 for doc_id in ids) < 790
    assert (
        sample_ids(docs.repartition(3), 0) == ids
        and len(sample_ids(docs, 1) & ids) < 100
    )


def test_keeps_clean_and_drops_low_quality_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs = jobs.read_table(spark, data_dir, "documents")
    labels = jobs.read_quality_labels(spark, data_dir)
    resampled_df = resample(
        docs, *fit_to_labels(docs, labels.filter(F.col("doc_id") % 4 != 0))
    )
    held_out = resampled_df.join(labels.filter(F.col("doc_id") % 4 == 0), "doc_id")
    retention_rates = dict(
        held_out.groupBy("label").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[True] > 0.95 and retention_rates[False] < 0.2


def test_job_scores_every_document(spark, corpus_dir, texts):
    rows = jobs.importance_selection(spark, corpus_dir).collect()
    assert {row.doc_id: 2 * row.n_tokens for row in rows} == {
        n: len(ngrams(text)) for n, text in texts.items()
    }
    assert 0.8 < sum(row.kept for row in rows) / len(texts) < 0.9


def test_handles_edge_case_rows_and_empty_labels(spark, empty_dir):
    docs = with_conflicting_columns(
        documents(spark, ["a", "a", "b", None, " ", "c"], [1, 1, 1, 2, 3, None]),
        "draw",
        "kept",
    )
    ratios, fraction = fit_to_labels(docs, jobs.read_quality_labels(spark, empty_dir))
    assert fraction == 1 and not np.any(ratios)
    rows = filter_resampled(docs, ratios, fraction).orderBy("text").collect()
    assert [(*row[:2], row.kept) for row in rows] == [
        (n, text, "mine") for n, text in zip([1, 1, 1, None], "aabc")
    ]
    assert_passed_through(rows[0])
    assert jobs.importance_selection(spark, empty_dir).count() == 0


def test_drops_all_duplicates_that_span_the_cutoff(spark):
    ratios = count_ngrams(
        documents(spark, ["best best", "good"]), ResamplingConfig.buckets
    )
    docs = documents(spark, ["best", "good", "good", "poor"], [1, 2, 2, 3])
    sampled_ids = [
        sorted(row.doc_id for row in filter_resampled(docs, ratios, fraction).collect())
        for fraction in (0.5, 0.75)
    ]
    assert sampled_ids == [[1], [1, 2, 2]]
