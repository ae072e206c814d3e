"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Target and raw text are each modelled as a bag of hashed unigrams and bigrams. A document's weight is its likelihood
ratio under the two models. Adding Gumbel noise to the log weights and taking the top k samples k documents without
replacement, in proportion to their weights. Only counts and weights are shuffled, never the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.llm.addresses import addressed, join_by_address
from quadrille.llm.arrays import reduce_lists, mix64
from quadrille.llm.frames import (
    AliasedFrame,
    add_computed_columns,
    iter_chunks,
    document_key,
    sample_labelled_docs,
    share,
)
from quadrille.llm.ordering import with_global_rank
from quadrille.llm.words import WordSplitter
from quadrille.operators.joins import join_aggregated
from quadrille.operators.payloads import map_batches
from quadrille.workspace import materialize

_split_tokens = WordSplitter(rb"[0-9a-z\x80-\xff]", rb"\S", lower=True)


@dataclass(frozen=True)
class ResamplingConfig:
    """``buckets`` is the number of hash buckets per model, and ``smoothing`` a pseudocount added to each target bucket.

    Weights are normalised to a text length of ``nominal_tokens``. If it is None, the unnormalised likelihood ratio is
    used, so length alone can give a document an extreme weight.
    """

    buckets: int = 1 << 16
    smoothing: float = 50.0
    nominal_tokens: int | None = 512
    seed: int = 0


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets of each token (word or punctuation run) and of the bigram it ends, plus per-text offsets."""
    tokens = _split_tokens(texts)
    hashes = tokens.hashes()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[tokens.bounds[:-1][tokens.counts > 0]] = 0
    ngrams = np.stack([hashes, mix64(prev_hashes * np.uint64(3) + hashes)])
    return ((ngrams >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).view(
        np.int64
    ), tokens.bounds


def count_ngrams(docs: DataFrame, buckets: int, text: str = "text") -> np.ndarray:
    """Count the n-grams in each hash bucket across all texts. Each task pre-aggregates before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(buckets, np.int64)
        for chunk in iter_chunks(batches, "text"):
            counts += np.bincount(
                _hash_ngrams(chunk["text"], buckets)[0].ravel(), minlength=buckets
            )
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_batches(
        docs.select(F.col(text).alias("text")), "bucket int, n bigint", count_partition
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), buckets)


def fit_log_ratios(
    target: DataFrame,
    raw: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
    text: str = "text",
) -> np.ndarray:
    """Return each bucket's log ratio of target to raw probability, or all zeros if either corpus has no tokens.

    Both models are smoothed by the same fraction of their mass, so a bucket that is rare in both stays near zero.
    """
    target_counts, raw_counts = (
        count_ngrams(docs, config.buckets, text) for docs in (target, raw)
    )
    if not raw_counts.any():
        return np.zeros(config.buckets)
    expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
    return np.log(
        (target_counts + config.smoothing) / (expected_counts + config.smoothing)
    )


def fit_to_labels(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 100_000,
    config: ResamplingConfig = ResamplingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> tuple[np.ndarray, float]:
    """Fit the log ratios and the fraction to select from ``labels``: ids with a boolean ``label``, true for positives.

    The target corpus is the positives in a sample of at most ``sample_size`` labelled documents, and the raw corpus is
    all documents. The fraction is the sample's positive rate, or 1 if there are no labels. Null labels are ignored.
    """
    sample = sample_labelled_docs(docs, labels, sample_size, doc_id, text)
    fraction = sample.agg(
        F.coalesce(F.avg(F.col("label").cast("double")), F.lit(1.0))
    ).first()[0]
    return (
        fit_log_ratios(
            sample.filter("label"), docs.select(F.col(text).alias("text")), config
        ),
        fraction,
    )


def _weight_and_sample(
    texts: DataFrame, log_ratios: np.ndarray, fraction: float, config: ResamplingConfig
) -> DataFrame:
    """Replace the ``text`` of each row with its importance weight and sampling result. Rows must have a ``key``."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"the fraction to select must lie between 0 and 1, not {fraction}"
        )
    ratios_bc = share(texts.sparkSession, log_ratios)
    keep_cols = texts.drop("text").columns

    def score(chunk: pa.Array) -> list:
        bucket_ids, offsets = _hash_ngrams(chunk, len(ratios_bc.value))
        return [
            np.diff(offsets),
            reduce_lists(np.add, ratios_bc.value[bucket_ids].sum(axis=0), offsets),
        ]

    scored = materialize(
        add_computed_columns(
            texts, "text", "n_tokens bigint, log_ratio double", score, keep=keep_cols
        )
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64("key", F.lit(config.seed)), 12) + 0.5
    ) / 2.0**52
    log_weight = F.try_divide(
        F.col("log_ratio") * (config.nominal_tokens or F.col("n_tokens")), "n_tokens"
    )
    perturbed = scored.withColumns(
        {"log_weight": log_weight, "priority": log_weight - F.log(-F.log(uniform))}
    )
    k = math.floor(fraction * scored.count() + 0.5)
    ranked = with_global_rank(perturbed, [F.desc("priority"), "key"], "draw")
    return ranked.withColumn("kept", (F.col("draw") < k) & (F.col("n_tokens") > 0))


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    fraction: float,
    config: ResamplingConfig = ResamplingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Weight each document by its full text and sample a fraction of the rows. Returns each row's id and:

    - ``n_tokens`` and ``log_weight``;
    - ``priority``: the log weight plus Gumbel noise, hashed from seed, id and text so it is stable across retries;
    - ``draw``: the row's zero-based rank by descending priority;
    - ``kept``: whether the row is in the top k, where k is ``fraction`` of the row count, rounded to nearest.

    Null or blank texts have a null weight, rank last and are never kept. Ties are broken by id, and duplicate rows get
    consecutive ranks. Empty input returns no rows. Other columns are ignored. A text over 2 MB is processed in one
    piece and uses tens of times its size in task memory.
    """
    texts = docs.select(
        document_key(doc_id, text).alias("key"), F.col(text).alias("text")
    )
    ranked = _weight_and_sample(texts, log_ratios, fraction, config)
    return ranked.select(
        F.col("key.id").alias(doc_id),
        "n_tokens",
        "log_weight",
        "priority",
        "draw",
        "kept",
    )


def filter_resampled(
    docs: DataFrame,
    log_ratios: np.ndarray,
    fraction: float,
    config: ResamplingConfig = ResamplingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the documents `resample` keeps, with all columns. Duplicates are kept only if every copy is sampled."""
    aliased = AliasedFrame(docs)
    rows = addressed(aliased.rows)
    text_col = aliased[text]
    texts = rows.select(
        document_key(aliased[doc_id], text_col).alias("key"),
        "address",
        F.col(text_col).alias("text"),
    )
    ranked = _weight_and_sample(texts, log_ratios, fraction, config)
    selected = join_aggregated(
        ranked.filter("kept"),
        ranked.filter("not kept").select("key").distinct(),
        ["key"],
        "anti",
    )
    return aliased.restore(join_by_address(rows, selected.select("address"), text_col))
