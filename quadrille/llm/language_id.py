"""Language identification by error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a binary codeword, and each bit has a binary classifier over hashed character n-grams. The
predicted language is the one whose codeword is nearest to the classifier outputs, which tolerates a few bit errors.
Decoding is loss-weighted (Escalera, Pujol and Radeva, 2010): each bit contributes its logistic loss, weighted by that
classifier's measured reliability for the language.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrille.llm.arrays import to_list_array, reduce_lists, mix64
from quadrille.llm.boosted_trees import logistic
from quadrille.llm.frames import add_computed_columns, iter_chunks, share
from quadrille.llm.words import WordSplitter
from quadrille.operators.payloads import map_batches
from quadrille.workspace import materialize

UNDETERMINED_LANGUAGE = "und"

_LONGEST_NGRAM = 5

# Additive smoothing: the probability mass per language that is spread uniformly over all buckets, seen or unseen.
_SMOOTHING = 0.01

# Pseudo-count added to a text's n-gram count when averaging evidence, so short texts get less confident predictions.
_PRIOR_NGRAMS = 40

_split_words = WordSplitter(rb"[a-z\x80-\xff]", lower=True)


class _Ngrams:
    """Character n-grams of the space-padded words in a batch of texts. Each distinct word is processed only once."""

    def __init__(self, texts: pa.Array):
        self._words = _split_words(texts)
        vocab_text = (
            b" ".join([b"", *self._words.vocabulary.to_pylist(), b""])
            .decode(errors="replace")
            .lower()
        )
        self._points = np.frombuffer(vocab_text.encode("utf-32-le"), "<u4")
        self._spaces = np.flatnonzero(self._points == ord(" "))

    def has_letter(self) -> np.ndarray:
        return self._per_text(
            np.logical_or, np.strings.isalpha(self._points.view("<U1"))
        )

    def counts(self, buckets: int) -> np.ndarray:
        word_counts = np.bincount(
            self._words.codes, minlength=len(self._words.vocabulary)
        )
        weights = np.append(np.repeat(word_counts, np.diff(self._spaces)), 0)
        return sum(
            np.bincount(bucket_ids, weights, buckets + 1)[:buckets]
            for bucket_ids in self._buckets(buckets)
        )

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        """Return each classifier's smoothed mean weight per text, with the shrinkage factor in the last column."""
        char_scores = np.zeros((len(self._points), weights.shape[1]), np.float32)
        for bucket_ids in self._buckets(len(weights) - 1):
            char_scores += weights.take(bucket_ids, axis=0)
        sums = self._per_text(np.add, char_scores).astype(np.float64)
        return sums / (sums[:, -1:] + _PRIOR_NGRAMS)

    def _buckets(self, buckets: int) -> Iterator[np.ndarray]:
        """For each n, yield the hash bucket of the n-gram at each position, or ``buckets`` if it overruns its word."""
        hashes = np.zeros(len(self._points), np.uint64)
        in_word = np.ones(len(self._points), bool)
        in_word[-1] = False
        for n in range(_LONGEST_NGRAM):
            last_char = np.roll(self._points, -n)
            hashes = mix64(hashes + last_char)
            bucket_ids = (
                (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            ).view(np.int64)
            yield np.where(in_word if n else last_char != ord(" "), bucket_ids, buckets)
            in_word &= (last_char != ord(" ")) | (n == 0)

    def _per_text(self, ufunc: np.ufunc, char_values: np.ndarray) -> np.ndarray:
        word_values = reduce_lists(ufunc, char_values, self._spaces)
        return reduce_lists(
            ufunc, word_values.take(self._words.codes, axis=0), self._words.bounds
        )


@dataclass(frozen=True)
class LanguageIdModel:
    """A fitted language identification model. Its size depends only on the number of buckets and bits.

    ``codewords`` (values -1 and 1) and ``reliability`` have one row per language and one column per bit. ``weights``
    has one row per bucket plus a final row of zeros, and one column per bit plus a final column that counts n-grams.
    ``calibration`` holds the slope and intercept that convert each bit's evidence to log odds.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray
    reliability: np.ndarray

    def distances(self, log_odds: np.ndarray) -> np.ndarray:
        """Return the weighted mean loss of each language's codeword for each row of log odds."""
        positive_loss = np.logaddexp(0, -log_odds)
        negative_loss = np.logaddexp(0, log_odds)
        is_positive = self.codewords > 0
        return (
            positive_loss @ (self.reliability * is_positive).T
            + negative_loss @ (self.reliability * ~is_positive).T
        )


def design_codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for up to six languages, otherwise the best-separated of 200 random balanced codes."""
    if n_languages <= 6:
        splits = np.arange(1, 1 << max(n_languages - 1, 0))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(0)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.tile(np.arange(n_languages)[:, None] % 2 * 2 - 1, n_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _count_ngrams(
    sample_df: DataFrame, languages: list[str], buckets: int
) -> np.ndarray:
    """Return one row of n-gram counts per language. Aggregation runs on executors, and only totals are collected."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for language in pc.unique(batch["language"]).to_pylist():
                chunks = iter_chunks(
                    [batch.filter(pc.equal(batch["language"], language))], "text"
                )
                counts = sum(_Ngrams(chunk["text"]).counts(buckets) for chunk in chunks)
                yield [
                    languages.index(language) * buckets + np.flatnonzero(counts),
                    counts[counts > 0],
                ]

    totals = (
        map_batches(sample_df, "cell bigint, n double", count_batches)
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(
        totals["cell"].to_numpy(), totals["n"].to_numpy(), len(languages) * buckets
    ).reshape(-1, buckets)


def _classifier_weights(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Compute naive Bayes weights. Each class of a bit uses the maximum n-gram likelihood among its languages."""
    n_buckets = counts.shape[1]
    n_bits = codewords.shape[1]
    log_likelihoods = np.log(
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        + _SMOOTHING / n_buckets
    )
    weights = np.zeros((n_buckets + 1, n_bits + 1), np.float32)
    weights[:-1, -1] = 1
    for bit, signs in enumerate(codewords.T):
        weights[:-1, bit] = log_likelihoods[signs > 0].max(axis=0) - log_likelihoods[
            signs < 0
        ].max(axis=0)
    return weights


def _calibrate(
    inputs: np.ndarray, signs: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    """Fit a logistic regression by Newton's method. The L2 penalty keeps coefficients finite on separable data."""
    coefs = np.zeros(inputs.shape[1])
    for _ in range(25):
        probs = logistic(inputs @ coefs)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + l2_penalty * np.eye(
            len(coefs)
        )
        coefs -= np.linalg.solve(
            hessian, inputs.T @ (probs - (signs > 0)) + l2_penalty * coefs
        )
    return coefs


def _log_odds(evidence: np.ndarray, calibration: np.ndarray) -> np.ndarray:
    return evidence[:, :-1] * calibration[:, 0] + evidence[:, -1:] * calibration[:, 1]


def _chunk_bytes(weights: np.ndarray) -> int:
    """Return the chunk size. Tasks hold one value per character and bit, so longer codewords need smaller chunks."""
    return (16 << 20) // max(weights.shape[1], 8)


def fit_language_model(
    docs: DataFrame,
    per_language: int = 10_000,
    calibration_rows: int = 1_000,
    buckets: int = 1 << 18,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "lang",
) -> LanguageIdModel:
    """Train a model on the languages in the ``label`` column, skipping rows with a null label.

    The classifiers train on about ``per_language`` full texts per language, sampled by a hash of id and text, or on all
    texts if there are fewer. At most ``calibration_rows`` of those are used to fit each bit's scale and reliability.
    """
    uniform = F.shiftrightunsigned(F.xxhash64(doc_id, text), 11) / 2.0**53
    df = docs.select(
        F.col(label).alias("language"),
        F.col(text).alias("text"),
        uniform.alias("chance"),
    )
    counts_df = materialize(
        df.filter(F.col("language").isNotNull()).groupBy("language").count()
    )
    languages = sorted(row.language for row in counts_df.collect())

    def sample_per_language(size: int) -> DataFrame:
        return (
            df.join(counts_df, "language")
            .filter(F.col("chance") * F.col("count") < size)
            .select("language", "text")
        )

    codewords = design_codewords(len(languages))
    weights = _classifier_weights(
        _count_ngrams(sample_per_language(per_language), languages, buckets), codewords
    )
    shared_weights = share(docs.sparkSession, weights)
    n_cols = weights.shape[1]

    def compute_evidence(texts: pa.Array) -> list:
        return [
            to_list_array(
                _Ngrams(texts).evidence(shared_weights.value).ravel(),
                np.arange(len(texts) + 1) * n_cols,
            )
        ]

    calibration_df = sample_per_language(calibration_rows)
    evidence_df = add_computed_columns(
        calibration_df,
        "text",
        "evidence array<double>",
        compute_evidence,
        ["language"],
        _chunk_bytes(weights),
    )
    row_number = F.row_number().over(
        Window.partitionBy("language").orderBy(F.xxhash64("evidence"))
    )
    table = (
        evidence_df.withColumn("place", row_number)
        .filter(F.col("place") <= calibration_rows)
        .toArrow()
    )
    evidence = (
        table["evidence"].combine_chunks().flatten().to_numpy().reshape(-1, n_cols)
    )
    label_indices = pc.index_in(
        table["language"], pa.array(languages, pa.string())
    ).to_numpy()
    signs = codewords[label_indices]
    calibration = np.reshape(
        [
            _calibrate(evidence[:, [bit, -1]], signs[:, bit])
            for bit in range(n_cols - 1)
        ],
        (-1, 2),
    )
    n_correct = np.ones(codewords.shape)
    np.add.at(n_correct, label_indices, _log_odds(evidence, calibration) * signs > 0)
    return LanguageIdModel(
        languages,
        codewords,
        weights,
        calibration,
        n_correct / n_correct.sum(axis=1, keepdims=True),
    )


def identify_language(
    docs: DataFrame,
    model: LanguageIdModel,
    min_gap: float = 1.0,
    text: str = "text",
    keep: Collection[str] | None = None,
) -> DataFrame:
    """Predict each document's language from its full text, independently of other rows and without a shuffle. Adds:

    - ``lang_pred``: the language with the nearest codeword, with ties broken by name;
    - ``score``: its likelihood normalized over all codewords, from 0 to 1;
    - ``runner_up``: the second-nearest language, if any;
    - ``ambiguous``: whether the mean loss margin to the runner-up is below ``min_gap``, as for mixed or very short texts.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Duplicate rows get identical results, and empty input produces empty output.

    Existing columns with the same names are overwritten. A text over 2 MB is processed in one piece and needs tens of
    times its size in task memory.
    """
    shared_model = share(docs.sparkSession, model)

    def predict(texts: pa.Array) -> list:
        task_model = shared_model.value
        ngrams = _Ngrams(texts)
        labels = pa.array([*task_model.languages, None, None], pa.string())
        distances = np.full(
            (len(texts), len(labels)), np.finfo(np.float32).max, np.float64
        )
        distances[:, :-2] = task_model.distances(
            _log_odds(ngrams.evidence(task_model.weights), task_model.calibration)
        )
        ranking = np.argsort(distances.round(12), axis=1, kind="stable")
        margins = np.take_along_axis(distances, ranking, axis=1) - distances.min(
            axis=1, keepdims=True
        )
        score = 1 / np.exp(-max(task_model.codewords.shape[1], 1) * margins).sum(axis=1)
        is_known = ngrams.has_letter() & bool(task_model.languages)
        best, runner_up = (
            labels.take(np.where(is_known, ranking[:, n], len(labels) - 1))
            for n in range(2)
        )
        return [
            best.fill_null(UNDETERMINED_LANGUAGE),
            score * is_known,
            runner_up,
            is_known & (margins[:, 1] < min_gap),
        ]

    output_schema = (
        "lang_pred string, score double, runner_up string, ambiguous boolean"
    )
    return add_computed_columns(
        docs, text, output_schema, predict, keep, _chunk_bytes(model.weights)
    )
