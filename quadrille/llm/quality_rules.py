"""Document quality filtering from text statistics, using two fixed rules and boosted trees trained on labels.

The model is trained on a bounded sample. Feature extraction and scoring then run over all documents in a single pass
with no shuffle. Words are delimited by ASCII whitespace and are case-sensitive.
"""

from __future__ import annotations

import string
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadrille.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    owners,
    reduce_lists,
    run_start_mask,
)
from quadrille.llm.boosted_trees import BoostingConfig, Forest, fit_forest
from quadrille.llm.frames import add_computed_columns, sample_labelled_docs
from quadrille.llm.words import WordSplitter

# Fixed rule thresholds: minimum word count, maximum percentage of words in repeated n-grams, and n-gram length.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Feature name -> (numerator, optional denominator, monotonic constraint). The score is non-increasing in features
# with constraint -1 and non-decreasing in those with constraint 1.
FEATURES = {
    "words": ("n_words", None, 0),
    "word_length": ("word_chars", "n_words", 0),
    "line_length": ("n_words", "n_lines", 0),
    "symbol_share": ("n_symbols", "word_chars", -1),
    "capital_share": ("n_capitals", "word_chars", -1),
    "digit_share": ("n_digits", "word_chars", 0),
    "punctuation_share": ("n_punctuation", "word_chars", 0),
    "duplicate_line_share": ("n_dup_lines", "n_lines", -1),
    "repeat_share": ("n_repeat_words", "n_words", -1),
    "top_word_share": ("n_top_word", "n_words", -1),
    "distinct_word_share": ("n_distinct_words", "n_words", 1),
}

_REPORTED_STATS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Byte classes to count. Order matters: each byte is assigned to the first class that contains it.
_BYTE_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_spaces": string.whitespace.encode(),
    "n_continuations": bytes(range(0x80, 0xC0)),
    "n_others": bytes(range(256)),
}
_BYTE_TO_CLASS = bytes(
    next(i for i, members in enumerate(_BYTE_CLASSES.values()) if byte in members)
    for byte in range(256)
)

_split_words = WordSplitter(rb"[^\x20\x09-\x0D]")
_split_lines = WordSplitter(rb"[^\n]")


def _count_codes_per_doc(
    codes: np.ndarray, doc_indices: np.ndarray, n_docs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by (document, code) and return the sort order, the count per group, and per-document count offsets."""
    keys = doc_indices << 32 | codes
    order = np.argsort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    return (
        order,
        np.diff(run_starts, append=len(keys)),
        lengths_to_offsets(np.bincount(doc_indices[run_starts], minlength=n_docs)),
    )


def _count(texts: pa.Array) -> dict[str, np.ndarray]:
    words = _split_words(texts)
    lines = _split_lines(texts)
    n_docs = len(texts)
    classes = np.frombuffer(words.data.translate(_BYTE_TO_CLASS), np.uint8)
    class_counts = [
        np.bincount(doc, minlength=len(_BYTE_CLASSES))
        for doc in np.split(classes, words.text_bounds[1:-1])
    ]
    counts = dict(zip(_BYTE_CLASSES, np.transpose(class_counts)), n_words=words.counts)
    counts["word_chars"] = (
        np.diff(words.text_bounds) - counts["n_spaces"] - counts["n_continuations"]
    )

    _, frequencies, offsets = _count_codes_per_doc(
        words.codes, owners(words.bounds), n_docs
    )
    counts["n_distinct_words"], counts["n_top_word"] = np.diff(offsets), reduce_lists(
        np.maximum, frequencies, offsets
    )

    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    _, frequencies, offsets = _count_codes_per_doc(
        lines.codes[has_word], owners(lines.bounds)[has_word], n_docs
    )
    counts["n_lines"] = reduce_lists(np.add, frequencies, offsets)
    counts["n_dup_lines"] = counts["n_lines"] - np.diff(offsets)

    ngram_codes, offsets = words.window_codes(REPEAT_WINDOW)
    order, frequencies, _ = _count_codes_per_doc(ngram_codes, owners(offsets), n_docs)
    repeat_starts = words.windows(REPEAT_WINDOW)[0][
        order[np.repeat(frequencies > 1, frequencies)]
    ]
    repeat_ends = np.zeros(len(words.codes), np.int64)
    repeat_ends[repeat_starts] = repeat_starts + REPEAT_WINDOW
    counts["n_repeat_words"] = reduce_lists(
        np.add,
        np.maximum.accumulate(repeat_ends) > np.arange(len(repeat_ends)),
        words.bounds,
    )
    return counts


def _features(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[num] / np.maximum(counts.get(denom, 1), 1)
            for num, denom, _ in FEATURES.values()
        ]
    )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    config: BoostingConfig = BoostingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> Forest:
    """Train a quality classifier. ``labels`` has document IDs and a boolean ``label`` that is true for good documents.

    At most ``sample_size`` labelled documents are used, and their `FEATURES` are collected to the driver without the
    text. Null labels are skipped. With no labels the model accepts every document, so only the fixed rules apply.
    """

    def extract_features(texts: pa.Array) -> list:
        return [
            to_list_array(
                _features(_count(texts)).ravel(),
                np.arange(len(texts) + 1) * len(FEATURES),
            )
        ]

    sample = sample_labelled_docs(docs, labels, sample_size, doc_id, text)
    features_df = add_computed_columns(
        sample, "text", "features array<double>", extract_features, keep=["label"]
    )
    table = features_df.orderBy("features", "label").limit(sample_size).toArrow()
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_forest(
        features,
        table["label"].to_numpy(),
        [constraint for *_, constraint in FEATURES.values()],
        config,
    )


def apply_quality_rules(
    docs: DataFrame,
    forest: Forest,
    threshold: float = 0.5,
    text: str = "text",
    keep: Collection[str] | None = None,
) -> DataFrame:
    """Compute statistics and a quality score over the full text of each document. Adds these columns:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text;
    - ``base_failed``: the text has fewer than 20 words, or more than 30% of its words are in repeated 8-grams;
    - ``quality``: the predicted probability that the document is good;
    - ``kept``: the fixed rules pass and ``quality`` is greater than or equal to ``threshold``.

    Null or empty text has no words and fails. Duplicate rows get identical results, and empty input returns no rows.

    Existing columns with these names are overwritten. A text larger than 2 MB is still processed in one piece, and
    needs tens of times its size in task memory.
    """

    def score_texts(texts: pa.Array) -> list:
        counts = _count(texts)
        n_words = counts["n_words"]
        quality = forest.probabilities(_features(counts))
        failed = (n_words < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        return [
            *(counts[name] for name in _REPORTED_STATS),
            failed,
            ~failed & (quality >= threshold),
            quality,
        ]

    schema = (
        "".join(f"{name} bigint, " for name in _REPORTED_STATS)
        + "base_failed boolean, kept boolean, quality double"
    )
    return add_computed_columns(docs, text, schema, score_texts, keep)
