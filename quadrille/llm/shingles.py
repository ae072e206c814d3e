"""Executor-side MinHash sketching and Jaccard comparison of word shingle sets within bounded groups.

Text is ASCII-lowercased and split on ASCII whitespace. Neither comparison step enumerates all matching pairs. Both
skip sets already known to be connected, so a group of near-duplicates costs about one comparison per member.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from quadrille.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    owners,
    chunk_ranges,
    ranges,
    reduce_lists,
    run_start_mask,
    mix64,
    union_clusters,
)
from quadrille.llm.words import WordSplitter

# MinHash signature size. Each token is the low 16 bits of the set's minimum hash under one permutation.
SKETCH_TOKENS, TOKEN_BYTES = 128, 2

_PERMUTATIONS = mix64(np.arange(SKETCH_TOKENS)).astype(np.uint32) | 1

# Number of shingles permuted per chunk, sized to fit in the CPU cache.
_CACHED_SHINGLES = 1 << 16

_split_words = WordSplitter(rb"[^\x20\x09-\x0D]", lower=True)


def hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the per-text offsets."""
    words = _split_words(texts)
    starts, lengths, offsets = words.windows(width)
    word_hashes = words.hashes()
    shingles = np.zeros(len(starts), np.uint64)
    for i, multiplier in enumerate(mix64(np.arange(width)) | 1):
        shingles += (
            word_hashes.take(starts + i, mode="clip") * multiplier * (lengths > i)
        )
    shingles = mix64(shingles)
    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    is_first = run_start_mask(shingles) | run_start_mask(owners(offsets))
    return shingles[is_first], lengths_to_offsets(
        reduce_lists(np.add, is_first, offsets)
    )


def sketch(texts: pa.Array, width: int) -> list:
    """Return the size, 128-bit digest and MinHash signature of each text's shingle set."""
    shingles, offsets = hash_shingle_sets(texts, width)
    digests = [
        hashlib.blake2b(shingles[start:stop], digest_size=16).digest()
        for start, stop in pairwise(offsets)
    ]

    nonempty = np.flatnonzero(np.diff(offsets))
    nonempty_offsets = np.append(offsets[nonempty], offsets[-1])
    signatures = np.zeros((len(texts), SKETCH_TOKENS), np.uint16)
    for lo, hi in chunk_ranges(nonempty_offsets, _CACHED_SHINGLES):
        values = (
            shingles[nonempty_offsets[lo] : nonempty_offsets[hi]].astype(np.uint32) | 1
        )
        starts = nonempty_offsets[lo:hi] - nonempty_offsets[lo]
        signatures[nonempty[lo:hi]] = np.transpose(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in _PERMUTATIONS
            ]
        )
    return [
        np.diff(offsets),
        digests,
        to_binary_array(
            signatures, np.arange(len(texts) + 1) * SKETCH_TOKENS * TOKEN_BYTES
        ),
    ]


def find_candidate_clusters(
    batch: pa.RecordBatch,
    group_offsets: np.ndarray,
    threshold_pct: int,
    min_matches: int,
) -> np.ndarray:
    """Compare MinHash signatures within each group and return, per row, the first row index of its candidate cluster.

    ``batch`` has ``label``, ``n_shingles`` and ``tokens``. Two rows are a candidate pair if their labels differ, their
    set sizes allow a Jaccard similarity of ``threshold_pct`` percent, and at least ``min_matches`` tokens match.
    """
    signatures = np.frombuffer(flatten_bytes(batch["tokens"])[0], np.uint16).reshape(
        -1, SKETCH_TOKENS
    )
    labels = batch["label"].to_numpy()
    sizes = batch["n_shingles"].to_numpy()
    clusters = np.arange(len(batch))
    active_rows = np.arange(len(batch))
    group_ends = group_offsets[1:][owners(group_offsets)]
    for distance in range(1, np.diff(group_offsets).max()):
        active_rows = active_rows[active_rows + distance < group_ends[active_rows]]
        left, right = active_rows, active_rows + distance
        sizes_compatible = 100 * np.minimum(
            sizes[left], sizes[right]
        ) >= threshold_pct * np.maximum(sizes[left], sizes[right])
        left = left[
            sizes_compatible
            & (labels[left] != labels[right])
            & (clusters[left] != clusters[right])
        ]
        left = left[
            np.count_nonzero(signatures[left] == signatures[left + distance], axis=1)
            >= min_matches
        ]
        union_clusters(clusters, left, left + distance)
    return clusters


def verify_candidate_links(
    batch: pa.RecordBatch, group_offsets: np.ndarray, threshold_pct: int, width: int
) -> Iterator[tuple[int, int]]:
    """Check exact Jaccard similarity within each group and yield label pairs that span each connected component.

    Shingles are compared by their words rather than by hash. ``batch`` has ``label`` and ``text``. Rows with the same
    label are treated as already connected.
    """
    codes, code_offsets = _split_words(batch["text"]).window_codes(width)
    keys = np.sort(owners(code_offsets) << 32 | codes)
    keys = keys[run_start_mask(keys)]
    shingles = keys & 0xFFFFFFFF
    starts = np.searchsorted(keys, np.arange(len(batch) + 1) << 32)
    labels = batch["label"].to_numpy()
    sizes = np.diff(starts)
    in_current_set = np.zeros(len(codes), bool)

    for start, stop in pairwise(group_offsets):
        unvisited, frontier, matched_labels = np.arange(start, stop), [], []
        while len(unvisited):
            if not frontier and not len(matched_labels):
                root = labels[unvisited[0]]
                matched_labels = [root]
            if len(matched_labels):
                is_matched = np.isin(labels[unvisited], matched_labels)
                frontier = [*frontier, *unvisited[is_matched]]
                unvisited = unvisited[~is_matched]
                other_shingles = shingles[ranges(starts[unvisited], sizes[unvisited])]
                other_starts = lengths_to_offsets(sizes[unvisited])[:-1]
            current = frontier.pop()
            current_shingles = shingles[starts[current] : starts[current + 1]]
            in_current_set[current_shingles] = True
            overlap = np.add.reduceat(in_current_set[other_shingles], other_starts)
            in_current_set[current_shingles] = False
            matched_labels = np.unique(
                labels[
                    unvisited[
                        100 * overlap
                        >= threshold_pct * (sizes[current] + sizes[unvisited] - overlap)
                    ]
                ]
            )
            yield from ((root, label) for label in matched_labels)
