"""Vectorized splitting of a batch of texts into dictionary-encoded words, without a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quadrille.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    ranges,
    reduce_lists,
    run_start_mask,
    mix64,
)

_ALL_BYTES = bytes(range(256))


def sliding_windows(
    offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start index and length of each sliding window of ``width`` words, and per-text window offsets.

    A non-empty text with fewer than ``width`` words produces one shorter window.
    """
    n_words = np.diff(offsets)
    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    return (
        ranges(offsets[:-1], n_windows),
        np.repeat(np.minimum(n_words, width), n_windows),
        lengths_to_offsets(n_windows),
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, in their original order. ``bounds`` holds the per-text word offsets.

    ``codes`` are indices into ``vocabulary``, the distinct words. ``data`` is the concatenated bytes of all texts;
    ``starts`` and ``ends`` are the byte offsets of each word in it, and ``text_bounds`` those of each text.
    """

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    data: bytes
    text_bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Unlike codes, hashes are stable across batches."""
        data, offsets = flatten_bytes(self.vocabulary)
        positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
        return reduce_lists(
            np.add, mix64(positions << 8 | np.frombuffer(data, np.uint8)), offsets
        )[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return sliding_windows(self.bounds, width)

    def window_codes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the `windows`, returning collision-free codes and per-text offsets."""
        starts, lengths, offsets = self.windows(width)
        padded = np.concatenate([self.codes, np.zeros(width, np.int32)])
        ngrams = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
        short_rows = np.flatnonzero(lengths < width)
        ngrams[short_rows] = np.where(
            np.arange(width) < lengths[short_rows, None], ngrams[short_rows], -1
        )
        windows = pa.Array.from_buffers(
            pa.binary(4 * width), len(ngrams), [None, pa.py_buffer(ngrams)]
        )
        return windows.dictionary_encode().indices.to_numpy(), offsets


class WordSplitter:
    """Splits texts into words, defined as maximal runs of UTF-8 bytes that match the same character class."""

    def __init__(self, *classes: bytes, lower: bool = False):
        """If ``lower`` is set, ASCII letters are lowercased before matching."""
        self._spelling = _ALL_BYTES.lower() if lower else _ALL_BYTES
        self._classes = bytes(
            next(
                (
                    class_id
                    for class_id, pattern in enumerate(classes, 1)
                    if re.fullmatch(pattern, bytes([byte]))
                ),
                0,
            )
            for byte in self._spelling
        )
        self._separators = bytes(byte for byte in _ALL_BYTES if not self._classes[byte])

    def __call__(self, texts: pa.Array) -> TokenizedTexts:
        data, text_offsets = flatten_bytes(texts)
        classes = np.frombuffer(data.translate(self._classes) + b"\0", np.uint8)
        is_boundary = run_start_mask(classes)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(classes[boundaries] != 0)
        starts = boundaries[word_runs]
        ends = boundaries[word_runs + 1]
        word_bytes = data.translate(self._spelling, self._separators)
        dict_array = to_binary_array(
            word_bytes, lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        word_offsets = np.searchsorted(starts, text_offsets)
        return TokenizedTexts(
            dict_array.indices.to_numpy(),
            word_offsets,
            dict_array.dictionary,
            starts,
            ends,
            data,
            text_offsets,
        )
