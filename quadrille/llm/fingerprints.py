"""Task-level helpers to fingerprint the phrases in a chunk of texts, decode them and compress them for a shuffle.

ASCII letters are lower-cased. Texts are split into segments on sentence punctuation and line breaks, and segments into
words on spaces and tabs. A phrase is a sequence of consecutive words within one segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quadrille.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    owners,
    ranges,
    run_start_mask,
    mix64,
)
from quadrille.llm.words import WordSplitter

_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_IS_DELIMITER = bytes(byte in _PHRASE_DELIMITERS for byte in range(256))

# Polynomial hashes are computed modulo 2^64. The base must be odd to have a modular inverse.
_HASH_BASE = 0x9E3779B97F4A7C15

_split_words = WordSplitter(b"[^ \t" + _PHRASE_DELIMITERS + b"]", lower=True)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class Phrases:
    """The phrases in a batch of texts. The same words in different ``groups`` count as distinct phrases."""

    def __init__(self, texts: pa.Array, groups: pa.Array):
        self.words = _split_words(texts)
        self._groups = groups.cast(pa.large_binary())

    def tally(
        self, max_len: int, seeds: np.ndarray, bits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each length from 1, yield the distinct phrases' fingerprints, one start word index each, and counts.

        ``seeds`` holds a hash of each text's group. With prefix sums of hash(word k) * base^k, the polynomial hash of a
        phrase of any length takes one subtraction and one multiplication. Sorting by fingerprint only makes occurrences
        adjacent: they are merged only if their words are equal, so a hash collision produces multiple entries.
        """
        words = self.words
        text_idx = owners(self.words.bounds)
        delimiter_positions = np.flatnonzero(
            np.frombuffer(words.data.translate(_IS_DELIMITER), bool)
        )
        segment = np.searchsorted(delimiter_positions, words.starts) + text_idx
        group = self._groups.dictionary_encode().indices.to_numpy()[text_idx]
        seed = seeds.view(np.uint64)[text_idx]
        prefix_sums = np.zeros(len(text_idx) + 1, np.uint64)
        np.cumsum(
            words.hashes() * _powers(_HASH_BASE, len(text_idx)), out=prefix_sums[1:]
        )
        inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(text_idx))

        for length in range(1, min(max_len, len(text_idx)) + 1):
            starts = np.flatnonzero(
                segment[length - 1 :] == segment[: len(segment) - length + 1]
            )
            hashes = (
                prefix_sums[starts + length] - prefix_sums[starts]
            ) * inverse_powers[starts] + seed[starts]
            fingerprints = mix64(hashes >> (64 - bits))
            order = approximate_argsort(fingerprints)
            starts = starts[order]
            is_new = run_start_mask(group[starts])
            for offset in range(length):
                is_new |= run_start_mask(words.codes[starts + offset])
            run_starts = np.flatnonzero(is_new)
            yield fingerprints[order[run_starts]], starts[run_starts], np.diff(
                run_starts, append=len(starts)
            )

    def spell(
        self, text_idx: np.ndarray, offset: np.ndarray, length: np.ndarray
    ) -> pa.Array:
        """Decode the phrases at the given texts and word offsets as space-joined words, a line feed and the group."""
        codes = self.words.codes[ranges(self.words.bounds[text_idx] + offset, length)]
        space, line_feed = (
            pa.scalar(byte, pa.large_binary()) for byte in (b" ", b"\n")
        )
        phrases = pc.binary_join(
            to_list_array(
                self.words.vocabulary.take(codes), lengths_to_offsets(length)
            ),
            space,
        )
        return pc.binary_join_element_wise(
            phrases, self._groups.take(text_idx), line_feed
        )


def approximate_argsort(values: np.ndarray) -> np.ndarray:
    """Argsort 64-bit values by their high bits. Sorting with the indices in the low bits is faster than np.argsort."""
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    return (
        np.sort(values & ~index_mask | np.arange(len(values), dtype=np.uint64))
        & index_mask
    ).view(np.int64)


def compress_bytes(data: bytes) -> bytes:
    return len(data).to_bytes(4) + pa.compress(data, "zstd", asbytes=True)


def expand(squeezed: bytes) -> bytes:
    return pa.decompress(
        squeezed[4:], int.from_bytes(squeezed[:4]), "zstd", asbytes=True
    )


def pack_columns(columns: np.ndarray) -> bytes:
    """Compress integer columns, grouping bytes by significance (byte shuffle) so that unused bytes compress away."""
    return compress_bytes(np.ascontiguousarray(columns.T).view(np.uint8).T.tobytes())


def unpack_columns(
    packed: pa.Array, n_columns: int, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress several `pack_columns` results and return the concatenated columns and each result's offsets."""
    width = n_columns * np.dtype(dtype).itemsize
    blocks = [
        np.frombuffer(expand(value), np.uint8).reshape(width, -1)
        for value in packed.to_pylist()
    ]
    byte_planes = np.hstack([np.empty((width, 0), np.uint8), *blocks])
    return np.ascontiguousarray(byte_planes.T).view(dtype).T, lengths_to_offsets(
        [block.shape[1] for block in blocks]
    )
