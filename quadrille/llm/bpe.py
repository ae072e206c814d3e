"""Byte-pair encoding (BPE) and decoding using the vocabulary and merges from a tokenizer file.

The symbols of many words are stored in one flat array. In each pass, every word merges its lowest-ranked pair, and the
ranks of all changed pairs are looked up with one vectorized binary search over the sorted pair keys. The ``tokenizers``
library only normalizes and pre-tokenizes the text, so that its Unicode tables apply; it receives no vocabulary or merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quadrille.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    owners,
    ranges,
    run_start_mask,
)
from quadrille.llm.frames import CHUNK_BYTES, add_computed_columns, share, sizes
from quadrille.llm.pieces import PieceCache

_NO_MERGE = np.iinfo(np.int32).max

# A word needs one pass per merge rank it uses. Above this many symbols, it is worth searching for split points.
_LONG_WORD = 32


def _byte_alphabet() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to its byte. Visible Latin-1 characters map to their code point."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }


def _boundary_symbols(merges: np.ndarray) -> np.ndarray:
    """Return the first and last base symbol of each token id, or all zeros if the merges make any of them ambiguous."""
    first_symbols, last_symbols = (
        list(range(merges.max(initial=0) + 1)) for _ in range(2)
    )
    for left, right, result in merges.tolist():
        first_symbols[result], last_symbols[result] = (
            first_symbols[left],
            last_symbols[right],
        )
    boundaries, (left, right, result) = (
        np.array([first_symbols, last_symbols]),
        merges.T,
    )
    return (
        boundaries
        * (boundaries[:, result] == [boundaries[0, left], boundaries[1, right]]).all()
    )


class MergeTable:
    """BPE merge rules in rank order, each given as (left id, right id, result id)."""

    def __init__(self, merges: np.ndarray):
        left, right, self._results = merges.T
        rank_by_token = np.full(merges.max(initial=0) + 1, -1)
        rank_by_token[self._results] = ranks = np.arange(len(merges))
        if (np.maximum(rank_by_token[left], rank_by_token[right]) >= ranks).any():
            raise ValueError(
                "every merge must come after those that make its two parts"
            )
        pair_keys = left << 32 | right
        order = np.argsort(pair_keys)
        self._keys = np.append(pair_keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._firsts, self._lasts = _boundary_symbols(merges)
        self._seams = np.unique(self._lasts[left] << 32 | self._firsts[right])

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each word until no mergeable pair remains. Later passes skip finished words."""
        result = symbols.astype(np.int64)
        positions = np.arange(len(symbols))
        word_ids = owners(self._parts(symbols, offsets))
        ranks = np.empty(len(symbols), np.int32)
        stale_indices = positions
        while len(positions):
            word_starts = np.flatnonzero(run_start_mask(word_ids))
            ranks[stale_indices] = self._rank(
                result[positions[stale_indices]],
                result[positions.take(stale_indices + 1, mode="clip")],
            )
            ranks[word_starts - 1] = _NO_MERGE
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(word_ids)),
            )
            is_active = min_ranks != _NO_MERGE

            # When pairs overlap, as in "aaa", merge every other pair starting from the left.
            to_merge = np.flatnonzero(is_active & (ranks == min_ranks))
            run_starts = np.maximum.accumulate(
                to_merge * (np.diff(to_merge, prepend=-2) > 1)
            )
            to_merge = to_merge[(to_merge - run_starts) % 2 == 0]
            result[positions[to_merge]], result[positions[to_merge + 1]] = (
                self._results[ranks[to_merge]],
                -1,
            )

            is_active[to_merge + 1], ranks[to_merge] = False, -1
            active_indices = np.flatnonzero(is_active)
            positions = positions[active_indices]
            word_ids = word_ids[active_indices]
            ranks = ranks[active_indices]
            merged_indices = np.flatnonzero(ranks < 0)
            stale_indices = np.concatenate([merged_indices, merged_indices - 1])
        return result[result >= 0], lengths_to_offsets(result >= 0)[offsets]

    def _parts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return offsets that also split long words where no merge can cross, so the parts merge in the same passes."""
        long_words = np.flatnonzero(np.diff(offsets) > _LONG_WORD)
        candidates = ranges(offsets[long_words] + 1, np.diff(offsets)[long_words] - 1)
        pair_keys = self._lasts.take(
            symbols[candidates - 1], mode="clip"
        ) << 32 | self._firsts.take(symbols[candidates], mode="clip")
        return np.sort(
            np.append(offsets, candidates[~np.isin(pair_keys, self._seams)]),
            kind="stable",
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = np.searchsorted(self._keys, pair_keys)
        return np.where(
            self._keys[indices] == pair_keys, self._ranks[indices], _NO_MERGE
        )


class BytePairCodec:
    """A byte-level BPE model loaded from tokenizer JSON, with an optional end-of-word suffix."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        alphabet = _byte_alphabet()
        _validate_tokenizer_config(config)
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merge_pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merge_ids = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merge_pairs
        ]
        self._merges = MergeTable(np.array(merge_ids, np.int64).reshape(-1, 3))
        self._cache = PieceCache(config)
        empty_model_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
            "post_processor": None,
        }
        self._splitter = Tokenizer.from_str(json.dumps(config | empty_model_config))

        # Represent each added token as a single-symbol word, using a placeholder character outside the alphabet.
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        first_placeholder = ord(max(alphabet)) + 1
        self._added = {
            content: chr(first_placeholder + i)
            for i, content in enumerate(added_tokens)
        }
        longest_first_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first_pattern or '(?!)'})")
        self._inner_symbols, self._last_symbols = np.tile(
            [0] * first_placeholder + list(added_tokens.values()), (2, 1)
        )
        for char in alphabet:
            self._inner_symbols[ord(char)] = vocabulary[char]
            self._last_symbols[ord(char)] = vocabulary[char + suffix]

        self._decodes_bytes = config["decoder"] is not None
        token_bytes = [None] * (max((vocabulary | added_tokens).values()) + 1)
        for token, token_id in (vocabulary | added_tokens).items():
            is_byte_level = self._decodes_bytes and all(c in alphabet for c in token)
            token_bytes[token_id] = (
                bytes(map(alphabet.get, token)) if is_byte_level else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        return to_list_array(*self._cache.encode(texts, self._encode_pieces))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        offsets = lengths_to_offsets(sizes(id_lists))
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        separator = pa.scalar(b"" if self._decodes_bytes else b" ", pa.large_binary())
        texts = pc.binary_join(to_list_array(tokens, offsets), separator)
        return (
            pa.array([data.decode(errors="replace") for data in texts.to_pylist()])
            if self._decodes_bytes
            else texts
        )

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        normalizer = self._splitter.normalizer
        pre_tokenize = self._splitter.pre_tokenizer.pre_tokenize_str
        normalize = str if normalizer is None else normalizer.normalize_str
        words, piece_offsets = [], [0]
        for piece in pieces:
            for segment in self._added_pattern.split(piece):
                placeholder = self._added.get(segment)
                words += (
                    [placeholder]
                    if placeholder
                    else [word for word, _ in pre_tokenize(normalize(segment))]
                )
            piece_offsets.append(len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        symbols = self._inner_symbols[code_points]
        symbols[offsets[1:] - 1] = self._last_symbols[code_points[offsets[1:] - 1]]
        ids, offsets = self._merges.apply(symbols, offsets)
        return ids, offsets[piece_offsets]


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        raise ValueError("the tokenizer is not a byte-level BPE")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    flags = ["lstrip", "rstrip", "single_word"] + ["normalized"] * bool(
        config["normalizer"]
    )
    unsupported += [
        flag for flag in flags if any(token[flag] for token in config["added_tokens"])
    ]
    unsupported += {decoder["type"]} - {"ByteLevel"}
    if unsupported:
        raise ValueError(
            f"the tokenizer uses options that are not supported: {', '.join(unsupported)}"
        )


def encode_texts(
    df: DataFrame,
    codec: BytePairCodec,
    text_col: str = "text",
    keep: Collection[str] | None = None,
    with_decoded: bool = False,
) -> DataFrame:
    """Add an ``ids`` column of token ids and, optionally, the ``decoded`` column of `decode_ids` in the same pass.

    No special tokens are inserted, and there is no truncation or padding. A special token that appears in the text is
    encoded as its own id. Null or empty text produces no ids, duplicate rows get identical ids, and empty input returns
    no rows. Existing columns with the same names are overwritten. A text larger than 2 MB is processed whole in one
    task, using tens of times its size in memory.
    """
    codec_broadcast = share(df.sparkSession, codec)

    def encode_batch(texts: pa.Array) -> list:
        ids = codec_broadcast.value.encode(texts)
        return [ids, codec_broadcast.value.decode(ids)] if with_decoded else [ids]

    return add_computed_columns(
        df,
        text_col,
        "ids array<int>" + ", decoded string" * with_decoded,
        encode_batch,
        keep,
    )


def decode_ids(
    df: DataFrame,
    codec: BytePairCodec,
    ids_col: str = "ids",
    keep: Collection[str] | None = None,
) -> DataFrame:
    """Add a ``decoded`` column: the token bytes as text, or space-separated tokens if the tokenizer has no decoder.

    Special tokens are kept. Null and unknown ids are skipped, a null list decodes to an empty string, and invalid
    UTF-8 bytes become replacement characters.
    """
    codec_broadcast = share(df.sparkSession, codec)
    return add_computed_columns(
        df,
        ids_col,
        "decoded string",
        lambda id_lists: [codec_broadcast.value.decode(id_lists)],
        keep,
        CHUNK_BYTES // 2,
    )
