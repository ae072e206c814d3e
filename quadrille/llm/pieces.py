"""Cached tokenization that encodes each distinct piece of text only once.

Text is split at positions the tokenizer always treats as word boundaries, regardless of context, so concatenating the
token IDs of the pieces gives the token IDs of the full text. Most pieces repeat, so each worker caches its results.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from quadrille.llm.arrays import to_binary_array, lengths_to_offsets, flatten_bytes

# Per-worker cache limits: number of entries and maximum bytes per piece. A full cache uses about 150 MB.
_REMEMBERED_PIECES = 1 << 20
_REMEMBERED_BYTES = 40

# Normalizers and pre-tokenizers for which splitting is safe, as they appear in the tokenizer JSON.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SAFE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_SAFE_PRE_TOKENIZERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]

# Bit flags for byte classes. A _LEAD byte always starts a two-byte UTF-8 character that is not whitespace.
_VISIBLE, _LETTER, _STOP, _BLANK, _BREAK, _LEAD = (1 << n for n in range(6))
_BYTE_CLASSES = {
    _VISIBLE: range(0x21, 0x7F),
    _LETTER: string.ascii_letters.encode(),
    _STOP: b",.!?;:",
    _BLANK: b" \n",
    _BREAK: b"\n",
    _LEAD: range(0xC3, 0xE0),
}
_BYTE_FLAGS = bytes(
    sum(flag for flag, members in _BYTE_CLASSES.items() if byte in members)
    for byte in range(256)
)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON from ``folder`` (default ``$TOKENIZER_DIR``). Executors need no access to the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _piece_start_mask(data: bytes) -> np.ndarray:
    """Return a mask of the bytes that start a piece.

    A piece starts at a space or newline after a word, punctuation after a letter, or a word after a single newline.
    """
    flags = np.frombuffer(b"\0\0" + data.translate(_BYTE_FLAGS) + b"\0", np.uint8)

    def has_flags(lag: int, mask: int) -> np.ndarray:
        return flags[2 - lag : len(flags) - lag] & mask != 0

    is_boundary = has_flags(0, _BLANK) & (has_flags(1, _VISIBLE) | has_flags(2, _LEAD))
    is_boundary |= has_flags(0, _STOP) & has_flags(1, _LETTER)
    is_boundary |= (
        has_flags(0, _LETTER | _LEAD) & has_flags(1, _BREAK) & has_flags(2, _VISIBLE)
    )
    return is_boundary


def _steps(stage: dict | None, sequence_key: str) -> list[dict]:
    return stage.get(sequence_key, [stage]) if stage else []


def _may_cut(config: dict) -> bool:
    pre_tokenizers = _steps(config["pre_tokenizer"], "pretokenizers")
    return (
        any(
            safe.items() <= step.items()
            for step in pre_tokenizers[:1]
            for safe in _SAFE_PRE_TOKENIZERS
        )
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            step in _SAFE_NORMALIZERS
            for step in _steps(config["normalizer"], "normalizers")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and not any(
            _BYTE_FLAGS[b] & (_BLANK | _STOP)
            for token in config["added_tokens"]
            for b in token["content"].encode()
        )
    )


class PieceCache:
    """Caches token IDs per piece. If splitting is not known to be safe for the tokenizer, each text is one piece."""

    def __init__(self, config: dict):
        self._may_cut = _may_cut(config)
        self._known: dict[bytes, bytes] = {}

    def encode(
        self,
        texts: pa.Array,
        encode_pieces: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs and per-text offsets. ``encode_pieces`` encodes cache misses in the same format."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = (
            _piece_start_mask(data) if self._may_cut else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        dict_array = to_binary_array(data, piece_offsets).dictionary_encode()
        pieces = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()

        if len(self._known) > _REMEMBERED_PIECES:
            self._known.clear()
        encoded = list(map(self._known.get, pieces))
        misses = [i for i, ids in enumerate(encoded) if ids is None]
        ids, offsets = encode_pieces(
            [pieces[i].decode(errors="replace") for i in misses]
        )
        for i, piece_ids in zip(
            misses,
            to_binary_array(ids.astype(np.int32), 4 * offsets).to_numpy(
                zero_copy_only=False
            ),
        ):
            encoded[i] = piece_ids
            if len(pieces[i]) <= _REMEMBERED_BYTES:
                self._known[pieces[i]] = piece_ids

        id_bytes, offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(dict_array.indices)
        )
        return (
            np.frombuffer(id_bytes, np.int32),
            offsets[np.searchsorted(piece_offsets, text_offsets)] // 4,
        )


def flatten_ids(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten Python lists of IDs into a values array and its offsets."""
    list_array = pa.array(id_lists, pa.list_(pa.int32()))
    return list_array.flatten().to_numpy(), lengths_to_offsets(
        list_array.value_lengths().to_numpy()
    )
