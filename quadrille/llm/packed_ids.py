"""A file format for token ids, bit-packed at the minimum width for the vocabulary size.

All integers are little-endian, and ids are packed least significant bit first. The file layout is:

- data blocks of whole documents, each padded to a multiple of eight ids;
- a block index with three 64-bit integers per block (byte offset, first document index and CRC-32 of its bytes),
  followed by a sentinel entry that marks the end;
- a document table with two 64-bit integers per document: its id and a null flag (1 if the id is null, otherwise 0);
- the token offset of each document, followed by the total token count, as 64-bit integers;
- a footer: bits per id, block count and document count as 64-bit integers, then eight magic bytes.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quadrille.llm.arrays import lengths_to_offsets

_MAGIC = b"QDRIDS01"
_FOOTER = "<3q8s"


def bits_per_id(vocabulary_size: int) -> int:
    return max(vocabulary_size - 1, 1).bit_length()


def _id_byte_overlaps(bits: int) -> Iterator[tuple[int, int, int]]:
    """Yield (lane, byte, shift) for each overlapping id and byte in a group of eight ids packed into ``bits`` bytes.

    ``shift`` is the bit offset of the byte relative to the start of the id.
    """
    for lane in range(8):
        for byte in range(lane * bits // 8, ((lane + 1) * bits + 7) // 8):
            yield lane, byte, 8 * byte - lane * bits


def pack_ids(token_ids: np.ndarray, bits: int) -> bytes:
    if len(token_ids) and (token_ids.min() < 0 or int(token_ids.max()) >> bits):
        raise ValueError(f"an id does not fit into {bits} bits")
    lanes = (
        np.pad(token_ids.astype(np.uint32), (0, -len(token_ids) % 8))
        .reshape(-1, 8)
        .T.copy()
    )
    packed = np.zeros((bits, lanes.shape[1]), np.uint8)
    for lane, byte, shift in _id_byte_overlaps(bits):
        packed[byte] |= (
            lanes[lane] >> shift if shift >= 0 else lanes[lane] << -shift
        ).astype(np.uint8)
    return packed.T.tobytes()


def unpack_ids(data: bytes, bits: int) -> np.ndarray:
    """Decode the output of `pack_ids`. The result includes any padding."""
    packed = (
        np.frombuffer(data, np.uint8).reshape(-1, bits).T.astype(np.uint32, order="C")
    )
    lanes = np.zeros((8, packed.shape[1]), np.uint32)
    for lane, byte, shift in _id_byte_overlaps(bits):
        lanes[lane] |= packed[byte] << shift if shift >= 0 else packed[byte] >> -shift
    return (lanes & np.uint32((1 << bits) - 1)).T.ravel()


class PackedWriter:
    """Writes a packed token file to a stream, one block at a time."""

    def __init__(self, stream: pa.NativeFile, bits: int):
        self._stream, self._bits = stream, bits
        self._blocks = []
        self._documents = []
        self._lengths = []
        self.n_documents = self.n_tokens = 0

    def add_block(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        data = pack_ids(token_ids, self._bits)
        self._blocks.append((self._stream.tell(), self.n_documents, zlib.crc32(data)))
        self._stream.write(data)
        self._documents.append(
            np.column_stack([doc_ids.fill_null(0), doc_ids.is_null().cast(pa.int64())])
        )
        self._lengths.append(lengths)
        self.n_documents += len(lengths)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        block_index = np.array(
            [*self._blocks, (self._stream.tell(), self.n_documents, 0)]
        )
        for table in (
            block_index,
            np.concatenate(self._documents),
            lengths_to_offsets(np.concatenate(self._lengths)),
        ):
            self._stream.write(table.astype("<i8").tobytes())
        self._stream.write(
            struct.pack(
                _FOOTER, self._bits, len(self._blocks), self.n_documents, _MAGIC
            )
        )


class PackedReader:
    """Reads a packed token file. ``doc_ids`` holds the document ids, and ``bounds`` holds their token offsets."""

    def __init__(self, file: pa.NativeFile):
        footer_start = file.size() - struct.calcsize(_FOOTER)
        if (
            footer_start < 0
            or file.read_at(len(_MAGIC), file.size() - len(_MAGIC)) != _MAGIC
        ):
            raise ValueError("not a finished file of packed ids")
        self.bits, n_blocks, n_documents, _ = struct.unpack(
            _FOOTER, file.read_at(struct.calcsize(_FOOTER), footer_start)
        )
        table_ends = np.cumsum([3 * (n_blocks + 1), 2 * n_documents, n_documents + 1])
        tables = np.frombuffer(
            file.read_at(8 * table_ends[-1], footer_start - 8 * table_ends[-1]), "<i8"
        )
        block_index, doc_table, self.bounds = np.split(tables, table_ends[:-1])
        self.doc_ids = pa.array(doc_table[::2], mask=doc_table[1::2] != 0)
        self._file = file
        self._offsets, self._first_documents, self._checksums = block_index.reshape(
            -1, 3
        ).T
        self._first_tokens = self.bounds[self._first_documents]

    def blocks(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield each block's start document, exclusive end document and token ids. Raises on a checksum mismatch."""
        for block, (n_bytes, n_tokens) in enumerate(
            zip(np.diff(self._offsets), np.diff(self._first_tokens))
        ):
            data = self._file.read_at(n_bytes, self._offsets[block])
            if zlib.crc32(data) != self._checksums[block]:
                raise ValueError(f"block {block} of the packed ids is damaged")
            yield self._first_documents[block], self._first_documents[
                block + 1
            ], unpack_ids(data, self.bits)[:n_tokens]

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the range [start, stop), reading only the bytes that contain them."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(
                f"ids {start} to {stop} are not among the file's {self.bounds[-1]}"
            )
        chunks = [np.empty(0, np.uint32)]
        while start < stop:
            block = np.searchsorted(self._first_tokens, start, "right") - 1
            count = min(stop, self._first_tokens[block + 1]) - start
            group, lane = divmod(start - self._first_tokens[block], 8)
            data = self._file.read_at(
                (lane + count + 7) // 8 * self.bits,
                self._offsets[block] + group * self.bits,
            )
            chunks.append(unpack_ids(data, self.bits)[lane : lane + count])
            start += count
        return np.concatenate(chunks)

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index``."""
        return self.tokens(self.bounds[index], self.bounds[index + 1])
