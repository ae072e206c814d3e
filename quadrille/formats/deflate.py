"""Parallel gzip compression across tasks, and streaming decompression within a single task."""

from __future__ import annotations

import gzip
import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

# A gzip header with no file name or timestamp (RFC 1952), and the empty final block of a deflate stream (RFC 1951).
_HEADER = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\xff"
_LAST_BLOCK = b"\x03\x00"

_RAW_DEFLATE_WBITS = -zlib.MAX_WBITS


class DeflatedChunk(NamedTuple):
    """Independently compressed deflate blocks that end on a byte boundary, so chunks can be concatenated."""

    size: int
    checksum: int
    blocks: bytes

    @classmethod
    def of(cls, data: bytes, level: int) -> DeflatedChunk:
        compressor = zlib.compressobj(level, wbits=_RAW_DEFLATE_WBITS)
        return cls(
            len(data),
            zlib.crc32(data),
            compressor.compress(data) + compressor.flush(zlib.Z_SYNC_FLUSH),
        )

    def inflated(self) -> bytes:
        return zlib.decompressobj(_RAW_DEFLATE_WBITS).decompress(self.blocks)


def concat_as_gzip(chunks: Iterable[DeflatedChunk]) -> Iterator[bytes]:
    """Concatenate chunks into a single gzip member without recompressing them.

    CRCs are linear, so the checksum of two chunks is computed by extending the first CRC with one zero byte per byte
    of the second chunk, then combining the result with the second CRC.
    """
    size = checksum = 0
    yield _HEADER
    for chunk in chunks:
        zeros = bytes(chunk.size)
        size = size + chunk.size
        checksum = zlib.crc32(zeros, checksum) ^ zlib.crc32(zeros) ^ chunk.checksum
        yield chunk.blocks
    yield _LAST_BLOCK + struct.pack("<II", checksum, size % 2**32)


def iter_decompressed_blocks(
    payload: bytes, block_size: int = 4 << 20
) -> Iterator[bytes]:
    """Decompress a gzip stream one block at a time."""
    return iter(
        partial(gzip.GzipFile(fileobj=io.BytesIO(payload)).read, block_size), b""
    )
