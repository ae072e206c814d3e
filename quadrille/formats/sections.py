"""Read tiles written by this library in bounded memory by splitting them into independently decodable sections."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import chain

import numpy as np

from quadrille.formats import mvt
from quadrille.formats.wire import Reader

# The exact JSON fragments this library uses to serialize a FeatureCollection.
OPENING = '{"type":"FeatureCollection","features":['
CLOSING = "]}"
FEATURE = '{"type":"Feature","geometry":'
PROPERTIES = ',"properties":'

# Properties added to each piece of a split feature: the feature's split ID within its tile, and the piece index.
SPLIT_MARKER_COLUMNS = {"_cut": "bigint", "_piece": "bigint"}

# Size in bytes of a vector tile section's prefix, which stores the number of values preceding the section.
COUNT_BYTES = 8

# Maximum size of the two field keys and two length prefixes that precede a string value.
_STRING_HEADER_BYTES = 22

# Change in JSON nesting depth for each byte value.
_NESTING_DELTAS = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)


def smaller_collections(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """Split a GeoJSON tile into valid FeatureCollections of about one block each.

    Splits occur between features. A feature larger than a block is also split between the elements of its vectors,
    and its pieces are tagged with `SPLIT_MARKER_COLUMNS`. The first piece carries the geometry and static measures,
    and concatenating the pieces' vectors restores the originals.
    """
    buffer = next(blocks, b"")
    split_id = 0
    piece_idx = 0
    for block in blocks:
        head, separator, tail = buffer.rpartition(f",{FEATURE}".encode())
        if separator:
            yield head + CLOSING.encode()
            buffer = f"{OPENING}{FEATURE}".encode() + tail
            piece_idx = 0
        elif unclosed := _find_unclosed_vector(buffer):
            vector_prefix, comma_pos = unclosed
            split_id += piece_idx == 0
            markers = f',"_cut":{split_id},"_piece":0' if piece_idx == 0 else ""
            yield buffer[:comma_pos] + f"]{markers}}}}}{CLOSING}".encode()
            piece_idx += 1
            piece_header = f'{OPENING}{FEATURE}null{PROPERTIES}{{"_cut":{split_id},"_piece":{piece_idx},'
            buffer = piece_header.encode() + vector_prefix + buffer[comma_pos + 1 :]
        buffer += block
    yield buffer


def _mask_json_strings(json: bytes) -> np.ndarray:
    """Return JSON text as a byte array with the contents of its strings zeroed out."""
    text = np.frombuffer(json.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)
    return text * ~np.logical_xor.accumulate(text == ord('"'))


def _find_unclosed_vector(feature: bytes) -> tuple[bytes, int] | None:
    """If a feature is truncated inside a vector, return the ``"name":[`` prefix and the offset of its last comma."""
    masked = _mask_json_strings(feature).tobytes()
    start = masked.rfind(b"[")
    comma_pos = masked.rfind(b",")
    if not (
        0 <= feature.find(PROPERTIES.encode()) < start < comma_pos
        and masked.rfind(b"]") < start
    ):
        return None
    delimiter_pos = max(masked.rfind(delimiter, 0, start) for delimiter in b",{")
    return feature[delimiter_pos + 1 : start + 1], comma_pos


class _BufferedBlockReader:
    """A buffered reader over an iterator of byte blocks. ``held`` contains the bytes read but not yet consumed."""

    def __init__(self, buffer: bytes, blocks: Iterator[bytes]):
        self.held, self._blocks = buffer, blocks

    def read_on(self) -> bool:
        block = next(self._blocks, b"")
        self.held += block
        return bool(block)

    def take(self, count: int) -> bytes:
        while len(self.held) < count:
            if not self.read_on():
                raise ValueError("a tile is missing or broken")
        data, self.held = self.held[:count], self.held[count:]
        return data

    def field_head(self) -> tuple[int, int]:
        """Consume a field header and return its key and length."""
        key, *varint_bytes = self.take(2)
        while varint_bytes[-1] > 127:
            varint_bytes += self.take(1)
        return key, sum((byte & 127) << 7 * i for i, byte in enumerate(varint_bytes))


def tile_sections(
    blocks: Iterator[bytes], vectors: Collection[str] = ()
) -> Iterator[bytes]:
    """Split a single-layer vector tile into smaller tiles, each prefixed with the number of preceding values.

    This library writes large layers in chunks of features followed by the values they reference, so a section can end
    wherever a feature follows a value. Properties named in ``vectors`` that were written in ranges are also split
    between elements if they are much larger than a block. Their feature is then emitted in pieces, as in
    `smaller_collections`.
    """
    stream = _BufferedBlockReader(next(blocks, b""), blocks)
    block_size = len(stream.held)
    header = b""
    value_count = 0
    split_id = 0
    if not stream.read_on():
        yield bytes(COUNT_BYTES) + stream.held
        return
    stream.field_head()
    while True:
        reader = Reader([stream.held])
        fields = reader.fields(reader.payloads, long_with=mvt.LAYER_KEYS)
        is_feature = fields.key == mvt.FEATURE
        is_value = fields.key == mvt.VALUE
        parsed_end = int(fields.end.max(initial=0))
        next_header = (
            header or stream.held[: fields.end[is_feature.cumsum() == 0].max(initial=0)]
        )
        for last in np.flatnonzero(is_value[:-1] & is_feature[1:])[-1:]:
            yield _encode_section(value_count, header + stream.take(fields.end[last]))
            header = next_header
            value_count = value_count + int(is_value[: last + 1].sum())
            parsed_end = parsed_end - fields.end[last]
        is_oversized = (
            vectors
            and _peek_string_size(
                stream.held[parsed_end : parsed_end + _STRING_HEADER_BYTES]
            )
            > block_size
        )
        if is_oversized and (
            completed := _complete_truncated_layer(
                header + stream.held[:parsed_end], value_count, vectors, split_id + 1
            )
        ):
            layer, names, total_values = completed
            yield _encode_section(value_count, layer)
            stream.take(parsed_end)
            header = next_header
            value_count = total_values
            split_id = split_id + 1
            pieces = (
                {name: chunk}
                for name in names
                for chunk in _split_json_array(stream, block_size)
            )
            for piece_idx, piece in enumerate(pieces, 1):
                yield _encode_section(
                    0,
                    mvt.encode_feature_with_properties(
                        b"", piece | {"_cut": split_id, "_piece": piece_idx}, 0, 0
                    ),
                )
        if not stream.read_on():
            yield _encode_section(value_count, header + stream.held)
            return


def _encode_section(values_before: int, layer: bytes) -> bytes:
    return (
        values_before.to_bytes(COUNT_BYTES) + mvt.encode_tile_header(len(layer)) + layer
    )


def _peek_string_size(prefix: bytes) -> int:
    """Return the size of the string value starting with ``prefix``, or 0 if it is too short or not a string value."""
    stream = _BufferedBlockReader(prefix, iter(()))
    if len(prefix) < _STRING_HEADER_BYTES or stream.field_head()[0] != mvt.VALUE:
        return 0
    key, size = stream.field_head()
    return size if key == mvt.STRING else 0


def _complete_truncated_layer(
    layer: bytes, values_before: int, vectors: Collection[str], split_id: int
) -> tuple[bytes, list[str], int] | None:
    """Complete a truncated layer if all its missing values are vectors of its last feature, otherwise return None.

    Returns the layer with that feature marked as the first piece, the vector names in order, and the total value count
    including those vectors.
    """
    reader = Reader([layer])
    fields = reader.fields(reader.payloads, long_with=mvt.LAYER_KEYS)
    features = fields.having(mvt.FEATURE)
    keys = reader.contents(fields.having(mvt.KEY)).to_pylist()
    value_count = values_before + len(fields.having(mvt.VALUE).key)
    tags, feature_idx = reader.numbers(reader.fields(features).having(mvt.TAGS))
    missing_idx = np.flatnonzero(tags[1::2] >= value_count) * 2
    names = [keys[key].decode() for key in tags[missing_idx]]
    total_values = value_count + len(missing_idx)
    is_sequential = tags[missing_idx + 1].tolist() == list(
        range(value_count, total_values)
    )
    if not (
        is_sequential
        and set(names) <= set(vectors)
        and set(feature_idx[missing_idx]) == {len(features.key) - 1}
    ):
        return None
    start, end = features.start[-1], features.end[-1]
    other_fields = layer[: fields.end[fields.end < start].max()] + layer[end:]
    first_piece = mvt.encode_feature_with_properties(
        layer[start:end], {"_cut": split_id, "_piece": 0}, len(keys), total_values
    )
    return (
        other_fields
        + (mvt.encode_string_value_header(2) + b"[]") * len(names)
        + first_piece,
        names,
        total_values,
    )


def _split_json_array(stream: _BufferedBlockReader, chunk_size: int) -> Iterator[bytes]:
    """Consume a string value containing a JSON array and yield it as arrays of about ``chunk_size`` bytes."""
    stream.field_head()
    (_, remaining), buffer = stream.field_head(), b""
    while remaining > chunk_size:
        buffer = buffer + stream.take(chunk_size)
        remaining = remaining - chunk_size
        masked = _mask_json_strings(buffer)
        depth = np.cumsum(_NESTING_DELTAS[masked], dtype=np.int32)
        for comma_pos in np.flatnonzero((masked == ord(",")) & (depth == 1))[-1:]:
            yield buffer[:comma_pos] + b"]"
            buffer = b"[" + buffer[comma_pos + 1 :]
    yield buffer + stream.take(remaining)
