"""Encode and decode the protobuf messages of the Mapbox Vector Tile specification, version 2."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quadrille.formats.wire import (
    BYTES,
    FIXED32,
    FIXED64,
    VARINT,
    Fields,
    Reader,
    byte_strings,
    bytes_field,
    concat,
    field_key,
    join_runs,
    offsets_of,
    packed_field,
    varints,
    zigzag,
)

# Field keys of the specification's tile, layer, feature and value messages, followed by its geometry codes.
LAYER = field_key(3, BYTES)
NAME, FEATURE, KEY, VALUE = (field_key(number, BYTES) for number in (1, 2, 3, 4))
LAYER_EXTENT = field_key(5, VARINT)
VERSION = field_key(15, VARINT)
TAGS = field_key(2, BYTES)
GEOMETRY_TYPE = field_key(3, VARINT)
GEOMETRY = field_key(4, BYTES)
STRING = field_key(1, BYTES)
FLOAT = field_key(2, FIXED32)
DOUBLE = field_key(3, FIXED64)
INT, UINT, SINT, BOOL = (field_key(number, VARINT) for number in (4, 5, 6, 7))
ONE_TAG = field_key(2, VARINT)
ONE_GEOMETRY_NUMBER = field_key(4, VARINT)
LAYER_KEYS = (NAME, FEATURE, KEY, VALUE, LAYER_EXTENT, VERSION)
POLYGON = 3
MOVE_TO, LINE_TO, CLOSE_PATH = 1, 2, 7


def encode_features(
    offsets: np.ndarray,
    rings: pa.Array,
    properties: list[pa.Array],
    values_before: int = 0,
    deferred_keys: Sequence[int] = (),
) -> tuple[pa.Array, int]:
    """Encode a layer's features and value table for each run of rows delimited by ``offsets``.

    Each row is a closed ring in pixel coordinates plus its properties. The first run continues a layer that already
    has ``values_before`` values. In the last row, the properties indexed by ``deferred_keys`` refer to values that the
    caller must append in that order. Also returns the number of values in the last run's layer.
    """
    tile_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    value_counts = np.zeros(len(offsets) - 1, np.int64)
    value_counts[0] = values_before
    tags, values = _encode_tags_and_values(
        tile_ids, properties, value_counts, deferred_keys
    )
    features = bytes_field(
        FEATURE,
        concat(tags, bytes([GEOMETRY_TYPE, POLYGON]), _encode_geometries(rings)),
    )
    return concat(join_runs(features, offsets), *values), int(value_counts[-1])


def count_values(properties: list[pa.Array]) -> int:
    """Count the value table entries that `encode_features` would write for these rows as a single run."""
    dtypes = {column.type for column in properties}
    stacked = (
        pa.chunked_array([column for column in properties if column.type == dtype])
        for dtype in dtypes
    )
    return sum(len(values.drop_null().unique()) for values in stacked)


def encode_layer_header(layer_name: str, keys: list[str], extent: int) -> bytes:
    """Encode a layer's version, name, keys and extent."""
    extent_field = bytes([LAYER_EXTENT]) + varints(np.array([extent]))[0].as_py()
    return (
        bytes([VERSION, 2])
        + _encode_string_fields(NAME, [layer_name])
        + _encode_string_fields(KEY, keys)
        + extent_field
    )


def encode_tile_header(layer_size: int) -> bytes:
    """Encode the field key and length prefix for a tile's single layer."""
    return _encode_field_header(LAYER, layer_size)


def encode_string_value_header(size: int) -> bytes:
    """Encode the prefix for a string of ``size`` bytes in a layer's value table."""
    string_header = _encode_field_header(STRING, size)
    return _encode_field_header(VALUE, len(string_header) + size) + string_header


def encode_feature_with_properties(
    feature: bytes,
    extra: Mapping[str, bytes | int],
    keys_before: int,
    values_before: int,
) -> bytes:
    """Encode a layer's last feature with extra string or unsigned integer properties, then their keys and values."""
    tags = b"".join(
        _encode_varint(keys_before + i) + _encode_varint(values_before + i)
        for i in range(len(extra))
    )
    values = (
        (
            _encode_field(STRING, v)
            if isinstance(v, bytes)
            else bytes([UINT]) + _encode_varint(v)
        )
        for v in extra.values()
    )
    entries = [
        *(_encode_field(KEY, name.encode()) for name in extra),
        *(_encode_field(VALUE, value) for value in values),
    ]
    return b"".join(
        [_encode_field(FEATURE, feature + _encode_field(TAGS, tags)), *entries]
    )


def _encode_field(key: int, content: bytes) -> bytes:
    return _encode_field_header(key, len(content)) + content


def _encode_field_header(key: int, size: int) -> bytes:
    return bytes([key]) + _encode_varint(size)


def _encode_varint(number: int) -> bytes:
    groups = [
        number >> shift & 127 | 128 for shift in range(0, number.bit_length() or 1, 7)
    ]
    return bytes([*groups[:-1], groups[-1] & 127])


def _encode_string_fields(key: int, strings: list[str]) -> bytes:
    return b"".join(bytes_field(key, pa.array(strings, pa.large_binary())).to_pylist())


def _encode_geometries(rings: pa.Array) -> pa.Array:
    """Encode rings as geometry commands. Each point becomes (command, dx, dy), with -1 marking omitted elements."""
    sizes = rings.value_lengths().to_numpy().astype(np.int64)
    offsets = offsets_of(sizes)
    first_idx = offsets[:-1]
    last_idx = offsets[1:] - 1
    points = np.column_stack(
        [axis.to_numpy() for axis in rings.flatten().flatten()]
    ).astype(np.int64)
    deltas = np.diff(points, axis=0, prepend=0)
    deltas[first_idx] = points[first_idx]
    commands = np.column_stack([np.full(len(points), -1), zigzag(deltas)])
    commands[first_idx, 0] = 1 << 3 | MOVE_TO
    commands[first_idx + 1, 0] = (sizes - 2) << 3 | LINE_TO
    commands[last_idx] = (1 << 3 | CLOSE_PATH, -1, -1)
    return packed_field(GEOMETRY, commands, offsets)


def _encode_tags_and_values(
    tile_ids: np.ndarray,
    columns: list[pa.Array],
    value_counts: np.ndarray,
    deferred_keys: Sequence[int],
) -> tuple[pa.Array, list[pa.Array]]:
    """Encode each row's (key, value) index pairs and, for each value type, each tile's distinct values.

    Updates ``value_counts`` in place with the number of values added to each tile.
    """
    num_rows = len(tile_ids)
    num_tiles = tile_ids[-1] + 1
    tags = np.full((num_rows, len(columns), 2), -1)
    tables = []
    for value_type in dict.fromkeys(column.type for column in columns):
        keys = np.array(
            [key for key, column in enumerate(columns) if column.type == value_type]
        )
        stacked = pa.concat_arrays([columns[key] for key in keys])
        column, row = np.divmod(
            np.flatnonzero(stacked.is_valid().to_numpy(zero_copy_only=False)), num_rows
        )
        table, sizes, indices = _build_value_tables(
            stacked.drop_null(), tile_ids[row], num_tiles
        )
        tags[row, keys[column]] = np.column_stack(
            [keys[column], value_counts[tile_ids[row]] + indices]
        )
        value_counts += sizes
        tables.append(table)
    for value_idx, key in enumerate(deferred_keys, value_counts[-1]):
        tags[-1, key] = key, value_idx
    return (
        packed_field(TAGS, tags.reshape(num_rows, -1), np.arange(num_rows + 1)),
        tables,
    )


def _build_value_tables(
    values: pa.Array, tile_ids: np.ndarray, tiles: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deduplicate values per tile. Return the encoded tables, their sizes, and each value's index in its tile's table.

    Values are ordered by first occurrence, so a tile's bytes do not depend on the other tiles in the batch.
    """
    encoded = values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    _, first_idx, inverse = np.unique(
        tile_ids * len(values) + codes, return_index=True, return_inverse=True
    )
    order = np.argsort(tile_ids[first_idx] * len(values) + first_idx)
    sizes = np.bincount(tile_ids[first_idx], minlength=tiles)
    offsets = offsets_of(sizes)
    entries = bytes_field(VALUE, _encode_values(encoded.dictionary)).take(
        codes[first_idx[order]]
    )
    return (
        join_runs(entries, offsets),
        sizes,
        np.argsort(order)[inverse] - offsets[tile_ids],
    )


def _encode_values(values: pa.Array) -> pa.Array:
    if pa.types.is_float64(values.type):
        data = values.to_numpy().astype("<f8")
        return concat(bytes([DOUBLE]), byte_strings(data, 8 * np.arange(len(data) + 1)))
    if pa.types.is_int64(values.type):
        numbers = values.to_numpy()
        keys = byte_strings(
            np.where(numbers < 0, SINT, UINT).astype(np.uint8),
            np.arange(len(numbers) + 1),
        )
        return concat(keys, varints(np.where(numbers < 0, zigzag(numbers), numbers)))
    if pa.types.is_boolean(values.type):
        return concat(bytes([BOOL]), varints(values.to_numpy(zero_copy_only=False)))
    return bytes_field(STRING, values.cast(pa.large_binary()))


class DecodedFeatures(NamedTuple):
    """Features decoded from a batch of tiles, in layer order. Features of a ``damaged`` tile are incomplete."""

    tile: np.ndarray
    properties: list[pa.Array]
    vertices: np.ndarray | None
    damaged: np.ndarray
    layer: pa.Array | None = None


class TileSchemas(NamedTuple):
    """The distinct (``tile``, ``layer``, ``field``, ``type``) rows of a batch of tiles, and a mask of corrupt tiles."""

    fields: pa.Table
    damaged: np.ndarray


class _ParsedLayers:
    """The parsed messages of all layers in a batch of tiles, with the feature, key and value index of each tag."""

    def __init__(
        self, tiles: Sequence[bytes], values_before: Sequence[int] | None = None
    ):
        self.reader = reader = Reader(tiles)
        self.layers = layers = reader.fields(reader.payloads).having(LAYER)
        self._parts = reader.fields(layers, long_with=LAYER_KEYS)
        features, *tables = (self._parts.having(key) for key in (FEATURE, KEY, VALUE))
        self.features, self.members, (self.keys, self.values) = (
            features,
            reader.fields(features),
            tables,
        )

        numbers, feature_idx = reader.numbers(self.members.having(TAGS, ONE_TAG))
        is_paired = np.bincount(feature_idx, minlength=len(features.key)) % 2 == 0
        reader.require(features, is_paired)
        tags = numbers[is_paired[feature_idx]].reshape(-1, 2).T
        feature_idx = feature_idx[is_paired[feature_idx]][::2]
        if values_before is not None:
            tags[1] -= np.array(values_before, np.uint64)[features.payload[feature_idx]]
        offsets = np.array(
            [
                np.searchsorted(table.message, np.arange(len(layers.key) + 1))
                for table in tables
            ]
        )
        in_bounds = (
            tags < np.diff(offsets).astype(np.uint64)[:, features.message[feature_idx]]
        ).all(axis=0)
        reader.damaged[features.payload[feature_idx[~in_bounds]]] = True
        self.key, self.value = (
            tags.view(np.int64) + offsets[:, features.message[feature_idx]]
        )[:, in_bounds]
        self.feature = feature_idx[in_bounds]

    def names(self) -> pa.Array:
        """Return each layer's name, marking tiles with an unnamed layer as damaged."""
        names = self._parts.having(NAME)
        name_idx = np.full(len(self.layers.key), -1)
        name_idx[names.message] = np.arange(len(names.key))
        self.reader.require(self.layers, name_idx >= 0)
        return _texts(self.reader, names).take(pa.array(name_idx, mask=name_idx < 0))


def decode_features(
    tiles: Sequence[bytes],
    properties: Mapping[str, str],
    with_geometry: bool,
    with_layer: bool = False,
    values_before: Sequence[int] | None = None,
) -> DecodedFeatures:
    """Decode properties as 'string', 'bigint' or 'double'. Missing properties and type mismatches become null.

    If the tiles are sections of larger tiles, ``values_before`` gives the number of values preceding each section.
    """
    parsed = _ParsedLayers(tiles, values_before)
    reader, features = parsed.reader, parsed.features
    column_idx = (
        pc.index_in(
            _texts(reader, parsed.keys), pa.array(properties, pa.large_string())
        )
        .fill_null(-1)
        .to_numpy()
    )
    value_idx = np.full((len(properties) + 1, len(features.key)), -1)
    value_idx[column_idx[parsed.key], parsed.feature] = parsed.value
    columns = [
        _read_values(reader, parsed.values, idx, dtype)
        for idx, dtype in zip(value_idx, properties.values())
    ]
    vertex_counts = (
        _count_vertices(reader, features, parsed.members) if with_geometry else None
    )
    layer_names = parsed.names().take(features.message) if with_layer else None
    return DecodedFeatures(
        features.payload, columns, vertex_counts, reader.damaged, layer_names
    )


def describe_layers(tiles: Sequence[bytes]) -> TileSchemas:
    """Fully validate the tiles and list the fields their features use, typed as 'String', 'Boolean' or 'Number'.

    Each layer also gets one row with a null field.
    """
    parsed = _ParsedLayers(tiles)
    reader, names = parsed.reader, parsed.names()
    _count_vertices(reader, parsed.features, parsed.members)
    values, type_idx = reader.fields(parsed.values), np.full(len(parsed.values.key), 2)
    _texts(reader, values.having(STRING))
    type_idx[values.having(STRING).message], type_idx[values.having(BOOL).message] = (
        0,
        1,
    )
    key_idx, type_idx = np.divmod(
        np.flatnonzero(np.bincount(3 * parsed.key + type_idx[parsed.value])), 3
    )
    layer_idx = np.concatenate([parsed.keys.message[key_idx], np.arange(len(names))])
    key_idx, type_idx = (
        pa.concat_arrays([pa.array(idx), pa.nulls(len(names), pa.int64())])
        for idx in (key_idx, type_idx)
    )
    columns = {
        "tile": parsed.layers.payload[layer_idx],
        "layer": names.take(layer_idx),
        "field": _texts(reader, parsed.keys).take(key_idx),
        "type": pa.array(["String", "Boolean", "Number"]).take(type_idx),
    }
    return TileSchemas(pa.table(columns), reader.damaged)


def _texts(reader: Reader, fields: Fields) -> pa.Array:
    contents = reader.contents(fields)
    try:
        return contents.cast(pa.large_string())
    except pa.ArrowInvalid:
        sanitized = pa.array(
            [content.decode(errors="replace") for content in contents.to_pylist()],
            pa.large_string(),
        )
        reader.require(
            fields,
            pc.equal(sanitized.cast(contents.type), contents).to_numpy(
                zero_copy_only=False
            ),
        )
        return sanitized


def _read_values(
    reader: Reader, values: Fields, indices: np.ndarray, dtype: str
) -> pa.Array:
    """Look up ``indices`` in the layers' value tables, where -1 means null. Each entry is decoded only once."""
    used_idx = np.flatnonzero(
        np.bincount(indices[indices >= 0], minlength=len(values.key))
    )
    fields = reader.fields(values.take(used_idx))
    if dtype == "string":
        decoded = [(fields.having(STRING), _texts(reader, fields.having(STRING)))]
    else:
        unsigned, signed, zigzagged = (
            reader.numbers(fields.having(key))[0] for key in (UINT, INT, SINT)
        )
        numbers = {
            UINT: unsigned,
            INT: signed.view(np.int64),
            SINT: (zigzagged >> 1 ^ -(zigzagged & 1)).view(np.int64),
        }
        if dtype == "double":
            numbers |= {
                key: reader.fixed(fields.having(key), fmt)
                for key, fmt in ((DOUBLE, "<f8"), (FLOAT, "<f4"))
            }
            columns = [pa.array(array.astype(np.float64)) for array in numbers.values()]
        else:
            columns = [
                pa.array(array.view(np.int64), mask=array >= 2**63)
                for array in numbers.values()
            ]
        decoded = list(zip(map(fields.having, numbers), columns))
    decoded_idx = np.concatenate(
        [used_idx[typed_fields.message] for typed_fields, _ in decoded]
    )
    row_idx = np.full(len(values.key) + 1, -1)
    row_idx[decoded_idx] = np.arange(len(decoded_idx))
    return pa.concat_arrays([column for _, column in decoded]).take(
        pa.array(row_idx[indices], mask=row_idx[indices] < 0)
    )


def _count_vertices(
    reader: Reader, features: Fields, feature_fields: Fields
) -> np.ndarray:
    """Count the vertices in each feature's geometry commands. ClosePath does not add a vertex."""
    numbers, feature_idx = reader.numbers(
        feature_fields.having(GEOMETRY, ONE_GEOMETRY_NUMBER)
    )
    offsets = np.searchsorted(feature_idx, np.arange(len(features.key) + 1))
    cursors = offsets[:-1].copy()
    ends = offsets[1:]
    vertex_counts = np.zeros(len(features.key), np.int64)
    active = np.flatnonzero(cursors < ends)
    while len(active):
        count, command = np.divmod(numbers[cursors[active]], 8)
        num_points = np.where(
            np.isin(command, (MOVE_TO, LINE_TO)), count.view(np.int64), 0
        )
        vertex_counts[active] += num_points
        cursors[active] += np.where(
            np.isin(command, (MOVE_TO, LINE_TO, CLOSE_PATH)),
            1 + 2 * num_points,
            len(numbers) + 1,
        )
        active = active[cursors[active] < ends[active]]
    reader.require(features, cursors == ends)
    return vertex_counts
