"""Decode tiles into DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadrille.formats import mvt
from quadrille.formats.sections import COUNT_BYTES
from quadrille.functions.formula import add_codegen_barrier
from quadrille.functions.text import quoted_name
from quadrille.operators.payloads import (
    decompress_tiles,
    map_batches,
    decompress_payload,
)

# Vector tiles are buffered for decoding until their uncompressed size exceeds this many bytes.
_MAX_DECODED_BYTES = 2 << 20

# Maps each supported property type to a regex of the JSON value types it accepts.
_JSON_TYPES = {
    "string": "STRING",
    "bigint": "BIGINT",
    "double": "BIGINT|DOUBLE|DECIMAL",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Vertex count of geometry _g, excluding ring-closing vertices; null if its coordinates do not match its type.
_LINE_TYPE = "ARRAY<ARRAY<DOUBLE>>"
_LINES = f"""CASE
    WHEN _g.type IN ('MultiPoint', 'LineString') THEN array(try_cast(_g.coordinates AS {_LINE_TYPE}))
    WHEN _g.type IN ('MultiLineString', 'Polygon') THEN try_cast(_g.coordinates AS ARRAY<{_LINE_TYPE}>)
    WHEN _g.type = 'MultiPolygon' THEN flatten(try_cast(_g.coordinates AS ARRAY<ARRAY<{_LINE_TYPE}>>)) END"""
_VERTEX_COUNT = f"""CASE
    WHEN _g IS NULL OR _g.type = 'GeometryCollection' THEN 0
    WHEN _g.type = 'Point' THEN int(array_size(try_cast(_g.coordinates AS ARRAY<DOUBLE>)) > 0)
    ELSE aggregate({_LINES}, 0, (_n, _line) -> _n + if(exists(_line, _p -> _p IS NULL), NULL, array_size(_line))
        - int(endswith(_g.type, 'Polygon') AND array_size(_line) > 1 AND _line[0] <=> element_at(_line, -1))) END"""

# Geometry collections can nest to any depth, so extract the leaf geometries: JSON objects with no nested objects.
_COLLECTION_MEMBERS = """transform(regexp_extract_all(to_json(geometry.geometries), '[{][^{}]*+[}]', 0),
    _member -> from_json(_member, 'type string, coordinates variant, geometries variant'))"""
_TOTAL_VERTEX_COUNT = f"""aggregate(
    if(geometry.type <=> 'GeometryCollection', {_COLLECTION_MEMBERS}, array(geometry)), 0, (_sum, _g) -> _sum + {_VERTEX_COUNT})"""


def tile_features(
    tiles: DataFrame,
    keys: Sequence[str],
    payload: str,
    tile_format: Column,
    properties: Mapping[str, str],
) -> DataFrame:
    """Decode plain or gzipped tiles to one row per feature: keys, ``feature_no``, properties, ``vertices``, ``error``.

    ``properties`` maps names to 'string', 'bigint' or 'double'; missing values and type mismatches become
    null. Tiles of format 'json' are read as GeoJSON and all others as vector tiles. A tile that cannot be fully
    decoded yields a single row with only its keys and ``error`` set.
    """
    property_names = list(properties)
    decode_binary = mvt.decode_features

    def decode_mvt_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for key_arrays, statuses, contents in _decompress_batches(batches):
            features = decode_binary(
                [content or b"" for content in contents], properties, with_geometry=True
            )
            valid_idx = np.flatnonzero(~features.damaged[features.tile])
            tile_idx, property_arrays = features.tile[valid_idx], [
                column.take(valid_idx) for column in features.properties
            ]
            feature_numbers = valid_idx - np.searchsorted(features.tile, tile_idx) + 1
            yield [
                *(key.take(tile_idx) for key in key_arrays),
                feature_numbers,
                *property_arrays,
                features.vertices[valid_idx],
                pa.nulls(len(tile_idx)),
            ]
            failed_idx = np.flatnonzero(
                features.damaged | [content is None for content in contents]
            )
            errors = [
                "undecodable" if features.damaged[n] else statuses[n]
                for n in failed_idx
            ]
            yield [
                *(key.take(failed_idx) for key in key_arrays),
                *[pa.nulls(len(failed_idx))] * (len(property_names) + 2),
                errors,
            ]

    columns_ddl = _to_ddl(
        {"feature_no": "int", **properties, "vertices": "int", "error": "string"}
    )
    is_geojson = tile_format.eqNullSafe("json")
    mvt_features = map_batches(
        tiles.filter(~is_geojson).select(*keys, payload),
        _output_schema(tiles, keys, columns_ddl),
        decode_mvt_batches,
    )
    return mvt_features.union(
        _decode_geojson_features(
            tiles.filter(is_geojson).select(*keys, payload), keys, payload, properties
        )
    )


def _decode_geojson_features(
    tiles: DataFrame, keys: Sequence[str], payload: str, properties: Mapping[str, str]
) -> DataFrame:
    """Implement `tile_features` for GeoJSON. Only decompression runs in Python; untyped values are parsed as variants.

    The parser stops at the end of a document, so a sentinel field is appended after the tile to detect trailing data.
    """
    geometry_ddl = (
        "geometry struct<type string, coordinates variant, geometries variant>"
    )
    feature_ddl = f"struct<{geometry_ddl}, properties struct<{_to_ddl(dict.fromkeys(properties, 'variant'))}>>"
    schema = f"tile struct<type string, features array<{feature_ddl}>>, ends boolean, damage string"
    text = F.concat(
        F.lit('{"tile":'),
        F.try_validate_utf8(F.col("content").cast("string")),
        F.lit(',"ends":true}'),
    )
    document = F.from_json(text, schema, _STRICT_JSON_OPTIONS).alias("_doc")
    parsed = decompress_tiles(tiles, payload).select(*keys, "status", document)

    field_exprs = []
    for name, dtype in properties.items():
        value = f"_f.properties.{quoted_name(name)}"
        type_matches = f"schema_of_variant({value}) RLIKE '^(?:{_JSON_TYPES[dtype]})'"
        field_exprs.append(
            f"if({type_matches}, try_cast({value} AS {dtype}), NULL) AS {quoted_name(name)}"
        )
    field_exprs.append(
        f"if(_f IS NULL, NULL, transform(array(_f.geometry), geometry -> {_TOTAL_VERTEX_COUNT})[0]) AS vertices"
    )
    is_collection = (
        "_doc.ends AND _doc.damage IS NULL AND _doc.tile.type = 'FeatureCollection'"
    )
    features_expr = f"if({is_collection}, transform(_doc.tile.features, _f -> struct({', '.join(field_exprs)})), NULL) AS _found"
    all_features_valid = "forall(_found, _f -> _f.vertices IS NOT NULL)"
    error_expr = f"if({all_features_valid}, NULL, if(status IN ('gzip', 'plain'), 'undecodable', status)) AS error"
    validated = add_codegen_barrier(
        add_codegen_barrier(parsed).selectExpr(*keys, "status", features_expr)
    ).selectExpr("*", error_expr)
    exploded = validated.selectExpr(
        *keys,
        "error",
        "posexplode(if(error IS NULL, _found, array(NULL))) AS (_place, _feature)",
    )
    return exploded.selectExpr(
        *keys, "_place + if(error IS NULL, 1, NULL)", "_feature.*", "error"
    )


def geojson_properties(
    tiles: DataFrame, keys: Sequence[str], payload: str, properties: Mapping[str, str]
) -> DataFrame:
    """Return the keys and typed properties of each feature in uncompressed GeoJSON tiles. Fails on corrupt tiles."""
    text = F.coalesce(
        F.col(payload).cast("string"),
        F.raise_error(F.lit("a tile is missing or broken")),
    )
    schema = f"features array<struct<properties struct<{_to_ddl(properties)}>>>"
    return tiles.select(
        *keys,
        F.inline(
            F.from_json(text, schema, {"mode": "FAILFAST"})["features"]["properties"]
        ),
    )


def decode_mvt_properties(
    tiles: DataFrame,
    keys: Sequence[str],
    payload: str,
    properties: Mapping[str, str],
    with_layer: bool = False,
) -> DataFrame:
    """Return the keys and typed properties of each feature in plain or gzipped vector tiles. Fails on corrupt tiles.

    Tiles may come from any encoder and have multiple layers. Set ``with_layer`` to add the layer name as ``layer``.
    """

    def to_single_section(data: bytes | None) -> list[bytes]:
        if (content := decompress_payload(data)[1]) is None:
            raise ValueError("a tile is missing or broken")
        return [bytes(COUNT_BYTES) + content]

    return section_properties(
        tiles, keys, payload, properties, to_single_section, with_layer
    )


def section_properties(
    tiles: DataFrame,
    keys: Sequence[str],
    payload: str,
    properties: Mapping[str, str],
    sections_of: Callable[[bytes], Iterable[bytes]] = lambda section: [section],
    with_layer: bool = False,
) -> DataFrame:
    """Like `decode_mvt_properties`, for payloads that are `tile_sections` or that ``sections_of`` splits into them.

    Each task holds only a few sections in memory at a time.
    """
    vector_types = {
        name: dtype for name, dtype in properties.items() if dtype not in _JSON_TYPES
    }
    storage_types = {**properties, **dict.fromkeys(vector_types, "string")}
    decode_binary = mvt.decode_features

    def decode_sections(batch: pa.RecordBatch, buffer: list[tuple[int, bytes]]) -> list:
        row_indices, sections = zip(*buffer)
        header_counts = [int.from_bytes(section[:COUNT_BYTES]) for section in sections]
        features = decode_binary(
            [memoryview(s)[COUNT_BYTES:] for s in sections],
            storage_types,
            False,
            with_layer,
            header_counts,
        )
        if features.damaged.any():
            raise ValueError("a tile is missing or broken")
        source_rows = np.array(row_indices)[features.tile]
        return [
            *(key.take(source_rows) for key in batch.columns[:-1]),
            *features.properties,
            *[features.layer] * with_layer,
        ]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for row_idx, data in enumerate(batch.columns[-1]):
                for section in sections_of(data.as_py()):
                    buffer.append((row_idx, section))
                    if (
                        buffered_bytes := buffered_bytes + len(section)
                    ) > _MAX_DECODED_BYTES:
                        yield decode_sections(batch, buffer)
                        buffer, buffered_bytes = [], 0
            if buffer:
                yield decode_sections(batch, buffer)

    schema = _output_schema(
        tiles,
        keys,
        _to_ddl(storage_types | ({"layer": "string"} if with_layer else {})),
    )
    decoded = map_batches(tiles.select(*keys, payload), schema, decode_batches)
    return decoded.withColumns(
        {name: F.from_json(name, dtype) for name, dtype in vector_types.items()}
    )


def inspect_tile_layers(
    tiles: DataFrame, keys: Sequence[str], payload: str
) -> DataFrame:
    """Return one row per plain or gzipped vector tile, with its keys and either its layers' ``fields`` or an ``error``.

    Each entry has a ``layer``, a ``field`` name and a ``type``. Each layer also gets an entry with null name and type.
    """
    describe = mvt.describe_layers

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for key_arrays, statuses, contents in _decompress_batches(batches):
            fields, corrupt_mask = describe([content or b"" for content in contents])
            fields = fields.sort_by("tile")
            offsets = np.searchsorted(
                fields["tile"].to_numpy(), np.arange(len(contents) + 1)
            ).astype(np.int32)
            names = fields.column_names[1:]
            field_structs = pa.StructArray.from_arrays(
                [fields[name].combine_chunks() for name in names], names
            )
            errors = [
                status if content is None else "undecodable" if is_corrupt else None
                for status, content, is_corrupt in zip(statuses, contents, corrupt_mask)
            ]
            yield [
                *key_arrays,
                pa.ListArray.from_arrays(offsets, field_structs),
                errors,
            ]

    columns_ddl = (
        "fields array<struct<layer string, field string, type string>>, error string"
    )
    return map_batches(
        tiles.select(*keys, payload),
        _output_schema(tiles, keys, columns_ddl),
        inspect_batches,
    )


def _decompress_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[pa.Array], tuple, tuple]]:
    """Decompress the last column and yield size-bounded groups of tiles as (key columns, statuses, contents)."""
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for rows_read, data in enumerate(batch.columns[-1], 1):
            buffer.append(decompress_payload(data.as_py()))
            buffered_bytes += len(buffer[-1][1] or b"")
            if buffered_bytes > _MAX_DECODED_BYTES or rows_read == len(batch):
                yield batch[rows_read - len(buffer) : rows_read].columns[:-1], *zip(
                    *buffer
                )
                buffer, buffered_bytes = [], 0


def _output_schema(
    tiles: DataFrame, keys: Sequence[str], columns_ddl: str
) -> StructType:
    return StructType(
        tiles.select(*keys).schema.fields
        + StructType.fromDDL(f"struct<{columns_ddl}>").fields
    )


def _to_ddl(types: Mapping[str, str]) -> str:
    return ", ".join(f"{quoted_name(name)} {dtype}" for name, dtype in types.items())
