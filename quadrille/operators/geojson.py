"""Encode GeoJSON tiles, serializing features in the JVM."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.formats.sections import CLOSING, FEATURE, OPENING, PROPERTIES
from quadrille.formats.wire import join_runs
from quadrille.functions.formula import add_codegen_barrier
from quadrille.grid import CELL_KEY, CORNER_OFFSETS, TILE_KEY, GridSpec, MultiGridSpec
from quadrille.operators.fragments import (
    FRAGMENT_KEY,
    Fragments,
    TileChunk,
    repartition_by_tile,
    sort_within_tiles,
    key_runs,
    render_fragments,
)
from quadrille.operators.geometry import cell_areas, cell_centres, cell_corners
from quadrille.operators.tile_stream import TileStream
from quadrille.operators.tiling import assign_tiles


def as_json(value: Column) -> Column:
    """Serialize a nested value to JSON, keeping null fields. Timestamps include fractional seconds only if non-zero."""
    text = F.to_json(
        value,
        {
            "ignoreNullFields": "false",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
        },
    )
    return F.replace(text, F.lit('.000000Z"'), F.lit('Z"'))


def _position_sql(lon: str, lat: str) -> str:
    """Return SQL for ``[lon,lat]`` with up to nine decimals. ``round`` would convert to decimal, at twice the cost."""
    return f"concat('[', string(rint({lon} * 1E9D) / 1E9D), ',', string(rint({lat} * 1E9D) / 1E9D), ']')"


def with_geojson_geometry(corners: DataFrame) -> DataFrame:
    """Add ``geojson``, the cell's Polygon in degrees, to the output of `cell_corners`."""
    ring = ", ".join(
        _position_sql(f"{corner}_lon", f"{corner}_lat")
        for corner in (*CORNER_OFFSETS, "nw")
    )
    polygon = f"""concat('{{"type":"Polygon","coordinates":[[', concat_ws(',', {ring}), ']]}}')"""
    return corners.selectExpr("*", f"{polygon} AS geojson")


def geojson_tiles(
    levels: DataFrame, spec: GridSpec, measures: Sequence[str]
) -> DataFrame:
    """Build one FeatureCollection of unclipped polygons per home tile: ``z``, ``x``, ``y``, ``features``, ``tile``.

    In addition to the measures, each feature has ``area`` on the ellipsoid and ``area_projected`` in the grid's plane.
    Each tile is built as a single string. To stream tiles of any size, use `feature_collections`.
    """
    return _aggregate_tile_features(
        polygon_features(assign_tiles(levels, spec), spec, measures)
    )


def point_tiles(
    levels: DataFrame,
    spec: GridSpec,
    measures: Sequence[str],
    totals: Sequence[str] = (),
) -> DataFrame:
    """Like `geojson_tiles`, but encode each cell as its centre point. ``totals`` are measures to sum per tile."""
    return _aggregate_tile_features(
        point_features(assign_tiles(levels, spec), spec, measures), totals
    )


def polygon_features(
    homes: DataFrame, spec: GridSpec | MultiGridSpec, measures: Sequence[str]
) -> DataFrame:
    """Add each cell's serialized ``_feature`` to the output of `assign_tiles`, sorted by tile and position."""
    cells = add_codegen_barrier(
        cell_areas(cell_corners(sort_within_tiles(repartition_by_tile(homes)), spec))
    )
    properties = ["area", F.expr("cell_size * cell_size AS area_projected"), *measures]
    return _with_feature(
        with_geojson_geometry(cells),
        F.concat(as_json(F.struct(*properties)), F.lit("}")),
    )


def point_features(
    homes: DataFrame,
    spec: GridSpec | MultiGridSpec,
    measures: Sequence[str],
    vectors: Sequence[str] = (),
) -> DataFrame:
    """Like `polygon_features`, but encode each cell as its centre point. ``vectors`` are extra properties as JSON text.

    If they are null, the feature's JSON is left unterminated so that its long vectors can be appended later.
    """
    point = F.expr(
        f"""concat('{{"type":"Point","coordinates":', {_position_sql("lon", "lat")}, '}}')"""
    )
    cells = cell_centres(
        sort_within_tiles(repartition_by_tile(homes)), spec
    ).withColumn("geojson", point)
    if not vectors:
        return _with_feature(cells, F.concat(as_json(F.struct(*measures)), F.lit("}")))
    measures_json = (
        F.regexp_replace(as_json(F.struct(*measures)), r"}\z", ",")
        if measures
        else F.lit("{")
    )
    vectors_json = F.concat(
        *map(F.concat, map(F.lit, json_member_prefixes(vectors)), vectors), F.lit("}}")
    )
    return _with_feature(cells, F.concat_ws("", measures_json, vectors_json))


def feature_collections(features: DataFrame) -> TileStream:
    """Stream the output of `polygon_features` or `point_features` as tile chunks of at most one record batch each."""
    header = OPENING.encode()
    footer = CLOSING.encode()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[TileChunk]:
        current_key = None
        for batch in batches:
            runs = key_runs(batch)
            for (tile_key, start, end), text in zip(
                runs, _concat_features(batch, [end for _, _, end in runs])
            ):
                if current_key not in (None, tile_key):
                    yield current_key, 0, footer
                yield tile_key, end - start, (
                    text.as_py()
                    if tile_key == current_key
                    else header + text.as_py()[1:]
                )
                current_key = tile_key
        if current_key:
            yield current_key, 0, footer

    return TileStream(
        features.select(*TILE_KEY, F.concat(F.lit(","), "_feature").alias("listed")),
        encode,
    )


def collection_fragments(features: DataFrame, gzip_level: int) -> Fragments:
    """Like `feature_collections`, but render the cells of oversized tiles as compressed fragments."""
    delimited = features.select(
        *FRAGMENT_KEY, F.expr("concat(if(_offset = 0, '', ','), _feature) AS listed")
    )
    rendered = render_fragments(
        delimited,
        lambda batch: _concat_features(batch, [len(batch)])[0].as_py(),
        gzip_level,
    )
    return Fragments(rendered, lambda size: (OPENING.encode(), CLOSING.encode()))


def json_member_prefixes(names: Sequence[str]) -> list[str]:
    """Return the ``"name":`` prefix of each JSON object member, with a leading comma on all but the first."""
    return [
        "," * (n > 0) + json.dumps(name, ensure_ascii=False) + ":"
        for n, name in enumerate(names)
    ]


def _concat_features(batch: pa.RecordBatch, run_ends: list[int]) -> pa.Array:
    return join_runs(batch["listed"].cast(pa.large_binary()), np.array([0, *run_ends]))


def _with_feature(cells: DataFrame, properties_json: Column) -> DataFrame:
    return cells.withColumn(
        "_feature",
        F.concat(F.lit(FEATURE), "geojson", F.lit(PROPERTIES), properties_json),
    )


def _aggregate_tile_features(
    features: DataFrame, totals: Sequence[str] = ()
) -> DataFrame:
    sorted_features = F.sort_array(F.collect_list(F.struct(*CELL_KEY, "_feature")))[
        "_feature"
    ]
    tile = F.concat(F.lit(OPENING), F.concat_ws(",", sorted_features), F.lit(CLOSING))
    return (
        add_codegen_barrier(features.select(*TILE_KEY, *CELL_KEY, *totals, "_feature"))
        .groupBy(*TILE_KEY)
        .agg(
            F.count("*").alias("features"),
            *(F.sum(name).alias(name) for name in totals),
            tile.alias("tile"),
        )
    )
