"""Add a grid as an extra layer to published vector tiles, so that a viewer fetches both in one request.

A vector tile is a list of layers, so two tiles are merged by concatenating their bytes. Published tiles are decoded
only for validation and metadata extraction. They are never re-encoded, so their content is unchanged.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quadrille.formats.deflate import (
    DeflatedChunk,
    iter_decompressed_blocks,
    concat_as_gzip,
)
from quadrille.grid import TILE_TABLE_KEY
from quadrille.operators.decoding import inspect_tile_layers
from quadrille.operators.joins import join_aggregated
from quadrille.operators.payloads import GZIP_MAGIC, flat_map_rows
from quadrille.operators.tile_store import is_valid_tile_address
from quadrille.plans.export import Pyramid, require_writable_output
from quadrille.sinks.layouts import TILE_REGION_LAYOUT
from quadrille.sinks.stored_table import StoredTable, quarantine
from quadrille.sinks.tile_table import to_tile_table_rows
from quadrille.workspace import (
    materialize,
    run_concurrently,
    scratch_scope,
    create_local_df,
)

# The metadata lists every layer and field, so tile sets that exceed this limit are not supported.
MAX_FIELDS = 10_000


@scratch_scope()
def add_layer(
    published: DataFrame, pyramid: Pyramid, output: str, replace: bool = False
) -> None:
    """Write a tile table that combines the layers of the ``published`` tile table with the pyramid's layer.

    For each address, the fully decodable published row with the highest ``tile_id`` is used. Rows that fail to decode
    are quarantined. Raises ValueError before anything is written if the layer name is already in use.
    """
    spark = published.sparkSession
    tileset = pyramid.tileset
    if (tileset.tile_format, tileset.storage) != ("pbf", "table"):
        raise ValueError("only a table of vector tiles can have several layers")
    if StoredTable(spark, f"{output}/metadata").exists():
        require_writable_output(spark, tileset, output, replace)
    inspected_df = materialize(
        inspect_tile_layers(published, ["tile_id", *TILE_TABLE_KEY], "tile_data")
    )
    latest_ids_df = (
        inspected_df.filter(F.isnull("error"))
        .groupBy(*TILE_TABLE_KEY)
        .agg(F.max("tile_id").alias("tile_id"))
    )
    current_df = materialize(
        join_aggregated(inspected_df, latest_ids_df, ["tile_id"], "left_semi")
    )
    layers = _read_published_layers(current_df)
    if tileset.layer in layers:
        raise ValueError(
            f"the published tiles already have a layer named {tileset.layer!r}"
        )

    base_df = published.join(current_df, "tile_id", "left_semi").select(
        *TILE_TABLE_KEY, "tile_data"
    )
    merged_df = merge_tile_layers(
        base_df,
        to_tile_table_rows(pyramid.tiles().whole(tileset.gzip_level)),
        tileset.gzip_level,
    )
    rejected_df = inspected_df.dropna(subset=["error"]).select(
        "tile_id", *TILE_TABLE_KEY, F.col("error").alias("reason")
    )
    metadata, *_ = run_concurrently(
        spark,
        lambda: _merge_metadata(dict(pyramid.metadata().collect()), layers, current_df),
        lambda: StoredTable(
            spark, f"{output}/{tileset.directory}", TILE_REGION_LAYOUT
        ).create(merged_df, replace=True),
        lambda: quarantine(rejected_df, output),
    )
    metadata_df = create_local_df(
        spark, metadata.items(), "name string, value string"
    ).coalesce(1)
    StoredTable(spark, f"{output}/metadata").create(metadata_df, replace=True)


def merge_tile_layers(
    base_df: DataFrame, overlay_df: DataFrame, gzip_level: int
) -> DataFrame:
    """Merge two tables with one plain or gzipped vector tile per address. Unmatched gzipped tiles are left unchanged."""

    def concat_payloads(*payloads: bytes | None) -> list[tuple]:
        non_null = [data for data in payloads if data is not None]
        if len(non_null) == 1 and non_null[0].startswith(GZIP_MAGIC):
            return [(non_null[0],)]
        contents = (
            iter_decompressed_blocks(data) if data.startswith(GZIP_MAGIC) else [data]
            for data in non_null
        )
        return [
            (
                b"".join(
                    concat_as_gzip(
                        DeflatedChunk.of(block, gzip_level)
                        for blocks in contents
                        for block in blocks
                    )
                ),
            )
        ]

    joined_df = base_df.withColumnRenamed("tile_data", "below").join(
        overlay_df, TILE_TABLE_KEY, "full"
    )
    return flat_map_rows(
        joined_df,
        concat_payloads,
        ["below", "tile_data"],
        "tile_data binary",
        TILE_TABLE_KEY,
    )


def _read_published_layers(current_df: DataFrame) -> dict[str, dict[str, str]]:
    """Return each layer's fields and their types. Mixed-type fields become 'String', as the metadata format requires."""
    rows = current_df.select(F.inline("fields")).distinct().take(MAX_FIELDS + 1)
    layers = defaultdict(dict)
    if len(rows) > MAX_FIELDS:
        raise ValueError(
            f"the published tiles have more than {MAX_FIELDS} different layers and fields"
        )
    for layer, field, field_type in sorted(
        rows, key=lambda row: (row.layer, row.field or "")
    ):
        layers[layer] |= (
            {}
            if field is None
            else {field: "String" if field in layers[layer] else field_type}
        )
    return dict(layers)


def _merge_metadata(
    metadata: dict[str, str], layers: dict[str, dict[str, str]], current_df: DataFrame
) -> dict[str, str]:
    """Extend the new layer's metadata with the published layers, their zoom range and their bounds at maximum zoom."""
    min_max_exprs = (
        agg_func(axis) for agg_func in (F.min, F.max) for axis in TILE_TABLE_KEY[1:]
    )
    spans = sorted(
        current_df.filter(is_valid_tile_address())
        .groupBy("zoom_level")
        .agg(*min_max_exprs)
        .collect()
    )
    new_zooms = {
        "minzoom": int(metadata["minzoom"]),
        "maxzoom": int(metadata["maxzoom"]),
    }
    published_zooms = (
        {"minzoom": spans[0].zoom_level, "maxzoom": spans[-1].zoom_level}
        if spans
        else new_zooms
    )
    document = json.loads(metadata["json"])
    boxes = [
        box
        for box in (document["bounds"], *map(_tile_span_to_bounds, spans[-1:]))
        if None not in box
    ]
    bounds = _union_bounds(boxes) if boxes else document["bounds"]
    published_layers = [
        {"id": name, "fields": fields, **published_zooms}
        for name, fields in layers.items()
    ]
    return metadata | {
        "name": ",".join([*layers, metadata["name"]]),
        "minzoom": str(min(new_zooms["minzoom"], published_zooms["minzoom"])),
        "maxzoom": str(max(new_zooms["maxzoom"], published_zooms["maxzoom"])),
        "bounds": ",".join(map(json.dumps, bounds)),
        "json": json.dumps(
            {
                "vector_layers": [
                    *published_layers,
                    document["vector_layers"][0] | new_zooms,
                ],
                "bounds": bounds,
            }
        ),
    }


def _tile_span_to_bounds(span: Row) -> list[float]:
    """Convert a zoom's minimum and maximum tile column and TMS row to longitude and latitude bounds."""
    zoom, *edges = span
    west, south, east, north = (
        2 * (edge + offset) / 2**zoom - 1 for edge, offset in zip(edges, (0, 0, 1, 1))
    )
    south, north = (
        math.degrees(math.atan(math.sinh(math.pi * normalized_y)))
        for normalized_y in (south, north)
    )
    return [180 * west, south, 180 * east, north]


def _union_bounds(boxes: list[list[float]]) -> list[float]:
    """Return the narrowest bounding box that contains all ``boxes``, any of which may cross the antimeridian."""
    wests, souths, easts, norths = zip(*boxes)
    widths = [east - west + 360 * (east < west) for west, east in zip(wests, easts)]
    candidates = [
        (
            *max(
                ((w - start) % 360 + span, e)
                for w, span, e in zip(wests, widths, easts)
            ),
            start,
        )
        for start in wests
    ]
    width, east, west = min(candidates)
    return [
        west if width < 360 else -180.0,
        min(souths),
        east if width < 360 else 180.0,
        max(norths),
    ]
