"""Tileset metadata for viewers and tile servers.

Legends hold only one number per zoom, measure and quantile, so they are assembled on the driver.
"""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quadrille.files import Folder, qualify_path
from quadrille.grid import Schedule
from quadrille.tileset import Tileset
from quadrille.workspace import create_local_df

TREE_METADATA = "metadata.json"

# Class breaks in bucket order, keyed by zoom and variable.
Legends = dict[int, dict[str, list[float | None]]]


def collect_legends(breaks: DataFrame) -> Legends:
    """Collect the result of `quantile_breaks` to the driver."""
    legends: Legends = defaultdict(lambda: defaultdict(list))
    rows = breaks.select(
        "z", "variable", "quantile", F.col("value").cast("double")
    ).collect()
    for zoom, variable, _, value in sorted(rows):
        legends[zoom][variable].append(value)
    return legends


def write_tree_metadata(
    spark: SparkSession, root: str, schedule: Schedule, legends: Legends
) -> None:
    """Write ``metadata.json``, which also serves as the tile tree's completion marker."""
    ranges = {
        zoom: {
            variable: [
                {"value": value, "quantile": quantile}
                for quantile, value in enumerate(values, 1)
            ]
            for variable, values in variables.items()
        }
        for zoom, variables in legends.items()
    }
    document = {
        "maxzoom": schedule.maxzoom,
        "minzoom": schedule.minzoom,
        "ranges": ranges,
    }
    Folder(qualify_path(spark, root), drafts_outside=True).write(
        TREE_METADATA, json.dumps(document).encode()
    )


def read_tree_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Read a tile tree's ``metadata.json`` as one row per class break, with the zoom range."""
    schema = "maxzoom int, minzoom int, ranges map<string, map<string, array<struct<value double, quantile int>>>>"
    return (
        spark.read.json(
            f"{root}/{TREE_METADATA}", schema, multiLine=True, mode="FAILFAST"
        )
        .select("*", F.explode("ranges").alias("zoom", "variables"))
        .select("*", F.explode("variables").alias("variable", "breaks"))
        .select("*", F.inline("breaks"))
        .select(
            F.col("zoom").cast("int").alias("z"),
            "variable",
            "quantile",
            "value",
            "maxzoom",
            "minzoom",
        )
    )


def build_metadata_table(
    spark: SparkSession, tileset: Tileset, extent: Row, legends: Legends
) -> DataFrame:
    """Build a tile table's ``name``/``value`` metadata rows. ``extent`` is the row returned by `grid_extent`."""
    schedule = tileset.schedule
    bounds = [extent.west, extent.south, extent.east, extent.north]
    fields = tileset.fields
    entries = {
        "name": tileset.layer,
        "type": "overlay",
        "version": tileset.version,
        "description": tileset.description,
        "attribution": tileset.attribution,
        "format": tileset.tile_format,
        "maxzoom": schedule.maxzoom,
        "minzoom": schedule.minzoom,
        "center": ",".join(
            map(json.dumps, [extent.center_lon, extent.center_lat, schedule.minzoom])
        ),
        "bounds": ",".join(map(json.dumps, bounds)),
        "json": json.dumps(
            {
                "vector_layers": [{"id": tileset.layer, "fields": fields}],
                "bounds": bounds,
            }
        ),
    }
    for zoom, variables in legends.items():
        entries |= {
            f"{name} variables ranges zoom {zoom}": json.dumps(values)
            for name, values in variables.items()
        }
    rows = [(name, str(value)) for name, value in entries.items() if value is not None]
    return create_local_df(spark, rows, "name string, value string").coalesce(1)


def explode_metadata(metadata: DataFrame) -> DataFrame:
    """Explode a metadata table into one row per ``name`` and ``item``, with ``text_value`` or ``number_value``."""
    name, value = F.col("name"), F.col("value")
    json_array = F.when(
        name.isin("maxzoom", "minzoom", "center", "bounds"),
        F.concat(F.lit("["), value, F.lit("]")),
    )
    json_array = json_array.when(name.contains(" variables ranges zoom "), value)
    items = metadata.filter(name != "json").select(
        "*", F.posexplode_outer(F.from_json(json_array, "array<double>"))
    )
    return items.select(
        name,
        F.coalesce(F.col("pos") + 1, F.lit(1)).alias("item"),
        F.when(F.col("pos").isNull(), value).alias("text_value"),
        F.col("col").alias("number_value"),
    )
