"""Jobs that audit, merge and export previously published tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.grid import TILE_TABLE_KEY, TILE_KEY
from quadrille.jobs.inputs import FINE_GRID, FINE_ZOOMS, stream_table
from quadrille.operators.decoding import decode_mvt_properties, tile_features
from quadrille.operators.pyramid import sum_measures
from quadrille.operators.recovery import (
    audit_levels,
    recover_native_geometry,
    recover_published_cells,
)
from quadrille.operators.tile_store import (
    compare_editions,
    recompress_tiles,
    build_tile_inventory,
)
from quadrille.plans.editions import tile_edition_sink, export_tile_store
from quadrille.plans.export import Pyramid
from quadrille.plans.layers import add_layer
from quadrille.sinks.stored_table import StoredTable, quarantine
from quadrille.sinks.tile_tree import read_tile_trees
from quadrille.sources.tables import read_for_parsing, read_table
from quadrille.streaming.feeds import BATCH_BYTES
from quadrille.tileset import Tileset
from quadrille.workspace import (
    materialize,
    resolve_output_folder,
    scratch_scope,
    write_parquet,
)

_PUBLISHED_MEASURES = {"homes": "bigint", "floor_space": "double"}


def tile_store_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tiles, rewrites, bytes and orphaned tiles per tileset, edition and zoom."""
    return build_tile_inventory(read_table(spark, data_dir, "tile_store"))


def tile_store_compress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompress every tile payload with deterministic gzip, flagging missing and corrupt payloads."""
    return recompress_tiles(
        read_for_parsing(spark, data_dir, "tile_store").select("tile_id", "tile_data")
    )


def stored_tile_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the features of all stored GeoJSON and MVT tiles, quarantining tiles that fail to decode."""
    property_types = {"id": "string", "homes": "bigint", "area": "double"}
    tiles_df = read_for_parsing(spark, data_dir, "tile_store")
    decoded_df = materialize(
        tile_features(
            tiles_df, ["tile_id"], "tile_data", F.col("tile_format"), property_types
        )
    )
    rejected_df = decoded_df.dropna(subset=["error"]).select(
        "tile_id", F.col("error").alias("reason")
    )
    quarantine(rejected_df, resolve_output_folder(spark, output, "tile-features"))
    return decoded_df.filter(F.isnull("error")).drop("error")


def tile_edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff editions 1 and 2 of each tileset by content, so that only changed tiles need to be published."""
    return compare_editions(read_table(spark, data_dir, "tile_store"), old=1, new=2)


def tile_store_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert new tile store files into one table holding each tile's latest version across editions, and list its tiles."""
    output = resolve_output_folder(spark, output, "tile-merge")
    table, sink = tile_edition_sink(read_table(spark, data_dir, "tile_store"), output)
    stream_table(spark, data_dir, "tile_store", "edition", sink, output, batch_bytes)
    latest_df = table.reclaim().read()
    digest = F.sha2("tile_data", 256).alias("data_sha256")
    return latest_df.select(
        "tileset",
        *TILE_TABLE_KEY,
        "tile_id",
        "edition",
        "tile_format",
        "versions",
        digest,
    )


def tile_store_to_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the tile store to one z/x/y directory tree per tileset and edition, and list the files."""
    tiles_df = read_for_parsing(spark, data_dir, "tile_store")
    trees = export_tile_store(
        tiles_df, resolve_output_folder(spark, output, "tile-trees")
    )
    size = F.length("tile").cast("long").alias("size_bytes")
    digest = F.sha2("tile", 256).alias("content_sha256")
    return read_tile_trees(trees).select(
        "tileset", "edition", *TILE_KEY, "path", size, digest
    )


@scratch_scope()
def grid_from_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None, srid: int = 3035
) -> DataFrame:
    """Reconstruct a lost source grid from its published tiles and write the cells to Parquet, partitioned by zoom."""
    output = resolve_output_folder(spark, output, "recovered-grid")
    tiles_df = read_for_parsing(spark, data_dir, "grid_tiles")
    cells_df, rejected_df = recover_published_cells(
        tiles_df, _PUBLISHED_MEASURES | {"geojson": "string"}
    )
    quarantine(rejected_df, output)
    return write_parquet(recover_native_geometry(cells_df, srid), f"{output}/grid", "z")


def published_pyramid_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each published cell with the sum of its children to detect missing and stale tiles."""
    cells_df, _ = recover_published_cells(
        read_for_parsing(spark, data_dir, "grid_tiles"), _PUBLISHED_MEASURES
    )
    return audit_levels(materialize(cells_df.drop("tiles")), list(_PUBLISHED_MEASURES))


@scratch_scope()
def tileset_add_layer(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    replace: bool = False,
    layer: str = "grid",
) -> DataFrame:
    """Write the published tiles with the fine grid added as a new layer, and return per-tile totals for both layers."""
    output = resolve_output_folder(spark, output, "two-layers")
    tileset = Tileset(FINE_ZOOMS, sum_measures("pop", "jobs"), layer=layer)
    pyramid = Pyramid.build(
        read_table(spark, data_dir, "grid_cells"), FINE_GRID, tileset
    )
    add_layer(read_for_parsing(spark, data_dir, "grid_tiles"), pyramid, output, replace)

    tiles_df = StoredTable(spark, f"{output}/tiles").read()
    added_measures = {"pop": "double", "jobs": "bigint"}
    features_df = decode_mvt_properties(
        tiles_df,
        TILE_TABLE_KEY,
        "tile_data",
        _PUBLISHED_MEASURES | added_measures,
        with_layer=True,
    )
    layer_specs = {
        "published": (F.col("layer") != layer, _PUBLISHED_MEASURES),
        "added": (F.col("layer") == layer, added_measures),
    }
    agg_exprs = []
    for prefix, (in_layer, measures) in layer_specs.items():
        agg_exprs.append(F.count_if(in_layer).alias(f"{prefix}_features"))
        agg_exprs += [
            F.sum(F.when(in_layer, F.col(name))).alias(name) for name in measures
        ]
    return (
        features_df.unionByName(
            tiles_df.select(TILE_TABLE_KEY), allowMissingColumns=True
        )
        .groupBy(TILE_TABLE_KEY)
        .agg(*agg_exprs)
    )
