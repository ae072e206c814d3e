"""Load new editions of census data or published tiles into stored tables and tile trees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.files import qualify_path
from quadrille.functions.text import sanitize_path_segment
from quadrille.functions.tiles import tile_path
from quadrille.grid import TILE_TABLE_KEY
from quadrille.operators.payloads import bounded_batches, decompress_tiles
from quadrille.operators.tile_store import (
    digest_tiles,
    is_valid_tile_address,
    newest_tiles,
)
from quadrille.sinks.layouts import TILE_REGION_LAYOUT
from quadrille.sinks.stored_table import Batch, StoredTable, quarantine
from quadrille.sinks.tile_table import tms_to_xyz
from quadrille.sinks.tile_tree import write_files
from quadrille.streaming.feeds import RETAINED_STATES, BatchSink
from quadrille.streaming.totals import DeduplicatingSink, AppendSink, fan_out
from quadrille.workspace import materialize, run_concurrently

_TILE_KEY_COLUMNS = ["tile_id", "tileset", "edition", "tile_format", *TILE_TABLE_KEY]


def merge_edition(
    table: StoredTable,
    edition_df: DataFrame,
    key_col: str,
    value_col: str,
    change_log: StoredTable,
) -> DataFrame:
    """Sync a stored table to a full snapshot with one row per key, and return the new change log entries.

    The log records the old value, new value and ``outcome`` of every key. Only partitions with changes are rewritten.
    """
    old_col = f"old_{value_col}"
    new_col = f"new_{value_col}"
    old_df = table.read().select(
        key_col, F.col(value_col).alias(old_col), F.lit(True).alias("was_there")
    )
    new_df = edition_df.select(
        key_col, F.col(value_col).alias(new_col), F.lit(True).alias("is_there")
    )
    outcome = (
        F.when(F.isnull("was_there"), "inserted")
        .when(F.isnull("is_there"), "deleted")
        .when(F.col(old_col).eqNullSafe(F.col(new_col)), "unchanged")
        .otherwise("updated")
    )
    diff_df = old_df.join(new_df, key_col, "full").select(
        key_col, old_col, new_col, outcome.alias("outcome")
    )
    change_log.declare(diff_df).append(diff_df)
    logged_df = change_log.read_last_write()
    changes_df = logged_df.filter(F.col("outcome") != "unchanged")
    upserts_df = changes_df.filter(F.col("outcome") != "deleted").select(
        key_col, F.col(new_col).alias(value_col)
    )
    table.replace_rows(changes_df.select(key_col), upserts_df)
    return logged_df


def tile_edition_sink(
    template_df: DataFrame, output: str
) -> tuple[StoredTable, BatchSink]:
    """Return the ``current`` table (one tile per tile set and address) and a sink that upserts a tile store into it.

    Rows are deduplicated by ``tile_id``. Editions and tile sets may arrive in any order, since the newest of the stored
    and incoming rows is kept for each address. Null payloads and out-of-bounds addresses are quarantined.
    """
    reason = F.when(F.isnull("tile_data"), "missing").when(
        ~is_valid_tile_address(), "outside_world"
    )

    def select_valid(df: DataFrame) -> DataFrame:
        return df.filter(reason.isNull()).withColumn("versions", F.lit(1).cast("long"))

    def select_rejected(df: DataFrame) -> DataFrame:
        return df.select(*_TILE_KEY_COLUMNS, reason.alias("reason")).dropna(
            subset=["reason"]
        )

    def upsert(df: DataFrame, batch: Batch) -> None:
        table.merge(select_valid(df), newest_tiles, batch)
        table.reclaim(RETAINED_STATES)

    table = StoredTable(
        template_df.sparkSession, f"{output}/current", TILE_REGION_LAYOUT
    ).declare(newest_tiles(select_valid(template_df)))
    combined_sink = fan_out(
        upsert, AppendSink(f"{output}/quarantine", template_df, select_rejected)
    )
    return table, DeduplicatingSink(
        f"{output}/taken", template_df, combined_sink, ["tile_id"], "tile_id"
    )


def export_tile_store(store_df: DataFrame, output: str) -> DataFrame:
    """Write one tree of decompressed tiles per tile set and edition, and return ``tileset``, ``edition``, ``root``.

    Each file holds the latest readable payload for its address. Deduplication runs without the payload column, so
    an address with many versions only adds the cost of processing their keys.
    """
    spark = store_df.sparkSession
    reason = F.when(F.isnull("content_bytes"), F.col("status")).when(
        ~is_valid_tile_address(), "outside_world"
    )
    with bounded_batches(spark):
        validated_df = materialize(
            digest_tiles(store_df).select(*_TILE_KEY_COLUMNS, reason.alias("reason"))
        )
    valid_df = validated_df.filter(F.isnull("reason"))
    latest_ids_df = valid_df.groupBy("tileset", "edition", *TILE_TABLE_KEY).agg(
        F.max("tile_id").alias("tile_id")
    )

    root = F.concat_ws(
        "/",
        F.lit(qualify_path(spark, f"{output}/trees")),
        sanitize_path_segment(F.col("tileset")),
        "edition",
    )
    extension = F.when(F.col("tile_format") == "json", "json").otherwise("pbf")
    latest_tiles_df = tms_to_xyz(store_df.join(latest_ids_df, "tile_id", "left_semi"))
    contents_df = decompress_tiles(
        latest_tiles_df.select(
            root.alias("root"), tile_path(extension).alias("path"), "tile_data"
        )
    )
    with bounded_batches(spark):
        run_concurrently(
            spark,
            lambda: write_files(contents_df.withColumnRenamed("content", "tile")),
            lambda: quarantine(validated_df.dropna(subset=["reason"]), output),
        )
    return valid_df.select("tileset", "edition").distinct().withColumn("root", root)
