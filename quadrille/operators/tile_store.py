"""Operations on published tile stores: tile tables with ``tile_id``, ``tileset``, ``edition`` and ``tile_format``."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.functions.tiles import tiles_per_side
from quadrille.grid import TILE_TABLE_KEY
from quadrille.operators.payloads import (
    flat_map_rows,
    compress_payload,
    decompress_payload,
)

_DIGEST_SCHEMA = "status string, content_bytes long, content_sha256 string"


def is_valid_tile_address() -> Column:
    """Return a predicate that checks whether the tile column and row are in range for their zoom level."""
    max_index = tiles_per_side("zoom_level") - 1
    return F.col("tile_column").between(0, max_index) & F.col("tile_row").between(
        0, max_index
    )


def _digest(status: str, content: bytes | None) -> tuple:
    return (
        (status, None, None)
        if content is None
        else (status, len(content), hashlib.sha256(content).hexdigest())
    )


def _non_payload_columns(store: DataFrame) -> list[str]:
    return [name for name in store.columns if name != "tile_data"]


def digest_tiles(store: DataFrame) -> DataFrame:
    """Replace ``tile_data`` with its ``status`` and the length and SHA-256 of its decompressed content."""
    return flat_map_rows(
        store,
        lambda data: [_digest(*decompress_payload(data))],
        ["tile_data"],
        _DIGEST_SCHEMA,
        _non_payload_columns(store),
    )


def recompress_tiles(store: DataFrame, level: int = 9) -> DataFrame:
    """Return the `digest_tiles` columns plus ``packed``, the content gzipped exactly once."""

    def recompress(data: bytes | None) -> list[tuple]:
        status, content = decompress_payload(data)
        return [
            (
                *_digest(status, content),
                None if content is None else compress_payload(content, level),
            )
        ]

    return flat_map_rows(
        store,
        recompress,
        ["tile_data"],
        f"{_DIGEST_SCHEMA}, packed binary",
        _non_payload_columns(store),
    )


def compare_editions(store: DataFrame, old: int, new: int) -> DataFrame:
    """Diff two editions, returning both content lengths and an ``outcome`` per tileset and address.

    Uses each edition's latest readable payload at an address. Only digests are shuffled, not payloads.
    """
    digests = digest_tiles(
        store.filter(is_valid_tile_address() & F.col("edition").isin(old, new))
    )
    version = F.struct("tile_id", "content_bytes", "content_sha256")
    latest = (
        digests.dropna(subset=["content_bytes"])
        .groupBy("tileset", *TILE_TABLE_KEY)
        .agg(
            *(
                F.max(F.when(F.col("edition") == e, version)).alias(n)
                for n, e in (("old", old), ("new", new))
            )
        )
    )
    outcome = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old.content_sha256") == F.col("new.content_sha256"), "same")
        .otherwise("changed")
    )
    lengths = [
        F.col(f"{side}.content_bytes").alias(f"{side}_bytes") for side in ("old", "new")
    ]
    return latest.select("tileset", *TILE_TABLE_KEY, *lengths, outcome.alias("outcome"))


def build_tile_inventory(store: DataFrame) -> DataFrame:
    """Report ``tiles``, ``rewrites``, stored bytes and ``orphans`` per tileset, edition and zoom.

    Uses the latest payload at each address. An orphan has no parent tile at the next coarser zoom. Every tile at the
    coarsest zoom is an orphan; at other zooms an orphan appears as a gap when zooming out.
    """
    edition_keys = ["tileset", "edition"]
    tiles = (
        store.filter(is_valid_tile_address() & F.col("tile_data").isNotNull())
        .groupBy(*edition_keys, *TILE_TABLE_KEY)
        .agg(
            F.expr("count(*) - 1 AS rewrites"),
            F.expr("max_by(bigint(length(tile_data)), tile_id) AS size"),
        )
    )
    # Emit two rows per tile: a data row keyed by its parent's address, and a marker row keyed by its own address
    # that sets has_parent for its children.
    entries_sql = """array(
        struct(zoom_level, tile_column div 2 AS x, tile_row div 2 AS y, rewrites, size),
        struct(zoom_level + 1 AS zoom_level, tile_column AS x, tile_row AS y, NULL AS rewrites, NULL AS size))"""
    with_parent_flag = (
        tiles.selectExpr(*edition_keys, f"inline({entries_sql})")
        .selectExpr(
            "*",
            "bool_or(size IS NULL) OVER (PARTITION BY tileset, edition, zoom_level, x, y) AS has_parent",
        )
        .filter("size IS NOT NULL")
    )
    return with_parent_flag.groupBy(*edition_keys, "zoom_level").agg(
        F.count("*").alias("tiles"),
        F.sum("rewrites").alias("rewrites"),
        F.sum("size").alias("total_bytes"),
        F.max("size").alias("largest_bytes"),
        F.count_if(~F.col("has_parent")).alias("orphans"),
    )


def newest_tiles(rows: DataFrame) -> DataFrame:
    """Deduplicate by tileset and address, keeping the highest (``edition``, ``tile_id``) and summing ``versions``."""
    latest = F.max(F.struct("edition", "tile_id", "tile_format", "tile_data"))
    merged = rows.groupBy("tileset", *TILE_TABLE_KEY).agg(
        latest.alias("winner"), F.sum("versions").alias("versions")
    )
    return merged.select("tileset", *TILE_TABLE_KEY, "winner.*", "versions")
