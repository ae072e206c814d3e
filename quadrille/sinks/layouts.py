"""Partition layouts for stored tables.

Cells and tiles are partitioned by region, so partition size is bounded and a localized change rewrites about
one partition per zoom.
"""

from __future__ import annotations

from collections.abc import Mapping

# Maps each partition column to the SQL expression that derives it. Values are integers or dates, never null.
Layout = Mapping[str, str]

REGION_CELLS = 2048
REGION_TILES = 64

TILE_REGION_LAYOUT: Layout = {
    "zoom_level": "zoom_level",
    "region_column": f"tile_column div {REGION_TILES}",
    "region_row": f"tile_row div {REGION_TILES}",
}


def cell_region_layout(region_cells: int = REGION_CELLS) -> Layout:
    """Return a layout of square regions with ``region_cells`` cells per side.

    One region is centred on the origin, where small grids tend to lie. Smaller regions make updates cheaper,
    while larger ones reduce the partition count of a large grid.
    """
    if region_cells < 1 or region_cells % 256:
        raise ValueError(
            f"the side of a region must be a multiple of 256 cells, not {region_cells}"
        )
    return {
        f"region_{axis}": f"floor({axis} / {region_cells}D + 0.5D)" for axis in "ij"
    }


def level_region_layout(region_cells: int = REGION_CELLS) -> Layout:
    return {"z": "z", **cell_region_layout(region_cells)}


def hash_layout(key: str, num_shards: int) -> Layout:
    """Return a hash-partitioned layout that evenly distributes a key with no spatial locality."""
    return {"shard": f"pmod(xxhash64({key}), {num_shards})"}
