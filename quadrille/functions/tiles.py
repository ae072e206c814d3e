"""Web map tile arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadrille.functions.formula import Formula, double

# Half the width of the Web Mercator world in metres, with the conventional rounding for tile bounding boxes.
HALF_WORLD_METRES = 20037508.34
# Vector tile side length and the geometry buffer beyond each side, both in pixels.
EXTENT = 4096
BUFFER = 256

# Converts lon, lat and z to the x and y of the containing tile. Points on the world's edge clamp to the outer tiles.
POINT_TO_TILE = Formula(
    side="shiftleft(1L, $z)",
    east="($lon + 180D) / 360D",
    south=f"0.5D - atanh(sin(radians($lat))) * {double(0.5 / math.pi)}",
    x="greatest(0L, least(floor($east * $side), $side - 1))",
    y="greatest(0L, least(floor($south * $side), $side - 1))",
)

# Converts z, x and y to the tile's bounding box in Web Mercator.
TILE_BBOX = Formula(
    width=f"{double(2 * HALF_WORLD_METRES)} / shiftleft(1L, $z)",
    xmin=f"{double(-HALF_WORLD_METRES)} + $x * $width",
    ymin=f"{double(HALF_WORLD_METRES)} - ($y + 1) * $width",
    xmax=f"{double(-HALF_WORLD_METRES)} + ($x + 1) * $width",
    ymax=f"{double(HALF_WORLD_METRES)} - $y * $width",
)

# Interpolates lon and lat along the boundary of tile z/x/y, at ``sides`` (0 to 4) anticlockwise from its NW corner.
TILE_BOUNDARY = Formula(
    east="($x + greatest(0D, least($sides - 1, 1D, 4 - $sides))) / shiftleft(1L, $z)",
    south="($y + greatest(0D, least($sides, 1D, 3 - $sides))) / shiftleft(1L, $z)",
    lon="360D * $east - 180D",
    lat="degrees(atan(sinh(pi() * (1D - 2D * $south))))",
)


def tile_width(zoom: int) -> float:
    """Return a tile's width in Web Mercator metres, which is an upper bound on its ground width."""
    return 2 * HALF_WORLD_METRES / 2**zoom


def tiles_per_side(zoom: str) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.col(zoom))


def flip_row(zoom: str, row: str) -> Column:
    """Convert a tile row between XYZ (counted from the north) and TMS (counted from the south)."""
    return tiles_per_side(zoom) - 1 - F.col(row)


def tile_path(extension: Column) -> Column:
    """Return the tile path ``z/x/y.extension``."""
    return F.concat(F.concat_ws("/", "z", "x", "y"), F.lit("."), extension)


def feature_id() -> Column:
    """Return the cell ID ``z_i_j``, which is unique within a pyramid."""
    return F.concat_ws("_", "z", "i", "j")
