"""Assignment of grid cells to map tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.functions.crs import WEB_MERCATOR_SRID, CoordinateSystem, projection
from quadrille.functions.formula import Formula, double
from quadrille.functions.text import quoted_name
from quadrille.functions.tiles import (
    EXTENT,
    HALF_WORLD_METRES,
    TILE_BBOX,
    POINT_TO_TILE,
)
from quadrille.grid import CELL_KEY, CORNER_OFFSETS, TILE_KEY, GridSpec, MultiGridSpec
from quadrille.operators.geometry import (
    cell_centres,
    cell_corners,
    corner_columns,
    corner_rows,
)
from quadrille.operators.joins import join_aggregated

BBOX_COLUMNS = ["xmin", "ymin", "xmax", "ymax"]

# Cell edges in the winding order that gives a positive area when the second axis points south.
CLOCKWISE_EDGES = [("nw", "ne"), ("ne", "se"), ("se", "sw"), ("sw", "nw")]

# Converts lon, lat and z to fractional tile coordinates east (u) and south (v) of the world's north-west corner.
_TILE_UNITS = projection(WEB_MERCATOR_SRID).forward() + Formula(
    u=f"(0.5D + $x * {double(0.5 / HALF_WORLD_METRES)}) * double(shiftleft(1L, z))",
    v=f"(0.5D - $y * {double(0.5 / HALF_WORLD_METRES)}) * double(shiftleft(1L, z))",
)

# SQL predicates on a cell's corners (in degrees and tile units) and on a candidate tile.
_HAS_NAN_CORNER = "isnan(nw_lon + sw_lon + se_lon + ne_lon)"
_CROSSES_ANTIMERIDIAN = (
    "z > 0 AND greatest(abs(nw_lon), abs(sw_lon), abs(se_lon), abs(ne_lon)) > 180D"
)
_IS_WIDE = "least(abs(nw_u - ne_u) + abs(nw_v - ne_v), abs(nw_u - sw_u) + abs(nw_v - sw_v)) > 32D"
_IS_HOME_TILE = "(x = _home_x AND y = _home_y)"
_RAISE_PROJECTION_ERROR = (
    "raise_error(concat('cell ', z, '_', i, '_', j, ' leaves its projection'))"
)


def assign_point_tiles(points: DataFrame, zoom: str = "z") -> DataFrame:
    """Add the ``x`` and ``y`` of the tile that contains ``lon`` and ``lat``."""
    return POINT_TO_TILE.apply(
        points, {"lon": "lon", "lat": "lat", "z": zoom, "x": "x", "y": "y"}
    )


def assign_tiles(levels: DataFrame, spec: GridSpec | MultiGridSpec) -> DataFrame:
    """Add the ``x`` and ``y`` of each cell's home tile, the tile that contains its centre.

    Both are null if the position is null. The check uses ``i`` and ``j`` directly, so that the null filter Spark
    infers for a join does not re-evaluate the projection.
    """
    tile_coords = {
        axis: F.expr(f"if(i IS NULL OR j IS NULL, NULL, {axis})") for axis in "xy"
    }
    return (
        assign_point_tiles(cell_centres(levels, spec))
        .withColumns(tile_coords)
        .drop("lon", "lat")
    )


def occupied_tiles(levels: DataFrame, spec: GridSpec) -> DataFrame:
    """Return the distinct tiles that contain a cell centre. A tileset includes only these tiles."""
    return assign_tiles(levels, spec).select(*TILE_KEY).distinct()


def add_tile_unit_corners(corners: DataFrame) -> DataFrame:
    """Add ``nw_u``, ``nw_v``, etc. to `cell_corners` output, in units where tile (x, y) spans x..x+1 and y..y+1."""
    bindings = [
        {name: f"{corner}_{name}" for name in ("lon", "lat", "u", "v")}
        for corner in CORNER_OFFSETS
    ]
    return _TILE_UNITS.apply(corners, *bindings)


def touched_tiles(
    levels: DataFrame, spec: GridSpec | MultiGridSpec, even_if_vacant: bool = False
) -> DataFrame:
    """Return one row per cell and intersecting tile, adding ``x``, ``y``, ``is_home`` and the `cell_corners` columns.

    Candidate tiles are generated from the bounding box of the cell's Web Mercator quadrilateral, which avoids a join.
    Candidates entirely outside any cell edge are filtered out. A cell many tiles wide is too far from neighbouring
    centres to share a tile with them, so only its home tile is returned unless ``even_if_vacant`` is set.

    Tile columns wrap around the world. A cell crossing the antimeridian is returned for the tiles on both sides, with
    its longitudes shifted to match each side, so that clipping gives each tile the correct part of the ring.
    """
    home_bindings = {
        "lon": "lon",
        "lat": "lat",
        "z": "z",
        "x": "_home_x",
        "y": "_home_y",
    }
    outlines = add_tile_unit_corners(
        POINT_TO_TILE.apply(cell_corners(levels, spec, with_centre=True), home_bindings)
    )
    xs = _span("u", f"if({_CROSSES_ANTIMERIDIAN}, shiftleft(1L, z - 1), 0L)")
    ys = _span("v", "0L")
    if not even_if_vacant:
        xs = f"if({_IS_WIDE}, array(_home_x), {xs})"
        ys = f"if({_IS_WIDE}, array(_home_y), {ys})"
    intersects_tile = " AND ".join(
        _half_plane_test_sql(start, end) for start, end in CLOCKWISE_EDGES
    )
    lons = [
        f"{name} - 360D * double(shiftright(x, z)) AS {name}"
        for name in corner_columns("lon")
    ]
    wrapped_cols = [
        "x & ~shiftleft(-1L, z) AS x",
        "y",
        f"{_IS_HOME_TILE} AS is_home",
        *lons,
        *corner_columns("lat"),
    ]
    return (
        outlines.selectExpr(
            "*", f"explode(if({_HAS_NAN_CORNER}, {_RAISE_PROJECTION_ERROR}, {xs})) AS x"
        )
        .selectExpr("*", f"explode({ys}) AS y")
        .filter(f"{_IS_HOME_TILE} OR {intersects_tile}")
        .selectExpr(*map(quoted_name, levels.columns), *wrapped_cols)
    )


def _span(axis: str, margin: str) -> str:
    """Return SQL for the tile indices the corners span or touch on an axis, clamped to the world plus ``margin``."""
    values = ", ".join(corner_columns(axis))
    bounds = f"ceil(least({values}) - 1D)", f"floor(greatest({values}))"
    first, last = (
        f"greatest(-{margin}, least({bound}, shiftleft(1L, z) - 1L + {margin}))"
        for bound in bounds
    )
    return f"sequence({first}, {last})"


def _half_plane_test_sql(start: str, end: str) -> str:
    """Return a SQL predicate that is true if any tile corner lies on the edge or on its inner side."""
    du = f"({end}_u - {start}_u)"
    dv = f"({end}_v - {start}_v)"
    cross_product = f"{du} * (y + 0.5D - {start}_v) - {dv} * (x + 0.5D - {start}_u)"
    return f"{cross_product} + 0.5D * (abs({du}) + abs({dv})) >= 0"


def cell_tile_join(levels: DataFrame, spec: GridSpec) -> DataFrame:
    """Join each cell to every occupied tile it intersects. Slivers in unoccupied tiles are dropped."""
    return join_aggregated(
        touched_tiles(levels, spec), occupied_tiles(levels, spec), TILE_KEY, "left_semi"
    )


def tile_bounds(tiles: DataFrame) -> DataFrame:
    """Add each tile's Web Mercator bounding box as ``xmin``, ``ymin``, ``xmax`` and ``ymax``."""
    return TILE_BBOX.apply(tiles, {name: name for name in (*TILE_KEY, *BBOX_COLUMNS)})


def tile_corners(bounds: DataFrame, srid: CoordinateSystem) -> DataFrame:
    """Add the corners of `tile_bounds` reprojected to ``srid``, as ``nw_x``, ``nw_y``, ..., ``ne_x``, ``ne_y``."""
    lon_lat = {
        corner: {"lon": f"{corner}_lon", "lat": f"{corner}_lat"}
        for corner in CORNER_OFFSETS
    }
    source_bindings = [
        lon_lat[corner]
        | {"x": "xmax" if east else "xmin", "y": "ymin" if north else "ymax"}
        for corner, (east, north) in CORNER_OFFSETS.items()
    ]
    target_bindings = [
        lon_lat[corner] | {"x": f"{corner}_x", "y": f"{corner}_y"}
        for corner in CORNER_OFFSETS
    ]
    unprojected = (
        projection(WEB_MERCATOR_SRID).inverse().apply(bounds, *source_bindings)
    )
    return (
        projection(srid)
        .forward()
        .apply_fenced(unprojected, *target_bindings)
        .drop(*corner_columns("lon", "lat"))
    )


def tile_pixels(levels: DataFrame, spec: GridSpec) -> DataFrame:
    """Return one row per cell and ``corner``, with pixel coordinates ``px`` and ``py`` in the cell's home tile.

    Coordinates are floored but not clipped, and ``py`` increases upward.
    """
    corners = corner_rows(tile_bounds(assign_tiles(levels, spec)), spec)
    return corners.select(
        *levels.columns,
        "corner",
        "x",
        "y",
        F.expr(f"int(floor({EXTENT} * (merc_x - xmin) / (xmax - xmin))) AS px"),
        F.expr(f"int(floor({EXTENT} * (merc_y - ymin) / (ymax - ymin))) AS py"),
    )


def sort_by_tile(cells: DataFrame) -> DataFrame:
    """Sort rows by tile. The sort key includes the cell position so that an oversized tile can span partitions."""
    return cells.orderBy(*TILE_KEY, *CELL_KEY)
