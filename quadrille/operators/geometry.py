"""Geometry operators for cells and polygon rings: polygons, reprojection, centroids, areas and extents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.functions.crs import WEB_MERCATOR_SRID, CoordinateSystem, projection
from quadrille.functions.formula import Formula, double, add_codegen_barrier
from quadrille.functions.projections import wrap_longitude_sql
from quadrille.functions.rings import (
    HALF_TANGENT,
    SHOELACE,
    area_under_edge_sql,
    reprojected_ring_sql,
)
from quadrille.functions.wkt import box_wkt_sql
from quadrille.grid import CORNER_OFFSETS, GridSpec, MultiGridSpec
from quadrille.operators.reprojection import to_wgs84_by_srid

# Centroid of a quadrilateral with corners (a, b, c, d): the area-weighted mean of the centroids of the
# triangles abc and acd.
_QUADRILATERAL_CENTROID = Formula(
    abc="($bx - $ax) * ($cy - $ay) - ($cx - $ax) * ($by - $ay)",
    acd="($cx - $ax) * ($dy - $ay) - ($dx - $ax) * ($cy - $ay)",
    weight="coalesce(try_divide($abc, $abc + $acd), 0.5D)",
    x="($ax + $cx + $dx + $weight * ($bx - $dx)) / 3",
    y="($ay + $cy + $dy + $weight * ($by - $dy)) / 3",
)


def _cell_point_sql(
    spec: GridSpec | MultiGridSpec, east: float, north: float
) -> dict[str, str]:
    """Return SQL for the point offset from a cell's north-west corner by the given fractions of the cell size."""
    x0, y0 = (
        ("x0", "y0")
        if isinstance(spec, MultiGridSpec)
        else (double(spec.x0), double(spec.y0))
    )
    return {
        "x": f"{x0} + cell_size * (j + {double(east)})",
        "y": f"{y0} + cell_size * (i + {double(north)})",
    }


def with_cell_size(cells: DataFrame, spec: GridSpec) -> DataFrame:
    """Add ``cell_size`` from the grid spec unless the column already exists, as it does for pyramid levels."""
    return (
        cells
        if "cell_size" in cells.columns
        else cells.withColumn("cell_size", F.lit(float(spec.size)))
    )


def set_srid(df: DataFrame, srid: int) -> DataFrame:
    """Set the ``srid`` column without reprojecting the geometry."""
    return df.withColumn("srid", F.lit(srid))


def cell_polygons(cells: DataFrame, spec: GridSpec) -> DataFrame:
    """Add ``srid`` and ``geom``, each cell's polygon as WKT."""
    sw = _cell_point_sql(spec, *CORNER_OFFSETS["sw"])
    ne = _cell_point_sql(spec, *CORNER_OFFSETS["ne"])
    geom = F.expr(box_wkt_sql(sw["x"], sw["y"], ne["x"], ne["y"]))
    return set_srid(with_cell_size(cells, spec), spec.srid).withColumn("geom", geom)


def cell_centres(cells: DataFrame, spec: GridSpec | MultiGridSpec) -> DataFrame:
    """Add ``lon`` and ``lat`` for the cell centre, computed in the grid's projection and reprojected to WGS 84."""
    centre = _cell_point_sql(spec, 0.5, -0.5)
    if isinstance(spec, MultiGridSpec):
        return to_wgs84_by_srid(
            cells, spec.register, centre | {"lon": "lon", "lat": "lat"}
        )
    return to_wgs84(
        with_cell_size(cells, spec), centre["x"], centre["y"], spec.projection
    )


def cell_corners(
    cells: DataFrame, spec: GridSpec | MultiGridSpec, with_centre: bool = False
) -> DataFrame:
    """Add corner coordinates in degrees (``nw_lon`` to ``ne_lat``) and, optionally, the `cell_centres` columns.

    Cells that cross the antimeridian are not split: longitudes are unwrapped around the cell centre, so they may
    fall outside [-180, 180].
    """
    centre = (
        [_cell_point_sql(spec, 0.5, -0.5) | {"lon": "lon", "lat": "lat"}]
        if with_centre
        else []
    )
    corners = [
        _cell_point_sql(spec, *offsets)
        | {"lon": f"{corner}_lon", "lat": f"{corner}_lat"}
        for corner, offsets in CORNER_OFFSETS.items()
    ]
    if isinstance(spec, MultiGridSpec):
        wgs84_df = to_wgs84_by_srid(cells, spec.register, *corners, *centre)
    else:
        wgs84_df = spec.projection.inverse().apply_fenced(
            with_cell_size(cells, spec), *corners, *centre
        )
    centre_lon = (
        "lon"
        if with_centre
        else wrap_longitude_sql(
            f"(0.5D * (nw_lon + {wrap_longitude_sql('se_lon', 'nw_lon')}))"
        )
    )
    return wgs84_df.withColumns(
        {
            name: F.expr(wrap_longitude_sql(name, centre_lon))
            for name in corner_columns("lon")
        }
    )


def corner_rows(cells: DataFrame, spec: GridSpec) -> DataFrame:
    """Return one row per cell and ``corner``, with ``lon``, ``lat``, ``merc_x`` and ``merc_y``."""
    corners_sql = ", ".join(
        f"struct('{name.upper()}', {east}, {north})"
        for name, (east, north) in CORNER_OFFSETS.items()
    )
    exploded_df = with_cell_size(cells, spec).selectExpr(
        "*", f"inline(array({corners_sql})) AS (corner, _east, _north)"
    )
    x = f"{double(spec.x0)} + cell_size * (j + _east)"
    y = f"{double(spec.y0)} + cell_size * (i + _north)"
    return to_web_mercator(to_wgs84(exploded_df, x, y, spec.projection)).drop(
        "_east", "_north"
    )


def cell_areas(corners: DataFrame) -> DataFrame:
    """Add ``area``, in square metres on the WGS 84 ellipsoid, to the output of `cell_corners`."""
    corner_names = list(CORNER_OFFSETS)
    tangent_bindings = [
        {"lat": f"{name}_lat", "half_tangent": f"_{name}_tangent"}
        for name in corner_names
    ]
    edge_areas = [
        area_under_edge_sql(
            f"{start}_lon", f"_{start}_tangent", f"{end}_lon", f"_{end}_tangent"
        )
        for start, end in zip(corner_names, corner_names[1:] + corner_names[:1])
    ]
    area_df = HALF_TANGENT.apply(corners, *tangent_bindings).selectExpr(
        "*", f"abs({' + '.join(edge_areas)}) AS area"
    )
    return area_df.drop(*(binding["half_tangent"] for binding in tangent_bindings))


def grid_extent(cells: DataFrame, spec: GridSpec | MultiGridSpec) -> DataFrame:
    """Return a single row with ``row_count``, the mean centroid and the bounding box of all cells, in degrees.

    Centroids are computed after reprojection, in the longitude-latitude plane. Longitude bounds are computed in both
    the [-180, 180] and [0, 360] ranges, and the narrower result is used. A bounding box that crosses the antimeridian
    therefore has ``west`` greater than ``east``.
    """
    corner_bindings = {
        f"{point}{axis}": f"{corner}_{name}"
        for point, corner in zip("abcd", CORNER_OFFSETS)
        for axis, name in (("x", "lon"), ("y", "lat"))
    }
    centroids = _QUADRILATERAL_CENTROID.apply(
        cell_corners(cells, spec), corner_bindings | {"x": "lon", "y": "lat"}
    )
    lon_cols = corner_columns("lon")
    lat_cols = corner_columns("lat")
    lon_extents = [
        F.struct(
            F.avg(F.col("lon") + shift).alias("center"),
            F.min(F.least(*lon_cols) + shift).alias("west"),
            F.max(F.greatest(*lon_cols) + shift).alias("east"),
        ).alias(name)
        for name, shift in (("plain", 0), ("turned", F.expr("if(lon < 0, 360D, 0D)")))
    ]
    south = F.min(F.least(*lat_cols)).alias("south")
    north = F.max(F.greatest(*lat_cols)).alias("north")
    extents_df = centroids.agg(
        F.count("*").alias("row_count"),
        F.avg("lat").alias("center_lat"),
        south,
        north,
        *lon_extents,
    )
    narrower_extent_sql = "if(turned.east - turned.west < plain.east - plain.west - 1E-6D, turned, plain) AS lon"
    return extents_df.selectExpr("*", narrower_extent_sql).selectExpr(
        "row_count",
        f"{wrap_longitude_sql('lon.center')} AS center_lon",
        "center_lat",
        f"if(lon.east - lon.west >= 360D, -180D, {wrap_longitude_sql('lon.west')}) AS west",
        "south",
        f"if(lon.east - lon.west >= 360D, 180D, {wrap_longitude_sql('lon.east')}) AS east",
        "north",
    )


def corner_columns(*suffixes: str) -> list[str]:
    """Return the per-corner column names for each suffix, such as ``nw_lon`` to ``ne_lon``."""
    return [f"{corner}_{suffix}" for suffix in suffixes for corner in CORNER_OFFSETS]


def to_wgs84(points: DataFrame, x: str, y: str, srid: CoordinateSystem) -> DataFrame:
    """Add ``lon`` and ``lat`` by reprojecting ``x`` and ``y`` (column names or SQL expressions) from ``srid``."""
    return (
        projection(srid)
        .inverse()
        .apply(points, {"x": x, "y": y, "lon": "lon", "lat": "lat"})
    )


def to_web_mercator(points: DataFrame) -> DataFrame:
    """Add ``merc_x`` and ``merc_y`` by projecting ``lon`` and ``lat`` to Web Mercator."""
    binding = {"lon": "lon", "lat": "lat", "x": "merc_x", "y": "merc_y"}
    return projection(WEB_MERCATOR_SRID).forward().apply(points, binding)


def reproject_ring(
    ring: str, source: CoordinateSystem, target: CoordinateSystem
) -> Column:
    """Reproject each vertex of a ring column from ``source`` to ``target``."""
    return F.expr(reprojected_ring_sql(ring, source, target))


def ring_vertices(shapes: DataFrame, srid: CoordinateSystem) -> DataFrame:
    """Explode ``ring`` to one row per vertex, with a 1-based ``vertex_no`` and WGS 84 and Web Mercator coordinates."""
    other_cols = [name for name in shapes.columns if name != "ring"]
    vertices = shapes.select(
        *other_cols, F.posexplode_outer("ring").alias("vertex_no", "vertex")
    )
    numbered_df = vertices.withColumn("vertex_no", F.col("vertex_no") + 1)
    return to_web_mercator(to_wgs84(numbered_df, "vertex.x", "vertex.y", srid)).drop(
        "vertex"
    )


def ring_centroids(shapes: DataFrame) -> DataFrame:
    """Add ``centre_x`` and ``centre_y``, the area centroid of ``ring``. Zero-area rings are dropped."""
    centroids = add_codegen_barrier(
        SHOELACE.apply(shapes, {"ring": "ring", "centroid": "_centre"})
    ).dropna(subset=["_centre"])
    return centroids.select(
        *shapes.columns,
        *(F.col(f"_centre.{axis}").alias(f"centre_{axis}") for axis in "xy"),
    )


def ring_areas(shapes: DataFrame, key: str, srid: CoordinateSystem) -> DataFrame:
    """Compute the planar (``area_projected``) and WGS 84 (``area``) area of ``ring`` for each unique ``key``.

    Edges are exploded into rows so that the trigonometry runs in generated code. Map-side aggregation sums them,
    so only one row per shape is shuffled.
    """
    edges = shapes.selectExpr(
        key,
        "ring[0] AS origin",
        "inline(arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1))) AS (a, b)",
    )
    endpoint_bindings = [
        {
            "x": f"{p}.x",
            "y": f"{p}.y",
            "lon": f"{p}_lon",
            "half_tangent": f"{p}_tangent",
        }
        for p in "ab"
    ]
    wgs84_edges = (projection(srid).inverse() + HALF_TANGENT).apply_fenced(
        edges, *endpoint_bindings
    )
    cross_product = (
        "(a.x - origin.x) * (b.y - origin.y) - (b.x - origin.x) * (a.y - origin.y)"
    )
    return wgs84_edges.groupBy(key).agg(
        F.expr(f"abs(sum({cross_product})) / 2").alias("area_projected"),
        F.expr(
            f"abs(sum({area_under_edge_sql('a_lon', 'a_tangent', 'b_lon', 'b_tangent')}))"
        ).alias("area"),
    )
