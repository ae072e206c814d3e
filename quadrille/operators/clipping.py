"""Clip cell polygons to a buffered tile and snap them to integer pixel coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quadrille.functions.formula import Formula, double, add_codegen_barrier
from quadrille.functions.tiles import BUFFER, EXTENT
from quadrille.operators.tiling import CLOCKWISE_EDGES, add_tile_unit_corners

_CLOCKWISE_CORNERS = [start for start, _ in CLOCKWISE_EDGES]


def _pixel_sql(u: str, v: str) -> str:
    return f"named_struct('px', int(rint({u})), 'py', int(rint({v})))"


def _map_edges_sql(ring: str, edge_sql: str) -> str:
    """Return SQL that evaluates ``edge_sql`` for each edge of an open ring, with endpoints ``_a`` and ``_b``."""
    return f"zip_with({ring}, concat(slice({ring}, 2, size({ring})), slice({ring}, 1, 1)), (_a, _b) -> {edge_sql})"


def _signed_distance_sql(point: str) -> str:
    """Return SQL for the signed distance from a point to the clip boundary ``_side``, positive on the inside."""
    return f"(_side.u * {point}.u + _side.v * {point}.v - _side.bound)"


_INTERSECTION_FRACTION = f"{_signed_distance_sql('_a')} / ({_signed_distance_sql('_a')} - {_signed_distance_sql('_b')})"
_INTERSECTION = f"named_struct('u', _a.u + (_b.u - _a.u) * {_INTERSECTION_FRACTION}, 'v', _a.v + (_b.v - _a.v) * {_INTERSECTION_FRACTION})"
_CLIPPED_EDGE = f"""CASE
    WHEN {_signed_distance_sql("_a")} >= 0D THEN if({_signed_distance_sql("_b")} >= 0D, array(_a), array(_a, {_INTERSECTION}))
    WHEN {_signed_distance_sql("_b")} >= 0D THEN array({_INTERSECTION})
    ELSE array() END"""
_MIDPOINT = "int(least(floor((array_min($inside.{0}) + array_max($inside.{0})) / 2), $high - 1))"
_ONE_PIXEL_RING = f"""zip_with(array(0, 1, 1, 0, 0), array(0, 0, 1, 1, 0), (_east, _south) ->
    named_struct('px', {_MIDPOINT.format("u")} + _east, 'py', {_MIDPOINT.format("v")} + _south))"""

# Sutherland-Hodgman clipping: clip an open convex ring to [low, high] on both axes, then round and close it.
# If rounding collapses it to zero area, fall back to a single pixel at its midpoint.
_CLIPPED_RING = Formula(
    sides="""array(
        struct(1D AS u, 0D AS v, $low AS bound), struct(-1D AS u, 0D AS v, -$high AS bound),
        struct(0D AS u, 1D AS v, $low AS bound), struct(0D AS u, -1D AS v, -$high AS bound))""",
    inside=f"""aggregate($sides, $outline, (_ring, _side) ->
        if(forall(_ring, _p -> {_signed_distance_sql("_p")} >= 0D), _ring, flatten({_map_edges_sql("_ring", _CLIPPED_EDGE)})))""",
    rounded=f"transform($inside, _p -> {_pixel_sql('_p.u', '_p.v')})",
    vertices="filter($rounded, (_p, _k) -> _p != $rounded[(_k + 1) % size($rounded)])",
    crosses=_map_edges_sql("$vertices", "1L * _a.px * _b.py - 1L * _a.py * _b.px"),
    twice_area="aggregate($crosses, 0L, (_sum, _cross) -> _sum + _cross)",
    ring=f"if($twice_area > 0, concat($vertices, slice($vertices, 1, 1)), {_ONE_PIXEL_RING})",
)


def clip_to_tile(
    cell_tiles: DataFrame, extent: int = EXTENT, buffer: int = BUFFER
) -> DataFrame:
    """Add ``ring``, the cell polygon clipped to its tile, to the output of `touched_tiles`.

    The ring is an array of (px, py), with py increasing southward. It is closed, has a positive area and has no
    consecutive duplicate vertices. A cell that rounds to zero area is drawn as a single pixel.
    """
    pixel_exprs = {
        f"{c}_{u}": f"({c}_{u} - {x}) * {double(extent)}"
        for c in _CLOCKWISE_CORNERS
        for u, x in ("ux", "vy")
    }
    pixels = add_tile_unit_corners(cell_tiles).selectExpr(
        f"* EXCEPT ({', '.join(pixel_exprs)})",
        *(f"{sql} AS {name}" for name, sql in pixel_exprs.items()),
    )
    low = double(-buffer)
    high = double(extent + buffer)
    fast_path_conditions = [
        f"least({', '.join(pixel_exprs)}) >= {low} AND greatest({', '.join(pixel_exprs)}) <= {high}",
        *(
            f"(rint({a}_u) != rint({b}_u) OR rint({a}_v) != rint({b}_v))"
            for a, b in CLOCKWISE_EDGES
        ),
        "(rint(se_u) - rint(nw_u)) * (rint(sw_v) - rint(ne_v)) > (rint(se_v) - rint(nw_v)) * (rint(sw_u) - rint(ne_u))",
    ]
    rounded = ", ".join(
        _pixel_sql(f"{corner}_u", f"{corner}_v")
        for corner in _CLOCKWISE_CORNERS + _CLOCKWISE_CORNERS[:1]
    )
    outline = ", ".join(
        f"named_struct('u', {corner}_u, 'v', {corner}_v)"
        for corner in _CLOCKWISE_CORNERS
    )
    clipped = _CLIPPED_RING.inline(
        "$ring", outline=f"array({outline})", low=low, high=high
    )
    ring = f"CASE WHEN {' AND '.join(fast_path_conditions)} THEN array({rounded}) ELSE {clipped} END AS ring"
    return add_codegen_barrier(
        pixels.selectExpr(f"* EXCEPT ({', '.join(pixel_exprs)})", ring)
    )
