"""Dissolve grid cells into polygons.

Only corner vertices are traced, in batches of many polygons. The memory a task needs for a polygon therefore scales
with the size of its WKT, not with the number of cells it contains.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.formats.wire import offsets_of
from quadrille.functions.formula import double
from quadrille.functions.text import plain_number_sql
from quadrille.grid import GridSpec
from quadrille.operators.payloads import find_key_run_starts, map_batches

# The four cells around a grid point form an occupancy bitmask, with bit index 2 * north + east. Each mask at which the
# boundary turns maps to the cells it turns around. Where two cells touch diagonally, each empty cell gets its own turn.
_TURNS_BY_MASK = {
    1: [0],
    2: [1],
    4: [2],
    8: [3],
    14: [0],
    13: [1],
    11: [2],
    7: [3],
    6: [0, 3],
    9: [1, 2],
}


def dissolve(cells: DataFrame, spec: GridSpec, by: Sequence[str]) -> DataFrame:
    """Return ``holes``, ``perimeter`` and WKT ``geom`` for each ``by`` group, whose cells must be edge-connected.

    Rings contain only corner vertices and start at the northernmost, then westernmost, one. The exterior ring is
    counterclockwise. Holes are clockwise and sorted by start vertex in the same order. Rings may touch each other but
    never themselves.
    """
    points = cells.select(
        *by, "i", "j", F.expr("explode(array(0, 1, 2, 3)) AS bit")
    ).selectExpr(
        *by, "i - bit div 2 AS y", "j + 1 - bit % 2 AS x", "shiftleft(1, bit) AS filled"
    )
    turn_cases = " ".join(
        f"WHEN {mask} THEN array({', '.join(map(str, bits))})"
        for mask, bits in _TURNS_BY_MASK.items()
    )
    turns = (
        points.groupBy(*by, "y", "x")
        .agg(F.bit_or("filled").alias("filled"))
        .selectExpr("*", f"explode(CASE filled {turn_cases} END) AS bit")
        .repartition(*by)
        .sortWithinPartitions(*by, F.desc("y"), "x")
    )

    def trace_polygons(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in _rebatch_by_polygon(batches, list(by)):
            starts = find_key_run_starts(batch.select(list(by)))
            polygon_ids = np.repeat(
                np.arange(len(starts)), np.diff(starts, append=len(batch))
            )
            x, y, filled, bit = (
                batch[name].to_numpy() for name in ("x", "y", "filled", "bit")
            )
            successors = _find_next_turns(
                polygon_ids,
                x,
                y,
                east=bit % 2,
                north=bit // 2,
                convex=np.bitwise_count(filled) == 1,
            )
            perimeters = np.bincount(
                polygon_ids, np.abs(x[successors] - x) + np.abs(y[successors] - y)
            )
            ring_starts, offsets, vertex_order = _trace_rings(successors)
            rings = pa.ListArray.from_arrays(
                offsets,
                pa.StructArray.from_arrays([x[vertex_order], y[vertex_order]], "xy"),
            )
            polygon_rings = pa.ListArray.from_arrays(
                offsets_of(np.bincount(polygon_ids[ring_starts])), rings
            )
            yield [*batch.select(list(by)).take(starts), perimeters, polygon_rings]

    schema = turns.selectExpr(
        *by, "0D AS sides", "array(array(struct(x, y))) AS rings"
    ).schema
    origin = {"x": double(spec.x0), "y": double(spec.y0)}
    x, y = (
        plain_number_sql(f"({origin[axis]} + {double(spec.size)} * _p.{axis})")
        for axis in "xy"
    )
    rings_wkt_sql = f"transform(rings, _ring -> array_join(transform(_ring, _p -> {x} || ' ' || {y}), ','))"
    return map_batches(turns, schema, trace_polygons).selectExpr(
        *by,
        "size(rings) - 1L AS holes",
        f"sides * {double(spec.size)} AS perimeter",
        f"'POLYGON((' || array_join({rings_wkt_sql}, '),(') || '))' AS geom",
    )


def _rebatch_by_polygon(
    batches: Iterator[pa.RecordBatch], by: list[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no polygon is split across batches."""
    pending = []
    for batch in batches:
        if last_start := find_key_run_starts(batch.select(by))[-1]:
            yield pa.concat_batches([*pending, batch[:last_start]])
            pending = []
        pending.append(batch[last_start:])
    if pending:
        yield pa.concat_batches(pending)


def _find_next_turns(
    polygon_ids: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    east: np.ndarray,
    north: np.ndarray,
    convex: np.ndarray,
) -> np.ndarray:
    """Return the index of each turn's successor, orienting rings with the filled cells on their left.

    ``east`` and ``north`` give the directions of a turn's two edges. Along each grid row or column, a polygon's turns
    form consecutive pairs.
    """
    successors = np.empty(len(x), np.int64)
    for is_vertical, sort_keys in enumerate(
        ((east, x, y, polygon_ids), (north, y, x, polygon_ids))
    ):
        a, b = np.lexsort(sort_keys).reshape(-1, 2).T
        starts_at_a = ((east[a] ^ north[a]) == convex[a]) == is_vertical
        successors[np.where(starts_at_a, a, b)] = np.where(starts_at_a, b, a)
    return successors


def _trace_rings(successors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each ring's start vertex, the offsets of the closed rings, and the vertex indices in traversal order.

    Uses pointer jumping: each vertex searches backward for the start of its ring, doubling the stride on every pass.
    """
    head = np.arange(len(successors))
    rank = np.zeros_like(successors)
    predecessors = np.argsort(successors)
    stride = 1
    while (needs_update := head[predecessors] < head).any():
        head = np.where(needs_update, head[predecessors], head)
        rank = np.where(needs_update, rank[predecessors] + stride, rank)
        predecessors = predecessors[predecessors]
        stride = 2 * stride
    ring_starts, ring_ids, sizes = np.unique(
        head, return_inverse=True, return_counts=True
    )
    offsets = offsets_of(sizes + 1)
    vertex_order = np.repeat(ring_starts, sizes + 1)
    vertex_order[offsets[ring_ids] + rank] = np.arange(len(successors))
    return ring_starts, offsets, vertex_order
