"""Filtering a grid by a longitude/latitude bounding box."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.functions.formula import double, add_codegen_barrier
from quadrille.grid import GridSpec, Schedule
from quadrille.operators.geometry import cell_centres
from quadrille.operators.pyramid import Measures, build_pyramid

_PROBES_PER_SIDE = 17
_MAX_PRUNING_SPAN_DEGREES = 30


class Viewport(NamedTuple):
    """A bounding box in degrees, with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float


def cells_in_viewport(
    levels: DataFrame, spec: GridSpec, viewport: Viewport
) -> DataFrame:
    """Return the cells whose centre lies in the viewport, adding the centre as ``lon`` and ``lat``."""
    inside = F.col("lon").between(viewport.west, viewport.east) & F.col("lat").between(
        viewport.south, viewport.north
    )
    return add_codegen_barrier(cell_centres(levels, spec)).filter(inside)


def viewport_pyramid(
    cells: DataFrame,
    spec: GridSpec,
    schedule: Schedule,
    measures: Measures,
    viewport: Viewport,
) -> DataFrame:
    """Return `cells_in_viewport` for the full pyramid, first pruning input rows that cannot affect the result."""
    candidates = _prefilter_by_viewport(
        cells, spec, viewport, margin=schedule.levels[-1].total_factor + 1
    )
    return cells_in_viewport(
        build_pyramid(candidates, spec, schedule, measures), spec, viewport
    )


def _prefilter_by_viewport(
    cells: DataFrame, spec: GridSpec, viewport: Viewport, margin: int
) -> DataFrame:
    """Apply range filters on ``i`` and ``j`` that can be pushed down to the file scan.

    The ranges enclose a projected grid of sample points over the viewport, padded by one sample interval to allow for
    curvature between points. Pruning is skipped if the viewport is large enough to exceed the projection's domain.
    """
    width = viewport.east - viewport.west
    height = viewport.north - viewport.south
    intervals = _PROBES_PER_SIDE - 1
    if max(width, height) > _MAX_PRUNING_SPAN_DEGREES:
        return cells
    sample_coords = {
        "lon": f"{double(viewport.west)} + {double(width / intervals)} * (id % {_PROBES_PER_SIDE})",
        "lat": f"{double(viewport.south)} + {double(height / intervals)} * (id div {_PROBES_PER_SIDE})",
    }
    sample_ids = cells.sparkSession.range(_PROBES_PER_SIDE**2, numPartitions=1)
    projected = spec.projection.forward().apply(
        sample_ids, sample_coords | {"x": "x", "y": "y"}
    )
    xmin, xmax, ymin, ymax = bbox = projected.agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y")
    ).first()
    if not all(value is not None and abs(value) < 1e9 for value in bbox):
        return cells
    for axis, low, high in (
        ("j", xmin - spec.x0, xmax - spec.x0),
        ("i", ymin - spec.y0, ymax - spec.y0),
    ):
        pad = (high - low) / intervals / spec.size + margin
        cells = cells.filter(
            F.col(axis).between(
                math.floor(low / spec.size - pad), math.ceil(high / spec.size + pad)
            )
        )
    return cells
