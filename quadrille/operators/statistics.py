"""Pyramid and tile statistics for choosing a schedule and validating an export."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrille.functions.tiles import tile_width
from quadrille.grid import CELL_KEY, MAX_ZOOM, TILE_KEY, GridSpec, Schedule
from quadrille.operators.pyramid import (
    as_zoom_level,
    build_pyramid,
    map_to_covering_cells,
    sum_measures,
)
from quadrille.operators.tiling import assign_tiles, touched_tiles
from quadrille.workspace import create_local_df

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8% and stay small at low cardinality.
_SKETCH_BITS = 14

# Assumed maximum scale factor (projected distance / ground distance) within a projection's area of use.
_MAX_STRETCH = 2

# A grid is first shown at full resolution at the zoom whose tiles are at most this many cells wide.
CELLS_PER_SIDE = 64


def max_cells_across_tile(spec: GridSpec, zoom: int, total_factor: int) -> int:
    """Return an upper bound on the distance, in cells, between two cells in the same tile."""
    cell_metres = spec.size * total_factor * spec.projection.metres_per_unit
    return math.ceil(math.sqrt(2) * _MAX_STRETCH * tile_width(zoom) / cell_metres) + 2


def derive_default_schedule(cells: DataFrame, spec: GridSpec) -> Schedule:
    """Derive a halving schedule from the grid's cell size and extent.

    It starts at the first zoom whose tiles are at most 64 cells wide and ends when a tile is as wide as the data.
    """
    cell_metres = spec.size * spec.projection.metres_per_unit
    start = min(
        max(math.ceil(math.log2(tile_width(0) / (CELLS_PER_SIDE * cell_metres))), 0),
        MAX_ZOOM,
    )
    axes = F.col("x"), (F.col("x") + 2**start // 2) % 2**start, F.col("y")
    spans = [F.zeroifnull(F.max(axis) - F.min(axis)) for axis in axes]
    width, width_over_antimeridian, height = (
        assign_tiles(as_zoom_level(cells, spec, start), spec).agg(*spans).first()
    )
    return Schedule.halving(
        start, start - max(min(width, width_over_antimeridian), height).bit_length()
    )


def tile_totals(
    levels: DataFrame, spec: GridSpec, measures: Sequence[str] = ()
) -> DataFrame:
    """Count the ``cells`` centred in each occupied tile and sum their measures."""
    totals = [F.sum(name).alias(name) for name in measures]
    return (
        assign_tiles(levels, spec)
        .groupBy(*TILE_KEY)
        .agg(F.count("*").alias("cells"), *totals)
    )


def level_stats(
    levels: DataFrame, spec: GridSpec, measures: Sequence[str]
) -> DataFrame:
    """Compute cell, tile and null counts plus min, max, total and mean per ``z`` and ``variable`` in one pass.

    If ``measures`` is empty, the result has one row per zoom with a null variable.
    """
    values = {name: F.col(name).cast("double") for name in measures} or {
        None: F.lit(None).cast("double")
    }
    summaries = [
        F.struct(
            F.lit(name).cast("string").alias("variable"),
            F.count(value).alias("filled"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.sum(value).alias("total"),
        )
        for name, value in values.items()
    ]
    tile_stats = (
        assign_tiles(levels, spec)
        .groupBy(*TILE_KEY)
        .agg(F.count("*").alias("cells"), F.array(*summaries).alias("summaries"))
        .select("z", "cells", F.inline_outer("summaries"))
    )
    return tile_stats.groupBy("z", "variable").agg(
        F.sum("cells").alias("cells"),
        F.count("*").alias("tiles"),
        (F.sum("cells") - F.sum("filled")).alias("null_count"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
        F.sum("total").alias("total"),
        F.try_divide(F.sum("total"), F.sum("filled")).alias("mean"),
    )


def report_sliver_tiles(levels: DataFrame, spec: GridSpec) -> DataFrame:
    """Count ``touching_cells`` and ``home_cells`` per intersected tile, and flag it ``lost`` if it is never written."""
    counts = [
        F.count("*").alias("touching_cells"),
        F.count_if("is_home").alias("home_cells"),
    ]
    intersections = touched_tiles(levels, spec, even_if_vacant=True)
    return (
        intersections.groupBy(*TILE_KEY)
        .agg(*counts)
        .withColumn("lost", F.col("home_cells") == 0)
    )


def _roll_up_tile_counts(
    tiled: DataFrame, spec: GridSpec, start: int, end: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per tile at every zoom, given their tile at ``start``.

    With ``y`` negated to increase northward, tiles nest like grid cells, so each centre is projected only once.
    """
    tiles_as_cells = tiled.select(
        (-F.col("y")).alias("i"), F.col("x").alias("j"), *by, F.lit(1).alias("load")
    )
    counts = build_pyramid(
        tiles_as_cells, spec, Schedule.halving(start, end), sum_measures("load"), by
    )
    return counts.select(
        "z", F.col("j").alias("x"), (-F.col("i")).alias("y"), *by, "load"
    )


def unmerged_load_report(
    cells: DataFrame, spec: GridSpec, start: int, end: int, limit: int
) -> DataFrame:
    """Report the distribution of distinct cells per tile at each zoom, assuming the grid is never downsampled.

    Percentiles are exact. They are computed from a histogram, which stays small because n cells produce at most
    sqrt(2n) distinct per-tile counts.
    """
    tiled = assign_tiles(
        as_zoom_level(cells.select(*CELL_KEY).distinct(), spec, start), spec
    )
    histogram = (
        _roll_up_tile_counts(tiled, spec, start, end)
        .groupBy("z", "load")
        .agg(
            F.count("*").alias("tiles"),
            F.min(F.shiftleft("x", MAX_ZOOM) + F.col("y")).alias("first_tile"),
        )
    )
    zoom_window = Window.partitionBy("z")
    ranked = histogram.withColumns(
        {
            "place": F.sum("tiles").over(zoom_window.orderBy("load")),
            "last_place": F.sum("tiles").over(zoom_window),
        }
    )
    max_load_tile = F.max_by("first_tile", "load")
    return ranked.groupBy("z").agg(
        F.sum("tiles").alias("tiles"),
        F.expr("min(load) FILTER (WHERE 2 * place >= last_place) AS median_load"),
        F.expr("min(load) FILTER (WHERE 100 * place >= 95 * last_place) AS p95_load"),
        F.max("load").alias("max_load"),
        F.shiftright(max_load_tile, MAX_ZOOM).alias("fullest_x"),
        (max_load_tile % 2**MAX_ZOOM).alias("fullest_y"),
        F.expr(f"sum(if(load > {limit}, tiles, 0)) AS overloaded"),
    )


def fit_schedule(
    cells: DataFrame, spec: GridSpec, start: int, end: int, limit: int
) -> DataFrame:
    """Find the smallest power-of-two downsampling factor per zoom that keeps every tile within ``limit`` cells.

    The total factor never decreases from ``start`` to ``end``. All combinations of zoom and factor are evaluated in
    one job, and the schedule is selected from that small result on the driver.
    """
    if limit < 4:
        raise ValueError(
            "the four cells around the origin never merge, so the limit must be at least 4"
        )
    max_doublings = math.ceil(
        math.log2(2 * max_cells_across_tile(spec, end, 1) / math.sqrt(limit))
    )
    candidate_schedule = Schedule.halving(
        MAX_ZOOM, MAX_ZOOM - min(max(max_doublings, 0), MAX_ZOOM)
    )
    candidates = build_pyramid(cells, spec, candidate_schedule, {}).withColumns(
        {"total_factor": F.expr(f"shiftleft(1L, {MAX_ZOOM} - z)"), "z": F.lit(start)}
    )
    counts = _roll_up_tile_counts(
        assign_tiles(candidates, spec), spec, start, end, ["total_factor"]
    )
    stats = (
        counts.groupBy("z", "total_factor")
        .agg(F.sum("load"), F.count("*"), F.max("load"))
        .collect()
    )

    schedule_rows, prev_factor = [], 1
    for zoom in range(start, end - 1, -1) if stats else ():
        feasible = [
            row
            for row in stats
            if row.z == zoom and row.total_factor >= prev_factor and row[-1] <= limit
        ]
        if not feasible:
            raise ValueError(
                f"no factor keeps the tiles of zoom {zoom} within {limit} cells"
            )
        _, total_factor, *metrics = min(feasible)
        schedule_rows.append(
            (zoom, total_factor, total_factor // prev_factor, *metrics)
        )
        prev_factor = total_factor
    return create_local_df(
        cells.sparkSession,
        schedule_rows,
        "z int, total_factor long, factor long, cells long, tiles long, max_load long",
    )


def approx_export_size(
    cells: DataFrame, spec: GridSpec, schedule: Schedule
) -> DataFrame:
    """Estimate each zoom's ``cells`` and ``tiles`` counts in one scan, shuffling only HyperLogLog sketches."""
    levels = map_to_covering_cells(cells.select(*CELL_KEY), spec, schedule)
    estimates = [
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*key), _SKETCH_BITS)).alias(
            name
        )
        for name, key in (("cells", CELL_KEY), ("tiles", ["x", "y"]))
    ]
    return assign_tiles(levels, spec).groupBy("z", "cell_size").agg(*estimates)


def approx_distinct_per_tile(
    df: DataFrame,
    spec: GridSpec,
    start: int,
    end: int,
    column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return an ``estimate`` of the distinct non-null count of ``column`` per tile and ``by`` group at every zoom.

    Distinct counts are not additive, so coarser zooms merge the HyperLogLog sketches of the finest tiles.
    """
    tiled = assign_tiles(as_zoom_level(df.dropna(subset=[column]), spec, start), spec)
    base_sketches = tiled.groupBy("x", "y", *by).agg(
        F.hll_sketch_agg(column, _SKETCH_BITS).alias("sketch")
    )
    ancestors = base_sketches.withColumn(
        "z", F.explode(F.lit(list(range(end, start + 1))))
    ).withColumns({axis: F.expr(f"shiftright({axis}, {start} - z)") for axis in "xy"})
    return ancestors.groupBy(*TILE_KEY, *by).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate")
    )
