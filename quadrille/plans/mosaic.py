"""Combine grids in many coordinate systems (e.g. a country and its overseas territories) into one tile set or grid.

All grids are processed together. Cell sizes, origins and projection parameters are joined to the cells as columns, so
the job makes the same few passes regardless of the number of grids.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace as changed
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.functions.crs import Register
from quadrille.functions.families import build_crs_table
from quadrille.functions.tiles import tile_width
from quadrille.grid import CELL_KEY, MAX_ZOOM, GridSpec, MultiGridSpec, Schedule
from quadrille.operators.pyramid import (
    Measures,
    build_pyramid,
    aggregate_by_keys,
    sum_measures,
)
from quadrille.operators.resampling import resample_by_area
from quadrille.operators.statistics import CELLS_PER_SIDE
from quadrille.operators.validation import (
    infer_grid_specs,
    flag_unknown_srids,
    validate_grid,
)
from quadrille.plans.export import Pyramid, publish, require_writable_output
from quadrille.sinks.stored_table import StoredTable, quarantine
from quadrille.tileset import Tileset
from quadrille.workspace import materialize, run_concurrently, scratch_scope

_UNIT_GRID = GridSpec(x0=0, y0=0, size=1, srid=0)


def with_base_zoom(grids_df: DataFrame, register: Register) -> DataFrame:
    """Add ``base_zoom``, the lowest zoom that shows each grid at full resolution, to the output of `infer_grid_specs`."""
    cell_metres = F.col("cell_size") * F.col("system.metres_per_unit")
    zoom = F.ceil(F.log2(tile_width(0) / (CELLS_PER_SIDE * cell_metres))).cast("int")
    with_crs_df = grids_df.join(
        build_crs_table(grids_df.sparkSession, register), "srid"
    )
    return with_crs_df.withColumn(
        "base_zoom", F.least(F.greatest(zoom, F.lit(0)), F.lit(MAX_ZOOM))
    ).drop("system")


def build_mosaic_levels(
    cells_df: DataFrame, grids_df: DataFrame, zooms: list[int], measures: Measures
) -> DataFrame:
    """Build each grid's levels, halving its resolution per zoom below its base zoom so cells render at similar sizes."""
    max_halvings = max(
        (grids_df.agg(F.max("base_zoom")).first()[0] or 0) - min(zooms), 0
    )
    pyramid_df = build_pyramid(
        cells_df, _UNIT_GRID, Schedule.halving(max_halvings, 0), measures, by=["srid"]
    )
    joined_df = pyramid_df.withColumnRenamed("cell_size", "_factor").join(
        grids_df, "srid"
    )
    display_zooms = F.filter(
        F.lit(zooms),
        lambda z: F.greatest(F.col("base_zoom") - z, F.lit(0))
        == max_halvings - F.col("z"),
    )
    cell_size = (F.col("cell_size") * F.col("_factor")).alias("cell_size")
    return joined_df.select(
        F.explode(display_zooms).alias("z"),
        *CELL_KEY,
        cell_size,
        "srid",
        "x0",
        "y0",
        *measures,
    )


class ValidatedGrids(NamedTuple):
    """The valid ``cells`` with their ``srid``, one row per grid in ``grids``, and the coordinate systems they use."""

    cells: DataFrame
    grids: DataFrame
    mosaic: MultiGridSpec


def load_validated_grids(
    rows: DataFrame,
    register: Register,
    measures: Collection[str],
    output: str,
    tolerance: float,
) -> ValidatedGrids:
    """Validate the rows, parsing geometry once. Write inferred grids to ``grids`` and invalid rows to ``quarantine``."""
    rows, is_valid = (
        rows.select(*CELL_KEY, "geom", "srid", *measures),
        F.col("verdict") == "ok",
    )
    validated_df = flag_unknown_srids(validate_grid(rows, tolerance), register)
    validated_df = materialize(
        validated_df.withColumn("geom", F.when(~is_valid, F.col("geom")))
    )
    inferred_df = with_base_zoom(infer_grid_specs(validated_df, tolerance), register)
    grids_df, _ = run_concurrently(
        rows.sparkSession,
        lambda: StoredTable(rows.sparkSession, f"{output}/grids")
        .create(inferred_df, replace=True)
        .read(),
        lambda: quarantine(
            validated_df.filter(~is_valid).select(
                *rows.columns, F.col("verdict").alias("reason")
            ),
            output,
        ),
    )
    used_crs = register.only(grid.srid for grid in grids_df.select("srid").collect())
    return ValidatedGrids(
        validated_df.filter(is_valid).select(*CELL_KEY, "srid", *measures),
        grids_df,
        MultiGridSpec(used_crs),
    )


@scratch_scope()
def export_mosaic(
    rows: DataFrame,
    register: Register,
    tileset: Tileset,
    output: str,
    replace: bool = False,
) -> None:
    """Export a tile set like `export_grid`, from a table with a separate grid for each SRID.

    The schedule supplies only the zooms, since each grid's factors are derived from its cell size. Features include
    ``srid`` as a property, and the inferred grids are written to ``grids``. Rows whose SRID is missing from
    ``register`` are quarantined along with the invalid rows.
    """
    spark, tileset = rows.sparkSession, changed(tileset, with_srid=True)
    require_writable_output(spark, tileset, output, replace)
    cells_df, grids_df, mosaic = load_validated_grids(
        rows, register, tileset.measures, output, tileset.tolerance
    )
    levels_df = materialize(
        build_mosaic_levels(
            cells_df,
            grids_df,
            [level.zoom for level in tileset.schedule],
            tileset.measures,
        )
    )
    publish(
        Pyramid(tileset, mosaic, cells_df.join(grids_df, "srid"), levels_df),
        output,
        replace,
    )


@scratch_scope()
def harmonise_grids(
    rows: DataFrame,
    register: Register,
    target: GridSpec,
    measures: Sequence[str],
    output: str,
    tolerance: float = 0,
    replace: bool = False,
) -> DataFrame:
    """Resample the grids of all SRIDs in a table onto one ``target`` grid, and write the result to ``grid``.

    Measures are summed per cell and allocated by area, which preserves totals. Where grids overlap, their
    values add up and ``coverage`` exceeds 1. ``grids`` and ``quarantine`` are written as in `export_mosaic`.
    """
    cells_df, grids_df, mosaic = load_validated_grids(
        rows, register, measures, output, tolerance
    )
    totals_df = aggregate_by_keys(
        cells_df, ["srid", *CELL_KEY], sum_measures(*measures)
    ).join(grids_df, "srid")
    resampled_df = resample_by_area(totals_df, mosaic, target, measures)
    return (
        StoredTable(rows.sparkSession, f"{output}/grid")
        .create(resampled_df, replace=replace)
        .read()
    )
