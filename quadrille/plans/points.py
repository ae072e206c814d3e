"""Bin raw longitude and latitude records into a grid table and export it as a tile set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.functions.crs import BUILT_IN, Register
from quadrille.functions.formula import Formula, double, add_codegen_barrier
from quadrille.grid import CELL_KEY, GridSpec
from quadrille.operators.geometry import cell_polygons
from quadrille.operators.pyramid import build_pyramid, can_skip_levels, coarsen
from quadrille.plans.export import Pyramid, publish, require_writable_output
from quadrille.sinks.stored_table import StoredTable, quarantine
from quadrille.tileset import Tileset
from quadrille.workspace import materialize, run_concurrently, scratch_scope


def bin_points(points: DataFrame, spec: GridSpec) -> DataFrame:
    """Add the cell indices ``i`` and ``j`` for each ``lon`` and ``lat``. Invalid points get nulls and a ``reason``.

    A cell includes its northern and western edges.
    """
    binning = spec.projection.forward() + Formula(
        reason="""CASE
            WHEN $lon IS NULL OR $lat IS NULL THEN 'no_position'
            WHEN abs($lat) > 90D OR abs($lon) > 360D THEN 'not_degrees'
            WHEN NOT coalesce(abs($x) + abs($y) < 1E9D, false) THEN 'outside_projection' END""",
        i=f"if($reason IS NULL, ceil(($y - {double(spec.y0)}) / {double(spec.size)}), NULL)",
        j=f"if($reason IS NULL, floor(($x - {double(spec.x0)}) / {double(spec.size)}), NULL)",
    )
    bindings = {
        "lon": "double(lon)",
        "lat": "double(lat)",
        "reason": "reason",
        "i": "i",
        "j": "j",
    }
    return add_codegen_barrier(
        binning.apply(points.drop(*CELL_KEY, "reason"), bindings)
    )


@scratch_scope()
def export_points(
    points: DataFrame,
    srid: int,
    cell_size: float,
    tileset: Tileset,
    output: str,
    replace: bool = False,
    register: Register = BUILT_IN,
) -> None:
    """Bin a table of ``lon``, ``lat`` and measures into cells, write them to ``grid``, and export them as tiles.

    If the table has no ``points`` column, that measure defaults to 1 per row, so its sum is the row count. Rows that
    cannot be binned are quarantined. Hot cells are combined by map-side aggregation.
    """
    spark = points.sparkSession
    measures = tileset.measures
    spec = GridSpec(x0=0, y0=0, size=cell_size, srid=srid).defined_by(register)
    require_writable_output(spark, tileset, output, replace)
    with_count_df = (
        points
        if "points" in points.columns
        else points.withColumn("points", F.lit(1).cast("bigint"))
    )
    binned_df, is_valid = bin_points(
        with_count_df.select("lon", "lat", *measures), spec
    ), F.isnull("reason")
    binned_df = materialize(
        binned_df.withColumns(
            {name: F.when(~is_valid, F.col(name)) for name in ("lon", "lat")}
        )
    )
    polygons_df = cell_polygons(
        coarsen(binned_df.filter(is_valid), 1, measures), spec
    ).drop("cell_size")
    grid_df, _ = run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{output}/grid")
        .create(polygons_df, replace=True)
        .read(),
        lambda: quarantine(binned_df.filter(~is_valid).drop(*CELL_KEY), output),
    )
    source_df = grid_df if can_skip_levels(measures) else binned_df.filter(is_valid)
    levels_df = materialize(build_pyramid(source_df, spec, tileset.schedule, measures))
    publish(
        Pyramid(tileset, spec, grid_df.select(*CELL_KEY), levels_df), output, replace
    )
