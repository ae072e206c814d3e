"""Tileset export jobs for the fine grid. Each job reads back and decodes its own output to build its result."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.grid import TILE_TABLE_KEY, GridSpec, Schedule
from quadrille.jobs.inputs import (
    FINE_GRID,
    FINE_ZOOMS,
    GRID_MEASURES,
    STREET_ZOOMS,
    summarize_stored_tiles,
)
from quadrille.operators.pyramid import build_aggregate_exprs, sum_measures, union_all
from quadrille.operators.statistics import derive_default_schedule
from quadrille.operators.validation import (
    infer_grid_spec,
    flag_unknown_srids,
    validate_grid,
)
from quadrille.plans.configured import run_config, run_configs
from quadrille.plans.export import (
    Pyramid,
    load_validated_grid,
    export_grid,
    publish,
    read_features,
    require_writable_output,
)
from quadrille.plans.mosaic import export_mosaic
from quadrille.plans.resumable import export_in_slices
from quadrille.sinks.metadata import explode_metadata
from quadrille.sinks.stored_table import StoredTable, quarantine
from quadrille.sources.grid_table import GridRoles
from quadrille.sources.register import read_register
from quadrille.sources.tables import read_for_parsing, read_table
from quadrille.tileset import Tileset
from quadrille.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    scratch_scope,
    create_local_df,
)

_MAIN_TILESET = Tileset(
    FINE_ZOOMS,
    sum_measures("pop", "rev"),
    tile_format="pbf",
    storage="table",
    quantiles=5,
)
_FULL_DETAIL_TILESET = Tileset(
    Schedule([(10, 1), (8, 1)]), sum_measures("pop", "jobs"), fragment_bytes=1 << 18
)

# Relative tolerance for rounding errors in square cells from an unknown source.
_ROUNDING_TOLERANCE = 1e-6

# The fine grid's cells, positioned across the antimeridian near Fiji in UTM zone 60S.
PACIFIC_GRID = GridSpec(x0=819_800, y0=8_140_000, size=50, srid=32760)

VARIABILITY_MAP_CONFIG = """{
  "data_format": {
    "geom_table": "grid_cells", "geom_column": "geom", "row_column": "i", "col_column": "j",
    "context_variables": [
      {"name": "pop", "aggregation": "STDDEV"},
      {"name": "rev", "aggregation": "spread"},
      {"name": "jobs", "aggregation": "Count"}
    ]
  },
  "scale_operations": [[12, 4], [11, 2], [10, 2]],
  "output": {"format": "pbf", "storage": "mbtiles"}
}"""

_SUMMARY_SCHEMA = "srid int, zoom_level int, tile_column bigint, tile_row bigint, features bigint, pop double, rev double"


def _export_tileset(
    spark: SparkSession,
    data_dir: str,
    tileset: Tileset,
    output: str | None,
    replace: bool = False,
) -> DataFrame:
    output = resolve_output_folder(
        spark, output, f"grid-{tileset.tile_format}-{tileset.storage}"
    )
    export_grid(
        read_for_parsing(spark, data_dir, "grid_cells"),
        tileset,
        output,
        replace,
        assumed=FINE_GRID,
    )
    return summarize_stored_tiles(spark, tileset, output)


def grid_to_mvt_tile_table(
    spark: SparkSession, data_dir: str, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Export population and income as an MVT tile table with metadata. This is the main export job."""
    return _export_tileset(spark, data_dir, _MAIN_TILESET, output, replace)


def grid_to_geojson_tile_table(
    spark: SparkSession, data_dir: str, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Export population and job counts as a GeoJSON tile table, with the base grid at two zoom levels."""
    tileset = Tileset(
        STREET_ZOOMS, sum_measures("pop", "jobs"), tile_format="json", storage="table"
    )
    return _export_tileset(spark, data_dir, tileset, output, replace)


def grid_to_geojson_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export population and income as a z/x/y directory tree of GeoJSON files."""
    tileset = Tileset(
        FINE_ZOOMS, sum_measures("pop", "rev"), tile_format="json", storage="tree"
    )
    return _export_tileset(spark, data_dir, tileset, output)


def grid_to_mvt_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export population and job counts as a z/x/y directory tree of MVT files for static hosting."""
    tileset = Tileset(
        FINE_ZOOMS, sum_measures("pop", "jobs"), tile_format="pbf", storage="tree"
    )
    return _export_tileset(spark, data_dir, tileset, output)


def full_detail_tileset(
    spark: SparkSession, data_dir: str, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Export all cells at full resolution in a few very large vector tiles, for offline maps that overzoom."""
    return _export_tileset(spark, data_dir, _FULL_DETAIL_TILESET, output, replace)


@scratch_scope()
def any_projection_tileset(
    spark: SparkSession, data_dir: str, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Export a vector tile table from a grid in any registered CRS, identified by its ``srid``.

    Cell size and origin are inferred from the rows, and zoom levels from the cell size and grid extent. Cells may
    deviate slightly from exact squares, as happens with grids defined in degrees.
    """
    output = resolve_output_folder(spark, output, "any-projection")
    require_writable_output(spark, _MAIN_TILESET, output, replace)
    raw_df = read_for_parsing(spark, data_dir, "grid_cells")
    cells, spec = load_validated_grid(
        raw_df, ["pop", "rev"], output, assumed=FINE_GRID, tolerance=_ROUNDING_TOLERANCE
    )
    return _export_with_default_zooms(cells, spec, output, replace)


@scratch_scope()
def regional_tilesets(
    spark: SparkSession, data_dir: str, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Export one vector tile table per grid in a database export, each to a folder named after its SRID.

    CRS definitions come from the ``coordinate_systems`` registry. Rows with an unregistered SRID are quarantined
    along with invalid rows. Geometry is parsed once for all grids.
    """
    output, raw_df = resolve_output_folder(
        spark, output, "regional-tiles"
    ), read_for_parsing(spark, data_dir, "regional_cells")
    crs_registry = read_register(read_table(spark, data_dir, "coordinate_systems"))
    validated_df = materialize(
        flag_unknown_srids(validate_grid(raw_df, _ROUNDING_TOLERANCE), crs_registry)
    )
    quarantine(
        validated_df.filter("verdict != 'ok'").select(
            *raw_df.columns, F.col("verdict").alias("reason")
        ),
        output,
    )
    valid_df = validated_df.filter("verdict = 'ok'")

    def export_region(srid: int) -> DataFrame:
        cells = valid_df.filter(F.col("srid") == srid)
        spec = infer_grid_spec(cells, tolerance=_ROUNDING_TOLERANCE).defined_by(
            crs_registry
        )
        return _export_with_default_zooms(cells, spec, f"{output}/{srid}", replace)

    summaries = run_concurrently(
        spark,
        *(
            partial(export_region, row.srid)
            for row in valid_df.select("srid").distinct().collect()
        ),
    )
    return union_all([create_local_df(spark, [], _SUMMARY_SCHEMA), *summaries])


def regional_mosaic_tileset(
    spark: SparkSession, data_dir: str, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Mosaic all grids in a database export into one tileset (zoom 14 to 2) and return totals per tile and SRID."""
    output = resolve_output_folder(spark, output, "mosaic-tiles")
    raw_df = read_for_parsing(spark, data_dir, "regional_cells")
    tileset = Tileset(
        Schedule.halving(14, 2),
        sum_measures("pop", "rev"),
        tolerance=_ROUNDING_TOLERANCE,
    )
    export_mosaic(
        raw_df,
        read_register(read_table(spark, data_dir, "coordinate_systems")),
        tileset,
        output,
        replace,
    )
    features = read_features(
        spark, tileset, output, {"srid": "bigint", "pop": "double", "rev": "double"}
    )
    by_tile_and_srid = features.groupBy(
        *TILE_TABLE_KEY, F.col("srid").cast("int").alias("srid")
    )
    return by_tile_and_srid.agg(
        F.count("*").alias("features"), *build_aggregate_exprs(tileset.measures)
    )


@scratch_scope()
def antimeridian_tileset(
    spark: SparkSession, data_dir: str, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Export `PACIFIC_GRID` as a vector tile table and count each tile's cells ``crossing`` the antimeridian."""
    output = resolve_output_folder(spark, output, "antimeridian")
    tileset = Tileset(FINE_ZOOMS, sum_measures("pop", "rev"))
    require_writable_output(spark, tileset, output, replace)
    publish(
        Pyramid.build(read_table(spark, data_dir, "grid_cells"), PACIFIC_GRID, tileset),
        output,
        replace,
    )
    features = read_features(
        spark, tileset, output, {"geojson": "string", "pop": "double", "rev": "double"}
    )
    abs_lons = F.regexp_extract_all("geojson", F.lit(r"\[-?([^-\[,][^,]*),")).cast(
        "array<double>"
    )
    crossing_count = F.count_if(
        (F.array_min("lons") < 180) & (F.array_max("lons") > 180)
    ).alias("crossing")
    by_tile = features.withColumn("lons", abs_lons).groupBy(*TILE_TABLE_KEY)
    return by_tile.agg(
        F.count("*").alias("features"),
        crossing_count,
        *build_aggregate_exprs(tileset.measures),
    )


def _export_with_default_zooms(
    cells: DataFrame, spec: GridSpec, output: str, replace: bool
) -> DataFrame:
    tileset = Tileset(derive_default_schedule(cells, spec), sum_measures("pop", "rev"))
    publish(Pyramid.build(cells, spec, tileset), output, replace)
    return summarize_stored_tiles(cells.sparkSession, tileset, output).select(
        F.lit(spec.srid).alias("srid"), "*"
    )


def tile_export_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export population as a GeoJSON tree in two runs: the first stops halfway and the second resumes it."""
    output = resolve_output_folder(spark, output, "resumed-tree")
    raw_df = read_for_parsing(spark, data_dir, "grid_cells")
    tileset = Tileset(
        FINE_ZOOMS, sum_measures("pop"), tile_format="json", storage="tree"
    )
    export_in_slices(raw_df, tileset, output, slices=2, stop_after=1, assumed=FINE_GRID)
    export_in_slices(raw_df, tileset, output)
    return summarize_stored_tiles(spark, tileset, output)


def configured_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each stored config and run its export. An invalid config does not block the others."""
    report = run_configs(
        read_table(spark, data_dir, "job_configs"),
        table="grid_cells",
        source=read_for_parsing(spark, data_dir, "grid_cells"),
        offered=GridRoles(row="i", col="j", geom="geom", measures=GRID_MEASURES),
        output=resolve_output_folder(spark, output, "configured"),
        assumed=FINE_GRID,
    )
    return report.drop("reason")


def spread(values: Column) -> Column:
    return F.max(values) - F.min(values)


def configured_aggregate_export(
    spark: SparkSession, data_dir: str, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Run `VARIABILITY_MAP_CONFIG`, which uses two built-in aggregates and a custom one, and return totals per tile."""
    output = resolve_output_folder(spark, output, "variability-map")
    raw_df = read_for_parsing(spark, data_dir, "grid_cells")
    run_config(
        spark,
        VARIABILITY_MAP_CONFIG,
        output,
        {"grid_cells": raw_df},
        replace,
        FINE_GRID,
        aggregates={"spread": spread},
    )
    return summarize_stored_tiles(
        spark, Tileset(Schedule.halving(12, 10), sum_measures(*GRID_MEASURES)), output
    )


@scratch_scope()
def tileset_metadata(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the name/value metadata table for the tileset of all grid rows and return one row per item."""
    metadata = Pyramid.build(
        read_table(spark, data_dir, "grid_cells"), FINE_GRID, _MAIN_TILESET
    ).metadata()
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output, 'tileset-metadata')}/metadata"
    )
    return explode_metadata(table.create(metadata).read())
