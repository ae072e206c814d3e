"""Jobs that read, validate and generate grid tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.grid import CELL_KEY, GridSpec
from quadrille.jobs.inputs import FINE_GRID, GRID_MEASURES
from quadrille.operators.neighbours import fill_gaps
from quadrille.operators.pyramid import coarsen, sum_measures
from quadrille.operators.resampling import resample_by_area
from quadrille.operators.validation import (
    deduplicate_with_counts,
    grid_spec_candidates,
    sample_cells,
    validate_grid,
)
from quadrille.plans.mosaic import harmonise_grids
from quadrille.sinks.stored_table import StoredTable, quarantine
from quadrille.sources.fishnet import covering_fishnet
from quadrille.sources.grid_table import Files, GridRoles, grid_scan
from quadrille.sources.register import read_register
from quadrille.sources.tables import read_for_parsing, read_table
from quadrille.workspace import (
    materialize,
    resolve_output_folder,
    scratch_scope,
    write_parquet,
)

_CELL_COLUMN_ALIASES = {"i": "cell_row", "j": "cell_col"}

# The global equal-area EASE-Grid 2.0 at about 1 km resolution (34,704 columns).
WORLD_GRID = GridSpec(x0=0, y0=0, size=1000.89502334956, srid=6933)


def grid_source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the grid table with its columns mapped to roles. Unmapped columns are pruned from the scan."""
    roles = GridRoles(row="I", col="J", geom="Geom", measures=("POP", "rev"))
    grid_df = grid_scan(spark, Files(f"{data_dir}/grid_cells.parquet"), roles)
    return grid_df.drop("srid").withColumnsRenamed(
        _CELL_COLUMN_ALIASES | {"geom": "geometry"}
    )


@scratch_scope()
def binary_grid_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid rows of a binary-geometry database export into a grid table. Return every row's validation result."""
    output = resolve_output_folder(spark, output, "binary-grid")
    raw_df = read_for_parsing(spark, data_dir, "regional_cells")
    validated_df = materialize(validate_grid(raw_df, facts=("west", "north", "width")))
    is_valid = F.col("verdict") == "ok"
    quarantine(
        validated_df.filter(~is_valid).select(
            *raw_df.columns, F.col("verdict").alias("reason")
        ),
        output,
    )
    valid_df = (
        validated_df.filter(is_valid)
        .fillna({"srid": 0})
        .withColumnRenamed("width", "cell_size")
        .drop("verdict")
    )
    grid_df = write_parquet(valid_df, f"{output}/grid").withColumn(
        "verdict", F.lit("ok")
    )
    rejected_df = (
        StoredTable(spark, f"{output}/quarantine")
        .read()
        .drop("srid")
        .withColumnRenamed("reason", "verdict")
    )
    combined_df = grid_df.unionByName(rejected_df, allowMissingColumns=True)
    return combined_df.select(
        "cell_id",
        *CELL_KEY,
        "pop",
        "rev",
        "verdict",
        "srid",
        "west",
        "north",
        "cell_size",
    )


def grid_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grid row with the first geometry validation rule it fails, or 'ok'."""
    return validate_grid(read_for_parsing(spark, data_dir, "grid_cells")).select(
        *CELL_KEY, "geom", "verdict"
    )


def grid_spec_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer candidate cell sizes, origins and SRIDs from the valid rows, and flag the most frequent as chosen."""
    return grid_spec_candidates(
        validate_grid(read_for_parsing(spark, data_dir, "grid_cells"))
    )


def distinct_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicate rows from the grid. Distinct rows for the same cell are all kept."""
    return deduplicate_with_counts(
        read_table(spark, data_dir, "grid_cells").select(
            *CELL_KEY, "geom", *GRID_MEASURES
        )
    )


def first_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten grid rows in a deterministic order, for inspection."""
    sort_columns = [*CELL_KEY, *GRID_MEASURES]
    return sample_cells(
        read_table(spark, data_dir, "grid_cells").select(sort_columns), 10, sort_columns
    )


def fishnet_cover(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a dense fishnet of 250 x 200 m rectangles covering the full extent of the fine grid."""
    fishnet_df = covering_fishnet(
        read_table(spark, data_dir, "grid_cells"), FINE_GRID, width=250, height=200
    )
    return write_parquet(
        fishnet_df.withColumnsRenamed(_CELL_COLUMN_ALIASES),
        f"{resolve_output_folder(spark, output, 'fishnet')}/grid",
    )


def national_grid_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the fine grid to 200 m Lambert-93 cells, using area weighting to preserve totals."""
    cells = coarsen(
        read_table(spark, data_dir, "grid_cells"), 1, sum_measures(*GRID_MEASURES)
    )
    return resample_by_area(
        cells, FINE_GRID, GridSpec(x0=0, y0=0, size=200, srid=2154), GRID_MEASURES
    )


def regional_world_grid(
    spark: SparkSession, data_dir: str, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Resample all grids in a database export to `WORLD_GRID` so that regions can be compared cell by cell."""
    output = resolve_output_folder(spark, output, "world-grid")
    raw_df = read_for_parsing(spark, data_dir, "regional_cells")
    crs_registry = read_register(read_table(spark, data_dir, "coordinate_systems"))
    return harmonise_grids(
        raw_df,
        crs_registry,
        WORLD_GRID,
        ["pop", "rev"],
        output,
        tolerance=1e-6,
        replace=replace,
    )


def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing population from neighboring cells, from the edge of each gap inward, so maps have no holes."""
    return fill_gaps(
        coarsen(read_table(spark, data_dir, "grid_cells"), 1, sum_measures("pop")),
        "pop",
    )
