"""Jobs that load raw census tables and files into grid tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.functions.text import parse_number
from quadrille.grid import CELL_KEY
from quadrille.jobs.inputs import (
    ISLAND_GRID,
    ISLAND_RULE,
    MAINLAND_GRID,
    MAINLAND_RULE,
    filter_located_cells,
)
from quadrille.operators.census import (
    apportion,
    join_attributes,
    index_from_bounds,
    normalize_rings,
    parse_cell_ids,
    reconcile_zones,
)
from quadrille.operators.geometry import cell_polygons
from quadrille.operators.pyramid import aggregate_by_keys, sum_measures
from quadrille.operators.tiling import BBOX_COLUMNS
from quadrille.plans.editions import merge_edition
from quadrille.sinks.layouts import hash_layout
from quadrille.sinks.stored_table import StoredTable, quarantine
from quadrille.sources.census_files import (
    CELL_FIELDS,
    NULL_MARKERS,
    CsvFilesWithHeader,
    filter_valid_lines,
    parse_cell_lines,
    materialize_parsed_lines,
    refused_lines,
)
from quadrille.sources.csv_records import read_records
from quadrille.sources.shapes import UNREADABLE, parse_polygons
from quadrille.sources.tables import read_for_parsing, read_table
from quadrille.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    scratch_scope,
    write_parquet,
)

_ZONE_MEASURES = [
    "ind_r",
    "ind_srf",
    "ind_age6",
    "ind_age7",
    "men_basr",
    "men",
    "men_coll",
    "men_prop",
]


def _write_with_quarantine(
    valid_df: DataFrame, rejected_df: DataFrame, output: str, table_name: str
) -> DataFrame:
    """Write the valid rows to a table, quarantine the rejected rows, and return the stored table."""
    stored_df, _ = run_concurrently(
        valid_df.sparkSession,
        lambda: write_parquet(valid_df, f"{output}/{table_name}"),
        lambda: quarantine(rejected_df, output),
    )
    return stored_df


def find_malformed_cells(cells: DataFrame) -> DataFrame:
    """Return the mainland cells whose id cannot be parsed into a cell index, with a ``reason`` column."""
    return (
        parse_cell_ids(cells)
        .filter(F.isnull("i"))
        .select(*cells.columns, F.lit("malformed_id").alias("reason"))
    )


def add_line_positions(lines: DataFrame) -> DataFrame:
    """Parse cell lines and add ``i`` and ``j``. Otherwise valid lines with a bad id get the status 'malformed_id'."""
    status = F.when(
        (F.col("status") == "ok") & F.isnull("i"), "malformed_id"
    ).otherwise(F.col("status"))
    return parse_cell_ids(parse_cell_lines(lines)).withColumn("status", status)


def read_island_outlines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the valid island shapes with their bounds and cell index, and the unparseable ones with a ``reason``."""
    is_unreadable = F.col("kind") == UNREADABLE
    parsed = parse_polygons(
        read_for_parsing(spark, data_dir, "island_shapes"), ISLAND_GRID.srid
    )
    shapes = materialize(
        parsed.drop("rings").withColumn("geom", F.when(is_unreadable, F.col("geom")))
    )
    rejected_df = shapes.filter(is_unreadable).select(
        "fid", "id", "geom", F.col("kind").alias("reason")
    )
    return (
        index_from_bounds(shapes.filter(~is_unreadable), ISLAND_GRID.size),
        rejected_df,
    )


@scratch_scope()
def cell_file_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the headerless cell files into a typed table, and return every line with its parse status."""
    output = resolve_output_folder(spark, output, "cell-files")
    lines = materialize_parsed_lines(
        parse_cell_lines(read_for_parsing(spark, data_dir, "cell_lines")), *CELL_FIELDS
    )
    cells = _write_with_quarantine(
        filter_valid_lines(lines).select("line_id", *CELL_FIELDS),
        refused_lines(lines),
        output,
        "cells",
    )
    rejected_df = (
        StoredTable(spark, f"{output}/quarantine")
        .read()
        .select("line_id", F.col("reason").alias("status"))
    )
    return rejected_df.unionByName(
        cells.withColumn("status", F.lit("ok")), allowMissingColumns=True
    )


@scratch_scope()
def zone_file_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load zone files into a table with an inferred schema, and return a profile of each column."""
    output = resolve_output_folder(spark, output, "zone-files")
    files = CsvFilesWithHeader.from_lines(
        read_for_parsing(spark, data_dir, "zone_lines")
    )
    files = replace(files, records=materialize_parsed_lines(files.records, "fields"))
    profile = _write_with_quarantine(
        files.profile(), refused_lines(files.records), output, "columns"
    )
    write_parquet(files.typed(profile), f"{output}/zones")
    return profile


def load_zone_folder(
    spark: SparkSession, zone_folder: str, output: str | None = None
) -> DataFrame:
    """Load a folder of zone files, allowing multiline quoted fields, and return every record with its parse status.

    Valid records are written to ``zones``, with column names from the header and inferred types.
    """
    output = resolve_output_folder(spark, output, "zone-folder")
    with scratch_scope() as retain_result:
        files = CsvFilesWithHeader.from_lines(
            read_records(spark, zone_folder), by_name=True
        )
        files = replace(
            files,
            records=materialize_parsed_lines(files.records, "record_no", "fields"),
        )
        profile = _write_with_quarantine(
            files.profile(), refused_lines(files.records), output, "columns"
        )
        write_parquet(files.typed(profile), f"{output}/zones")

        def get_field_or_null(name: str) -> Column:
            value = (
                files.text(name) if name in files.names else F.lit(None).cast("string")
            )
            return F.when(F.col("status") == "ok", value)

        encoded_basename = F.replace(
            F.substring_index("file_name", "/", -1), F.lit("+"), F.lit("%2B")
        )
        source_cols = (
            F.url_decode(encoded_basename).alias("file_name"),
            "record_no",
            F.col("line_no").alias("first_line"),
        )
        text_cols = [get_field_or_null(name).alias(name) for name in ("idk", "label")]
        measure_cols = [
            parse_number(get_field_or_null(name)).alias(name) for name in _ZONE_MEASURES
        ]
        return retain_result(
            files.records.select(*source_cols, "status", *text_cols, *measure_cols)
        )


def mainland_census_prepare(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a grid table with cell indices parsed from the ids and zone totals apportioned by population."""
    cells, zones = (
        read_table(spark, data_dir, name)
        for name in ("mainland_cells", "mainland_zones")
    )
    apportioned = cell_polygons(
        apportion(filter_located_cells(cells), zones, MAINLAND_RULE), MAINLAND_GRID
    )
    grid = apportioned.select(
        "id", *CELL_KEY, "geom", "srid", "pop", *MAINLAND_RULE.shares
    )
    return _write_with_quarantine(
        grid,
        find_malformed_cells(cells),
        resolve_output_folder(spark, output, "mainland-grid"),
        "grid",
    )


@scratch_scope()
def island_census_prepare(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a grid table with cell indices derived from the outlines, per capita income and apportioned zone totals."""
    cells, zones = (
        read_table(spark, data_dir, name) for name in ("island_cells", "island_zones")
    )
    outlines, rejected_df = read_island_outlines(spark, data_dir)
    apportioned = normalize_rings(
        apportion(join_attributes(outlines, cells), zones, ISLAND_RULE)
    )
    grid = apportioned.select(
        "fid",
        "id",
        *BBOX_COLUMNS,
        *CELL_KEY,
        "geom",
        "srid",
        "pop",
        *ISLAND_RULE.rates,
        *ISLAND_RULE.shares,
    )
    return _write_with_quarantine(
        grid, rejected_df, resolve_output_folder(spark, output, "island-grid"), "grid"
    )


def build_census_grid(
    cell_lines: DataFrame, zone_lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the grid table built from raw cell and zone lines, and the rejected lines with a ``reason``."""

    def parse_zones() -> DataFrame:
        files = CsvFilesWithHeader.from_lines(zone_lines)
        measure_cols = [
            parse_number(files.text(name)).alias(name) for name in _ZONE_MEASURES
        ]
        return materialize_parsed_lines(
            files.records, files.text("idk").alias("idk"), *measure_cols
        )

    parsed_cells, parsed_zones = run_concurrently(
        cell_lines.sparkSession,
        lambda: materialize_parsed_lines(
            add_line_positions(cell_lines), *CELL_KEY, "idk", "ind_c"
        ),
        parse_zones,
    )
    cells = filter_valid_lines(parsed_cells).select(
        F.col("line_id").alias("cell_line_id"), *CELL_KEY, "idk", "ind_c"
    )
    zones = filter_valid_lines(parsed_zones).select(
        F.col("line_id").alias("zone_line_id"), "idk", *_ZONE_MEASURES
    )
    apportioned = cell_polygons(apportion(cells, zones, MAINLAND_RULE), MAINLAND_GRID)
    grid = apportioned.select(
        "cell_line_id",
        "zone_line_id",
        *CELL_KEY,
        "geom",
        "srid",
        "pop",
        *MAINLAND_RULE.shares,
    )
    return grid, refused_lines(parsed_cells).unionByName(refused_lines(parsed_zones))


@scratch_scope()
def census_files_to_grid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write a grid table from raw cell and zone files, quarantining every invalid line."""
    lines = (
        read_for_parsing(spark, data_dir, name) for name in ("cell_lines", "zone_lines")
    )
    return _write_with_quarantine(
        *build_census_grid(*lines),
        resolve_output_folder(spark, output, "census-files"),
        "grid",
    ).drop("geom", "srid")


@scratch_scope()
def census_edition_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the new edition's cell files into the stored cell table, and return the change log."""
    output = resolve_output_folder(spark, output, "census-edition")

    def sum_population_by_id(cells: DataFrame) -> DataFrame:
        return aggregate_by_keys(
            cells.filter(~F.col("id").isin(NULL_MARKERS)), ["id"], sum_measures("ind_c")
        )

    table = StoredTable(
        spark,
        f"{output}/cells",
        hash_layout("id", spark.sparkContext.defaultParallelism),
    )
    lines = materialize_parsed_lines(
        parse_cell_lines(read_for_parsing(spark, data_dir, "cell_lines")), "id", "ind_c"
    )
    run_concurrently(
        spark,
        lambda: table.exists()
        or table.create(
            sum_population_by_id(read_table(spark, data_dir, "mainland_cells"))
        ),
        lambda: quarantine(refused_lines(lines), output),
    )
    return merge_edition(
        table,
        sum_population_by_id(filter_valid_lines(lines)),
        "id",
        "ind_c",
        StoredTable(spark, f"{output}/changes"),
    )


def zone_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether apportionment preserves the totals of each zone key, flagging unmatched and duplicate keys."""
    cells, zones = (
        read_table(spark, data_dir, name)
        for name in ("mainland_cells", "mainland_zones")
    )
    return reconcile_zones(cells, zones, MAINLAND_RULE)
