"""Jobs that build census tilesets and map layers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.functions.sql import register_sql_functions
from quadrille.grid import CELL_KEY, LEVEL_CELL_KEY, GridSpec, Schedule
from quadrille.jobs.census_loading import (
    build_census_grid,
    read_island_outlines,
    find_malformed_cells,
)
from quadrille.jobs.inputs import (
    FINE_GRID,
    ISLAND_GRID,
    ISLAND_RULE,
    ISLAND_ZOOMS,
    MAINLAND_GRID,
    MAINLAND_RULE,
    MAINLAND_ZOOMS,
    filter_located_cells,
    apportion_mainland_cells,
    summarize_stored_tiles,
)
from quadrille.operators import statistics
from quadrille.operators.census import (
    ApportionmentRule,
    apportion,
    apportion_summed,
    join_attributes,
    normalize_rings,
)
from quadrille.operators.disclosure import finest_safe_blocks
from quadrille.operators.geometry import cell_polygons
from quadrille.operators.joins import join_aggregated
from quadrille.operators.neighbours import connected_areas
from quadrille.operators.outlines import dissolve
from quadrille.operators.pyramid import (
    build_pyramid,
    coarsen,
    aggregate_by_keys,
    map_to_coarser_grid,
    sum_measures,
)
from quadrille.operators.quantiles import classify_by_breaks
from quadrille.operators.resampling import (
    compute_shape_overlaps,
    apportion_by_overlap,
    smooth,
)
from quadrille.plans.export import Pyramid, publish, require_writable_output
from quadrille.sinks.metadata import read_tree_metadata, write_tree_metadata
from quadrille.sinks.stored_table import StoredTable, quarantine
from quadrille.sources.census_files import parse_cell_lines, read_lines
from quadrille.sources.csv_records import read_records
from quadrille.sources.shapes import UNREADABLE, parse_polygons
from quadrille.sources.tables import read_for_parsing, read_table
from quadrille.tileset import Tileset
from quadrille.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    scratch_scope,
    write_parquet,
)

MAINLAND_TILESET = Tileset(
    MAINLAND_ZOOMS,
    sum_measures("pop", *MAINLAND_RULE.shares),
    layer="census",
    quantiles=9,
)
ISLAND_TILESET = Tileset(
    ISLAND_ZOOMS,
    {"pop": "sum", "mrev": "avg"} | sum_measures(*ISLAND_RULE.shares),
    layer="census",
    quantiles=9,
)

# Minimum population for a block to be published, and for a 200 m cell to count as dense (300 per square km).
DISCLOSURE_THRESHOLD = 11
DENSE_POPULATION_THRESHOLD = 12

# Example user query over cells in mixed CRSs. Tiles are nested, so each cell is projected only at the highest zoom.
POPULATION_BY_CRS_AND_TILE = """
WITH finest AS (
    SELECT srid, tile, count(*) AS row_count, sum(pop) AS pop
    FROM (SELECT srid, pop, position_tile(polygon_middle(geom), 14, srid) AS tile FROM {cells})
    GROUP BY srid, tile
),
tiles AS (
    SELECT srid, z, shiftright(tile.x, 14 - z) AS x, shiftright(tile.y, 14 - z) AS y,
        sum(row_count) AS row_count, sum(pop) AS pop
    FROM (SELECT *, explode(sequence(11, 14)) AS z FROM finest)
    GROUP BY ALL
)
SELECT srid, z, x, y, row_count, pop, box.* FROM (SELECT *, tile_box(z, x, y, srid) AS box FROM tiles)
"""


def _publish_census(
    cells: DataFrame,
    rejected_df: DataFrame,
    spec: GridSpec,
    tileset: Tileset,
    output: str,
    replace: bool,
) -> DataFrame:
    spark = cells.sparkSession
    require_writable_output(spark, tileset, output, replace)
    materialized_cells, _ = run_concurrently(
        spark,
        lambda: materialize(cells.select(*CELL_KEY, *tileset.measures)),
        lambda: quarantine(rejected_df, output),
    )
    publish(Pyramid.build(materialized_cells, spec, tileset), output, replace)
    return summarize_stored_tiles(spark, tileset, output)


@scratch_scope()
def mainland_census_tileset(
    spark: SparkSession, data_dir: str, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Publish a vector tileset with eight measures and eight zoom levels from the raw mainland tables."""
    output = resolve_output_folder(spark, output, "mainland-tiles")
    cells = apportion_mainland_cells(spark, data_dir)
    rejected_df = find_malformed_cells(read_table(spark, data_dir, "mainland_cells"))
    return _publish_census(
        cells, rejected_df, MAINLAND_GRID, MAINLAND_TILESET, output, replace
    )


@scratch_scope()
def island_census_tileset(
    spark: SparkSession, data_dir: str, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Publish a vector tileset from the island outlines and census tables, averaging per capita income."""
    output = resolve_output_folder(spark, output, "island-tiles")
    cells, zones = (
        read_table(spark, data_dir, name) for name in ("island_cells", "island_zones")
    )
    outlines, rejected_df = read_island_outlines(spark, data_dir)
    aggregations = sum_measures("pop", "mrev_sum", "mrev_count", *ISLAND_RULE.shares)
    totals_by_id = aggregate_by_keys(
        apportion_summed(cells, zones, ISLAND_RULE), ["id"], aggregations
    )
    grid = coarsen(join_aggregated(outlines, totals_by_id, ["id"]), 1, aggregations)
    grid = grid.withColumn("mrev", F.try_divide("mrev_sum", "mrev_count"))
    return _publish_census(
        grid, rejected_df, ISLAND_GRID, ISLAND_TILESET, output, replace
    )


@scratch_scope()
def census_folder_tileset(
    spark: SparkSession,
    cell_folder: str,
    zone_folder: str,
    output: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Write the ``grid`` table and publish its vector tileset from folders of raw cell and zone files."""
    output = resolve_output_folder(spark, output, "census-folder-tiles")
    require_writable_output(spark, MAINLAND_TILESET, output, replace)
    grid, rejected_df = build_census_grid(
        read_lines(spark, cell_folder), read_records(spark, zone_folder)
    )
    table = StoredTable(spark, f"{output}/grid")
    output_df = grid.drop("cell_line_id", "zone_line_id")
    run_concurrently(
        spark,
        lambda: table.create(output_df, replace=True),
        lambda: quarantine(rejected_df, output),
    )
    publish(
        Pyramid.build(table.read(), MAINLAND_GRID, MAINLAND_TILESET), output, replace
    )
    return summarize_stored_tiles(spark, MAINLAND_TILESET, output)


def sql_mixed_srid_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the mainland and island censuses by tile in a single SQL query, using each row's own CRS."""
    table_names = (
        f"{region}_{kind}"
        for region in ("mainland", "island")
        for kind in ("cells", "zones")
    )
    mainland_cells, mainland_zones, island_cells, island_zones = (
        read_table(spark, data_dir, name) for name in table_names
    )
    mainland = cell_polygons(
        apportion(filter_located_cells(mainland_cells), mainland_zones, MAINLAND_RULE),
        MAINLAND_GRID,
    )
    outlines = normalize_rings(read_island_outlines(spark, data_dir)[0])
    island = apportion(
        join_attributes(outlines, island_cells), island_zones, ISLAND_RULE
    )
    register_sql_functions(
        spark, MAINLAND_GRID.srid, ISLAND_GRID.srid, used_by=POPULATION_BY_CRS_AND_TILE
    )
    cells = mainland.select("geom", "srid", "pop").union(
        island.select("geom", "srid", "pop")
    )
    return spark.sql(POPULATION_BY_CRS_AND_TILE, cells=cells)


@scratch_scope()
def shapes_to_grid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a 50 m grid of the island, apportioning each outline's population to cells by overlap area."""
    output = resolve_output_folder(spark, output, "shape-grid")
    spec = GridSpec(x0=0, y0=0, size=50, srid=ISLAND_GRID.srid)
    shapes = materialize(
        parse_polygons(read_for_parsing(spark, data_dir, "island_shapes"), spec.srid)
    )
    rejected_df = shapes.filter(F.col("kind") == UNREADABLE).select(
        "fid", "id", "geom", F.col("kind").alias("reason")
    )
    overlaps = compute_shape_overlaps(
        shapes.filter(F.col("kind") != UNREADABLE),
        spec,
        ["fid", "id"],
        least_area=0.001,
    )
    overlaps, _ = run_concurrently(
        spark, partial(materialize, overlaps), partial(quarantine, rejected_df, output)
    )
    population = read_table(spark, data_dir, "island_cells").withColumnRenamed(
        "ind_c", "pop"
    )
    cells = apportion_by_overlap(overlaps, population, "id", ["pop"])
    return write_parquet(
        cell_polygons(cells, spec).drop("cell_size"), f"{output}/grid"
    ).select(*cells.columns)


def tile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total population and income of each census map tile from zoom 11 to zoom 8."""
    cells = apportion_mainland_cells(spark, data_dir)
    levels = build_pyramid(
        cells, MAINLAND_GRID, Schedule.halving(11, 8), sum_measures("pop", "rev")
    )
    return statistics.tile_totals(levels, MAINLAND_GRID, ["pop", "rev"])


@scratch_scope()
def tree_metadata(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``metadata.json`` for a tile tree of census population and income, and return its legend breaks."""
    tileset = Tileset(
        MAINLAND_ZOOMS, sum_measures("pop", "rev"), storage="tree", quantiles=9
    )
    root = (
        f"{resolve_output_folder(spark, output, 'tree-metadata')}/{tileset.directory}"
    )
    legends = Pyramid.build(
        apportion_mainland_cells(spark, data_dir), MAINLAND_GRID, tileset
    ).legends()
    write_tree_metadata(spark, root, tileset.schedule, legends)
    return read_tree_metadata(spark, root)


def weighted_income_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population-weighted mean income at every zoom, alongside the mean of means that averaged tiles show."""
    rule = ApportionmentRule(shares={"income": "ind_srf"}, rates={"rate": "ind_srf"})
    apportioned = apportion_mainland_cells(spark, data_dir, rule).withColumn(
        "weight", F.zeroifnull(F.expr("ind_c * rate_count"))
    )
    cells = coarsen(
        apportioned, 1, sum_measures("rate_sum", "rate_count", "weight", "income")
    )
    cells = cells.withColumn("chained_mean", F.try_divide("rate_sum", "rate_count"))
    levels = build_pyramid(
        cells,
        MAINLAND_GRID,
        MAINLAND_ZOOMS,
        {"chained_mean": "avg"} | sum_measures("weight", "income"),
    )
    weighted_mean = F.try_divide("income", "weight").alias("weighted_mean")
    return levels.select(*LEVEL_CELL_KEY, "chained_mean", "weight", weighted_mean)


def low_income_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the cells of every zoom level into nine colour classes by their share of low-income households."""
    cells = filter_located_cells(read_table(spark, data_dir, "mainland_cells")).filter(
        "ind_c > 0"
    )
    zones = read_table(spark, data_dir, "mainland_zones").filter(
        "men_basr IS NOT NULL AND men > 0 AND ind_r > 0"
    )
    apportioned = apportion_summed(
        cells,
        zones,
        ApportionmentRule(shares={"poor": "men_basr", "households": "men"}),
    )
    levels = build_pyramid(
        apportioned, MAINLAND_GRID, MAINLAND_ZOOMS, sum_measures("poor", "households")
    )
    share = F.round(F.try_divide("poor", "households"), 9).alias("share")
    return classify_by_breaks(
        materialize(levels.select(*LEVEL_CELL_KEY, "households", share)), "share", 9
    )


def census_change_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population change between the stored census and the new edition's files at every zoom level."""
    old_df = read_table(spark, data_dir, "mainland_cells").selectExpr(
        "id", "ind_c AS old_pop"
    )
    new_df = parse_cell_lines(read_table(spark, data_dir, "cell_lines")).selectExpr(
        "id", "ind_c AS new_pop"
    )
    combined_df = filter_located_cells(
        old_df.unionByName(new_df, allowMissingColumns=True)
    ).fillna(0, ["old_pop", "new_pop"])
    levels = build_pyramid(
        combined_df, MAINLAND_GRID, MAINLAND_ZOOMS, sum_measures("old_pop", "new_pop")
    ).drop("cell_size")
    change = F.col("new_pop") - F.col("old_pop")
    return levels.withColumns(
        {"pop_change": change, "growth": F.try_divide(change, "old_pop")}
    )


def grid_census_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fine grid to census cells and compare the populations from the two sources."""
    fine_cells = coarsen(
        read_table(spark, data_dir, "grid_cells"), 1, sum_measures("pop", "jobs")
    )
    grid = map_to_coarser_grid(fine_cells, FINE_GRID, MAINLAND_GRID).withColumn(
        "is_fine", F.lit(True)
    )
    census = filter_located_cells(
        read_table(spark, data_dir, "mainland_cells")
    ).withColumn("is_fine", F.lit(False))
    found_in = (
        F.when(F.every("is_fine"), "grid")
        .when(F.some("is_fine"), "both")
        .otherwise("census")
    )
    return (
        grid.unionByName(census, allowMissingColumns=True)
        .groupBy(*CELL_KEY)
        .agg(
            found_in.alias("found_in"),
            F.count_if("is_fine").alias("fine_cells"),
            F.sum("pop").alias("grid_pop"),
            F.sum("jobs").alias("grid_jobs"),
            F.sum("ind_c").alias("census_pop"),
            (F.sum("pop") - F.sum("ind_c")).alias("gap"),
        )
    )


def _read_census_population(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = filter_located_cells(read_table(spark, data_dir, "mainland_cells"))
    return coarsen(
        cells.withColumn("pop", F.zeroifnull("ind_c")), 1, sum_measures("pop")
    )


def smoothed_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the census population over 600 m in each direction for density maps, preserving the total."""
    return smooth(_read_census_population(spark, data_dir), ["pop"], radius=3)


def disclosure_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate census cells into the smallest variable-size blocks that meet the eleven-person disclosure threshold."""
    return finest_safe_blocks(
        _read_census_population(spark, data_dir),
        "pop",
        DISCLOSURE_THRESHOLD,
        coarsest=32,
    )


def settlement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify settlements as connected components of densely populated census cells."""
    return connected_areas(
        _read_census_population(spark, data_dir).filter(
            F.col("pop") >= DENSE_POPULATION_THRESHOLD
        ),
        "pop",
    )


def settlement_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve each settlement into polygons with holes, one per edge-connected component."""
    dense_cells = materialize(
        _read_census_population(spark, data_dir).filter(
            F.col("pop") >= DENSE_POPULATION_THRESHOLD
        )
    )
    settlements, parts = run_concurrently(
        spark,
        *(
            partial(connected_areas, dense_cells, "pop", by_corners=c)
            for c in (True, False)
        ),
    )
    parts = parts.toDF(*CELL_KEY, "own_pop", "part_i", "part_j", "cells", "pop")
    part_key = ["part_i", "part_j"]
    root_cells = parts.filter("i = part_i AND j = part_j").join(
        settlements.drop("pop"), CELL_KEY
    )
    return root_cells.join(dissolve(parts, MAINLAND_GRID, part_key), part_key).select(
        "cluster_i",
        "cluster_j",
        *part_key,
        "cells",
        "pop",
        "holes",
        F.col("perimeter").cast("long"),
        "geom",
    )
