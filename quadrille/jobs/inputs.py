"""Grid specs, zoom schedules and cleaned inputs shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.grid import CELL_KEY, GridSpec, Schedule
from quadrille.operators.census import (
    ApportionmentRule,
    apportion_summed,
    parse_cell_ids,
)
from quadrille.operators.pyramid import (
    build_aggregate_exprs,
    build_pyramid,
    sum_measures,
)
from quadrille.plans.export import read_features
from quadrille.sources.tables import SCHEMAS, read_table
from quadrille.streaming.feeds import BatchSink, ingest_new_files
from quadrille.tileset import Tileset
from quadrille.workspace import tasks_for

FINE_GRID = GridSpec(x0=3_753_000, y0=2_880_000, size=50, srid=3035)
MAINLAND_GRID = GridSpec(x0=0, y0=0, size=200, srid=3035)
ISLAND_GRID = GridSpec(x0=0, y0=0, size=200, srid=32740)

FINE_ZOOMS = Schedule.halving(14, 6)
STREET_ZOOMS = Schedule([(16, 1), (15, 1), (14, 2), (13, 2), (12, 2), (11, 2)])
READING_ZOOMS = Schedule.halving(15, 11)
MAINLAND_ZOOMS = Schedule.halving(11, 4)
ISLAND_ZOOMS = Schedule.halving(11, 6)

# Zone measures apportioned by population: people under 25, people over 64, low-income households, all
# households, households in flats and owner-occupied households. Income is apportioned on the mainland and kept
# as a per-capita rate on the island.
_ZONE_SHARES = {
    "m25ans": "ind_r - ind_age6",
    "p65ans": "ind_age7",
    "men_basr": "men_basr",
    "men": "men",
    "men_coll": "men_coll",
    "men_prop": "men_prop",
}
MAINLAND_RULE = ApportionmentRule(shares={"rev": "ind_srf"} | _ZONE_SHARES)
ISLAND_RULE = ApportionmentRule(shares=_ZONE_SHARES, rates={"mrev": "ind_srf"})

GRID_MEASURES = ("pop", "rev", "jobs")
TICKETS = ("residents", "rotatif")

# Bytes of stored readings per deduplication task. Nearly all readings are distinct, so a task must hold its
# entire partition in memory.
DEDUP_BATCH_BYTES = 4 << 20


def build_fine_pyramid(
    spark: SparkSession, data_dir: str, *measures: str, schedule: Schedule = FINE_ZOOMS
) -> DataFrame:
    """Build a pyramid of summed measures from all fine grid rows, without validating their geometry."""
    return build_pyramid(
        read_table(spark, data_dir, "grid_cells"),
        FINE_GRID,
        schedule,
        sum_measures(*measures),
    )


def read_distinct_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cell keys present in the fine grid."""
    return read_table(spark, data_dir, "grid_cells").select(*CELL_KEY).distinct()


def read_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return meter readings deduplicated by ``reading_id``, since a reading may be delivered more than once."""
    readings = read_table(spark, data_dir, "cell_readings")
    if num_partitions := tasks_for(readings, DEDUP_BATCH_BYTES):
        readings = readings.repartition(num_partitions, "reading_id")
    return readings.dropDuplicates(["reading_id"])


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    arrival_column: str,
    sink: BatchSink,
    output: str,
    batch_bytes: int,
) -> None:
    """Run `ingest_new_files` on the named table in ``data_dir``."""
    ingest_new_files(
        spark,
        f"{data_dir}/{table_name}.parquet",
        SCHEMAS[table_name],
        arrival_column,
        sink,
        output,
        batch_bytes,
    )


def filter_located_cells(cells: DataFrame) -> DataFrame:
    """Return the mainland census cells whose ID parses to a grid position."""
    return parse_cell_ids(cells).dropna(subset=["i"])


def apportion_mainland_cells(
    spark: SparkSession, data_dir: str, rule: ApportionmentRule = MAINLAND_RULE
) -> DataFrame:
    """Apportion summed zone measures to each mainland cell row with a grid position, as input for a pyramid."""
    cells, zones = (
        read_table(spark, data_dir, table_name)
        for table_name in ("mainland_cells", "mainland_zones")
    )
    return apportion_summed(filter_located_cells(cells), zones, rule)


def summarize_stored_tiles(
    spark: SparkSession, tileset: Tileset, output: str
) -> DataFrame:
    """Decode a stored tileset and return the ``features`` count and aggregated measures for each tile."""
    measure_types = {
        name: "bigint" if name in ("jobs", "points", *TICKETS) else "double"
        for name in tileset.measures
    }
    features = read_features(spark, tileset, output, measure_types)
    tile_key_columns = [name for name in features.columns if name not in measure_types]
    return features.groupBy(*tile_key_columns).agg(
        F.count("*").alias("features"), *build_aggregate_exprs(tileset.measures)
    )
