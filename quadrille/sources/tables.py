"""Schemas and readers for the tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrille.workspace import repartition_if_few_splits

_CENSUS_CELLS_SCHEMA = (
    "id string, idinspire string, idk string, ind_c double, nbcar double"
)
_CENSUS_ZONES_SCHEMA = (
    "idk string, ind_r double, ind_srf double, ind_age6 double, ind_age7 double, "
    "men_basr double, men double, men_coll double, men_prop double"
)
_LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"

SCHEMAS = {
    "grid_cells": "i bigint, j bigint, geom string, srid int, pop double, rev double, jobs bigint",
    "cell_readings": (
        "reading_id bigint, meter_id bigint, i bigint, j bigint, ts timestamp_ntz, "
        "received_at timestamp_ntz, residents bigint, rotatif bigint"
    ),
    "cell_updates": (
        "update_id bigint, i bigint, j bigint, is_deleted boolean, pop double, rev double, jobs bigint, "
        "changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "mainland_cells": _CENSUS_CELLS_SCHEMA,
    "mainland_zones": _CENSUS_ZONES_SCHEMA,
    "island_cells": _CENSUS_CELLS_SCHEMA,
    "island_zones": _CENSUS_ZONES_SCHEMA,
    "island_shapes": "fid bigint, id string, geom string",
    "cell_lines": _LINES_SCHEMA,
    "zone_lines": _LINES_SCHEMA,
    "tile_store": (
        "tile_id bigint, tileset string, edition int, tile_format string, "
        "zoom_level int, tile_column bigint, tile_row bigint, tile_data binary"
    ),
    "job_configs": "config_name string, config string",
    "regional_cells": "cell_id bigint, i bigint, j bigint, geom binary, srid int, pop double, rev double",
    "coordinate_systems": "srid int, definition string",
    "grid_tiles": "tile_id bigint, zoom_level int, tile_column bigint, tile_row bigint, tile_data binary",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that is expensive to parse, repartitioning only if it has too few splits for the available cores."""
    return repartition_if_few_splits(
        read_table(spark, data_dir, name), splits_per_core=0.5
    )
