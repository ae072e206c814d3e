"""Tests for job side outputs: quarantine tables, metadata and the sort order of output files."""

import gzip
import json

import pyarrow.parquet as pq
import pytest

from quadrille.jobs import (
    census_loading,
    census_maps,
    geometry,
    stored_tiles,
    tiling,
    updates,
)
from quadrille.jobs import inputs_sql as sql
from quadrille.sinks.stored_table import StoredTable
from tests import vector_tile_reader
from tests.support import assert_same_rows

MALFORMED_IDS_SQL = f"SELECT id, 'malformed_id' FROM mainland_cells ANTI JOIN ({sql.filter_located_cells('FROM mainland_cells')}) USING (id)"
UNREADABLE_SHAPES_SQL = f"SELECT fid, 'unreadable' FROM ({sql.shapes('FROM island_shapes')}) WHERE kind IS NULL"
BAD_CELL_LINES_SQL = f"SELECT line, status FROM ({sql.CELL_LINES}) JOIN cell_lines USING (line_id) WHERE status != 'ok'"
MALFORMED_ID_LINES_SQL = f"""
    SELECT line, 'malformed_id' FROM ({sql.CELL_LINES}) JOIN cell_lines USING (line_id)
    ANTI JOIN ({sql.filter_located_cells(sql.CELL_LINES)}) USING (line_id) WHERE status = 'ok'
"""
BAD_ZONE_LINES_SQL = """
    WITH counted AS (SELECT *, len(split(regexp_replace(line, '"[^"]*("|$)', '', 'g'), ',')) AS fields FROM zone_lines)
    SELECT line, 'field_count' FROM counted WHERE fields != (SELECT max(fields) FROM counted WHERE line_no = 1)
"""
BAD_TILES_SQL = """
    SELECT tile_id, if(tile_data IS NULL, 'missing', 'outside_world') FROM tile_store
    WHERE tile_data IS NULL OR least(tile_column, tile_row) < 0 OR greatest(tile_column, tile_row) >= 2 ** zoom_level
"""
QUARANTINE_CASES = {
    census_loading.mainland_census_prepare: ("id", MALFORMED_IDS_SQL),
    census_maps.mainland_census_tileset: ("id", MALFORMED_IDS_SQL),
    census_loading.island_census_prepare: ("fid", UNREADABLE_SHAPES_SQL),
    census_maps.island_census_tileset: ("fid", UNREADABLE_SHAPES_SQL),
    census_loading.cell_file_load: ("line", BAD_CELL_LINES_SQL),
    census_loading.census_edition_merge: ("line", BAD_CELL_LINES_SQL),
    census_loading.zone_file_load: ("line", BAD_ZONE_LINES_SQL),
    census_loading.census_files_to_grid: (
        "line",
        " UNION ALL ".join(
            [BAD_ZONE_LINES_SQL, BAD_CELL_LINES_SQL, MALFORMED_ID_LINES_SQL]
        ),
    ),
    stored_tiles.tile_store_merge: ("tile_id", BAD_TILES_SQL),
}


@pytest.mark.parametrize("job", QUARANTINE_CASES)
def test_rejected_rows_are_quarantined_with_reason(runs, job):
    column, query = QUARANTINE_CASES[job]
    rejected = runs(job).table("quarantine").select(column, "reason").collect()
    assert rejected
    assert_same_rows(rejected, runs.sql(query))


@pytest.mark.parametrize(
    "job", [census_maps.mainland_census_tileset, census_maps.island_census_tileset]
)
def test_census_tilesets_have_census_layer_and_nine_breaks(runs, job):
    metadata = dict(runs(job).table("metadata").collect())
    (layer,) = vector_tile_reader.layers(
        gzip.decompress(runs(job).table("tiles").first().tile_data)
    )
    assert layer.name == metadata["name"] == "census"
    assert len(json.loads(metadata["men variables ranges zoom 11"])) == 9


def test_refresh_updates_quantile_breaks(runs):
    metadata = dict(runs(updates.tile_table_refresh).table("metadata").collect())
    breaks_query = sql.breaks(
        sql.pyramid(sql.UPDATED_GRID, sql.halving(14, 6), sql.sums("pop")), ["pop"], 6
    )
    for zoom, values in runs.sql(
        f"SELECT z, list(value ORDER BY quantile) FROM ({breaks_query}) GROUP BY z"
    ):
        assert json.loads(metadata[f"pop variables ranges zoom {zoom}"]) == values


def test_cells_are_stored_in_tile_order(spark, rough_dir, many_partitions, tmp_path):
    tiling.cells_sorted_by_tile(spark, rough_dir, str(tmp_path))
    files = sorted(tmp_path.glob("cells/*.parquet"))
    tile_keys = [
        (row["z"], row["x"], row["y"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 1 and tile_keys == sorted(tile_keys)


def test_loaded_shapes_are_stored_with_their_srid(runs):
    assert set(
        pq.read_table(runs(geometry.shape_load).output / "shapes")["srid"].to_pylist()
    ) == {32740}


def test_builds_grid_and_tiles_from_census_folders(spark, tmp_path):
    header = "idk,ind_r,ind_srf,ind_age6,ind_age7,men_basr,men,men_coll,men_prop"
    files = {
        "cells/a.csv": "LAEA200M_N14400E18765,,k,3,2\nLAEA200M_N14400E18766,,k,1,2\nnonsense\n",
        "zones/a.csv": f"{header}\nk,4,100,2,1,0,2,1,1\n",
        "zones/b.csv": f"{header.upper()}\n",
        "zones/c.csv": f"{header.replace('ind_r,ind_srf', 'ind_srf,ind_r')}\nk,100,4,2,1,0,2,1,1\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    cells_dir, zones_dir, output_dir = (
        str(tmp_path / name) for name in ("cells", "zones", "output")
    )
    min_zoom_tile = (
        census_maps.census_folder_tileset(spark, cells_dir, zones_dir, output_dir)
        .filter("zoom_level = 4")
        .first()
    )
    assert (min_zoom_tile.features, min_zoom_tile.pop, min_zoom_tile.rev) == (1, 4, 100)
    grid, rejected = (
        StoredTable(spark, f"{output_dir}/{name}").read().collect()
        for name in ("grid", "quarantine")
    )
    assert sorted((row.j, row.srid, row.rev) for row in grid) == [
        (18765, 3035, 75),
        (18766, 3035, 25),
    ]
    reasons = sorted((row.file_name[-11:], row.line_no, row.reason) for row in rejected)
    assert reasons == [
        ("cells/a.csv", 3, "field_count"),
        ("zones/c.csv", 2, "other_header"),
    ]
