"""Tilesets built from sources other than a single grid table. The corrupt payloads are synthetic test data."""

import gzip
import json
from dataclasses import replace

import pytest

from quadrille.grid import Schedule
from quadrille.jobs import stored_tiles, tiling
from quadrille.jobs.inputs import FINE_GRID
from quadrille.operators.decoding import inspect_tile_layers
from quadrille.operators.mergeable import TRUE_MEAN
from quadrille.operators.payloads import decompress_payload
from quadrille.plans.export import Pyramid, read_features
from quadrille.plans.layers import add_layer
from quadrille.plans.points import export_points
from quadrille.sinks.stored_table import StoredTable
from quadrille.sources.tables import SCHEMAS
from quadrille.tileset import Tileset
from quadrille.workspace import create_local_df
from tests import vector_tile_reader
from tests.support import JobRunner, assert_same_rows, square_wkt


def totals(tile, *property_names):
    feature_props = [
        props
        for layer in vector_tile_reader.layers(tile)
        for props, _ in vector_tile_reader.features(layer)
    ]
    value_lists = (
        [props[name] for props in feature_props if name in props]
        for name in property_names
    )
    return len(feature_props), *(
        sum(values) if values else None for values in value_lists
    )


@pytest.fixture
def overlapping_runs(spark, data_root, tmp_path):
    """Yield a job runner for the smallest dataset in which the published tiles and the grid share tile addresses."""
    with JobRunner(spark, str(data_root / "sf0.01"), tmp_path) as runs:
        yield runs


def test_add_layer_appends_to_published_tiles(overlapping_runs):
    runs = overlapping_runs
    run = runs(stored_tiles.tileset_add_layer)
    published = {}
    corrupt_ids = set()
    for tile_id, *address, data in runs.sql("FROM grid_tiles ORDER BY tile_id"):
        try:
            vector_tile_reader.layers(content := decompress_payload(data)[1])
            published[tuple(address)] = content
        except Exception:
            corrupt_ids.add(tile_id)
    added = {
        (z, x, 2**z - 1 - y): bytes(tile)
        for z, x, y, _, tile in runs(tiling.mvt_tiles).rows
    }
    assert (
        published.keys() & added.keys()
        and published.keys() - added.keys()
        and added.keys() - published.keys()
    )
    pairs = {
        address: (published.get(address, b""), added.get(address, b""))
        for address in published | added
    }
    stored = {
        row[:3]: gzip.decompress(row.tile_data) for row in run.table("tiles").collect()
    }
    assert stored == {address: old + new for address, (old, new) in pairs.items()}
    assert_same_rows(
        run.rows,
        [
            (*key, *totals(old, "homes", "floor_space"), *totals(new, "pop", "jobs"))
            for key, (old, new) in pairs.items()
        ],
    )
    assert (
        {row.tile_id for row in run.table("quarantine").collect()}
        == corrupt_ids
        != set()
    )

    metadata = dict(run.table("metadata").collect())
    old, new = json.loads(metadata["json"])["vector_layers"]
    assert (metadata["minzoom"], metadata["maxzoom"], old["minzoom"], new["id"]) == (
        "6",
        "14",
        9,
        "grid",
    )
    assert (
        old["id"] == vector_tile_reader.layers(max(published.values(), key=len))[0].name
    )
    assert (
        old["fields"].items()
        >= {"homes": "Number", "floor_space": "Number", "id": "String"}.items()
    )
    assert new["fields"].keys() >= {"pop", "jobs"}


def make_external_tile(layer_name):
    tile = vector_tile_reader.tile_message()()
    layer = tile.layers.add(
        name=layer_name, keys=["open", "mixed", "unused"], version=2
    )
    layer.values.add(bool_value=True), layer.values.add(
        string_value="é"
    ), layer.values.add(double_value=1)
    layer.features.add(
        tags=[0, 0, 1, 1], type=1, geometry=[9, 2, 2]
    ), layer.features.add(tags=[1, 2])
    return tile.SerializeToString()


def test_inspect_tile_layers_reports_fields_and_detects_corruption(spark):
    valid_tile = make_external_tile("shops")
    payloads = [
        valid_tile,
        gzip.compress(valid_tile),
        b"",
        None,
        valid_tile[:-1],
        valid_tile.replace("é".encode(), b"\xff\xff"),
    ]
    results = inspect_tile_layers(
        create_local_df(spark, enumerate(payloads), "n int, data binary"), ["n"], "data"
    ).collect()
    assert [row.error for row in results] == [
        None,
        None,
        None,
        "missing",
        "undecodable",
        "undecodable",
    ]
    fields = {
        ("open", "Boolean"),
        ("mixed", "String"),
        ("mixed", "Number"),
        (None, None),
    }
    assert (
        set(results[0].fields) == {("shops", *field) for field in fields}
        and results[2].fields == []
    )


def test_add_layer_rejects_duplicate_name_and_merges_bounds(spark, tmp_path):
    published_df = create_local_df(
        spark, [(1, 2, 3, 2, make_external_tile("grid"))], SCHEMAS["grid_tiles"]
    )
    pyramid = Pyramid.build(
        create_local_df(spark, [(0, 0)], "i long, j long"),
        FINE_GRID,
        Tileset(Schedule([(5, 1)])),
    )
    with pytest.raises(ValueError, match="already have a layer named 'grid'"):
        add_layer(published_df, pyramid, str(tmp_path))
    assert not list(tmp_path.iterdir())

    renamed = replace(pyramid, tileset=replace(pyramid.tileset, layer="cells"))
    add_layer(published_df, renamed, str(tmp_path))
    metadata = json.loads(
        dict(StoredTable(spark, str(tmp_path / "metadata")).read().collect())["json"]
    )
    assert metadata["bounds"] == pytest.approx([2.26, 0, 180, 66.513], abs=0.001)
    assert metadata["vector_layers"][0]["fields"] == {
        "open": "Boolean",
        "mixed": "String",
    }
    with pytest.raises(FileExistsError):
        add_layer(published_df, renamed, str(tmp_path))


def test_export_points_bins_valid_points_and_quarantines_invalid_ones(spark, tmp_path):
    valid_points = [
        (10.0001, 51.9999, 1.0),
        (10.0001, 51.9999, 2.0),
        (10.0002, 51.9998, None),
        (10.002, 51.9999, 9.0),
    ]
    invalid_points = [(None, 1.0, 0.0), (1.0, 91.0, 0.0), (float("nan"), 1.0, 0.0)]
    tileset = Tileset(Schedule([(9, 1), (8, 2)]), {"points": "sum", "v": TRUE_MEAN})
    points_df = create_local_df(
        spark, valid_points + invalid_points, "lon double, lat double, v double"
    )
    export_points(points_df, 3035, 100, tileset, str(tmp_path))
    grid_df, quarantine_df = (
        StoredTable(spark, str(tmp_path / name)).read()
        for name in ("grid", "quarantine")
    )
    assert sorted(grid_df.collect()) == [
        (32100, j, count, v, 3035, square_wkt(32100, j, 100, 0, 0))
        for j, count, v in [(43210, 3, 1.5), (43211, 1, 9)]
    ]
    assert sorted(row.reason for row in quarantine_df.collect()) == [
        "no_position",
        "not_degrees",
        "not_degrees",
    ]
    coarse_df = read_features(
        spark, tileset, str(tmp_path), {"points": "bigint", "v": "double"}
    ).filter("zoom_level = 8")
    assert coarse_df.select("points", "v").collect() == [(4, 4)]
