import gzip
import json
import re
from dataclasses import replace
from functools import partial
from itertools import product

import pytest
from pyspark.sql import functions as F

from quadrille.__main__ import main
from quadrille.files import Folder
from quadrille.formats.sections import smaller_collections
from quadrille.grid import Schedule
from quadrille.jobs import exports, exports_sql, grids
from quadrille.jobs import inputs_sql as sql
from quadrille.jobs.inputs import FINE_GRID
from quadrille.operators.pyramid import sum_measures
from quadrille.plans import resumable
from quadrille.plans.export import Pyramid, export_grid, publish, read_features
from quadrille.sinks.stored_table import StoredTable
from quadrille.sinks.tile_tree import read_tile_tree
from quadrille.sources.tables import SCHEMAS
from quadrille.tileset import Tileset
from quadrille.workspace import create_local_df
from tests import vector_tile_reader
from tests.support import (
    assert_same_rows,
    fail_every_write_once,
    read_files_under,
    square_wkt,
)

TREE_TILESET = Tileset(
    Schedule.halving(16, 14), sum_measures("pop"), tile_format="json", storage="tree"
)
LAYOUT = {
    "geom_table": "cells",
    "geom_column": "geom",
    "row_column": "i",
    "col_column": "j",
}


def config_text(layout=None, **overrides):
    return json.dumps(
        {"data_format": LAYOUT | (layout or {}), "scale_operations": [[14, 1], [12, 4]]}
        | overrides
    )


def published(spark, output_dir, storage):
    if storage == "tree":
        return read_files_under(output_dir / "tiles")
    return [
        sorted(StoredTable(spark, str(output_dir / name)).read().collect())
        for name in ("tiles", "metadata")
    ]


@pytest.fixture
def grid(spark):
    rows = [
        (i, j, square_wkt(i, j), 3035, 1.0, 2.0, 3)
        for i, j in product(range(-12, 12), range(0, 40, 3))
    ]
    return create_local_df(spark, rows, SCHEMAS["grid_cells"])


def test_table_export_writes_gzipped_tiles_metadata_and_quarantine(runs):
    run = runs(exports.grid_to_mvt_tile_table)
    assert run.table("tiles").columns == [
        "zoom_level",
        "tile_column",
        "tile_row",
        "tile_data",
    ]
    (layer,) = vector_tile_reader.layers(
        gzip.decompress(run.table("tiles").first().tile_data)
    )
    assert (layer.name, layer.keys) == (
        "grid",
        ["x", "y", "area", "pop", "rev", "id", "geojson"],
    )

    metadata = dict(run.table("metadata").collect())
    (lon, lat, zoom), (west, south, east, north) = (
        json.loads(f"[{metadata[name]}]") for name in ("center", "bounds")
    )
    assert west < lon < east and south < lat < north and zoom == 6
    fields = {
        "pop": "Number",
        "rev": "Number",
        "area": "Number",
        "id": "String",
        "geojson": "String",
    }
    expected_json = {
        "vector_layers": [{"id": "grid", "fields": fields}],
        "bounds": [west, south, east, north],
    }
    assert json.loads(metadata["json"]) == expected_json
    assert len(json.loads(metadata["rev variables ranges zoom 14"])) == 5

    invalid_rows = runs.sql(
        f"SELECT i, j, geom, verdict FROM ({sql.GRID_VALIDATION_RESULTS}) WHERE verdict != 'ok'"
    )
    assert_same_rows(
        run.table("quarantine").select("i", "j", "geom", "reason").collect(),
        invalid_rows,
    )


def test_tree_export_writes_only_expected_tiles_and_exact_quantile_breaks(runs):
    run = runs(exports.grid_to_geojson_tree)
    files = read_files_under(run.output / "tiles")
    metadata = json.loads(files.pop("metadata.json"))
    assert set(files) == {row.path for row in run.rows} and (
        metadata["maxzoom"],
        metadata["minzoom"],
    ) == (14, 6)
    stored_breaks = [
        (int(zoom), name, entry["quantile"], entry["value"])
        for zoom, variables in metadata["ranges"].items()
        for name, entries in variables.items()
        for entry in entries
    ]
    levels_sql = sql.pyramid(sql.VALID_GRID, sql.halving(14, 6), sql.sums("pop", "rev"))
    assert_same_rows(
        stored_breaks,
        runs.sql(
            f"SELECT * EXCLUDE (bucket_size) FROM ({sql.breaks(levels_sql, ['pop', 'rev'], 6)})"
        ),
    )


def test_existing_tileset_is_overwritten_only_with_replace(spark, grid, tmp_path):
    table_tileset = Tileset(Schedule([(14, 1)]))
    export_grid(grid, table_tileset, str(tmp_path))
    files_before = read_files_under(tmp_path)
    for tileset in (table_tileset, TREE_TILESET):
        with pytest.raises(FileExistsError):
            export_grid(grid.limit(1), tileset, str(tmp_path))
    assert read_files_under(tmp_path) == files_before
    export_grid(grid.limit(1), table_tileset, str(tmp_path), replace=True)
    assert StoredTable(spark, str(tmp_path / "tiles")).read().count() == 1


def test_unmerged_cells_are_all_stored_at_every_zoom(spark, grid, tmp_path):
    tileset = Tileset(Schedule([(8, 1), (6, 1), (4, 1), (0, 1)]), sum_measures("pop"))
    export_grid(grid, tileset, str(tmp_path))
    features_df = read_features(
        spark, tileset, str(tmp_path), {"id": "string"}
    ).dropDuplicates(["id"])
    assert dict(features_df.groupBy("zoom_level").count().collect()) == dict.fromkeys(
        [8, 6, 4, 0], grid.count()
    )


def test_dense_tile_with_a_year_of_hourly_readings_is_streamed_to_file(
    spark, configure, tmp_path, capsys
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "8"})
    time_expr = "timestampadd(HOUR, id div 36, TIMESTAMP_NTZ '2023-01-01') AS time"
    hourly_df = spark.range(36 * 8760).selectExpr(
        "id % 6 AS i", "id div 6 % 6 AS j", time_expr, "id AS n"
    )
    tileset = replace(
        TREE_TILESET,
        schedule=Schedule([(9, 1)]),
        measures={},
        temporal_measures=sum_measures("n"),
    )
    pyramid = Pyramid.build(hourly_df.limit(1), FINE_GRID, tileset, hourly_df)
    pyramid.tiles().rows.explain()
    assert not re.search(r"Aggregate\(keys=\[z#\d+, x#", capsys.readouterr().out)
    publish(pyramid, str(tmp_path))
    features = json.loads((tmp_path / "tiles/9/259/176.json").read_bytes())["features"]
    assert sorted(
        n for feature in features for n in feature["properties"]["n"]
    ) == list(range(36 * 8760))
    reloaded_df = read_features(spark, tileset, str(tmp_path), {"n": "array<bigint>"})
    assert [row.n for row in reloaded_df.collect()] == [
        feature["properties"]["n"] for feature in features
    ]
    assert (
        read_tile_tree(spark, str(tmp_path / "tiles"), smaller_collections).count() > 1
    )


def test_row_without_position_is_quarantined(spark, grid, tmp_path):
    input_df = grid.limit(1).union(
        create_local_df(
            spark, [(None, 0, square_wkt(0, 0), 3035, 1.0, 1.0, 1)], grid.schema
        )
    )
    export_grid(
        input_df, replace(TREE_TILESET, schedule=Schedule([(14, 1)])), str(tmp_path)
    )
    assert len(list(tmp_path.glob("tiles/14/*/*"))) == 1
    assert [
        row.reason
        for row in StoredTable(spark, str(tmp_path / "quarantine")).read().collect()
    ] == ["no_position"]


def test_geojson_metadata_fields_match_feature_properties(runs):
    run = runs(exports.grid_to_geojson_tile_table)
    (layer,) = json.loads(dict(run.table("metadata").collect())["json"])[
        "vector_layers"
    ]
    feature = json.loads(gzip.decompress(run.table("tiles").first().tile_data))[
        "features"
    ][0]
    assert set(layer["fields"]) == set(feature["properties"])


@pytest.mark.parametrize("storage", ["table", "tree"])
def test_rerun_completes_export_after_metadata_write_failure(
    spark, grid, tmp_path, monkeypatch, storage
):
    tileset = replace(TREE_TILESET, storage=storage)
    retried_dir = tmp_path / "broken"
    baseline_dir = tmp_path / "unbroken"
    original_write = Folder.write

    def fail_on_metadata_write(folder, name, content):
        if name == "metadata.json" or folder._root.endswith("/metadata"):
            raise OSError("machine lost")
        original_write(folder, name, content)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="machine lost"):
        patch.setattr(Folder, "write", fail_on_metadata_write)
        export_grid(grid, tileset, str(retried_dir))
    if storage == "tree":
        with pytest.raises(FileExistsError, match="other cells"):
            export_grid(grid.limit(1), tileset, str(retried_dir))
    for output_dir in (retried_dir, baseline_dir):
        export_grid(grid.coalesce(1), tileset, str(output_dir))
    assert published(spark, retried_dir, storage) == published(
        spark, baseline_dir, storage
    )


@pytest.mark.parametrize(
    ("export", "storage", "writes"),
    [
        (export_grid, "table", 4),
        (export_grid, "tree", 3),
        (partial(resumable.export_in_slices, slices=2), "tree", 5),
    ],
)
def test_export_recovers_from_failure_before_each_write(
    spark, grid, tmp_path, export, storage, writes
):
    tileset = replace(TREE_TILESET, storage=storage)
    retried_dir = tmp_path / "broken"
    baseline_dir = tmp_path / "unbroken"
    assert (
        fail_every_write_once(
            lambda: export(grid.coalesce(1), tileset, str(retried_dir)), retried_dir
        )
        == writes
    )
    export_grid(grid.coalesce(1), tileset, str(baseline_dir))
    assert published(spark, retried_dir, storage) == published(
        spark, baseline_dir, storage
    )


@pytest.mark.parametrize("tile_format", ["json", "pbf"])
def test_resumed_tree_export_matches_uninterrupted_export(grid, tmp_path, tile_format):
    tileset = replace(TREE_TILESET, tile_format=tile_format)
    output_dir = tmp_path / "resumed"

    def get_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in (output_dir / "tiles").rglob("*.*")
        }

    assert not resumable.export_in_slices(
        grid, tileset, str(output_dir), slices=3, stop_after=2
    )
    partial_mtimes = get_mtimes()
    assert partial_mtimes and not (output_dir / "tiles/metadata.json").exists()
    for overrides in (
        {"measures": sum_measures("rev")},
        {"measures": {"pop": "max"}},
        {"quantiles": 3},
    ):
        with pytest.raises(ValueError, match="other settings"):
            resumable.export_in_slices(
                grid, replace(tileset, **overrides), str(output_dir)
            )
    assert resumable.export_in_slices(grid.limit(0), tileset, str(output_dir))
    final_mtimes = get_mtimes()
    assert resumable.export_in_slices(grid, tileset, str(output_dir))
    assert (
        partial_mtimes.items() < final_mtimes.items() and get_mtimes() == final_mtimes
    )

    export_grid(grid, tileset, str(tmp_path / "unbroken"))
    assert read_files_under(output_dir / "tiles") == read_files_under(
        tmp_path / "unbroken/tiles"
    )


def test_srid_determines_grid_location(spark, runs, tmp_path):
    rows = runs(exports.any_projection_tileset).rows
    min_zoom = min(row.zoom_level for row in rows)
    assert_same_rows(
        rows,
        [
            (3035, *row)
            for row in runs.sql(exports_sql.GRID_TO_MVT_TILE_TABLE)
            if row[0] >= min_zoom
        ],
    )
    assert sum(row.zoom_level == min_zoom for row in rows) <= 4

    french_cells = [
        (0, j, square_wkt(0, j, 10, 699_995, 6_600_005), 2154, 4.0, 9.0, None)
        for j in (-40_000, 0)
    ]
    create_local_df(spark, french_cells, SCHEMAS["grid_cells"]).write.parquet(
        str(tmp_path / "grid_cells.parquet")
    )
    tiles_df = exports.any_projection_tileset(spark, str(tmp_path))
    assert {row.zoom_level for row in tiles_df.collect()} == set(range(6, 17))
    assert max(tiles_df.filter("zoom_level = 10").collect()) == (
        2154,
        10,
        520,
        1023 - 362,
        1,
        4,
        9,
    )


def test_exports_one_tileset_per_registered_srid(spark, runs):
    run = runs(exports.regional_tilesets)
    known_srids = {srid for (srid,) in runs.sql("SELECT srid FROM coordinate_systems")}
    rows = runs(grids.binary_grid_load).rows
    assert {row.srid for row in run.rows} == known_srids
    assert run.table("quarantine").count() == sum(
        row.srid not in known_srids for row in rows
    )
    for srid in known_srids:
        max_zoom = max(row.zoom_level for row in run.rows if row.srid == srid)
        features_df = read_features(
            spark,
            Tileset(TREE_TILESET.schedule),
            str(run.output / str(srid)),
            {"id": "string"},
        )
        stored_ids = {
            row.id
            for row in features_df.filter(F.col("zoom_level") == max_zoom).collect()
        }
        assert stored_ids == {
            f"{max_zoom}_{row.i}_{row.j}" for row in rows if row.srid == srid
        }


def test_runs_valid_stored_configs_and_rejects_invalid_ones(runs):
    run = runs(exports.configured_exports)
    expected = []
    for name, config_json in runs.sql("FROM job_configs"):
        if name in (
            "overview",
            "workplaces",
            "footprint",
            "street_level",
            "levels_only",
        ):
            schedule = json.loads(config_json)["scale_operations"]
            cells_sql = sql.homes(sql.pyramid(sql.VALID_GRID, schedule))
            (counts,) = runs.sql(
                f"SELECT count(*), count(DISTINCT (z, x, y)) FROM ({cells_sql})"
            )
            expected.append((name, True, len(schedule), *counts))
        else:
            expected.append((name, False, None, None, None))
    assert_same_rows(run.rows, expected)
    assert all(
        row.accepted == (row.reason is None) for row in run.table("report").collect()
    )
    exported_names = {path.name for path in (run.output / "exports").iterdir()}
    assert exported_names == {"overview", "workplaces", "footprint", "street_level"}
    metadata = dict(run.table("exports/street_level/metadata").collect())
    assert (metadata["name"], metadata["version"], metadata["attribution"]) == (
        "îlots",
        "1.4",
        "© Atlas d'Ormivrèle",
    )
    assert run.table("exports/workplaces/statistics").count() == 6
    assert (
        json.loads(
            (run.output / "exports/footprint/footprint/metadata.json").read_text()
        )["ranges"]
        == {}
    )


def test_command_line(spark, grid, tmp_path, capsys):
    grid.write.parquet(str(tmp_path / "cells"))
    (tmp_path / "job.json").write_text(
        config_text(output={"storage": "files", "format": "json", "directory": "map"})
    )
    arguments = [
        str(tmp_path / "job.json"),
        str(tmp_path / "out"),
        "--table",
        f"cells={tmp_path / 'cells'}",
    ]
    main(arguments)
    assert (
        f"{len(read_files_under(tmp_path / 'out/map')) - 1} tiles"
        in capsys.readouterr().out
    )
    with pytest.raises(SystemExit, match="1"):
        main(arguments)
