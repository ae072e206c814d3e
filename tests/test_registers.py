import json
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadrille.functions.crs import BUILT_IN, Register, utm
from quadrille.functions.families import get_projection_families
from quadrille.grid import GridSpec, Schedule
from quadrille.jobs import exports, grids
from quadrille.operators.pyramid import build_pyramid, sum_measures
from quadrille.operators.reprojection import from_wgs84_by_srid, to_wgs84_by_srid
from quadrille.operators.tiling import touched_tiles
from quadrille.plans.resumable import export_in_slices
from quadrille.sinks.tile_table import xyz_to_tms
from quadrille.sources.register import read_register
from quadrille.sources.tables import SCHEMAS, read_table
from quadrille.workspace import run_concurrently, create_local_df
from tests.support import assert_same_rows, square_wkt
from tests.test_exports import TREE_TILESET
from tests.test_projections import REFERENCE_POINTS

EUROPE_LAEA_PARAMS = {
    "method": "lambert_azimuthal_equal_area",
    "semi_major": 6378137,
    "inverse_flattening": 298.257222101,
}
EUROPE_LAEA_PARAMS |= {
    "lon_0": 10,
    "lat_0": 52,
    "false_easting": 4321000,
    "false_northing": 3210000,
}


@pytest.fixture
def cell(spark):
    return create_local_df(
        spark, [(0, 0, square_wkt(0, 0), 3035, 1.0, 2.0, 3)], SCHEMAS["grid_cells"]
    )


def test_registry_is_immutable():
    definitions = {1: utm(1)}
    registry = Register(definitions)
    definitions[1] = utm(2)
    assert (registry | definitions)[1] == utm(2) and registry[1] == utm(1)
    with pytest.raises(TypeError):
        BUILT_IN[3035] = utm(1)


def test_export_cannot_resume_with_different_crs_definition(cell, tmp_path):
    modified_registry = BUILT_IN | {3035: replace(BUILT_IN[3035], lon0=11)}
    assert not export_in_slices(
        cell, TREE_TILESET, str(tmp_path), stop_after=0, register=modified_registry
    )
    with pytest.raises(ValueError, match="another definition of SRID 3035"):
        export_in_slices(cell, TREE_TILESET, str(tmp_path))


@pytest.mark.parametrize(
    "second", [None, "{", '{"method": "gnomonic"}', '{"method": "geographic"}']
)
def test_rejects_invalid_or_conflicting_registry_rows(spark, second):
    with pytest.raises(ValueError, match="SRID 7 "):
        read_register(
            create_local_df(
                spark,
                [(7, json.dumps(EUROPE_LAEA_PARAMS)), (7, second)],
                SCHEMAS["coordinate_systems"],
            )
        )


def test_mixed_srid_reprojection_matches_reference_points(spark):
    registry = BUILT_IN | {-n: crs for n, (crs, *_) in enumerate(REFERENCE_POINTS)}
    rows = [
        (-n, *map(float, (*planar, *degrees, tolerance)))
        for n, (_, planar, degrees, tolerance) in enumerate(REFERENCE_POINTS)
    ]
    rows += [
        (4326, 1.0, 2.0, 1.0, 2.0, 0.0),
        (1, 1.0, 2.0, 1.0, 2.0, None),
        (None, 1.0, 2.0, 1.0, 2.0, None),
    ]
    points = create_local_df(
        spark,
        rows,
        "srid int, x double, y double, lon double, lat double, metres double",
    )
    wgs84_df = to_wgs84_by_srid(
        points, registry, {"x": "x", "y": "y", "lon": "new_lon", "lat": "new_lat"}
    )
    result_rows = from_wgs84_by_srid(
        wgs84_df, registry, {"lon": "lon", "lat": "lat", "x": "new_x", "y": "new_y"}
    ).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        if row.metres is None:
            assert row[6:] == (None,) * 4
        else:
            assert (row.new_x, row.new_y) == pytest.approx(
                (row.x, row.y), abs=row.metres
            )
            assert (row.new_lon, row.new_lat) == pytest.approx(
                (row.lon, row.lat), abs=row.metres / 70_000
            )


def test_srids_in_same_family_share_one_formula_without_shuffle(spark, capsys):
    registry = Register({n: replace(utm(31), lon0=n / 20 - 50) for n in range(2000)})
    points = spark.range(2000).selectExpr("int(id) AS srid")
    wgs84_df = to_wgs84_by_srid(
        points, registry, {"x": "500000D", "y": "0D", "lon": "lon", "lat": "lat"}
    )
    wgs84_df.explain()
    plan = capsys.readouterr().out
    assert (
        len(get_projection_families(registry.values()))
        == plan.count("ASIN")
        == plan.count("Exchange")
        == 1
    )
    assert all(
        row.lon == pytest.approx(row.srid / 20 - 50) for row in wgs84_df.collect()
    )


def test_mosaic_matches_per_grid_pyramids(runs):
    run, registry = runs(exports.regional_mosaic_tileset), read_table(
        runs.spark, runs.data_dir, "coordinate_systems"
    )
    registry, cells_df, grid_rows = (
        read_register(registry),
        runs(grids.binary_grid_load).result,
        run.table("grids").collect(),
    )
    assert {grid.srid for grid in grid_rows} == set(registry) and len(
        {grid.base_zoom for grid in grid_rows}
    ) > 1

    def collect_tile_stats(grid):
        spec = GridSpec(grid.x0, grid.y0, grid.cell_size, grid.srid).defined_by(
            registry
        )
        factors = [
            (14, 2 ** max(grid.base_zoom - 14, 0)),
            *((z, 1 + (z < grid.base_zoom)) for z in range(13, 1, -1)),
        ]
        levels = build_pyramid(
            cells_df.filter(F.col("srid") == grid.srid),
            spec,
            Schedule(factors),
            sum_measures("pop", "rev"),
        )
        per_tile = touched_tiles(levels, spec).groupBy(
            "z", "x", "y", F.lit(grid.srid).alias("srid")
        )
        return xyz_to_tms(
            per_tile.agg(F.count("*"), F.sum("pop"), F.sum("rev"), F.max("is_home"))
        ).collect()

    tile_stats = sum(
        run_concurrently(
            runs.spark, *(partial(collect_tile_stats, grid) for grid in grid_rows)
        ),
        [],
    )
    occupied_tiles = {row[:3] for row in tile_stats if row[-1]}
    assert_same_rows(
        run.rows, [row[:-1] for row in tile_stats if row[:3] in occupied_tiles]
    )
    assert "unknown_srid" in {row.reason for row in run.table("quarantine").collect()}
    assert (
        "srid"
        in json.loads(dict(run.table("metadata").collect())["json"])["vector_layers"][
            0
        ]["fields"]
    )
