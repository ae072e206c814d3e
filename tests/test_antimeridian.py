import gzip
import json

import numpy as np
import pytest

from quadrille.grid import GridSpec
from quadrille.jobs import exports
from quadrille.jobs import inputs_sql as sql
from quadrille.operators.geojson import geojson_tiles
from quadrille.operators.geometry import grid_extent
from quadrille.operators.statistics import derive_default_schedule
from quadrille.operators.tiling import touched_tiles
from tests import vector_tile_reader
from tests.test_tiles import assert_clipped, level

# Cell (0, 0) spans longitudes 179.75 to 180.75, so its centre wraps around to tile column x = 0.
WGS84_GRID = GridSpec(179.75, 10.5, 1, 4326)


def test_crossing_cell_is_positioned_correctly_on_both_sides_of_antimeridian(runs):
    tile_cells_sql = sql.select_vector_tile_cells(
        sql.pyramid(sql.GRID_CELLS, sql.halving(14, 6)), sql.PACIFIC
    )
    expected_rings = {
        (x % 2**z, y, f"{z}_{i}_{j}"): np.column_stack(
            [np.array(xs) - west, north - np.array(ys)]
        )[::-1]
        * 4096
        / width
        for z, x, y, i, j, xs, ys, west, north, width in runs.sql(
            f"SELECT z, x, y, i, j, xs, ys, xmin, ymax, xmax - xmin FROM ({tile_cells_sql})"
        )
    }
    ids_by_side = {True: set(), False: set()}
    for tile in runs(exports.antimeridian_tileset).table("tiles").collect():
        for properties, ring in vector_tile_reader.features(
            *vector_tile_reader.layers(gzip.decompress(tile.tile_data))
        ):
            lons = np.array(json.loads(properties["geojson"])["coordinates"])[0, :, 0]
            assert np.ptp(lons) < 1
            if np.abs(lons).max() > 180:
                assert_clipped(
                    ring,
                    expected_rings[properties["x"], properties["y"], properties["id"]],
                )
                assert (properties["x"] == 0) == (lons[0] < 0)
                ids_by_side[properties["x"] == 0].add(properties["id"])
    assert len(ids_by_side[True] & ids_by_side[False]) > 5


def test_metadata_bounds_and_center_wrap_across_antimeridian(runs):
    metadata = dict(runs(exports.antimeridian_tileset).table("metadata").collect())
    (lon, _, _), (west, _, east, _) = (
        json.loads(f"[{metadata[name]}]") for name in ("center", "bounds")
    )
    corners_sql = sql.explode_corners(
        "SELECT *, 50e0 AS cell_size FROM grid_cells", sql.PACIFIC
    )
    assert west > 0 > east
    assert (west, lon % 360, east + 360) == pytest.approx(
        runs.sql(f"SELECT min(lon), avg(lon), max(lon) FROM ({corners_sql})")[0],
        abs=1e-7,
    )


@pytest.mark.parametrize(
    ("zoom", "columns"),
    [(0, [(0, True)]), (1, [(0, True), (1, False)]), (5, [(0, True), (31, False)])],
)
def test_crossing_cell_appears_once_per_tile(spark, zoom, columns):
    tiles_df = touched_tiles(level(spark, [(0, 0)], zoom, WGS84_GRID), WGS84_GRID)
    assert sorted(tiles_df.select("x", "is_home").collect()) == columns


def test_geojson_wraps_crossing_cell_to_its_tile_without_splitting(spark):
    tiles = geojson_tiles(
        level(spark, [(0, 0), (0, -9)], 5, WGS84_GRID), WGS84_GRID, []
    ).collect()
    crossing, non_crossing = (
        json.loads(row.tile)["features"][0] for row in sorted(tiles)
    )
    assert [lon for lon, _ in crossing["geometry"]["coordinates"][0]] == [
        -180.25,
        -180.25,
        -179.25,
        -179.25,
        -180.25,
    ]
    assert crossing["properties"] == pytest.approx(non_crossing["properties"])


@pytest.mark.parametrize(
    ("columns", "bounds"),
    [
        ([-3, 2], (176.75, -177.25)),
        ([-182, -178], (-2.25, 2.75)),
        (range(360), (-180, 180)),
    ],
)
def test_bounds_use_shortest_longitude_span(spark, columns, bounds):
    cells = level(spark, [(0, j) for j in columns], 5, WGS84_GRID)
    assert grid_extent(cells, WGS84_GRID).select("west", "east").first() == bounds


def test_default_zoom_schedule_does_not_treat_crossing_grid_as_global(spark):
    cells = level(spark, [(0, -100), (0, 100)], 14).drop("z")
    assert derive_default_schedule(cells, exports.PACIFIC_GRID).minzoom == 11
