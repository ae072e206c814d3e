import json
import math
from collections import defaultdict
from decimal import Decimal
from itertools import product

import numpy as np
import pytest

from quadrille.functions.tiles import HALF_WORLD_METRES
from quadrille.grid import GridSpec, Schedule
from quadrille.jobs import inputs_sql as sql
from quadrille.jobs import tiling
from quadrille.jobs.inputs import FINE_GRID
from quadrille.jobs.legends_sql import FINE_LEVELS
from quadrille.operators import mvt
from quadrille.operators.clipping import clip_to_tile
from quadrille.operators.geojson import (
    feature_collections,
    geojson_tiles,
    polygon_features,
)
from quadrille.operators.mvt import mvt_tiles
from quadrille.operators.pyramid import as_zoom_level
from quadrille.operators.statistics import (
    approx_distinct_per_tile,
    approx_export_size,
    fit_schedule,
)
from quadrille.operators.tiling import assign_tiles, tile_pixels, touched_tiles
from quadrille.workspace import create_local_df
from tests import vector_tile_reader
from tests.support import assert_same_rows

BUFFERED_TILE_CORNERS = np.array(
    [(-256, -256), (4352, -256), (4352, 4352), (-256, 4352)], float
)


def level(spark, positions, zoom, spec=FINE_GRID):
    return as_zoom_level(
        create_local_df(spark, positions, "i long, j long"), spec, zoom
    )


def cross(a, b):
    return a[..., 0] * b[..., 1] - a[..., 1] * b[..., 0]


def edges(polygon):
    return list(zip(polygon, np.roll(polygon, -1, axis=0)))


def exact_intersection(quadrilateral):
    """Return the vertices of the overlap with the buffered tile: all edge-line intersections within both shapes."""
    lines = edges(quadrilateral) + edges(BUFFERED_TILE_CORNERS)
    candidates = [
        a + (b - a) * cross(c - a, d - c) / cross(b - a, d - c)
        for (a, b), (c, d) in product(lines, lines)
        if cross(b - a, d - c) > 0
    ]
    inside = np.array(
        [
            p
            for p in candidates
            if all(cross(b - a, p - a) >= -1e-6 * math.dist(a, b) for a, b in lines)
        ]
    )
    offsets = inside - inside.mean(axis=0)
    return inside[np.argsort(np.arctan2(offsets[:, 1], offsets[:, 0]))]


def max_distance_to_outline(points, outline):
    def distance_to_segment(p, a, b):
        t = np.clip(np.dot(p - a, b - a) / max(np.dot(b - a, b - a), 1e-18), 0, 1)
        return math.dist(p, a + t * (b - a))

    return max(
        min(distance_to_segment(p, a, b) for a, b in edges(outline)) for p in points
    )


def assert_clipped(ring, quadrilateral):
    ring, exact = np.array(ring, float), exact_intersection(quadrilateral)
    assert sum(cross(a, b) for a, b in edges(ring)) > 0 and all(
        (a != b).any() for a, b in edges(ring)
    )
    assert (
        max(max_distance_to_outline(ring, exact), max_distance_to_outline(exact, ring))
        <= 1
    )


def expected_pixel_outlines(runs, levels):
    """Return cell corners in clockwise order as pixel coordinates, keyed by (z, x, y, i, j)."""
    rows = runs.sql(
        f"SELECT z, x, y, i, j, xs, ys, xmin, ymax, xmax - xmin FROM ({sql.select_vector_tile_cells(levels)})"
    )
    return {
        tuple(key): np.column_stack([np.array(xs) - west, north - np.array(ys)])[::-1]
        * 4096
        / width
        for *key, xs, ys, west, north, width in rows
    }


def expected_lonlat_rings(runs):
    query = f"SELECT z, i, j, list([lon, lat] ORDER BY corner_no) FROM ({sql.explode_corners(FINE_LEVELS)}) GROUP BY ALL"
    return {tuple(cell): [*ring, ring[0]] for *cell, ring in runs.sql(query)}


@pytest.mark.parametrize(
    ("spec", "zoom", "tile", "upward", "downward"),
    [
        (
            FINE_GRID,
            14,
            (8294, 5642),
            (3516, 309),
            [(3516, 3786), (3643, 3773), (3656, 3899), (3529, 3913)],
        ),
        (
            GridSpec(338000, 7690000, 200, 32740),
            11,
            (1339, 1145),
            (1666, 1953),
            [(1666, 2143), (1711, 2143), (1710, 2188), (1666, 2188)],
        ),
    ],
)
def test_known_cell_maps_to_expected_tile_and_pixels(
    spark, spec, zoom, tile, upward, downward
):
    cell = level(spark, [(0, 0)], zoom, spec)
    assert tile_pixels(cell, spec).filter("corner = 'NW'").select(
        "x", "y", "px", "py"
    ).first() == (*tile, *upward)
    assert clip_to_tile(touched_tiles(cell, spec)).first().ring == [
        *downward,
        downward[0],
    ]


def test_cell_larger_than_tile_is_clipped_in_every_tile(spark):
    spec = GridSpec(2600000, 1900000, 6000, 3035)
    rows = clip_to_tile(
        touched_tiles(level(spark, [(0, 0)], 14, spec), spec, even_if_vacant=True)
    ).collect()
    assert len(rows) < len({row.x for row in rows}) * len(
        {row.y for row in rows}
    ), "box corners must be left out"
    assert sum(row.is_home for row in rows) == 1 and any(
        set(row.ring) == set(map(tuple, BUFFERED_TILE_CORNERS)) for row in rows
    )
    for row in rows:
        lon, lat = (
            np.radians([row[f"{c}_{axis}"] for c in ("nw", "ne", "se", "sw")])
            for axis in ("lon", "lat")
        )
        world_coords = (
            np.column_stack([lon, -np.arcsinh(np.tan(lat))])
            * 6378137
            / (2 * HALF_WORLD_METRES)
            + 0.5
        )
        assert_clipped(row.ring[:-1], (world_coords * 2**14 - (row.x, row.y)) * 4096)


def test_very_wide_cells_skip_only_tiles_without_home_cells(spark):
    spec = GridSpec(2600000, 1900000, 5000, 3035)
    cells = level(spark, list(product(range(3), repeat=2)), 18, spec)
    all_pairs = touched_tiles(cells, spec, even_if_vacant=True).collect()
    home_tiles = {(row.x, row.y) for row in all_pairs if row.is_home}
    assert_same_rows(
        touched_tiles(cells, spec).collect(),
        [row for row in all_pairs if (row.x, row.y) in home_tiles],
    )


def test_subpixel_cell_is_rendered_as_one_pixel(spark):
    (row,) = clip_to_tile(touched_tiles(level(spark, [(0, 0)], 2), FINE_GRID)).collect()
    x, y = 8294 % 4096, 5642 % 4096
    assert row.ring == [(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y)]


def test_null_position_has_no_tile(spark):
    assert assign_tiles(level(spark, [(None, 0)], 14), FINE_GRID).select(
        "x", "y"
    ).first() == (None, None)


def test_touching_tiles_are_included_and_clamped_to_world_bounds(spark):
    spec = GridSpec(0, 0, 1, 4326)
    touched = (
        touched_tiles(level(spark, [(0, 0)], 3, spec), spec)
        .select("x", "y", "is_home")
        .collect()
    )
    assert_same_rows(
        touched, [(3, 3, False), (3, 4, False), (4, 3, False), (4, 4, True)]
    )
    assert assign_tiles(level(spark, [(89, 179)], 3, spec), spec).select(
        "x", "y"
    ).first() == (7, 0)
    assert touched_tiles(level(spark, [(90, 179)], 3, spec), spec).select(
        "x", "y"
    ).collect() == [(7, 0)]


def test_cell_outside_projection_raises(spark):
    spec = GridSpec(90_000_000, 0, 50, 3035)
    with pytest.raises(Exception, match="leaves its projection"):
        touched_tiles(level(spark, [(0, 0)], 10, spec), spec).collect()


def test_clipped_rings_match_exact_intersections(runs):
    expected = expected_pixel_outlines(runs, sql.pyramid(sql.GRID_CELLS, [(16, 1)]))
    rows = runs(tiling.clipped_tile_geometry).rows
    assert sorted((16, *row[:4]) for row in rows) == sorted(expected)
    for row in rows:
        assert row.ring[0] == row.ring[-1]
        assert_clipped(row.ring[:-1], expected[16, *row[:4]])


def test_vector_tiles_decode_with_reference_decoder(runs):
    outlines = expected_pixel_outlines(runs, FINE_LEVELS)
    rings = expected_lonlat_rings(runs)
    decoded = []
    for row in runs(tiling.mvt_tiles).rows:
        (layer,) = vector_tile_reader.layers(row.tile)
        assert (layer.name, layer.version, layer.extent, len(layer.features)) == (
            "grid",
            2,
            4096,
            row.features,
        )
        assert len({value.SerializeToString() for value in layer.values}) == len(
            layer.values
        )
        for properties, ring in vector_tile_reader.features(layer):
            z, i, j = map(int, properties["id"].split("_"))
            assert_clipped(ring, outlines[row.z, row.x, row.y, i, j])
            assert np.allclose(
                json.loads(properties["geojson"])["coordinates"],
                [rings[z, i, j]],
                0,
                1e-9,
            )
            decoded.append(
                (z, i, j, *map(properties.get, ("x", "y", "area", "pop", "jobs")))
            )
    expected = f"SELECT z, i, j, x, y, cell_size * cell_size, pop, jobs FROM ({sql.select_vector_tile_cells(FINE_LEVELS)})"
    assert_same_rows(decoded, runs.sql(expected))


def test_all_property_types_round_trip(spark):
    rows = [
        (0, 0, -(2**63), Decimal("1.25"), "é", True, [1, None], None),
        (0, 1, 2**63 - 1, None, "", False, [], None),
    ]
    schema = "i long, j long, n long, d decimal(5,2), s string, b boolean, v array<int>, e double"
    tiles = mvt_tiles(
        as_zoom_level(create_local_df(spark, rows, schema), FINE_GRID, 14),
        FINE_GRID,
        list("ndsbve"),
        "îlots",
    )
    (layer,) = vector_tile_reader.layers(tiles.first().tile)
    decoded = [
        [props.get(name) for name in "ndsbve"]
        for props, _ in vector_tile_reader.features(layer)
    ]
    assert layer.name == "îlots"
    assert decoded == [
        [-(2**63), 1.25, "é", True, "[1,null]", None],
        [2**63 - 1, None, "", False, "[]", None],
    ]


def test_all_null_property_is_omitted(spark):
    cells = level(spark, [(0, 0)], 14).selectExpr("*", "boolean(NULL) AS flag")
    (layer,) = vector_tile_reader.layers(
        mvt_tiles(cells, FINE_GRID, ["flag"], "grid").first().tile
    )
    assert [set(props) for props, _ in vector_tile_reader.features(layer)] == [
        {"x", "y", "area", "id", "geojson"}
    ]


@pytest.mark.parametrize(
    "encode", [geojson_tiles, lambda *args: mvt_tiles(*args, layer="grid")]
)
def test_tile_bytes_do_not_depend_on_batches_or_partitions(spark, configure, encode):
    cells = level(spark, list(product(range(-20, 20), range(0, 60, 2))), 15).selectExpr(
        "*", "(i * j) % 5 AS v"
    )
    expected = sorted(encode(cells, FINE_GRID, ["v"]).collect())
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.execution.arrow.useLargeVarTypes": "true",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert sorted(encode(cells.repartition(5), FINE_GRID, ["v"]).collect()) == expected


def test_chunked_encoding_preserves_features_of_oversized_vector_tile(
    spark, configure, monkeypatch
):
    cells = level(spark, list(product(range(-20, 20), range(30))), 13).selectExpr(
        "*", "(i * j) % 5 AS v"
    )

    def encode_tiles():
        return sorted(mvt_tiles(cells, FINE_GRID, ["v"], "grid").collect())

    def decode_tiles(rows):
        return [
            (
                *row[:4],
                *vector_tile_reader.features(*vector_tile_reader.layers(row.tile)),
            )
            for row in rows
        ]

    unchunked = encode_tiles()
    monkeypatch.setattr(mvt, "CHUNK_BYTES", 10_000)
    chunked = encode_tiles()
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "33"})
    assert (
        chunked != unchunked
        and decode_tiles(chunked) == decode_tiles(unchunked)
        and encode_tiles() == chunked
    )


def test_streamed_feature_collections_match_aggregated_tiles(spark, configure):
    cells = level(spark, list(product(range(-20, 20), range(0, 60, 2))), 15).selectExpr(
        "*", "(i * j) % 5 AS v"
    )
    expected = [
        (*row[:4], row.tile.encode())
        for row in geojson_tiles(cells, FINE_GRID, ["v"]).collect()
    ]
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    streamed = feature_collections(
        polygon_features(assign_tiles(cells, FINE_GRID), FINE_GRID, ["v"])
    )
    assert_same_rows(streamed.whole().collect(), expected)


def home_cells(runs):
    cells_by_tile = defaultdict(list)
    query = f"SELECT z, x, y, i, j, cell_size, lon, lat, pop, rev, jobs FROM ({sql.homes(FINE_LEVELS)}) ORDER BY i, j"
    for z, x, y, *cell in runs.sql(query):
        cells_by_tile[z, x, y].append(cell)
    return cells_by_tile


def test_geojson_tiles_contain_each_cell_once(runs):
    expected = home_cells(runs)
    rings = expected_lonlat_rings(runs)
    rows = runs(tiling.geojson_tiles).rows
    assert {row[:3]: row.features for row in rows} == {
        tile: len(cells) for tile, cells in expected.items()
    }
    for row in rows:
        collection = json.loads(row.tile)
        assert collection["type"] == "FeatureCollection"
        for feature, (i, j, size, _, _, pop, rev, _) in zip(
            collection["features"], expected[row[:3]], strict=True
        ):
            area = pytest.approx(size * size, rel=1e-6)
            assert feature["properties"] == {
                "area": area,
                "area_projected": size * size,
                "pop": pop,
                "rev": rev,
            }
            (ring,) = feature["geometry"]["coordinates"]
            assert np.allclose(ring, rings[row.z, i, j], 0, 1e-9)
            assert all(round(value, 9) == value for point in ring for value in point)


def test_point_tiles_contain_cell_centres(runs):
    expected = home_cells(runs)
    rows = runs(tiling.point_tiles).rows
    totals_query = f"SELECT z, x, y, count(*), sum(pop) FROM ({sql.homes(FINE_LEVELS)}) GROUP BY ALL"
    assert_same_rows([row[:5] for row in rows], runs.sql(totals_query))
    for row in rows:
        features = json.loads(row.tile)["features"]
        for feature, (*_, lon, lat, pop, _, jobs) in zip(
            features, expected[row[:3]], strict=True
        ):
            assert feature["geometry"] == {
                "type": "Point",
                "coordinates": pytest.approx([lon, lat], abs=1e-9),
            }
            assert feature["properties"] == {"pop": pop, "jobs": jobs}


def test_export_size_estimate_is_within_tolerance(runs):
    exact = f"SELECT z, cell_size, count(*), count(DISTINCT (x, y)) FROM ({sql.homes(FINE_LEVELS)}) GROUP BY ALL"
    for estimate, counts in zip(
        sorted(runs(tiling.approx_export_size).rows),
        sorted(runs.sql(exact)),
        strict=True,
    ):
        assert estimate[:2] == counts[:2] and estimate[2:] == pytest.approx(
            counts[2:], rel=0.03
        )


def test_sketches_are_accurate_at_high_cardinality(spark):
    cells = spark.range(2_000_000).selectExpr(
        "id div 2000 AS i", "id % 1000 AS j", "id AS meter"
    )
    assert approx_export_size(
        cells, FINE_GRID, Schedule([(14, 1)])
    ).first().cells == pytest.approx(1e6, rel=0.03)
    assert approx_distinct_per_tile(
        cells, FINE_GRID, 1, 1, "meter"
    ).first().estimate == pytest.approx(2e6, rel=0.03)


def test_fitted_schedule_satisfies_smallest_limit(spark):
    cells = create_local_df(
        spark, list(product(range(-30, 30), repeat=2)), "i long, j long"
    )
    fitted = fit_schedule(cells, FINE_GRID, 14, 11, limit=4).collect()
    assert [row.z for row in fitted] == [14, 13, 12, 11] and all(
        row.max_load <= 4 for row in fitted
    )
