"""Check WKB parsing, cell coverage and dissolved outlines against pure-Python reference implementations."""

import math
import random
import re
import struct
from collections import Counter, defaultdict
from itertools import batched, pairwise, product

from pyspark.sql import functions as F

from quadrille.grid import GridSpec
from quadrille.jobs import census_loading_sql, census_maps, grids
from quadrille.jobs import inputs_sql as sql
from quadrille.operators.geometry import corner_columns
from quadrille.operators.neighbours import connected_areas
from quadrille.operators.outlines import dissolve
from quadrille.operators.resampling import compute_shape_overlaps
from quadrille.operators.tiling import tile_bounds, tile_corners
from quadrille.sources.shapes import parse_polygons
from quadrille.workspace import create_local_df
from tests.support import assert_same_rows


def read_wkb(data):
    data = bytes.fromhex(data.decode()) if data[:1] == b"0" else data
    byte_order, offset = "><"[data[0]], 1

    def unpack_next(fmt):
        nonlocal offset
        offset += struct.calcsize(byte_order + fmt)
        return struct.unpack_from(
            byte_order + fmt, data, offset - struct.calcsize(byte_order + fmt)
        )

    srid = {3: lambda: None, 0x20000003: lambda: unpack_next("i")[0]}[
        unpack_next("I")[0]
    ]()
    rings = [
        list(batched(unpack_next(f"{2 * unpack_next('I')[0]}d"), 2))
        for _ in range(unpack_next("I")[0])
    ]
    assert (
        rings
        and offset == len(data)
        and all(len(ring) >= 4 and ring[0] == ring[-1] for ring in rings)
    )
    assert all(math.isfinite(x + y) for ring in rings for x, y in ring)
    return srid, sum(rings, [])


def reference_validate_cell(i, j, wkb, srid):
    if i is None or j is None:
        return "no_position"
    try:
        embedded_srid, points = read_wkb(wkb)
    except Exception:
        return "not_polygon"
    xs, ys = zip(*points)
    if len(points) != 5:
        return "not_five_points"
    if points[0] != (min(xs), max(ys)):
        return "not_north_west_first"
    if max(xs) - min(xs) != max(ys) - min(ys):
        return "not_square"
    return (
        "ok",
        embedded_srid if embedded_srid is not None else srid or 0,
        *points[0],
        max(xs) - min(xs),
    )


def test_binary_grid_load_validates_rows_and_quarantines_invalid_ones(spark, runs):
    run, expected = runs(grids.binary_grid_load), []
    for cell_id, i, j, geom, srid, pop, rev in runs.sql("FROM regional_cells"):
        verdict = reference_validate_cell(i, j, geom, srid)
        expected.append(
            (
                cell_id,
                i,
                j,
                pop,
                rev,
                *((verdict, *[None] * 4) if isinstance(verdict, str) else verdict),
            )
        )
    assert sorted(map(tuple, run.rows)) == sorted(expected)
    rejected = [(row[0], row[5]) for row in expected if row[5] != "ok"]
    assert_same_rows(
        run.table("quarantine").select("cell_id", "reason").collect(), rejected
    )
    assert spark.read.parquet(str(run.output / "grid")).count() == len(expected) - len(
        rejected
    )


def signed_area(ring):
    (x0, y0), closed = ring[0] if ring else (0, 0), [*ring, *ring[:1]]
    return (
        sum(
            (a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0)
            for a, b in pairwise(closed)
        )
        / 2
    )


def clipped_ring_area(ring, west, south, cell_size):
    for axis, bound, sign in (
        (0, west, 1),
        (0, west + cell_size, -1),
        (1, south, 1),
        (1, south + cell_size, -1),
    ):
        clipped = []
        for a, b in pairwise([*ring, *ring[:1]]):
            da, db = sign * (a[axis] - bound), sign * (b[axis] - bound)
            clipped += [a] * (da >= 0)
            if (da >= 0) != (db >= 0):
                clipped.append(
                    tuple(p + (q - p) * da / (da - db) for p, q in zip(a, b))
                )
        ring = clipped
    return abs(signed_area(ring))


def parse_wkt_rings(wkt):
    return [
        [tuple(map(float, p.split())) for p in ring.split(",")]
        for ring in re.findall(r"\(([^()]+)\)", wkt)
    ]


def reference_cell_coverage(wkt, size):
    coverage = Counter()
    for polygon in re.findall(r"\((?:\s*\([^()]+\)\s*,?)+\)", wkt):
        for ring_index, ring in enumerate(parse_wkt_rings(polygon)):
            columns, rows = (
                range(int(min(axis) // size), int(max(axis) // size) + 1)
                for axis in zip(*ring)
            )
            for row, j in product(rows, columns):
                coverage[row + 1, j] += clipped_ring_area(
                    ring, size * j, size * row, size
                ) * (-1 if ring_index else 1)
    return {cell: area for cell, area in coverage.items() if area >= 0.001}


def test_computes_overlaps_for_large_shapes_with_holes(spark):
    wkt = (
        "MULTIPOLYGON (( (-95 -70,120 -33,80 140,10 35,-60 100,-95 -70), (-40 -30,45 -10,-30 30,-40 -30)),"
        "((300 0,300 40,330 40,330 0,300 0),(310 10,310 20,320 20,320 10,310 10)))"
    )
    shapes_df = parse_polygons(
        create_local_df(spark, [(1, wkt)], "fid int, geom string"), 3035
    )
    overlaps = compute_shape_overlaps(
        shapes_df, GridSpec(0, 0, 10, 3035), ["fid"], 0.001
    ).collect()
    assert_same_rows(
        overlaps,
        [(1, *cell, area) for cell, area in reference_cell_coverage(wkt, 10).items()],
    )


def test_population_is_allocated_by_overlap_area(runs):
    shapes = runs.sql(
        f"SELECT fid, id, geom, kind FROM ({sql.shapes('FROM island_shapes')})"
    )
    coverages = [
        (key, reference_cell_coverage(wkt, 50)) for _, key, wkt, kind in shapes if kind
    ]
    pop_by_id = dict(
        runs.sql(
            "SELECT id, sum(ind_c) FROM island_cells WHERE id NOT NULL GROUP BY id"
        )
    )
    area_by_id = Counter()
    for key, coverage in coverages:
        area_by_id[key] += sum(coverage.values())
    cells = defaultdict(lambda: ([], []))
    for key, coverage in coverages:
        for cell, area in coverage.items():
            cells[cell][0].append(area)
            cells[cell][1].extend(
                []
                if pop_by_id.get(key) is None
                else [pop_by_id[key] * area / area_by_id[key]]
            )
    expected = [
        (*cell, len(areas), sum(areas), sum(pops) if pops else None)
        for cell, (areas, pops) in cells.items()
    ]
    run = runs(census_maps.shapes_to_grid)
    assert_same_rows(run.rows, expected, noise=1e-5)
    assert_same_rows(
        run.table("quarantine").select("fid").collect(),
        [row[:1] for row in shapes if not row[-1]],
    )


def find_connected_cells(start, cells):
    visited, frontier = {start}, [start]
    for i, j in frontier:
        frontier += (
            neighbours := {(i + 1, j), (i - 1, j), (i, j + 1), (i, j - 1)}
            & cells - visited
        )
        visited |= neighbours
    return visited


def iter_connected_components(cells):
    while cells:
        yield (component := find_connected_cells(min(cells), cells))
        cells = cells - component


def assert_outline(row, component, cell_size):
    """Assert that the rings are in canonical form and trace exactly the component's boundary, interior on the left."""
    boundary = set()
    for i, j in component:
        boundary |= set(
            pairwise([(j, i), (j, i - 1), (j + 1, i - 1), (j + 1, i), (j, i)])
        )
    boundary = {(a, b) for a, b in boundary if (b, a) not in boundary}
    rings = [
        [(int(x / cell_size), int(y / cell_size)) for x, y in ring]
        for ring in parse_wkt_rings(row.geom)
    ]
    edges = []
    for ring in rings:
        assert len(set(ring)) == len(ring) - 1 and ring[0] == ring[-1] == min(
            ring, key=lambda p: (-p[1], p[0])
        )
        assert all(
            (a[0] == b[0]) != (b[0] == c[0])
            for a, b, c in zip(ring, ring[1:], ring[2:])
        )
        for (x, y), (to_x, to_y) in pairwise(ring):
            steps = abs(to_x - x) + abs(to_y - y)
            edges += pairwise(
                (x + (to_x - x) * n // steps, y + (to_y - y) * n // steps)
                for n in range(steps + 1)
            )
    assert sorted(edges) == sorted(boundary) and row.perimeter == cell_size * len(edges)
    assert (
        rings == sorted(rings, key=lambda ring: (-ring[0][1], ring[0][0]))
        and signed_area(rings[0]) > 0
    )
    padded_bbox = set(
        product(*(range(min(axis) - 1, max(axis) + 2) for axis in zip(*component)))
    )
    assert (
        row.holes
        == len(rings) - 1
        == len(list(iter_connected_components(padded_bbox - component))) - 1
    )


def test_random_patterns_dissolve_into_valid_polygons(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    rng = random.Random(3)
    cells = {cell for cell in product(range(-15, 15), repeat=2) if rng.random() < 0.65}
    cells_df = create_local_df(
        spark, [(*cell, 1.0) for cell in cells], "i long, j long, pop double"
    )
    labelled_df = connected_areas(cells_df, "pop", side=8, by_corners=False)
    rows = sorted(
        dissolve(
            labelled_df, GridSpec(0, 0, 1, 3035), ["cluster_i", "cluster_j"]
        ).collect()
    )
    assert sum(row.holes for row in rows) > 10
    for row, component in zip(rows, iter_connected_components(cells), strict=True):
        assert_outline(row, component, 1)


def test_settlement_outlines_match_connected_components(runs):
    dense_cells = {
        (row.i, row.j): row for row in runs(census_maps.settlement_clusters).rows
    }
    rows = sorted(runs(census_maps.settlement_outlines).rows, key=lambda row: row[2:4])
    for row, component in zip(
        rows, iter_connected_components(set(dense_cells)), strict=True
    ):
        first = dense_cells[min(component)]
        assert row[:6] == (
            first.cluster_i,
            first.cluster_j,
            *min(component),
            len(component),
            sum(dense_cells[c].pop for c in component),
        )
        assert re.fullmatch(r"POLYGON\([-0-9 ,()]+\)", row.geom)
        assert_outline(row, component, 200)


def test_mixed_srid_query_tiles_both_census_grids(runs):
    run = runs(census_maps.sql_mixed_srid_tiles)
    expected = []
    queries_by_grid = {
        sql.MAINLAND: (
            census_loading_sql.MAINLAND_CENSUS_PREPARE,
            "200 * j + 100",
            "200 * i - 100",
        ),
        sql.ISLAND: (
            census_loading_sql.ISLAND_CENSUS_PREPARE,
            "(xmin + xmax) / 2",
            "(ymin + ymax) / 2",
        ),
    }
    for grid, (query, x, y) in queries_by_grid.items():
        tiled_query = sql.add_tile_coords(
            sql.add_reprojected_coords(
                f"SELECT *, unnest(range(11, 15)) AS z FROM ({query})", x, y, grid
            )
        )
        expected += runs.sql(
            f"SELECT srid, z, x, y, count(*), sum(pop) FROM ({tiled_query}) GROUP BY ALL"
        )
        grid_rows = [row for row in run.rows if row.srid == grid.srid]
        tiles_df = create_local_df(
            runs.spark, [row[1:4] for row in grid_rows], "z int, x long, y long"
        )
        bounds = [
            bound_fn(*corner_columns(axis))
            for bound_fn in (F.least, F.greatest)
            for axis in "xy"
        ]
        bboxes_df = tile_corners(tile_bounds(tiles_df), grid.srid).select(
            "z", "x", "y", *bounds
        )
        assert_same_rows(
            [(*row[1:4], *row[6:]) for row in grid_rows], bboxes_df.collect()
        )
    assert_same_rows([row[:6] for row in run.rows], expected)
