from collections import Counter, defaultdict
from functools import partial
from itertools import product

import numpy as np
import pytest

from quadrille.functions.crs import BUILT_IN, projection
from quadrille.grid import GridSpec
from quadrille.jobs import grids
from quadrille.operators.geometry import cell_centres
from quadrille.operators.pyramid import coarsen, sum_measures
from quadrille.operators.resampling import smooth, resample_by_area
from quadrille.plans.mosaic import harmonise_grids
from quadrille.sources.register import read_register
from quadrille.sources.tables import SCHEMAS, read_table
from quadrille.workspace import run_concurrently, create_local_df
from tests.support import assert_same_rows

CELL_SCHEMA = "i long, j long, pop double"


def test_shifted_grid_splits_cells_by_overlap_fraction(spark):
    source = GridSpec(0, 0, 1, 4326)
    target = GridSpec(0.25, -0.5, 1, 4326)
    resampled = resample_by_area(
        create_local_df(spark, [(0, 0, 80.0), (5, 5, None)], CELL_SCHEMA),
        source,
        target,
        ["pop"],
    )
    weights = [(1, -1, 0.125), (1, 0, 0.375), (0, -1, 0.125), (0, 0, 0.375)]
    expected = [(i, j, weight, 80 * weight) for i, j, weight in weights] + [
        (i + 5, j + 5, w, None) for i, j, w in weights
    ]
    assert_same_rows(resampled.collect(), expected)


def test_resampling_to_same_grid_preserves_cells(spark):
    spec = GridSpec(0, 0, 1, 4326)
    rows = [(0, 0, 3.0), (-4, 7, 5.0)]
    resampled = resample_by_area(
        create_local_df(spark, rows, CELL_SCHEMA), spec, spec, ["pop"]
    )
    assert_same_rows(resampled.drop("coverage").collect(), rows)


def test_rotated_grid_weights_match_dense_point_sampling(spark):
    source = GridSpec(3_300_000, 2_800_000, 300, 3035)
    target = GridSpec(0, 0, 130, 2154)
    points_per_side = 300
    lattice = create_local_df(
        spark,
        product(range(1 - points_per_side, 1), range(points_per_side)),
        "i long, j long",
    )
    points = cell_centres(
        lattice,
        GridSpec(source.x0, source.y0, source.size / points_per_side, source.srid),
    )
    planar = (
        projection(target.srid)
        .forward()
        .apply(points, {name: name for name in ("lon", "lat", "x", "y")})
    )
    counts = Counter(
        map(tuple, planar.selectExpr("ceil(y / 130)", "floor(x / 130)").collect())
    )

    resampled = resample_by_area(
        create_local_df(spark, [(0, 0, 1.0)], CELL_SCHEMA), source, target, ["pop"]
    ).collect()
    assert set(counts) <= {row[:2] for row in resampled}
    assert [row.pop for row in resampled] == pytest.approx(
        [counts[row[:2]] / points_per_side**2 for row in resampled], abs=2e-4
    )


def test_national_grid_transfer_preserves_totals(runs):
    rows = runs(grids.national_grid_transfer).rows
    totals = [sum(row[name] or 0 for row in rows) for name in ("pop", "rev", "jobs")]
    assert totals == pytest.approx(
        runs.sql("SELECT sum(pop), sum(rev), sum(jobs) FROM grid_cells")[0], rel=1e-9
    )
    assert all(0 < row.coverage < 1 + 1e-9 for row in rows)


@pytest.mark.parametrize(
    ("target", "columns"),
    [
        (grids.WORLD_GRID, (17351, -17352)),
        (GridSpec(-180, 90, 0.25, 4326), (1439, 0)),
        (GridSpec(17_367_530.44516138, 0, 1000, 6933), (-1, 0)),
    ],
)
def test_cell_crossing_antimeridian_is_split_between_two_columns(
    spark, target, columns
):
    cell = create_local_df(spark, [(0, 0, 100.0)], CELL_SCHEMA)
    source = GridSpec(179.997, -16.8, 0.004, 4326)
    column_totals = (
        resample_by_area(cell, source, target, ["pop"]).groupBy("j").sum("pop")
    )
    assert dict(column_totals.collect()) == pytest.approx(
        dict(zip(columns, (75, 25))), abs=1e-4
    )


def test_world_grid_equals_sum_of_individually_resampled_grids(runs):
    run = runs(grids.regional_world_grid)
    source_df = runs(grids.binary_grid_load).result
    registry = read_register(
        read_table(runs.spark, runs.data_dir, "coordinate_systems")
    )

    def resample_grid(grid):
        spec = GridSpec(grid.x0, grid.y0, grid.cell_size, grid.srid).defined_by(
            registry
        )
        cells = coarsen(
            source_df.filter(f"srid = {grid.srid}"), 1, sum_measures("pop", "rev")
        )
        return (
            resample_by_area(cells, spec, grids.WORLD_GRID, ["pop", "rev"])
            .fillna(0)
            .collect()
        )

    expected = defaultdict(float)
    for row in sum(
        run_concurrently(
            runs.spark,
            *(partial(resample_grid, grid) for grid in run.table("grids").collect()),
        ),
        [],
    ):
        expected[row[:2]] += np.array(row[2:])
    assert len(run.rows) == len(expected) > len(registry)
    assert all(
        [value or 0 for value in row[2:]] == pytest.approx(expected[row[:2]], abs=1e-6)
        for row in run.rows
    )
    expected_population = (
        source_df.filter(source_df.srid.isin(*registry)).groupBy().sum("pop").first()[0]
    )
    assert sum(row.pop or 0 for row in run.rows) == pytest.approx(
        expected_population, rel=1e-8
    )


def test_harmonise_grids_handles_empty_input(spark, tmp_path):
    empty_df = create_local_df(spark, [], SCHEMAS["regional_cells"])
    assert (
        harmonise_grids(
            empty_df, BUILT_IN, grids.WORLD_GRID, ["pop"], str(tmp_path)
        ).collect()
        == []
    )


def test_smoothing_applies_binomial_kernel(spark):
    smoothed = smooth(
        create_local_df(spark, [(0, 0, 16.0)], CELL_SCHEMA), ["pop"], radius=1
    ).collect()
    assert_same_rows(
        smoothed,
        [
            (i, j, (2.0 - abs(i)) * (2 - abs(j)))
            for i, j in product((-1, 0, 1), repeat=2)
        ],
    )
