import random
import statistics
from itertools import product

import pytest

from quadrille.jobs import census_maps, grids
from quadrille.jobs.census_maps_sql import CENSUS_POPULATION
from quadrille.operators.disclosure import finest_safe_blocks
from quadrille.operators.neighbours import connected_areas, fill_gaps
from quadrille.workspace import create_local_df
from tests.support import assert_same_rows

CELLS_SCHEMA = "i long, j long, pop double"


def neighbours_of(cell):
    return [
        (cell[0] + di, cell[1] + dj)
        for di, dj in product((-1, 0, 1), repeat=2)
        if di or dj
    ]


def reference_fill_by_layer(rows):
    filled = {(i, j): (value, 0) for i, j, value in rows if value is not None}
    gaps, layer = {(i, j) for i, j, value in rows if value is None}, 1
    while frontier := {
        cell: values
        for cell in gaps
        if (values := [filled[n][0] for n in neighbours_of(cell) if n in filled])
    }:
        filled |= {
            cell: (statistics.fmean(values), layer) for cell, values in frontier.items()
        }
        gaps, layer = gaps - set(frontier), layer + 1
    return [(i, j, *filled.get((i, j), (None, None))) for i, j, _ in rows]


def reference_flood_fill(rows):
    unvisited = {(i, j): value for i, j, value in rows}
    result = []
    while unvisited:
        component = [unvisited.popitem()]
        for cell, _ in component:
            component += [
                (n, unvisited.pop(n)) for n in neighbours_of(cell) if n in unvisited
            ]
        summary = (
            *min(component)[0],
            len(component),
            sum(value for _, value in component),
        )
        result += [(*cell, value, *summary) for cell, value in component]
    return result


def test_gaps_deeper_than_halo_are_filled_exactly(spark):
    rng = random.Random(4)
    rows = [
        (i, j, rng.random() if i * i + j * j > 130 and rng.random() < 0.5 else None)
        for i, j in product(range(-15, 15), repeat=2)
        if rng.random() < 0.8
    ] + [(100, 100, None), (100, 101, None)]
    filled = fill_gaps(
        create_local_df(spark, rows, CELLS_SCHEMA), "pop", side=8, halo=3
    ).collect()
    assert max(row.fill_round or 0 for row in filled) > 6
    assert_same_rows(filled, reference_fill_by_layer(rows))


def test_gap_fill_job_matches_reference(runs):
    cells = runs.sql("SELECT i, j, sum(pop) FROM grid_cells GROUP BY ALL")
    assert_same_rows(runs(grids.gap_fill).rows, reference_fill_by_layer(cells))


def test_connected_areas_merge_across_blocks_and_regions(spark):
    rng = random.Random(5)
    cells = {cell for cell in product(range(-25, 25), repeat=2) if rng.random() < 0.4}
    cells |= {(k, -k) for k in range(-200, 200)} | {(90, 90)}
    rows = [(*cell, float(rng.randrange(9))) for cell in sorted(cells)]
    assert_same_rows(
        connected_areas(
            create_local_df(spark, rows, CELLS_SCHEMA), "pop", side=4
        ).collect(),
        reference_flood_fill(rows),
    )


def test_settlement_clusters_match_reference(runs):
    dense_cells = runs.sql(
        f"SELECT i, j, pop FROM ({CENSUS_POPULATION}) WHERE pop >= 12"
    )
    assert_same_rows(
        runs(census_maps.settlement_clusters).rows, reference_flood_fill(dense_cells)
    )


def test_block_is_not_split_when_a_quadrant_is_below_threshold(spark):
    cells = create_local_df(
        spark,
        [(1, 0, 20.0), (2, 1, 11.0), (3, 2, 30.0), (4, 3, 10.5), (40, 40, 3.0)],
        CELLS_SCHEMA,
    )
    expected = [
        (1, 1, 0, 1, 20.0, False),
        (1, 2, 1, 1, 11.0, False),
        (2, 2, 1, 2, 40.5, False),
    ]
    assert_same_rows(
        finest_safe_blocks(cells, "pop", 11, 4).collect(),
        [*expected, (4, 10, 10, 1, 3.0, True)],
    )
    with pytest.raises(ValueError, match="power of two"):
        finest_safe_blocks(cells, "pop", 11, 6)
