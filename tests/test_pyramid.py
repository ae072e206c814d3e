import statistics
from collections import defaultdict

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quadrille.grid import GridSpec, Schedule
from quadrille.operators import pyramid
from quadrille.operators.pyramid import (
    build_pyramid,
    coarsen,
    map_to_coarser_grid,
    sum_measures,
)
from quadrille.workspace import create_local_df
from tests.support import assert_same_rows

SPEC = GridSpec(0, 0, 10, 3035)
CELL_SCHEMA = "i long, j long, v double"


def reference_pyramid_levels(rows, schedule, aggregate):
    levels = []
    for zoom, factor, total_factor in schedule:
        groups = defaultdict(list)
        for i, j, value in rows:
            groups[-(-i // factor), j // factor] += [] if value is None else [value]
        rows = [
            (*cell, aggregate(values) if values else None)
            for cell, values in groups.items()
        ]
        levels += [(zoom, i, j, 10.0 * total_factor, value) for i, j, value in rows]
    return levels


def test_coarsen_rounds_row_index_up_and_column_index_down(spark):
    cells = create_local_df(
        spark, [(k, k, k) for k in range(-3, 4)], "i long, j long, k long"
    )
    parents = coarsen(cells, 2, {}, by=["k"]).orderBy("k").collect()
    assert [row.i for row in parents] == [-1, -1, 0, 0, 1, 1, 2]
    assert [row.j for row in parents] == [-2, -1, -1, 0, 0, 1, 1]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(
            st.integers(-3000, 3000),
            st.integers(-9, 9),
            st.none() | st.integers(-9, 9).map(float),
        ),
        min_size=20,
    ),
    factors=st.lists(st.sampled_from([1, 2, 3, 7, 40, 300]), min_size=2, max_size=5),
    aggregate=st.sampled_from([("sum", sum), ("MAX", max), ("mean", statistics.fmean)]),
)
def test_pyramid_matches_level_by_level_aggregation_for_any_schedule(
    spark, rows, factors, aggregate
):
    schedule = Schedule((20 - 2 * step, factor) for step, factor in enumerate(factors))
    levels = build_pyramid(
        create_local_df(spark, rows, CELL_SCHEMA), SPEC, schedule, {"v": aggregate[0]}
    )
    assert_same_rows(
        levels.collect(), reference_pyramid_levels(rows, schedule, aggregate[1])
    )


def test_pyramid_deeper_than_one_block_matches_reference(spark, many_partitions):
    rows = [
        (7**k % 300_007 - 150_000, 5**k % 200_003 - 100_000, float(k))
        for k in range(200)
    ]
    schedule = Schedule.halving(22, 0)
    levels = build_pyramid(
        create_local_df(spark, rows, CELL_SCHEMA), SPEC, schedule, sum_measures("v")
    )
    assert_same_rows(levels.collect(), reference_pyramid_levels(rows, schedule, sum))


def test_avg_is_unweighted_mean_of_child_means(spark):
    cells = create_local_df(
        spark, [(1, 0, 10.0), (1, 1, 20.0), (2, 0, 30.0), (3, 2, 100.0)], CELL_SCHEMA
    )
    assert (
        build_pyramid(cells, SPEC, Schedule.halving(3, 1), {"v": "avg"})
        .where("z = 1")
        .first()
        .v
        == 60
    )


def test_pandas_udf_can_be_combined_with_builtin_aggregates(spark):
    @F.pandas_udf("double")
    def value_range(values: pd.Series) -> float:
        return values.max() - values.min()

    cells = create_local_df(
        spark, [(1, 0, 1.0), (1, 0, 4.0), (2, 1, 9.0)], CELL_SCHEMA
    ).withColumn("n", F.lit(1))
    levels = build_pyramid(
        cells, SPEC, Schedule.halving(2, 1), {"v": value_range, "n": "sum"}
    ).drop("cell_size")
    assert_same_rows(
        levels.collect(), [(2, 1, 0, 3.0, 2), (2, 2, 1, 0.0, 1), (1, 1, 0, 3.0, 3)]
    )


def test_medians_of_skewed_cells_are_exact(spark, many_partitions, monkeypatch):
    monkeypatch.setattr(pyramid, "CROWDED_ROWS", 200)
    rows = [(0, 0, float(k * k % 1009)) for k in range(2000)] + [
        (0, 1, float(k % 3)) for k in range(1001)
    ]
    rows += [(5, 5, None)] * 900 + [(0, 0, None), (9, 9, 1.0), (9, 9, 2.0)]
    schedule = Schedule.halving(2, 1)
    levels = build_pyramid(
        create_local_df(spark, rows, CELL_SCHEMA), SPEC, schedule, {"v": "median"}
    )
    assert_same_rows(
        levels.collect(), reference_pyramid_levels(rows, schedule, statistics.median)
    )


def test_rejects_sql_injection_in_aggregate_name(spark):
    with pytest.raises(ValueError, match="not the name of an aggregate"):
        coarsen(create_local_df(spark, [], CELL_SCHEMA), 2, {"v": "sum(v)) --"})


@pytest.mark.parametrize(
    "pairs",
    [
        [],
        [(5, 1), (5, 2)],
        [(4, 1), (5, 2)],
        [(5, 0)],
        [(5, 1.5)],
        [(23, 1)],
        [(5, True)],
        [(5,)],
        [5],
    ],
)
def test_rejects_invalid_schedules(pairs):
    with pytest.raises(ValueError):
        Schedule(pairs)


def test_schedule_steps_must_be_within_zoom_range():
    assert [
        level.total_factor for level in Schedule.stepped(5, [(4, 2), (2, 3)], 1)
    ] == [1, 2, 2, 6, 6]
    with pytest.raises(ValueError, match="outside"):
        Schedule.stepped(5, [(6, 2)], 1)


def test_rejects_non_nested_grids(spark):
    with pytest.raises(ValueError, match="do not nest"):
        map_to_coarser_grid(
            create_local_df(spark, [], CELL_SCHEMA),
            GridSpec(5, 0, 10, 3035),
            GridSpec(0, 0, 40, 3035),
        )
