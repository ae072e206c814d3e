import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadrille.jobs import legends
from quadrille.jobs.legends_sql import FINE_LEVELS
from quadrille.operators.jenks import jenks_natural_breaks
from quadrille.operators.quantiles import (
    approx_quantile_breaks,
    classify_by_breaks,
    quantile_breaks,
    quantile_classes,
)
from quadrille.workspace import create_local_df
from tests.support import assert_same_rows


def make_levels_df(spark, values_by_zoom):
    rows = [
        (z, k % 7, k, value)
        for z, values in enumerate(values_by_zoom)
        for k, value in enumerate(values)
    ]
    return create_local_df(spark, rows, "z int, i long, j long, v double")


@pytest.fixture
def awkward_levels(spark, many_partitions):
    rng = random.Random(1)
    return make_levels_df(
        spark,
        [
            [rng.random() for _ in range(1003)],
            [rng.choice([0.0, -0.0, 0.0, 1.0, None, rng.random()]) for _ in range(700)],
            [1e9 + rng.random() for _ in range(500)],
            [rng.choice([-1, 1]) * 10 ** rng.uniform(-320, 300) for _ in range(500)]
            + [math.inf, -math.inf, None],
            [None] * 20,
            [4.0] * 50,
            [4.0, 7.0],
            [None, None, None, None, -1.0],
        ],
    )


def test_nulls_count_toward_quantile_bucket_sizes(spark):
    breaks_df = quantile_breaks(
        make_levels_df(spark, [[1.0, 2.0, 2.0, 2.0, 5.0, 8.0, None, None]]), ["v"], 3
    )
    assert [row.value for row in breaks_df.orderBy("quantile").collect()] == [
        2,
        8,
        None,
    ]


@pytest.mark.parametrize(
    ("buckets", "largest_unsplit"), [(1, 10**6), (6, 10**6), (40, 10**6), (6, 10)]
)
def test_breaks_and_classes_match_ntile(
    awkward_levels, monkeypatch, buckets, largest_unsplit
):
    monkeypatch.setattr(
        "quadrille.operators.quantiles.LARGEST_UNSPLIT_BAND", largest_unsplit
    )
    ntile = F.expr(
        f"ntile({buckets}) OVER (PARTITION BY z ORDER BY v NULLS LAST, i, j)"
    )
    expected_df = awkward_levels.withColumn("quantile", ntile)
    assert_same_rows(
        quantile_classes(awkward_levels, "v", buckets).collect(), expected_df.collect()
    )
    assert_same_rows(
        quantile_breaks(awkward_levels, ["v"], buckets).drop("variable").collect(),
        expected_df.groupBy("z", "quantile").agg(F.count("*"), F.max("v")).collect(),
    )


def test_equal_values_share_a_class(spark):
    classes_df = classify_by_breaks(
        make_levels_df(spark, [[1.0, 2.0, 2.0, 2.0, 2.0, 8.0, None]]), "v", 3
    ).orderBy("j")
    assert [row.class_no for row in classes_df.collect()] == [1, 1, 1, 1, 1, 3, None]


def assert_within_rank_error(rows, sorted_values):
    assert [row.quantile for row in rows] == [1, 2, 3, 4, 5, 6] and rows[
        -1
    ].value == sorted_values[-1]
    for row in rows:
        ranks = np.flatnonzero(sorted_values == row.value) + 1
        assert row.value_count == len(sorted_values)
        assert (
            np.abs(ranks - row.quantile * len(sorted_values) / 6).min()
            <= 0.001 * len(sorted_values) + 1
        )


def test_approx_breaks_are_within_rank_error_on_large_input(spark):
    values = np.random.default_rng(2).lognormal(size=60_000)
    rows = approx_quantile_breaks(
        make_levels_df(spark, [values, [None]]).repartition(5), ["v"]
    ).collect()
    assert_within_rank_error(sorted(rows), np.sort(values))


def test_approx_breaks_are_within_rank_error_on_grid(runs):
    rows = sorted(runs(legends.approx_quantile_breaks).rows)
    for name in ("pop", "rev", "jobs"):
        for zoom, values in runs.sql(
            f"SELECT z, list({name}) FROM ({FINE_LEVELS}) WHERE {name} NOT NULL GROUP BY z"
        ):
            assert_within_rank_error(
                [row for row in rows if row[:2] == (zoom, name)], np.sort(values)
            )


def min_sum_of_squares(values, num_classes):
    values = np.sort(values)
    min_cost = np.concatenate([[0], np.full(len(values), np.inf)])
    for _ in range(num_classes):
        for end in range(len(values), 0, -1):
            deltas = (values[:end] - values[end - 1])[::-1]
            suffix_sse = np.cumsum(deltas**2) - np.cumsum(deltas) ** 2 / np.arange(
                1, end + 1
            )
            min_cost[end] = min(
                min_cost[end], (min_cost[:end] + suffix_sse[::-1]).min()
            )
    return min_cost[-1]


def assert_near_optimal(rows, values_by_zoom):
    classes_by_zoom = defaultdict(list)
    for row in sorted(rows):
        classes_by_zoom[row.z].append(row)
    assert set(classes_by_zoom) == set(values_by_zoom)
    for zoom, classes in classes_by_zoom.items():
        values = np.array(values_by_zoom[zoom])
        members = [
            values[(values >= row.low) & (values <= row.high)] for row in classes
        ]
        assert [row.class_no for row in classes] == list(
            range(1, min(5, len(set(values))) + 1)
        )
        assert [len(m) for m in members] == [row.cells for row in classes] and sum(
            map(len, members)
        ) == len(values)
        assert [m.mean() for m in members] == pytest.approx(
            [row.mean for row in classes]
        )
        assert (
            sum(m.var() * len(m) for m in members)
            <= 1.05 * min_sum_of_squares(values, 5) + 1e-12
        )


def test_natural_breaks_are_near_optimal_on_edge_case_distributions(spark):
    rng = np.random.default_rng(3)
    distributions = [
        rng.lognormal(0, 2, 1200),
        np.concatenate([rng.random(800), [1e6, 1e12]]),
        np.concatenate([1e9 + rng.random(500), -1e9 + rng.random(500)]),
        [0.1] * 500 + [0.3] * 3,
        [0.1] * 7,
        [1.0, 2.0, 3.0, 4.0, 5.0, 1e9],
        [1.0, np.nextafter(1.0, 2.0)],
    ]
    rows = jenks_natural_breaks(
        make_levels_df(spark, [*distributions, [None]]), "v"
    ).collect()
    assert_near_optimal(rows, dict(enumerate(distributions)))


def test_natural_breaks_are_near_optimal_on_grid(runs):
    values_by_zoom = dict(
        runs.sql(
            f"SELECT z, list(pop) FROM ({FINE_LEVELS}) WHERE pop NOT NULL GROUP BY z"
        )
    )
    assert_near_optimal(runs(legends.natural_breaks).rows, values_by_zoom)
