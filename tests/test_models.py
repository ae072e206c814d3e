from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest

from quadrille.jobs import inputs_sql as sql
from quadrille.jobs import learning
from quadrille.models.kmeans import kmeans
from quadrille.models.weekly_demand import fit_weekly_demand
from quadrille.workspace import create_local_df
from tests.support import assert_same_rows, connect_duckdb

ZONE_SHARES_SQL = """
    SELECT idk, (ind_r - ind_age6) / ind_r, ind_age7 / ind_r, men_basr / men, men_coll / men, men_prop / men
    FROM (FROM mainland_zones QUALIFY count(*) OVER (PARTITION BY idk) = 1)
    WHERE idk NOT NULL AND ind_r > 0 AND men > 0 AND ind_age6 + ind_age7 + men_basr + men_coll + men_prop NOT NULL
"""

DAILY_DEMAND_SQL = f"""
    WITH daily AS ({sql.pyramid(sql.READINGS, [(0, 8)], "reading_day, " + sql.sums("rotatif"))}),
    week AS (
        SELECT DISTINCT i, j, DATE '2024-03-25' + unnest(range(7))::INTEGER AS day
        FROM daily WHERE reading_day < '2024-03-25'
    )
    SELECT i, j, day, coalesce(max(rotatif) FILTER (reading_day = day), 0),
        coalesce(max(rotatif) FILTER (reading_day = day - 7), 0)
    FROM week JOIN daily USING (i, j) GROUP BY ALL
"""


def squared_distances(points, labels):
    return np.stack(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in np.unique(labels)
        ]
    )


def squared_distances_to_own_centroid(points, labels):
    return squared_distances(points, labels)[
        np.unique(labels, return_inverse=True)[1], np.arange(len(points))
    ]


def assert_well_clustered(points, labels, num_clusters):
    """Assert that the clustering uses every label, has nearly converged and has no more inertia than a baseline.

    The baseline splits the points into equal-count clusters in input order, so callers must sort them first.
    """
    points, labels = np.array(points), np.array(labels)
    baseline_labels = np.concatenate(
        [
            [k] * len(chunk)
            for k, chunk in enumerate(np.array_split(labels, num_clusters))
        ]
    )
    assert set(labels) == set(range(1, num_clusters + 1))
    assert (
        squared_distances_to_own_centroid(points, labels)
        <= squared_distances(points, labels).min(axis=0)
    ).mean() >= 0.98
    assert (
        squared_distances_to_own_centroid(points, labels).sum()
        <= squared_distances_to_own_centroid(points, baseline_labels).sum()
    )


def copy_with_modified_table(
    data_dir, table: str, replacement: str, output_dir: Path
) -> str:
    connect_duckdb(data_dir).execute(
        f"COPY (SELECT * REPLACE ({replacement}) FROM {table}) TO '{output_dir}/{table}.parquet'"
    )
    return str(output_dir)


def test_neighbourhood_types(spark, runs):
    run = runs(learning.neighbourhood_types)
    rows = sorted(run.rows, key=lambda row: (row.flats, row.idk))
    assert_same_rows([row[:-1] for row in rows], runs.sql(ZONE_SHARES_SQL))
    assert_well_clustered([row[1:-1] for row in rows], [row.type_no for row in rows], 5)
    assert sum(
        row.members
        for row in spark.read.parquet(str(run.output / "profiles")).collect()
    ) == len(rows)


def test_daily_rhythm_clusters(spark, data_root, tmp_path):
    hourly_counts_sql = ", ".join(
        f"count(*) FILTER (hour(ts) = {hour})" for hour in range(24)
    )
    query = f"SELECT i, j, [{hourly_counts_sql}] FROM ({sql.READINGS}) GROUP BY i, j HAVING count(*) >= 20"
    counts = {
        (i, j): np.array(hourly_counts)
        for i, j, hourly_counts in connect_duckdb(data_root / "sf0.01")
        .execute(query)
        .fetchall()
    }
    rows = learning.daily_rhythm_clusters(
        spark, str(data_root / "sf0.01"), str(tmp_path)
    ).collect()
    rows.sort(key=lambda row: (counts[row[:2]][:12].sum() / row.readings, row[:2]))
    assert {row[:2]: row[2:4] for row in rows} == {
        cell: (n.sum(), n.argmax()) for cell, n in counts.items()
    }
    assert_well_clustered(
        [counts[row[:2]] / row.readings for row in rows],
        [row.cluster_no for row in rows],
        4,
    )
    assert spark.read.parquet(str(tmp_path / "profiles")).count() == 4


def test_kmeans_is_independent_of_row_order_and_partitioning(spark):
    rows = [
        (key, *point)
        for key, point in enumerate(np.random.default_rng(6).random((300, 2)))
    ]
    first, second = (
        sorted(
            kmeans(
                create_local_df(
                    spark, input_rows, "key int, a double, b double"
                ).repartition(num_partitions),
                "ab",
                3,
                "ab",
            ).collect()
        )
        for input_rows, num_partitions in ((rows, 1), (rows[::-1], 7))
    )
    assert first == second


def test_kmeans_handles_fewer_points_than_clusters(spark):
    points = create_local_df(spark, [(1, 0.0), (2, 0.0), (3, 9.0)], "key int, a double")
    assert [
        row.group_no for row in sorted(kmeans(points, ["a"], 5, ["key"]).collect())
    ] == [1, 1, 3]


def test_income_imputation_beats_global_rate_without_test_leakage(
    spark, runs, tmp_path
):
    run = runs(learning.income_imputation)
    cells_sql = "SELECT i, j, sum(pop), sum(rev) FROM grid_cells GROUP BY ALL HAVING sum(pop) > 0"
    assert_same_rows([row[:4] for row in run.rows], runs.sql(cells_sql))
    train, test = (
        [row for row in run.rows if row.subset == name] for name in ("train", "test")
    )
    global_rate = sum(row.rev for row in train) / sum(row.pop for row in train)
    mae = np.mean([abs(row.predicted_rev - row.rev) for row in test])
    assert spark.read.parquet(str(run.output / "test_error")).first() == pytest.approx(
        (len(test), mae)
    )
    # Exclude the single synthetic income outlier, which would dominate both the model and baseline errors.
    inliers = [row for row in test if row.rev < 1e6]
    assert sum(abs(r.predicted_rev - r.rev) for r in inliers) <= 0.7 * sum(
        abs(global_rate * r.pop - r.rev) for r in inliers
    )

    modified_dir = copy_with_modified_table(
        runs.data_dir,
        "grid_cells",
        "if((i + 2 * j) % 5 = 0, 7 * rev, rev) AS rev",
        tmp_path,
    )
    rerun_rows = learning.income_imputation(spark, modified_dir).drop("rev").collect()
    assert_same_rows(rerun_rows, run.result.drop("rev").collect())


def test_forecasts_beat_seasonal_naive_baseline_without_future_leakage(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    rows = learning.demand_forecast(spark, data_dir, str(tmp_path / "model")).collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        connect_duckdb(data_dir).execute(DAILY_DEMAND_SQL).fetchall(),
    )
    errors = [
        np.mean([abs(row[name] - row.actual) for row in rows])
        for name in ("forecast", "week_before")
    ]
    assert errors[0] <= 0.9 * errors[1]
    assert spark.read.parquet(
        str(tmp_path / "model/test_error")
    ).first() == pytest.approx((len(rows), *errors))

    modified_dir = copy_with_modified_table(
        data_dir,
        "cell_readings",
        "if(ts >= '2024-03-25', 99, rotatif) AS rotatif",
        tmp_path,
    )
    rerun_rows = learning.demand_forecast(spark, modified_dir).collect()
    assert_same_rows(
        [(*row[:3], row.forecast) for row in rerun_rows],
        [(*row[:3], row.forecast) for row in rows],
    )


@pytest.mark.parametrize("days", [3, 14, 17, 42])
def test_forecasts_use_all_history_without_bias(spark, days):
    cutoff = date(2024, 3, 25)
    weekly_pattern = [10, 10, 10, 10, 20, 30, 10]
    history = [cutoff - timedelta(n) for n in range(1, days + 1)]
    rows = [(0, 0, day, weekly_pattern[day.weekday()]) for day in history] + [
        (1, 1, history[-1], 700)
    ]
    model = fit_weekly_demand(
        create_local_df(spark, rows, "i long, j long, day date, demand long"), cutoff
    )
    regular_forecast, sparse_forecast = (
        row.expected for row in sorted(model.collect())
    )
    assert (
        regular_forecast == pytest.approx(weekly_pattern)
        if days > 7
        else np.mean(regular_forecast) == pytest.approx(20)
    )
    assert np.mean(sparse_forecast) == pytest.approx(700 / days, rel=0.2)
