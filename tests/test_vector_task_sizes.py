"""Task count must scale with cell count in the stages that turn temporal pyramid levels into tiles."""

import pytest
from pyspark.sql import functions as F

from quadrille import workspace
from quadrille.grid import Schedule
from quadrille.jobs.inputs import FINE_GRID
from quadrille.operators.fragments import (
    FEATURE_BYTES,
    repartition_by_tile,
    split_oversized_tiles,
)
from quadrille.operators.pyramid import sum_measures
from quadrille.operators.temporal import build_chunked_time_vectors, build_time_vectors
from quadrille.plans.export import Pyramid
from quadrille.tileset import Tileset


@pytest.fixture
def cells(spark):
    """Return 2,000 cells in 500 tiles, sampled from a 160 MB source."""
    sampled_df = (
        spark.range(20_000_000).filter("id % 10000 = 0").selectExpr("id div 10000 AS n")
    )
    position_exprs = "if(n < 1000, 15, 14) AS z", "n div 4 AS i", "n % 4 AS j"
    return sampled_df.selectExpr(*position_exprs, "(16 - z) * 50D AS cell_size", "n")


def count_nonempty_partitions(df):
    return len({row[-1] for row in df.select("*", F.spark_partition_id()).collect()})


def test_repartition_by_tile_colocates_cells_and_uses_many_partitions(cells):
    rows = (
        repartition_by_tile(cells.selectExpr("*", "0L AS x", "i AS y"))
        .select("y", F.spark_partition_id())
        .collect()
    )
    assert (len(rows), len(set(rows))) == (2000, 500)
    assert len({partition_id for _, partition_id in rows}) > 30


def test_oversized_tile_offsets_are_computed_across_many_partitions(cells):
    tile_exprs = "if(n < 1600, 7, z) AS z", "n div 1600 AS x", "if(n < 1600, 0, i) AS y"
    regular_df, oversized_df = split_oversized_tiles(
        cells.selectExpr(*tile_exprs, "i", "j", "n"), 10_000
    )
    assert sorted(row.n for row in regular_df.collect()) == list(range(1600, 2000))
    assert sorted(oversized_df.select("n", "_offset").collect()) == [
        (n, n * FEATURE_BYTES) for n in range(1600)
    ]
    assert len(oversized_df.inputFiles()) > 30


def test_cells_are_joined_to_readings_across_many_partitions(cells):
    static = cells.filter("n < 1500")
    temporal = cells.filter("n >= 500").withColumnRenamed("n", "time")
    vectors = build_time_vectors(temporal, static, "time", [])
    tileset = Tileset(
        Schedule.halving(15, 14), sum_measures("n"), cells_without_readings=True
    )
    features = Pyramid(tileset, FINE_GRID, cells, static, temporal).features()
    expected = [
        (n // 4, n % 4, n if n < 1500 else None, [n] if n >= 500 else [])
        for n in range(2000)
    ]
    assert sorted(vectors.select("i", "j", "n", "time").collect()) == expected
    assert sorted(features.select("i", "j", "n").collect()) == [
        row[:3] for row in expected
    ]
    assert (
        min(count_nonempty_partitions(vectors), count_nonempty_partitions(features))
        > 30
    )


def test_long_time_vector_is_sorted_across_many_partitions(cells):
    steps = cells.selectExpr(
        "15 AS z", "0L AS i", "0L AS j", "50D AS cell_size", "n AS time"
    )
    ranges = (
        build_chunked_time_vectors(steps, cells, "time", [], longest=1000)
        .ranges.select("range_no", "time")
        .collect()
    )
    assert [time for _, times in sorted(ranges) for time in times] == list(range(2000))
    assert len(ranges) > 30


def test_tiles_do_not_depend_on_task_count(spark, monkeypatch):
    grid = spark.range(400).selectExpr(
        "id div 20 * 3 AS i", "id % 20 * 3 AS j", "id AS n"
    )
    position_exprs = "if(id < 300, 3, id % 67) AS i", "if(id < 300, 3, id % 61) AS j"
    readings = spark.range(600).selectExpr(
        *position_exprs, "id AS time", "nullif(id % 7, 0) AS v"
    )
    schedule = Schedule([(15, 1), (11, 1)])
    tileset = Tileset(
        schedule,
        sum_measures("n"),
        tile_format="json",
        temporal_measures=sum_measures("v"),
        fragment_bytes=8000,
    )
    pyramid = Pyramid.build(grid, FINE_GRID, tileset, readings)
    expected = sorted(pyramid.tiles().whole().collect())
    monkeypatch.setattr(workspace, "tasks_for", lambda df, task_bytes: 11)
    stream = pyramid.tiles()
    assert sorted(stream.whole().collect()) == expected
    assert stream.crowded and stream.rows.rdd.getNumPartitions() == 11
