"""Task count, rather than task size, must scale with input size."""

from pyspark.sql import functions as F

from quadrille.jobs.inputs import FINE_GRID, READING_ZOOMS
from quadrille.operators.pyramid import (
    build_pyramid,
    map_to_covering_cells,
    sum_measures,
)
from quadrille.workspace import tasks_for
from tests.support import assert_same_rows


def test_large_source_levels_are_merged_across_many_partitions(spark):
    sampled_df = spark.range(40_000_000).filter("id % 20011 = 0")
    df = sampled_df.selectExpr(
        "id % 37 - 18 AS i",
        "id % 41 - 20 AS j",
        "nullif(id % 99, 0) AS hour",
        "id AS n",
    )
    levels = build_pyramid(df, FINE_GRID, READING_ZOOMS, sum_measures("n"), by=["hour"])
    actual = levels.select("z", "i", "j", "hour", "n", F.spark_partition_id()).collect()
    expected = (
        map_to_covering_cells(df, FINE_GRID, READING_ZOOMS)
        .groupBy("z", "i", "j", "hour")
        .sum("n")
    )
    assert_same_rows([row[:-1] for row in actual], expected.collect())
    assert len({row[-1] for row in actual}) > 50


def test_small_or_unknown_size_sources_use_default_partitioning(spark):
    assert tasks_for(spark.range(100), 1 << 20) is None
    assert tasks_for(spark.sparkContext.parallelize([(1,)]).toDF("n long"), 1) is None
    assert [tasks_for(spark.range(num_rows), 8) for num_rows in (5_000, 50_000)] == [
        5_000,
        50_000,
    ]


def test_large_temporal_pyramid_keeps_high_parallelism_in_every_job(spark):
    sampled_df = spark.range(20_000_000, numPartitions=32).filter("id % 10007 = 0")
    df = sampled_df.selectExpr(
        "id % 5 - 2 AS i",
        "id % 3 - 1 AS j",
        "nullif(id % 47, 0) AS hour",
        "nullif(id % 7, 0) AS n",
    )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "hourly levels")
    try:
        actual = (
            build_pyramid(df, FINE_GRID, READING_ZOOMS, sum_measures("n"), by=["hour"])
            .drop("cell_size")
            .collect()
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    expected = (
        map_to_covering_cells(df, FINE_GRID, READING_ZOOMS)
        .groupBy("z", "i", "j", "hour")
        .sum("n")
    )
    assert_same_rows(actual, expected.collect())
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("hourly levels"))
    assert min(tracker.getStageInfo(max(job.stageIds)).numTasks for job in jobs) > 30
