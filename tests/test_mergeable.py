import math
from collections import defaultdict
from operator import add
from statistics import fmean

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quadrille.grid import Schedule
from quadrille.jobs.inputs import FINE_GRID
from quadrille.operators.mergeable import (
    DISTINCT_COUNT,
    TRUE_MEAN,
    PythonAggregate,
    percentile,
)
from quadrille.operators.pyramid import build_pyramid, coarsen
from quadrille.plans.export import read_features
from quadrille.sources.tables import SCHEMAS
from quadrille.workspace import create_local_df
from tests.support import assert_same_rows, square_wkt
from tests.test_exports import config_text

SORTED_LIST_FOLD = PythonAggregate(
    lambda values: values.to_pylist(),
    add,
    lambda values: " ".join(sorted(map(str, values))),
    "string",
)


def test_aggregates_cover_all_source_rows_at_every_zoom(
    spark, configure, many_partitions
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = [
        (
            n % 11 - 5,
            n % 7 - 3,
            (None, "a")[n % 2],
            None if n % 11 == 0 else n * n % 13 - 4,
        )
        for n in range(400)
    ]
    rows += [(0, 0, "a", n % 5) for n in range(200)]
    schedule = Schedule([(14, 2), (13, 1), (11, 3), (2, 500)])
    values_by_group = defaultdict(list)
    for i, j, kind, value in rows:
        for zoom, _, factor in schedule:
            values_by_group[zoom, math.ceil(i / factor), j // factor, kind].append(
                value
            )

    def compute_expected(values):
        non_null = sorted(value for value in values if value is not None)
        stats = (
            [
                non_null[(9 * len(non_null) - 1) // 10],
                non_null[0],
                fmean(non_null),
                sum(non_null),
            ]
            if non_null
            else [None] * 4
        )
        return *stats, len(set(non_null)), " ".join(sorted(map(str, values)))

    measures = dict(
        zip(
            "abcdef",
            (
                percentile(90),
                percentile(0),
                TRUE_MEAN,
                "sum",
                DISTINCT_COUNT,
                SORTED_LIST_FOLD,
            ),
        )
    )
    cells = create_local_df(spark, rows, "i long, j long, kind string, v long")
    cells = cells.withColumns(dict.fromkeys(measures, F.col("v")))
    levels = build_pyramid(
        cells.repartition(3), FINE_GRID, schedule, measures, by=["kind"]
    ).drop("cell_size")
    assert_same_rows(
        levels.collect(),
        [(*key, *compute_expected(values)) for key, values in values_by_group.items()],
    )


def test_skewed_cell_is_split_across_tasks_and_batches(spark, many_partitions):
    call_recorder = PythonAggregate(
        lambda values: [(TaskContext.get().partitionId(), len(values))],
        add,
        sorted,
        "array<array<int>>",
    )
    skewed_df = spark.range(300_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS i", "0L AS j", "id AS v"
    )
    calls_by_cell = {
        row.i: row.v for row in coarsen(skewed_df, 1, {"v": call_recorder}).collect()
    }
    rows_per_partition = defaultdict(int)
    for partition_id, batch_size in calls_by_cell[0]:
        assert batch_size <= 10_000
        rows_per_partition[partition_id] += batch_size
    assert (
        sum(rows_per_partition.values()) == 150_000
        and max(rows_per_partition.values()) < 60_000
    )
    assert (
        sum(len(calls) == 1 for calls in calls_by_cell.values()) > 450
    ), "an ordinary cell takes a single call"


def test_empty_input_returns_empty_pyramid(spark):
    cells = create_local_df(spark, [], "i long, j long, a long, b long")
    assert build_pyramid(
        cells,
        FINE_GRID,
        Schedule.halving(3, 2),
        {"a": SORTED_LIST_FOLD, "b": percentile(50)},
    ).isEmpty()


@pytest.fixture
def grid(spark):
    rows = [
        (0, j, square_wkt(0, j), 3035, *[float(value)] * 2, value)
        for j, value in [(0, 1), (0, 2), (0, 6), (1, 11)]
    ]
    return create_local_df(spark, rows, SCHEMAS["grid_cells"])


def config_with_aggregates(**aggregations):
    variables = [
        {"name": name, "aggregation": aggregation}
        for name, aggregation in aggregations.items()
    ]
    return config_text({"context_variables": variables}, output={"storage": "mbtiles"})
