"""Tests for reading binary tiles with time vectors too long for one row, and tiles too large for one task."""

import json
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quadrille.formats import mvt
from quadrille.formats.sections import COUNT_BYTES, SPLIT_MARKER_COLUMNS, tile_sections
from quadrille.grid import Schedule
from quadrille.jobs.inputs import FINE_GRID
from quadrille.operators.pyramid import sum_measures
from quadrille.plans.export import Pyramid, publish, read_features
from quadrille.tileset import Tileset
from tests.test_crowded_tiles import blocks, dense_grid

NAMES = ["label", "time", "n"]
RING = [{"x": x, "y": y} for x, y in [(0, 0), (9, 0), (9, 9), (0, 0)]]


def build_tile(fragments):
    """Encode an MVT tile from (cells, in_ranges) fragments.

    Each cell has a label and two vectors. If in_ranges is set, the vectors of the fragment's last cell are
    appended separately, after its encoded features.
    """
    layer = mvt.encode_layer_header("grid", NAMES, 4096)
    value_count = 0
    for cells, in_ranges in fragments:
        rows, deferred_values = [
            [label, *map(json.dumps, vectors)] for label, *vectors in cells
        ], []
        if in_ranges:
            deferred_values, rows[-1][1:] = rows[-1][1:], [None, None]
        columns = [pa.array(column, pa.string()) for column in zip(*rows)]
        rings = pa.array([RING] * len(rows))
        (encoded,), value_count = mvt.encode_features(
            np.array([0, len(rows)]), rings, columns, value_count, [1, 2] * in_ranges
        )
        layer += encoded.as_py() + b"".join(
            mvt.encode_string_value_header(len(text)) + text.encode()
            for text in deferred_values
        )
        value_count += len(deferred_values)
    return mvt.encode_tile_header(len(layer)) + layer


def merge_sections(sections):
    value_offsets = [int.from_bytes(section[:COUNT_BYTES]) for section in sections]
    bodies = [section[COUNT_BYTES:] for section in sections]
    decoded = mvt.decode_features(
        bodies,
        dict.fromkeys(NAMES, "string") | SPLIT_MARKER_COLUMNS,
        True,
        values_before=value_offsets,
    )
    assert not decoded.damaged.any()
    cells, chunks_by_split = [], defaultdict(list)
    for label, *vectors, split_id, chunk_index in zip(
        *(column.to_pylist() for column in decoded.properties)
    ):
        chunks_by_split[split_id].append(chunk_index)
        cells += [] if chunk_index else [(label, [], [])]
        for merged_vector, chunk in zip(cells[-1][1:], vectors):
            merged_vector += json.loads(chunk or "[]")
    assert all(
        indices == list(range(len(indices)))
        for split_id, indices in chunks_by_split.items()
        if split_id
    )
    return cells


TEXTS = st.text(',[]{}":\\é', max_size=4)
VECTORS = st.lists(
    st.none() | st.integers() | TEXTS | st.lists(TEXTS, max_size=2), max_size=6
).map(lambda v: v * 7)
CELLS = st.lists(
    st.tuples(TEXTS.map(lambda text: text * 40), VECTORS, VECTORS),
    min_size=1,
    max_size=2,
)


@settings(deadline=None)
@given(
    st.lists(st.tuples(CELLS, st.booleans()), min_size=1, max_size=3),
    st.integers(7, 150),
)
def test_vectors_round_trip_through_split_sections(fragments, block_size):
    sections = list(tile_sections(blocks(build_tile(fragments), block_size), NAMES[1:]))
    assert merge_sections(sections) == [
        cell for cells, _ in fragments for cell in cells
    ]


def test_section_size_is_bounded_and_truncated_tile_raises():
    cells = [("short", [1], [2]), ("long", list(range(9000)), [None, -1] * 4500)]
    tile = build_tile([(cells, True)] * 2)
    sections = list(tile_sections(blocks(tile, 1000), NAMES[1:]))
    assert merge_sections(sections) == cells * 2 and max(map(len, sections)) < 1200
    with pytest.raises(ValueError, match="broken"):
        list(tile_sections(blocks(tile[:-1], 1000), NAMES[1:]))


@pytest.mark.parametrize("storage", ["table", "tree"])
def test_multi_block_feature_is_read_in_chunks(spark, tmp_path, storage):
    time_expr = "timestampadd(SECOND, id, TIMESTAMP_NTZ '2023-01-01') AS time"
    readings = spark.range(500_000).selectExpr(
        "0L AS i", "if(id < 2, id * 2, 1) AS j", time_expr, "id AS n"
    )
    tileset = Tileset(
        Schedule([(9, 1)]), storage=storage, temporal_measures=sum_measures("n")
    )
    publish(
        Pyramid.build(readings.limit(0), FINE_GRID, tileset, readings), str(tmp_path)
    )
    features = read_features(
        spark, tileset, str(tmp_path), {"id": "string", "n": "array<bigint>"}
    )
    first, *chunks, last = features.select("id", "n", *SPLIT_MARKER_COLUMNS).collect()
    assert (first, last) == (("9_0_0", [0], None, None), ("9_0_2", [1], None, None))
    assert chunks[0].id == "9_0_1" and [row[2:] for row in chunks] == [
        (1, chunk_index) for chunk_index in range(5)
    ]
    assert [n for row in chunks for n in row.n or []] == list(range(2, 500_000))


@pytest.mark.parametrize(
    ("tile_format", "storage"), [("pbf", "table"), ("json", "tree")]
)
def test_single_tile_is_decoded_by_multiple_tasks(
    spark, tmp_path, tile_format, storage
):
    tileset = Tileset(Schedule([(5, 1)]), sum_measures("n"), tile_format, storage)
    cells = dense_grid(spark, 250).withColumn("n", F.expr("(i + 9) * 250 + j + 9"))
    publish(Pyramid.build(cells, FINE_GRID, tileset), str(tmp_path))
    features = read_features(
        spark, tileset, str(tmp_path), {"n": "bigint"}, spread_sections=True
    )
    values, partition_ids = zip(*features.select("n", F.spark_partition_id()).collect())
    assert sorted(values) == list(range(62_500)) and len(set(partition_ids)) > 1
