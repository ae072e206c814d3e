"""Skewed tiles and cells that are too large for one task. A small fragment size triggers this on small inputs."""

import gzip
import json
import zlib
from collections import defaultdict
from dataclasses import replace
from itertools import batched

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quadrille.formats import mvt
from quadrille.formats.deflate import (
    DeflatedChunk,
    iter_decompressed_blocks,
    concat_as_gzip,
)
from quadrille.formats.sections import COUNT_BYTES, smaller_collections, tile_sections
from quadrille.grid import Schedule
from quadrille.jobs.inputs import FINE_GRID, TICKETS
from quadrille.operators.geojson import point_tiles
from quadrille.operators.mvt import mvt_tiles
from quadrille.operators.pyramid import build_pyramid, sum_measures
from quadrille.operators.temporal import build_chunked_time_vectors, build_time_vectors
from quadrille.plans.export import Pyramid, publish, read_features
from quadrille.sources.tables import read_table
from quadrille.tileset import Tileset
from tests import vector_tile_reader
from tests.support import read_files_under

# The first zoom level has small tiles; the last has an oversized one.
UNMERGED_TILESET = Tileset(
    Schedule([(17, 1), (13, 1), (9, 1)]), sum_measures("n", "v"), fragment_bytes=1 << 30
)


def dense_grid(spark, side):
    measure_exprs = (
        "id % 7 AS n",
        "CASE id % 5 WHEN 0 THEN -0D WHEN 1 THEN double('nan') WHEN 2 THEN id / 8D END AS v",
    )
    return spark.range(side * side).selectExpr(
        f"id div {side} - 9 AS i", f"id % {side} - 9 AS j", *measure_exprs
    )


def collect_by_address(tiles_df):
    return {row[:3]: (row.features, bytes(row.tile)) for row in tiles_df.collect()}


def decoded(tile):
    (layer,) = vector_tile_reader.layers(tile)
    assert {tag for feature in layer.features for tag in feature.tags[1::2]} == set(
        range(len(layer.values))
    )
    return repr(list(vector_tile_reader.features(layer)))


def decode_by_address(tiles_df):
    return {
        key: (n, decoded(tile))
        for key, (n, tile) in collect_by_address(tiles_df).items()
    }


def blocks(content, block_size):
    return map(bytes, batched(content, block_size))


def count_tasks_per_tile(stream):
    fragments_df = stream.crowded.rows.withColumn("task", F.spark_partition_id())
    return {
        row[:3]: row[3]
        for row in fragments_df.groupBy("z", "x", "y")
        .agg(F.count_distinct("task"))
        .collect()
    }


def test_oversized_geojson_tile_is_byte_identical_when_split_across_tasks(
    spark, tmp_path
):
    pyramid = Pyramid.build(
        dense_grid(spark, 60),
        FINE_GRID,
        replace(UNMERGED_TILESET, tile_format="json", storage="tree"),
    )
    fragmented = replace(pyramid, tileset=replace(pyramid.tileset, fragment_bytes=9000))
    assert pyramid.tiles().crowded is None
    expected = collect_by_address(pyramid.tiles().whole())
    stream = fragmented.tiles()
    task_counts = count_tasks_per_tile(stream)
    assert task_counts[9, 259, 176] == 8 and {z for z, _, _ in task_counts} == {13, 9}
    assert {
        key: (n, gzip.decompress(data))
        for key, (n, data) in collect_by_address(stream.whole(6)).items()
    } == expected

    publish(fragmented, str(tmp_path))
    files = read_files_under(tmp_path / "tiles")
    del files["metadata.json"]
    assert files == {
        "{}/{}/{}.json".format(*key): entry[1] for key, entry in expected.items()
    }


def test_vector_tile_fragments_share_one_value_table(spark, configure):
    pyramid = Pyramid.build(dense_grid(spark, 60), FINE_GRID, UNMERGED_TILESET)
    expected = decode_by_address(pyramid.tiles().whole())
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    stream = replace(
        pyramid, tileset=replace(UNMERGED_TILESET, fragment_bytes=30_000)
    ).tiles()
    tiles = {
        key: (n, zlib.decompress(data, wbits=31))
        for key, (n, data) in collect_by_address(stream.whole(6)).items()
    }
    assert count_tasks_per_tile(stream)[9, 259, 176] > 4
    assert {key: (n, decoded(tile)) for key, (n, tile) in tiles.items()} == expected

    _, large_tile = tiles[9, 259, 176]
    sections = list(tile_sections(blocks(large_tile, 7001)))
    schema = {"id": "string", "n": "bigint"}
    assert len(sections) > 30 and max(map(len, sections)) < 45_000
    value_offsets = [int.from_bytes(s[:COUNT_BYTES]) for s in sections]
    bodies = [s[COUNT_BYTES:] for s in sections]
    streamed = mvt.decode_features(
        bodies, schema, with_geometry=True, values_before=value_offsets
    )
    assert (
        not streamed.damaged.any()
        and streamed.properties
        == mvt.decode_features([large_tile], schema, True).properties
    )


@pytest.mark.parametrize("storage", ["table", "tree"])
def test_multi_block_vector_tile_round_trips(spark, tmp_path, storage):
    tileset = Tileset(Schedule([(5, 1)]), sum_measures("n"), storage=storage)
    publish(Pyramid.build(dense_grid(spark, 250), FINE_GRID, tileset), str(tmp_path))
    features_df = read_features(
        spark, tileset, str(tmp_path), {"id": "string", "n": "bigint"}
    ).select("id", "n")
    assert dict(features_df.collect()) == {
        f"5_{k // 250 - 9}_{k % 250 - 9}": k % 7 for k in range(62_500)
    }


def test_streaming_a_skewed_cell_preserves_features(spark, rough_dir):
    grid_df = read_table(spark, rough_dir, "grid_cells")
    readings_df = read_table(spark, rough_dir, "cell_readings").withColumnRenamed(
        "ts", "time"
    )
    schedule = Schedule([(15, 1), (14, 1), (12, 2), (8, 1)])
    hourly_df = build_pyramid(
        readings_df, FINE_GRID, schedule, sum_measures(*TICKETS), ["time"]
    )
    vectors_df = build_time_vectors(
        hourly_df,
        build_pyramid(grid_df, FINE_GRID, schedule, sum_measures("pop")),
        "time",
        TICKETS,
    )
    expected_df = point_tiles(
        vectors_df, FINE_GRID, ["pop", "time", *TICKETS]
    ).withColumn("tile", F.encode("tile", "utf-8"))

    tileset = Tileset(
        schedule,
        sum_measures("pop"),
        "json",
        temporal_measures=sum_measures(*TICKETS),
        cells_without_readings=True,
    )
    pyramid = Pyramid.build(
        grid_df, FINE_GRID, replace(tileset, fragment_bytes=3000), readings_df
    )
    stream = pyramid.tiles()
    assert stream.crowded.rows.filter("size(place) > 1").count() > 100
    assert collect_by_address(stream.whole()) == collect_by_address(expected_df)

    stream = replace(
        pyramid, tileset=replace(pyramid.tileset, tile_format="pbf")
    ).tiles()
    assert stream.crowded.rows.filter("size(place) > 2").count() > 100
    assert decode_by_address(stream.whole()) == decode_by_address(
        mvt_tiles(vectors_df, FINE_GRID, ["pop", "time", *TICKETS], "grid")
    )


def test_long_time_vectors_are_chunked_across_rows(spark, many_partitions):
    time_expr = "if(id = 7, NULL, if(id < 4000, id, id * id)) AS time"
    steps_df = spark.range(5003).selectExpr(
        "9 AS z",
        "0L AS i",
        "id div 5000 AS j",
        "50D AS cell_size",
        time_expr,
        "id AS n",
    )
    cells_df, chunks = build_chunked_time_vectors(
        steps_df, steps_df.drop("time", "n").limit(0), "time", ["n"], longest=100
    )
    assert sorted((row.j, row.n) for row in cells_df.collect()) == [
        (0, None),
        (1, [5000, 5001, 5002]),
    ]
    chunks = sorted(
        chunks.withColumn("task", F.spark_partition_id()).collect(),
        key=lambda row: row.range_no,
    )
    assert [n for row in chunks for n in row.n] == [7, *range(7), *range(8, 5000)]
    assert (
        max(len(row.time) for row in chunks) == 100
        and len({row.task for row in chunks}) == 8
    )
    assert [n for n, row in enumerate(chunks) if row.is_first or row.is_last] == [
        0,
        len(chunks) - 1,
    ]


def test_multi_block_feature_is_read_in_chunks(spark, tmp_path):
    time_expr = "timestampadd(SECOND, id, TIMESTAMP_NTZ '2023-01-01') AS time"
    readings_df = spark.range(500_000).selectExpr(
        "0L AS i", "if(id < 2, id * 2, 1) AS j", time_expr, "id AS n"
    )
    tileset = Tileset(
        Schedule([(9, 1)]), tile_format="json", temporal_measures=sum_measures("n")
    )
    publish(
        Pyramid.build(readings_df.limit(0), FINE_GRID, tileset, readings_df),
        str(tmp_path),
    )
    first, *chunks, last = read_features(
        spark, tileset, str(tmp_path), {"n": "array<bigint>"}
    ).collect()
    assert (first[3:], last[3:]) == (([0], None, None), ([1], None, None))
    assert [row[4:] for row in chunks] == [(1, chunk_index) for chunk_index in range(3)]
    assert [n for row in chunks for n in row.n or []] == list(range(2, 500_000))


VECTORS = st.lists(
    st.none() | st.integers() | st.text(',[]{}":\\é', max_size=4), max_size=12
)


@settings(deadline=None)
@given(
    st.lists(
        st.dictionaries(st.text('a,["\\', max_size=3), VECTORS, max_size=3), max_size=3
    ),
    st.integers(1, 60),
)
def test_splitting_a_feature_collection_preserves_vectors(cells, block_size):
    point = {"type": "Point", "coordinates": [1, 2]}
    features = [
        {"type": "Feature", "geometry": point, "properties": vectors}
        for vectors in cells
    ]
    text = json.dumps(
        {"type": "FeatureCollection", "features": features},
        separators=(",", ":"),
        ensure_ascii=False,
    )
    reassembled = []
    for chunk in smaller_collections(blocks(text.encode(), block_size)):
        for feature in json.loads(chunk)["features"]:
            feature["properties"].pop("_cut", None)
            if not feature["properties"].pop("_piece", 0):
                reassembled.append(defaultdict(list))
            for name, values in feature["properties"].items():
                reassembled[-1][name] += values
    assert reassembled == cells


@given(st.lists(st.binary(max_size=300), max_size=5))
def test_independently_compressed_chunks_concatenate_into_one_gzip_member(chunks):
    stream = b"".join(concat_as_gzip(DeflatedChunk.of(chunk, 6) for chunk in chunks))
    assert (
        zlib.decompress(stream, wbits=31)
        == b"".join(iter_decompressed_blocks(stream, 7))
        == b"".join(chunks)
    )
