"""Tile table reads and writes buffer only a few megabytes in Python, regardless of table size."""

from quadrille.grid import Schedule
from quadrille.jobs.inputs import FINE_GRID
from quadrille.operators.pyramid import sum_measures
from quadrille.operators.tile_stream import _assemble_tiles
from quadrille.plans import export
from quadrille.tileset import Tileset


def test_encoded_tiles_are_emitted_in_bounded_batches():
    chunks = (((9, 0, y), 1, bytes(100_000)) for y in range(200))
    batch_sizes = [len(columns[-1]) for columns in _assemble_tiles(chunks)]
    assert sum(batch_sizes) == 200 and max(batch_sizes) <= 40


def test_large_tile_table_is_decoded_across_many_partitions(
    spark, tmp_path, monkeypatch
):
    cells = spark.range(400).selectExpr(
        "id div 20 * 50 AS i", "id % 20 * 50 AS j", "id AS n"
    )
    tileset = Tileset(Schedule([(14, 1)]), sum_measures("n"))
    output = str(tmp_path)
    export.publish(export.Pyramid.build(cells, FINE_GRID, tileset), output)
    expected = export.read_features(spark, tileset, output, {"n": "bigint"}).collect()
    monkeypatch.setattr(export, "PORTION_BYTES", 500)
    partitioned_df = export.read_features(spark, tileset, output, {"n": "bigint"})
    assert partitioned_df.rdd.getNumPartitions() > 100
    assert sorted(partitioned_df.collect()) == sorted(expected) and {
        row.n for row in expected
    } == set(range(400))
