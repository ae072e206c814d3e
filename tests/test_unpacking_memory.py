"""Exporting a tile store buffers only a few megabytes in Python, regardless of the number of tiles per task."""

from quadrille.operators import payloads
from quadrille.plans.editions import export_tile_store
from quadrille.sinks.tile_tree import read_tile_trees
from quadrille.sources.tables import SCHEMAS
from quadrille.workspace import create_local_df


def test_input_and_output_batch_sizes_are_bounded(spark, tmp_path, monkeypatch):
    map_batches = payloads.map_batches
    max_batch_rows = 40

    def checked_map_batches(df, schema, func):
        def check_sizes(batches, count_rows):
            for batch in batches:
                if count_rows(batch) > max_batch_rows:
                    raise MemoryError(f"{count_rows(batch)} tiles at once")
                yield batch

        return map_batches(
            df,
            schema,
            lambda batches: check_sizes(
                func(check_sizes(batches, len)), lambda columns: len(columns[0])
            ),
        )

    monkeypatch.setattr(payloads, "map_batches", checked_map_batches)
    # Synthetic payloads: 100 kB of zeros each.
    rows = [(n, "homes", 1, "pbf", 9, 0, n, bytes(100_000)) for n in range(200)]
    session = spark.newSession()
    store = create_local_df(session, rows, SCHEMAS["tile_store"]).coalesce(1)
    files = read_tile_trees(export_tile_store(store, str(tmp_path)))
    assert files.selectExpr("count(DISTINCT path)", "sum(length(tile))").collect() == [
        (200, 20_000_000)
    ]
    assert session.conf.get(payloads.BATCH_SETTING, None) is None
