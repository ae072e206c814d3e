"""Splitting a backlog of files into micro-batches."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quadrille.streaming.feeds import ingest_new_files


@pytest.mark.parametrize(
    ("files", "files_per_batch", "batches"),
    [(1, 100, 2), (2, 100, 2), (3, 100, 2), (7, 100, 2), (7, 3, 3)],
)
def test_backlog_uses_extra_batches_only_when_batch_size_requires(
    spark, tmp_path, files, files_per_batch, batches
):
    feed_dir, received_batches = tmp_path / "feed", []
    feed_dir.mkdir()
    for n in range(files):
        pq.write_table(
            pa.table({"n": range(10 * n, 10 * n + 10)}),
            feed_dir / f"{n}.parquet",
            compression="none",
        )

    def collect_batch(batch_df, batch_id):
        received_batches.append([row.n for row in batch_df.collect()])

    batch_bytes = files_per_batch * (feed_dir / "0.parquet").stat().st_size
    ingest_new_files(
        spark,
        str(feed_dir),
        "n long",
        "n",
        collect_batch,
        str(tmp_path / "output"),
        batch_bytes,
    )
    assert len(received_batches) == batches and all(received_batches)
    assert sorted(n for batch in received_batches for n in batch) == list(
        range(10 * files)
    )
