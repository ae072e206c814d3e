from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quadrille.files import Folder, qualify_path
from quadrille.operators.pyramid import aggregate_by_keys, sum_measures
from quadrille.sinks.stored_table import Batch, StoredTable
from quadrille.sinks.tile_table import write_tile_table, tms_to_xyz
from quadrille.sinks.tile_tree import read_tile_tree, write_tile_tree
from quadrille.workspace import (
    materialize,
    require_shared_folder,
    run_concurrently,
    scratch_scope,
    get_shared_folder,
    create_local_df,
)
from tests.support import read_files_under


def add_up(rows):
    return aggregate_by_keys(rows, ["key"], sum_measures("n"))


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, "key long, n long")


@pytest.fixture
def table(spark, tmp_path, rows):
    return StoredTable(spark, str(tmp_path), {"shard": "key div 10"}).create(
        rows((1, 1), (2, 2), (11, 3), (-21, 4))
    )


def test_merge_rewrites_only_affected_partitions_and_keeps_old_files(
    table, rows, tmp_path
):
    files_before = read_files_under(tmp_path)
    snapshot_df = table.read()
    table.merge(rows((2, 10), (35, 5)), add_up)
    assert sorted(table.read().collect()) == [
        (-21, 4),
        (1, 1),
        (2, 12),
        (11, 3),
        (35, 5),
    ]
    files_after = read_files_under(tmp_path)
    assert files_before.items() <= files_after.items() and snapshot_df.count() == 4
    assert {
        Path(name).parent.name
        for name in files_after.keys() - files_before
        if "part-" in name
    } == {"shard=0", "shard=3"}
    assert [Path(folder).name for folder in table.obsolete_folders()] == ["shard=0"]


def test_reclaim_deletes_only_files_superseded_by_same_writer(
    spark, table, rows, tmp_path
):
    snapshot_df = table.read()
    table.merge(rows((2, 10)), add_up)
    assert table.reclaim(keep=1).obsolete_folders() and snapshot_df.count() == 4
    assert (
        not table.reclaim().obsolete_folders()
        and len(list(tmp_path.glob("_commits/*"))) == 1
    )
    assert sorted(
        spark.read.parquet(str(tmp_path)).select("key", "n").collect()
    ) == sorted(table.read().collect())

    first_run_files = read_files_under(tmp_path)
    second_writer = StoredTable(spark, str(tmp_path))
    for _ in range(2):
        second_writer.merge(rows((2, 10)), add_up)
    assert (
        len(second_writer.reclaim().obsolete_folders()) == 1
        and first_run_files.items() <= read_files_under(tmp_path).items()
    )
    assert second_writer.read().filter("key = 2").first().n == 32


def test_batch_merge_is_idempotent(table, rows):
    for batch in (
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 1),
        Batch("a", 0),
        Batch("b", 0),
    ):
        table.merge(rows((1, 100)), add_up, batch)
    assert table.read().filter("key = 1").first().n == 301


def test_failed_write_leaves_table_unchanged(table, rows):
    with pytest.raises(Exception, match="disk full"):
        table.rewrite(
            rows((1, 0)),
            lambda df: df.filter(F.raise_error("disk full").isNull()),
            Batch("a", 0),
        )
    assert table.read().count() == 4 and not table.has(Batch("a", 0))


def test_partitions_can_be_emptied(table, rows):
    table.replace_rows(table.read().select("key"), rows())
    assert table.read().collect() == [] and table.read().columns == ["key", "n"]


def test_create_overwrites_only_when_replace_is_set(table, rows):
    with pytest.raises(FileExistsError):
        table.create(rows((5, 5)))
    assert table.create(rows((5, 5)), replace=True).read().collect() == [(5, 5)]


def test_detects_concurrent_write_conflict(table, rows):
    def append_during_rewrite(df):
        table.append(rows((3, 3)))
        return df

    with pytest.raises(RuntimeError, match="another writer"):
        table.rewrite(rows((1, 0)), append_during_rewrite)
    assert table.read().count() == 5


def test_interrupted_write_leaves_no_partial_file_in_target_folder(
    spark, tmp_path, monkeypatch
):
    def fail_after_partial_write(self, path, content):
        Path(path).write_bytes(content[:2])
        raise OSError("interrupted")

    monkeypatch.setattr(Folder, "_put", fail_after_partial_write)
    with pytest.raises(OSError):
        Folder(qualify_path(spark, str(tmp_path / "tree")), drafts_outside=True).write(
            "1/2/3.json", b"content"
        )
    assert read_files_under(tmp_path) and not read_files_under(tmp_path / "tree")


def test_task_retries_do_not_lose_or_duplicate_tiles(spark, configure, tmp_path):
    def fail_first_attempt(batches):
        yield next(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        yield from batches

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    tiles_df = spark.range(60, numPartitions=2).selectExpr(
        "9 AS z", "id % 7 AS x", "id AS y", "unhex(hex(id)) AS tile"
    )
    flaky_df = tiles_df.mapInArrow(fail_first_attempt, tiles_df.schema)
    write_tile_tree(flaky_df, str(tmp_path / "tree"), "pbf")
    tree_df = read_tile_tree(spark, str(tmp_path / "tree")).drop("path")
    table_df = tms_to_xyz(write_tile_table(flaky_df, str(tmp_path / "table")).read())
    assert (
        sorted(tree_df.collect())
        == sorted(table_df.collect())
        == sorted(tiles_df.collect())
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir")) / "scratch"
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
    dirs_exist = [
        (scratch_dir / Path(df.inputFiles()[0]).parent.name).exists()
        for df in (unscoped_df, scoped_df)
    ]
    assert dirs_exist == [True, False]


def test_cluster_verifies_executors_can_read_local_path(spark, tmp_path):
    session = MagicMock(read=spark.read)
    session.sparkContext.master, session.sparkContext.defaultParallelism = "yarn", 3
    assert require_shared_folder(
        session, f"file:{tmp_path}/mounted"
    ) and not read_files_under(tmp_path)
    session.read = MagicMock(**{"option.side_effect": FileNotFoundError})
    with pytest.raises(RuntimeError, match="executors cannot read"):
        require_shared_folder(session, f"file:{tmp_path}/private")


def test_cluster_requires_checkpoint_dir():
    session = MagicMock()
    session.sparkContext.master = "yarn"
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    session.conf.get.return_value = "hdfs://cluster/shared/"
    assert get_shared_folder(session) == "hdfs://cluster/shared"
