import os
import random
import shutil
from datetime import datetime, timedelta
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quadrille.grid import GridSpec, Schedule
from quadrille.jobs import census_loading, feeds, inputs_sql, stored_tiles, updates
from quadrille.jobs.inputs import FINE_GRID
from quadrille.operators.pyramid import build_pyramid, sum_measures
from quadrille.plans.refresh import LiveTileset, StoredGrid, StoredPyramid
from quadrille.sinks.stored_table import Batch, StoredTable
from quadrille.sources.census_files import read_lines
from quadrille.sources.tables import SCHEMAS
from quadrille.streaming.feeds import (
    build_arrival_ranges,
    ingest_new_files,
    write_to_landing,
    read_landing_stream,
    start_feed,
)
from quadrille.streaming.tiles import TileUpdateSink
from quadrille.streaming.totals import DeduplicatingSink, RunningTotalsSink
from quadrille.tileset import Tileset
from quadrille.workspace import create_local_df
from tests.support import assert_same_rows, connect_duckdb, fail_every_write_once

CELL_SCHEMA = "i long, j long, pop double"
CHANGE_SCHEMA = f"{CELL_SCHEMA}, is_deleted boolean"
MONDAY = datetime(2024, 3, 4)


def cells_to_rows(cells):
    return [(*position, value) for position, value in cells.items()]


def changed(cells, changes):
    upserted = cells | {(i, j): value for i, j, value, _ in changes}
    return {
        cell: value
        for cell, value in upserted.items()
        if (*cell, None, True) not in changes
    }


@pytest.mark.parametrize("aggregate", ["max", "avg"])
def test_incremental_pyramid_refresh_matches_full_rebuild(spark, tmp_path, aggregate):
    rng = random.Random(7)
    schedule = Schedule([(9, 1), (8, 3), (7, 1), (5, 5)])
    cells = {
        cell: rng.random()
        for cell in product(range(1015, 1035), range(-9, 9))
        if rng.random() < 0.5
    }
    cells |= {(1023, 0): 99.0, (900, 900): 1.0}
    changes = [
        (1023, 0, 0.5, False),
        (900, 900, None, True),
        (-70, 3, None, False),
        (5, 5, None, True),
    ]
    pyramid = StoredPyramid(
        spark, str(tmp_path), FINE_GRID, schedule, {"pop": aggregate}
    )
    pyramid.create(create_local_df(spark, cells_to_rows(cells), CELL_SCHEMA))
    updated = create_local_df(
        spark, cells_to_rows(changed(cells, changes)), CELL_SCHEMA
    )
    rebuilt = build_pyramid(updated, FINE_GRID, schedule, pyramid.measures)
    for _ in range(2):
        pyramid.refresh(create_local_df(spark, changes, CHANGE_SCHEMA))
        assert_same_rows(pyramid.read().collect(), rebuilt.collect())


def test_tile_refresh_matches_full_rebuild_and_preserves_unaffected_files(
    spark, tmp_path
):
    spec = GridSpec(338000, 7690000, 200, 32740)
    tileset = Tileset(Schedule.halving(11, 10), sum_measures("pop"))
    cells = dict.fromkeys([*product(range(-30, 30), range(-2, 2)), (12000, 900)], 1.0)
    changes = [
        *((i, 0, None, True) for i in range(-30, 0)),
        (-200, -200, 5.0, False),
        (-1, -1, 7.0, False),
    ]
    live, rebuilt = (
        LiveTileset(spark, str(tmp_path / name), spec, tileset) for name in "ab"
    )
    live.create(create_local_df(spark, cells_to_rows(cells), CELL_SCHEMA))
    initial_files = set(live.tiles.read().inputFiles())
    live.apply(create_local_df(spark, changes, CHANGE_SCHEMA))
    rebuilt.create(
        create_local_df(spark, cells_to_rows(changed(cells, changes)), CELL_SCHEMA)
    )
    assert sorted(live.tiles.read().collect()) == sorted(rebuilt.tiles.read().collect())
    assert len(initial_files & set(live.tiles.read().inputFiles())) >= 2


def test_out_of_order_update_does_not_restore_deleted_cell(spark, tmp_path):
    grid = StoredGrid(spark, str(tmp_path), ["pop"])
    grid.create(create_local_df(spark, [(0, 0, 1.0), (0, 1, 2.0)], CELL_SCHEMA))
    for update in [
        (1, 0, 0, True, None, None, None, MONDAY + timedelta(1)),
        (2, 0, 0, False, 9.0, None, None, MONDAY),
    ]:
        grid.merge(create_local_df(spark, [update], SCHEMAS["cell_updates"]))
    assert grid.read().collect() == [(0, 1, 2.0, None)]


@pytest.mark.parametrize("fails", ["before the totals", "after the totals"])
def test_restarted_stream_counts_each_reading_exactly_once(spark, tmp_path, fails):
    def make_readings(*ids):
        rows = [
            (n, MONDAY + timedelta(n % 2), MONDAY + timedelta(microseconds=n))
            for n in ids
        ]
        return create_local_df(
            spark, rows, "reading_id long, ts timestamp_ntz, received_at timestamp_ntz"
        )

    def summarize(df):
        return df.selectExpr("date(ts) AS day", "1 AS readings")

    totals = RunningTotalsSink(
        str(tmp_path / "totals"),
        make_readings(),
        summarize,
        ["day"],
        sum_measures("readings"),
        {"day": "day"},
    )

    def failing_sink(df, batch):
        if fails == "after the totals":
            totals(df, batch)
        raise OSError("machine lost")

    def run_stream(sink):
        stream = read_landing_stream(
            spark, str(tmp_path / "landing"), make_readings().schema
        )
        dedup_sink = DeduplicatingSink(
            str(tmp_path / "ledger"),
            make_readings(),
            sink,
            ["reading_id"],
            "received_at",
        )
        start_feed(stream, dedup_sink, str(tmp_path / "checkpoint")).awaitTermination()

    write_to_landing(make_readings(1, 1, 2), str(tmp_path / "landing"), "first")
    make_readings(7).write.parquet(str(tmp_path / "landing/_unfinished"))
    run_stream(totals)
    write_to_landing(make_readings(1, 3, 5, 5), str(tmp_path / "landing"), "second")
    with pytest.raises(StreamingQueryException, match="machine lost"):
        run_stream(failing_sink)
    write_to_landing(make_readings(2, 3), str(tmp_path / "landing"), "only copies")
    run_stream(totals)
    assert [row.readings for row in sorted(totals.read().collect())] == [1, 3]


def test_running_stream_picks_up_new_landing_files(spark, tmp_path):
    cells = create_local_df(spark, [(0, 0, 1.0)], CELL_SCHEMA)
    sink = TileUpdateSink(
        str(tmp_path),
        cells,
        FINE_GRID,
        Tileset(Schedule([(14, 1)]), sum_measures("pop"), tile_format="json"),
    )
    (tmp_path / "landing").mkdir()
    stream = read_landing_stream(
        spark, str(tmp_path / "landing"), SCHEMAS["cell_updates"]
    )
    query = start_feed(stream, sink, str(tmp_path / "checkpoint"), every="1 second")
    try:
        changes = [
            (1, 0, 0, True, None, None, None, MONDAY),
            (2, 0, 500, False, 4.0, None, None, MONDAY),
        ]
        write_to_landing(
            create_local_df(spark, changes, SCHEMAS["cell_updates"]),
            str(tmp_path / "landing"),
            "moves",
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert [row.tile_column for row in sink.live.tiles.read().collect()] == [8310]


@pytest.mark.parametrize("values", [[], [5, 5], [1, 2], list(range(100))])
def test_arrival_ranges_cover_all_rows_in_order(spark, values):
    df = create_local_df(spark, zip(values), "arrival long")
    batches = [
        sorted(df.filter(predicate).collect())
        for predicate in build_arrival_ranges(df, "arrival", 3)
    ]
    assert [row.arrival for batch in batches for row in batch] == values
    assert sum(map(bool, batches)) == min(len(set(values)), 3)


def test_batches_are_bounded_and_progress_is_tracked_per_file(spark, tmp_path):
    (tmp_path / "table").mkdir()

    def write_file(name, values, days_old=0):
        path = tmp_path / "table" / name
        pq.write_table(
            pa.table({"n": values}), path, compression="none", use_dictionary=False
        )
        os.utime(path, (0, path.stat().st_mtime - 86400 * days_old))

    def ingest_batches():
        batches = []

        def sink(df, _):
            batches.append(sorted(row.n for row in df.collect()))

        ingest_new_files(
            spark,
            str(tmp_path / "table"),
            "n long",
            "n",
            sink,
            str(tmp_path / "output"),
            batch_bytes=10_000,
        )
        return batches

    write_file("small", range(1000), days_old=1)
    write_file("large", range(1000, 4000))
    batches = ingest_batches()
    assert (
        sum(batches, []) == list(range(4000))
        and len(batches) == 4
        and max(map(len, batches)) < 1100
    )
    (tmp_path / "table/large").unlink()
    write_file("backdated", [7], days_old=400)
    assert ingest_batches() == [[7]] and ingest_batches() == []
    write_file("backdated", [7, 8])
    assert [7, 8] in ingest_batches()


def test_late_reading_does_not_rewrite_day_partition(spark, tmp_path):
    day_df = spark.range(50_000).selectExpr(
        "DATE '2024-03-04' AS day", "xxhash64(id) AS cell", "1L AS n"
    )
    totals = RunningTotalsSink(
        str(tmp_path),
        day_df,
        lambda df: df,
        ["day", "cell"],
        sum_measures("n"),
        {"day": "day"},
    )
    totals(day_df, Batch("feed", 0))
    initial_files = set(totals.table.read().inputFiles())
    for batch_id in range(1, 5):
        totals(day_df.filter("cell = xxhash64(0L)"), Batch("feed", batch_id))
    files = set(totals.table.read().inputFiles())
    assert initial_files < files and len(files - initial_files) == 1
    assert totals.read().selectExpr("count(*)", "max(n)").first() == (50_000, 5)


def test_update_rewrites_only_one_region_of_configured_size(spark, tmp_path):
    grid = StoredGrid(spark, str(tmp_path), ["pop"], region_cells=256)
    grid.create(spark.range(-500, 500).selectExpr("id AS i", "0L AS j", "1D AS pop"))
    grid.merge(
        create_local_df(
            spark, [(1, 0, 0, False, 9.0, None, None, MONDAY)], SCHEMAS["cell_updates"]
        )
    )
    assert grid.table.read_last_write().count() == 256


def test_expiry_list_is_written_before_tiles_and_preserved_on_retry(
    spark, runs, tmp_path, monkeypatch
):
    baseline = runs(updates.tile_table_refresh)
    replace_rows = StoredTable.replace_rows

    def failing_replace_rows(table, *args):
        if str(tmp_path) in table.path:
            raise OSError("machine lost")
        replace_rows(table, *args)

    def assert_same_table(name):
        assert_same_rows(
            StoredTable(spark, str(tmp_path / name)).read().collect(),
            baseline.table(name).collect(),
        )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="machine lost"):
        patch.setattr(StoredTable, "replace_rows", failing_replace_rows)
        updates.tile_table_refresh(spark, runs.data_dir, str(tmp_path))
    assert_same_table("expired")
    for _ in range(2):
        assert_same_rows(
            updates.tile_table_refresh(spark, runs.data_dir, str(tmp_path)).collect(),
            baseline.rows,
        )
    assert_same_table("expired")
    assert_same_table("tiles")
    assert {row.outcome for row in baseline.table("expired").collect()} == {
        "added",
        "removed",
        "rewritten",
    }


def test_tile_refresh_recovers_from_failure_before_each_write(spark, runs, tmp_path):
    baseline = runs(updates.tile_table_refresh)
    output = str(tmp_path)
    assert (
        fail_every_write_once(
            lambda: updates.tile_table_refresh(spark, runs.data_dir, output), tmp_path
        )
        == 7
    )
    for name in ("pyramid", "tiles", "expired"):
        assert_same_rows(
            StoredTable(spark, f"{output}/{name}").read().collect(),
            baseline.table(name).collect(),
        )
    metadata = StoredTable(spark, f"{output}/metadata").read()
    expected = baseline.table("metadata")
    assert_same_rows(
        *(df.filter("name != 'center'").collect() for df in (metadata, expected))
    )
    centre_expr = "cast(split(value, ',') AS array<double>)"
    assert_same_rows(
        *(
            df.filter("name = 'center'").selectExpr(centre_expr).first()
            for df in (metadata, expected)
        )
    )


@pytest.mark.parametrize(
    "job",
    [
        feeds.daily_readings_merge,
        feeds.stream_cell_files,
        updates.grid_upsert,
        stored_tiles.tile_store_merge,
    ],
)
def test_job_is_idempotent(spark, runs, job):
    run = runs(job)
    assert_same_rows(job(spark, runs.data_dir, str(run.output)).collect(), run.rows)


RESUMABLE_JOBS = {
    feeds.daily_readings_merge: "cell_readings",
    feeds.stream_temporal_pyramid: "cell_readings",
    feeds.stream_tile_activity: "cell_readings",
    feeds.stream_late_readings: "cell_readings",
    feeds.stream_demand_per_resident: "cell_readings",
    feeds.stream_cell_files: "cell_lines",
    updates.grid_upsert: "cell_updates",
    updates.stream_tile_updates: "cell_updates",
    stored_tiles.tile_store_merge: "tile_store",
}


@pytest.fixture(scope="module")
def resumed(runs, tmp_path_factory):
    """Run each job on a random subset of its input, then on the full input, and return result futures by job.

    Duplicates, tied timestamps, editions and tilesets are all split across the two runs.
    """

    def run_incrementally(job, table_name, data_dir):
        table = pq.read_table(f"{runs.data_dir}/{table_name}.parquet")
        rng = random.Random(1)
        split_ids = [rng.randrange(2) for _ in range(len(table))]
        shutil.copy(f"{runs.data_dir}/grid_cells.parquet", data_dir)
        (data_dir / f"{table_name}.parquet").mkdir()
        for split_id in range(2):
            pq.write_table(
                table.filter([n == split_id for n in split_ids]),
                data_dir / f"{table_name}.parquet/{split_id}.parquet",
            )
            result = job(runs.spark, str(data_dir), str(data_dir / "output"))
        return result.collect()

    data_dirs = {job: tmp_path_factory.mktemp("resumed") for job in RESUMABLE_JOBS}
    return {
        job: runs.submit(run_incrementally, job, name, data_dirs[job])
        for job, name in RESUMABLE_JOBS.items()
    }


@pytest.mark.parametrize("job", RESUMABLE_JOBS)
def test_incremental_runs_match_full_run(runs, resumed, job):
    assert_same_rows(resumed[job].result(), runs(job).rows)


@pytest.mark.parametrize(
    "job", [feeds.daily_readings_merge, stored_tiles.tile_store_merge]
)
def test_relocated_source_with_new_rows_is_not_double_counted(
    spark, runs, tmp_path, job
):
    sample_query = f"FROM {RESUMABLE_JOBS[job]} USING SAMPLE 80 PERCENT (bernoulli, 1)"
    connect_duckdb(runs.data_dir).execute(
        f"COPY ({sample_query}) TO '{tmp_path}/{RESUMABLE_JOBS[job]}.parquet'"
    )
    job(spark, str(tmp_path), str(tmp_path / "output"))
    assert_same_rows(
        job(spark, runs.data_dir, str(tmp_path / "output")).collect(), runs(job).rows
    )


@pytest.mark.parametrize("route", ["folder", "table of lines"])
def test_new_larger_csv_file_is_counted_once(spark, tmp_path, route):
    csv_dir = tmp_path / "csv"
    output = str(tmp_path / "output")
    csv_dir.mkdir()
    for name, count in (("b", 10), ("a", 30)):
        (csv_dir / f"{name}.csv").write_text(
            f"LAEA200M_N{count}E0,,,1,1\n" * count + "bad line\n"
        )
        if route == "folder":
            query, pyramid = feeds.start_cell_folder_stream(spark, str(csv_dir), output)
            query.awaitTermination()
            levels = pyramid.read()
        else:
            read_lines(spark, str(csv_dir)).write.mode("overwrite").parquet(
                str(tmp_path / "cell_lines.parquet")
            )
            levels = feeds.stream_cell_files(spark, str(tmp_path), output)
    assert dict(levels.filter("z = 11").select("i", "line_count").collect()) == {
        10: 10,
        30: 30,
    }
    quarantined = StoredTable(spark, f"{output}/quarantine").read().collect()
    assert sorted((row.file_name[-5:], row.line_no) for row in quarantined) == [
        ("a.csv", 31),
        ("b.csv", 11),
    ]


def test_census_edition_merge_is_idempotent(spark, runs):
    run = runs(census_loading.census_edition_merge)
    expected = [(row.id, row.new_ind_c) for row in run.rows if row.outcome != "deleted"]
    initial_files = run.table("cells").inputFiles()
    rerun_df = census_loading.census_edition_merge(
        spark, runs.data_dir, str(run.output)
    )
    assert {row.outcome for row in rerun_df.collect()} == {"unchanged"}
    assert set(run.table("cells").inputFiles()) == set(initial_files)
    assert_same_rows(run.table("cells").collect(), expected)


def test_streams_record_late_and_quarantined_rows_exactly_once(runs):
    late_sql = f"SELECT reading_id FROM ({inputs_sql.READINGS}) WHERE received_at >= hour_start + INTERVAL 2 HOUR"
    assert_same_rows(
        runs(feeds.stream_late_readings).table("late").select("reading_id").collect(),
        runs.sql(late_sql),
    )
    valid_sql = inputs_sql.filter_located_cells(inputs_sql.CELL_LINES)
    rejected_sql = f"SELECT file_name, line_no FROM cell_lines ANTI JOIN ({valid_sql}) USING (line_id)"
    quarantined = (
        runs(feeds.stream_cell_files).table("quarantine").select("file_name", "line_no")
    )
    assert_same_rows(quarantined.collect(), runs.sql(rejected_sql))
