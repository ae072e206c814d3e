"""Streaming jobs that maintain running totals from readings and census files. Each job returns its stored totals.

When rerun with the same ``output``, a job processes only new files, at most ``batch_bytes`` per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadrille.functions.times import truncate_to_day, truncate_to_hour
from quadrille.grid import CELL_KEY, LEVEL_CELL_KEY
from quadrille.jobs.census_loading import add_line_positions
from quadrille.jobs.inputs import (
    FINE_GRID,
    MAINLAND_GRID,
    MAINLAND_ZOOMS,
    READING_ZOOMS,
    TICKETS,
    stream_table,
)
from quadrille.operators.pyramid import (
    as_zoom_level,
    build_pyramid,
    coarsen,
    aggregate_by_keys,
    sum_measures,
)
from quadrille.operators.tiling import assign_tiles
from quadrille.sinks.layouts import level_region_layout
from quadrille.sinks.stored_table import Batch
from quadrille.sources.census_files import (
    filter_valid_lines,
    number_lines,
    materialize_parsed_lines,
    refused_lines,
    with_source_metadata,
)
from quadrille.sources.tables import SCHEMAS, read_table
from quadrille.streaming.feeds import (
    BATCH_BYTES,
    BatchSink,
    read_landing_stream,
    start_feed,
)
from quadrille.streaming.totals import (
    DeduplicatingSink,
    RunningTotalsSink,
    AppendSink,
    fan_out,
)
from quadrille.workspace import (
    materialize,
    resolve_output_folder,
    scratch_scope,
    create_local_df,
)

_READING_AGGREGATES = sum_measures("readings", *TICKETS)
_DAY_GROUPING = {"reading_day": "reading_day"}


def _add_daily_columns(readings: DataFrame) -> DataFrame:
    return readings.withColumns(
        {"reading_day": truncate_to_day("ts"), "readings": F.lit(1)}
    )


def _stream_readings(
    data_dir: str,
    output: str,
    batch_bytes: int,
    totals_sink: RunningTotalsSink,
    *extra_sinks: BatchSink,
) -> DataFrame:
    """Deduplicate new readings, write them to the totals sink and any extra sinks, and return the totals."""
    spark = totals_sink.table.spark
    daily_layout = {"day": "date(received_at)"}
    readings = create_local_df(spark, [], SCHEMAS["cell_readings"])
    dedup_sink = DeduplicatingSink(
        f"{output}/taken",
        readings,
        fan_out(totals_sink, *extra_sinks),
        ["reading_id"],
        "received_at",
        daily_layout,
    )
    stream_table(
        spark, data_dir, "cell_readings", "received_at", dedup_sink, output, batch_bytes
    )
    totals_sink.table.reclaim()
    return totals_sink.read()


def daily_readings_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally merge readings into daily cell totals, updating earlier days when late rows arrive."""
    output = resolve_output_folder(spark, output, "daily-readings")
    readings = read_table(spark, data_dir, "cell_readings")
    totals_sink = RunningTotalsSink(
        f"{output}/totals",
        readings,
        summarize=lambda df: _add_daily_columns(df).withColumnRenamed(
            "received_at", "last_received_at"
        ),
        keys=[*CELL_KEY, "reading_day"],
        measures=_READING_AGGREGATES | {"last_received_at": "max"},
        layout=_DAY_GROUPING,
    )
    return _stream_readings(data_dir, output, batch_bytes, totals_sink)


def stream_temporal_pyramid(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update daily totals at every zoom level as readings arrive."""
    output = resolve_output_folder(spark, output, "live-pyramid")
    readings = read_table(spark, data_dir, "cell_readings")
    totals_sink = RunningTotalsSink(
        f"{output}/totals",
        readings,
        summarize=lambda df: build_pyramid(
            _add_daily_columns(df),
            FINE_GRID,
            READING_ZOOMS,
            _READING_AGGREGATES,
            by=["reading_day"],
        ),
        keys=[*LEVEL_CELL_KEY, "reading_day"],
        measures=_READING_AGGREGATES,
        layout=_DAY_GROUPING,
    )
    return _stream_readings(data_dir, output, batch_bytes, totals_sink)


def _aggregate_tile_windows(readings: DataFrame) -> DataFrame:
    """Aggregate readings by tile and hour, then emit each row for the three sliding windows containing that hour."""
    tiled_df = assign_tiles(
        as_zoom_level(_add_daily_columns(readings), FINE_GRID, 14), FINE_GRID
    ).withColumn("hour", truncate_to_hour("ts"))
    hourly_df = aggregate_by_keys(tiled_df, ["x", "y", "hour"], _READING_AGGREGATES)
    return hourly_df.withColumn(
        "window_start", F.window("hour", "3 hours", "1 hour")["start"]
    )


def stream_tile_activity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Aggregate parking activity per zoom 14 tile over three-hour sliding windows for a live heat map."""
    output = resolve_output_folder(spark, output, "tile-activity")
    readings = read_table(spark, data_dir, "cell_readings")
    totals_sink = RunningTotalsSink(
        f"{output}/totals",
        readings,
        summarize=_aggregate_tile_windows,
        keys=["x", "y", "window_start"],
        measures=_READING_AGGREGATES,
        layout={"day": "date(window_start)"},
    )
    return _stream_readings(data_dir, output, batch_bytes, totals_sink)


def stream_late_readings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Publish hourly cell totals with a one-hour grace period, and store late readings separately for backfill."""
    output = resolve_output_folder(spark, output, "hourly-readings")
    readings = read_table(spark, data_dir, "cell_readings")
    is_late = F.col("received_at") >= truncate_to_hour("ts") + F.expr(
        "INTERVAL 2 HOURS"
    )
    hourly_columns = {
        "hour_start": truncate_to_hour("ts"),
        "on_time": (~is_late).cast("int"),
        "late": is_late.cast("int"),
    }
    totals_sink = RunningTotalsSink(
        f"{output}/totals",
        readings,
        summarize=lambda df: df.withColumns(
            hourly_columns | {name: F.when(~is_late, F.col(name)) for name in TICKETS}
        ),
        keys=[*CELL_KEY, "hour_start"],
        measures=sum_measures("on_time", "late", *TICKETS),
        layout={"day": "date(hour_start)"},
    )
    late_sink = AppendSink(f"{output}/late", readings, lambda df: df.filter(is_late))
    return _stream_readings(data_dir, output, batch_bytes, totals_sink, late_sink)


@scratch_scope()
def stream_demand_per_resident(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track daily resident tickets per capita for each 400 m cell."""
    output = resolve_output_folder(spark, output, "resident-demand")
    readings = read_table(spark, data_dir, "cell_readings")
    population_df = materialize(
        coarsen(read_table(spark, data_dir, "grid_cells"), 8, sum_measures("pop"))
    )

    def aggregate_and_join_population(df: DataFrame) -> DataFrame:
        return coarsen(
            _add_daily_columns(df), 8, sum_measures("residents"), by=["reading_day"]
        ).join(population_df, CELL_KEY, "left")

    totals_sink = RunningTotalsSink(
        f"{output}/totals",
        readings,
        summarize=aggregate_and_join_population,
        keys=[*CELL_KEY, "reading_day"],
        measures={"residents": "sum", "pop": "max"},
        layout=_DAY_GROUPING,
        derived={"per_inhabitant": "try_divide(residents, pop)"},
    )
    return _stream_readings(data_dir, output, batch_bytes, totals_sink)


def _build_census_sinks(
    spark: SparkSession, output: str
) -> tuple[RunningTotalsSink, BatchSink]:
    """Return the population pyramid sink and a deduplicating sink that routes each line to it or to quarantine."""
    empty_lines_df = create_local_df(spark, [], SCHEMAS["cell_lines"])
    measures = sum_measures("line_count", "pop")

    def build_population_pyramid(df: DataFrame) -> DataFrame:
        cells = filter_valid_lines(df).withColumns(
            {"line_count": F.lit(1), "pop": F.col("ind_c")}
        )
        return build_pyramid(cells, MAINLAND_GRID, MAINLAND_ZOOMS, measures)

    empty_parsed_df = add_line_positions(empty_lines_df)
    pyramid_sink = RunningTotalsSink(
        f"{output}/pyramid",
        empty_parsed_df,
        build_population_pyramid,
        LEVEL_CELL_KEY,
        measures,
        level_region_layout(),
    )
    fan_out_sink = fan_out(
        pyramid_sink, AppendSink(f"{output}/quarantine", empty_parsed_df, refused_lines)
    )

    def process_batch(df: DataFrame, batch: Batch) -> None:
        fan_out_sink(
            materialize_parsed_lines(add_line_positions(df), *CELL_KEY, "ind_c"), batch
        )

    return pyramid_sink, DeduplicatingSink(
        f"{output}/taken",
        empty_lines_df,
        process_batch,
        ["file_name", "line_no"],
        "file_name",
    )


def stream_cell_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally ingest census cell lines into a population pyramid. Invalid lines are quarantined."""
    output = resolve_output_folder(spark, output, "live-census")
    pyramid_sink, dedup_sink = _build_census_sinks(spark, output)
    stream_table(
        spark, data_dir, "cell_lines", "line_id", dedup_sink, output, batch_bytes
    )
    pyramid_sink.table.reclaim()
    return pyramid_sink.read()


def start_cell_folder_stream(
    spark: SparkSession,
    input_dir: str,
    output: str,
    trigger_interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> tuple[StreamingQuery, RunningTotalsSink]:
    """Start the `stream_cell_files` pipeline on a folder of CSV files. Return the running query and its pyramid sink."""
    pyramid_sink, dedup_sink = _build_census_sinks(spark, output)
    stream_df = with_source_metadata(
        read_landing_stream(spark, input_dir, "value string", batch_bytes, "text")
    )
    query = start_feed(
        stream_df,
        lambda df, batch: dedup_sink(number_lines(df), batch),
        f"{output}/checkpoint",
        trigger_interval,
    )
    return query, pyramid_sink
