"""Streaming file sources that read a table or landing folder in place."""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quadrille.files import Folder, qualify_path
from quadrille.sinks.stored_table import Batch
from quadrille.workspace import materialize, scratch_scope

# Processes one micro-batch. Must be idempotent, because the batch is replayed after a failure.
BatchSink = Callable[[DataFrame, Batch], None]

BATCH_BYTES = 4 << 30

# Number of table snapshots a sink retains after each batch, for readers that are still using them.
RETAINED_STATES = 4

_FILE_PATH_COLUMN = "_metadata.file_path"
_FILE_VERSION_SQL = (
    "concat(_metadata.file_size, '@', unix_millis(_metadata.file_modification_time))"
)
_MAX_SPANS = 1 << 12


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream files from a folder and its subfolders in size-limited batches, regardless of file age."""
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": batch_bytes,
        "maxFileAge": "100000d",
    }
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(folder)
    )


def start_feed(
    stream: DataFrame, sink: BatchSink, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that writes each micro-batch to a sink.

    ``every`` is a trigger interval such as '5 minutes'. Without it, the query processes the current backlog and stops.
    Keep the checkpoint and the sink's tables together: exactly-once recovery depends on their batch IDs matching.
    """
    checkpoint_uri = qualify_path(stream.sparkSession, checkpoint)

    def write(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            sink(batch_df, Batch(checkpoint_uri, batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_uri)
        .trigger(**trigger)
        .start()
    )


def write_to_landing(df: DataFrame, landing_dir: str, name: str) -> None:
    """Write a DataFrame to the subfolder ``name`` of a landing folder, unless it already exists.

    The data is staged in a hidden folder that is then renamed, so the file system must support renaming folders.
    """
    folder = Folder(qualify_path(df.sparkSession, landing_dir))
    if not folder.exists(name):
        staging_name = f"_{name}-{uuid.uuid4().hex}"
        df.write.parquet(f"{landing_dir}/{staging_name}")
        folder.rename(staging_name, name)


def ingest_new_files(
    spark: SparkSession,
    table_path: str,
    schema: StructType | str,
    arrival_col: str,
    sink: BatchSink,
    output: str,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Stream a Parquet table's files into a sink, skipping those ingested by earlier runs with the same output.

    Progress is tracked per file, so late rows in new files are still ingested. A batch is limited to ``batch_bytes``
    and to half of the table, rounded to the nearest file. Larger files are split into ranges of ``arrival_col``, which
    must be non-null.

    If the table has moved or an ingested file has been replaced, everything is reprocessed under a new checkpoint. To
    avoid double counting in that case, the sink must be idempotent or be wrapped in `DeduplicatingSink`.
    """
    table_path = qualify_path(spark, table_path)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table_path)
    )
    total_bytes, max_file_bytes = listing.agg(
        F.zeroifnull(F.sum("length")), F.zeroifnull(F.max("length"))
    ).first()
    # Rounding both halves down would leave one extra file, whose scattered rows cost the sink as much as a full batch.
    max_bytes, trigger_bytes = (
        min(batch_bytes, size // 2 + 1)
        for size in (total_bytes, total_bytes + max_file_bytes)
    )
    checkpoint = _resolve_checkpoint(
        qualify_path(spark, f"{output}/checkpoints"), table_path, listing
    )
    plans = Folder(f"{checkpoint}/plans")

    def process_batch_by_range(batch_df: DataFrame, batch: Batch) -> None:
        """Send each range to the sink. Ranges are persisted first so that a replayed batch is split the same way."""
        plan_name = f"{batch.number}.json"
        if not plans.exists(plan_name):
            versions = dict(batch_df.select("_path", "_version").distinct().collect())
            ranges = build_arrival_ranges(
                batch_df, arrival_col, _count_required_ranges(versions, max_bytes)
            )
            plans.write(
                plan_name,
                json.dumps(
                    {"table": table_path, "files": versions, "spans": ranges}
                ).encode(),
            )
        sub_batches = _split_by_ranges(
            batch_df.drop("_path", "_version"),
            json.loads(plans.read(plan_name))["spans"],
        )
        for sub_batch_id, sub_batch_df in enumerate(
            sub_batches, batch.number * _MAX_SPANS
        ):
            with scratch_scope():
                sink(sub_batch_df, Batch(batch.feed, sub_batch_id))

    # A streaming source requires a folder or a glob, and the glob also matches a single-file table.
    pattern = re.sub(r"[^/]+\Z", r"{\g<0>}", table_path)
    stream = read_landing_stream(spark, pattern, schema, trigger_bytes).selectExpr(
        "*", f"{_FILE_PATH_COLUMN} _path", f"{_FILE_VERSION_SQL} _version"
    )
    start_feed(stream, process_batch_by_range, checkpoint).awaitTermination()


def build_arrival_ranges(df: DataFrame, arrival_col: str, n_ranges: int) -> list[str]:
    """Build SQL predicates that split a column into at most ``n_ranges`` ascending ranges with similar row counts."""
    if n_ranges < 2:
        return ["true"]
    quantiles = F.percentile_approx(
        arrival_col, [n / n_ranges for n in range(1, n_ranges)], 100 * n_ranges
    )
    bounds = df.agg(F.array_distinct(quantiles).cast("array<string>")).first()[0] or []
    filters = [
        f"{arrival_col} <= CAST('{bound}' AS {df.schema[arrival_col].dataType.simpleString()})"
        for bound in bounds
    ]
    return [
        f"NOT ({start}) AND {end}"
        for start, end in pairwise(["false", *filters, "true"])
    ]


def _split_by_ranges(df: DataFrame, ranges: list[str]) -> list[DataFrame]:
    """Return one DataFrame per range. With more than two, one partitioned write is cheaper than a scan per range."""
    if len(ranges) <= 2:
        return list(map(df.where, ranges))
    cases = " ".join(
        f"WHEN {predicate} THEN {index}" for index, predicate in enumerate(ranges)
    )
    partitioned_df = materialize(
        df.withColumn("span_no", F.expr(f"CASE {cases} END")), "span_no"
    )
    return [
        partitioned_df.filter(F.col("span_no") == index).drop("span_no")
        for index in range(len(ranges))
    ]


def _count_required_ranges(versions: dict[str, str], max_bytes: int) -> int:
    """Return the number of ranges to split a batch into, which is 1 unless a single file exceeds ``max_bytes``."""
    sizes = [int(version.partition("@")[0]) for version in versions.values()]
    return (
        min(math.ceil(sum(sizes) / max_bytes), _MAX_SPANS)
        if max(sizes, default=0) > max_bytes
        else 1
    )


def _resolve_checkpoint(root: str, table_path: str, listing: DataFrame) -> str:
    """Return the latest checkpoint path, or a new one if the table has moved or an ingested file has changed.

    The file count and batch history are both unbounded, so the plans are read and joined to the listing on executors.
    """
    latest = max(map(int, Folder(root).names()), default=0)
    if not Folder(root).exists(f"{latest}/plans"):
        return f"{root}/{latest}"
    reader = listing.sparkSession.read.schema(
        "`table` string, files map<string, string>"
    )
    plans = reader.json(f"{root}/{latest}/plans", mode="FAILFAST")
    ingested = plans.select("table", F.explode_outer("files").alias("path", "taken"))
    joined = ingested.join(
        listing.selectExpr(
            f"{_FILE_PATH_COLUMN} AS path", f"{_FILE_VERSION_SQL} AS present"
        ),
        "path",
        "left",
    )
    changes = joined.filter(
        (F.col("table") != table_path) | (F.col("taken") != F.col("present"))
    )
    return f"{root}/{latest if changes.isEmpty() else latest + 1}"
