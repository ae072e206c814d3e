"""Parallel reader for CSV files whose quoted fields may contain line breaks.

Whether a line starts inside quotes depends on all preceding lines, so Spark's built-in reader uses a single task per
file. This reader scans each split once for both possible start states and records the end state for each. A prefix
scan over these summaries, one row per split, then resolves the actual start state of every split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrille.operators.fragments import key_runs
from quadrille.operators.joins import join_aggregated
from quadrille.operators.payloads import map_batches
from quadrille.sources.census_files import LINE_COLUMNS, with_source_metadata
from quadrille.workspace import materialize

# A multiline record larger than this is treated as having an unclosed quote.
MAX_RECORD_BYTES = 64 << 20

_SPLIT = ["file_name", "split"]
_RECORD = ["file_name", "record_no"]

# Match quoted content, and a sequence of fields whose last one is unclosed. Quotes only open at the start of a field.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}\z'
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as one row per record, with its full text in ``line`` and its first line number in ``line_no``.

    ``record_no`` is the 1-based record number within a file. Lines end with LF or CRLF, and line endings inside quotes
    are preserved. A quote that is never closed at the end of a field corrupts only its own line: the following lines
    it would otherwise consume are returned as separate rows with the same record number.
    """
    scanned = materialize(
        _scan_quote_states(with_source_metadata(spark.read.text(path, lineSep="\n")))
    )
    lines = scanned.join(
        materialize(_resolve_split_start_states(scanned)), _SPLIT
    ).selectExpr(
        "line_id",
        "file_name",
        "lines_before + lines AS line_no",
        "line",
        "records_before + if(entered, records_1, records_0) AS record_no",
        "if(entered, starts_1, starts_0) AS starts",
        "if(entered, open_1, open_0) AS open",
    )
    parts = lines.filter("open OR NOT starts")
    is_valid = ~F.every("open") & (
        F.sum(F.octet_length("line") + 1) <= MAX_RECORD_BYTES
    )
    validated = materialize(
        join_aggregated(
            parts, parts.groupBy(_RECORD).agg(is_valid.alias("is_sound")), _RECORD
        )
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
    ).alias("line")
    first_line_aggs = (
        F.min_by(name, "line_no").alias(name) for name in ("line_id", "line_no")
    )
    merged = validated.filter("is_sound").groupBy(_RECORD).agg(text, *first_line_aggs)
    unmerged = lines.filter("starts AND NOT open").unionByName(
        validated.filter("NOT is_sound").drop("is_sound")
    )
    records = (
        unmerged.select(merged.columns)
        .union(merged)
        .withColumn("line", F.regexp_replace("line", r"\r\z", ""))
    )
    return records.select(*LINE_COLUMNS, "record_no")


def _scan_quote_states(rows: DataFrame) -> DataFrame:
    """Number each split's ``lines`` and track quote state, assuming it starts outside (_0) or inside (_1) quotes.

    For each case, add whether the line ``starts`` a record, the running count of ``records``, and whether it leaves a
    quote ``open``. A line that cannot continue an open field always starts a new record.
    """
    line = F.col("line")
    continues = ~line.contains('"') | line.rlike(
        rf'\A{_QUOTED_TEXT_PATTERN}(?:\z|",|"\r?\z)'
    )
    opens = line.contains('"') & line.rlike(rf"\A{_UNCLOSED_QUOTE_PATTERN}")
    is_left_open = line.rlike(
        rf'\A{_QUOTED_TEXT_PATTERN}(?:\z|",{_UNCLOSED_QUOTE_PATTERN})'
    )
    stays_open = ~line.contains('"') | F.when(continues, is_left_open).otherwise(opens)
    scan_cols = {
        "file": F.xxhash64("file_name"),
        "goes_on": continues,
        "opens": opens,
        "stays_open": stays_open,
    }

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        current = None
        for batch in batches:
            for split, start, end in key_runs(batch, ["file", "split"]):
                if split != current:
                    current, lines, records, inside = (
                        split,
                        0,
                        np.zeros((2, 1), np.int64),
                        np.array([[False], [True]]),
                    )
                chunk = batch[start:end]
                continues, opens, stays_open = (
                    column.to_numpy(zero_copy_only=False)
                    for column in chunk.columns[-3:]
                )
                is_open = np.array(
                    [
                        propagate_quote_state(in_quotes, opens, stays_open)
                        for (in_quotes,) in inside
                    ]
                )
                starts = ~(np.hstack([inside, is_open[:, :-1]]) & continues)
                counts = records + starts.cumsum(axis=1)
                yield [
                    *chunk.columns[:3],
                    lines + np.arange(1, len(chunk) + 1),
                    *starts,
                    *counts,
                    *is_open,
                ]
                lines, records, inside = (
                    lines + len(chunk),
                    counts[:, -1:],
                    is_open[:, -1:],
                )

    state_types = {"starts": "boolean", "records": "bigint", "open": "boolean"}
    state_fields = ", ".join(
        f"{name}_{state} {dtype}"
        for name, dtype in state_types.items()
        for state in (0, 1)
    )
    schema = (
        f"file_name string, split bigint, line string, lines bigint, {state_fields}"
    )
    return map_batches(rows.withColumns(scan_cols), schema, scan).withColumn(
        "line_id", F.monotonically_increasing_id()
    )


def propagate_quote_state(
    starts_in_quotes: bool, from_outside: np.ndarray, from_inside: np.ndarray
) -> np.ndarray:
    """Return whether a quote is open after each step, given its end state when starting outside and inside quotes.

    A step preserves the state, flips it, or resets it to a fixed value. The state is therefore the parity of the
    number of steps that end open when starting outside quotes, counted from the last reset.
    """
    flips = np.cumsum(from_outside) + starts_in_quotes
    reset_offset = np.maximum.accumulate(
        np.where(from_outside == from_inside, flips - from_outside, 0)
    )
    return (flips - reset_offset) % 2 == 1


def _resolve_split_start_states(scanned_df: DataFrame) -> DataFrame:
    """Return whether each split starts inside quotes (``entered``), and its line and record offsets within the file.

    Uses the same algorithm as `propagate_quote_state`, with one step per split.
    """
    end_aggs = [
        F.max_by(name, "lines").alias(name)
        for name in ("lines", "records_0", "records_1", "open_0", "open_1")
    ]
    preceding = (
        Window.partitionBy("file_name")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reset_offset = F.zeroifnull(
        F.expr("max(if(open_0 = open_1, flips, 0))").over(preceding)
    )
    return (
        scanned_df.groupBy(_SPLIT)
        .agg(*end_aggs)
        .withColumn("flips", F.zeroifnull(F.expr("sum(int(open_0))").over(preceding)))
        .withColumn("entered", (F.col("flips") - reset_offset) % 2 == 1)
        .select(
            *_SPLIT,
            "entered",
            F.zeroifnull(F.sum("lines").over(preceding)).alias("lines_before"),
            F.zeroifnull(
                F.expr("sum(if(entered, records_1, records_0))").over(preceding)
            ).alias("records_before"),
        )
    )
