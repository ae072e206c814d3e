"""Build a globally sorted index of the captures in many web archives using an external k-way merge.

Each task sorts its input captures into runs. Sampled boundaries divide the key space into balanced ranges, and the runs
are split at those boundaries and shuffled as whole slices. One task per range merges its slices with a loser tree,
streaming them in order of their first keys so that the range need not fit in memory. The sort key includes more than
the URL, so even a single URL's history can span as many ranges as needed.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from quadrille.llm.arrays import lengths_to_offsets, to_list_array, run_start_mask
from quadrille.llm.frames import AliasedFrame, iter_chunks, share, sizes
from quadrille.llm.ordering import with_global_rank
from quadrille.operators.payloads import map_batches
from quadrille.workspace import materialize, create_local_df

_SAMPLES_PER_RANGE = 32

# Cap the range count because one key per range is broadcast. Past the cap, ranges get larger, which needs no extra memory.
_MAX_RANGES = 200_000

# Number of rows a task sorts into one run.
_RUN_ROWS = 1 << 18

_URL = r"^(?:([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(?::(\d*))?)?([^?#]*)(?:\?([^#]*))?"


def url_key(url: Column | str) -> Column:
    """Canonicalize a URL into a SURT-style key that sorts by domain, such as ``com,example)/a?x=1&y=2``.

    Ignores case, scheme, user info, "www", default ports, trailing slashes, fragments and query parameter order.
    """
    lowercase_url = F.lower(F.coalesce(url, F.lit("")))
    scheme, host, port, path, query = (
        F.regexp_extract(lowercase_url, _URL, group) for group in range(1, 6)
    )
    sorted_query = F.when(
        query != "",
        F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&")),
    )
    host_labels = F.split(
        F.trim(F.regexp_replace(host, r"^www\d*\.", ""), F.lit(".")), r"\."
    )
    is_default_port = (port == "") | F.concat_ws(":", scheme, port).isin(
        "http:80", "https:443"
    )
    authority = F.concat_ws(
        ":", F.array_join(F.reverse(host_labels), ","), F.when(~is_default_port, port)
    )
    authority_and_path = F.concat(
        authority,
        F.lit(")"),
        F.coalesce(F.nullif(F.rtrim(path, F.lit("/")), F.lit("")), F.lit("/")),
    )
    return F.concat_ws(
        "", F.when(scheme != "", authority_and_path).otherwise(path), sorted_query
    )


def loser_tree_merge[Key](runs: Sequence[Iterable[Key]]) -> Iterator[tuple[Key, int]]:
    """Merge ascending runs, yielding each key with its run index. Ties go to the earlier run.

    Each internal node stores the loser of its comparison, so the next key from the winning run needs only one
    comparison per level on its way to the root.
    """
    iterators = [iter(run) for run in runs]
    k = len(runs)

    def next_entry(run_index: int) -> tuple[bool, Key | None, int]:
        key = next(iterators[run_index], None)
        return key is None, key, run_index

    winners = [None] * k + [next_entry(run_index) for run_index in range(k)]
    losers = [None] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    is_exhausted, key, run_index = winners[1] if k else (True, None, 0)
    while not is_exhausted:
        yield key, run_index
        winner = next_entry(run_index)
        node = (k + run_index) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        is_exhausted, key, run_index = winner


def _to_sortable_bytes(number: Column) -> Column:
    """Encode a 64-bit integer as order-preserving bytes, with nulls first."""
    min_long = F.lit(-(1 << 63))
    return F.unhex(
        F.lpad(F.hex(F.coalesce(number, min_long).bitwiseXOR(min_long)), 16, "0")
    )


def _sample_range_boundaries(
    keyed_df: DataFrame, total: int, rows_per_range: int
) -> list[bytes]:
    """Sample boundary keys that split the rows into balanced ranges, at least one per core."""
    num_cores = keyed_df.sparkSession.sparkContext.defaultParallelism
    num_ranges = min(max(math.ceil(total / rows_per_range), num_cores), _MAX_RANGES)
    sample_modulus = max(total // (num_ranges * _SAMPLES_PER_RANGE), 1)
    sample_df = with_global_rank(
        keyed_df.select("sort_key").filter(
            F.xxhash64("sort_key") % sample_modulus == 0
        ),
        ["sort_key"],
        "place",
    )
    return sorted(
        bytes(row.sort_key)
        for row in sample_df.filter(
            (F.col("place") + 1) % _SAMPLES_PER_RANGE == 0
        ).collect()
    )


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _RUN_ROWS:
            yield pa.concat_batches(buffer).sort_by("sort_key")
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer).sort_by("sort_key")


def _merge_sorted_slices(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.StructArray]:
    """Merge sorted slices that arrive in order of their ``first`` key.

    Rows up to the latest ``first`` key are safe to emit, because no later slice can contain a smaller key.
    """
    pending = []
    for chunk in iter_chunks(batches, "slice", size):
        rows = pa.concat_arrays([*pending, chunk["slice"].flatten()])
        cursors = lengths_to_offsets(
            [*map(len, pending), *sizes(chunk["slice"])]
        ).tolist()
        keys, order = rows.field("sort_key").to_pylist(), []
        for _, run_index in loser_tree_merge(
            [keys[start:stop] for start, stop in zip(cursors, cursors[1:])]
        ):
            order.append(cursors[run_index])
            cursors[run_index] += 1
        rows = rows.take(order)
        num_ready = bisect_right(
            order, chunk["first"][-1].as_py(), key=keys.__getitem__
        )
        yield rows[:num_ready]
        pending = [rows[num_ready:]]
    yield from filter(len, pending)


def _merge_ranges(keyed_df: DataFrame, rows_per_range: int) -> DataFrame:
    """Sort the rows into one partition per ``range``, and compute the history columns within each range.

    At most one slice per run is pending at a time, and slice length is capped so that they all fit in a task's memory.
    """
    total = keyed_df.count()
    boundaries = _sample_range_boundaries(keyed_df, total, rows_per_range)
    boundaries_broadcast = share(keyed_df.sparkSession, boundaries)
    max_slice_rows = max(
        rows_per_range // (total // _RUN_ROWS + len(keyed_df.inputFiles()) + 1), 1
    )

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for run in _sorted_runs(batches):
            range_ids = np.array(
                [
                    bisect_right(boundaries_broadcast.value, key)
                    for key in run["sort_key"].to_pylist()
                ]
            )
            starts = np.flatnonzero(
                run_start_mask(range_ids) | (np.arange(len(run)) % max_slice_rows == 0)
            )
            slices = to_list_array(run.to_struct_array(), np.append(starts, len(run)))
            yield [range_ids[starts], run["sort_key"].take(starts), slices]

    def merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows_emitted, history_start, prev_row = 0, 0, []
        for rows in _merge_sorted_slices(batches, rows_per_range):
            position, rows_with_prev = rows_emitted + np.arange(
                len(rows)
            ), pa.concat_arrays([*prev_row, rows])
            is_new_url, is_new_payload = (
                run_start_mask(
                    pc.dictionary_encode(rows_with_prev.field(name)).indices.to_numpy()
                )[len(prev_row) :]
                for name in ("url_key", "digest")
            )
            history_starts = np.maximum.accumulate(
                np.where(is_new_url, position, history_start)
            )
            yield [
                *rows.flatten(),
                position,
                position - history_starts,
                is_new_url | is_new_payload,
            ]
            rows_emitted, history_start, prev_row = (
                rows_emitted + len(rows),
                history_starts[-1],
                [rows[-1:]],
            )

    slice_schema = (
        StructType()
        .add("range", "integer")
        .add("first", "binary")
        .add("slice", ArrayType(keyed_df.schema))
    )
    partitioned_df = map_batches(keyed_df, slice_schema, split_runs).repartitionById(
        len(boundaries) + 1, "range"
    )
    history_schema = StructType(
        [
            *keyed_df.schema,
            *StructType.fromDDL("position bigint, capture_no bigint, changed boolean"),
        ]
    )
    merged_df = map_batches(
        partitioned_df.sortWithinPartitions("first"), history_schema, merge_range
    )
    return materialize(merged_df.withColumn("range", F.spark_partition_id()))


def _range_carryover(merged_df: DataFrame) -> DataFrame:
    """Return each range's row offset, plus the URL key, capture count and digest of the row just before it."""
    last_row_agg = F.max(F.struct("position", "url_key", "capture_no", "digest")).alias(
        "last"
    )
    rows, row_offset, (last_key, capture_count, last_digest) = [], 0, (None, 0, None)
    for range_id, last_row in sorted(
        merged_df.groupBy("range").agg(last_row_agg).collect()
    ):
        rows.append((range_id, row_offset, last_key, capture_count, last_digest))
        capture_count = (
            last_row.capture_no
            + 1
            + (capture_count if last_row.url_key == last_key else 0)
        )
        row_offset = row_offset + last_row.position + 1
        last_key = last_row.url_key
        last_digest = last_row.digest
    schema = "range int, before bigint, last_key string, captures_before bigint, last_digest string"
    return create_local_df(merged_df.sparkSession, rows, schema)


def build_capture_histories(
    captures_df: DataFrame, rows_per_range: int = 100_000
) -> DataFrame:
    """Index the output of `read_captures`, from one directory or a union of several, by URL key and time. Adds:

    - ``url_key``: the canonicalized URL;
    - ``position``: the row's zero-based, gapless position in the whole index;
    - ``capture_no``: its zero-based position in the history of its URL key;
    - ``changed``: whether it is the first capture in that history or its payload differs from the previous one.

    Ties are broken by page id, archive and offset, with nulls first. A null URL gets an empty key. Duplicate rows get
    consecutive positions, and empty input returns no rows. Existing columns with the same names are overwritten.
    """
    aliased = AliasedFrame(
        captures_df, ["url_key", "position", "capture_no", "changed"]
    )
    url, captured_at, page_id, archive, offset, digest = (
        aliased[name]
        for name in (
            "url",
            "captured_at",
            "page_id",
            "archive",
            "offset",
            "payload_digest",
        )
    )
    url_key_df = aliased.rows.withColumn("url_key", url_key(url))
    secondary_keys = (
        F.unix_micros(captured_at),
        F.col(page_id),
        F.xxhash64(archive),
        F.col(offset),
    )
    sort_key = F.concat(
        F.col("url_key").cast("binary"),
        F.lit(b"\0"),
        *map(_to_sortable_bytes, secondary_keys),
    )
    keyed_df = materialize(
        url_key_df.withColumns(
            {"sort_key": sort_key, "digest": F.coalesce(digest, F.lit(""))}
        )
    )

    merged_df = _merge_ranges(keyed_df, rows_per_range)
    continues_history = F.col("url_key").eqNullSafe(F.col("last_key"))
    repeats_last_payload = (
        continues_history
        & (F.col("position") == 0)
        & (F.col("digest") == F.col("last_digest"))
    )
    return aliased.restore(
        merged_df.join(_range_carryover(merged_df), "range"),
        "url_key",
        (F.col("position") + F.col("before")).alias("position"),
        (
            F.col("capture_no")
            + F.when(continues_history, F.col("captures_before")).otherwise(0)
        ).alias("capture_no"),
        (F.col("changed") & ~repeats_last_payload).alias("changed"),
    )
