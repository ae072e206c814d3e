"""Exactly-once running totals that tolerate late and duplicate rows.

A watermark would drop rows that arrive days late, and without one Spark's state store would retain every ID and
total indefinitely. State is therefore persisted in stored tables. Each batch appends its increments, and executors
keep no state between batches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.operators.pyramid import Measures, aggregate_by_keys
from quadrille.sinks.stored_table import Batch, Layout, StoredTable
from quadrille.streaming.feeds import RETAINED_STATES, BatchSink
from quadrille.workspace import run_concurrently


class RunningTotalsSink:
    """A sink that maintains running totals per key.

    Each batch appends its increments, which are compacted with the existing rows once they reach a comparable size. A
    late row therefore costs one small file, regardless of partition size. A key may have several stored rows, which
    `read` aggregates.

    ``summarize`` maps rows with the schema of ``template_df`` to keys and measures. The measures must support
    re-aggregation, as sum, min and max do. ``derived`` maps column names to SQL expressions over the totals.
    """

    def __init__(
        self,
        path: str,
        template_df: DataFrame,
        summarize: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        measures: Measures,
        layout: Layout,
        derived: Mapping[str, str] | None = None,
    ):
        self._summarize = summarize
        self._keys = list(keys)
        self._measures = measures
        self._derived = {name: F.expr(sql) for name, sql in (derived or {}).items()}
        self.table = StoredTable(template_df.sparkSession, path, layout).declare(
            self._reduce(summarize(template_df))
        )

    def __call__(self, rows: DataFrame, batch: Batch) -> None:
        if not self.table.has(batch):
            self.table.append(self._reduce(self._summarize(rows)), batch)
            self.table.compact(self._reduce)
            self.table.reclaim(RETAINED_STATES)

    def read(self) -> DataFrame:
        """Return the current totals, with one row per key."""
        return self._reduce(self.table.read())

    def _reduce(self, rows: DataFrame) -> DataFrame:
        return aggregate_by_keys(rows, self._keys, self._measures).withColumns(
            self._derived
        )


class AppendSink:
    """A sink that applies ``select`` to each batch and appends the result to a stored table."""

    def __init__(
        self,
        path: str,
        template_df: DataFrame,
        select: Callable[[DataFrame], DataFrame],
    ):
        self._select = select
        self.table = StoredTable(template_df.sparkSession, path).declare(
            select(template_df)
        )

    def __call__(self, rows: DataFrame, batch: Batch) -> None:
        self.table.append(self._select(rows), batch)


class DeduplicatingSink:
    """A sink that deduplicates rows by ``key`` across batches before passing them to a downstream sink.

    A batch's new rows are staged in ``pending``, sent downstream, and then recorded in the ``ledger``, which stores
    only keys. After a failure, pending rows are processed first. Duplicates must have the same ``pruning_col`` value,
    so the lookup can skip unrelated ledger partitions and files outside the batch's range of that column.
    """

    def __init__(
        self,
        path: str,
        template_df: DataFrame,
        sink: BatchSink,
        key: Sequence[str],
        pruning_col: str,
        layout: Layout | None = None,
    ):
        spark = template_df.sparkSession
        self._sink = sink
        self._key = list(key)
        self._near = pruning_col
        self.ledger = StoredTable(spark, f"{path}/ledger", layout).declare(
            template_df.select(*dict.fromkeys([*key, pruning_col]))
        )
        self.pending = StoredTable(spark, f"{path}/pending").declare(template_df)

    def __call__(self, rows: DataFrame, batch: Batch) -> None:
        self._finish_pending()
        if not self.ledger.has(batch):
            new_rows = rows.dropDuplicates(self._key).join(
                self._possible_copies(rows), self._key, "left_anti"
            )
            self.pending.create(new_rows, replace=True, batch=batch).reclaim()
            self._finish_pending()

    def _finish_pending(self) -> None:
        batch = self.pending.last_batch()
        if batch and not self.ledger.has(batch):
            rows = self.pending.read()
            self._sink(rows, batch)
            self.ledger.append(rows, batch)
            self.ledger.compact(at_least=16)
            self.ledger.reclaim()

    def _possible_copies(self, rows: DataFrame) -> DataFrame:
        bounds_df = rows.selectExpr(
            f"string(min({self._near}))", f"string(max({self._near}))"
        )
        bounds, candidates = run_concurrently(
            rows.sparkSession, bounds_df.first, lambda: self.ledger.read_near(rows)
        )
        dtype = rows.schema[self._near].dataType
        return candidates.filter(
            F.col(self._near).between(*(F.lit(bound).cast(dtype) for bound in bounds))
        )


def fan_out(*sinks: BatchSink) -> BatchSink:
    """Return a sink that writes each batch to several sinks concurrently."""

    def write_to_sinks(rows: DataFrame, batch: Batch) -> None:
        run_concurrently(
            rows.sparkSession, *(partial(sink, rows, batch) for sink in sinks)
        )

    return write_to_sinks
