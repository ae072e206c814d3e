"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quadrille.llm.arrays import lengths_to_offsets, chunk_ranges, run_start_mask
from quadrille.operators.payloads import BATCH_SETTING as BATCH_SETTING
from quadrille.operators.payloads import bound_batches as bound_batches
from quadrille.operators.payloads import bounded_batches as bounded_batches
from quadrille.operators.payloads import map_batches
from quadrille.workspace import materialize

# Bytes of text that a task processes at a time. Its working arrays use tens of times as much memory.
CHUNK_BYTES = 2 << 20

# Broadcast threshold for tables whose size depends on the data.
BROADCAST_BYTES = 32 << 20


class AliasedFrame:
    """An input DataFrame with its columns aliased so that they cannot collide with an operator's working columns.

    ``names`` lists the aliases of the columns to return: those in ``keep`` (all by default), except any that are
    replaced by the operator's ``outputs``.
    """

    def __init__(
        self,
        rows: DataFrame,
        outputs: Collection[str] = (),
        keep: Collection[str] | None = None,
    ):
        self._given = {f"_c{n}": name for n, name in enumerate(rows.columns)}
        retained = {
            name.lower() for name in (rows.columns if keep is None else keep)
        } - set(map(str.lower, outputs))
        self.rows = rows.toDF(*self._given)
        self.names = [
            alias for alias, name in self._given.items() if name.lower() in retained
        ]

    def __getitem__(self, name: str) -> str:
        for alias, original in self._given.items():
            if original.lower() == name.lower():
                return alias
        raise ValueError(f"no column {name!r} among {list(self._given.values())}")

    def restore(self, rows: DataFrame, *added: Column | str) -> DataFrame:
        """Select the retained input columns under their original names, followed by the ``added`` columns."""
        selected = rows.select(*self.names, *added)
        return selected.toDF(
            *map(self._given.get, self.names), *selected.columns[len(self.names) :]
        )


class _PickleByValue:
    """Serialises an object and its class's code with cloudpickle, as Spark does for tasks but not for broadcasts."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once and does not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def add_computed_columns(
    rows: DataFrame,
    column: str,
    added: str,
    compute: Callable[[pa.Array], Sequence],
    keep: Collection[str] | None = None,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in the DDL schema ``added`` by applying ``compute`` to bounded chunks of one column.

    Does not shuffle. The optimizer cannot prune columns that pass through Python, so use ``keep`` to list the ones that
    are still needed.
    """
    added_schema = StructType.fromDDL(added)
    aliased = AliasedFrame(rows, added_schema.names, keep)
    source_col = aliased[column]
    keep_cols = aliased.names
    input_df = aliased.rows.select(*dict.fromkeys([*keep_cols, source_col]))

    def compute_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_chunks(batches, source_col, chunk_size):
            yield [*(chunk[name] for name in keep_cols), *compute(chunk[source_col])]

    fields = [
        StructField(f"_r{n}", field.dataType) for n, field in enumerate(added_schema)
    ]
    mapped = map_batches(
        input_df,
        StructType([input_df.schema[name] for name in keep_cols] + fields),
        compute_partition,
    )
    return aliased.restore(
        mapped,
        *(
            F.col(field.name).alias(name)
            for field, name in zip(fields, added_schema.names)
        ),
    )


def sizes(values: pa.Array) -> np.ndarray:
    """Return the element count of each list or the byte length of each string. Nulls have size 0."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return pc.fill_null(length_fn(values), 0).to_numpy()


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that hold at most ``size`` bytes or elements of ``column``, or a single larger row.

    Unused Arrow memory is released after each chunk. Otherwise the pool would retain it and NumPy could not reuse it.
    """
    for batch in batches:
        for start, stop in chunk_ranges(lengths_to_offsets(sizes(batch[column])), size):
            yield batch.slice(start, stop - start)
            pa.default_memory_pool().release_unused()


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch], key: str, column: str, size: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Like `iter_chunks` for rows sorted by ``key``, but never splits a group. Yields chunks with group offsets."""
    pending: list[pa.RecordBatch] = []
    for chunk in iter_chunks(batches, column, size):
        rows = pa.concat_batches([*pending, chunk])
        group_starts = np.flatnonzero(run_start_mask(rows[key].to_numpy()))
        if len(group_starts) > 1:
            yield rows.slice(0, group_starts[-1]), group_starts
        pending = [rows.slice(group_starts[-1])]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def document_key(doc_id: Column | str, text: Column | str) -> Column:
    """Build a key that distinguishes documents even with duplicate or null ids. Keys sort by id, nulls last."""
    return F.struct(
        F.isnull(doc_id).alias("unnamed"),
        F.coalesce(doc_id).alias("id"),
        F.xxhash64(text).alias("text_hash"),
    )


def fits_broadcast(rows: DataFrame, *string_cols: str) -> bool:
    """Check whether a table of a few numeric columns and the given string columns fits in `BROADCAST_BYTES`."""
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(name)) for name in string_cols), F.lit(64)
    )
    return rows.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, *string_cols: str) -> DataFrame:
    """Materialize a narrow table and add a broadcast hint if it passes `fits_broadcast`.

    Broadcasting avoids shuffling the texts that are joined to it. A larger table falls back to a shuffle join.
    """
    materialized = materialize(rows)
    return (
        F.broadcast(materialized)
        if fits_broadcast(materialized, *string_cols)
        else materialized
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, limit: int, doc_id: str, text: str
) -> DataFrame:
    """Return the ``text`` and ``label`` of at most ``limit`` labelled documents, sampled by a hash of their id.

    ``labels`` has the id column and a ``label``. Null labels and ids missing from ``docs`` are ignored. If an id has
    several labels, the minimum is used.
    """
    deduped = (
        labels.filter(F.col("label").isNotNull())
        .groupBy(doc_id)
        .agg(F.min("label").alias("label"))
    )
    sampled = (
        deduped.join(docs.select(doc_id), doc_id, "semi")
        .orderBy(F.xxhash64(doc_id), doc_id)
        .limit(limit)
    )
    texts = docs.select(doc_id, F.col(text).alias("text"))
    return texts.join(broadcast_if_small(sampled), doc_id).select("text", "label")
