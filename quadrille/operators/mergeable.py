"""User-defined aggregates in three phases: build partial states, merge them, and compute the final result.

No phase needs all of a cell's rows at once, so the input may be arbitrarily skewed. States also merge across zoom
levels, so a coarse cell gets the exact percentile or mean of its source rows rather than of its children's results.
"""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from quadrille.operators.payloads import find_key_run_starts, map_batches


class MergeableAggregate(ABC):
    """An aggregate over state DataFrames, which hold the grouping keys and underscore-prefixed state columns."""

    @abstractmethod
    def partial(self, df: DataFrame, keys: Sequence[str], values: Column) -> DataFrame:
        """Aggregate the values into partial states. A key may have more than one."""

    @abstractmethod
    def merge(self, states: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge any number of partial states into one state per key."""

    @abstractmethod
    def finish(self, states: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        """Return the keys and the final result of each merged state, in the column ``name``."""

    def over(self, df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        """Run all three phases on the column ``name``."""
        return self.finish(
            self.merge(self.partial(df, keys, F.col(name)), keys), keys, name
        )


@dataclass(frozen=True)
class SumAggregate(MergeableAggregate):
    """An aggregate whose state is a set of named sums. It runs entirely in Spark's generated code.

    ``terms`` maps each name to the expression to sum, and ``result`` receives the sums as keyword arguments.
    """

    terms: Mapping[str, Callable[[Column], Column]]
    result: Callable[..., Column]

    def partial(self, df: DataFrame, keys: Sequence[str], values: Column) -> DataFrame:
        terms = (term(values).alias(f"_{name}") for name, term in self.terms.items())
        return self.merge(df.select(*keys, *terms), keys)

    def merge(self, states: DataFrame, keys: Sequence[str]) -> DataFrame:
        return states.groupBy(*keys).agg(
            *(F.sum(f"_{name}").alias(f"_{name}") for name in self.terms)
        )

    def finish(self, states: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        return states.select(
            *keys,
            self.result(**{term: F.col(f"_{term}") for term in self.terms}).alias(name),
        )


class ValueFrequency(NamedTuple):
    """A distinct ``value`` in a cell, its ``count``, the count of ``smaller`` values and the cell's ``total`` count."""

    value: Column
    count: Column
    smaller: Column
    total: Column


@dataclass(frozen=True)
class FrequencyAggregate(MergeableAggregate):
    """An aggregate whose state is a frequency table, which is sufficient for any exact statistic.

    The state has one row per distinct value, so it can spill to disk like any DataFrame. ``result`` aggregates these
    rows with built-in Spark functions. Null is included with a count of 0.
    """

    result: Callable[[ValueFrequency], Column]

    def partial(self, df: DataFrame, keys: Sequence[str], values: Column) -> DataFrame:
        return df.groupBy(*keys, values.alias("_value")).agg(
            F.count(values).alias("_count")
        )

    def merge(self, states: DataFrame, keys: Sequence[str]) -> DataFrame:
        return states.groupBy(*keys, "_value").agg(F.sum("_count").alias("_count"))

    def finish(self, states: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        running_window = Window.partitionBy(*keys).orderBy("_value")
        count = F.col("_count")
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        count_cols = {
            "_smaller": F.sum(count).over(running_window) - count,
            "_total": F.sum(count).over(full_window),
        }
        result = self.result(
            ValueFrequency(*(F.col(f"_{field}") for field in ValueFrequency._fields))
        )
        return states.withColumns(count_cols).groupBy(*keys).agg(result.alias(name))


@dataclass(frozen=True)
class PythonAggregate(MergeableAggregate):
    """An aggregate implemented in Python, whose state is any picklable object.

    ``summarise`` builds a state from an Arrow array of at most one batch of values, including nulls. ``combine``
    merges two states and must be order-independent. ``result`` converts a state to a value of ``result_type``.
    """

    summarise: Callable[[pa.Array], Any]
    combine: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]
    result_type: str = "double"

    def partial(self, df: DataFrame, keys: Sequence[str], values: Column) -> DataFrame:
        """Build partial states. Range partitioning keeps a typical cell in one call and splits a skewed one."""
        salted_df = df.select(
            *keys, values.alias("_state"), F.spark_partition_id().alias("_origin")
        )
        return self._folded(
            salted_df.repartitionByRange(*keys, "_origin").drop("_origin"),
            keys,
            self.summarise,
        )

    def merge(self, states: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge states with a map-side combine, so each task shuffles at most one state per key."""
        combine = self.combine

        def merge_pickled_states(pickled_states: pa.Array) -> Any:
            return reduce(combine, map(pickle.loads, pickled_states.to_pylist()))

        return self._folded(
            self._folded(states, keys, merge_pickled_states).repartition(*keys),
            keys,
            merge_pickled_states,
        )

    def finish(self, states: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        result = self.result

        def finish_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                yield [
                    *batch.columns[:-1],
                    [
                        result(pickle.loads(state))
                        for state in batch["_state"].to_pylist()
                    ],
                ]

        return map_batches(
            states.select(*keys, "_state"),
            _output_schema(states, keys, name, self.result_type),
            finish_batches,
        )

    def _folded(
        self, df: DataFrame, keys: Sequence[str], summarise: Callable[[pa.Array], Any]
    ) -> DataFrame:
        """Return one pickled state per key and partition.

        The last key of each batch is buffered because its rows may continue in the next batch.
        """
        combine = self.combine

        def aggregate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            pending_keys, states = [], []
            for batch in filter(len, batches):
                key_batch = pa.concat_batches(
                    [*pending_keys, batch.drop_columns("_state")]
                )
                run_starts, values = find_key_run_starts(key_batch), batch["_state"]
                boundaries = np.append(
                    run_starts[len(pending_keys) :] - len(pending_keys), len(batch)
                ).tolist()
                if boundaries[0]:
                    states[0] = combine(states[0], summarise(values[: boundaries[0]]))
                states += [
                    summarise(values.slice(start, stop - start))
                    for start, stop in pairwise(boundaries)
                ]
                yield [
                    *key_batch.take(run_starts[:-1]),
                    list(map(pickle.dumps, states[:-1])),
                ]
                pending_keys = [key_batch.take(run_starts[-1:])]
                states = states[-1:]
            for last_key in pending_keys:
                yield [*last_key, list(map(pickle.dumps, states))]

        sorted_df = df.select(*keys, "_state").sortWithinPartitions(*keys)
        return map_batches(
            sorted_df, _output_schema(df, keys, "_state", "binary"), aggregate_batches
        )


def _output_schema(
    df: DataFrame, keys: Sequence[str], name: str, ddl_type: str
) -> StructType:
    return StructType(
        [*df.select(*keys).schema, StructField(name, DataType.fromDDL(ddl_type))]
    )


@dataclass(frozen=True)
class _DiscretePercentile:
    percent: int

    def __call__(self, freq: ValueFrequency) -> Column:
        return F.min(
            F.when(
                100 * (freq.smaller + freq.count) >= self.percent * freq.total,
                freq.value,
            )
        )


def percentile(percent: int) -> FrequencyAggregate:
    """Return an aggregate for the discrete (nearest-rank) percentile of the non-null values, without interpolation."""
    if not 0 <= percent <= 100:
        raise ValueError(f"a percentile lies between 0 and 100, not at {percent}")
    return FrequencyAggregate(_DiscretePercentile(percent))


# The exact mean and distinct count of all source values in a cell.
TRUE_MEAN = SumAggregate(
    {
        "total": lambda value: value,
        "count": lambda value: value.isNotNull().cast("bigint"),
    },
    lambda total, count: F.try_divide(total, count),
)
DISTINCT_COUNT = FrequencyAggregate(lambda freq: F.count(freq.value))
