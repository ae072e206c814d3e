"""Spark session utilities for shared storage, durable intermediate tables and parallelism."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadrille.files import Folder, locate, qualify_path

_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_scope")
_verified_shared_paths: list[str] = []

# The size Spark reports for a source without statistics.
_UNKNOWN_SIZE = 2**63 - 1

# On-disk bytes per sort or aggregation task. Decompressed and replicated per zoom level, they use about 30x the memory.
SORT_TASK_BYTES = 4 << 20


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``. The setting is optional only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="quadrille-"))
        folder = context.getCheckpointDir()
    return require_shared_folder(spark, folder)


def require_shared_folder(spark: SparkSession, path: str) -> str:
    """Resolve a folder with `qualify_path`. On a cluster, verify once that executors can read a ``file:`` path."""
    uri = qualify_path(spark, path)
    if (
        uri.startswith("file:")
        and not _is_local(spark)
        and not f"{uri}/".startswith(tuple(_verified_shared_paths))
    ):
        marker_dir = f"{uri}/markers-{uuid.uuid4().hex}"
        for index in range(min(spark.sparkContext.defaultParallelism, 64)):
            Folder(marker_dir).write(f"{index}.txt", b"seen")
        try:
            spark.read.option("ignoreMissingFiles", False).text(marker_dir).count()
        except Exception as error:
            raise RuntimeError(
                f"executors cannot read {uri}; name a folder that they all share"
            ) from error
        finally:
            _remove_folder(marker_dir)
        _verified_shared_paths.append(f"{uri}/")
    return uri


def _is_local(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*])?", spark.sparkContext.master))


def _remove_folder(temp_dir: str) -> None:
    file_system, path = locate(temp_dir)
    file_system.delete_dir(path)


def resolve_output_folder(spark: SparkSession, output: str | None, job: str) -> str:
    """Return a job's output folder: ``output`` if given, otherwise a new path under the shared folder."""
    if output is not None:
        return require_shared_folder(spark, output)
    return f"{get_shared_folder(spark)}/outputs/{job}-{uuid.uuid4().hex[:12]}"


def materialize(
    df: DataFrame, *partition_by: str, row_group_bytes: int | None = None
) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    The result is written as Parquet to the shared folder, so it survives executor loss and readers get column
    pruning and accurate size statistics.
    """
    return _materialize(
        df, _scoped_paths.get([]), *partition_by, row_group_bytes=row_group_bytes
    )


def _materialize(
    df: DataFrame,
    scratch_paths: list[str],
    *partition_by: str,
    row_group_bytes: int | None = None,
) -> DataFrame:
    path = f"{get_shared_folder(df.sparkSession)}/scratch/{uuid.uuid4().hex}"
    materialized_df = write_parquet(
        df, path, *partition_by, row_group_bytes=row_group_bytes
    )
    scratch_paths.append(path)
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete only the tables that `materialize` created within this scope.

    Yields a function that materializes a result in the enclosing scope, so that it remains available after exit.
    """
    parent_paths = _scoped_paths.get([])
    scratch_paths = []
    token = _scoped_paths.set(scratch_paths)
    try:
        yield lambda result: _materialize(result, parent_paths)
    finally:
        _scoped_paths.reset(token)
        for path in scratch_paths:
            _remove_folder(path)


def write_parquet(
    df: DataFrame, path: str, *partition_by: str, row_group_bytes: int | None = None
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the table already exists."""
    options = {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
    df.write.options(**options).partitionBy(*partition_by).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema).parquet(path).to(df.schema.toNullable())
    )


def fingerprint(df: DataFrame) -> str:
    """Return an order-independent checksum of a DataFrame's rows."""
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38)"))
    ).first()
    return f"{row_count}:{hash_sum}"


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker and has known size statistics."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores. AQE would size partitions by row bytes, not by the files the rows represent."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_if_few_splits(scan: DataFrame, splits_per_core: float) -> DataFrame:
    """Repartition a file scan with `spread` if it has too few splits to balance load. Large tables are unchanged."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        spread(scan) if scan.rdd.getNumPartitions() <= splits_per_core * cores else scan
    )


def tasks_for(df: DataFrame, task_bytes: int) -> int | None:
    """Estimate the partition count for at most ``task_bytes`` of source data each, or None if one per core is enough.

    AQE sizes tasks by their compressed input, which makes them too large for operations that multiply rows. The count
    is never below ``spark.sql.shuffle.partitions``, and sources of unknown size are treated as empty.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (int(leaves.apply(n).stats().sizeInBytes()) for n in range(leaves.size()))
    n_partitions = math.ceil(
        sum(size for size in sizes if size < _UNKNOWN_SIZE) / task_bytes
    )
    if n_partitions <= spark.sparkContext.defaultParallelism:
        return None
    return max(n_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def estimate_sort_partitions(df: DataFrame) -> int | None:
    """Estimate partitions with `tasks_for` for a step that buffers its input, such as a sort, window or merge join."""
    return tasks_for(df, SORT_TASK_BYTES)


def repartition_if_large(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a large table using `estimate_sort_partitions`. Grouping by ``keys`` then needs no extra shuffle."""
    n_partitions = estimate_sort_partitions(df)
    return df.repartition(n_partitions, *keys) if n_partitions else df


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 4
) -> list[Any]:
    """Run independent actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
