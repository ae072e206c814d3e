"""Shared test helpers."""

from __future__ import annotations

import inspect
import math
import os
import struct
import traceback
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession

from quadrille.files import Folder
from quadrille.sinks.stored_table import StoredTable
from quadrille.sources.tables import SCHEMAS


class Run(NamedTuple):
    """A job's result DataFrame, collected rows and output directory."""

    result: DataFrame
    rows: list[Row]
    output: Path

    def table(self, name: str) -> DataFrame:
        return StoredTable(self.result.sparkSession, str(self.output / name)).read()


class JobRunner(ThreadPoolExecutor):
    """Thread pool that runs each job at most once and caches its result."""

    def __init__(self, spark: SparkSession, data_dir: str, output_root: Path):
        super().__init__(max_workers=4)
        self.spark = spark
        self.data_dir = data_dir
        self.outputs = output_root
        self._started: dict[Callable, Future] = {}

    def __call__(self, job: Callable) -> Run:
        return self.start(job).result()

    def start(self, job: Callable) -> Future:
        if job not in self._started:
            self._started[job] = self.submit(self._run, job)
        return self._started[job]

    def sql(self, query: str) -> list[tuple]:
        return connect_duckdb(self.data_dir).execute(query).fetchall()

    def _run(self, job: Callable) -> Run:
        output_dir = self.outputs / job.__name__
        accepts_output = "output" in inspect.signature(job).parameters
        result_df = job(
            self.spark,
            self.data_dir,
            **({"output": str(output_dir)} if accepts_output else {}),
        )
        return Run(result_df, result_df.collect(), output_dir)


def fail_every_write_once(job: Callable[[], object], output_dir: Path) -> int:
    """Retry a job until it succeeds, injecting one failure before each commit or marker write. Return the failure count."""
    original_write = Folder.write
    driver_pid = os.getpid()
    failed_call_stacks = set()

    def flaky_write(folder: Folder, name: str, content: bytes) -> None:
        if os.getpid() == driver_pid and Path(folder._root).is_relative_to(output_dir):
            call_stack = tuple(
                (frame.filename, frame.lineno) for frame in traceback.extract_stack()
            )
            if call_stack not in failed_call_stacks:
                failed_call_stacks.add(call_stack)
                raise InterruptedError("machine lost")
        original_write(folder, name, content)

    with mock.patch.object(Folder, "write", flaky_write):
        while True:
            with suppress(InterruptedError):
                job()
                return len(failed_call_stacks)


def square_wkt(
    i: int, j: int, size: float = 50, x0: float = 3753000, y0: float = 2880000
) -> str:
    """Return the WKT polygon for cell (i, j), using the fine grid by default."""
    west = x0 + size * j
    east = x0 + size * (j + 1)
    north = y0 + size * i
    south = y0 + size * (i - 1)
    return f"POLYGON(({west} {north},{west} {south},{east} {south},{east} {north},{west} {north}))"


def wkb(
    rings: Sequence[Sequence[tuple]], srid: int | None = None, byte_order: str = "<"
) -> bytes:
    """Encode a polygon as WKB, or as EWKB if an SRID is given."""
    header_fields = [3, len(rings)] if srid is None else [0x20000003, srid, len(rings)]
    body = (
        struct.pack(f"{byte_order}I{2 * len(ring)}d", len(ring), *sum(ring, ()))
        for ring in rings
    )
    return struct.pack(
        f"{byte_order}B{len(header_fields)}i", byte_order == "<", *header_fields
    ) + b"".join(body)


def read_files_under(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], noise: float = 1e-9
) -> None:
    """Assert multiset equality, comparing floats with relative tolerance 1e-9 or absolute tolerance ``noise``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        for a, b in zip(actual_row, expected_row):
            both_floats = isinstance(a, float) and isinstance(b, float)
            assert (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=noise)
                if both_floats
                else a == b
            ), f"{actual_row} != {expected_row}"
