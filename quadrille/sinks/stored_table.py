"""Parquet tables with atomic partition-level updates and exactly-once batch writes.

Spark writes each change to a new folder, then a small JSON commit file records which folders are current::

    table/commit_id=c3f09a/day=2024-03-04/part-....parquet
    table/_commits/00000002.json

A job that fails before committing leaves the table unchanged. Files are never overwritten, so earlier snapshots
stay readable until the writer vacuums the files it has superseded. A table must have only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadrille.files import Folder, locate, qualify_path
from quadrille.sinks.layouts import Layout
from quadrille.workspace import create_local_df


class Batch(NamedTuple):
    """A batch identifier. Batch numbers must increase within each feed."""

    feed: str
    number: int


class StoredTable:
    """A versioned table at ``path``. ``layout`` applies on creation; later operations use the committed layout."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout | None = None):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self._layout = dict(layout or {})
        self._folder = Folder(self.path)
        self._own_records: list[str] = []
        self._own_pieces: set[tuple[str, str]] = set()

    def exists(self) -> bool:
        return bool(self._commits())

    def progress(self, feed: str) -> int | None:
        """Return the number of the feed's last committed batch, if any."""
        return self._state()["batches"].get(feed)

    def has(self, batch: Batch | None) -> bool:
        """Return whether this batch, or a later one from the same feed, has been committed."""
        last_committed = None if batch is None else self.progress(batch.feed)
        return last_committed is not None and batch.number <= last_committed

    def last_batch(self) -> Batch | None:
        """Return the batch of the latest commit, if any."""
        batch = self._state()["last_batch"]
        return batch and Batch(*batch)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not change the returned DataFrame."""
        state = self._state()
        return self._scan(state, state["partitions"])

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that the given rows map to."""
        state = self._state()
        return self._scan(state, self._touched(state, rows))

    def read_last_write(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        state = self._state()
        latest_id = state["commit_id"]
        return self._scan(
            state,
            {
                name: [latest_id]
                for name, ids in state["partitions"].items()
                if latest_id in ids
            },
        )

    def declare(self, template: DataFrame) -> StoredTable:
        """Create an empty table with the schema of ``template`` if the table does not exist."""
        if not self.exists():
            self._commit(self._new_state(template))
        return self

    def create(
        self,
        rows: DataFrame,
        replace: bool = False,
        rebalance: bool = True,
        batch: Batch | None = None,
    ) -> StoredTable:
        """Create the table from ``rows``. Raise if it already exists, unless ``replace`` is set."""
        if self.exists() and not replace:
            raise FileExistsError(f"{self.path} already holds a table")
        self._write(self._new_state(rows), rows, batch=batch, rebalance=rebalance)
        return self

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append rows, unless their batch is already committed."""
        if not self.has(batch):
            self._write(self._state(), rows, batch=batch)

    def rewrite(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Apply ``transform`` to the partitions that ``keys`` map to, and replace them with the result."""
        if not self.has(batch):
            state = self._state()
            affected = self._touched(state, keys)
            self._write(
                state,
                transform(self._scan(state, affected)),
                superseded=affected,
                batch=batch,
            )

    def merge(
        self,
        rows: DataFrame,
        reducer: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Upsert rows. ``reducer`` resolves each key from the new rows and the stored rows of their partitions."""
        self.rewrite(
            rows,
            lambda stored: reducer(stored.select(*rows.columns).unionByName(rows)),
            batch,
        )

    def replace_rows(
        self, keys: DataFrame, rows: DataFrame, batch: Batch | None = None
    ) -> None:
        """Delete the stored rows that match ``keys`` and insert ``rows``, whose keys must be a subset of ``keys``."""
        self.rewrite(
            keys,
            lambda stored: stored.join(keys, keys.columns, "left_anti").unionByName(
                rows
            ),
            batch,
        )

    def compact(
        self,
        reducer: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        at_least: int = 2,
    ) -> None:
        """Compact recent appends in the partitions written by the latest commit.

        A segment is the data that one commit wrote to one partition. An older segment is included only if it is at
        most twice the combined size of the newer ones, and a partition is skipped unless ``at_least`` segments
        qualify. This keeps the segment count low, and a row is rewritten only when its segment grows by half.
        """
        state, to_compact = self._state(), {}
        for name, commits in state["partitions"].items():
            if commits[-1] == state["commit_id"] and len(commits) >= at_least:
                sizes = [
                    sum(self._folder.sizes(f"commit_id={commit}/{name}").values())
                    for commit in commits
                ]
                start = max(
                    n
                    for n in range(len(sizes))
                    if n == 0 or sizes[n - 1] > 2 * sum(sizes[n:])
                )
                to_compact |= (
                    {name: commits[start:]} if len(commits) - start >= at_least else {}
                )
        if to_compact:
            self._write(
                state, reducer(self._scan(state, to_compact)), superseded=to_compact
            )

    def reclaim(self, keep: int = 0) -> StoredTable:
        """Vacuum files written by this instance, retaining the current snapshot and the previous ``keep`` snapshots.

        Files written by other runs are never deleted. Use `obsolete_folders` to list them.
        """
        expired, self._own_records = (
            self._own_records[: -1 - keep],
            self._own_records[-1 - keep :],
        )
        snapshots = (
            json.loads(self._folder.read(name))["partitions"]
            for name in self._own_records
        )
        used = {
            (commit, name)
            for snapshot in snapshots
            for name, commits in snapshot.items()
            for commit in commits
        }
        unused, self._own_pieces = self._own_pieces - used, self._own_pieces & used
        referenced_commits = {commit for commit, _ in used}
        file_system, root = locate(self.path)
        for name in expired:
            file_system.delete_file(f"{root}/{name}")
        for commit, name in {
            (commit, name if commit in referenced_commits else "")
            for commit, name in unused
        }:
            file_system.delete_dir(f"{root}/commit_id={commit}/{name}")
        return self

    def obsolete_folders(self) -> list[str]:
        """List the folders not referenced by the current snapshot, so callers can apply a retention policy."""
        state = self._state()
        commits = [
            name.partition("=")[2]
            for name in self._folder.names()
            if name.startswith("commit_id=")
        ]
        return [
            f"{self.path}/commit_id={commit}/{name}"
            for commit in commits
            for name in self._written_partitions(commit)
            if commit not in state["partitions"].get(name, ())
        ]

    def _commits(self) -> list[str]:
        return [
            name for name in self._folder.names("_commits") if name.endswith(".json")
        ]

    def _state(self) -> dict:
        if not (commits := self._commits()):
            raise FileNotFoundError(f"{self.path} holds no table")
        return json.loads(self._folder.read(f"_commits/{commits[-1]}"))

    def _new_state(self, rows: DataFrame) -> dict:
        return {
            "number": self._state()["number"] if self.exists() else 0,
            "commit_id": None,
            "columns": rows.columns,
            "schema": _with_partition_columns(rows, self._layout).schema.jsonValue(),
            "layout": self._layout,
            "partitions": {},
            "batches": {},
            "last_batch": None,
        }

    def _touched(self, state: dict, rows: DataFrame) -> dict[str, list[str]]:
        """Return the existing partitions that ``rows`` map to. Only partition names are collected to the driver."""
        if not state["partitions"]:
            return {}
        name_col = F.concat(
            F.lit(""),
            *(
                F.expr(f"concat('{c}=', {sql}, '/')")
                for c, sql in state["layout"].items()
            ),
        )
        partition_names = {row[0] for row in rows.select(name_col).distinct().collect()}
        return {
            name: ids
            for name, ids in state["partitions"].items()
            if name in partition_names
        }

    def _scan(self, state: dict, partitions: Mapping[str, list[str]]) -> DataFrame:
        schema = StructType.fromJson(state["schema"]).add("commit_id", "string")
        paths = [
            f"{self.path}/commit_id={commit}/{name}"
            for name, ids in partitions.items()
            for commit in ids
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        rows = (
            reader.parquet(*paths) if paths else create_local_df(self.spark, [], schema)
        )
        return rows.select(*state["columns"])

    def _write(
        self,
        state: dict,
        rows: DataFrame,
        superseded: Mapping[str, list[str]] | None = None,
        batch: Batch | None = None,
        rebalance: bool = True,
    ) -> None:
        layout = state["layout"]
        commit = f"c{uuid.uuid4().hex[:12]}"
        rows = _with_partition_columns(rows.select(*state["columns"]), layout)
        rows = rows.to(StructType.fromJson(state["schema"]).toNullable())
        if layout and rebalance:
            rows = rows.hint("rebalance", *layout)
        rows.write.partitionBy(*layout).parquet(f"{self.path}/commit_id={commit}")
        partitions = dict(state["partitions"])
        for name, ids in (superseded or {}).items():
            partitions[name] = [
                existing_id
                for existing_id in partitions[name]
                if existing_id not in ids
            ]
        for name in self._written_partitions(commit):
            partitions[name] = [*partitions.get(name, []), commit]
            self._own_pieces.add((commit, name))
        non_empty = {name: ids for name, ids in partitions.items() if ids}
        batches = state["batches"] | ({batch.feed: batch.number} if batch else {})
        self._commit(
            state
            | {
                "commit_id": commit,
                "partitions": non_empty,
                "batches": batches,
                "last_batch": batch,
            }
        )

    def _written_partitions(self, commit: str) -> list[str]:
        files = (
            path
            for path in self._folder.sizes(f"commit_id={commit}")
            if path.endswith(".parquet")
        )
        return sorted(
            {
                path[: path.rfind("/") + 1]
                for path in files
                if not path.startswith(("_", "."))
            }
        )

    def _commit(self, state: dict) -> None:
        version = state["number"] + 1
        file_name = f"{version:08}.json"
        if max(self._commits(), default="") >= file_name:
            raise RuntimeError(f"{self.path} was changed by another writer")
        self._folder.write(
            f"_commits/{file_name}", json.dumps(state | {"number": version}).encode()
        )
        self._own_records.append(f"_commits/{file_name}")


def _with_partition_columns(rows: DataFrame, layout: Layout) -> DataFrame:
    return rows.withColumns({name: F.expr(sql) for name, sql in layout.items()})


def quarantine(rows: DataFrame, output: str) -> None:
    """Replace the ``quarantine`` table under ``output`` with the rejected rows, which include a ``reason``."""
    StoredTable(rows.sparkSession, f"{output}/quarantine").create(rows, replace=True)
