"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring. A row is assigned to the shard of the next node clockwise from its
key's hash or, if that shard is full, to the next one with spare capacity. No shard exceeds its capacity, and adding a
shard or new rows reassigns few existing rows.

Rows are inserted in ring order. All rows between two nodes then follow the same probe sequence, so their count is
enough to compute every assignment, with the same result as inserting them one at a time.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.llm.frames import AliasedFrame
from quadrille.llm.ordering import constants, bisect_right, with_global_rank


@dataclass(frozen=True)
class HashRing:
    """A consistent-hash ring with bounded shard capacities.

    A shard may exceed the mean row count by the fraction ``slack``. With no slack, row counts differ by at most one.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self):
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                f"a ring needs shards, virtual nodes and a slack of at least 0: {self}"
            )

    def points(self) -> list[tuple[int, int]]:
        """Return (position, shard) pairs in ring order. A shard's positions are independent of the other shards."""
        return sorted(
            (
                int.from_bytes(
                    hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(),
                    signed=True,
                ),
                shard,
            )
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )

    def capacities(self, n_rows: int) -> list[int]:
        if self.slack:
            return [math.ceil((1 + self.slack) * n_rows / self.shards)] * self.shards
        return [
            n_rows // self.shards + (shard < n_rows % self.shards)
            for shard in range(self.shards)
        ]


def _allocate_shard_runs(
    ring: HashRing, owners: list[int], row_counts: dict[int, int]
) -> list[tuple[int, int, int]]:
    """Return runs of consecutive rows assigned to the same shard, as (first row, shard, first slot) tuples.

    ``row_counts`` maps each virtual node's index to the number of rows that probe it first.
    """
    capacities = ring.capacities(sum(row_counts.values()))
    loads = [0] * ring.shards
    runs, n_assigned = [], 0
    for node, remaining in sorted(row_counts.items()):
        while remaining:
            shard = owners[node % len(owners)]
            run_length = min(remaining, capacities[shard] - loads[shard])
            if run_length:
                runs.append((n_assigned, shard, loads[shard]))
            loads[shard] += run_length
            node = node + 1
            n_assigned = n_assigned + run_length
            remaining = remaining - run_length
    return runs


def assign_shards(df: DataFrame, ring: HashRing, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard``, its ``slot`` in that shard (contiguous from 0) and the ``home_shard`` it probed first.

    Rows are shuffled once, range-partitioned by ring position. Rows with the same key, including null, share a position
    and are ordered by a content hash. A skewed key is therefore spread across tasks and overflows into as many shards
    as it needs. Duplicate rows get distinct slots, and empty input returns no rows. Existing columns with the same
    names as the added ones are replaced.
    """
    aliased = AliasedFrame(df, ["shard", "slot", "home_shard"])
    row_hash = F.xxhash64(F.to_json(F.struct(*aliased.names)))
    hashed = aliased.rows.select(
        *aliased.names,
        F.xxhash64(aliased[key]).alias("position"),
        row_hash.alias("content"),
    )
    ranked = with_global_rank(hashed, ["position", "content"], "turn")

    positions, owners = map(list, zip(*ring.points()))
    node = bisect_right(positions, F.col("position"))
    runs = _allocate_shard_runs(
        ring, owners, dict(ranked.groupBy(node.alias("point")).count().collect())
    )
    run = F.col("run")
    return aliased.restore(
        ranked.withColumn(
            "run",
            bisect_right([first_row for first_row, _, _ in runs], F.col("turn")) - 1,
        ),
        constants(shard for _, shard, _ in runs)[run].cast("int").alias("shard"),
        (
            F.col("turn")
            + constants(slot - first_row for first_row, _, slot in runs)[run]
        ).alias("slot"),
        constants(owners)[node % len(owners)].cast("int").alias("home_shard"),
    )


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` as Parquet partitioned by shard. File name order matches slot order."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
