import zlib
from bisect import bisect_right
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quadrille.llm import jobs
from quadrille.llm.hash_ring import HashRing, assign_shards, write_shards
from tests.llm.support import assert_passed_through, documents, with_conflicting_columns


def place_sequentially(ring: HashRing, hashes: dict[int, int]) -> dict[int, tuple]:
    (positions, owners), loads, assignments = zip(*ring.points()), Counter(), {}
    capacities = ring.capacities(len(hashes))
    for key in sorted(hashes, key=hashes.get):
        primary_vnode = vnode = bisect_right(positions, hashes[key]) % len(owners)
        while loads[owners[vnode]] == capacities[owners[vnode]]:
            vnode = (vnode + 1) % len(owners)
        assignments[key] = owners[vnode], loads[owners[vnode]], owners[primary_vnode]
        loads[owners[vnode]] += 1
    return assignments


def assert_balanced_and_contiguous(rows, n_shards):
    loads = Counter(row.shard for row in rows)
    assert (
        set(loads) == set(range(n_shards))
        and max(loads.values()) - min(loads.values()) <= 1
    )
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in range(n_shards) for n in range(loads[s])
    ]


@pytest.mark.parametrize(
    "ring",
    [
        HashRing(24),
        HashRing(7, virtual_nodes=3, slack=0.1),
        HashRing(1),
        HashRing(5000, virtual_nodes=1),
    ],
)
def test_shard_assignment_matches_sequential_insertion(spark, many_partitions, ring):
    rows = assign_shards(
        spark.range(3000).withColumn("hash", F.xxhash64("id")), ring, "id"
    ).collect()
    assert {row.id: row[2:] for row in rows} == place_sequentially(
        ring, {row.id: row.hash for row in rows}
    )


def test_adding_shards_or_rows_reassigns_few_rows(spark):
    def get_assignments(n_rows, ring):
        return dict(
            assign_shards(spark.range(n_rows), ring, "id")
            .select("id", "shard")
            .collect()
        )

    before = get_assignments(20_000, HashRing(24))
    for after, max_fraction in (
        (get_assignments(20_000, HashRing(25)), 0.12),
        (get_assignments(21_000, HashRing(24)), 0.03),
    ):
        assert sum(
            after[key] != shard for key, shard in before.items()
        ) < max_fraction * len(before)


def test_job_assigns_every_document_to_a_shard(spark, corpus_dir, texts):
    rows = jobs.document_shards(spark, corpus_dir).collect()
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "rows")
        for doc_id, data in encoded.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert_balanced_and_contiguous(rows, 24)


def test_hot_null_and_duplicate_keys_overflow_and_are_written_in_slot_order(
    spark, many_partitions, tmp_path
):
    docs = documents(
        spark,
        [*map(str, range(200)), *[None] * 100],
        [7] * 150 + [None] * 100 + [*range(50)],
    )
    assigned = assign_shards(
        with_conflicting_columns(docs, "shard", "position", "turn"), HashRing(8)
    )
    rows = assigned.collect()
    assert_balanced_and_contiguous(rows, 8)
    assert_passed_through(rows[0])
    assert (
        Counter(row[:2] for row in rows) == Counter(map(tuple, docs.collect()))
        and rows[0].turn == "mine"
    )
    write_shards(assigned, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=3/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(38))


def test_handles_empty_table(spark, empty_dir):
    assert jobs.document_shards(spark, empty_dir).count() == 0
