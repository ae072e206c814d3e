"""Collocation mining: find phrases whose words co-occur far more often than they occur with other words.

Almost all phrases in a corpus are rare, so they are counted by Rabin-Karp fingerprint without materializing their text:

1. Each chunk of texts emits a fingerprint, a count and a pointer to one occurrence for each distinct phrase.
2. A shuffle sums the counts by fingerprint. Pointers to frequent fingerprints are routed back to their source texts.
3. The pointers are resolved to phrases, and the counts are aggregated again, this time by text.

A hash collision can only produce a false positive, which step 3 filters out, so all counts are exact. Entries are
packed into one row per chunk and fingerprint bucket for the shuffle. The number of buckets scales with the input to
bound their size, and even the most frequent phrase has only one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrille.llm.addresses import BucketedAnnotations, addressed, store_annotations
from quadrille.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    owners,
    run_start_mask,
)
from quadrille.llm.fingerprints import (
    Phrases,
    expand,
    pack_columns,
    compress_bytes,
    unpack_columns,
)
from quadrille.llm.frames import iter_chunks, iter_group_chunks
from quadrille.operators.joins import join_aggregated
from quadrille.operators.payloads import map_batches
from quadrille.workspace import materialize, scratch_scope

# The score of a phrase whose parts never occur outside it.
MAX_SCORE = 1_000_000

# Number of resolved phrases a task buffers before pre-aggregating and flushing them.
_MAX_BUFFERED_PHRASES = 1 << 20

_SCORE_BINS = 1000


@dataclass(frozen=True)
class CollocationConfig:
    """Settings for collocation mining.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. A candidate is dropped if a single
    longer candidate accounts for at least ``absorbed_percent`` of its occurrences. Each group reports its ``top``
    highest-scoring candidates.

    The other settings only affect performance: a task fingerprints ``chunk_bytes`` of text at a time, a bucket holds
    the phrases of roughly ``bucket_bytes`` of text, and lowering ``fingerprint_bits`` causes more collisions.
    """

    max_words: int = 3
    min_count: int = 10
    absorbed_percent: int = 50
    top: int = 2000
    chunk_bytes: int = 6 << 20
    bucket_bytes: int = 8 << 20
    fingerprint_bits: int = 64

    def __post_init__(self):
        if (
            min(vars(self).values()) < 1
            or self.max_words < 2
            or self.fingerprint_bits > 64
        ):
            raise ValueError(
                f"settings must be positive, with two words or more and 64 bits at most: {self}"
            )


def _iter_phrase_chunks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, Phrases]]:
    """Split chunks at address block boundaries and yield each one's block, row numbers, group seeds and phrases."""
    for chunk in iter_chunks(batches, "text", size):
        blocks, rows = (field.to_numpy() for field in chunk["address"].flatten())
        for start, stop in _run_ranges(blocks):
            block_chunk = chunk[start:stop]
            yield int(blocks[start]), rows[start:stop], block_chunk[
                "seed"
            ].to_numpy(), Phrases(block_chunk["text"], block_chunk["group"])


def _run_ranges(values: np.ndarray) -> list[tuple[int, int]]:
    return list(
        pairwise([*np.flatnonzero(run_start_mask(values)).tolist(), len(values)])
    )


def _iter_buckets(
    batches: Iterable[pa.RecordBatch], payload_column: str
) -> Iterator[pa.RecordBatch]:
    for rows, bounds in iter_group_chunks(batches, "bucket", payload_column):
        yield from (rows[start:stop] for start, stop in pairwise(bounds))


def _partition_by_bucket(rows: DataFrame) -> DataFrame:
    return rows.repartition("bucket").sortWithinPartitions("bucket")


def _fingerprint_phrases(
    texts: DataFrame, buckets: int, settings: CollocationConfig
) -> DataFrame:
    """Return phrase ``fingerprints`` and ``pointers`` (row, word offset and count) per chunk and bucket.

    Each phrase length has its own range of buckets. The high 32 bits of a fingerprint select the bucket, and only the
    low 32 bits are shuffled.
    """
    max_words = settings.max_words
    size = settings.chunk_bytes
    bits = settings.fingerprint_bits

    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block, rows, seeds, phrases in _iter_phrase_chunks(batches, size):
            word_to_text = owners(phrases.words.bounds)
            for length, (fingerprints, starts, counts) in enumerate(
                phrases.tally(max_words, seeds, bits), 1
            ):
                bucket = ((fingerprints >> 32) * buckets >> 32).view(np.int64)
                order = np.argsort(bucket << 32 | starts)
                bucket, low_bits, starts = (
                    bucket[order],
                    fingerprints[order].astype(np.uint32),
                    starts[order],
                )
                text_idx = word_to_text[starts]
                pointers = np.array(
                    [
                        rows[text_idx],
                        starts - phrases.words.bounds[text_idx],
                        counts[order],
                    ],
                    np.uint32,
                )
                records = [
                    (
                        block,
                        rows[0],
                        rows[-1],
                        length * buckets + bucket[a],
                        low_bits[a:b].tobytes(),
                        pack_columns(pointers[:, a:b]),
                    )
                    for a, b in _run_ranges(bucket)
                ]
                if records:
                    yield list(zip(*records))

    schema = "block bigint, row int, last_row int, bucket bigint, fingerprints binary, pointers binary"
    return map_batches(texts, schema, fingerprint_batches)


def _frequent_pointers(fingerprinted: DataFrame, min_count: int) -> DataFrame:
    """Return the pointers of frequent fingerprints, with their chunk's ``address`` and their bucket as ``asker``."""

    def filter_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for rows in _iter_buckets(batches, "fingerprints"):
            fingerprints = np.frombuffer(
                flatten_bytes(rows["fingerprints"])[0], np.uint32
            )
            fingerprint_ids = (
                pa.array(fingerprints).dictionary_encode().indices.to_numpy()
            )
            pointers, bounds = unpack_columns(rows["pointers"], 3, np.uint32)
            frequent_idx = np.flatnonzero(
                np.bincount(fingerprint_ids, pointers[2])[fingerprint_ids] >= min_count
            )
            source_rows, frequent_pointers = (
                owners(bounds)[frequent_idx],
                pointers[:, frequent_idx],
            )
            source_keys = rows.select(["block", "row", "last_row", "bucket"]).take(
                source_rows[run_start_mask(source_rows)]
            )
            yield [
                *source_keys,
                [
                    pack_columns(frequent_pointers[:, start:stop])
                    for start, stop in _run_ranges(source_rows)
                ],
            ]

    schema = "block bigint, row int, last_row int, bucket bigint, pointers binary"
    frequent_df = map_batches(
        _partition_by_bucket(fingerprinted), schema, filter_frequent
    )
    return frequent_df.selectExpr(
        "struct(block, row) AS address", "last_row", "bucket AS asker", "pointers"
    )


def _spelled(
    texts: DataFrame, notes: BucketedAnnotations, buckets: int, size: int
) -> DataFrame:
    """Resolve pointers to phrase texts and counts, packed per bucket, including each group's empty phrase.

    Pointers reference rows, so this scan does not need the same chunk boundaries as the first one.
    """

    def resolve_pointers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        read_block = lru_cache(1)(notes.of_block)
        for block, rows, seeds, phrases in _iter_phrase_chunks(batches, size):
            first_rows, entries = read_block(block)
            entries = entries.filter(
                (first_rows <= rows[-1]) & (entries["last_row"].to_numpy() >= rows[0])
            )
            pointers, bounds = unpack_columns(entries["pointers"], 3, np.uint32)
            in_chunk = np.isin(pointers[0], rows)
            (row, offset, count), bucket = (
                pointers[:, in_chunk],
                entries["asker"].to_numpy()[owners(bounds)[in_chunk]],
            )
            yield bucket, phrases.spell(
                np.searchsorted(rows, row), offset, bucket // buckets
            ), count.astype(np.int64)
            zeros = np.zeros(len(rows), np.int64)
            yield seeds % buckets, phrases.spell(
                np.arange(len(rows)), zeros, zeros
            ), phrases.words.counts

    def aggregate_and_pack(buffer: list[pa.Table]) -> list:
        totals = (
            pa.concat_tables(buffer)
            .group_by(["bucket", "key"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        totals = totals.sort_by("bucket")
        bucket, (data, bounds) = totals["bucket"].to_numpy(), flatten_bytes(
            totals["key"].combine_chunks()
        )
        lengths_and_counts = np.array([np.diff(bounds), totals["count_sum"].to_numpy()])
        records = [
            (
                bucket[a],
                compress_bytes(data[bounds[a] : bounds[b]]),
                pack_columns(lengths_and_counts[:, a:b]),
            )
            for a, b in _run_ranges(bucket)
        ]
        return list(zip(*records))

    def resolve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        buffer = []
        for bucket, keys, count in resolve_pointers(batches):
            buffer += [
                pa.table(
                    {"bucket": bucket, "key": keys.cast(pa.binary()), "count": count}
                )
            ] * bool(len(keys))
            if sum(map(len, buffer)) >= _MAX_BUFFERED_PHRASES:
                yield aggregate_and_pack(buffer)
                buffer = []
        if buffer:
            yield aggregate_and_pack(buffer)

    return map_batches(
        texts, "bucket bigint, keys binary, numbers binary", resolve_batches
    )


def _verify_phrase_counts(resolved: DataFrame, min_count: int) -> DataFrame:
    """Re-aggregate counts by phrase text and drop the false positives caused by fingerprint collisions."""

    def count_by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for rows in _iter_buckets(batches, "keys"):
            (lengths, counts), _ = unpack_columns(rows["numbers"], 2, np.int64)
            data = b"".join(map(expand, rows["keys"].to_pylist()))
            encoded = to_binary_array(
                data, lengths_to_offsets(lengths)
            ).dictionary_encode()
            totals = np.zeros(len(encoded.dictionary), np.int64)
            np.add.at(totals, encoded.indices.to_numpy(), counts)
            yield [
                encoded.dictionary.filter(totals >= min_count),
                totals[totals >= min_count],
            ]

    key_parts = F.split("key", "\n", 2)
    phrase_counts = map_batches(
        _partition_by_bucket(resolved), "key string, count bigint", count_by_text
    )
    return phrase_counts.select(
        key_parts[1].alias("group"), key_parts[0].alias("phrase"), "count"
    )


def count_frequent_phrases(
    docs: DataFrame,
    settings: CollocationConfig = CollocationConfig(),
    group: str = "lang",
    text: str = "text",
) -> DataFrame:
    """Return ``group``, ``phrase`` and exact ``count`` for phrases up to ``max_words`` long that reach ``min_count``.

    Overlapping occurrences are all counted. Single words are included, and the empty phrase holds the group's total
    word count.
    """
    group_key = F.coalesce(F.col(group).cast("string"), F.lit("und"))
    texts = addressed(
        docs.select(
            group_key.alias("group"),
            F.xxhash64(group_key).alias("seed"),
            F.col(text).alias("text"),
        )
    )
    text_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, -(-text_bytes // settings.bucket_bytes))
    with scratch_scope() as persist_result:
        pointers = store_annotations(
            _frequent_pointers(
                _fingerprint_phrases(texts, buckets, settings), settings.min_count
            )
        )
        return persist_result(
            _verify_phrase_counts(
                _spelled(texts, pointers, buckets, settings.chunk_bytes),
                settings.min_count,
            )
        )


def score_phrases(counts: DataFrame, absorbed_percent: int = 50) -> DataFrame:
    """Score the candidates from `count_frequent_phrases` that are not subsumed by a longer candidate.

    Returns ``a``, ``l``, ``r``, ``cut`` and ``score`` for each. A subphrase is at least as frequent as its phrase, so
    its count is always in the table. The joins are keyed on text, and adaptive query execution handles the skew from
    the most common words.
    """
    candidates = counts.filter(F.col("phrase").contains(" ")).selectExpr(
        "group", "phrase", "count AS a", "split(phrase, ' ') AS words"
    )
    subphrases_sql = """explode(flatten(transform(sequence(2, size(words) - 1), length ->
        transform(sequence(1, size(words) - length + 1), start -> array_join(slice(words, start, length), ' ')))))"""
    subphrases = candidates.filter("size(words) > 2").selectExpr(
        "group", f"{subphrases_sql} AS phrase", "0L AS a", "a AS longer"
    )
    unsubsumed = (
        subphrases.unionByName(
            candidates.selectExpr("group", "phrase", "a", "0L AS longer")
        )
        .groupBy("group", "phrase")
        .agg(F.max("a").alias("a"), F.max("longer").alias("longer"))
        .filter(
            f"100 * {_decimal_cast_sql('longer')} < {absorbed_percent} * {_decimal_cast_sql('a')}"
        )
    )
    splits = unsubsumed.selectExpr(
        "group", "phrase", "a", "explode(sequence(1, regexp_count(phrase, ' '))) AS cut"
    )
    prefix_sql = "substring_index(phrase, ' ', cut)"
    for name, part_sql in (
        ("l", prefix_sql),
        ("r", f"substr(phrase, length({prefix_sql}) + 2)"),
    ):
        lookup = counts.selectExpr(
            "group AS known_group", "phrase AS known", f"count AS {name}"
        ).hint("merge")
        splits = splits.join(
            lookup, F.expr(f"group = known_group AND {part_sql} = known")
        ).drop("known_group", "known")
    score = F.expr(
        f"({MAX_SCORE} * {_decimal_cast_sql('a')} * {_decimal_cast_sql('a')}) div ({_decimal_cast_sql('l')} * {_decimal_cast_sql('r')}) AS score"
    )
    min_scores = splits.groupBy("group", "phrase", "a").agg(
        F.min(F.struct(score, "cut", "l", "r")).alias("lowest")
    )
    return min_scores.select("group", "phrase", "a", "lowest.*")


def _decimal_cast_sql(count: str) -> str:
    return f"CAST({count} AS DECIMAL(19))"


def _top_k_per_group(scored: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` rows of each group with their ``rank``, without sorting a whole group in one task.

    A score histogram prunes rows that cannot qualify. Ties can leave arbitrarily many rows, so these are first ranked
    within salted partitions, and only the top rows of each partition enter the final ranking.
    """
    binned = scored.withColumn("band", F.expr(f"score div {MAX_SCORE // _SCORE_BINS}"))
    count_above = F.sum("count").over(
        Window.partitionBy("group").orderBy(F.desc("band"))
    ) - F.col("count")
    top_bins = (
        binned.groupBy("group", "band")
        .count()
        .withColumn("above", count_above)
        .filter(F.col("above") < top)
    )
    rows = join_aggregated(binned, top_bins, ["group", "band"], "left_semi").drop(
        "band"
    )
    num_salts = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for keys in (["group", F.pmod(F.xxhash64("phrase"), num_salts)], ["group"]):
        rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        )
        rows = rows.withColumn("rank", rank).filter(F.col("rank") <= top)
    return rows


def mine_collocations(
    docs: DataFrame,
    settings: CollocationConfig = CollocationConfig(),
    group: str = "lang",
    text: str = "text",
) -> DataFrame:
    """Find the top collocations in each group of documents, such as a language. Returns the group column and:

    - ``rank``, starting at 1, and ``phrase``, with words separated by single spaces;
    - ``a``: the phrase count, and ``n``: the group's total word count;
    - ``l`` and ``r``: the counts of the phrase's first ``cut`` words and of its remaining words;
    - ``score``: floor(1,000,000 * a^2 / (l * r)), computed exactly, at the split point that minimizes it.

    Ties between split points resolve to the earliest. Tied phrases are ordered by descending count, then by UTF-8
    bytes. A null group becomes 'und', null or empty text has no words, and duplicate rows are each counted. Empty input
    returns no rows. Other columns are ignored, regardless of name. A text larger than a chunk is processed whole in one
    task, using about 30 times its size in memory.
    """
    with scratch_scope() as persist_result:
        counts = count_frequent_phrases(docs, settings, group, text)
        top_phrases = _top_k_per_group(
            materialize(score_phrases(counts, settings.absorbed_percent)), settings.top
        )
        report = top_phrases.join(
            counts.filter("phrase = ''").selectExpr("group", "count AS n"), "group"
        )
        leading_columns = [
            F.col("group").alias(group),
            F.col("rank").cast("bigint"),
            "phrase",
        ]
        return persist_result(
            report.select(*leading_columns, "a", "l", "r", "n", "score", "cut")
        )
