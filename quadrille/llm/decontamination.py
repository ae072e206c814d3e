"""Detect and remove benchmark contamination in training text.

Each task splits its documents into shards of a few megabytes and builds a word-level FM-index per shard. It searches
the index for every benchmark phrase, locates the occurrences, and merges overlapping or adjacent ones into spans. The
corpus is read once and never shuffled, and a phrase shared by many items is located only once.

Words are runs of digits, letters a to z and non-ASCII characters, after lowercasing A to Z. An item's phrases are its
n-grams of ``window`` words, or the whole item if it is shorter.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.files import locate
from quadrille.llm.arrays import lengths_to_offsets, owners, ranges, reduce_lists, mix64
from quadrille.llm.fm_index import FmIndex
from quadrille.llm.frames import (
    add_computed_columns,
    iter_chunks,
    fits_broadcast,
    share,
)
from quadrille.llm.words import TokenizedTexts, WordSplitter, sliding_windows
from quadrille.workspace import materialize

SHARD_BYTES = 4 << 20

_split_words = WordSplitter(rb"[0-9a-z\x80-\xff]", lower=True)

# FM-index symbols: the document terminator and the first symbol assigned to a word.
_DOCUMENT_END, _FIRST_WORD = 1, 2

# Number of hash slots in each shard's bigram filter.
_BIGRAM_SLOTS = 1 << 22


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items, with the `TokenizedTexts` fields needed for searching."""

    ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def _iter_benchmark_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[_BenchmarkBlock]:
    for block in iter_chunks(batches, "text"):
        words = _split_words(block["text"])
        yield _BenchmarkBlock(
            pa.concat_arrays([block["item_id"]]),
            words.vocabulary,
            words.codes,
            words.bounds,
        )


def _benchmark_reader(benchmark: DataFrame) -> Callable[[], Iterable[_BenchmarkBlock]]:
    """Return a block reader: items are tokenized once and broadcast if they fit, else streamed from shared storage."""
    items = materialize(benchmark.select(F.col("item_id").cast("string"), "text"))
    if fits_broadcast(items, "item_id", "text"):
        broadcast_blocks = share(
            benchmark.sparkSession,
            list(_iter_benchmark_blocks(items.toArrow().combine_chunks().to_batches())),
        )
        return lambda: broadcast_blocks.value
    files = [unquote(uri) for uri in items.inputFiles()]

    def stream_blocks() -> Iterator[_BenchmarkBlock]:
        for file_system, path in map(locate, files):
            with pq.ParquetFile(path, filesystem=file_system) as file:
                yield from _iter_benchmark_blocks(file.iter_batches(4096))

    return stream_blocks


@dataclass(frozen=True)
class _ShardMatches:
    """Search results for a shard: a per-word ``hit`` mask and the benchmark ``items`` matched in each document."""

    words: TokenizedTexts
    hit: np.ndarray
    items: list[set[str]]

    def stretches(self) -> Iterator[tuple[int, list[str]]]:
        """Yield each matched document's index and its text, split into alternating clean and contaminated segments."""
        words = self.words
        for doc in np.flatnonzero(reduce_lists(np.logical_or, self.hit, words.bounds)):
            doc_slice = slice(*words.bounds[doc : doc + 2])
            run_starts, run_ends = (
                np.flatnonzero(
                    np.diff(self.hit[doc_slice], prepend=False, append=False)
                )
                .reshape(-1, 2)
                .T
            )
            spans = np.column_stack(
                [
                    words.starts[doc_slice][run_starts],
                    words.ends[doc_slice][run_ends - 1],
                ]
            )
            offsets = [
                words.text_bounds[doc],
                *spans.ravel(),
                words.text_bounds[doc + 1],
            ]
            yield doc, [
                words.data[start:stop].decode(errors="replace")
                for start, stop in zip(offsets, offsets[1:])
            ]


def _bigram_slots(symbols: np.ndarray) -> np.ndarray:
    return mix64(symbols[:-1].astype(np.int64) << 32 | symbols[1:]).view(np.int64) & (
        _BIGRAM_SLOTS - 1
    )


def _search_shard(
    texts: pa.Array, read_items: Callable[[], Iterable[_BenchmarkBlock]], window: int
) -> _ShardMatches:
    words = _split_words(texts)
    index = FmIndex(
        np.insert(words.codes + _FIRST_WORD, words.bounds[1:], _DOCUMENT_END)
    )
    document_ends = words.bounds[1:] + np.arange(len(texts))
    match_ends = np.zeros(len(words.codes), np.int64)
    items = [set() for _ in range(len(texts))]
    is_absent = np.ones(_BIGRAM_SLOTS, bool)
    is_absent[_bigram_slots(words.codes + _FIRST_WORD)] = False
    for block in read_items():
        code_to_symbol = (
            pc.index_in(block.vocabulary, words.vocabulary)
            .fill_null(-_FIRST_WORD)
            .to_numpy()
            + _FIRST_WORD
        )
        symbols, (starts, lengths, item_bounds) = code_to_symbol[
            block.codes
        ], sliding_windows(block.bounds, window)

        # Skip windows containing a bigram that is absent from the shard, since they cannot match.
        absent_prefix_sum = lengths_to_offsets(is_absent[_bigram_slots(symbols)])
        candidates = np.flatnonzero(
            absent_prefix_sum[starts + lengths - 1] == absent_prefix_sum[starts]
        )
        starts, lengths, item_idx = (
            starts[candidates],
            lengths[candidates],
            owners(item_bounds)[candidates],
        )
        rows, counts = index.search(symbols, starts, lengths)

        # Deduplicate matches: windows with the same length and FM-index rows are the same phrase.
        matched = np.flatnonzero(counts)
        _, unique_idx, phrase_ids = np.unique(
            rows[matched] * window + lengths[matched],
            return_index=True,
            return_inverse=True,
        )
        rows, counts, lengths = (
            values[matched[unique_idx]] for values in (rows, counts, lengths)
        )
        positions = index.locate(ranges(rows, counts))
        docs = np.searchsorted(document_ends, positions)
        match_phrase_ids = owners(lengths_to_offsets(counts))
        np.maximum.at(
            match_ends, positions - docs, positions - docs + lengths[match_phrase_ids]
        )

        items_by_phrase = [set() for _ in unique_idx]
        for phrase_id, item_id in zip(
            phrase_ids.tolist(), block.ids.take(item_idx[matched]).to_pylist()
        ):
            items_by_phrase[phrase_id].add(item_id)
        for doc_phrase_key in np.unique(
            docs * len(unique_idx) + match_phrase_ids
        ).tolist():
            items[doc_phrase_key // len(unique_idx)] |= items_by_phrase[
                doc_phrase_key % len(unique_idx)
            ]
    return _ShardMatches(
        words, np.maximum.accumulate(match_ends) > np.arange(len(match_ends)), items
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    keep: Collection[str] | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Search every document for phrases from ``benchmark``, which has ``item_id`` and ``text`` columns.

    Adds ``n_words``, ``n_hit`` (the number of words covered by a match), ``items`` (the distinct matched IDs, sorted as
    strings) and ``spans`` (the merged matches, as zero-based, half-open code point offsets).

    Null or empty text has no words, and an item without words has no phrases. Matches never cross document boundaries,
    and a document larger than the shard size gets its own shard. Duplicate rows get identical results. An item with a
    null ID still matches but is omitted from ``items``. An empty benchmark matches nothing, and an empty corpus returns
    no rows. Existing columns with the same names as the added ones are replaced.
    """
    read_items = _benchmark_reader(benchmark)

    def annotate_shard(texts: pa.Array) -> list:
        matches = _search_shard(texts, read_items, window)
        spans = [[] for _ in range(len(texts))]
        for doc, segments in matches.stretches():
            ends = np.cumsum([len(segment) for segment in segments]).tolist()
            spans[doc] = list(zip(ends[::2], ends[1::2]))
        n_hit = reduce_lists(np.add, matches.hit, matches.words.bounds)
        return [
            matches.words.counts,
            n_hit,
            [sorted(item_ids - {None}) for item_ids in matches.items],
            spans,
        ]

    added_schema = "n_words bigint, n_hit bigint, items array<string>, spans array<struct<start: bigint, end: bigint>>"
    return add_computed_columns(
        docs, text, added_schema, annotate_shard, keep, shard_bytes
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove the spans that `find_contamination` detects, and add ``n_removed``, the number of words removed.

    Removing a span can join the surrounding text into a new match, so modified texts are searched again until no
    matches remain. All other texts, including nulls, are unchanged, and no rows are dropped.
    """
    read_items = _benchmark_reader(benchmark)

    def clean_shard(texts: pa.Array) -> list:
        n_removed = np.zeros(len(texts), np.int64)
        cleaned = {}
        pending_idx, shard = np.arange(len(texts)), texts
        while len(pending_idx):
            matches = _search_shard(shard, read_items, window)
            n_removed[pending_idx] += reduce_lists(
                np.add, matches.hit, matches.words.bounds
            )
            changed = {
                pending_idx[doc]: "".join(segments[::2])
                for doc, segments in matches.stretches()
            }
            pending_idx, shard = np.array(list(changed), np.int64), pa.array(
                changed.values(), texts.type
            )
            cleaned |= changed
        return [
            pc.replace_with_mask(
                texts, n_removed > 0, pa.array(cleaned.values(), texts.type)
            ),
            n_removed,
        ]

    return add_computed_columns(
        docs,
        text,
        f"`{text}` string, n_removed bigint",
        clean_shard,
        chunk_size=shard_bytes,
    )
