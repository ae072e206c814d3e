"""Write and read a training corpus as files of bit-packed token IDs, with the file I/O done on executors.

Documents are range-partitioned by ID in a single shuffle. Each task tokenizes its partition and streams it to files in
the `quadrille.llm.packed_ids` format. The manifest has one row per file: ``file``, ``n_documents`` and ``n_tokens``.
Sorted by name, the files form one contiguous token stream.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quadrille.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    owners,
)
from quadrille.llm.frames import iter_chunks, share
from quadrille.llm.manifests import ManifestFolder
from quadrille.llm.packed_ids import PackedReader, PackedWriter, bits_per_id
from quadrille.llm.pieces import PieceCache, flatten_ids
from quadrille.operators.payloads import map_batches

# Number of pieces passed to the tokenizer as one pre-tokenized sequence.
_PIECES_PER_CALL = 256


class _CachedTokenizer:
    """Wraps a Hugging Face ``tokenizers`` tokenizer with a `PieceCache`."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json) | {"truncation": None, "padding": None}
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        self._cache = PieceCache(config)
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Avoid CPU oversubscription: a Spark task has one core, but the library starts one thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._cache.encode(texts, self._encode_pieces)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        sequences = [
            pieces[i : i + _PIECES_PER_CALL]
            for i in range(0, len(pieces), _PIECES_PER_CALL)
        ]
        encodings = self._tokenizer.encode_batch(
            sequences, is_pretokenized=True, add_special_tokens=False
        )
        ids, offsets = flatten_ids([encoding.ids for encoding in encodings])
        piece_indices = flatten_ids([encoding.word_ids for encoding in encodings])[
            0
        ] + _PIECES_PER_CALL * owners(offsets)
        return ids, lengths_to_offsets(
            np.bincount(piece_indices, minlength=len(pieces))
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_json: str,
    end_id: int,
    tokens_per_file: int = 1 << 27,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each full text without special tokens, append ``end_id``, and write in ascending integer ID order.

    A file rolls over once it reaches ``tokens_per_file`` tokens; documents are never split across files. Null or empty
    text is written as just ``end_id``. Null document IDs sort first, and rows with duplicate IDs are all written,
    ordered by text. Empty input produces an empty manifest. Other columns are ignored. Fails if the folder already has
    a manifest.
    """
    spark = docs.sparkSession
    tokenizer = _CachedTokenizer(tokenizer_json)
    target = ManifestFolder(spark, folder)
    shared_tokenizer = share(spark, tokenizer)
    bit_width = bits_per_id(max(tokenizer.vocabulary_size, end_id + 1))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        chunks = iter_chunks(batches, "text")
        for file_index, first_chunk in enumerate(chunks):
            with target.create(file_index, ".ids") as (name, stream):
                writer = PackedWriter(stream, bit_width)
                for chunk in chain([first_chunk], chunks):
                    ids, offsets = shared_tokenizer.value.encode(chunk["text"])
                    writer.add_block(
                        chunk["id"],
                        np.insert(ids, offsets[1:], end_id),
                        np.diff(offsets) + 1,
                    )
                    if writer.n_tokens >= tokens_per_file:
                        break
                writer.finish()
            yield [[name], [writer.n_documents], [writer.n_tokens]]

    df = docs.select(
        F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text")
    )
    sorted_df = df.repartitionByRange("id").sortWithinPartitions("id", "text")
    target.commit(
        map_batches(
            sorted_df,
            "file string, n_documents bigint, n_tokens bigint",
            write_partition,
        )
    )


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read all documents, one file per task, as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array column, or a binary column of little-endian uint32 values if ``as_bytes`` is set.
    """
    source = ManifestFolder(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with source.open(entry["file"]) as file:
                reader = PackedReader(file)
                for lo, hi, ids in reader.blocks():
                    starts, offsets = (
                        reader.bounds[lo:hi],
                        reader.bounds[lo : hi + 1] - reader.bounds[lo],
                    )
                    ids_column = (
                        to_binary_array(ids.astype("<u4"), 4 * offsets)
                        if as_bytes
                        else to_list_array(ids, offsets)
                    )
                    yield [
                        reader.doc_ids[lo:hi],
                        entry["start"] + starts,
                        np.diff(offsets),
                        ids_column,
                    ]

    # An unpartitioned window is safe here: the manifest has one row per file, and a file holds tens of millions of tokens.
    file_start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    return map_batches(
        source.file_per_task(source.manifest(spark).withColumn("start", file_start)),
        schema,
        read_partition,
    )
