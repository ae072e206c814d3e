import json
import random
import string
import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from quadrille.llm import jobs
from quadrille.llm.bpe import BytePairCodec, decode_ids, encode_texts
from quadrille.llm.manifests import ManifestFolder
from quadrille.llm.packed_ids import (
    PackedReader,
    PackedWriter,
    bits_per_id,
    pack_ids,
    unpack_ids,
)
from quadrille.llm.pieces import read_tokenizer
from quadrille.llm.token_files import read_token_files, write_token_files
from quadrille.operators.payloads import map_batches
from quadrille.workspace import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    random_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"abst'.,!;: \n\n\t1é×́ 　Σİ😀<|",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|startoftext|>",
]
TRICKY_TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module", params=[jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER])
def codec_and_library(request):
    return BytePairCodec(read_tokenizer(request.param)), Tokenizer.from_str(
        read_tokenizer(request.param)
    )


def reference_token_ids(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(deadline=None, max_examples=300)
@given(texts=TRICKY_TEXTS)
def test_encoding_matches_reference_tokenizer(codec_and_library, texts):
    codec, tokenizer = codec_and_library
    assert codec.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        tokenizer, texts
    )


def test_encoding_long_words_matches_reference_tokenizer(codec_and_library):
    codec, tokenizer = codec_and_library
    length_by_alphabet = {
        string.ascii_lowercase: 200_000,
        "acgt": 20_000,
        "日本語éaß": 5000,
        "=-*": 5000,
        "a": 5001,
    }
    texts = [
        "".join(random.Random(0).choices(alphabet, k=length))
        for alphabet, length in length_by_alphabet.items()
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        tokenizer, texts
    )


@settings(deadline=None)
@given(
    lists=st.lists(
        st.lists(st.integers(0, 300) | st.integers(49_000, 51_000)), min_size=1
    )
)
def test_decoding_arbitrary_ids_matches_reference_tokenizer(codec_and_library, lists):
    codec, tokenizer = codec_and_library
    decoded = (
        codec.decode(pa.array(lists, pa.list_(pa.int32())))
        .cast(pa.string())
        .to_pylist()
    )
    assert decoded == tokenizer.decode_batch(lists, skip_special_tokens=False)


def test_bpe_round_trip_matches_reference_tokenizer(spark, corpus_dir, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer(jobs.WORD_TOKENIZER))
    expected = []
    for doc_id, ids in zip(texts, reference_token_ids(tokenizer, texts.values())):
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    assert sorted(
        map(tuple, jobs.bpe_round_trip(spark, corpus_dir).collect())
    ) == sorted(expected)


def test_byte_level_round_trip_is_lossless(spark):
    codec = BytePairCodec(read_tokenizer(jobs.BYTE_TOKENIZER))
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None] * 99), "ids", "decoded"
    )
    rows = decode_ids(encode_texts(docs, codec), codec).collect()
    assert [row.decoded for row in rows] == [text or "" for text in EDGE_CASE_TEXTS * 2]
    assert_passed_through(rows[0])
    invalid_ids_df = create_local_df(
        spark, [(None,), ([64, None, -5, 99_999, 65],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_ids(invalid_ids_df, codec).collect()] == [
        "",
        "ab",
    ]


def test_codec_applies_prefix_space_and_rejects_dropout():
    config = json.loads(read_tokenizer(jobs.BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoded = (
        BytePairCodec(json.dumps(config)).encode(pa.array(EDGE_CASE_TEXTS)).to_pylist()
    )
    assert encoded == reference_token_ids(
        Tokenizer.from_str(json.dumps(config)), EDGE_CASE_TEXTS
    )
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        BytePairCodec(json.dumps(config))


@pytest.mark.parametrize("bits", range(1, 33))
def test_packing_concatenates_bits(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 1 << bits, 20), (1 << bits) - 1
    )
    expected = sum(int(value) << (bits * n) for n, value in enumerate(ids)).to_bytes(
        3 * bits, "little"
    )
    assert (
        pack_ids(ids, bits) == expected
        and unpack_ids(expected, bits)[:21].tolist() == ids.tolist()
    )
    assert (bits_per_id(1 << bits), bits_per_id((1 << bits) + 1)) == (bits, bits + 1)
    with pytest.raises(ValueError):
        pack_ids(ids + 1, bits)


def test_packed_reader_supports_random_access():
    stream = pa.BufferOutputStream()
    ids = np.arange(60) * 131 % 8191
    writer = PackedWriter(stream, 13)
    for start, lengths in ((0, [3, 8]), (11, [16]), (27, [1, 2, 30])):
        writer.add_block(
            pa.array(lengths), ids[start : start + sum(lengths)], np.array(lengths)
        )
    writer.finish()
    reader = PackedReader(pa.BufferReader(stream.getvalue()))
    assert all(
        reader.tokens(a, b).tolist() == ids[a:b].tolist()
        for a in range(61)
        for b in range(a, 61)
    )
    assert reader.document(4).tolist() == ids[28:30].tolist()
    with pytest.raises(IndexError):
        reader.tokens(0, 61)


def test_packed_tokens_match_reference_tokenizer(
    spark, corpus_dir, texts, many_partitions, tmp_path
):
    tokenizer = Tokenizer.from_str(read_tokenizer(jobs.BYTE_TOKENIZER))
    doc_ids = sorted(texts)
    token_arrays = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids(tokenizer, map(texts.get, doc_ids))
    ]
    expected = list(
        zip(
            doc_ids,
            accumulate(map(len, token_arrays), initial=0),
            map(len, token_arrays),
            map(zlib.crc32, token_arrays),
        )
    )
    assert (
        sorted(
            map(tuple, jobs.packed_tokens(spark, corpus_dir, str(tmp_path)).collect())
        )
        == expected
    )
    file_sizes = [path.stat().st_size for path in tmp_path.glob("*.ids")]
    assert (
        len(file_sizes) > 1 and 2 < sum(file_sizes) / sum(map(len, token_arrays)) < 2.02
    )


def test_small_token_files_round_trip_edge_cases_and_detect_corruption(spark, tmp_path):
    input_rows = [
        (None, "nameless"),
        (-1, None),
        (4, "a"),
        (4, "a"),
        (4, "b"),
        (7, random_text(0, 40)),
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [text for _, text in input_rows[::-1]],
            [n for n, _ in input_rows[::-1]],
        ),
        "id",
    )
    tokenizer_json = read_tokenizer(jobs.BYTE_TOKENIZER)
    write_token_files(
        docs, str(tmp_path), tokenizer_json, end_id=70_000, tokens_per_file=1
    )
    expected_ids = reference_token_ids(
        Tokenizer.from_str(tokenizer_json), [text for _, text in input_rows]
    )
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in stored_rows] == [
        (n, [*ids, 70_000]) for (n, _), ids in zip(input_rows, expected_ids)
    ]

    with pytest.raises(AnalysisException):
        write_token_files(docs, str(tmp_path), tokenizer_json, end_id=2)
    # Deliberately corrupt the first byte of one file.
    corrupt_path = next(tmp_path.glob("*.ids"))
    corrupt_path.write_bytes(b"\xff" + corrupt_path.read_bytes()[1:])
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_manifest_lists_only_files_from_successful_task_attempts(spark, tmp_path):
    folder = ManifestFolder(spark, str(tmp_path))

    def write_and_fail_once(batches):
        with folder.create(0, ".bin") as (name, stream):
            stream.write(bytes([TaskContext.get().attemptNumber(), len(list(batches))]))
        yield [[name]]
        assert TaskContext.get().attemptNumber() > 0

    folder.commit(
        map_batches(spark.range(0, 1, 1, 1), "file string", write_and_fail_once)
    )
    assert len(list(tmp_path.glob("*.bin"))) == 2
    assert [
        folder.open(row.file).read() for row in folder.manifest(spark).collect()
    ] == [b"\1\1"]


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert (
        jobs.packed_tokens(spark, empty_dir).count()
        == jobs.bpe_round_trip(spark, empty_dir).count()
        == 0
    )
