"""Predefined corpus jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.llm.bpe import BytePairCodec, encode_texts
from quadrille.llm.capture_index import build_capture_histories
from quadrille.llm.collocations import mine_collocations
from quadrille.llm.decontamination import find_contamination
from quadrille.llm.hash_ring import HashRing, assign_shards
from quadrille.llm.importance import ResamplingConfig, fit_to_labels, resample
from quadrille.llm.language_id import fit_language_model, identify_language
from quadrille.llm.mixing import MixConfig, mix_sources, cyclic_weights
from quadrille.llm.near_duplicates import ChosenPathConfig, find_near_duplicates
from quadrille.llm.perspectives import render_perspectives
from quadrille.llm.pieces import read_tokenizer
from quadrille.llm.quality_rules import apply_quality_rules, fit_quality_rules
from quadrille.llm.token_files import read_token_files, write_token_files
from quadrille.llm.warc import read_captures, write_archives
from quadrille.workspace import materialize, resolve_output_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, which is expected to have at least the columns listed for it in `SCHEMAS`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels as a boolean ``label`` that is true for high-quality documents."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", (F.col("quality") == 1).alias("label")
    )


def _sha256_of_joined(array_col: str, separator: str) -> Column:
    return F.sha2(F.array_join(F.col(array_col).cast("array<string>"), separator), 256)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words in 10-grams shared with a benchmark item, and the spans to remove."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        _sha256_of_joined("items", ",").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def importance_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by the likelihood ratio of high-quality to raw text, and sample at the labels' positive rate."""
    docs = read_table(spark, data_dir, "documents")
    return resample(
        docs,
        *fit_to_labels(docs, read_quality_labels(spark, data_dir)),
        ResamplingConfig(nominal_tokens=None),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents is ``held_out`` of training to measure accuracy."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    return identify_language(
        docs,
        fit_language_model(docs.filter(~F.col("held_out"))),
        keep=["doc_id", "held_out"],
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group: a connected component at 80% similarity of 4-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), ChosenPathConfig(width=4)
    )


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as packed token ids, each terminated by id 2, and read back each document's location."""
    path = resolve_output_folder(spark, output, "packed_tokens")
    tokenizer = read_tokenizer(BYTE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), path, tokenizer, end_id=2
    )
    tokens_df = read_token_files(spark, path, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read the captures back and return their ordered index."""
    path = resolve_output_folder(spark, output, "archived_pages")
    write_archives(read_table(spark, data_dir, "pages"), path)
    index = build_capture_histories(read_captures(spark, path))
    leading_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(*dict.fromkeys(leading_cols + index.columns))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document to a shard by id, and report its stored size and text checksum.

    ``law`` names the balancing guarantee, here "rows": shard row counts differ by at most one. Identical texts are
    assigned independently. ``grown_shard`` is null because an assignment depends on the other rows and cannot be
    derived from the id alone.
    """
    text = F.coalesce("text", F.lit(""))
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(materialize(doc_stats), HashRing(shards)).select(
        *doc_stats.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return SHA-256 digests of the token ids and the decoded text."""
    codec = BytePairCodec(read_tokenizer(WORD_TOKENIZER, tokenizer_dir))
    return encode_texts(
        read_table(spark, data_dir, "documents"),
        codec,
        keep=["doc_id"],
        with_decoded=True,
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _sha256_of_joined("ids", " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and the trees trained on the labels."""
    docs = read_table(spark, data_dir, "documents")
    return apply_quality_rules(
        docs,
        fit_quality_rules(docs, read_quality_labels(spark, data_dir)),
        keep=["doc_id"],
    )


def chat_perspectives(
    spark: SparkSession, data_dir: str, max_messages: int | None = 10_000
) -> DataFrame:
    """Render each conversation as one masked transcript per role. Only those over ``max_messages`` are split."""
    return render_perspectives(
        read_table(spark, data_dir, "conversations"), max_messages=max_messages
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 two- or three-word collocations for each language."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words ``taken`` from each document for a mix 1.5 times the corpus size, with at most two copies."""
    config = MixConfig(cyclic_weights(5, 2, 1), volume=1.5, max_copies=2)
    mixed = mix_sources(
        read_table(spark, data_dir, "documents"), config, keep=["doc_id"]
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )
