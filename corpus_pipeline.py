"""Turn raw documents into token IDs for training: filter, select, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output, and the data directory containing ``labels`` and
``benchmark``. Stages require only ``doc_id`` and ``text``, and all but the last preserve the input columns, whatever
their names. Empty input produces empty output in every stage. In each stage, a text larger than 2 MB is loaded in full
by its task and uses tens of times its size in memory.

Stage results are lazy, so calling a stage directly leaves an Arrow batch size limit set on the session, unless the
session already has its own limit. `run` leaves the session configuration unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.llm.bpe import BytePairCodec, encode_texts
from quadrille.llm.decontamination import remove_contamination
from quadrille.llm.frames import AliasedFrame, bound_batches, bounded_batches
from quadrille.llm.importance import fit_to_labels, filter_resampled
from quadrille.llm.jobs import WORD_TOKENIZER, read_quality_labels, read_table
from quadrille.llm.near_duplicates import drop_near_duplicates
from quadrille.llm.pieces import read_tokenizer
from quadrille.llm.quality_rules import apply_quality_rules, fit_quality_rules
from quadrille.workspace import resolve_output_folder, scratch_scope, write_parquet

# Maximum fraction of documents to select. The quality rules have already removed the documents labelled as low quality,
# so the fraction derived from the labels would keep everything.
SELECTED_FRACTION = 0.99


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the fixed rules or the tree ensemble, including null and empty texts.

    Duplicate rows get the same result. A document exactly at a rule's limit or the model's threshold is kept.
    """
    bound_batches(spark)
    forest = fit_quality_rules(docs, read_quality_labels(spark, sf_dir))
    aliased = AliasedFrame(docs)
    return aliased.restore(
        apply_quality_rules(aliased.rows, forest, text=aliased["text"]).filter("kept")
    )


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents similar to those labelled good, using importance resampling.

    The selected fraction is derived from the labels and capped at `SELECTED_FRACTION`. Texts with no tokens are
    dropped; if there are no labels, all other documents are kept. Only duplicate rows can tie during sampling, and if
    they straddle the cutoff they are all dropped.
    """
    bound_batches(spark)
    log_ratios, fraction = fit_to_labels(docs, read_quality_labels(spark, sf_dir))
    return filter_resampled(
        docs,
        log_ratios,
        min(fraction, SELECTED_FRACTION) if log_ratios.any() else fraction,
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID in each connected component.

    Documents are connected at 80% similarity of their five-word shingles. Duplicate rows are reduced to one. Null and
    blank texts never match other documents.
    """
    bound_batches(spark)
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages from the texts and update ``n_chars``, if present, for the modified rows.

    Modified documents with no letters or digits left are dropped. All other rows are kept, including null texts and
    duplicates.
    """
    bound_batches(spark)
    aliased = AliasedFrame(docs)
    text_col = aliased["text"]
    is_modified = F.col("n_removed") > 0
    cleaned_df = remove_contamination(
        aliased.rows, read_table(spark, sf_dir, "benchmark"), text=text_col
    )
    if "n_chars" in docs.columns:
        n_chars = aliased["n_chars"]
        cleaned_df = cleaned_df.withColumn(
            n_chars, F.when(is_modified, F.length(text_col)).otherwise(F.col(n_chars))
        )
    return aliased.restore(
        cleaned_df.filter(~is_modified | F.col(text_col).rlike(r"[\p{L}\p{N}]"))
    )


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``ids`` and ``n_tokens``. Null or blank texts produce no token IDs."""
    bound_batches(spark)
    encoded_df = encode_texts(
        docs, BytePairCodec(read_tokenizer(WORD_TOKENIZER)), keep=["doc_id"]
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result under its stage name and reading it back."""
    output_dir = resolve_output_folder(spark, output, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(), bounded_batches(spark):
            docs = write_parquet(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
