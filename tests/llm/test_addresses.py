from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, PythonException
from pyspark.sql import functions as F

from quadrille.llm import addresses
from quadrille.llm.addresses import addressed, join_by_address
from quadrille.workspace import materialize, scratch_scope
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_shuffle_or_broadcast,
    documents,
    random_text,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    random_text(0, 600_000),
    *(random_text(n % 7, 3) for n in range(1500)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("addressed") / "with space")
    docs = documents(spark, TEXTS).withColumn("_metadata", F.lit("mine"))
    docs.repartition(3).write.option("parquet.block.size", 1024).parquet(path)
    return path


def test_join_matches_regular_join_regardless_of_file_splits(
    spark, folder, configure, monkeypatch
):
    monkeypatch.setattr(addresses, "BLOCK_ROWS", 32)
    monkeypatch.setattr(addresses, "_ROW_GROUP_BYTES", 1)
    addressed_df = addressed(spark.read.parquet(folder).filter("doc_id % 5 != 4"))
    copies = F.explode(
        F.slice(
            F.array(F.lit("a"), F.lit(None), F.lit("a")),
            1,
            (F.col("doc_id") % 4).cast("int"),
        )
    )
    joined = join_by_address(
        addressed_df,
        addressed_df.select("address", F.col("doc_id").alias("about"), copies),
        "text",
    )

    configure({"spark.sql.files.maxPartitionBytes": "100000"})
    filtered_rows = [(n, text) for n, text in enumerate(TEXTS) if n % 5 != 4]
    expected = [
        (n, text, "mine", n, value)
        for n, text in filtered_rows
        for value in ["a", None, "a"][: n % 4]
    ]
    assert Counter(map(tuple, joined.collect())) == Counter(expected)
    assert_no_shuffle_or_broadcast(joined, spark.read.parquet(folder))


@pytest.mark.parametrize(
    "derivation",
    ["exploded", "united", "read twice", "distinct", "random", "not Parquet"],
)
def test_materializes_inputs_without_stable_addresses(
    spark, folder, tmp_path, derivation
):
    ids = spark.read.parquet(folder).select("doc_id")
    (tmp_path / "lines.txt").write_text("same\nsame\n")
    input_df = {
        "exploded": ids.select(F.explode(F.array("doc_id", "doc_id"))),
        "united": ids.union(ids).withColumn("untyped", F.lit(None)),
        "read twice": spark.read.parquet(folder, folder).select("doc_id"),
        "distinct": ids.distinct(),
        "random": ids.select(F.rand().alias("chance")),
        "not Parquet": spark.read.text(str(tmp_path)),
    }[derivation]
    result = addressed(input_df)
    assert not set(result.inputFiles()) & set(input_df.inputFiles())
    assert len({row.address for row in result.collect()}) == input_df.count()


@pytest.mark.parametrize("name", ["plain.parquet", "odd [1] {a,b} 100%.parquet"])
def test_join_raises_when_file_is_replaced_with_same_size_file(spark, tmp_path, name):
    def write_texts(*texts):
        pq.write_table(pa.table({"text": texts}), tmp_path / name, compression="none")
        return (tmp_path / name).stat().st_size

    file_size = write_texts("keep", "drop")
    addressed_df = addressed(spark.read.parquet(str(tmp_path)))
    joined = join_by_address(
        addressed_df, addressed_df.filter("text = 'keep'").select("address"), "text"
    )
    assert joined.collect() == [("keep",)] and write_texts("drop", "keep") == file_size
    with pytest.raises(PySparkException, match="changed between two scans"):
        joined.select("text").collect()


def test_join_with_empty_inputs_returns_no_rows(spark, folder):
    for df in map(addressed, (spark.read.parquet(folder), documents(spark, []))):
        assert (
            join_by_address(df, df.select("address").limit(0), "text").collect() == []
        )


def test_join_raises_when_scratch_files_are_missing(spark):
    addressed_df = addressed(materialize(documents(spark, ["a", "b"])))
    with scratch_scope():
        joined = join_by_address(addressed_df, addressed_df.select("address"), "text")
    with pytest.raises(PythonException, match="FileNotFoundError"):
        joined.collect()
