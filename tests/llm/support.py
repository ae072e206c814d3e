"""Shared data and helpers for the corpus tests. All texts in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadrille.llm.jobs import SCHEMAS
from quadrille.workspace import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "Two words",
    "?!... 123 #$%",
    "ÉCOLE école école ΟΔΟΣ İstanbul ǅ ß ﬁ",
    "日本語のテキスト 😀👍🏽 عربى हिन्दी",
    "no break em line\x85next\x1c ​ zero\x00byte",
    "it's  they're\n\nI'll\n x\n\n\ny ,z.\nÉ a,b;c 1.5 é\nb  c ",
    "a <|endoftext|> b  <|endoftext|><|startoftext|>.\n<|ENDOFTEXT|>",
    "aaaaaaaaaaaaaaaaaaaaa !!!!!!!!!!! " + "ab" * 700,
    "same line\nsame line\n \n \nsame line\r\nother",
]


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words with two to four letters each."""
    rng = random.Random(seed)
    numbers = (str(10 + rng.randrange(vocabulary)) for _ in range(n_words))
    return " ".join(numbers).translate(str.maketrans("0123456789", "etaoinshrd"))


def split_words(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+", lower: bool = False
) -> list[str]:
    return re.findall(
        pattern, (text or "").encode().lower().decode() if lower else text or ""
    )


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    return create_local_df(
        spark,
        zip(range(len(texts)) if ids is None else ids, texts),
        "doc_id bigint, text string",
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's output and temporary columns, and two with unusual names and types."""
    extra = {name: F.lit("mine") for name in ("key", "label", "count", "_c0", *names)}
    return df.withColumns(
        extra
        | {"a.b": F.create_map(F.lit("k"), F.lit(1)), "with space": F.array(F.lit(1.5))}
    )


def assert_passed_through(row: dict) -> None:
    assert [row[name] for name in ("key", "_c0", "a.b", "with space")] == [
        "mine",
        "mine",
        {"k": 1},
        [1.5],
    ]


def assert_no_shuffle_or_broadcast(result: DataFrame, source: DataFrame) -> None:
    """Assert that the result reads the same files as the source, with no shuffle or broadcast exchange in its plan."""
    assert set(result.inputFiles()) == set(source.inputFiles())
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()


def read_table_rows(data_dir: Path | str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every table in ``SCHEMAS`` to a folder and return its path. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
