import pytest

from quadrille.llm.jobs import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    read_table_rows,
    write_tables,
)


@pytest.fixture(scope="session")
def corpus_dir(spark, data_root, tmp_path_factory) -> str:
    """Write the medium-sized dataset plus edge-case texts, including one that exceeds the per-task chunk size."""
    tables = {
        name: [
            tuple(row.values()) for row in read_table_rows(data_root / "sf0.01", name)
        ]
        for name in SCHEMAS
    }
    tables["documents"] += enumerate([*EDGE_CASE_TEXTS, random_text(0, 450_000)], 5000)
    tables["pages"] += [
        (5000 + n, text, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    return write_tables(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="session")
def texts(corpus_dir) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(corpus_dir, "documents")
    }


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
