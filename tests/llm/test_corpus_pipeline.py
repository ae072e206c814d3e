from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from quadrille.llm import jobs
from quadrille.llm.frames import BATCH_SETTING
from quadrille.llm.pieces import read_tokenizer
from quadrille.workspace import create_local_df
from tests.llm import test_decontamination, test_near_duplicates, test_quality_rules
from tests.llm.support import (
    assert_passed_through,
    assert_no_shuffle_or_broadcast,
    documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
    write_tables,
)


def test_each_stage_transforms_previous_stage_output(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    encoded = corpus_pipeline.run(spark, str(data_dir), str(tmp_path)).collect()
    stage_outputs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == jobs.read_table(spark, str(data_dir), "documents").dtypes
        for df in stage_outputs
    )
    filtered, selected, deduped, cleaned = (
        dict(df.select("doc_id", "text").collect()) for df in stage_outputs
    )

    labels = {
        row["doc_id"]: (row["quality"], row["toxic"])
        for row in read_table_rows(data_dir, "labels")
    }
    input_counts, after_rules, after_selection = (
        Counter(map(labels.get, ids)) for ids in (labels, filtered, selected)
    )
    assert not any(
        test_quality_rules.brute_force(text)[-1] for text in filtered.values()
    )
    assert after_rules[0, 0] <= 1 and after_rules[1, 0] > 0.85 * input_counts[1, 0]
    assert after_selection[1, 0] > 0.98 * after_rules[1, 0]
    assert deduped.items() < selected.items() < filtered.items() and len(
        filtered
    ) < len(read_table_rows(data_dir, "documents"))
    assert set(deduped) == {
        doc_id
        for doc_id, _, _, is_kept in test_near_duplicates.brute_force(selected, 5)
        if is_kept
    }

    items = [tuple(row.values()) for row in read_table_rows(data_dir, "benchmark")]
    before, after = (
        dict(zip(texts, test_decontamination.brute_force(texts.values(), items)))
        for texts in (deduped, cleaned)
    )
    assert after == {
        doc_id: (n_words - n_hit, 0, [])
        for doc_id, (n_words, n_hit, _) in before.items()
    }
    assert (
        {n for n in deduped if deduped[n] != cleaned[n]}
        == {n for n in deduped if before[n][1]}
        != set()
    )
    assert stage_outputs[-1].filter("n_chars != length(text)").isEmpty()

    tokenizer = Tokenizer.from_str(read_tokenizer(jobs.WORD_TOKENIZER))
    expected = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in cleaned.items()
    }
    assert {row.doc_id: row.ids for row in encoded} == expected


def test_classifier_stage_drops_low_quality_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = jobs.read_table(spark, data_dir, "documents")
    labels = jobs.read_quality_labels(spark, data_dir)
    filtered_df = corpus_pipeline.quality_classifier(spark, docs, data_dir)
    before, after = (
        Counter(row.label for row in df.join(labels, "doc_id").collect())
        for df in (docs, filtered_df)
    )
    assert after[False] < 0.1 * before[False] and after[True] > 0.95 * before[True]


def test_stages_handle_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, benchmark=[(1, random_text(9, 25))], labels=[(1, None, None)]
    )
    long_text = random_text(2, 450_000)
    contaminated_text = random_text(9, 25) + "."
    input_rows = [
        (1, random_text(1, 30)),
        (1, random_text(1, 30)),
        (None, long_text),
        (3, None),
        (4, ""),
        (5, contaminated_text),
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, input_rows, jobs.SCHEMAS["documents"]),
        "kept",
        "n_removed",
        "ids",
        "n_words",
    )
    expected_ids_by_stage = [
        [1, 1, None, 5],
        [1, 1, None, 5],
        [1, None, 3, 4, 5],
        [1, 1, None, 3, 4],
        [1, 1, None, 3, 4, 5],
    ]
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage, strict=True
    ):
        result = stage(spark, docs, data_dir)
        rows = result.collect()
        assert Counter(row.doc_id for row in rows) == Counter(expected), name
        if name != "bpe_encoding":
            assert (
                result.dtypes == docs.dtypes
                and rows[0].kept == rows[0].n_removed == "mine"
            )
            assert_passed_through(rows[0])


def test_stages_filter_without_shuffling_or_broadcasting_text(spark, tmp_path):
    """Half of the rows share the same ID and text, so only their row addresses identify them."""
    duplicates = [(0, random_text(0, 30), "en", f"source {n % 3}") for n in range(50)]
    other_rows = [(n, random_text(n // 2, 30), "en", "source") for n in range(2, 52)]
    data_dir = write_tables(tmp_path, documents=[*duplicates, *other_rows, (60, None)])
    docs = jobs.read_table(spark, data_dir, "documents")
    expected_ids_by_stage = {
        "quality_classifier": [0] * 50 + [*range(2, 52)],
        "near_dedup": [*range(0, 52, 2), 60],
    }
    for name, expected in expected_ids_by_stage.items():
        result = dict(corpus_pipeline.STAGES)[name](
            spark, with_conflicting_columns(docs, "address", "block", "rest"), data_dir
        )
        rows = result.collect()
        assert (
            sorted(row.doc_id for row in rows) == expected
            and rows[0].address == rows[0].rest == "mine"
        )
        assert_passed_through(rows[0])
        assert_no_shuffle_or_broadcast(result, docs)


def test_stages_require_only_id_and_text_columns(spark, tmp_path):
    data_dir = write_tables(tmp_path, benchmark=[(1, random_text(9, 25))])
    docs = documents(
        spark,
        [
            f"{random_text(1, 30)} {random_text(9, 25)}",
            random_text(2, 20),
            random_text(3, 19),
        ],
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data_dir)
    assert sorted(row.doc_id for row in docs.collect()) == [0, 1]


def test_handles_empty_corpus_and_leaves_session_config_unchanged(spark, empty_dir):
    session = spark.newSession()
    assert corpus_pipeline.run(session, empty_dir).count() == 0
    assert session.conf.get(BATCH_SETTING, None) is None
