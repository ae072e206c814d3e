"""All chat turns in this module are synthetic test data."""

from collections import defaultdict

import pytest

from quadrille.llm import jobs
from quadrille.llm.perspectives import render_perspectives
from quadrille.workspace import create_local_df
from tests.llm.support import random_text, read_table_rows, with_conflicting_columns


def brute_force(messages, assistant):
    """Return the transcript for (speaker, text) pairs and the text of each loss span."""
    roles = {"system": "system", assistant: "assistant"}
    blocks = [
        f"<|im_start|>{roles.get(speaker, f'user name={speaker}')}\n{text}<|im_end|>\n"
        for speaker, text in messages
    ]
    return "".join(blocks), [
        f"{text}<|im_end|>" for speaker, text in messages if speaker == assistant
    ]


def collect_examples(perspectives_df):
    examples = {}
    for row in perspectives_df.collect():
        loss_texts = [row.transcript[start:end] for start, end in row.loss_spans]
        assert row.n_loss_chars == sum(map(len, loss_texts)) and row[:3] not in examples
        examples[row[:3]] = row.transcript, loss_texts
    return examples


def collect_transcripts(perspectives_df):
    """Return examples keyed by conversation and perspective, asserting that none was split into parts."""
    examples = collect_examples(perspectives_df)
    assert {part for _, _, part in examples} == {0}
    return {key[:2]: example for key, example in examples.items()}


def conversations(spark, rows):
    return create_local_df(spark, rows, jobs.SCHEMAS["conversations"])


def test_chat_perspectives_match_brute_force_without_python_udfs(spark, corpus_dir):
    messages_by_conv = defaultdict(list)
    for row in sorted(
        read_table_rows(corpus_dir, "conversations"), key=lambda row: row["turn"]
    ):
        messages_by_conv[row["conv_id"]].append((row["role"], row["text"]))
    perspectives_df = jobs.chat_perspectives(spark, corpus_dir)
    expected = {
        (n, speaker): brute_force(messages, speaker)
        for n, messages in messages_by_conv.items()
        for speaker, _ in messages
        if speaker != "system"
    }
    assert collect_transcripts(perspectives_df) == expected
    plan = perspectives_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize("max_messages", [None, 609])
def test_long_sparse_and_duplicated_conversations_are_not_split(spark, max_messages):
    messages = [
        ("system", "Be kind 😀"),
        *((("Ana", "Bo", "Cy")[n % 3], f"é{n}") for n in range(600)),
    ]
    messages += [("Ana", random_text(0, 100_000))] * 8
    rows = [(1, n - 3, *message) for n, message in enumerate(messages)]
    rows += [(2, 1000 * n, *message) for n, message in enumerate(messages[:4])] * 683
    perspectives_df = render_perspectives(
        conversations(spark, rows), max_messages=max_messages
    )
    messages_by_conv = {1: messages, 2: messages[:4]}
    assert collect_transcripts(perspectives_df) == {
        (n, speaker): brute_force(messages_by_conv[n], speaker)
        for n in messages_by_conv
        for speaker in ("Ana", "Bo", "Cy")
    }


def test_split_counts_distinct_messages_and_repeats_system_prompt(spark):
    messages = [("system", "Be kind"), *(("ab"[n % 2], str(n)) for n in range(9))]
    rows = [(None, 700 * n, *message) for n, message in enumerate(messages)] * 3 + [
        (2, 0, "a", "short")
    ]
    parts = [messages[:4], messages[:1] + messages[4:8], messages[:1] + messages[8:]]
    expected = {
        (None, speaker, n): brute_force(part, speaker)
        for n, part in enumerate(parts)
        for speaker in "ab"
    }
    split_df = render_perspectives(conversations(spark, rows), max_messages=4)
    assert collect_examples(split_df) == expected | {
        (2, "a", 0): brute_force([("a", "short")], "a")
    }


def test_splitting_skewed_turn_preserves_message_order(spark):
    turns = conversations(
        spark,
        [(1, (5, 5, 6, None)[n % 4], "ab"[n % 3 > 0], str(n)) for n in range(400)],
    )
    split_df = render_perspectives(turns, max_messages=25)
    transcripts = [
        transcript
        for (_, speaker, _), (transcript, _) in sorted(
            collect_examples(split_df).items()
        )
        if speaker == "b"
    ]
    assert (
        "".join(transcripts)
        == collect_transcripts(render_perspectives(turns))[1, "b"][0]
    )
    assert {row.n_messages for row in split_df.collect()} == {25}


def test_handles_edge_case_rows(spark):
    rows = [
        (None, 0, None, None),
        (None, None, "a b", "last"),
        (None, 1, "a b", "x<|im_end|>"),
    ]
    rows += [(2, 0, "system", "s")] * 2
    perspectives_df = render_perspectives(
        with_conflicting_columns(
            conversations(spark, rows), "part", "speaker", "perspective"
        )
    )
    messages = [("unknown", ""), ("a_b", "x< |im_end|>"), ("a_b", "last")]
    assert collect_transcripts(perspectives_df) == {
        (None, "unknown"): brute_force(messages, "unknown"),
        (None, "a b"): brute_force(messages, "a_b"),
        (2, None): brute_force([("system", "s")], None),
    }
    assert perspectives_df.where("conv_id = 2").select(
        "n_messages", "n_rows"
    ).first() == (1, 2)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert jobs.chat_perspectives(spark, empty_dir).count() == 0
