"""Test conversation repair. All chat turns, including the malformed ones, are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest

from quadrille.llm import jobs
from quadrille.llm.conversation_repair import EditCosts, repair_conversations
from quadrille.workspace import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_shuffle_or_broadcast,
    with_conflicting_columns,
)

SPEAKERS = ("user", "assistant")


def find_violations(conversation):
    violations = []
    for n, (role, text) in enumerate(conversation):
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        seen = (role, text) in conversation[:n]
        violations.append(
            "blank"
            if not last_char
            else "duplicate" if seen else None if last_char in ".!?" else "truncated"
        )
    return violations


def brute_force_cheapest_repair(conversation, costs):
    """Return the cost, audit string and repaired turns of the minimum-cost edit script.

    Extend all candidate scripts row by row and validate their role sequences directly against the regex.
    Keep only the best script for each sequence of role initials.
    """
    insertions = [
        [(role, "") for role in roles]
        for n in range(3)
        for roles in product(SPEAKERS, repeat=n)
    ]
    scripts = [(0, "", [])]
    for row, violation in [
        *zip(conversation, find_violations(conversation)),
        (None, None),
    ]:
        penalty, candidates = costs.truncated * (violation == "truncated"), defaultdict(
            list
        )
        edits = [(0, "", [])] if row is None else [(costs.delete, "D", [])]
        if row and violation not in ("blank", "duplicate"):
            edits += [
                (penalty, "K", [row]),
                *((costs.rerole + penalty, "R", [(role, row[1])]) for role in SPEAKERS),
            ]
        for (cost, audit, turns), inserted, (edit_cost, opcode, result) in product(
            scripts, insertions, edits
        ):
            turns, cost = (
                turns + inserted + result,
                cost + edit_cost + costs.insert * len(inserted),
            )
            initials = "".join(role[:1] or "?" for role, _ in turns)
            if re.fullmatch("s?(ua)*u?" if row else "(s?(ua)+)?", initials):
                candidates[initials].append(
                    (cost, audit + "I" * len(inserted) + opcode, turns)
                )
        scripts = list(map(min, candidates.values()))
    return min(scripts)


def brute_force(rows, costs=EditCosts(), expected_ids=()):
    conversations = {conv_id: [] for conv_id in expected_ids}
    report = {}
    for conv_id, turn, *fields in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is not None, turn, *(" " if f is None else f for f in fields))
        )
    for conv_id, conv_rows in conversations.items():
        conversation, turn_numbers = [row[2:] for row in sorted(conv_rows)], {
            row[1] for row in conv_rows
        } - {None}
        violations, (cost, audit, turns) = Counter(
            find_violations(conversation)
        ), brute_force_cheapest_repair(conversation, costs)
        report[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *(violations[name] for name in ("blank", "duplicate", "truncated")),
            sum(
                a[:1] + b[:1] not in ("su", "ua", "au")
                for (a, _), (b, _) in pairwise(conversation)
            ),
            cost,
            audit,
            hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest(),
        )
    return report


def random_rows(n_conversations, max_turns):
    rng = random.Random(max_turns)
    roles = [*SPEAKERS * 4, "system", "system", "tool", "admin", "User", "", None]
    texts = [
        *EDGE_CASE_TEXTS[:8],
        "Fine. \n",
        *(f"Line {n}{mark}" for n in range(max_turns) for mark in ".!?."),
    ]
    return [
        (
            conv_id,
            rng.choice([None, turn - 1, *[2 * turn] * 8]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(n_conversations)]
        for turn in range(rng.randint(1, max_turns))
    ]


def table(spark, rows):
    return create_local_df(spark, rows, jobs.SCHEMAS["conversations"])


def collect_by_id(report):
    return {row[0]: row[1:] for row in report.collect()}


@pytest.mark.parametrize(
    ("costs", "stretch"),
    [(EditCosts(), 256), (EditCosts(3, 4, 1, 1), 256), (EditCosts(1, 1, 1, 0), 3)],
)
def test_report_matches_brute_force(spark, many_partitions, costs, stretch):
    rows = random_rows(150, 11)
    turns = with_conflicting_columns(
        table(spark, rows), "address", "position", "cost", "sequence", "fault"
    )
    expected = brute_force(rows, costs, [-1])
    assert (
        collect_by_id(
            repair_conversations(turns, costs, stretch).report(
                table(spark, [(-1,), (0,)])
            )
        )
        == expected
    )
    assert ("I" in "".join(row[6] for row in expected.values())) == (costs.insert == 1)


def test_long_conversation_is_repaired_in_segments(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"})
    role_expr = "if(id % 100 = 7 OR id % 2 = 0, 'user', 'assistant') AS role"
    turns = spark.range(40_000).selectExpr(
        "1L AS conv_id", "id AS turn", role_expr, "id || '.' AS text"
    )
    repair = repair_conversations(turns.union(turns.filter("turn = 39999")))
    lines = "\n".join(f"{SPEAKERS[n % 2]}:{n}." for n in range(40_000))
    audit = ("K" * 7 + "R" + "K" * 92) * 400 + "D"
    digest = hashlib.sha256(lines.encode()).hexdigest()
    assert repair.report().collect() == [(1, 0, 0, 1, 0, 801, 402, audit, digest)]


def test_returns_edit_script_and_repaired_turns(spark, tmp_path):
    long_text = "So. " * 5_000_000
    input_rows = [
        ("system", "Be brief."),
        ("assistant", long_text),
        ("user", " "),
        ("tool", "Why?"),
    ]
    table(spark, [(1, n, *row) for n, row in enumerate(input_rows)]).write.parquet(
        str(tmp_path / "turns")
    )
    turns = spark.read.parquet(str(tmp_path / "turns"))
    repair = repair_conversations(turns, EditCosts(rerole=3, delete=9, insert=1))
    assert [row[3:8] for row in sorted(repair.script().collect())] == [
        ("K", 0, "system", None, "system"),
        ("I", None, None, None, "user"),
        ("K", 1, "assistant", None, "assistant"),
        ("D", 2, "user", "blank", "user"),
        ("I", None, None, None, "user"),
        ("R", 3, "tool", None, "assistant"),
    ]
    repaired = repair.turns()
    assert [row.text for row in sorted(repaired.collect())] == [
        "Be brief.",
        "",
        long_text,
        "",
        "Why?",
    ]
    assert_no_shuffle_or_broadcast(repaired, turns)


def test_handles_empty_input_and_rejects_invalid_costs(spark):
    assert repair_conversations(table(spark, [])).report().count() == 0
    with pytest.raises(ValueError, match="cannot be free"):
        EditCosts(insert=0)
