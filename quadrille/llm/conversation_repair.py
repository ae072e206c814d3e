"""Repair conversations to fit a chat template: an optional system turn, then alternating user and assistant turns.

Each row is kept, assigned a different role or deleted, and empty turns may be inserted. The minimum-cost edit script is
a shortest path through the template's state machine, which `cheapest_paths` finds using big-integer weights. Edits are
computed on narrow rows, and long conversations are distributed across tasks, so the repair does not shuffle full texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.llm.addresses import addressed, join_by_address
from quadrille.llm.arrays import flatten_bytes, run_start_mask
from quadrille.llm.cheapest_paths import Transition, find_min_cost_transitions
from quadrille.llm.frames import iter_chunks
from quadrille.llm.ordering import with_global_rank
from quadrille.operators.joins import join_aggregated
from quadrille.operators.payloads import map_batches
from quadrille.workspace import materialize, scratch_scope

# Template states: the previous speaker, if any, plus the accepting state for a complete conversation.
_NOBODY, _SYSTEM, _USER, _ASSISTANT, _COMPLETE = range(5)

_ROLE_INITIALS = {_SYSTEM: "s", _USER: "u", _ASSISTANT: "a"}
_FAULT_TYPES = ("blank", "duplicate", "truncated")
_COUNT_COLUMNS = ("gaps", *_FAULT_TYPES, "illegal", "cost")
_WHITE_SPACE = " \t\n\x0b\x0c\r"

# Rows with the same turn and role are sorted by a text prefix of this length, then by the text's digest.
_COMPARED_CHARACTERS = 32


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free. ``truncated`` is added for retained rows lacking final punctuation."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if (
            any(type(cost) is not int or cost < 0 for cost in vars(self).values())
            or not self.insert
        ):
            raise ValueError(
                f"costs must be whole and not negative, and inserting cannot be free: {self}"
            )


def _next_speaker(state: int, turns: int = 1) -> int:
    for _ in range(turns):
        state = _ASSISTANT if state == _USER else _USER
    return state


def _row_transitions(
    role_initial: str, fault: str, is_last: bool, costs: EditCosts
) -> Iterator[Transition]:
    """Yield the possible transitions for a row: up to two inserted turns, followed by the row's own edit.

    The last row also gets any trailing insertions needed to complete the conversation. Three insertions reach the same
    state as one, so two is enough.
    """
    penalty = costs.truncated * (fault == "truncated")
    for start, leading_inserts in product(range(_COMPLETE), range(3)):
        state = _next_speaker(start, leading_inserts)
        edits = [("D", state, costs.delete)]
        expected = _next_speaker(state)
        if fault not in ("blank", "duplicate"):
            edits.append(
                ("K", expected, penalty)
                if role_initial == _ROLE_INITIALS[expected]
                else ("R", expected, costs.rerole + penalty)
            )
            if state == _NOBODY and role_initial == _ROLE_INITIALS[_SYSTEM]:
                edits.append(("K", _SYSTEM, penalty))
        for letter, end, cost in edits:
            trailing_inserts = {_SYSTEM: 2, _USER: 1}.get(end, 0) * is_last
            letters = "I" * leading_inserts + letter + "I" * trailing_inserts
            yield Transition(
                start,
                _COMPLETE if is_last else end,
                cost + costs.insert * (leading_inserts + trailing_inserts),
                letters,
            )


def _detect_faults(rows: DataFrame) -> DataFrame:
    """Return narrow rows with ``sequence``, ``position`` and ``fault``, plus turn gaps and illegal role transitions."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    narrow = rows.select(
        "address",
        "conversation",
        "turn",
        "role",
        F.left("text", F.lit(_COMPARED_CHARACTERS)).alias("opening"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.when(last_char == "", "blank")
        .when(~last_char.isin(*".!?"), "truncated")
        .alias("fault"),
    )
    ranked = with_global_rank(
        narrow,
        ["conversation", "turn", "role", "opening", "digest", "address"],
        "place",
    )
    first_occurrences = ranked.groupBy("conversation", "role", "digest").agg(
        F.min("place").alias("place")
    )
    conversation_bounds = ranked.groupBy("conversation").agg(
        F.min("place").alias("sequence"), (F.count("*") - 1).alias("last")
    )
    previous_rows = ranked.selectExpr(
        "place + 1 AS place", "turn AS turn_before", "left(role, 1) AS initial_before"
    )
    joined = (
        join_aggregated(ranked, conversation_bounds, ["conversation"])
        .join(
            first_occurrences.selectExpr("place", "true AS is_original"),
            "place",
            "left",
        )
        .join(previous_rows, "place", "left")
    )
    return joined.selectExpr(
        "address",
        "conversation",
        "sequence",
        "place - sequence AS position",
        "last",
        "left(role, 1) AS initial",
        "if(is_original OR fault = 'blank', fault, 'duplicate') AS fault",
        "if(place > sequence AND turn > turn_before, try_subtract(turn - 1, turn_before), 0) AS gaps",
        "place > sequence AND initial_before || left(role, 1) NOT IN ('su', 'ua', 'au') AS is_illegal",
    )


@dataclass(frozen=True)
class RepairResult:
    """Result of `repair_conversations`: the `addressed` input ``rows`` and a narrow table of per-row ``decisions``."""

    rows: DataFrame
    decisions: DataFrame
    conv_id: str

    def script(self) -> DataFrame:
        """Return one row per edit, with the conversation ID, the sort keys ``position`` and ``step``, and:

        - ``edit``: 'K' (keep), 'R' (reassign role), 'D' (delete) or 'I' (insert);
        - ``turn``, ``given_role`` and ``fault`` of the input row, all null for an inserted turn;
        - ``role`` and ``text`` after the edit.
        """
        return self._script().drop("sequence")

    def turns(self) -> DataFrame:
        """Return the repaired turns: conversation ID, ``position``, ``step``, ``role`` and ``text``."""
        return (
            self.script()
            .filter("edit != 'D'")
            .select(self.conv_id, "position", "step", "role", "text")
        )

    def report(self, expected: DataFrame | None = None) -> DataFrame:
        """Return one summary row per conversation, with:

        - ``gaps``: the number of turn numbers missing between the minimum and the maximum;
        - ``blank``, ``duplicate`` and ``truncated``: row counts by fault;
        - ``illegal``: the number of invalid role transitions between adjacent rows;
        - ``cost`` and ``audit``: the total edit cost and the edit letters in order;
        - ``repaired_sha256``: the digest of the repaired turns as ``role:text`` lines.

        IDs found only in ``expected`` are reported as empty conversations with zero counts. A digest must be computed
        sequentially, so unlike the repair, this streams each conversation through a single task.
        """
        counts = self.decisions.groupBy("sequence", "conversation").agg(
            F.try_sum("gaps").alias("gaps"),
            *(
                F.count_if(F.col("fault") == fault).alias(fault)
                for fault in _FAULT_TYPES
            ),
            F.count_if("is_illegal").alias("illegal"),
            F.sum("cost").alias("cost"),
        )
        report = counts.join(self._digests(), "sequence")
        if expected is not None:
            expected_ids = expected.select(
                F.struct(F.col(self.conv_id).alias("id")).alias("conversation")
            ).distinct()
            report = report.join(expected_ids, "conversation", "full")
        defaults = dict.fromkeys(_COUNT_COLUMNS, 0) | {
            "audit": "",
            "repaired_sha256": hashlib.sha256().hexdigest(),
        }
        return report.fillna(defaults).select(
            F.col("conversation.id").alias(self.conv_id), *defaults
        )

    def _script(self) -> DataFrame:
        decisions = self.decisions.select(
            "address", "sequence", "position", "fault", "start", "letters"
        )
        joined = join_by_address(self.rows, decisions, "text")
        edits = joined.selectExpr("*", "posexplode(split(letters, '')) AS (step, edit)")
        opens_as_system = (
            f"start = {_NOBODY} AND startswith(letters, 'K') AND startswith(role, 's')"
        )
        turn_offset = f"int(start = {_USER}) + length(replace(left(letters, step), 'D')) - int({opens_as_system})"
        return edits.select(
            F.col("conversation.id").alias(self.conv_id),
            *("sequence", "position", "step", "edit"),
            *(
                F.expr(f"if(edit = 'I', NULL, {column}) AS {name}")
                for name, column in {
                    "turn": "turn",
                    "given_role": "role",
                    "fault": "fault",
                }.items()
            ),
            F.expr(
                f"if(edit IN ('K', 'D'), role, if(({turn_offset}) % 2 = 0, 'user', 'assistant')) AS role"
            ),
            F.expr("if(edit = 'I', '', text) AS text"),
        )

    def _digests(self) -> DataFrame:
        def iter_sequence_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for chunk in iter_chunks(batches, "line"):
                sequences, columns = chunk["sequence"].to_numpy(), [
                    flatten_bytes(chunk[name]) for name in ("edit", "line")
                ]
                for start, stop in pairwise(
                    [*np.flatnonzero(run_start_mask(sequences)), len(chunk)]
                ):
                    yield sequences[start], *(
                        data[bounds[start] : bounds[stop]] for data, bounds in columns
                    )

        def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            records = []
            for sequence, runs in groupby(iter_sequence_runs(batches), itemgetter(0)):
                audit = bytearray()
                hasher = hashlib.sha256()
                skip_bytes = 1
                for _, edits, lines in runs:
                    audit += edits
                    hasher.update(lines[skip_bytes:])
                    skip_bytes *= not lines
                records.append((sequence, audit.decode(), hasher.hexdigest()))
                if len(records) == 4096:
                    yield list(zip(*records))
                    records = []
            if records:
                yield list(zip(*records))

        line = F.when(
            F.col("edit") != "D", F.concat(F.lit("\n"), "role", F.lit(":"), "text")
        ).alias("line")
        lines = (
            self._script()
            .select("sequence", "position", "step", "edit", line)
            .repartition("sequence")
        )
        sorted_lines = lines.sortWithinPartitions("sequence", "position", "step").drop(
            "position", "step"
        )
        return map_batches(
            sorted_lines,
            "sequence bigint, audit string, repaired_sha256 string",
            compute_digests,
        )


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_size: int = 256,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> RepairResult:
    """Find the minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``.

    A row's fault is the first that applies: 'blank' if its text is only ASCII whitespace, 'duplicate' if an earlier row
    has the same role and text, or 'truncated' if it does not end in '.', '!' or '?'. Blank and duplicate rows are
    always deleted. Ties between equal-cost edit scripts are broken by the ASCII order of their letters.

    Rows are ordered by turn, nulls first. Ties are broken by role, the first 32 characters of the text and then its
    SHA-256, so a repeated row sorts after its original and is flagged as a duplicate. A null role or text becomes a
    single space, empty text is blank, and rows with a null ID form one conversation. Empty input returns no rows. Other
    columns are ignored, regardless of name. A task holds ``segment_size`` rows of a conversation without their texts, a
    few megabytes of text, or a single larger text. The segment size does not affect the result.
    """
    if segment_size < 2:
        raise ValueError(f"a stretch needs two rows or more, not {segment_size}")
    transitions_by_code = {
        f"{role_initial}{fault[:1]}{'$' * is_last}": list(
            _row_transitions(role_initial, fault, is_last, costs)
        )
        for role_initial, fault, is_last in product(
            "sua?", ("", *_FAULT_TYPES), (False, True)
        )
    }
    code_sql = "concat_ws('', if(initial IN ('s', 'u', 'a'), initial, '?'), left(fault, 1), if(position = last, '$', ''))"
    rows = addressed(
        turns.select(
            F.struct(F.col(conv_id).alias("id")).alias("conversation"),
            F.col(turn).cast("bigint").alias("turn"),
            F.coalesce(role, F.lit(" ")).alias("role"),
            F.coalesce(text, F.lit(" ")).alias("text"),
        )
    )
    with scratch_scope() as persist_result:
        flagged = materialize(_detect_faults(rows))
        steps = flagged.selectExpr(
            "sequence", "position", "last", f"{code_sql} AS code"
        )
        best_transitions = find_min_cost_transitions(
            steps, transitions_by_code.__getitem__, _NOBODY, _COMPLETE, segment_size
        )
        return RepairResult(
            rows,
            persist_result(
                flagged.join(best_transitions.hint("merge"), ["sequence", "position"])
            ),
            conv_id,
        )
