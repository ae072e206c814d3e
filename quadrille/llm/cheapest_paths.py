"""Minimum-cost paths through a sequence of steps, each defining transitions between a small set of states.

A path's weight is encoded as one big integer. The high bits hold the cost. The fixed-width low bits hold the letters of
its transitions, left-aligned and zero-padded. The smallest integer is therefore the minimum-cost path, with ties broken
by the ASCII order of the letters, so the dynamic program only needs ``min``.

Long sequences are split into segments. Each segment is composed into one step of a shorter sequence, whose transitions
are the segment's best paths between each pair of states, labeled by lexicographic rank. Solving the shorter sequence
recursively gives the start and end state of each segment.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from quadrille.llm.frames import iter_chunks
from quadrille.operators.payloads import flat_map_rows, map_batches
from quadrille.workspace import materialize

_STEP_KEY = ["sequence", "position"]
_PATH = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "cost": pa.int64(),
            "letters": pa.string(),
        }
    )
)

# Maximum number of solved segments a task caches for reuse across chunks.
_PATH_CACHE_SIZE = 1 << 13


class Transition(NamedTuple):
    """A weighted state transition. Within a step, ``letters`` must be prefix-free for each start state."""

    start: int
    end: int
    cost: int
    letters: str


def shortest_path_weights(
    steps: Sequence[Sequence[Transition]], end: int
) -> dict[int, tuple[int, str]]:
    """Return the cost and letters of the best path from each state that can reach ``end``."""
    max_letters = sum(
        max((len(transition.letters) for transition in transitions), default=0)
        for transitions in steps
    )
    width = 8 * max_letters
    letters_mask = (1 << 8 * max_letters) - 1
    weights = {end: 0}
    for transitions in reversed(steps):
        next_weights, weights = weights, {}
        for start, next_state, cost, letters in transitions:
            if next_state in next_weights:
                suffix = next_weights[next_state]
                letter_bits = 8 * len(letters)
                prefix = ((suffix >> width) + cost) << letter_bits | int.from_bytes(
                    letters.encode()
                )
                weight = (
                    prefix << (width - letter_bits)
                    | (suffix & letters_mask) >> letter_bits
                )
                weights[start] = min(weight, weights.get(start, weight))
    return {
        start: (
            weight >> width,
            (weight & letters_mask).to_bytes(max_letters).rstrip(b"\0").decode(),
        )
        for start, weight in weights.items()
    }


def best_path_transitions(
    steps: Sequence[Sequence[Transition]], start: int, end: int
) -> Iterator[Transition]:
    """Yield the transition taken at each step of the best path between two states, decoded from the path's weight."""
    letters, offset = shortest_path_weights(steps, end)[start][1], 0
    for transitions in steps:
        transition = next(
            t
            for t in transitions
            if t.start == start and letters.startswith(t.letters, offset)
        )
        start, offset = transition.end, offset + len(transition.letters)
        yield transition


def compose_steps(steps: Sequence[Sequence[Transition]]) -> list[Transition]:
    """Compose several steps into one, labeling each best path with one letter that preserves lexicographic order."""
    end_states = {transition.end for transition in steps[-1]}
    paths = [
        (letters, src, dst, cost)
        for dst in end_states
        for src, (cost, letters) in shortest_path_weights(steps, dst).items()
    ]
    return [
        Transition(*path[1:], chr(ord("0") + rank))
        for rank, path in enumerate(sorted(paths))
    ]


def _decode_transitions(code: str) -> list[Transition]:
    return [Transition(*fields) for fields in json.loads(code)]


def _trace_segments(
    segments: DataFrame, get_transitions: Callable[[str], Sequence[Transition]]
) -> DataFrame:
    """Return one row per step of each segment, with its ``offset`` and its transition on the segment's best path.

    Most segments share their codes and endpoints with many others, so each task memoizes the solutions.
    """

    def solve(problem: str) -> pa.Array:
        start, end, *codes = problem.split("\n")
        return pa.array(
            [
                list(
                    best_path_transitions(
                        list(map(get_transitions, codes)), int(start), int(end)
                    )
                )
            ],
            _PATH,
        )

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        cached_solve = lru_cache(_PATH_CACHE_SIZE)(solve)
        for chunk in iter_chunks(batches, "problem"):
            encoded = chunk["problem"].dictionary_encode()
            paths = pa.concat_arrays(
                list(map(cached_solve, encoded.dictionary.to_pylist()))
            )
            yield [*chunk.select(_STEP_KEY), paths.take(encoded.indices)]

    problems = segments.select(
        *_STEP_KEY, F.concat_ws("\n", "start", "end", "codes").alias("problem")
    )
    schema = StructType(
        [
            *problems.select(_STEP_KEY).schema,
            StructField("path", from_arrow_type(_PATH)),
        ]
    )
    transitions = map_batches(problems, schema, solve_batches).select(
        *_STEP_KEY, F.posexplode("path").alias("offset", "move")
    )
    return transitions.select(*_STEP_KEY, "offset", "move.*")


def find_min_cost_transitions(
    steps: DataFrame,
    get_transitions: Callable[[str], Sequence[Transition]],
    start: int,
    end: int,
    segment_size: int,
) -> DataFrame:
    """Return the `Transition` fields of the best path from ``start`` to ``end``, per ``sequence`` and ``position``.

    ``steps`` must also have ``last``, the final position of the sequence, and a ``code`` to pass to
    ``get_transitions``. Positions are zero-based. No task holds more than ``segment_size`` steps of a sequence.
    """

    def compose_segment(codes: str) -> list[tuple]:
        return [
            (json.dumps(compose_steps(list(map(get_transitions, codes.split("\n"))))),)
        ]

    segment_keys = [
        F.expr(f"{name} div {segment_size} AS {name}") for name in ("position", "last")
    ]
    codes = F.array_join(
        F.sort_array(F.collect_list(F.struct("position", "code")))["code"], "\n"
    )
    segments = materialize(
        steps.groupBy("sequence", *segment_keys).agg(codes.alias("codes"))
    )
    with_endpoints = segments.where("last = 0").withColumns(
        {"start": F.lit(start), "end": F.lit(end)}
    )
    unresolved = segments.where("last > 0")
    if not unresolved.isEmpty():
        composed = flat_map_rows(
            unresolved, compose_segment, ["codes"], "code string", [*_STEP_KEY, "last"]
        )
        endpoints = find_min_cost_transitions(
            composed, _decode_transitions, start, end, segment_size
        ).select(*_STEP_KEY, "start", "end")
        with_endpoints = with_endpoints.unionByName(
            unresolved.join(endpoints.hint("merge"), _STEP_KEY)
        )
    traced = _trace_segments(with_endpoints, get_transitions)
    return traced.withColumn(
        "position", F.col("position") * segment_size + F.col("offset")
    ).drop("offset")
