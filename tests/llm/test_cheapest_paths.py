"""Test shortest paths on synthetic two-state sequences, where each step's code sets the cost to stay or change state."""

import random
from itertools import pairwise, product

import pytest

from quadrille.llm.cheapest_paths import Transition, find_min_cost_transitions
from quadrille.workspace import create_local_df

MOVES = {
    f"{stay}{change}": [
        Transition(a, b, stay, "SS") if a == b else Transition(a, b, change, "C")
        for a, b in product(range(2), repeat=2)
    ]
    for stay, change in product(range(3), repeat=2)
}


def brute_force_cheapest_path(codes):
    paths = [
        [
            MOVES[code][2 * a + b]
            for code, (a, b) in zip(codes, pairwise([0, *states, 1]))
        ]
        for states in product(range(2), repeat=len(codes) - 1)
    ]
    return min(
        paths,
        key=lambda path: (
            sum(edge.cost for edge in path),
            "".join(edge.letters for edge in path),
        ),
    )


def make_steps_df(spark, sequences):
    rows = [
        (n, k, len(codes) - 1, code)
        for n, codes in enumerate(sequences)
        for k, code in enumerate(codes)
    ]
    return create_local_df(
        spark, rows, "sequence bigint, position bigint, last bigint, code string"
    )


@pytest.mark.parametrize("stretch", [3, 64])
def test_identical_segments_with_different_boundary_states_match_brute_force(
    spark, stretch
):
    rng = random.Random(1)
    sequences = [
        rng.choices(["01", "11", "20"], k=rng.randint(1, 9)) for _ in range(200)
    ]
    expected = [
        (n, k, *edge)
        for n, codes in enumerate(sequences)
        for k, edge in enumerate(brute_force_cheapest_path(codes))
    ]
    assert (
        sorted(
            find_min_cost_transitions(
                make_steps_df(spark, sequences), MOVES.__getitem__, 0, 1, stretch
            ).collect()
        )
        == expected
    )


def test_duplicate_sequences_are_not_recomputed(spark):
    lookup_count = spark.sparkContext.accumulator(0)
    transitions = MOVES

    def get_transitions(code):
        lookup_count.add(1)
        return transitions[code]

    result = find_min_cost_transitions(
        make_steps_df(spark, [["01", "20"]] * 5000), get_transitions, 0, 1, 64
    )
    assert sorted(result.groupBy("position", "letters").count().collect()) == [
        (0, "SS", 5000),
        (1, "C", 5000),
    ]
    assert lookup_count.value < 100
