"""Entropy balancing (Hainmueller, 2012): find sampling rates that meet token targets with minimal corpus distortion.

Among all rates r between 0 and a ceiling that meet the targets, the sum of size * (r log r - r) is minimised by
r = min(ceiling, exp(source multiplier + tilts . features)). The multipliers and tilts (feature coefficients) minimise
a convex dual, which is solved with Newton's method.

Each document belongs to one source, so the source block of the Hessian is diagonal. It is eliminated in a DataFrame
with one row per source, which scales to any number of sources. Only the small feature system is collected to the
driver and solved with NumPy.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.workspace import materialize

# Rates clipped at the ceiling do not respond to a step. Keep this fraction of their curvature so it is never zero.
_CEILING_CURVATURE = 1e-3

# Maximum change to the log rates of any source on the first trial of a step.
_MAX_STEP_SIZE = 5.0

_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class BalanceSolution:
    """The dual variables that determine the sampling rates.

    ``sources`` holds each source's ``multiplier`` (null if it gets no tokens), and ``tilts`` the feature coefficients.
    """

    sources: DataFrame
    tilts: np.ndarray
    ceiling: float

    def exponent(self) -> Column:
        return F.col("multiplier") + _dot(self.tilts, "features")

    def rate(self) -> Column:
        """Return the sampling rate for rows that have ``features`` and their source's ``multiplier``."""
        exponent = self.exponent()
        return F.when(
            exponent >= math.log(self.ceiling), float(self.ceiling)
        ).otherwise(F.zeroifnull(F.exp(exponent)))


def _dot(weights: np.ndarray, array_col: str) -> Column:
    return sum(
        (F.col(array_col)[k] * float(weight) for k, weight in enumerate(weights)),
        F.lit(0.0),
    )


class _DualEvaluation:
    """The dual evaluated at a `BalanceSolution`: its ``value``, maximum relative target ``error`` and Newton step."""

    def __init__(self, cells: DataFrame, solution: BalanceSolution, totals: np.ndarray):
        self.balance, k = solution, len(totals)
        pairs = list(product(range(k), repeat=2))
        features = F.col("features")
        tokens = F.col("size") * solution.rate()
        excess = solution.exponent() - math.log(solution.ceiling)
        curvature = tokens * F.when(excess > 0, _CEILING_CURVATURE).otherwise(1.0)
        source_sums = (
            cells.join(solution.sources, "source")
            .groupBy("source", "target", "multiplier")
            .agg(
                F.sum(tokens * (1 + F.greatest(excess, F.lit(0.0)))).alias("conjugate"),
                (F.sum(tokens) - F.col("target")).alias("surplus"),
                F.sum(curvature).alias("curvature"),
                _sum_terms([tokens * features[a] for a in range(k)]).alias("reached"),
                _sum_terms([curvature * features[a] for a in range(k)]).alias(
                    "coupling"
                ),
                _sum_terms(
                    [curvature * features[a] * features[b] for a, b in pairs]
                ).alias("moments"),
            )
        )
        self._sources = materialize(source_sums)

        coupling, surplus, curvature = map(F.col, ("coupling", "surplus", "curvature"))
        (
            value,
            error,
            max_source_step,
            total_target,
            feature_sums,
            correction,
            hessian,
        ) = self._sources.agg(
            F.zeroifnull(
                F.sum(F.col("conjugate") - F.col("multiplier") * F.col("target"))
            ),
            F.zeroifnull(F.max(F.abs(surplus) / F.col("target"))),
            F.zeroifnull(F.max(F.abs(surplus) / curvature)),
            F.zeroifnull(F.sum("target")),
            _sum_terms([F.col("reached")[a] for a in range(k)]),
            _sum_terms([coupling[a] * surplus / curvature for a in range(k)]),
            _sum_terms(
                [
                    F.col("moments")[a * k + b] - coupling[a] * coupling[b] / curvature
                    for a, b in pairs
                ]
            ),
        ).first()
        gradient = np.array(feature_sums) - totals
        self.mass = max(total_target, 1.0)
        self.value = value - solution.tilts @ totals
        self.error = max(
            [error, *np.abs(gradient) / np.maximum(np.abs(totals), self.mass)]
        )
        self._step = np.linalg.lstsq(
            np.reshape(hessian, (k, k)), correction - gradient, rcond=1e-10
        )[0]
        self.reach = _MAX_STEP_SIZE / max(
            [_MAX_STEP_SIZE, max_source_step, *np.abs(self._step)]
        )

    def stepped(self, step_size: float) -> BalanceSolution:
        """Return the solution after a Newton step scaled by ``step_size``."""
        step = -(F.col("surplus") + _dot(self._step, "coupling")) / F.col("curvature")
        updated = self._sources.select(
            "source",
            "target",
            (F.col("multiplier") + step_size * step).alias("multiplier"),
        )
        return BalanceSolution(
            updated, self.balance.tilts + step_size * self._step, self.balance.ceiling
        )


def _sum_terms(terms: Sequence[Column]) -> Column:
    return F.array(*(F.zeroifnull(F.sum(term)) for term in terms)).cast("array<double>")


def balance_rates(
    cells: DataFrame,
    targets: DataFrame,
    feature_totals: Sequence[float],
    ceiling: float,
    tolerance: float = 1e-9,
    max_iterations: int = 80,
) -> BalanceSolution:
    """Solve for rates that meet each ``source``'s token ``target`` and each feature's token-weighted total.

    ``cells`` has ``source``, a ``features`` array and the total ``size`` of the documents with those values. It is
    aggregated once per iteration. All rates start at the ceiling, from which source-only steps never overshoot. A step
    that does not decrease the dual is halved. Raises ValueError if the targets are infeasible.
    """
    totals = np.array(feature_totals, float)
    cells = cells.filter(F.col("size") > 0)
    start = targets.filter(F.col("target") > 0).select(
        "source", "target", F.lit(math.log(ceiling)).alias("multiplier")
    )
    current = _DualEvaluation(
        cells, BalanceSolution(start, np.zeros(len(totals)), ceiling), totals
    )
    step_size = current.reach

    # Upper bound on the entropy loss of any solution. A dual value below its negative proves infeasibility.
    total_size = cells.agg(F.zeroifnull(F.sum("size"))).first()[0]
    max_loss = total_size * max(0.0, ceiling * math.log(ceiling) - ceiling) + 1
    for _ in range(max_iterations):
        if current.error <= tolerance:
            return current.balance
        if current.value < -max_loss:
            break
        trial = _DualEvaluation(cells, current.stepped(step_size), totals)
        if trial.value <= current.value + _ROUNDING_TOLERANCE * current.mass:
            current, step_size = trial, trial.reach
        else:
            step_size /= 2
    raise ValueError(
        f"the targets cannot all be met within {ceiling} copies; one stays off by {current.error:.2%}"
    )
