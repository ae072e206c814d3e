"""Estimate an amount, such as income, from the per-capita rate of the surrounding cells."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrille.grid import CELL_KEY
from quadrille.operators.pyramid import coarsen, parent, sum_measures


@dataclass(frozen=True)
class LocalRates:
    """Hierarchical shrinkage model that pulls each block's per-capita rate towards those of its enclosing blocks.

    ``factors`` are the block side lengths, coarsest first, each a multiple of the next. At each level the coarser
    estimate is a prior with the weight of ``prior_cells`` observed cells, so dense areas get a local rate and
    sparse areas a regional one.
    """

    amount: str
    heads: str
    factors: Sequence[int] = (64, 16, 4)
    prior_cells: float = 1.0

    def fit(self, cells: DataFrame) -> DataFrame:
        """Return ``block_i``, ``block_j`` and ``rate`` for each non-empty block. Null amounts do not affect the fit."""
        is_observed = F.col(self.amount).isNotNull() & (F.col(self.heads) > 0)
        observations = cells.select(
            *CELL_KEY,
            F.when(is_observed, F.col(self.amount)).alias("amount"),
            F.when(is_observed, F.col(self.heads)).alias("heads"),
            F.when(is_observed, 1).alias("known"),
        )
        (global_rate,) = observations.agg(
            F.try_divide(F.sum("amount"), F.sum("heads"))
        ).first()
        finest = self.factors[-1]
        blocks = (
            coarsen(observations, finest, sum_measures("amount", "heads", "known"))
            .withColumns(
                {
                    "rate": F.lit(global_rate or 0.0),
                    "top": F.hash(*parent(self.factors[0] // finest).values()),
                }
            )
            .repartition("top")
        )
        for factor in self.factors:
            block_window = Window.partitionBy("top", *parent(factor // finest).values())
            amount, population, count = (
                F.sum(name).over(block_window) for name in ("amount", "heads", "known")
            )
            smoothed_rate = (
                count * amount / population + self.prior_cells * F.col("rate")
            ) / (count + self.prior_cells)
            blocks = blocks.withColumn("rate", F.coalesce(smoothed_rate, "rate"))
        return blocks.select(*CELL_KEY, "rate").toDF("block_i", "block_j", "rate")

    def predict(self, cells: DataFrame, rates: DataFrame, output_col: str) -> DataFrame:
        """Add the estimated amount as ``output_col`` to the cells that the rates were fitted on."""
        block_key = {
            f"block_{axis}": position
            for axis, position in parent(self.factors[-1]).items()
        }
        with_rates = cells.withColumns(block_key).join(rates, list(block_key))
        return with_rates.select(
            *cells.columns, (F.col("rate") * F.col(self.heads)).alias(output_col)
        )
