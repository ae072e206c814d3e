"""Forecast daily demand per cell from its level and weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.grid import CELL_KEY
from quadrille.workspace import materialize


def fit_weekly_demand(daily: DataFrame, cutoff: date) -> DataFrame:
    """Fit ``expected``, the Monday-to-Sunday ``demand`` forecast, for each cell with a ``day`` before the cutoff.

    Per-cell weekday means over the full history are noisy where traffic is low. James-Stein shrinkage pulls them
    towards the cell's level times the global seasonality, to the extent that week-to-week variance explains the
    difference. A day counts as observed if any cell has a row for it; cells without a row had zero demand that
    day. A weekday that was never observed defaults to the cell's level.
    """
    history = daily.filter(F.col("day") < cutoff)
    demand = F.zeroifnull(F.col("demand").cast("double"))
    day_counts = dict(
        history.select("day").distinct().groupBy(F.weekday("day")).count().collect()
    ) or {0: 1}
    means = {weekday: F.col(f"mean_{weekday}") for weekday in day_counts}
    mean_aggs = [
        F.sum(demand * (F.weekday("day") == d).cast("int") / n).alias(f"mean_{d}")
        for d, n in day_counts.items()
    ]
    cells = history.groupBy(*CELL_KEY).agg(
        F.sum(demand * demand).alias("squares"), *mean_aggs
    )
    cells = materialize(cells.withColumn("level", sum(means.values()) / len(means)))

    priors = {
        weekday: F.col("level") * factor
        for weekday, factor in zip(
            means, _weekday_seasonality(cells, [*means.values()])
        )
    }
    residual_sum_squares = F.abs(
        F.col("squares")
        - sum(days * means[weekday] ** 2 for weekday, days in day_counts.items())
    )
    variance = F.try_divide(
        residual_sum_squares, F.lit(sum(day_counts.values()) - len(means))
    )
    noise = (
        variance
        * sum(1 / days for days in day_counts.values())
        * max(len(means) - 2, 0)
        / len(means)
    )
    squared_distance = sum((means[weekday] - priors[weekday]) ** 2 for weekday in means)
    weighted = cells.withColumn(
        "trust", F.greatest(F.lit(0.0), 1 - F.try_divide(noise, squared_distance))
    )
    expected = {
        weekday: prior + F.col("trust") * (means[weekday] - prior)
        for weekday, prior in priors.items()
    }
    return weighted.select(
        *CELL_KEY,
        F.array(*(expected.get(d, F.col("level")) for d in range(7))).alias("expected"),
    )


def _weekday_seasonality(cells: DataFrame, means: list[Column]) -> list[float]:
    """Return each weekday's demand relative to the average day, weighting cells equally regardless of volume."""
    weekly_total = sum(F.abs(mean) for mean in means)
    shares = cells.agg(
        *(F.avg(F.try_divide(F.abs(mean), weekly_total)) for mean in means)
    ).first()
    return [1.0 if share is None else len(means) * share for share in shares]


def expected_demand(date_col: str) -> Column:
    """Return a fitted model row's forecast for the date in ``date_col``."""
    return F.get("expected", F.weekday(date_col))
