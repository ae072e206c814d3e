"""Machine learning jobs. Each job saves its fitted model in addition to returning its results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.functions.times import truncate_to_day
from quadrille.grid import CELL_KEY
from quadrille.jobs.inputs import read_distinct_readings
from quadrille.models.kmeans import summarise_clusters, kmeans
from quadrille.models.local_rates import LocalRates
from quadrille.models.weekly_demand import expected_demand, fit_weekly_demand
from quadrille.operators.pyramid import coarsen, sum_measures
from quadrille.sources.tables import read_table
from quadrille.workspace import materialize, resolve_output_folder, write_parquet

# Features for neighbourhood clustering, as (numerator, denominator) SQL expressions.
_RATIO_FEATURES = {
    "young": ("ind_r - ind_age6", "ind_r"),
    "elderly": ("ind_age7", "ind_r"),
    "poor": ("men_basr", "men"),
    "flats": ("men_coll", "men"),
    "owners": ("men_prop", "men"),
}
_MIN_READINGS = 20
_FORECAST_START = date(2024, 3, 25)


def _assign_clusters(
    df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    order_by: Sequence[str],
    output: str,
) -> DataFrame:
    clustered_df = kmeans(materialize(df), feature_cols, k, order_by)
    write_parquet(summarise_clusters(clustered_df, feature_cols), f"{output}/profiles")
    return clustered_df


def neighbourhood_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster zones into five types by age and housing ratios, excluding zones with duplicate keys or null features."""
    ratio_exprs = [
        F.expr(
            f"max(if({denominator} > 0, ({numerator}) / {denominator}, NULL)) AS {name}"
        )
        for name, (numerator, denominator) in _RATIO_FEATURES.items()
    ]
    ratios_df = (
        read_table(spark, data_dir, "mainland_zones")
        .groupBy("idk")
        .agg(F.count("*").alias("rows"), *ratio_exprs)
    )
    zones_df = ratios_df.filter(F.col("rows") == 1).drop("rows").dropna()
    clustered_df = _assign_clusters(
        zones_df,
        list(_RATIO_FEATURES),
        5,
        ["flats", "idk"],
        resolve_output_folder(spark, output, "neighbourhoods"),
    )
    return clustered_df.withColumnRenamed("group_no", "type_no")


def daily_rhythm_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group metered cells into four clusters by the distribution of their readings over the hours of the day."""
    hour_cols = [f"hour_{hour}" for hour in range(24)]
    counts_df = (
        read_distinct_readings(spark, data_dir)
        .select(*CELL_KEY, F.hour("ts").alias("hour"))
        .groupBy(*CELL_KEY)
        .agg(
            F.count("*").alias("readings"),
            *(F.expr(f"count_if(hour = {h}) AS hour_{h}") for h in range(24)),
        )
    )
    profiles_df = counts_df.filter(F.col("readings") >= _MIN_READINGS).selectExpr(
        *CELL_KEY,
        "readings",
        f"int(array_position(array({', '.join(hour_cols)}), greatest({', '.join(hour_cols)})) - 1) AS peak_hour",
        f"({' + '.join(hour_cols[:12])}) / readings AS before_noon",
        *(f"{name} / readings AS {name}" for name in hour_cols),
    )
    clustered_df = _assign_clusters(
        profiles_df,
        hour_cols,
        4,
        ["before_noon", *CELL_KEY],
        resolve_output_folder(spark, output, "rhythms"),
    )
    return clustered_df.select(
        *CELL_KEY, "readings", "peak_hour", F.col("group_no").alias("cluster_no")
    )


def income_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each populated cell's income from nearby cells. A fifth of the labelled cells is held out for testing."""
    output = resolve_output_folder(spark, output, "income-model")
    split_expr = (
        F.when(F.isnull("rev"), "missing")
        .when(F.expr("(i + 2 * j) % 5 = 0"), "test")
        .otherwise("train")
    )
    totals_df = coarsen(
        read_table(spark, data_dir, "grid_cells"), 1, sum_measures("pop", "rev")
    )
    cells_df = materialize(
        totals_df.filter(F.col("pop") > 0).withColumn("subset", split_expr)
    )

    model = LocalRates(amount="rev", heads="pop")
    masked_df = cells_df.withColumn(
        "rev", F.when(F.col("subset") == "train", F.col("rev"))
    )
    predictions_df = model.predict(
        cells_df,
        write_parquet(model.fit(masked_df), f"{output}/model"),
        "predicted_rev",
    )
    metrics_df = predictions_df.filter(F.col("subset") == "test").selectExpr(
        "count(*) AS cells", "avg(abs(predicted_rev - rev)) AS mean_absolute_error"
    )
    write_parquet(metrics_df, f"{output}/test_error")
    return predictions_df


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: date = _FORECAST_START,
) -> DataFrame:
    """Forecast short-stay tickets per 400 m cell for the week beginning on ``start``, and compare with actuals."""
    output = resolve_output_folder(spark, output, "demand-model")
    readings_df = read_distinct_readings(spark, data_dir).withColumns(
        {"day": truncate_to_day("ts"), "demand": F.col("rotatif")}
    )
    daily_df = materialize(coarsen(readings_df, 8, sum_measures("demand"), by=["day"]))
    model_df = write_parquet(fit_weekly_demand(daily_df, start), f"{output}/model")

    horizon_df = model_df.withColumn(
        "forecast_day",
        F.explode(F.lit([start + timedelta(offset) for offset in range(7)])),
    )
    for name, lag in (("actual", 0), ("week_before", 7)):
        week_df = daily_df.filter(
            F.col("day").between(start - timedelta(lag), start + timedelta(6 - lag))
        )
        observed_df = week_df.select(
            *CELL_KEY,
            F.date_add("day", lag).alias("forecast_day"),
            F.col("demand").alias(name),
        )
        horizon_df = horizon_df.join(
            observed_df, [*CELL_KEY, "forecast_day"], "left"
        ).fillna(0, [name])
    forecast_df = horizon_df.withColumn(
        "forecast", expected_demand("forecast_day")
    ).drop("expected")
    forecast_df = write_parquet(forecast_df, f"{output}/forecast")
    metrics_df = forecast_df.selectExpr(
        "count(*) AS cell_days",
        "avg(abs(forecast - actual)) AS mean_absolute_error",
        "avg(abs(week_before - actual)) AS week_before_error",
    )
    write_parquet(metrics_df, f"{output}/test_error")
    return forecast_df
