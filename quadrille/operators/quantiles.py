"""Compute quantile classes and breaks that match SQL's ``ntile`` with nulls last.

``ntile`` would sort an entire zoom level in one task. Instead, rows are split into ordered ranges called *bands*, and a
row's rank is its position within its band plus the sizes of the preceding bands. Only band statistics are broadcast:
at most one row per partition plus a few per legend, regardless of data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrille.grid import CELL_KEY
from quadrille.workspace import materialize

LEGEND_KEYS = ["z", "variable"]

# Bands with more rows than this are sorted across multiple tasks.
LARGEST_UNSPLIT_BAND = 2_000_000

# Order-preserving logarithmic bands, each 0.2% wide. Infinity, NaN and null share the last band.
_NULL_BAND_SQL = "double('inf')"
_MAGNITUDE_BAND_SQL = f"""CASE
    WHEN value IS NULL OR isnan(double(value)) THEN {_NULL_BAND_SQL}
    WHEN value = 0 THEN 0D
    ELSE sign(value) * rint(512D * (ln(abs(double(value))) + 750D)) END"""


def unpivot_measures(levels: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot to ``z``, ``variable`` and ``value``, with one row per cell and measure, including nulls."""
    if not measures:
        return levels.selectExpr(
            "z", "string(NULL) AS variable", "double(NULL) AS value"
        ).filter(F.lit(False))
    return levels.unpivot("z", list(measures), "variable", "value")


def quantile_breaks(
    levels: DataFrame, measures: Sequence[str], num_buckets: int = 6
) -> DataFrame:
    """Return the ``bucket_size`` and maximum ``value`` per ``z``, ``variable`` and non-empty ``quantile``.

    Only values near a break are sorted. Finding them takes a second scan, so ``levels`` should be materialized.
    """
    ranked = _rank_distinct_values(
        unpivot_measures(levels, measures),
        LEGEND_KEYS,
        wanted_bands=f"{_resolved_breaks_sql('_before', num_buckets)} < {_resolved_breaks_sql('_before + _size', num_buckets)}",
    )
    breaks = ranked.selectExpr(
        "*",
        f"{_resolved_breaks_sql('_rank - _rows', num_buckets)} + 1 AS _first",
        f"{_resolved_breaks_sql('_rank', num_buckets)} AS _last",
    ).selectExpr(
        "*", "explode(if(_first <= _last, sequence(_first, _last), NULL)) AS quantile"
    )
    bucket_size_sql = f"_total div {num_buckets} + if(quantile <= _total % {num_buckets}, 1, 0) AS bucket_size"
    return breaks.selectExpr(*LEGEND_KEYS, "quantile", bucket_size_sql, "value")


def exact_medians(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute the exact median ``value`` for a few very large groups without shuffling any group to a single task."""
    lower_rank = "(_total + 1) div 2"
    upper_rank = "(_total + 2) div 2"
    ranked = _rank_distinct_values(
        df.dropna(subset=["value"]),
        group_keys,
        wanted_bands=f"_before < {upper_rank} AND _before + _size >= {lower_rank}",
    )
    middle_values = ranked.filter(
        f"_rank - _rows < {upper_rank} AND _rank >= {lower_rank}"
    )
    return middle_values.groupBy(*group_keys).agg(F.expr("avg(double(value)) AS value"))


def quantile_classes(levels: DataFrame, measure: str, num_buckets: int) -> DataFrame:
    """Add each cell's ``quantile`` within its zoom. Ties are broken by position, so equal values can span buckets."""
    return assign_equal_count_buckets(
        levels, [measure, *CELL_KEY], num_buckets, per_zoom=True
    )


def assign_equal_count_buckets(
    df: DataFrame, order_by: Sequence[str], num_buckets: int, per_zoom: bool = False
) -> DataFrame:
    """Add each row's ``quantile`` bucket in ascending ``order_by`` order. These columns must form a unique key."""
    sort_keys = ["_group", *map(F.asc_nulls_last, order_by)]
    banded = materialize(
        df.withColumn("_group", F.col("z") if per_zoom else F.lit(0))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_band": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    band_sizes = banded.groupBy("_group", "_band").agg(
        F.count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    joined = banded.join(
        F.broadcast(_with_offsets(band_sizes, ["_group"])), ["_group", "_band"]
    )
    return joined.select(
        *df.columns,
        F.expr(_bucket_sql("_before + _serial - _first + 1", num_buckets)).alias(
            "quantile"
        ),
    )


def classify_by_breaks(levels: DataFrame, measure: str, num_buckets: int) -> DataFrame:
    """Add ``class_no``, the first quantile whose break is at least the cell's value, so equal values share a class.

    The legends are broadcast because they have one row for each of at most 23 zooms.
    """
    legends = (
        quantile_breaks(levels, [measure], num_buckets)
        .groupBy("z")
        .agg(F.collect_list("value").alias("_breaks"))
    )
    num_breaks_below = sum(
        (F.get("_breaks", k) < F.col(measure)).eqNullSafe(True).cast("int")
        for k in range(num_buckets)
    )
    class_no = F.when(F.col(measure).isNotNull(), num_breaks_below + 1)
    return (
        levels.join(F.broadcast(legends), "z")
        .withColumn("class_no", class_no)
        .drop("_breaks")
    )


def approx_quantile_breaks(
    levels: DataFrame,
    measures: Sequence[str],
    num_buckets: int = 6,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate breaks over non-null values using one mergeable sketch per legend, without sorting.

    Each break's rank is off by at most ``rank_error * value_count``. The last break is the exact maximum.
    """
    fractions = [quantile / num_buckets for quantile in range(1, num_buckets + 1)]
    sketches = (
        unpivot_measures(levels, measures)
        .filter(F.col("value").isNotNull())
        .groupBy(*LEGEND_KEYS)
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", fractions, round(4 / rank_error)).alias(
                "estimates"
            ),
            F.max("value").alias("greatest"),
        )
    )
    breaks = F.array_append(F.slice("estimates", 1, num_buckets - 1), F.col("greatest"))
    exploded = sketches.select(
        *LEGEND_KEYS, "value_count", F.posexplode(breaks).alias("place", "value")
    )
    return exploded.select(
        *LEGEND_KEYS, (F.col("place") + 1).alias("quantile"), "value_count", "value"
    )


def _rank_distinct_values(
    df: DataFrame, group_keys: Sequence[str], wanted_bands: str
) -> DataFrame:
    """Return the distinct values in selected bands, each with its count (``_rows``) and highest rank (``_rank``).

    ``wanted_bands`` is a SQL predicate on the columns of `_compute_band_stats` that matches a few bands per group. The
    other bands are only counted, map-side, so most values are never shuffled.
    """
    band_keys = [*group_keys, "_band"]
    banded = df.selectExpr("*", f"{_MAGNITUDE_BAND_SQL} AS _band")
    band_stats = _compute_band_stats(banded, group_keys).filter(
        f"{wanted_bands} OR _band = {_NULL_BAND_SQL}"
    )
    collected_stats = band_stats.toArrow()
    candidates = banded.join(
        F.broadcast(
            df.sparkSession.createDataFrame(collected_stats, band_stats.schema)
        ),
        band_keys,
    )
    value_counts = candidates.groupBy(*band_stats.columns, "value").agg(
        F.expr("count(*) AS _rows")
    )
    if any(
        size > LARGEST_UNSPLIT_BAND for size in collected_stats["_size"].to_pylist()
    ):
        value_counts = _split_bands(value_counts, band_keys)
        band_keys = [*band_keys, "_part"]
    band_window = f"PARTITION BY {', '.join(band_keys)} ORDER BY value NULLS LAST ROWS UNBOUNDED PRECEDING"
    return value_counts.selectExpr(
        "*", f"_before + sum(_rows) OVER ({band_window}) AS _rank"
    )


def _split_bands(value_counts: DataFrame, band_keys: Sequence[str]) -> DataFrame:
    """Range-partition bands by value, adding ``_part`` and including the preceding parts' rows in ``_before``."""
    partitioned = value_counts.repartitionByRange(*band_keys, F.asc_nulls_last("value"))
    parts = materialize(partitioned.withColumn("_part", F.spark_partition_id()))
    offset_sql = f"sum(_rows) OVER (PARTITION BY {', '.join(band_keys)} ORDER BY _part) - _rows AS _earlier"
    offsets = (
        parts.groupBy(*band_keys, "_part")
        .agg(F.expr("sum(_rows) AS _rows"))
        .selectExpr(*band_keys, "_part", offset_sql)
    )
    return parts.join(F.broadcast(offsets), [*band_keys, "_part"]).withColumn(
        "_before", F.expr("_before + _earlier")
    )


def _compute_band_stats(banded: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute each band's ``_size`` and offset (``_before``), and its group's ``_total`` and non-null (``_filled``) counts."""
    band_sizes = banded.groupBy(*group_keys, "_band").agg(
        F.expr("count(*) AS _size"), F.expr("count(value) AS _filled")
    )
    return _with_offsets(band_sizes, group_keys).withColumn(
        "_filled", F.sum("_filled").over(Window.partitionBy(*group_keys))
    )


def _with_offsets(band_sizes: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    group_window = f"PARTITION BY {', '.join(group_keys)}"
    return band_sizes.selectExpr(
        "*",
        f"sum(_size) OVER ({group_window} ORDER BY _band) - _size AS _before",
        f"sum(_size) OVER ({group_window}) AS _total",
    )


def _bucket_sql(rank: str, num_buckets: int) -> str:
    """Return SQL for a rank's bucket among ``_total`` rows. The first ``_total % num_buckets`` get one extra row."""
    if num_buckets < 1:
        raise ValueError(f"the number of buckets must be positive, not {num_buckets}")
    size = f"(_total div {num_buckets})"
    remainder = f"(_total % {num_buckets})"
    return f"""int(1 + if({rank} <= {remainder} * ({size} + 1),
        ({rank} - 1) div ({size} + 1), ({rank} - 1 - {remainder}) div greatest({size}, 1)))"""


def _resolved_breaks_sql(rank: str, num_buckets: int) -> str:
    """Return SQL for the number of breaks resolved by the first ``rank`` rows.

    A break is resolved once its bucket is full or the last non-null value is reached.
    """
    is_last_sql = f"{rank} IN (_filled, _total)"
    return f"if({rank} = 0, 0, {_bucket_sql(f'{rank} + if({is_last_sql}, 0, 1)', num_buckets)} - if({is_last_sql}, 0, 1))"
