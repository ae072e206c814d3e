"""Mix corpus sources to target weights by computing how many copies of each document a training run uses.

Weights are converted to token targets, entropy balancing converts the targets to sampling rates, and the rates are
rounded to integer copy counts. Per-source state stays in DataFrames, so the number of sources is unbounded, and no
task has to hold all documents of a source.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrille.llm.entropy_balancing import balance_rates
from quadrille.llm.frames import AliasedFrame, broadcast_if_small
from quadrille.llm.ordering import with_global_rank
from quadrille.workspace import materialize, scratch_scope

# Adds a ``weight`` column to a DataFrame of sources with ``name`` and ``source_size`` columns.
Weighting = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_OUTPUT_COLUMNS = ("size", "source_size", "target", "rate", "copies")


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0
) -> Weighting:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""
    weight = F.lit(float(default_weight))
    for name, source_weight in weights.items():
        weight = F.when(F.col("name").eqNullSafe(name), float(source_weight)).otherwise(
            weight
        )
    return lambda sources_df: sources_df.withColumn("weight", weight)


def cyclic_weights(*weights: float) -> Weighting:
    """Assign weights round-robin to the sources, sorted by name in code point order with nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        weight_index = (F.col("place") % len(weights)).cast("int")
        ranked_df = with_global_rank(sources_df, [F.asc_nulls_last("name")], "place")
        return ranked_df.withColumn(
            "weight", F.lit(list(map(float, weights)))[weight_index]
        ).drop("place")

    return assign_weights


def temperature_weights(exponent: float) -> Weighting:
    """Weight sources by ``source_size ** exponent``: 1 keeps corpus proportions, lower values favour small sources."""
    return lambda sources_df: sources_df.withColumn(
        "weight", F.pow("source_size", float(exponent))
    )


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a mix of ``volume`` times the corpus word count, with at most ``max_copies`` per document.

    ``means`` holds additional cross-source constraints. Each pairs a per-document expression of roughly unit scale with
    its target word-weighted mean in the mix. ``(F.col("lang") == "en", 0.4)`` requests 40% English. Nulls count as 0.
    """

    weights: Weighting
    volume: float = 1.0
    max_copies: int = 4
    means: Sequence[tuple[Column, float]] = ()
    seed: int = 0

    def __post_init__(self):
        if not (
            type(self.max_copies) is int and 0 <= self.volume <= self.max_copies > 0
        ):
            raise ValueError(
                f"a volume of {self.volume} does not fit into {self.max_copies} whole copies"
            )


def share_out(sources_df: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count, proportional to ``weight`` and capped at ``max_copies`` times its size.

    The excess from capped sources is redistributed until no more sources hit the cap. Each pass collects three sums.
    """
    capacity = F.col("source_size").cast("double") * max_copies
    weight = F.col("weight")
    corpus_size, min_weight = sources_df.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.min(weight))
    ).first()
    if min_weight < 0:
        raise ValueError(f"a weight must not be negative, but one is {min_weight}")
    allocation, prev_n_capped = F.lit(0.0), -1
    while True:
        is_capped = allocation > capacity
        aggs = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        )
        n_capped, capped_words, uncapped_weight = sources_df.agg(
            *map(F.zeroifnull, aggs)
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources_df.withColumn("target", F.least(allocation, capacity))
        allocation = (volume * corpus_size - capped_words) * weight / uncapped_weight
        prev_n_capped = n_capped


def _with_sampling_keys(rates_df: DataFrame) -> DataFrame:
    """Add the sampling key ``lot`` and its bucket ``band``. Documents with the lowest keys get an extra copy.

    This is Pareto sampling (Rosén, 1997): a key is below 0.5 with probability equal to the fractional part of the rate.
    Documents with an integer rate get a null key. A source with n documents has sqrt(n) buckets.
    """
    prob = F.col("rate") % 1
    uniform = F.col("uniform")
    sampling_key = F.when(
        prob > 0, uniform * (1 - prob) / (uniform * (1 - prob) + prob * (1 - uniform))
    )
    return rates_df.withColumn("lot", sampling_key).withColumn(
        "band", F.floor(F.col("lot") * F.sqrt("documents"))
    )


def _sampling_thresholds(keyed_df: DataFrame) -> DataFrame:
    """Compute each source's key threshold, ``limit``, that brings the sampled word count closest to the expected one.

    Keys below the threshold are selected. Bucket totals locate the threshold's bucket, so only its keys are sorted.
    """
    source_window = Window.partitionBy("source")
    size = F.col("size")
    eligible_df = keyed_df.filter(F.col("lot").isNotNull() & (size > 0))
    expected_words = F.sum(size * (F.col("rate") % 1))
    buckets_df = eligible_df.groupBy("source", "band").agg(
        F.sum(size).alias("size"), expected_words.alias("owed")
    )
    remaining_words = (
        F.sum("owed").over(source_window)
        - F.sum(size).over(source_window.orderBy("band"))
        + size
    )
    reached_df = buckets_df.withColumn("left", remaining_words).filter(
        F.col("left") > 0
    )
    cutoff_df = materialize(
        reached_df.groupBy("source").agg(
            F.max("band").alias("band"), F.min("left").alias("left")
        )
    )

    cutoff_keys_df = (
        eligible_df.join(cutoff_df, ["source", "band"])
        .groupBy("source", "left", "lot")
        .agg(F.sum(size).alias("size"))
    )
    is_selected = F.sum(size).over(source_window.orderBy("lot")) - size / 2 <= F.col(
        "left"
    )
    min_rejected_key = F.min(F.when(~F.col("wins"), F.col("lot")))
    thresholds_df = (
        cutoff_keys_df.withColumn("wins", is_selected)
        .groupBy("source")
        .agg(F.coalesce(min_rejected_key, F.lit(2.0)).alias("lot"))
    )
    return cutoff_df.join(thresholds_df, "source").select(
        "source", F.struct("band", "lot").alias("limit")
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    keep: Collection[str] | None = None,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Compute the number of copies of each document in the mix. Returns the ``keep`` columns (default: all) plus:

    - ``size``: the document's word count, where words are separated by ASCII whitespace;
    - ``source_size`` and ``target``: its source's total word count, and the word count to sample from that source;
    - ``rate``: its expected number of copies, and ``copies``: that rate rounded up or down.

    Each source's sampled word count is within half a document of its target. If the weighted sources are too small for
    the requested volume, all of them are repeated ``max_copies`` times. Sampling uses a hash of seed, id and text, so
    it is deterministic across retries and partitionings. Duplicate rows share a hash, so they get the same result and
    count as one document in that error bound. Null is treated as a separate source, and null or empty text has size 0.
    Empty input produces empty output. Existing columns with the same names are overwritten. Words are counted in the
    JVM for texts of any length, and texts are shuffled only if they are kept and the sources table is too large to
    broadcast.
    """
    features = F.array(
        *(F.zeroifnull(expr.cast("double")) for expr, _ in config.means)
    ).cast("array<double>")
    random_bits = F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), doc_id, text), 12)
    temp_cols = {
        "source": F.struct(F.col(source).cast("string").alias("name")),
        "size": F.zeroifnull(F.regexp_count(text, F.lit(_WORD_PATTERN))).cast("bigint"),
        "features": features,
        "uniform": (random_bits + 0.5) / 2.0**52,
    }
    aliased = AliasedFrame(docs, _OUTPUT_COLUMNS, keep)
    df = docs.select("*", *temp_cols.values()).toDF(*aliased.rows.columns, *temp_cols)
    sized_df = materialize(df.select(*aliased.names, *temp_cols))

    with scratch_scope() as outlive:
        aggs = F.sum("size").alias("size"), F.count("*").alias("documents")
        strata_df = materialize(sized_df.groupBy("source", "features").agg(*aggs))
        sources_df = strata_df.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.sum("documents").alias("documents")
        )
        weighted_df = materialize(
            config.weights(sources_df.withColumn("name", F.col("source.name")))
        )
        targets_df = share_out(weighted_df, config.volume, config.max_copies).select(
            "source", "source_size", "documents", "target"
        )
        total_words = targets_df.agg(F.zeroifnull(F.sum("target"))).first()[0]
        solution = balance_rates(
            strata_df,
            targets_df,
            [mean * total_words for _, mean in config.means],
            config.max_copies,
        )
        solved_df = materialize(
            targets_df.join(solution.sources.drop("target"), "source", "left")
        )
        thresholds_df = _sampling_thresholds(
            _with_sampling_keys(
                sized_df.join(solved_df, "source").withColumn("rate", solution.rate())
            )
        )
        source_params_df = outlive(solved_df.join(thresholds_df, "source", "left"))

    rates_df = sized_df.join(
        broadcast_if_small(source_params_df, "source.name"), "source"
    ).withColumn("rate", solution.rate())
    has_extra_copy = F.col("lot").isNotNull() & (
        F.struct("band", "lot") < F.col("limit")
    )
    copies = F.floor("rate") + F.when(has_extra_copy, 1).otherwise(0)
    return aliased.restore(
        _with_sampling_keys(rates_df).withColumn("copies", copies), *_OUTPUT_COLUMNS
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Explode the output of `mix_sources` to one row per copy, numbered from 1 in the ``copy`` column."""
    copy_number = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return mixed_df.filter(F.col("copies") > 0).withColumn("copy", copy_number)
