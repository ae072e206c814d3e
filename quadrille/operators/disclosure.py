"""Statistical disclosure control: aggregate census cells into blocks large enough to prevent re-identification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.grid import CELL_KEY
from quadrille.operators.pyramid import BLOCK_SIDE, parent


def finest_safe_blocks(
    cells: DataFrame, measure: str, threshold: float, coarsest: int
) -> DataFrame:
    """Recursively split blocks of factor ``coarsest`` while every non-empty quadrant meets ``threshold``.

    ``cells`` must have one row per position. The result has ``factor``, ``i``, ``j``, ``cells``, the measure and
    ``withheld``, which flags top-level blocks whose total is below the threshold.

    The quadtree is aggregated bottom-up: a block keeps its quadrants' results if they all meet the threshold, and
    otherwise becomes a leaf. This needs only one shuffle, and each collected list is bounded by its block's size.
    """
    if not 1 <= coarsest <= BLOCK_SIDE or coarsest.bit_count() != 1:
        raise ValueError(
            f"the coarsest factor must be a power of two up to {BLOCK_SIDE}, not {coarsest}"
        )

    def leaf_block_sql(factor: int) -> str:
        return f"array(struct({factor} AS factor, i, j, cells, total))"

    blocks = (
        cells.select(
            F.hash(*parent(coarsest).values()).alias("top"),
            *CELL_KEY,
            F.col(measure).alias("total"),
        )
        .repartition("top")
        .withColumn("cells", F.lit(1).cast("long"))
        .withColumn("answer", F.expr(leaf_block_sql(1)))
    )
    for level in range(1, coarsest.bit_length()):
        blocks = (
            blocks.withColumns(parent(2))
            .groupBy("top", *CELL_KEY)
            .agg(
                F.sum("cells").alias("cells"),
                F.sum("total").alias("total"),
                F.when(
                    F.min("total") >= threshold, F.flatten(F.collect_list("answer"))
                ).alias("answer"),
            )
            .withColumn(
                "answer", F.coalesce("answer", F.expr(leaf_block_sql(2**level)))
            )
        )
    leaf_blocks = blocks.select(F.inline_outer("answer")).withColumn(
        "withheld", F.col("total") < threshold
    )
    return leaf_blocks.withColumnRenamed("total", measure)
