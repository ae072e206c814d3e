"""Build a grid table from census cells, geometries and zones."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.functions.wkt import box_wkt_sql
from quadrille.operators.joins import join_aggregated
from quadrille.operators.tiling import BBOX_COLUMNS

# Matches a census cell id and captures its row and column.
CELL_ID_PATTERN = r"\ALAEA200M_N([0-9]{1,5})E([0-9]{1,5})\z"


def parse_cell_ids(cells: DataFrame, pattern: str = CELL_ID_PATTERN) -> DataFrame:
    """Parse ``id`` into ``i`` and ``j`` columns. Both are null if the id is malformed."""
    i, j = (F.regexp_extract("id", pattern, group).try_cast("long") for group in (1, 2))
    return cells.withColumns({"i": i, "j": j})


def index_from_bounds(shapes: DataFrame, cell_size: float) -> DataFrame:
    """Add ``i`` and ``j`` of the cell containing the bounding box's north-west corner. The grid origin is (0, 0)."""
    return shapes.withColumns(
        {
            "i": F.ceil(F.col("ymax") / cell_size),
            "j": F.floor(F.col("xmin") / cell_size),
        }
    )


def normalize_rings(shapes: DataFrame) -> DataFrame:
    """Replace ``geom`` with its bounding box, normalizing the start vertex and winding order."""
    return shapes.withColumn("geom", F.expr(box_wkt_sql(*BBOX_COLUMNS)))


def join_attributes(shapes: DataFrame, cells: DataFrame) -> DataFrame:
    """Inner join geometries to cell attributes on ``id``."""
    return shapes.join(cells, "id")


@dataclass(frozen=True)
class ApportionmentRule:
    """Configuration for apportioning a zone's values to its cells.

    ``key`` is the join key between cells and zones. Each of ``shares`` is a SQL expression over a zone row,
    allocated by the ratio of the cell's ``weight`` to the zone's ``total``. Each of ``rates`` is divided by the
    total and copied to the cells unweighted. The weight itself is output as ``pop``. A null operand or a zero
    total yields null.
    """

    shares: Mapping[str, str] = field(default_factory=dict)
    rates: Mapping[str, str] = field(default_factory=dict)
    key: str = "idk"
    weight: str = "ind_c"
    total: str = "ind_r"


def apportion(cells: DataFrame, zones: DataFrame, rule: ApportionmentRule) -> DataFrame:
    """Join cells to zones and add ``pop``, the shares and the rates to each matching pair of rows."""
    weight = F.col(rule.weight)
    total = F.col(rule.total)
    shares = {
        name: F.try_divide(F.expr(sql) * weight, total)
        for name, sql in rule.shares.items()
    }
    rates = {name: F.try_divide(F.expr(sql), total) for name, sql in rule.rates.items()}
    return cells.join(zones, rule.key).withColumns({"pop": weight} | shares | rates)


def apportion_summed(
    cells: DataFrame, zones: DataFrame, rule: ApportionmentRule
) -> DataFrame:
    """Return the output of `apportion` summed per matched cell row, without a many-to-many join.

    Zones are pre-aggregated to one row per key, so a key duplicated on both sides costs the sum of its row counts
    rather than their product. Each rate is returned as ``<name>_sum`` and ``<name>_count``.
    """
    per_capita = {
        name: F.try_divide(F.expr(sql), rule.total)
        for name, sql in {**rule.shares, **rule.rates}.items()
    }
    zone_totals = zones.groupBy(rule.key).agg(
        F.count("*").alias("pop"),
        *(F.sum(per_capita[name]).alias(name) for name in rule.shares),
        *(F.sum(per_capita[name]).alias(f"{name}_sum") for name in rule.rates),
        *(F.count(per_capita[name]).alias(f"{name}_count") for name in rule.rates),
    )
    weighted = {
        name: F.col(name) * F.col(rule.weight) for name in ("pop", *rule.shares)
    }
    return join_aggregated(cells, zone_totals, [rule.key]).withColumns(weighted)


def reconcile_zones(
    cells: DataFrame,
    zones: DataFrame,
    rule: ApportionmentRule,
    tolerance: float = 0.001,
) -> DataFrame:
    """Compare cell and zone row counts and populations per key, and report whether apportioning preserves totals."""
    combined = cells.selectExpr(
        rule.key, "true AS is_cell", f"{rule.weight} AS cell_pop"
    ).unionByName(
        zones.selectExpr(rule.key, "false AS is_cell", f"{rule.total} AS zone_pop"),
        allowMissingColumns=True,
    )
    totals = (
        combined.dropna(subset=[rule.key])
        .groupBy(rule.key)
        .agg(
            F.count_if("is_cell").alias("cell_rows"),
            F.count_if(~F.col("is_cell")).alias("zone_rows"),
            F.sum("cell_pop").alias("cell_pop"),
            F.sum("zone_pop").alias("zone_pop"),
        )
    )
    pop_diff = F.abs(F.col("cell_pop") - F.col("zone_pop"))
    status = (
        F.when(F.col("zone_rows") == 0, "no_zone")
        .when(F.col("cell_rows") == 0, "no_cells")
        .when(F.col("zone_rows") > 1, "repeated_zone")
        .when(pop_diff.isNull() | (F.col("zone_pop") == 0), "no_population")
        .when(pop_diff > tolerance, "unbalanced")
        .otherwise("balanced")
    )
    return totals.withColumn("status", status)
