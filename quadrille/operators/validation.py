"""Grid geometry validation and grid spec inference."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.functions.crs import Register
from quadrille.functions.formula import Formula, double, add_codegen_barrier
from quadrille.functions.wkb import WKB_BOX_CORNERS, WKB_POLYGON, geometry_hex_sql
from quadrille.functions.wkt import (
    WKT_BOX_CORNERS,
    WKT_BOX_PREFIX,
    POLYGON,
    build_ring_parser,
)
from quadrille.grid import GridSpec
from quadrille.workspace import materialize

SPEC_COLUMNS = ["cell_size", "x0", "y0", "srid"]

# Polygon properties used by the validation rules, computed from the rings. Rectangles in canonical form are
# validated from their corners instead.
_FACTS_FROM_RINGS = Formula(
    rings=f"""if(startswith($text, '0'),
        {WKB_POLYGON.inline("$rings", text="$text")}, {build_ring_parser(POLYGON).inline("$rings", text="$text")})""",
    xs="flatten($rings).x",
    ys="flatten($rings).y",
    facts="""struct(
        array_size($xs) AS points, $xs[0] AS x1, $ys[0] AS y1, $xs[2] AS x2,
        $xs[0] = array_min($xs) AND $ys[0] = array_max($ys) AS starts_north_west,
        array_max($xs) - array_min($xs) AS width, array_max($ys) - array_min($ys) AS height)""",
)
_VALIDATION_RULES = Formula(
    other=f"if($box IS NULL, {_FACTS_FROM_RINGS.inline('$facts', text='$text')}, NULL)",
    own_srid=f"if(startswith($text, '0'), {WKB_POLYGON.inline('$srid', text='$text')}, NULL)",
    width="coalesce($other.width, $x2 - $x1)",
    height="coalesce($other.height, $y1 - $y2)",
    verdict="""CASE
        WHEN i IS NULL OR j IS NULL THEN 'no_position'
        WHEN $x1 IS NULL AND $other.points IS NULL THEN 'not_polygon'
        WHEN $other.points != 5 THEN 'not_five_points'
        WHEN NOT coalesce($other.starts_north_west, $x1 <= $x2 AND $y1 >= $y2) THEN 'not_north_west_first'
        WHEN abs($width - $height) > $tolerance * $width THEN 'not_square'
        ELSE 'ok' END""",
    cell_size="coalesce($x2 - $x1, $other.x2 - $other.x1)",
    west="coalesce($x1, $other.x1)",
    north="coalesce($y1, $other.y1)",
    x0="$west - j * $cell_size",
    y0="$north - i * $cell_size",
)


def validate_grid(
    df: DataFrame,
    tolerance: float = 0,
    facts: Sequence[str] = ("cell_size", "x0", "y0"),
) -> DataFrame:
    """Add ``verdict``: the first validation rule that a row's position or ``geom`` fails, or 'ok'.

    ``geom`` is WKT, or binary or hex-encoded WKB or EWKB. An embedded SRID overrides the row's ``srid``.
    ``tolerance`` is the allowed difference between height and width, relative to the width. Grids with rounded
    coordinates, such as fractional degrees, need a small non-zero tolerance.

    ``facts`` lists derived columns to add: the ``cell_size``, ``x0`` and ``y0`` of the grid implied by the row, or the
    cell's own ``west``, ``north`` and ``width``. They are meaningful only where the verdict is 'ok'.
    """
    is_binary = dict(df.dtypes)["geom"] == "binary"
    geom_sql, corner_parser = (
        (geometry_hex_sql("geom"), WKB_BOX_CORNERS)
        if is_binary
        else ("geom", WKT_BOX_PREFIX + WKT_BOX_CORNERS)
    )
    outputs = {name: name for name in ("verdict", *facts)} | {"own_srid": "_srid"}
    inputs = {"text": "_text", "tolerance": double(tolerance)}
    validated = (corner_parser + _VALIDATION_RULES).apply(
        df.withColumn("_text", F.expr(geom_sql)), inputs | outputs
    )
    srid = F.coalesce("_srid", *{"srid"} & set(df.columns))
    return add_codegen_barrier(
        validated.withColumn("srid", srid).drop("_text", "_srid")
    )


def _count_rows_by_spec(validated: DataFrame) -> DataFrame:
    valid = validated.filter(F.col("verdict") == "ok").withColumn(
        "srid", F.coalesce("srid", F.lit(0))
    )
    return valid.groupBy(*SPEC_COLUMNS).agg(F.count("*").alias("row_count"))


def _merge_similar_specs(spec_counts: DataFrame, tolerance: float) -> DataFrame:
    """Merge specs that differ only by rounding, summing their row counts and keeping the most common spec."""
    bucket_width = double(math.sqrt(tolerance))
    buckets = [
        F.expr(f"rint({value} / {bucket_width})")
        for value in ("ln(cell_size)", "x0 / cell_size", "y0 / cell_size")
    ]
    grouped = spec_counts.filter("cell_size > 0").groupBy(*buckets, "srid")
    most_common = F.max(F.struct("row_count", *SPEC_COLUMNS))
    return grouped.agg(
        F.sum("row_count").alias("row_count"),
        *(most_common[name].alias(name) for name in SPEC_COLUMNS[:-1]),
    )


def _most_common_spec(spec_counts: DataFrame) -> tuple | None:
    return (
        spec_counts.orderBy(F.desc("row_count"), *SPEC_COLUMNS)
        .select(*SPEC_COLUMNS)
        .first()
    )


def grid_spec_candidates(validated: DataFrame) -> DataFrame:
    """Return each grid spec implied by valid rows with its ``row_count``, flagging the most common as ``chosen``."""
    spec_counts = materialize(_count_rows_by_spec(validated))
    is_chosen: Column = F.lit(True)
    for name, value in zip(SPEC_COLUMNS, _most_common_spec(spec_counts) or ()):
        is_chosen &= F.col(name) == value
    return spec_counts.withColumn("chosen", is_chosen)


def infer_grid_spec(
    validated: DataFrame, fallback: GridSpec | None = None, tolerance: float = 0
) -> GridSpec:
    """Return the most common grid spec among valid rows.

    ``fallback`` supplies the SRID if the inferred one is null or 0, and the entire spec if no row is valid.
    Without a fallback, both cases raise ``ValueError``.
    """
    spec_counts = _count_rows_by_spec(validated)
    most_common = _most_common_spec(
        _merge_similar_specs(spec_counts, tolerance) if tolerance else spec_counts
    )
    if most_common is None:
        if fallback is None:
            raise ValueError(
                "the grid has no row with a valid square to infer its cell size and origin from"
            )
        return fallback
    size, x0, y0, srid = most_common
    spec = GridSpec(x0, y0, size, srid)
    if srid == 0:
        if fallback is None:
            raise ValueError(
                "most rows of the grid have no SRID; label them with set_srid()"
            )
        return replace(spec, srid=fallback.srid, definition=fallback.definition)
    return spec


def infer_grid_specs(validated: DataFrame, tolerance: float = 0) -> DataFrame:
    """Return the most common combination of ``cell_size``, ``x0`` and ``y0`` among valid rows for each ``srid``."""
    spec_counts = _count_rows_by_spec(validated).filter("cell_size > 0")
    most_common = F.min_by(
        F.struct(*SPEC_COLUMNS), F.struct(-F.col("row_count"), *SPEC_COLUMNS)
    ).alias("spec")
    return (
        (_merge_similar_specs(spec_counts, tolerance) if tolerance else spec_counts)
        .groupBy("srid")
        .agg(most_common)
        .select("spec.*")
    )


def flag_unknown_srids(validated: DataFrame, registry: Register) -> DataFrame:
    """Set ``verdict`` to 'unknown_srid' for valid rows whose SRID is not in the registry."""
    is_known = F.coalesce(
        F.expr(f"srid IN ({', '.join(map(str, registry)) or 'NULL'})"), F.lit(False)
    )
    is_unknown = (F.col("verdict") == "ok") & ~is_known
    return validated.withColumn(
        "verdict", F.when(is_unknown, "unknown_srid").otherwise(F.col("verdict"))
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate identical rows, adding the number of occurrences as ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def sample_cells(df: DataFrame, num_rows: int, sort_cols: Sequence[str]) -> DataFrame:
    """Return the first ``num_rows`` rows in ascending order with nulls last, with a 1-based row number in ``seq``."""
    top_rows = df.orderBy(*map(F.asc_nulls_last, sort_cols)).limit(num_rows)
    sort_key = F.struct(
        *(part for name in sort_cols for part in (F.isnull(name), F.col(name)))
    )
    ordered = top_rows.agg(
        F.sort_array(
            F.collect_list(F.struct(sort_key, F.struct("*").alias("row")))
        ).alias("rows")
    )
    return ordered.select(F.posexplode("rows.row")).select(
        (F.col("pos") + 1).alias("seq"), "col.*"
    )
