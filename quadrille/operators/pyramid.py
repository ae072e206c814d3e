"""Aggregate cells to coarser resolutions, for a single level or a whole schedule."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.functions.formula import double
from quadrille.grid import CELL_KEY, GridSpec, Schedule
from quadrille.operators.mergeable import MergeableAggregate
from quadrille.operators.quantiles import exact_medians
from quadrille.workspace import materialize, repartition_if_large, tasks_for

# An aggregate is the name of a one-argument SQL aggregate, a function from a column to an aggregate expression, or a
# `MergeableAggregate`. A pandas UDF also works, but receives all rows of a cell at once. For skewed data, use a
# `PythonAggregate` instead.
Aggregate = str | Callable[[Column], Column] | MergeableAggregate
Measures = Mapping[str, Aggregate]

# Maximum side length, in cells, of a block aggregated by a single task. Limits a group to 65,536 rows.
BLOCK_SIDE = 256

# Stored input bytes per task, counted once per level. The task's groups take about ten times as much memory.
MERGED_BYTES = 16 << 20

# Approximate input row count at which a cell is a hot key, too large for an aggregate that buffers its values.
CROWDED_ROWS = 1_000_000
_MIN_SAMPLE_HITS = 50


def sum_measures(*names: str) -> dict[str, Aggregate]:
    """Return measures that sum each of the named columns."""
    return dict.fromkeys(names, "sum")


def parent(factor: int | str) -> dict[str, Column]:
    """Return ``i`` and ``j`` expressions for the parent cell ``factor`` times as wide. ``factor`` may be SQL.

    Row indices round up and column indices round down because a cell is indexed by its north-west corner.
    """
    divisor = double(factor) if isinstance(factor, int) else f"({factor})"
    return {"i": F.expr(f"ceil(i / {divisor})"), "j": F.expr(f"floor(j / {divisor})")}


def zoom_lookup_sql(values: Mapping[int, float]) -> str:
    """Return SQL that looks up each row's zoom in ``values``, or gives null if it is not listed."""
    return f"CASE z {' '.join(f'WHEN {zoom} THEN {double(value)}' for zoom, value in values.items())} END"


def explode_numbers(numbers: Iterable[int]) -> Column:
    """Return a column that explodes each row into one row per number."""
    return F.expr(f"explode(array({', '.join(map(str, numbers))}))")


def build_aggregate_exprs(measures: Measures) -> list[Column]:
    """Build an aggregate expression for each measure, aliased to the measure's name."""
    return [
        _build_aggregate_expr(how, F.col(name)).alias(name)
        for name, how in measures.items()
    ]


def _build_aggregate_expr(how: Aggregate, values: Column) -> Column:
    if callable(how):
        return how(values)
    if not how.isidentifier():
        raise ValueError(f"{how!r} is not the name of an aggregate")
    return F.call_function(how.lower(), values)


def can_skip_levels(measures: Measures) -> bool:
    """Return whether aggregating directly to any ancestor is equivalent to aggregating level by level."""
    return all(
        isinstance(how, str) and how.lower() in ("sum", "min", "max")
        for how in measures.values()
    )


def aggregate_by_keys(
    rows: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Group by ``keys`` and aggregate every measure."""
    if not measures:
        return rows.select(*keys).distinct()
    # Spark cannot mix Python UDF aggregates and built-in aggregates in one aggregation.
    mergeable, non_mergeable = _split_mergeable_measures(measures)
    measure_groups = [
        {name: how for name, how in non_mergeable.items() if _is_udf(how) == is_udf}
        for is_udf in (False, True)
    ]
    results = [
        rows.groupBy(*keys).agg(*build_aggregate_exprs(group))
        for group in measure_groups
        if group
    ]
    results += [how.over(rows, keys, name) for name, how in mergeable.items()]
    return (
        results[0]
        if len(results) == 1
        else _join_null_safe(results, keys).select(*keys, *measures)
    )


def _split_mergeable_measures(
    measures: Measures,
) -> tuple[dict[str, MergeableAggregate], Measures]:
    mergeable = {
        name: how
        for name, how in measures.items()
        if isinstance(how, MergeableAggregate)
    }
    return mergeable, {
        name: how for name, how in measures.items() if name not in mergeable
    }


def _join_null_safe(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Join DataFrames that share the same unique keys, treating null keys as equal."""
    keyed_dfs = (df.withColumn("_key", F.struct(*keys)).drop(*keys) for df in dfs)
    return (
        reduce(lambda left, right: left.join(right, "_key"), keyed_dfs)
        .select("_key.*", "*")
        .drop("_key")
    )


def _is_udf(how: Aggregate) -> bool:
    return hasattr(how, "evalType")


def coarsen(
    cells: DataFrame, factor: int, measures: Measures, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate squares of ``factor`` by ``factor`` cells within each ``by`` group.

    Only non-empty parents are returned. A factor of 1 aggregates rows that share a cell.
    """
    parents = cells if factor == 1 else cells.withColumns(parent(factor))
    return aggregate_by_keys(parents, [*CELL_KEY, *by], measures)


def build_pyramid(
    cells: DataFrame,
    spec: GridSpec,
    schedule: Schedule,
    measures: Measures,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build all levels of a schedule, with ``z``, ``i``, ``j``, ``cell_size``, the ``by`` columns and the measures.

    Each level aggregates the previous one, so a mean is a mean of means and a count counts child cells. The exception
    is a `MergeableAggregate`, which covers all of a cell's input rows at every zoom. Include a time column in ``by``
    to get one pyramid per point in time.
    """
    mergeable, non_mergeable = _split_mergeable_measures(measures)
    if mergeable:
        cells = materialize(cells.select(*CELL_KEY, *by, *measures))
    pyramids = [
        _build_levels_from_states(cells, schedule, name, how, by)
        for name, how in mergeable.items()
    ]
    if non_mergeable or not pyramids:
        pyramids.append(
            (
                _build_levels_by_block
                if can_skip_levels(non_mergeable)
                else _build_levels_sequentially
            )(cells, schedule, non_mergeable, by)
        )
    levels = (
        pyramids[0]
        if len(pyramids) == 1
        else _join_null_safe(pyramids, ["z", *CELL_KEY, *by])
    )
    cell_size_sql = zoom_lookup_sql(
        {level.zoom: spec.size * level.total_factor for level in schedule}
    )
    return levels.select(
        "z", *CELL_KEY, F.expr(f"{cell_size_sql} AS cell_size"), *by, *measures
    )


def map_to_covering_cells(
    rows: DataFrame, spec: GridSpec, schedule: Schedule
) -> DataFrame:
    """Replicate each row per zoom and map it to its covering cell at that zoom, without aggregating."""
    factor_sql = zoom_lookup_sql({level.zoom: level.total_factor for level in schedule})
    exploded = rows.withColumn("z", explode_numbers(level.zoom for level in schedule))
    return exploded.withColumns(
        {
            **parent(factor_sql),
            "cell_size": F.expr(f"{factor_sql} * {double(spec.size)}"),
        }
    )


def at_every_zoom(levels: DataFrame, built: Schedule, shown: Schedule) -> DataFrame:
    """Replicate levels built from a schedule's `resolutions` to every zoom in ``shown`` with the same resolution."""
    if len(built) == len(shown):
        return levels
    zoom_map = {
        source.zoom: [
            str(level.zoom)
            for level in shown
            if level.total_factor == source.total_factor
        ]
        for source in built
    }
    cases = " ".join(
        f"WHEN {zoom} THEN array({', '.join(target_zooms)})"
        for zoom, target_zooms in zoom_map.items()
    )
    return levels.withColumn("z", F.expr(f"explode(CASE z {cases} END)"))


def map_to_coarser_grid(rows: DataFrame, fine: GridSpec, coarse: GridSpec) -> DataFrame:
    """Map rows to a coarser grid. Its origin may differ, but the fine cells must nest within its cells."""
    factor, row_offset, col_offset = (
        length / fine.size
        for length in (coarse.size, fine.y0 - coarse.y0, fine.x0 - coarse.x0)
    )
    if fine.srid != coarse.srid or not all(
        value.is_integer() for value in (factor, row_offset, col_offset)
    ):
        raise ValueError(f"the cells of {fine} do not nest in those of {coarse}")
    shifted = rows.withColumns(
        {"i": F.col("i") + int(row_offset), "j": F.col("j") + int(col_offset)}
    )
    return shifted.withColumns(parent(int(factor)))


def as_zoom_level(cells: DataFrame, spec: GridSpec, zoom: int) -> DataFrame:
    """Add ``z`` and ``cell_size`` so that base grid rows can be used as a pyramid level."""
    return cells.withColumns({"z": F.lit(zoom), "cell_size": F.lit(float(spec.size))})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _repartition_by_block(
    cells: DataFrame, levels: int, *block_keys: Column | str
) -> DataFrame:
    """Repartition by block. A task holds every level of its blocks, so the partition count scales with input size."""
    num_partitions = tasks_for(cells, MERGED_BYTES // levels)
    return (
        cells.repartition(num_partitions, *block_keys)
        if num_partitions
        else cells.repartition(*block_keys)
    )


def _build_levels_from_states(
    cells: DataFrame,
    schedule: Schedule,
    name: str,
    how: MergeableAggregate,
    by: Sequence[str],
) -> DataFrame:
    """Build levels in one input scan, partitioning partial states by block so that ancestors merge map-side."""
    base_factor = schedule.levels[0].total_factor
    keys = ["z", *CELL_KEY, *by]
    steps = {level.zoom: level.total_factor // base_factor for level in schedule}
    states = how.partial(cells.withColumns(parent(base_factor)), keys[1:], F.col(name))
    blocks = _repartition_by_block(
        states, len(steps), *parent(min(max(steps.values()), BLOCK_SIDE)).values(), *by
    )
    ancestors = blocks.withColumn("z", explode_numbers(steps)).withColumns(
        parent(zoom_lookup_sql(steps))
    )
    return how.finish(how.merge(ancestors, keys), keys, name)


def _build_levels_sequentially(
    cells: DataFrame, schedule: Schedule, measures: Measures, by: Sequence[str]
) -> DataFrame:
    """Build levels with one shuffle each, which Spark reuses for that level's output and for the next level.

    The first level is materialized so that the input is scanned once, however the optimizer plans each level.
    """
    first_level, *coarser_levels = schedule
    cells = materialize(_build_first_level(cells, first_level.factor, measures, by))
    levels = [cells.withColumn("z", F.lit(first_level.zoom))]
    for level in coarser_levels:
        cells = coarsen(cells, level.factor, measures, by)
        if any(map(_is_udf, measures.values())):
            cells = materialize(cells)
        levels.append(cells.withColumn("z", F.lit(level.zoom)))
    return union_all(levels)


def _build_first_level(
    rows: DataFrame, factor: int, measures: Measures, by: Sequence[str]
) -> DataFrame:
    """Apply `coarsen` to raw input, where the number of rows per cell is unbounded.

    Spark's median buffers a cell's distinct values in one task, so hot cells are detected by sampling and their exact
    medians are computed by distributed ranking. Sampling affects only the choice of algorithm, never the result.
    """
    median_cols = [
        name
        for name, how in measures.items()
        if isinstance(how, str) and how.lower() == "median"
    ]
    if not median_cols:
        return coarsen(rows, factor, measures, by)
    rows = rows.withColumns(parent(factor)).withColumn(
        "_cell", F.struct(*CELL_KEY, *by)
    )
    sample_counts = (
        rows.select("_cell")
        .sample(_MIN_SAMPLE_HITS / CROWDED_ROWS, seed=0)
        .groupBy("_cell")
        .count()
    )
    hot_cells = materialize(sample_counts.where(F.col("count") >= _MIN_SAMPLE_HITS))
    if hot_cells.isEmpty():
        return coarsen(rows, 1, measures, by)
    flagged = rows.join(
        hot_cells.selectExpr("_cell", "true AS _crowded"), "_cell", "left"
    )
    masked = flagged.withColumns(
        {name: F.when(F.isnull("_crowded"), F.col(name)) for name in median_cols}
    )
    aggregated = coarsen(masked, 1, measures, by).withColumn(
        "_cell", F.struct(*CELL_KEY, *by)
    )
    for name in median_cols:
        hot_medians = exact_medians(
            flagged.where("_crowded").select("_cell", F.col(name).alias("value")),
            ["_cell"],
        )
        aggregated = aggregated.join(
            hot_medians.toDF("_cell", "_median"), "_cell", "left"
        )
        aggregated = aggregated.withColumn(name, F.coalesce(name, "_median")).drop(
            "_median"
        )
    return aggregated.drop("_cell")


def _build_levels_by_block(
    cells: DataFrame, schedule: Schedule, measures: Measures, by: Sequence[str]
) -> DataFrame:
    """Build levels with two shuffles per 256-fold increase in cell size, regardless of the number of levels.

    The first shuffle aggregates rows that share a cell. The second partitions by blocks of bounded size, within which
    the coarser levels are aggregated without further shuffling.
    """
    pending_factors = sorted({level.total_factor for level in schedule})
    tiers, current_factor = [], 1
    while pending_factors:
        base_factor = pending_factors[0]
        steps = [
            factor // base_factor
            for factor in pending_factors
            if factor <= base_factor * BLOCK_SIDE
        ]
        cells = _build_finest_level(cells, base_factor // current_factor, measures, by)
        if len(steps) == 1:
            aggregated = cells.withColumn("_step", F.lit(1))
        else:
            cells = cells.withColumn("_block", F.hash(*parent(steps[-1]).values()))
            cells = _repartition_by_block(cells, len(steps), "_block", *by)
            ancestors = cells.withColumn("_step", explode_numbers(steps)).withColumns(
                parent("_step")
            )
            aggregated = aggregate_by_keys(
                ancestors, ["_block", *by, "_step", *CELL_KEY], measures
            )
        tiers.append(
            aggregated.select(
                _explode_zooms_for_step(schedule, base_factor, steps),
                *CELL_KEY,
                *by,
                *measures,
            )
        )
        pending_factors, current_factor = pending_factors[len(steps) :], base_factor
    return union_all(tiers)


def _build_finest_level(
    rows: DataFrame, factor: int, measures: Measures, by: Sequence[str]
) -> DataFrame:
    """Apply `coarsen` while keeping task size bounded.

    Without ``by`` columns, hot cells are combined map-side. With them, a hot cell splits into many groups and key
    cardinality approaches the row count, so a large input is repartitioned by the grouping keys before aggregation.
    """
    parents = rows if factor == 1 else rows.withColumns(parent(factor))
    return coarsen(
        repartition_if_large(parents, *CELL_KEY, *by) if by else parents,
        1,
        measures,
        by,
    )


def _explode_zooms_for_step(
    schedule: Schedule, base_factor: int, steps: Sequence[int]
) -> Column:
    """Return a ``z`` column that explodes to every zoom whose total factor is ``base_factor * _step``."""
    entries = []
    for step in steps:
        zooms = [
            str(level.zoom)
            for level in schedule
            if level.total_factor == base_factor * step
        ]
        entries.append(f"{step}, array({', '.join(zooms)})")
    return F.expr(f"explode(map({', '.join(entries)})[_step]) AS z")
