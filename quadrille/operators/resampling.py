"""Sum-preserving redistribution of measures: area-weighted resampling and kernel smoothing."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.functions.formula import Formula, double, add_codegen_barrier
from quadrille.functions.rings import SHOELACE
from quadrille.grid import CELL_KEY, CORNER_OFFSETS, GridSpec, MultiGridSpec
from quadrille.operators.geometry import cell_corners, corner_columns
from quadrille.operators.joins import join_aggregated
from quadrille.operators.pyramid import aggregate_by_keys, sum_measures
from quadrille.operators.tiling import CLOCKWISE_EDGES

# Signed area between the edge from (u0, v0) to (u1, v1) and the u axis, clipped to the unit square. Summing over
# the edges of a clockwise ring gives the area of the ring's intersection with the square.
_AREA_UNDER_EDGE = Formula(
    ua="least(greatest($u0, 0D), 1D)",
    ub="least(greatest($u1, 0D), 1D)",
    slope="if($ua = $ub, 0D, ($v1 - $v0) / ($u1 - $u0))",
    va="$v0 + $slope * ($ua - $u0)",
    vb="$v0 + $slope * ($ub - $u0)",
    ha="least(greatest($va, 0D), 1D)",
    hb="least(greatest($vb, 0D), 1D)",
    integral="($hb - $ha) * ($ha + $hb) * 0.5D + (greatest($vb, 1D) - greatest($va, 1D))",
    under="($ub - $ua) * if($va = $vb, $ha, $integral / ($vb - $va))",
)

# Overlap fractions up to this threshold are treated as floating-point noise.
_OVERLAP_EPSILON = 1e-10


def _unwrap_outlines(outlines: DataFrame, target: GridSpec) -> DataFrame:
    """Shift corners that wrapped around a cylindrical projection to the same side as the north-west corner."""
    if target.projection.world_span is None:
        return outlines
    num_columns = double(target.projection.world_span[1] / target.size)
    unwrapped = {
        u: F.expr(f"{u} - {num_columns} * rint(({u} - nw_u) / {num_columns})")
        for u in corner_columns("u")
    }
    return outlines.withColumns(unwrapped)


def _wrapped_column_sql(target: GridSpec) -> str:
    """Return SQL for column index ``j``, wrapped around if the world's width is a whole number of columns."""
    if target.projection.world_span is None:
        return "j"
    west, width = target.projection.world_span
    min_j = math.floor((west - target.x0) / target.size + 0.5)
    num_columns = round(width / target.size)
    return (
        f"pmod(j - {min_j}L, {num_columns}L) + {min_j}L"
        if math.isclose(num_columns * target.size, width)
        else "j"
    )


def resample_by_area(
    cells: DataFrame,
    source: GridSpec | MultiGridSpec,
    target: GridSpec,
    measures: Sequence[str],
) -> DataFrame:
    """Resample measures onto a target grid in any CRS, weighting by overlap area.

    ``cells`` must have one row per position. The result has the target's ``i`` and ``j``, that cell's ``coverage`` by
    source cells, and the measures. Overlaps are generated from each cell's outline, which avoids a spatial join.

    A cell crossing the edge of a cylindrical projection is split between both sides, or extends past the edge if the
    world's width is not a whole number of target columns. Other projections must be continuous across the data.
    """
    to_target_units = target.projection.forward() + Formula(
        u=f"($x - {double(target.x0)}) / {double(target.size)}",
        v=f"($y - {double(target.y0)}) / {double(target.size)}",
    )
    bindings = [
        {name: f"{corner}_{name}" for name in ("lon", "lat", "u", "v")}
        for corner in CORNER_OFFSETS
    ]
    outlines = _unwrap_outlines(
        to_target_units.apply_fenced(cell_corners(cells, source), *bindings).drop(
            *CELL_KEY
        ),
        target,
    )

    us, vs = (", ".join(corner_columns(axis)) for axis in "uv")
    target_rows = outlines.selectExpr(
        "*", f"explode(sequence(ceil(least({vs})), ceil(greatest({vs})))) AS i"
    )
    candidates = target_rows.selectExpr(
        "*", f"explode(sequence(floor(least({us})), floor(greatest({us})))) AS j"
    )
    edge_bindings = [
        dict(
            u0=f"{a}_u - j",
            v0=f"{a}_v - (i - 1)",
            u1=f"{b}_u - j",
            v1=f"{b}_v - (i - 1)",
            under=f"{a}_under",
        )
        for a, b in CLOCKWISE_EDGES
    ]
    overlap_area = " + ".join(corner_columns("under"))
    source_area = (
        "0.5D * ((se_v - nw_v) * (sw_u - ne_u) - (se_u - nw_u) * (sw_v - ne_v))"
    )
    intersections = _AREA_UNDER_EDGE.apply(candidates, *edge_bindings).selectExpr(
        *CELL_KEY,
        *measures,
        f"{overlap_area} AS coverage",
        f"({overlap_area}) / ({source_area}) AS _share",
    )
    overlaps = (
        add_codegen_barrier(intersections)
        .filter(f"_share > {_OVERLAP_EPSILON}")
        .withColumn("j", F.expr(_wrapped_column_sql(target)))
    )
    weighted = overlaps.selectExpr(
        *CELL_KEY, "coverage", *(f"`{name}` * _share AS `{name}`" for name in measures)
    )
    return aggregate_by_keys(weighted, CELL_KEY, sum_measures("coverage", *measures))


def compute_shape_overlaps(
    shapes: DataFrame, spec: GridSpec, keys: Sequence[str], least_area: float
) -> DataFrame:
    """Compute the intersection area, ``cover``, of each shape and cell that overlap by at least ``least_area``.

    ``shapes`` is the output of `parse_polygons`, and ``keys`` identify a shape. Each edge is split only at the cells
    it crosses and contributes its signed width to all cells south of them. A running sum down each column then fills
    the interior, so the cost scales with a shape's outline plus its cell count rather than with their product.
    """
    is_outer = r"transform(regexp_extract_all(geom, r'([(,])\s*+\([^()]++\)'), _before -> _before = '(')"
    rings = shapes.selectExpr(
        *keys, f"inline(arrays_zip(rings, {is_outer})) AS (ring, is_outer)"
    )
    edges = SHOELACE.apply(
        rings, {"ring": "ring", "signed_area": "signed_area"}
    ).selectExpr(
        *keys,
        "if(is_outer, -1D, 1D) * sign(signed_area) AS weight",
        "inline(arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1))) AS (a, b)",
    )
    grid_coords = [
        f"({point}.{axis} - {double(origin)}) / {double(spec.size)} AS {name}{index}"
        for index, point in enumerate("ab")
        for axis, origin, name in (("x", spec.x0, "u"), ("y", spec.y0, "v"))
    ]
    clipped_v_template = (
        "v0 + (v1 - v0) / (u1 - u0) * (least(greatest({}, j), j + 1) - u0)"
    )
    v_bounds = ", ".join(map(clipped_v_template.format, ("u0", "u1")))
    crossed_cells = (
        edges.selectExpr(*keys, "weight", *grid_coords)
        .filter("u0 != u1")
        .selectExpr(
            "*",
            "explode(sequence(floor(least(u0, u1)), ceil(greatest(u0, u1)) - 1)) AS j",
        )
        .selectExpr(
            "*",
            f"posexplode(sequence(ceil(least({v_bounds})), ceil(greatest({v_bounds})))) AS (step, i)",
        )
    )
    bindings = dict(
        u0="u0 - j",
        v0="v0 - (i - 1)",
        u1="u1 - j",
        v1="v1 - (i - 1)",
        ua="ua",
        ub="ub",
        under="under",
    )
    contributions = _AREA_UNDER_EDGE.apply(crossed_cells, bindings).selectExpr(
        *keys,
        *CELL_KEY,
        "weight * under AS own",
        "if(step = 0, weight * (ub - ua), 0D) AS passed_on",
    )
    window_sql = f"OVER (PARTITION BY {', '.join(keys)}, j ORDER BY i DESC)"
    cell_area = double(spec.size**2)
    running_totals = aggregate_by_keys(
        contributions, [*keys, *CELL_KEY], sum_measures("own", "passed_on")
    ).selectExpr(
        "*",
        f"sum(passed_on) {window_sql} AS south",
        f"coalesce(lead(i) {window_sql} + 1, i) AS last_i",
    )
    fill_rows_sql = f"explode(sequence(i, if(south * {cell_area} >= {double(least_area)}, last_i, i))) AS row"
    overlaps = running_totals.selectExpr("*", fill_rows_sql).selectExpr(
        *keys,
        "row AS i",
        "j",
        f"(south + if(row = i, own - passed_on, 0D)) * {cell_area} AS cover",
    )
    return overlaps.filter(F.col("cover") >= least_area)


def apportion_by_overlap(
    overlaps: DataFrame, amounts: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Return each cell's ``shapes`` count, ``covered_area`` and apportioned measures.

    ``overlaps`` is the stored output of `compute_shape_overlaps`. Amounts are summed per key, then allocated in
    proportion to overlap area across all shapes with that key.
    """
    combined = overlaps.select(key, "cover").unionByName(
        amounts.select(key, *measures), allowMissingColumns=True
    )
    densities = combined.groupBy(key).agg(
        *(F.try_divide(F.sum(name), F.sum("cover")).alias(name) for name in measures)
    )
    weighted_sums = [
        F.sum(F.col("cover") * F.col(name)).alias(name) for name in measures
    ]
    joined = join_aggregated(overlaps, densities, [key], "left")
    return joined.groupBy(*CELL_KEY).agg(
        F.count("*").alias("shapes"),
        F.sum("cover").alias("covered_area"),
        *weighted_sums,
    )


def smooth(cells: DataFrame, measures: Sequence[str], radius: int) -> DataFrame:
    """Smooth measures with a binomial (approximately Gaussian) kernel extending ``radius`` cells in each direction.

    Rows are added for empty cells within the radius. The kernel is separable and applied one axis at a time, so the
    cost is linear in the radius rather than quadratic.
    """
    weights = {
        offset: math.comb(2 * radius, radius + offset) / 4**radius
        for offset in range(-radius, radius + 1)
    }
    for axis, other_axis in (CELL_KEY, CELL_KEY[::-1]):
        kernel = ", ".join(
            f"struct({axis} + {offset}, {double(weight)})"
            for offset, weight in weights.items()
        )
        neighbours = cells.selectExpr(
            other_axis, *measures, f"inline(array({kernel})) AS ({axis}, _weight)"
        )
        weighted = neighbours.selectExpr(
            *CELL_KEY, *(f"`{name}` * _weight AS `{name}`" for name in measures)
        )
        cells = aggregate_by_keys(weighted, CELL_KEY, sum_measures(*measures))
    return cells
