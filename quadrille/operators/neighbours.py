"""Iterative neighbourhood operators: gap filling and connected-component labelling.

One join per iteration would need as many shuffles as there are cells in the longest path. Instead, each task runs
many iterations on square blocks of bounded size, and Spark only exchanges data that crosses block boundaries. Cells
are neighbours if they share an edge or a corner (8-connectivity).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.grid import CELL_KEY
from quadrille.operators.joins import join_aggregated
from quadrille.operators.pyramid import BLOCK_SIDE, union_all
from quadrille.workspace import materialize, scratch_scope

_FORWARD_OFFSETS = [(0, 1), (1, -1), (1, 0), (1, 1)]
_NEIGHBOUR_OFFSETS = _FORWARD_OFFSETS + [(-di, -dj) for di, dj in _FORWARD_OFFSETS]

_BLOCK_COLUMNS = ["block_i", "block_j"]
_COMPONENT_COLUMNS = ["piece_i", "piece_j"]
_CLUSTER_COLUMNS = ["cluster_i", "cluster_j"]
_REGION_GROWTH_FACTOR = 8


def _find_neighbour_indices(
    i: np.ndarray,
    j: np.ndarray,
    row_indices: np.ndarray,
    offsets: Sequence[tuple[int, int]],
) -> np.ndarray:
    """Return each given row's neighbour index at each offset, or -1 if absent. The block must be sorted by (i, j)."""
    width = np.ptp(j) + 3
    keys = (i - i.min()) * width + j - j.min()
    neighbour_keys = keys[row_indices, None] + [di * width + dj for di, dj in offsets]
    positions = np.searchsorted(keys, neighbour_keys).clip(max=len(keys) - 1)
    return np.where(keys[positions] == neighbour_keys, positions, -1)


def _sort_block(block: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    block = block.sort_by([(name, "ascending") for name in CELL_KEY])
    return block, block["i"].to_numpy(), block["j"].to_numpy()


def _fill_layers(
    initial_values: np.ndarray, gaps: np.ndarray, neighbours: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fill up to ``depth`` layers of gaps. Return the values and the layer that filled each row (0 if none did)."""
    # Missing neighbours have index -1, which points to the appended NaN sentinel.
    values = np.append(initial_values, np.nan)
    layers = np.zeros(len(initial_values), np.int32)
    for layer in range(1, depth + 1):
        neighbour_values = values[neighbours]
        is_fillable = ~np.isnan(neighbour_values).all(axis=1)
        if not is_fillable.any():
            break
        values[gaps[is_fillable]] = np.nanmean(neighbour_values[is_fillable], axis=1)
        layers[gaps[is_fillable]] = layer
        gaps = gaps[~is_fillable]
        neighbours = neighbours[~is_fillable]
    return values, layers


def fill_gaps(
    cells: DataFrame, measure: str, side: int = BLOCK_SIDE, halo: int = 32
) -> DataFrame:
    """Fill null cells with the mean of their non-null neighbours, layer by layer, until no more can be filled.

    ``cells`` must have one row per position. ``fill_round`` is 0 for an original value, the layer number for a filled
    value and null for an unreachable cell. Each block is padded with ``halo`` surrounding cells on every side, which
    is exactly the data needed to compute that many layers.
    """
    with scratch_scope() as retain:
        return retain(_fill_gaps_iteratively(cells, measure, side, halo))


def _fill_gaps_iteratively(
    cells: DataFrame, measure: str, side: int, halo: int
) -> DataFrame:
    cells = materialize(
        cells.select(*CELL_KEY, F.col(measure).cast("double").alias("value"))
    )

    def fill_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        block, i, j = _sort_block(block)
        initial_values = block["value"].to_numpy()
        gaps = np.flatnonzero(np.isnan(initial_values))
        values, layers = _fill_layers(
            initial_values,
            gaps,
            _find_neighbour_indices(i, j, gaps, _NEIGHBOUR_OFFSETS),
            halo,
        )
        interior_gaps = gaps[
            (i[gaps] // side == key[0].as_py()) & (j[gaps] // side == key[1].as_py())
        ]
        value, layer = (
            pa.array(column[interior_gaps], mask=layers[interior_gaps] == 0)
            for column in (values, layers)
        )
        return pa.table(
            {
                "i": i[interior_gaps],
                "j": j[interior_gaps],
                "value": value,
                "layer": layer,
            }
        )

    completed_dfs = [cells.dropna(subset=["value"]).withColumn("layer", F.lit(0))]
    active_df, depth = cells, 0
    while True:
        for axis, block_col in zip(CELL_KEY, _BLOCK_COLUMNS):
            block_range = (
                F.floor((F.col(axis) + offset) / side) for offset in (-halo, halo)
            )
            active_df = active_df.withColumn(
                block_col, F.explode(F.sequence(*block_range))
            )
        blocks = active_df.groupBy(*_BLOCK_COLUMNS)
        filled_df = materialize(
            blocks.applyInArrow(fill_block, "i long, j long, value double, layer int")
        )
        renumbered_df = filled_df.withColumn("layer", F.col("layer") + depth)
        if filled_df.filter(F.col("layer") == halo).isEmpty():
            return union_all([*completed_dfs, renumbered_df]).toDF(
                *CELL_KEY, measure, "fill_round"
            )
        completed_dfs.append(renumbered_df.dropna(subset=["layer"]))
        # Remaining gaps can only be adjacent to the latest layer, so later passes need no other filled cells.
        active_df = filled_df.filter(
            F.col("layer").isNull() | (F.col("layer") == halo)
        ).drop("layer")
        depth += halo


def _find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given nodes 0..num_nodes-1 and edges from ``a`` to ``b``."""
    root = np.arange(num_nodes)
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def _label_block(block: pa.Table, offsets: Sequence[tuple[int, int]]) -> pa.Table:
    block, i, j = _sort_block(block)
    neighbours = _find_neighbour_indices(i, j, np.arange(len(i)), offsets)
    root = _find_component_roots(
        len(i), np.nonzero(neighbours >= 0)[0], neighbours[neighbours >= 0]
    )
    return pa.table(
        {
            "i": i,
            "j": j,
            "value": block["value"],
            "piece_i": i[root],
            "piece_j": j[root],
        }
    )


def _merge_region_components(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate(
        [
            np.column_stack([links[f"{end}_{axis}"].to_numpy() for axis in CELL_KEY])
            for end in "ab"
        ]
    )
    nodes, node_ids = np.unique(endpoints, axis=0, return_inverse=True)
    roots = nodes[_find_component_roots(len(nodes), *node_ids.reshape(2, -1))]
    return pa.table(
        {
            "old_i": nodes[:, 0],
            "old_j": nodes[:, 1],
            "new_i": roots[:, 0],
            "new_j": roots[:, 1],
        }
    )


def connected_areas(
    cells: DataFrame, measure: str, side: int = BLOCK_SIDE, by_corners: bool = True
) -> DataFrame:
    """Label each cell with its connected component, and add the component's cell count and sum of the measure.

    ``cells`` must have one row per position. ``cluster_i`` and ``cluster_j`` are the component's smallest cell key.
    Components are labelled within each block, then merged across block borders in progressively larger regions. A
    region receives only the links along its few internal borders, never cells, so a component may cover any fraction
    of the grid. If ``by_corners`` is false, only cells that share an edge are connected (4-connectivity).
    """
    with scratch_scope() as retain:
        return retain(
            _label_connected_components(
                cells,
                measure,
                side,
                [offset for offset in _FORWARD_OFFSETS if by_corners or 0 in offset],
            )
        )


def _label_connected_components(
    cells: DataFrame, measure: str, side: int, offsets: Sequence[tuple[int, int]]
) -> DataFrame:
    blocks = cells.select(
        *CELL_KEY,
        F.col(measure).cast("double").alias("value"),
        *(
            F.floor(F.col(axis) / side).alias(block_col)
            for axis, block_col in zip(CELL_KEY, _BLOCK_COLUMNS)
        ),
    )
    schema = "i long, j long, value double, piece_i long, piece_j long"
    labelled_df = materialize(
        blocks.groupBy(*_BLOCK_COLUMNS).applyInArrow(
            lambda block: _label_block(block, offsets), schema
        )
    )
    components = labelled_df.groupBy(*_COMPONENT_COLUMNS).agg(
        F.count("*").alias("cells"), F.sum("value").alias("total")
    )
    components = components.withColumns(
        {
            cluster_col: F.col(component_col)
            for cluster_col, component_col in zip(_CLUSTER_COLUMNS, _COMPONENT_COLUMNS)
        }
    )

    links = materialize(_find_border_links(labelled_df, side, offsets))
    region_side = side
    while True:
        region_side *= _REGION_GROWTH_FACTOR
        region_a = _region_index("a", region_side)
        region_b = _region_index("b", region_side)
        internal_links = (
            links.filter(region_a == region_b)
            .withColumn("region", region_a)
            .groupBy("region")
        )
        label_mapping = materialize(
            internal_links.applyInArrow(
                _merge_region_components,
                "old_i long, old_j long, new_i long, new_j long",
            )
        )
        components = _relabel(components, "cluster", label_mapping)
        links = links.filter(region_a != region_b)
        if links.isEmpty():
            break
        links = materialize(
            _relabel(_relabel(links, "a", label_mapping), "b", label_mapping).distinct()
        )

    totals = [
        F.sum("cells").alias("cluster_cells"),
        F.sum("total").alias(f"cluster_{measure}"),
    ]
    components = join_aggregated(
        components, components.groupBy(*_CLUSTER_COLUMNS).agg(*totals), _CLUSTER_COLUMNS
    )
    clustered_df = labelled_df.withColumnRenamed("value", measure).join(
        components, _COMPONENT_COLUMNS
    )
    return clustered_df.select(
        *CELL_KEY, measure, *_CLUSTER_COLUMNS, "cluster_cells", f"cluster_{measure}"
    )


def _find_border_links(
    labelled_df: DataFrame, side: int, offsets: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return the distinct pairs of components, ``a`` and ``b``, that are adjacent across a block border."""
    border_cells = labelled_df.filter(
        F.expr(f"pmod(i + 1, {side}) <= 1 OR pmod(j + 1, {side}) <= 1")
    )
    neighbours_sql = ", ".join(
        f"struct(i + {di} AS i, j + {dj} AS j)" for di, dj in offsets
    )
    sources = border_cells.selectExpr(
        "piece_i AS a_i", "piece_j AS a_j", f"inline(array({neighbours_sql}))"
    )
    targets = border_cells.selectExpr(*CELL_KEY, "piece_i AS b_i", "piece_j AS b_j")
    return (
        sources.join(targets, CELL_KEY)
        .filter("a_i != b_i OR a_j != b_j")
        .drop(*CELL_KEY)
        .distinct()
    )


def _region_index(prefix: str, side: int) -> Column:
    """Return a label's region index. Regions are centred on the origin so that a large enough one spans both signs."""
    return F.struct(
        *(
            F.floor(F.col(f"{prefix}_{axis}") / float(side) + 0.5).alias(axis)
            for axis in CELL_KEY
        )
    )


def _relabel(df: DataFrame, prefix: str, label_mapping: DataFrame) -> DataFrame:
    label_cols = [f"{prefix}_{axis}" for axis in CELL_KEY]
    joined_df = df.join(
        label_mapping.toDF(*label_cols, "new_i", "new_j"), label_cols, "left"
    )
    updated_labels = {
        name: F.coalesce(f"new_{axis}", name)
        for name, axis in zip(label_cols, CELL_KEY)
    }
    return joined_df.withColumns(updated_labels).select(*df.columns)
