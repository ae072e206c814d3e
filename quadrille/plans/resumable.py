"""Resumable tile tree export."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.files import Folder, qualify_path
from quadrille.functions.crs import BUILT_IN, Register
from quadrille.grid import GridSpec
from quadrille.plans.encoding import encode_assigned_cells
from quadrille.plans.export import Pyramid, load_validated_grid, require_writable_output
from quadrille.sinks.metadata import TREE_METADATA, write_tree_metadata
from quadrille.sinks.stored_table import StoredTable
from quadrille.sinks.tile_tree import write_tile_tree
from quadrille.tileset import Tileset
from quadrille.workspace import run_concurrently, scratch_scope

_PLAN_PATH = "progress/plan.json"


@scratch_scope()
def export_in_slices(
    rows: DataFrame,
    tileset: Tileset,
    output: str,
    slices: int = 16,
    stop_after: int | None = None,
    assumed: GridSpec | None = None,
    register: Register = BUILT_IN,
) -> bool:
    """Start or resume exporting a grid table to a tile tree, and return whether the export is complete.

    The first run snapshots every cell with its tile key, hash-partitioned into ``slices`` by tile column. Later runs
    read that snapshot, so they neither rebuild the pyramid nor mix input versions. Each slice is marked done once
    all its files are written, and ``metadata.json`` is written last. ``stop_after`` limits how many slices
    this run writes, for exports that have to fit a time window.
    """
    if tileset.storage != "tree":
        raise ValueError(
            "only trees are exported in slices; a tile table is committed in one step"
        )
    spark = rows.sparkSession
    tree_root = f"{output}/{tileset.directory}"
    folder = Folder(qualify_path(spark, output))
    snapshot = StoredTable(spark, f"{output}/progress/cells", {"slice": "slice"})
    if not folder.exists(_PLAN_PATH):
        require_writable_output(spark, tileset, output)
        cells, spec = load_validated_grid(
            rows, list(tileset.measures), output, assumed, tileset.tolerance, register
        )
        pyramid = Pyramid.build(cells, spec, tileset)
        sliced_cells = pyramid.placed().withColumn(
            "slice", F.pmod(F.xxhash64("z", "x"), F.lit(slices))
        )
        _, legends = run_concurrently(
            spark,
            lambda: snapshot.create(sliced_cells, replace=True, rebalance=False),
            pyramid.legends,
        )
        grid_metadata = {
            "spec": [spec.x0, spec.y0, spec.size, spec.srid],
            "system": repr(spec.projection),
        }
        plan = {
            "settings": tileset.describe(),
            **grid_metadata,
            "slices": slices,
            "legends": legends,
        }
        folder.write(_PLAN_PATH, json.dumps(plan).encode())

    plan = json.loads(folder.read(_PLAN_PATH))
    if plan["settings"] != tileset.describe():
        raise ValueError(
            f"{output} was started with other settings: {plan['settings']}"
        )
    spec = GridSpec(*plan["spec"]).defined_by(register)
    if plan["system"] != repr(spec.projection):
        raise ValueError(
            f"{output} was started with another definition of SRID {spec.srid}: {plan['system']}"
        )
    pending = [
        slice_id
        for slice_id in range(plan["slices"])
        if not folder.exists(f"progress/{slice_id}.done")
    ]
    for slice_id in pending[:stop_after]:
        assigned_cells = snapshot.read().filter(F.col("slice") == slice_id)
        write_tile_tree(
            encode_assigned_cells(assigned_cells, spec, tileset),
            tree_root,
            tileset.tile_format,
        )
        folder.write(f"progress/{slice_id}.done", b"")
    if pending[:stop_after] != pending:
        return False
    if not folder.exists(f"{tileset.directory}/{TREE_METADATA}"):
        write_tree_metadata(spark, tree_root, tileset.schedule, plan["legends"])
    return True
