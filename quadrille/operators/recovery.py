"""Recover a grid from its published vector tiles and check consistency across zoom levels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.functions.crs import projection
from quadrille.grid import TILE_TABLE_KEY, LEVEL_CELL_KEY
from quadrille.operators.decoding import tile_features
from quadrille.operators.geometry import set_srid
from quadrille.operators.joins import join_aggregated
from quadrille.operators.pyramid import parent
from quadrille.workspace import materialize

# Feature IDs have the form <zoom>_<row>_<column>.
_FEATURE_ID_PATTERN = r"\A(-?[0-9]++)_(-?[0-9]++)_(-?[0-9]++)\z"


def recover_published_cells(
    tiles: DataFrame, properties: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated cells from the latest tiles, and the rejected tiles and features with a ``reason``.

    The latest tile at an address is the decodable one with the highest ``tile_id``. Each cell has ``z``, ``i`` and
    ``j`` parsed from its ID, the number of ``tiles`` that contain it, and the properties of its last feature in the
    latest of those tiles. Payloads are decoded once and never shuffled.
    """
    decoded = materialize(
        tile_features(
            tiles,
            ["tile_id"],
            "tile_data",
            F.lit("pbf"),
            {"id": "string", **properties},
        )
    )
    corrupt_tiles = decoded.dropna(subset=["error"]).withColumnRenamed(
        "error", "reason"
    )
    valid_tiles = tiles.select("tile_id", *TILE_TABLE_KEY).join(
        corrupt_tiles, "tile_id", "left_anti"
    )
    latest_tiles = valid_tiles.groupBy(*TILE_TABLE_KEY).agg(
        F.max("tile_id").alias("tile_id")
    )

    key_exprs = [
        F.regexp_extract("id", _FEATURE_ID_PATTERN, n).try_cast(
            "long" if n > 1 else "int"
        )
        for n in (1, 2, 3)
    ]
    features = join_aggregated(
        decoded, latest_tiles, ["tile_id"], "left_semi"
    ).withColumns(dict(zip(LEVEL_CELL_KEY, key_exprs)))
    has_invalid_id = reduce(or_, map(F.isnull, LEVEL_CELL_KEY))
    latest_properties = F.max_by(
        F.struct(*properties), F.struct("tile_id", "feature_no")
    ).alias("last")
    cells = (
        features.filter(~has_invalid_id)
        .groupBy(*LEVEL_CELL_KEY)
        .agg(F.count_distinct("tile_id").alias("tiles"), latest_properties)
    )
    invalid_features = features.filter(has_invalid_id).select(
        "tile_id", "feature_no", "id", F.lit("unusable_id").alias("reason")
    )
    return cells.select(
        *LEVEL_CELL_KEY, "tiles", "last.*"
    ), invalid_features.unionByName(corrupt_tiles.select(*invalid_features.columns))


def recover_native_geometry(cells: DataFrame, srid: int) -> DataFrame:
    """Replace each cell's lon/lat ``geojson`` with ``srid`` and a reprojected WKT ``geom``, rounded to whole units."""
    ring = F.get(
        F.from_json("geojson", "coordinates array<array<array<double>>>")[
            "coordinates"
        ],
        0,
    )
    bindings = [
        {
            "lon": f"get(get(_ring, {n}), 0)",
            "lat": f"get(get(_ring, {n}), 1)",
            "x": f"_x{n}",
            "y": f"_y{n}",
        }
        for n in range(4)
    ]
    corners = (
        projection(srid)
        .forward()
        .apply_fenced(cells.withColumn("_ring", ring), *bindings)
    )
    points_sql = " || ',' || ".join(
        f"floor(_x{n} + 0.5D) || ' ' || floor(_y{n} + 0.5D)" for n in (0, 1, 2, 3, 0)
    )
    geom = F.expr(f"'POLYGON((' || {points_sql} || '))' AS geom")
    return set_srid(corners, srid).select(*cells.drop("geojson").columns, "srid", geom)


def audit_levels(
    levels: DataFrame, measures: Sequence[str], tolerance: float = 0.001
) -> DataFrame:
    """Reconcile each cell of a stored factor-2 pyramid with the sums of its ``children``, except at the finest zoom.

    The ``verdict`` is 'missing' (no parent row), 'childless', 'differs' or 'ok'. Each cell is emitted under both its
    own key and its parent's key, so the comparison needs one shuffle and no join.
    """
    min_zoom, max_zoom = levels.agg(F.min("z"), F.max("z")).first()
    is_child = F.col("is_child")
    children = levels.withColumns(
        {"z": F.col("z") - 1, **parent(2), "is_child": F.lit(True)}
    )
    combined = children.unionByName(levels.withColumn("is_child", F.lit(False)))
    totals = (
        combined.filter((F.col("z") >= min_zoom) & (F.col("z") < max_zoom))
        .groupBy(*LEVEL_CELL_KEY)
        .agg(
            F.count_if(is_child).alias("children"),
            *(F.max(F.when(~is_child, F.col(name))).alias(name) for name in measures),
            *(
                F.sum(F.when(is_child, F.col(name))).alias(f"child_{name}")
                for name in measures
            ),
            F.every(is_child).alias("is_missing"),
        )
    )
    pairs = [(F.col(name), F.col(f"child_{name}")) for name in measures]
    has_mismatch = reduce(
        or_,
        (
            (actual.isNull() != expected.isNull())
            | (F.abs(actual - expected) > tolerance)
            for actual, expected in pairs
        ),
    )
    verdict = (
        F.when(F.col("is_missing"), "missing")
        .when(F.col("children") == 0, "childless")
        .when(has_mismatch, "differs")
    )
    return totals.withColumn("verdict", verdict.otherwise("ok")).drop("is_missing")
