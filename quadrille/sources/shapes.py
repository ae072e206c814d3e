"""Parse WKT polygons from a ``geom`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.functions.formula import add_codegen_barrier
from quadrille.functions.rings import bounds
from quadrille.functions.wkt import (
    MULTIPOLYGON,
    ONE_RING_POLYGON,
    POLYGON,
    build_ring_parser,
)
from quadrille.operators.geometry import set_srid

UNREADABLE = "unreadable"


def parse_polygons(shapes: DataFrame, srid: int) -> DataFrame:
    """Parse ``geom`` and add ``kind``, ``srid``, ``rings`` and the bounds ``xmin``, ``ymin``, ``xmax`` and ``ymax``.

    ``kind`` is 'polygon' or 'multipolygon' for well-formed, non-empty WKT. Any other value is marked 'unreadable' and
    has null rings and bounds.
    """
    parsed = build_ring_parser(f"{POLYGON}|{MULTIPOLYGON}").apply(
        shapes, {"text": "geom", "rings": "rings"}
    )
    kind = (
        F.when(F.col("rings").isNull(), UNREADABLE)
        .when(F.col("geom").rlike(r"\A\s*+[Pp]"), "polygon")
        .otherwise("multipolygon")
    )
    return set_srid(
        add_codegen_barrier(
            parsed.withColumns({"kind": kind, **bounds(F.flatten("rings"))})
        ),
        srid,
    )


def filter_single_ring_polygons(shapes: DataFrame) -> DataFrame:
    """Keep well-formed polygons without holes, replacing ``geom`` with the parsed ``ring``."""
    parsed = add_codegen_barrier(
        build_ring_parser(ONE_RING_POLYGON).apply(
            shapes, {"text": "geom", "rings": "rings"}
        )
    )
    return parsed.filter("rings IS NOT NULL").selectExpr(
        "* EXCEPT (geom, rings)", "rings[0] AS ring"
    )
