"""Read coordinate reference system (CRS) tables in the format used by spatial databases."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame

from quadrille.functions.crs import Register, parse_projection

log = logging.getLogger(__name__)

# About ten times the total number of published coordinate systems.
MAX_SYSTEMS = 100_000


def read_register(
    df: DataFrame, definition_col: str = "definition", skip_unusable: bool = False
) -> Register:
    """Load a CRS registry from a table with ``srid`` and a definition (a JSON object or a ``+proj=...`` string).

    An invalid or unsupported definition raises ValueError. A full ``spatial_ref_sys`` table always contains some, so
    ``skip_unusable`` logs and skips them instead. Jobs then treat their SRIDs as unknown.
    """
    rows = df.select("srid", definition_col).take(MAX_SYSTEMS + 1)
    crs_by_srid = {}
    if len(rows) > MAX_SYSTEMS:
        raise ValueError(f"a register has at most {MAX_SYSTEMS} rows")
    for srid, raw_definition in rows:
        definition = (raw_definition or "").strip()
        try:
            crs = parse_projection(
                definition if definition.startswith("+") else json.loads(definition)
            )
        except ValueError as error:
            if not skip_unusable:
                raise ValueError(f"SRID {srid} is not usable: {error}") from None
            log.info("SRID %s is left out: %s", srid, error)
            continue
        if srid is None or crs_by_srid.setdefault(srid, crs) != crs:
            raise ValueError(f"SRID {srid} does not name one system")
    return Register(crs_by_srid)
