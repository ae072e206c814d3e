"""Coordinate reference systems (CRS) as a lookup table, for data whose CRS varies by row.

Projections in the same *family*, such as transverse Mercator, share one formula and differ only in its constants.
A ``system`` struct holds the family ID and the constants. Joining it to the input lets a single query plan convert
all rows, and the plan size scales with the few families rather than the thousands of SRIDs a registry may contain.

The datum transformation is a separate step, with one formula for all datums and both directions, so any projection
can be combined with any datum without adding a family.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quadrille.functions.crs import Register
from quadrille.functions.datum import DatumShiftedProjection
from quadrille.functions.ellipsoid import WGS84
from quadrille.functions.formula import Formula
from quadrille.functions.projections import Geographic, Projection
from quadrille.workspace import create_local_df

CRS_SCHEMA = (
    "STRUCT<family: BIGINT, metres_per_unit: DOUBLE, inverse: ARRAY<DOUBLE>, forward: ARRAY<DOUBLE>, "
    "to_wgs84: ARRAY<DOUBLE>, from_wgs84: ARRAY<DOUBLE>>"
)

# Transforms source_lon and source_lat to lon and lat. Takes its constants from a system's to_wgs84 or from_wgs84
# field, which are null if the system has no datum shift.
DATUM_CHANGE, _ = (
    DatumShiftedProjection(Geographic(), WGS84, shift=(0, 0, 0))
    .to_wgs84()
    .generalised()
)


class ProjectionFamily(NamedTuple):
    """The formulas of a `Projection`, each parameterised by an additional ``constants`` input."""

    inverse: Formula
    forward: Formula

    @property
    def number(self) -> int:
        """The family ID: a checksum of the formulas, so it is stable across registries."""
        return zlib.crc32(repr([formula.steps for formula in self]).encode())


def _split_family_and_constants(
    system: Projection,
) -> tuple[ProjectionFamily, list[list[float] | None]]:
    """Return a system's family and its ``inverse``, ``forward``, ``to_wgs84`` and ``from_wgs84`` constants."""
    datum_constants = [None, None]
    if isinstance(system, DatumShiftedProjection):
        datum_constants = [
            transform.generalised()[1]
            for transform in (system.to_wgs84(), system.from_wgs84())
        ]
        system = system.projection
    formulas, constants = zip(
        system.inverse().generalised(), system.forward().generalised()
    )
    return ProjectionFamily(*formulas), [*constants, *datum_constants]


def get_projection_families(
    systems: Iterable[Projection],
) -> dict[int, ProjectionFamily]:
    return {
        family.number: family for family, _ in map(_split_family_and_constants, systems)
    }


def build_crs_table(spark: SparkSession, registry: Register) -> DataFrame:
    """Build a lookup table with ``srid`` and ``system`` columns from a CRS registry."""
    rows = []
    for srid, system in registry.items():
        family, constants = _split_family_and_constants(system)
        rows.append((srid, (family.number, system.metres_per_unit, *constants)))
    return create_local_df(spark, rows, f"srid INT, system {CRS_SCHEMA}")
