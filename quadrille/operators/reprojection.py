"""Reproject rows with mixed coordinate systems in one pass by joining CRS parameters on ``srid``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.functions.crs import Register
from quadrille.functions.datum import DatumShiftedProjection
from quadrille.functions.families import (
    DATUM_CHANGE,
    get_projection_families,
    build_crs_table,
)
from quadrille.functions.formula import Formula

_PLANE = ("x", "y")
_DEGREES = ("lon", "lat")
_UNSHIFTED = ("source_lon", "source_lat")

# Each CRS takes about a kilobyte, so registries up to this size are small enough to broadcast.
_MAX_BROADCAST_SYSTEMS = 20_000


class _TransformStep(NamedTuple):
    """A coordinate transform formula, with SQL for its ``constants`` and its row predicate (``applies``)."""

    formula: Formula
    inputs: tuple[str, str]
    results: tuple[str, str]
    constants: str
    applies: str


def to_wgs84_by_srid(
    df: DataFrame, registry: Register, *points: Mapping[str, str]
) -> DataFrame:
    """Add WGS 84 coordinates for the given points, or nulls if the row's ``srid`` is not in the registry.

    Each point maps ``x`` and ``y`` to SQL expressions, and ``lon`` and ``lat`` to output column names.
    """
    steps = [
        *_build_projection_steps(registry, "inverse", _PLANE, _DEGREES),
        *_build_datum_shift_steps(registry, "to_wgs84"),
    ]
    return _apply_transform_steps(
        df, registry, steps, [{p["lon"]: p["x"], p["lat"]: p["y"]} for p in points]
    )


def from_wgs84_by_srid(
    df: DataFrame, registry: Register, *points: Mapping[str, str]
) -> DataFrame:
    """Invert `to_wgs84_by_srid`: ``lon`` and ``lat`` are SQL expressions, and ``x`` and ``y`` name the output columns."""
    steps = [
        *_build_datum_shift_steps(registry, "from_wgs84"),
        *_build_projection_steps(registry, "forward", _DEGREES, _PLANE),
    ]
    return _apply_transform_steps(
        df, registry, steps, [{p["x"]: p["lon"], p["y"]: p["lat"]} for p in points]
    )


def _build_projection_steps(
    registry: Register,
    direction: str,
    inputs: tuple[str, str],
    results: tuple[str, str],
) -> list[_TransformStep]:
    return [
        _TransformStep(
            getattr(family, direction),
            inputs,
            results,
            f"_{direction}",
            f"_family = {family_id}L",
        )
        for family_id, family in get_projection_families(registry.values()).items()
    ]


def _build_datum_shift_steps(
    registry: Register, direction: str
) -> list[_TransformStep]:
    if not any(isinstance(crs, DatumShiftedProjection) for crs in registry.values()):
        return []
    return [
        _TransformStep(
            DATUM_CHANGE,
            _UNSHIFTED,
            _DEGREES,
            f"_{direction}",
            f"_{direction} IS NOT NULL",
        )
    ]


def _apply_transform_steps(
    df: DataFrame,
    registry: Register,
    steps: Sequence[_TransformStep],
    points: list[dict[str, str]],
) -> DataFrame:
    """Apply the steps to each point. A point maps its two output columns to their input SQL expressions.

    Each step's formula is compiled once. Rows that do not match its predicate are passed as nulls, so it skips them.
    """
    crs_table = build_crs_table(df.sparkSession, registry).select("srid", "system.*")
    crs_params = crs_table.toDF(*(f"_{name}" for name in crs_table.columns))
    crs_params = (
        F.broadcast(crs_params)
        if len(registry) <= _MAX_BROADCAST_SYSTEMS
        else crs_params
    )
    initial_coords = {
        name: F.expr(f"if(_srid IS NULL, NULL, double({sql}))")
        for point in points
        for name, sql in point.items()
    }
    transformed = df.join(crs_params, F.expr("srid = _srid"), "left").withColumns(
        initial_coords
    )
    for step in steps:
        bindings = [
            {
                variable: f"if({step.applies}, {name}, NULL)"
                for variable, name in zip(step.inputs, point)
            }
            | {variable: f"_own_{name}" for variable, name in zip(step.results, point)}
            | {"constants": step.constants}
            for point in points
        ]
        updated_coords = {
            name: F.expr(f"if({step.applies}, _own_{name}, {name})")
            for name in initial_coords
        }
        transformed = step.formula.apply_fenced(transformed, *bindings).withColumns(
            updated_coords
        )
        transformed = transformed.drop(*(f"_own_{name}" for name in initial_coords))
    return transformed.drop(*crs_params.columns)
