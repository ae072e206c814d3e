"""Grid specifications and the zoom schedules used to aggregate them.

Tables use the same column names throughout the library:

- *cells*: ``i`` (row, increasing northward), ``j`` (column, increasing eastward) and the measures;
- *levels*: cells plus their zoom ``z`` and ``cell_size``, with all zoom levels in one table;
- *tiles*: ``z``, ``x``, ``y`` in XYZ numbering and the encoded ``tile``.

Geometry is derived from the cell index, and only after the last shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from quadrille.functions.crs import BUILT_IN, Register, projection
from quadrille.functions.projections import Projection

MAX_ZOOM = 22

CELL_KEY = ["i", "j"]
LEVEL_CELL_KEY = ["z", "i", "j"]
TILE_KEY = ["z", "x", "y"]
# Key columns of a tile table, which uses TMS numbering (rows are counted from the south).
TILE_TABLE_KEY = ["zoom_level", "tile_column", "tile_row"]

# Corners in ring order, as (east, north) offsets in cells from the north-west corner.
CORNER_OFFSETS = {"nw": (0, 0), "sw": (0, -1), "se": (1, -1), "ne": (1, 0)}


@dataclass(frozen=True)
class GridSpec:
    """A square grid whose cell (i, j) has its north-west corner at (x0 + size*j, y0 + size*i).

    ``definition`` holds the grid's CRS definition, or None if the built-in definition for its SRID applies.
    """

    x0: float
    y0: float
    size: float
    srid: int
    definition: Projection | None = None

    def __post_init__(self) -> None:
        if not self.size > 0:
            raise ValueError(f"the cell size must be positive, not {self.size}")

    @property
    def projection(self) -> Projection:
        return self.definition or projection(self.srid)

    def defined_by(self, registry: Register) -> GridSpec:
        """Return the grid with its SRID resolved against a CRS registry. An existing definition takes precedence."""
        resolved = self.definition or projection(self.srid, registry)
        return (
            self
            if resolved == BUILT_IN.get(self.srid)
            else replace(self, definition=resolved)
        )


@dataclass(frozen=True)
class MultiGridSpec:
    """Replaces `GridSpec` for tables that hold several grids. Each row has its own ``srid``, ``x0`` and ``y0``."""

    register: Register


class Level(NamedTuple):
    """One zoom level of a schedule; ``factor`` is relative to the previous level, ``total_factor`` to the input."""

    zoom: int
    factor: int
    total_factor: int


class Schedule:
    """The zoom levels of a pyramid as (zoom, factor) pairs, finest first."""

    def __init__(self, pairs: Iterable[Sequence[int]]):
        levels: list[Level] = []
        for pair in pairs:
            if not isinstance(pair, (list, tuple)) or [
                type(value) for value in pair
            ] != [int, int]:
                raise ValueError(f"a schedule step is a pair of integers, not {pair!r}")
            zoom, factor = pair
            if not 0 <= zoom <= MAX_ZOOM:
                raise ValueError(f"zoom {zoom} is outside 0..{MAX_ZOOM}")
            if levels and zoom >= levels[-1].zoom:
                raise ValueError(
                    f"zooms must fall strictly, but {zoom} follows {levels[-1].zoom}"
                )
            if factor < 1:
                raise ValueError(
                    f"the factor at zoom {zoom} must be positive, not {factor}"
                )
            levels.append(
                Level(zoom, factor, factor * (levels[-1].total_factor if levels else 1))
            )
        if not levels:
            raise ValueError("a schedule needs at least one zoom")
        self.levels = tuple(levels)

    @classmethod
    def stepped(
        cls, start: int, steps: Iterable[tuple[int, int]], end: int
    ) -> Schedule:
        """Build a schedule from ``start`` down to ``end`` that changes resolution only at the (zoom, factor) steps."""
        factors = dict(steps)
        if out_of_range := [zoom for zoom in factors if not end <= zoom <= start]:
            raise ValueError(
                f"steps at zooms {out_of_range} are outside {end}..{start}"
            )
        return cls((zoom, factors.get(zoom, 1)) for zoom in range(start, end - 1, -1))

    @classmethod
    def halving(cls, start: int, end: int) -> Schedule:
        """Build a schedule with the input grid at ``start`` and the cell size doubling at each zoom down to ``end``."""
        return cls.stepped(start, ((zoom, 2) for zoom in range(end, start)), end)

    def resolutions(self) -> Schedule:
        """Return a schedule with only the highest zoom level of each distinct cell size."""
        return Schedule(
            level[:2]
            for level in self
            if level.factor > 1 or level.zoom == self.maxzoom
        )

    @property
    def maxzoom(self) -> int:
        return self.levels[0].zoom

    @property
    def minzoom(self) -> int:
        return self.levels[-1].zoom

    def __iter__(self) -> Iterator[Level]:
        return iter(self.levels)

    def __len__(self) -> int:
        return len(self.levels)

    def __repr__(self) -> str:
        return f"Schedule({[(level.zoom, level.factor) for level in self]})"
