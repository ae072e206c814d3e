"""Tileset configuration."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field

from quadrille.grid import Schedule
from quadrille.operators.pyramid import Measures

# Columns and feature properties generated by the library, which measure names must not shadow.
_RESERVED_COLUMN_PATTERN = re.compile(
    r"[zxyij]|lon|lat|time|cell_size|x0|y0|srid|geom|verdict|reason|id|area|area_projected|geojson|ring|is_home"
    r"|features|tile|tile_data|path|zoom_level|tile_column|tile_row|slice|commit_id|changed_at|update_id|is_deleted"
    r"|base_zoom|range_no|is_first|is_last|(block|region)_[ij]|(nw|sw|se|ne)_(lon|lat|u|v)|_.*"
)


@dataclass(frozen=True)
class Tileset:
    """Configuration for building tiles from a grid and storing them.

    - ``tile_format``: 'pbf' for binary vector tiles or 'json' for GeoJSON.
    - ``storage``: 'table' for a tile table with a metadata table, or 'tree' for files with a ``metadata.json``.
    - ``directory``: location of the tiles, relative to the output folder.
    - ``temporal_measures``: measures that vary over time and are published as vectors.
    - ``cells_without_readings``: with temporal measures, whether to render cells with no readings, using empty vectors.
    - ``gzip_level``: compression level for tile tables. Level 9 takes twice as long and saves under 1%.
    - ``tolerance``: allowed relative difference between a cell's height and width, to handle rounded coordinates.
    - ``with_srid``: whether features include their SRID, as mosaic features do.
    - ``fragment_bytes``: approximate chunk size in which a task renders a dense tile or a long time vector.
    """

    schedule: Schedule
    measures: Measures = field(default_factory=dict)
    tile_format: str = "pbf"
    storage: str = "table"
    layer: str = "grid"
    quantiles: int = 6
    version: str = "0.2"
    description: str = "Grid tiles"
    attribution: str | None = None
    directory: str = "tiles"
    temporal_measures: Measures = field(default_factory=dict)
    cells_without_readings: bool = False
    gzip_level: int = 6
    tolerance: float = 0
    with_srid: bool = False
    fragment_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if self.tile_format not in ("pbf", "json"):
            raise ValueError(
                f"the tile format is 'pbf' or 'json', not {self.tile_format!r}"
            )
        if self.storage not in ("table", "tree"):
            raise ValueError(f"the storage is 'table' or 'tree', not {self.storage!r}")
        if self.quantiles < 1:
            raise ValueError(
                f"the number of quantiles must be positive, not {self.quantiles}"
            )
        if self.fragment_bytes < 1:
            raise ValueError(
                f"the size of a fragment must be positive, not {self.fragment_bytes}"
            )
        names = [name.lower() for name in (*self.measures, *self.temporal_measures)]
        for name in names:
            if _RESERVED_COLUMN_PATTERN.fullmatch(name) or re.search(r"[.`]", name):
                raise ValueError(
                    f"{name!r} cannot be the name of a measure; rename the column"
                )
            if names.count(name) > 1:
                raise ValueError(f"the measure {name!r} is listed twice")

    @property
    def scalars(self) -> list[str]:
        """The pyramid level columns that are passed through as feature properties."""
        return [*self.measures, *["srid"] * self.with_srid]

    @property
    def vectors(self) -> list[str]:
        """The time series properties, which have one element per timestamp."""
        return ["time", *self.temporal_measures] if self.temporal_measures else []

    @property
    def fields(self) -> dict[str, str]:
        """A mapping from feature property names to their types in the tileset metadata."""
        numbers, strings = ["area"], ["id", "geojson"]
        if self.tile_format == "json":
            numbers = [] if self.vectors else ["area", "area_projected"]
            strings = []
        return dict.fromkeys([*self.scalars, *numbers], "Number") | dict.fromkeys(
            [*strings, *self.vectors], "String"
        )

    def describe(self) -> str:
        """Serialize all settings to JSON that is stable across processes. Functions are represented by name."""
        return json.dumps(
            vars(self),
            default=lambda value: getattr(value, "__qualname__", None) or repr(value),
        )
