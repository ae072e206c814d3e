"""Coordinate systems on legacy national datums, which are offset from WGS 84 by up to a few hundred metres."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quadrille.functions.ellipsoid import WGS84, Ellipsoid
from quadrille.functions.formula import Formula, double
from quadrille.functions.projections import Projection


@dataclass(frozen=True)
class DatumShiftedProjection(Projection):
    """A projection combined with the Helmert transformation from its datum to WGS 84.

    ``shift`` is in metres, ``rotation`` in arc seconds (position vector convention), ``scale`` in parts per million.
    """

    projection: Projection
    ellipsoid: Ellipsoid
    shift: tuple[float, float, float]
    rotation: tuple[float, float, float] = (0, 0, 0)
    scale: float = 0

    @property
    def metres_per_unit(self) -> float:
        return self.projection.metres_per_unit

    def _matrix(self) -> np.ndarray:
        rx, ry, rz = np.radians(self.rotation) / 3600
        scaled_rotation = (1 + self.scale * 1e-6) * np.array(
            [[1, -rz, ry], [rz, 1, -rx], [-ry, rx, 1]]
        )
        return np.vstack([np.column_stack([scaled_rotation, self.shift]), [0, 0, 0, 1]])

    def to_wgs84(self) -> Formula:
        """Return the formula from ``source_lon`` and ``source_lat`` on this datum to ``lon`` and ``lat`` on WGS 84."""
        return _build_datum_transform(self.ellipsoid, self._matrix(), WGS84)

    def from_wgs84(self) -> Formula:
        """Return the inverse of `to_wgs84`, which has the same steps and differs only in its constants."""
        return _build_datum_transform(
            WGS84, np.linalg.inv(self._matrix()), self.ellipsoid
        )

    def inverse(self) -> Formula:
        return (
            self.projection.inverse().renamed(lon="source_lon", lat="source_lat")
            + self.to_wgs84()
        )

    def forward(self) -> Formula:
        local_names = {"lon": "local_lon", "lat": "local_lat"}
        datum_transform = self.from_wgs84().renamed(
            source_lon="lon", source_lat="lat", **local_names
        )
        return datum_transform + self.projection.forward().renamed(**local_names)


def _build_datum_transform(
    source: Ellipsoid, matrix: np.ndarray, target: Ellipsoid
) -> Formula:
    """Build the formula that transforms ``source_lon`` and ``source_lat`` to ``lon`` and ``lat`` on the target datum.

    Converts to geocentric coordinates, applies ``matrix``, and converts back with Bowring's formula.
    """
    source_e2 = source.eccentricity**2
    target_e2 = target.eccentricity**2
    axis_ratio = (1 - target_e2) ** 0.5
    helmert_steps = {
        f"moved_{axis}": f"{double(a)} * $earth_x + {double(b)} * $earth_y + {double(c)} * $earth_z + {double(d)}"
        for axis, (a, b, c, d) in zip("xyz", matrix)
    }
    return Formula(
        source_sine="sin(radians($source_lat))",
        normal=f"{double(source.radius)} * pow(1D - {double(source_e2)} * $source_sine * $source_sine, -0.5D)",
        parallel="$normal * cos(radians($source_lat))",
        earth_x="$parallel * cos(radians($source_lon))",
        earth_y="$parallel * sin(radians($source_lon))",
        earth_z=f"$normal * {double(1 - source_e2)} * $source_sine",
        **helmert_steps,
        off_axis="sqrt($moved_x * $moved_x + $moved_y * $moved_y)",
        reduced=f"atan2($moved_z, {double(axis_ratio)} * $off_axis)",
        lon="degrees(atan2($moved_y, $moved_x))",
        lat=f"""degrees(atan2(
            $moved_z + {double(target_e2 * target.radius / axis_ratio)} * pow(sin($reduced), 3D),
            $off_axis - {double(target_e2 * target.radius)} * pow(cos($reduced), 3D)))""",
    )
