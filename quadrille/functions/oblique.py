"""Oblique conformal projections centred on one country, as used by the Dutch, Romanian, Swiss and Malaysian grids.

Both projections map the ellipsoid onto the Gauss conformal sphere, which fits it best at the projection centre. Each
point is then a unit vector in that centre's east-north-up frame: ``local_east``, ``local_north`` and ``local_up``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from quadrille.functions.ellipsoid import CONFORMAL_TO_GEODETIC, GEODETIC_TO_CONFORMAL
from quadrille.functions.formula import Formula, double
from quadrille.functions.projections import Ellipsoidal


class _ConformalSphere(NamedTuple):
    """Parameters of the Gauss conformal sphere.

    Longitudes and isometric latitudes are multiplied by ``power``, and ``shift`` is added to the latter.
    """

    radius: float
    centre_latitude: float
    power: float
    shift: float


@dataclass(frozen=True, kw_only=True)
class _ObliqueProjection(Ellipsoidal):
    scale: float = 1.0

    def _sphere(self) -> _ConformalSphere:
        phi0 = math.radians(self.lat0)
        e2 = self.ellipsoid.eccentricity**2
        radius = (
            self.ellipsoid.radius * math.sqrt(1 - e2) / (1 - e2 * math.sin(phi0) ** 2)
        )
        power = math.sqrt(1 + e2 * math.cos(phi0) ** 4 / (1 - e2))
        centre_lat = math.asin(math.sin(phi0) / power)
        conformal_lat = self.ellipsoid.convert(GEODETIC_TO_CONFORMAL, phi0)
        shift = math.asinh(math.tan(centre_lat)) - power * math.asinh(
            math.tan(conformal_lat)
        )
        return _ConformalSphere(self.scale * radius, centre_lat, power, shift)

    def _to_vector(self) -> Formula:
        _, centre_lat, power, shift = self._sphere()
        sin0 = double(math.sin(centre_lat))
        cos0 = double(math.cos(centre_lat))
        return self._to_sphere(GEODETIC_TO_CONFORMAL) + Formula(
            isometric=f"{double(power)} * atanh(sin($theta)) + {double(shift)}",
            sphere_turn=f"{double(power)} * $turn",
            axial="tanh($isometric)",
            facing="cos($sphere_turn) / cosh($isometric)",
            local_east="sin($sphere_turn) / cosh($isometric)",
            local_north=f"{cos0} * $axial - {sin0} * $facing",
            local_up=f"{sin0} * $axial + {cos0} * $facing",
        )

    def _from_vector(self) -> Formula:
        _, centre_lat, power, shift = self._sphere()
        sin0 = double(math.sin(centre_lat))
        cos0 = double(math.cos(centre_lat))
        return Formula(
            isometric=f"atanh({sin0} * $local_up + {cos0} * $local_north)",
            theta=f"atan(sinh(($isometric - {double(shift)}) * {double(1 / power)}))",
            turn=f"atan2($local_east, {cos0} * $local_up - {sin0} * $local_north) * {double(1 / power)}",
        ) + self._from_sphere(CONFORMAL_TO_GEODETIC)


@dataclass(frozen=True, kw_only=True)
class ObliqueStereographic(_ObliqueProjection):
    """The double stereographic projection, whose scale factor increases equally in all directions from the centre."""

    def inverse(self) -> Formula:
        inverse_diameter = double(0.5 / self._sphere().radius)
        return (
            Formula(
                u=f"($x - {double(self.easting)}) * {inverse_diameter}",
                v=f"($y - {double(self.northing)}) * {inverse_diameter}",
                shrink="2D / (1D + $u * $u + $v * $v)",
                local_east="$u * $shrink",
                local_north="$v * $shrink",
                local_up="$shrink - 1D",
            )
            + self._from_vector()
        )

    def forward(self) -> Formula:
        return self._to_vector() + Formula(
            stretch=f"try_divide({double(2 * self._sphere().radius)}, 1D + $local_up)",
            x=f"{double(self.easting)} + $stretch * $local_east",
            y=f"{double(self.northing)} + $stretch * $local_north",
        )


@dataclass(frozen=True, kw_only=True)
class ObliqueMercator(_ObliqueProjection):
    """The Hotine oblique Mercator projection, with constant scale along a line through the centre at ``azimuth``.

    ``azimuth`` is measured from north, and ``skew`` is the line's grid bearing. The defaults give the Swiss variant.
    If ``from_equator`` is set, ``easting`` and ``northing`` refer to the point where the line crosses the sphere's
    equator rather than to the projection centre.
    """

    azimuth: float = 90.0
    skew: float = 90.0
    from_equator: bool = False

    def _constants(self) -> tuple[float, str, str]:
        (radius, centre_lat, _, _), azimuth, skew = (
            self._sphere(),
            math.radians(self.azimuth),
            math.radians(self.skew),
        )
        offset = (
            radius * math.atan(math.tan(centre_lat) / math.cos(azimuth))
            if self.from_equator
            else 0
        )
        return (
            radius,
            double(self.easting + offset * math.sin(skew)),
            double(self.northing + offset * math.cos(skew)),
        )

    def inverse(self) -> Formula:
        radius, centre_x, centre_y = self._constants()
        return (
            Formula(
                u=f"($x - {centre_x}) * {double(1 / radius)}",
                v=f"($y - {centre_y}) * {double(1 / radius)}",
            )
            + _rotate_axes(self.skew, ("u", "v"), ("across", "along"))
            + Formula(aside="tanh($across)", ahead="sin($along) / cosh($across)")
            + Formula(local_up="cos($along) / cosh($across)")
            + _rotate_axes(
                -self.azimuth, ("aside", "ahead"), ("local_east", "local_north")
            )
            + self._from_vector()
        )

    def forward(self) -> Formula:
        radius, centre_x, centre_y = self._constants()
        return (
            self._to_vector()
            + _rotate_axes(
                self.azimuth, ("local_east", "local_north"), ("aside", "ahead")
            )
            + Formula(across="atanh($aside)", along="atan2($ahead, $local_up)")
            + _rotate_axes(-self.skew, ("across", "along"), ("map_east", "map_north"))
            + Formula(
                x=f"{centre_x} + {double(radius)} * $map_east",
                y=f"{centre_y} + {double(radius)} * $map_north",
            )
        )


def _rotate_axes(
    degrees: float, source: tuple[str, str], target: tuple[str, str]
) -> Formula:
    """Build the formula that expresses the ``source`` vector as ``target`` in axes rotated clockwise by ``degrees``."""
    sine, cosine = (
        double(function(math.radians(degrees))) for function in (math.sin, math.cos)
    )
    source_x, source_y = source
    components = (
        f"{cosine} * ${source_x} - {sine} * ${source_y}",
        f"{sine} * ${source_x} + {cosine} * ${source_y}",
    )
    return Formula(**dict(zip(target, components)))
