"""Reference ellipsoids and series expansions for converting between auxiliary latitudes.

The series are from Karney, "On auxiliary latitudes" (2023), truncated at the fourth power of the third
flattening n, which gives an error of about a micrometre.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from quadrille.functions.formula import Formula, double

Series = tuple[tuple[float, ...], ...]

# Row k holds the factors of n^k .. n^4 in the coefficient of sin(2k * latitude).
GEODETIC_TO_AUTHALIC: Series = (
    (-4 / 3, -4 / 45, 88 / 315, 538 / 4725),
    (34 / 45, 8 / 105, -2482 / 14175),
    (-1532 / 2835, -898 / 14175),
    (6007 / 14175,),
)
AUTHALIC_TO_GEODETIC: Series = (
    (4 / 3, 4 / 45, -16 / 35, -2582 / 14175),
    (46 / 45, 152 / 945, -11966 / 14175),
    (3044 / 2835, 3802 / 14175),
    (6059 / 4725,),
)
GEODETIC_TO_CONFORMAL: Series = (
    (-2, 2 / 3, 4 / 3, -82 / 45),
    (5 / 3, -16 / 15, -13 / 9),
    (-26 / 15, 34 / 21),
    (1237 / 630,),
)
CONFORMAL_TO_GEODETIC: Series = (
    (2, -2 / 3, -2, 116 / 45),
    (7 / 3, -8 / 5, -227 / 45),
    (56 / 15, -136 / 35),
    (4279 / 630,),
)
CONFORMAL_TO_RECTIFYING: Series = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180),
    (13 / 48, -3 / 5, 557 / 1440),
    (61 / 240, -103 / 140),
    (49561 / 161280,),
)
RECTIFYING_TO_CONFORMAL: Series = (
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360),
    (-1 / 48, -1 / 15, 437 / 1440),
    (-17 / 480, 37 / 840),
    (-4397 / 161280,),
)


@dataclass(frozen=True)
class Ellipsoid:
    """An ellipsoid of revolution, or a sphere if ``inverse_flattening`` is infinite. Latitudes are in radians."""

    radius: float
    inverse_flattening: float

    @property
    def third_flattening(self) -> float:
        return 1 / (2 * self.inverse_flattening - 1)

    @property
    def eccentricity(self) -> float:
        return (
            math.sqrt(2 * self.inverse_flattening - 1) / self.inverse_flattening
            if self.third_flattening
            else 0.0
        )

    @property
    def authalic_radius(self) -> float:
        """The radius of the sphere with the same surface area."""
        e = self.eccentricity
        return (
            self.radius * math.sqrt((1 + (1 - e * e) * math.atanh(e) / e) / 2)
            if e
            else self.radius
        )

    @property
    def rectifying_radius(self) -> float:
        """The radius of the sphere with the same meridian length."""
        n = self.third_flattening
        return self.radius / (1 + n) * (1 + n**2 / 4 + n**4 / 64)

    def scaled(self, factor: float) -> Ellipsoid:
        return Ellipsoid(self.radius * factor, self.inverse_flattening)

    def parallel_radius(self, latitude: float) -> float:
        """Return the distance from the polar axis to the surface at ``latitude``."""
        return (
            self.radius
            * math.cos(latitude)
            / math.sqrt(1 - (self.eccentricity * math.sin(latitude)) ** 2)
        )

    def coefficients(self, series: Series) -> list[float]:
        """Compute the coefficients of ``series`` for this ellipsoid."""
        n = self.third_flattening
        return [
            sum(c * n**power for power, c in enumerate(row, k))
            for k, row in enumerate(series, 1)
        ]

    def convert(self, series: Series, latitude: float) -> float:
        """Convert a single latitude using ``series``. Used to precompute projection constants."""
        terms = enumerate(self.coefficients(series), 1)
        return latitude + sum(c * math.sin(2 * k * latitude) for k, c in terms)

    def conversion(self, series: Series, source: str, target: str) -> Formula:
        """Build the formula from latitude ``source`` to ``target``, evaluating the four sine terms as one cubic."""
        c1, c2, c3, c4 = self.coefficients(series)
        p0, p1, p2, p3 = map(double, (c1 - c3, 2 * c2 - 4 * c4, 4 * c3, 8 * c4))
        cos_step = f"{source}_cos2"
        cubic = (
            f"{p0} + ${cos_step} * ({p1} + ${cos_step} * ({p2} + ${cos_step} * {p3}))"
        )
        return Formula(
            **{
                cos_step: f"cos(2D * ${source})",
                target: f"${source} + sin(2D * ${source}) * ({cubic})",
            }
        )


WGS84 = Ellipsoid(6378137.0, 298.257223563)
GRS80 = Ellipsoid(6378137.0, 298.257222101)
AIRY_1830 = Ellipsoid(6377563.396, 299.3249646)
BESSEL_1841 = Ellipsoid(6377397.155, 299.1528128)
