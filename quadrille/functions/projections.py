"""Map projections as Spark SQL formulas, based on Snyder, "Map Projections: A Working Manual" (1987).

``inverse`` converts ``x`` and ``y`` to ``lon`` and ``lat`` in degrees, and ``forward`` does the reverse.
Geographic coordinates are treated as WGS 84, from which modern datums differ by a metre or two.
`DatumShiftedProjection` applies a datum shift for older ones.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from typing import Self

from quadrille.functions.ellipsoid import (
    AUTHALIC_TO_GEODETIC,
    CONFORMAL_TO_GEODETIC,
    CONFORMAL_TO_RECTIFYING,
    GEODETIC_TO_AUTHALIC,
    GEODETIC_TO_CONFORMAL,
    GRS80,
    RECTIFYING_TO_CONFORMAL,
    WGS84,
    Ellipsoid,
    Series,
)
from quadrille.functions.formula import Formula, double


def wrap_longitude_sql(lon: str, centre: str | None = None) -> str:
    """Return SQL that wraps a longitude to within 180 degrees of ``centre`` (zero by default)."""
    offset = lon if centre is None else f"({lon} - {centre})"
    return f"({lon} - 360D * rint({offset} * {1 / 360!r}D))"


class Projection(ABC):
    """Base class for right-handed coordinate systems, whose y axis is anticlockwise from the x axis."""

    metres_per_unit = 1.0

    @property
    def world_span(self) -> tuple[float, float] | None:
        """The x of the map's western edge and the map's width, or None unless x depends only on longitude."""
        return None

    @abstractmethod
    def inverse(self) -> Formula:
        """Return the formula that converts ``x`` and ``y`` to ``lon`` and ``lat``."""

    @abstractmethod
    def forward(self) -> Formula:
        """Return the formula that converts ``lon`` and ``lat`` to ``x`` and ``y``."""


@dataclass(frozen=True)
class Geographic(Projection):
    """Unprojected longitude and latitude. Longitudes may extend beyond 180 degrees."""

    metres_per_unit = math.radians(WGS84.radius)
    world_span = (-180.0, 360.0)

    def inverse(self) -> Formula:
        return Formula(lon=wrap_longitude_sql("$x"), lat="$y")

    def forward(self) -> Formula:
        return Formula(x="$lon", y="$lat")


@dataclass(frozen=True)
class WebMercator(Projection):
    """Spherical Mercator projection used by web maps."""

    world_span = (-math.pi * WGS84.radius, math.tau * WGS84.radius)

    def inverse(self) -> Formula:
        radius = double(WGS84.radius)
        lon = f"degrees($x / {radius})"
        lat = f"degrees(atan(sinh($y / {radius})))"
        return Formula(unwrapped=lon, lon=wrap_longitude_sql("$unwrapped"), lat=lat)

    def forward(self) -> Formula:
        radius = double(WGS84.radius)
        return Formula(
            x=f"{radius} * radians($lon)", y=f"{radius} * atanh(sin(radians($lat)))"
        )


@dataclass(frozen=True, kw_only=True)
class Ellipsoidal(Projection):
    """Base class for projections that map (lon0, lat0) to (easting, northing) via an auxiliary sphere.

    In the formulas, ``theta`` is the auxiliary latitude and ``turn`` is the longitude relative to ``lon0``, both
    in radians. All lengths, including the ellipsoid's radius, use the same unit as the projected coordinates.
    """

    lon0: float
    lat0: float = 0.0
    easting: float = 0.0
    northing: float = 0.0
    ellipsoid: Ellipsoid = GRS80
    metres_per_unit: float = 1.0

    def in_units_of(self, metres: float) -> Self:
        """Return this projection in another linear unit, such as feet. Only the formula constants change."""
        if not metres > 0:
            raise ValueError(f"a unit must have a positive length, not {metres}")
        factor = self.metres_per_unit / metres
        origin = {"easting": self.easting * factor, "northing": self.northing * factor}
        return replace(
            self,
            **origin,
            ellipsoid=self.ellipsoid.scaled(factor),
            metres_per_unit=metres,
        )

    def _to_sphere(self, series: Series) -> Formula:
        return Formula(
            offset=f"$lon - {double(self.lon0)}",
            turn="radians($offset - 360D * rint($offset / 360D))",
            phi="radians($lat)",
        ) + self.ellipsoid.conversion(series, "phi", "theta")

    def _from_sphere(self, series: Series) -> Formula:
        return self.ellipsoid.conversion(series, "theta", "phi") + Formula(
            unwrapped=f"{double(self.lon0)} + degrees($turn)",
            lon=wrap_longitude_sql("$unwrapped"),
            lat="degrees($phi)",
        )


@dataclass(frozen=True, kw_only=True)
class AzimuthalEqualArea(Ellipsoidal):
    """Lambert azimuthal equal-area projection, formulated to avoid division by zero at its centre."""

    def _constants(self) -> tuple[str, str, float, float]:
        phi0 = math.radians(self.lat0)
        theta0 = self.ellipsoid.convert(GEODETIC_TO_AUTHALIC, phi0)
        radius = self.ellipsoid.authalic_radius
        x_scale = (
            radius
            if abs(self.lat0) == 90
            else self.ellipsoid.parallel_radius(phi0) / math.cos(theta0)
        )
        return (
            double(math.sin(theta0)),
            double(math.cos(theta0)),
            x_scale,
            radius * radius / x_scale,
        )

    def inverse(self) -> Formula:
        sin0, cos0, x_scale, y_scale = self._constants()
        return Formula(
            u=f"($x - {double(self.easting)}) * {double(1 / x_scale)}",
            v=f"($y - {double(self.northing)}) * {double(1 / y_scale)}",
            up="1D - 0.5D * ($u * $u + $v * $v)",
            shrink="sqrt(0.5D + 0.5D * $up)",
            north="$v * $shrink",
            sine=f"$up * {sin0} + $north * {cos0}",
            theta="atan2($sine, sqrt(abs(1D - $sine * $sine)))",
            turn=f"atan2($u * $shrink, $up * {cos0} - $north * {sin0})",
        ) + self._from_sphere(AUTHALIC_TO_GEODETIC)

    def forward(self) -> Formula:
        sin0, cos0, x_scale, y_scale = self._constants()
        return self._to_sphere(GEODETIC_TO_AUTHALIC) + Formula(
            sine="sin($theta)",
            facing="cos($theta) * cos($turn)",
            stretch=f"pow(0.5D * (1D + {sin0} * $sine + {cos0} * $facing), -0.5D)",
            x=f"{double(self.easting)} + {double(x_scale)} * $stretch * cos($theta) * sin($turn)",
            y=f"{double(self.northing)} + {double(y_scale)} * $stretch * ({cos0} * $sine - {sin0} * $facing)",
        )


@dataclass(frozen=True, kw_only=True)
class TransverseMercator(Ellipsoidal):
    """Transverse Mercator (Gauss-Krueger) projection, used by UTM and many national grids."""

    scale: float = 0.9996

    @classmethod
    def utm(cls, zone: int, south: bool = False, ellipsoid: Ellipsoid = GRS80) -> Self:
        """Create the projection for a Universal Transverse Mercator zone (1 to 60)."""
        if zone not in range(1, 61):
            raise ValueError(f"there is no UTM zone {zone}")
        return cls(
            lon0=6 * zone - 183,
            easting=500_000,
            northing=10_000_000 if south else 0,
            ellipsoid=ellipsoid,
        )

    def _constants(self) -> tuple[float, float]:
        conformal_lat = self.ellipsoid.convert(
            GEODETIC_TO_CONFORMAL, math.radians(self.lat0)
        )
        radius = self.scale * self.ellipsoid.rectifying_radius
        return radius, self.northing - radius * self.ellipsoid.convert(
            CONFORMAL_TO_RECTIFYING, conformal_lat
        )

    def _complex_series(self, series: Series) -> Formula:
        """Evaluate the latitude series at the complex angle (xi, eta), producing (along, across)."""
        terms = [
            (double(c), 2 * k)
            for k, c in enumerate(self.ellipsoid.coefficients(series), 1)
        ]
        return Formula(
            along="$xi"
            + "".join(
                f" + {c} * sin({k}D * $xi) * cosh({k}D * $eta)" for c, k in terms
            ),
            across="$eta"
            + "".join(
                f" + {c} * cos({k}D * $xi) * sinh({k}D * $eta)" for c, k in terms
            ),
        )

    def inverse(self) -> Formula:
        radius, equator_northing = self._constants()
        return (
            Formula(
                xi=f"($y - {double(equator_northing)}) * {double(1 / radius)}",
                eta=f"($x - {double(self.easting)}) * {double(1 / radius)}",
            )
            + self._complex_series(RECTIFYING_TO_CONFORMAL)
            + Formula(
                theta="asin(sin($along) / cosh($across))",
                turn="atan2(sinh($across), cos($along))",
            )
            + self._from_sphere(CONFORMAL_TO_GEODETIC)
        )

    def forward(self) -> Formula:
        radius, equator_northing = self._constants()
        return (
            self._to_sphere(GEODETIC_TO_CONFORMAL)
            + Formula(
                xi="atan2(tan($theta), cos($turn))",
                eta="atanh(cos($theta) * sin($turn))",
            )
            + self._complex_series(CONFORMAL_TO_RECTIFYING)
            + Formula(
                x=f"{double(self.easting)} + {double(radius)} * $across",
                y=f"{double(equator_northing)} + {double(radius)} * $along",
            )
        )


@dataclass(frozen=True, kw_only=True)
class _Conic(Ellipsoidal):
    """Base class for conic projections. ``n`` is the cone constant and ``rho`` is the distance from the apex."""

    def _anchors(
        self, series: Series, parallels: tuple[float, float]
    ) -> tuple[list[float], list[float]]:
        """Return the standard parallels' radii, and the sines of auxiliary latitude at the origin and each parallel."""
        latitudes = [math.radians(latitude) for latitude in (self.lat0, *parallels)]
        sines = [
            math.sin(self.ellipsoid.convert(series, latitude)) for latitude in latitudes
        ]
        return [
            self.ellipsoid.parallel_radius(latitude) for latitude in latitudes[1:]
        ], sines

    def _to_polar(self, n: float, rho0: float) -> Formula:
        sign = double(math.copysign(1, n))
        return Formula(
            u=f"$x - {double(self.easting)}",
            v=f"{double(rho0)} - {sign} * ($y - {double(self.northing)})",
            rho="sqrt($u * $u + $v * $v)",
            turn=f"atan2($u, $v) * {double(1 / abs(n))}",
        )

    def _from_polar(self, n: float, rho0: float) -> Formula:
        sign = double(math.copysign(1, n))
        return Formula(
            angle=f"$turn * {double(abs(n))}",
            x=f"{double(self.easting)} + $rho * sin($angle)",
            y=f"{double(self.northing)} + {sign} * ({double(rho0)} - $rho * cos($angle))",
        )


class _ConformalConicBase(_Conic):
    @abstractmethod
    def _constants(self) -> tuple[float, float, float]:
        """Return the cone constant (negative in the southern hemisphere), rho at the equator and rho at the origin."""

    def inverse(self) -> Formula:
        n, rho_equator, rho0 = self._constants()
        colatitude = (
            f"2D * atan(pow($rho * {double(1 / rho_equator)}, {double(1 / abs(n))}))"
        )
        latitude = Formula(
            theta=f"{double(math.copysign(1, n))} * (0.5D * pi() - {colatitude})"
        )
        return (
            self._to_polar(n, rho0)
            + latitude
            + self._from_sphere(CONFORMAL_TO_GEODETIC)
        )

    def forward(self) -> Formula:
        n, rho_equator, rho0 = self._constants()
        distance = Formula(
            rho=f"{double(rho_equator)} * exp({double(-n)} * atanh(sin($theta)))"
        )
        return (
            self._to_sphere(GEODETIC_TO_CONFORMAL)
            + distance
            + self._from_polar(n, rho0)
        )


@dataclass(frozen=True, kw_only=True)
class ConformalConic(_ConformalConicBase):
    """Lambert conformal conic projection with two standard parallels, which may be equal."""

    parallels: tuple[float, float]

    def _constants(self) -> tuple[float, float, float]:
        (r1, r2), (sin0, *sines) = self._anchors(GEODETIC_TO_CONFORMAL, self.parallels)
        psi1, psi2 = map(math.atanh, sines)
        n = (
            math.log(r1 / r2) / (psi2 - psi1)
            if psi1 != psi2
            else math.sin(math.radians(self.parallels[0]))
        )
        rho_equator = r1 * math.exp(n * psi1) / abs(n)
        origin_at_apex = sin0 == math.copysign(1, n)
        return (
            n,
            rho_equator,
            0.0 if origin_at_apex else rho_equator * math.exp(-n * math.atanh(sin0)),
        )


@dataclass(frozen=True, kw_only=True)
class PolarStereographic(_ConformalConicBase):
    """Polar stereographic projection centred on the pole ``lat0``, used by sea-ice grids.

    This is the planar limit of the conformal conic. The scale factor is ``scale`` at latitude ``true_at``.
    """

    lat0: float = 90.0
    true_at: float = 90.0
    scale: float = 1.0

    def _constants(self) -> tuple[float, float, float]:
        e = self.ellipsoid.eccentricity
        phi = math.radians(abs(self.true_at))
        if abs(self.true_at) == 90:
            rho_equator = (
                2
                * self.ellipsoid.radius
                / math.sqrt((1 + e) ** (1 + e) * (1 - e) ** (1 - e))
            )
        else:
            conformal_lat = self.ellipsoid.convert(GEODETIC_TO_CONFORMAL, phi)
            rho_equator = self.ellipsoid.parallel_radius(phi) * math.tan(
                math.pi / 4 + conformal_lat / 2
            )
        return math.copysign(1, self.lat0), self.scale * rho_equator, 0.0


@dataclass(frozen=True, kw_only=True)
class EqualAreaConic(_Conic):
    """Albers equal-area conic projection, in which rho squared is linear in the sine of the authalic latitude."""

    parallels: tuple[float, float]

    def _constants(self) -> tuple[float, float, float, float]:
        (r1, r2), (sin0, sin1, sin2) = self._anchors(
            GEODETIC_TO_AUTHALIC, self.parallels
        )
        area_factor = 2 * self.ellipsoid.authalic_radius**2
        n_tangent = math.sin(math.radians(self.parallels[0]))
        n = (
            (r1 * r1 - r2 * r2) / (area_factor * (sin2 - sin1))
            if sin1 != sin2
            else n_tangent
        )
        slope = area_factor / n
        intercept = (r1 / n) ** 2 + slope * sin1
        return n, intercept, slope, math.sqrt(intercept - slope * sin0)

    def inverse(self) -> Formula:
        n, intercept, slope, rho0 = self._constants()
        latitude = Formula(
            theta=f"asin(({double(intercept)} - $rho * $rho) * {double(1 / slope)})"
        )
        return (
            self._to_polar(n, rho0) + latitude + self._from_sphere(AUTHALIC_TO_GEODETIC)
        )

    def forward(self) -> Formula:
        n, intercept, slope, rho0 = self._constants()
        distance = Formula(
            rho=f"sqrt({double(intercept)} - {double(slope)} * sin($theta))"
        )
        return (
            self._to_sphere(GEODETIC_TO_AUTHALIC) + distance + self._from_polar(n, rho0)
        )


@dataclass(frozen=True, kw_only=True)
class CylindricalEqualArea(Ellipsoidal):
    """Lambert cylindrical equal-area projection, true to scale along ``lat0`` with northings from the equator."""

    def _constants(self) -> tuple[float, float]:
        x_scale = self.ellipsoid.parallel_radius(math.radians(self.lat0))
        return x_scale, self.ellipsoid.authalic_radius**2 / x_scale

    @property
    def world_span(self) -> tuple[float, float]:
        width = math.tau * self._constants()[0]
        return self.easting - width / 2, width

    def inverse(self) -> Formula:
        x_scale, y_scale = self._constants()
        return Formula(
            turn=f"($x - {double(self.easting)}) * {double(1 / x_scale)}",
            theta=f"asin(($y - {double(self.northing)}) * {double(1 / y_scale)})",
        ) + self._from_sphere(AUTHALIC_TO_GEODETIC)

    def forward(self) -> Formula:
        x_scale, y_scale = self._constants()
        return self._to_sphere(GEODETIC_TO_AUTHALIC) + Formula(
            x=f"{double(self.easting)} + {double(x_scale)} * $turn",
            y=f"{double(self.northing)} + {double(y_scale)} * sin($theta)",
        )


@dataclass(frozen=True, kw_only=True)
class Mercator(Ellipsoidal):
    """Ellipsoidal Mercator projection, with scale factor ``scale`` at the equator and northings from the equator."""

    scale: float = 1.0

    @property
    def world_span(self) -> tuple[float, float]:
        width = math.tau * self.scale * self.ellipsoid.radius
        return self.easting - width / 2, width

    def inverse(self) -> Formula:
        inv_radius = double(1 / (self.scale * self.ellipsoid.radius))
        return Formula(
            turn=f"($x - {double(self.easting)}) * {inv_radius}",
            theta=f"atan(sinh(($y - {double(self.northing)}) * {inv_radius}))",
        ) + self._from_sphere(CONFORMAL_TO_GEODETIC)

    def forward(self) -> Formula:
        radius = double(self.scale * self.ellipsoid.radius)
        return self._to_sphere(GEODETIC_TO_CONFORMAL) + Formula(
            x=f"{double(self.easting)} + {radius} * $turn",
            y=f"{double(self.northing)} + {radius} * atanh(sin($theta))",
        )


@dataclass(frozen=True)
class WorldMollweide(Projection):
    """Spherical Mollweide equal-area projection, used by global population grids."""

    _HEIGHT = double(math.sqrt(2) * WGS84.radius)

    def inverse(self) -> Formula:
        return Formula(
            angle=f"asin($y / {self._HEIGHT})",
            lon=f"90D * $x / ({self._HEIGHT} * cos($angle))",
            lat="degrees(asin((2D * $angle + sin(2D * $angle)) / pi()))",
        )

    def forward(self) -> Formula:
        """Project by solving t - sin t = pi (1 - sin |lat|) with Newton's method, seeded from the first series term."""
        steps = {
            f"t{k + 1}": f"$t{k} - ($t{k} - sin($t{k}) - $cap) / (1D - cos($t{k}) + 1E-30D)"
            for k in range(4)
        }
        return Formula(
            cap="pi() * (1D - abs(sin(radians($lat))))",
            t0="cbrt(6D * $cap)",
            **steps,
            x=f"{self._HEIGHT} * $lon / 90D * sin(0.5D * $t4)",
            y=f"{self._HEIGHT} * sign($lat) * cos(0.5D * $t4)",
        )
