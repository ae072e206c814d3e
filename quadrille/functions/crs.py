"""Coordinate reference systems (CRS) supported for grids, keyed by SRID.

SRID definitions are scoped to a job. A `Register` is immutable, so jobs that define the same SRID differently can run
concurrently in one session.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from quadrille.functions.datum import DatumShiftedProjection
from quadrille.functions.ellipsoid import AIRY_1830, BESSEL_1841, WGS84, Ellipsoid
from quadrille.functions.oblique import ObliqueMercator, ObliqueStereographic
from quadrille.functions.proj_text import parse_proj_text
from quadrille.functions.projections import (
    AzimuthalEqualArea,
    ConformalConic,
    CylindricalEqualArea,
    EqualAreaConic,
    Geographic,
    Mercator,
    PolarStereographic,
    Projection,
    TransverseMercator,
    WebMercator,
    WorldMollweide,
)

WGS84_SRID = 4326
WEB_MERCATOR_SRID = 3857

utm = TransverseMercator.utm

# EPSG codes and their published parameters.
_BUILTIN_PROJECTIONS: dict[int, Projection] = {
    # Geographic coordinates (WGS 84, ETRS89, NAD83, RGF93), Web Mercator and World Mercator
    **{srid: Geographic() for srid in (WGS84_SRID, 4258, 4269, 4171)},
    WEB_MERCATOR_SRID: WebMercator(),
    3395: Mercator(lon0=0, ellipsoid=WGS84),
    # UTM on WGS 84 (north, south), ETRS89, NAD83 and GDA94
    **{32600 + zone: utm(zone, False, WGS84) for zone in range(1, 61)},
    **{32700 + zone: utm(zone, True, WGS84) for zone in range(1, 61)},
    **{25800 + zone: utm(zone) for zone in range(28, 38)},
    **{26900 + zone: utm(zone) for zone in range(1, 24)},
    **{28300 + zone: utm(zone, True) for zone in range(48, 59)},
    # Europe
    3035: AzimuthalEqualArea(lon0=10, lat0=52, easting=4_321_000, northing=3_210_000),
    3034: ConformalConic(
        lon0=10, lat0=52, parallels=(35, 65), easting=4_000_000, northing=2_800_000
    ),
    # France: mainland, Réunion, Mayotte, Guiana, Antilles
    2154: ConformalConic(
        lon0=3, lat0=46.5, parallels=(44, 49), easting=700_000, northing=6_600_000
    ),
    2975: utm(40, True),
    4471: utm(38, True),
    2972: utm(22),
    5490: utm(20),
    # Sweden, Finland, Poland, Ireland, New Zealand
    3006: utm(33),
    3067: utm(35),
    2180: TransverseMercator(
        lon0=19, scale=0.9993, easting=500_000, northing=-5_300_000
    ),
    2157: TransverseMercator(
        lon0=-8, lat0=53.5, scale=0.99982, easting=600_000, northing=750_000
    ),
    2193: TransverseMercator(lon0=173, easting=1_600_000, northing=10_000_000),
    # Great Britain, with a datum shift accurate to about two metres
    27700: DatumShiftedProjection(
        TransverseMercator(
            lon0=-2,
            lat0=49,
            scale=0.9996012717,
            easting=4e5,
            northing=-1e5,
            ellipsoid=AIRY_1830,
        ),
        AIRY_1830,
        shift=(446.448, -125.157, 542.06),
        rotation=(0.1502, 0.247, 0.8421),
        scale=-20.4894,
    ),
    # The Netherlands and Switzerland, with datum shifts accurate to about one metre
    28992: DatumShiftedProjection(
        ObliqueStereographic(
            lon0=5.38763888888889,
            lat0=52.1561605555556,
            scale=0.9999079,
            easting=155_000,
            northing=463_000,
            ellipsoid=BESSEL_1841,
        ),
        BESSEL_1841,
        shift=(565.417, 50.3319, 465.552),
        rotation=(-0.398957, 0.343988, -1.8774),
        scale=4.0725,
    ),
    2056: DatumShiftedProjection(
        ObliqueMercator(
            lon0=7.439583333333,
            lat0=46.952405555556,
            easting=26e5,
            northing=12e5,
            ellipsoid=BESSEL_1841,
        ),
        BESSEL_1841,
        shift=(674.374, 15.056, 405.346),
    ),
    # NSIDC Sea Ice Polar Stereographic (north, south) and Antarctic Polar Stereographic
    3413: PolarStereographic(lon0=-45, lat0=90, true_at=70, ellipsoid=WGS84),
    3976: PolarStereographic(lon0=0, lat0=-90, true_at=-70, ellipsoid=WGS84),
    3031: PolarStereographic(lon0=0, lat0=-90, true_at=-71, ellipsoid=WGS84),
    # Contiguous United States, Australia, Canada
    5070: EqualAreaConic(lon0=-96, lat0=23, parallels=(29.5, 45.5)),
    3577: EqualAreaConic(lon0=132, parallels=(-18, -36)),
    3978: ConformalConic(lon0=-95, lat0=49, parallels=(49, 77)),
    # EASE-Grid 2.0 north, south and global, and World Mollweide under its ESRI code
    6931: AzimuthalEqualArea(lon0=0, lat0=90, ellipsoid=WGS84),
    6932: AzimuthalEqualArea(lon0=0, lat0=-90, ellipsoid=WGS84),
    6933: CylindricalEqualArea(lon0=0, lat0=30, ellipsoid=WGS84),
    54009: WorldMollweide(),
}

_PROJECTION_METHODS = {
    "geographic": Geographic,
    "web_mercator": WebMercator,
    "lambert_azimuthal_equal_area": AzimuthalEqualArea,
    "transverse_mercator": TransverseMercator,
    "lambert_conformal_conic": ConformalConic,
    "albers_equal_area": EqualAreaConic,
    "cylindrical_equal_area": CylindricalEqualArea,
}


def parse_projection(definition: object) -> Projection:
    """Parse a CRS from a string accepted by `parse_proj_text`, or a JSON object with a ``method`` and its parameters.

    Parameters are in degrees and metres. All ellipsoidal methods take ``semi_major``, ``inverse_flattening``,
    ``lon_0``, ``lat_0``, ``false_easting`` and ``false_northing``. Transverse Mercator also takes ``scale_factor``, and
    the conic methods take ``lat_1`` and ``lat_2``. Raises ValueError if the definition is invalid.
    """
    try:
        crs = (
            parse_proj_text(definition)
            if isinstance(definition, str)
            else _projection_from_dict(definition)
        )
        crs.inverse()
    except ArithmeticError:
        raise ValueError("the parameters describe no map") from None
    return crs


def _projection_from_dict(definition: object) -> Projection:
    def require_number(name: str) -> float:
        if type(definition.get(name)) not in (int, float):
            raise ValueError(f"the method {method!r} needs the number {name!r}")
        return definition[name]

    method = definition.get("method") if isinstance(definition, dict) else None
    if method not in list(_PROJECTION_METHODS):
        raise ValueError(
            f"the projection method {method!r} is not one of {', '.join(_PROJECTION_METHODS)}"
        )
    projection_cls = _PROJECTION_METHODS[method]
    if projection_cls in (Geographic, WebMercator):
        return projection_cls()
    kwargs = (
        {"scale": require_number("scale_factor")}
        if projection_cls is TransverseMercator
        else {}
    )
    kwargs |= (
        {"parallels": (require_number("lat_1"), require_number("lat_2"))}
        if projection_cls in (ConformalConic, EqualAreaConic)
        else {}
    )
    return projection_cls(
        lon0=require_number("lon_0"),
        lat0=require_number("lat_0"),
        easting=require_number("false_easting"),
        northing=require_number("false_northing"),
        ellipsoid=Ellipsoid(
            require_number("semi_major"), require_number("inverse_flattening")
        ),
        **kwargs,
    )


class Register(Mapping[int, Projection]):
    """An immutable CRS registry keyed by SRID. ``register | other`` returns a copy where ``other`` takes precedence."""

    def __init__(self, systems: Mapping[int, Projection]):
        self._systems = dict(systems)

    def __getitem__(self, srid: int) -> Projection:
        return self._systems[srid]

    def __iter__(self) -> Iterator[int]:
        return iter(self._systems)

    def __len__(self) -> int:
        return len(self._systems)

    def __or__(self, other: Mapping[int, Projection]) -> Register:
        return Register({**self, **other})

    def only(self, srids: Iterable[int]) -> Register:
        """Return a registry restricted to ``srids``.

        A query plan includes an expression for every projection family in its registry, even those that no row uses.
        """
        return Register({srid: self[srid] for srid in sorted(srids)})

    def __repr__(self) -> str:
        return f"Register({dict(sorted(self.items()))})"


BUILT_IN = Register(_BUILTIN_PROJECTIONS)

# Either the SRID of a built-in CRS or an explicit projection definition.
CoordinateSystem = int | Projection


def projection(crs: CoordinateSystem, registry: Register = BUILT_IN) -> Projection:
    """Resolve a CRS to its projection definition."""
    if isinstance(crs, Projection):
        return crs
    if crs not in registry:
        raise ValueError(
            f"SRID {crs} is not registered; give the job a register that defines it"
        )
    return registry[crs]
