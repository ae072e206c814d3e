"""Coordinate reference systems defined by PROJ strings, as stored in spatial databases."""

import math

import numpy as np
import pytest

from quadrille.functions.crs import BUILT_IN, parse_projection
from quadrille.functions.families import get_projection_families
from quadrille.operators.reprojection import from_wgs84_by_srid, to_wgs84_by_srid
from quadrille.sources.register import read_register
from quadrille.sources.tables import SCHEMAS
from quadrille.workspace import create_local_df
from tests.test_projections import convert


def dms(degrees: int, minutes: int, seconds: float = 0) -> float:
    return degrees + minutes / 60 + seconds / 3600


DUTCH_PROJ = "+proj=sterea +lat_0=52.1561605555556 +lon_0=5.38763888888889 +k=0.9999079 +x_0=155e3 +y_0=463e3 +ellps=bessel"
SWISS_PROJ = "+proj=somerc +lat_0=46.952405555556 +lon_0=7.439583333333 +k_0=1 +x_0=2600000 +y_0=1200000 +ellps=bessel"
BORNEO_PROJ = f"""+proj=omerc +lat_0=4 +lonc=115 +alpha={dms(53, 18, 56.9537)} +gamma={dms(53, 7, 48.3685)} +k=0.99984
    +a=6377298.556 +rf=300.8017"""
BORNEO_CONTROL_POINT = (679245.73, 596562.78), (
    dms(115, 48, 19.8196),
    dms(5, 23, 14.1129),
)
TEXAS_PROJ = f"""+proj=lcc +lat_1={dms(28, 23)} +lat_2={dms(30, 17)} +lat_0={dms(27, 50)} +lon_0=-99 +x_0=609601.2192024384
    +ellps=clrk66 +units=us-ft"""
FRENCH_PROJ = "+proj=lcc +lat_1=46.8 +lat_0=46.8 +k_0=0.99987742 +x_0=600000 +y_0=2200000 +a=6378249.2 +b=6356515 +pm=paris"

# Examples from EPSG Guidance Note 7-2 and the Swiss mapping office, plus one origin: PROJ string, (x, y), (lon, lat).
EXAMPLES = [
    (DUTCH_PROJ, (196105.283, 557057.739), (6, 53)),
    (
        SWISS_PROJ,
        (2679520.05, 1212273.44),
        (dms(8, 29, 11.11127154), dms(47, 3, 28.95659233)),
    ),
    (f"{BORNEO_PROJ} +x_0=590476.87 +y_0=442857.65", *BORNEO_CONTROL_POINT),
    (f"{BORNEO_PROJ} +no_uoff", *BORNEO_CONTROL_POINT),
    (
        "+proj=stere +lat_0=90 +k=0.994 +x_0=2000000 +y_0=2000000 +datum=WGS84",
        (3320416.75, 632668.43),
        (44, 73),
    ),
    (
        "+proj=stere +lat_0=-90 +lat_ts=-71 +lon_0=70 +x_0=6000000 +y_0=6000000 +ellps=WGS84",
        (7255380.79, 7053389.56),
        (120, -75),
    ),
    (
        "+proj=merc +lon_0=110 +k=0.997 +x_0=3900000 +y_0=900000 +ellps=bessel",
        (5009726.58, 569150.82),
        (120, -3),
    ),
    ("+proj=merc +lat_ts=42 +lon_0=51 +ellps=krass", (165704.29, 5171848.07), (53, 53)),
    (
        "+proj=merc +a=6378137 +b=6378137 +lat_ts=0.0 +k=1.0 +units=m +nadgrids=@null +wktext +no_defs",
        (-11169055.58, 2800000.00),
        (-dms(100, 20), dms(24, 22, 54.433)),
    ),
    (TEXAS_PROJ, (2963503.91, 254759.80), (-96, 28.5)),
    (
        "+proj=lcc +lat_1=18 +lat_0=18 +lon_0=-77 +k_0=1 +x_0=250000 +y_0=150000 +ellps=clrk66",
        (255966.58, 142493.51),
        (-dms(76, 56, 37.26), dms(17, 55, 55.80)),
    ),
    (FRENCH_PROJ, (600000, 2200000), (2.33722917, 46.8)),
]


def test_reprojection_by_srid_matches_published_control_points_in_one_plan(spark):
    crs_rows = [
        *((srid, proj_string) for srid, (proj_string, *_) in enumerate(EXAMPLES)),
        (98, "+proj=krovak"),
        (99, None),
    ]
    crs_df = create_local_df(spark, crs_rows, "srid int, proj4text string")
    with pytest.raises(ValueError, match="SRID 98 .*krovak"):
        read_register(crs_df, "proj4text")
    registry = read_register(crs_df, "proj4text", skip_unusable=True)
    assert (
        list(registry) == list(range(len(EXAMPLES)))
        and len(get_projection_families(registry.values())) == 4
    )

    rows = [
        (srid, *map(float, (*xy, *lon_lat)))
        for srid, (_, xy, lon_lat) in enumerate(EXAMPLES)
    ]
    points_df = create_local_df(
        spark, rows, "srid int, x double, y double, lon double, lat double"
    )
    wgs84_df = to_wgs84_by_srid(
        points_df, registry, {"x": "x", "y": "y", "lon": "new_lon", "lat": "new_lat"}
    )
    actual = from_wgs84_by_srid(
        wgs84_df, registry, {"lon": "lon", "lat": "lat", "x": "new_x", "y": "new_y"}
    ).collect()
    assert len(actual) == len(EXAMPLES)
    for row in actual:
        assert (row.new_x, row.new_y) == pytest.approx(
            (row.x, row.y), abs=0.015
        ), EXAMPLES[row.srid]
        assert (row.new_lon, row.new_lat) == pytest.approx(
            (row.lon, row.lat), abs=3e-7
        ), EXAMPLES[row.srid]


@pytest.mark.parametrize(
    ("srid", "text"),
    [
        (4258, "+proj=longlat +ellps=GRS80 +towgs84=0,0,0,0,0,0,0 +no_defs "),
        (32740, "+proj=utm +zone=40 +south +datum=WGS84 +units=m +no_defs +type=crs"),
        (
            3035,
            "+proj=laea +lat_0=52 +lon_0=10 +x_0=4321000 +y_0=3210000 +ellps=GRS80 +towgs84=0,0,0 +units=m",
        ),
        (
            5070,
            "+proj=aea +lat_1=29.5 +lat_2=45.5 +lat_0=23 +lon_0=-96 +x_0=0 +y_0=0 +datum=NAD83",
        ),
        (
            2180,
            "+proj=tmerc +lat_0=0 +lon_0=19 +k=0.9993 +x_0=500000 +y_0=-5300000 +ellps=GRS80",
        ),
        (6933, "+proj=cea +lat_ts=30 +lon_0=0 +datum=WGS84"),
        (3413, "+proj=stere +lat_0=90 +lat_ts=70 +lon_0=-45 +k=1 +datum=WGS84"),
        (2056, f"{SWISS_PROJ} +towgs84=674.374,15.056,405.346"),
        (
            28992,
            f"{DUTCH_PROJ} +towgs84=565.417,50.3319,465.552,-0.398957,0.343988,-1.8774,4.0725",
        ),
    ],
)
def test_proj_strings_parse_to_built_in_crs(srid, text):
    assert parse_projection(text) == BUILT_IN[srid]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("+proj=tmerc +axis=wsu", "axis"),
        ("+proj=utm +zone=14 +datum=NAD27", "NAD27"),
        ("+proj=longlat +nadgrids=shift.gsb", "nadgrids"),
        ("+proj=longlat +pm=paris", "pm"),
        ("+proj=laea +k=0.9", r"\+k"),
        ("+proj=stere +lat_0=52", "stere"),
        ("+proj=utm +zone=61", "zone"),
        ("+proj=tmerc +lon_0=nan", "lon_0"),
        ("+proj=tmerc +lon_0=1 +lon_0=2", "twice"),
        ("+proj=tmerc +towgs84=1,2", "towgs84"),
        ("+proj=tmerc +to_meter=0", "unit"),
        ("+proj=lcc +lat_1=30 +lat_2=-30", "no map"),
    ],
)
def test_rejects_invalid_or_unsupported_proj_strings(text, complaint):
    with pytest.raises(ValueError, match=complaint):
        parse_projection(text)


@pytest.mark.parametrize(
    ("srid", "origin", "degrees"),
    [
        (28992, (155000, 463000), (5.38720621, 52.15517440)),
        (2056, (2600000, 1200000), (7.43863242, 46.95108277)),
    ],
)
def test_national_grid_origins_match_published_coordinates(
    spark, srid, origin, degrees
):
    (actual,) = convert(spark, BUILT_IN[srid].inverse(), [origin], "xy", ("lon", "lat"))
    assert tuple(actual) == pytest.approx(degrees, abs=5e-6)


def test_null_nadgrids_overrides_datum_shift():
    web_mercator = "+proj=merc +a=6378137 +b=6378137 +nadgrids=@null"
    assert parse_projection(
        f"{web_mercator} +towgs84=0,0,0,0,0,0,0"
    ) == parse_projection(web_mercator)


def test_inverse_polar_projection_maps_origin_to_pole(spark):
    assert convert(spark, BUILT_IN[3031].inverse(), [(0, 0)], "xy", ("lon", "lat"))[
        0
    ].lat == pytest.approx(-90)


def test_conic_scale_factor_applies_along_standard_parallel(spark):
    west, east = convert(
        spark,
        parse_projection(FRENCH_PROJ).forward(),
        [(2, 46.8), (2.001, 46.8)],
        ("lon", "lat"),
        "xy",
    )
    radius = 6378249.2 * math.cos(
        math.atan(6356515 / 6378249.2 * math.tan(math.radians(46.8)))
    )
    assert math.dist(west, east) / (radius * math.radians(0.001)) == pytest.approx(
        0.99987742, abs=1e-8
    )
