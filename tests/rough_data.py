"""Edge-case rows to append to the smallest dataset. All rows, including the corrupted text, are synthetic test data."""

from __future__ import annotations

import gzip
import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import square_wkt, wkb

FIRST_ID = 10**12

EDGE_CASE_GEOMETRIES = [
    "",
    " polygon\t( (3753000 2880000 ,\n3753000  2879950, 3753050 2879950,3753050 2880000, 3753000.0 2.88e6 ) ) ",
    "POLYGON((3753000 2880000,3753050 2880000,3753050 2879950,3753000 2879950,3753000 2880000))",
    "POLYGON((3753000 2880000,3753000 2879950,3753050 2879950,3753050 2880000,3753001 2880000))",
    "POLYGON((3753050 2880000,3753050 2879950,3753000 2879950,3753000 2880000,3753050 2880000))",
    "POLYGON((3753000 2880000,3753000 2880000,3753000 2880000,3753000 2880000,3753000 2880000))",
    "POLYGON((3753000 2880000 1,3753000 2879950 1,3753050 2879950 1,3753050 2880000 1,3753000 2880000 1))",
    "POLYGON((3753000 2880000,3753050 2879950,3753000 2880000))",
    square_wkt(0, 0) + ")",
    square_wkt(0, 0).replace("3753050", "NaN"),
]

_RING = [(-0.5, 1e-3), (-0.5, 1e-3 - 2), (1.5, 1e-3 - 2), (1.5, 1e-3), (-0.5, 1e-3)]
EDGE_CASE_WKB = [
    b"",
    b"0",
    wkb([_RING], -7, ">").hex().encode(),
    wkb([_RING], 0).hex().upper().encode(),
    wkb([_RING]).hex().encode()[:-1],
    wkb([_RING]).hex().encode()[:-1] + b"g",
    wkb([_RING]) + b"\0",
    wkb([]),
    wkb([[]]),
    wkb([_RING, []]),
    wkb([_RING, _RING[:2] + _RING[3:]]),
    wkb([_RING[:2] + [(float("nan"), 0.0)] + _RING[3:]]),
    wkb([_RING])[:5] + b"\xff" * 8,
    wkb([_RING])[:9] + b"\xff" * 84,
    square_wkt(0, 0).encode(),
]

_DST_TRANSITION = datetime(2024, 3, 31, 2, 30)
_EARLY = datetime(2024, 3, 5)
_LATE = datetime(2024, 3, 30)
_FEATURE_COLLECTION = json.dumps(
    {
        "type": "FeatureCollection",
        "features": [
            {
                "geometry": {"type": "Point", "coordinates": [1, 2]},
                "properties": {"id": 7, "homes": 2.5, "area": 3},
            },
            {
                "geometry": None,
                "properties": {"id": "é", "homes": True, "area": "large"},
            },
            {
                "geometry": {
                    "type": "MultiPolygon",
                    "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]]] * 2,
                },
                "properties": None,
            },
        ],
    }
).encode()


def _make_line_rows(file_name: str, lines: list[str]) -> list[tuple]:
    return [
        (FIRST_ID + line_no, file_name, line_no, line)
        for line_no, line in enumerate(lines, 1)
    ]


def _with_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(FIRST_ID + index, *row) for index, row in enumerate(rows)]


def _edge_case_rows(zone_header: str) -> dict[str, list[tuple]]:
    skewed_zone_rows = [
        ("crowded", 90.0 + k, 1e6, 60.0, 11.0, 7.0, 41.0, None, 20.0) for k in range(3)
    ]
    edge_case_zones = [
        *skewed_zone_rows,
        ("nobody", 0.0, *[1.0] * 7),
        (None, *[1.0] * 8),
        ("", *[None] * 8),
    ]
    readings = _with_row_ids(
        [
            (
                1,
                -900,
                900,
                _DST_TRANSITION,
                _DST_TRANSITION + timedelta(minutes=90),
                None,
                None,
            ),
            (
                None,
                -900,
                900,
                _DST_TRANSITION,
                _DST_TRANSITION + timedelta(minutes=90, microseconds=-1),
                -4,
                None,
            ),
            (2, 0, 0, _EARLY, _LATE, 1, 2),
            (2, 0, 0, _LATE, _EARLY, 3, 4),
        ]
    )
    updates = _with_row_ids(
        [
            (700, 700, True, None, None, None, _LATE, _EARLY),
            (700, 700, False, 5.0, 5.0, 5, _EARLY, _LATE),
            (-800, 40, False, None, None, None, _EARLY, _LATE),
            (-800, 40, False, 2.5, None, 1, _EARLY, _EARLY),
            (900, 900, True, None, None, None, _EARLY, _EARLY),
        ]
    )
    return {
        "grid_cells": [
            *((0, 0, geom, 3035, 1.5, None, 2) for geom in EDGE_CASE_GEOMETRIES),
            *(
                (-7, -7, square_wkt(-7, -7), None, float(k % 40), 10.0, None)
                for k in range(500)
            ),
            (700, 700, square_wkt(700, 700), 3035, 9.0, 9e6, 1),
            (-513, 512, square_wkt(-513, 512), 3035, None, None, None),
        ],
        "cell_readings": [*readings, *readings[2:3] * 1500],
        "cell_updates": updates * 2,
        "mainland_cells": [
            *(
                (
                    f"LAEA200M_N{14000 + k // 15}E{18000 + k % 15}",
                    None,
                    "crowded",
                    k % 23 * 1.5,
                    1,
                )
                for k in range(200)
            ),
            ("LAEA200M_N09000E18000", None, "nobody", 3.0, None),
            ("LAEA200M_N9000E18000", None, "", None, None),
            ("LAEA200M_N14000E18000\n", None, "crowded", 1.0, None),
            ("LAEA200M_N140000E18000", None, "crowded", 1.0, None),
            ("\\N", None, None, 1.0, None),
        ],
        "mainland_zones": edge_case_zones,
        "island_cells": [
            *[("twin", None, "crowded", 4.0, 1.0)] * 3,
            ("twin", None, "nobody", None, None),
        ],
        "island_zones": edge_case_zones,
        "island_shapes": _with_row_ids(
            [
                ("twin", square_wkt(38450, 1690, 200, 0, 0)),
                (
                    "twin",
                    "multipolygon ( ((338001.5 7690000, 338100 7690000, 338100 7689900, 338001.5 7690000)) )",
                ),
                (
                    "twin",
                    "POLYGON((338000 7690000,338100 7690000,338200 7690000,338000 7690000))",
                ),
                (
                    "twin",
                    "MULTIPOLYGON(((338000 7690000,338100 7690000,338100 7689900,338000 7689900)))",
                ),
                (None, "MULTIPOLYGON EMPTY"),
            ]
        ),
        "cell_lines": _make_line_rows(
            "odd_cells.csv",
            [
                ",,,,",
                "LAEA200M_N14400E18765,\\N,odd,+.5e1,7.",
                "LAEA200M_N14400E18765,x,odd, 5,1",
                "LAEA200M_N14400E18765,x,odd,NaN,1",
                "LAEA200M_N14400E18765,x,odd,1d,1",
                "LAEA200M_N14400E18765," + "é" * 200 + ",odd,1,1",
                "LAEA200M_N14400E18765," + "é" * 201 + ",odd,word,1",
                '"a,b",x,odd,1,1',
            ],
        ),
        "zone_lines": _make_line_rows(
            "odd_zones.csv",
            [
                zone_header,
                '"odd","a ""quoted"", label","10","",3,1,1,4,,2',
                "odd,x,0,1,1,1,1,1,1,1",
                'odd,"cut',
                "",
            ],
        ),
        "tile_store": _with_row_ids(
            [
                ("../Up", 1, "json", 0, 0, 0, _FEATURE_COLLECTION),
                ("../Up", 2, "json", 0, 0, 0, gzip.compress(_FEATURE_COLLECTION, 1)),
                ("../Up", 2, "json", 0, 0, 0, gzip.compress(_FEATURE_COLLECTION)[:-3]),
                ("../up", 7, "png", 22, 2**22 - 1, 0, b""),
                ("../up", 1, "json", 1, 2, 0, _FEATURE_COLLECTION + b"}"),
                ("", 1, "pbf", 3, 1, 1, b"\x1f\x8b"),
                *(
                    ("", version, "pbf", 3, 1, 2, bytes([version]))
                    for version in range(1, 7)
                ),
            ]
        ),
        "job_configs": [],
        "regional_cells": _with_row_ids(
            [(0, 0, geom, None, 1.0, None) for geom in EDGE_CASE_WKB]
        ),
        "coordinate_systems": [],
        "grid_tiles": _with_row_ids(
            [(14, 0, 0, None), (14, 0, 0, b"\x1a\x7f"), (14, 0, 1, b"")]
        ),
    }


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    header = pq.read_table(
        source_dir / "zone_lines.parquet", filters=[("line_no", "=", 1)]
    )["line"][0].as_py()
    for name, rows in _edge_case_rows(header).items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.column_names, row, strict=True)) for row in rows],
            table.schema,
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )
