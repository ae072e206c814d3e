from dataclasses import astuple

import pytest

from quadrille.functions.sql import register_sql_functions
from quadrille.grid import GridSpec
from quadrille.operators.geometry import set_srid
from quadrille.operators.validation import infer_grid_spec, validate_grid
from quadrille.sources.census_files import (
    CsvFilesWithHeader,
    parse_cell_lines,
    read_lines,
)
from quadrille.sources.fishnet import fishnet
from quadrille.sources.shapes import parse_polygons
from quadrille.sources.tables import SCHEMAS
from quadrille.workspace import create_local_df
from tests.support import square_wkt


@pytest.fixture
def user_table(spark):
    schema = "row double, `the.col` double, shape string, people int, note string"
    return create_local_df(spark, [(1.5, -1.5, "text", 7, "x")], schema)


def test_validation_reports_first_failed_rule(spark):
    long_ring = ",".join(f"{k} {k % 2}" for k in [*range(50_000), 0])
    expected = {
        "POLYGON((0 0,0 -50,50 -50,50 0,0 0))": "ok",
        "Polygon ((0 0, 0 -50, 50 -50, 50 0, 0 0))": "ok",
        "POLYGON((0 0,+5e1 0,50 -50,0 -50.,-0 .0))": "ok",
        None: "not_polygon",
        "POINT(0 0)": "not_polygon",
        "POLYGON EMPTY": "not_polygon",
        "POLYGON((0 0,0 -50,50 -50,50 0,0 1))": "not_polygon",
        "POLYGON((0 0,0 -50,50 -50,50 0,0 0),(1 1,2 2,3 1,1 2))": "not_polygon",
        "MULTIPOLYGON(((0 0,0 -50,50 -50,50 0,0 0)))": "not_polygon",
        "POLYGON((0 0,0 -50,50 0,0 0))": "not_five_points",
        f"POLYGON(({long_ring}))": "not_five_points",
        "POLYGON((0 -50,50 -50,50 0,0 0,0 -50))": "not_north_west_first",
        "POLYGON((0 -50,0 0,50 0,50 -50,0 -50))": "not_north_west_first",
        "POLYGON((0 0,0 -20,50 -20,50 0,0 0))": "not_square",
    }
    cells_df = create_local_df(
        spark, [(0, 0, geom) for geom in expected], "i long, j long, geom string"
    )
    assert dict(validate_grid(cells_df).select("geom", "verdict").collect()) == expected


def test_empty_multipolygon_members_are_skipped(spark):
    shapes_df = create_local_df(
        spark,
        [("MULTIPOLYGON(EMPTY,((0 0,4 0,4 3,0 0)))",), ("MULTIPOLYGON(EMPTY)",)],
        "geom string",
    )
    assert parse_polygons(shapes_df, 3035).select("kind", "xmax").collect() == [
        ("multipolygon", 4),
        ("unreadable", None),
    ]


def test_infers_grid_spec_from_fishnet(spark):
    grid_df = fishnet(spark, 7, 5, 12.5, 12.5, x0=1e7, y0=-300.25)
    fallback_spec = GridSpec(0, 0, 1, 3035)
    assert grid_df.select("i", "j").distinct().count() == 35
    assert infer_grid_spec(validate_grid(set_srid(grid_df, 2154))) == GridSpec(
        1e7, -300.25, 12.5, 2154
    )
    assert infer_grid_spec(
        validate_grid(set_srid(grid_df, 0)), fallback_spec
    ) == GridSpec(1e7, -300.25, 12.5, 3035)
    for invalid_df, message in (
        (set_srid(grid_df, 0), "no SRID"),
        (set_srid(fishnet(spark, 2, 2, 1, 2), 2154), "no row"),
    ):
        with pytest.raises(ValueError, match=message):
            infer_grid_spec(validate_grid(invalid_df))


def test_arc_second_grid_requires_tolerance(spark):
    grid_df = set_srid(fishnet(spark, 40, 40, 1 / 120, 1 / 120, x0=127.9, y0=3.9), 4326)
    outliers_df = create_local_df(
        spark, [(0, 0, square_wkt(5, 5, 1, 0, 0), 4326)] * 900, grid_df.schema
    )
    assert not validate_grid(grid_df).filter("verdict = 'not_square'").isEmpty()
    validated_df = validate_grid(grid_df.union(outliers_df), tolerance=1e-6)
    assert validated_df.filter("verdict != 'ok'").isEmpty()
    spec = infer_grid_spec(validated_df, tolerance=1e-6)
    assert (
        astuple(spec)[:4] == pytest.approx((127.9, 3.9, 1 / 120, 4326), rel=1e-10)
        and spec.definition is None
    )


def test_line_numbers_are_preserved_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name, count in (("a", 3000), ("b", 2)):
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{name}{line_no}\r\n" for line_no in range(1, count + 1))
        )
    rows = read_lines(spark, str(tmp_path)).collect()
    assert len({row.line_id for row in rows}) == 3002
    assert all(row.line == f"{row.file_name[-5]}{row.line_no}" for row in rows)


def test_parses_files_with_explicit_schema(spark, tmp_path):
    (tmp_path / "counts.csv").write_text("a,1\n,\\N\nb,1.5\nc\n")
    parsed_df = parse_cell_lines(
        read_lines(spark, str(tmp_path)), {"name": "string", "count": "bigint"}
    )
    expected = [
        ("ok", "a", 1),
        ("ok", None, None),
        ("bad_number", None, None),
        ("field_count", None, None),
    ]
    assert (
        parsed_df.orderBy("line_no").select("status", "name", "count").collect()
        == expected
    )


def test_types_are_inferred_from_all_values(spark):
    lines = [
        '\ufeffCount,"A, b",Big,Text,Void,Void',
        '+1,"2",1,"😀""",,""',
        "-2,1e3,9223372036854775808, 1,,",
        "1,2",
    ]
    rows = [
        (line_no, "zones.csv", line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    csv_files = CsvFilesWithHeader.from_lines(
        create_local_df(spark, rows, SCHEMAS["zone_lines"])
    )
    assert sorted(csv_files.profile().collect()) == [
        (1, "count", "bigint", 2, 0, -1.0, None),
        (2, "a, b", "double", 2, 0, 1002.0, None),
        (3, "big", "double", 2, 0, 2.0**63, None),
        (4, "text", "string", 2, 0, None, 2),
        (5, "void", "string", 0, 2, None, None),
        (6, "void", "string", 0, 2, None, None),
    ]
    first_row = csv_files.typed(csv_files.profile()).first().asDict()
    assert first_row == {
        "count": 1,
        "a, b": 2.0,
        "big": 1.0,
        "text": '😀"',
        "void_5": None,
        "void_6": None,
    }


def test_file_with_mismatched_header_is_rejected(spark):
    files = {"a": ["y,x", "1,2"], "b": ["x,y", "3,4"], "c": ['"X",Y', "5,6", "7"]}
    rows = [
        (0, name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    csv_files = CsvFilesWithHeader.from_lines(
        create_local_df(spark, rows, SCHEMAS["zone_lines"])
    )
    statuses = dict(csv_files.records.select("line", "status").collect())
    assert csv_files.names == ["x", "y"]
    assert statuses == {
        "1,2": "other_header",
        "3,4": "ok",
        "5,6": "ok",
        "7": "field_count",
    }


def test_sql_functions_use_per_row_srid(spark):
    register_sql_functions(spark, 3035, 32740)
    rows = [
        (square_wkt(0, 0), 14, 3035),
        (square_wkt(0, 0, 200, 338000, 7690000), 11, 32740),
        (square_wkt(0, 0), 3, None),
    ]
    cells_df = create_local_df(spark, rows, "geom string, z int, srid int")
    tiles_df = cells_df.selectExpr(
        "tile_x(geom, z, srid)",
        "tile_y(geom, z, srid)",
        "tile_pixel_line(geom, z, srid)[0]",
    )
    assert tiles_df.collect() == [
        (8294, 5642, (3516, 309)),
        (1339, 1145, (1666, 1953)),
        (None, None, None),
    ]
    with pytest.raises(Exception, match="SRID 2154 is not registered"):
        cells_df.selectExpr("tile_x(geom, z, 2154)").collect()


def test_sql_functions_support_long_projection_formulas(spark):
    register_sql_functions(spark, 27700)
    greenwich = square_wkt(0, 0, 100, 538_800, 177_400)
    assert spark.sql(f"SELECT home_tile('{greenwich}', 10)").first() == ((511, 340),)


def test_sql_functions(spark):
    register_sql_functions(spark, 3035)
    cells_df = create_local_df(
        spark, [(square_wkt(0, 0),), ("POINT(1",)], "geom string"
    )
    valid_row, invalid_row = cells_df.selectExpr(
        "tile_x(geom, 14)", "tile_y(geom, 14)", "tile_pixel_line(geom, 14)"
    ).collect()
    assert valid_row == (
        8294,
        5642,
        [(3516, 309), (3529, 183), (3655, 196), (3642, 323), (3516, 309)],
    )
    assert invalid_row == (None, None, None)

    bbox, outline = spark.sql(
        "SELECT tile_box(14, 8294, 5642), tile_outline(14, 8294, 5642)"
    ).first()
    assert tuple(bbox) == pytest.approx(
        (249490.460, 6234815.522, 251936.445, 6237261.507), abs=0.001
    )
    assert (
        outline[0] == outline[4]
        and outline[0].x < 3753000 < outline[2].x
        and outline[2].y < 2880000 < outline[0].y
    )

    sql_rows = spark.sql("SELECT * FROM fishnet(70, 2, 250, 200.5, 10, -20)").collect()
    assert sorted(sql_rows) == sorted(
        fishnet(spark, 70, 2, 250, 200.5, 10, -20).collect()
    )
    assert spark.sql("SELECT * FROM fishnet(0, 2, 1, 1)").isEmpty()
