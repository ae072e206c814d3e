import gzip
import hashlib
import json
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadrille.formats.mvt import decode_features
from quadrille.jobs import stored_tiles
from quadrille.operators.decoding import tile_features
from quadrille.operators.geometry import cell_corners
from quadrille.operators.payloads import compress_tiles, decompress_tiles
from quadrille.operators.validation import infer_grid_spec, validate_grid
from quadrille.workspace import create_local_df
from tests import vector_tile_reader
from tests.support import assert_same_rows, read_files_under, square_wkt


def decompress_tile(data):
    try:
        return gzip.decompress(data) if data and data[:2] == b"\x1f\x8b" else data
    except Exception:
        return None


def digest(content):
    return len(content), hashlib.sha256(content).hexdigest()


def get_latest_tiles(runs):
    """Return the format and content of the latest valid tile for each (tileset, edition, zoom, column, row)."""
    rows = runs.sql("SELECT * EXCLUDE (tile_id) FROM tile_store ORDER BY tile_id")
    return {
        (tileset, edition, z, x, row): (tile_format, decompress_tile(data))
        for tileset, edition, tile_format, z, x, row, data in rows
        if decompress_tile(data) is not None and 0 <= x < 2**z and 0 <= row < 2**z
    }


def test_payloads_are_normalized_to_canonical_gzip(runs):
    payloads = dict(runs.sql("SELECT tile_id, tile_data FROM tile_store"))
    rows = runs(stored_tiles.tile_store_compress).rows
    assert sorted(row.tile_id for row in rows) == sorted(payloads)
    assert {row.status for row in rows} == {"missing", "broken", "gzip", "plain"}
    for row in rows:
        data = payloads[row.tile_id]
        content = decompress_tile(payloads[row.tile_id])
        if content is None:
            assert row[1:] == (
                "missing" if data is None else "broken",
                None,
                None,
                None,
            )
        else:
            status = "plain" if content == data else "gzip"
            assert row[1:] == (
                status,
                *digest(content),
                gzip.compress(content, 9, mtime=0),
            )


def test_editions_are_compared_by_content(runs):
    tiles, expected = get_latest_tiles(runs), []
    for tileset, *coords in {(key[0], *key[2:]) for key in tiles if key[1] in (1, 2)}:
        old, new = (
            tiles.get((tileset, edition, *coords), (None, None))[1]
            for edition in (1, 2)
        )
        outcome = (
            "added"
            if old is None
            else "removed" if new is None else "same" if old == new else "changed"
        )
        expected.append(
            (
                tileset,
                *coords,
                *(None if c is None else len(c) for c in (old, new)),
                outcome,
            )
        )
    assert_same_rows(runs(stored_tiles.tile_edition_diff).rows, expected)


def test_tile_store_exports_to_trees_under_output_dir(runs):
    run = runs(stored_tiles.tile_store_to_tree)
    expected = []
    for (tileset, edition, z, x, row), (tile_format, content) in get_latest_tiles(
        runs
    ).items():
        y = 2**z - 1 - row
        extension = "json" if tile_format == "json" else "pbf"
        expected.append(
            (tileset, edition, z, x, y, f"{z}/{x}/{y}.{extension}", *digest(content))
        )
    assert_same_rows(run.rows, expected)
    assert sorted(
        map(digest, read_files_under(run.output / "trees").values())
    ) == sorted(row[-2:] for row in expected)
    assert {row.reason for row in run.table("quarantine").collect()} == {
        "missing",
        "broken",
        "outside_world",
    }


def reference_decode_tile(tile_format, content):
    if tile_format != "json":
        layers = vector_tile_reader.layers(content)
        return [
            (props, len(ring))
            for layer in layers
            for props, ring in vector_tile_reader.features(layer)
        ]
    counters = {
        None: lambda _: 0,
        "Point": lambda _: 1,
        "Polygon": lambda rings: sum(len(ring) - 1 for ring in rings),
    }
    counters["MultiPolygon"] = lambda polygons: sum(map(counters["Polygon"], polygons))
    parsed = [
        (feature["properties"] or {}, feature["geometry"] or {})
        for feature in json.loads(content)["features"]
    ]
    return [
        (props, counters[geometry.get("type")](geometry.get("coordinates")))
        for props, geometry in parsed
    ]


def test_features_match_reference_decoder(runs):
    expected, corrupt_ids = [], []
    vector_tile_reader.tile_message()
    for tile_id, tile_format, data in runs.sql(
        "SELECT tile_id, tile_format, tile_data FROM tile_store"
    ):
        try:
            features = reference_decode_tile(tile_format, decompress_tile(data))
        except Exception:
            corrupt_ids.append((tile_id,))
            continue
        for feature_no, (props, vertices) in enumerate(features, 1):
            values = [props.get(name) for name in ("id", "homes", "area")]
            cell_id, homes, area = (
                v if type(v) in t else None
                for v, t in zip(values, ([str], [int], [int, float]))
            )
            expected.append(
                (tile_id, feature_no, cell_id, homes, area and float(area), vertices)
            )
    run = runs(stored_tiles.stored_tile_features)
    assert_same_rows(run.rows, expected)
    assert_same_rows(run.table("quarantine").select("tile_id").collect(), corrupt_ids)


def test_features_are_numbered_across_layers_and_corrupt_tiles_are_rejected(spark):
    def encode_tile(tags, geometry):
        tile = vector_tile_reader.tile_message()()
        for value in (
            {"int64_value": -5},
            {"sint64_value": -6},
            {"uint64_value": 2**63},
            {"float_value": 1.5},
        ):
            layer = tile.layers.add(
                name="layer", keys=["homes", "area"], values=[value]
            )
            layer.features.add(tags=[0, 0, 1, 0], geometry=[17, 2, 2, 4, 4])
        layer.features.add(tags=tags, geometry=geometry)
        return tile.SerializeToString()

    # The last four payloads are intentionally corrupt.
    payloads = [
        encode_tile([], []),
        encode_tile([0], []),
        encode_tile([0, 1], []),
        encode_tile([], [9, 2]),
        encode_tile([], [])[:-1],
    ]
    tiles = create_local_df(spark, enumerate(payloads), "key int, data binary")
    rows = sorted(
        tile_features(
            tiles, ["key"], "data", F.lit("pbf"), {"homes": "bigint", "area": "double"}
        ).collect()
    )
    expected = [
        (1, -5, -5.0, 2),
        (2, -6, -6.0, 2),
        (3, None, 2.0**63, 2),
        (4, None, 1.5, 2),
        (5, None, None, 0),
    ]
    assert [row[1:5] for row in rows if row.key == 0] == expected
    assert [(row.key, row.error) for row in rows if row.key] == [
        (key, "undecodable") for key in (1, 2, 3, 4)
    ]


def test_corrupt_tiles_and_unknown_fields_do_not_affect_valid_tiles(runs):
    tile = next(
        content
        for fmt, content in get_latest_tiles(runs).values()
        if fmt == "pbf" and len(content) > 2000
    )
    types = {"id": "string", "homes": "bigint", "area": "double"}
    rng = random.Random(0)

    def decode_tile_at(tiles, tile_index):
        decoded = decode_features(tiles, types, with_geometry=True)
        indices = np.flatnonzero(decoded.tile == tile_index)
        assert not decoded.damaged[tile_index]
        return [
            *(column.take(indices).to_pylist() for column in decoded.properties),
            decoded.vertices[indices].tolist(),
        ]

    message = vector_tile_reader.tile_message().FromString(tile)
    message.layers[0].MergeFromString(b"\xa0\x06\x01\x3d\x12\x12\x12\x12")
    expected = decode_tile_at([tile], 0)
    assert decode_tile_at([b"", message.SerializeToString()], 1) == expected
    for _ in range(100):
        # Fuzz the tile by randomly truncating it and overwriting bytes.
        corrupt = bytearray(
            tile[: rng.choice([len(tile), len(tile), rng.randrange(1, len(tile))])]
        )
        for _ in range(5):
            corrupt[rng.randrange(len(corrupt))] = rng.choice([255, rng.randrange(256)])
        assert decode_tile_at([bytes(corrupt), tile, bytes(corrupt)], 1) == expected


def published(runs):
    """Return each cell's tile IDs and last feature's properties, plus the rejected tiles and features."""
    latest_tiles, rejected, cells = {}, [], {}
    for tile_id, *coords, data in runs.sql("FROM grid_tiles ORDER BY tile_id"):
        try:
            latest_tiles[tuple(coords)] = tile_id, reference_decode_tile(
                "pbf", decompress_tile(data)
            )
        except Exception:
            rejected.append((tile_id, None))
    for tile_id, features in sorted(latest_tiles.values()):
        for feature_no, (props, _) in enumerate(features, 1):
            if re.fullmatch(r"-?[0-9]+_-?[0-9]+_-?[0-9]+", props.get("id", "")):
                cell = tuple(map(int, props["id"].split("_")))
                cells[cell] = cells.get(cell, (set(),))[0] | {tile_id}, props
            else:
                rejected.append((tile_id, feature_no))
    return cells, rejected


def test_geojson_decoding_counts_vertices_and_rejects_malformed_tiles(spark):
    def encode_collection(*features):
        return json.dumps({"features": features, "type": "FeatureCollection"}).encode()

    ring = [[0, 0], [1, 0], [1, 1.5], [0.0, 0]]
    line = {"type": "LineString", "coordinates": ring}
    polygon = {"type": "Polygon", "coordinates": [ring, ring[:2], []]}
    inner = {"type": "GeometryCollection", "geometries": [polygon]}
    nested = inner | {"geometries": [line, inner]}
    empty = [{"geometry": {"type": "Point", "coordinates": []}}, {}]
    valid = encode_collection(
        {"geometry": nested, "properties": {"n": 2**63, "v": 1e300}},
        *empty,
        {"properties": {"n": 1.0}},
    )
    # These payloads are intentionally malformed.
    invalid = [
        valid + b"]",
        valid[:-1],
        valid.replace(b"1.5", b"NaN"),
        valid.replace(b'"v"', b'"\xff"'),
        b"[]",
        b"",
    ]
    invalid += [encode_collection(7), encode_collection(None)]
    invalid += [
        encode_collection({"geometry": line | {"type": geometry_type}})
        for geometry_type in ("Arc", "Polygon")
    ]
    tiles = create_local_df(
        spark,
        enumerate([valid, encode_collection(), *invalid]),
        "tile int, data binary",
    )
    rows = tile_features(
        tiles, ["tile"], "data", F.lit("json"), {"n": "bigint", "v": "double"}
    ).collect()
    expected = [
        (0, 1, None, 1e300, 9, None),
        *((0, feature_no, None, None, 0, None) for feature_no in (2, 3, 4)),
    ]
    assert rows == expected + [
        (2 + n, None, None, None, None, "undecodable") for n in range(len(invalid))
    ]


def test_grid_is_reconstructed_from_tiles(spark, runs):
    (cells, rejected), run = published(runs), runs(stored_tiles.grid_from_tiles)
    expected = [
        (*c, len(tiles), props.get("homes"), props.get("floor_space"))
        for c, (tiles, props) in cells.items()
    ]
    assert_same_rows([row[:6] for row in run.rows], expected)
    assert_same_rows(
        run.table("quarantine").select("tile_id", "feature_no").collect(), rejected
    )

    spec = infer_grid_spec(
        validate_grid(spark.read.parquet(str(run.output / "grid/z=14")))
    )
    for row in run.rows:
        assert row.geom == square_wkt(
            row.i, row.j, int(spec.size) << 14 - row.z, int(spec.x0), int(spec.y0)
        )
    corner = cell_corners(run.result.filter("z = 14").select("i", "j"), spec).first()
    (ring,) = json.loads(cells[14, corner.i, corner.j][1]["geojson"])["coordinates"]
    assert ring[0] == pytest.approx([corner.nw_lon, corner.nw_lat], abs=1e-8)


def test_pyramid_audit_reconciles_parents_with_child_sums(runs):
    cells = {
        cell: (props.get("homes"), props.get("floor_space"))
        for cell, (_, props) in published(runs)[0].items()
    }
    children, expected = defaultdict(list), []
    for (z, i, j), values in cells.items():
        children[z - 1, -(-i // 2), j // 2].append(values)
    for cell in {
        cell for cell in {*cells, *children} if min(cells)[0] <= cell[0] < max(cells)[0]
    }:
        parent_values, child_values = cells.get(cell, (None, None)), children[cell]
        sums = tuple(
            (
                sum(non_null)
                if (non_null := [v[n] for v in child_values if v[n] is not None])
                else None
            )
            for n in range(2)
        )
        status = (
            "missing"
            if cell not in cells
            else (
                "childless"
                if not child_values
                else "ok" if parent_values == sums else "differs"
            )
        )
        expected.append((*cell, len(child_values), *parent_values, *sums, status))
    assert_same_rows(runs(stored_tiles.published_pyramid_audit).rows, expected)
    assert len({row[-1] for row in expected}) > 1


@pytest.mark.parametrize(
    "content",
    [None, b"", b"a" * (20 << 20)],
    ids=["null", "empty", "larger than a batch"],
)
def test_compression_round_trip(spark, content):
    tiles = create_local_df(spark, [(1, content), (2, content)], "key int, tile binary")
    assert [
        row.content == content
        for row in decompress_tiles(compress_tiles(tiles), "tile").collect()
    ] == [True] * 2
