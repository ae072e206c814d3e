"""Spark SQL expressions that parse WKT or WKB geometry of any type into an array of *paths*: points, lines and rings.

Each path has a ``kind`` and ``points``. Z and M values and empty parts are dropped. The array is null if the geometry
is empty, malformed or truncated, has trailing data, or contains a ring that is unclosed or has fewer than four points.
"""

from __future__ import annotations

from quadrille.functions.formula import Formula
from quadrille.functions.text import NUMBER_PATTERN, raw_sql_literal
from quadrille.functions.wkb import BITS_TO_DOUBLE_SQL, hex_to_int_sql

POINTS, LINE, SHELL, HOLE = range(1, 5)
PATHS_SCHEMA = "ARRAY<STRUCT<kind: INT, points: ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>>"

# EWKB flag bits for Z, M and SRID. ISO WKB adds 1000, 2000 or 3000 to the type code instead.
_HAS_Z, _HAS_M, _HAS_SRID = (f"{1 << bit}L" for bit in (31, 30, 29))

# Minimum size of a WKB geometry: byte order, type code and element count.
_HEADER_BYTES = 9

_IS_VALID_SQL = f"""size($found) > 0 AND forall($found, _path ->
    forall(_path.points, _p -> abs(_p.x) + abs(_p.y) < double('inf'))
    AND (_path.kind < {SHELL} OR size(_path.points) >= 4 AND _path.points[0] = element_at(_path.points, -1)))"""
_VALIDATED_PATHS = Formula(paths=f"if({_IS_VALID_SQL}, $found, NULL)")


def geometry_bytes_sql(geom: str) -> str:
    """Return SQL that converts raw or hex-encoded WKB to binary, and any other text to null."""
    unhex_sql = f"if(octet_length({geom}) % 2 = 0, unhex({geom}), NULL)"
    return f"CASE ascii({geom}) WHEN 0 THEN binary({geom}) WHEN 1 THEN binary({geom}) WHEN 48 THEN {unhex_sql} END"


def _bits(position: str, num_bytes: int, little_endian: str) -> str:
    return hex_to_int_sql(
        f"hex(substr($bytes, int({position}), {num_bytes}))", little_endian
    )


def _state(**overrides: str) -> str:
    """Return SQL for the WKB parser state with the given fields overridden.

    ``at`` is the current byte position. ``pending`` counts the geometries left to read, which avoids needing a stack,
    and the next ``members`` of them must have type ``member``. ``rings`` counts the rings left in the current polygon.
    ``spans`` holds the byte ranges of the paths parsed so far.
    """
    fields = (
        "at",
        "pending",
        "members",
        "member",
        "rings",
        "ring_kind",
        "little",
        "stride",
        "spans",
    )
    values = {name: f"_s.{name}" for name in fields} | overrides
    return f"struct({', '.join(f'{sql} AS {name}' for name, sql in values.items())})"


def _span(kind: str, start: str, count: str, little_endian: str, stride: str) -> str:
    return f"struct(int({kind}) AS kind, {start} AS start, {count} AS count, {little_endian} AS little, {stride} AS stride)"


# Parser state transitions: each takes the state _s, consumes a geometry header or a ring, and returns the next state.
_READ_HEADER = Formula(
    order="substr($bytes, int(_s.at), 1)",
    little="$order = X'01'",
    code=_bits("_s.at + 1", 4, "$little"),
    iso=f"($code % {_HAS_SRID}) div 1000",
    type=f"$code % {_HAS_SRID} % 1000",
    stride=f"16L + 8 * greatest(($iso + 1) div 2, bit_count($code & ({_HAS_Z} | {_HAS_M})))",
    body=f"_s.at + if($code & {_HAS_SRID} = 0, 5, 9)",
    count=f"if($type = 1, 1L, {_bits('$body', 4, '$little')})",
    start="$body + if($type = 1, 0, 4)",
    span=_span("$type", "$start", "$count", "$little", "$stride"),
    is_known="$order IN (X'00', X'01') AND $iso <= 3 AND $type BETWEEN 1 AND 7",
    read=_state(
        at="$start + if($type <= 2, $count * $stride, 0)",
        pending="_s.pending - 1 + if($type >= 4, $count, 0)",
        members="if($type BETWEEN 4 AND 6, $count, greatest(_s.members - 1, 0))",
        member="if($type >= 4, $type - 3, _s.member)",
        rings="if($type = 3, $count, 0)",
        ring_kind=str(SHELL),
        little="$little",
        stride="$stride",
        spans="if($type <= 2 AND $count > 0, array_append(_s.spans, $span), _s.spans)",
    ),
    next="if($is_known AND (_s.members = 0 OR $type = _s.member), $read, NULL)",
)
_READ_RING = Formula(
    count=_bits("_s.at", 4, "_s.little"),
    span=_span("_s.ring_kind", "_s.at + 4", "$count", "_s.little", "_s.stride"),
    read=_state(
        at="_s.at + 4 + $count * _s.stride",
        rings="_s.rings - 1",
        ring_kind=str(HOLE),
        spans="array_append(_s.spans, $span)",
    ),
    next="if($count >= 4, $read, NULL)",
)
_EMPTY_SPANS = f"slice(array({_span('0', '0L', '0L', 'false', '0L')}), 1, 0)"
_ZERO_COUNTERS = dict.fromkeys(("members", "member", "rings", "stride"), "0L")
_IS_FINITE = "least(abs(_path.points[0].x), abs(_path.points[0].y)) < double('inf')"
_READ_POINT = Formula(
    xy=f"transform(transform(array(_at, _at + 8), _b -> {_bits('_b', 8, '_span.little')}), _bits -> {BITS_TO_DOUBLE_SQL})"
).inline("struct($xy[0] AS x, $xy[1] AS y)", bytes="$bytes")

# Parse WKB into paths. Each geometry and ring takes one iteration and has its own byte order and dimensions.
# WKB encodes an empty point as two non-finite coordinates.
WKB_TO_PATHS = (
    Formula(
        last=f"""aggregate(
            sequence(0, length($bytes) div {_HEADER_BYTES}),
            {_state(at="1L", pending="1L", ring_kind="0", little="false", spans=_EMPTY_SPANS, **_ZERO_COUNTERS)},
            (_s, _step) -> CASE
                WHEN _s IS NULL OR _s.pending + _s.rings = 0 THEN _s
                WHEN _s.at > length($bytes) THEN NULL
                WHEN _s.rings > 0 THEN {_READ_RING.inline("$next", bytes="$bytes")}
                ELSE {_READ_HEADER.inline("$next", bytes="$bytes")} END)""",
        spans="if($last.pending + $last.rings = 0 AND $last.at = length($bytes) + 1, $last.spans, NULL)",
        decoded=f"""transform($spans, _span -> struct(_span.kind AS kind, transform(
            sequence(_span.start, _span.start + (_span.count - 1) * _span.stride, _span.stride),
            _at -> {_READ_POINT}) AS points))""",
        found=f"filter($decoded, _path -> _path.kind != {POINTS} OR {_IS_FINITE})",
    )
    + _VALIDATED_PATHS
)


def _listed(item_pattern: str) -> str:
    return rf"\({item_pattern}(?:,{item_pattern})*+\)"


# WKT grammar for all types except collections. Expects upper-case text with only single spaces between tokens.
_POSITION = rf"{NUMBER_PATTERN}(?: {NUMBER_PATTERN}){{1,3}}+"
_RINGS = _listed(_listed(_POSITION))
_BODIES = {
    "POINT": rf"\({_POSITION}\)",
    "LINESTRING": _listed(_POSITION),
    "POLYGON": _RINGS,
    "MULTIPOINT": _listed(rf"(?:{_POSITION}|\({_POSITION}\)|EMPTY)"),
    "MULTILINESTRING": _listed(rf"(?:{_listed(_POSITION)}|EMPTY)"),
    "MULTIPOLYGON": _listed(rf"(?:{_RINGS}|EMPTY)"),
}
_DIMENSIONS = "(?: ?(?:ZM|Z|M))?"
_SIMPLE_GEOMETRY_PATTERN = raw_sql_literal(
    "|".join(f"{name}{_DIMENSIONS}(?: EMPTY|{body})" for name, body in _BODIES.items())
)
_COLLECTION_PATTERN = raw_sql_literal(
    f"GEOMETRYCOLLECTION{_DIMENSIONS}(?: EMPTY|{_listed('g')})"
)
_COORDINATE_ARRAYS_SQL = ", ".join(
    f"CAST(regexp_extract_all(_list, {raw_sql_literal(pattern)}) AS ARRAY<DOUBLE>)"
    for pattern in (
        rf"[(,]({NUMBER_PATTERN}) ",
        rf"[(,]{NUMBER_PATTERN} ({NUMBER_PATTERN})",
    )
)

# Parse WKT into paths. To validate the text, replace each simple geometry and then each collection of placeholders with
# the placeholder 'g'. Well-formed text reduces to a single placeholder. The first ring of a polygon is its shell.
WKT_TO_PATHS = (
    Formula(
        spaced=r"trim(regexp_replace(upper($text), r'\s++', ' '))",
        tidy=r"regexp_replace($spaced, r'\ASRID=\d++; ?| (?=[(),])|(?<=[(),]) ', '')",
        marked=f"regexp_replace($tidy, {_SIMPLE_GEOMETRY_PATTERN}, 'g')",
        shrunk=f"""aggregate(
            split($marked, 'COLLECTION'), $marked, (_left, _level) -> regexp_replace(_left, {_COLLECTION_PATTERN}, 'g'))""",
        simple=f"if($shrunk = 'g', regexp_extract_all($tidy, {_SIMPLE_GEOMETRY_PATTERN}, 0), NULL)",
        read=f"""flatten(transform($simple, _one -> transform(
            if(contains(left(_one, 10), 'POINT'), array(_one), regexp_extract_all(_one, '[(]?[(][^()]++[)]', 0)),
            _list -> struct(
                CASE
                    WHEN NOT startswith(_list, '(') THEN {POINTS}
                    WHEN contains(left(_one, 10), 'LINE') THEN {LINE}
                    WHEN startswith(_list, '((') THEN {SHELL}
                    ELSE {HOLE} END AS kind,
                CAST(arrays_zip({_COORDINATE_ARRAYS_SQL}) AS ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>) AS points))))""",
        found="filter($read, _path -> size(_path.points) > 0)",
    )
    + _VALIDATED_PATHS
)

# Extract the embedded SRID from EWKT, or from raw or hex-encoded EWKB.
EMBEDDED_SRID = Formula(
    bytes=geometry_bytes_sql("$text"),
    little="substr($bytes, 1, 1) = X'01'",
    flagged=f"length($bytes) >= {_HEADER_BYTES} AND {_bits('2', 4, '$little')} & {_HAS_SRID} != 0",
    spelt=r"try_cast(regexp_extract($text, r'\A\s*+(?i:SRID)=(\d++);') AS INT)",
    srid=f"if($flagged, int(shiftright(shiftleft({_bits('6', 4, '$little')}, 32), 32)), $spelt)",
)


def _edge_moments_sql(weight: str, divisor: int) -> str:
    """Return SQL for the total weight and the x and y moments of the edges of ``_path``, each from ``_a`` to ``_b``.

    An edge's weight is located at the sum of its endpoints divided by ``divisor``: 2 gives its midpoint, and 3 gives
    the centroid of the triangle it forms with the origin.
    """
    merge_sql = Formula(
        bx="_b.x - $origin.x",
        by="_b.y - $origin.y",
        weight=weight,
        sums=f"""struct($bx AS x, $by AS y, _a.mass + $weight AS mass,
            _a.mx + $weight * (_a.x + $bx) / {divisor} AS mx, _a.my + $weight * (_a.y + $by) / {divisor} AS my)""",
    ).inline("$sums", origin="$origin")
    first_point = (
        "_path.points[0].x - $origin.x AS x, _path.points[0].y - $origin.y AS y"
    )
    return f"aggregate(_path.points, struct({first_point}, 0D AS mass, 0D AS mx, 0D AS my), (_a, _b) -> {merge_sql})"


def _centre(moments: str, factor: str = "1D") -> str:
    """Return SQL for the centre of mass of ``moments``, each scaled by ``factor``, or null if the total mass is 0."""
    sums_sql = ", ".join(
        f"_sum.{name} + {factor} * _one.{name} AS {name}"
        for name in ("mass", "mx", "my")
    )
    centroid_sql = "struct($origin.x + _sum.mx / _sum.mass AS x, $origin.y + _sum.my / _sum.mass AS y)"
    return f"""aggregate({moments}, struct(0D AS mass, 0D AS mx, 0D AS my), (_sum, _one) -> struct({sums_sql}),
        _sum -> if(_sum.mass = 0, NULL, {centroid_sql}))"""


_SIGNED_RING_MOMENTS = Formula(
    ring=_edge_moments_sql("_a.x * $by - $bx * _a.y", 3)
).inline(
    f"struct($ring.mass AS mass, $ring.mx AS mx, $ring.my AS my, if(_path.kind = {HOLE}, -1D, 1D) AS side)",
    origin="$origin",
)

# Compute the centroid of the paths. Shells add area and holes subtract it, regardless of winding order. Sums are
# relative to the first point to avoid losing precision on small shapes far from the CRS origin.
CENTROID = Formula(
    origin="$paths[0].points[0]",
    by_area=_centre(
        f"transform(filter($paths, _path -> _path.kind >= {SHELL}), _path -> {_SIGNED_RING_MOMENTS})",
        factor="_one.side * sign(_one.mass)",
    ),
    by_length=_centre(f"""transform(filter($paths, _path -> _path.kind >= {LINE}),
            _path -> {_edge_moments_sql("hypot($bx - _a.x, $by - _a.y)", 2)})"""),
    by_count=_centre(
        "transform(flatten($paths.points), _p -> struct(1D AS mass, _p.x - $origin.x AS mx, _p.y - $origin.y AS my))"
    ),
    centroid="coalesce($by_area, $by_length, $by_count)",
)
