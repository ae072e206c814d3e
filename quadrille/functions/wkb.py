"""Parsing of well-known binary (WKB) polygons, with or without an embedded SRID and in either byte order.

The formulas operate on hex strings, as exported by databases, so offsets are 1-based and count hex digits.
"""

from __future__ import annotations

from quadrille.functions.formula import Formula
from quadrille.functions.text import raw_sql_literal

# Matches the byte order and type code of a 2D polygon. The second alternative for each byte order has the SRID flag.
_POLYGON_PATTERN = r"\A(?:0103000000|0103000020|0000000003|0020000003)\p{XDigit}++\z"


def geometry_hex_sql(column: str) -> str:
    """Return SQL for the hex string of a binary column that holds either raw or hex-encoded WKB."""
    return f"if(substr({column}, 1, 1) = X'30', string({column}), hex({column}))"


def hex_to_int_sql(hex_digits: str, little_endian: str) -> str:
    """Return SQL that decodes hex digits as an integer.

    Reversing little-endian digits also swaps the nibbles of each byte, so they are swapped back.
    """
    mask = f"{0x0F0F0F0F0F0F0F0F}L"
    big_endian_int, reversed_int = (
        f"bigint(conv({expr}, 16, -10))"
        for expr in (hex_digits, f"reverse({hex_digits})")
    )
    swapped = f"transform(array({reversed_int}), _t -> shiftleft(_t & {mask}, 4) | (shiftright(_t, 4) & {mask}))[0]"
    return f"if({little_endian}, {swapped}, {big_endian_int})"


def _read_int_sql(offset: str, num_digits: int) -> str:
    return hex_to_int_sql(f"substr($text, int({offset}), {num_digits})", "$little")


# Decodes the IEEE 754 bit pattern ``_bits`` to its exact double value. Infinity and NaN both decode as infinite.
BITS_TO_DOUBLE_SQL = f"""if(_bits < 0, -1D, 1D)
    * ((_bits & {2**52 - 1}L) + if(shiftright(_bits, 52) & 2047 = 0, 0L, {2**52}L))
    * pow(2D, greatest(shiftright(_bits, 52) & 2047, 1) - 1075)"""
_COORDINATES = f"""transform(
    transform(array(_point, _point + 16), _at -> {_read_int_sql("_at", 16)}), _bits -> {BITS_TO_DOUBLE_SQL})"""
_NEXT_RING_OFFSET = (
    f"element_at(_found, -1) + 8 + 32 * {_read_int_sql('element_at(_found, -1)', 8)}"
)

# Parses ``text`` into the embedded ``srid`` and ``rings`` as arrays of (x, y). ``rings`` is null unless the text is
# exactly one non-empty polygon whose rings are closed and have at least four points, all finite.
WKB_POLYGON = Formula(
    is_polygon=f"$text RLIKE {raw_sql_literal(_POLYGON_PATTERN)}",
    little="startswith($text, '01')",
    has_srid="contains(left($text, 10), '2')",
    srid=f"if($is_polygon AND $has_srid, int(shiftright(shiftleft({_read_int_sql('11', 8)}, 32), 32)), NULL)",
    end="length($text) + 1L",
    ring_count=f"if($is_polygon, if($has_srid, {_read_int_sql('19', 8)}, {_read_int_sql('11', 8)}), NULL)",
    starts=f"""aggregate(
        if($ring_count BETWEEN 1 AND $end div 136, sequence(1, $ring_count), NULL),
        array(if($has_srid, 27L, 19L)),
        (_found, _ring_no) -> array_append(_found, least({_NEXT_RING_OFFSET}, $end + 1)))""",
    points=f"""if(element_at($starts, -1) = $end, transform(sequence(1, size($starts) - 1), _k -> transform(
        transform(sequence($starts[_k - 1] + 8, greatest($starts[_k] - 32, $starts[_k - 1] + 8), 32),
            _point -> {_COORDINATES}),
        _xy -> named_struct('x', _xy[0], 'y', _xy[1]))), NULL)""",
    rings="""if(forall($points, _one -> size(_one) >= 4 AND _one[0] = element_at(_one, -1)
        AND forall(_one, _p -> abs(_p.x) + abs(_p.y) < double('inf'))), $points, NULL)""",
)

# Matches an axis-aligned rectangle, as found in nearly every grid row. Group 1 ends at the last non-repeated value.
_NUMBER = r"(\p{XDigit}{16})"
_SRID = r"\p{XDigit}{8}"
_FIVE_POINT_POLYGON_HEADER = f"01030000(?:00|20{_SRID})0100000005000000|00(?:00000003|20000003{_SRID})0000000100000005"
_BOX_PATTERN = rf"\A(?:{_FIVE_POINT_POLYGON_HEADER})({_NUMBER}{_NUMBER}\2{_NUMBER}{_NUMBER})\4\5\3\2\3\z"

# Fast path: extracts the first corner (x1, y1) and the opposite corner (x2, y2) from a rectangle's hex string.
# The corners are null for any other geometry.
WKB_BOX_CORNERS = Formula(
    head=f"regexp_extract($text, {raw_sql_literal(_BOX_PATTERN)})",
    little="startswith($text, '01')",
    bits=f"transform(array(1, 17, 49, 65), _at -> {hex_to_int_sql('substr($head, _at, 16)', '$little')})",
    numbers=f"if($head = '', NULL, transform($bits, _bits -> {BITS_TO_DOUBLE_SQL}))",
    box="if(array_max($numbers) - array_min($numbers) < double('inf'), $numbers, NULL)",
    x1="$box[0]",
    y1="$box[1]",
    y2="$box[2]",
    x2="$box[3]",
)
