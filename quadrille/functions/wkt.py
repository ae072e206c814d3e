"""Parsing and formatting of well-known text (WKT) polygons.

Valid input is 2D with closed rings of at least four points. Letter case and extra whitespace are ignored.
The patterns use possessive quantifiers, so rings of any length are matched in one pass and without
recursion.
"""

from __future__ import annotations

from quadrille.functions.formula import Formula
from quadrille.functions.text import NUMBER_PATTERN, plain_number_sql, raw_sql_literal

_POINT = rf"\s*+{NUMBER_PATTERN}\s++{NUMBER_PATTERN}\s*+"
_RING = rf"\s*+\({_POINT}(?:,{_POINT}){{3,}}+\)\s*+"
_RINGS = rf"\s*+\({_RING}(?:,{_RING})*+\)\s*+"
_MEMBER = rf"(?:{_RINGS}|\s*+(?i:EMPTY)\s*+)"

ONE_RING_POLYGON = rf"\A\s*+(?i:POLYGON)\s*+\({_RING}\)\s*+\z"
POLYGON = rf"\A\s*+(?i:POLYGON){_RINGS}\z"
MULTIPOLYGON = (
    rf"\A\s*+(?i:MULTIPOLYGON)(?=\D*+\d)\s*+\({_MEMBER}(?:,{_MEMBER})*+\)\s*+\z"
)

# Matches a canonically formatted axis-aligned rectangle, as found in nearly every grid row.
# Group 1 ends at the last non-repeated value.
_DECIMAL_PATTERN = r"(-?+\d++(?:\.\d++)?+)"
_CANONICAL_BOX_PATTERN = rf"\A(?i:POLYGON) ?\(\(({_DECIMAL_PATTERN} {_DECIMAL_PATTERN}, ?\2 {_DECIMAL_PATTERN}, ?{_DECIMAL_PATTERN}) \4, ?\5 \3, ?\2 \3\)\)\z"

# Fast path that avoids arrays: extracts the coordinate prefix (``head``) of a canonical rectangle, then parses the
# first corner (x1, y1) and the opposite corner (x2, y2) from it. The corners are null for any other text.
WKT_BOX_PREFIX = Formula(
    head=f"regexp_extract($text, {raw_sql_literal(_CANONICAL_BOX_PATTERN)})"
)
WKT_BOX_CORNERS = Formula(
    box="if($head = '', NULL, $head)",
    x1="double(substring_index($box, ' ', 1))",
    y1="double(substring_index(substring_index($box, ',', 1), ' ', -1))",
    y2="double(substring_index(substring_index($box, ',', 2), ' ', -1))",
    x2="double(substring_index($box, ',', -1))",
)


def build_ring_parser(pattern: str) -> Formula:
    """Build a formula that parses ``text`` into ``rings`` as arrays of (x, y).

    The result is null unless the text matches ``pattern`` and every ring is closed.
    """
    point = "named_struct('x', double(_numbers[_k]), 'y', double(_numbers[_k + 1]))"
    return Formula(
        ring_texts="regexp_extract_all($text, '[(]([^()]++)[)]')",
        numbers="transform($ring_texts, _ring_text -> regexp_extract_all(_ring_text, '[-+.0-9eE]++', 0))",
        points=f"transform($numbers, _numbers -> transform(sequence(0, size(_numbers) - 2, 2), _k -> {point}))",
        closed="get(filter(array($points), _all -> forall(_all, _one -> _one[0] = element_at(_one, -1))), 0)",
        rings=f"if($text RLIKE {raw_sql_literal(pattern)}, $closed, NULL)",
    )


def box_wkt_sql(xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """Return SQL that formats a bounding box as a WKT POLYGON with vertices in the order NW, SW, SE, NE, NW."""
    west, south, east, north = map(plain_number_sql, (xmin, ymin, xmax, ymax))
    corners = [
        (west, north),
        (west, south),
        (east, south),
        (east, north),
        (west, north),
    ]
    points = " || ',' || ".join(f"{x} || ' ' || {y}" for x, y in corners)
    return f"'POLYGON((' || {points} || '))'"
