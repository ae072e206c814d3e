"""String helpers for parsing numbers and CSV fields, and for quoting and sanitizing names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII decimal with optional sign, fraction and exponent. Spark's cast alone would also accept NaN,
# Infinity, hexadecimal, type suffixes and surrounding whitespace.
NUMBER_PATTERN = r"[-+]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][-+]?+[0-9]++)?+"

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


def raw_sql_literal(text: str) -> str:
    """Return ``text`` as a raw SQL literal, in which backslashes are not escapes. It must not contain single quotes."""
    return f"r'{text}'"


def quoted_name(name: str) -> str:
    """Quote a column name with backticks so that Spark does not interpret dots as field access."""
    return "`" + name.replace("`", "``") + "`"


def parse_number(text: Column) -> Column:
    """Parse a decimal number as a double, returning null for any other text."""
    return F.when(text.rlike(rf"\A{NUMBER_PATTERN}\z"), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer, returning null on overflow or for any other text."""
    return F.when(text.rlike(r"\A[-+]?[0-9]++\z"), text.try_cast("long"))


def plain_number_sql(value: str) -> str:
    """Return SQL that formats a double losslessly, omitting the fraction and exponent for whole numbers."""
    return f"if(rint({value}) = {value} AND abs({value}) < 1E18D, string(floor({value})), string({value}))"


def sanitize_path_segment(name: Column) -> Column:
    """Convert any string to a single safe path segment. Sanitized names get a hash suffix to avoid collisions."""
    is_safe = name.rlike(r"\A[a-z0-9][a-z0-9_]{0,63}\z")
    slug = F.regexp_replace(F.left(name, F.lit(64)), "[^A-Za-z0-9]", "-")
    return F.when(is_safe, name).otherwise(
        F.concat_ws("-", slug, F.left(F.sha2(name, 256), F.lit(16)))
    )


def split_csv(line: Column) -> Column:
    """Split a CSV line into fields and unquote them. An unclosed quote extends to the end of the line."""
    field_pattern = F.lit(rf',((?:"{_QUOTED_CONTENT_PATTERN})?+[^,]*+)')
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), field_pattern)
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"?', "$1"),
        F.lit('""'),
        F.lit('"'),
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
