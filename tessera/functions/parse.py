"""Column expressions that parse raw text fields.

All parsing stays in built-in expressions so that it runs inside
whole-stage code generation; nothing here calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer token: optional minus sign, then digits only.
INT_TOKEN_PATTERN = r"^-?[0-9]+\z"


def strip_spaces(token: Column) -> Column:
    """Trim space characters (only spaces, not tabs) from both ends."""
    return F.trim(token)


def parse_int64(token: Column) -> Column:
    """Trim spaces and parse a base-10 signed 64-bit integer; NULL when it is not one.

    Decimals such as ``12.0``, signs other than a leading minus, inner spaces
    and values outside the 64-bit range all give NULL.
    """
    t = strip_spaces(token)
    return F.when(t.rlike(INT_TOKEN_PATTERN), t.try_cast("bigint"))


def drop_trailing_cr(line: Column) -> Column:
    """Remove one carriage return at the very end of a line, if present."""
    return F.regexp_replace(line, r"\r\z", "")


def comma_fields(line: Column) -> Column:
    """Split a line on commas, keeping empty and trailing fields."""
    return F.split(drop_trailing_cr(line), ",", -1)


def adjacency_tokens(line: Column) -> Column:
    """Comma-split tokens of an adjacency line, trimmed of spaces, empty ones dropped."""
    return F.filter(F.transform(F.split(line, ",", -1), lambda t: F.trim(t)),
                    lambda t: t != F.lit(""))
