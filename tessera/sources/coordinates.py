"""Comma-separated numeric text: matrix triples and 2-D points.

Both take a line table ``(path, line_no, line)``.  Matrix lines are
``i,j,value``; point lines are ``x,y``.  Fields are trimmed of spaces and
further fields are ignored.  ``on_bad='error'`` fails the read on the first
unparsable line (checking every field, even ones a later step would not
read); ``on_bad='null'`` keeps the row with NULL fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.parse import comma_fields, parse_int64

# A decimal number (optional sign, digits with an optional fraction, optional exponent), NaN or an infinity.
DECIMAL_PATTERN = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"

#: A centroid file with more lines than this is taken for a mistake.
MOST_CENTROIDS = 100_000


def parse_double(token: Column) -> Column:
    """Trim spaces and parse a decimal number; NULL when it is not one."""
    t = F.trim(token)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def _guard(df: DataFrame, fields: list[str], on_bad: str) -> DataFrame:
    if on_bad == "null":
        return df
    if on_bad != "error":
        raise ValueError("on_bad must be 'error' or 'null'")
    ok = F.lit(True)
    for f in fields:
        ok = ok & F.col(f).isNotNull()
    msg = F.concat(F.lit("unparsable line "), F.col("path"), F.lit(":"), F.col("line_no").cast("string"))
    return df.where(F.assert_true(ok, msg).isNull())


def read_matrix_lines(lines: DataFrame, on_bad: str = "error") -> DataFrame:
    """``(i, j, value)`` from ``i,j,value`` lines."""
    f = comma_fields(F.col("line"))
    parsed = lines.select("path", "line_no", parse_int64(F.get(f, 0)).alias("i"),
                          parse_int64(F.get(f, 1)).alias("j"), parse_double(F.get(f, 2)).alias("value"))
    return _guard(parsed, ["i", "j", "value"], on_bad).select("i", "j", "value")


def read_point_lines(lines: DataFrame, on_bad: str = "error") -> DataFrame:
    """``(path, line_no, x, y)`` from ``x,y`` lines; ``(path, line_no)`` is the point's position."""
    f = comma_fields(F.col("line"))
    parsed = lines.select("path", "line_no", parse_double(F.get(f, 0)).alias("x"),
                          parse_double(F.get(f, 1)).alias("y"))
    return _guard(parsed, ["x", "y"], on_bad)


def read_centroid_lines(lines: DataFrame) -> list[tuple[int, float, float]]:
    """An initial centroid list from ``x,y`` lines: cid numbers the lines in order from 0.

    A centroid list is a short, caller-provided file; it is collected, and one of
    more than ``MOST_CENTROIDS`` lines is refused.
    """
    rows = read_point_lines(lines).orderBy("path", "line_no").limit(MOST_CENTROIDS + 1).collect()
    if len(rows) > MOST_CENTROIDS:
        raise ValueError(f"more than {MOST_CENTROIDS} centroids")
    return [(i, float(r["x"]), float(r["y"])) for i, r in enumerate(rows)]
