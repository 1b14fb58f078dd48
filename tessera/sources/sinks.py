"""Text and snapshot sinks.

``write_delimited`` renders rows as text lines (``k<TAB>v``, ``i j<TAB>v``,
``k,v`` or ``(a,b)``) with built-in string expressions.  ``snapshot_stage``
saves an intermediate DataFrame as Parquet and reads it back, which both
cuts the lineage and lets a stopped job resume from the saved stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SUCCESS = "_SUCCESS"


def as_text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def styled_line(columns: Sequence[str | Column], style: str) -> Column:
    """A result row rendered in one of the supported text layouts.

    ``tab``: ``k<TAB>v``; ``comma``: ``k,v``; ``cell``: ``i j<TAB>v`` for
    matrix cells; ``tuple``: ``(a,b)``.
    """
    cols = [as_text(c) for c in columns]
    if style == "tab":
        return F.concat_ws("\t", *cols)
    if style == "comma":
        return F.concat_ws(",", *cols)
    if style == "cell":
        return F.concat(F.concat_ws(" ", *cols[:-1]), F.lit("\t"), cols[-1])
    if style == "tuple":
        return F.concat(F.lit("("), F.concat_ws(",", *cols), F.lit(")"))
    raise ValueError(f"unknown text style {style!r}")


def write_delimited(df: DataFrame, path: str, columns: Sequence[str | Column], style: str = "comma",
                    order_by: Sequence[str | Column] | None = None) -> None:
    """Write rows as text lines; with ``order_by`` the files hold the rows in that order."""
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    out.select(styled_line(columns, style).alias("value")).write.mode("overwrite").text(path)


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Read text written by :func:`write_delimited` back with a fixed schema."""
    return spark.read.schema(schema).option("sep", sep).option("mode", "FAILFAST").csv(path)


def snapshot_stage(df: DataFrame, path: str) -> DataFrame:
    """Save ``df`` as Parquet at ``path`` and return the saved copy."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _filesystem(spark: SparkSession, path: str):
    """The Hadoop filesystem that serves ``path`` for this session (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Parquet snapshot at ``path`` was fully written (has its success marker).

    Checked through the session's Hadoop filesystem, so it works for any
    store the cluster writes to, not just local disks.
    """
    marker, fs = _filesystem(spark, path.rstrip("/") + "/" + _SUCCESS)
    return bool(fs.exists(marker))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    hpath, fs = _filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())
