"""Global row positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Here the rows are range-partitioned and sorted by the ordering keys
instead; each partition counts its rows, a running total over the
per-partition counts (one row per partition) gives each partition its first
position, and every row adds its offset within the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_root

# monotonically_increasing_id() keeps the row index in the low 33 bits.
_ROW_INDEX_BITS = 33


def dense_positions(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (break ties with a unique column) for
    the positions to be repeatable.  The result keeps the sorted layout:
    partitions come in ascending position order.
    """
    mid = "_tessera_mid"
    ensure_checkpoint_root(df.sparkSession)
    # Counting and numbering must see one and the same sort: another evaluation may
    # choose other range bounds.
    ordered = df.orderBy(*order).withColumn(mid, F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col(mid), _ROW_INDEX_BITS)
    index = F.col(mid).bitwiseAND(F.lit((1 << _ROW_INDEX_BITS) - 1))
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition; the running total is computed over that tiny frame.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    positioned = (ordered.withColumn("_part", part)
                  .join(F.broadcast(offsets), "_part")
                  .withColumn(name, (F.col("_offset") + index + 1).cast("bigint"))
                  .drop("_part", "_offset", mid))
    return positioned
