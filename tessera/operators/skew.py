"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task.  When a single vertex
owns a third of the edges, that task does a third of the work.
:func:`hot_keys` finds the keys that hold at least ``hot_fraction`` of the big
side (exactly, with a partially aggregated count, so at most
``1 / hot_fraction`` keys qualify).  :func:`join_salting_hot_keys` spreads the
rows of those keys over many salts and repeats their few lookup rows once a
salt, so all rows go through one join and the big side is computed once.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

DEFAULT_HOT_FRACTION = 0.01
#: Parts that a hot key's rows are spread over; with keys of at least 1%, a part holds under 1% of all rows.
SALTS = 128


def hot_keys(df: DataFrame, key: str, hot_fraction: float = DEFAULT_HOT_FRACTION) -> list:
    """Keys of ``df`` that hold at least ``hot_fraction`` of its rows.

    At most ``1 / hot_fraction`` keys can qualify, so one job takes that
    many keys with the largest counts (a distributed top-k) while observing
    the total row count, and keeps those at or above the threshold.
    """
    limit = math.ceil(1 / hot_fraction)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = Observation("hot_keys_total")
    top = (counts.observe(total, F.sum("_n").alias("rows"))
           .orderBy(F.desc("_n")).limit(limit).collect())
    rows = total.get["rows"] or 0
    if rows == 0:
        return []
    return [r[key] for r in top if r["_n"] >= hot_fraction * rows]


def salted_rows(df: DataFrame, key: str, hot: list, salts: int = SALTS) -> DataFrame:
    """``df`` with a ``_salt``: a hash of the row for hot keys, so a repeated task sends it to the same place; else 0."""
    if not hot:
        return df.withColumn("_salt", F.lit(0).cast("bigint"))
    spread = F.pmod(F.xxhash64(*df.columns), F.lit(salts))
    return df.withColumn("_salt", F.when(F.col(key).isin(hot), spread).otherwise(0).cast("bigint"))


def salted_lookup(df: DataFrame, key: str, hot: list, salts: int = SALTS) -> DataFrame:
    """``df`` with a ``_salt``: rows of hot keys once for every salt, other rows once."""
    if not hot:
        return df.withColumn("_salt", F.lit(0).cast("bigint"))
    every = F.when(F.col(key).isin(hot), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    return df.withColumn("_salt", F.explode(every.cast("array<bigint>")))


def join_salting_hot_keys(big: DataFrame, small: DataFrame, big_key: str, small_key: str, hot: list,
                          how: str = "inner") -> DataFrame:
    """Join ``big`` to ``small`` on ``big[big_key] == small[small_key]`` without a hot reducer.

    ``hot`` lists the keys to spread (see :func:`hot_keys`).  ``small`` should
    hold at most a few rows per key (a lookup table such as degrees or
    labels).  ``how`` is ``inner`` or ``left`` (big side kept).  The result has
    the columns of ``big`` followed by those of ``small`` other than
    ``small_key``.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    lookup = small.withColumnRenamed(small_key, "_join_key")
    same_key = F.col(big_key) == F.col("_join_key")
    if not hot:
        return big.join(lookup, same_key, how).drop("_join_key")
    repeated = salted_lookup(lookup, "_join_key", hot).withColumnRenamed("_salt", "_lookup_salt")
    joined = salted_rows(big, big_key, hot).join(repeated, same_key & (F.col("_salt") == F.col("_lookup_salt")), how)
    return joined.drop("_join_key", "_salt", "_lookup_salt")


#: A lookup side of at most this many counted rows is sent to all tasks.
BROADCAST_ROWS = 1_000_000


class EdgeJoin:
    """Joins of one stored edge table with lookup rows whose number is known.

    Few rows are broadcast; more are joined by shuffle, with the edges' hot keys
    salted.  Hot keys are looked for once a key, and only if a join needs them.

    In a ``with`` block, which suits searches of many rounds, the edges are dealt out
    and sorted once a key and kept so until its end: joins only shuffle their lookup rows.
    """

    def __init__(self, edges: DataFrame, broadcast_rows: int | None = None):
        self.edges, self.limit, self.hot = edges, BROADCAST_ROWS if broadcast_rows is None else broadcast_rows, {}
        self.keeps, self.kept = False, {}

    def __enter__(self) -> EdgeJoin:
        self.keeps = True
        return self

    def __exit__(self, *_) -> None:
        self.keeps = False
        for edges in self.kept.values():
            edges.unpersist()
        self.kept.clear()

    def __call__(self, lookup: DataFrame, edge_key: str, lookup_key: str, rows: int) -> DataFrame:
        """The edges that have a lookup row, with its other columns."""
        if rows <= self.limit:
            lookup = lookup.withColumnRenamed(lookup_key, "_join_key")
            return self.edges.join(F.broadcast(lookup), F.col(edge_key) == F.col("_join_key")).drop("_join_key")
        if edge_key not in self.hot:
            self.hot[edge_key] = hot_keys(self.edges, edge_key)
        if self.keeps:
            hot = self.hot[edge_key]
            if edge_key not in self.kept:
                parts = int(self.edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
                dealt = salted_rows(self.edges, edge_key, hot).repartition(parts, edge_key, "_salt").sortWithinPartitions(edge_key, "_salt")
                self.kept[edge_key] = dealt.persist(StorageLevel.MEMORY_AND_DISK)
                self.kept[edge_key].count()  # its partitioning is only known once it is stored
            repeated = salted_lookup(lookup.withColumnRenamed(lookup_key, "_join_key"), "_join_key", hot).withColumnRenamed("_salt", "_lookup_salt")
            same = (F.col(edge_key) == F.col("_join_key")) & (F.col("_salt") == F.col("_lookup_salt"))
            return self.kept[edge_key].join(repeated.hint("merge"), same).drop("_join_key", "_salt", "_lookup_salt")
        return join_salting_hot_keys(self.edges, lookup, edge_key, lookup_key, self.hot[edge_key])
