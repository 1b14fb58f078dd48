"""Betweenness of all vertices, from the shortest paths that start at some of them.

A search forward from all sources at once counts shortest paths; a pass backward over
its stored levels adds up how much each vertex contributes to those beyond it (Brandes,
"A faster algorithm for betweenness centrality", 2001).  No path is ever listed.

Sources are taken in groups of up to ``GROUP``.  A vertex has one row for each group that
reaches it, with a column for each source, so an edge carries one row for them all.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tessera.operators.degree import vertex_set
from tessera.operators.ranking import dense_positions
from tessera.operators.skew import BROADCAST_ROWS, EdgeJoin
from tessera.session import ensure_checkpoint_root, work_dir
from tessera.sources.sinks import snapshot_stage

GROUP = 20


def _any(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c) != 0 for c in columns])


def shortest_path_levels(join: EdgeJoin, sources: DataFrame, width: int, folder: str) -> list[tuple[DataFrame, int]]:
    """For each distance from 0 on, the vertices at it with their number of shortest paths from each source, and the count of rows.

    ``sources`` is ``(part, id, place)``: a source's group, and its place there, below ``width``.
    A stored step also has the vertices found before, with the sources that ``reached`` them as bits.
    """
    paths, levels, no_bits = [f"paths{i}" for i in range(width)], [], F.lit(0).cast("bigint")
    step = sources.select("part", "id", F.expr("shiftleft(1L, place)").alias("reached"), *[F.when(F.col("place") == i, 1.0).otherwise(0.0).alias(p) for i, p in enumerate(paths)])
    while True:
        counted = Observation()  # filled while the step is stored
        step = snapshot_stage(step.observe(counted, F.count_if(_any(paths)).alias("rows")), f"{folder}/level={len(levels):05d}")
        latest, rows = step.where(_any(paths)).select("part", "id", *paths), counted.get["rows"]
        if not rows:
            return levels
        levels.append((latest, rows))
        ways = join(latest, "src", "id", rows).groupBy("part", F.col("dst").alias("id")).agg(*[F.sum(p).alias(p) for p in paths])
        both = step.select("part", "id", "reached").join(ways, ["part", "id"], "full").withColumn("reached", F.coalesce("reached", no_bits))
        first = [F.when(F.col("reached").bitwiseAND(F.lit(1 << i)) == 0, F.coalesce(p, F.lit(0.0))).otherwise(0.0).alias(p) for i, p in enumerate(paths)]
        found = reduce(Column.bitwiseOR, [F.when(F.col(p) > 0, F.lit(1 << i).cast("bigint")).otherwise(no_bits) for i, p in enumerate(paths)])
        step = both.select("part", "id", F.col("reached").bitwiseOR(found).alias("reached"), *first)


def betweenness(edges: DataFrame, sources: DataFrame | Callable[[DataFrame], DataFrame], broadcast_rows: int | None = None) -> DataFrame:
    """``(id, betweenness)`` for every endpoint of ``edges`` (src, dst).

    For each of ``sources`` (id) and each vertex it reaches, the vertices between get
    the fraction of shortest directed paths that pass through them; the sum is scaled by
    vertices to sources.  With every vertex a source it is exact.  Repeats and self-loops change nothing.
    ``sources`` may also be a function that chooses them from all vertices ``(id)``.  ``edges`` are read once.
    """
    spark = edges.sparkSession
    ensure_checkpoint_root(spark)
    known = edges.select("src", "dst").distinct().checkpoint(eager=True)
    pairs, vertices = known.where("src != dst"), vertex_set(known).checkpoint(eager=True)
    sources = sources(vertices) if callable(sources) else sources
    folder = work_dir(spark, "betweenness")
    sources = dense_positions(sources.select("id").distinct(), [F.col("id")], "place").checkpoint(eager=True)
    n_sources = sources.count()
    if not n_sources:
        return vertices.select("id", F.lit(0.0).alias("betweenness"))
    width = min(GROUP, n_sources)
    paths, shares, parts = ([f"{kind}{i}" for i in range(width)] for kind in ("paths", "share", "part_of"))
    placed = sources.select("id", F.floor((F.col("place") - 1) / width).alias("part"), ((F.col("place") - 1) % width).cast("int").alias("place"))
    beyond, stored = None, []
    with EdgeJoin(pairs, BROADCAST_ROWS // 8 if broadcast_rows is None else broadcast_rows) as join:
        for level, rows in reversed(shortest_path_levels(join, placed, width, folder)[1:]):
            if beyond is None:
                own = level.select("*", *[F.lit(0.0).alias(s) for s in shares])
            else:
                # Each shortest path to a vertex beyond carries an equal part of that vertex and of all that lies behind it.
                sent = beyond.select("part", "id", *[F.when(F.col(p) > 0, (1 + F.col(s)) / F.col(p)).otherwise(0.0).alias(x) for p, s, x in zip(paths, shares, parts)])
                back = join(sent, "dst", "id", rows_beyond).groupBy("part", F.col("src").alias("id")).agg(*[F.sum(x).alias(x) for x in parts])
                own = level.join(back, ["part", "id"], "left").select("part", "id", *paths, *[(F.col(p) * F.coalesce(x, F.lit(0.0))).alias(s) for p, s, x in zip(paths, shares, parts)])
            stored.append(f"{folder}/share={len(stored):05d}")
            beyond, rows_beyond = snapshot_stage(own, stored[-1]), rows
    if not stored:
        return vertices.select("id", F.lit(0.0).alias("betweenness"))
    total = spark.read.schema(beyond.schema).parquet(*stored).groupBy("id").agg(F.sum(reduce(Column.__add__, map(F.col, shares))).alias("share"))
    return vertices.join(total, "id", "left").select("id", F.coalesce(F.col("share") * (vertices.count() / n_sources), F.lit(0.0)).alias("betweenness"))
