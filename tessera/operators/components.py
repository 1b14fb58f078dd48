"""Weakly connected components by alternating large-star and small-star rounds.

Each component is named by its largest vertex id.  The edge set is
rewritten round by round (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014, here with "largest" in place of
"smallest"):

* large-star: every vertex u links each *smaller* neighbour to the largest
  id in u's closed neighbourhood;
* small-star: every vertex u links itself and each *larger* neighbour to
  the largest id among them.

Both steps are a ``groupBy`` (the neighbourhood maximum, partially
aggregated, so a hub costs one row per task) and a join of that maximum
back onto the edges; no neighbour list is ever gathered.  The rounds stop
when the edges form stars around each component's largest vertex, which
takes O(log^2 n) rounds.  Each round's edges are checkpointed, so plans
stay one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_root


def _pairs(edges: DataFrame) -> DataFrame:
    """Undirected edges as ``(a, b)`` with a < b, without self-loops or repeats."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .distinct())


def _large_star(pairs: DataFrame) -> DataFrame:
    sym = pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        pairs.select(F.col("b").alias("u"), F.col("a").alias("v")))
    top = sym.groupBy("u").agg(F.max("v").alias("m"))
    top = top.select("u", F.greatest("m", "u").alias("m"))
    # The largest vertex of a component collects its edges as they are
    # rewired; this inner join lets adaptive execution split that key's
    # partition rather than paying a hot-key scan every round.
    linked = sym.where(F.col("v") < F.col("u")).join(top, "u").select("v", "m")
    return (linked.where(F.col("v") != F.col("m"))
            .select(F.least("v", "m").alias("a"), F.greatest("v", "m").alias("b")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    top = pairs.groupBy(F.col("a").alias("u")).agg(F.max("b").alias("m"))
    joined = pairs.join(top, pairs["a"] == top["u"])
    linked = joined.select(F.col("b").alias("v"), "m").unionByName(
        top.select(F.col("u").alias("v"), "m"))
    return (linked.where(F.col("v") != F.col("m"))
            .select(F.least("v", "m").alias("a"), F.greatest("v", "m").alias("b")).distinct())


def _unsettled(pairs: DataFrame) -> bool:
    """Whether some vertex has two larger neighbours, or one that has a larger one itself."""
    below = pairs.groupBy("a").agg(F.count("*").alias("n"))
    split = below.where("n > 1").select(F.col("a").alias("b"))
    chained = pairs.select("b").join(below.select(F.col("a").alias("b")), "b", "left_semi")
    return bool(split.unionByName(chained).take(1))


def weak_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(id, component)``: each vertex with the largest id of its weakly connected component.

    ``vertices`` is ``(id)`` and must include every edge endpoint; a vertex
    without edges is its own component.
    """
    ensure_checkpoint_root(edges.sparkSession)
    pairs = _pairs(edges).checkpoint(eager=True)
    for _ in range(max_rounds):
        if not _unsettled(pairs):
            break
        pairs = _small_star(_large_star(pairs)).checkpoint(eager=True)
    else:
        raise RuntimeError("components did not settle within max_rounds")
    leaf_to_root = pairs.groupBy(F.col("a").alias("id")).agg(F.max("b").alias("component"))
    return (vertices.select("id").distinct().join(leaf_to_root, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
