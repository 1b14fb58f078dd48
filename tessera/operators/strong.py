"""Strongly connected components by colouring and backward search.

Vertices that no edge enters or no edge leaves are alone and fall away first.
Then every vertex takes the largest id that reaches it as its colour.  The vertex
that gave its name to a colour, and those of the colour from which it can be
reached, are one component, as both paths exist.  What is left is split by colour
and coloured again, until no edge remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tessera.operators.bfs import multi_source_bfs
from tessera.session import ensure_checkpoint_root

#: Times that vertices on the rim are taken off before colouring; the result does not depend on it.
TRIMS = 3


def _trimmed(edges: DataFrame) -> DataFrame:
    """Edges whose source is entered and whose target is left by some edge."""
    entered = edges.select(F.col("dst").alias("src")).distinct()
    left = edges.select(F.col("src").alias("dst")).distinct()
    return edges.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst")


def largest_reaching(edges: DataFrame) -> DataFrame:
    """``(id, color)``: the largest id from which each endpoint can be reached, its own included.

    Only vertices whose colour changed in a round send it on in the next one.
    """
    colors = (edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
              .select("id", F.col("id").alias("color"), F.lit(True).alias("changed")).checkpoint())
    rnd, n_changed = 0, 1
    while n_changed:
        rnd += 1
        senders = colors.where("changed").select(F.col("id").alias("src"), "color")
        heard = edges.join(senders, "src").groupBy(F.col("dst").alias("id")).agg(F.max("color").alias("best"))
        changed = F.coalesce(F.col("best") > F.col("color"), F.lit(False))
        seen = Observation(f"colors_{rnd}")
        colors = (colors.join(heard, "id", "left").select("id", F.greatest("color", "best").alias("color"), changed.alias("changed"))
                  .observe(seen, F.count_if("changed").alias("n")).checkpoint())
        n_changed = seen.get["n"]
    return colors.select("id", "color")


def strong_components(edges: DataFrame) -> DataFrame:
    """``(id, component)``: each endpoint with the largest id of its strongly connected component."""
    ensure_checkpoint_root(edges.sparkSession)
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    open_edges, found = edges.where("src <> dst").select("src", "dst").distinct().checkpoint(), []
    while True:
        for _ in range(TRIMS):
            open_edges = _trimmed(open_edges).checkpoint()
        if open_edges.isEmpty():
            break
        colors = largest_reaching(open_edges)
        inside = (open_edges.join(colors.withColumnRenamed("id", "src"), "src")
                  .join(colors.select(F.col("id").alias("dst"), F.col("color").alias("dst_color")), "dst")
                  .where("color = dst_color").select("src", "dst").checkpoint())
        roots = colors.where("id = color").select("id", F.col("id").alias("label"))
        settled = multi_source_bfs(inside.select(F.col("dst").alias("src"), F.col("src").alias("dst")), roots).select("id", "label")
        found.append(settled)
        done = settled.select("id")
        open_edges = (inside.join(done.withColumnRenamed("id", "src"), "src", "left_anti")
                      .join(done.withColumnRenamed("id", "dst"), "dst", "left_anti").select("src", "dst").checkpoint())
    named = vertices.withColumn("label", F.lit(None).cast("bigint"))
    for settled in found:
        named = named.unionByName(settled)
    return named.groupBy("id").agg(F.max("label").alias("component")).select("id", F.coalesce("component", "id").alias("component"))
