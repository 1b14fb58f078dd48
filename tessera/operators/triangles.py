"""Triangles of an undirected graph.

Every edge points from its end with fewer neighbours to the other.  A vertex then
has at most sqrt(2 * edges) out-edges, hubs included, so the pairs of out-edges
that may close a triangle stay few, and each triangle is found exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.skew import hot_keys, join_salting_hot_keys
from tessera.session import ensure_checkpoint_root

# Distinct neighbours and triangles of every endpoint of the edge log.
TRIANGLE_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM links WHERE dst IS NOT NULL AND src <> dst),
v AS (SELECT src AS id FROM links WHERE dst IS NOT NULL UNION SELECT dst FROM links WHERE dst IS NOT NULL),
n AS (SELECT id, count(*) AS n FROM (SELECT a AS id FROM e UNION ALL SELECT b FROM e) GROUP BY id),
t AS (SELECT x.a, x.b, y.b AS c FROM e x JOIN e y ON x.b = y.a JOIN e z ON z.a = x.a AND z.b = y.b),
c AS (SELECT id, count(*) AS n FROM (SELECT a AS id FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t) GROUP BY id)
SELECT v.id, coalesce(n.n, 0) AS n_neighbors, coalesce(c.n, 0) AS n_triangles FROM v LEFT JOIN n USING (id) LEFT JOIN c USING (id)
"""


def triangle_counts(edges: DataFrame) -> DataFrame:
    """``(id, n_neighbors, n_triangles)`` of every endpoint; direction, repeats and self-loops are disregarded."""
    ensure_checkpoint_root(edges.sparkSession)
    upward = F.col("src") <= F.col("dst")
    known = edges.select(F.when(upward, F.col("src")).otherwise(F.col("dst")).alias("a"), F.when(upward, F.col("dst")).otherwise(F.col("src")).alias("b")).distinct().checkpoint()
    # Self-loops add no neighbour, but their vertices count.
    degree = (known.select(F.explode(F.array("a", "b")).alias("id"), (F.col("a") != F.col("b")).alias("is_pair"))
              .groupBy("id").agg(F.count_if("is_pair").alias("n_neighbors")).checkpoint())
    pairs = known.where("a <> b")
    ends = join_salting_hot_keys(pairs, degree.withColumnRenamed("n_neighbors", "na"), "a", "id", hot_keys(pairs, "a"))
    ends = join_salting_hot_keys(ends, degree.withColumnRenamed("n_neighbors", "nb"), "b", "id", hot_keys(pairs, "b"))
    a, b = (F.struct(F.col(n).alias("n"), F.col(v).alias("id")) for n, v in (("na", "a"), ("nb", "b")))
    pointed = ends.select(F.least(a, b)["id"].alias("u"), F.greatest(a, b).alias("v")).checkpoint()
    # Each out-neighbour v of u gets the list of those after it; those that v points to as well close a triangle.
    listed = pointed.groupBy("u").agg(F.sort_array(F.collect_list("v"))["id"].alias("out"))
    after = (listed.select("u", "out", F.posexplode("out").alias("place", "v")).where(F.col("place") + 1 < F.size("out"))
             .select("u", "v", F.slice("out", F.col("place") + 2, F.size("out")).alias("after")))
    closed = (after.join(listed.select(F.col("u").alias("v"), "out"), "v")
              .select("u", "v", F.explode(F.array_intersect("after", "out")).alias("w")))
    found = (closed.select(F.explode(F.array("u", "v", "w")).alias("id"))
             .groupBy("id").agg(F.count("*").alias("n_triangles")))
    return degree.join(found, "id", "left").select("id", "n_neighbors", F.coalesce("n_triangles", F.lit(0)).cast("bigint").alias("n_triangles"))
