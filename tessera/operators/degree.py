"""Degree statistics of directed edge frames ``(src, dst)``.

Every aggregation here is a plain ``groupBy``: Spark computes partial
counts inside each map task and shuffles one row per key and task, so a
hub vertex that owns a large share of the edges costs one partial row per
task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import dense_positions
from tessera.operators.skew import hot_keys, join_salting_hot_keys
from tessera.session import ensure_checkpoint_root

# Out-degree per source vertex over the edge log (rows with a NULL target are not edges).
OUT_DEGREE_SQL = """
SELECT src AS id, count(*) AS out_degree
FROM links WHERE dst IS NOT NULL
GROUP BY src
"""

# In-degree per target vertex over the edge log.
IN_DEGREE_SQL = """
SELECT dst AS id, count(*) AS in_degree
FROM links WHERE dst IS NOT NULL
GROUP BY dst
"""

# Histogram of out-degrees over the edge log.
LINK_DEGREE_HISTOGRAM_SQL = """
SELECT out_degree AS degree, count(*) AS n_vertices
FROM (SELECT src, count(*) AS out_degree FROM links WHERE dst IS NOT NULL GROUP BY src)
GROUP BY out_degree
"""

# Distinct endpoints of the edges of the edge log.
VERTEX_SET_SQL = """
SELECT src AS id FROM links WHERE dst IS NOT NULL
UNION
SELECT dst AS id FROM links WHERE dst IS NOT NULL
"""

# Out- and in-degree side by side for every endpoint.
VERTEX_DEGREES_SQL = """
WITH e AS (SELECT src, dst FROM links WHERE dst IS NOT NULL),
o AS (SELECT src AS id, count(*) AS n FROM e GROUP BY src),
i AS (SELECT dst AS id, count(*) AS n FROM e GROUP BY dst)
SELECT coalesce(o.id, i.id) AS id, coalesce(o.n, 0) AS out_degree, coalesce(i.n, 0) AS in_degree
FROM o FULL OUTER JOIN i ON o.id = i.id
"""

# Distinct directed edges with sighting counts and first/last observation.
DISTINCT_EDGES_SQL = """
SELECT src, dst, count(*) AS n_rows, min(added_at) AS first_added_at, max(added_at) AS last_added_at
FROM links WHERE dst IS NOT NULL
GROUP BY src, dst
"""

# The 20 vertices with the most out-edges, ties by id.
TOP_HUBS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY out_degree DESC, id) AS INTEGER) AS rank, id, out_degree
FROM (SELECT src AS id, count(*) AS out_degree FROM links WHERE dst IS NOT NULL GROUP BY src)
QUALIFY rank <= 20
"""

# Per UTC day: edge rows observed and distinct edges seen for the first time.
DAILY_NEW_EDGES_SQL = """
WITH e AS (SELECT src, dst, CAST(timezone('UTC', added_at) AS DATE) AS day FROM links WHERE dst IS NOT NULL),
rows_per_day AS (SELECT day, count(*) AS n_rows FROM e GROUP BY day),
firsts AS (SELECT min(day) AS day FROM e GROUP BY src, dst),
new_per_day AS (SELECT day, count(*) AS n_new FROM firsts GROUP BY day)
SELECT r.day, r.n_rows, coalesce(n.n_new, 0) AS n_new
FROM rows_per_day r LEFT JOIN new_per_day n ON r.day = n.day
"""

# Two-edge walks from each source: sum of the out-degrees of its edges' targets.
TWO_HOP_WALKS_SQL = """
WITH e AS (SELECT src, dst FROM links WHERE dst IS NOT NULL),
d AS (SELECT src AS id, count(*) AS out_degree FROM e GROUP BY src)
SELECT d.id, d.out_degree, coalesce(w.walks, 0) AS walks
FROM d LEFT JOIN (
  SELECT e.src AS id, sum(d2.out_degree) AS walks
  FROM e JOIN d AS d2 ON e.dst = d2.id GROUP BY e.src) w ON d.id = w.id
"""

# Out-degree histogram per feed.
DEGREE_BY_FEED_SQL = """
SELECT feed, out_degree AS degree, count(*) AS n_vertices
FROM (SELECT feed, src, count(*) AS out_degree FROM links WHERE dst IS NOT NULL GROUP BY feed, src)
GROUP BY feed, out_degree
"""


def link_edges(links: DataFrame) -> DataFrame:
    """Edges of the edge log: its rows whose target is known."""
    return links.where(F.col("dst").isNotNull())


def out_degree(edges: DataFrame, name: str = "out_degree") -> DataFrame:
    """``(id, out_degree)``: edge rows per source, repeats and self-loops included."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias(name))


def in_degree(edges: DataFrame, name: str = "in_degree") -> DataFrame:
    """``(id, in_degree)``: edge rows per target."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias(name))


def degree_histogram(degrees: DataFrame, degree_col: str = "out_degree") -> DataFrame:
    """``(degree, n_vertices)``: how many vertices have each degree."""
    return (degrees.groupBy(F.col(degree_col).cast("bigint").alias("degree"))
            .agg(F.count(F.lit(1)).alias("n_vertices")))


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Out-degree histogram of an edge frame, in one plan."""
    return degree_histogram(out_degree(edges))


def vertex_set(edges: DataFrame) -> DataFrame:
    """``(id)``: distinct endpoints of the edges."""
    return (edges.select(F.explode(F.array("src", "dst")).alias("id"))
            .distinct())


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """``(id, out_degree, in_degree)`` for every endpoint, 0 where absent.

    Both degrees come from one aggregation over the exploded endpoint
    roles, so the edges are scanned and shuffled once.
    """
    roles = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
    )).alias("r")).select("r.*")
    return roles.groupBy("id").agg(F.sum("o").cast("bigint").alias("out_degree"),
                                   F.sum("i").cast("bigint").alias("in_degree"))


def distinct_edges(edges: DataFrame) -> DataFrame:
    """``(src, dst, n_rows, first_added_at, last_added_at)`` per distinct edge."""
    return edges.groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("added_at").alias("first_added_at"),
        F.max("added_at").alias("last_added_at"))


def top_out_degree(edges: DataFrame, k: int = 20) -> DataFrame:
    """``(rank, id, out_degree)`` of the k largest out-degrees, ties by id.

    The cut is a distributed top-k (each task keeps its own k best); only
    the k survivors are numbered.
    """
    best = out_degree(edges).orderBy(F.desc("out_degree"), F.asc("id")).limit(k)
    return dense_positions(best, [F.desc("out_degree"), F.asc("id")], "rank").select(
        F.col("rank").cast("int").alias("rank"), "id", "out_degree")


def in_degree_ranking(edges: DataFrame) -> DataFrame:
    """``(id, in_degree, rank)`` for every target, rank 1 for the most linked.

    Ties are broken by ascending id, so ranks are unique and gapless.  The
    rank is computed over a range-partitioned sort, never in one task.
    """
    return dense_positions(in_degree(edges), [F.desc("in_degree"), F.asc("id")], "rank").select(
        "id", "in_degree", "rank")


def two_hop_walks(edges: DataFrame) -> DataFrame:
    """``(id, out_degree, walks)``: walks of exactly two edges from each source.

    walks(u) is the sum of out_degree(x) over u's edges (u, x).  Edges are
    first collapsed to ``(src, dst, multiplicity)`` so that repeated edges
    meet the degree table once, and saved, as they are read twice; hub targets
    are salted so that no task receives all edges into a hub.
    """
    ensure_checkpoint_root(edges.sparkSession)
    deg = out_degree(edges)
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m")).checkpoint()
    joined = join_salting_hot_keys(pairs, deg.withColumnRenamed("out_degree", "d"), "dst", "id", hot_keys(pairs, "dst"))
    walks = joined.groupBy("src").agg(F.sum(F.col("m") * F.col("d")).alias("walks"))
    return (deg.join(walks.withColumnRenamed("src", "id"), "id", "left")
            .select("id", "out_degree", F.coalesce("walks", F.lit(0)).cast("bigint").alias("walks")))


def degree_distribution_by(edges: DataFrame, key: str) -> DataFrame:
    """Out-degree histogram computed separately for each value of ``key``."""
    per_vertex = edges.groupBy(key, "src").agg(F.count(F.lit(1)).alias("d"))
    return per_vertex.groupBy(key, F.col("d").alias("degree")).agg(F.count(F.lit(1)).alias("n_vertices"))


def daily_new_edges(edges: DataFrame, day_col: str = "day") -> DataFrame:
    """``(day, n_rows, n_new)`` from edges carrying a ``day`` column.

    n_new counts distinct edges whose earliest day is that day.
    """
    rows = edges.groupBy(day_col).agg(F.count(F.lit(1)).alias("n_rows"))
    firsts = (edges.groupBy("src", "dst").agg(F.min(day_col).alias(day_col))
              .groupBy(day_col).agg(F.count(F.lit(1)).alias("n_new")))
    return (rows.join(firsts, day_col, "left")
            .select(day_col, "n_rows", F.coalesce("n_new", F.lit(0)).alias("n_new")))
