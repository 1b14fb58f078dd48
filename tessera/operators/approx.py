"""Approximate statistics of edge frames: sketches, heavy hitters and samples.

These trade exactness for work that does not grow with the number of
distinct keys: HyperLogLog++ registers instead of distinct sets, quantile
summaries instead of a full sort, and per-task Misra-Gries summaries
instead of shuffling every source vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import degree as deg

# Distinct targets per source of the edge log (the two-level count is exact).
DISTINCT_TARGETS_SQL = """
SELECT src AS id, count(DISTINCT dst) AS est_targets FROM links WHERE dst IS NOT NULL GROUP BY src
"""


def approx_vertex_count(edges: DataFrame, rsd: float = 0.005) -> DataFrame:
    """``(n_vertices_est, n_edges)``: HyperLogLog++ over both endpoints, exact edge count."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    est = ends.agg(F.approx_count_distinct("id", rsd).alias("n_vertices_est"),
                   (F.count(F.lit(1)) / 2).cast("bigint").alias("n_edges"))
    return est.select(F.col("n_vertices_est").cast("bigint"), "n_edges")


def approx_degree_quantiles(edges: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
                            accuracy: int = 10_000) -> DataFrame:
    """``(q, degree)`` from a quantile summary of out-degrees, plus the exact maximum at q = 1.0.

    ``accuracy`` bounds the rank error by ``n / accuracy`` (0.01% of n by default).
    """
    degrees = deg.out_degree(edges, "d")
    summary = degrees.agg(F.percentile_approx("d", list(qs), accuracy).alias("p"), F.max("d").alias("mx"))
    rows = [F.struct(F.lit(float(q)).alias("q"), F.col("p")[i].alias("degree")) for i, q in enumerate(qs)]
    rows.append(F.struct(F.lit(1.0).alias("q"), F.col("mx").alias("degree")))
    return summary.select(F.explode(F.array(*rows)).alias("r")).select(
        "r.q", F.col("r.degree").cast("bigint").alias("degree"))


def heavy_hitters(edges: DataFrame, support: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """``(id, est_out_degree)`` for every source holding at least ``support`` of the edges, in one pass.

    Each task keeps a frequent-items sketch of at most ``tracked`` sources; the
    sketches merge into one, next to the exact number of edges.  Estimates err by
    a small share of all edges, so sources from three quarters of the support up
    are reported.
    """
    most = int(2 / support)
    found = edges.agg(F.count("src").alias("n"), F.expr(f"approx_top_k(src, {most}, {max(tracked, most)})").alias("top"))
    hub = found.select("n", F.explode("top").alias("hub"))
    return hub.where(F.col("hub.count") >= 0.75 * support * F.col("n")).select(
        F.col("hub.item").alias("id"), F.col("hub.count").cast("bigint").alias("est_out_degree"))


def approx_distinct_targets(edges: DataFrame) -> DataFrame:
    """``(id, est_targets)``: distinct targets per source.

    Counted exactly in two levels: distinct ``(src, dst)`` pairs first,
    shuffled by the pair so a hub source's targets spread over all tasks,
    then a partially aggregated count per source.  A per-source sketch
    would hold a register array for every source (about 13 KB each at 1%
    error), which costs more memory and time than the pairs themselves.
    """
    pairs = edges.select("src", "dst").distinct()
    return pairs.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("est_targets"))


def approx_daily_distinct_edges(edges: DataFrame, day_col: str = "day", rsd: float = 0.005) -> DataFrame:
    """``(day, n_rows, est_distinct)``: exact rows and estimated distinct edges per day."""
    return edges.groupBy(day_col).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.xxhash64("src", "dst"), rsd).cast("bigint").alias("est_distinct"))


def sample_rows(stored: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Rows of a stored table, each kept independently with probability ``fraction``.

    The choice hashes a row's file and place in it, so it does not depend on how
    the files are split into tasks.
    """
    place = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"), F.lit(seed))
    return stored.where(F.pmod(place, F.lit(1 << 31)) < F.lit(int(fraction * (1 << 31))))


def sampled_degree_distribution(edges: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Estimated out-degree histogram from a hash sample of source vertices.

    A source is in the sample when a seeded hash of its id falls below
    ``fraction``; all of its edges come along, so sampled degrees are exact
    and each histogram count scaled by ``1 / fraction`` is unbiased.
    Returns ``(degree, n_vertices_est, n_sampled)``.
    """
    threshold = int(fraction * (1 << 31))
    keep = F.pmod(F.xxhash64("src", F.lit(seed)), F.lit(1 << 31)) < F.lit(threshold)
    hist = deg.degree_distribution(edges.where(keep))
    return hist.select("degree",
                       F.round(F.col("n_vertices") / F.lit(fraction)).cast("bigint").alias("n_vertices_est"),
                       F.col("n_vertices").alias("n_sampled"))
