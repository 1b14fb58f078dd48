"""K-means jobs over the ``points`` and ``centroid_sets`` tables of a data folder.

A named centroid set is a short list fixed by the caller (it does not grow
with the data), so it is collected once and inlined into the plans.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import density
from tessera.operators import kmeans as km
from tessera.session import work_dir
from tessera.sources.coordinates import read_point_lines
from tessera.sources.sinks import is_complete, list_dirs, write_delimited
from tessera.sources.tables import SCHEMAS, load
from tessera.sources.text import read_text_lines

RESULT_SCHEMA = "cid int, x double, y double, n_points bigint"
_ITER_DIR = re.compile(r"^iteration=(\d+)$")


def centroid_set(centroid_sets: DataFrame, set_name: str) -> km.Centroids:
    """The centroids of one named set, ordered by cid."""
    cents = km.collect_centroids(centroid_sets.where(F.col("set_name") == set_name))
    if not cents:
        raise ValueError(f"no centroid set named {set_name!r}")
    return cents


def _result(spark: SparkSession, stats: list[dict]) -> DataFrame:
    rows = [(int(s["cid"]), float(s["x"]), float(s["y"]), int(s["n_points"])) for s in stats]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def read_points(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    return spark.read.schema(SCHEMAS["points"]).parquet(source)


def read_point_files(spark: SparkSession, path: str) -> DataFrame:
    """``(x, y)`` of every line of ``x,y`` text files; a line that does not parse fails the read."""
    return read_point_lines(read_text_lines(spark, path)).select("x", "y")


def read_centroid_sets(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    return spark.read.schema(SCHEMAS["centroid_sets"]).parquet(source)


def kmeans_job(spark: SparkSession, points: str | DataFrame, centroid_sets: str | DataFrame,
               out_dir: str | None = None, set_name: str = "grid", iterations: int = 5,
               state_dir: str | None = None) -> DataFrame:
    """Lloyd's k-means from a named centroid set; final centroids as ``(x,y)`` lines.

    With ``state_dir`` the centroids are saved with their iteration number
    after every iteration, and a rerun resumes after the last saved one.
    Returns ``(cid, x, y, n_points)`` of the surviving centroids.
    """
    cents = centroid_set(read_centroid_sets(spark, centroid_sets), set_name)
    return kmeans_from_centroids(spark, read_points(spark, points), cents, out_dir, iterations, state_dir)


def kmeans_from_centroids(spark: SparkSession, pts: DataFrame, centroids: km.Centroids,
                          out_dir: str | None = None, iterations: int = 5,
                          state_dir: str | None = None) -> DataFrame:
    """Lloyd's k-means from a given centroid list ``[(cid, x, y), ...]``; see :func:`kmeans_job`."""
    start, cents, stats = 0, list(centroids), []
    if state_dir:
        done = [int(m.group(1)) for name in list_dirs(spark, state_dir)
                if (m := _ITER_DIR.match(name)) and is_complete(spark, f"{state_dir}/{name}")]
        done = [t for t in done if t <= iterations]
        if done:
            start = max(done)
            saved = spark.read.parquet(f"{state_dir}/iteration={start:05d}").orderBy("cid").collect()
            stats = [r.asDict() for r in saved]
            cents = [(s["cid"], s["x"], s["y"]) for s in stats]

    def save(t: int, it_stats: list[dict]) -> None:
        if state_dir:
            _result(spark, it_stats).coalesce(1).write.mode("overwrite").parquet(
                f"{state_dir}/iteration={t:05d}")

    if start < iterations:
        cents, stats, _ = km.lloyd(pts, cents, iterations, on_iteration=save, start_iteration=start)
    result = _result(spark, stats)
    if out_dir:
        write_delimited(result, out_dir, ["x", "y"], style="tuple", order_by=["cid"])
    return result


# ---------------------------------------------------------------- runners over a data folder


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, tables_dir, "points"), load(spark, tables_dir, "centroid_sets")


def kmeans(spark: SparkSession, tables_dir: str, set_name: str = "grid") -> DataFrame:
    """Five Lloyd iterations from a named centroid set; final centroids, also written as text."""
    pts, sets = _inputs(spark, tables_dir)
    return kmeans_job(spark, pts, sets, work_dir(spark, "kmeans"), set_name)


def kmeans_restart(spark: SparkSession, tables_dir: str, set_name: str = "grid") -> DataFrame:
    """Five Lloyd iterations with per-iteration saved centroids, resumable after a stop."""
    pts, sets = _inputs(spark, tables_dir)
    base = work_dir(spark, "kmeans_restart")
    return kmeans_job(spark, pts, sets, f"{base}/out", set_name, state_dir=f"{base}/state")


def nearest_centroid(spark: SparkSession, tables_dir: str, set_name: str = "grid") -> DataFrame:
    """Each point with its nearest centroid of a named set and the distance to it."""
    pts, sets = _inputs(spark, tables_dir)
    return km.assign(km.usable_points(pts), centroid_set(sets, set_name)).select(
        "point_id", "x", "y", "cid", "distance")


def update_centroids(spark: SparkSession, tables_dir: str, set_name: str = "grid") -> DataFrame:
    """One Lloyd step: each non-empty centroid moved to its points' mean."""
    pts, sets = _inputs(spark, tables_dir)
    assigned = km.assign(km.usable_points(pts), centroid_set(sets, set_name))
    return km.centroid_means(assigned).select("cid", "x", "y", "n_points")


def kmeans_until_converged(spark: SparkSession, tables_dir: str, set_name: str = "grid",
                           epsilon: float = 1e-9, max_iterations: int = 100) -> DataFrame:
    """Lloyd iterations until no centroid moves more than epsilon, or 100 iterations."""
    pts, sets = _inputs(spark, tables_dir)
    _, stats, n = km.lloyd(pts, centroid_set(sets, set_name), max_iterations, tolerance=epsilon)
    return _result(spark, stats).withColumn("iterations", F.lit(n).cast("int"))


def kmeans_assignments(spark: SparkSession, tables_dir: str, set_name: str = "grid",
                       iterations: int = 5) -> DataFrame:
    """Each point's cluster in the last of five iterations (assigned before the last move)."""
    pts, sets = _inputs(spark, tables_dir)
    cents, _, _ = km.lloyd(pts, centroid_set(sets, set_name), iterations - 1)
    return km.assign(km.usable_points(pts), cents).select("point_id", "cid")


def kmeans_cost_by_iteration(spark: SparkSession, tables_dir: str, set_name: str = "grid",
                             iterations: int = 5) -> DataFrame:
    """Within-cluster sum of squared distances at each iteration, before the move."""
    pts, sets = _inputs(spark, tables_dir)
    rows = km.cost_by_iteration(pts, centroid_set(sets, set_name), iterations)
    return spark.createDataFrame(rows, "iteration int, cost double, n_clusters int")


def kmeans_cluster_spread(spark: SparkSession, tables_dir: str, set_name: str = "grid") -> DataFrame:
    """Size, mean and largest distance of each final cluster."""
    pts, sets = _inputs(spark, tables_dir)
    cents, _, _ = km.lloyd(pts, centroid_set(sets, set_name), 5)
    return km.cluster_spread(pts, cents)


def kmeans_plus_plus(spark: SparkSession, tables_dir: str, k: int = 100, seed: int = 1,
                     iterations: int = 5) -> DataFrame:
    """Five Lloyd iterations from k centroids drawn by the k-means++ rule over candidates of a few passes."""
    pts = load(spark, tables_dir, "points")
    seeds = km.parallel_seeds(pts, k, seed)
    _, stats, _ = km.lloyd(pts, seeds, iterations)
    return _result(spark, stats)


def kmeans_parallel_seeds(spark: SparkSession, tables_dir: str, k: int = 100, seed: int = 1) -> DataFrame:
    """k initial centroids in a number of passes that does not grow with k."""
    return spark.createDataFrame(km.parallel_seeds(load(spark, tables_dir, "points"), k, seed), "cid int, x double, y double")


def approx_kmeans_sample(spark: SparkSession, tables_dir: str, set_name: str = "grid",
                         fraction: float = 0.1, seed: int = 3) -> DataFrame:
    """Five Lloyd iterations on a 10% sample; cluster sizes then counted over all points."""
    pts, sets = _inputs(spark, tables_dir)
    sample = km.usable_points(pts).sample(fraction=fraction, seed=seed)
    cents, _, _ = km.lloyd(sample, centroid_set(sets, set_name), 5)
    full = km.assign(km.usable_points(pts), cents).groupBy("cid").agg(F.count(F.lit(1)).alias("n_points"))
    cdf = spark.createDataFrame(cents, "cid int, x double, y double")
    return cdf.join(full, "cid", "left").select(
        "cid", "x", "y", F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"))


def density_clusters(spark: SparkSession, tables_dir: str, radius: float = 1.0, min_points: int = 5) -> DataFrame:
    """Groups of points of any shape with ``min_points`` or more within ``radius``, and the outliers."""
    return density.density_clusters(load(spark, tables_dir, "points"), radius, min_points)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _lloyd_sql(iterations: int, select: str, set_name: str = "grid") -> str:
    """Lloyd iterations unrolled into one query over points and centroid_sets.

    ``a<t>`` holds the assignment of iteration t (against ``c<t-1>``) and
    ``c<t>`` the centroids after it.  Ties go to the lowest cid.
    """
    parts = [f"""WITH p AS (SELECT row_number() OVER () AS rid, point_id, x, y FROM points
           WHERE x IS NOT NULL AND y IS NOT NULL),
c0 AS (SELECT cid, x, y, CAST(NULL AS BIGINT) AS n_points FROM centroid_sets WHERE set_name = '{set_name}')"""]
    for t in range(1, iterations + 1):
        parts.append(f"""a{t} AS (
  SELECT p.rid, any_value(p.point_id) AS point_id, any_value(p.x) AS x, any_value(p.y) AS y,
         min({{'d': sqrt((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)), 'cid': c.cid}}) AS best
  FROM p, c{t - 1} c GROUP BY p.rid),
c{t} AS (SELECT best.cid AS cid, avg(x) AS x, avg(y) AS y, count(*) AS n_points FROM a{t} GROUP BY best.cid)""")
    return ",\n".join(parts) + "\n" + select


# Final centroids and sizes after five Lloyd iterations from the 'grid' set.
KMEANS_SQL = _lloyd_sql(5, "SELECT cid, x, y, n_points FROM c5")

# One Lloyd step from the 'grid' set.
UPDATE_CENTROIDS_SQL = _lloyd_sql(1, "SELECT cid, x, y, n_points FROM c1")

# Each point's nearest 'grid' centroid and the distance to it.
NEAREST_CENTROID_SQL = _lloyd_sql(1, "SELECT point_id, x, y, best.cid AS cid, best.d AS distance FROM a1")

# Each point's cluster in the fifth iteration.
KMEANS_ASSIGNMENTS_SQL = _lloyd_sql(5, "SELECT point_id, best.cid AS cid FROM a5")

# Each point's nearest 'grid' centroid id (the streaming assignment's answer).
POINT_ASSIGNMENTS_SQL = _lloyd_sql(1, "SELECT point_id, best.cid AS cid FROM a1")

# Coordinate pairs of the points that have both.
STORED_POINTS_SQL = "SELECT x, y FROM points WHERE x IS NOT NULL AND y IS NOT NULL"
