"""Lloyd's k-means on 2-D points ``(x, y)``.

Centroids are a small, caller-bounded list ``(cid, x, y)`` that travels with
each iteration's plan (see :func:`tessera.functions.geometry.assign_nearest`), so
assignment needs no join, and each task adds up its points by centroid, so at most k rows
leave it.  Only those k rows come back to the
driver to form the next iteration's list.  Points are persisted for
the iterations; a lost executor's blocks are recomputed from the scan.

Ties in distance go to the lowest cid; a centroid that receives no point
is dropped for good, as in the classic formulation where centroids are the
means of their clusters.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import assign_nearest, cluster_sums, pack_points

Centroids = list[tuple[int, float, float]]


def usable_points(points: DataFrame) -> DataFrame:
    """Points with both coordinates present; every such row counts."""
    return points.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def collect_centroids(centroid_df: DataFrame) -> Centroids:
    """A bounded centroid frame ``(cid, x, y)`` as a sorted list."""
    rows = centroid_df.select("cid", "x", "y").orderBy("cid").collect()
    return [(int(r["cid"]), float(r["x"]), float(r["y"])) for r in rows]


def assign(points: DataFrame, centroids: Sequence[tuple[int, float, float]]) -> DataFrame:
    """Add ``cid`` and ``distance`` of each point's nearest centroid; without centroids no point has one, and none is returned."""
    if not centroids:
        return points.limit(0).withColumns({"cid": F.lit(0), "distance": F.lit(0.0)})
    return assign_nearest(points, centroids)


def spread(points: DataFrame, packed: bool = False) -> DataFrame:
    """Points persisted for repeated passes, ``packed`` if asked for, over at least the cluster's parallelism.

    A scan with fewer input partitions than the cluster has cores is
    spread round-robin once; a scan that is already wider keeps its layout.
    """
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    if points.rdd.getNumPartitions() < parallelism:
        points = points.repartition(parallelism)
    return (pack_points(points) if packed else points).persist(StorageLevel.MEMORY_AND_DISK)


def centroid_means(assigned: DataFrame) -> DataFrame:
    """``(cid, x, y, n_points, cost)``: mean position, size and squared-distance sum per cluster."""
    return assigned.groupBy("cid").agg(
        F.avg("x").alias("x"), F.avg("y").alias("y"),
        F.count(F.lit(1)).alias("n_points"),
        F.sum(F.col("distance") * F.col("distance")).alias("cost"))


def lloyd_step(packed: DataFrame, centroids: Centroids) -> list[dict]:
    """One iteration over packed points: returns per surviving centroid its new position, size and cost."""
    sums = cluster_sums(packed, centroids)
    means = [(F.col(f"sum_{c}") / F.col("n_points")).alias(c) for c in ("x", "y")]
    return [r.asDict() for r in sums.select("cid", *means, "n_points", "cost").orderBy("cid").collect()]


def lloyd(points: DataFrame, centroids: Centroids, iterations: int = 5,
          tolerance: float | None = None,
          on_iteration: Callable[[int, list[dict]], None] | None = None,
          start_iteration: int = 0) -> tuple[Centroids, list[dict], int]:
    """Run Lloyd iterations from ``centroids``.

    Stops after ``iterations`` or, with ``tolerance``, after the first
    iteration in which no surviving centroid moves by more than it in x or
    y.  Returns ``(centroids, last_iteration_stats, iterations_run)``.
    ``on_iteration(t, stats)`` is called after every iteration (for
    saving progress); ``start_iteration`` numbers a resumed run.
    """
    pts = spread(usable_points(points).select("x", "y"), packed=True)
    try:
        current = list(centroids)
        stats: list[dict] = []
        t = start_iteration
        while t < iterations and current:  # none is left when no point is usable
            t += 1
            stats = lloyd_step(pts, current)
            old = {cid: (x, y) for cid, x, y in current}
            current = [(s["cid"], s["x"], s["y"]) for s in stats]
            if on_iteration is not None:
                on_iteration(t, stats)
            if tolerance is not None and all(
                    abs(s["x"] - old[s["cid"]][0]) <= tolerance and abs(s["y"] - old[s["cid"]][1]) <= tolerance
                    for s in stats):
                break
        return current, stats, t
    finally:
        pts.unpersist()


def cost_by_iteration(points: DataFrame, centroids: Centroids, iterations: int = 5) -> list[tuple[int, float, int]]:
    """``(iteration, cost, n_clusters)``: assignment cost before each move; 0 in every iteration if no point is usable."""
    out: list[tuple[int, float, int]] = []

    def record(t: int, stats: list[dict]) -> None:
        out.append((t, float(sum(s["cost"] for s in stats)), len(stats)))

    lloyd(points, centroids, iterations, on_iteration=record)
    return out + [(t, 0.0, 0) for t in range(len(out) + 1, iterations + 1)]


def cluster_spread(points: DataFrame, centroids: Centroids) -> DataFrame:
    """``(cid, n_points, mean_distance, max_distance)`` of each non-empty cluster."""
    return (assign(usable_points(points), centroids)
            .groupBy("cid").agg(F.count(F.lit(1)).alias("n_points"),
                                F.avg("distance").alias("mean_distance"),
                                F.max("distance").alias("max_distance")))


def _sampled_candidates(points: DataFrame, chosen: list[tuple[float, float]], n: int, seed: int) -> list[tuple[float, float]]:
    """About n points, each drawn with a chance proportional to its squared distance to the nearest chosen one.

    Every point gets the key ``-ln(u) / w`` (u uniform, w its weight); the n
    smallest keys are such a sample without replacement (Efraimidis-Spirakis).
    """
    far = assign(points, [(i, x, y) for i, (x, y) in enumerate(chosen)]).where("distance > 0")
    key = -F.log(1 - F.rand(seed)) / F.col("distance") / F.col("distance")
    rows = far.select("x", "y", key.alias("key")).orderBy("key").limit(n).collect()
    return [(r["x"], r["y"]) for r in rows]


def _weighted_plus_plus(candidates: np.ndarray, weights: np.ndarray, k: int, seed: int, trials: int = 8) -> np.ndarray:
    """k of the candidates by the k-means++ rule; each draw keeps the best of a few trials."""
    rng = np.random.default_rng(seed)

    def squared(i) -> np.ndarray:
        return np.minimum(((candidates[None] - candidates[np.atleast_1d(i)][:, None]) ** 2).sum(axis=2), 1e300)

    picks = [int(rng.choice(len(candidates), p=weights / weights.sum()))]
    left = squared(picks[0])[0]
    while len(picks) < k:
        pull = left / left.max() * weights
        drawn = rng.choice(len(candidates), trials, p=pull / pull.sum())
        after = np.minimum(left, squared(drawn))
        best = int(np.argmin((after / left.max()) @ weights))
        picks.append(int(drawn[best]))
        left = after[best]
    return candidates[picks]


def parallel_seeds(points: DataFrame, k: int, seed: int = 0, rounds: int = 5) -> Centroids:
    """k initial centroids by k-means|| seeding; fewer only if there are fewer distinct points.

    From one point drawn uniformly, each of a few passes adds ``2 * k`` candidates
    drawn by their squared distance to the candidates so far.  One more pass
    weighs every candidate by the points nearest to it, and the k-means++ rule
    picks k of them.  The number of passes does not depend on k.  Points with a
    coordinate that is missing or not finite take no part.
    """
    finite = [F.abs(F.col(c)) < float("inf") for c in ("x", "y")]  # NaN is the largest value
    pts = spread(usable_points(points).where(finite[0] & finite[1]).select((F.col("x") + 0.0).alias("x"), (F.col("y") + 0.0).alias("y")))
    try:
        first = pts.select("x", "y", F.rand(seed).alias("key")).orderBy("key").limit(1).collect()
        chosen = [(r["x"], r["y"]) for r in first]
        for t in range(1, rounds + 1 if chosen else 0):
            chosen = list(dict.fromkeys(chosen + _sampled_candidates(pts, chosen, 2 * k, seed + t)))
        if chosen and len(chosen) < k:  # few distinct points: take those that are still missing
            numbered = [(i, x, y) for i, (x, y) in enumerate(chosen)]
            rest = assign(pts, numbered).where("distance > 0").select("x", "y").distinct().limit(k - len(chosen)).collect()
            chosen += [(r["x"], r["y"]) for r in rest]
        if len(chosen) > k:
            numbered = [(i, x, y) for i, (x, y) in enumerate(chosen)]
            near = {r["cid"]: r["count"] for r in assign(pts, numbered).groupBy("cid").count().collect()}
            weights = np.array([near.get(i, 0) for i in range(len(chosen))], float)
            chosen = _weighted_plus_plus(np.array(chosen), weights, k, seed).tolist()
        return [(i, float(x), float(y)) for i, (x, y) in enumerate(chosen)]
    finally:
        pts.unpersist()
