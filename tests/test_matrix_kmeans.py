"""Sparse matrix products and k-means."""

from __future__ import annotations

import os

import numpy as np
import pytest

from conftest import rows_of, sql_rows
from tessera.functions import geometry
from tessera.operators import kmeans as km
from tessera.operators import matrix as mx
from tessera.plans import kmeans_jobs as kj
from tessera.sources.tables import load


def cells(spark, rows):
    return spark.createDataFrame(rows, "i bigint, j bigint, value double")


def test_small_product_keeps_zero_cell(spark):
    m = np.array([[5, -3, -1], [3, -2, 4], [1, 0, 6], [-4, 2, 7]], dtype=float)
    n = np.array([[5, -3, -1], [3, 8, -2], [9, 4, 0]], dtype=float)
    m_rows = [(i, j, float(m[i, j])) for i in range(4) for j in range(3) if m[i, j] != 0]
    n_rows = [(i, j, float(n[i, j])) for i in range(3) for j in range(3) if n[i, j] != 0]
    got = {(r["i"], r["j"]): r["value"] for r in mx.multiply(cells(spark, m_rows), cells(spark, n_rows)).collect()}
    expected = m @ n
    assert got == {(i, j): expected[i, j] for i in range(4) for j in range(3)}
    assert got[(3, 2)] == 0.0


def test_repeated_coordinates_and_unmatched_index(spark):
    m = cells(spark, [(0, 0, 1.0), (0, 0, 2.0), (1, 5, 1.0)])
    n = cells(spark, [(0, 0, 4.0)])
    assert rows_of(mx.multiply(m, n)) == [(0, 0, 12.0)]
    assert rows_of(mx.pairwise_products(m, n)) == [(0, 0, 0, 4.0), (0, 0, 0, 8.0)]


def test_empty_operand_gives_empty_product(spark):
    m = cells(spark, [])
    assert mx.multiply(m, cells(spark, [(0, 0, 1.0)])).count() == 0
    assert mx.multiply(m, m).columns == ["i", "j", "value"]


def test_bad_cells_reasons(spark):
    rows = [("M", 0, 0, None), ("M", -1, 0, float("nan")), ("N", -1, 0, 1.0), ("m", 0, 0, 1.0),
            ("M", 0, 0, float("inf")), ("N", 1, 1, 2.0)]
    df = spark.createDataFrame(rows, "matrix string, i bigint, j bigint, value double")
    good, bad = mx.split_cells(df)
    assert [r["reason"] for r in bad.orderBy("i", "matrix", "value").collect()].count("value") == 3
    assert sorted(r["reason"] for r in bad.collect()) == ["index", "matrix", "value", "value", "value"]
    assert rows_of(good) == [("N", 1, 1, 2.0)]


@pytest.mark.parametrize("query,sql", [
    (kj.kmeans, kj.KMEANS_SQL),
    (kj.kmeans_restart, kj.KMEANS_SQL),
    (kj.update_centroids, kj.UPDATE_CENTROIDS_SQL),
    (kj.nearest_centroid, kj.NEAREST_CENTROID_SQL),
    (kj.kmeans_assignments, kj.KMEANS_ASSIGNMENTS_SQL),
])
def test_kmeans_matches_reference_sql(spark, sf001, duck, query, sql):
    assert rows_of(query(spark, sf001)) == sql_rows(duck, sql)


def test_sampled_product_at_full_fraction_is_exact(spark, sf001):
    c = load(spark, sf001, "matrix_cells")
    m, n = mx.operand(c, "M"), mx.operand(c, "N")
    assert rows_of(mx.sampled_product(m, n, 1.0)) == rows_of(mx.multiply(m, n))


def test_tie_and_empty_cluster(spark):
    pts = spark.createDataFrame([(1, 1.0, 0.0)], "point_id bigint, x double, y double")
    cents, stats, _ = km.lloyd(pts, [(0, 0.0, 0.0), (1, 2.0, 0.0)], 5)
    assert cents == [(0, 1.0, 0.0)] and stats[0]["n_points"] == 1


def test_coinciding_centroids_lower_cid_wins(spark, sf001):
    pts = km.usable_points(load(spark, sf001, "points"))
    twin = kj.centroid_set(load(spark, sf001, "centroid_sets"), "twin")
    assert km.assign(pts, twin).where("cid = 1").count() == 0


def numpy_lloyd(xy, cents, iterations, tolerance=None):
    """(cids, centroids, assignment, iterations run); empty clusters are dropped, ties go to the lowest cid."""
    cid, c = np.array([i for i, _, _ in cents]), np.array([[x, y] for _, x, y in cents])
    for t in range(1, iterations + 1):
        best = np.argmin(np.hypot(xy[:, None, 0] - c[None, :, 0], xy[:, None, 1] - c[None, :, 1]), axis=1)
        keep = np.unique(best)
        moved = np.array([xy[best == k].mean(axis=0) for k in keep])
        still = np.abs(moved - c[keep]).max() <= tolerance if tolerance is not None else False
        cid, c, best = cid[keep], moved, np.searchsorted(keep, best)
        if still:
            break
    return cid, c, best, t


def points_and_set(spark, folder, name):
    xy = load(spark, folder, "points").toPandas().dropna(subset=["x", "y"])[["x", "y"]].to_numpy()
    return xy, kj.centroid_set(load(spark, folder, "centroid_sets"), name)


def test_until_converged_matches_numpy(spark, sf001):
    xy, cents = points_and_set(spark, sf001, "five")
    cid, c, best, n = numpy_lloyd(xy, cents, 100, 1e-9)
    got = kj.kmeans_until_converged(spark, sf001, "five").orderBy("cid").collect()
    assert [r["cid"] for r in got] == cid.tolist() and {r["iterations"] for r in got} == {n}
    assert np.allclose([[r["x"], r["y"]] for r in got], c, atol=1e-9)
    assert [r["n_points"] for r in got] == np.bincount(best).tolist()


def test_cluster_spread_matches_numpy(spark, sf001):
    xy, cents = points_and_set(spark, sf001, "five")
    cid, c, _, _ = numpy_lloyd(xy, cents, 5)
    distance = np.hypot(xy[:, None, 0] - c[None, :, 0], xy[:, None, 1] - c[None, :, 1])
    best, least = distance.argmin(axis=1), distance.min(axis=1)
    for r in kj.kmeans_cluster_spread(spark, sf001, "five").collect():
        own = least[best == cid.tolist().index(r["cid"])]
        assert r["n_points"] == len(own)
        assert np.allclose([r["mean_distance"], r["max_distance"]], [own.mean(), own.max()], atol=1e-9)


def test_sampled_kmeans_covers_all_points_at_little_more_cost(spark, sf001):
    xy, cents = points_and_set(spark, sf001, "five")

    def cost(c):
        return np.square(np.hypot(xy[:, None, 0] - c[None, :, 0], xy[:, None, 1] - c[None, :, 1]).min(axis=1)).sum()

    got = kj.approx_kmeans_sample(spark, sf001, "five").collect()
    assert sum(r["n_points"] for r in got) == len(xy)
    assert cost(np.array([[r["x"], r["y"]] for r in got])) <= 1.1 * cost(numpy_lloyd(xy, cents, 5)[1])


def test_kmeans_matches_numpy_lloyd(spark, sf001):
    raw = load(spark, sf001, "points").toPandas().dropna(subset=["x", "y"])
    xy = raw[["x", "y"]].to_numpy()
    cents = kj.centroid_set(load(spark, sf001, "centroid_sets"), "five")
    cid = np.array([c for c, _, _ in cents])
    c = np.array([[x, y] for _, x, y in cents])
    for _ in range(5):
        d = np.sqrt((xy[:, None, 0] - c[None, :, 0]) ** 2 + (xy[:, None, 1] - c[None, :, 1]) ** 2)
        best = np.argmin(d, axis=1)
        keep = np.unique(best)
        c = np.array([xy[best == k].mean(axis=0) for k in keep])
        cid = cid[keep]
    got = kj.kmeans(spark, sf001, "five").orderBy("cid").collect()
    assert [r["cid"] for r in got] == list(cid)
    assert np.allclose([[r["x"], r["y"]] for r in got], c, rtol=0, atol=1e-9)
    assert sum(r["n_points"] for r in got) == len(xy)


def test_cost_never_increases(spark, sf001):
    costs = [r["cost"] for r in kj.kmeans_cost_by_iteration(spark, sf001).orderBy("iteration").collect()]
    assert len(costs) == 5 and all(b <= a + 1e-6 for a, b in zip(costs, costs[1:]))


def test_restart_resumes_with_identical_centroids(spark, sf001, scratch):
    pts, sets = load(spark, sf001, "points"), load(spark, sf001, "centroid_sets")
    state = f"{scratch}/state"
    kj.kmeans_job(spark, pts, sets, None, "five", iterations=2, state_dir=state)
    resumed = kj.kmeans_job(spark, pts, sets, f"{scratch}/out", "five", iterations=5, state_dir=state)
    fresh = kj.kmeans_job(spark, pts, sets, None, "five", iterations=5)
    assert rows_of(resumed) == rows_of(fresh)
    text = "".join(open(f"{scratch}/out/{p}").read() for p in sorted(os.listdir(f"{scratch}/out"))
                   if p.startswith("part-"))
    assert all(ln.startswith("(") and ln.endswith(")") for ln in text.splitlines())


def test_assignments_agree_with_final_sizes(spark, sf001):
    sizes = {r["cid"]: r["n_points"] for r in kj.kmeans(spark, sf001).collect()}
    counts = {r["cid"]: r["count"] for r in kj.kmeans_assignments(spark, sf001).groupBy("cid").count().collect()}
    assert counts == sizes


def test_parallel_seeds_cost_no_more_than_sequential_ones(spark, sf001):
    xy, _ = points_and_set(spark, sf001, "five")
    k, rng, costs = 100, np.random.default_rng(0), []
    for _ in range(3):
        left = np.square(xy - xy[rng.integers(len(xy))]).sum(axis=1)
        for _ in range(k - 1):
            left = np.minimum(left, np.square(xy - xy[rng.choice(len(xy), p=left / left.sum())]).sum(axis=1))
        costs.append(left.sum())
    seeds = np.array([(x, y) for _, x, y in km.parallel_seeds(load(spark, sf001, "points"), k, seed=1)])
    assert len(np.unique(seeds, axis=0)) == k
    assert set(map(tuple, seeds)) <= set(map(tuple, xy))
    assert np.square(xy[:, None] - seeds[None]).sum(axis=2).min(axis=1).sum() <= 1.1 * np.mean(costs)


def test_parallel_seeds_draw_far_points_and_every_distinct_one(spark):
    # 500 points near the origin, one far away and one without a place.
    rows = [(i, (i % 10) / 100.0, (i // 10) / 100.0) for i in range(500)] + [(998, float("nan"), 1.0), (999, 1000.0, 1000.0)]
    pts = spark.createDataFrame(rows, "point_id bigint, x double, y double")
    assert (1000.0, 1000.0) in [(x, y) for _, x, y in km.parallel_seeds(pts, 2, seed=1)]
    few = pts.where("point_id < 3 or point_id = 999")
    assert len(km.parallel_seeds(few.union(few), 100)) == 4
    assert km.parallel_seeds(pts.where("point_id < 0"), 5) == []


def test_column_similarity_matches_numpy(spark):
    rows = [(0, 0, 1.0), (0, 1, 2.0), (1, 0, 3.0), (1, 1, 1.0), (1, 1, -2.0), (2, 2, 5.0), (2, 1, 0.0), (0, 3, float("nan")), (3, 2, 1.0), (3, 3, 4.0)]
    m = np.zeros((4, 4))
    for i, j, v in rows:
        m[i, j] += 0 if np.isnan(v) else v
    got = {(r["col_a"], r["col_b"]): r["similarity"] for r in mx.column_similarity(cells(spark, rows)).collect()}
    assert set(got) == {(0, 1), (2, 3)}
    for (a, b), value in got.items():
        assert np.isclose(value, m[:, a] @ m[:, b] / np.linalg.norm(m[:, a]) / np.linalg.norm(m[:, b]))


def test_reports_without_usable_points(spark, sf001, scratch):
    spark.createDataFrame([(1, None, 1.0), (2, 2.0, None)], "point_id bigint, x double, y double").write.parquet(f"{scratch}/points.parquet")
    load(spark, sf001, "centroid_sets").write.parquet(f"{scratch}/centroid_sets.parquet")
    assert kj.kmeans_assignments(spark, scratch).collect() == []
    assert kj.kmeans_cluster_spread(spark, scratch).collect() == []
    assert kj.approx_kmeans_sample(spark, scratch).collect() == []
    assert rows_of(kj.kmeans_cost_by_iteration(spark, scratch)) == [(t, 0.0, 0) for t in range(1, 6)]


def test_many_centroids_are_scored_in_slices(spark, monkeypatch):
    points = spark.createDataFrame([(i, i / 7, -i / 3) for i in range(50)], "point_id bigint, x double, y double")
    centroids = [(c, c / 2, -c) for c in range(40)]
    whole = rows_of(geometry.assign_nearest(points, centroids))
    monkeypatch.setattr(geometry, "SLICE_DISTANCES", 100)
    assert rows_of(geometry.assign_nearest(points, centroids)) == whole


@pytest.mark.parametrize("n, digits", [(1, 1), (7, 0), (60, 0), (300, 2)])
def test_nearest_centroids_equal_all_comparisons_at_less_work(n, digits):
    rng = np.random.default_rng(n)
    (cx, cy), (x, y) = (rng.normal(size=(2, n)) * 50).round(digits), (rng.normal(size=(2, 3000)) * 90).round(digits)
    x[:3], y[3] = [np.nan, np.inf, -np.inf], 1e200
    with np.errstate(all="ignore"):
        nearest = geometry.NearestCentroid(cx, cy)
        best, distance = nearest(x, y)
        every = np.sqrt((x[:, None] - cx) ** 2 + (y[:, None] - cy) ** 2)
    assert np.array_equal(best, every.argmin(axis=1)) and np.array_equal(distance, every[np.arange(3000), best], equal_nan=True)
    assert n < 60 or nearest.counts.mean() < n / 3


def _stored_bytes(spark):
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(root) for name in names)
