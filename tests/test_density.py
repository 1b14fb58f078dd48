"""Density clusters against comparisons of all pairs, on small made-up points."""

from __future__ import annotations

import random

import pytest

from conftest import rows_of
from tessera.operators.density import density_clusters

POINTS = "point_id bigint, x double, y double"


def compared(points, radius, least):
    """(id, x, y, cluster) by comparing every point with every other."""
    near = [[j for j, q in enumerate(points) if (p[1] - q[1]) * (p[1] - q[1]) + (p[2] - q[2]) * (p[2] - q[2]) <= radius * radius] for p in points]
    core, cluster, number = [len(n) >= least for n in near], {}, 0
    for i in sorted(range(len(points)), key=lambda i: points[i][1:]):
        if core[i] and i not in cluster:
            todo = [i]
            while todo:
                j = todo.pop()
                if j not in cluster:
                    cluster[j] = number
                    todo += [k for k in near[j] if core[k]]
            number += 1
    for i, own in enumerate(near):
        if not core[i]:
            cluster[i] = min((cluster[j] for j in own if core[j]), default=-1)
    return sorted((*p, cluster[i]) for i, p in enumerate(points))


def made_up(seed):
    rng = random.Random(seed)
    grid = [(rng.randrange(-200, 400) / 64, rng.randrange(-200, 400) / 64) for _ in range(250)]  # sparse, with chains
    blobs = [(cx + rng.randrange(64) / 128, cy + rng.randrange(64) / 128) for cx, cy in ((10, 10), (11.4, 10), (10, 11.5), (12, 12)) for _ in range(40)]
    lines = [(20.0, i / 8) for i in range(30)] + [(21.0, i / 8) for i in range(30)] + [(22.125, i / 8) for i in range(30)]  # 1 and 1.125 apart
    same = [(30.0, 30.0)] * 12 + [(31.0, 30.0), (32.0, 30.0), (-1e300, 5.0)] + [(i * 1e299, 5.0) for i in range(1, 7)]
    return [(i % 400, x, y) for i, (x, y) in enumerate(grid + blobs + lines + same)]


@pytest.mark.parametrize("broadcast_rows, seed", [(None, 1), (-1, 2)])
def test_clusters_match_all_pairs(spark, broadcast_rows, seed):
    points = made_up(seed)
    odd = [(1, None, 1.0), (2, 1.0, None), (3, float("nan"), 1.0), (4, float("inf"), 1.0)]
    found = rows_of(density_clusters(spark.createDataFrame(points + odd, POINTS), 1.0, 5, broadcast_rows))
    assert found == compared(points, 1.0, 5)


def test_no_points_and_no_clusters(spark):
    few = spark.createDataFrame([(1, 0.0, 0.0), (2, 9.0, 9.0)], POINTS)
    assert rows_of(density_clusters(few, 1.0, 5)) == [(1, 0.0, 0.0, -1), (2, 9.0, 9.0, -1)]
    assert density_clusters(few.limit(0), 1.0, 5).count() == 0
