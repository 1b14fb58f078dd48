"""Nearest-centroid assignment for 2-D points.

Centroid sets are small (k rows, fixed by the caller, never grown by the data), so
they travel with the plan and each point finds its nearest centroid with no join.
Arrow batches of points are scored with NumPy, each point against the few centroids that can be its nearest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType


#: Distances that one slice of points takes at most, unless there are more centroids than this.
SLICE_DISTANCES = 1 << 20
#: Below this number of centroids each point is compared with all of them.
FEW_CENTROIDS = 8
#: Cells that candidates are listed for, in each direction, between the outermost centroids.
CELLS = 32


class NearestCentroid:
    """The nearest of some centroids for arrays of points; ties go to the first one.

    The plane is cut into cells, narrow where centroids are dense.  A cell lists the centroids
    that can be nearest to a point in it, and only those are compared, so a pass
    over the points costs little more with hundreds of centroids than with a few.
    """

    def __init__(self, xs: np.ndarray, ys: np.ndarray):
        self.xs, self.ys = xs, ys
        plain = len(xs) < FEW_CENTROIDS or not (np.isfinite(xs).all() and np.isfinite(ys).all())
        width = 0.0 if plain else max(np.ptp(xs), np.ptp(ys))
        self.edges = [np.zeros(0) if plain else self._edges(v, width) for v in (xs, ys)]
        low_x, low_y = (np.concatenate([[-np.inf], e]) for e in self.edges)
        high_x, high_y = (np.concatenate([e, [np.inf]]) for e in self.edges)
        listed, counts = [], []
        with np.errstate(over="ignore"):
            near_y, far_y = self._reach(low_y, high_y, ys)
            for low, high in zip(low_x, high_x):
                near_x, far_x = self._reach(np.array([low]), np.array([high]), xs)
                # The margin is far above rounding, so that a tie never loses a centroid.
                possible = ~(near_x + near_y > (far_x + far_y).min(axis=1, keepdims=True) * (1 + 1e-9))
                listed.append(np.nonzero(possible)[1].astype(np.int32))
                counts.append(possible.sum(axis=1))
        self.listed, self.counts = np.concatenate(listed), np.concatenate(counts)
        self.starts = np.cumsum(self.counts) - self.counts

    @staticmethod
    def _edges(values: np.ndarray, width: float) -> np.ndarray:
        low, high = values.min(), values.max()
        margins = width * np.array([1 / 32, 1 / 8, 1 / 2, 2])
        return np.unique(np.concatenate([low - margins, np.quantile(values, np.linspace(0, 1, CELLS)), np.linspace(low, high, CELLS), high + margins]))

    @staticmethod
    def _reach(low: np.ndarray, high: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest squared distance, in one direction, between each cell and each centroid."""
        below, above = low[:, None] - values, values - high[:, None]
        return np.maximum(np.maximum(below, above), 0) ** 2, np.maximum(-below, -above) ** 2

    def _distance(self, x: np.ndarray, y: np.ndarray, to: np.ndarray) -> np.ndarray:
        dx, dy = x - self.xs[to], y - self.ys[to]
        return np.sqrt(dx * dx + dy * dy)

    def __call__(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each point's nearest centroid, and the distance to it."""
        step = max(1, SLICE_DISTANCES // len(self.xs))
        parts = [self._slice(x[i:i + step], y[i:i + step]) for i in range(0, max(1, len(x)), step)]
        return np.concatenate([best for best, _ in parts]), np.concatenate([distance for _, distance in parts])

    def _slice(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cell = np.searchsorted(self.edges[0], x) * (len(self.edges[1]) + 1) + np.searchsorted(self.edges[1], y)
        start, count = self.starts[cell], self.counts[cell]
        best = self.listed[start]
        distance = self._distance(x, y, best)
        left, turn = np.flatnonzero(count > 1), 1
        while len(left):
            other = self.listed[start[left] + turn]
            found = self._distance(x[left], y[left], other)
            nearer = found < distance[left]
            best[left[nearer]], distance[left[nearer]] = other[nearer], found[nearer]
            turn += 1
            left = left[count[left] > turn]
        return best, distance


def _sorted_centroids(centroids: Sequence[tuple[int, float, float]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    cents = sorted((int(c), float(cx), float(cy)) for c, cx, cy in centroids)
    if not cents:
        raise ValueError("no centroids")
    return np.array([c for c, _, _ in cents], np.int32), np.array([v for _, v, _ in cents]), np.array([v for _, _, v in cents])


def pack_points(points: DataFrame) -> DataFrame:
    """``(xs, ys)``: the points ``(x, y)`` as rows of up to a few thousand, each coordinate as the bytes of its doubles.

    Points that are read many times reach Python at little cost in this form.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([b.column(c).to_numpy(zero_copy_only=False).tobytes()], pa.binary()) for c in (0, 1)], ["xs", "ys"])

    return points.select(F.col("x").cast("double"), F.col("y").cast("double")).mapInArrow(pack, "xs binary, ys binary")


def cluster_sums(packed: DataFrame, centroids: Sequence[tuple[int, float, float]]) -> DataFrame:
    """``(cid, sum_x, sum_y, n_points, cost)`` of the points nearest to each centroid, from points as :func:`pack_points` returns them.

    Like :func:`assign_nearest` with a grouped sum after it, but no point leaves its task.
    """
    cids, cxs, cys = _sorted_centroids(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest, totals = NearestCentroid(cxs, cys), np.zeros((4, len(cids)))
        for b in batches:
            for xs, ys in zip(*b.columns):
                x, y = np.frombuffer(xs.as_buffer()), np.frombuffer(ys.as_buffer())
                best, distance = nearest(x, y)
                totals += [np.bincount(best, w, len(cids)) for w in (x, y, None, distance * distance)]
        met = totals[2] > 0
        yield pa.RecordBatch.from_arrays([pa.array(cids[met]), pa.array(totals[0][met]), pa.array(totals[1][met]),
                                          pa.array(totals[2][met].astype(np.int64)), pa.array(totals[3][met])], ["cid", "sum_x", "sum_y", "n_points", "cost"])

    parts = packed.mapInArrow(add, "cid int, sum_x double, sum_y double, n_points bigint, cost double")
    return parts.groupBy("cid").agg(*[F.sum(c).alias(c) for c in ("sum_x", "sum_y", "n_points", "cost")])


def assign_nearest(points: DataFrame, centroids: Sequence[tuple[int, float, float]],
                   x: str = "x", y: str = "y") -> DataFrame:
    """``points`` plus ``cid`` and ``distance`` of the nearest centroid (ties: lowest cid).

    The distance is ``sqrt(dx*dx + dy*dy)``.  ``points`` must not hold NULL
    coordinates.
    """
    cids, cxs, cys = _sorted_centroids(centroids)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nearest = NearestCentroid(cxs, cys)
        for b in batches:
            best, distance = nearest(b[x].to_numpy(dtype=np.float64), b[y].to_numpy(dtype=np.float64))
            b = b.copy()
            b["cid"] = cids[best]
            b["distance"] = distance
            yield b

    base = points.drop("cid", "distance")
    schema = StructType(base.schema.fields + [StructField("cid", IntegerType()),
                                              StructField("distance", DoubleType())])
    return base.mapInPandas(score, schema)
