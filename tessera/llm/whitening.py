"""Whitening: vectors on their strongest principal components, each scaled to variance one.

Sums and centred products of the vectors are added up in Spark; only one
dimension-by-dimension covariance reaches the driver, where
:mod:`tessera.llm.contour` finds its largest eigenvalues.  A further pass
measures how far the covariance of the whitened vectors is from the identity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tessera.llm.contour import largest_eigenpairs
from tessera.llm.wholevectors import by_length, matrices_by_length, sums_by_length


@dataclass
class Basis:
    """What whitens the vectors of one length: ``n`` vectors, their rounded mean, its remainder and the components."""

    n: int
    middle: np.ndarray
    remainder: list[int]
    directions: np.ndarray
    explained: list[float]

    def whiten(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix - self.middle - np.array(self.remainder, float) / self.n) @ self.directions

    def deviations(self, matrix: np.ndarray) -> pa.Array:
        """Squared distance from the mean times ``n`` squared, exact; null where 64 bits can't hold it."""
        remainder = np.array([r % (1 << 64) for r in self.remainder], np.uint64).view(np.int64)
        apart = (matrix - self.middle).astype(np.int64) * self.n - remainder
        rough = (((matrix - self.middle) * self.n - np.array(self.remainder, float)) ** 2).sum(axis=1)
        return pa.array((apart * apart).sum(axis=1), mask=rough >= 2.0 ** 63)


def _summed(vectors: DataFrame, scale: int, measure: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, tuple[int, np.ndarray]]:
    """Per vector length: how many vectors there are, and the sum of ``measure`` over their matrices."""

    def counted(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for _, matrix in matrices_by_length(batch.column(0), scale):
            yield matrix.shape[1], np.concatenate([[len(matrix)], measure(matrix.shape[1], matrix)])

    return {length: (int(cells[0]), cells[1:]) for length, cells in sums_by_length(vectors.select("vector"), counted).items()}


def fit(vectors: DataFrame, components: int, scale: int) -> dict[int, Basis]:
    """The basis for each vector length; the products are of vectors already centred to the nearest whole number."""
    sums = _summed(vectors, scale, lambda length, matrix: matrix.sum(axis=0))
    middles = {length: np.array([(2 * int(s) + n) // (2 * n) for s in total], float) for length, (n, total) in sums.items()}

    def products(length: int, matrix: np.ndarray) -> np.ndarray:
        centred = matrix - middles[length]
        return (centred.T @ centred).ravel()

    bases = {}
    for length, (n, cells) in _summed(vectors, scale, products).items():
        remainder = [int(s) - n * int(m) for s, m in zip(sums[length][1], middles[length])]
        rest = np.array(remainder, float) / n
        covariance = cells.reshape(length, length) / n - np.outer(rest, rest)
        values, directions = largest_eigenpairs((covariance + covariance.T) / 2, components)
        bases[length] = Basis(n, middles[length], remainder, directions / np.sqrt(values), (values / np.trace(covariance)).tolist())
    return bases


def identity_error(vectors: DataFrame, bases: dict[int, Basis], scale: int) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity, measured over all of them."""

    def products(length: int, matrix: np.ndarray) -> np.ndarray:
        white = bases[length].whiten(matrix)
        return (white.T @ white).ravel()

    worst = 0.0
    for n, cells in _summed(vectors, scale, products).values():
        size = round(len(cells) ** 0.5)
        worst = max(worst, np.abs(cells.reshape(size, size) / n - np.eye(size)).max(initial=0))
    return float(worst)


def whiten(vectors: DataFrame, components: int = 32, scale: int = 64, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: (id, component, n, deviation, whitened, explained, identity_error).

    Components are numbered from 1 by falling variance and fitted on all vectors, as
    ``floor(scale * x)``; ``deviation`` is the squared distance from the mean times
    ``n`` squared, null if that exceeds 64 bits.  ``explained`` is the component's share of
    the variance.  Every row with a usable vector counts, repeated and null ids included.
    Vectors take no part if they are null or empty or hold a null, non-finite or huge
    component (``2**39`` after scaling).  Vectors of different lengths are fitted apart.
    Components without variance are left out: equal vectors, or a single one, give no row.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    bases = fit(rows, components, scale)
    error = identity_error(rows, bases, scale)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for taken, matrix in matrices_by_length(batch.column(1), scale):
                basis = bases[matrix.shape[1]]
                white = basis.whiten(matrix)
                places = np.arange(len(matrix) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(taken)), pa.array(np.full(len(matrix), matrix.shape[1])), basis.deviations(matrix),
                     pa.ListArray.from_arrays(pa.array(places), pa.array(white.ravel()))], ["id", "length", "deviation", "white"])

    schema = StructType([StructField("id", rows.schema["id"].dataType), StructField("length", LongType()),
                         StructField("deviation", LongType()), StructField("white", ArrayType(DoubleType()))])
    projected = rows.mapInArrow(project, schema).select("*", F.posexplode("white").alias("place", "whitened"))

    shares = {length: F.array(*map(F.lit, basis.explained)).cast("array<double>") for length, basis in bases.items()}
    return projected.select(
        F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), by_length({k: F.lit(b.n) for k, b in bases.items()}, "long").alias("n"),
        "deviation", "whitened", F.element_at(by_length(shares, "array<double>"), F.col("place") + 1).alias("explained"),
        F.lit(error).alias("identity_error"))
