"""Largest eigenvalues of a symmetric matrix by contour integration, counted by inertia.

The spectrum is cut into intervals of few eigenvalues.  For each, solves with the
matrix shifted to points on a circle around the interval project random vectors onto
its eigenvectors, and a small projected problem separates them (Polizzi, "Density-matrix-
based algorithm for solving eigenvalue problems", 2009).  The signs of a factorisation
count the eigenvalues above any shift, which tells how many each interval has to yield.
"""

from __future__ import annotations

import numpy as np

NODES = 8
PER_INTERVAL = 8
MAX_PASSES = 12
#: Eigenvalues below this share of the largest are rounding noise of the matrix.
NOISE = 1e-12
_PIVOT = (1 + 17 ** 0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues lie above ``shift``: positive pivots of the shifted matrix (Bunch and Parlett)."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal, beside = np.abs(np.diag(rest)), np.abs(rest)
        np.fill_diagonal(beside, 0)
        single, pair = int(diagonal.argmax()), np.unravel_index(beside.argmax(), rest.shape)
        if diagonal[single] == 0 and beside[pair] == 0:
            break
        if diagonal[single] >= _PIVOT * beside[pair]:
            pivots = [single]
            above += int(rest[single, single] > 0)
        else:  # this block has one eigenvalue of each sign
            pivots = list(pair)
            above += 1
        others = np.delete(np.arange(len(rest)), pivots)
        side = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivots, pivots)], side.T)
    return above


def _project(matrix: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of the matrix within the span of ``basis`` (Rayleigh-Ritz)."""
    span, _ = np.linalg.qr(basis)
    values, inner = np.linalg.eigh(span.T @ matrix @ span)
    return values[::-1], (span @ inner)[:, ::-1]


def _interval_vectors(matrix: np.ndarray, low: float, high: float, wanted: int, rng: np.random.Generator) -> np.ndarray:
    """The ``wanted`` eigenvectors whose eigenvalues lie between ``low`` and ``high``."""
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(1j * np.pi * (nodes + 1) / 2)
    width = min(size, 2 * wanted + 8)
    while width < size:
        basis = rng.standard_normal((size, width))
        for _ in range(MAX_PASSES):
            filtered = np.zeros_like(basis)
            for turn, weight in zip(turns, weights):
                solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis.astype(complex))
                filtered += weight / 2 * (radius * turn * solved).real
            values, basis = _project(matrix, filtered)
            inside = np.flatnonzero((values > low) & (values <= high))
            vectors = basis[:, inside]
            error = np.abs(matrix @ vectors - vectors * values[inside]).max(initial=0)
            if len(inside) == wanted and error <= 1e-14 * size * np.abs(matrix).max():
                return vectors
        width = min(size, 2 * width)
    # The span is the whole space, so the projected problem is complete: take the interval's places in it.
    values, vectors = _project(matrix, np.eye(size))
    first = count_above(matrix, high)
    return vectors[:, first:first + wanted]


def largest_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues above rounding noise, falling, and their unit eigenvectors as columns.

    ``matrix`` is symmetric without negative eigenvalues (a covariance).  Fewer than
    ``k`` come back if its rank is lower, none for a zero matrix.
    """
    top = float(np.abs(matrix).sum(axis=1).max(initial=0))  # no eigenvalue is larger
    if not top:
        return np.zeros(0), np.zeros((len(matrix), 0))
    scaled, rng = matrix / top, np.random.default_rng(0)
    low, high = NOISE, 1 + 1e-9
    total = count_above(scaled, low)
    if total > k:
        least = high
        while total != k and least > low * (1 + 1e-6):
            middle = (low * least) ** 0.5
            count = count_above(scaled, middle)
            low, least, total = (middle, least, count) if count >= k else (low, middle, total)
    parts, found = [(low, high, total, 0)], []
    while parts:
        low, high, above_low, above_high = parts.pop()
        if above_low == above_high:
            continue
        if above_low - above_high <= PER_INTERVAL or high < low * (1 + 1e-6):
            found.append(_interval_vectors(scaled, low, high, above_low - above_high, rng))
        else:
            middle = (low * high) ** 0.5
            between = count_above(scaled, middle)
            parts += [(low, middle, above_low, between), (middle, high, between, above_high)]
    if not found:
        return np.zeros(0), np.zeros((len(matrix), 0))
    values, vectors = _project(scaled, np.hstack(found))
    return values[:k] * top, vectors[:, :k]
