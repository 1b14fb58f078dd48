"""Whitening and vector codes against direct computations on small made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tessera.llm import codes, contour, whitening

TABLE = "vec_id long, embedding array<float>, label int"


def whole(vectors: list, scale: int) -> np.ndarray:
    return np.floor(scale * np.array(vectors, np.float32).astype(float))


@pytest.mark.parametrize("matrix", [
    np.diag([2.0] * 30 + [1.0] * 34), np.eye(40), np.zeros((5, 5)), np.array([[3.0]]), np.diag([5.0, 4, 3, 2, 1] + [0] * 20),
    *(np.cov(np.random.default_rng(n).normal(size=(n, 64)) * np.geomspace(1, small, 64), rowvar=False)
      for n, small in ((500, 1), (10, 1), (500, 1e-4)))])
def test_eigenpairs_match_the_full_decomposition(matrix):
    values, vectors = contour.largest_eigenpairs(matrix, 32)
    full = np.linalg.eigvalsh(matrix)[::-1]
    full = full[full > 1e-10 * max(full[0], 1e-300)][:32]
    assert len(values) == len(full) and np.allclose(values, full, rtol=1e-9)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12) and np.allclose(vectors.T @ vectors, np.eye(len(values)))
    for shift in (0.5, 1.5, 4.5):
        assert contour.count_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def test_whitening_matches_the_covariance(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 6)) * [4, 3, 2, 1, 0.5, 0.2] + 1000).tolist()
    odd = [(1000, None, 1), (1001, [], 1), (1002, [None] * 6, 1), (1003, [float("nan")] * 6, None), (1004, [float("inf")] * 6, 1), (1005, [1e30] * 6, 1)]
    rows = [(i, v, None) for i, v in enumerate(vectors)] + [(7, vectors[7], None), (None, vectors[8], 1)]  # repeated, and without id
    table = spark.createDataFrame(rows + odd + [(2000, [1.0, 2.0], 1)], TABLE).repartition(5)
    found = whitening.whiten(table, components=4).toPandas()
    assert len(found) == 4 * 402 and found["vec_id"].isna().sum() == 4 and (found["n"] == 402).all()
    assert found["identity_error"].nunique() == 1 and 0 <= found["identity_error"][0] < 1e-9
    x = whole([v for _, v, _ in rows], 64)
    values, directions = np.linalg.eigh(np.cov(x, rowvar=False, bias=True))
    deviation = ((402 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    for c in range(4):
        own = found[(found["component"] == c + 1) & (found["vec_id"] < 400)].drop_duplicates("vec_id").sort_values("vec_id")
        white = (x - x.mean(axis=0)) @ directions[:, -1 - c] / np.sqrt(values[-1 - c])
        assert np.allclose(np.abs(own["whitened"]), np.abs(white[:400]), atol=1e-8)
        assert abs((own["whitened"] * white[:400]).mean()) > 0.9  # one sign for all rows
        assert np.allclose(own["explained"], values[-1 - c] / values.sum())
        assert (own["deviation"].to_numpy() == deviation[:400]).all()


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], i) for i in range(3)], TABLE)
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.limit(0)).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert whitening.whiten(same.limit(0)).count() == 0


def direct_codes(rows: list, parts: int, entries: int, rounds: int) -> set:
    """Codes by comparing every part with every entry."""
    x = whole([v for _, v, _ in rows], 256).astype(np.int64).reshape(len(rows), parts, -1)
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0))[:entries]
    books = x[first].transpose(1, 0, 2)
    for step in range(rounds + 1):
        apart = ((x[:, :, None] - books) ** 2).sum(axis=3)
        nearest = apart.argmin(axis=2)
        if step < rounds:
            books = np.array([[x[nearest[:, p] == e, p].sum(axis=0) // max((nearest[:, p] == e).sum(), 1) if (nearest[:, p] == e).any() else book[e]
                               for e in range(len(book))] for p, book in enumerate(books)])
    error = apart.min(axis=2).sum(axis=1)
    labels = [label for _, _, label in rows]
    total = {label: sum(e for e, own in zip(error.tolist(), labels) if own == label) for label in labels}
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return {(r[0], bytes(code.astype(np.uint8)).hex(), e, total[r[2]], digest) for r, code, e in zip(rows, nearest, error.tolist())}


@pytest.mark.parametrize("labels", [codes.MAX_BROADCAST_LABELS, 0])
def test_codes_match_brute_force(spark, monkeypatch, labels):
    monkeypatch.setattr(codes, "MAX_BROADCAST_LABELS", labels)
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(3000, 8)) / 8).tolist()
    vectors[10:600] = [vectors[5]] * 590  # equal entries in the first codebook, and a large group of copies
    rows = [(i, v, [None, 1, 2][i % 3]) for i, v in enumerate(vectors)] + [(None, vectors[3], 1)]
    odd = [(5000, None, 1), (5001, [None] * 8, 1), (5002, [float("nan")] * 8, 1), (-1, [float("inf")] * 8, 1), (5004, [], None)]
    table = spark.createDataFrame(rows + odd, TABLE).repartition(3)
    found = codes.compress(table, parts=4, entries=16)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert set(map(tuple, found.collect())) == direct_codes(rows, 4, 16, 2)


def test_codes_of_few_vectors(spark):
    rows = [(1, [0.5] * 6, 1), (2, [1.5] * 6, 1), (2, [1.5] * 6, 1), (3, [1.0] * 3, None)]  # a row twice, and another length
    table = spark.createDataFrame(rows, TABLE)
    found = sorted(codes.compress(table, parts=4).drop("codebooks_sha256").collect())
    assert found == [(1, "00000000", 0, 0), (2, "01010101", 0, 0), (2, "01010101", 0, 0), (3, "00000000", 0, 0)]
    assert codes.compress(table.limit(0)).count() == 0
