"""Sparse matrices as coordinate triples ``(i, j, value)``.

The product ``C = M x N`` is an equi-join of M's column index with N's row
index followed by a sum per output cell.  Products distribute over sums,
so each operand is first consolidated (repeated coordinates summed) — that
shrinks the join's fan-out without changing any cell, and keeps a cell
whose terms cancel to 0.0.  The join and the final sum stay in one plan:
Spark sums partially right after the join, before the shuffle by cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Operand rows shared by the product queries: NULL values are not entries.
_OPERANDS_SQL = """
WITH m AS (SELECT i, j AS k, value AS a FROM matrix_cells WHERE matrix = 'M' AND value IS NOT NULL),
n AS (SELECT i AS k, j, value AS b FROM matrix_cells WHERE matrix = 'N' AND value IS NOT NULL)
"""

# Every pairwise product of M and N entries meeting on the inner index.
MATRIX_PRODUCTS_SQL = _OPERANDS_SQL + """
SELECT m.i, m.k, n.j, m.a * n.b AS value FROM m JOIN n ON m.k = n.k
"""

# The sparse product M x N, one row per cell with at least one pair.
MATRIX_PRODUCT_SQL = _OPERANDS_SQL + """
SELECT m.i, n.j, sum(m.a * n.b) AS value FROM m JOIN n ON m.k = n.k GROUP BY m.i, n.j
"""

# Row sums of the product and the number of distinct columns in each row.
PRODUCT_ROW_SUMS_SQL = _OPERANDS_SQL + """
SELECT m.i, sum(m.a * n.b) AS row_sum, count(DISTINCT n.j) AS n_cells
FROM m JOIN n ON m.k = n.k GROUP BY m.i
"""

# Repeated coordinates summed per matrix; all-NULL coordinates have no row.
SUM_CELLS_SQL = """
SELECT matrix, i, j, sum(value) AS value, count(*) AS n_entries
FROM matrix_cells WHERE value IS NOT NULL GROUP BY matrix, i, j
"""

# Profile of each stored matrix.
MATRIX_PROFILE_SQL = """
WITH c AS (SELECT matrix, i, j, count(*) AS n FROM matrix_cells GROUP BY matrix, i, j)
SELECT p.matrix, p.n_rows, p.n_null, c2.n_cells, c2.n_repeated, p.min_i, p.max_i, p.min_j, p.max_j, p.n_zero
FROM (SELECT matrix, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null,
             min(i) AS min_i, max(i) AS max_i, min(j) AS min_j, max(j) AS max_j,
             count(*) FILTER (WHERE value = 0) AS n_zero
      FROM matrix_cells GROUP BY matrix) p
JOIN (SELECT matrix, count(*) AS n_cells, count(*) FILTER (WHERE n > 1) AS n_repeated FROM c GROUP BY matrix) c2
  ON p.matrix = c2.matrix
"""

# Rows a product cannot use, with the first failing test.
BAD_MATRIX_CELLS_SQL = """
SELECT matrix, i, j, value,
       CASE WHEN value IS NULL OR isnan(value) OR isinf(value) THEN 'value'
            WHEN i < 0 OR j < 0 THEN 'index'
            ELSE 'matrix' END AS reason
FROM matrix_cells
WHERE value IS NULL OR isnan(value) OR isinf(value) OR i < 0 OR j < 0 OR matrix NOT IN ('M', 'N')
"""


def operand(cells: DataFrame, name: str) -> DataFrame:
    """Entries ``(i, j, value)`` of one named matrix; NULL values are not entries."""
    return (cells.where((F.col("matrix") == name) & F.col("value").isNotNull())
            .select("i", "j", "value"))


def sum_cells(cells: DataFrame, keys: tuple[str, ...] = ("i", "j")) -> DataFrame:
    """Sum repeated coordinates: ``(*keys, value, n_entries)``; a zero sum is kept."""
    return (cells.where(F.col("value").isNotNull())
            .groupBy(*keys).agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("n_entries")))


def pairwise_products(m: DataFrame, n: DataFrame) -> DataFrame:
    """``(i, k, j, value)``: one row per pair of an M entry and an N entry on the same k."""
    left = m.select("i", F.col("j").alias("k"), F.col("value").alias("a"))
    right = n.select(F.col("i").alias("k"), "j", F.col("value").alias("b"))
    return left.join(right, "k").select("i", "k", "j", (F.col("a") * F.col("b")).alias("value"))


def multiply(m: DataFrame, n: DataFrame) -> DataFrame:
    """Sparse ``M x N`` as ``(i, j, value)``: cells with at least one pair, zero sums kept."""
    mc = sum_cells(m).select("i", "j", "value")
    nc = sum_cells(n).select("i", "j", "value")
    return (pairwise_products(mc, nc)
            .groupBy("i", "j").agg(F.sum("value").alias("value")))


def row_sums(product: DataFrame) -> DataFrame:
    """``(i, row_sum, n_cells)`` of a product given as cells."""
    return product.groupBy("i").agg(F.sum("value").alias("row_sum"),
                                    F.count(F.lit(1)).alias("n_cells"))


def profile(cells: DataFrame) -> DataFrame:
    """Per matrix: rows, NULL values, distinct and repeated cells, index ranges, zero values.

    One aggregation per distinct coordinate carries every count forward,
    so the cells are shuffled once by coordinate and once more by matrix
    (one row per coordinate).
    """
    per_cell = cells.groupBy("matrix", "i", "j").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_if(F.col("value") == 0).alias("n_zero"))
    return per_cell.groupBy("matrix").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum("n_null").cast("bigint").alias("n_null"),
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if(F.col("n") > 1).alias("n_repeated"),
        F.min("i").alias("min_i"), F.max("i").alias("max_i"),
        F.min("j").alias("min_j"), F.max("j").alias("max_j"),
        F.sum("n_zero").cast("bigint").alias("n_zero"))


def bad_reason() -> F.Column:
    """The first failing test of a matrix row: 'value', 'index', 'matrix', else NULL."""
    v = F.col("value")
    bad_value = v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
    bad_index = (F.col("i") < 0) | (F.col("j") < 0)
    bad_matrix = ~F.col("matrix").isin("M", "N") | F.col("matrix").isNull()
    return (F.when(bad_value, F.lit("value"))
            .when(bad_index, F.lit("index"))
            .when(bad_matrix, F.lit("matrix")))


def split_cells(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: usable entries, and the others with their ``reason``."""
    tagged = cells.withColumn("reason", bad_reason())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull()).select("matrix", "i", "j", "value", "reason")
    return good, bad


def sampled_product(m: DataFrame, n: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Unbiased estimate of ``M x N`` from a sample of inner indices.

    Each inner index k is kept with probability ``fraction`` (a hash of k
    and the seed, so both operands keep the same k); kept terms are scaled
    by ``1 / fraction``.  Only the kept indices are joined, so the join
    does about ``fraction`` of the exact product's work.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    threshold = int(fraction * (1 << 31))

    def keep(k):
        return F.pmod(F.xxhash64(k, F.lit(seed)), F.lit(1 << 31)) < F.lit(threshold)

    mk = m.where(keep(F.col("j")))
    nk = n.where(keep(F.col("i")))
    return (multiply(mk, nk)
            .select("i", "j", (F.col("value") / F.lit(fraction)).alias("value")))


def column_similarity(cells: DataFrame) -> DataFrame:
    """``(col_a, col_b, similarity)``: cosine of every two columns with a non-zero cell in a common row.

    Repeated coordinates add up first.  NULL, NaN and infinite values are ignored.
    """
    finite = F.abs(F.col("value")) < float("inf")  # NaN is the largest value
    summed = sum_cells(cells.where(finite)).where("value <> 0").select("i", "j", "value")
    norms = summed.groupBy("j").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    scaled = summed.join(norms, "j").select("i", "j", (F.col("value") / F.col("norm")).alias("value"))
    left = scaled.select("i", F.col("j").alias("col_a"), F.col("value").alias("a"))
    right = scaled.select("i", F.col("j").alias("col_b"), F.col("value").alias("b"))
    return (left.join(right, "i").where("col_a < col_b").groupBy("col_a", "col_b")
            .agg(F.sum(F.col("a") * F.col("b")).alias("similarity")))
