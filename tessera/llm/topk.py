"""Exact top-k search by inner product, with thresholds found from global score histograms.

Vectors are packed into blocks of bounded size.  Queries and candidates meet in
the cells of a grid, so each task scores one block of queries against one group
of candidate blocks.  Every pass scores everything again and returns only
histogram bins; each narrows the range that holds a query's k-th score, until
that score is known exactly.  A last pass returns the candidates at or above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import work_dir

BLOCK_ROWS = 2048
CELL_BLOCKS = 16
BINS = 1024


def quantize(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows taking part, their components as ``floor(scale * x)``); null and non-finite vectors take no part."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy(zero_copy_only=False)
    flat = vectors.drop_null().flatten()
    values = flat.cast(pa.float64()).fill_null(float("nan")).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    usable = (lengths > 0) & (bad[ends] == bad[ends - lengths])
    kept = np.repeat(usable, lengths)
    return usable, np.floor(scale * values[kept])


def pack_blocks(vectors: DataFrame, scale: int, dimension: int) -> DataFrame:
    """Vectors as rows (ids, data, norm): up to ``BLOCK_ROWS`` of them, their numbers and largest squared length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = pc.equal(pc.list_value_length(batch.column(1)), dimension).fill_null(False)
            batch = batch.filter(fits)
            usable, data = quantize(batch.column(1), scale)
            ids = batch.column(0).to_numpy(zero_copy_only=False)[usable].astype(np.int64)
            data = data.reshape(-1, dimension)
            for i in range(0, len(ids), BLOCK_ROWS):
                part = data[i:i + BLOCK_ROWS]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[i:i + BLOCK_ROWS].tobytes()]), pa.array([part.tobytes()]),
                     pa.array([float((part * part).sum(axis=1).max())])], ["ids", "data", "norm"])

    return vectors.mapInArrow(pack, "ids binary, data binary, norm double")


def _load(ids: bytes, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, np.int64)
    return numbers, np.frombuffer(data, np.float64).reshape(len(numbers), -1)


def _scores(query_ids, query_data, ids, values) -> np.ndarray:
    """Inner products, exact for whole numbers below 2**53; a query's own row scores below every bound."""
    scores = (query_data @ values.T).astype(np.int64)
    scores[query_ids[:, None] == ids] = np.iinfo(np.int64).min
    return scores


def _count_bins(width: int, k: int):
    """Counts per query and bin of ``width`` scores upwards from its lower bound; bin ``BINS`` holds all above.

    The cell's own k-th score bounds the global one from below, so bins under it are left out.
    """

    def count_cell(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"block": [], "row": [], "bin": [], "n": []}, dtype=np.int64)]
        for q in queries.itertuples():
            query, low = _load(q.ids, q.data), np.frombuffer(q.low, np.int64)[:, None]
            count = np.zeros(len(low) * (BINS + 1), np.int64)
            for c in candidates.itertuples():
                scores = _scores(*query, *_load(c.ids, c.data))
                bins = np.minimum((scores - low) // width, BINS) + np.arange(len(low))[:, None] * (BINS + 1)
                count += np.bincount(bins[scores >= low], minlength=len(count))
            count = count.reshape(len(low), -1)
            above = count[:, ::-1].cumsum(axis=1)[:, ::-1] - count
            row, column = np.nonzero((count > 0) & (above < k))
            parts.append(pd.DataFrame({"block": q.block, "row": row, "bin": column, "n": count[row, column]}))
        return pd.concat(parts)

    return count_cell


def _narrow(width: int, k: int):
    """Each query's new lower bound: the start of the bin that holds its k-th score; fewer than k scores keep theirs."""

    def narrow(asked: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        low = np.frombuffer(asked["low"].iloc[0], np.int64).copy()
        counts = counts.sort_values(["row", "bin"], ascending=[True, False])
        reached = counts[counts.groupby("row")["n"].cumsum() >= k].drop_duplicates("row")
        low[reached["row"]] += reached["bin"].to_numpy() * width
        return pd.DataFrame({"block": asked["block"].head(1), "low": [low.tobytes()]})

    return narrow


def _at_least(k: int):
    """Candidates that score at least the query's bound; of those equal to it, the k smallest ids of each block."""

    def pick(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)]
        for q in queries.itertuples():
            query, low = _load(q.ids, q.data), np.frombuffer(q.low, np.int64)[:, None]
            for c in candidates.itertuples():
                ids, values = _load(c.ids, c.data)
                order = np.argsort(ids, kind="stable")
                scores = _scores(*query, ids[order], values[order])
                tie = scores == low
                row, column = np.nonzero((scores > low) | (tie & (tie.cumsum(axis=1) <= k)))
                parts.append(pd.DataFrame({"query_id": query[0][row], "vec_id": ids[order][column], "score": scores[row, column]}))
        return pd.concat(parts)

    return pick


def search(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Each query's k highest-scoring other vectors: (query_id, rank, vec_id, score), ties to the smaller id.

    ``is_query`` is a condition on the table that picks the queries; every row is
    a candidate for all queries but its own.  The score is the inner product of
    ``floor(scale * x)``.  A query with fewer than k candidates gets all of them.
    Vectors take no part if they are null or empty, hold a null or non-finite
    component, have no id, or differ in length from the most common one.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "topk")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("query")).where("id is not null and size(vector) > 0")
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.sum(F.col("query").cast("long")).alias("asked"))
    usual = sizes.orderBy(F.desc("n"), "size").first() or {"size": 0, "asked": 0}
    asked_rows = rows.where("query").repartition(int(usual["asked"]) // BLOCK_ROWS + 1, "id")
    for name, part in (("candidates", rows), ("queries", asked_rows)):
        pack_blocks(part.select("id", "vector"), scale, usual["size"]).write.parquet(f"{folder}/{name}")
    blocks, asked = spark.read.parquet(f"{folder}/candidates"), spark.read.parquet(f"{folder}/queries")
    size = blocks.agg(F.count("*").alias("n"), F.coalesce(F.max("norm"), F.lit(0.0)).alias("norm")).first()
    groups, query_groups = size["n"] // CELL_BLOCKS + 1, asked.count() // CELL_BLOCKS + 1

    def spread(part: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each block in one group of its side, and once for every group of the other side."""
        return part.withColumns({own: F.pmod(F.xxhash64("ids"), F.lit(n_own)), other: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long")))})

    cells = spread(blocks.drop("norm"), "c", groups, "q", query_groups).groupBy("c", "q")
    asked = asked.select("ids", "data", F.xxhash64("ids").alias("block"))
    least = -int(size["norm"]) - 1
    bounds = asked.select("block", first_bounds(least)("ids").alias("low"))
    width = 1 - 2 * least
    while width > 1:
        width = -(-width // BINS)
        queries = spread(asked.join(bounds, "block"), "q", query_groups, "c", groups).groupBy("c", "q")
        counts = queries.cogroup(cells).applyInPandas(_count_bins(width, k), "block long, row long, bin long, n long")
        counts = counts.groupBy("block", "row", "bin").agg(F.sum("n").alias("n"))
        narrowed = bounds.groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(
            _narrow(width, k), "block long, low binary")
        narrowed.write.parquet(f"{folder}/bounds-{width}")
        bounds = spark.read.parquet(f"{folder}/bounds-{width}")
    queries = spread(asked.join(bounds, "block"), "q", query_groups, "c", groups).groupBy("c", "q")
    found = queries.cogroup(cells).applyInPandas(_at_least(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def first_bounds(least: int):
    """A column function: the same lower bound for each of a block's queries."""

    @F.pandas_udf("binary")
    def fill(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: np.full(len(x) // 8, least, np.int64).tobytes())

    return fill
