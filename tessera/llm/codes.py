"""Short codes for vectors: one codebook for each part of a vector, fitted by rounds of k-means.

Blocks of vectors are stored once with a ball tree for every part.  A round visits
the trees (see :mod:`tessera.llm.balls`), adds up each entry's points in Spark and
brings only the codebooks to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from tessera.llm.balls import Balls
from tessera.llm.wholevectors import LARGEST, by_length, matrices_by_length, sums_by_length
from tessera.operators.skew import hot_keys, join_salting_hot_keys
from tessera.session import work_dir

MAX_BROADCAST_LABELS = 100_000


def cut(matrix: np.ndarray, parts: int) -> np.ndarray:
    """A matrix (row, component) as (part, row, position): consecutive parts, shorter ones filled up with zeros."""
    length = matrix.shape[1]
    bounds = np.arange(parts + 1) * length // parts
    out = np.zeros((parts, len(matrix), int(np.diff(bounds).max())))
    for part in range(parts):
        out[part, :, :bounds[part + 1] - bounds[part]] = matrix[:, bounds[part]:bounds[part + 1]]
    return out


def store_blocks(rows: DataFrame, parts: int, scale: int, folder: str) -> DataFrame:
    """Write the usable vectors as blocks (length, ids, labels, balls), one for each batch and vector length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for taken, matrix in matrices_by_length(batch.column(2), scale):
                ids, labels = (batch.column(i).take(pa.array(taken)) for i in (0, 1))
                everything = pa.array([0, len(taken)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([matrix.shape[1]]), pa.ListArray.from_arrays(everything, ids), pa.ListArray.from_arrays(everything, labels),
                     pa.array([Balls.build(cut(matrix, parts)).to_bytes()])], ["length", "ids", "labels", "balls"])

    schema = StructType([StructField("length", LongType()), StructField("ids", ArrayType(rows.schema["id"].dataType)),
                         StructField("labels", ArrayType(rows.schema["label"].dataType)), StructField("balls", BinaryType())])
    rows.select("id", "label", "vector").mapInArrow(pack, schema).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def first_entries(rows: DataFrame, length: int, parts: int, entries: int, scale: int) -> np.ndarray:
    """Codebooks made of the usable vectors with the smallest ids; of equal ids, the smaller vector comes first."""
    usable = F.forall("vector", lambda c: F.coalesce(F.abs(c.cast("double") * scale) < LARGEST, F.lit(False)))
    first = rows.where((F.size("vector") == length) & usable).orderBy(F.asc_nulls_last("id"), "vector").limit(entries)
    return cut(np.floor(scale * np.array([r["vector"] for r in first.select("vector").collect()], float)), parts)


def update(blocks: DataFrame, books: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Each entry moved to the rounded-down mean of the parts nearest to it; entries without any stay."""

    def add(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for length, balls in zip(batch.column(0).to_pylist(), batch.column(1)):
            _, sums, counts = Balls.from_bytes(balls.as_py()).assign(books[length])
            yield length, np.concatenate([counts.ravel(), sums.ravel()])

    moved = {}
    for length, cells in sums_by_length(blocks.select("length", "balls"), add).items():
        old = books[length].astype(np.int64)
        counts, sums = np.split(cells.astype(np.int64), [old.shape[0] * old.shape[1]])
        counts, sums = counts.reshape(*old.shape[:2], 1), sums.reshape(old.shape)
        moved[length] = np.where(counts > 0, sums // np.maximum(counts, 1), old).astype(float)
    return moved


def checksum(book: np.ndarray, length: int) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    sizes = np.diff(np.arange(len(book) + 1) * length // len(book))
    numbers = [str(int(v)) for part, size in zip(book, sizes) for v in part[:, :size].ravel()]
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
             id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(id, code, error, label_error, codebooks_sha256) for every usable vector.

    Vectors become ``floor(scale * x)`` and are cut into ``parts`` equal parts.  A part's
    codebook starts as that part of the ``entries`` (at most 256) vectors with the smallest ids and
    is moved ``rounds`` times.  ``code`` holds two hexadecimal digits for each part: the nearest
    entry, ties to the first.  ``error`` is the squared distance to it, ``label_error``
    its sum over all rows with the same label, null being one.

    Vectors take no part if they are null or empty or hold a null, non-finite or huge
    component (``2**39`` after scaling); results are exact while squared distances stay
    below ``2**53``.  Rows with equal or null ids are coded each by itself.  Vectors of
    different lengths have codebooks of their own; where the length is no multiple of
    ``parts``, parts differ by one component.  An empty table gives no rows.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "codes")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    blocks = store_blocks(rows, parts, scale, f"{folder}/blocks")
    books = {r["length"]: first_entries(rows, r["length"], parts, entries, scale) for r in blocks.select("length").distinct().collect()}
    for _ in range(rounds):
        books = update(blocks, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, length in enumerate(batch.column(0).to_pylist()):
                balls, book = Balls.from_bytes(batch.column(3)[i].as_py()), books[length]
                chosen, _, _ = balls.assign(book)
                apart = ((balls.points - np.take_along_axis(book, chosen[:, :, None], axis=1)) ** 2).sum(axis=2)
                code, error = np.empty((chosen.shape[1], parts), np.uint8), np.zeros(chosen.shape[1])
                for part, order in enumerate(balls.order):
                    code[order, part] = chosen[part]
                    error[order] += apart[part]
                places = np.arange(len(code) + 1, dtype=np.int32) * parts
                codes = pa.Array.from_buffers(pa.binary(), len(code), [None, pa.py_buffer(places), pa.py_buffer(code.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[i].values, batch.column(2)[i].values, pa.array(np.full(len(code), length)), codes, pa.array(error)],
                    ["id", "label", "length", "code", "error"])

    schema = StructType([StructField("id", rows.schema["id"].dataType), StructField("label", rows.schema["label"].dataType),
                         StructField("length", LongType()), StructField("code", BinaryType()), StructField("error", DoubleType())])
    blocks.select("length", "ids", "labels", "balls").mapInArrow(encode, schema).write.parquet(f"{folder}/codes")
    # A text key, so that rows without a label meet in the join.
    key = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit("none"))
    codes = spark.read.parquet(f"{folder}/codes").select("id", "length", "code", F.col("error").cast("long").alias("error"), key.alias("key"))
    totals = codes.groupBy("key").agg(F.sum("error").alias("label_error"))
    if totals.count() <= MAX_BROADCAST_LABELS:
        joined = codes.join(F.broadcast(totals), "key")
    else:
        joined = join_salting_hot_keys(codes, totals, "key", "key", hot_keys(codes, "key"))
    sums = {length: F.lit(checksum(book, length)) for length, book in books.items()}
    return joined.select(F.col("id").alias(id_col), F.lower(F.hex("code")).alias("code"), "error", "label_error",
                         by_length(sums, "string").alias("codebooks_sha256"))
