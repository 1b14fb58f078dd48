"""Embedding vectors of Arrow batches as matrices of whole numbers, and sums over them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.topk import quantize

#: Sums of a batch stay exact in double precision while components are below this.
LARGEST = 2.0 ** 39


def matrices_by_length(vectors: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each vector length: (row numbers, matrix of ``floor(scale * x)`` as doubles).

    Null and empty vectors and those with a null, non-finite or too large component are left out.
    """
    usable, flat = quantize(vectors, scale)
    rows = np.flatnonzero(usable)
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy(zero_copy_only=False)[rows]
    for length in np.unique(lengths):
        pick = lengths == length
        matrix = flat[np.repeat(pick, lengths)].reshape(-1, length)
        small = (np.abs(matrix) < LARGEST).all(axis=1)
        if small.any():
            yield rows[pick][small], matrix[small]


def sums_by_length(rows: DataFrame, measure: Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]]) -> dict[int, np.ndarray]:
    """Arrays that ``measure`` gives for each batch and vector length, added up cell by cell.

    Each task sends one array for each length.  Sums of whole numbers are exact, in any order, up to ``2**53``.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, cells in measure(batch):
                totals[length] = totals[length] + cells if length in totals else cells
        for length, cells in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([length]), pa.array([cells.tolist()], pa.list_(pa.float64()))], ["length", "cells"])

    cells = rows.mapInArrow(add, "length long, cells array<double>").select("length", F.posexplode("cells").alias("cell", "value"))
    found: dict[int, list[float]] = {}
    for r in cells.groupBy("length", "cell").agg(F.sum("value").alias("value")).orderBy("length", "cell").collect():
        found.setdefault(r["length"], []).append(r["value"])
    return {length: np.array(values) for length, values in found.items()}


def by_length(values: dict[int, Column], kind: str) -> Column:
    """The value that belongs to the row's ``length``."""
    pairs = [c for length, value in values.items() for c in (F.lit(length), value)]
    return (F.create_map(*pairs)[F.col("length")] if pairs else F.lit(None)).cast(kind)
