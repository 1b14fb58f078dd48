"""Remove word windows that repeat an earlier document.

Every window of a fixed number of words gets a Rabin-Karp hash.  Tasks pack the
hashes into one row for each shuffle partition, so the exchange moves about ten
bytes a window.  Of equal windows in one task only those of the smallest
document travel; the others are already known to repeat.  The partition that
owns a hash finds the smallest document over all tasks, and the repeated windows
return to their documents' partitions, where they merge into maximal spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import parcels
from tessera.llm.rowkeys import key_by_text
from tessera.llm.textbytes import find_words, range_hashes, text_slices, window_starts, word_hashes

#: Windows a task holds before it sends them.
RUN_WINDOWS = 4_000_000


def later_copies(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which items share their key with an item of a smaller id."""
    order = np.argsort(keys, kind="stable")
    first, counts = np.unique(keys[order], return_index=True, return_counts=True)[1:]
    later = np.zeros(len(keys), bool)
    if len(keys):
        later[order] = ids[order] > np.repeat(np.minimum.reduceat(ids[order], first), counts)
    return later


def repeated_windows(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """(id, spans): the words of each document covered by windows that a document of smaller id has too."""
    parts = parcels.partitions(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")

    def known(ids: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        ids, starts, ends = parcels.merge_spans(ids, starts.astype(np.int64), starts.astype(np.int64) + size)
        return parcels.spans_home(ids, starts, ends - starts, parts)

    def send(held: list) -> Iterator[pa.RecordBatch]:
        hashes, ids, starts = map(np.concatenate, zip(*held))
        later = later_copies(hashes, ids)
        yield known(ids[later], starts[later])
        hashes, ids, starts = hashes[~later], ids[~later], starts[~later]
        yield parcels.parcels(parcels.part_of(hashes, parts), ids, starts, hashes, asks=True)

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for batch in batches:
            row_ids = batch.column(0).to_numpy()
            for texts in text_slices(batch.column(1)):
                words = find_words(texts)
                start = window_starts(words, size)
                row = words.rows()[start]
                held.append((range_hashes(word_hashes(texts, words), start, start + size), row_ids[texts.first_row + row],
                             (start - words.first[row]).astype(np.uint32)))
                waiting += len(start)
                if waiting >= RUN_WINDOWS:
                    yield from send(held)
                    held, waiting = [], 0
        if held:
            yield from send(held)

    def settle(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        if rows:
            ids, starts, hashes = map(np.concatenate, zip(*(parcels.opened(row, np.uint64) for row in rows)))
            later = later_copies(hashes, ids)
            yield known(ids[later], starts[later])

    return parcels.gather_spans(parcels.exchange(rows.mapInArrow(hash_windows, parcels.COLUMNS), settle, parts), parts)


def remove_repeated_windows(docs: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document without the words of windows that a document of smaller id has too.

    Returns the id, ``n_words``, ``n_removed``, ``removed`` (the maximal removed
    intervals of word numbers, end excluded) and ``text`` (the kept words, joined
    by one space).  Windows are judged on the input, not on what is left.  A null
    text has no words.  Rows with a null id stay whole and are nobody's copies.
    Equal rows count as one document; different texts that share an id are different
    documents, in a fixed order.
    """
    docs, key = key_by_text(docs, id_col, text_col)
    found = repeated_windows(docs, size, key, text_col).withColumnRenamed("id", "found_id")
    rows = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), F.col(key).cast("long").alias("key"))
            .join(found, F.col("key") == F.col("found_id"), "left").select("id", "text", "spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i in range(len(batch)):
                words = (batch.column(1)[i].as_py() or "").encode().split()
                spans = parcels.read_spans(batch.column(2)[i].as_py())
                edges = [0, *spans.ravel().tolist(), len(words)]
                kept = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]] if len(spans) else words
                out.append((len(words), len(words) - len(kept), [{"start": a, "end": b} for a, b in spans.tolist()], b" ".join(kept)))
            n_words, n_removed, removed, text = zip(*out) if out else ((), (), (), ())
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(removed, span),
                                              pa.array(text, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "removed", "text"])

    schema = "id bigint, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, text string"
    return rows.mapInArrow(cut, schema).withColumnRenamed("id", id_col)
