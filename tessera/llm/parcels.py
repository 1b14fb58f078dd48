"""Move many small items between tasks as a few packed rows.

An item is a place in a document: (id, mark) with an optional 64-bit value.
Items bound for the same shuffle partition travel in one row, as arrays whose
like bytes lie side by side, at a few bytes an item.  The same rows bring back
spans to each document's own partition, where they are merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.textbytes import mix, pack, unpack

COLUMNS = "part int, asks boolean, ids binary, counts binary, marks binary, values binary, extra binary"
_SCHEMA = pa.schema([("part", pa.int32()), ("asks", pa.bool_()), *((c, pa.binary()) for c in ("ids", "counts", "marks", "values", "extra"))])


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def part_of(values: np.ndarray, parts: int) -> np.ndarray:
    """The partition that owns a hash or id, from other bits than the value itself."""
    return (mix(values.astype(np.uint64) + np.uint64(0x5851F42D4C957F2D)) % np.uint64(parts)).astype(np.int32)


def by_owner(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct ids, number of items of each) of items sorted by id."""
    first = np.flatnonzero(np.concatenate([np.ones(min(len(ids), 1), bool), ids[1:] != ids[:-1]]))
    return ids[first], np.diff(np.append(first, len(ids)))


def parcels(part: np.ndarray, ids: np.ndarray, marks: np.ndarray, values: np.ndarray, asks: bool, extra=None) -> pa.RecordBatch:
    """Pack items by partition; ``extra(items)`` may add bytes for the items of a partition, and chooses their order."""
    order = np.lexsort((marks, ids, part)) if extra is None else np.argsort(part, kind="stable")
    edges = np.concatenate([[0], np.flatnonzero(np.diff(part[order])) + 1, [len(order)]]) if len(order) else np.zeros(1, np.int64)
    rows = []
    for a, b in zip(edges.tolist(), edges[1:].tolist()):
        items, more = order[a:b], None
        if extra:
            items, more = extra(items)
            owners, counts = ids[items], np.zeros(0, np.uint32)
        else:
            owners, counts = by_owner(ids[items])
        rows.append({"part": int(part[items[0]]), "asks": asks, "ids": pack(owners), "counts": pack(counts.astype(np.uint32)),
                     "marks": pack(marks[items].astype(np.uint32)), "values": pack(values[items]), "extra": more})
    return pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)


def opened(row: dict, value_type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, marks, values) of a packed row."""
    ids, counts = unpack(row["ids"], np.int64), unpack(row["counts"], np.uint32)
    return np.repeat(ids, counts) if len(counts) else ids, unpack(row["marks"], np.uint32).astype(np.int64), unpack(row["values"], value_type)


def spans_home(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, parts: int) -> pa.RecordBatch:
    """Spans of documents, packed for the partitions that own the documents."""
    return parcels(part_of(ids, parts), ids, starts, lengths.astype(np.uint32), asks=False)


def exchange(items: DataFrame, settle, parts: int) -> DataFrame:
    """Send packed items to their partitions; there ``settle(rows)`` answers what was asked and answers pass on.

    ``settle`` gets the partition's asking rows and yields packed spans.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asking = []
        for batch in batches:
            asking += batch.filter(batch.column(1)).to_pylist()
            yield batch.filter(pc.invert(batch.column(1)))
        yield from settle(asking)

    return items.repartitionById(parts, F.col("part")).mapInArrow(answer, COLUMNS)


def merge_spans(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The maximal spans that the given ones cover, by id and start."""
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order], ends[order]
    if not len(ids):
        return ids, starts, ends
    rank = np.cumsum(np.diff(ids, prepend=ids[0]) != 0)
    room = int(ends.max()) + 1
    reach = np.maximum.accumulate(ends + rank * room)  # furthest end so far, apart for each id
    opens = np.concatenate([[True], starts[1:] + rank[1:] * room > reach[:-1]])
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(ids)) - 1
    return ids[first], starts[first], reach[last] - rank[last] * room


def gather_spans(answers: DataFrame, parts: int) -> DataFrame:
    """(id, spans): each document's merged spans, as packed pairs of 64-bit start and end."""

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [opened(row, np.uint32) for batch in batches for row in batch.to_pylist()]
        if found:
            ids, starts, lengths = map(np.concatenate, zip(*found))
            ids, starts, ends = merge_spans(ids, starts, starts + lengths)
            owners, counts = by_owner(ids)
            data, cut = np.stack([starts, ends], axis=1).tobytes(), np.concatenate([[0], np.cumsum(counts) * 16]).tolist()
            yield pa.RecordBatch.from_arrays([pa.array(owners, pa.int64()), pa.array([data[a:b] for a, b in zip(cut, cut[1:])], pa.binary())],
                                             ["id", "spans"])

    return answers.repartitionById(parts, F.col("part")).mapInArrow(gather, "id bigint, spans binary")


def read_spans(packed: bytes | None) -> np.ndarray:
    return np.frombuffer(packed or b"", np.int64).reshape(-1, 2)
