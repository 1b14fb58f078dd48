"""Remove byte strings that repeat earlier text, by a distributed merge sort of suffixes.

Sorting every suffix of a corpus would move it many times over, so only suffixes
that can have a copy are sorted, and each for a whole stretch of windows:

1. In every window of ``window`` bytes, the ``gram``-byte string of least hash is
   its anchor, so equal windows have equal anchors at equal places.  Anchors
   whose string occurs once in the corpus rule out all their windows.
2. Each remaining anchor gives one suffix: the text from the first window that it
   anchors to the end of the last.  Tasks sort their suffixes into runs and
   exchange them front-coded, each as its common prefix with the one before and
   the rest.  Runs meet by anchor string and are merged by a loser tree that
   keeps common prefix lengths and never compares a known prefix again.
3. Equal suffixes repeat the earliest of them in full.  Suffixes that share an
   anchor but are not equal are compared window by window.

A string that is the anchor of very many places, such as a short line before ever
other text, would gather all their suffixes in one task.  The windows of such
anchors travel as hashes instead, spread by hash, and of equal windows in a run
only the earliest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import parcels
from tessera.llm.rowkeys import key_by_text
from tessera.llm.textbytes import RangeHasher, Texts, byte_range_hashes, text_slices

#: Anchors, and suffixes, that a task holds before it sends a run.
RUN_ANCHORS = 2_000_000
RUN_SUFFIXES = 400_000
#: Hashes of windows with a common anchor that a task holds before it sends them.
RUN_WINDOWS = 2_000_000
#: An anchor string with this many places is common.  Tasks report those with a few places in a run.
COMMON_PLACES = 10_000
REPORTED_PLACES = 8
#: No more common anchors than this are kept, the most frequent ones.
MOST_COMMON = 100_000
_CHUNK = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)


def find_anchors(texts: Texts, window: int, gram: int):
    """(anchor, first window, last window, anchor hash) for each stretch of windows with one anchor, by place."""
    n, width = len(texts.data), window - gram + 1
    starts = n - window + 1
    if starts <= 0:
        return (*(np.zeros(0, np.int64),) * 3, np.zeros(0, np.uint64))
    hashes = RangeHasher(texts.data).everywhere(gram)
    anchor = np.empty(starts, np.int64)
    for c in range(0, starts, _CHUNK):
        part = hashes[c:c + _CHUNK + width - 1]
        least = part & ~_PLACE | np.arange(len(part), dtype=np.uint64)  # of equal hashes the first place wins
        span = 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        m = len(part) - width + 1
        least = np.minimum(least[:m], least[width - span:width - span + m])
        anchor[c:c + m] = (least & _PLACE).astype(np.int64) + c
    row_end = np.repeat(texts.bounds[1:], np.diff(texts.bounds))[:starts]
    inside = np.arange(starts) + window <= row_end
    change = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]) | (row_end[1:] != row_end[:-1]), [True]])
    edge = np.flatnonzero(change)
    first, last = edge[:-1], edge[1:] - 1
    first, last = first[inside[first]], last[inside[first]]
    return anchor[first], first, last, hashes[anchor[first]]


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes."""
    n = min(len(a), len(b))
    x, y = a[known:n], b[known:n]
    if x == y:
        return n
    differ = int.from_bytes(x) ^ int.from_bytes(y)
    return n - (differ.bit_length() + 7) // 8


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of (strings, common prefixes with the one before): (run, place in it, common prefix).

    Every string waits with the length of its common prefix with the last string
    put out.  The longer one is the smaller string; only equal lengths need a
    comparison, which starts behind the known prefix.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    at, shared = [0] * size, [0] * size
    head = [runs[r][0][0] if r < len(runs) and runs[r][0] else None for r in range(size)]
    for r in range(size):
        if head[r] is None:
            shared[r] = -1

    def wins(a: int, b: int) -> bool:
        """Whether run a's head precedes run b's; the loser then waits with its prefix common to the winner."""
        if shared[a] != shared[b]:
            return shared[a] > shared[b]
        x, y = head[a], head[b]
        if x is None:
            return True
        k = common_prefix(x, y, shared[a])
        if x[k:k + 1] <= y[k:k + 1]:
            shared[b] = k
            return True
        shared[a] = k
        return False

    tree, best = [0] * size, [*[0] * size, *range(size)]
    for node in range(size - 1, 0, -1):
        a, b = best[2 * node], best[2 * node + 1]
        best[node], tree[node] = (a, b) if wins(a, b) else (b, a)
    top = best[1] if size > 1 else 0
    while head[top] is not None:
        yield top, at[top], shared[top]
        at[top] += 1
        strings, prefixes = runs[top]
        if at[top] < len(strings):
            head[top], shared[top] = strings[at[top]], prefixes[at[top]]
        else:
            head[top], shared[top] = None, -1
        node = (top + size) // 2
        while node:
            if not wins(top, tree[node]):
                top, tree[node] = tree[node], top
            node //= 2


def front_code(strings: list[bytes]) -> bytes:
    """Sorted strings as lengths of common prefixes, lengths, and what differs, compressed."""
    shared = [0, *(common_prefix(a, b, 0) for a, b in zip(strings, strings[1:]))]
    rest = b"".join([s[k:] for s, k in zip(strings, shared)])
    sizes = np.array([shared, list(map(len, strings))], np.uint16)
    body = sizes.tobytes() + rest
    return np.array([len(strings), len(body)], np.int64).tobytes() + pa.compress(body, "zstd", asbytes=True)


def front_decode(data: bytes) -> tuple[list[bytes], list[int]]:
    n, size = np.frombuffer(data[:16], np.int64).tolist()
    body = pa.decompress(data[16:], size, "zstd", asbytes=True)
    shared, lengths = np.frombuffer(body[:4 * n], np.uint16).reshape(2, n).tolist()
    strings, last, at = [], b"", 4 * n
    for k, length in zip(shared, lengths):
        last = last[:k] + body[at:at + length - k]
        at += length - k
        strings.append(last)
    return strings, shared


def _common_anchors(rows: DataFrame, window: int, gram: int) -> np.ndarray:
    """Sorted hashes of the anchor strings with so many places that one task should not compare them all."""

    def report(held: list) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(held), return_counts=True)
        often = counts >= REPORTED_PLACES
        return pa.RecordBatch.from_arrays([pa.array(hashes[often].view(np.int64)), pa.array(counts[often])], ["anchor", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                held.append(find_anchors(texts, window, gram)[3])
                waiting += len(held[-1])
                if waiting >= RUN_ANCHORS:
                    yield report(held)
                    held, waiting = [], 0
        if held:
            yield report(held)

    counts = rows.select("text").mapInArrow(count, "anchor bigint, n bigint").groupBy("anchor").agg(F.sum("n").alias("n"))
    common = counts.where(F.col("n") >= COMMON_PLACES).orderBy(F.desc("n")).limit(MOST_COMMON).collect()
    return np.sort(np.array([r["anchor"] for r in common], np.int64).view(np.uint64))


def _repeated_anchors(rows: DataFrame, window: int, gram: int, parts: int) -> DataFrame:
    """(id, spans): places of anchors whose string occurs more than once in the corpus."""

    def seen_twice(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, inverse, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)[1:]
        return counts[inverse] > 1, first

    def home(ids, places) -> pa.RecordBatch:
        return parcels.spans_home(ids, places, np.ones(len(ids)), parts)

    def send(held: list) -> Iterator[pa.RecordBatch]:
        hashes, ids, places = map(np.concatenate, zip(*held))
        twice, first = seen_twice(hashes)
        yield home(ids[twice], places[twice])
        yield parcels.parcels(parcels.part_of(hashes[first], parts), ids[first], places[first], hashes[first], asks=True)

    def hash_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for batch in batches:
            row_ids = batch.column(0).to_numpy()
            for texts in text_slices(batch.column(1)):
                anchor, _, _, hashes = find_anchors(texts, window, gram)
                row = np.searchsorted(texts.bounds, anchor, "right") - 1
                held.append((hashes, row_ids[texts.first_row + row], anchor - texts.bounds[row]))
                waiting += len(anchor)
                if waiting >= RUN_ANCHORS:
                    yield from send(held)
                    held, waiting = [], 0
        if held:
            yield from send(held)

    def settle(asked: list[dict]) -> Iterator[pa.RecordBatch]:
        if asked:
            ids, places, hashes = map(np.concatenate, zip(*(parcels.opened(row, np.uint64) for row in asked)))
            twice, _ = seen_twice(hashes)
            yield home(ids[twice], places[twice])

    return parcels.gather_spans(parcels.exchange(rows.mapInArrow(hash_anchors, parcels.COLUMNS), settle, parts), parts)


def _open_suffixes(texts: Texts, spans: list[bytes | None], window: int, gram: int):
    """Stretches of windows whose anchor repeats: (anchor, first window, last window, anchor hash)."""
    anchor, first, last, hashes = find_anchors(texts, window, gram)
    change = np.zeros(len(texts.data) + 1, np.int8)
    for start, packed in zip(texts.bounds.tolist(), spans):
        if packed:
            places = parcels.read_spans(packed) + start
            change[places[:, 0]] += 1
            change[places[:, 1]] -= 1
    repeats = np.cumsum(change, dtype=np.int8)[anchor] > 0
    return anchor[repeats], first[repeats], last[repeats], hashes[repeats]


def _partial_copies(strings: list[bytes], ids: np.ndarray, starts: np.ndarray, anchors: np.ndarray, window: int, gram: int):
    """(ids, starts) of windows that equal one of an earlier, different suffix with the same anchor string."""
    grams = [s[a:a + gram] for s, a in zip(strings, anchors.tolist())]
    counts = Counter(grams)
    shared = np.array([i for i, g in enumerate(grams) if counts[g] > 1], np.int64)
    if not len(shared):
        return ids[:0], starts[:0]
    shared = shared[np.lexsort((starts[shared], ids[shared]))]
    chosen = [strings[i] for i in shared.tolist()]
    sizes = np.fromiter(map(len, chosen), np.int64, len(chosen))
    n = sizes - window + 1
    offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    place = np.repeat(np.cumsum(sizes) - sizes, n) + offset
    hashes = byte_range_hashes(np.frombuffer(b"".join(chosen), np.uint8), place, place + window)
    order = np.argsort(hashes, kind="stable")
    ids, starts, hashes = np.repeat(ids[shared], n)[order], (np.repeat(starts[shared], n) + offset)[order], hashes[order]
    later = _elsewhere(np.concatenate([[True], hashes[1:] != hashes[:-1]]), ids, starts)
    return ids[later], starts[later]


def _elsewhere(first: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which items of groups lie at another place than the first of their group.

    A row that is there twice has every place twice, and is no copy of itself.
    """
    lead = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
    return (ids != ids[lead]) | (starts != starts[lead])


def _windows_of(texts: Texts, first: np.ndarray, last: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, first byte) of every window of some stretches."""
    n = last - first + 1
    place = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
    return RangeHasher(texts.data).hashes(place, window), place


def repeated_spans(docs: DataFrame, window: int, gram: int, id_col: str, text_col: str) -> DataFrame:
    """(id, spans): the bytes of each document that lie in a window which also starts earlier."""
    parts = parcels.partitions(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")

    def home(ids, starts, windows) -> pa.RecordBatch:
        ids, starts, ends = parcels.merge_spans(ids, starts, starts + windows + window - 1)
        return parcels.spans_home(ids, starts, ends - starts, parts)

    def send(strings: list[bytes], held: list) -> Iterator[pa.RecordBatch]:
        ids, starts, anchors, hashes = map(np.concatenate, zip(*held))
        place = np.lexsort((starts, ids)).tolist()
        order = np.array(sorted(place, key=strings.__getitem__), np.int64)
        known = np.array([False, *(strings[a] == strings[b] for a, b in zip(order.tolist(), order[1:].tolist()))])
        again, order = order[_elsewhere(~known, ids[order], starts[order])], order[~known]
        yield home(ids[again], starts[again], np.array([len(strings[i]) for i in again.tolist()], np.int64) - window + 1)
        part = parcels.part_of(hashes[order], parts)
        yield parcels.parcels(part, ids[order], starts[order], anchors[order].astype(np.uint16), asks=True,
                              extra=lambda items: (items, front_code([strings[i] for i in order[items].tolist()])))

    def earliest_windows(held: list) -> tuple[pa.RecordBatch, tuple]:
        """The windows that repeat an earlier one, bound for their documents, and (hashes, ids, starts) of the others."""
        hashes, ids, starts = map(np.concatenate, zip(*held))
        order = np.lexsort((starts, ids, hashes))
        hashes, ids, starts = hashes[order], ids[order], starts[order]
        first = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        again = _elsewhere(first, ids, starts)
        return home(ids[again], starts[again], np.ones(np.sum(again), np.int64)), (hashes[first], ids[first], starts[first])

    def send_windows(held: list) -> Iterator[pa.RecordBatch]:
        again, (hashes, ids, starts) = earliest_windows(held)
        yield again
        yield parcels.parcels(parcels.part_of(hashes, parts), ids, starts, hashes, asks=True)

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings, held, windows, waiting = [], [], [], 0
        for batch in batches:
            row_ids, spans = batch.column(0).to_numpy(), batch.column(2).to_pylist()
            for texts in text_slices(batch.column(1)):
                anchor, first, last, hashes = _open_suffixes(texts, spans[texts.first_row:texts.first_row + len(texts)], window, gram)
                spread = np.isin(hashes, common.value)
                if spread.any():
                    found, place = _windows_of(texts, first[spread], last[spread], window)
                    row = np.searchsorted(texts.bounds, place, "right") - 1
                    windows.append((found, row_ids[texts.first_row + row], place - texts.bounds[row]))
                    waiting += len(found)
                    if waiting >= RUN_WINDOWS:
                        yield from send_windows(windows)
                        windows, waiting = [], 0
                    anchor, first, last, hashes = anchor[~spread], first[~spread], last[~spread], hashes[~spread]
                row = np.searchsorted(texts.bounds, first, "right") - 1
                data = texts.data.tobytes()
                strings += [data[a:b] for a, b in zip(first.tolist(), (last + window).tolist())]
                held.append((row_ids[texts.first_row + row], first - texts.bounds[row], anchor - first, hashes))
                if len(strings) >= RUN_SUFFIXES:
                    yield from send(strings, held)
                    strings, held = [], []
        if strings:
            yield from send(strings, held)
        if windows:
            yield from send_windows(windows)

    def settle(asked: list[dict]) -> Iterator[pa.RecordBatch]:
        windows = [(hashes, ids, starts) for ids, starts, hashes in (parcels.opened(row, np.uint64) for row in asked if row["extra"] is None)]
        if windows:
            yield earliest_windows(windows)[0]
        asked = [row for row in asked if row["extra"] is not None]
        if not asked:
            return
        runs = [front_decode(row["extra"]) for row in asked]
        columns = [parcels.opened(row, np.uint16) for row in asked]
        base = np.cumsum([0, *(len(c[0]) for c in columns)]).tolist()
        ids, starts, anchors = map(np.concatenate, zip(*columns))
        order, fresh, last = [], [], -1
        for run, at, shared in merge_runs(runs):
            size = len(runs[run][0][at])
            order.append(base[run] + at)
            fresh.append(not shared == size == last)
            last = size
        order, group = np.array(order), np.cumsum(fresh) - 1
        rank = np.lexsort((starts[order], ids[order], group))
        order, earliest = order[rank], np.concatenate([[True], np.diff(group[rank]) != 0])
        flat = [s for strings, _ in runs for s in strings]
        again = order[_elsewhere(earliest, ids[order], starts[order])]
        yield home(ids[again], starts[again], np.array([len(flat[i]) for i in again.tolist()], np.int64) - window + 1)
        one = order[earliest]
        found_ids, found = _partial_copies([flat[i] for i in one.tolist()], ids[one], starts[one], anchors[one], window, gram)
        yield home(found_ids, found, np.ones(len(found), np.int64))

    common = docs.sparkSession.sparkContext.broadcast(_common_anchors(rows, window, gram))
    anchored = rows.join(_repeated_anchors(rows, window, gram, parts), "id")
    return parcels.gather_spans(parcels.exchange(anchored.mapInArrow(sort_suffixes, parcels.COLUMNS), settle, parts), parts)


def remove_repeated_text(docs: DataFrame, window: int = 100, gram: int = 30, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One row per document without the bytes of any ``window``-byte string that also starts earlier.

    Earlier means in a document of smaller id, or further ahead in the same one.
    Strings never cross documents and are judged on the input, not on what is
    left.  Returns the id, ``n_bytes``, ``removed`` (the maximal removed byte
    intervals, end excluded) and ``kept`` (the remaining bytes; a cut may split a
    character).  A null text is empty.  Rows with a null id stay whole and are
    nobody's copies.  A row that is there twice counts as one document and is cut
    alike both times; different texts that share an id are different documents, in a
    fixed order.
    """
    docs, key = key_by_text(docs, id_col, text_col)
    found = repeated_spans(docs, window, gram, key, text_col).withColumnRenamed("id", "found_id")
    rows = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), F.col(key).cast("long").alias("key"))
            .join(found, F.col("key") == F.col("found_id"), "left").select("id", "text", "spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, packed in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                data, spans = text.as_py() or b"", parcels.read_spans(packed.as_py())
                edges = [0, *spans.ravel().tolist(), len(data)]
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in spans.tolist()])
                kept.append(b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2])]) if len(spans) else data)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())],
                                             ["id", "n_bytes", "removed", "kept"])

    schema = "id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return rows.mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def drop_repeated_text(docs: DataFrame, window: int = 100, gram: int = 30, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The documents with all their columns, their texts cut as by :func:`remove_repeated_text`.

    A character that a cut splits goes with it.  Null texts stay null, and a text
    of which nothing is left is empty.
    """
    columns, schema = docs.columns, docs.schema
    docs, key = key_by_text(docs, id_col, text_col)
    names = {c.lower() for c in docs.columns}
    own_id, own_spans = (next(n for n in (f"{stem}_{i}" for i in range(len(names) + 1)) if n not in names) for stem in ("span_id", "span_list"))
    found = repeated_spans(docs, window, gram, key, text_col).toDF(own_id, own_spans)
    at = columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, packed = batch.column(at), batch.column(batch.num_columns - 1)
            left = texts.to_pylist()
            for i in np.flatnonzero(packed.is_valid().to_numpy(zero_copy_only=False)).tolist():
                data, spans = left[i].encode(), parcels.read_spans(packed[i].as_py())
                edges = [0, *spans.ravel().tolist(), len(data)]
                left[i] = b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2])]).decode(errors="ignore")
            columns = [pa.array(left, texts.type) if i == at else batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    joined = docs.join(found, docs[key].cast("long") == found[own_id], "left").select(*columns, own_spans)
    return joined.mapInArrow(cut, schema)
