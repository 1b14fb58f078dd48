"""Pack tokenized documents into as few fixed-length sequences as possible.

Only piece lengths travel: documents are tokenized where they are read, and the
packer sees ids, lengths and checksums.  Pieces are dealt into shards by hash
and each shard is packed on its own, first best fit in falling size, then a
local search that shifts tokens from light bins to fuller ones until bins empty.
The few loose bins of all shards are then packed together once more.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.textbytes import text_slices
from tessera.llm.tokens import read_tokenizer, worker_encoder
from tessera.session import work_dir

SHARD_PIECES = 8192
#: Bins filled less than this share are packed again with those of other shards.
LOOSE_FILL = 0.98


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: (id, piece, start, length, ids_crc32).

    A document is its text's ids and the end token.  Longer ones are cut into full
    pieces, of which only the first may be shorter.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer.value, {})
        for batch in batches:
            text, at, pieces = batch.column(1).fill_null(""), [], []
            for part in text_slices(text):
                for i, ids in enumerate(encoder.values(text[part.first_row:part.first_row + len(part)].to_pylist())):
                    data = b"".join(ids) + end
                    n = len(data) // 4
                    edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                    for k, (a, b) in enumerate(zip(edges, edges[1:])):
                        at.append(part.first_row + i)
                        pieces.append((k, a, b - a, zlib.crc32(data[4 * a:4 * b])))
            columns = np.array(pieces, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                ["id", "piece", "start", "length", "ids_crc32"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers, each item in falling size put where the least room is left."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some bin has r tokens of room
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, b = capacity, len(bins)
            bins.append([])
        bins[b].append(item)
        left = room - size
        by_room[left].append(b)
        rooms |= 1 << left
    return bins


def empty_bins(bins: list[list[int]], sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Local search: shift tokens from the lightest bin to fuller ones until it is empty.

    A step moves a piece, exchanges one for a smaller one, or two for one, and
    always adds to the sum of squared fills, so the search ends.
    """
    bin_of = np.empty(len(sizes), np.int64)
    for b, items in enumerate(bins):
        bin_of[items] = b
    fill = np.bincount(bin_of, sizes, len(bins)).astype(np.int64) if len(sizes) else np.zeros(0, np.int64)
    stuck = fill == capacity
    while (~stuck & (fill > 0)).any():
        light = int(np.argmin(np.where(stuck | (fill == 0), capacity + 1, fill)))
        room = np.where((fill >= fill[light]) & (fill > 0), capacity - fill, 0)
        room[light] = 0
        if room.sum() < fill[light]:
            break  # not even all room elsewhere could empty the lightest bin
        mine = np.flatnonzero(bin_of == light)
        theirs = np.flatnonzero(room[bin_of] > 0)
        fits = np.flatnonzero(room >= sizes[mine].min())
        if len(fits):
            item = mine[sizes[mine] <= room[fits].max()]
            item = item[np.argmax(sizes[item])]
            fits = fits[room[fits] >= sizes[item]]
            out, back, to = [item], None, int(fits[np.argmin(room[fits])])
        else:
            pairs = [(i, j) for i in range(len(mine)) for j in range(i + 1, min(len(mine), i + 8))]
            gives = [[m] for m in mine] + [[mine[i], mine[j]] for i, j in pairs]
            best, out, back, to = 0, [], None, -1
            for give in gives:
                shift = sizes[give].sum() - sizes[theirs]
                shift[shift > room[bin_of[theirs]]] = 0
                k = int(np.argmax(shift)) if len(shift) else 0
                if len(shift) and shift[k] > best:
                    best, out, back, to = int(shift[k]), give, theirs[k], int(bin_of[theirs[k]])
            if not best:
                stuck[light] = True
                continue
        moved = sizes[out].sum() - (sizes[back] if back is not None else 0)
        bin_of[out] = to
        if back is not None:
            bin_of[back] = light
        fill[to] += moved
        fill[light] -= moved
    order = np.argsort(bin_of, kind="stable")
    return [g.tolist() for g in np.split(order, np.flatnonzero(np.diff(bin_of[order])) + 1) if len(g)]


def _pack_shard(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    sizes = pieces["length"].to_numpy()
    short = np.flatnonzero(sizes < capacity)
    bins = [short[b].tolist() for b in empty_bins(best_fit(sizes[short], capacity), sizes[short], capacity)]
    bins += [[i] for i in np.flatnonzero(sizes >= capacity).tolist()]
    order = np.concatenate([np.array(b, np.int64) for b in bins])
    number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
    packed = pieces.iloc[order].reset_index(drop=True)
    length = packed["length"]
    packed["sequence_id"] = packed["shard"] * (1 << 20) + number
    packed["offset"] = length.groupby(number).cumsum() - length
    packed["fill"] = length.groupby(number).transform("sum")
    return packed


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens, one row per piece.

    Returns the id, ``piece`` (from 0), ``start`` (the document's ids before the
    piece), ``length``, ``ids_crc32`` (of its little-endian 32-bit ids),
    ``sequence_id`` and ``offset`` (its place there, without gaps).  A null or
    empty text is a document of the end token alone.  Repeated ids are packed as
    separate documents; other columns are not read.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "packing")
    cut_documents(docs, tokenizer_path, capacity, end_id, id_col, text_col).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    shards = pieces.count() // SHARD_PIECES + 1
    columns = pieces.schema.simpleString()[len("struct<"):-1]
    schema = f"{columns},shard:bigint,sequence_id:bigint,offset:bigint,fill:bigint".replace(":", " ")

    def pack(rows: DataFrame) -> DataFrame:
        return rows.groupBy("shard").applyInPandas(lambda p: _pack_shard(p, capacity), schema)

    pack(pieces.withColumn("shard", F.pmod(F.xxhash64("id", "piece"), F.lit(shards)))).write.parquet(f"{folder}/packed")
    packed = spark.read.parquet(f"{folder}/packed")
    loose = F.col("fill") < int(LOOSE_FILL * capacity)
    # Loose bins get shard numbers after the others, about as many pieces to a shard as before.
    again = F.lit(shards) + F.floor(F.col("shard") * F.lit(packed.where(loose).count() / SHARD_PIECES / shards))
    repacked = pack(packed.where(loose).select(*pieces.columns, again.cast("long").alias("shard")))
    return packed.where(~loose).unionByName(repacked).select(F.col("id").alias(id_col), *pieces.columns[1:], "sequence_id", "offset")
