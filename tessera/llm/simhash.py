"""Near-duplicate documents by SimHash fingerprints within a small bit distance.

By the pigeonhole principle, two 64-bit fingerprints that differ in at most d
bits agree on at least B - d of B blocks.  Fingerprints are therefore grouped by
every choice of B - d blocks, and only members of a group are compared.  Equal
fingerprints are collapsed first, and a group returns just enough links to keep
its linked members connected, so a large group of copies never becomes a list
of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.rowkeys import key_by_text
from tessera.operators.components import weak_components
from tessera.session import work_dir

SEED = 42
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: The eight bits of a byte, each in a byte of its own, so that up to 255 of them add up without a carry.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").reshape(256, 8).copy().view(np.uint64).ravel()


def shingle_hashes(text: str, size: int) -> list[int]:
    """XXH64 of each run of ``size`` words, lower-cased and joined by a space; fewer words form one shingle."""
    words = text.encode().translate(_LOWER).split()
    if not words:
        return []
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(size, 1) - 1
    if len(words) > last:
        starts, ends = starts[:len(words) - last], ends[last:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per document, the bits set in over half of its hashes; none for a document without any."""
    found = np.zeros(len(counts), np.uint64)
    if not len(hashes):
        return found
    runs = -(-counts // 255)  # at most 255 hashes are added up in one-byte lanes
    doc = np.repeat(np.arange(len(counts)), runs)
    first = np.cumsum(counts) - counts
    start = first[doc] + 255 * (np.arange(len(doc)) - (np.cumsum(runs) - runs)[doc])
    parts = hashes.view(np.uint8).reshape(-1, 8)
    for k in range(8):
        lanes = np.add.reduceat(_LANES[parts[:, k]], start).view(np.uint8).reshape(-1, 8)
        for bit in range(8):
            total = np.bincount(doc, lanes[:, bit], len(counts))
            found |= (2 * total > counts).astype(np.uint64) << np.uint64(8 * k + bit)
    return found


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) per document; a text without words, or null, has fingerprint 0."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for i in range(0, len(batch), 256):
                hashes = [shingle_hashes(t or "", shingle_words) for t in batch.column(1).slice(i, 256).to_pylist()]
                counts = np.fromiter(map(len, hashes), np.int64, len(hashes))
                flat = np.concatenate([np.array(h, np.uint64) for h in hashes])
                found.append(majority_bits(flat, counts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found).view(np.int64))], ["id", "fingerprint"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(hash_texts, f"id {id_type}, fingerprint bigint")


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """A mask for every choice of ``blocks - max_bits`` of the blocks, as signed 64-bit numbers."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = (sum(chosen) for chosen in combinations(parts, blocks - max_bits))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def connect(group: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect exactly the members of a group that chains of close pairs connect.

    Members found from one another are not compared again, so a dense group costs
    little more than its size.
    """
    links, rest = [], group
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                links += [(int(at), int(x)) for x in rest[near]]
                reached += list(rest[near])
                rest = rest[~near]
    return links


def _linked(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links within each run of equal keys."""
    edge = np.flatnonzero(np.diff(keys)) + 1
    start, size = np.concatenate([[0], edge]), np.diff(np.concatenate([[0], edge, [len(keys)]]))
    links = []
    pair = start[size == 2]
    close = pair[np.bitwise_count(prints[pair] ^ prints[pair + 1]) <= max_bits]
    for a, n in zip(start[size > 2].tolist(), size[size > 2].tolist()):
        links += connect(prints[a:a + n], max_bits)
    found = np.array(links, np.uint64).reshape(-1, 2)
    src, dst = np.concatenate([prints[close], found[:, 0]]), np.concatenate([prints[close + 1], found[:, 1]])
    return pa.RecordBatch.from_arrays([pa.array(src.view(np.int64)), pa.array(dst.view(np.int64))], ["src", "dst"])


def close_links(distinct: DataFrame, max_bits: int = 4, blocks: int = 7) -> DataFrame:
    """Links (src, dst) that connect fingerprints exactly as all pairs within ``max_bits`` bits would.

    ``blocks`` trades more copies of each fingerprint for smaller groups; 7 blocks
    and 4 bits give 35 keys of 27 bits.
    """
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("part"))
                               for i, m in enumerate(block_masks(max_bits, blocks)))))
    keyed = distinct.select("fingerprint", keys.alias("k")).select(F.xxhash64("k.mask", "k.part").alias("key"), "fingerprint")
    grouped = keyed.repartition("key").sortWithinPartitions("key")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([held_keys, batch.column(0).to_numpy()])
            prints = np.concatenate([held, batch.column(1).to_numpy().view(np.uint64)])
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last group may go on
            yield _linked(keys[:cut], prints[:cut], max_bits)
            held_keys, held = keys[cut:], prints[cut:]
        yield _linked(held_keys, held, max_bits)

    return grouped.mapInArrow(link, "src bigint, dst bigint").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (bigint) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over links.  Texts without
    words share fingerprint 0 and are linked like any other.  Rows with a null id
    take part, but never name a component that has another id.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "simhash")
    fingerprints(docs, shingle_words, id_col, text_col).write.parquet(f"{folder}/fingerprints")
    prints = spark.read.parquet(f"{folder}/fingerprints")
    prints.groupBy("fingerprint").agg(F.min("id").alias("first")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    close_links(distinct, max_bits).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    ends = links.select(F.col("src").alias("id")).union(links.select("dst"))
    group = weak_components(ends, links).select(F.col("id").alias("fingerprint"), "component")
    grouped = distinct.join(group, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The documents without near duplicates of smaller id, with all their columns.

    Of equal rows one stays.  Different texts that share an id are judged like texts
    of different ids.  Rows without an id all stay.
    """
    columns = docs.columns
    docs, key = key_by_text(docs, id_col, text_col)
    found = near_duplicates(docs, shingle_words, max_bits, key, text_col)
    dropped = found.where(F.col(key) != F.col("component_id")).select(F.col(key)).distinct()
    kept = docs.join(dropped, key, "left_anti").select(*docs.columns)
    several = found.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key)
    if several.isEmpty():
        return kept.select(*columns)
    one = F.max_by(F.struct(*columns), F.array(*(F.col(c).cast("string") for c in columns)))
    once = kept.join(several, key, "left_semi").groupBy(key).agg(one.alias("row")).select("row.*")
    return kept.join(several, key, "left_anti").select(*columns).union(once)
