"""Document quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so a policy is only a bit mask: applying another
version, or asking what a policy would do without one of its rules, never reads
the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.textbytes import IS_SPACE, Texts, byte_range_hashes, find_words, mix, text_slices, word_hashes

LEDGER_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

#: Each rule's bit in the ledger and when a document fails it.
RULES = {
    "few_words": (1, lambda m: m["n_words"] < 50),
    "repeated_words": (2, lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    "symbols": (4, lambda m: 10 * m["n_symbols"] > m["n_words"]),
    "duplicate_lines": (8, lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    "short_words": (16, lambda m: m["word_chars"] < 3 * m["n_words"]),
    "long_words": (32, lambda m: m["word_chars"] > 12 * m["n_words"]),
}
BASE_RULES = ("few_words", "repeated_words")


def mask_of(rules) -> int:
    return sum(RULES[name][0] for name in rules)


#: Named policy versions; a document is kept if it fails none of the policy's rules.
POLICIES = {
    "base": mask_of(BASE_RULES),
    "v1": mask_of(RULES),
}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass
class _Repeats:
    again: np.ndarray
    found_twice: np.ndarray


def _repeats(keys: np.ndarray) -> _Repeats:
    """Which keys equal an earlier one, and which occur at least twice."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return _Repeats(again, twice)


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The rules' measurements of each text of a slice."""
    data, words = texts.data, find_words(texts)
    n_words, rows = words.counts, words.rows()
    lead = (data & 0xC0) != 0x80  # the first byte of each character
    hashes = word_hashes(texts, words) ^ mix(rows.astype(np.uint64) + np.uint64(1))

    starts = np.flatnonzero(np.arange(len(rows)) + 3 <= np.repeat(words.first[1:], n_words))
    covered = np.zeros(len(rows), bool)
    if len(starts):
        h = hashes[starts] + mix(hashes[starts + 1] + mix(hashes[starts + 2]))
        hit = starts[_repeats(h).found_twice]
        for k in range(3):
            covered[hit + k] = True

    breaks = np.unique(np.concatenate([texts.bounds, np.flatnonzero(data == 10) + 1]))
    line_start, line_end = breaks[:-1], breaks[1:].copy()
    worded = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    line_start, line_end = line_start[worded], line_end[worded]
    line_end = line_end - (data[line_end - 1] == 10)
    line_row = np.searchsorted(texts.bounds, line_start, "right") - 1
    again = _repeats(byte_range_hashes(data, line_start, line_end) ^ mix(line_row.astype(np.uint64) + np.uint64(1))).again
    n = len(texts)
    return {
        "n_words": n_words.astype(np.int64),
        "word_chars": _sums(lead & ~IS_SPACE[data], texts.bounds),
        "n_symbols": _sums(_SYMBOL[data], texts.bounds),
        "n_dup_lines": np.bincount(line_row[again], minlength=n).astype(np.int64),
        "n_repeat_words": _sums(covered, words.first),
        "n_lines": np.bincount(line_row, minlength=n).astype(np.int64),
    }


def failed_bits(measures: dict[str, np.ndarray]) -> np.ndarray:
    bits = np.zeros(len(measures["n_words"]), np.int64)
    for bit, fails in RULES.values():
        bits |= np.where(fails(measures), bit, 0)
    return bits


def _judged(column: pa.Array) -> dict[str, np.ndarray]:
    parts = [measure(t) for t in text_slices(column)]
    found = {k: np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, np.int64) for k in LEDGER_MEASURES}
    return found | {"failed": failed_bits(found)}


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, every measurement and ``failed``, a bit per failed rule.

    A null or empty text has no words and fails ``few_words``.  Null and
    repeated ids are kept as they are; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    columns = [*LEDGER_MEASURES, "failed"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _judged(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(found[c]) for c in columns)], ["id", *columns])

    schema = f"id {id_type}, " + ", ".join(f"{c} bigint" for c in columns)
    return rows.mapInArrow(judge, schema).withColumnRenamed("id", id_col)


def apply_policy(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """The ledger with ``kept``: whether the document fails no rule of the policy."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(F.lit(POLICIES[policy])) == 0)


def ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """What each rule of a policy does: (rule, n_failed, n_only), with ``n_only`` the documents
    that the policy would keep without that rule.

    Documents are first counted by failure mask, of which there are few, so the
    rules are compared on those counts alone.
    """
    used = {name: bit for name, (bit, _) in RULES.items() if bit & POLICIES[policy]}
    masks = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(POLICIES[policy])).alias("mask")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(bit).cast("long").alias("bit"))
                                for name, bit in used.items())))
    hit = F.col("mask").bitwiseAND(F.col("r.bit")) != 0
    only = F.col("mask") == F.col("r.bit")
    return (masks.withColumn("r", rules).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(only, F.col("n"))), F.lit(0)).alias("n_only")))


def keep_good(docs: DataFrame, policy: str = "v1", text_col: str = "text") -> DataFrame:
    """The documents that pass a policy, with all their columns and in one pass over the table."""
    mask, at = POLICIES[policy], docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array((_judged(batch.column(at))["failed"] & mask) == 0))

    return docs.mapInArrow(keep, docs.schema)
