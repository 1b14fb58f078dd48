"""Exact token counts and ids of whole texts from a byte-level BPE tokenizer file.

A byte-level BPE never merges across the white space between words, so a text
splits into independent units: a word with the space before it, or a run of
other white space.  Each distinct unit needs encoding once.  Two tiers of known
units answer almost every lookup on the map side, with no shuffle of units:

* a broadcast table built from the tokenizer's own vocabulary, whose entries are
  the frequent units; its size is bounded by the vocabulary;
* a bounded cache in each Python worker for the units met since.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.textbytes import text_slices

SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
UNIT = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
IS_SPACE = re.compile(f"[{SPACE}]")
#: How the tokenizer itself splits a text further, within units.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHE_UNITS = 300_000
LONG_UNIT = 64
_workers: dict[tuple, "UnitEncoder"] = {}


def byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """Token bytes and ids of a byte-level vocabulary, or None if ids are not in merge order.

    The file writes each byte as one printable character: printable Latin-1 bytes
    as themselves, the others counted up from U+0100.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"] for t in spec["added_tokens"]}
    vocab = spec["model"]["vocab"]
    pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
    merged = np.array([vocab["".join(p)] for p in pairs])
    if (np.diff(merged) <= 0).any():
        return None
    return {bytes(byte_of[c] for c in word): i for word, i in vocab.items() if word not in special}


class UnitEncoder:
    """Encodes texts unit by unit and caches each unit's ids, or only their number.

    Units not met before are joined and encoded in one call, then cut apart by
    their byte lengths.  Texts that contain a special token's string go to the
    tokenizer whole, as it matches such strings before it splits the text.
    """

    def __init__(self, tokenizer_json: str, frequent: dict, lengths_only: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.lengths_only, self.frequent, self.known = lengths_only, frequent, dict(frequent)
        ranks = byte_ranks(json.loads(tokenizer_json))
        self.joined = None
        if ranks:
            self.joined = tiktoken.Encoding("units", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
            self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self.token_bytes[list(ranks.values())] = list(map(len, ranks))

    def _value(self, ids):
        return len(ids) if self.lengths_only else np.asarray(ids, "<u4").tobytes()

    def _encode(self, texts: list[str]) -> list:
        return [self._value(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_units(self, units: list[str]) -> dict:
        """Values of distinct units; those that open with a space stay apart when joined."""
        apart = [u for u in units if self.joined and len(u) > 1 and u[0] == " " and not IS_SPACE.match(u, 1)]
        rest = set(units).difference(apart)
        found = dict(zip(rest, self._encode(list(rest))))
        if apart:
            ids = self.joined.encode_to_numpy("".join(apart), disallowed_special=())
            ends = np.cumsum([len(u.encode()) for u in apart])
            at = np.searchsorted(np.cumsum(self.token_bytes[ids]), ends) + 1
            if self.lengths_only:
                found.update(zip(apart, np.diff(at, prepend=0).tolist()))
            else:
                data, cut = ids.astype("<u4").tobytes(), [0, *(4 * at).tolist()]
                found.update((u, data[i:j]) for u, i, j in zip(apart, cut, cut[1:]))
        return found

    def values(self, texts: list[str]) -> list[list]:
        """Per text, the values of its units in order."""
        whole = {i: t for i, t in enumerate(texts) if any(s in t for s in self.special)}
        units = [[] if i in whole else UNIT.findall(t) for i, t in enumerate(texts)]
        new = set().union(*units).difference(self.known)
        if len(self.known) + len(new) > CACHE_UNITS:
            self.known = dict(self.frequent)
            new = set().union(*units).difference(self.known)
        self.known.update(self._encode_units(list(new)))
        found = [list(map(self.known.__getitem__, u)) for u in units]
        for u in new:
            if len(u) > LONG_UNIT:
                del self.known[u]
        for i, v in zip(whole, self._encode(list(whole.values()))):
            found[i] = [v]
        return found


def worker_encoder(tokenizer_json: str, frequent: dict, lengths_only: bool = False) -> UnitEncoder:
    """This Python worker's encoder, kept from task to task with its cache."""
    key = (lengths_only, hash(tokenizer_json))
    if key not in _workers:
        _workers[key] = UnitEncoder(tokenizer_json, frequent, lengths_only)
    return _workers[key]


def read_tokenizer(path: str) -> str:
    """A tokenizer file's JSON text, checked to be the byte-level kind that units are right for."""
    with open(path, encoding="utf-8") as f:
        text = f.read()
    spec = json.loads(text)
    pre = spec.get("pre_tokenizer") or {}
    if spec.get("normalizer") or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") \
            or not pre.get("use_regex", True) or spec["model"]["type"] != "BPE":
        raise ValueError(f"{os.path.basename(path)}: needs a byte-level BPE tokenizer without normalizer or prefix space")
    return text


def frequent_lengths(tokenizer_json: str) -> dict[str, int]:
    """Token counts of the vocabulary's entries that are whole units."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    words = [tokenizer.decode([i]) for word, i in tokenizer.get_vocab().items() if word not in special]
    units = [w for w in words if "�" not in w and UNIT.fullmatch(w)]
    return {u: len(e.ids) for u, e in zip(units, tokenizer.encode_batch_fast(units, add_special_tokens=False))}


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts equal the tokenizer's own for the whole text, without begin or end
    tokens.  A null text counts as empty.  Ids are kept as they are and other
    columns are not read.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer = read_tokenizer(tokenizer_path)
    shared = sc.broadcast((tokenizer, frequent_lengths(tokenizer)))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(*shared.value, lengths_only=True)
        for batch in batches:
            text = batch.column(1).fill_null("")
            tokens, sizes = [], []
            for part in text_slices(text):
                sizes.append(np.diff(part.bounds))
                tokens += map(sum, encoder.values(text[part.first_row:part.first_row + len(part)].to_pylist()))
            n = np.array(tokens, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate([np.zeros(0, np.int64), *sizes])), pa.array(n), pa.array(n > limit)],
                ["id", "n_bytes", "n_tokens", "over_limit"])

    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"id {id_type}, n_bytes bigint, n_tokens bigint, over_limit boolean")
            .withColumnRenamed("id", id_col))
