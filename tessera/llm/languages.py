"""Language identification that labels spans of mixed-language text.

Each word is scored against every language by its letters in context.  A word's
script first narrows the languages it may belong to, then a Viterbi pass with a
penalty for switching turns the word scores into spans of one language each.  A
document's language is the one that holds most of its letters.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.textbytes import IS_SPACE, Texts, find_words, text_slices

#: Code point ranges of scripts, in rising order; what lies between has no script of its own.
SCRIPTS = [
    ("latin", 0x41, 0x24F), ("greek", 0x370, 0x3FF), ("cyrillic", 0x400, 0x52F), ("armenian", 0x530, 0x58F),
    ("hebrew", 0x590, 0x5FF), ("arabic", 0x600, 0x77F), ("devanagari", 0x900, 0x97F), ("bengali", 0x980, 0x9FF),
    ("tamil", 0xB80, 0xBFF), ("thai", 0xE00, 0xE7F), ("georgian", 0x10A0, 0x10FF), ("hangul", 0x1100, 0x11FF),
    ("kana", 0x3040, 0x30FF), ("han", 0x3400, 0x9FFF), ("hangul", 0xAC00, 0xD7AF),
]
SCRIPT_NAMES = list(dict.fromkeys(name for name, _, _ in SCRIPTS))
BINS = 1 << 16
SWITCH_PENALTY = 12.0
RULED_OUT = -50.0
SLICE_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _script_table() -> np.ndarray:
    """Script number (0: none) by the first two bytes of a character."""
    table = np.zeros(1 << 16, np.int8)
    for name, low, high in SCRIPTS:
        for point in range(low, high + 1):
            code = chr(point).encode("utf-8", "surrogatepass")
            number = SCRIPT_NAMES.index(name) + 1
            if len(code) > 1:
                table[code[0] << 8 | code[1]] = number
            elif chr(point).isalpha():
                table[code[0] << 8:(code[0] + 1) << 8] = number
    return table


_SCRIPT = _script_table()


@dataclass
class LanguageModel:
    """Log-likelihoods by letter context, and the languages that each script may stand for."""

    languages: list[str]
    scores: np.ndarray
    allowed: np.ndarray


def _letters(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per byte: the number of its three-byte context, whether it is part of a letter, and its script."""
    data = _LOWER[texts.data]
    data = np.where(IS_SPACE[data], np.uint8(32), data)
    before, after = np.full(len(data), 32, np.uint32), np.full(len(data), 32, np.uint32)
    before[1:], after[:-1] = data[:-1], data[1:]
    edge = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    before[edge] = 32
    after[texts.bounds[1:][np.diff(texts.bounds) > 0] - 1] = 32
    context = before << np.uint32(16) | data.astype(np.uint32) << np.uint32(8) | after
    bins = (context * np.uint32(0x9E3779B1)) >> np.uint32(16)
    script = _SCRIPT[texts.data.astype(np.uint16) << np.uint16(8) | after.astype(np.uint16)]
    return bins, _LETTER[texts.data], script


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        rows_per_language: int = 3000) -> LanguageModel:
    """Learn from about ``rows_per_language`` labelled documents of each language, chosen by a hash of the id.

    Rows without text or language are ignored.  Only counts by (language, letter
    context), at most 65,536 a language, reach the driver.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((BINS, 0), np.float32), np.zeros((len(SCRIPT_NAMES) + 1, 0), bool))
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, rows_per_language / counts[lang]))))
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).select("text", "lang")
    number = {lang: i for i, lang in enumerate(languages)}
    width = BINS + len(SCRIPT_NAMES) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(languages) * width, np.int64)
        for batch in batches:
            lang = np.array([number[x] for x in batch.column(1).to_pylist()], np.int64)
            for texts in text_slices(batch.column(0)):
                bins, letter, script = _letters(texts)
                of = np.repeat(lang[texts.first_row:texts.first_row + len(texts)], np.diff(texts.bounds)) * width
                total += np.bincount((of + bins)[letter], minlength=len(total))
                total += np.bincount((of + BINS + script)[script > 0], minlength=len(total))
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], ["cell", "n"])

    cells = chosen.mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(len(languages) * width)
    table[cells["cell"].to_numpy(np.int64)] = cells["n"].to_numpy(np.float64)
    table = table.reshape(len(languages), width)
    seen, scripts = table[:, :BINS] + 0.1, table[:, BINS:]
    scores = np.log(seen / seen.sum(axis=1, keepdims=True)).T
    # A script stands for a language if it holds over a hundredth of the language's letters.
    allowed = (scripts > 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)).T
    return LanguageModel(languages, np.ascontiguousarray(scores, np.float32), allowed)


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Each word's language on the best path of its document; words of document d are ``first[d]:first[d + 1]``.

    All documents advance together, one word a step, longest documents first.
    """
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    start, count = first[:-1][order], count[order]
    steps = int(count[0]) if len(count) else 0
    active = np.searchsorted(-count, -np.arange(steps), "left")  # documents with more words than the step
    value = np.zeros((len(order), scores.shape[1]), np.float32)
    switched = np.zeros(scores.shape, bool)
    origin = np.zeros(len(scores), np.int16)
    for t in range(steps):
        n = active[t]
        at, v = start[:n] + t, value[:n]
        top = v.max(axis=1, keepdims=True) - penalty
        origin[at] = v.argmax(axis=1)
        switched[at] = v < top
        np.maximum(v, top, out=v)
        v += scores[at]
        v -= v.max(axis=1, keepdims=True)
    path = np.zeros(len(scores), np.int16)
    state = value.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at, s = start[:n] + t, state[:n]
        path[at] = s
        state[:n] = np.where(switched[at, s], origin[at], s)
    return path


def label_words(texts: Texts, model: LanguageModel, penalty: float = SWITCH_PENALTY):
    """(words, each word's language number, each word's letter bytes) of a slice."""
    words = find_words(texts)
    bins, letter, script = _letters(texts)
    n_words, n_languages = len(words.start), len(model.languages)
    if not n_words:
        return words, np.zeros(0, np.int16), np.zeros(0, np.int64)
    letters = np.concatenate([[0], np.cumsum(letter)])
    word_script = np.maximum.reduceat(script, words.start)  # white space has no script
    scores = np.empty((n_words, n_languages), np.float32)
    for k in range(n_languages):
        total = np.concatenate([[0.0], np.cumsum(np.where(letter, model.scores[bins, k], 0), dtype=np.float64)])
        scores[:, k] = total[words.end] - total[words.start]
    narrowed = model.allowed[word_script]
    scores += np.where(narrowed | ~narrowed.any(axis=1, keepdims=True), 0, np.float32(RULED_OUT))
    return words, best_path(scores, words.first, penalty), letters[words.end] - letters[words.start]


def _predict(column: pa.Array, model: LanguageModel, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Language number (-1: no letter) and score of each text."""
    found, scores = np.full(len(column), -1), np.zeros(len(column))
    for texts in text_slices(column, SLICE_BYTES):
        words, path, letters = label_words(texts, model, penalty)
        rows, n = slice(texts.first_row, texts.first_row + len(texts)), len(model.languages)
        held = np.bincount(words.rows() * n + path, letters, len(texts) * n).reshape(-1, n)
        found[rows] = held.argmax(axis=1)
        scores[rows] = held.max(axis=1) / np.maximum(held.sum(axis=1), 1)
        ascii_letter = np.concatenate([[0], np.cumsum(_LETTER[texts.data] & (texts.data < 128))])
        for i in np.flatnonzero(ascii_letter[texts.bounds[1:]] == ascii_letter[texts.bounds[:-1]]).tolist():
            text = texts.data[texts.bounds[i]:texts.bounds[i + 1]].tobytes().decode()
            if not any(c.isalpha() for c in text):
                found[texts.first_row + i], scores[texts.first_row + i] = -1, 0.0
    return found, scores


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
            penalty: float = SWITCH_PENALTY) -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score``, the share of its letters in that language.

    ``lang_pred`` is ``und`` (score 0) for a null text, one without a letter, or
    when the model knows no language.  Only the text is read for a prediction.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, "und"], object)
        for batch in batches:
            found, scores = _guarded(batch.column(1), shared.value, penalty)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[found], pa.string()), pa.array(scores)],
                                             ["id", "lang_pred", "score"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(label, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_col)


def _guarded(column: pa.Array, model: LanguageModel, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    if not model.languages:
        return np.full(len(column), -1), np.zeros(len(column))
    found = _predict(column, model, penalty)
    release_memory()
    return found


def release_memory() -> None:
    """Hand freed memory back to the system; Python workers live on after their task and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = 0.5, text_col: str = "text",
                    penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The documents with a clear language, with all their columns and in one pass over the table.

    A model that knows no language, as from a table without labels, rejects nothing.
    """
    if not model.languages:
        return docs
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = _guarded(batch.column(at), shared.value, penalty)
            yield batch.filter(pa.array((found >= 0) & (scores >= least_score)))

    return docs.mapInArrow(keep, docs.schema)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a third of all, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1
