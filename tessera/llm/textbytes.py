"""Vectorised text primitives over Arrow string columns.

A column's UTF-8 buffer is viewed as one NumPy byte array, so words, lines and
rolling hashes of thousands of documents come from a few array operations
instead of a Python loop per word.  Words are maximal runs of bytes other than
space, tab, newline, vertical tab, form feed and carriage return; all of these
are single ASCII bytes, so a word never splits a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class Texts:
    """Consecutive rows of a string column: one byte array and each row's bounds in it."""

    data: np.ndarray
    bounds: np.ndarray
    first_row: int

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Split a string column into runs of whole rows of about ``slice_bytes`` bytes.

    A null is an empty text.  A row longer than ``slice_bytes`` forms its own slice.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset:column.offset + n + 1]
    offsets = offsets.astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1
        end = min(max(end, row + 1), n)
        yield Texts(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], row)
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) <= n:
        steps = np.full(max(n + 1, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have


def _prefix(codes: np.ndarray) -> np.ndarray:
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power_table(_BASE, len(codes))[:len(codes)], out=out[1:])
    return out


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of the code ranges ``[start, end)``, equal for equal contents."""
    prefix = _prefix(codes)
    return mix((prefix[ends] - prefix[starts]) * _power_table(_BASE_INVERSE, len(codes))[starts])


def byte_range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return range_hashes(_BYTE_CODES[data], starts, ends)


class RangeHasher:
    """Hashes of many equally long byte strings of one array, as :func:`byte_range_hashes` gives them."""

    def __init__(self, data: np.ndarray):
        self.prefix = _prefix(_BYTE_CODES[data])
        self.inverse = _power_table(_BASE_INVERSE, len(data))

    def hashes(self, starts: np.ndarray, size: int) -> np.ndarray:
        return mix((self.prefix[starts + size] - self.prefix[starts]) * self.inverse[starts])

    def everywhere(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from each place on."""
        n = len(self.prefix) - size
        return mix((self.prefix[size:] - self.prefix[:n]) * self.inverse[:n])


@dataclass
class Words:
    """Word bounds in a slice's bytes; words of row r are ``first[r]:first[r + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def find_words(texts: Texts) -> Words:
    solid = ~IS_SPACE[texts.data]
    n = len(solid)
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    inner = texts.bounds[(texts.bounds > 0) & (texts.bounds < n)]  # a row's first and last bytes bound words
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(start, end, np.searchsorted(start, texts.bounds))


def word_hashes(texts: Texts, words: Words) -> np.ndarray:
    return byte_range_hashes(texts.data, words.start, words.end)


def window_starts(words: Words, size: int) -> np.ndarray:
    """Index of the first word of every run of ``size`` words within one row."""
    inside = np.arange(len(words.start)) + size <= np.repeat(words.first[1:], words.counts)
    return np.flatnonzero(inside)


def pack(values: np.ndarray) -> bytes:
    """Bytes of an integer array, most alike bytes side by side, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def unpack(data: bytes, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(dtype).ravel()
