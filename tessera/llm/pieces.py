"""Sampled SentencePiece segmentations, reproducible by row key, and lossless decoding.

A text's segmentations form a lattice of vocabulary pieces.  A forward pass sums
the weight of all paths to each place, and drawing pieces backwards from the end
in proportion to those sums yields a segmentation with its exact probability.  No
piece crosses from a word into the space before the next, so the lattice falls
apart into words; each distinct word is filtered once, and the backward draws of
all words of many texts run together.  Draws depend only on the seed, the row's
key and the place in the text, not on partitions or retries.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.textbytes import RangeHasher, Texts, byte_range_hashes, mix, text_slices

_FILTER_BITS = 22


def read_pieces(model_path: str, sharpness: float = 1.0) -> tuple[dict[bytes, tuple[int, float]], list[int], list[bytes]]:
    """(piece to id and log weight, ids of the 256 byte pieces, bytes of every id) of a model file.

    A unigram model's scores are log probabilities.  A BPE model's are merge ranks,
    all whole numbers, and count as Zipf-distributed.  Spaces stand for the model's
    space mark, so that the mark itself can occur in a text.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    score = {i: model.get_score(i) for i in normal}
    if all(s == int(s) for s in score.values()):
        score = {i: -math.log(2 - s) for i, s in score.items()}
    text = {i: model.id_to_piece(i).replace("▁", " ") for i in normal}
    of_byte = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
    if len(of_byte) < 256:
        raise ValueError("the model needs byte pieces to encode every text without loss")
    data = [text[i].encode() if i in text else b"" for i in ids]
    for byte, i in of_byte.items():
        data[i] = bytes([byte])
    vocabulary = {data[i]: (i, sharpness * score[i]) for i in normal if re.fullmatch(" *[^ ]*", text[i])}
    return vocabulary, [of_byte[b] for b in range(256)], data


class Sampler:
    """Draws segmentations of many texts at once; see the module's description."""

    def __init__(self, vocabulary: dict[bytes, tuple[int, float]], byte_ids: list[int]):
        data = np.frombuffer(b"".join(vocabulary), np.uint8)
        ends = np.cumsum(list(map(len, vocabulary)))
        starts = np.concatenate([[0], ends[:-1]])
        hashes = byte_range_hashes(data, starts, ends)
        order = np.argsort(hashes)
        self.hashes, self.sizes = hashes[order], sorted(set((ends - starts).tolist()))
        self.ids, self.weights = (np.array(x)[order] for x in zip(*vocabulary.values()))
        self.byte_ids = np.array(byte_ids, np.int64)
        self.rare = self.weights.min() - 5.0
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def _edges(self, data: np.ndarray, start: np.ndarray, size: np.ndarray):
        """All pieces in the words, as (place before, place after, id, weight); places are byte offsets."""
        left = np.repeat(start + size, size) - np.arange(len(data))  # bytes to the end of the word
        is_lead = (data & 0xC0) != 0x80
        lead, character = np.flatnonzero(is_lead), np.cumsum(is_lead) - 1
        char_size = np.diff(np.append(lead, len(data)))
        spelled = np.zeros(len(data), bool)  # characters that are pieces themselves
        found = []
        at = lead
        prefix = RangeHasher(data)
        for n in self.sizes:
            at = at[left[at] >= n]
            if not len(at):
                break
            hashes = prefix.hashes(at, n)
            hit = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
            piece = np.minimum(np.searchsorted(self.hashes, hashes[hit]), len(self.hashes) - 1)
            same = self.hashes[piece] == hashes[hit]
            hit, piece = at[hit[same]], piece[same]
            found.append((hit, hit + n, self.ids[piece], self.weights[piece]))
            spelled[hit[char_size[character[hit]] == n]] = True
        bare = np.flatnonzero(~np.repeat(spelled[lead], char_size))
        found.append((bare, bare + 1, self.byte_ids[data[bare]], np.full(len(bare), self.rare)))
        return map(np.concatenate, zip(*reversed(found)))  # long pieces first, as they are drawn most

    def _filter(self, data: np.ndarray, start: np.ndarray, size: np.ndarray):
        """Forward pass over distinct words: edges, the first edge into each place, and shares of draws up to each edge.

        Every word has a place before its first byte, so places are byte offsets plus the word's number.
        """
        before, after, ids, weights = self._edges(data, start, size)
        word = np.repeat(np.arange(len(start)), size)[before]
        depth = after - start[word]
        before, after = before + word, after + word
        order = np.argsort(depth * (len(data) + len(start) + 1) + after, kind="stable")
        before, after, ids, weights, depth = before[order], after[order], ids[order], weights[order], depth[order]
        opens = np.concatenate([[True], after[1:] != after[:-1]])
        total = np.zeros(len(data) + len(start) + 1)
        share = np.empty(len(before))
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(depth)) + 1, [len(depth)]]).tolist()
        for a, b in zip(cuts, cuts[1:]):  # all words advance together, one byte a step
            first = np.flatnonzero(opens[a:b])
            n = np.diff(np.append(first, b - a))
            path = total[before[a:b]] + weights[a:b]
            top = np.maximum.reduceat(path, first)
            mass = np.exp(path - np.repeat(top, n))
            whole = np.add.reduceat(mass, first)
            total[after[a + first]] = top + np.log(whole)
            share[a:b] = mass / np.repeat(whole, n)
        first = np.flatnonzero(opens)
        n = np.diff(np.append(first, len(after)))
        seen = np.cumsum(share)
        upto = seen - np.repeat(seen[first] - share[first], n)
        upto[first + n - 1] = 1.0
        into = np.zeros(len(total), np.int64)
        into[after[first]] = first
        return before, ids, into, upto

    def sample(self, texts: Texts, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(piece ids of all texts in order, number of ids of each text)."""
        n_ids = np.zeros(len(texts), np.int64)
        filled = np.flatnonzero(np.diff(texts.bounds))
        if not len(filled):
            return np.zeros(0, np.int64), n_ids
        data = np.insert(texts.data, texts.bounds[filled], 32)  # every text begins with a space
        begins = texts.bounds[filled] + np.arange(len(filled))
        opens = data == 32
        opens[1:] &= data[:-1] != 32
        opens[begins] = True
        start = np.flatnonzero(opens)
        end = np.append(start[1:], len(data))
        first, occurrence = np.unique(byte_range_hashes(data, start, end), return_index=True, return_inverse=True)[1:]
        size = end[first] - start[first]
        base = np.cumsum(size) - size
        chosen = np.repeat(start[first] - base, size) + np.arange(size.sum())
        before, ids, into, upto = self._filter(data[chosen], base, size)

        text = np.searchsorted(begins, start, "right") - 1
        place = (start - begins[text]).astype(np.uint64)
        state = mix(keys.view(np.uint64)[filled[text]] + mix(place + np.uint64(1)))
        floor = (base + np.arange(len(base)))[occurrence]  # the place before each word
        node, word, steps = floor + size[occurrence], np.arange(len(start)), []
        while len(word):
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            draw, edge = (state >> np.uint64(11)).astype(np.float64) / 2.0 ** 53, into[node]
            beyond = np.flatnonzero(upto[edge] <= draw)
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[upto[edge[beyond]] <= draw[beyond]]
            steps.append((word, edge))
            more = before[edge] > floor
            word, node, floor, state = word[more], before[edge][more], floor[more], state[more]
        word, edge = (np.concatenate(x) for x in zip(*reversed(steps)))
        order = np.argsort(word, kind="stable")
        n_ids[filled] = np.bincount(text[word], minlength=len(filled))
        return ids[edge[order]], n_ids


def encode_sampled(docs: DataFrame, model_path: str, seed: int = 0, sharpness: float = 1.0, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id, piece_ids): one segmentation of each text, drawn from the model's distribution over all of them.

    The same seed, id and text always give the same pieces.  A higher
    ``sharpness`` favours likely segmentations.  Characters without a piece become
    bytes.  A null or empty text has no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_pieces(model_path, sharpness)[:2])
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.lit(seed)).alias("key"), F.col(text_col).cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(*shared.value)
        for batch in batches:
            text, keys = batch.column(2).fill_null(""), batch.column(1).to_numpy()
            for part in text_slices(text):
                rows = slice(part.first_row, part.first_row + len(part))
                ids, counts = sampler.sample(part, keys[rows])
                found = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], found], ["id", "piece_ids"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {id_type}, piece_ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model_path: str, ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """The table with the text that its piece ids spell, exactly as it was encoded; null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_pieces(model_path)[2])

    @F.pandas_udf("string")
    def spell(column):
        look = shared.value.__getitem__
        # The space that encoding puts before every text goes again.
        return column.map(lambda ids: None if ids is None else b"".join(map(look, ids.tolist()))[1:].decode())

    return encoded.withColumn(text_col, spell(ids_col))
