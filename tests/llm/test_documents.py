"""Document operators against brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import languages, packing, pieces, quality, repeats, simhash, suffixes, tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, id string, n_words string, failed int, spans string"


def made_up_texts() -> list[str | None]:
    """Invented prose with copies, shared passages, repeats and odd texts."""
    rng = np.random.default_rng(5)
    vocabulary = ["".join(rng.choice(list("abcdeéßñ"), rng.integers(1, 9))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choice(vocabulary, n))

    shared, base = prose(70), prose(150)
    texts = [prose(int(n)) for n in rng.integers(1, 200, 25)]
    texts += [f"{prose(9)} {shared} {prose(12)}" for _ in range(4)] + [f"{shared}\n{prose(30)}\n{shared}"]
    texts += [base, base, base + " end", base.replace(" ", "\n", 3)]
    return texts + [None, "", " \n\t ", "a", "x " * 500, "<|endoftext|> a<|endoftext|>", "日本 ▁ \x85\x00 🎉  two  spaces\n", "z" * 3000, prose(20000)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with null values in other columns, whose names clash with those of results."""
    rows = [(i, t, None if i % 5 == 0 else "ab"[i % 2], None, "x", None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_equal_the_tokenizer(docs, texts):
    from tokenizers import Tokenizer

    expected = [len(e.ids) for e in Tokenizer.from_file(BPE).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in tokens.count_tokens(docs, BPE).collect()}
    assert got == {i: (len((t or "").encode()), n, n > 512) for i, (t, n) in enumerate(zip(texts, expected))}


def test_unit_white_space_is_the_tokenizers():
    from tokenizers import Tokenizer

    split = Tokenizer.from_file(BPE).pre_tokenizer.pre_tokenize_str
    for point in [*range(0x3100), *range(0xFE00, 0x10000)]:
        joined = len(split("\t\t" + chr(point))) == 1
        assert joined == bool(tokens.IS_SPACE.match(chr(point))), hex(point)


def brute_measures(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_quality_ledger(docs, texts):
    ledger = quality.apply_policy(quality.rule_ledger(docs)).collect()
    got = {r["doc_id"]: tuple(r[c] for c in quality.LEDGER_MEASURES[:5]) for r in ledger}
    assert got == {i: brute_measures(t) for i, t in enumerate(texts) if len(t or "") < 10000} | {len(texts) - 1: got[len(texts) - 1]}
    kept = {r["doc_id"] for r in ledger if r["kept"]}
    assert {r["doc_id"] for r in quality.keep_good(docs).collect()} == kept
    assert all(r["kept"] == (r["failed"] == 0) for r in ledger)
    only = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality.ablation(quality.rule_ledger(docs)).collect()}
    assert only == {name: (sum(bool(r["failed"] & bit) for r in ledger), sum(r["failed"] == bit for r in ledger))
                    for name, (bit, _) in quality.RULES.items()}


def test_repeated_windows(docs, texts):
    first, expected = {}, {}
    for i, text in enumerate(texts):
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), i) < i:
                gone.update(range(k, k + 50))
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in repeats.remove_repeated_windows(docs).collect()} == expected


def test_repeated_bytes(docs, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        expected[i] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    assert {r["doc_id"]: bytes(r["kept"]) for r in suffixes.remove_repeated_text(docs).collect()} == expected
    left = suffixes.drop_repeated_text(docs)
    assert left.schema == docs.schema
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {i: None if texts[i] is None else t.decode(errors="ignore") for i, t in expected.items()}


def brute_kept(texts: list[str]) -> dict[int, bytes]:
    seen, kept = set(), {}
    for i, text in enumerate(texts):
        data, gone = text.encode(), np.zeros(len(text.encode()), bool)
        for k in range(len(data) - 99):
            gone[k:k + 100] |= data[k:k + 100] in seen
            seen.add(data[k:k + 100])
        kept[i] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    return kept


def test_a_common_line_is_compared_in_many_tasks(spark, monkeypatch):
    # Made-up texts: one line before ever other text, and a few whole copies.
    rng = np.random.default_rng(8)
    texts = ["".join(rng.choice(list("abcdefgh "), 90)) + "\nread more about this on our pages and tell all your friends\n"
             + "".join(rng.choice(list("abcdefgh "), 90)) for _ in range(400)]
    texts += texts[:20]
    sent, exchange = [], suffixes.parcels.exchange
    monkeypatch.setattr(suffixes.parcels, "exchange", lambda items, *more: sent.append(items) or exchange(items, *more))
    monkeypatch.setattr(suffixes, "COMMON_PLACES", 50, raising=False)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r["doc_id"]: bytes(r["kept"]) for r in suffixes.remove_repeated_text(frame).collect()} == brute_kept(texts)
    size = {}
    for r in sent[-1].where("asks").collect():
        size[r["part"]] = size.get(r["part"], 0) + len(r["marks"])
    assert max(size.values()) < 0.3 * sum(size.values())


def test_merge_of_front_coded_runs():
    rng = np.random.default_rng(1)
    runs = [sorted(bytes(rng.integers(97, 99, int(n))) for n in rng.integers(0, 12, size)) for size in (40, 1, 17, 60, 5)]
    decoded = [suffixes.front_decode(suffixes.front_code(r)) for r in runs]
    assert [d[0] for d in decoded] == runs
    merged = [(runs[r][i], shared) for r, i, shared in suffixes.merge_runs(decoded)]
    assert [s for s, _ in merged] == sorted(s for r in runs for s in r)
    assert all(shared == len(os.path.commonprefix([a, b])) for (a, _), (b, shared) in zip(merged, merged[1:]))


def brute_fingerprint(text: str | None) -> int:
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, texts):
    prints = [brute_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    found = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"] % 2 ** 64, r["component_id"]) for r in found} == dict(enumerate(zip(prints, group)))
    assert {r["doc_id"] for r in simhash.keep_one_of_each(docs).collect()} == set(group)


def test_a_dense_group_is_linked_without_all_pairs():
    group = np.array([(1 << a) | (1 << b) for a in range(64) for b in range(a)] + [2 ** 64 - 1], np.uint64)
    links = simhash.connect(group, 4)
    assert len(links) == len(group) - 2 and len({x for link in links for x in link}) == len(group) - 1


def test_packing_is_gapless_and_whole(docs, texts):
    from tokenizers import Tokenizer

    ids = [np.array([*e.ids, 0], "<u4") for e in Tokenizer.from_file(BPE).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    rows = packing.pack_documents(docs, BPE).collect()
    assert all(zlib.crc32(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]].tobytes()) == r["ids_crc32"] for r in rows)
    assert sum(r["length"] for r in rows) == sum(map(len, ids))
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 2048 and len(filled) <= -(-sum(map(len, ids)) // 2048) + 1


def test_local_search_empties_a_bin():
    sizes = np.array([6, 5, 5, 4, 4, 3, 3])
    bins = packing.empty_bins([[0], [1], [2, 3], [4, 5], [6]], sizes, 10)
    assert len(bins) == 3 and sorted(i for b in bins for i in b) == list(range(7))
    assert all(sizes[b].sum() <= 10 for b in bins)


def test_languages_and_spans(spark):
    # Two made-up languages of other syllables, and one in another script.
    rng = np.random.default_rng(3)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "tz", "ung"], "cc": ["да", "не", "ко"]}

    def say(lang: str, n: int) -> str:
        return " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(n))

    rows = [(i, say(lang, 30), lang) for i, lang in enumerate(list(syllables) * 20)]
    model = languages.fit(spark.createDataFrame([*rows, (None, None, "aa"), (99, "x", None)], "doc_id long, text string, lang string"))
    new = [say("aa", 40) + " " + say("bb", 10), say("cc", 5), "12 + 3 = 15", None, "", say("bb", 3000)]
    found = {r["doc_id"]: r for r in languages.predict(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string"), model).collect()}
    assert [found[i]["lang_pred"] for i in range(6)] == ["aa", "cc", "und", "und", "und", "bb"]
    assert 0.6 < found[0]["score"] < 0.9 and found[3]["score"] == 0


def test_documents_stay_when_no_language_is_known(spark):
    frame = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert languages.keep_identified(frame, languages.fit(frame)).collect() == frame.collect()


def test_sampled_pieces_round_trip(docs, texts):
    def encode(frame, seed):
        return {r["doc_id"]: r["piece_ids"] for r in pieces.encode_sampled(frame, MODEL, seed).collect()}

    once = encode(docs, 1)
    assert once == encode(docs.repartition(7), 1) != encode(docs, 2)
    spelled = pieces.decode(pieces.encode_sampled(docs, MODEL, 1), MODEL).collect()
    assert {r["doc_id"]: r["text"] for r in spelled} == {i: t or "" for i, t in enumerate(texts)}


def test_empty_tables(nothing):
    assert tokens.count_tokens(nothing, BPE).count() == 0
    assert quality.rule_ledger(nothing).count() == quality.keep_good(nothing).count() == 0
    assert repeats.remove_repeated_windows(nothing).count() == suffixes.remove_repeated_text(nothing).count() == 0
    assert simhash.near_duplicates(nothing).count() == packing.pack_documents(nothing, BPE).count() == 0
    assert languages.predict(nothing, languages.fit(nothing)).count() == pieces.encode_sampled(nothing, MODEL).count() == 0


def test_null_and_repeated_ids(spark):
    rows = spark.createDataFrame([(None, "word " * 60), (1, "word " * 60), (1, "word " * 60), (2, "word " * 60)], "doc_id long, text string")
    for frame in (repeats.remove_repeated_windows(rows), suffixes.remove_repeated_text(rows), simhash.near_duplicates(rows),
                  packing.pack_documents(rows, BPE), tokens.count_tokens(rows, BPE), quality.rule_ledger(rows), pieces.encode_sampled(rows, MODEL)):
        assert sorted(str(r["doc_id"]) for r in frame.collect()) == ["1", "1", "2", "None"]
    kept = {r["doc_id"]: hashlib.sha256(r["text"].encode()).hexdigest() for r in repeats.remove_repeated_windows(rows).collect()}
    assert kept[None] == kept[1] != kept[2]


def test_a_row_loaded_twice_keeps_its_text(spark):
    # Made-up texts, each stored twice, in other partitions; the last is also a copy under another id.
    rng = np.random.default_rng(9)
    texts = ["".join(rng.choice(list("abcdefgh "), 400)) for _ in range(6)]
    rows = [*enumerate(texts), *enumerate(texts), (6, texts[5]), (None, texts[0]), (None, texts[0])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for partitions in (1, 5):
        left = suffixes.drop_repeated_text(frame.repartition(partitions)).collect()
        assert sorted((str(r["doc_id"]), r["text"]) for r in left) == sorted((str(i), "" if i == 6 else t) for i, t in rows)
    once = simhash.keep_one_of_each(frame).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in once) == sorted([*((str(i), t) for i, t in enumerate(texts)), *[("None", texts[0])] * 2])


def test_different_texts_under_one_id_are_different_documents(spark):
    # Made-up texts: id 1 stands for three, of which one repeats the text of id 0.
    rng = np.random.default_rng(10)
    texts = [" ".join("".join(rng.choice(list("abcdefgh"), 6)) for _ in range(60)) for _ in range(4)]
    rows = [(0, texts[0], 1), (1, texts[0], 2), (1, texts[1], 3), (1, texts[2], 4), (2, texts[3], 5), (None, texts[1], 6)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, row_key int").repartition(3)
    kept = sorted((str(i), t) for i, t, n in rows if n != 2)
    for cut in (repeats.remove_repeated_windows(frame).select("doc_id", "text"),
                suffixes.remove_repeated_text(frame).select("doc_id", F.col("kept").cast("string")), suffixes.drop_repeated_text(frame).drop("row_key")):
        assert sorted((str(i), t) for i, t in cut.collect()) == sorted([*kept, ("1", "")])
    once = simhash.keep_one_of_each(frame)
    assert once.columns == frame.columns
    assert sorted((str(r["doc_id"]), r["text"]) for r in once.collect()) == kept
