"""Page extraction, vector search and the corpus pipeline on small made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import topk

MENU = "home news sport weather travel culture food money contact us today"


def random_words(rng, n):
    return " ".join(f"u{i}" for i in rng.integers(0, 10 ** 6, n))


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [rng.normal(size=8).tolist() for _ in range(300)]
    vectors[50:120] = [vectors[40]] * 70  # more ties than results
    odd = [(1000, None), (1001, []), (1002, [None] * 8), (1003, [float("nan")] * 8), (1004, [1.0]), (None, vectors[0])]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<float>").repartition(5)
    data = np.floor(64 * np.array(vectors, np.float32).astype(np.float64)).astype(np.int64)
    expected = set()
    for q in range(0, 300, 20):
        scores = data @ data[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)).tolist() if i != q][:20]
        expected |= {(q, r + 1, i, int(scores[i])) for r, i in enumerate(best)}
    assert set(map(tuple, topk.search(table, F.col("vec_id") % 20 == 0).collect())) == expected
    assert topk.search(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(500)]
    clean = [" ".join(rng.choice(words, 120)) for _ in range(20)]
    rows = [(i, t, "aa", "s", len(t or "")) for i, t in enumerate([*clean, clean[0], "too short", None])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert len(corpus_pipeline.STAGES) == 5
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(range(20))
