"""Corpus jobs over a folder of stored tables, each taking ``(spark, tables_dir)``.

Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import codes, languages, packing, pages, pieces, quality, repeats, simhash, suffixes, tokens, topk, whitening
from tessera.sources.tables import load

BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 512 tokens."""
    return tokens.count_tokens(load(spark, tables_dir, "documents"), tokenizer_file(BYTE_BPE))


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's rule measurements, failures and verdict under the current policy."""
    ledger = quality.apply_policy(quality.rule_ledger(load(spark, tables_dir, "documents")))
    base = ledger["failed"].bitwiseAND(quality.POLICIES["base"]) != 0
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), "kept", "n_lines", "failed")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(load(spark, tables_dir, "documents"), tokenizer_file(BYTE_BPE))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled documents."""
    docs = load(spark, tables_dir, "documents")
    held = F.coalesce(languages.held_out(), F.lit(False))
    found = languages.predict(docs, languages.fit(docs.where(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches by inner product for every twentieth vector."""
    return topk.search(load(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored vector on its 32 strongest components, each with variance one."""
    return whitening.whiten(load(spark, tables_dir, "embeddings"), components=32, scale=64)


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of 16 bytes for every stored vector, with its error and that of its label."""
    return codes.compress(load(spark, tables_dir, "embeddings"), parts=16, entries=64, rounds=2, scale=256)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint over four-word shingles, and its group within 4 differing bits."""
    found = simhash.near_duplicates(load(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-word windows of earlier ones."""
    left = repeats.remove_repeated_windows(load(spark, tables_dir, "documents"), size=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that also start earlier."""
    left = suffixes.remove_repeated_text(load(spark, tables_dir, "documents"), window=100)
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    return pages.extract_text(load(spark, tables_dir, "pages"))


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every document, with a checksum of the text that it decodes to."""
    model = tokenizer_file(PIECES)
    spelled = pieces.decode(pieces.encode_sampled(load(spark, tables_dir, "documents"), model, seed=1), model)
    return spelled.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
