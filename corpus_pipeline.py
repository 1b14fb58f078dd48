"""Prepare a raw document table for training: filter, deduplicate and pack it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import languages, packing, quality, simhash, suffixes
from tessera.llm.jobs import BYTE_BPE, tokenizer_file
from tessera.session import work_dir
from tessera.sources.tables import load


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality.keep_good(docs)


def language_id(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a clear language, learned from the labelled ones; without any label all stay."""
    return languages.keep_identified(docs, languages.fit(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs, shingle_words=4, max_bits=4)


def repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut strings of 100 bytes that also start earlier out of the texts."""
    left = suffixes.drop_repeated_text(docs, window=100)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in left.columns else left


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file(BYTE_BPE), capacity=2048)


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", language_id),
    ("near_duplicates", near_duplicates),
    ("repeated_text", repeated_text),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table; each stage's result is stored and read back."""
    docs, folder = load(spark, tables_dir, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
