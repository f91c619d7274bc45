"""Prepare a training corpus from raw documents, one stage after the other.

Each stage takes the documents that the stage before it kept and is written as
Parquet before the next one starts, so a lost executor costs part of one
stage and a stopped run leaves every finished stage readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notilake.llm import bpe, decontamination, lines, quality, simhash
from notilake.llm.tables import DOCUMENT_COLUMNS, load
from notilake.sources import storage


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules or those of their host."""
    return quality.keep_good(docs).select(DOCUMENT_COLUMNS)


def line_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that occurred earlier; a document left without a word goes."""
    return lines.drop_repeated_lines(docs).withColumn("n_chars", F.length("text")).select(DOCUMENT_COLUMNS)


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs).select(DOCUMENT_COLUMNS)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaked(docs, load(spark, root, "benchmark")).select(DOCUMENT_COLUMNS)


def tokenisation(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, packed as little-endian 32-bit integers."""
    return bpe.encode_documents(docs, bpe.default_path()).selectExpr(
        "doc_id", "CAST(octet_length(ids) / 4 AS BIGINT) AS n_tokens", "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("tokenisation", tokenisation),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each is written to the session's shared folder and read again."""
    folder = storage.scratch_dir(spark, "corpus")
    docs = load(spark, root, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
