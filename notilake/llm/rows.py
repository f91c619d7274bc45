"""Carry a per-document verdict back to whole document rows.

Rows are told apart by id and text, so neither missing nor repeated ids mix up documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key() -> Column:
    """What identifies a row: its id and a hash of its text, so that rows that repeat an id stay apart."""
    return F.struct(F.col("doc_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose key is in ``kept`` (column ``row_key``), each as often as it occurs, all columns as they are."""
    keys = kept.select(F.col("row_key.doc_id").alias("_id"), F.col("row_key.text_hash").alias("_hash"))
    same = docs["doc_id"].eqNullSafe(keys["_id"]) & (row_key()["text_hash"] == keys["_hash"])
    return docs.join(keys, same, "left_semi")


def drop_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose key isn't in ``dropped`` (column ``row_key``), all columns as they are."""
    keys = dropped.select(F.col("row_key.doc_id").alias("_id"), F.col("row_key.text_hash").alias("_hash"))
    same = docs["doc_id"].eqNullSafe(keys["_id"]) & (row_key()["text_hash"] == keys["_hash"])
    return docs.join(keys, same, "left_anti")
