"""The text tables these operations read, and the columns documents have."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under the input root."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
