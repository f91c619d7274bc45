"""Readers and writers for delimited files and Parquet tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from notilake.sources.lines import BYTE_ORDER_MARK, split_quoted
from notilake.sources.storage import setting

_TRIM = {"ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"}


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header, types inferred, fields trimmed.

    Inference scans the data once more; prefer an explicit schema for
    large inputs.
    """
    return spark.read.options(header="true", inferSchema="true", **_TRIM).csv(path)


_CSV_PRUNING = "spark.sql.csv.parser.columnPruning.enabled"


def read_csv_drop_malformed(spark: SparkSession, glob: str, sep: str = ",") -> DataFrame:
    """Many CSV files as one table of text columns, bad records dropped.

    Which lines count as malformed depends on the columns a query selects
    while the CSV parser prunes columns; :func:`stage_csv_files` reads once
    with pruning off and writes the kept rows, so every later query sees
    the same rows.
    """
    return spark.read.options(header="true", sep=sep, mode="DROPMALFORMED", **_TRIM).csv(glob)


def stage_csv_files(spark: SparkSession, glob: str, out: str, sep: str = ",") -> DataFrame:
    """Read CSV files once, malformed lines dropped, and write the rows as Parquet.

    Column pruning of the CSV parser is off during the write, then set back
    to its previous value; the written table is returned.
    """
    with setting(spark, _CSV_PRUNING, "false"):
        read_csv_drop_malformed(spark, glob, sep).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def read_sheet_export(
    spark: SparkSession, path: str, columns: list[str], drop_incomplete: bool = True
) -> DataFrame:
    """The named columns of a spreadsheet exported to CSV, every value read as text.

    The headings are the first line that holds all of ``columns``, in any order and
    among others; titles may stand above them.  With ``drop_incomplete`` rows with an
    empty cell in these columns (titles, notes, blank rows) are dropped.
    """
    cells = split_quoted(F.regexp_replace("value", f"^{BYTE_ORDER_MARK}", ""), ",")
    labels = F.array(*[F.lit(c) for c in columns])
    headings = spark.read.text(path).select(cells.alias("cells")).where(F.size(F.array_except(labels, "cells")) == 0).first()
    if headings is None:
        raise ValueError(f"no line of {path} holds the headings {', '.join(columns)}")
    schema = StructType([StructField(f"_{i}", StringType()) for i in range(len(headings.cells))])
    # A cell may hold line breaks; a quote in a cell is doubled.
    rows = spark.read.options(header="false", multiLine="true", escape='"', **_TRIM).schema(schema).csv(path)
    df = rows.select(*[F.col(f"_{headings.cells.index(c)}").alias(c) for c in columns])

    def every(test: Callable[[str], Column]) -> Column:
        return reduce(lambda a, b: a & b, [test(c) for c in columns])

    # Explicit filters rather than dropna(): sheet labels may contain dots.
    df = df.where(~every(lambda c: F.col(f"`{c}`").eqNullSafe(F.lit(c))))
    return df.where(every(lambda c: F.col(f"`{c}`").isNotNull())) if drop_incomplete else df


def read_parquet_table(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """A Parquet table by its root, partition columns recovered.

    With ``schema`` the partition column types are taken from it instead of
    being guessed from folder names, and columns come back in its order.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(root)
    if schema is not None:
        df = df.select(*[f"`{f.name}`" for f in schema.fields])
    return df


def read_parquet_leaves(spark: SparkSession, paths: str | list[str], base_path: str | None = None,
                        schema: StructType | None = None) -> DataFrame:
    """Parquet data files by glob or folder; without ``base_path`` partition columns are lost.

    With ``schema`` its columns come back, in its order.
    """
    reader = spark.read.option("basePath", base_path) if base_path else spark.read
    df = (reader if schema is None else reader.schema(schema)).parquet(*([paths] if isinstance(paths, str) else paths))
    return df if schema is None else df.select(*[f"`{f.name}`" for f in schema.fields])


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table."""
    df.write.mode("overwrite").parquet(path)


def write_parquet_partitioned(df: DataFrame, path: str, by: str | list[str]) -> None:
    """Replace a table partitioned by ``by``.

    Rows are rebalanced on the partition column first (AQE splits a large
    value over several tasks), so each task writes few files and a skewed
    value does not end up in one task.
    """
    cols = [by] if isinstance(by, str) else list(by)
    df.hint("rebalance", *cols).write.mode("overwrite").partitionBy(*cols).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Export a table as CSV files with a header line."""
    df.write.mode("overwrite").option("header", "true").csv(path)
