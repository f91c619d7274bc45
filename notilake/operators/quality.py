"""Data-quality checks over lake tables.

Each check yields rows of ``(table_name, check_name, observed, bound,
passed)``; :func:`enforce` fails the run naming every failing table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

REPORT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("check_name", StringType()),
    StructField("observed", LongType()),
    StructField("bound", LongType()),
    StructField("passed", BooleanType()),
])


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each table, one row per table.

    Row counts are plain aggregates (Parquet answers them from footers);
    the column count is the width of the table as read.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _check(shapes: DataFrame, check: str, observed: str, bound, passed) -> DataFrame:
    return shapes.select(
        "table_name",
        F.lit(check).alias("check_name"),
        F.col(observed).cast("bigint").alias("observed"),
        bound.cast("bigint").alias("bound"),
        passed.alias("passed"),
    )


def check_not_empty(shapes: DataFrame) -> DataFrame:
    """Fails a table with no rows."""
    return _check(shapes, "not_empty", "n_rows", F.lit(1), F.col("n_rows") >= 1)


def check_min_columns(shapes: DataFrame, minimum: int = 3) -> DataFrame:
    """Fails a table with fewer than ``minimum`` columns (a wrong separator)."""
    return _check(shapes, "min_columns", "n_columns", F.lit(minimum), F.col("n_columns") >= minimum)


def check_row_count_bound(shapes: DataFrame, child: str, parent: str) -> DataFrame:
    """Fails when ``child`` has more rows than ``parent``; equal counts pass."""
    c = shapes.where(F.col("table_name") == child).select("table_name", F.col("n_rows").alias("c"))
    p = shapes.where(F.col("table_name") == parent).select(F.col("n_rows").alias("p"))
    return c.withColumn("_k", F.lit(1)).join(p.withColumn("_k", F.lit(1)), "_k").select(
        "table_name",
        F.lit("row_count_bound").alias("check_name"),
        F.col("c").cast("bigint").alias("observed"),
        F.col("p").cast("bigint").alias("bound"),
        (F.col("c") <= F.col("p")).alias("passed"),
    )


def quality_report(tables: dict[str, DataFrame], child: str = "characteristics",
                   parent: str = "illness", min_columns: int = 3) -> DataFrame:
    """All checks of the lake's tables as one report (one row per table and check).

    Each table is counted once; the checks work on those few counts.
    """
    counted = table_shape(tables)
    shapes = counted.sparkSession.createDataFrame(counted.collect(), counted.schema)
    parts = [check_not_empty(shapes), check_min_columns(shapes, min_columns)]
    if child in tables and parent in tables:
        parts.append(check_row_count_bound(shapes, child, parent))
    return reduce(DataFrame.unionByName, parts)


def enforce(spark: SparkSession, report: DataFrame) -> DataFrame:
    """Evaluate a report once; raise ``ValueError`` naming failing tables.

    Returns the evaluated report (a handful of rows) as a fixed DataFrame.
    """
    rows = report.collect()
    failed = sorted({f"{r.table_name} ({r.check_name}: {r.observed} vs {r.bound})" for r in rows if not r.passed})
    if failed:
        raise ValueError("quality checks failed: " + "; ".join(failed))
    return spark.createDataFrame(rows, REPORT_SCHEMA)
