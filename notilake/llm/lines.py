"""Remove passages of three lines or more that appeared earlier in the corpus.

Every run of three consecutive lines is hashed.  A run seen before, in a
document with a smaller id or higher up in the same one, is a repeat; the
runs found in a document overlap, so their lines are merged into covered spans,
and what lies between the spans is the text that stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notilake.llm.rows import row_key
from notilake.llm.tables import load

WINDOW = 3
HAS_WORD = r"[^\\x20\\x09-\\x0D]"


def line_windows(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """Each run of ``width`` lines that hold a word: (window, row_key, first, last), positions counted over all lines."""
    lines = F.expr(f"""
      filter(transform(split(text, '\\n', -1), (x, i) -> struct(i AS at, x AS line)), x -> x.line rlike '{HAS_WORD}')""")
    hashed = F.expr(f"""
      transform(sequence(0, size(lines) - {width}), i -> struct(
        xxhash64(slice(lines.line, i + 1, {width})) AS window, lines[i].at AS first, lines[i + {width - 1}].at AS last))""")
    return docs.select(row_key().alias("row_key"), lines.alias("lines")).where(F.size("lines") >= width).select(
        "row_key", F.inline(hashed)
    )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Per document, the line runs that occurred earlier: (row_key, spans), sorted."""
    windows = line_windows(docs)
    earliest = windows.groupBy("window").agg(
        F.min(F.struct("row_key", "first")).alias("origin"), F.count("*").alias("n")
    ).where("n > 1").select("window", "origin")
    later = windows.join(earliest, "window").where(F.struct("row_key", "first") > F.col("origin"))
    return later.groupBy("row_key").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus ``n_lines`` and ``n_removed_lines``.

    The first occurrence stays, by document id and then by position.  Lines
    without a word are skipped when runs are formed, and go only where they
    lie inside a removed span.  A text with fewer than three lines is left
    alone and a null text stays null.  Rows with the same id and text count as one
    document, other rows that repeat an id or have none as documents of their own.  A
    document made up of repeats is left with an empty text.
    """
    found = repeated_spans(docs).select(F.col("row_key.doc_id").alias("id"), F.col("row_key.text_hash").alias("hash"), "spans")
    # The row travels as one column, so that none of its names can clash.
    rows = docs.select(F.struct("*").alias("doc"), row_key().alias("row_key"))
    same = rows["row_key.doc_id"].eqNullSafe(found["id"]) & (rows["row_key.text_hash"] == found["hash"])
    # A kept stretch starts at the top or after a span that the next one does not touch.
    stretches = F.expr("""
      filter(transform(sequence(0, size(spans)), i -> struct(
          coalesce(get(spans, i - 1).last + 1, 0) AS start,
          coalesce(get(spans, i).first, size(lines)) AS stop)), x -> x.start < x.stop)""")
    split = rows.join(found, same, "left").select("doc", "spans", F.expr("split(doc.text, '\\n', -1)").alias("lines")).withColumn(
        "stretches", F.when(F.col("spans").isNotNull(), stretches))
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(
        F.expr("array_join(flatten(transform(stretches, x -> slice(lines, x.start + 1, x.stop - x.start))), '\\n')"))
    left = F.expr("aggregate(stretches, 0, (n, x) -> n + x.stop - x.start)")
    n_lines = F.coalesce(F.size("lines"), F.lit(0))
    return split.select(
        *[text.alias("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_removed_lines")],
        F.greatest(n_lines, F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(n_lines - left, F.lit(0)).cast("long").alias("n_removed_lines"),
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages, and without the documents of which no word is left."""
    cut = remove_repeated_lines(docs)
    return cut.where(f"n_removed_lines = 0 OR text rlike '{HAS_WORD}'").select(docs.columns)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its repeated passages removed."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
