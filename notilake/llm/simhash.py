"""Find near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint is mapped to the bit counts of its 32 two-bit segments.  The
Manhattan distance between two such count vectors is never larger than the
number of bits in which the fingerprints differ, so it serves as a lower bound:
two vectors at distance 2 or less have a grid point at distance 1 or less from
both, and each fingerprint therefore enters the grid cells around its own.
Only fingerprints that share a cell with another one are verified exactly, and
that works the same way on single bits: fingerprints two bits apart share a
64-bit value one bit from each.  At most 65 fingerprints lie that near to one
value, so no group grows with the data and no pairs within groups are made.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notilake.llm.rows import drop_rows, row_key
from notilake.llm.tables import load
from notilake.operators.graph import connected_components
from notilake.sources import storage

SHINGLE_WORDS = 3
HASH_SEED = 42
# Shingles hashed and counted at once, to bound memory on very long texts.
BLOCK = 1 << 15

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# The low bit of each two-bit segment.
LOW_BITS = "6148914691236517205L"


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 if it has no word."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    if len(words) < width:
        shingles, total = iter([b" ".join(words)]), 1
    else:
        shingles, total = map(b" ".join, zip(*(words[i:] for i in range(width)))), len(words) - width + 1
    digest = partial(xxhash.xxh64_digest, seed=HASH_SEED)
    ones = np.zeros(64, dtype=np.int64)
    while block := b"".join(map(digest, islice(shingles, BLOCK))):
        bits = np.unpackbits(np.frombuffer(block, dtype=np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of each document row."""

    @F.pandas_udf("long")
    def of_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), row_key()["text_hash"].alias("text_hash"), of_text("text").alias("fingerprint"))


def segment_counts(bits: str) -> str:
    """SQL for the bit counts of the 32 segments of a long, packed two bits each."""
    low, high = f"({bits} & {LOW_BITS})", f"(shiftrightunsigned({bits}, 1) & {LOW_BITS})"
    return f"(({low} ^ {high}) | shiftleft({low} & {high}, 1))"


def nearby_cells(counts: str) -> Column:
    """The cell of a packed count vector and those one step away in one segment; NULL for steps out of range.

    A count is 0, 1 or 2: flipping its low bit steps between 0 and 1, flipping both steps between 1 and 2.
    """
    steps = [f"CASE WHEN {counts} & shiftleft(2L, {i}) = 0 THEN {counts} ^ shiftleft(1L, {i}) END, "
             f"CASE WHEN {counts} & shiftleft(3L, {i}) <> 0 THEN {counts} ^ shiftleft(3L, {i}) END"
             for i in range(0, 64, 2)]
    return F.expr(f"array({counts}, {', '.join(steps)})")


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most two bits apart, directly or in a few steps."""
    grid = prints.select("fingerprint", F.expr(segment_counts("fingerprint")).alias("counts"))
    entries = grid.select("fingerprint", "counts", F.explode(nearby_cells("counts")).alias("cell")).where("cell IS NOT NULL")
    shared = entries.groupBy("cell").agg(
        F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most")
    ).where("least <> most").select("cell")
    close = entries.join(shared, "cell", "left_semi")
    # The segment in which cell and counts differ, as its low bit; 0 for the fingerprint's own cell.
    step = F.expr(f"((counts ^ cell) | shiftrightunsigned(counts ^ cell, 1)) & {LOW_BITS}")
    between = close.withColumn("step", step).select(
        "fingerprint", "cell",
        F.explode(F.expr("""CASE WHEN step = 0 THEN array(fingerprint)
                            ELSE array(fingerprint ^ step, fingerprint ^ shiftleft(step, 1)) END""")).alias("between"),
    ).where(f"{segment_counts('between')} = cell")
    groups = between.groupBy("between").agg(F.sort_array(F.collect_set("fingerprint")).alias("near")).where("size(near) > 1")
    return groups.select(F.explode(F.expr("slice(near, 2, size(near) - 1)")).alias("a"), F.col("near")[0].alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component, component_id) of each document row.

    Documents whose fingerprints differ in two bits or fewer are linked;
    ``component`` is the smallest fingerprint and ``component_id`` the smallest id reachable over links.  Null and
    blank texts have fingerprint 0 and are linked like others.  A row without
    id gets its component's id, or null if no row there has one.  Repeated rows
    each give a row.
    """
    storage.checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, width).checkpoint()
    copies = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    found = connected_components(linked_fingerprints(copies.select("fingerprint")))
    labelled = copies.join(found, copies["fingerprint"] == found["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    ids = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(labelled.join(ids, "component").drop("first_id"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component", "component_id"
    )


def keep_one_of_each(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without near-duplicates of a document with a smaller id.

    Of different texts with the same id that are near-duplicates of each other, one
    stays.  Rows without id go only where a near-duplicate has one, or is a different text
    without id.  Rows equal in id and text stay or go together.
    """
    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    marked = near_duplicates(docs, width).select("component", rank.alias("rank")).distinct()
    kept = marked.groupBy("component").agg(F.min("rank").alias("kept"))
    dropped = marked.join(kept, "component").where("rank <> kept")
    return drop_rows(docs, dropped.select(F.struct("rank.doc_id", "rank.text_hash").alias("row_key")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    hexadecimal = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicates(load(spark, root, "documents")).select(
        "doc_id", hexadecimal.alias("fingerprint"), "component_id"
    )
