"""Compare how the sources of each language use words.

Terms are counted inside the tasks that read the texts.  A term of up to eight
or sixteen bytes becomes one or two 64-bit numbers, which a radix sort brings
together so that equal neighbours can be counted; longer terms are sorted as byte
strings in buckets by length.  What leaves a task is one row per source and
term of each stretch of text, so frequent words and large sources cost little to shuffle.

The divergence of two sources compares the smoothed share of each term, in whole
numbers throughout.  Terms that neither source has add the same amount each, so
only terms that occur are visited.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from notilake.llm.tables import load
from notilake.sources import storage

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
# Bytes of text counted at a time; a longer text is counted in one piece.
BLOCK_BYTES = 4_000_000

# Letters and everything outside ASCII belong to terms.
IN_TERM = np.ones(256, dtype=bool)
IN_TERM[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
WORD_BYTES = 8


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """Stable order by several unsigned keys, the last one first in rank.

    Goes from the lowest sixteen bits up; for such short keys numpy's stable sort is a radix sort.
    """
    order = np.arange(len(keys[0]))
    for key in keys:
        for shift in range(0, 8 * key.itemsize, 16):
            digit = (key >> key.dtype.type(shift)).astype(np.uint16)
            if digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def count_runs(order: np.ndarray, keys: list[np.ndarray], owner: np.ndarray) -> tuple[np.ndarray, ...]:
    """(first, n, n_owners) of each run of equal keys; ``owner`` ascends within a run."""
    begins = np.ones(len(order), dtype=bool)
    begins[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    changes = begins.copy()
    changes[1:] |= owner[order][1:] != owner[order][:-1]
    at = np.flatnonzero(begins)
    return order[at], np.diff(at, append=len(order)), np.add.reduceat(changes.astype(np.int64), at)


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """The bytes of each term in a row of ``width``, zeros after its end."""
    at = np.arange(width)
    return np.where(at < lengths[:, None], data[np.minimum(starts[:, None] + at, len(data) - 1)], 0).astype(np.uint8)


def count_block(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]]:
    """Counts of terms in texts laid end to end: (group, term, n, n_docs), one batch per length bucket.

    Text i lies between ``offsets[i]`` and ``offsets[i + 1]`` and belongs to ``groups[i]``.
    """
    inside = IN_TERM[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])))
    if not len(starts):
        return
    lengths = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False))) + 1 - starts
    data = LOWER[data]
    doc = np.searchsorted(offsets, starts, side="right") - 1
    # Short terms fill one or two words; each further bucket holds terms up to twice as long.
    width = WORD_BYTES
    left = np.ones(len(starts), dtype=bool)
    while left.any():
        mine = np.flatnonzero(left & (lengths <= width))
        left[mine] = False
        if len(mine):
            rows = gather(data, starts[mine], lengths[mine], width)
            owner, group = doc[mine], groups[doc[mine]]
            if width <= 2 * WORD_BYTES:
                words = rows.view(">u8").astype(np.uint64)
                keys = [*words.T[::-1], group]
                order = radix_order(keys)
            else:
                keys = [rows.view(f"S{width}")[:, 0], group]
                order = np.argsort(keys[0], kind="stable")
                order = order[radix_order([group[order]])]
            first, n, n_docs = count_runs(order, keys, owner)
            yield group[first], rows[first].view(f"S{width}")[:, 0].tolist(), n, n_docs
        width *= 2


def term_counts(docs: DataFrame) -> DataFrame:
    """How often each source uses each term: (lang, source, term, n, n_docs)."""
    names = ["lang", "source", "term", "n", "n_docs"]

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(2).cast(pa.large_string())
            offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset : text.offset + len(text) + 1]
            if not len(text) or offsets[0] == offsets[-1]:
                continue
            data = np.frombuffer(text.buffers()[2], dtype=np.uint8)
            known: dict[tuple[str, str], int] = {}
            pairs = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            groups = np.array([known.setdefault(pair, len(known)) for pair in pairs], dtype=np.uint32)
            labels = list(known)
            start = 0
            while start < len(text):
                stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, side="right")) - 1)
                block = data[offsets[start] : offsets[stop]]
                for group, terms, n, n_docs in count_block(block, offsets[start : stop + 1] - offsets[start], groups[start:stop]):
                    owners = [labels[g] for g in group]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([o[0] for o in owners], pa.string()), pa.array([o[1] for o in owners], pa.string()),
                         pa.array(terms, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()), pa.array(n_docs, pa.int64())],
                        names=names)
                start = stop

    found = docs.select("lang", "source", "text").mapInArrow(counted, "lang string, source string, term string, n long, n_docs long")
    # Dealt by term only, so that what follows per source and per language needs no further shuffle.
    return found.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def share(n: Column | str, total: Column | str, terms: Column | str) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one; NULL without terms."""
    n, total, terms = (F.col(c) if isinstance(c, str) else c for c in (n, total, terms))
    # Decimals, since a count in billionths outgrows 64 bits.
    above = (n + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    below = F.nullif(total + 2 * terms, F.lit(0)).cast("decimal(20,0)")
    return F.call_function("div", above, below) + 1


def distance(p: Column | str, q: Column | str) -> Column:
    """Squared difference of two shares over their sum, rounded down."""
    p, q = (F.col(c) if isinstance(c, str) else c for c in (p, q))
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How each source of a language differs from the others, and by which terms: (lang, source, part, item, value, rank).

    Part ``pair`` ranks the other sources of the language by their distance, over
    all terms that at least ``min_documents`` documents of the language hold.  Part
    ``term`` lists up to ``top`` terms that the source uses more than the language does.

    Null texts, languages and sources count as empty ones.  A language without such
    terms gives distances of 0, one with a single source no pairs.  Repeated rows count
    as often as they occur; ties rank by the item's bytes.  Other columns are ignored.
    """
    storage.checkpoint_root(docs.sparkSession)
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    everywhere = Window.partitionBy("lang", "term")
    counts = term_counts(docs).withColumns({"n_lang": F.sum("n").over(everywhere), "docs": F.sum("n_docs").over(everywhere)})
    used = counts.where(F.col("docs") >= min_documents).drop("docs", "n_docs").checkpoint()
    langs = used.groupBy("lang").agg(F.sum("n").alias("total_lang")).join(
        used.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("terms")), "lang")
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("own_terms"))
    zero = F.lit(0).cast("long")
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang", "source", *[F.coalesce(c, zero).alias(c) for c in ("total", "own_terms", "terms", "total_lang")]
    ).withColumn("unseen", share(zero, "total", "terms")).checkpoint()
    shares = used.join(groups, ["lang", "source"]).withColumn("p", share("n", "total", "terms"))

    more = shares.withColumn("q", share("n_lang", "total_lang", "terms")).where("p > q")
    terms = more.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance("p", "q").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    top_terms = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    others = groups.select("lang", F.col("source").alias("item"), F.col("unseen").alias("other_unseen"))
    apart = F.col("source") != F.col("item")
    neither = distance("unseen", "other_unseen")
    # All terms as if neither had them; then the terms that one has; then what both have, counted twice so far.
    base = groups.join(others, "lang").where(apart).select("lang", "source", "item", (F.col("terms") * neither).alias("value"))
    alike = shares.groupBy("lang", "source", "unseen", "p").agg(F.count("*").alias("k"))
    one = alike.join(others, "lang").where(apart).groupBy("lang", "source", "item").agg(
        F.sum(F.col("k") * (distance("p", "other_unseen") - neither)).alias("value"))
    mine = shares.select("lang", "term", "source", "p", "unseen")
    theirs = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("unseen").alias("other_unseen"))
    both = mine.join(theirs, ["lang", "term"]).where(apart).groupBy("lang", "source", "item").agg(
        F.sum(distance("p", "q") - distance("p", "other_unseen") - distance("unseen", "q") + neither).alias("value"))
    pairs = base.union(one).union(one.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")).union(both)
    pairs = pairs.groupBy("lang", "source", "item").agg(F.coalesce(F.sum("value"), zero).alias("value"))
    ranked = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(order))
    return ranked.union(top_terms)


def divergent_sources(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of all documents differ within their language."""
    return source_divergence(load(spark, root, "documents"))
