"""Find passages of fifty words or more that documents share, small edits included.

A passage is a run of five-word shingles.  At a similarity of 0.8 or more so few
words differ that 25 words in a row are equal somewhere.  Two hash functions each
choose the shingle with the smallest hash of every such run.  That shingle is the center of a
compact window: the stretch of text, up to the nearest smaller hashes, in which it stays the
smallest.  Where windows of both functions overlap in a run, their two hashes are the
run's signature, or anchor.  So texts that share a passage share such an anchor, wherever words
were added or left out, and a phrase that is merely common seldom gives one.

Each document is compared with the earliest one that has the same anchor, so a
passage shared by many documents gives as many links and not all pairs.  Only the
stretch around the anchors of a pair travels to the earlier text.  Where
an anchor's earliest document holds only part of a passage, the documents of that
anchor are linked once more: by the exact fifty-word runs around it, and for edited
copies by pairs of shingles that lie too far apart for such a part to hold both.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notilake.llm.simhash import LOWER
from notilake.llm.tables import load
from notilake.operators.graph import connected_components
from notilake.sources import storage

SHINGLE_WORDS = 5
MIN_WORDS = 50
MIN_RUN = MIN_WORDS - SHINGLE_WORDS + 1
MIN_SIMILARITY = 0.8
# Shingles in the 25 words that two versions of a passage have in common at least.
ANCHOR_RUN = 25 - SHINGLE_WORDS + 1
PASSAGE_STEPS = range(0, MIN_WORDS, SHINGLE_WORDS)
MIX = 0x9E3779B97F4A7C15
# Shingles that are paired for edited copies: the smallest hash of each short run, at these distances from an anchor.
PARTNER_RUN = 8
PARTNER_DISTANCE = (25, MIN_RUN)
# One changed word changes five shingles, so matches this far apart still belong together.
MAX_GAP = 2 * SHINGLE_WORDS


def shingles(text: str | None) -> np.ndarray:
    """64-bit hashes of the five-word shingles of a text, in order."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    count = len(words) - SHINGLE_WORDS + 1
    if count < 1:
        return np.empty(0, dtype=np.uint64)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    mixed = np.zeros(count, dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        mixed = (mixed ^ hashed[i : i + count]) * np.uint64(MIX)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def run_minima(hashes: np.ndarray, least: int) -> np.ndarray:
    """For each run of ``least`` hashes its smallest one's upper half, with its position in the lower half."""
    low = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while 2 * size <= least:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    return np.minimum(low[: len(low) - least + size], low[least - size :]) if size < least else low


def compact_windows(hashes: np.ndarray, least: int = MIN_RUN) -> Iterator[tuple[int, int, int]]:
    """(first, center, last) of each compact window that holds a run of ``least`` or more.

    Only the minima of runs of exactly ``least`` can be centers, and the
    nearest smaller hashes around a center are such minima as well, so the
    Cartesian tree is built from these few positions alone.
    """
    if len(hashes) < least:
        return
    low = run_minima(hashes, least)
    minima = low[np.flatnonzero(np.diff(low, prepend=low[0] ^ np.uint64(1)))].tolist()
    path: list[tuple[int, int]] = []  # right spine of the tree: (hash with position, first)
    for node in [*minima, -1]:
        position = node & 0xFFFFFFFF if node >= 0 else len(hashes)
        while path and path[-1][0] > node:
            center, first = path.pop()
            yield first, center & 0xFFFFFFFF, position - 1
        path.append((node, (path[-1][0] & 0xFFFFFFFF) + 1 if path else 0))


def overlapping_windows(one: np.ndarray, two: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Centers of the compact windows of two hash functions that overlap in a run of ``least``, pair by pair."""
    if len(one) < least:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    centers = [(run_minima(h, least) & np.uint64(0xFFFFFFFF)).astype(np.int64) for h in (one, two)]
    changed = np.ones(len(centers[0]), dtype=bool)
    changed[1:] = np.logical_or(*[np.diff(c) != 0 for c in centers])
    return centers[0][changed], centers[1][changed]


def joined(found: np.ndarray, steps: range) -> np.ndarray:
    """One hash for the words from each shingle on that the shingles at ``steps`` cover."""
    count = max(len(found) - steps[-1], 0)
    mixed = np.zeros(count, dtype=np.uint64)
    for step in steps:
        mixed = (mixed ^ found[step : step + count]) * np.uint64(MIX)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def anchors(one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of a text's shingles and the centers at which they lie, in order."""
    two = (one ^ (one >> np.uint64(31))) * np.uint64(MIX)
    centers, others = overlapping_windows(one, two, ANCHOR_RUN)
    return (one[centers] ^ (two[others] >> np.uint64(7))) * np.uint64(MIX) + two[others], centers


WINDOWS = "anchor long, doc_id long, center int"


def document_windows(docs: DataFrame) -> DataFrame:
    """The first and the last place of each anchor in each document, so a text that repeats a phrase adds two rows at most."""

    def made(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                parts = [np.empty((3, 0), dtype=np.int64)]
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(start, 500).columns)):
                    found, centers = anchors(shingles(text))
                    ends = np.unique([np.unique(found, return_index=True)[1], len(found) - 1 - np.unique(found[::-1], return_index=True)[1]])
                    parts.append(np.stack([found[ends].view(np.int64), np.full(len(ends), doc_id), centers[ends]]))
                keys, ids, centers = np.concatenate(parts, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(ids), pa.array(centers.astype(np.int32))], names=["anchor", "doc_id", "center"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(made, WINDOWS)


def with_earliest(keyed: DataFrame, key: str, *place: str) -> DataFrame:
    """Rows of later documents, with the earliest (doc_id, place) that has the same key as ``origin``.

    Rows are partitioned by key once: the search for the earliest and the join
    read the same shuffle, so texts are hashed and sent a single time.  For that,
    ``place`` has to name all other columns that are used later.
    """
    placed = keyed.where(F.col(key).isNotNull() & F.col("doc_id").isNotNull()).repartition(key)
    return placed.join(placed.groupBy(key).agg(F.min(F.struct("doc_id", *place)).alias("origin")), key).where("doc_id > origin.doc_id")


def distant_pairs(known: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the pairs of a center and a shingle far from it, each pair once, and where the pairs start."""
    if len(known) < PARTNER_RUN:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    partners = np.unique(run_minima(known, PARTNER_RUN) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    near, far = PARTNER_DISTANCE
    left, right = [], []
    for sources, targets in ((centers, partners), (partners, centers)):
        low, high = np.searchsorted(targets, sources + near), np.searchsorted(targets, sources + far)
        counts = high - low
        left.append(np.repeat(sources, counts))
        right.append(targets[np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())])
    starts, stops = np.concatenate(left), np.concatenate(right)
    hashes, first = np.unique((known[starts] ^ (known[stops] >> np.uint64(9))) * np.uint64(MIX) + known[stops], return_index=True)
    return hashes, starts[first]


def longer_runs(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Keys of the text around the given anchors, wherever a document repeats them: (run, exact, doc_id, first).

    Exact ones are the hashes of all fifty-word runs that hold an anchor, the others those of distant pairs.
    """
    centers = windows.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("center").alias("centers"))

    def made(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, at in zip(*(c.to_pylist() for c in batch.columns)):
                known = shingles(text)
                hashes = joined(known, PASSAGE_STEPS)
                found, places = anchors(known)
                given = places[np.isin(found, found[np.isin(places, at)])]
                starts = np.unique(np.subtract.outer(given, np.arange(MIN_RUN)))
                starts = starts[(starts >= 0) & (starts < len(hashes))]
                pairs, firsts = distant_pairs(known, np.unique(given))
                keys, first = np.concatenate([hashes[starts], pairs]), np.concatenate([starts, firsts])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(np.arange(len(keys)) < len(starts)),
                     pa.array(np.full(len(keys), doc_id)), pa.array(first.astype(np.int32))],
                    names=["run", "exact", "doc_id", "first"])

    return docs.join(centers, F.col("doc_id") == F.col("_id")).select(
        F.col("doc_id").cast("long"), "text", "centers").mapInArrow(made, "run long, exact boolean, doc_id long, first int")


def equal_passages(found: DataFrame) -> DataFrame:
    """Where documents hold the same keys as the earliest document with them; exact ones are passages, others have to be compared."""
    later = with_earliest(found, "run", "first", "exact").select(
        "exact", "doc_id", F.col("origin.doc_id").alias("origin_id"), "first", F.col("origin.first").alias("origin_first"))
    # Exact runs side by side in both texts are one passage.
    shift = F.when(F.col("exact"), F.col("first") - F.col("origin_first")).alias("shift")
    return later.groupBy("exact", "doc_id", "origin_id", shift).agg(
        F.min("first").alias("first"), (F.max("first") + MIN_WORDS).alias("stop"),
        F.min("origin_first").alias("origin_first"), (F.max("origin_first") + MIN_WORDS).alias("origin_stop")).drop("shift")


def runs(at: np.ndarray, gap: int) -> Iterator[np.ndarray]:
    """Sorted positions, split where neighbours are more than ``gap`` apart."""
    return (part for part in np.split(at, np.flatnonzero(np.diff(at) > gap) + 1) if len(part))


def shared_passages(text: np.ndarray, origin: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Verified passages as word ranges, ends exclusive: (first, stop) in the text and (first, stop) in the origin.

    A passage is a run of shingles that all occur in the origin, or one with
    gaps whose shingle set has a Jaccard similarity of 0.8 or more with the origin's.
    It begins and ends with five equal words, and the longer of its two versions has fifty or more.
    """
    if not len(text) or not len(origin):
        return []
    order = np.argsort(origin, kind="stable")
    slot = np.minimum(np.searchsorted(origin, text, sorter=order), len(origin) - 1)
    place = order[slot]
    matched = np.flatnonzero(origin[place] == text)
    out = []
    for loose in runs(matched, MAX_GAP):
        size = loose[-1] - loose[0] + 1
        if size < MIN_SIMILARITY * MIN_RUN or max(size, place[loose[-1]] - place[loose[0]] + 1) < MIN_RUN:
            continue
        a, b = text[loose[0] : loose[-1] + 1], origin[place[loose[0]] : place[loose[-1]] + 1]
        common = len(np.intersect1d(a, b))
        if common >= MIN_SIMILARITY * (len(np.unique(a)) + len(np.unique(b)) - common):
            parts = [loose]
        else:
            parts = [part for part in runs(loose, 1) if len(part) >= MIN_RUN]
        for part in parts:
            ends = place[part]
            out.append((int(part[0]), int(part[-1]) + SHINGLE_WORDS, int(ends.min()), int(ends.max()) + SHINGLE_WORDS))
    return out


PASSAGES = "doc_id long, origin_id long, first int, stop int, origin_first int, origin_stop int"


def stretches(known: DataFrame, links: DataFrame) -> DataFrame:
    """The shingles of each later document around its anchors shared with an origin: (doc_id, origin_id, start, part)."""
    pairs = links.groupBy("doc_id", "origin_id").agg(F.min("center").alias("low"), F.max("center").alias("high")).alias("pair")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, found = None, np.empty(0, dtype=np.uint64)
        for batch in batches:
            starts, parts = [], []
            for text, low, high in zip(*batch.columns[2:]):
                if (text := text.as_py()) != last:
                    last, found = text, shingles(text).astype(np.uint32)
                starts.append(max(low.as_py() - MIN_WORDS, 0))
                parts.append(found[starts[-1] : high.as_py() + MIN_WORDS].tobytes())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(starts, pa.int32()), pa.array(parts, pa.binary())],
                names=["doc_id", "origin_id", "start", "part"])

    return pairs.join(known.alias("later"), F.expr("pair.doc_id = later.doc_id")).select(
        "pair.doc_id", "pair.origin_id", "text", "low", "high").mapInArrow(cut, "doc_id long, origin_id long, start int, part binary")


def compare(known: DataFrame, links: DataFrame) -> DataFrame:
    """The passages that linked documents share around their anchors."""
    both = stretches(known, links).alias("later").join(known.alias("origin"), F.expr("later.origin_id = origin.doc_id")).select(
        "later.doc_id", "later.origin_id", "start", "part", "text")

    def verified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, origin = None, np.empty(0, dtype=np.uint32)
        for batch in batches:
            rows = []
            for doc_id, origin_id, start, part, text in zip(*batch.columns):
                if (text := text.as_py()) != last:
                    last, origin = text, shingles(text).astype(np.uint32)
                at = start.as_py()
                for first, stop, *there in shared_passages(np.frombuffer(part.as_py(), dtype=np.uint32), origin):
                    rows.append((doc_id.as_py(), origin_id.as_py(), first + at, stop + at, *there))
            names = ["doc_id", "origin_id", "first", "stop", "origin_first", "origin_stop"]
            frame = pd.DataFrame(rows, columns=names).astype("int64")
            yield pa.RecordBatch.from_pandas(
                frame, pa.schema([(n, pa.int64() if n.endswith("_id") else pa.int32()) for n in names]), preserve_index=False)

    return both.mapInArrow(verified, PASSAGES)


def of_documents(known: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of some documents.

    Their ids are written as a table, so that Spark knows its size: it sends a small
    one to all tasks and picks the texts there, and joins a large one by shuffling.
    """
    path = storage.scratch_dir(known.sparkSession, "passages")
    ids.distinct().write.parquet(path)
    return known.join(known.sparkSession.read.parquet(path), "doc_id", "left_semi")


def find_passages(docs: DataFrame) -> DataFrame:
    """Each passage that a document shares with an earlier one, as word ranges with exclusive ends.

    Texts under fifty words, null texts and rows without id have none.  Rows
    that repeat an id count as one document and aren't compared.  An edited copy can be
    missed where earlier documents hold nearly all of the passage; exact ones never are.
    """
    known = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    pair = ["doc_id", "origin_id"]
    links = with_earliest(document_windows(known), "anchor", "center").select(
        "anchor", "doc_id", "center", F.col("origin.doc_id").alias("origin_id")).checkpoint()
    found = compare(known, links).checkpoint()
    # The earliest document of an anchor has been compared with all others there, so only those others go on, if there are two.
    failed = links.join(found.select(*pair, F.lit(True).alias("linked")).distinct(), pair, "left").groupBy("anchor").agg(
        F.count_if(F.col("linked").isNull()).alias("open"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")
    ).where("open > 0 AND low < high")
    left = links.join(failed, "anchor", "left_semi").checkpoint()
    again = equal_passages(longer_runs(of_documents(known, left.select("doc_id")), left)).checkpoint()
    found = found.union(again.where("exact").select(found.columns))
    pairs = again.where("NOT exact").join(links.select(pair).union(found.select(pair)).distinct(), pair, "left_anti").select(
        *pair, F.explode(F.array("first", "stop")).alias("center")).checkpoint()
    return found.union(compare(of_documents(known, pairs.select(F.explode(F.array(*pair)).alias("doc_id"))), pairs))


def group_by_passages(docs: DataFrame) -> DataFrame:
    """One row per document row: (doc_id, component_id, n_links, passages).

    ``passages`` are the word ranges that the document shares with others,
    ``n_links`` the documents it is linked to directly, and ``component_id`` the
    smallest id reachable over links, its own if it has none.
    """
    storage.checkpoint_root(docs.sparkSession)
    with storage.short_lived_shuffles(docs.sparkSession):
        found = find_passages(docs).checkpoint()
        groups = connected_components(found, "doc_id", "origin_id").select(F.col("node").alias("doc_id"), "component")
    ends = found.select("doc_id", F.col("origin_id").alias("other"), "first", "stop").union(
        found.select("origin_id", "doc_id", "origin_first", "origin_stop"))
    spans = ends.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("first", "stop"))).alias("passages"))
    links = ends.select("doc_id", "other").distinct().groupBy("doc_id").agg(F.count("*").alias("n_links"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id")).join(
        spans.join(links, "doc_id").join(groups, "doc_id"), "doc_id", "left"
    ).select(
        "doc_id", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "passages",
    )


def shared_passage_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by the passages they share."""
    return group_by_passages(load(spark, root, "documents"))
