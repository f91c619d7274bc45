"""Find benchmark items that leaked into documents, small edits included.

Texts are compared as streams of letters and digits in lower case.  An item of
m characters that occurs with at most e edits shares at least m - q + 1 - q * e
of its q-grams with the place where it occurs (the q-gram lemma), all on
diagonals at most e apart.  So the q-grams that a text shares with an item are
counted in overlapping bands of diagonals, bands that reach the bound are kept,
and a banded alignment then finds the true number of edits.

The benchmark goes to the documents, in blocks of bounded size; documents are
never moved or compared with one another.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notilake.llm.tables import load

Q = 12
# Edits allowed per character of an item.
MAX_EDIT_SHARE = 0.07
# Characters of benchmark sent to the tasks at a time, and of documents compared at a time.
BENCHMARK_BLOCK = 4_000_000
TEXT_BLOCK = 1 << 20

WORDS = re.compile(r"[^\W_]+")
BASE = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 22
LETTERS = np.array([chr(i).isalnum() for i in range(1 << 16)])


def stream(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Letters and digits of a text in lower case, as code points, and their positions; NUL is kept."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    kept = np.flatnonzero(LETTERS[np.minimum(codes, 0xFFFF)] | (codes == 0) | (codes > 0xFFFF))
    return codes[kept], kept


def words(text: str) -> list[str]:
    return WORDS.findall(text.lower())


def grams(codes: np.ndarray) -> np.ndarray:
    """A hash of the Q characters from each position on, built from those of 1, 2, 4 and 8."""
    def joined(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
        power = np.uint64(pow(int(BASE), size, 1 << 64))
        return a[: len(b)] * power + b

    one = codes.astype(np.uint64)
    two = joined(one, one[1:], 1)
    four = joined(two, two[2:], 2)
    eight = joined(four, four[4:], 4)
    return joined(eight, four[8:], 4) * BASE


def edits(item: np.ndarray, region: np.ndarray, most: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into some part of ``region``, and where that part ends.

    ``region`` may start up to its surplus length before the item does, which
    bounds the band; cells outside it count as more than ``most``.
    """
    width = len(region) - len(item) + most + 1
    steps = np.arange(width)
    row = np.zeros(width, dtype=np.int64)  # column j of row i stands for region position i + j - most
    row[:most] = most + 1
    for i, code in enumerate(item):
        at = i + steps - most
        same = np.zeros(width, dtype=bool)
        inside = (at >= 0) & (at < len(region))
        same[inside] = region[at[inside]] == code
        moved = np.minimum(row + ~same, np.append(row[1:], most + 1) + 1)
        moved[~inside] = most + 1
        row = np.minimum.accumulate(moved - steps) + steps
    best = int(row.argmin())
    return int(row[best]), len(item) + best - most


class BenchmarkIndex:
    """The q-grams of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.streams = [stream(t.replace("\0", " "))[0] for _, t in items]
        self.lengths = np.array([len(s) for s in self.streams], dtype=np.int64)
        fits = np.maximum(self.lengths - Q, 0) // Q
        self.edits = np.minimum((MAX_EDIT_SHARE * self.lengths).astype(np.int64), fits)
        self.bound = self.lengths - Q + 1 - Q * self.edits
        found = [grams(s) if len(s) >= Q else np.empty(0, np.uint64) for s in self.streams]
        hashes = np.concatenate(found)
        order = np.argsort(hashes, kind="stable")
        self.items = np.repeat(np.arange(len(items)), [len(g) for g in found])[order]
        self.offsets = np.concatenate([np.arange(len(g)) for g in found])[order]
        self.grams, self.starts, self.counts = np.unique(hashes[order], return_index=True, return_counts=True)
        short = [(" ".join(w), i) for i, t in items if (w := words(t)) and sum(map(len, w)) < Q]
        self.short = {run: [i for other, i in short if other == run] for run, _ in short}
        self.phrases = ahocorasick.Automaton()
        for run in self.short:
            self.phrases.add_word(f" {run} ", run)
        self.phrases.make_automaton()
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[self.grams >> np.uint64(64 - FILTER_BITS)] = True

    def shared(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, diagonal and position of each q-gram that ``codes`` share with an item."""
        hashes = grams(codes)
        at = np.flatnonzero(self.filter[hashes >> np.uint64(64 - FILTER_BITS)])
        slot = np.minimum(np.searchsorted(self.grams, hashes[at]), len(self.grams) - 1)
        true = self.grams[slot] == hashes[at]
        at, slot = at[true], slot[true]
        counts = self.counts[slot]
        posting = np.repeat(self.starts[slot] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        at = np.repeat(at, counts)
        return self.items[posting], at - self.offsets[posting], at

    def phrases_in(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(item id, start, stop) of each short item in a text, as whole words."""
        if not self.short:
            return
        found = list(WORDS.finditer(text.lower()))
        ends = np.cumsum([1 + len(w[0]) for w in found])  # of the words in the text that is searched
        for end, run in self.phrases.iter(f" {' '.join(w[0] for w in found)} "):
            last = int(np.searchsorted(ends, end))
            start, stop = found[last - run.count(" ")].start(), found[last].end()
            yield from ((i, start, stop) for i in self.short[run])

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """(text number, item id, edits, start, stop) of each place where an item occurs in a text."""
        for number, text in enumerate(texts):
            yield from ((number, i, 0, start, stop) for i, start, stop in self.phrases_in(text))
        codes, places = stream("\0".join(t.replace("\0", " ") for t in texts))
        if len(codes) < Q or not len(self.grams):
            return
        breaks = np.flatnonzero(codes == 0)
        first = np.concatenate([[0], np.cumsum([len(t.lower()) + 1 for t in texts])])
        begins, ends = np.append(0, breaks + 1), np.append(breaks, len(codes))
        item, diagonal, at = self.shared(codes)
        # An item that lacks its first letters starts on a diagonal before its text.  So each text's diagonals are
        # moved away from those of the text before it, far enough that no band holds q-grams of both.
        apart = 2 * int(self.lengths.max()) + 2
        diagonal += (np.searchsorted(breaks, at) + 1) * apart
        moved = begins + np.arange(1, len(begins) + 1) * apart
        # Bands are twice as wide as an alignment can drift and overlap by half.
        width = self.edits[item] + 1
        band = diagonal // width
        keys = np.concatenate([item * (1 << 40) + band, item * (1 << 40) + band - 1])
        bands, hits = np.unique(keys, return_counts=True)
        regions = bands[hits >= self.bound[bands >> 40]]
        reported: set[tuple[int, int, int]] = set()
        for key in regions.tolist():
            i, most = key >> 40, int(self.edits[key >> 40])
            start = (key & ((1 << 40) - 1)) * (most + 1)
            number = int(np.searchsorted(moved, start + int(self.lengths[i]) + 2 * (most + 1), side="right")) - 1
            start -= (number + 1) * apart
            low = max(int(begins[number]), start - most)
            high = min(int(ends[number]), start + 2 * (most + 1) + int(self.lengths[i]) + most)
            region = codes[low:high]
            if len(region) < self.lengths[i] - most:
                continue
            exact = region.tobytes().find(self.streams[i].tobytes())
            if exact >= 0 and exact % 4 == 0:
                distance, stop = 0, exact // 4 + int(self.lengths[i])
            else:
                distance, stop = edits(self.streams[i], region, most)
            if distance <= most:
                end = int(places[low + min(stop, len(region)) - 1])
                begin = int(places[low + max(0, min(stop, len(region)) - int(self.lengths[i]))])
                if (number, i, end) not in reported:
                    reported.add((number, i, end))
                    yield number, self.ids[i], distance, begin - int(first[number]), end + 1 - int(first[number])


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about ``BENCHMARK_BLOCK`` characters."""
    block, size = [], 0
    for row in benchmark.where("text IS NOT NULL").select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BENCHMARK_BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


LEAKS = "doc_id long, item_id long, edits long, start long, stop long"


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each place in a document where a benchmark item occurs: (doc_id, item_id, edits, start, stop).

    Positions are code points of the lower-cased text.  Null and blank texts hold
    no item.  Items with fewer than ``Q`` letters and digits have no q-gram and are
    found as exact runs of words.  Rows that repeat an id are searched each.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text IS NOT NULL")

    def search(items: list[tuple[int, str]]):
        def searched(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = BenchmarkIndex(items)
            for batch in batches:
                block = np.cumsum(batch["text"].str.len()) // TEXT_BLOCK
                for _, part in batch.groupby(block, sort=False):
                    ids = part["doc_id"].tolist()
                    rows = [(ids[n], *rest) for n, *rest in index.search(part["text"].tolist())]
                    yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits", "start", "stop"])
        return searched

    parts = [texts.mapInPandas(search(items), LEAKS) for items in item_blocks(benchmark)]
    return reduce(DataFrame.union, parts) if parts else docs.sparkSession.createDataFrame([], LEAKS)


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, told apart by their text alone."""
    text_hash = F.xxhash64("text")
    leaked = find_leaks(docs.select(text_hash.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_hash")).distinct()
    return docs.join(leaked, text_hash == F.col("_hash"), "left_anti")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in any document."""
    return find_leaks(load(spark, root, "documents"), load(spark, root, "benchmark"))
