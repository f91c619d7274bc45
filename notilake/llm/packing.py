"""Pack tokenised documents into as few training sequences as possible.

A sequence has three capacities: tokens, documents, and attention cost, the sum of
the squared lengths of what it holds.  Pieces are placed from the longest down, each
into the open sequence whose remaining capacities suit it best: the one with the
smallest weighted norm of what would remain, or with the largest weighted dot
product of the piece and what remains.  Both are tried and the plan with fewer sequences is used.

Pieces of one length are interchangeable, so the plan is made from the number of pieces of each
length and places equal pieces into equal sequences in one step.  It stays as
small as the sequence length allows, whatever the size of the corpus.  Tasks then look their own pieces up in it.
"""

from __future__ import annotations

import os
import zlib
from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from notilake.llm.tables import load
from notilake.sources import storage

# One vocabulary in two forms: tiktoken encodes with the ranks four times as fast as tokenizers with the whole file.
RANKS = "byte_bpe_50k.tiktoken"
VOCABULARY = "byte_bpe_50k.json"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = {"<|endoftext|>": 50256}
SEPARATOR_ID = 2
SEQUENCE_TOKENS = 1024
WEIGHTS = (1.0, 0.1, 0.1)  # of tokens, documents and attention cost

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"
PLACES = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def ranked(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


@lru_cache(maxsize=2)
def tokenizer(folder: str) -> Tokenizer:
    found = Tokenizer.from_file(os.path.join(folder, VOCABULARY))
    found.no_truncation()
    found.no_padding()
    return found


def encode(text: str, folder: str) -> np.ndarray:
    """Token ids of a whole text; the end-of-text mark in it is one token."""
    try:
        return ranked(folder).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # a run of white space too long for its pattern matcher
        return np.array(tokenizer(folder).encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def cut(n_tokens: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document; all but the first have the full size."""
    first = (n_tokens - 1) % size + 1
    return [(0, first), *((start, size) for start in range(first, n_tokens, size))]


def cut_documents(docs: DataFrame, folder: str, size: int) -> DataFrame:
    """The pieces of each document, numbered within their task and length (``place``)."""

    def made(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        schema = pa.schema([(n, pa.int32() if n in ("piece", "task") else pa.int64()) for n in PIECES.replace(",", "").split()[::2]])
        for batch in batches:
            rows = []
            for doc_id, text in zip(*batch.columns):
                ids = np.append(encode(text.as_py(), folder), SEPARATOR_ID).astype("<u4")
                for number, (start, length) in enumerate(cut(len(ids), size)):
                    rows.append((doc_id.as_py(), number, start, length, zlib.crc32(ids[start : start + length]), task, seen[length]))
                    seen[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))).mapInArrow(made, PIECES)


def plan_sequences(counts: dict[int, int], capacity: tuple[int, int, int], by_norm: bool) -> tuple[int, list[tuple[int, ...]]]:
    """Number of sequences, and where pieces go: (length, rank, first sequence, sequences, offset).

    Of the pieces of a length, those from ``rank`` on go to ``sequences`` sequences, one
    to each and then again from the first, side by side from ``offset`` on.
    """
    scale = np.array(WEIGHTS) / np.array(capacity) ** 2
    # Sequences with the same capacities left, as ranges of their numbers.
    open_: dict[tuple[int, int, int], list[tuple[int, int]]] = defaultdict(list)
    n_sequences, moves = 0, []
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length], dtype=np.int64)
        rank, left = 0, counts[length]
        while left:
            states = np.array(list(open_), dtype=np.int64).reshape(-1, 3)
            states = states[(states >= need).all(axis=1)]
            if len(states):
                score = ((states - need) ** 2.0) @ scale if by_norm else -(states * need.astype(float)) @ scale
                state = tuple(states[np.argmin(score)].tolist())
                first, there = open_[state].pop()
                if not open_[state]:
                    del open_[state]
            else:
                state, first, there = capacity, n_sequences, left
            # The norm keeps preferring a sequence once it has taken a piece, the dot product doesn't.
            each = min(left, int((np.array(state) // need).min())) if by_norm else 1
            used = min(there, left // each)
            if (state, first) == (capacity, n_sequences):
                n_sequences, there = n_sequences + used, used
            moves.append((length, rank, first, used, capacity[0] - state[0]))
            open_[tuple((np.array(state) - each * need).tolist())].append((first, used))
            if there > used:
                open_[state].append((first + used, there - used))
            rank, left = rank + used * each, left - used * each
    return n_sequences, moves


def pack_documents(docs: DataFrame, folder: str, size: int = SEQUENCE_TOKENS, max_documents: int | None = None,
                   max_attention: int | None = None) -> DataFrame:
    """The pieces of each document with their places: (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    ``folder`` holds the vocabulary.  Every document ends with the separator, so null and
    empty texts give one token.  Only documents longer than ``size`` are cut.  By default
    ``size`` alone bounds a sequence.  ``max_attention`` can't be below ``size`` squared, the cost of a full piece.
    Repeated rows and rows without id are packed like others.  An empty table gives no rows.
    """
    capacity = (size, size if max_documents is None else max_documents, size * size if max_attention is None else max_attention)
    if capacity[1] < 1 or capacity[2] < size * size:
        raise ValueError("a sequence must have room for one full piece")
    storage.checkpoint_root(docs.sparkSession)
    pieces = cut_documents(docs, folder, size).checkpoint()
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n")).checkpoint()
    counts = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # one row per length
    _, moves = min((plan_sequences(counts, capacity, by_norm) for by_norm in (True, False)), key=lambda plan: plan[0])
    lengths, ranks, firsts, used, offsets = np.array(moves, dtype=np.int64).reshape(-1, 5).T.copy()
    order = np.lexsort((ranks, lengths))
    lengths, ranks, firsts, used, offsets = (a[order] for a in (lengths, ranks, firsts, used, offsets))
    begin = np.searchsorted(lengths, np.arange(size + 2))

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (np.asarray(batch.column(i)) for i in (3, 5))
            move = np.empty(len(length), dtype=np.int64)
            for n in np.unique(length):
                mine = length == n
                move[mine] = begin[n] + np.searchsorted(ranks[begin[n] : begin[n + 1]], rank[mine], side="right") - 1
            turn, column = np.divmod(rank - ranks[move], used[move])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(firsts[move] + column), pa.array(offsets[move] + turn * length)],
                names=PLACES.replace(",", "").split()[::2])

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"))
    return pieces.join(starts, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("place") + F.col("n_before")).alias("rank")
    ).mapInArrow(placed, PLACES)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, packed into sequences of at most 1,024 tokens, with the vocabulary in the folder ``TOKENIZER_DIR``."""
    return pack_documents(load(spark, root, "documents"), os.environ["TOKENIZER_DIR"])
