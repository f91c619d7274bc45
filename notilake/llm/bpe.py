"""Encode texts with a byte-level BPE vocabulary with word ends, and decode ids.

A text is normalised and cut into words, and each distinct word is encoded
once.  Words are encoded together: the symbols of all of them lie in one flat
array, every neighbouring pair is looked up by binary search in the sorted
merge table, and each round merges the pair of lowest rank in every word,
until no word has a pair left to merge.

The vocabulary is a JSON file of the ``tokenizers`` library (BPE model with an
end-of-word suffix, lower-casing and byte-level symbols).
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notilake.llm.tables import load

VOCABULARY = "word_bpe_49k.json"
# Characters of text encoded together, and distinct words remembered per worker.
BLOCK_CHARS = 1 << 20
MAX_WORDS = 500_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class BytePairVocabulary:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        words = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        # White space as Unicode defines it, without the separators U+001C to U+001F.
        space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
        self.words = regex.compile(words.replace(r"\s", space))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], dtype=np.int64)
        self.final = np.array([vocab[s + suffix] for s in symbols], dtype=np.int64)
        pieces = {i: s for s, i in vocab.items()} | {i: s for s, i in self.special.items()}
        self.pieces = [pieces.get(i, "") for i in range(max(pieces) + 1)]
        self.base = len(self.pieces)
        left, right = zip(*(m if isinstance(m, list) else m.split(" ") for m in model["merges"]))
        keys = np.array([vocab[a] * self.base + vocab[b] for a, b in zip(left, right)], dtype=np.int64)
        merged = np.array([vocab[a + b] for a, b in zip(left, right)], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, merged[order]
        self.known: dict[str, bytes] = {}

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, packed as little-endian 32-bit integers."""
        raw = [w.encode("utf-8", "replace") for w in words]
        lengths = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        symbols = self.inner[data]
        last = np.cumsum(lengths) - 1
        symbols[last] = self.final[data[last]]
        owner = np.repeat(np.arange(len(raw)), lengths)
        done_symbols, done_owner = [], []
        while len(symbols):
            pair = symbols[:-1] * self.base + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            found = (self.keys[at] == pair) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(found, self.ranks[at], len(self.keys)), len(self.keys))
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            active = np.repeat(best < len(self.keys), sizes)
            done_symbols.append(symbols[~active])
            done_owner.append(owner[~active])
            hits = np.flatnonzero((rank == np.repeat(best, sizes)) & active)
            if len(hits):
                # In a run of one repeated symbol every other pair merges, from the left.
                run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) != 1, np.arange(len(hits)), 0))
                hits = hits[(np.arange(len(hits)) - run) % 2 == 0]
                symbols = symbols.copy()
                symbols[hits] = self.merged[at[hits]]
                active[hits + 1] = False
            symbols, owner = symbols[active], owner[active]
        flat, owners = np.concatenate(done_symbols or [symbols]), np.concatenate(done_owner or [owner])
        packed = flat[np.argsort(owners, kind="stable")].astype("<u4").tobytes()
        stops = 4 * np.cumsum(np.bincount(owners, minlength=len(raw)))
        return [packed[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist())]

    def split(self, text: str) -> list[str]:
        """Words and special tokens of a text in order, normalised."""
        parts = self.specials.split(text) if self.specials else [text]
        out: list[str] = []
        for i, part in enumerate(parts):
            if i % 2:
                out.append(part)
            else:
                # Capital sigma lower-cases alike everywhere in a word.
                out += self.words.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, packed as little-endian 32-bit integers."""
        split = [self.split(t) for t in texts]
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        self.known.update((s, i.to_bytes(4, "little")) for s, i in self.special.items())
        if new := list(set().union(*split).difference(self.known)):
            self.known.update(zip(new, self.encode_words(new)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The pieces of packed ids, joined by spaces, as a vocabulary without a decoder gives them."""
        return " ".join(map(self.pieces.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> BytePairVocabulary:
    return BytePairVocabulary(path)


def blocks(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of a column, about ``BLOCK_CHARS`` characters at a time, with the offset of the first."""
    start, size, texts = 0, 0, []
    for value in column:
        texts.append(value.as_py() or "")
        size += len(texts[-1])
        if size >= BLOCK_CHARS:
            yield start, texts
            start, size, texts = start + len(texts), 0, []
    if texts:
        yield start, texts


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids, decoded) of each document row.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers and
    ``decoded`` the text that decoding them gives.  Null and blank texts have no
    ids.  Repeated rows each give a row.
    """

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        for batch in batches:
            for start, texts in blocks(batch.column(1)):
                ids = bpe.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(ids, pa.binary()),
                     pa.array(map(bpe.decode, ids), pa.string())],
                    names=["doc_id", "ids", "decoded"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, ids binary, decoded string")


def default_path() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return encode_documents(load(spark, root, "documents"), default_path()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
