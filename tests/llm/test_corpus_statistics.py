"""Packing, source divergence and whitening against plain Python versions of what they compute."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from llm_texts import docs, empty, prose
from tokenizers import Tokenizer

from notilake.llm import divergence, packing, whitening

FOLDER = os.environ["TOKENIZER_DIR"]


def check_packing(found, made, size, max_documents=None, max_attention=None):
    encoder = Tokenizer.from_file(os.path.join(FOLDER, packing.VOCABULARY))
    expected = Counter()
    for doc_id, text in made:
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        stops = list(range(len(ids), 0, -size))[::-1]
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected[doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        held.sort()
        ends = np.cumsum([n for _, n in held]).tolist()
        assert [at for at, _ in held] == [0, *ends[:-1]] and ends[-1] <= size
        assert max_documents is None or len(held) <= max_documents
        assert max_attention is None or sum(n * n for _, n in held) <= max_attention
    return len(sequences)


def test_packed_pieces_fill_sequences(docs):
    made = [(r.doc_id, r.text) for r in docs.collect()]
    found = packing.pack_documents(docs, FOLDER).collect()
    tokens = sum(r.length for r in found)
    assert check_packing(found, made, 1024) <= -(-tokens // 1024) + 1
    bounded = packing.pack_documents(docs, FOLDER, 100, max_documents=2, max_attention=10_500).collect()
    check_packing(bounded, made, 100, 2, 10_500)


def test_packing_an_empty_table(empty):
    assert packing.pack_documents(empty, FOLDER).collect() == []


def first_best_fit(lengths, size):
    """Sequences that one-by-one best fit needs."""
    left = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, r in enumerate(left) if r >= n]
        if fits:
            left[min(fits, key=left.__getitem__)] -= n
        else:
            left.append(size - n)
    return len(left)


@pytest.mark.parametrize("by_norm", [True, False])
@pytest.mark.parametrize("seed", range(5))
def test_plans_place_every_piece_once(seed, by_norm):
    rnd = random.Random(seed)
    lengths = [min(100, int(rnd.expovariate(1 / 30)) + 1) for _ in range(800)]
    capacity = (100, rnd.choice([3, 100]), rnd.choice([10_000, 12_000]))
    n_sequences, moves = packing.plan_sequences(Counter(lengths), capacity, by_norm)
    held, ranks = defaultdict(list), defaultdict(int)
    ends = {(length, rank): used for length, rank, _, used, _ in moves}
    for i, (length, rank, first, used, offset) in enumerate(moves):
        stop = min([r for (n, r) in ends if n == length and r > rank], default=Counter(lengths)[length])
        for k in range(stop - rank):
            held[first + k % used].append((offset + k // used * length, length))
        ranks[length] += stop - rank
    assert ranks == Counter(lengths) and sorted(held) == list(range(n_sequences))
    for pieces in held.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [0, *np.cumsum([n for _, n in pieces]).tolist()[:-1]]
        assert sum(n for _, n in pieces) <= 100 and len(pieces) <= capacity[1] and sum(n * n for _, n in pieces) <= capacity[2]
    if by_norm and capacity == (100, 100, 10_000):
        assert n_sequences <= first_best_fit(lengths, 100) + 2


def plain_divergence(made, min_documents):
    """Every term of every group, one by one."""
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in made:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
        counts[lang or "", source or ""].update(words)
        in_docs[lang or ""].update(set(words))
    out = set()
    for lang in in_docs:
        kept = [t for t, n in in_docs[lang].items() if n >= min_documents]
        sources = {s: c for (k, s), c in counts.items() if k == lang}
        sources |= {None: sum(sources.values(), Counter())}
        shares = {}
        for s, c in sources.items():
            total = sum(c[t] for t in kept)
            shares[s] = {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        for s in sources.keys() - {None}:
            pairs = [(o, sum(f(shares[s][t], shares[o][t]) for t in kept)) for o in sources.keys() - {None, s}]
            terms = [(t, f(shares[s][t], shares[None][t])) for t in kept if sources[s][t] and shares[s][t] > shares[None][t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return out


def test_divergence_equals_counting_one_by_one(spark):
    rnd = random.Random(3)
    words = ["a", "Be", "cé", "DÉ", "eight888", "abcdefgh", "abcdefghi", "sixteenlettersxy", "seventeenletterss", "日本語" * 20, "x" * 70]
    made = [(rnd.choice(["xx", "yy", None]), rnd.choice(["s1", "s2", "s3", None]),
             " ".join(rnd.choices(words, range(1, 12), k=rnd.randint(0, 40)))) for _ in range(150)]
    made += [("zz", "alone", "once"), ("zz", "other", None), ("one", "s1", "a b " * 5)] + [("xx", "s1", "repeated row")] * 12
    frame = spark.createDataFrame([(*row, "x") for row in made], "lang string, source string, text string, value string").repartition(4)
    found = divergence.source_divergence(frame, min_documents=5).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_divergence(made, 5)


def test_terms_of_neighbouring_texts_stay_apart(monkeypatch, spark):
    monkeypatch.setattr(divergence, "BLOCK_BYTES", 7)
    texts = ["ab", "cd ef", "", "ef", "x" * 50]
    data = np.frombuffer("".join(texts).encode(), dtype=np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    found = [(t, int(n), int(d)) for _, terms, ns, ds in divergence.count_block(data, offsets, np.zeros(5, dtype=np.uint32)) for t, n, d in zip(terms, ns, ds)]
    assert sorted(found) == [(b"ab", 1, 1), (b"cd", 1, 1), (b"ef", 2, 2), (b"x" * 50, 1, 1)]


def test_divergence_of_an_empty_table(empty):
    assert divergence.source_divergence(empty).collect() == []


def test_whitened_vectors_equal_a_local_decomposition(monkeypatch, spark):
    monkeypatch.setattr(whitening, "BLOCK_BYTES", 8 * 6 * 16)  # several blocks of 16 rows
    rnd = np.random.default_rng(0)
    made = (rnd.normal(size=(300, 6)) @ rnd.normal(size=(6, 6)) + 3).astype("float32")
    rows = [(i, v.tolist(), "a") for i, v in enumerate(made)] + [(7, made[7].tolist(), "b")]
    odd = [(900, None, "c"), (901, [1.0, None] + [0.0] * 4, "c"), (902, [float("nan")] + [0.0] * 5, "c"),
           (903, [float("inf")] + [0.0] * 5, "c"), (904, [1.0], "c"), (905, [], "c"), (906, [1e30] + [0.0] * 5, "c")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, row string").repartition(5)
    found = whitening.whiten(frame, 4).collect()
    x = np.floor(64 * np.array([r[1] for r in rows], dtype=float)).astype(np.int64) + 1_000_000
    n = len(x)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 4 * n and {r.n for r in found} == {n} and {r.identity_error < 1e-6 for r in found} == {True}
    deviation = {i: int(d) for (i, *_), d in zip(rows, ((n * x - x.sum(axis=0)) ** 2).sum(axis=1))}
    assert {(r.vec_id, r.deviation) for r in found} == set(deviation.items())
    for k in range(1, 5):
        mine = {r.vec_id: r.whitened for r in found if r.component == k}
        expected = centred @ vectors[:, -k] / np.sqrt(values[-k])
        got = np.array([mine[i] for i, *_ in rows])
        assert np.allclose(got, expected * np.sign(got[0] * expected[0]), atol=1e-8)
        assert {round(r.explained, 9) for r in found if r.component == k} == {round(float(values[-k] / values.sum()), 9)}


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 5, [None]])
def test_vectors_without_variance_give_no_rows(spark, vectors):
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    assert whitening.whiten(frame).collect() == []


def test_a_flat_dimension_gives_no_component(spark):
    frame = spark.createDataFrame([(i, [float(i), 5.0]) for i in range(20)], "vec_id long, embedding array<float>")
    assert {r.component for r in whitening.whiten(frame).collect()} == {1}


def test_long_text_is_packed_whole(spark):
    long = prose(11, 9000)
    frame = spark.createDataFrame([(1, long)], "doc_id long, text string")
    check_packing(packing.pack_documents(frame, FOLDER).collect(), [(1, long)], 1024)


def test_ids_equal_those_of_the_whole_vocabulary_file():
    """Odd characters, contractions, the end-of-text mark and a very long run of spaces."""
    encoder, rnd = packing.tokenizer(FOLDER), random.Random(5)
    parts = [*"ab1 .'\n\t\r\x0b\x1c\x85\xa0é🙂日\x00", "<|endoftext|>", "'s", "'LL", "  "]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 30))) for _ in range(3000)] + [" " * 1_000_000 + "x"]
    assert all(packing.encode(t, FOLDER).tolist() == encoder.encode(t, add_special_tokens=False).ids for t in texts)
