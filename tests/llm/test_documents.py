"""Document operations against plain Python versions of what they compute."""

from __future__ import annotations

import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from llm_texts import WORD, bits_apart, docs, empty, groups_of, prose

from notilake.llm import lines, passages, quality, secrets, sharding, simhash


def rows(df):
    return df.collect()


def test_shards_are_even_and_gapless(docs):
    found = rows(sharding.assign_shards(docs, shards=4, points=8))
    assert len(found) == docs.count()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(4)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    by_text = {(r.doc_id, r.text or "") for r in docs.collect()}
    assert {(r.doc_id, r.size, r.text_crc32) for r in found} == {
        (i, len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in by_text}


def test_adding_a_shard_moves_few_documents(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "CAST(id AS STRING) AS text")
    before = {r.doc_id: r.shard for r in sharding.assign_shards(docs, 10).collect()}
    after = {r.doc_id: r.shard for r in sharding.assign_shards(docs, 11).collect()}
    moved = sum(before[i] != after[i] for i in before)
    assert 4000 // 11 <= moved < 4000 // 4  # dealing anew would move ten in eleven


def test_quality_measures(docs):
    judged = {(r.doc_id, r.n_words): r for r in quality.judge(docs).collect()}
    for doc in docs.collect():
        words = re.findall(WORD, doc.text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        held = [x for x in (doc.text or "").split("\n") if re.search(WORD, x)]
        r = judged[doc.doc_id, len(words)]
        assert (r.word_chars, r.n_dup_lines, r.n_repeat_words) == (sum(map(len, words)), len(held) - len(set(held)), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (r.kept and r.base_failed)


def test_soft_rules_count_on_bad_hosts_only(spark):
    clean, junk = " ".join(f"word{i}" for i in range(80)), " ".join(f"#word{i}" for i in range(80))
    made = [(i, junk if i < 90 else clean, "bad") for i in range(100)] + [(i, junk if i < 105 else clean, "good") for i in range(100, 300)]
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(made, "doc_id long, text string, source string")).collect()}
    assert kept == set(range(90, 300))


def test_repeated_lines_go_once(docs):
    got = {r.doc_id: r for r in lines.remove_repeated_lines(docs.dropDuplicates(["doc_id"]).where("doc_id IS NOT NULL")).collect()}
    seen = set()
    for i in sorted(got):
        text = docs.where(f"doc_id = {i}").first().text
        every = (text or "").split("\n")
        held = [k for k, x in enumerate(every) if re.search(WORD, x)]
        gone = set()
        for a, b, c in zip(held, held[1:], held[2:]):
            window = (every[a], every[b], every[c])
            gone |= set(range(a, c + 1)) if window in seen else set()
            seen.add(window)
        assert got[i].text == (None if text is None else "\n".join(x for k, x in enumerate(every) if k not in gone))
        assert got[i].n_removed_lines == len(gone)


def test_fingerprints_and_groups(docs):
    found = rows(simhash.near_duplicates(docs))
    assert len(found) == docs.count()
    for r in found:
        if r.doc_id is not None:
            text = docs.where(f"doc_id = {r.doc_id}").first().text or ""
            words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text))
            made = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
            hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in made]
            assert r.fingerprint % 2**64 == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {r.doc_id: r.component_id for r in found}
    assert component[2] == 1 and {component[4], component[5], component[6]} == {4} and component[12] == 12


def test_links_join_all_fingerprints_two_bits_apart(spark):
    rnd = np.random.default_rng(0)
    values = {int(v) for v in rnd.integers(-(2**63), 2**63 - 1, 60)} | {0, -1, 1, -(2**63)}
    for v in list(values)[:20]:
        for _ in range(4):  # chains of values one to three bits apart
            for bit in rnd.integers(0, 64, rnd.integers(1, 4)):
                v ^= 1 << int(bit)
            v = (v + 2**63) % 2**64 - 2**63
            values.add(v)
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = [(r.a, r.b) for r in simhash.linked_fingerprints(frame).collect()]
    assert all(bits_apart(a, b) <= 2 for a, b in found)
    near = [(a, b) for a in values for b in values if a < b and bits_apart(a, b) <= 2]
    assert near and groups_of(values, found) == groups_of(values, near)


def test_one_of_each_group_stays(docs):
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {1, 3, 4, 9, None} <= ids and not ids & {2, 5, 6}


@pytest.mark.parametrize("least", [1, 4, 9])
def test_compact_windows_are_the_cartesian_tree(least):
    hashes = np.random.default_rng(least).integers(0, 2**63, 300).astype(np.uint64)
    expected = set()
    for center, value in enumerate(hashes):
        first = last = center
        while first and hashes[first - 1] > value:
            first -= 1
        while last < 299 and hashes[last + 1] > value:
            last += 1
        if last - first + 1 >= least:
            expected.add((first, center, last))
    assert sorted(passages.compact_windows(hashes, least)) == sorted(expected)


def test_overlapping_windows_are_those_of_both_trees():
    one, two = np.random.default_rng(3).integers(0, 2**63, (2, 200)).astype(np.uint64)
    windows = [[w for w in passages.compact_windows(h, 9)] for h in (one, two)]
    found = set(zip(*(c.tolist() for c in passages.overlapping_windows(one, two, 9))))
    runs = [(i, i + 8) for i in range(192)]
    assert found == {tuple(min(range(a, b + 1), key=h.__getitem__) for h in (one, two)) for a, b in runs}
    # Every pair of centers belongs to windows that share a run.
    for c, d in found:
        assert any(min(r, s) - max(f, g) >= 8 for f, x, r in windows[0] if x == c for g, y, s in windows[1] if y == d)


def test_edited_copies_are_found(spark):
    """Made-up documents with passages in which words were changed, added or left out, as long as 0.8 of the shingles agree."""
    rnd, texts, meant = np.random.default_rng(1), [], []
    for n in range(150):
        words = distinct_words(n, int(rnd.integers(55, 200)))
        copy = list(words)
        for at in sorted(rnd.choice(np.arange(5, len(words) - 5), max(1, len(words) // 60), replace=False))[::-1]:
            copy[at : at + 1] = [[], ["new"], [copy[at], "new"]][int(rnd.integers(3))]
        a, b = ({tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in (words, copy))
        meant.append(len(a & b) >= 0.8 * len(a | b))
        texts += [distinct_words(f"a{n}", 30) + words, copy + distinct_words(f"b{n}", 30)]
    found = linked_to_first(spark, texts)
    caught = [found[2 * n + 1] == 2 * n for n in range(150) if meant[n]]
    assert len(caught) > 100 and sum(caught) >= 0.98 * len(caught)
    assert all(found[i] in (i, i - i % 2) for i in found)


def test_shared_passages(docs):
    found = {r.doc_id: r for r in passages.group_by_passages(docs).collect()}
    assert [found[i].component_id for i in (1, 2, 3, 11)] == [1] * 4
    assert found[3].passages[0].first == 120 and found[3].passages[0].stop == 200
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in (4, 5, 6, 7, 9, 10, 12))


def distinct_words(seed, count):
    return [f"w{seed}x{i}" for i in range(count)]


def linked_to_first(spark, texts):
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    return {r.doc_id: r.component_id for r in passages.group_by_passages(frame).collect()}


def test_passages_with_a_word_more_or_less(spark):
    texts, expected = [], {}
    for n in range(60):
        passage, at = distinct_words(n, 50), 5 + n % 40  # five equal words or more on both sides
        edited = passage[:at] + (["new"] if n % 2 else []) + passage[at + 1 - n % 2 :]
        first = len(texts)
        texts += [distinct_words(f"a{n}", 40) + passage + distinct_words(f"b{n}", 40),
                  distinct_words(f"c{n}", 40) + edited + distinct_words(f"d{n}", 40)]
        expected |= {first: first, first + 1: first}
    assert linked_to_first(spark, texts) == expected


def test_earlier_parts_do_not_hide_a_passage(spark):
    texts, expected = [], {}
    for n in range(20):
        passage, first = distinct_words(n, 60), len(texts)
        texts += [passage[:45] + distinct_words(f"a{n}", 40), distinct_words(f"b{n}", 40) + passage[15:],
                  distinct_words(f"c{n}", 40) + passage, passage + distinct_words(f"d{n}", 40)]
        expected |= {first: first, first + 1: first + 1, first + 2: first + 2, first + 3: first + 2}
    assert linked_to_first(spark, texts) == expected


def test_earlier_parts_do_not_hide_an_edited_passage(spark):
    """Made-up passages of 60 words, one of them changed in the last copy, behind two documents that each hold 45 of the words."""
    texts = []
    for n in range(80):
        passage, at = distinct_words(n, 60), 5 + n * 50 // 80
        edited = [*passage[:at], "new", *passage[at + 1 :]]
        texts += [passage[:45] + distinct_words(f"a{n}", 40), distinct_words(f"b{n}", 40) + passage[15:],
                  distinct_words(f"c{n}", 40) + passage, edited + distinct_words(f"d{n}", 40)]
    found = linked_to_first(spark, texts)
    assert sum(found[i + 3] == i + 2 for i in range(0, len(texts), 4)) >= 0.9 * 80
    assert all(found[i] == i for i in range(len(texts)) if i % 4 < 3)


def test_secrets(spark):
    # Credentials made up for this test.
    key, digest, token = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2, "zK3vQ9xT7mB2nR8wY5pL1cH6"
    text = f"é🙂 password: 'hunter2hunter' {key} x token=short {digest} and {token}, " \
           "123e4567-e89b-12d3-a456-426614174000 2020-01-01-2020-01-01-2020 aaaaaaaaaaaaaaaaaaaaaaaa1"
    frame = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, token + "a1" * 3000)], "doc_id long, text string")
    found = {r.doc_id: r for r in secrets.find_secrets(frame).collect()}
    assert [(text[s.start : s.stop], secrets.KINDS[s.kind]) for s in found[1].base] == [
        ("password: 'hunter2hunter", "assign"), (key, "access"), (digest, "hex")]
    assert [text[s.start : s.stop] for s in found[1].random] == [token]
    assert not found[2].base and not found[3].random
    assert found[4].random[0].start == 0 and found[4].random[0].stop < 60


def test_keys_with_slashes_are_no_paths(spark):
    # The sample key that AWS prints in its documentation, and paths made up for this test.
    key = "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"
    texts = [f"aws_secret_access_key = {key}", "see usr/lib/python3/dist-packages/numpy/core/MyModuleName2 and /blog/2019/04/some-Quick-brown-fox-jumps"]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.doc_id: [texts[r.doc_id][s.start : s.stop] for s in r.random] for r in found}
    assert len(spans[0]) == 1 and spans[0][0] in key and not spans[1]


def test_empty_tables(empty):
    for result in (sharding.assign_shards(empty), quality.judge(empty), lines.remove_repeated_lines(empty),
                   simhash.near_duplicates(empty), passages.group_by_passages(empty), secrets.find_secrets(empty)):
        assert result.count() == 0


def entropy_spans(text):
    """Random spans of a text by plain counting, without the allow-list."""
    out = []
    for m in re.finditer(secrets.RANDOM, text):
        found = m[0]
        limit = next(bits for pattern, bits in secrets.CLASSES if re.search(pattern, found))
        hits = []
        for i in range(len(found) - secrets.WINDOW + 1):
            counts = np.array(list(Counter(found[i : i + secrets.WINDOW]).values())) / secrets.WINDOW
            if -(counts * np.log2(counts)).sum() >= limit - 1e-12:
                hits.append(i)
        if hits and re.search("[0-9]", found):
            out.append((m.start() + hits[0], m.start() + hits[-1] + secrets.WINDOW))
    return out


def test_random_spans_equal_plain_counting(spark):
    """Strings made up for this test, from few and from many kinds of characters."""
    rnd = np.random.default_rng(7)
    kinds = ["0123456789abcdef", "abcXYZ0123456789", "ab1", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+"]
    texts = [" ".join("".join(rnd.choice(list(kinds[rnd.integers(4)]), rnd.integers(15, 60))) for _ in range(8)) for _ in range(120)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows.select("doc_id", secrets.matches("text", secrets.RANDOM, "random").alias("runs")).selectExpr(
        "doc_id", "filter(runs, r -> r.found rlike '[0-9]') AS runs").select("doc_id", secrets.random_spans("runs").alias("random"))
    got = {r.doc_id: [(s.start, s.stop) for s in r.random] for r in found.collect()}
    assert got == {i: entropy_spans(t) for i, t in enumerate(texts)}


def test_a_very_long_string_takes_seconds(spark):
    """An embedded file, made up for this test."""
    long = "".join(np.random.default_rng(1).choice(list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), 1_000_000))
    began = time.monotonic()
    (found,) = secrets.find_secrets(spark.createDataFrame([(1, long)], "doc_id long, text string")).collect()
    assert len(found.random) == 1 and time.monotonic() - began < 60


def test_lines_of_rows_that_share_an_id(spark):
    first, second = [f"first {i}" for i in range(6)], [f"second {i}" for i in range(6)]
    rows = [(1, "\n".join(first), "x"), (2, "\n".join(second), "x"), (2, "\n".join([*second[:2], *first[:4]]), "x"),
            (None, "\n".join(["own", *first[2:5]]), "x"), (None, "\n".join(["a", "b", "c", "d"]), "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = [(r.doc_id, r.text, r.spans) for r in lines.remove_repeated_lines(frame).collect()]
    assert (2, "\n".join(second), "x") in got and (None, "a\nb\nc\nd", "x") in got
    assert (2, "second 0\nsecond 1", "x") in got and len(got) == 5


def test_one_of_each_group_stays_where_ids_are_missing_or_repeated(spark):
    texts = ["one two three four five six", "seven eight nine ten eleven twelve", "x y z u v w a b c"]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[0]), (None, texts[2]), (5, texts[1])]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in kept} == {(1, texts[0]), (1, texts[1]), (None, texts[2])}


def test_a_repeated_phrase_adds_two_rows_for_each_anchor(spark):
    phrase, shared = prose(900, 40), prose(901, 80)
    texts = [(1, f"{shared} {prose(902, 60)}"), (2, f"{(phrase + ' ') * 50}{shared} {phrase}"), (3, (phrase + " ") * 30), (4, ""), (5, "a")]
    made = spark.createDataFrame(texts, "doc_id long, text string")
    assert passages.document_windows(made).groupBy("anchor", "doc_id").count().agg({"count": "max"}).first()[0] == 2
    found = {r.doc_id: r.component_id for r in passages.group_by_passages(made).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}  # 3 repeats what 2 repeats
