"""Tokens, archives, benchmark leaks and chats: round trips and brute force."""

from __future__ import annotations

import gzip
import os
import random
import re
from itertools import product

import numpy as np
import pytest
from llm_texts import docs, empty, prose
from tokenizers import Tokenizer

from notilake.llm import bpe, chat, decontamination, warc


def test_tokens_equal_the_library(docs):
    path = bpe.default_path()
    library = Tokenizer.from_file(path)
    found = bpe.encode_documents(docs, path).collect()
    assert len(found) == docs.count()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in found:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("text", [
    "aaaaaaaa don't I'LL we've", "x<|endoftext|>y <|startoftext|>", "ΟΔΟΣ Σ İ ǅ ﬁ é\x85\x1c\x1fb   z",
    "日本語 １２３ ²½ 👍🏽", "ab" * 500, "\x00\x01!!!???...",
])
def test_odd_texts_equal_the_library(text):
    library = Tokenizer.from_file(bpe.default_path())
    (ids,) = bpe.vocabulary(bpe.default_path()).encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b\r\n", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (-5, "u", "x" * 300_000),
             (None, "u", "<p>é</p>"), (2, None, "<p>é</p>")]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, "2020-01-01T00:00:00Z")
    found = warc.read_archives(spark, folder).collect()
    assert sorted((r.page_id or 0, r.record_type, r.payload_bytes, r.refers_to or 0) for r in found) == [
        (-5, "response", 300_000, 0), (0, "revisit", 9, 1), (1, "response", 9, 0), (2, "revisit", 9, 1), (2, "revisit", 9, 1),
        (3, "response", 0, 0), (4, "revisit", 0, 3)]
    assert all(r.verified for r in found if r.record_type == "response")
    files = [os.path.join(folder, f) for f in os.listdir(folder) if f.startswith("part")]
    assert sum(gzip.open(f).read().count(b"WARC/1.1\r\n") for f in files) == len(pages)


def test_archives_are_bounded_by_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ROW_BYTES", 2_000)
    monkeypatch.setattr(warc, "ROWS_PER_ARCHIVE", 3)
    rnd = random.Random(5)
    pages = [(i, "u", rnd.randbytes(rnd.choice([50, 400, 3_000])).hex()) for i in range(60)]
    folder = tmp_path / "archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(folder), "2020-01-01T00:00:00Z")
    sizes = [f.stat().st_size for f in folder.glob("part*")]
    assert len(sizes) > 5 and max(sizes) < 3 * 4_000
    assert {(r.page_id, r.payload.decode()) for r in warc.read_archives(spark, str(folder)).collect()} == {(i, h) for i, _, h in pages}


def test_archives_of_other_crawlers(spark, tmp_path):
    # An archive made up for this test, with the headers that common crawlers write.
    def record(kind, number, block, *more):
        lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:7a1b2c3d-0000-4000-8000-{number:012}>",
                 "WARC-Date: 2020-05-01T10:00:00Z", *more, f"Content-Length: {len(block)}"]
        return gzip.compress(b"WARC/1.0\r\n" + "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    page = b"<p>one</p>\r\n\r\n<p>two</p>"
    message, http = b"HTTP/1.1 200 OK\r\nServer: a\r\n\r\n" + page, "Content-Type: application/http; msgtype=response"
    records = [
        record("warcinfo", 1, b"software: made-up/1.0\r\n", "Content-Type: application/warc-fields"),
        record("request", 2, b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", "Content-Type: application/http; msgtype=request", "WARC-Target-URI: http://a/"),
        record("response", 3, message, http, "WARC-Target-URI: http://a/", "WARC-Payload-Digest: sha1:" + warc.sha1(page)),
        record("response", 4, message, http, "WARC-Target-URI: http://a/", " long", "WARC-Payload-Digest: md5:" + "0" * 32),
        record("response", 5, message.replace(b"\r\n", b"\n"), http),
        record("metadata", 6, b"fetchTimeMs: 12\r\n", "Content-Type: application/warc-fields"),
        record("revisit", 7, b"", "WARC-Refers-To: <urn:uuid:7a1b2c3d-0000-4000-8000-000000000003>", "WARC-Payload-Digest: sha1:" + warc.sha1(page)),
        record("resource", 8, b"a,b", "Content-Type: text/csv", "WARC-Record-ID: <http://other/8>"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(records))
    found = warc.read_archives(spark, str(tmp_path)).collect()
    assert [(r.record_type, r.url, r.payload and bytes(r.payload), r.verified) for r in found] == [
        ("warcinfo", None, b"software: made-up/1.0\r\n", None), ("request", "http://a/", b"", None),
        ("response", "http://a/", page, True), ("response", "http://a/ long", page, False),
        ("response", None, page.replace(b"\r\n", b"\n"), None), ("metadata", None, b"fetchTimeMs: 12\r\n", None),
        ("revisit", None, None, None), ("resource", None, b"a,b", None)]
    assert all(r.page_id is None and r.refers_to is None for r in found)
    assert found[6].refers_to_record == found[2].record_id and found[6].payload_digest == found[2].payload_digest
    assert found[6].payload_bytes is None and found[7].record_id == "<http://other/8>"


def test_damaged_archives_are_refused():
    record = warc.page_record(1, "u", "text", "2020-01-01T00:00:00Z", None)
    with pytest.raises(ValueError):
        list(warc.members(warc.gzip_member(record)[:-9]))
    with pytest.raises(ValueError):
        warc.read_record(record.replace(b"text", b"tex"))
    assert not warc.read_record(record.replace(b"text\r", b"tExt\r"))["verified"]


def test_benchmark_leaks(spark, docs, empty):
    rnd, items = random.Random(3), {i: prose(100 + i, 30) for i in range(12)}
    made = []
    for i, item in items.items():
        edited = list(item.upper().replace("\n", "  "))
        for _ in range(len(item) // 25 if i % 2 else 0):
            edited[rnd.randrange(len(edited))] = rnd.choice(["", "q"])
        made.append((i, prose(200 + i, 300) + " " + "".join(edited) + " " + prose(300 + i, 50)))
    benchmark = spark.createDataFrame([*items.items(), (50, None), (51, ""), (52, "short")], "item_id long, text string")
    leaked = spark.createDataFrame(made, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(leaked, benchmark).collect()} == {(i, i) for i in items}
    clean = decontamination.drop_leaked(docs, benchmark)
    assert clean.count() == docs.count() and clean.columns == docs.columns
    assert decontamination.find_leaks(empty, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_do_not_depend_on_the_texts_beside():
    items = {i: prose(400 + i, 30) for i in range(20)}
    index = decontamination.BenchmarkIndex(list(items.items()))
    cut = [item.split(None, 1)[1] + " " + prose(500 + i, 20) for i, item in items.items()]
    alone = [{i for _, i, *_ in index.search([text])} for text in cut]
    assert alone == [{i} for i in items]
    assert {(n, i) for n, i, *_ in index.search(cut)} == {(i, i) for i in items}


def test_edits_equal_full_alignment():
    rnd = np.random.default_rng(1)
    for _ in range(60):
        item, most = rnd.integers(0, 4, 20), 5
        region = np.concatenate([rnd.integers(0, 4, rnd.integers(0, 5)), np.delete(item, rnd.integers(0, 20, 2)), rnd.integers(0, 4, 4)])
        row = [0] * (len(region) + 1)
        for i, a in enumerate(item):
            after = [i + 1]
            for j, b in enumerate(region):
                after.append(min(row[j] + (a != b), row[j + 1] + 1, after[j] + 1))
            row = after
        assert min(decontamination.edits(item, region, most)[0], most + 1) == min(min(row), most + 1)


def least_cost(roles):
    """Cost of the best repair over every choice of roles."""
    best = float("inf")
    for path in product((chat.SYSTEM, chat.USER, chat.ASSISTANT), repeat=len(roles)):
        best = min(best, cost(path, roles))
    return best


def cost(path, roles):
    total, before = 0, chat.START
    for state, role in zip(path, roles):
        own = chat.state_of(role)
        total += chat.MOVES.get((before, state), (float("inf"),))[0]
        total += chat.UNKNOWN if own is None else chat.RELABEL * (own != state)
        before = state
    return total + chat.ENDS[before][0]


def test_chats_are_repaired_at_least_cost(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK_TURNS", 3)
    rnd = random.Random(1)
    # Conversations made up for this test.
    talks = {i: [rnd.choice(["system", "user", "GPT", "assistant", None]) for _ in range(rnd.randint(1, 7))] for i in range(60)}
    turns = [(i, k, role, f"t{k}" if k != 2 else None) for i, roles in talks.items() for k, role in enumerate(roles)]
    found = {}
    for r in chat.repair_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect():
        found.setdefault(r.conv_id, []).append(r)
    for i, roles in talks.items():
        out = sorted(found[i], key=lambda r: r.turn)
        assert cost([chat.ROLES.index(r.role) + 1 for r in out], roles) == least_cost(roles)
        whole = "".join(r.rendered for r in out)
        said = re.findall(r"<\|im_start\|>(\w+)\n.*?<\|im_end\|>\n", whole, re.S)
        assert re.fullmatch("s?(ua)+", "".join(s[0] for s in said))
        assert re.findall(r"t\d", whole) == [f"t{k}" for k in range(len(roles)) if k != 2]


def test_blocks_are_bounded_whatever_the_turn_numbers(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK_TURNS", 10)
    # Turns made up for this test: many without a conversation, and one conversation with null and equal numbers.
    turns = [(None, i % 8, "user", f"t{i}") for i in range(300)] + [(1, None if i % 2 else 3, "user", "same") for i in range(200)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    placed = chat.in_blocks(frame)
    assert placed.groupBy("conv_id", "block").count().agg({"count": "max"}).first()[0] <= 10
    lost = [(r.conv_id, r.turn, r.text) for r in placed.where("conv_id IS NULL").orderBy("place").collect()]
    assert lost == sorted(((c, k, t) for c, k, _, t in turns if c is None), key=lambda r: r[1:])
    found = chat.repair_conversations(frame).collect()
    assert len(found) == len(turns)
    assert sum(r.rendered.startswith("<|im_start|>") for r in found) == 2  # all others are merged


def test_short_items_are_found_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "So: is 2+2=4, or not?"), (2, "this2 2 41"), (3, "é Is,2 2 4"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "2 + 2 = 4"), (8, "Is 2 2"), (9, "?!"), (10, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits, r.start, r.stop) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(1, 7, 0, 7, 12), (1, 8, 0, 4, 10), (3, 7, 0, 5, 10), (3, 8, 0, 2, 8)}
    assert [r.doc_id for r in decontamination.drop_leaked(docs, items).orderBy("doc_id").collect()] == [2, 4]
