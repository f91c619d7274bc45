"""Write web pages as WARC archives and read archives back.

Each record is a gzip member of its own, so a reader can start at any member.
A page whose payload equals that of a page with a smaller id is written as a
revisit record, which repeats the HTTP header but not the payload.

The reader goes through an archive from start to end: it inflates one member
at a time in small steps, cuts the block at the stated content length and
checks the payload against its digest.  It takes archives of other crawlers as
well, with all their record types.  A task holds one archive at a time: those written
here have about 128 MB at most, and Spark reads files of up to 2 GB in this way.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notilake.llm.tables import load
from notilake.sources import storage

# Payloads shorter than this are never written as revisits.
MIN_REVISIT_BYTES = 0
# Members are written together up to this size, and so many such rows make an archive.
ROW_BYTES = 1 << 20
ROWS_PER_ARCHIVE = 128
STEP = 1 << 14
GZIP = 16 + zlib.MAX_WBITS
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = """page_id long, url string, record_type string, payload binary, payload_bytes long,
                   payload_digest string, refers_to long, verified boolean, record_id string, refers_to_record string"""


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return packer.compress(data) + packer.flush()


def record_id(page_id: int | None) -> str:
    """A record's URN, which holds the page's id; a page without id gets a random one."""
    return f"<{(uuid.uuid4() if page_id is None else uuid.UUID(int=page_id % 2**64)).urn}>"


def page_of(urn: str | None) -> int | None:
    """The page id in a record's URN, null for records that weren't written here."""
    try:
        number = uuid.UUID((urn or "").strip("<>")).int
    except ValueError:
        return None
    return None if number >= 2**64 else number - 2**64 * (number >= 2**63)


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def agrees(payload: bytes, stated: str | None) -> bool | None:
    """Whether a payload has the digest stated as ``algorithm:value``; null if none is stated or its algorithm is unknown."""
    name, _, value = (stated or "").partition(":")
    if name.lower() not in ("md5", "sha1", "sha256"):
        return None
    found = hashlib.new(name.lower(), payload).digest()
    return value.upper().rstrip("=") in (base64.b32encode(found).decode().rstrip("="), found.hex().upper())


def page_record(page_id: int | None, url: str | None, html: str | None, date: str, refers_to: int | None) -> bytes:
    """One page as an uncompressed WARC record."""
    payload = (html or "").encode("utf-8", "replace")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url) if url else None,
        "WARC-Payload-Digest": "sha1:" + sha1(payload),
        "WARC-Refers-To": None if refers_to is None else record_id(refers_to),
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def members(archive: bytes) -> Iterator[bytes]:
    """The inflated gzip members of an archive, one after the other; empty members are passed over."""
    view, at = memoryview(archive), 0
    while at < len(view):
        inflater, parts = zlib.decompressobj(GZIP), []
        while not inflater.eof:
            if at >= len(view):
                raise ValueError("the archive ends inside a record")
            step = view[at : at + STEP]
            parts.append(inflater.decompress(step))
            at += len(step) - len(inflater.unused_data)
        if data := b"".join(parts):
            yield data


def headers(data: bytes) -> dict[str, str]:
    """Header lines after the first, by lower-case name; a line that begins with a blank goes on with the one before."""
    lines = re.split(r"\r?\n", re.sub(r"\r?\n[ \t]+", " ", data.decode("utf-8", "replace")))[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def read_record(data: bytes) -> dict:
    """A record's fields, its payload cut by content length and checked against its digest.

    The payload of an HTTP message is what follows its header, as stored; that
    of any other record is its whole block.  A revisit has no payload, and its size
    and digest are those that it states.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/"):
        raise ValueError("a member doesn't start with a WARC version")
    named = headers(head)
    length = int(named["content-length"])
    block, end = rest[:length], rest[length:]
    if len(block) != length or end != b"\r\n\r\n":
        raise ValueError("a record's block doesn't have the stated length")
    http, payload = b"", block
    if named.get("content-type", "").lower().startswith("application/http"):
        http, payload = [*re.split(rb"\r?\n\r?\n", block, maxsplit=1), b""][:2]
    stated, refers_to = named.get("warc-payload-digest"), named.get("warc-refers-to")
    found = {
        "page_id": page_of(named.get("warc-record-id")),
        "url": named.get("warc-target-uri"),
        "record_type": named["warc-type"],
        "record_id": named.get("warc-record-id"),
        "refers_to": page_of(refers_to),
        "refers_to_record": refers_to,
    }
    if named["warc-type"] == "revisit":
        size = headers(http).get("content-length", "")
        return found | {"payload": None, "payload_bytes": int(size) if re.fullmatch("[0-9]{1,18}", size) else None,
                        "payload_digest": stated and stated.rpartition(":")[2], "verified": None}
    return found | {"payload": payload, "payload_bytes": len(payload), "payload_digest": sha1(payload), "verified": agrees(payload, stated)}


def write_archives(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) as archives in ``folder``.

    Of pages with one payload, that with the smallest id is the response and
    the others revisit it, those without id included.  Rows that repeat the smallest id
    are all responses, and so are rows without id where no row with one has their
    payload.  A null html is an empty payload, an empty table gives an empty folder.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    known = rows.where(F.octet_length("html") >= min_revisit_bytes).select("page_id", "digest")
    first = known.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    revisits = known.join(first, "digest").where("page_id > refers_to OR page_id IS NULL AND refers_to IS NOT NULL").select(
        F.col("page_id").alias("later_id"), F.col("digest").alias("same_digest"), "refers_to").distinct()

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(parts: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([b"".join(parts)], pa.binary())], names=["members"])

        waiting: list[bytes] = []
        size = 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns):
                member = gzip_member(page_record(page_id.as_py(), url.as_py(), html.as_py(), date, refers_to.as_py()))
                if waiting and size + len(member) > ROW_BYTES:
                    yield row(waiting)
                    waiting, size = [], 0
                waiting.append(member)
                size += len(member)
        if waiting:
            yield row(waiting)

    out = rows.join(revisits, F.expr("page_id <=> later_id AND digest = same_digest"), "left").select("page_id", "url", "html", "refers_to")
    # The text writer copies bytes as they are.  What it puts after each row is an empty gzip member, which readers skip.
    out.mapInArrow(packed, "members binary").select(F.col("members").cast("string")).write.option(
        "lineSep", gzip_member(b"").decode("latin-1")
    ).option("encoding", "ISO-8859-1").option("maxRecordsPerFile", ROWS_PER_ARCHIVE).text(folder)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in ``folder``; without ``payloads`` that column is null."""

    def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("refers_to", pa.int64()), ("verified", pa.bool_()), ("record_id", pa.string()),
                            ("refers_to_record", pa.string())])
        for batch in batches:
            for archive in batch.column(0):
                found: list[dict] = []
                for data in members(archive.as_buffer()):
                    found.append(read_record(data) | ({} if payloads else {"payload": None}))
                    if len(found) == 100:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found = []
                yield pa.RecordBatch.from_pylist(found, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(unpacked, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and report each record as read back."""
    folder = storage.scratch_dir(spark, "archives")
    write_archives(load(spark, root, "pages"), folder, "2020-12-31T00:00:00Z")
    return read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "verified"
    )
