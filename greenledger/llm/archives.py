"""Web archives (WARC 1.1): write pages as records, index them, read selected records back.

Every task writes one archive file of separately gzipped records and returns
the index: file, offset, length, URL and payload digest per record. Readers go
by that index alone: they select records, sort them by place and fetch runs of
neighbouring byte ranges in one read each.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenledger.llm.shared import land

INDEX = "file string, offset long, length long, url string, digest string, page_id long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
DATE = "1970-01-01T00:00:00Z"


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One gzipped record. A revisit has the headers of its page but no payload."""
    revisit = refers_to is not None
    body = HTTP if revisit else HTTP + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda c: f'%{ord(c[0]):02X}', url)}", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        *([f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"] if revisit else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", "",
    ]
    return gzip.compress("\r\n".join(head).encode() + body + b"\r\n\r\n", compresslevel=1, mtime=0)


def parse(packed: bytes) -> tuple:
    """A record's fields, in the order of RECORD. A payload that differs from its digest is an error."""
    head, _, rest = gzip.decompress(packed).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    expected = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and digest(body) != expected:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload doesn't have the digest {expected}")
    page = lambda name: int(fields[name][len("<urn:page:"):-1]) if name in fields else None
    return (page("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], page("WARC-Refers-To"),
            expected, body)


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path for a folder; it knows s3a addresses as s3."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))


def payload_sha1() -> Column:
    return F.unhex(F.sha1(F.coalesce(F.col("html"), F.lit("")).cast("binary")))


def repeated_payloads(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages whose payload another page with a smaller id has too: ``(page_id, sha1, refers_to)``."""
    digests = land(
        pages.select("page_id", F.octet_length(F.coalesce(F.col("html"), F.lit(""))).alias("n"), payload_sha1().alias("sha1")), "payloads"
    ).where(F.col("n") >= min_bytes)
    first = digests.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
    return digests.join(first.where("copies > 1"), "sha1").where("page_id > refers_to").select("page_id", "sha1", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write ``(page_id, url, html)`` as archives under ``folder`` and return their index.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the smallest id is stored and the others become revisit records. A null html
    is an empty payload, and a null url is written as ``about:blank``. Pages
    without an id are left out; repeated rows give a record each, and so do
    different pages under one id, each judged by its own payload. A task
    that runs twice writes two files; the index names only the one that counts.
    """
    pages = pages.where("page_id is not null")
    revisits = land(repeated_payloads(pages, min_bytes), "revisits")

    def write(batches):
        store, root = open_store(folder)
        name, at, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                rows = []
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    if out is None:
                        store.create_dir(root, recursive=True)
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    url, html = url or "about:blank", html or b""
                    packed = record(page_id, url, html, refers_to)
                    out.write(packed)
                    rows.append((name, at, len(packed), url, digest(html), page_id))
                    at += len(packed)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=INDEX_NAMES)
        finally:
            if out is not None:
                out.close()

    rows = pages.select("page_id", "url", F.col("html").cast("binary").alias("html"), payload_sha1().alias("sha1")).join(
        revisits, ["page_id", "sha1"], "left"
    )
    return land(rows.select("page_id", "url", "html", "refers_to").mapInArrow(write, INDEX), "archive-index")


INDEX_NAMES = [column.split()[0] for column in INDEX.split(", ")]


def read_records(index: DataFrame, folder: str, gap: int = 1 << 16, most: int = 1 << 23) -> DataFrame:
    """The records that the rows of ``index`` name, read by byte range from the archives in ``folder``.

    Ranges that lie at most ``gap`` bytes apart are fetched together, up to
    ``most`` bytes in one read. Payloads of revisit records are empty.
    """

    def read(batches):
        store, root = open_store(folder)
        for batch in batches:
            rows, at = list(zip(*(c.to_pylist() for c in batch.columns))), 0
            while at < len(rows):
                name, start, length = rows[at]
                end, stop = start + length, at + 1
                while stop < len(rows) and rows[stop][0] == name and rows[stop][1] - end <= gap and (
                        rows[stop][1] + rows[stop][2] - start <= most):
                    end, stop = rows[stop][1] + rows[stop][2], stop + 1
                with store.open_input_file(f"{root}/{name}") as f:
                    piece = f.read_at(end - start, start)
                found = [parse(piece[o - start : o - start + n]) for _, o, n in rows[at:stop]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), RECORD_TYPES)], names=RECORD_NAMES
                )
                at = stop

    # The index is tiny beside the records, so the number of readers follows the records' bytes.
    size = index.agg(F.sum("length")).first()[0] or 0
    near = F.floor(F.col("offset") / (4 * most))
    ordered = index.repartition(1 + size // (8 * most), "file", near).sortWithinPartitions("file", "offset")
    return ordered.select("file", "offset", "length").mapInArrow(read, RECORD)


RECORD_NAMES = [column.split()[0] for column in RECORD.split(", ")]
RECORD_TYPES = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]] for c in RECORD.split(", ")]
