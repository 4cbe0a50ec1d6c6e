import base64
import gzip
import hashlib

from pyarrow import fs

from greenledger.llm.archives import read_records, write_archives
from greenledger.llm.queries import archived_pages
from greenledger.llm.shared import landing_path

ROWS = [(3, "http://a/x y", "<p>é\r\n\r\n</p>", 1), (1, None, None, 1), (2, "http://b/\n", "", 1), (5, "http://c", "<p>é\r\n\r\n</p>", 1),
        (6, "http://d", "z" * 300_000, 1)]


def test_round_trip(spark):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string, offset int")
    folder = landing_path(spark, "test-archives")
    index = write_archives(pages, folder)
    found = {r["page_id"]: r for r in read_records(index, folder).collect()}
    assert len(found) == len(ROWS)
    for page_id, _, html, _ in ROWS:
        payload, row = (html or "").encode(), found[page_id]
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row["refers_to"] == {5: 3, 2: 1}.get(page_id)
        assert row["record_type"] == ("response" if row["refers_to"] is None else "revisit")
        assert row["payload"] == (payload if row["refers_to"] is None else b"")
    # One record alone, by its index entry.
    assert read_records(index.where("page_id = 6"), folder).collect()[0]["payload"] == b"z" * 300_000


def test_short_payloads_are_stored_each(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    folder = landing_path(spark, "test-archives")
    found = read_records(write_archives(pages, folder, min_bytes=3), folder).collect()
    assert sorted((r["page_id"], r["refers_to"]) for r in found) == [(1, None), (2, None), (3, None), (4, 3)]


def test_files_are_warc_and_an_empty_table_writes_none(spark):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string, offset int").coalesce(1)
    folder = landing_path(spark, "test-archives")
    name = write_archives(pages, folder).first()["file"]
    store, root = fs.FileSystem.from_uri(folder)
    text = gzip.decompress(store.open_input_file(f"{root}/{name}").read())
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: ") and text.endswith(b"\r\n\r\n") and text.count(b"WARC/1.1\r\n") == len(ROWS)
    assert write_archives(pages.limit(0), folder).count() == 0


def test_every_page_is_described_as_by_counting(spark, scratch):
    """Repeated ids and payloads, made up: the smallest id with a payload is stored, the others refer to it."""
    rows = [(i % 37, "u", [None, "", "x", "another payload", "é" * 50][i * i % 5 if i % 7 else i % 3]) for i in range(120)]
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5).write.parquet(f"{scratch}/pages.parquet")
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first = min(p for p, _, h in rows if (h or "").encode() == payload)
        sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), sha1, *(("response", None) if page_id == first else ("revisit", first))))
    found = [tuple(r)[:5] for r in archived_pages(spark, scratch).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
