"""Web archives: round trips, reading in parts and repeated payloads."""

import gzip
import hashlib
import os

import pyarrow as pa
import pytest

from trackmart.llm import queries, warc

SCHEMA = "page_id long, url string, html string, payload string, first_id int"  # two names that clash with inner ones


def html(word, n=40):
    return f"<p>{word}</p> " * n


PAGES = [
    (5, "http://a.example/x y\r\nz", html("one")), (3, "http://b.example/é", html("one")), (9, None, html("one")),
    (1, "", "short"), (2, "u", "short"), (4, "u", None), (6, "u", ""), (7, "u", "é" * 50), (8, "u", "é" * 50),
    (10, "u", "é" * 49), (11, "u", "é" * 49), (12, "u", html("long", 300_000)), (None, "u", html("two")), (13, "u", html("two")),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, "x", 1) for p in PAGES], SCHEMA).repartition(3)


def archived(spark, pages, folder, **options):
    warc.register(spark)
    warc.page_records(pages).write.format("warc").mode("append").save(folder)
    return spark.read.format("warc").options(**options).load(folder)


def test_pages_come_back_with_repeats_marked(spark, pages, scratch):
    found = {r.record_id: r for r in archived(spark, pages, f"{scratch}/a").collect()}
    assert len(found) == len(PAGES)
    first = {3: [5, 9], 7: [8]}
    refers = {i: k for k, v in first.items() for i in v}
    for page_id, url, text in PAGES[:12] + PAGES[13:]:
        r, payload = found[f"urn:x-page:{page_id}"], (text or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert r.record_type == ("revisit" if page_id in refers else "response")
        assert r.refers_to == (f"urn:x-page:{refers[page_id]}" if page_id in refers else None)
        assert (r.payload is None) == (page_id in refers) and r.payload in (None, payload)
        assert r.target_uri == (url.replace(" ", "%20").replace("\r\n", "%0D%0A") if url else url)


def test_every_split_gives_each_record_once(spark, pages, scratch):
    whole = {r.record_id for r in archived(spark, pages, f"{scratch}/a").collect()}
    for split in (50, 777):
        parts = spark.read.format("warc").option("splitBytes", split).load(f"{scratch}/a")
        assert sorted(r.record_id for r in parts.select("record_id").collect()) == sorted(whole)


def test_unlisted_files_are_not_read_and_files_of_others_are(spark, scratch):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    os.mkdir(f"{scratch}/other")
    with open(f"{scratch}/other/a.warc.gz", "wb") as f:
        f.write(gzip.compress(record * 2) + gzip.compress(b"no record") + gzip.compress(record))
    warc.register(spark)
    assert [r.payload for r in spark.read.format("warc").load(f"{scratch}/other").collect()] == [b"abc"] * 3
    one = spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string")
    assert archived(spark, one, f"{scratch}/other").count() == 1


def test_a_damaged_record_is_an_error():
    record = dict(record_id="x", record_type="response", target_uri=None, date=None, refers_to=None, payload_digest=None,
                  payload_bytes=5000, payload=os.urandom(5000))
    data = warc.packed(record)
    assert next(warc.records(pa.BufferReader(data), 0, len(data)))["payload"] == record["payload"]
    with pytest.raises(ValueError, match="cut short"):
        list(warc.records(pa.BufferReader(data[:-9]), 0, len(data)))
    assert list(warc.records(pa.BufferReader(data), 1, len(data))) == []


def test_no_pages(spark, pages, scratch):
    assert archived(spark, pages.limit(0), f"{scratch}/none").count() == 0


def test_query_covers_the_table(spark, data_root):
    found = queries.archive_pages(spark, f"{data_root}/odd").toPandas()
    table = spark.read.parquet(f"{data_root}/odd/pages.parquet").toPandas()
    assert sorted(found.page_id) == sorted(table.page_id)
    digests = {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in zip(table.page_id, table.html)}
    assert dict(zip(found.page_id, found.payload_digest)) == digests
