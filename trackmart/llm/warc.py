"""Web archives in the WARC format as a Spark data source, and the marking of repeated payloads.

Archives hold one gzip member for each record, so that they can be read in
parts: a task searches its byte range for the bytes that begin a gzip member,
tries to decode a WARC header there, and owns every record that starts inside
the range, reading on beyond its end for the last one.

``register(spark)`` makes the format known to a session; then
``df.write.format("warc").mode("append").save(folder)`` writes records and
``spark.read.format("warc").load(folder)`` reads them, with the columns of
``SCHEMA``.  Folders may lie on any file system that pyarrow opens by its
address.  Every finished write lists its files in the folder; those that a lost
executor left half-written are in no list and are not read.
"""

from __future__ import annotations

import datetime
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

SCHEMA = ("record_id string, record_type string, target_uri string, date timestamp, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
#: Payloads of fewer bytes are always stored, as a record that refers to another takes as much.
LEAST_REPEATED = 100
#: Bytes of archives for each task.
SPLIT_BYTES = 8_000_000
#: Bytes that are decoded at a time, and of payloads returned together.
CHUNK, BATCH_BYTES = 1 << 16, 4_000_000
_MAGIC = b"\x1f\x8b\x08"
_LISTED = "_written-"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path) if ":" in path else os.path.abspath(path))


def packed(record: dict) -> bytes:
    """One record as a gzip member of its own.  A record without payload has the HTTP header alone."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {record['payload_bytes']}\r\n\r\n").encode()
    payload = record["payload"] or b""
    date = record["date"] or datetime.datetime.now(datetime.timezone.utc)
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": f"<{record['record_id'] or uuid.uuid4().urn}>",
        "WARC-Date": date.astimezone(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
        # Control characters would break the header; they are escaped, as spaces are.
        "WARC-Target-URI": record["target_uri"] and re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m.group()), record["target_uri"]),
        "WARC-Payload-Digest": record["payload_digest"] and f"sha256:{record['payload_digest']}",
        "WARC-Refers-To": record["refers_to"] and f"<{record['refers_to']}>",
        "WARC-Profile": _REVISIT if record["record_type"] == "revisit" else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + len(payload),
    }
    header = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    z = zlib.compressobj(4, zlib.DEFLATED, 31)
    return b"".join(map(z.compress, (b"WARC/1.1\r\n", header.encode(), b"\r\n", http, payload, b"\r\n\r\n"))) + z.flush()


def _fields(header: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in lines}


def parse(data: bytes) -> Iterator[dict]:
    """The records of one decoded member, which other writers may fill with several."""
    at = 0
    while data.startswith(b"WARC/", at):
        body = data.index(b"\r\n\r\n", at) + 4
        head = _fields(data[at:body - 4])
        end = body + int(head["content-length"])
        payload, size = data[body:end], None
        if head.get("content-type", "").startswith("application/http"):
            http, _, payload = payload.partition(b"\r\n\r\n")
            size = _fields(http).get("content-length")
        revisit = head["warc-type"] == "revisit"
        bare = lambda name: head[name].strip("<>") if name in head else None
        yield {
            "record_id": bare("warc-record-id"), "record_type": head["warc-type"], "target_uri": head.get("warc-target-uri"),
            "date": datetime.datetime.fromisoformat(head["warc-date"]) if "warc-date" in head else None,
            "refers_to": bare("warc-refers-to"), "payload_digest": head.get("warc-payload-digest", "").rpartition(":")[2] or None,
            "payload_bytes": int(size) if revisit and size else None if revisit else len(payload),
            "payload": None if revisit else payload,
        }
        at = end + 4


def _begins_record(data: bytes) -> bool:
    """Whether the bytes are the start of a gzip member that holds a WARC header."""
    try:
        return zlib.decompressobj(31).decompress(data, 5) == b"WARC/"
    except zlib.error:
        return False


def _decode(file, data: bytes, start: int, at: int) -> tuple[bytes, int]:
    """The decoded member at ``at`` of ``data``, which the file has from ``start``, and its length."""
    z, out, read = zlib.decompressobj(31), [], 0
    while not z.eof:
        chunk = data[at + read:at + read + CHUNK] or file.read_at(CHUNK, start + at + read)
        if not chunk:
            raise ValueError(f"record cut short at byte {start + at}")
        out.append(z.decompress(chunk))
        read += len(chunk)
    return b"".join(out), read - len(z.unused_data)


def records(file, start: int, end: int) -> Iterator[dict]:
    """All records of an open archive whose member starts in bytes ``start`` to ``end`` (exclusive).

    Bytes inside a member may look like the start of one, but do not decode to
    a WARC header, unless an archive was itself archived without compression.
    A record that is cut short or damaged raises an error.
    """
    data, last = file.read_at(end - start + CHUNK, start), end - start + len(_MAGIC) - 1
    at = data.find(_MAGIC, 0, last)
    while at >= 0:
        length = 1
        if _begins_record(data[at:at + 4096]):
            member, length = _decode(file, data, start, at)
            yield from parse(member)
        at = data.find(_MAGIC, at + length, last)


@dataclass
class _Ranges(InputPartition):
    ranges: list[tuple[str, int, int]]


@dataclass
class _Written(WriterCommitMessage):
    name: str


class _Reader(DataSourceReader):
    def __init__(self, path: str, split: int, schema: pa.Schema):
        self.path, self.split, self.schema = path, split, schema

    def partitions(self) -> list[_Ranges]:
        system, folder = _open(self.path)
        files = {os.path.basename(f.path): f for f in system.get_file_info(fs.FileSelector(folder))}
        lists = [f.path for name, f in files.items() if name.startswith(_LISTED)]
        names = sorted(n for f in lists for n in system.open_input_stream(f).read().decode().split()) if lists else sorted(
            n for n in files if n.endswith(".warc.gz"))
        parts, size = [[]], 0
        for name in names:
            for start in range(0, files[name].size, self.split):
                end = min(start + self.split, files[name].size)
                if parts[-1] and size + end - start > self.split:
                    parts.append([])
                    size = 0
                parts[-1].append((files[name].path, start, end))
                size += end - start
        return [_Ranges(p) for p in parts]

    def read(self, partition: _Ranges) -> Iterator[pa.RecordBatch]:
        system, _ = _open(self.path)
        rows, size = [], 0
        for path, start, end in partition.ranges:
            with system.open_input_file(path) as file:
                for record in records(file, start, end):
                    rows.append(record)
                    size += len(record["payload"] or b"") + 200
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, self.schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, self.schema)


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        system, folder = _open(self.path)
        system.create_dir(folder, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"  # a task tried again writes another file
        with system.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in iterator:
                for i in range(batch.num_rows):
                    out.write(packed({c: batch.column(c)[i].as_py() for c in batch.schema.names}))
        return _Written(name)

    def commit(self, messages: list[_Written | None]) -> None:
        system, folder = _open(self.path)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/{_LISTED}{uuid.uuid4().hex}") as out:
            out.write("\n".join(m.name for m in messages if m).encode())


class Warc(DataSource):
    """``format("warc")``; option ``splitBytes`` sets the bytes of archives for each task."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        from pyspark.sql.pandas.types import to_arrow_schema
        return _Reader(self.options["path"], int(self.options.get("splitBytes", SPLIT_BYTES)), to_arrow_schema(schema))

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are added to a folder, never replaced; use mode('append')")
        return _Writer(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to a session."""
    spark.dataSource.register(Warc)


def page_records(pages: DataFrame, id_prefix: str = "urn:x-page:") -> DataFrame:
    """Records for ``pages`` (page_id, url, html), each repeated payload stored once.

    Of pages with equal payloads of at least 100 bytes, the one with the least
    page_id is a response and the others are revisits that refer to it and hold
    no payload; copies of one page_id share its kind.  A null html is an empty
    payload, and a page without page_id takes a random record id.  Other columns
    are left out.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    p = pages.select("page_id", "url", html.alias("payload"), F.octet_length(html).cast("long").alias("payload_bytes"),
                     F.sha2(html, 256).alias("payload_digest"))
    # Only the digests of repeated payloads are joined, so no page travels unless these outgrow a broadcast.
    repeated = (p.where(F.col("payload_bytes") >= LEAST_REPEATED).groupBy("payload_digest")
                .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages")).where("pages > 1").drop("pages"))
    revisit = F.coalesce(F.col("page_id") != F.col("first_id"), F.col("first_id").isNotNull())
    name = lambda c: F.concat(F.lit(id_prefix), F.col(c).cast("string"))
    return p.join(repeated, "payload_digest", "left").select(
        name("page_id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.lit(None).cast("timestamp").alias("date"), F.when(revisit, name("first_id")).alias("refers_to"),
        "payload_digest", "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"))
