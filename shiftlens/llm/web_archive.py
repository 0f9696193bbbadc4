"""WARC files of captured pages, with a two-level index of their captures.

Pages with the same payload are stored once; the others become revisit records. Each
record is compressed by itself, so a single one can be read from the middle of a file.
Captures are sorted by their URL with the host reversed, so a site's pages lie
together, and cut into compressed blocks. Each index shard ends with a sparse
directory of its blocks' first keys: a look-up searches the directory, reads one
block, and then one record.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.shards import RangeReader, cut_at_line_feeds, in_batches, read_files, shard_index, shard_rows, write_bytes

BLOCK_CAPTURES = 256
#: Window bits of zlib that stand for gzip, and bytes of a file unpacked at once.
GZIP, PIECE = 31, 1 << 16
END = b"\r\n\r\n"


def url_key(url: str | None) -> str:
    """The URL with its host reversed: ``http://a.example.com/x`` is ``com,example,a)/x``."""
    try:
        parts = urlsplit(url or "")
        host = (parts.hostname or "") + (f":{parts.port}" if parts.port else "")
    except ValueError:
        return url or ""
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + ")" + path


def with_responses(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: of rows with equal ``html``, the largest ``page_id`` is NULL there, the others name it.

    Payloads under ``min_bytes`` bytes refer to nothing. Only ids and digests are
    compared, so a payload that very many pages share stays spread out.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.select("page_id", F.sha1("html").alias("sha1"), F.octet_length("html").alias("size")).where(F.col("size") >= min_bytes)
    first = digests.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(first, "sha1").where("page_id < refers_to").select("page_id", "sha1", "refers_to").distinct()
    return pages.withColumn("sha1", F.sha1("html")).join(revisits, ["page_id", "sha1"], "left")


def _record(page_id: int | None, url: str | None, payload: bytes, sha1: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's length, and leaves out the payload."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")))
    fields.append(("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode()))
    if refers_to is not None:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + END


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", min_bytes: int = 0) -> None:
    """Write a record per row of ``page_id``, ``url`` and ``html`` into WARC files of gzip members, one file per partition.

    A NULL ``html`` is an empty payload, a NULL ``url`` leaves the field out, and
    other columns are ignored. Rows that repeat a page are written again.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for page_id, url, html, sha1, refers_to in zip(*(batch.column(n) for n in ("page_id", "url", "html", "sha1", "refers_to"))):
                    yield zlib.compress(_record(page_id.as_py(), url.as_py(), html.as_py().encode(), sha1.as_py(), refers_to.as_py(), date), wbits=GZIP)

        yield from in_batches(cut_at_line_feeds(rows()))

    write_bytes(with_responses(pages, min_bytes).mapInArrow(records, "value binary"), folder)


def parse_record(data: memoryview, at: int = 0) -> dict:
    """The WARC record in the gzip member that begins at ``at``: its fields, payload and compressed length."""
    unpacker, parts, end = zlib.decompressobj(wbits=GZIP), [], at
    while not unpacker.eof:
        if end >= len(data):
            raise ValueError("damaged WARC record")
        parts.append(unpacker.decompress(data[end : end + PIECE]))
        end = min(end + PIECE, len(data))
    record = b"".join(parts)
    split = record.find(END)
    fields = dict(re.findall(r"([\w-]+): ([^\r]*)", record[:split].decode()))
    block = memoryview(record)[split + len(END) :][: int(fields["Content-Length"])]
    http = bytes(block[:512]).find(END)
    stored = re.search(rb"Content-Length: (\d+)", bytes(block[:http]))
    page = lambda name: int(m[1]) if (m := re.match(r"<urn:page:(\d+|-\d+)>", fields.get(name, ""))) else None
    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(stored[1]),
        "payload": block[http + len(END) :],
        "length": end - len(unpacker.unused_data) - at,
    }


RECORDS = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url_key", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64())])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record of the WARC files in ``folder``; stored payloads are checked against their digests."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                data, at, rows = memoryview(content.as_buffer()), 0, []
                while at < len(data) - 1:  # a line feed ends the file
                    record = parse_record(data, at)
                    if record["record_type"] == "response":
                        digest = base64.b32encode(hashlib.sha1(record["payload"]).digest()).decode()
                        if (digest, len(record["payload"])) != (record["payload_digest"], record["payload_bytes"]):
                            raise ValueError(f"damaged payload at {at} of {path}")
                    rows.append({n: record.get(n) for n in RECORDS.names} | {"file": path.as_py().rpartition("/")[2], "offset": at, "url_key": url_key(record["url"])})
                    at += record["length"]
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    ddl = "file string, offset long, length long, url_key string, page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long"
    return read_files(spark, folder).mapInArrow(records, ddl)


def write_index(records: DataFrame, folder: str) -> None:
    """Sort captures by URL key into compressed blocks. ``records`` is read twice, so pass a written table."""
    names = ["url_key", "file", "offset", "length"]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entries():
            held: list[dict] = []
            for batch in batches:
                for capture in batch.to_pylist():
                    held.append(capture)
                    if len(held) == BLOCK_CAPTURES:
                        yield block(held)
                        held = []
            if held:
                yield block(held)

        def block(held: list[dict]) -> tuple[bytes, dict]:
            lines = "".join(json.dumps([capture[n] for n in names]) + "\n" for capture in held)
            return zlib.compress(lines.encode()), {"first_key": held[0]["url_key"]}

        yield from in_batches(shard_rows(entries(), pa.schema([("first_key", pa.string())])))

    ordered = records.select(names).repartitionByRange("url_key", "file", "offset").sortWithinPartitions("url_key", "file", "offset")
    write_bytes(ordered.mapInArrow(blocks, "value binary"), folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """All indexed captures: ``url_key``, ``file``, ``offset`` and ``length``."""
    schema = pa.schema([RECORDS.field(n) for n in ("url_key", "file", "offset", "length")])

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                data = memoryview(content.as_buffer())
                for entry in shard_index(data).to_pylist():
                    lines = zlib.decompress(data[entry["offset"] : entry["offset"] + entry["length"]]).splitlines()
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*map(json.loads, lines)), schema)], schema=schema)

    return read_files(spark, folder).mapInArrow(captures, "url_key string, file string, offset long, length long")


def look_up(spark: SparkSession, archives: str, index: str, url: str) -> list[dict]:
    """The records captured from ``url``, by binary search and range reads."""
    files, key, found = RangeReader(spark), url_key(quote(url, safe="!#$%&'()*+,/:;=?@[]~")), []
    for path, size in files.files(index):
        directory = files.index(path, size)
        first = directory["first_key"].to_pylist()
        for i in range(max(0, bisect_left(first, key) - 1), len(first)):
            if first[i] > key:
                break
            block = files.read(path, directory["offset"][i].as_py(), directory["length"][i].as_py())
            found += [c for c in map(json.loads, zlib.decompress(block).splitlines()) if c[0] == key]
    where = archives.rstrip("/")
    return [parse_record(memoryview(files.read(f"{where}/{file}", offset, length))) for _, file, offset, length in found]
