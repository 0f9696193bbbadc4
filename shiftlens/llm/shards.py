"""Binary shard files written by Spark: byte entries, then an index at the end.

A shard is a series of entries, an Arrow table that says where each lies, and a
trailer. Every part is followed by one line feed, as Spark's text writer, which
carries the raw bytes to any storage that Spark can write, ends each row so.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"SHRD0001"
TRAILER = "<8sq"
TRAILER_BYTES = struct.calcsize(TRAILER)


def shard_rows(entries: Iterable[tuple[bytes, dict]], schema: pa.Schema) -> Iterator[bytes]:
    """The rows of one shard from entries and their index fields.

    ``offset`` and ``length`` are added to the index of ``schema``.
    """
    index: dict[str, list] = {name: [] for name in [*schema.names, "offset", "length"]}
    at = 0
    for data, fields in entries:
        for name in schema.names:
            index[name].append(fields[name])
        index["offset"].append(at)
        index["length"].append(len(data))
        at += len(data) + 1
        yield data
    full = schema.append(pa.field("offset", pa.int64())).append(pa.field("length", pa.int64()))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, full) as writer:
        writer.write_table(pa.table(index, schema=full))
    footer = sink.getvalue().to_pybytes()
    yield footer
    yield struct.pack(TRAILER, MAGIC, len(footer))


def cut_at_line_feeds(parts: Iterable[bytes], limit: int = 8 << 20) -> Iterator[bytes]:
    """The joined ``parts`` as rows of about ``limit`` bytes, each cut where a line feed belongs.

    The text writer puts these back, so nothing but a last line feed is added to the file."""
    held: list[bytes] = []
    size = 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size >= limit:
            joined = b"".join(held)
            cut = joined.rfind(b"\n")
            if cut >= 0:
                yield joined[:cut]
            held = [joined[cut + 1 :]]
            size = len(held[0])
    if held:
        yield b"".join(held)


def in_batches(rows: Iterable[bytes], limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about ``limit`` bytes."""
    held: list[bytes] = []
    size = 0
    for row in rows:
        held.append(row)
        size += len(row)
        if size >= limit:
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["value"])
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["value"])


def write_bytes(rows: DataFrame, folder: str) -> None:
    """Write the binary column ``value``, one file per partition."""
    rows.select(F.col("value").cast("string")).write.option("lineSep", "\n").option("maxRecordsPerFile", 0).text(folder)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Whole files as ``path`` and ``content``."""
    return spark.read.format("binaryFile").load(folder).select("path", "content")


def shard_index(content: memoryview) -> pa.Table:
    """The index of a whole shard."""
    end = len(content) - 1 - TRAILER_BYTES
    magic, length = struct.unpack(TRAILER, content[end : end + TRAILER_BYTES])
    if magic != MAGIC:
        raise ValueError("not a shard file")
    return pa.ipc.open_stream(pa.py_buffer(content[end - 1 - length : end - 1])).read_all()


class RangeReader:
    """Reads parts of files through Spark's file system layer, for single look-ups."""

    def __init__(self, spark: SparkSession) -> None:
        self.jvm = spark._jvm
        self.conf = spark._jsc.hadoopConfiguration()

    def files(self, folder: str) -> list[tuple[str, int]]:
        """Paths and lengths of the data files in ``folder``, in order."""
        path = self.jvm.org.apache.hadoop.fs.Path(folder)
        found = path.getFileSystem(self.conf).listStatus(path)
        return sorted((x.getPath().toString(), x.getLen()) for x in found if x.getPath().getName().startswith("part-"))

    def read(self, path: str, offset: int, length: int) -> bytes:
        """``length`` bytes of a file from ``offset``."""
        where = self.jvm.org.apache.hadoop.fs.Path(path)
        stream = where.getFileSystem(self.conf).open(where)
        try:
            stream.seek(offset)
            return bytes(self.jvm.org.apache.commons.io.IOUtils.toByteArray(stream, length))
        finally:
            stream.close()

    def index(self, path: str, size: int) -> pa.Table:
        """The index of one shard, read from its end."""
        end = size - 1 - TRAILER_BYTES
        magic, length = struct.unpack(TRAILER, self.read(path, end, TRAILER_BYTES))
        if magic != MAGIC:
            raise ValueError(f"not a shard file: {path}")
        return pa.ipc.open_stream(pa.py_buffer(self.read(path, end - 1 - length, length))).read_all()
