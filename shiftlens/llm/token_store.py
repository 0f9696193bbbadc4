"""Token ids in binary shards: one zstandard frame per document under a shared dictionary.

Short documents compress badly alone. A dictionary trained on serialized id
arrays gives each frame the common sequences, so a document can still be read
by itself: find it in the shard's offset index, read its bytes, decompress.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens.llm.encoding import WordEncoder, spaced_pieces, spaced_text
from shiftlens.llm.shards import RangeReader, in_batches, read_files, shard_index, shard_rows, write_bytes

#: The dictionary is trained on at most this many id arrays of at most CHUNK ids.
TRAINING_ARRAYS = 2000
CHUNK = 2048
DICTIONARY_BYTES = 64 << 10
LEVEL = 3


def train_dictionary(docs: DataFrame, tokenizer_path: str) -> zstandard.ZstdCompressionDict:
    """A dictionary from the serialized ids of documents spread over the table by hash.

    At most ``TRAINING_ARRAYS`` arrays reach the driver. With too few of them to
    train on, they serve as the dictionary themselves.
    """
    spread = max(1, docs.count() // TRAINING_ARRAYS)

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path, spaced_pieces, spaced_text)
        for batch in batches:
            for text in batch.column("text"):
                ids = encoder.encode(text.as_py())
                parts = [ids[i : i + 4 * CHUNK] for i in range(0, len(ids), 4 * CHUNK)]
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], ["ids"])

    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(spread)) == 0).select("text")
    samples = [bytes(row.ids) for row in picked.mapInArrow(arrays, "ids binary").limit(TRAINING_ARRAYS).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=1024, d=8)
    except (zstandard.ZstdError, ValueError):
        content = b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")
        return zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Encode ``doc_id`` and ``text`` into shards below ``folder``, in ascending ``doc_id`` order.

    Each document's ids end with ``end_id``. A NULL text is an empty one, a NULL
    ``doc_id`` comes first, repeated rows are all written, other columns are
    ignored, and an empty table gives a store without documents.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    dictionary = train_dictionary(docs, tokenizer_path)
    content, raw = dictionary.as_bytes(), dictionary.dict_id() == 0
    digest = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(digest, bytearray(content), raw)], "digest string, content binary, raw boolean").coalesce(1).write.parquet(f"{folder}/dictionary")
    end = int(end_id).to_bytes(4, "little")
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("dictionary", pa.string())])

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path, spaced_pieces, spaced_text)
        press = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(content, raw))

        def entries():
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                    ids = encoder.encode(text.as_py()) + end
                    yield press.compress(ids), {"doc_id": doc_id.as_py(), "n_tokens": len(ids) // 4, "dictionary": digest}

        yield from in_batches(shard_rows(entries(), schema))

    ordered = docs.withColumn("doc_id", F.col("doc_id").cast("long")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_bytes(ordered.mapInArrow(shard, "value binary"), f"{folder}/shards")


def _dictionary(content: bytes, raw: bool) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT if raw else zstandard.DICT_TYPE_FULLDICT)


def _opener(spark: SparkSession, folder: str) -> Callable[[], zstandard.ZstdDecompressor]:
    """Makes decompressors for a store, after a check of its dictionary's hash."""
    row = spark.read.parquet(f"{folder}/dictionary").first()
    content, raw = bytes(row.content), row.raw
    if hashlib.sha256(content).hexdigest() != row.digest:
        raise ValueError(f"damaged dictionary in {folder}")
    return lambda: zstandard.ZstdDecompressor(dict_data=_dictionary(content, raw))


def read_tokens(spark: SparkSession, folder: str, keep_ids: bool = True) -> DataFrame:
    """Per stored document ``doc_id``, ``shard``, ``place`` (in the shard), ``shard_start`` (ids
    of the shard before it), ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids``.
    """
    opener = _opener(spark, folder)
    fields = [("shard", pa.string()), ("place", pa.int64()), ("doc_id", pa.int64()), ("shard_start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
    schema = pa.schema(fields + [("ids", pa.list_(pa.int64()))] * keep_ids)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = opener()
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                data = memoryview(content.as_buffer())
                start, rows = 0, []
                for place, entry in enumerate(shard_index(data).to_pylist()):
                    ids = press.decompress(data[entry["offset"] : entry["offset"] + entry["length"]])
                    row = {"shard": path.as_py(), "place": place, "doc_id": entry["doc_id"], "shard_start": start, "n_tokens": entry["n_tokens"], "ids_crc32": zlib.crc32(ids)}
                    rows.append(row | ({"ids": np.frombuffer(ids, "<u4").astype("int64")} if keep_ids else {}))
                    start += entry["n_tokens"]
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    ddl = "shard string, place long, doc_id long, shard_start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * keep_ids
    return read_files(spark, f"{folder}/shards").mapInArrow(documents, ddl)


def with_corpus_start(stored: DataFrame) -> DataFrame:
    """Add ``start``, the ids of all documents before each one, to rows of ``read_tokens``.

    ``stored`` is used twice, so pass a written table. The window runs over one row per shard.
    """
    totals = stored.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return stored.join(bases, "shard").withColumn("start", F.col("base") + F.col("shard_start")).drop("base")


def read_document(spark: SparkSession, folder: str, doc_id: int) -> list[int] | None:
    """The ids of one document, by range reads of the offset indexes and one frame."""
    files = RangeReader(spark)
    for path, size in files.files(f"{folder}/shards"):
        index = files.index(path, size)
        for entry in index.filter(pa.compute.equal(index["doc_id"], doc_id)).slice(0, 1).to_pylist():
            frame = files.read(path, entry["offset"], entry["length"])
            return np.frombuffer(_opener(spark, folder)().decompress(frame), "<u4").tolist()
    return None
