"""CSV files of any size whose quoted fields may hold line breaks, read in parallel.

Where a block of a file begins can't be told from the block alone: it may lie inside a
quoted field. But quotes come in pairs. One pass counts them for each block; an odd
number before a block means that it begins inside quotes. With that known, each task puts
its lines together to records, and only records that cross blocks are joined afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftlens.session import broadcast_if_small, stored

BYTE_ORDER_MARK = "\ufeff"
PARSING = {"sep": ",", "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``header`` (whether it is the file's first) and ``record`` for each record of the CSV files at ``path``."""
    lines = _lines(spark, path)
    quotes = lines.groupBy("file", "block").agg(F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    before = F.coalesce(F.sum("quotes").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # one entry for each block that begins inside quotes, which are few even of very large files
    inside = {(r["file"], r["block"]) for r in quotes.withColumn("before", before).where("before % 2 = 1").select("file", "block").collect()}

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, open_quote, begun_before = None, [], False, False

        def row(text: list[str], whole: bool, header: bool) -> tuple:
            return (*place, header, whole, begun_before, "\n".join(text))

        for batch in batches:
            rows = []
            for line, file, block in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if (file, block) != place:
                    if held:
                        rows.append(row(held, False, first))
                    place, held, first = (file, block), [], block == 0
                    open_quote = begun_before = place in inside
                held.append(line)
                open_quote ^= line.count('"') % 2 == 1
                if not open_quote:
                    rows.append(row(held, not begun_before, first))
                    held, first, begun_before = [], False, False
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, (pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.bool_(), pa.string()))], ["file", "block", "header", "whole", "later", "record"])
        if held:
            yield pa.RecordBatch.from_pylist([dict(zip(("file", "block", "header", "whole", "later", "record"), row(held, False, first)))])

    parts = stored(lines.mapInArrow(put_together, "file string, block long, header boolean, whole boolean, later boolean, record string"), "csv-records")
    # a record over several blocks begins with a part that no earlier block has begun; a block has two parts at most, the later one first
    order = Window.partitionBy("file").orderBy("block", F.desc("later"))
    cut = parts.where("NOT whole").withColumn("number", F.count_if(~F.col("later")).over(order))
    pieces = F.array_sort(F.collect_list(F.struct("block", "record")))
    joined = cut.groupBy("file", "number").agg(F.bool_or("header").alias("header"), F.array_join(F.transform(pieces, lambda p: p["record"]), "\n").alias("record"))
    both = parts.where("whole").select("file", "header", "record").unionByName(joined.select("file", "header", "record"))
    return both.withColumn("record", F.regexp_replace("record", "\r\\z", "")).where("record != ''")


def read_csv(spark: SparkSession, path: str, schema: T.StructType, null_tokens: tuple[str, ...] = ("", "NA")) -> DataFrame:
    """The CSV files at ``path`` as a table of ``schema``, whatever the order of columns in each file.

    Every file has a header line, and may have a byte order mark. In text columns a field that equals a null token is
    NULL and any other is kept as it is, white space and line breaks included. Columns that a file lacks are NULL."""
    records = stored(csv_records(spark, path), "csv-records")
    headers = stored(records.where("header").select("file", F.ltrim("record", F.lit(BYTE_ORDER_MARK)).alias("names")), "csv-headers")
    rows = records.where("NOT header").join(broadcast_if_small(headers), "file")
    types = {f.name: f.dataType for f in schema}
    out = spark.createDataFrame([], schema)
    for names in [r["names"] for r in headers.select("names").distinct().collect()]:
        columns = [c.strip('"') for c in names.split(",")]
        own = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in columns])
        parsed = rows.where(F.col("names") == names).select(F.from_csv("record", own.toDDL(), PARSING).alias("r")).select("r.*")
        kept = {c: F.when(~F.col(c).isin(*null_tokens), F.col(c)) for c in columns if isinstance(own[c].dataType, T.StringType)}
        missing = {f.name: F.lit(None).cast(f.dataType) for f in schema if f.name not in columns}
        out = out.unionByName(parsed.withColumns({**kept, **missing}).select(schema.fieldNames()))
    return out
