"""Chunked NumPy array files as rows.

Scores extracted in chunks are often saved as one ``.npy`` file per chunk,
with the position of the chunk's first row in the file name (for example
``scores_1500.npy`` holds rows 1500, 1501, ...). This source lists the files
with Spark's ``binaryFile`` scan and decodes each file inside a task, so files
are read in parallel and no file passes through the driver. Files are loaded
with ``allow_pickle=False``: only plain numeric arrays are accepted.
"""

from __future__ import annotations

import io
import os
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftlens.sources.store import fail_if

_OFFSET = re.compile(r"(\d+)")


def file_offset(path: str) -> int:
    """The last run of digits in the file's base name (without extension)."""
    stem = os.path.splitext(os.path.basename(path))[0]
    found = _OFFSET.findall(stem)
    if not found:
        raise ValueError(f"no row offset in file name: {path}")
    return int(found[-1])


def read_score_arrays(spark: SparkSession, path: str, columns: list[str], glob: str | None = None,
                      base64: bool = False) -> DataFrame:
    """(row_pos, source, <columns>) for every row of every array file under ``path``.

    A file holds a 1-D array (one column) or a 2-D array with one column per
    name in ``columns``; NaN becomes NULL. With ``base64`` each file is the
    base64 text of an ``.npy`` file (default glob ``*.txt``), decoded on the
    JVM side before loading. A row position claimed by two files fails the
    query when it runs.
    """
    glob = glob or ("*.txt" if base64 else "*.npy")
    width = len(columns)
    schema = T.StructType([T.StructField("row_pos", T.LongType()), T.StructField("source", T.StringType())]
                          + [T.StructField(c, T.DoubleType()) for c in columns])

    def decode(batches):
        for pdf in batches:
            for src, content in zip(pdf["path"], pdf["content"]):
                first = file_offset(src)
                arr = np.load(io.BytesIO(bytes(content)), allow_pickle=False)
                arr = np.asarray(arr, dtype=np.float64).reshape(len(arr), -1)
                if arr.shape[1] != width:
                    raise ValueError(f"{src}: {arr.shape[1]} columns, expected {width}")
                out = pd.DataFrame(arr, columns=columns)  # NaN arrives in Spark as NULL
                out.insert(0, "source", src)
                out.insert(0, "row_pos", np.arange(len(arr), dtype=np.int64) + first)
                yield out

    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    if base64:
        files = files.select("path", F.unbase64(F.trim(F.col("content").cast("string"))).alias("content"))
    rows = files.mapInPandas(decode, schema)
    claims = F.count(F.lit(1)).over(Window.partitionBy("row_pos"))
    return (rows.withColumn("_n", claims)
            .filter(fail_if(F.col("_n") > 1, "a row position appears in two array files"))
            .drop("_n"))


def attach_keys(rows: DataFrame, positions: DataFrame, key: str, pos: str = "row_pos") -> DataFrame:
    """Name each array row by the key at its position; positions without a
    key are dropped, keys without an array row get NULL scores."""
    return positions.select(key, F.col(pos).cast("long").alias("row_pos")).join(rows, "row_pos", "left")
