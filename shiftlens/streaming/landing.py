"""Micro-batch landing of a file stream into a folder of batch partitions.

Each micro-batch is written to ``<out>/batch=<id>`` with overwrite, so a batch
replayed after a failure replaces its own earlier attempt; the stream's
checkpoint records which input files are done. A stopped query restarted with
the same checkpoint continues where it stopped, without loss or double
counting, and the landed folder can be read as one table at any time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shiftlens.session import read_if_there


def file_stream(spark: SparkSession, folder: str, name: str, schema: StructType,
                max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``.

    The table is a file or a folder ``<name>.parquet``, or a folder ``<name>``, on any file system.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(os.path.join(folder, f"{name}{{,.parquet}}"))


def land(stream: DataFrame, out: str, checkpoint: str, until_available: bool = True) -> None:
    """Run the stream to the end of the available input, landing every batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))

    q = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_landed(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """All landed rows (empty when nothing has landed yet)."""
    return read_if_there(spark, out, schema).select(*schema.fieldNames())
