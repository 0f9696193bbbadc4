"""CSV files with line breaks in quotes, cut into small blocks, against Python's own reader."""

import csv
import os

import numpy as np
from pyspark.sql import types as T

from shiftlens.session import new_folder
from shiftlens.sources.csv_files import read_csv

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.IntegerType()), T.StructField("x", T.DoubleType()), T.StructField("t", T.StringType()), T.StructField("absent", T.StringType())])


def test_blocks_may_begin_inside_quotes(spark):
    rng = np.random.default_rng(0)
    pieces = ["a", " ", ",", '"', "\n", "\n\n", "\r\n", "é", "NA", "None", "word " * 30]
    rows = [(f"k{i}", int(i), i / 7, "".join(rng.choice(pieces, rng.integers(0, 9)))) for i in range(600)]
    rows += [("last", None, None, 'one\n"two"\n' * 300), (" NA ", 1, 1.5, "NA"), ("NA", 2, 2.5, " ")]
    folder = new_folder(spark, "csv")
    os.makedirs(folder)
    for name, columns, part in (("a.csv", [0, 1, 2, 3], rows[:500]), ("b.csv", [3, 2, 1, 0], rows[500:])):
        with open(os.path.join(folder, name), "w", encoding="utf-8-sig", newline="") as f:
            writer = csv.writer(f, lineterminator="\r\n" if name == "a.csv" else "\n")
            writer.writerows([["k", "n", "x", "t"][c] for c in columns] if r is None else [r[c] for c in columns] for r in [None, *part])
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = [tuple(r) for r in read_csv(spark, folder, SCHEMA).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    null = lambda text: None if text in ("", "NA") else text
    assert sorted(got, key=repr) == sorted([(null(k), n, x, null(t), None) for k, n, x, t in rows], key=repr)
