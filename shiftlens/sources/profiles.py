"""Profile tables: reading, collapsing repeats and the clean student table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftlens import roles
from shiftlens.sources.csv_files import read_csv


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_profiles(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The labelled and the unlabelled profile tables, as stored."""
    return read_table(spark, folder, "train_profiles"), read_table(spark, folder, "test_profiles")


def read_split_csv(spark: SparkSession, train_path: str, test_path: str, schema: T.StructType) -> DataFrame:
    """The labelled and the unlabelled CSV files as one table with a ``split`` column.

    ``schema`` describes the labelled file; the target is NULL on unlabelled rows."""
    return (read_csv(spark, train_path, schema).withColumn(roles.SPLIT, F.lit("train"))
            .unionByName(read_csv(spark, test_path, schema).withColumn(roles.SPLIT, F.lit("test"))))


def distinct_students(df: DataFrame, key: str = roles.KEY) -> DataFrame:
    """One row per key. Rows that share a key are exact copies in these tables."""
    return df.dropDuplicates([key])


def tag_splits(train: DataFrame, test: DataFrame, key: str = roles.KEY) -> DataFrame:
    """Union of distinct train and test students with a ``split`` column.

    Test rows get a NULL target; the column order follows the train table.
    """
    tr = distinct_students(train, key).withColumn(roles.SPLIT, F.lit("train"))
    te = distinct_students(test, key).withColumn(roles.SPLIT, F.lit("test"))
    return tr.unionByName(te, allowMissingColumns=True)


def students(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct students of both profile tables, split-tagged."""
    train, test = read_profiles(spark, folder)
    return tag_splits(train, test)


#: White space of every kind: line ends and tabs, and the separators of all scripts.
SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]+"


def clean_category(col: F.Column) -> F.Column:
    """Trim white space; the token 'NA' (any case) and empty strings become NULL."""
    t = F.regexp_replace(col, f"^{SPACE}|{SPACE}\\z", "")
    return F.when((t == "") | (F.upper(t) == "NA"), F.lit(None).cast("string")).otherwise(t)


def ingest(train: DataFrame, test: DataFrame, categories: list[str] = roles.CATEGORIES,
           key: str = roles.KEY) -> tuple[DataFrame, DataFrame]:
    """Clean student table and quarantine of conflicting rows.

    Exact repeated rows collapse. A key seen in both tables, or twice with
    different values, is a conflict: all of its rows go to quarantine with a
    reason and none to the clean table. Everything happens after one shuffle on
    the key: the exact-row dedupe and the per-key window both reuse that
    hash partitioning.
    """
    tagged = (train.withColumn(roles.SPLIT, F.lit("train"))
              .unionByName(test.withColumn(roles.SPLIT, F.lit("test")), allowMissingColumns=True))
    return ingest_tagged(tagged, categories, key)


def ingest_tagged(tagged: DataFrame, categories: list[str] = roles.CATEGORIES,
                  key: str = roles.KEY) -> tuple[DataFrame, DataFrame]:
    """``ingest`` for rows that already carry their split tag."""
    dedup = tagged.repartition(key).dropDuplicates()
    w = Window.partitionBy(key)
    marked = (dedup
              .withColumn("_n_rows", F.count(F.lit(1)).over(w))
              .withColumn("_n_splits", F.size(F.collect_set(roles.SPLIT).over(w))))
    clean = (marked.filter(F.col("_n_rows") == 1)
             .drop("_n_rows", "_n_splits")
             .withColumns({c: clean_category(F.col(c)) for c in categories}))
    quarantine = (marked.filter(F.col("_n_rows") > 1)
                  .withColumn("reason", F.when(F.col("_n_splits") > 1, F.lit("key in both tables"))
                              .otherwise(F.lit("key repeated with different values")))
                  .drop("_n_rows", "_n_splits"))
    return clean, quarantine
