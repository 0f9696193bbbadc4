"""Hand-worked rows for the traps of each row-wise operator."""

import math

import numpy as np
from pyspark.sql import functions as F

from shiftlens.functions import rowwise as rw
from shiftlens.operators import encode, weights


def test_safe_ratio(spark):
    df = spark.createDataFrame([(3, 0), (None, 2), (3, 2)], "a int, b int")
    got = [r[0] for r in df.select(rw.safe_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [None, None, 1.5]


def test_row_stats_skip_nulls(spark):
    df = spark.createDataFrame([(10.0, None, 30.0)], "a double, b double, c double")
    r = df.select(rw.row_mean(["a", "b", "c"]), rw.row_max(["a", "b", "c"]), rw.row_std(["a", "b", "c"])).first()
    assert r[0] == 20 and r[1] == 30 and math.isclose(r[2], 14.1421356, rel_tol=1e-6)


def test_geomean_floor(spark):
    df = spark.createDataFrame([(0.0, 100.0, None)], "a double, b double, c double")
    assert math.isclose(df.select(rw.row_geomean(["a", "b", "c"])).first()[0], 10.0)


def test_count_below_counts_repeats(spark):
    df = spark.createDataFrame([(45.0, 50.0, None)], "a double, b double, c double")
    assert df.select(rw.count_below(["a", "a", "b", "c"], 50)).first()[0] == 2


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(-5.0,), (105.0,), (None,), (float("nan"),)], "x double")
    assert [r[0] for r in df.select(rw.clip(F.col("x"))).collect()] == [0.0, 100.0, None, None]


def test_ordinal_codes_unseen(spark):
    train = spark.createDataFrame([("b",), ("a",)], "c string")
    test = spark.createDataFrame([("a",), ("c",), (None,)], "c string")
    got = [r[0] for r in encode.ordinal_codes(test, train, ["c"]).select("c_code").collect()]
    assert got == [0, -1, -1]


def test_median_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    assert encode.fit_medians(df, ["x"])["x"] == 2.5


def test_zscore_population_std(spark):
    df = spark.createDataFrame([(1.0,), (3.0,)], "x double")
    m = encode.fit_moments(df, ["x"])["x"]
    assert [r[0] for r in df.select(encode.zscore("x", *m)).collect()] == [-1.0, 1.0]


def test_cohort_weights(spark):
    rows = [("t1", "train", "A"), ("t2", "train", "A"), ("t3", "train", "B"), ("t4", "train", "C"),
            ("s1", "test", "A"), ("s2", "test", "B"), ("s3", "test", "B"), ("s4", "test", "D")]
    df = spark.createDataFrame(rows, "student_id string, split string, application_year string")
    got = {r["student_id"]: r["weight"] for r in weights.train_weights(df).collect()}
    assert np.allclose([got[k] for k in ("t1", "t2", "t3", "t4")], [2 / 3, 2 / 3, 8 / 3, 0])
