"""The store's latest writes: repeats, conflicts, and how many tasks share the rows."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shiftlens.sources import store as store_io

ROWS = [("a", "train", "s1", 0, 1.0, 1), ("a", "train", "s1", 0, 2.0, 2), ("a", "train", "s1", 0, 2.0, 2), ("a", "test", "s2", None, None, 2),
        ("a", "test", "s2", None, None, 2), ("b", "train", "s1", 0, 3.0, 1), ("b", "train", "s3", None, 4.0, 1)]


def _store(spark, rows):
    days = spark.createDataFrame(rows, "run string, split string, student_id string, fold int, pred double, day int")
    return days.withColumn("written_at", F.make_date(F.lit(2024), F.lit(1), "day").cast("timestamp_ntz")).drop("day")


@pytest.mark.parametrize("rows_per_task", [1_000_000, 1])
def test_latest_writes_keep_one_of_equal_rows(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(store_io, "ROWS_PER_TASK", rows_per_task, raising=False)
    latest = store_io.latest_writes(_store(spark, ROWS * 2))
    want = {("a", "train", "s1", 2.0), ("a", "test", "s2", None), ("b", "train", "s1", 3.0), ("b", "train", "s3", 4.0)}
    got = [(r["run"], r["split"], r["student_id"], r["pred"]) for r in latest.collect()]
    assert len(got) == 4 and set(got) == want
    # a condition on a column of the rows must not make copies look different
    assert latest.where("split = 'train' AND pred = 3").count() == 1


@pytest.mark.parametrize("other", [("b", "train", "s1", 0, 3.5, 1), ("b", "train", "s1", 0, None, 1), ("b", "test", "s1", 0, 3.0, 1)])
def test_latest_writes_refuse_two_different_rows(spark, other):
    with pytest.raises(PySparkException, match="two different rows for one student: b / s1"):
        store_io.latest_writes(_store(spark, [*ROWS, other])).collect()


def test_more_rows_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(store_io, "ROWS_PER_TASK", 10, raising=False)
    store = _store(spark, [("a", "train", f"s{i}", 0, 1.0, 1) for i in range(300)])
    latest = store_io.latest_writes(store)
    assert latest.rdd.getNumPartitions() == 30
    labels = spark.range(300).selectExpr("concat('s', id) AS student_id", "id AS y")
    assert "hashpartitioning(student_id" in latest.join(labels.hint("merge"), "student_id")._jdf.queryExecution().executedPlan().toString()


def test_three_million_rows_take_twelve_tasks(spark):
    store = spark.range(3_000_000).selectExpr("'a' AS run", "'train' AS split", "concat('s', id) AS student_id", "0 AS fold", "1.0D AS pred", "timestamp_ntz'2024-01-01' AS written_at")
    assert store_io.latest_writes(store).rdd.getNumPartitions() == 12
