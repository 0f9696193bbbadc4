"""Checks that incomplete input, failed writes and large vocabularies do no silent harm."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from shiftlens.operators import encode
from shiftlens.plans import store_jobs
from shiftlens.plans.common import Tables
from shiftlens.session import new_folder
from shiftlens.sources import store


def exact_means(ids, fold, vectors, y, k):
    x = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = x @ x.T
    near[fold[:, None] == fold[None]] = -np.inf
    return dict(zip(ids, y[np.argsort(-near, axis=1)[:, :k]].mean(1)))


def test_many_levels_keep_category_features(spark):
    df = spark.range(30_000).select(F.concat(F.lit("level"), "id").alias("c"), F.when(F.col("id") % 2 == 0, "even").alias("d"))
    columns = encode.category_slots(df, ["c", "d"])
    assert len(columns) == 1024 + 1
    total = lambda name: F.aggregate(F.array(*[v for n, v in columns.items() if n.startswith(name)]), F.lit(0), lambda a, b: a + b)
    sums = df.select(total("c=").alias("c"), total("d=").alias("d"))
    assert sums.agg(F.min("c"), F.max("c"), F.sum("d")).first()[:] == (1, 1, 15_000)


def test_numeric_run_names_stay_text(spark):
    path = new_folder(spark, "store")
    rows = spark.createDataFrame([("train", "a", 0, 1.0)], "split string, student_id string, fold int, pred double")
    store.save_run(spark, path, rows, "007")
    assert store.read_store(spark, path).first()["run"] == "007"


def test_constant_run_has_no_correlation(spark, monkeypatch):
    class Made:
        """Made-up runs: one constant, one varying."""
        def __init__(self, spark, folder):
            rows = [(run, "train", f"s{i}", 63.7 if run == "flat" else i * 0.37) for run in ("flat", "other", "third") for i in range(500)]
            self.latest = spark.createDataFrame(rows, "run string, split string, student_id string, pred double")
    monkeypatch.setattr(store_jobs, "Tables", Made)
    got = {(r["run_a"], r["run_b"]): r["r"] for r in store_jobs.run_correlations(spark, "").collect()}
    assert got["flat", "other"] is None and got["flat", "third"] is None
    assert got["other", "third"] == pytest.approx(1.0)
