"""The store's commits, the nested error of ensemble steps, and boosting above a linear model."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from shiftlens.operators.metrics import mse_columns
from shiftlens.plans import ensembles
from shiftlens.session import new_folder
from shiftlens.sources import store

RUN = "split string, student_id string, fold int, pred double"


def test_commits_replace_only_their_own_runs(spark):
    path = new_folder(spark, "store")
    rows = lambda *preds: spark.createDataFrame([("train", f"s{i}", 0, p) for i, p in enumerate(preds)], RUN)
    log = spark.createDataFrame([(None, "a", {"k": "v"}, 1.0, 2.0)], store.LOG_SCHEMA)
    held = lambda: {(r["run"], r["pred"]) for r in store.read_store(spark, path).collect()}
    assert held() == set() and store.read_log(spark, path).count() == 0
    store.save_runs(spark, path, {"a": rows(1.0), "b": rows(2.0)}, log)
    store.save_runs(spark, path, {"b": rows(3.0), "c/ d": rows(4.0)}, log)
    assert held() == {("a", 1.0), ("b", 3.0), ("c/ d", 4.0)} and store.read_log(spark, path).count() == 2
    twice = rows(5.0).unionByName(rows(5.0))
    with pytest.raises(ValueError, match="repeated student_id"):
        store.save_runs(spark, path, {"a": rows(9.0), "b": twice}, log)
    failing = rows(7.0).withColumn("pred", F.when(F.col("pred") == 7.0, F.raise_error(F.lit("made to fail")).cast("double")))
    with pytest.raises(Exception, match="made to fail"):
        store.save_run(spark, path, failing, "a")
    assert held() == {("a", 1.0), ("b", 3.0), ("c/ d", 4.0)} and store.read_log(spark, path).count() == 2
    assert store.read_store(spark, path, ["b"]).count() == 1


def huber_line(x, y):
    """A robust line by plain repeated weighting."""
    z = np.stack([np.ones(len(x)), x], 1)
    w, scale = np.ones(len(x)), None
    for _ in range(500):
        line = np.linalg.solve((z * w[:, None]).T @ z, (z * w[:, None]).T @ y)
        r = np.abs(y - z @ line)
        scale = np.sqrt(np.mean(r * r)) if scale is None else np.sqrt(np.mean(np.minimum(r, 1.5 * scale) ** 2))
        w = np.minimum(1, 1.5 * scale / np.maximum(r, 1e-12))
    return line


def plain_choices(p, r, y, w, year):
    """All steps fitted on these rows, as a function of other rows."""
    loss = lambda q: (w * (y - q) ** 2).sum()
    best = min((0, 1), key=lambda i: loss(p[:, i]))
    gap = p[:, 0] - p[:, 1]
    a = np.clip((w * gap * (y - p[:, 1])).sum() / (w * gap * gap).sum(), 0, 1)
    mixed = lambda p: a * p[:, 0] + (1 - a) * p[:, 1]
    alpha = min((i / 20 for i in range(21)), key=lambda s: loss(mixed(p) + s * r))
    lines = {v: huber_line((mixed(p) + alpha * r)[year == v], y[year == v]) for v in set(year) if (year == v).sum() >= 50}

    def stages(p, r, year):
        corrected = mixed(p) + alpha * r
        line = np.array([lines.get(v, (0.0, 1.0)) for v in year])
        return [p[:, best], mixed(p), corrected, line[:, 0] + line[:, 1] * corrected]
    return stages


def test_nested_errors_equal_refitting_by_hand(spark):
    rng = np.random.default_rng(1)
    n = 700
    y = rng.normal(60, 25, n).clip(0, 100)
    p = np.stack([y + rng.normal(4, 15, n), 0.6 * y + rng.normal(20, 12, n)], 1)
    r, w, year = 0.3 * (y - p.mean(1)) + rng.normal(0, 4, n), rng.choice([0.5, 2.0], n), rng.choice([2020, 2021, 2022], n, p=[0.55, 0.37, 0.08])
    keys = [f"s{i}" for i in range(n)]
    fold = np.array([int(hashlib.md5(f"7:{k}".encode()).hexdigest()[:8], 16) % 5 for k in keys])
    rows = spark.createDataFrame([(k, int(v), *map(float, row)) for k, v, row in zip(keys, year, np.column_stack([y, w, p, r]))], "student_id string, application_year int, y double, weight double, `a.b` double, b double, rest double")
    got = {s["stage"]: (s["fitted_mse"], s["nested_mse"]) for s in ensembles.stage_errors(rows, ["a.b", "b"], "rest").collect()}
    error = lambda q: (w * (y - np.clip(q, 0, 100)) ** 2).sum() / w.sum()
    fitted = plain_choices(p, r, y, w, year)(p, r, year)
    nested = np.zeros((4, n))
    for f in range(5):
        own = fold == f
        nested[:, own] = plain_choices(p[~own], r[~own], y[~own], w[~own], year[~own])(p[own], r[own], year[own])
    for i, stage in enumerate(ensembles.STAGES):
        assert got[stage] == pytest.approx((error(fitted[i]), error(nested[i])), rel=1e-5)


def weighted_error(t, preds):
    rows = preds.where("split = 'train'").join(ensembles.weighted_labels(t), "student_id").withColumn("p", F.col("pred"))
    return rows.agg(*mse_columns()).first()["weighted_mse"]
