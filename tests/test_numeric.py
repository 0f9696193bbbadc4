"""Numerical checks against small NumPy solutions."""

import hashlib
import os

import duckdb
import numpy as np
from shiftlens.operators.quantiles import exact_quantiles


def test_exact_quantiles_many_passes(spark):
    rng = np.random.default_rng(0)
    a = rng.normal(size=5000)
    c = np.array([5.0] * 100 + [7.0])
    rows = [("a", float(v)) for v in a] + [("c", float(v)) for v in c] + [("d", None)]
    df = spark.createDataFrame(rows, "column_name string, value double").repartition(5)
    q = exact_quantiles(df, [0.25, 0.5, 0.75], bucket_count=16, max_collect=20)
    for k, arr in (("a", a), ("c", c)):
        for p in (0.25, 0.5, 0.75):
            assert abs(q[(k, p)] - np.quantile(arr, p)) < 1e-12
    assert q[("d", 0.5)] is None
