"""Chunked array files: exact round trip, NaN as NULL, overlap detection."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftlens.sources import arrays


def test_chunks_round_trip_with_offsets(spark):
    folder = tempfile.mkdtemp(prefix="arrays-")
    rng = np.random.default_rng(0)
    full = rng.uniform(0, 10, size=(23, 3))
    full[4, 1] = np.nan
    for start in range(0, 23, 10):
        np.save(os.path.join(folder, f"part_v2_{start}.npy"), full[start:start + 10])
    rows = arrays.read_score_arrays(spark, folder, ["a", "b", "c"])
    assert rows.filter(F.col("b").isNull()).count() == 1 and rows.filter(F.isnan("b")).count() == 0
    got = rows.orderBy("row_pos").toPandas()
    assert got.row_pos.tolist() == list(range(23))
    assert got.loc[4, "b"] is None or np.isnan(got.loc[4, "b"])
    mask = ~np.isnan(full)
    assert np.array_equal(got[["a", "b", "c"]].to_numpy(float)[mask], full[mask])


def test_one_dimensional_file_and_keys(spark):
    folder = tempfile.mkdtemp(prefix="arrays-")
    np.save(os.path.join(folder, "s_0.npy"), np.array([1.5, 2.5]))
    np.save(os.path.join(folder, "s_2.npy"), np.array([3.5]))
    rows = arrays.read_score_arrays(spark, folder, ["v"])
    keys = spark.createDataFrame([("k0", 0), ("k1", 1), ("k2", 2), ("k9", 9)], "id string, row_pos long")
    got = {r["id"]: r["v"] for r in arrays.attach_keys(rows, keys, "id").collect()}
    assert got == {"k0": 1.5, "k1": 2.5, "k2": 3.5, "k9": None}


def test_overlapping_files_fail(spark):
    folder = tempfile.mkdtemp(prefix="arrays-")
    np.save(os.path.join(folder, "s_0.npy"), np.zeros(3))
    np.save(os.path.join(folder, "s_2.npy"), np.zeros(3))
    with pytest.raises(Exception, match="two array files"):
        arrays.read_score_arrays(spark, folder, ["v"]).collect()


def test_base64_text_chunks(spark):
    import base64
    import io

    folder = tempfile.mkdtemp(prefix="arrays-")
    full = np.arange(12, dtype=np.float32).reshape(6, 2)
    for start in (0, 4):
        buf = io.BytesIO()
        np.save(buf, full[start:start + 4])
        with open(os.path.join(folder, f"chunk_{start}.txt"), "w") as fh:
            fh.write(base64.b64encode(buf.getvalue()).decode() + "\n")
    got = arrays.read_score_arrays(spark, folder, ["a", "b"], base64=True).orderBy("row_pos").toPandas()
    assert got.row_pos.tolist() == list(range(6))
    assert np.array_equal(got[["a", "b"]].to_numpy(float), full.astype(float))
