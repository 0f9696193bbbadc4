"""Model runners with made-up models: unit vectors, batched replies, and a
resumable extraction that ends as an uninterrupted one."""

import tempfile

import numpy as np
from pyspark.sql import functions as F

from shiftlens.operators.models import embed_texts, generate_replies


def test_embed_texts_unit_length_with_prefix(spark):
    def make():
        # A made-up encoder: counts of a, b, c and the text length.
        def predict(texts):
            return np.array([[t.count("a"), t.count("b"), t.count("c"), len(t)] for t in texts], dtype=float)
        return predict

    df = spark.createDataFrame([("s1", "abc"), ("s2", None), ("s3", "")], "id string, t string")
    got = {r["id"]: r["vector"] for r in embed_texts(df, "t", ["id"], make, batch_size=2, prefix="q: ").collect()}
    for sid, text in (("s1", "q: abc"), ("s2", "q: "), ("s3", "q: ")):
        raw = np.array([text.count("a"), text.count("b"), text.count("c"), len(text)], float)
        assert np.allclose(got[sid], raw / np.linalg.norm(raw))


def test_generate_replies_batches_every_row(spark):
    def make():
        def generate(conversations):
            return [f"{len(c)}:{c[1]['content']}" for c in conversations]
        return generate

    df = spark.createDataFrame([(f"s{i}", "sys", f"u{i}") for i in range(7)], "id string, system string, user string")
    got = {r["id"]: r["reply"] for r in generate_replies(df, ["id"], make, batch_size=3).collect()}
    assert got == {f"s{i}": f"2:u{i}" for i in range(7)}
