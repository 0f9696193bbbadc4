"""Label schemes: the Gram-based fits equal brute-force NumPy refits."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shiftlens.plans import relabel


def _ridge(x, y, alpha):
    mx, my = x.mean(0), y.mean()
    xc = x - mx
    b = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ (y - my))
    return my - b @ mx, b


def _rows(spark, n_train=120, n_test=40, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n_train + n_test, 2)) * [3.0, 1.5] + [10.0, -2.0]
    y = 40 + 2.5 * x[:, 0] - 4.0 * x[:, 1] + rng.normal(size=len(x)) * 6
    pdf = pd.DataFrame({"student_id": [f"s{i}" for i in range(len(x))], "a": x[:, 0], "b": x[:, 1],
                        "career_success_score": y,
                        "split": ["train"] * n_train + ["test"] * n_test})
    pdf["fold"] = [i % 5 for i in range(n_train)] + [None] * n_test
    pdf.loc[n_train + n_test - 1, "career_success_score"] = np.nan
    # An odd row: a train student with a missing feature is left out of every fit.
    pdf.loc[3, "a"] = np.nan
    df = spark.createDataFrame(pdf.astype({"fold": "Int64"}).replace({np.nan: None}))
    df = df.withColumn("fold", F.col("fold").cast("int")).withColumn(
        "career_success_score", F.when(F.col("split") == "train", F.col("career_success_score")))
    return pdf, df


def test_denoised_ridge_matches_brute_force(spark):
    pdf, df = _rows(spark)
    shrink, alpha = 0.4, 2.0
    plain, den = relabel.denoised_ridge(df, ["a", "b"], "career_success_score", shrink, alpha)
    tr = pdf[(pdf.split == "train") & pdf.a.notna()]
    x, y, fold = tr[["a", "b"]].to_numpy(), tr.career_success_score.to_numpy(), tr.fold.to_numpy()
    for f in range(5):
        a0, b0 = _ridge(x[fold != f], y[fold != f], alpha)
        assert np.isclose(plain.intercepts[f], a0) and np.allclose(plain.coefs[f], b0)
        yd = y.copy()
        for h in range(5):
            if h == f:
                continue
            m = (fold != f) & (fold != h)
            ai, bi = _ridge(x[m], y[m], alpha)
            yd[fold == h] = (1 - shrink) * y[fold == h] + shrink * (ai + x[fold == h] @ bi)
        a1, b1 = _ridge(x[fold != f], yd[fold != f], alpha)
        assert np.isclose(den.intercepts[f], a1, atol=1e-8) and np.allclose(den.coefs[f], b1, atol=1e-8)


def test_pseudo_labelled_ridge_matches_brute_force(spark):
    pdf, df = _rows(spark, seed=1)
    alpha, pw = 1.0, 0.5
    plain, refit = relabel.pseudo_labelled_ridge(df, ["a", "b"], "career_success_score", alpha, pw)
    tr = pdf[(pdf.split == "train") & pdf.a.notna()]
    te = pdf[pdf.split == "test"]
    x, y, fold = tr[["a", "b"]].to_numpy(), tr.career_success_score.to_numpy(), tr.fold.to_numpy()
    xt = te[["a", "b"]].to_numpy()
    for f in range(5):
        a0, b0 = _ridge(x[fold != f], y[fold != f], alpha)
        yt = np.clip(a0 + xt @ b0, 0, 100)
        xa = np.vstack([x[fold != f], xt])
        ya = np.concatenate([y[fold != f], yt])
        w = np.concatenate([np.ones((fold != f).sum()), np.full(len(xt), pw)])
        mx, my = (w[:, None] * xa).sum(0) / w.sum(), (w * ya).sum() / w.sum()
        xc = xa - mx
        b1 = np.linalg.solve((xc * w[:, None]).T @ xc + alpha * np.eye(2), (xc * w[:, None]).T @ (ya - my))
        assert np.allclose(refit.coefs[f], b1, atol=1e-8)
        assert np.isclose(refit.intercepts[f], my - b1 @ mx, atol=1e-8)


def test_relabel_jobs_return_one_row_per_student(spark, sf01):
    for job in (relabel.denoise_labels, relabel.pseudo_label):
        out = job(spark, sf01)
        assert out.columns == ["student_id", "split", "fold", "pred"]
        n, keys, lo, hi = out.agg(F.count("*"), F.countDistinct("student_id"), F.min("pred"), F.max("pred")).first()
        assert n == keys and 0 <= lo and hi <= 100
