"""Ridge regression cross-fitted from per-fold Gram matrices.

One pass over the data builds the weighted cross-product matrix of
``[1, x, y]`` for every fold (partial sums per partition, then a small grouped
sum). A fold's training Gram is the total minus its own, so every fold and
every penalty is solved on the driver from a (p + 2)^2 table, and predictions
are plain Column arithmetic. The shuffle carries only k * (p + 2)^2 numbers per
partition, whatever the row count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftlens import roles


@dataclass
class RidgeFit:
    """Coefficients of one ridge model per fold (index = fold)."""

    features: list[str]
    intercepts: np.ndarray  # shape (k,)
    coefs: np.ndarray  # shape (k, p)
    alpha: float

    def of_fold(self, fold: int) -> Column:
        """The prediction of one fold's model for any row."""
        xs = F.array(*[F.col(c).cast("double") for c in self.features])
        b = F.array(*[F.lit(float(v)) for v in self.coefs[fold]])
        return F.lit(float(self.intercepts[fold])) + F.aggregate(F.zip_with(xs, b, lambda x, c: x * c), F.lit(0.0), lambda acc, v: acc + v)

    def fold_prediction(self, fold: Column) -> Column:
        if len(self.features) > 16:
            xs = F.array(*[F.col(c).cast("double") for c in self.features])
            coefs = F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in self.coefs])
            icpt = F.array(*[F.lit(float(v)) for v in self.intercepts])
            b = F.element_at(coefs, fold + 1)
            dot = F.aggregate(F.zip_with(xs, b, lambda x, c: x * c), F.lit(0.0), lambda acc, v: acc + v)
            return F.element_at(icpt, fold + 1) + dot
        out = None
        for f in range(len(self.intercepts)):
            e = _linear(self.intercepts[f], self.coefs[f], self.features)
            out = F.when(fold == f, e) if out is None else out.when(fold == f, e)
        return out

    def mean_prediction(self) -> Column:
        if len(self.features) > 16:
            xs = F.array(*[F.col(c).cast("double") for c in self.features])
            b = F.array(*[F.lit(float(v)) for v in self.coefs.mean(axis=0)])
            return F.lit(float(np.mean(self.intercepts))) + F.aggregate(
                F.zip_with(xs, b, lambda x, c: x * c), F.lit(0.0), lambda acc, v: acc + v)
        return _linear(float(np.mean(self.intercepts)), self.coefs.mean(axis=0), self.features)


def _linear(a: float, b: np.ndarray, cols: list[str]) -> Column:
    e = F.lit(float(a))
    for bi, c in zip(b, cols):
        e = e + F.lit(float(bi)) * F.col(c).cast("double")
    return e


def save_fit(spark: SparkSession, fit: RidgeFit, path: str) -> None:
    """Write a fit's models, one row for each fold."""
    rows = [(f, fit.features, float(a), [float(c) for c in b], fit.alpha) for f, (a, b) in enumerate(zip(fit.intercepts, fit.coefs))]
    spark.createDataFrame(rows, "fold int, features array<string>, intercept double, coefs array<double>, alpha double").coalesce(1).write.mode("overwrite").parquet(path)


def load_fit(df: DataFrame) -> RidgeFit:
    """The fit behind a table that ``save_fit`` wrote."""
    rows = df.orderBy("fold").collect()
    return RidgeFit(list(rows[0]["features"]), np.array([r["intercept"] for r in rows]), np.array([r["coefs"] for r in rows]), rows[0]["alpha"])


_GRAM_SCHEMA = T.StructType([
    T.StructField("fold", T.IntegerType()),
    T.StructField("i", T.IntegerType()),
    T.StructField("j", T.IntegerType()),
    T.StructField("v", T.DoubleType()),
])


def bounded_partials(data: DataFrame, per_core: int = 2) -> DataFrame:
    """At most ``per_core`` partitions per core of the cluster, merged without
    a shuffle. Each partition sends one partial sum of (p + 2)^2 numbers per
    fold, so the shuffle is bounded by the cluster size, not by the number of
    input files."""
    cap = max(1, per_core * data.sparkSession.sparkContext.defaultParallelism)
    return data.coalesce(cap) if data.rdd.getNumPartitions() > cap else data


def fold_grams(df: DataFrame, features: list[str], label: str, fold: str, k: int,
               weight: str | None = None) -> np.ndarray:
    """Weighted Gram matrices of [1, x, y] per fold, shape (k, p + 2, p + 2).

    Rows with a NULL feature, label or fold are left out of the fit.
    """
    p = len(features)
    cols = [F.col(fold).cast("int").alias("_f")] + [F.col(c).cast("double").alias(f"_x{i}")
                                                    for i, c in enumerate(features)]
    cols += [F.col(label).cast("double").alias("_y"),
             (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("_w")]
    data = bounded_partials(df.select(*cols).dropna())

    def partial(batches):
        acc = {}
        for pdf in batches:
            if pdf.empty:
                continue
            z = np.column_stack([np.ones(len(pdf))] + [pdf[f"_x{i}"].to_numpy(float) for i in range(p)]
                                + [pdf["_y"].to_numpy(float)])
            w = pdf["_w"].to_numpy(float)
            for f, idx in pdf.groupby("_f").indices.items():
                zf = z[idx]
                g = (zf * w[idx, None]).T @ zf
                acc[int(f)] = acc.get(int(f), 0) + g
        rows = []
        iu, ju = np.triu_indices(p + 2)
        for f, g in acc.items():
            rows.append(pd.DataFrame({"fold": f, "i": iu, "j": ju, "v": g[iu, ju]}))
        if rows:
            yield pd.concat(rows, ignore_index=True).astype({"fold": "int32", "i": "int32", "j": "int32"})

    sums = (data.mapInPandas(partial, _GRAM_SCHEMA)
            .groupBy("fold", "i", "j").agg(F.sum("v").alias("v")).collect())
    g = np.zeros((k, p + 2, p + 2))
    for r in sums:
        if 0 <= r["fold"] < k:
            g[r["fold"], r["i"], r["j"]] = r["v"]
            g[r["fold"], r["j"], r["i"]] = r["v"]
    return g


def solve_ridge(g: np.ndarray, alpha: float) -> tuple[float, np.ndarray]:
    """Ridge with a free intercept from a Gram matrix of [1, x, y]."""
    p = g.shape[0] - 2
    sw = g[0, 0]
    if sw <= 0:
        raise ValueError("no rows to fit")
    mx = g[0, 1:p + 1] / sw
    my = g[0, p + 1] / sw
    cxx = g[1:p + 1, 1:p + 1] - sw * np.outer(mx, mx)
    cxy = g[1:p + 1, p + 1] - sw * mx * my
    b = np.linalg.solve(cxx + alpha * np.eye(p), cxy) if p else np.zeros(0)
    return float(my - b @ mx), b


def fit_ridge_folds(df: DataFrame, features: list[str], label: str, fold: str = "fold",
                    k: int = 5, alphas=(1.0,), weight: str | None = None) -> dict[float, RidgeFit]:
    """One ridge model per left-out fold and penalty, from a single data pass."""
    g = fold_grams(df, features, label, fold, k, weight)
    total = g.sum(axis=0)
    out = {}
    for alpha in alphas:
        a = np.zeros(k)
        b = np.zeros((k, len(features)))
        for f in range(k):
            a[f], b[f] = solve_ridge(total - g[f], alpha)
        out[alpha] = RidgeFit(list(features), a, b, float(alpha))
    return out


def ridge_predictions(df: DataFrame, fit: RidgeFit, fold: str = "fold") -> Column:
    """Out-of-fold prediction on train rows, mean of the fold models elsewhere."""
    return (F.when(F.col(roles.SPLIT) == "train", fit.fold_prediction(F.col(fold)))
            .otherwise(fit.mean_prediction()))
