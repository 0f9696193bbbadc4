"""Jobs: training-label schemes inside cross-fitting.

Both schemes change only the labels a fold's model is trained on; every
score is measured on the untouched labels of held-out rows, so the schemes are
compared fairly with the plain model on the same folds.

The learner is the tabular ridge. Ridge depends on the data only through
Gram matrices of ``[1, x, y]``, so every inner and outer model comes from
two linear passes over the rows: per-fold Gram sums are computed once, a
model that leaves out folds ``f`` and ``h`` is ``total - G_f - G_h``, and the
changed labels of all folds share one more pass as extra Gram columns.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens import roles
from shiftlens.functions.rowwise import clip
from shiftlens.operators import linear, views, weights
from shiftlens.operators.folds import assign_folds
from shiftlens.operators.metrics import score
from shiftlens.plans.common import Tables
from shiftlens.session import cut_lineage


def _prepared(spark: SparkSession, folder: str, k: int, seed: int):
    t = Tables(spark, folder)
    w = weights.train_weights(t.students)
    rows, feats = views.tabular_view(t.students)
    df = cut_lineage(spark, assign_folds(rows, k, seed))
    return t, w, df, feats


def _report(name: str, preds: dict[str, DataFrame], t: Tables, w: DataFrame) -> None:
    """Print plain and weighted MSE of each variant on the untouched labels."""
    out = {}
    for variant, p in preds.items():
        r = score(p, t.train, w, by=[]).first()
        out[variant] = {"mse": r["mse"], "weighted_mse": r["weighted_mse"]}
    print({name: out})


def _outcome(df: DataFrame, fit: linear.RidgeFit, bounds=(0.0, 100.0)) -> DataFrame:
    p = linear.ridge_predictions(df, fit)
    return df.select(roles.KEY, roles.SPLIT, "fold", (clip(p, *bounds) if bounds else p).alias("pred"))


def _fits(feats: list[str], pairs: list[tuple[float, np.ndarray]], alpha: float) -> linear.RidgeFit:
    return linear.RidgeFit(list(feats), np.array([a for a, _ in pairs]), np.array([b for _, b in pairs]), alpha)


def denoise_labels(spark: SparkSession, folder: str, shrink: float = 0.5, alpha: float = 1.0,
                   k: int = 5, seed: int = 42) -> DataFrame:
    """Ridge trained on labels pulled toward inner-fold predictions.

    For outer fold ``f``, each training row in fold ``h`` gets the label
    ``(1 - shrink) * y + shrink * p``, where ``p`` comes from the model fitted
    without folds ``f`` and ``h`` (an inner cross-fit over the outer training
    rows, so no row ever sees its own label through ``p``). The outer model is
    fitted on these labels and predicts fold ``f``; test rows get the mean of
    the ``k`` outer models. Returns (student_id, split, fold, pred), clipped
    to [0, 100]; the plain and denoised errors are printed.
    """
    t, w, df, feats = _prepared(spark, folder, k, seed)
    plain, denoised_fit = denoised_ridge(df, feats, roles.TARGET, shrink, alpha, k)
    denoised = _outcome(df, denoised_fit)
    _report("denoise_labels", {"plain": _outcome(df, plain), "denoised": denoised}, t, w)
    return denoised


def denoised_ridge(df: DataFrame, feats: list[str], label: str, shrink: float = 0.5, alpha: float = 1.0,
                   k: int = 5) -> tuple[linear.RidgeFit, linear.RidgeFit]:
    """Plain and label-denoised ridge fits per outer fold (see ``denoise_labels``).

    ``df`` has a ``fold`` column on train rows; rows with a NULL feature or
    label are left out of every fit.
    """
    train = df.filter(F.col(roles.SPLIT) == "train")
    g = linear.fold_grams(train, feats, label, "fold", k)
    total = g.sum(axis=0)
    plain = _fits(feats, [linear.solve_ridge(total - g[f], alpha) for f in range(k)], alpha)
    targets = {}
    for f in range(k):
        inner = _fits(feats, [linear.solve_ridge(total - g[f] - g[h], alpha) if h != f
                              else (0.0, np.zeros(len(feats))) for h in range(k)], alpha)
        targets[f"_denoised{f}"] = F.when(F.col("fold") != f, (1.0 - shrink) * F.col(label).cast("double")
                                          + shrink * inner.fold_prediction(F.col("fold"))).otherwise(F.lit(0.0))
    # One pass for all outer folds: the k denoised labels ride along as extra
    # Gram columns; outer fold f drops its own fold's Gram and keeps its label.
    gd = linear.fold_grams(train.withColumns(targets), feats + list(targets), label, "fold", k)
    p = len(feats)
    outer = []
    for f in range(k):
        idx = [*range(p + 1), p + 1 + f]
        outer.append(linear.solve_ridge((gd.sum(axis=0) - gd[f])[np.ix_(idx, idx)], alpha))
    return plain, _fits(feats, outer, alpha)


def pseudo_label(spark: SparkSession, folder: str, alpha: float = 1.0, pseudo_weight: float = 1.0,
                 k: int = 5, seed: int = 42) -> DataFrame:
    """Ridge refitted after adding test rows labelled by each fold's own model.

    Fold ``f``'s model is fitted on the other folds, labels every test row
    with its clipped prediction, and is refitted on the other folds plus
    those test rows (each with weight ``pseudo_weight``). The refitted model
    predicts fold ``f``; test rows get the mean of the refitted models.
    Returns (student_id, split, fold, pred), clipped to [0, 100]; the plain
    and pseudo-labelled errors are printed.
    """
    t, w, df, feats = _prepared(spark, folder, k, seed)
    plain, refit = pseudo_labelled_ridge(df, feats, roles.TARGET, alpha, pseudo_weight, k)
    pseudo = _outcome(df, refit)
    _report("pseudo_label", {"plain": _outcome(df, plain), "pseudo_labelled": pseudo}, t, w)
    return pseudo


def pseudo_labelled_ridge(df: DataFrame, feats: list[str], label: str, alpha: float = 1.0,
                          pseudo_weight: float = 1.0, k: int = 5,
                          bounds=(0.0, 100.0)) -> tuple[linear.RidgeFit, linear.RidgeFit]:
    """Plain and pseudo-label-refitted ridge fits per fold (see ``pseudo_label``)."""
    train = df.filter(F.col(roles.SPLIT) == "train")
    test = df.filter(F.col(roles.SPLIT) == "test")
    g = linear.fold_grams(train, feats, label, "fold", k)
    total = g.sum(axis=0)
    base = [linear.solve_ridge(total - g[f], alpha) for f in range(k)]
    pseudo = {}
    for f in range(k):
        a, b = base[f]
        pred = linear.RidgeFit(list(feats), np.array([a]), np.array([b]), alpha).mean_prediction()
        pseudo[f"_pseudo{f}"] = clip(pred, *bounds) if bounds else pred
    # One pass over the test rows: the k pseudo labels are extra Gram columns.
    gt = linear.fold_grams(test.withColumns(pseudo).withColumn("_one", F.lit(0)).withColumn("_none", F.lit(0.0)),
                           feats + list(pseudo), "_none", "_one", 1)[0]
    p = len(feats)
    refit = []
    for f in range(k):
        idx = [*range(p + 1), p + 1 + f]
        refit.append(linear.solve_ridge(total - g[f] + pseudo_weight * gt[np.ix_(idx, idx)], alpha))
    return _fits(feats, base, alpha), _fits(feats, refit, alpha)
