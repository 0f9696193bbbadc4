"""Error metrics over keyed prediction tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens import roles
from shiftlens.functions.rowwise import clip


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over complete pairs; NULL below two pairs or at zero variance."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def mse_columns(y: str = "y", p: str = "p", w: str = "weight") -> list[Column]:
    """n, plain MSE and weighted MSE over rows with a non-NULL prediction."""
    err2 = (F.col(y) - F.col(p)) * (F.col(y) - F.col(p))
    ok = F.col(p).isNotNull() & F.col(y).isNotNull()
    return [
        F.count_if(ok).alias("n"),
        F.avg(F.when(ok, err2)).alias("mse"),
        F.try_divide(F.sum(F.when(ok, F.col(w) * err2)), F.sum(F.when(ok, F.col(w)))).alias("weighted_mse"),
    ]


def labelled(preds: DataFrame, train: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Train predictions joined to labels (y) and, if given, cohort weights."""
    lab = train.select(roles.KEY, F.col(roles.TARGET).alias("y"), roles.COHORT)
    j = preds.join(lab, roles.KEY, "inner")
    if weights is not None:
        j = j.join(weights.select(roles.KEY, "weight"), roles.KEY, "left")
    return j


def score(preds: DataFrame, train: DataFrame, weights: DataFrame, by: list[str] = ("run",),
          bounds: tuple[float, float] | None = (0.0, 100.0)) -> DataFrame:
    """Plain and cohort-weighted MSE of (optionally clipped) train predictions per group."""
    j = labelled(preds.filter(F.col(roles.SPLIT) == "train"), train, weights)
    p = clip(F.col("pred"), *bounds) if bounds else F.col("pred")
    return j.withColumn("p", p).groupBy(*by).agg(*mse_columns())
