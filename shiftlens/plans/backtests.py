"""Jobs: how fast predictions age, and on which scale of the target a model does best.

Both compare many linear models that differ in the students they may learn from. All of
them come from one pass over the students, see ``operators.subset_ridge``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens import roles
from shiftlens.functions.rowwise import clip
from shiftlens.operators.folds import fold_of
from shiftlens.operators.metrics import mse_columns
from shiftlens.operators.subset_ridge import CellMoments, cell_moments, group_medians, predicted
from shiftlens.plans.common import Tables
from shiftlens.plans.ensembles import BASE_RUN, weighted_labels
from shiftlens.session import stored
from shiftlens.sources import store as store_io

FOLDS = 5
PENALTY = 10.0


def in_cells(students: DataFrame) -> tuple[DataFrame, list[int | None]]:
    """Labelled students with ``cell``, the place of their year in the returned list times the folds, plus their fold."""
    years = sorted((r[0] for r in students.select(roles.COHORT).distinct().collect()), key=lambda y: (y is None, y))
    table = students.sparkSession.createDataFrame([(y, i) for i, y in enumerate(years)], "_year int, _place int")
    placed = students.join(F.broadcast(table), F.col(roles.COHORT).eqNullSafe(F.col("_year")))
    return placed.withColumn("cell", F.col("_place") * FOLDS + fold_of(F.col(roles.KEY), FOLDS)).drop("_year", "_place"), years


def without_fold(n_years: int, fold: int) -> list[int]:
    return [c for c in range(n_years * FOLDS) if c % FOLDS != fold]


def forward_year_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Errors in each year of models that know earlier years only, beside those of models that know all years.

    ``bias`` tells whether later students are rated too high. NULL years are only known to the models of all years."""
    t = Tables(spark, folder)
    students = t.train.where(F.col(roles.TARGET).isNotNull()).select(roles.KEY, roles.COHORT, roles.TARGET, *[c for c in t.numeric_columns() if c != roles.COHORT])
    rows, years = in_cells(students)
    rows = stored(rows, "students-in-cells")
    moments = cell_moments(rows, t.numeric_columns(), [roles.TARGET], "cell", len(years) * FOLDS)
    known = [y for y in years if y is not None]
    groups = {f"until {y}": list(range((i + 1) * FOLDS)) for i, y in enumerate(known[:-1])}
    groups |= {f"without {f}": without_fold(len(years), f) for f in range(FOLDS)}
    medians = group_medians(rows, moments.gappy, "cell", groups)
    models = {g: moments.solve(cells, moments.label_sums(roles.TARGET, cells), medians[g], PENALTY) for g, cells in groups.items()}
    uses = [(i * FOLDS + f, past, year, moments.count(groups[f"until {past}"]), models[f"until {past}"], models[f"without {f}"])
            for i, year in enumerate(known) for past in known[:i] for f in range(FOLDS)]
    uses = spark.createDataFrame(uses, "cell int, fit_until int, scored_year int, n_fit long, past array<double>, full array<double>")
    scored = rows.select("cell", F.col(roles.TARGET).alias("y"), moments.inputs().alias("inputs")).join(F.broadcast(uses), "cell")
    off = {name: clip(predicted(F.col(name), F.col("inputs"))) - F.col("y") for name in ("past", "full")}
    return scored.select("fit_until", "scored_year", "n_fit", *[e.alias(name) for name, e in off.items()]).groupBy("fit_until", "scored_year", "n_fit").agg(
        F.count(F.lit(1)).alias("n_scored"), F.avg(F.col("past") ** 2).alias("past_mse"), F.avg(F.col("full") ** 2).alias("full_mse"), F.avg("past").alias("bias"))


def year_scales(moments: CellMoments, cells: list[int], n_years: int) -> list[tuple[float, float]]:
    """Mean and deviation of the score in each year among the students of ``cells``; those of all of them where a year has none."""
    def scale(part: list[int]) -> tuple[float, float] | None:
        n = moments.count(part)
        if not n:
            return None
        mean = moments.label_sums("y", part)[0] / n
        spread = moments.label_sums("y2", part)[0] / n - mean**2
        return float(mean), float(np.sqrt(spread)) if spread > 1e-12 * max(1.0, mean**2) else 1.0

    general = scale(cells) or (0.0, 1.0)
    return [scale([c for c in cells if c // FOLDS == year]) or general for year in range(n_years)]


def compare_target_scales(spark: SparkSession, folder: str, base: str = BASE_RUN) -> DataFrame:
    """Errors of one model that learns the score as it is, standardised per year, as a logit, or as a ratio to a stored run.

    Every prediction is brought back to the score's own scale. The run must be complete."""
    t = Tables(spark, folder)
    if base not in store_io.complete_run_names(t.latest.where(F.col("run") == base), t.students):
        raise ValueError(f"run {base} is not complete")
    run = t.latest.where((F.col("run") == base) & (F.col(roles.SPLIT) == "train")).select(roles.KEY, clip(F.col("pred"), 1.0, 100.0).alias("base"))
    students = t.train.where(F.col(roles.TARGET).isNotNull()).select(roles.KEY, F.col(roles.TARGET).alias("y"), *t.numeric_columns())
    share = clip(F.col("y") / 100, 0.005, 0.995)
    rows, years = in_cells(students.join(run, roles.KEY).join(weighted_labels(t).select(roles.KEY, "weight"), roles.KEY))
    rows = stored(rows.withColumns({"y2": F.col("y") ** 2, "logit": F.ln(share / (1 - share)), "ratio": F.col("y") / F.col("base")}), "students-in-cells")
    moments = cell_moments(rows, ["base", *t.numeric_columns()], ["y", "y2", "logit", "ratio"], "cell", len(years) * FOLDS)
    groups = {str(f): without_fold(len(years), f) for f in range(FOLDS)}
    medians = group_medians(rows, moments.gappy, "cell", groups)
    uses = []
    for f in range(FOLDS):
        cells = groups[str(f)]
        fit = lambda products: moments.solve(cells, products, medians[str(f)], PENALTY)
        by_year = year_scales(moments, cells, len(years))
        ones = lambda c: moments.grams[c, :1 + len(moments.numbers) + len(moments.gappy), 0]
        standard = sum((moments.label_sums("y", [c]) - by_year[c // FOLDS][0] * ones(c)) / by_year[c // FOLDS][1] for c in cells)
        models = {"plain": fit(moments.label_sums("y", cells)), "year_z": fit(standard), "logit": fit(moments.label_sums("logit", cells)), "ratio": fit(moments.label_sums("ratio", cells))}
        uses += [(i * FOLDS + f, scale, model, *by_year[i]) for i in range(len(years)) for scale, model in models.items()]
    uses = spark.createDataFrame(uses, "cell int, scale string, model array<double>, mean double, deviation double")
    raw, scale = F.col("raw"), F.col("scale")
    back = (F.when(scale == "year_z", raw * F.col("deviation") + F.col("mean")).when(scale == "logit", 100 / (1 + F.exp(-raw)))
            .when(scale == "ratio", raw * F.col("base")).otherwise(raw))
    scored = rows.select("cell", "y", "base", "weight", moments.inputs().alias("inputs")).join(F.broadcast(uses), "cell").withColumn("raw", predicted(F.col("model"), F.col("inputs")))
    return scored.select("scale", "y", "weight", clip(back).alias("p")).groupBy("scale").agg(*mse_columns()).drop("n")
