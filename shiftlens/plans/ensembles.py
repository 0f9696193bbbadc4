"""Jobs: bagging, blending, residual steps and per-cohort calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens import roles
from shiftlens.functions.rowwise import clip
from shiftlens.operators import ensemble, weights
from shiftlens.operators.folds import fold_of
from shiftlens.operators.huber import apply_lines, fit_group_huber
from shiftlens.operators.linear import RidgeFit, fold_grams
from shiftlens.operators.metrics import mse_columns
from shiftlens.operators.simplex import simplex_qp
from shiftlens.plans.common import Tables
from shiftlens.plans.sql_fragments import BASE_STORE, clip_sql
from shiftlens.plans.store_jobs import checked_export
from shiftlens.session import new_folder, stored
from shiftlens.sources import store as store_io

BLEND_MIX = {"gbm_leaf_base": 0.75, "ridge_both_a10": 0.25}
GRID_RUNS = ["gbm_leaf_base", "gbm_depth_s0", "ridge_both_a10", "text_enc_s0"]
BASE_RUN, RESIDUAL_RUN = "gbm_leaf_base", "residual_text"
CALIBRATED_RUN = "gbm_leaf_base"


def weighted_labels(t: Tables) -> DataFrame:
    w = weights.train_weights(t.students)
    return t.train.select(roles.KEY, F.col(roles.TARGET).alias("y"), roles.COHORT).join(
        w.select(roles.KEY, "weight"), roles.KEY)


def components(t: Tables, report: bool = True) -> tuple[DataFrame, list[str]]:
    rows, rep = ensemble.bag(t.latest, t.bags)
    if report:
        for r in rep:
            if not r["usable"]:
                print(f"component {r['component']} unusable: {r['reason']}")
    return rows, [r["component"] for r in rep if r["usable"]]


def complete_components(t: Tables) -> tuple[DataFrame, list[str], list[str]]:
    """Components whose runs are all complete, with the names of all complete runs; those left out are reported."""
    complete = store_io.complete_run_names(t.latest, t.students)
    partial = {r["component"]: r["runs"] for r in t.bags.where(~F.col("run").isin(complete)).groupBy("component")
               .agg(F.sort_array(F.collect_set("run")).alias("runs")).collect()}
    for name in sorted(partial):
        print(f"component {name} left out: incomplete runs {partial[name]}")
    rows, report = ensemble.bag(t.latest.where(F.col("run").isin(complete)), t.bags.where(~F.col("component").isin(list(partial))))
    return rows, [r["component"] for r in report if r["usable"]], complete


def bag_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each usable component's runs per student; unusable ones are reported."""
    rows, _ = components(Tables(spark, folder))
    return rows


def _bag_sql():
    return f"""{BASE_STORE},
m AS (SELECT DISTINCT component, run FROM bag_members),
g AS (SELECT m.component, l.split, l.student_id, avg(l.pred) AS pred, count(l.pred) AS nn, count(*) AS n
      FROM latest l JOIN m USING (run) GROUP BY ALL),
sizes AS (SELECT component, count(*) AS k, count(*) FILTER (WHERE run NOT IN (SELECT run FROM latest)) AS missing FROM m GROUP BY 1),
ok AS (SELECT component FROM g JOIN sizes USING (component) GROUP BY component, k, missing
       HAVING missing = 0 AND min(nn) = k AND sum(n - nn) = 0)
SELECT component, split, student_id, pred FROM g WHERE component IN (SELECT component FROM ok)"""


BAG_RUNS_SQL = _bag_sql()


def apply_blend(spark: SparkSession, folder: str, mix: dict[str, float] | None = None,
                bounds: tuple[float, float] | None = (0.0, 100.0)) -> DataFrame:
    """A fixed weighted sum of runs as a new run (0.75 / 0.25 by default), clipped."""
    t = Tables(spark, folder)
    return ensemble.weighted_sum(t.latest, mix or BLEND_MIX, bounds=bounds)


APPLY_BLEND_SQL = f"""{BASE_STORE}
SELECT student_id, split, {clip_sql('sum(CASE run ' + ' '.join(f"WHEN '{k}' THEN {v}" for k, v in BLEND_MIX.items()) + ' END * pred)')} AS pred
FROM latest WHERE run IN ({', '.join(repr(k) for k in BLEND_MIX)}) GROUP BY student_id, split"""


def blend_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Simplex weights of the usable components minimising cohort-weighted
    MSE of the unclipped mix (one moments pass, then a K x K problem)."""
    t = Tables(spark, folder)
    rows, names = components(t)
    wide = ensemble.wide_train(rows, names, weighted_labels(t), name_col="component")
    w, loss = ensemble.fit_blend(wide, names)
    return spark.createDataFrame([(c, w[c], loss) for c in names], "component string, weight double, loss double")


def grid_blend(spark: SparkSession, folder: str, runs: list[str] | None = None) -> DataFrame:
    """Best 0.1-grid simplex mix of four runs by weighted MSE of the clipped mix.

    A labelled student without a prediction of any of the four is an error."""
    t = Tables(spark, folder)
    runs = runs or GRID_RUNS
    wide = ensemble.wide_train(store_io.load_runs(t.store, runs), runs, weighted_labels(t))
    losses = ensemble.grid_losses(wide, runs)
    best = min(losses, key=lambda r: (r[1], tuple(-x for x in r[0])))
    return spark.createDataFrame([(*best[0], best[1])], "w1 double, w2 double, w3 double, w4 double, loss double")


def _grid_sql():
    p = [f"max(CASE WHEN run = '{r}' THEN pred END) AS p{i + 1}" for i, r in enumerate(GRID_RUNS)]
    mix = "w1 * p1 + w2 * p2 + w3 * p3 + w4 * p4"
    return f"""{BASE_STORE},
g AS (SELECT a / 10 AS w1, b / 10 AS w2, c / 10 AS w3, (10 - a - b - c) / 10 AS w4
      FROM range(11) t1(a), range(11) t2(b), range(11) t3(c) WHERE a + b + c <= 10),
wide AS (SELECT student_id, {', '.join(p)} FROM latest WHERE split = 'train' GROUP BY student_id),
m AS (SELECT wide.*, tr.career_success_score AS y, cw.weight FROM wide JOIN tr USING (student_id) JOIN cw USING (application_year)
      WHERE p1 IS NOT NULL AND p2 IS NOT NULL AND p3 IS NOT NULL AND p4 IS NOT NULL AND y IS NOT NULL)
SELECT w1, w2, w3, w4, sum(weight * (y - {clip_sql(mix)}) ** 2) / sum(weight) AS loss
FROM g, m GROUP BY ALL ORDER BY loss, w1 DESC, w2 DESC, w3 DESC, w4 DESC LIMIT 1"""


GRID_BLEND_SQL = _grid_sql()

ALPHAS = [i / 20 for i in range(21)]


def residual_alpha(spark: SparkSession, folder: str, base: str = BASE_RUN, residual: str = RESIDUAL_RUN) -> DataFrame:
    """Weighted MSE of base + alpha * residual over 21 alphas; best flagged.

    A labelled student without either prediction is an error."""
    t = Tables(spark, folder)
    wide = ensemble.wide_train(store_io.load_runs(t.store, [base, residual]), [base, residual], weighted_labels(t))
    losses = ensemble.residual_losses(wide, base, residual, ALPHAS)
    best = min(range(len(ALPHAS)), key=lambda i: (losses[i], ALPHAS[i]))
    return spark.createDataFrame([(a, l, i == best) for i, (a, l) in enumerate(zip(ALPHAS, losses))],
                                 "alpha double, loss double, best boolean")


RESIDUAL_ALPHA_SQL = f"""{BASE_STORE},
wide AS (SELECT student_id, max(CASE WHEN run = '{BASE_RUN}' THEN pred END) AS b,
  max(CASE WHEN run = '{RESIDUAL_RUN}' THEN pred END) AS r FROM latest WHERE split = 'train' GROUP BY 1),
m AS (SELECT wide.*, tr.career_success_score AS y, cw.weight FROM wide JOIN tr USING (student_id) JOIN cw USING (application_year)
      WHERE b IS NOT NULL AND r IS NOT NULL AND y IS NOT NULL),
a AS (SELECT i / 20 AS alpha FROM range(21) t(i)),
l AS (SELECT alpha, sum(weight * (y - b - alpha * r) ** 2) / sum(weight) AS loss FROM a, m GROUP BY alpha)
SELECT alpha, loss, row_number() OVER (ORDER BY loss, alpha) = 1 AS best FROM l"""


def calibrate(preds: DataFrame, students: DataFrame, fit_labels: DataFrame, epsilon: float = 1.5,
              min_rows: int = 50) -> DataFrame:
    """Per-cohort Huber line fitted on train rows, applied to all rows, clipped."""
    rows = preds.join(students.select(roles.KEY, roles.COHORT), roles.KEY)
    fit = rows.filter(F.col(roles.SPLIT) == "train").join(fit_labels.select(roles.KEY, "y"), roles.KEY)
    lines = fit_group_huber(fit, roles.COHORT, "pred", "y", epsilon, min_rows)
    return rows.select(roles.KEY, roles.SPLIT, F.col(roles.COHORT).cast("int"),
                       clip(apply_lines(lines, F.col(roles.COHORT), F.col("pred"))).alias("pred"))


def cohort_calibration(spark: SparkSession, folder: str, run: str = CALIBRATED_RUN) -> DataFrame:
    """Per application year, a robust line from a run's OOF predictions to the
    target, applied to both splits and clipped; small years pass through."""
    t = Tables(spark, folder)
    preds = store_io.load_runs(t.store, [run]).select(roles.KEY, roles.SPLIT, "pred")
    lab = t.train.select(roles.KEY, F.col(roles.TARGET).alias("y"))
    return calibrate(preds, t.students, lab)


def cross_fitted_gain(preds: DataFrame, labels: DataFrame, k: int = 5, seed: int = 7,
                      epsilon: float = 1.5, min_rows: int = 50) -> tuple[float, float]:
    """Weighted MSE of clipped predictions before and after per-cohort
    calibration fitted on the other folds' rows.

    Each train row is copied to the k - 1 folds it helps fit, and all
    (fold, cohort) lines are fitted together.
    """
    tr = (preds.filter(F.col(roles.SPLIT) == "train").join(labels, roles.KEY)
          .withColumn("_fold", fold_of(F.col(roles.KEY), k, seed)))
    fits = (tr.withColumn("_target", F.explode(F.array(*[F.lit(f) for f in range(k)])))
            .filter(F.col("_target") != F.col("_fold"))
            .withColumn("_g", F.concat_ws(":", F.col("_target").cast("string"), F.col(roles.COHORT).cast("string"))))
    lines = fit_group_huber(fits, "_g", "pred", "y", epsilon, min_rows)
    g = F.concat_ws(":", F.col("_fold").cast("string"), F.col(roles.COHORT).cast("string"))
    out = tr.withColumn("p", clip(F.col("pred"))).withColumn("_cal", clip(apply_lines(lines, g, F.col("pred"))))
    r = out.agg(mse_columns("y", "p")[2].alias("before"), mse_columns("y", "_cal")[2].alias("after")).first()
    return float(r["before"]), float(r["after"])


def calibration_gain(spark: SparkSession, folder: str, run: str = CALIBRATED_RUN) -> DataFrame:
    """Cross-fitted (seed-7 folds) weighted MSE before and after calibration."""
    t = Tables(spark, folder)
    preds = store_io.load_runs(t.store, [run]).select(roles.KEY, roles.SPLIT, "pred")
    before, after = cross_fitted_gain(preds, weighted_labels(t))
    return spark.createDataFrame([(before, after)], "weighted_mse_before double, weighted_mse_after double")


def add_residual(blend: DataFrame, residual: DataFrame, labels: DataFrame) -> tuple[DataFrame, float]:
    """``blend`` plus the share of ``residual``, out of 0, 0.05 to 1, with the lowest weighted error on labelled rows."""
    both = blend.select(roles.KEY, roles.SPLIT, F.col("pred").alias("blend")).join(residual.select(roles.KEY, F.col("pred").alias("residual")), roles.KEY)
    losses = ensemble.residual_losses(both.where(F.col(roles.SPLIT) == "train").join(labels, roles.KEY), "blend", "residual", ALPHAS)
    alpha = ALPHAS[int(np.argmin(losses))]
    return both.select(roles.KEY, roles.SPLIT, (F.col("blend") + alpha * F.col("residual")).alias("pred")), alpha


def blend_and_calibrate(spark: SparkSession, folder: str, run_name: str = "blend_calibrated") -> DataFrame:
    """Bag complete runs into components, fit simplex blend weights, save the blend as a
    run, add the residual run at its best step, report the cross-fitted calibration gain,
    calibrate per year and export validated test scores."""
    t = Tables(spark, folder)
    rows, names, complete = complete_components(t)
    labels = stored(weighted_labels(t), "weighted-labels")
    wide = ensemble.wide_train(rows, names, labels, name_col="component")
    w, loss = ensemble.fit_blend(wide, names)
    print({"blend_weights": w, "blend_loss": loss})
    blend = ensemble.weighted_sum(rows, w, name_col="component")
    store = store_io.lasting_store(spark, folder)
    store_io.save_run(spark, store, blend.withColumn("fold", F.lit(None).cast("int")), run_name)
    final = store_io.read_store(spark, store, [run_name]).select(roles.KEY, roles.SPLIT, "pred")
    if RESIDUAL_RUN in complete:
        final, alpha = add_residual(final, t.latest.where(F.col("run") == RESIDUAL_RUN), labels)
        print({"residual_step": alpha})
    final = stored(final, "corrected-blend")
    before, after = cross_fitted_gain(final, labels)
    print({"calibration_gain": {"weighted_mse_before": before, "weighted_mse_after": after}})
    cal = calibrate(final, t.students, labels.select(roles.KEY, "y"))
    return checked_export(cal.filter(F.col(roles.SPLIT) == "test"), t.test, new_folder(spark, "export"), target="score")


STAGES = ("best_component", "blend", "residual", "calibrated")


def ensemble_choices(gram: np.ndarray) -> np.ndarray:
    """Coefficients of the first three stages, from a Gram matrix of [1, components in name order, residual, label]."""
    p, r, y = gram[1:-2, 1:-2], gram[-2], gram[-1]
    errors = p - y[1:-2] - y[1:-2][:, None] + y[-1]
    best = np.zeros(len(p))
    best[int(np.argmin(np.diag(errors)))] = 1.0
    mix = simplex_qp(errors)
    # what is left of the error after a step adds to it a square and takes away twice the overlap
    overlap = r[-1] - mix @ r[1:-2]
    alpha = ALPHAS[int(np.argmin([a * a * r[-2] - 2 * a * overlap for a in ALPHAS]))]
    return np.array([[*best, 0.0], [*mix, 0.0], [*mix, alpha]])


def stage_errors(wide: DataFrame, names: list[str], residual: str, k: int = 5, seed: int = 7) -> DataFrame:
    """``stage``, ``fitted_mse`` and ``nested_mse`` of an ensemble's steps.

    ``wide`` has a row per labelled student with the predictions ``names`` and ``residual``, ``y``, ``weight`` and the
    cohort. One pass gives each fold's products, from which all choices are made once on all rows and once without each fold.
    The lines of all these versions are fitted together.
    """
    rows = stored(wide.withColumn("fold", fold_of(F.col(roles.KEY), k, seed)), "stage-rows")
    inputs = [*names, residual]
    # the columns are renamed, as run names may hold any character
    plain = rows.select(roles.KEY, roles.COHORT, "y", "weight", "fold", *[F.col(f"`{n}`").cast("double").alias(f"x{i}") for i, n in enumerate(inputs)])
    features = [f"x{i}" for i in range(len(inputs))]
    grams = fold_grams(plain, features, "y", "fold", k, "weight")
    versions = [ensemble_choices(grams.sum(0) - g) for g in grams] + [ensemble_choices(grams.sum(0))]
    stage = [RidgeFit(features, np.zeros(k + 1), np.array([v[i] for v in versions]), 0.0) for i in range(3)]

    # version f leaves out fold f; version k leaves out none
    version = F.explode(F.array(*[F.lit(f) for f in range(k + 1)])).alias("version")
    copies = plain.select("*", version).withColumns({f"stage{i}": s.fold_prediction(F.col("version")) for i, s in enumerate(stage)})
    group = F.concat_ws(":", "version", F.col(roles.COHORT).cast("string"))
    copies = stored(copies.select("fold", "version", "y", "weight", group.alias("group"), "stage0", "stage1", "stage2"), "stage-versions")
    lines = fit_group_huber(copies.where("fold != version"), "group", "stage2", "y")
    preds = [F.col("stage0"), F.col("stage1"), F.col("stage2"), apply_lines(lines, F.col("group"), F.col("stage2"))]
    error = lambda pred, chosen: F.sum(F.when(chosen, F.col("weight") * (F.col("y") - clip(pred)) ** 2)) / F.sum(F.when(chosen, F.col("weight")))
    out = copies.agg(*[error(p, c).alias(f"{n}{i}") for i, p in enumerate(preds) for n, c in (("fitted", F.col("version") == k), ("nested", F.col("version") == F.col("fold")))]).first()
    return rows.sparkSession.createDataFrame([(s, out[f"fitted{i}"], out[f"nested{i}"]) for i, s in enumerate(STAGES)], "stage string, fitted_mse double, nested_mse double")


def nested_blend_error(spark: SparkSession, folder: str) -> DataFrame:
    """How much each ensemble step gains on rows that took no part in its choices, beside what it seems to gain."""
    t = Tables(spark, folder)
    rows, names, complete = complete_components(t)
    if len(names) < 2 or RESIDUAL_RUN not in complete:
        raise ValueError(f"needs two complete components and {RESIDUAL_RUN}, found {names}")
    residual = t.latest.where(F.col("run") == RESIDUAL_RUN).select(F.lit(RESIDUAL_RUN).alias("component"), roles.SPLIT, roles.KEY, "pred")
    wide = ensemble.wide_train(rows.unionByName(residual), [*names, RESIDUAL_RUN], weighted_labels(t), name_col="component")
    return stage_errors(wide, names, RESIDUAL_RUN)
