"""Jobs over the prediction store: cleaning, loading, coverage, scoring,
saving, exporting and logging runs."""

from __future__ import annotations

import datetime as _dt

import numpy as np

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens import roles
from shiftlens.functions.rowwise import clip
from shiftlens.operators import weights
from shiftlens.operators.metrics import mse_columns, pearson
from shiftlens.operators.pairwise import pairwise_moments
from shiftlens.operators.quantiles import exact_quantiles
from shiftlens.plans.common import Tables
from shiftlens.plans.sql_fragments import BASE_STORE, LATEST, clip_sql
from shiftlens.session import new_folder, stored
from shiftlens.sources import store as store_io

DEFAULT_RUN = "gbm_leaf_base"
LOAD_RUNS = ["gbm_leaf_base", "ridge_word_a1", "mlp_wide"]
MATRIX_RUNS = ["gbm_leaf_base", "gbm_leaf_s1", "ridge_word_a1"]


def clean_run_store(spark: SparkSession, folder: str) -> DataFrame:
    """Latest write of every run, exact repeats collapsed."""
    return Tables(spark, folder).latest


CLEAN_RUN_STORE_SQL = f"WITH {LATEST} SELECT * FROM latest"


def load_runs(spark: SparkSession, folder: str, runs: list[str] = LOAD_RUNS) -> DataFrame:
    """Rows of the named runs' latest writes; a missing name is an error."""
    t = Tables(spark, folder)
    return store_io.load_runs(t.store, runs).select(*store_io.RUN_COLUMNS)


LOAD_RUNS_SQL = (f"WITH {LATEST} SELECT run, split, student_id, fold, pred FROM latest "
                 f"WHERE run IN ({', '.join(repr(r) for r in LOAD_RUNS)})")


def complete_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored run: students with a prediction per split, and completeness."""
    t = Tables(spark, folder)
    return store_io.run_coverage(t.latest, t.split_keys())


COMPLETE_RUNS_SQL = f"""{BASE_STORE},
j AS (SELECT l.*, st.split AS home FROM latest l LEFT JOIN st USING (student_id))
SELECT run,
  count(DISTINCT CASE WHEN pred IS NOT NULL AND split = 'train' THEN student_id END) AS n_train,
  count(DISTINCT CASE WHEN pred IS NOT NULL AND split = 'test' THEN student_id END) AS n_test,
  (count(*) FILTER (WHERE pred IS NOT NULL AND split = home AND split = 'train') = (SELECT count(*) FROM tr)
   AND count(*) FILTER (WHERE pred IS NOT NULL AND split = home AND split = 'test') = (SELECT count(*) FROM te)
   AND count(*) = (SELECT count(*) FROM st)) AS complete
FROM j GROUP BY run"""


def _scored_rows(t: Tables) -> DataFrame:
    """Latest store rows left-joined to train labels and cohort weights."""
    w = weights.train_weights(t.students)
    lab = t.train.select(roles.KEY, F.col(roles.TARGET).alias("y"), roles.COHORT).join(
        w.select(roles.KEY, "weight"), roles.KEY, "left")
    return t.latest.filter(F.col(roles.SPLIT) == "train").join(lab, roles.KEY, "left")


def score_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Plain and cohort-weighted MSE of every run's clipped train predictions."""
    t = Tables(spark, folder)
    j = _scored_rows(t).withColumn("p", clip(F.col("pred")))
    return j.groupBy("run").agg(*mse_columns())


SCORE_RUNS_SQL = f"""{BASE_STORE},
j AS (SELECT l.run, tr.career_success_score AS y, {clip_sql('l.pred')} AS p, cw.weight
      FROM latest l LEFT JOIN tr USING (student_id) LEFT JOIN cw USING (application_year)
      WHERE l.split = 'train')
SELECT run, count(*) FILTER (WHERE p IS NOT NULL AND y IS NOT NULL) AS n,
  avg(CASE WHEN p IS NOT NULL AND y IS NOT NULL THEN (y - p) * (y - p) END) AS mse,
  sum(CASE WHEN p IS NOT NULL AND y IS NOT NULL THEN weight * (y - p) * (y - p) END)
    / sum(CASE WHEN p IS NOT NULL AND y IS NOT NULL THEN weight END) AS weighted_mse
FROM j GROUP BY run"""


def cohort_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored run and application year: scored rows, MSE of the clipped
    train predictions, the year's cohort weight and the year's share of the
    run's weighted squared error, to show which years drive the
    shift-weighted score.

    One aggregate per (run, year) with map-side combining; the per-run total
    is a window over that small table only."""
    t = Tables(spark, folder)
    j = (_scored_rows(t).withColumn("p", clip(F.col("pred")))
         .filter(F.col("p").isNotNull() & F.col("y").isNotNull())
         .withColumn("e2", (F.col("y") - F.col("p")) * (F.col("y") - F.col("p"))))
    per = j.groupBy("run", roles.COHORT).agg(
        F.count(F.lit(1)).alias("n"), F.avg("e2").alias("mse"), F.max("weight").alias("weight"),
        F.sum(F.col("weight") * F.col("e2")).alias("_wse"))
    total = F.sum("_wse").over(Window.partitionBy("run"))
    return per.select("run", F.col(roles.COHORT).cast("int").alias(roles.COHORT), "n", "mse", "weight",
                      F.try_divide(F.col("_wse"), total).alias("error_share"))


COHORT_ERRORS_SQL = f"""{BASE_STORE},
j AS (SELECT l.run, tr.application_year, tr.career_success_score AS y, {clip_sql('l.pred')} AS p, cw.weight
      FROM latest l LEFT JOIN tr USING (student_id) LEFT JOIN cw USING (application_year)
      WHERE l.split = 'train'),
per AS (SELECT run, application_year, count(*) AS n, avg((y - p) * (y - p)) AS mse, max(weight) AS weight,
        sum(weight * (y - p) * (y - p)) AS wse
        FROM j WHERE p IS NOT NULL AND y IS NOT NULL GROUP BY run, application_year)
SELECT run, CAST(application_year AS INTEGER) AS application_year, n, mse, weight,
  CASE WHEN sum(wse) OVER (PARTITION BY run) = 0 THEN NULL ELSE wse / sum(wse) OVER (PARTITION BY run) END AS error_share
FROM per"""


def fold_scores(spark: SparkSession, folder: str) -> DataFrame:
    """MSE (raw and clipped) and Pearson r per run and fold."""
    t = Tables(spark, folder)
    lab = t.train.select(roles.KEY, F.col(roles.TARGET).alias("y"))
    j = (t.latest.filter((F.col(roles.SPLIT) == "train") & F.col("pred").isNotNull())
         .join(lab, roles.KEY, "inner"))
    e = F.col("y") - F.col("pred")
    ec = F.col("y") - clip(F.col("pred"))
    return j.groupBy("run", "fold").agg(
        F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"), F.avg(ec * ec).alias("mse_clipped"),
        pearson(F.col("pred"), F.col("y")).alias("corr"))


FOLD_SCORES_SQL = f"""WITH {LATEST.replace('latest AS', 'latest AS', 1)}, tr AS (SELECT DISTINCT * FROM train_profiles),
j AS (SELECT l.run, l.fold, l.pred, tr.career_success_score AS y FROM latest l JOIN tr USING (student_id)
      WHERE l.split = 'train' AND l.pred IS NOT NULL)
SELECT run, fold, count(*) AS n, avg((y - pred) * (y - pred)) AS mse,
  avg((y - {clip_sql('pred')}) * (y - {clip_sql('pred')})) AS mse_clipped,
  CASE WHEN regr_count(y, pred) >= 2 AND regr_sxx(y, pred) > 0 AND regr_syy(y, pred) > 0
       THEN regr_sxy(y, pred) / sqrt(regr_sxx(y, pred) * regr_syy(y, pred)) END AS corr
FROM j GROUP BY run, fold"""


def subset_r2(spark: SparkSession, folder: str, min_year: int = 2022) -> DataFrame:
    """R^2 of each run on train students with application_year >= min_year."""
    t = Tables(spark, folder)
    lab = t.train.select(roles.KEY, F.col(roles.TARGET).alias("y"), roles.COHORT)
    j = t.latest.join(lab, roles.KEY, "left")
    ok = ((F.col(roles.SPLIT) == "train") & F.col("pred").isNotNull() & F.col("y").isNotNull()
          & (F.col(roles.COHORT) >= min_year))
    e2 = (F.col("y") - F.col("pred")) ** 2
    return j.groupBy("run").agg(
        F.count_if(ok).alias("n"),
        (F.lit(1.0) - F.try_divide(F.avg(F.when(ok, e2)),
                                   F.when(F.var_pop(F.when(ok, F.col("y"))) > 0,
                                          F.var_pop(F.when(ok, F.col("y")))))).alias("r2"))


SUBSET_R2_SQL = f"""WITH {LATEST}, tr AS (SELECT DISTINCT * FROM train_profiles),
j AS (SELECT l.run, l.pred, tr.career_success_score AS y,
        (l.split = 'train' AND l.pred IS NOT NULL AND tr.career_success_score IS NOT NULL
         AND tr.application_year >= 2022) AS ok
      FROM latest l LEFT JOIN tr USING (student_id))
SELECT run, count(*) FILTER (WHERE ok) AS n,
  1 - avg(CASE WHEN ok THEN (y - pred) * (y - pred) END)
      / nullif(var_pop(CASE WHEN ok THEN y END), 0) AS r2
FROM j GROUP BY run"""


def run_leaderboard(spark: SparkSession, folder: str, top: int = 15) -> DataFrame:
    """Complete runs ranked by cohort-weighted MSE of clipped predictions."""
    t = Tables(spark, folder)
    cov = store_io.run_coverage(t.latest, t.split_keys()).filter("complete").select("run")
    sc = _scored_rows(t).join(cov, "run", "left_semi").withColumn("p", clip(F.col("pred")))
    agg = sc.groupBy("run").agg(*mse_columns())
    w = Window.orderBy(F.col("weighted_mse").asc(), F.col("run").asc())
    return (agg.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
            .select("rank", "run", "weighted_mse", "mse"))


RUN_LEADERBOARD_SQL = f"""{BASE_STORE},
j AS (SELECT l.*, st.split AS home FROM latest l LEFT JOIN st USING (student_id)),
complete AS (SELECT run FROM j GROUP BY run HAVING
   count(*) FILTER (WHERE pred IS NOT NULL AND split = home AND split = 'train') = (SELECT count(*) FROM tr)
   AND count(*) FILTER (WHERE pred IS NOT NULL AND split = home AND split = 'test') = (SELECT count(*) FROM te)
   AND count(*) = (SELECT count(*) FROM st)),
s AS (SELECT l.run, tr.career_success_score AS y, {clip_sql('l.pred')} AS p, cw.weight
      FROM latest l JOIN complete USING (run) JOIN tr USING (student_id) LEFT JOIN cw USING (application_year)
      WHERE l.split = 'train'),
a AS (SELECT run, sum(weight * (y - p) * (y - p)) / sum(weight) AS weighted_mse, avg((y - p) * (y - p)) AS mse
      FROM s GROUP BY run)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY weighted_mse, run) AS INTEGER) AS rank,
  run, weighted_mse, mse FROM a) WHERE rank <= 15"""


def _run_train_rows(t: Tables, run: str) -> DataFrame:
    lab = t.train.select(roles.KEY, F.col(roles.TARGET).alias("y"))
    rows = store_io.load_runs(t.store, [run])
    return (rows.filter((F.col(roles.SPLIT) == "train") & F.col("pred").isNotNull())
            .join(lab, roles.KEY, "inner"))


def reliability_bins(spark: SparkSession, folder: str, run: str = DEFAULT_RUN,
                     lo: float = 40.0, hi: float = 100.0, bins: int = 12) -> DataFrame:
    """Mean prediction and target per left-closed prediction bin over [lo, hi)."""
    t = Tables(spark, folder)
    width = (hi - lo) / bins
    j = _run_train_rows(t, run).filter((F.col("pred") >= lo) & (F.col("pred") < hi))
    b = (F.floor((F.col("pred") - lo) / width) + 1).cast("int")
    return (j.withColumn("bin", F.least(b, F.lit(bins))).groupBy("bin")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("pred").alias("mean_pred"), F.avg("y").alias("mean_target")))


def _run_rows_sql(run: str) -> str:
    return (f"WITH {LATEST}, tr AS (SELECT DISTINCT * FROM train_profiles), "
            f"j AS (SELECT l.pred, tr.career_success_score AS y FROM latest l JOIN tr USING (student_id) "
            f"WHERE l.run = '{run}' AND l.split = 'train' AND l.pred IS NOT NULL)")


RELIABILITY_BINS_SQL = f"""{_run_rows_sql(DEFAULT_RUN)}
SELECT CAST(least(floor((pred - 40) / 5) + 1, 12) AS INTEGER) AS bin, count(*) AS n,
  avg(pred) AS mean_pred, avg(y) AS mean_target
FROM j WHERE pred >= 40 AND pred < 100 GROUP BY 1"""

SHRINK_EDGES = [0.0, 50.0, 70.0, 85.0, 95.0, 100.1]


def shrinkage_bins(spark: SparkSession, folder: str, run: str = DEFAULT_RUN,
                   edges: list[float] = SHRINK_EDGES) -> DataFrame:
    """Mean prediction per left-closed target band against the band midpoint."""
    t = Tables(spark, folder)
    j = _run_train_rows(t, run)
    band = None
    for a, b in zip(edges[:-1], edges[1:]):
        cond = (F.col("y") >= a) & (F.col("y") < b)
        band = F.when(cond, F.lit(a)) if band is None else band.when(cond, F.lit(a))
    mids = F.create_map(*[x for a, b in zip(edges[:-1], edges[1:]) for x in (F.lit(a), F.lit((a + b) / 2))])
    return (j.withColumn("lower", band).filter(F.col("lower").isNotNull()).groupBy("lower")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("pred").alias("mean_pred"), F.avg("y").alias("mean_target"))
            .select("lower", mids[F.col("lower")].alias("midpoint"), "n", "mean_pred", "mean_target"))


SHRINKAGE_BINS_SQL = f"""{_run_rows_sql(DEFAULT_RUN)},
b AS (SELECT *, CASE WHEN y >= 0 AND y < 50 THEN 0.0 WHEN y >= 50 AND y < 70 THEN 50.0
   WHEN y >= 70 AND y < 85 THEN 70.0 WHEN y >= 85 AND y < 95 THEN 85.0 WHEN y >= 95 AND y < 100.1 THEN 95.0 END AS lower
   FROM j)
SELECT lower, CASE lower WHEN 0 THEN 25.0 WHEN 50 THEN 60.0 WHEN 70 THEN 77.5 WHEN 85 THEN 90.0 ELSE 97.55 END AS midpoint,
  count(*) AS n, avg(pred) AS mean_pred, avg(y) AS mean_target FROM b WHERE lower IS NOT NULL GROUP BY lower"""


def _least_variance(squares: float, n: int, centre: float) -> float:
    """Rounding error that a constant's sum of squared deviations may show."""
    return 1e-14 * squares + n * (1e-13 * centre) ** 2


def run_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of every pair of runs' out-of-fold predictions.

    Runs are pivoted to one column each (one shuffle on student_id); the pair
    statistics are masked cross-products summed per partition, so no
    per-student pair rows are ever produced.
    """
    t = Tables(spark, folder)
    tr = t.latest.filter((F.col(roles.SPLIT) == "train") & F.col("pred").isNotNull())
    centre = {r["run"]: r["m"] for r in tr.groupBy("run").agg(F.avg("pred").alias("m")).collect()}
    runs = sorted(centre)
    wide = tr.groupBy(roles.KEY).pivot("run", runs).agg(F.first("pred"))
    # sums of centred values don't cancel, so a constant run shows no variance
    st = pairwise_moments(wide.select(*[(F.col(f"`{n}`") - F.lit(centre[n])).alias(n) for n in runs]), runs)
    data = []
    for i, a in enumerate(runs):
        for j in range(i + 1, len(runs)):
            n = int(st["n"][i, j])
            sx, sy = st["sx"][i, j], st["sx"][j, i]
            sxx, syy, sxy = st["sxx"][i, j], st["sxx"][j, i], st["sxy"][i, j]
            r = None
            if n >= 2:
                vx, vy = sxx - sx * sx / n, syy - sy * sy / n
                cxy = sxy - sx * sy / n
                if vx > _least_variance(sxx, n, centre[a]) and vy > _least_variance(syy, n, centre[runs[j]]):
                    r = float(cxy / np.sqrt(vx * vy))
            data.append((a, runs[j], n, r))
    return spark.createDataFrame(data, "run_a string, run_b string, n long, r double")


RUN_CORRELATIONS_SQL = f"""WITH {LATEST}, t AS (SELECT run, student_id, pred FROM latest WHERE split = 'train' AND pred IS NOT NULL)
SELECT a.run AS run_a, b.run AS run_b, count(*) AS n,
  CASE WHEN count(*) >= 2 AND regr_sxx(b.pred, a.pred) > 0 AND regr_syy(b.pred, a.pred) > 0
       THEN regr_sxy(b.pred, a.pred) / sqrt(regr_sxx(b.pred, a.pred) * regr_syy(b.pred, a.pred)) END AS r
FROM t a JOIN t b ON a.student_id = b.student_id AND a.run < b.run
GROUP BY 1, 2
UNION ALL
SELECT a.run, b.run, 0, NULL FROM (SELECT DISTINCT run FROM t) a JOIN (SELECT DISTINCT run FROM t) b ON a.run < b.run
WHERE NOT EXISTS (SELECT 1 FROM t x JOIN t y ON x.student_id = y.student_id WHERE x.run = a.run AND y.run = b.run)"""


def prediction_drift(spark: SparkSession, folder: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Train target summary beside a run's test prediction summary."""
    t = Tables(spark, folder)
    tgt = t.train.select(F.lit("train_target").alias("origin"), F.col(roles.TARGET).alias("v"))
    tp = (store_io.load_runs(t.store, [run]).filter(F.col(roles.SPLIT) == "test")
          .select(F.lit("test_pred").alias("origin"), F.col("pred").alias("v")))
    both = tgt.unionByName(tp).filter(F.col("v").isNotNull())
    med = exact_quantiles(both, [0.5], key="origin", value="v")
    mtab = spark.createDataFrame([(k, v) for (k, _), v in med.items()], "origin string, median double")
    agg = both.groupBy("origin").agg(F.count("v").alias("n"), F.avg("v").alias("mean"),
                                     F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
                                     F.max("v").alias("max"))
    return agg.join(F.broadcast(mtab), "origin").select("origin", "n", "mean", "std", "min", "median", "max")


PREDICTION_DRIFT_SQL = f"""WITH {LATEST}, tr AS (SELECT DISTINCT * FROM train_profiles),
v AS (SELECT 'train_target' AS origin, career_success_score AS v FROM tr WHERE career_success_score IS NOT NULL
      UNION ALL SELECT 'test_pred', pred FROM latest WHERE run = '{DEFAULT_RUN}' AND split = 'test' AND pred IS NOT NULL)
SELECT origin, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.5) AS median, max(v) AS max FROM v GROUP BY origin"""


def prediction_matrix(spark: SparkSession, folder: str, runs: list[str] = MATRIX_RUNS) -> DataFrame:
    """Named runs side by side, one double column per run; gaps, NULLs or
    repeats make the query fail."""
    t = Tables(spark, folder)
    rows = store_io.load_runs(t.store, runs)
    wide = rows.groupBy(roles.SPLIT, roles.KEY).pivot("run", runs).agg(F.first("pred"))
    bad = None
    for r in runs:
        c = F.col(f"`{r}`").isNull()
        bad = c if bad is None else bad | c
    return (wide.filter(store_io.fail_if(bad, F.concat(F.lit("prediction matrix has a gap or NULL at "),
                                                       F.col(roles.KEY))))
            .select(roles.SPLIT, roles.KEY, *[F.col(f"`{r}`").cast("double") for r in runs]))


PREDICTION_MATRIX_SQL = f"""WITH {LATEST}
SELECT split, student_id, {', '.join(f"max(CASE WHEN run = '{r}' THEN pred END) AS {r}" for r in MATRIX_RUNS)}
FROM latest WHERE run IN ({', '.join(repr(r) for r in MATRIX_RUNS)}) GROUP BY split, student_id"""


def copy_store(spark: SparkSession, t: Tables) -> str:
    """A writable, run-partitioned copy of the store in the workspace."""
    path = new_folder(spark, "store")
    store_io.write_store(t.store, path)
    return path


def save_run(spark: SparkSession, folder: str, run: str = DEFAULT_RUN, source_run: str = "gbm_leaf_s1") -> DataFrame:
    """Replace run ``run`` in a copy of the store by rows built from ``source_run``.

    The new rows are written twice, so the result also shows that a second
    write leaves only itself. Returns the whole store afterwards.
    """
    t = Tables(spark, folder)
    path = copy_store(spark, t)
    new = store_io.load_runs(t.store, [source_run]).select(roles.SPLIT, roles.KEY, "fold", "pred")
    store_io.save_run(spark, path, new.withColumn("pred", F.col("pred") + 1.0), run)
    store_io.save_run(spark, path, new, run)
    return store_io.read_store(spark, path).select(*store_io.RUN_COLUMNS)


SAVE_RUN_SQL = f"""WITH {LATEST}
SELECT run, split, student_id, fold, pred FROM run_predictions WHERE run <> '{DEFAULT_RUN}'
UNION ALL SELECT '{DEFAULT_RUN}', split, student_id, fold, pred FROM latest WHERE run = 'gbm_leaf_s1'"""


def checked_export(preds: DataFrame, test: DataFrame, path: str, target: str = roles.TARGET) -> DataFrame:
    """Validate one non-NULL prediction per test student, then write one CSV
    with a header. Nothing is written when a check fails."""
    keys = test.select(roles.KEY).distinct().withColumn("_in_test", F.lit(True))
    p = preds.select(roles.KEY, "pred").withColumn("_has", F.lit(True))
    j = keys.join(p, roles.KEY, "full")
    bad = j.agg(F.count_if(F.col("_has").isNull()).alias("missing"),
                F.count_if(F.col("_in_test").isNull()).alias("unknown"),
                F.count_if(F.col("_has") & F.col("pred").isNull()).alias("nulls"),
                (F.count(F.lit(1)) - F.count_distinct(roles.KEY)).alias("repeats")).first()
    if any(bad[c] for c in ("missing", "unknown", "nulls", "repeats")):
        raise ValueError(f"export refused: {bad.asDict()}")
    out = preds.select(roles.KEY, clip(F.col("pred")).alias(target))
    out.repartition(1).write.mode("overwrite").option("header", True).csv(path)
    return out


def export_scores(spark: SparkSession, folder: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Export a run's test predictions as (student_id, career_success_score) CSV."""
    t = Tables(spark, folder)
    rows = store_io.load_runs(t.store, [run]).filter(F.col(roles.SPLIT) == "test")
    path = new_folder(spark, "export")
    checked_export(rows, t.test, path)
    return spark.read.option("header", True).schema(
        f"{roles.KEY} string, {roles.TARGET} double").csv(path)


EXPORT_SCORES_SQL = f"""WITH {LATEST}
SELECT student_id, {clip_sql('pred')} AS career_success_score FROM latest WHERE run = '{DEFAULT_RUN}' AND split = 'test'"""

LOG_RUN = "gbm_leaf_s1"
LOG_DATE = _dt.date(2026, 2, 1)
LOG_PARAMS = {"learner": "boosted_trees", "preset": "leaf_wise", "seed": "1"}


def log_row(spark: SparkSession, t: Tables, run: str, when: _dt.date, params: dict[str, str]) -> DataFrame:
    """One log row: date, run, params, plain and weighted MSE of clipped OOF preds."""
    rows = store_io.load_runs(t.store, [run]).filter(F.col(roles.SPLIT) == "train")
    rows = rows.filter(store_io.fail_if(F.col("pred").isNull(), f"run {run} has a NULL prediction"))
    w = weights.train_weights(t.students)
    lab = t.train.select(roles.KEY, F.col(roles.TARGET).alias("y")).join(w.select(roles.KEY, "weight"), roles.KEY)
    j = rows.join(lab, roles.KEY).withColumn("p", clip(F.col("pred")))
    pm = F.create_map(*[F.lit(x) for kv in params.items() for x in kv]) if params else \
        F.create_map().cast("map<string,string>")
    return j.agg(*mse_columns()[1:]).select(
        F.lit(when).alias("log_date"), F.lit(run).alias("run"), pm.alias("params"), "mse", "weighted_mse")


def log_line(spark: SparkSession, run: str, params: dict[str, str], mse: float, weighted_mse: float,
             when: _dt.date | None = None) -> DataFrame:
    """One log row from known errors."""
    return spark.createDataFrame([(when or _dt.date.today(), run, params, mse, weighted_mse)], store_io.LOG_SCHEMA)


def run_log_entry(spark: SparkSession, folder: str, run: str = LOG_RUN, when: _dt.date = LOG_DATE,
                  params: dict[str, str] | None = None) -> DataFrame:
    """Append one experiment-log row for a run to the lasting log and return that row."""
    t = Tables(spark, folder)
    row = stored(log_row(spark, t, run, when, params or LOG_PARAMS), "log-row")
    store_io.commit(spark, store_io.lasting_store(spark, folder), None, [], row)
    return row


RUN_LOG_ENTRY_SQL = f"""{BASE_STORE},
j AS (SELECT tr.career_success_score AS y, {clip_sql('l.pred')} AS p, cw.weight
      FROM latest l JOIN tr USING (student_id) JOIN cw USING (application_year)
      WHERE l.run = '{LOG_RUN}' AND l.split = 'train')
SELECT DATE '{LOG_DATE.isoformat()}' AS log_date, '{LOG_RUN}' AS run,
  MAP {{{', '.join(f"'{k}': '{v}'" for k, v in LOG_PARAMS.items())}}} AS params,
  avg((y - p) * (y - p)) AS mse, sum(weight * (y - p) * (y - p)) / sum(weight) AS weighted_mse FROM j"""
