"""Jobs: whether stored runs really differ, whether weighted errors can be trusted, and which components suffice."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens import roles
from shiftlens.functions.rowwise import clip
from shiftlens.operators import ensemble
from shiftlens.operators.folds import key_hash
from shiftlens.operators.simplex import simplex_qp
from shiftlens.plans.common import Tables
from shiftlens.plans.ensembles import complete_components, weighted_labels
from shiftlens.plans.sql_fragments import BASE_STORE, clip_sql
from shiftlens.session import stored
from shiftlens.sources import store as store_io


def complete_errors(t: Tables, labels: DataFrame) -> DataFrame:
    """``run``, student, ``error`` and the columns of ``labels`` for the train rows of complete runs.

    ``error`` is the squared error of the prediction within [0, 100]."""
    runs = store_io.complete_run_names(t.latest, t.students)
    rows = t.latest.where(F.col("run").isin(runs) & (F.col(roles.SPLIT) == "train"))
    return rows.select("run", roles.KEY, "pred").join(labels, roles.KEY).withColumn("error", (F.col("y") - clip(F.col("pred"))) ** 2)


def paired_run_gain(spark: SparkSession, folder: str) -> DataFrame:
    """How much worse each complete run is than the leading one on the same students, and how sure that is.

    ``std_error`` is that of the weighted mean difference; ``z`` counts how many of them the gap is."""
    t = Tables(spark, folder)
    errors = stored(complete_errors(t, weighted_labels(t)).select("run", roles.KEY, "weight", "error"), "run-errors")
    means = errors.groupBy("run").agg((F.sum(F.col("weight") * F.col("error")) / F.sum("weight")).alias("mean"), F.sum("weight").alias("total"))
    ranked = means.orderBy("mean", "run").collect()
    if not ranked:
        return spark.createDataFrame([], "run string, leader string, gap double, std_error double, z double")
    leader = ranked[0]
    gaps = spark.createDataFrame([(r["run"], r["mean"] - leader["mean"], r["total"]) for r in ranked[1:]], "run string, gap double, total double")
    best = errors.where(F.col("run") == leader["run"]).select(roles.KEY, F.col("error").alias("least"))
    off = errors.join(F.broadcast(gaps), "run").join(best, roles.KEY).withColumn("off", F.col("error") - F.col("least") - F.col("gap"))
    spread = off.groupBy("run", "gap", "total").agg(F.sum(F.col("weight") ** 2 * F.col("off") ** 2).alias("spread"))
    std_error = F.sqrt("spread") / F.col("total")
    return spread.select("run", F.lit(leader["run"]).alias("leader"), "gap", std_error.alias("std_error"), F.when(F.col("spread") > 0, F.col("gap") / std_error).alias("z"))


COMPLETE_ERRORS = f"""{BASE_STORE},
complete AS (SELECT run FROM latest LEFT JOIN st USING (student_id) GROUP BY run HAVING count(*) = (SELECT count(*) FROM st)
  AND bool_and(coalesce(pred IS NOT NULL AND latest.split = st.split, false))),
e AS (SELECT run, student_id, tr.application_year, weight, (career_success_score - {clip_sql('pred')}) ** 2 AS error
  FROM latest JOIN complete USING (run) JOIN tr USING (student_id) JOIN cw USING (application_year))"""
PAIRED_RUN_GAIN_SQL = f"""{COMPLETE_ERRORS},
lead AS (SELECT run AS leader FROM e GROUP BY run ORDER BY sum(weight * error) / sum(weight), run LIMIT 1),
d AS (SELECT e.run, leader, e.weight, e.error - l.error AS d FROM e, lead JOIN e l ON l.run = leader WHERE e.student_id = l.student_id AND e.run <> leader),
g AS (SELECT run, leader, sum(weight * d) / sum(weight) AS gap, sum(weight) AS total FROM d GROUP BY ALL),
s AS (SELECT run, leader, gap, sqrt(sum(weight ** 2 * (d - gap) ** 2)) / total AS std_error FROM d JOIN g USING (run, leader) GROUP BY run, leader, gap, total)
SELECT *, CASE WHEN std_error > 0 THEN gap / std_error END AS z FROM s"""


def shift_estimate_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of complete runs on labelled students set aside to have the unlabelled ones' mix of years, as they are
    and as the weighted error of the others foretells them."""
    t = Tables(spark, folder)
    years = t.students.groupBy(roles.COHORT).agg(F.count_if(F.col(roles.SPLIT) == "train").alias("n_train"), F.count_if(F.col(roles.SPLIT) == "test").alias("n_test"))
    rates = years.where("n_train > 0").select(roles.COHORT, (F.col("n_test") / F.col("n_train")).alias("rate"))
    most = rates.agg(F.max("rate").alias("most"))
    hidden = F.coalesce(key_hash("hidden", F.col(roles.KEY)) / F.lit(2.0**32) < 0.5 * F.try_divide("rate", "most"), F.lit(False))
    students = t.train.select(roles.KEY, roles.COHORT, F.col(roles.TARGET).alias("y")).join(F.broadcast(rates.crossJoin(F.broadcast(most))), roles.COHORT)
    students = stored(students.select(roles.KEY, roles.COHORT, "y", hidden.alias("hidden")), "hidden-students")
    counts = students.groupBy(roles.COHORT).agg(F.count_if("hidden").alias("n_hidden"), F.count_if(~F.col("hidden")).alias("n_known"))
    # the totals of both groups scale all weights alike, which changes no weighted mean
    errors = complete_errors(t, students.join(F.broadcast(counts.withColumn("weight", F.try_divide("n_hidden", "n_known"))), roles.COHORT))
    known = lambda value: F.when(~F.col("hidden"), value)
    return errors.groupBy("run").agg(
        F.avg(known(F.col("error"))).alias("plain_mse"),
        F.try_divide(F.sum(known(F.col("weight") * F.col("error"))), F.sum(known(F.col("weight")))).alias("weighted_mse"),
        F.avg(F.when(F.col("hidden"), F.col("error"))).alias("actual_mse"))


SHIFT_ESTIMATE_BACKTEST_SQL = f"""{COMPLETE_ERRORS},
r AS (SELECT application_year, n_te / n_tr AS r FROM cnt WHERE n_tr > 0),
h AS (SELECT e.*, ('0x' || substr(md5('hidden:' || student_id), 1, 8))::BIGINT / 4294967296 < 0.5 * r / (SELECT max(r) FROM r) AS hidden FROM e JOIN r USING (application_year)),
y AS (SELECT run, application_year, count(*) FILTER (hidden) / nullif(count(*) FILTER (NOT hidden), 0) AS w FROM h GROUP BY ALL)
SELECT run, avg(error) FILTER (NOT hidden) AS plain_mse, sum(w * error) FILTER (NOT hidden) / nullif(sum(w) FILTER (NOT hidden), 0) AS weighted_mse,
  avg(error) FILTER (hidden) AS actual_mse FROM h JOIN y USING (run, application_year) GROUP BY run"""

SMALLER_BY = 0.999
SMALL_MIX = "smallest_mix"


def chosen_components(errors: np.ndarray, names: list[str]) -> list[tuple[int, float]]:
    """Components, and the loss of the best mix after each, added one by one while the loss falls by a thousandth.

    ``errors`` has the weighted mean products of the components' errors; ``names`` settle ties."""
    loss = lambda part: float((w := simplex_qp(errors[np.ix_(part, part)])) @ errors[np.ix_(part, part)] @ w)
    steps: list[tuple[int, float]] = []
    while len(steps) < len(names):
        part = [i for i, _ in steps]
        least, _, best = min((loss([*part, i]), names[i], i) for i in range(len(names)) if i not in part)
        if steps and least > SMALLER_BY * steps[-1][1]:
            break
        steps.append((best, least))
    return steps


def smallest_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """The few components whose best mix is nearly as good as that of all, in the order chosen, with their weights.

    Every set is judged by one table of error products. The final mix is saved as a run."""
    t = Tables(spark, folder)
    rows, names, _ = complete_components(t)
    if not names:
        raise ValueError("no component has complete runs only")
    errors, _ = ensemble.error_moments(ensemble.wide_train(rows, names, weighted_labels(t), name_col="component"), names)
    steps = chosen_components(errors, names)
    part = [i for i, _ in steps]
    weights = simplex_qp(errors[np.ix_(part, part)])
    every = simplex_qp(errors)
    print({"loss_of_all": float(every @ errors @ every), "loss_of_chosen": steps[-1][1]})
    mix = ensemble.weighted_sum(rows, {names[i]: float(w) for i, w in zip(part, weights)}, name_col="component", bounds=(0.0, 100.0))
    store_io.save_run(spark, store_io.lasting_store(spark, folder), mix.withColumn("fold", F.lit(None).cast("int")), SMALL_MIX)
    return spark.createDataFrame([(names[i], n + 1, loss, float(w)) for n, ((i, loss), w) in enumerate(zip(steps, weights))], "component string, step int, loss double, weight double")
