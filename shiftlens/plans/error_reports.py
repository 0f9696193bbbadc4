"""Jobs: where the leading run errs, and how far a student's true score may lie from its prediction."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens import roles
from shiftlens.functions.rowwise import clip
from shiftlens.operators.folds import fold_of
from shiftlens.operators.ranking import smaller_counts
from shiftlens.plans.common import Tables
from shiftlens.plans.sql_fragments import BASE_STORE, clip_sql
from shiftlens.plans.store_jobs import RUN_LEADERBOARD_SQL, run_leaderboard
from shiftlens.session import stored
from shiftlens.sources.profiles import SPACE

ATTRIBUTES = sorted([*roles.CATEGORIES, roles.COHORT, "has_scholarship"])
MISSING = "(missing)"
LEAST_STUDENTS = 50


def leading_run(spark: SparkSession, folder: str) -> str:
    """The complete run with the least weighted error."""
    first = run_leaderboard(spark, folder, top=1).first()
    if first is None:
        raise ValueError("no run is complete")
    return first["run"]


def leading_predictions(t: Tables) -> DataFrame:
    """``student_id``, ``split`` and ``pred`` within [0, 100] of the leading run."""
    run = leading_run(t.spark, t.folder)
    return t.latest.where(F.col("run") == run).select(roles.KEY, roles.SPLIT, clip(F.col("pred")).alias("pred"))


def level(column: str) -> Column:
    """An attribute's value as text, without regard to case and outer white space."""
    text = F.lower(F.regexp_replace(F.col(column).cast("string"), f"^{SPACE}|{SPACE}\\z", ""))
    return F.when(text.isNull() | text.isin("", "na"), MISSING).otherwise(text)


def error_segments(spark: SparkSession, folder: str, least: int = LEAST_STUDENTS) -> DataFrame:
    """Mean error of the leading run in every group of at least ``least`` students that one or two attributes tell apart.

    ``z`` is the mean error over its standard error: far from 0, the group is rated too high or too low."""
    t = Tables(spark, folder)
    errors = (t.train.select(roles.KEY, F.col(roles.TARGET).alias("y"), *[level(c).alias(c) for c in ATTRIBUTES])
              .join(leading_predictions(t).where("split = 'train'").drop(roles.SPLIT), roles.KEY).withColumn("e", F.col("pred") - F.col("y")))
    part = lambda a, b=None: F.struct(F.lit(a).alias("attribute_a"), F.col(a).alias("level_a"), F.lit(b or "").alias("attribute_b"), (F.col(b) if b else F.lit("")).alias("level_b"))
    parts = F.array(*[part(a) for a in ATTRIBUTES], *[part(a, b) for a, b in combinations(ATTRIBUTES, 2)])
    groups = errors.where(F.col("e").isNotNull()).select("e", F.inline(parts)).groupBy("attribute_a", "level_a", "attribute_b", "level_b")
    found = groups.agg(F.count("e").alias("n"), F.avg("e").alias("bias"), F.avg(F.col("e") ** 2).alias("mse"), F.stddev_samp("e").alias("deviation"))
    return found.where(F.col("n") >= least).withColumn("z", F.when(F.col("deviation") > 0, F.col("bias") * F.sqrt("n") / F.col("deviation"))).drop("deviation")


LEADING = f"""{BASE_STORE}, top AS (SELECT run FROM ({RUN_LEADERBOARD_SQL}) WHERE rank = 1),
lead AS (SELECT student_id, latest.split, {clip_sql('pred')} AS pred FROM latest JOIN top USING (run))"""


def _segments_sql() -> str:
    trimmed = r"regexp_replace({0}::VARCHAR, '^[\t\n\x0B\f\r\x{{85}}\p{{Z}}]+|[\t\n\x0B\f\r\x{{85}}\p{{Z}}]+$', '', 'g')"
    text = f"lower(replace({trimmed}, 'İ', 'i' || chr(775)))"
    levels = ", ".join(f"CASE WHEN coalesce({text.format(c)}, '') IN ('', 'na') THEN '{MISSING}' ELSE {text.format(c)} END AS {c}" for c in ATTRIBUTES)
    measures = "count(*) AS n, avg(e) AS bias, avg(e * e) AS mse, CASE WHEN stddev_samp(e) > 0 THEN avg(e) * sqrt(count(*)) / stddev_samp(e) END AS z"
    pairs = [(a, "") for a in ATTRIBUTES] + list(combinations(ATTRIBUTES, 2))
    return f"{LEADING}, e AS (SELECT pred - career_success_score AS e, {levels} FROM tr JOIN lead USING (student_id)) " + " UNION ALL ".join(
        f"SELECT '{a}' AS attribute_a, {a} AS level_a, '{b}' AS attribute_b, {b or repr('')} AS level_b, {measures} FROM e "
        f"GROUP BY {a}{', ' + b if b else ''} HAVING count(*) >= {LEAST_STUDENTS}" for a, b in pairs)


ERROR_SEGMENTS_SQL = _segments_sql()

#: The general group, and the fold that leaves none out.
ALL_YEARS, NO_FOLD = "all", -1
FOLDS = 5


def half_widths(errors: DataFrame) -> dict[str, float]:
    """For each value of ``group``, the least ``r`` that nine of ten further students should not exceed.

    With n students it is the k-th smallest, k = 9 (n + 1) / 10 rounded up. Groups too small for that are left out."""
    ranks = smaller_counts(errors, "group", ["r"])
    k = F.ceil(9 * (F.col("n_group") + 1) / 10)
    return {r["group"]: r["r"] for r in ranks.where((F.col("n_smaller") < k) & (k <= F.col("n_smaller") + F.col("n_equal"))).select("group", "r").collect()}


def score_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """A range for each unlabelled student that should hold the true score nine times in ten.

    Its width comes from the leading run's errors on labelled students of the same year, or of all years where a year has
    too few. The printed report tells, per year, how many labelled students lie inside ranges made from other folds' errors."""
    t = Tables(spark, folder)
    preds = stored(leading_predictions(t), "leading-run")
    errors = t.train.join(preds.drop(roles.SPLIT), roles.KEY).select(
        F.col(roles.COHORT).cast("string").alias("year"), fold_of(F.col(roles.KEY), FOLDS).alias("fold"), F.abs(F.col(roles.TARGET) - F.col("pred")).alias("r"))
    errors = stored(errors.where(F.col("r").isNotNull()), "absolute-errors")
    left_out = F.filter(F.array(*[F.lit(f) for f in range(NO_FOLD, FOLDS)]), lambda f: f != F.col("fold"))
    grouped = errors.select("r", "year", F.explode(left_out).alias("without")).select("r", "without", F.explode(F.array("year", F.lit(ALL_YEARS))).alias("year"))
    widths = half_widths(grouped.where(F.col("year").isNotNull()).select("r", F.concat_ws("/", "year", "without").alias("group")))

    def width(year: str | None, fold: int) -> float:
        return widths.get(f"{year}/{fold}", widths.get(f"{ALL_YEARS}/{fold}", 100.0))

    years = [r[0] for r in t.students.select(F.col(roles.COHORT).cast("string")).distinct().collect()]
    table = spark.createDataFrame([(y, f, float(width(y, f))) for y in years for f in range(NO_FOLD, FOLDS)], "year string, fold int, half_width double")
    inside = errors.withColumnRenamed("year", "_year").join(F.broadcast(table), F.col("_year").eqNullSafe(F.col("year")) & (errors["fold"] == table["fold"]))
    print({"inside_by_year": {r["_year"]: r["share"] for r in inside.groupBy("_year").agg(F.avg((F.col("r") <= F.col("half_width")).cast("int")).alias("share")).orderBy("_year").collect()}})
    final = F.broadcast(table.where(F.col("fold") == NO_FOLD).drop("fold"))
    scored = t.test.select(roles.KEY, F.col(roles.COHORT).cast("int")).join(preds.drop(roles.SPLIT), roles.KEY).join(final, F.col(roles.COHORT).cast("string").eqNullSafe(F.col("year")))
    return scored.select(roles.KEY, roles.COHORT, F.col("pred").alias("score"), clip(F.col("pred") - F.col("half_width")).alias("low"), clip(F.col("pred") + F.col("half_width")).alias("high"))


SCORE_INTERVALS_SQL = f"""{LEADING},
r AS (SELECT application_year, abs(career_success_score - pred) AS r FROM tr JOIN lead USING (student_id)),
k AS (SELECT application_year, list_sort(list(r))[CAST(ceil(9 * (count(*) + 1) / 10) AS INTEGER)] AS h FROM r GROUP BY 1),
every AS (SELECT list_sort(list(r))[CAST(ceil(9 * (count(*) + 1) / 10) AS INTEGER)] AS h FROM r),
s AS (SELECT student_id, te.application_year, pred, coalesce(k.h, every.h, 100) AS h
      FROM every, te JOIN lead USING (student_id) LEFT JOIN k ON k.application_year = te.application_year)
SELECT student_id, application_year, pred AS score, {clip_sql('(pred - h)')} AS low, {clip_sql('(pred + h)')} AS high FROM s"""
