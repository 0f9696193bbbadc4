"""Jobs: profiling, drift diagnostics and the clean student table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens import roles
from shiftlens.operators.metrics import pearson
from shiftlens.operators.quantiles import exact_quantiles, unpivot
from shiftlens.plans.common import Tables
from shiftlens.plans.sql_fragments import TEST, TRAIN
from shiftlens.session import new_folder
from shiftlens.sources import profiles

NUM_ALL = [roles.TARGET] + roles.NUMERIC


def _long_union(parts: list[str]) -> str:
    return " UNION ALL ".join(parts)


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of every numeric column
    of the labelled table (one moments aggregate, exact quartiles)."""
    t = Tables(spark, folder)
    cols = t.numeric_columns(include_target=True)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n_{c}"), F.avg(x).alias(f"mean_{c}"), F.stddev_samp(x).alias(f"std_{c}"),
                 F.min(x).alias(f"min_{c}"), F.max(x).alias(f"max_{c}")]
    m = t.train.agg(*aggs).first()
    q = exact_quantiles(unpivot(t.train, cols), [0.25, 0.5, 0.75])
    rows = [(c, int(m[f"n_{c}"]), m[f"mean_{c}"], m[f"std_{c}"], m[f"min_{c}"], q.get((c, 0.25)),
             q.get((c, 0.5)), q.get((c, 0.75)), m[f"max_{c}"]) for c in cols]
    return spark.createDataFrame(rows, "column_name string, n long, mean double, std double, min double, "
                                       "q25 double, q50 double, q75 double, max double")


DESCRIBE_COLUMNS_SQL = f"""WITH {TRAIN}
{_long_union([f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std, "
              f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
              f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM tr" for c in NUM_ALL])}"""


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count per column and split, for columns that have any."""
    t = Tables(spark, folder)
    s = t.students
    cols = [c for c in s.columns if c != roles.SPLIT]
    agg = s.groupBy(roles.SPLIT).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = agg.unpivot([roles.SPLIT], cols, "column_name", "n_null")
    return long.filter((F.col("n_null") > 0) & ~((F.col(roles.SPLIT) == "test") & (F.col("column_name") == roles.TARGET)))


def _null_sql():
    cols = ["student_id", roles.TARGET, roles.TEXT, *roles.CATEGORIES[:5], *roles.NUMERIC[:2],
            *[c for c in roles.NUMERIC[2:] if c not in ("certification_count", "has_scholarship", "weekly_study_hours")],
            "certification_count", "home_region", "has_scholarship", "weekly_study_hours"]
    parts = []
    for split, tab in (("train", "tr"), ("test", "te")):
        for c in cols:
            if split == "test" and c == roles.TARGET:
                continue
            parts.append(f"SELECT '{split}' AS split, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM {tab}")
    return f"WITH {TRAIN}, {TEST} SELECT * FROM ({_long_union(parts)}) WHERE n_null > 0"


NULL_PROFILE_SQL = _null_sql()


def boundary_mass(spark: SparkSession, folder: str, lo: float = 1.0, hi: float = 100.0) -> DataFrame:
    """Labelled students at the ceiling and strictly below the floor."""
    t = Tables(spark, folder)
    y = F.col(roles.TARGET)
    return t.train.agg(F.count(F.lit(1)).alias("n_total"), F.count_if(y == hi).alias("n_ceiling"),
                       F.count_if(y < lo).alias("n_floor"))


BOUNDARY_MASS_SQL = f"""WITH {TRAIN} SELECT count(*) AS n_total, count(*) FILTER (WHERE career_success_score = 100) AS n_ceiling,
  count(*) FILTER (WHERE career_success_score < 1) AS n_floor FROM tr"""


def target_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of each numeric column with the target, ranked by |r|."""
    t = Tables(spark, folder)
    cols = t.numeric_columns()
    y = F.col(roles.TARGET)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [pearson(x, y).alias(f"r_{c}"), F.regr_count(y, x).alias(f"n_{c}")]
    m = t.train.agg(*aggs).first()
    vals = [(c, m[f"r_{c}"], int(m[f"n_{c}"])) for c in cols]
    order = sorted(vals, key=lambda v: (v[1] is None, -abs(v[1]) if v[1] is not None else 0, v[0]))
    rows = [(c, r, n, i + 1) for i, (c, r, n) in enumerate(order)]
    return spark.createDataFrame(rows, "column_name string, r double, n_pairs long, rank int")


def _corr_sql():
    y = roles.TARGET
    parts = [f"SELECT '{c}' AS column_name, CASE WHEN regr_count({y}, {c}) >= 2 AND regr_sxx({y}, {c}) > 0 AND regr_syy({y}, {c}) > 0 "
             f"THEN regr_sxy({y}, {c}) / sqrt(regr_sxx({y}, {c}) * regr_syy({y}, {c})) END AS r, regr_count({y}, {c}) AS n_pairs FROM tr"
             for c in roles.NUMERIC]
    return (f"WITH {TRAIN}, c AS ({_long_union(parts)}) SELECT column_name, r, n_pairs, CAST(row_number() OVER "
            f"(ORDER BY r IS NULL, abs(r) DESC, column_name) AS INTEGER) AS rank FROM c")


TARGET_CORRELATIONS_SQL = _corr_sql()


def _category_long(s: DataFrame, cols: list[str], with_year: bool) -> DataFrame:
    sel = [F.col(c).cast("string").alias(c) for c in cols]
    names = list(cols)
    if with_year:
        sel = [F.col(roles.COHORT).cast("string").alias(roles.COHORT)] + sel
        names = [roles.COHORT] + names
    return (s.select(roles.SPLIT, *sel).unpivot([roles.SPLIT], names, "column_name", "level")
            .filter(F.col("level").isNotNull()))


def shares(s: DataFrame, cols: list[str], with_year: bool = False) -> DataFrame:
    """(split, column_name, level, n, share) with share among non-NULL values.

    The per-level counts are map-side combined; the share window runs over
    that small aggregate only.
    """
    counts = _category_long(s, cols, with_year).groupBy(roles.SPLIT, "column_name", "level").agg(
        F.count(F.lit(1)).alias("n"))
    tot = F.sum("n").over(Window.partitionBy(roles.SPLIT, "column_name"))
    return counts.withColumn("share", F.col("n") / tot)


def category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Relative frequency of each year and category level per split."""
    return shares(Tables(spark, folder).students, roles.CATEGORIES, with_year=True)


def _shares_sql():
    parts = []
    for c in [roles.COHORT] + roles.CATEGORIES:
        parts.append(f"SELECT split, '{c}' AS column_name, CAST({c} AS VARCHAR) AS level FROM s WHERE {c} IS NOT NULL")
    return (f"WITH {TRAIN}, {TEST}, s AS (SELECT *, 'train' AS split FROM tr UNION ALL BY NAME SELECT *, 'test' AS split FROM te), "
            f"l AS ({_long_union(parts)}), c AS (SELECT split, column_name, level, count(*) AS n FROM l GROUP BY ALL) "
            f"SELECT split, column_name, level, n, n / sum(n) OVER (PARTITION BY split, column_name) AS share FROM c")


CATEGORY_SHARES_SQL = _shares_sql()


def cohort_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Size, mean and sample std of the target per application year."""
    t = Tables(spark, folder)
    return t.train.groupBy(F.col(roles.COHORT).cast("int").alias(roles.COHORT)).agg(
        F.count(F.lit(1)).alias("n"), F.avg(roles.TARGET).alias("mean"), F.stddev_samp(roles.TARGET).alias("std"))


COHORT_SPREAD_SQL = f"""WITH {TRAIN} SELECT application_year, count(*) AS n, avg(career_success_score) AS mean,
  stddev_samp(career_success_score) AS std FROM tr GROUP BY 1"""


def numeric_gaps(s: DataFrame, cols: list[str]) -> list[tuple[str, float | None, float | None, float | None]]:
    """(column, train mean, test mean, z) with z = |m_tr - m_te| / (s_tr / sqrt(n_te) + 1e-9)."""
    is_tr = F.col(roles.SPLIT) == "train"
    aggs = [F.count_if(~is_tr).alias("_n_te")]
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(F.when(is_tr, x)).alias(f"mt_{c}"), F.stddev_samp(F.when(is_tr, x)).alias(f"st_{c}"),
                 F.avg(F.when(~is_tr, x)).alias(f"me_{c}")]
    m = s.agg(*aggs).first()
    out = []
    for c in cols:
        mt, st, me = m[f"mt_{c}"], m[f"st_{c}"], m[f"me_{c}"]
        z = None
        if mt is not None and me is not None and st is not None and m["_n_te"] > 0:
            z = abs(mt - me) / (st / math.sqrt(m["_n_te"]) + 1e-9)
        out.append((c, mt, me, z))
    return out


def numeric_drift(spark: SparkSession, folder: str, top: int = 15) -> DataFrame:
    """Numeric columns ranked by the standardised train/test mean gap."""
    t = Tables(spark, folder)
    gaps = numeric_gaps(t.students, t.numeric_columns())
    order = sorted(gaps, key=lambda g: (g[3] is None, -(g[3] or 0), g[0]))[:top]
    rows = [(c, mt, me, z, i + 1) for i, (c, mt, me, z) in enumerate(order)]
    return spark.createDataFrame(rows, "column_name string, train_mean double, test_mean double, z double, rank int")


def _gap_sql_parts():
    return [f"SELECT '{c}' AS column_name, (SELECT avg({c}) FROM tr) AS train_mean, (SELECT avg({c}) FROM te) AS test_mean, "
            f"abs((SELECT avg({c}) FROM tr) - (SELECT avg({c}) FROM te)) / ((SELECT stddev_samp({c}) FROM tr) / "
            f"sqrt((SELECT count(*) FROM te)) + 1e-9) AS z" for c in roles.NUMERIC]


NUMERIC_DRIFT_SQL = (f"WITH {TRAIN}, {TEST}, g AS ({_long_union(_gap_sql_parts())}) SELECT * FROM (SELECT *, "
                     f"CAST(row_number() OVER (ORDER BY z IS NULL, z DESC, column_name) AS INTEGER) AS rank FROM g) WHERE rank <= 15")


def share_gaps(s: DataFrame, cols: list[str], threshold: float = 0.01) -> DataFrame:
    """Per (column, level): train and test share (0 where absent) and their
    absolute difference, for columns whose largest difference exceeds threshold."""
    sh = shares(s, cols)
    wide = sh.groupBy("column_name", "level").agg(
        F.coalesce(F.max(F.when(F.col(roles.SPLIT) == "train", F.col("share"))), F.lit(0.0)).alias("train_share"),
        F.coalesce(F.max(F.when(F.col(roles.SPLIT) == "test", F.col("share"))), F.lit(0.0)).alias("test_share"))
    wide = wide.withColumn("diff", F.abs(F.col("train_share") - F.col("test_share")))
    mx = F.max("diff").over(Window.partitionBy("column_name"))
    return wide.withColumn("_mx", mx).filter(F.col("_mx") > threshold).drop("_mx")


def categorical_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Share differences of category levels between splits (columns whose
    largest difference exceeds one percent)."""
    return share_gaps(Tables(spark, folder).students, roles.CATEGORIES)


def _cat_sql():
    parts = [f"SELECT split, '{c}' AS column_name, {c} AS level FROM s WHERE {c} IS NOT NULL" for c in roles.CATEGORIES]
    return (f"WITH {TRAIN}, {TEST}, s AS (SELECT *, 'train' AS split FROM tr UNION ALL BY NAME SELECT *, 'test' AS split FROM te), "
            f"l AS ({_long_union(parts)}), c AS (SELECT split, column_name, level, count(*) AS n FROM l GROUP BY ALL), "
            f"sh AS (SELECT *, n / sum(n) OVER (PARTITION BY split, column_name) AS share FROM c), "
            f"w AS (SELECT column_name, level, coalesce(max(share) FILTER (WHERE split = 'train'), 0) AS train_share, "
            f"coalesce(max(share) FILTER (WHERE split = 'test'), 0) AS test_share FROM sh GROUP BY ALL), "
            f"d AS (SELECT *, abs(train_share - test_share) AS diff FROM w) "
            f"SELECT * FROM d WHERE column_name IN (SELECT column_name FROM d GROUP BY 1 HAVING max(diff) > 0.01)")


CATEGORICAL_DRIFT_SQL = _cat_sql()


def drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric mean gaps and categorical share gaps in one table."""
    t = Tables(spark, folder)
    gaps = numeric_gaps(t.students, t.numeric_columns())
    num = spark.createDataFrame([(c, "numeric", None, mt, me, z) for c, mt, me, z in gaps],
                                "column_name string, kind string, level string, train_value double, "
                                "test_value double, gap double")
    cat = share_gaps(t.students, roles.CATEGORIES).select(
        "column_name", F.lit("category").alias("kind"), "level", F.col("train_share").alias("train_value"),
        F.col("test_share").alias("test_value"), F.col("diff").alias("gap"))
    return num.unionByName(cat)


DRIFT_REPORT_SQL = (f"WITH {TRAIN}, {TEST}, g AS ({_long_union(_gap_sql_parts())}), "
                    + CATEGORICAL_DRIFT_SQL[len(f"WITH {TRAIN}, {TEST}, "):].replace(
                        "SELECT * FROM d WHERE", "SELECT column_name, 'category' AS kind, level, train_share AS train_value, "
                        "test_share AS test_value, diff AS gap FROM d WHERE")
                    + " UNION ALL SELECT column_name, 'numeric', NULL, train_mean, test_mean, z FROM g")

INGEST_COLUMNS = [roles.KEY, roles.SPLIT, roles.TARGET, "department", "target_role", roles.COHORT, roles.TEXT]


def ingest_profiles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean student table: repeats collapsed, conflicts quarantined with a
    reason, categories trimmed and 'NA'/empty as NULL. Both tables are
    written under ``out`` (default: a new folder in the workspace)."""
    train, test = profiles.read_profiles(spark, folder)
    clean, quarantine = profiles.ingest(train, test)
    out = out or new_folder(spark, "profiles")
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    result = spark.read.parquet(f"{out}/clean")
    if result.filter(F.col(roles.SPLIT) == "train").limit(1).count() == 0:
        raise ValueError("no train rows remain after quarantine")
    return result.select(*INGEST_COLUMNS)


def _ingest_sql():
    def cl(c):
        trimmed = f"regexp_replace({c}, '^{profiles.SPACE}|{profiles.SPACE}$', '', 'g')"
        return f"CASE WHEN {trimmed} = '' OR upper({trimmed}) = 'NA' THEN NULL ELSE {trimmed} END AS {c}"
    return (f"WITH u AS (SELECT DISTINCT *, 'train' AS split FROM train_profiles UNION ALL BY NAME "
            f"SELECT DISTINCT *, 'test' AS split FROM test_profiles), "
            f"ok AS (SELECT student_id FROM u GROUP BY 1 HAVING count(*) = 1) "
            f"SELECT student_id, split, career_success_score, {cl('department')}, {cl('target_role')}, application_year, "
            f"mentor_feedback_text FROM u JOIN ok USING (student_id)")


INGEST_PROFILES_SQL = _ingest_sql()


def pending_students(spark: SparkSession, folder: str, variant: str = "few_shot") -> DataFrame:
    """Students with no stored reply of ``variant`` (a NULL reply counts as stored)."""
    t = Tables(spark, folder)
    done = t.replies.filter(F.col("variant") == variant).select(roles.KEY)
    return t.split_keys().select(roles.KEY).join(done, roles.KEY, "left_anti")


PENDING_STUDENTS_SQL = f"""WITH {TRAIN}, {TEST}, s AS (SELECT student_id FROM tr UNION SELECT student_id FROM te)
SELECT student_id FROM s WHERE student_id NOT IN (SELECT student_id FROM judge_replies WHERE variant = 'few_shot')"""
