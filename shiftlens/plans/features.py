"""Jobs: per-student features and fitted encodings of the profile tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens import roles
from shiftlens.functions import rowwise as rw
from shiftlens.functions import text as tx
from shiftlens.operators import encode
from shiftlens.operators.ranking import smaller_counts
from shiftlens.plans.common import Tables
from shiftlens.plans.sql_fragments import TEST, TRAIN
from shiftlens.session import broadcast_if_small

# Praise, criticism and contrast patterns counted in lower-cased Turkish
# feedback text (literal substrings; spaces are significant).
POSITIVE = ["dikkat çek", "güçlü", "ileri düzey", "umut verici", "potansiyel", "etkili",
            "başarılı", "yetkin", "uzman", "tutku", "üst düzey"]
NEGATIVE = ["geliştirme", "gelişim göster", "çalışması gerek", "ihtiyaç", "eksik", "zayıf",
            "yetersiz", "daha fazla"]
CONTRAST = ["ancak", "fakat", " ama "]

# Columns with NULLs whose train median fills them.
IMPUTED = ["portfolio_score", "internship_duration_months", "github_avg_stars",
           "open_source_contribution_count", "english_exam_score", "linkedin_profile_score",
           "hr_interview_score", "weekly_study_hours", "graduation_year"]
IMPUTED_SHOWN = ["portfolio_score", "github_avg_stars", "english_exam_score", "hr_interview_score"]

ALL_STUDENTS_SQL = f"WITH {TRAIN}, {TEST}, s AS (SELECT * EXCLUDE (career_success_score) FROM tr UNION ALL SELECT * FROM te)"


def base_columns() -> dict[str, F.Column]:
    c = F.col
    return {
        "interview_rate": rw.safe_ratio(c("interviews_attended"), c("applications_sent")),
        "award_rate": rw.safe_ratio(c("hackathon_awards"), c("hackathon_count")),
        "intern_months_per": rw.safe_ratio(c("internship_duration_months"), c("internship_count")),
        "years_since_grad": (c("application_year") - c("graduation_year")).cast("int"),
        "github_impact": (c("github_repo_count") * c("github_avg_stars")).cast("double"),
        "total_projects": (c("real_client_project_count") + c("freelance_project_count")
                           + c("github_repo_count")).cast("int"),
        "tech_mean": rw.row_mean(roles.TECHNICAL),
        "tech_max": rw.row_max(roles.TECHNICAL),
        "tech_std": rw.row_std(roles.TECHNICAL),
        "soft_mean": rw.row_mean(roles.SOFT),
    }


def base_profile_features(spark: SparkSession, folder: str) -> DataFrame:
    """Ratios (NULL on a zero denominator), differences, products, sums and
    row statistics of the technical and soft scores."""
    cols = base_columns()
    return Tables(spark, folder).students.select(roles.KEY, *[v.alias(k) for k, v in cols.items()])


def _sql_mean(cols):
    s = " + ".join(f"coalesce({c}, 0)" for c in cols)
    n = " + ".join(f"CASE WHEN {c} IS NULL THEN 0 ELSE 1 END" for c in cols)
    return f"(({s}) / nullif({n}, 0))"


def _sql_std(cols):
    vals = ", ".join(cols)
    return f"(SELECT stddev_samp(x) FROM (SELECT unnest([{vals}]) AS x))"


BASE_PROFILE_FEATURES_SQL = f"""{ALL_STUDENTS_SQL}
SELECT student_id,
  interviews_attended / nullif(applications_sent, 0) AS interview_rate,
  hackathon_awards / nullif(hackathon_count, 0) AS award_rate,
  internship_duration_months / nullif(internship_count, 0) AS intern_months_per,
  CAST(application_year - graduation_year AS INTEGER) AS years_since_grad,
  github_repo_count * github_avg_stars AS github_impact,
  CAST(real_client_project_count + freelance_project_count + github_repo_count AS INTEGER) AS total_projects,
  {_sql_mean(roles.TECHNICAL)} AS tech_mean,
  CAST(greatest({', '.join(roles.TECHNICAL)}) AS DOUBLE) AS tech_max,
  list_stddev_samp(list_filter([{', '.join(roles.TECHNICAL)}], lambda x: x IS NOT NULL)) AS tech_std,
  {_sql_mean(roles.SOFT)} AS soft_mean
FROM s"""


def role_skill_features(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the technical scores that matter for the student's target role
    and its gap to the mean of all nine technical scores."""
    t = Tables(spark, folder)
    m = rw.keyed_mean(F.col("target_role"), roles.ROLE_SKILLS)
    return t.students.select(roles.KEY, m.alias("role_skill_mean"),
                             (m - rw.row_mean(roles.TECHNICAL)).alias("role_skill_gap"))


def _role_sql():
    cases = " ".join(f"WHEN '{r}' THEN {_sql_mean(cols)}" for r, cols in roles.ROLE_SKILLS.items())
    return f"""{ALL_STUDENTS_SQL}, r AS (SELECT student_id, CASE target_role {cases} END AS m,
  {_sql_mean(roles.TECHNICAL)} AS tm FROM s)
SELECT student_id, m AS role_skill_mean, m - tm AS role_skill_gap FROM r"""


ROLE_SKILL_FEATURES_SQL = _role_sql()

CORE_SET = ["project_quality_score", "technical_interview_score", "communication_score", "portfolio_score"]
WEAK_LIST = roles.TECHNICAL + roles.SOFT + roles.CORE  # communication appears twice, as intended


def core_interactions(students: DataFrame) -> DataFrame:
    """Minimum, geometric mean and products over the core scores and the
    technical mean, weak-score counts and cohort interactions."""
    s = students.withColumn("_tm", rw.row_mean(roles.TECHNICAL))
    core = CORE_SET + ["_tm"]
    c = F.col
    weak50 = rw.count_below(WEAK_LIST, 50)
    yr = (c(roles.COHORT) - 2019)
    return s.select(
        roles.KEY,
        rw.row_min(core).alias("core_min"),
        rw.row_geomean(core).alias("core_geo"),
        (c("project_quality_score") * c("technical_interview_score") / 100).alias("pq_x_ti"),
        (c("_tm") * c("communication_score") / 100).alias("tm_x_comm"),
        (c("project_quality_score") * c("_tm") / 100).alias("pq_x_tm"),
        weak50.alias("weak50_count"),
        rw.count_below(WEAK_LIST, 40).alias("weak40_count"),
        (yr * rw.row_mean(core)).cast("double").alias("yr_x_core"),
        (yr * weak50).cast("int").alias("yr_x_weak"),
    )


def core_interaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """The core interactions of every student."""
    return core_interactions(Tables(spark, folder).students)


def _core_sql():
    core = CORE_SET + ["tm"]
    w50 = " + ".join(f"CASE WHEN {x} < 50 THEN 1 ELSE 0 END" for x in WEAK_LIST)
    w40 = " + ".join(f"CASE WHEN {x} < 40 THEN 1 ELSE 0 END" for x in WEAK_LIST)
    lst = f"list_filter([{', '.join(core)}], lambda x: x IS NOT NULL)"
    return f"""{ALL_STUDENTS_SQL}, a AS (SELECT *, {_sql_mean(roles.TECHNICAL)} AS tm FROM s),
b AS (SELECT *, CAST({w50} AS INTEGER) AS w50, CAST({w40} AS INTEGER) AS w40, {lst} AS cl FROM a)
SELECT student_id, CAST(list_min(cl) AS DOUBLE) AS core_min,
  exp(list_avg(list_transform(cl, lambda x: ln(greatest(x, 1.0))))) AS core_geo,
  project_quality_score * technical_interview_score / 100 AS pq_x_ti,
  tm * communication_score / 100 AS tm_x_comm, project_quality_score * tm / 100 AS pq_x_tm,
  w50 AS weak50_count, w40 AS weak40_count,
  (application_year - 2019) * list_avg(cl) AS yr_x_core, CAST((application_year - 2019) * w50 AS INTEGER) AS yr_x_weak
FROM b"""


CORE_INTERACTION_FEATURES_SQL = _core_sql()


def align_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category values never seen among train values become NULL."""
    t = Tables(spark, folder)
    out = encode.align(t.students, t.train, roles.CATEGORIES)
    return out.select(roles.KEY, *roles.CATEGORIES)


ALIGN_CATEGORIES_SQL = f"""{ALL_STUDENTS_SQL}
SELECT student_id, {', '.join(f"CASE WHEN {c} IN (SELECT {c} FROM tr) THEN {c} END AS {c}" for c in roles.CATEGORIES)}
FROM s"""


def ordinal_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-based code of each category among the sorted train values; -1 otherwise."""
    t = Tables(spark, folder)
    out = encode.ordinal_codes(t.students, t.train, roles.CATEGORIES)
    return out.select(roles.KEY, *[f"{c}_code" for c in roles.CATEGORIES])


def _ordinal_sql():
    vocab = " UNION ALL ".join(
        f"SELECT '{c}' AS col, v, CAST(row_number() OVER (ORDER BY v COLLATE \"binary\") - 1 AS INTEGER) AS code "
        f"FROM (SELECT DISTINCT {c} AS v FROM tr WHERE {c} IS NOT NULL)" for c in roles.CATEGORIES)
    sel = ", ".join(f"coalesce((SELECT code FROM vocab WHERE col = '{c}' AND v = s.{c}), -1) AS {c}_code"
                    for c in roles.CATEGORIES)
    return f"{ALL_STUDENTS_SQL}, vocab AS ({vocab}) SELECT student_id, {sel} FROM s"


ORDINAL_CODES_SQL = _ordinal_sql()


def one_hot_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form one-hot indicators over the levels seen in either table."""
    t = Tables(spark, folder)
    students = t.students.select(roles.KEY, *roles.CATEGORIES)
    return encode.one_hot_long(students, roles.KEY, encode.level_table(students, roles.CATEGORIES))


ONE_HOT_LEVELS_SQL = f"""{ALL_STUDENTS_SQL},
lv AS ({' UNION ALL '.join(f"SELECT DISTINCT '{c}' AS column_name, {c} AS level FROM s WHERE {c} IS NOT NULL" for c in roles.CATEGORIES)}),
long AS ({' UNION ALL '.join(f"SELECT student_id, '{c}' AS column_name, {c} AS v FROM s" for c in roles.CATEGORIES)})
SELECT long.student_id, lv.column_name, lv.level, CAST(coalesce(long.v = lv.level, false) AS INTEGER) AS flag
FROM long JOIN lv USING (column_name)"""


def median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs filled with the interpolated train median of each column."""
    t = Tables(spark, folder)
    med = encode.fit_medians(t.train, IMPUTED)
    out = encode.impute(t.students, med)
    return out.select(roles.KEY, *IMPUTED_SHOWN)


MEDIAN_IMPUTE_SQL = f"""{ALL_STUDENTS_SQL}
SELECT student_id, {', '.join(f"coalesce(CAST({c} AS DOUBLE), (SELECT quantile_cont({c}, 0.5) FROM tr)) AS {c}" for c in IMPUTED_SHOWN)}
FROM s"""


def missing_flags(spark: SparkSession, folder: str) -> DataFrame:
    """0/1 flag per student for every column that has a NULL among train rows."""
    t = Tables(spark, folder)
    cols = [c for c in t.train.columns if c not in (roles.KEY, roles.TARGET)]
    flagged = encode.null_columns(t.train, cols)
    items = [F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().cast("int").alias("flag")) for c in flagged]
    return t.students.select(roles.KEY, F.explode(F.array(*items)).alias("m")).select(roles.KEY, "m.*")


def standardize_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form z-scores with train mean and population std (std 0 -> 0)."""
    t = Tables(spark, folder)
    cols = t.numeric_columns()
    mom = encode.fit_moments(t.train, cols)
    items = [F.struct(F.lit(c).alias("column_name"), encode.zscore(c, *mom[c]).alias("z")) for c in cols]
    return t.students.select(roles.KEY, F.explode(F.array(*items)).alias("m")).select(roles.KEY, "m.*")


def cohort_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Percent rank of the technical mean within the application year.

    Ranks come from range-partitioned counts of smaller values, so a large
    year is spread over many tasks.
    """
    t = Tables(spark, folder)
    s = t.students.select(roles.KEY, roles.COHORT, rw.row_mean(roles.TECHNICAL).alias("tm"))
    ranks = smaller_counts(s, roles.COHORT, ["tm"])
    pct = F.when(F.col("n_group") == 1, F.lit(0.0)).otherwise(
        F.col("n_smaller") / (F.col("n_group") - 1))
    j = s.join(ranks.select(roles.COHORT, "tm", pct.alias("pct")), [roles.COHORT, "tm"], "left")
    return j.select(roles.KEY, F.col(roles.COHORT).cast("int"), F.col("pct").cast("double"))


COHORT_RANKS_SQL = f"""{ALL_STUDENTS_SQL}, a AS (SELECT student_id, application_year, {_sql_mean(roles.TECHNICAL)} AS tm FROM s)
SELECT student_id, application_year, CASE WHEN tm IS NULL THEN NULL ELSE
  coalesce(percent_rank() OVER (PARTITION BY application_year, tm IS NULL ORDER BY tm), 0) END AS pct FROM a"""


def text_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Characters and white-space separated words of each feedback text."""
    t = Tables(spark, folder)
    return t.students.select(roles.KEY, tx.n_chars(F.col(roles.TEXT)).alias("n_chars"),
                             tx.n_words(F.col(roles.TEXT)).alias("n_words"))


TEXT_STATS_SQL = f"""{ALL_STUDENTS_SQL}
SELECT student_id, CAST(length(mentor_feedback_text) AS INTEGER) AS n_chars,
  CAST(length(regexp_extract_all(mentor_feedback_text, '[^\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]+')) AS INTEGER) AS n_words FROM s"""


def keyword_columns(text: F.Column) -> dict[str, F.Column]:
    low = F.lower(text)
    pos = tx.lexicon_total(low, POSITIVE)
    neg = tx.lexicon_total(low, NEGATIVE)
    return {"pos_total": pos, "neg_total": neg, "balance": (pos - neg).cast("int"),
            "contrast": tx.lexicon_total(low, CONTRAST)}


def keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Praise, criticism and contrast pattern counts with their balance."""
    t = Tables(spark, folder)
    cols = keyword_columns(F.col(roles.TEXT))
    return t.students.select(roles.KEY, *[v.alias(k) for k, v in cols.items()])


def _kw_sql():
    low = "lower(replace(coalesce(mentor_feedback_text, ''), 'İ', 'i' || chr(775)))"

    def total(lst):
        return " + ".join(f"((length({low}) - length(replace({low}, '{p}', ''))) // {len(p)})" for p in lst)
    return f"""{ALL_STUDENTS_SQL}, k AS (SELECT student_id, CAST({total(POSITIVE)} AS INTEGER) AS pos_total,
  CAST({total(NEGATIVE)} AS INTEGER) AS neg_total, CAST({total(CONTRAST)} AS INTEGER) AS contrast FROM s)
SELECT student_id, pos_total, neg_total, pos_total - neg_total AS balance, contrast FROM k"""


KEYWORD_COUNTS_SQL = _kw_sql()


def attach_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each student's feedback vector, one-to-one; a repeated vector key fails."""
    t = Tables(spark, folder)
    dup = t.vectors.groupBy(roles.KEY).count().filter("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"feedback vector key repeated: {dup[0][roles.KEY]}")
    v = t.vectors.select(roles.KEY, "vector")
    return (t.split_keys().join(v, roles.KEY, "left")
            .select(roles.KEY, roles.SPLIT, "vector", F.col("vector").isNotNull().alias("has_vector")))


ATTACH_VECTORS_SQL = f"""WITH {TRAIN}, {TEST}, st AS (SELECT student_id, 'train' AS split FROM tr UNION ALL SELECT student_id, 'test' FROM te)
SELECT st.student_id, st.split, v.vector, v.vector IS NOT NULL AS has_vector FROM st LEFT JOIN feedback_vectors v USING (student_id)"""


def cohort_target_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Per-year z-score of the target (population std; 0 where std is 0).

    The inverse map is ``year_mean + z * year_std``.
    """
    t = Tables(spark, folder)
    st = t.train.groupBy(roles.COHORT).agg(F.avg(roles.TARGET).alias("year_mean"),
                                           F.stddev_pop(roles.TARGET).alias("year_std"))
    j = t.train.join(broadcast_if_small(st), roles.COHORT)
    z = F.when(F.col("year_std") == 0, F.lit(0.0)).otherwise(
        (F.col(roles.TARGET) - F.col("year_mean")) / F.col("year_std"))
    return j.select(roles.KEY, F.col(roles.COHORT).cast("int"), "year_mean", "year_std", z.alias("z"))


COHORT_TARGET_TRANSFORM_SQL = f"""WITH {TRAIN}, m AS (SELECT application_year, avg(career_success_score) AS year_mean,
  stddev_pop(career_success_score) AS year_std FROM tr GROUP BY 1)
SELECT student_id, application_year, year_mean, year_std,
  CASE WHEN year_std = 0 THEN 0.0 ELSE (career_success_score - year_mean) / year_std END AS z FROM tr JOIN m USING (application_year)"""
