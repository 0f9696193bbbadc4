"""Job: a compact, readable least-squares formula for the score.

The formula is fitted on the early application years, where the score is
least noisy, and judged on the later years, so its R^2 says how well a short
closed form carries over in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens import roles
from shiftlens.operators import formula
from shiftlens.plans.common import Tables

# Numeric profile columns that are filled on every row, so a formula over them
# is defined for every student (application year is the split, not an input).
FILLED_COLUMNS = [
    *roles.TECHNICAL, *roles.SOFT,
    "project_quality_score", "technical_interview_score",
    "applications_sent", "interviews_attended", "hackathon_count", "hackathon_awards",
    "internship_count", "github_repo_count", "real_client_project_count", "freelance_project_count",
    "cgpa", "attendance_rate", "age", "certification_count", "has_scholarship",
]


def formula_search(spark: SparkSession, folder: str, max_size: int = 28, last_fit_year: int = 2021,
                   first_score_year: int = 2022) -> DataFrame:
    """Fit on distinct labelled students up to ``last_fit_year``; report the
    formula text, its node count and R^2 on students from ``first_score_year``.

    The R^2 of the whole labelled table is printed alongside."""
    t = Tables(spark, folder)
    train = t.train
    terms = formula.candidate_terms(FILLED_COLUMNS)
    fit_rows = train.filter(F.col(roles.COHORT) <= last_fit_year)
    text, size, col = formula.search(fit_rows, roles.TARGET, terms, max_size)
    later = formula.r2(train.filter(F.col(roles.COHORT) >= first_score_year), roles.TARGET, col)
    print({"formula": text, "size": size, "r2_all_rows": formula.r2(train, roles.TARGET, col)})
    return spark.createDataFrame([(text, size, later)], "formula string, size int, r2 double")
