"""Shift weights: make validation error estimate error on the test population."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens import roles
from shiftlens.session import broadcast_if_small, cut_lineage
from shiftlens.sources.store import fail_if


def cohort_weight_table(students: DataFrame, cohort: str = roles.COHORT) -> DataFrame:
    """Per train cohort: raw = test share / train share (0 if absent from test),
    scaled so that the mean weight over train students is 1.

    ``students`` is split-tagged with one row per student. All work is one
    grouped count (one row per cohort) plus one-row totals; no student row is
    moved. If every raw ratio is 0 the query fails when it runs.
    """
    counts = students.groupBy(cohort).agg(
        F.count_if(F.col(roles.SPLIT) == "train").alias("n_tr"),
        F.count_if(F.col(roles.SPLIT) == "test").alias("n_te"))
    totals = counts.agg(F.sum("n_tr").alias("tot_tr"), F.sum("n_te").alias("tot_te"))
    raw = (counts.filter(F.col("n_tr") > 0).crossJoin(F.broadcast(totals))
           .withColumn("raw", F.try_divide(F.col("n_te") / F.col("tot_te"),
                                           F.col("n_tr") / F.col("tot_tr")))
           .withColumn("raw", F.coalesce(F.col("raw"), F.lit(0.0))))
    mean_raw = raw.agg((F.sum(F.col("n_tr") * F.col("raw")) / F.sum("n_tr")).alias("mean_raw"))
    return (raw.crossJoin(F.broadcast(mean_raw))
            .filter(fail_if(F.col("mean_raw") == 0, "every cohort is absent from test"))
            .select(F.col(cohort), (F.col("raw") / F.col("mean_raw")).alias("weight"),
                    "n_tr", "n_te"))


def attach_weights(df: DataFrame, table: DataFrame, cohort: str = roles.COHORT) -> DataFrame:
    """Join each row's cohort weight (size-checked broadcast of the cohort table).

    Rows of a cohort absent from train get weight 0. The cohort table (one
    row per cohort) is checkpointed first, so the size check and every join
    read the stored table instead of de-duplicating the students again.
    """
    t = broadcast_if_small(cut_lineage(df.sparkSession, table.select(cohort, "weight")))
    return df.join(t, cohort, "left").withColumn("weight", F.coalesce(F.col("weight"), F.lit(0.0)))


def train_weights(students: DataFrame, cohort: str = roles.COHORT) -> DataFrame:
    """(student_id, cohort, weight) for every train student."""
    tr = students.filter(F.col(roles.SPLIT) == "train").select(roles.KEY, cohort)
    return attach_weights(tr, cohort_weight_table(students, cohort), cohort)
