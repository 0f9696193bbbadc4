"""Streaming jobs: the prediction store, model replies and profile tables
read as streams, each ending in the same table as its batch counterpart."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftlens import roles
from shiftlens.functions.rowwise import clip
from shiftlens.operators import linear
from shiftlens.plans import modelling
from shiftlens.plans.common import Tables
from shiftlens.plans.extraction import parsed
from shiftlens.session import new_folder
from shiftlens.sources import profiles
from shiftlens.sources.store import STORE_COLUMNS, latest_writes
from shiftlens.streaming.landing import file_stream, land, read_landed


def run_store_stream(spark: SparkSession, folder: str, work: str, max_files: int | None = None) -> DataFrame:
    """Land the store's writes as they arrive; the result keeps, per run, only
    its latest write (a later write replaces every earlier row of the run)."""
    schema = _schema(spark, folder, "run_predictions")
    land(file_stream(spark, folder, "run_predictions", schema, max_files), f"{work}/landed", f"{work}/checkpoint")
    return latest_writes(read_landed(spark, f"{work}/landed", schema))


def stream_run_store(spark: SparkSession, folder: str) -> DataFrame:
    """The prediction store read as a stream of writes, reduced to each run's latest write."""
    out = run_store_stream(spark, folder, new_folder(spark, "stream_store"))
    return out.select("run", roles.KEY, "split", "fold", "pred", "written_at")


def reply_stream(spark: SparkSession, folder: str, work: str, max_files: int | None = None) -> DataFrame:
    """Per (student, variant) the latest reply, kept in Structured Streaming
    state (max_by over generated_at); each trigger lands the keys it changed.
    Late replies with a greater generated_at replace earlier ones; older ones
    arriving late do not."""
    schema = _schema(spark, folder, "judge_replies")
    src = file_stream(spark, folder, "judge_replies", schema, max_files)
    agg = src.groupBy(roles.KEY, "variant").agg(F.max_by("reply", "generated_at").alias("reply"),
                                               F.max("generated_at").alias("generated_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(work, "updates", f"batch={batch_id}"))

    q = (agg.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    upd = spark.read.parquet(f"{work}/updates")
    latest = upd.groupBy(roles.KEY, "variant").agg(F.max_by("reply", "generated_at").alias("reply"),
                                                   F.max("generated_at").alias("generated_at"))
    return parsed(latest).drop("generated_at")


def stream_reply_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Latest parsed scores per student and variant, maintained from a reply stream."""
    return reply_stream(spark, folder, new_folder(spark, "stream_replies"))


def profile_stream(spark: SparkSession, folder: str, work: str, max_files: int | None = None) -> DataFrame:
    """Both profile tables landed as streams; the clean table is rebuilt from
    everything landed, so a conflict arriving late removes a student that was
    accepted earlier."""
    for name, split in (("train_profiles", "train"), ("test_profiles", "test")):
        schema = _schema(spark, folder, name)
        s = file_stream(spark, folder, name, schema, max_files).withColumn(roles.SPLIT, F.lit(split))
        land(s, f"{work}/{split}", f"{work}/checkpoint_{split}")
    tr = spark.read.parquet(f"{work}/train").drop("batch")
    te = spark.read.parquet(f"{work}/test").drop("batch")
    clean, quarantine = profiles.ingest_tagged(tr.unionByName(te, allowMissingColumns=True))
    quarantine.write.mode("overwrite").parquet(f"{work}/quarantine")
    return clean


def stream_profile_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The clean student table maintained from the two profile streams."""
    clean = profile_stream(spark, folder, new_folder(spark, "stream_profiles"))
    return clean.select(roles.KEY, roles.SPLIT, roles.TARGET, "department", "target_role", roles.COHORT)


def score_stream(spark: SparkSession, folder: str, models: str, work: str, max_files: int | None = None) -> DataFrame:
    """Scores of the students in ``folder`` as they arrive, from the saved ``models`` alone.

    A student counts once, however often and late the row is repeated: the keys seen are kept in the stream's state. A run
    with the same ``work`` folder goes on where the last one stopped."""
    fit = linear.load_fit(spark.read.parquet(models))
    arriving = file_stream(spark, folder, "test_profiles", _schema(spark, folder, "test_profiles"), max_files).dropDuplicates([roles.KEY])
    land(arriving.select(roles.KEY, clip(fit.mean_prediction()).alias("score")), f"{work}/scores", f"{work}/checkpoint")
    return read_landed(spark, f"{work}/scores", T.StructType.fromDDL(f"{roles.KEY} string, score double"))


def stream_score_students(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the fold models of the core-score ridge once, save them, and score the unlabelled table as a stream."""
    models = new_folder(spark, "fold-models")
    linear.save_fit(spark, modelling.fold_models(Tables(spark, folder).students, modelling.RIDGE_FEATURES), models)
    return score_stream(spark, folder, models, new_folder(spark, "stream_scores"))


def _schema(spark: SparkSession, folder: str, name: str):
    return spark.read.parquet(os.path.join(folder, f"{name}{{,.parquet}}")).schema


def _reference_sql():
    from shiftlens.plans import extraction, profiling, store_jobs
    run_store = ("WITH " + store_jobs.LATEST + " SELECT run, student_id, split, fold, pred, written_at FROM latest")
    replies = extraction.LATEST_REPLY_SCORES_SQL
    prof = profiling.INGEST_PROFILES_SQL.replace(", mentor_feedback_text FROM u", " FROM u")
    return run_store, replies, prof


STREAM_RUN_STORE_SQL, STREAM_REPLY_SCORES_SQL, STREAM_PROFILE_INGEST_SQL = _reference_sql()
