"""The prediction store: named runs of out-of-fold and test predictions.

Rows are ``(run, split, student_id, fold, pred, written_at)``. A run may have
been written several times; only its latest write is valid.

A store that this library writes is a folder of versions. Each save writes its rows to
a folder of their own, partitioned by run, and then adds one small file to the list of
commits that names what is now valid: several runs and their log rows at once. Readers
follow the commits, so a save that fails changes nothing, a repeated one replaces its
own runs only, and jobs that save different runs don't disturb each other.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens import roles
from shiftlens.session import dealt, read_if_there, workspace

STORE_COLUMNS = ["run", "split", "student_id", "fold", "pred", "written_at"]
STORE_SCHEMA = "run string, split string, student_id string, fold int, pred double, written_at timestamp_ntz"
RUN_COLUMNS = ["run", "split", "student_id", "fold", "pred"]
COMMIT_SCHEMA = "committed_at timestamp_ntz, version string, run string"
LOG_SCHEMA = "log_date date, run string, params map<string,string>, mse double, weighted_mse double"


def fail_if(cond: F.Column, message: F.Column | str) -> F.Column:
    """A filter predicate that raises at execution time where ``cond`` holds.

    Validation runs inside the same scan as the query, with no extra job.
    """
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(cond, F.raise_error(msg)).isNull()


#: Store rows that one task sorts. Joins and pivots by student follow in the same task and take several times the memory of the sort.
ROWS_PER_TASK = 250_000


def latest_writes(store: DataFrame) -> DataFrame:
    """Each run's latest write, exact repeats collapsed.

    The per-run latest time is a map-side-combined aggregate (one row per run),
    so a run holding a large share of the table never lands in one task. Rows
    are then dealt by student once, over more tasks the more rows there are; the
    repeats are found in one sort, and joins and pivots by student reuse the
    partitioning. Two different rows for one (run, student_id) of the kept write
    make the query fail.
    """
    last = store.groupBy("run").agg(F.max("written_at").alias("written_at"), F.count(F.lit(1)).alias("_rows"))
    size = last.agg(F.count(F.lit(1)).alias("runs"), F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows")).first()
    last = last.drop("_rows")
    kept = store.join(F.broadcast(last) if size["runs"] <= 100_000 else last, ["run", "written_at"], "left_semi")
    rows = Window.partitionBy(roles.KEY, "run").orderBy("split", "fold", "pred")
    repeated = F.concat(F.lit("run has two different rows for one student: "), F.col("run"), F.lit(" / "), F.col(roles.KEY))
    return (dealt(kept, size["rows"], ROWS_PER_TASK, roles.KEY)
            .withColumns({"_value": F.dense_rank().over(rows), "_before": F.lag(F.lit(1)).over(rows)})
            .filter(F.when(F.col("_value") > 1, F.raise_error(repeated)).otherwise(F.col("_before").isNull()))
            .select(*STORE_COLUMNS))


def load_runs(store: DataFrame, runs: list[str]) -> DataFrame:
    """Latest writes of the named runs; a name with no rows is an error."""
    picked = latest_writes(store.filter(F.col("run").isin(list(runs))))
    found = {r["run"] for r in picked.select("run").distinct().collect()}
    missing = [r for r in runs if r not in found]
    if missing:
        raise ValueError(f"runs not in the store: {missing}")
    return picked


def lasting_store(spark: SparkSession, folder: str) -> str:
    """The place in the shared workspace where jobs keep the runs and the log of one folder of tables."""
    return os.path.join(workspace(spark), f"runs-{hashlib.sha256(folder.encode()).hexdigest()[:16]}")


def commit(spark: SparkSession, path: str, rows: DataFrame | None, runs: list[str], log: DataFrame | None = None) -> None:
    """Write ``rows`` of ``runs`` and ``log`` rows, then make them valid together.

    The rows replace all earlier ones of these runs; log rows are added to the log."""
    version = uuid.uuid4().hex
    if rows is not None:
        rows.select(*STORE_COLUMNS).write.partitionBy("run").parquet(os.path.join(path, "rows", version))
    if log is not None:
        log.write.parquet(os.path.join(path, "log", version))
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    named = [(now, version, run) for run in runs] + ([(now, version, None)] if log is not None else [])
    spark.createDataFrame(named, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(path, "commits"))


def write_store(store: DataFrame, path: str) -> None:
    """Write whole runs, repeated writes and rows included, as one version."""
    runs = [r["run"] for r in store.select("run").distinct().collect()]
    commit(store.sparkSession, path, store, runs)


def read_store(spark: SparkSession, path: str, runs: list[str] | None = None) -> DataFrame:
    """The valid rows of all or the named runs; run names stay text even where all of them are numbers."""
    commits = read_if_there(spark, os.path.join(path, "commits"), COMMIT_SCHEMA).where("run IS NOT NULL")
    valid = commits.groupBy("run").agg(F.max_by("version", F.struct("committed_at", "version")).alias("version"))
    held: dict[str, list[str]] = {}
    for r in (valid if runs is None else valid.where(F.col("run").isin(runs))).collect():
        held.setdefault(r["version"], []).append(r["run"])
    parts = [spark.read.schema(STORE_SCHEMA).parquet(os.path.join(path, "rows", version)).where(F.col("run").isin(names)).select(*STORE_COLUMNS)
             for version, names in sorted(held.items())]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], STORE_SCHEMA).select(*STORE_COLUMNS)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """All log rows that were committed."""
    commits = read_if_there(spark, os.path.join(path, "commits"), COMMIT_SCHEMA).where("run IS NULL")
    folders = [os.path.join(path, "log", r["version"]) for r in commits.select("version").collect()]
    return spark.read.schema(LOG_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], LOG_SCHEMA)


def save_runs(spark: SparkSession, path: str, runs: dict[str, DataFrame], log: DataFrame | None = None,
              written_at: _dt.datetime | None = None) -> None:
    """Replace the named runs in a store, all at once, leaving others untouched; ``log`` rows are added with them.

    Each run's rows are ``(split, student_id, fold, pred)`` with one row per student; a
    repeated student_id is refused and the store stays as it was.
    """
    stamp = written_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = reduce(DataFrame.unionByName, [
        r.select(F.lit(name).alias("run"), "split", roles.KEY, F.col("fold").cast("int"), F.col("pred").cast("double"),
                 F.lit(stamp).cast("timestamp_ntz").alias("written_at")) for name, r in runs.items()])
    dup = rows.groupBy("run", roles.KEY).count().filter("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"run {dup[0]['run']!r} has a repeated student_id: {dup[0][roles.KEY]}")
    commit(spark, path, rows, list(runs), log)


def save_run(spark: SparkSession, path: str, rows: DataFrame, run: str,
             written_at: _dt.datetime | None = None) -> None:
    """Replace one run; see ``save_runs``."""
    save_runs(spark, path, {run: rows}, written_at=written_at)


def run_coverage(latest: DataFrame, students: DataFrame) -> DataFrame:
    """Per run: distinct students with a non-NULL prediction per split, and
    whether the run holds exactly one non-NULL prediction for every train and
    test student and names no other student.

    ``latest`` must already hold one row per (run, student_id).
    """
    n_tr = students.filter(F.col(roles.SPLIT) == "train").count()
    n_te = students.filter(F.col(roles.SPLIT) == "test").count()
    known = students.select(roles.KEY, F.col(roles.SPLIT).alias("_home"))
    j = latest.join(known, roles.KEY, "left")
    ok = F.col("pred").isNotNull() & (F.col("split") == F.col("_home"))
    agg = j.groupBy("run").agg(
        F.count_distinct(F.when(F.col("pred").isNotNull() & (F.col("split") == "train"),
                                F.col(roles.KEY))).alias("n_train"),
        F.count_distinct(F.when(F.col("pred").isNotNull() & (F.col("split") == "test"),
                                F.col(roles.KEY))).alias("n_test"),
        F.count_if(ok & (F.col("split") == "train")).alias("_ok_tr"),
        F.count_if(ok & (F.col("split") == "test")).alias("_ok_te"),
        F.count(F.lit(1)).alias("_rows"),
    )
    complete = ((F.col("_ok_tr") == n_tr) & (F.col("_ok_te") == n_te)
                & (F.col("_rows") == n_tr + n_te))
    return agg.select("run", "n_train", "n_test", complete.alias("complete"))


def complete_run_names(latest: DataFrame, students: DataFrame) -> list[str]:
    cov = run_coverage(latest, students)
    return sorted(r["run"] for r in cov.filter("complete").select("run").collect())
