"""Session helpers: a shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "shiftlens") -> SparkSession:
    """A local session for tests and benchmarks (AQE on, UI off, UTC)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def workspace(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage that every executor can reach; jobs
    write their intermediate and output tables below it. Only when it is unset
    (local runs and tests) a fresh folder is created and registered.
    """
    conf = spark.sparkContext.getConf()
    path = spark.conf.get(CHECKPOINT_CONF, None) or conf.get(CHECKPOINT_CONF, None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="shiftlens-")
        spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named location inside the workspace."""
    return os.path.join(workspace(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared workspace (survives executor loss)."""
    workspace(spark)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared workspace and read back."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def dealt(df: DataFrame, rows: int, per_task: int, *keys: str) -> DataFrame:
    """``df``, of ``rows`` rows, partitioned by ``keys``: as widely as the session's shuffles, or wider where a task would get over ``per_task`` rows."""
    tasks = -(-rows // per_task)
    return df.repartition(tasks, *keys) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df.repartition(*keys)


def read_if_there(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one where nothing was written yet.

    Any other failure to read is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def small_or_none(df: DataFrame, max_rows: int) -> list | None:
    """Collect ``df`` if it has at most ``max_rows`` rows, else return None."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Broadcast hint for a side whose row count is checked first.

    Beyond ``max_rows`` the side is returned unhinted, so the join falls back to
    a shuffle join chosen by the optimizer.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
