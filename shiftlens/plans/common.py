"""Table loading shared by the job plans."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens import roles
from shiftlens.sources import profiles
from shiftlens.sources.store import latest_writes


class Tables:
    """Lazily read tables of one data folder.

    ``students`` are the distinct students of both profile tables, split-tagged;
    ``latest`` is the prediction store reduced to each run's latest write.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return profiles.read_table(self.spark, self.folder, name)

    @cached_property
    def train_raw(self) -> DataFrame:
        return self.read("train_profiles")

    @cached_property
    def test_raw(self) -> DataFrame:
        return self.read("test_profiles")

    @cached_property
    def train(self) -> DataFrame:
        return profiles.distinct_students(self.train_raw)

    @cached_property
    def test(self) -> DataFrame:
        return profiles.distinct_students(self.test_raw)

    @cached_property
    def students(self) -> DataFrame:
        return profiles.tag_splits(self.train_raw, self.test_raw)

    @cached_property
    def store(self) -> DataFrame:
        return self.read("run_predictions")

    @cached_property
    def latest(self) -> DataFrame:
        return latest_writes(self.store)

    @cached_property
    def replies(self) -> DataFrame:
        return self.read("judge_replies")

    @cached_property
    def vectors(self) -> DataFrame:
        return self.read("feedback_vectors")

    @cached_property
    def bags(self) -> DataFrame:
        return self.read("bag_members")

    def split_keys(self) -> DataFrame:
        return self.students.select(roles.KEY, roles.SPLIT)

    def numeric_columns(self, include_target: bool = False) -> list[str]:
        """Int and double columns of the labelled table, in schema order."""
        out = []
        for f in self.train_raw.schema.fields:
            if f.dataType.typeName() in ("integer", "long", "double", "float", "short"):
                if f.name == roles.TARGET and not include_target:
                    continue
                out.append(f.name)
        return out


def labels(t: Tables) -> DataFrame:
    return t.train.select(roles.KEY, F.col(roles.TARGET).alias("y"), roles.COHORT)
