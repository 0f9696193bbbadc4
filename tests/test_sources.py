"""CSV split reader and keyed feature store."""

import os
import tempfile

import pytest
from pyspark.sql import types as T

from shiftlens.sources import profiles


def test_split_csv_reads_bom_multiline_and_null_tokens(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up rows for the test: a quoted two-line text and 'NA' tokens.
    with open(os.path.join(folder, "train.csv"), "w", encoding="utf-8-sig") as fh:
        fh.write('student_id,department,mentor_feedback_text,career_success_score\n'
                 's1,CS,"Strong work,\nneeds focus",71.5\n'
                 's2,NA,plain,40\n')
    with open(os.path.join(folder, "test.csv"), "w", encoding="utf-8-sig") as fh:
        fh.write('student_id,department,mentor_feedback_text\n'
                 's3, na ,"said ""good"""\n')
    schema = T.StructType([T.StructField("student_id", T.StringType()), T.StructField("department", T.StringType()),
                           T.StructField("mentor_feedback_text", T.StringType()),
                           T.StructField("career_success_score", T.DoubleType())])
    got = {r["student_id"]: r for r in profiles.read_split_csv(
        spark, os.path.join(folder, "train.csv"), os.path.join(folder, "test.csv"), schema).collect()}
    assert set(got) == {"s1", "s2", "s3"}
    assert got["s1"]["mentor_feedback_text"] == "Strong work,\nneeds focus"
    assert got["s1"]["career_success_score"] == 71.5 and got["s1"]["split"] == "train"
    assert got["s2"]["department"] is None and got["s3"]["department"] == " na "
    assert got["s3"]["mentor_feedback_text"] == 'said "good"' and got["s3"]["career_success_score"] is None
    assert got["s3"]["split"] == "test"
