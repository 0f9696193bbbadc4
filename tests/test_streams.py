"""Streams over tables that lie in one file or in a folder of files."""

import os

import pytest

from shiftlens.streaming.jobs import reply_stream
from shiftlens.streaming.landing import file_stream, land, read_landed


@pytest.mark.parametrize("layout", ["file", "files", "folder"])
def test_a_stream_reads_every_layout_of_a_table(spark, tmp_path, layout):
    folder, rows = str(tmp_path / "tables"), spark.range(40).selectExpr("id", "id * 2 AS twice")
    os.makedirs(folder)
    if layout == "file":
        rows.toPandas().to_parquet(f"{folder}/numbers.parquet")
    else:
        rows.repartition(3).write.parquet(f"{folder}/numbers" + (".parquet" if layout == "files" else ""))
    rows.write.parquet(f"{folder}/numbers_of_another_table.parquet")
    land(file_stream(spark, folder, "numbers", rows.schema, max_files=1), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    got = read_landed(spark, str(tmp_path / "out"), rows.schema).collect()
    assert sorted(tuple(r) for r in got) == [(i, 2 * i) for i in range(40)]


def test_replies_in_a_folder_of_files_are_scored(spark, tmp_path):
    # replies made up for this test
    rows = [("a", "zero_shot", '{"genel_potansiyel": 10}', 1), ("a", "zero_shot", '{"genel_potansiyel": 20}', 2), ("b", "zero_shot", '{"genel_potansiyel": 30}', 1)]
    replies = spark.createDataFrame(rows, "student_id string, variant string, reply string, day int").selectExpr(
        "student_id", "variant", "0L AS chunk", "reply", "CAST(make_date(2024, 1, day) AS timestamp_ntz) AS generated_at")
    replies.repartition(3).write.parquet(str(tmp_path / "judge_replies.parquet"))
    got = reply_stream(spark, str(tmp_path), str(tmp_path / "work")).collect()
    assert {r["student_id"]: r["genel_potansiyel"] for r in got} == {"a": 20.0, "b": 30.0}
