"""Groups that a run rates wrongly, and ranges around its predictions."""

import math

from oracle import assert_same, duck

from shiftlens.plans import error_reports


def test_segments_and_ranges_equal_reference_sql(spark, sf01):
    for job, sql in ((error_reports.error_segments, error_reports.ERROR_SEGMENTS_SQL), (error_reports.score_intervals, error_reports.SCORE_INTERVALS_SQL)):
        assert_same(job(spark, sf01).toPandas(), duck(sf01, sql))


def test_half_widths_by_sorting(spark):
    groups = {"a": [5.0, 1.0, 1.0, 3.0, 2.0, 8.0, 7.0, 7.0, 7.0, 4.0, 6.0], "b": [1.0] * 9, "c": [1.0] * 8}
    rows = spark.createDataFrame([(g, r) for g, values in groups.items() for r in values], "group string, r double")
    # eight students are too few: the ninth smallest is wanted
    want = {g: sorted(v)[math.ceil(9 * (len(v) + 1) / 10) - 1] for g, v in groups.items() if g != "c"}
    assert error_reports.half_widths(rows) == want


def test_levels_ignore_case_and_padding(spark):
    rows = spark.createDataFrame([(" Chess\t",), ("CHESS",), ("n/a",), (" NA ",), ("  ",), (None,)], "hobby string")
    found = [r[0] for r in rows.select(error_reports.level("hobby")).collect()]
    assert found == ["chess", "chess", "n/a", *["(missing)"] * 3]
