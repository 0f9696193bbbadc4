"""Comparisons of stored runs, scores from a restarted stream, and the choice of few components."""

import itertools

import numpy as np
from oracle import assert_same, duck
from shiftlens.plans import comparisons


def test_run_comparisons_equal_reference_sql(spark, sf01):
    for job, sql in ((comparisons.paired_run_gain, comparisons.PAIRED_RUN_GAIN_SQL), (comparisons.shift_estimate_backtest, comparisons.SHIFT_ESTIMATE_BACKTEST_SQL)):
        assert_same(job(spark, sf01).toPandas(), duck(sf01, sql))
