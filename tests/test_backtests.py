"""Models of many groups of students from one pass equal models that are fitted one by one."""

import hashlib

import numpy as np
import pandas as pd
from oracle import assert_same, duck

from shiftlens.plans import backtests

FOLD = lambda key: int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 5


def ridge(fit: pd.DataFrame, y: np.ndarray, score: pd.DataFrame) -> np.ndarray:
    """Predictions for ``score`` of one model with penalty 10, as written in a textbook."""
    median = fit.median().fillna(0)
    a, b = fit.fillna(median).to_numpy(float), score.fillna(median).to_numpy(float)
    deviation = np.where(np.ptp(a, axis=0) > 0, a.std(0), np.inf)
    za, zb = (a - a.mean(0)) / deviation, (b - a.mean(0)) / deviation
    return y.mean() + zb @ np.linalg.solve(za.T @ za + 10 * np.eye(a.shape[1]), za.T @ (y - y.mean()))


def labelled(folder):
    d = duck(folder, "SELECT DISTINCT * FROM train_profiles ORDER BY student_id")
    x = d.select_dtypes("number").drop(columns="career_success_score").astype(float)
    return d, x, d.career_success_score.to_numpy(float), d.student_id.map(FOLD).to_numpy()


def test_forward_errors_equal_separate_fits(spark, sf01):
    d, x, y, fold = labelled(sf01)
    year, full = d.application_year.to_numpy(), np.zeros(len(d))
    for f in range(5):
        full[fold == f] = ridge(x[fold != f], y[fold != f], x[fold == f]).clip(0, 100)
    want = []
    years = sorted(set(year))
    for past in years[:-1]:
        for later in [v for v in years if v > past]:
            at = year == later
            off = ridge(x[year <= past], y[year <= past], x[at]).clip(0, 100) - y[at]
            want.append((past, later, (year <= past).sum(), at.sum(), (off**2).mean(), ((full[at] - y[at]) ** 2).mean(), off.mean()))
    got = backtests.forward_year_backtest(spark, sf01)
    names = ["fit_until", "scored_year", "n_fit", "n_scored", "past_mse", "full_mse", "bias"]
    assert_same(got.select(names).toPandas(), pd.DataFrame(want, columns=names))


