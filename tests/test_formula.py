"""Formula search: the printed text reproduces the reported score, and the
greedy search recovers a formula that generated the data."""

import duckdb
import numpy as np
import pandas as pd

from shiftlens.operators import formula
from shiftlens.plans import formulas

# Python meanings of the formula's unary operators, to evaluate printed text.
NAMESPACE = {
    "square": lambda x: x * x,
    "sqrt_abs": lambda x: np.sqrt(np.abs(x)),
    "logp": lambda x: np.log(np.abs(x) + 1.0),
    "sig": lambda x: 100.0 / (1.0 + np.exp(-x)),
}


def _eval(text: str, df: pd.DataFrame) -> np.ndarray:
    env = dict(NAMESPACE)
    env.update({c: df[c].to_numpy(float) for c in df.columns if df[c].dtype != object})
    return np.asarray(eval(text, {"__builtins__": {}}, env), dtype=float)


def _r2(y, p):
    return 1.0 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()


def test_formula_text_reproduces_r2_and_beats_single_columns(spark, sf01):
    row = formulas.formula_search(spark, sf01).first()
    assert row["size"] <= 28
    tr = duckdb.connect().execute(f"select distinct * from '{sf01}/train_profiles.parquet'").df()
    later = tr[tr.application_year >= 2022]
    y = later.career_success_score.to_numpy(float)
    assert abs(_r2(y, _eval(row["formula"], later)) - row["r2"]) < 1e-6
    best_single = 0.0
    for c in formulas.FILLED_COLUMNS:
        x = later[c].to_numpy(float)
        if x.std() > 0:
            best_single = max(best_single, np.corrcoef(x, y)[0, 1] ** 2)
    assert row["r2"] > best_single


def test_greedy_search_recovers_generating_formula(spark):
    rng = np.random.default_rng(3)
    n = 600
    a, b, c = rng.uniform(0, 10, n), rng.uniform(0, 10, n), rng.uniform(1, 5, n)
    y = 3.0 + 2.0 * a * b - 0.5 * c * c
    pdf = pd.DataFrame({"a": a, "b": b, "c": c, "y": y})
    df = spark.createDataFrame(pdf)
    terms = formula.candidate_terms(["a", "b", "c"])
    text, size, col = formula.search(df, "y", terms, max_size=28)
    assert "(a * b)" in text and "square(c)" in text
    assert formula.r2(df, "y", col) > 1 - 1e-9
    assert abs(_r2(y, _eval(text, pdf)) - formula.r2(df, "y", col)) < 1e-9


def test_size_budget_is_respected(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.normal(size=(300, 6)), columns=list("abcdef"))
    pdf["y"] = pdf.sum(axis=1) + rng.normal(size=300)
    terms = formula.candidate_terms(list("abcdef"))
    text, size, _ = formula.search(spark.createDataFrame(pdf), "y", terms, max_size=9)
    assert size <= 9 and text.count("*") <= 2
