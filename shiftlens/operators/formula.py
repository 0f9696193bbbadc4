"""Compact least-squares formulas over profile columns.

A formula is ``c0 + c1 * t1 + ... + ck * tk`` where every term ``t`` is a
column, a unary operator applied to a column, or a product of two columns.
The unary operators are

    square(x)   = x * x
    sqrt_abs(x) = sqrt(|x|)
    logp(x)     = ln(|x| + 1)
    sig(x)      = 100 / (1 + e^-x)

Size counts expression-tree nodes: a column or constant is 1, a unary
operator adds 1, a binary operator adds 1. So the intercept costs 1 and each
added term costs 3 (its sign, its multiplication and its constant) plus the
term's own size.

All candidate terms are Spark Columns. One pass over the fit rows builds the
Gram matrix of ``[1, terms, y]`` (partial sums per partition, a small grouped
sum); the search then runs on that (m + 2)^2 table only: greedy forward
selection, each step adding the term that raises the least-squares R^2 most
while the size stays within budget. The chosen formula is printed with
round-trip exact constants and evaluated by Spark as the same Column, so the
text and the reported score agree.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.operators.linear import fold_grams

UNARY = {
    "square": lambda c: c * c,
    "sqrt_abs": lambda c: F.sqrt(F.abs(c)),
    "logp": lambda c: F.log(F.abs(c) + F.lit(1.0)),
    "sig": lambda c: F.lit(100.0) / (F.lit(1.0) + F.exp(-c)),
}


@dataclass(frozen=True)
class Term:
    text: str
    size: int
    column: Column


def candidate_terms(columns: list[str], product_columns: list[str] | None = None) -> list[Term]:
    """Every column, every unary operator of every column, and the pairwise
    products of ``product_columns`` (default: ``columns``)."""
    terms = []
    for c in columns:
        x = F.col(c).cast("double")
        terms.append(Term(c, 1, x))
        for name, op in UNARY.items():
            terms.append(Term(f"{name}({c})", 2, op(x)))
    pc = product_columns if product_columns is not None else columns
    for a, b in combinations(pc, 2):
        terms.append(Term(f"{a} * {b}", 3, F.col(a).cast("double") * F.col(b).cast("double")))
    return terms


def _fit(cov: np.ndarray, chosen: list[int], yi: int) -> tuple[np.ndarray, float]:
    """Least-squares slopes and R^2 of y on the chosen terms from a centred
    cross-product matrix."""
    syy = cov[yi, yi]
    if not chosen:
        return np.zeros(0), 0.0
    a = cov[np.ix_(chosen, chosen)]
    c = cov[chosen, yi]
    b, *_ = np.linalg.lstsq(a, c, rcond=1e-12)
    sse = syy - 2 * b @ c + b @ a @ b
    return b, float(1.0 - sse / syy) if syy > 0 else 0.0


def greedy_select(gram: np.ndarray, sizes: list[int], max_size: int = 28,
                  min_gain: float = 1e-4) -> tuple[list[int], np.ndarray, float]:
    """Forward selection on a Gram matrix of [1, terms, y].

    Returns (term indices, slopes, intercept). Stops when no affordable term
    raises R^2 by at least ``min_gain``.
    """
    n = gram[0, 0]
    if n <= 1:
        raise ValueError("too few rows to fit a formula")
    s = gram[0, 1:]
    cov = gram[1:, 1:] - np.outer(s, s) / n
    m = len(sizes)
    yi = m
    chosen: list[int] = []
    used = 1
    best_r2 = 0.0
    while True:
        pick, pick_r2 = None, best_r2 + min_gain
        for j in range(m):
            if j in chosen or used + 3 + sizes[j] > max_size or cov[j, j] <= 1e-12 * max(1.0, n):
                continue
            _, r2 = _fit(cov, chosen + [j], yi)
            if r2 > pick_r2:
                pick, pick_r2 = j, r2
        if pick is None:
            break
        chosen.append(pick)
        used += 3 + sizes[pick]
        best_r2 = pick_r2
    b, _ = _fit(cov, chosen, yi)
    means = s / n
    intercept = float(means[yi] - (b @ means[chosen] if chosen else 0.0))
    return chosen, b, intercept


def render(intercept: float, slopes: np.ndarray, terms: list[Term]) -> tuple[str, int, Column]:
    """Formula text, its node count and the identical Column expression.

    Constants are written with ``repr`` so the text evaluates to exactly the
    Column's values; a negative slope is written as a subtraction.
    """
    text = repr(float(intercept))
    col = F.lit(float(intercept))
    size = 1
    for b, t in zip(slopes, terms):
        b = float(b)
        if b < 0:
            text += f" - {repr(-b)} * {_wrap(t)}"
            col = col - F.lit(-b) * t.column
        else:
            text += f" + {repr(b)} * {_wrap(t)}"
            col = col + F.lit(b) * t.column
        size += 3 + t.size
    return text, size, col


def _wrap(t: Term) -> str:
    return f"({t.text})" if " " in t.text else t.text


def search(fit_rows: DataFrame, label: str, terms: list[Term], max_size: int = 28) -> tuple[str, int, Column]:
    """Fit a formula on ``fit_rows``: one Gram pass, then greedy selection."""
    data = fit_rows.select(*[t.column.alias(f"_t{i}") for i, t in enumerate(terms)],
                           F.col(label).cast("double").alias("_y"), F.lit(0).alias("_fold"))
    g = fold_grams(data, [f"_t{i}" for i in range(len(terms))], "_y", "_fold", 1)[0]
    chosen, slopes, intercept = greedy_select(g, [t.size for t in terms], max_size)
    return render(intercept, slopes, [terms[j] for j in chosen])


def r2(df: DataFrame, label: str, pred: Column) -> float | None:
    """Coefficient of determination of ``pred`` over rows with a label."""
    y = F.col(label).cast("double")
    r = (df.select(y.alias("y"), pred.alias("p")).dropna()
         .agg(F.sum((F.col("y") - F.col("p")) ** 2).alias("sse"),
              (F.count("y") * F.var_pop("y")).alias("sst")).first())
    if r is None or not r["sst"]:
        return None
    return float(1.0 - r["sse"] / r["sst"])
