"""Row-wise Column functions. All stay JVM-side (no Python UDFs)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or either side is NULL."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def nan_to_null(c: Column) -> Column:
    """Map NaN to NULL so it cannot masquerade as a value."""
    return F.when(~F.isnan(c), c)


def clip(c: Column, lo: float | None = 0.0, hi: float | None = 100.0) -> Column:
    """Bound a value to [lo, hi]; NULL (and NaN) stay NULL."""
    c = nan_to_null(c.cast("double"))
    out = c
    if lo is not None:
        out = F.when(c < F.lit(lo), F.lit(float(lo))).otherwise(out)
    if hi is not None:
        out = F.when(c > F.lit(hi), F.lit(float(hi))).otherwise(out)
    return F.when(c.isNotNull(), out)


def present(cols: list[str]) -> Column:
    """Array of the non-NULL values of ``cols`` as doubles."""
    return F.filter(F.array(*[F.col(c).cast("double") for c in cols]), lambda x: x.isNotNull())


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def row_mean(cols: list[str]) -> Column:
    """Mean of the non-NULL values; NULL when all are NULL."""
    a = present(cols)
    return F.when(F.size(a) > 0, _sum(a) / F.size(a))


def row_max(cols: list[str]) -> Column:
    """Largest non-NULL value."""
    return F.greatest(*[F.col(c).cast("double") for c in cols])


def row_min(cols: list[str]) -> Column:
    """Smallest non-NULL value."""
    return F.least(*[F.col(c).cast("double") for c in cols])


def row_std(cols: list[str]) -> Column:
    """Sample standard deviation of the non-NULL values; NULL below two values."""
    a = present(cols)
    n = F.size(a)
    mean = _sum(a) / n
    ss = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.when(n >= 2, F.sqrt(ss / (n - 1)))


def row_geomean(cols: list[str], floor: float = 1.0) -> Column:
    """exp(mean(ln(max(x, floor)))) over the non-NULL values."""
    a = F.transform(present(cols), lambda x: F.log(F.greatest(x, F.lit(float(floor)))))
    return F.when(F.size(a) > 0, F.exp(_sum(a) / F.size(a)))


def count_below(cols: list[str], threshold: float) -> Column:
    """How many of ``cols`` are strictly below ``threshold``; NULL counts as no.

    A column listed twice counts twice.
    """
    terms = [F.when(F.col(c) < F.lit(threshold), 1).otherwise(0) for c in cols]
    return reduce(lambda a, b: a + b, terms).cast("int")


def keyed_mean(key: Column, mapping: dict[str, list[str]]) -> Column:
    """Mean of the columns selected by the row's key; unmapped key -> NULL."""
    out = None
    for k, cols in mapping.items():
        out = (F.when(key == F.lit(k), row_mean(cols)) if out is None
               else out.when(key == F.lit(k), row_mean(cols)))
    return out
