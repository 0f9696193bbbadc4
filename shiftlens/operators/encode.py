"""Fitted encoders: vocabularies, ordinal codes, one-hot levels, medians,
missing flags and standardisation. Fitted state is small (levels, medians,
means) and lives on the driver as literals; data stays distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.operators.quantiles import exact_quantiles, unpivot
from shiftlens.operators.ranking import smaller_counts
from shiftlens.session import broadcast_if_small

MAX_LITERAL_LEVELS = 20_000


def level_table(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct non-NULL (column_name, level) pairs of the string columns."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], cols, "column_name", "level")
    return long.filter(F.col("level").isNotNull()).distinct()


def fit_levels(df: DataFrame, cols: list[str], max_levels: int = MAX_LITERAL_LEVELS) -> dict[str, list[str]] | None:
    """Sorted (code point order) distinct levels per column, or None when there
    are more than ``max_levels`` in total (callers then join a level table)."""
    rows = level_table(df, cols).limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        return None
    out = {c: [] for c in cols}
    for r in rows:
        out[r["column_name"]].append(r["level"])
    return {c: sorted(v) for c, v in out.items()}


def align(df: DataFrame, fit_on: DataFrame, cols: list[str]) -> DataFrame:
    """Values never seen in ``fit_on`` become NULL."""
    levels = fit_levels(fit_on, cols)
    if levels is not None:
        return df.withColumns({c: F.when(F.col(c).isin(levels[c]), F.col(c)) for c in cols})
    tab = level_table(fit_on, cols)
    out = df
    for c in cols:
        seen = broadcast_if_small(tab.filter(F.col("column_name") == c)
                                  .select(F.col("level").alias(c), F.lit(True).alias(f"_seen_{c}")))
        out = out.join(seen, c, "left").withColumn(c, F.when(F.col(f"_seen_{c}"), F.col(c))).drop(f"_seen_{c}")
    return out


def ordinal_codes(df: DataFrame, fit_on: DataFrame, cols: list[str], suffix: str = "_code") -> DataFrame:
    """Zero-based rank among the sorted distinct ``fit_on`` values; unseen or NULL -> -1."""
    levels = fit_levels(fit_on, cols)
    if levels is not None:
        def code(c: str) -> Column:
            if not levels[c]:
                return F.lit(-1)
            m = F.create_map(*[x for i, v in enumerate(levels[c]) for x in (F.lit(v), F.lit(i))])
            return F.coalesce(m[F.col(c)], F.lit(-1))
        return df.withColumns({f"{c}{suffix}": code(c).cast("int") for c in cols})
    out = df
    tab = level_table(fit_on, cols)
    for c in cols:
        ranks = smaller_counts(tab.filter(F.col("column_name") == c), None, ["level"])
        codes = ranks.select(F.col("level").alias(c), F.col("n_smaller").cast("int").alias(f"{c}{suffix}"))
        out = out.join(broadcast_if_small(codes), c, "left").withColumn(
            f"{c}{suffix}", F.coalesce(F.col(f"{c}{suffix}"), F.lit(-1)))
    return out


def one_hot_long(df: DataFrame, key: str, levels: DataFrame) -> DataFrame:
    """(key, column_name, level, flag) for every row and every level of its column in a level table."""
    values = df.unpivot([key], [c for c in df.columns if c != key], "column_name", "_value")
    both = values.join(broadcast_if_small(levels), "column_name")
    same = F.coalesce((F.col("_value") == F.col("level")).cast("int"), F.lit(0))
    return both.select(key, "column_name", "level", same.alias("flag"))


def category_slots(df: DataFrame, cols: list[str], slots: int = 1024) -> dict[str, Column]:
    """Wide 0/1 columns ``col=slot`` for the hashed levels that ``df`` holds (NULL -> all zeros).

    Few levels have a column each, but for a rare clash; with very many, several
    share one, so a column never gives more than ``slots``.
    """
    slot = {c: F.pmod(F.xxhash64(F.col(c).cast("string")), F.lit(slots)) for c in cols}
    seen = df.agg(*[F.sort_array(F.collect_set(F.when(F.col(c).isNotNull(), slot[c]))).alias(c) for c in cols]).first()
    return {f"{c}={s}": F.when(F.col(c).isNotNull() & (slot[c] == s), 1).otherwise(0) for c in cols for s in seen[c]}


def fit_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact interpolated median of each column over its non-NULL values."""
    q = exact_quantiles(unpivot(df, cols), [0.5])
    return {c: q.get((c, 0.5)) for c in cols}


def impute(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(m)) for c, m in medians.items()
                           if m is not None})


def null_columns(df: DataFrame, cols: list[str]) -> list[str]:
    """Columns with at least one NULL in ``df`` (one aggregate)."""
    r = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    return [c for c in cols if r[c] > 0]


def fit_moments(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population std of each column over non-NULL values."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    r = df.agg(*aggs).first()
    return {c: (r[f"m_{c}"], r[f"s_{c}"]) for c in cols}


def zscore(c: str, mean: float | None, std: float | None) -> Column:
    x = F.col(c).cast("double")
    if mean is None:
        return F.lit(None).cast("double")
    if not std:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(mean)) / F.lit(std)
