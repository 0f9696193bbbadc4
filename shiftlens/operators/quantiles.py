"""Exact interpolated quantiles without gathering a column into one task.

Each pass joins the values to a small table of open searches (one per wanted
rank: key, value interval, offset), counts values per (search, bucket) with
map-side combining and keeps only the bucket that holds the wanted rank. Once a
bucket holds few values, or a single distinct value, it is resolved. Buckets
are monotone in the value, so a kept bucket is exactly the values between its
own min and max. The driver sees at most ``bucket_count`` counts per search
and pass, and at most ``max_collect`` values per search at the end.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def exact_quantiles(long_df: DataFrame, probs: list[float], key: str = "column_name",
                    value: str = "value", bucket_count: int = 2048, max_collect: int = 4096,
                    max_passes: int = 16) -> dict[tuple[str, float], float | None]:
    """Quantiles at ``probs`` per ``key`` over non-NULL, non-NaN ``value``s.

    The quantile at p is the value at zero-based position p * (n - 1) of the
    sorted values, linear between neighbours. Keys with no values give None.
    """
    spark = long_df.sparkSession
    raw = long_df.select(F.col(key).cast("string").alias("k"), F.col(value).cast("double").alias("v"))
    data = raw.filter(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = {r["k"]: r for r in data.groupBy("k").agg(
        F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()}
    searches: dict[tuple[str, int], dict] = {}
    for k, s in stats.items():
        for p in probs:
            r = p * (s["n"] - 1)
            for rank in {math.floor(r), math.ceil(r)}:
                searches.setdefault((k, rank), {"k": k, "rank": rank, "lo": s["lo"], "hi": s["hi"],
                                                "offset": 0, "value": None})
    for s in searches.values():
        if s["lo"] == s["hi"]:
            s["value"] = s["lo"]
    open_ = [s for s in searches.values() if s["value"] is None]
    gather = []
    passes = 0
    while open_ and passes < max_passes:
        passes += 1
        tab = spark.createDataFrame([(i, s["k"], float(s["lo"]), float(s["hi"])) for i, s in enumerate(open_)],
                                    "t int, k string, lo double, hi double")
        j = data.join(F.broadcast(tab), "k").filter((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
        b = F.floor((F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.lit(bucket_count)).cast("int")
        j = j.withColumn("b", F.least(F.greatest(b, F.lit(0)), F.lit(bucket_count - 1)))
        rows = j.groupBy("t", "b").agg(F.count("v").alias("c"), F.min("v").alias("mn"),
                                       F.max("v").alias("mx")).collect()
        per = {}
        for r in rows:
            per.setdefault(r["t"], []).append(r)
        nxt = []
        for i, s in enumerate(open_):
            seen = s["offset"]
            for r in sorted(per.get(i, []), key=lambda r: r["b"]):
                if seen + r["c"] > s["rank"]:
                    s["offset"], s["lo"], s["hi"] = seen, r["mn"], r["mx"]
                    if r["mn"] == r["mx"]:
                        s["value"] = r["mn"]
                    elif r["c"] <= max_collect:
                        gather.append(s)
                    else:
                        nxt.append(s)
                    break
                seen += r["c"]
        open_ = nxt
    if gather:
        tab = spark.createDataFrame([(i, s["k"], float(s["lo"]), float(s["hi"])) for i, s in enumerate(gather)],
                                    "t int, k string, lo double, hi double")
        j = data.join(F.broadcast(tab), "k").filter((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
        vals = {}
        for r in j.select("t", "v").collect():
            vals.setdefault(r["t"], []).append(r["v"])
        for i, s in enumerate(gather):
            s["value"] = sorted(vals[i])[s["rank"] - s["offset"]]
    out = {}
    for k, st in stats.items():
        for p in probs:
            r = p * (st["n"] - 1)
            a = searches[(k, math.floor(r))]["value"]
            b = searches[(k, math.ceil(r))]["value"]
            out[(k, p)] = a + (b - a) * (r - math.floor(r))
    all_keys = {r[0] for r in raw.select("k").distinct().collect()}
    for k in all_keys - set(stats):
        for p in probs:
            out[(k, p)] = None
    return out


def quantile_table(spark: SparkSession, long_df: DataFrame, probs: list[float],
                   key: str = "column_name", value: str = "value") -> DataFrame:
    """The quantiles as a DataFrame (key, p, q)."""
    q = exact_quantiles(long_df, probs, key, value)
    rows = [(k, float(p), None if v is None else float(v)) for (k, p), v in q.items()]
    return spark.createDataFrame(rows, f"{key} string, p double, q double")


def unpivot(df: DataFrame, cols: list[str], ids: list[str] | None = None,
            name: str = "column_name", value: str = "value") -> DataFrame:
    """Long form (ids..., column_name, value) of numeric columns, as doubles."""
    ids = ids or []
    casted = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    return casted.unpivot(ids, cols, name, value) if ids else casted.unpivot([], cols, name, value)
