"""Pairwise moments of many columns over rows where both are present.

Per partition, with M the 0/1 presence mask and X the values (0 where absent):
n = M'M, sx[a, b] = sum of x_a where b is present = (X'M)[a, b],
sxx[a, b] = ((X*X)'M)[a, b], sxy = X'X. The K x K blocks are summed with a
small grouped aggregate; work per row is O(K^2) and nothing is paired per row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SCHEMA = T.StructType([T.StructField("stat", T.StringType()), T.StructField("i", T.IntegerType()),
                        T.StructField("j", T.IntegerType()), T.StructField("v", T.DoubleType())])


def pairwise_moments(wide: DataFrame, cols: list[str]) -> dict[str, np.ndarray]:
    k = len(cols)
    data = wide.select(*[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(cols)])

    def part(batches):
        acc = {s: np.zeros((k, k)) for s in ("n", "sx", "sxx", "sxy")}
        seen = False
        for pdf in batches:
            if pdf.empty:
                continue
            seen = True
            x = pdf.to_numpy(dtype=float)
            m = (~np.isnan(x)).astype(float)
            x0 = np.where(m > 0, x, 0.0)
            acc["n"] += m.T @ m
            acc["sx"] += x0.T @ m
            acc["sxx"] += (x0 * x0).T @ m
            acc["sxy"] += x0.T @ x0
        if seen:
            ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
            yield pd.concat([pd.DataFrame({"stat": s, "i": ii.ravel().astype("int32"),
                                           "j": jj.ravel().astype("int32"), "v": a.ravel()})
                             for s, a in acc.items()], ignore_index=True)

    rows = data.mapInPandas(part, _SCHEMA).groupBy("stat", "i", "j").agg(F.sum("v").alias("v")).collect()
    out = {s: np.zeros((k, k)) for s in ("n", "sx", "sxx", "sxy")}
    for r in rows:
        out[r["stat"]][r["i"], r["j"]] = r["v"]
    return out
