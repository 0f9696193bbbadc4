"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _key(r):
    return tuple((0, "") if v is None else (1, v) if not isinstance(v, float) else (1, round(v, 6)) for v in r)


def assert_same(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-6) -> None:
    """Same columns, row count and values (doubles within a tolerance)."""
    assert [c.lower() for c in got.columns] == [c.lower() for c in want.columns], (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    a = sorted(_rows(got), key=_key)
    b = sorted(_rows(want), key=_key)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    assert u is None and v is None, (x, y)
                else:
                    assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_), (x, y)
            else:
                if hasattr(u, "isoformat") and hasattr(v, "isoformat"):
                    assert pd.Timestamp(u) == pd.Timestamp(v), (x, y)
                else:
                    assert u == v, (x, y)
