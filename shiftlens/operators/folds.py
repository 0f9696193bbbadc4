"""Reproducible fold assignment from a hash of the key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens import roles


def key_hash(salt: str | int, key: Column) -> Column:
    """First 8 hex digits of md5('<salt>:<key>') read as an integer."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def fold_of(key: Column, k: int = 5, seed: int | str = 42) -> Column:
    """Fold 0..k-1 of a key; depends only on key, seed and k."""
    return (key_hash(seed, key) % F.lit(k)).cast("int")


def assign_folds(df: DataFrame, k: int = 5, seed: int | str = 42, key: str = roles.KEY,
                 name: str = "fold") -> DataFrame:
    """Add a fold column to train rows (NULL on other splits if a split column exists)."""
    f = fold_of(F.col(key), k, seed)
    if roles.SPLIT in df.columns:
        f = F.when(F.col(roles.SPLIT) == "train", f)
    return df.withColumn(name, f)
