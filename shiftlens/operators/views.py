"""Feature views: named blocks of scalar feature columns, fitted on train."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens import roles
from shiftlens.operators import encode
from shiftlens.session import cut_lineage


def numeric_columns(df: DataFrame, exclude=(roles.TARGET,)) -> list[str]:
    return [f.name for f in df.schema.fields
            if f.dataType.typeName() in ("integer", "long", "double", "float", "short") and f.name not in exclude
            and f.name not in ("fold", "weight")]


def tabular_view(students: DataFrame, standardize: bool = True, flags: bool = True,
                 one_hot: bool = True) -> tuple[DataFrame, list[str]]:
    """Numeric columns with train medians imputed, missing flags for columns
    with a NULL in train, one-hot categories (hashed train levels), optionally
    z-scored with train mean and population std. Returns (rows, feature names)."""
    nums = numeric_columns(students)
    # The fits below take several passes over the labelled rows; store the
    # columns they read once instead of de-duplicating the students per pass.
    train = cut_lineage(students.sparkSession, students.filter(F.col(roles.SPLIT) == "train")
                        .select(*nums, *roles.CATEGORIES))
    feats: dict[str, F.Column] = {}
    if flags:
        for c in encode.null_columns(train, nums + roles.CATEGORIES):
            feats[f"miss_{c}"] = F.col(c).isNull().cast("double")
    med = encode.fit_medians(train, nums)
    for c in nums:
        feats[c] = F.coalesce(F.col(c).cast("double"), F.lit(med[c] if med[c] is not None else 0.0))
    if one_hot:
        for name, col in encode.category_slots(train, roles.CATEGORIES).items():
            feats[name] = col.cast("double")
    names = [f"f{i}" for i in range(len(feats))]
    out = students.select(roles.KEY, roles.SPLIT, roles.COHORT, roles.TARGET,
                          *[v.alias(n) for n, v in zip(names, feats.values())])
    if standardize:
        mom = encode.fit_moments(out.filter(F.col(roles.SPLIT) == "train"), names)
        out = out.select(roles.KEY, roles.SPLIT, roles.COHORT, roles.TARGET,
                         *[encode.zscore(n, *mom[n]).alias(n) for n in names])
    return out, names


def array_view(df: DataFrame, col: str, dim: int, prefix: str) -> tuple[DataFrame, list[str]]:
    """Spread an array column into scalar columns (NULL array -> zeros)."""
    names = [f"{prefix}{i}" for i in range(dim)]
    arr = F.col(col)
    return df.select(roles.KEY, *[F.coalesce(arr[i].cast("double"), F.lit(0.0)).alias(n)
                                  for i, n in enumerate(names)]), names
