"""Quality rules: simple limits on text statistics, and robust outliers per language and source.

The limits catch documents that are bad anywhere. What is unusual depends on where
a text comes from, so each language and source gets its own centre and covariance
of transformed statistics. The minimum covariance determinant estimates them from
the closest three quarters of the documents, so junk can't make itself look normal.
Everything is a DataFrame expression or aggregate.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.session import broadcast_if_small, stored

SPACE = r"[\x20\x09-\x0D]+"

#: One pass over the words' hashes: how many there are, and how many lie in a
#: five-word window that occurs twice or more. Windows are compared by hash; those
#: with an equal neighbour after sorting repeat, and each adds the words that the
#: window before it in the text doesn't cover.
WORD_COUNTS = r"""
transform(array(transform(filter(split(text, '[\\x20\\x09-\\x0D]+'), w -> w != ''), w -> xxhash64(w))), h ->
  transform(array(if(size(h) < 5, array(), transform(sequence(0, size(h) - 5), i -> xxhash64(h[i], h[i + 1], h[i + 2], h[i + 3], h[i + 4])))), g ->
    named_struct('n_words', size(h), 'n_repeat_words', if(size(array_distinct(g)) = size(g), 0,
      transform(array(sort_array(transform(g, (x, i) -> named_struct('x', x, 'i', i)))), s ->
        aggregate(
          sort_array(transform(filter(s, (a, j) -> (j > 0 AND s[greatest(j - 1, 0)].x = a.x) OR (j < size(s) - 1 AND s[least(j + 1, size(s) - 1)].x = a.x)), a -> a.i)),
          named_struct('last', -5, 'n', 0),
          (acc, i) -> named_struct('last', i, 'n', acc.n + least(5, i - acc.last)),
          acc -> acc.n))[0])))[0])[0]
"""

#: Statistics of a document, each brought to a scale on which ordinary texts look alike.
FEATURES = {
    "word_length": "ln((word_chars + 1) / (n_words + 1))",
    "symbol_share": "ln(1 + 10 * n_symbols / (word_chars + 1))",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}

#: Least standard deviation of each feature, so that sources whose texts all agree don't reject small differences.
LEAST_SPREAD = 0.08
#: Share of a group's documents that the estimate rests on, and steps that refine it.
CORE_SHARE = 0.75
STEPS = 3
#: Groups of fewer documents are judged together with the language's other small ones.
LEAST_GROUP = 50
#: Chance at which a document of normally distributed features would be rejected.
REJECTED = 1e-12


def _chi2_below(x: float, dims: int) -> float:
    """Distribution function of chi-squared with an even number of dimensions."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dims // 2))


def _chi2_limit(tail: float, dims: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        mid = (low + high) / 2
        over = math.exp(-mid / 2) * sum((mid / 2) ** k / math.factorial(k) for k in range(dims // 2))
        low, high = (mid, high) if over > tail else (low, mid)
    return low


def _row_key() -> Column:
    return F.xxhash64("doc_id", "lang", "source", "text")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of each whole text.

    A NULL text has no words. Returns ``row_key`` (a hash of the row), ``doc_id``, ``lang``,
    ``source``, the counts, and ``base_failed``: under 10 words, or over a fifth of them repeated.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(_row_key().alias("row_key"), "doc_id", "lang", "source", text.alias("text"))
    bare = F.translate("text", " \t\n\x0b\x0c\r", "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        "row_key", "doc_id", "lang", "source", F.expr(WORD_COUNTS).alias("words"), F.length(bare).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        F.transform(F.array(lines), lambda a: F.struct(F.size(a).alias("n"), F.size(F.array_distinct(a)).alias("distinct")))[0].alias("lines"))
    counts = counted.select(
        "row_key", "doc_id", "lang", "source", F.col("words.n_words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.col("lines.n") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
        F.col("words.n_repeat_words").cast("long").alias("n_repeat_words"), F.col("lines.n").cast("long").alias("n_lines"))
    return counts.withColumn("base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words"))


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance by forward substitution through the Cholesky factor ``f_i_j``."""
    scaled: list[Column] = []
    for i, name in enumerate(names):
        rest = reduce(lambda a, j: a - F.col(f"f_{i}_{j}") * scaled[j], range(i), F.col(name) - F.col(f"m_{i}"))
        scaled.append(rest / F.col(f"f_{i}_{i}"))
    return reduce(lambda a, b: a + b, [s * s for s in scaled])


def _factor(moments: DataFrame, dims: int, scale: float) -> DataFrame:
    """Centres ``m_i`` and Cholesky factor from each group's means ``m_i`` and ``s_i_j`` of products."""
    for i in range(dims):
        for j in range(i + 1):
            cov = (F.col(f"s_{i}_{j}") - F.col(f"m_{i}") * F.col(f"m_{j}")) * scale + (LEAST_SPREAD**2 if i == j else 0)
            rest = reduce(lambda a, k: a - F.col(f"f_{i}_{k}") * F.col(f"f_{j}_{k}"), range(j), cov)
            moments = moments.withColumn(f"f_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(LEAST_SPREAD**2))) if i == j else rest / F.col(f"f_{j}_{j}"))
    return moments.select("estimated_for", *[f"m_{i}" for i in range(dims)], *[f"f_{i}_{j}" for i in range(dims) for j in range(i + 1)])


def robust_distances(rows: DataFrame, names: list[str]) -> DataFrame:
    """Add ``distance``, squared, from the robust centre of each row's ``estimated_for`` group.

    ``rows`` is read several times, so pass a written table. The start is the
    distance from the medians; each step then takes means and covariances of the
    closest share of the group. Only a line of figures per group is ever joined back.
    """
    dims = len(names)
    inside = _chi2_limit(1 - CORE_SHARE, dims)
    scale = CORE_SHARE / _chi2_below(inside, dims + 2)
    middle = rows.groupBy("estimated_for").agg(*[F.percentile_approx(n, F.lit([0.25, 0.5, 0.75]), 1000).alias(f"q_{i}") for i, n in enumerate(names)])
    start = [F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(dims)]
    spread = [(F.greatest((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, F.lit(LEAST_SPREAD)) if i == j else F.lit(0.0)).alias(f"f_{i}_{j}") for i in range(dims) for j in range(i + 1)]
    model = stored(middle.select("estimated_for", *start, *spread), "outlier-start")
    for _ in range(STEPS):
        near = rows.join(broadcast_if_small(model), "estimated_for").withColumn("distance", _distance(names)).select("estimated_for", "distance", *names)
        limits = stored(near.groupBy("estimated_for").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit")), "outlier-limits")
        core = near.join(broadcast_if_small(limits), "estimated_for").where("distance <= limit")
        means = [F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)]
        products = [F.avg(F.col(names[i]) * F.col(names[j])).alias(f"s_{i}_{j}") for i in range(dims) for j in range(i + 1)]
        model = stored(_factor(core.groupBy("estimated_for").agg(*means, *products), dims, scale), "outlier-model")
    return rows.join(broadcast_if_small(model), "estimated_for").withColumn("distance", _distance(names))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every row of ``docs``.

    Adds ``distance`` and ``kept`` to ``text_statistics``. Documents that fail the limits
    aren't kept and take no part in the estimates. A NULL language or source is a
    group like any other. Where even a language's small sources together have under
    ``LEAST_GROUP`` documents, the limits alone decide and ``distance`` is NULL.
    """
    names = list(FEATURES)
    counts = stored(text_statistics(docs), "text-statistics")
    fit = counts.where("NOT base_failed")
    own = F.to_json(F.struct("lang", "source"), {"ignoreNullFields": "false"})
    sizes = fit.groupBy(own.alias("origin"), F.to_json(F.struct("lang")).alias("language")).count()
    small = F.col("count") < LEAST_GROUP
    groups = sizes.select("origin", F.when(small, F.col("language")).otherwise(F.col("origin")).alias("estimated_for"), "count")
    enough = groups.groupBy("estimated_for").agg(F.sum("count").alias("n")).where(F.col("n") >= LEAST_GROUP)
    groups = stored(groups.join(enough, "estimated_for").select("origin", "estimated_for"), "outlier-groups")
    rows = counts.withColumn("origin", own).join(broadcast_if_small(groups), "origin", "left").selectExpr("*", *[f"double({e}) AS {n}" for n, e in FEATURES.items()])
    judged = robust_distances(stored(rows.where("NOT base_failed AND estimated_for IS NOT NULL"), "outlier-features"), names)
    rest = rows.where("base_failed OR estimated_for IS NULL").withColumn("distance", F.lit(None).cast("double"))
    far = F.coalesce(F.col("distance") > _chi2_limit(REJECTED, len(names)), F.lit(False))
    columns = [*counts.columns, *names, "distance"]
    return judged.select(columns).unionByName(rest.select(columns)).withColumn("kept", ~F.col("base_failed") & ~far)


def keep_ordinary(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with all their columns."""
    rejected = stored(judge_documents(docs).where("NOT kept").select(F.col("row_key").alias("_row_key")).distinct(), "rejected-documents")
    return docs.withColumn("_row_key", _row_key()).join(broadcast_if_small(rejected), "_row_key", "left_anti").select(docs.columns)
