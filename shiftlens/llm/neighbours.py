"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation, three rounds of random signs and a Hadamard transform, spreads a
unit vector over all axes; its bucket is the nearest signed axis. Similar vectors
often share one. Each of several tables rotates anew, a query looks into the buckets
of its several nearest axes, and what it finds is ranked by the exact cosine. The few
queries whose buckets hold too little are compared with every vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.session import stored

TABLES = 6
PROBES = 24
#: Vectors of a bucket that one task compares; larger buckets are dealt into parts.
PART = 4096
#: Queries compared with every vector in one pass.
SHORT = 1024
#: Decimals of a cosine that count in its order: scaled copies of one vector differ beyond them.
DECIMALS = 12


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Unit vectors after the pseudo-rotation of ``table``, padded to a power of two of axes."""
    size = 1 << max(1, vectors.shape[1] - 1).bit_length()
    x = np.zeros((len(vectors), size))
    x[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size))
    for row in signs:
        x *= row
        step = 1
        while step < size:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), size)
            step *= 2
        x /= np.sqrt(size)
    return x


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each vector, nearest first."""
    x = rotated(vectors, table)
    return np.argsort(-np.concatenate([x, -x], 1), axis=1, kind="stable")[:, :probes]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<f8").reshape(len(column), -1)


def distinct_vectors(rows: DataFrame, id_col: str, vector_col: str, ids: int) -> DataFrame:
    """``vector`` (bytes of doubles), ``dims`` and the ``ids`` smallest ids of the rows that hold it.

    More ids of one vector can't be among as many nearest. NULL and zero vectors and
    those with NULL or non-finite components take no part, nor do NULL ids. Each batch
    keeps its smallest ids, so a vector that very many rows share isn't gathered.
    """

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[bytes, list[int]] = {}
            for number, vector in sorted(zip(batch["id"], batch["vector"]), key=lambda pair: pair[0]):
                x = np.array(vector, "f8") + 0.0  # one zero, not two
                if len(x) and np.isfinite(x).all() and x.any():
                    held = found.setdefault(x.astype("<f8").tobytes(), [])
                    if len(held) < ids:
                        held.append(number)
            yield pd.DataFrame({"vector": list(found), "ids": list(found.values())})

    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where("id IS NOT NULL AND vector IS NOT NULL")
    parts = rows.mapInPandas(merged, "vector binary, ids array<long>")
    smallest = F.slice(F.array_distinct(F.sort_array(F.flatten(F.collect_list("ids")))), 1, ids)
    return parts.groupBy("vector").agg(smallest.alias("ids")).withColumn("dims", (F.length("vector") / 8).cast("int"))


def nearest(rows: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest cosine found for each query, other than its own id.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.
    Vectors are compared with those of equal length. Rows that repeat an id and vector
    count once. Queries without a usable vector, or any other row, have no result.
    """
    index = stored(distinct_vectors(rows, id_col, vector_col, k + 1), "index-vectors")
    asked = stored(distinct_vectors(queries, id_col, vector_col, 1).select("vector", "dims"), "query-vectors")

    def hashed(probes: int):
        def buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for dims, same in batch.groupby("dims"):
                    x = _matrix(same["vector"])
                    x = x / np.linalg.norm(x, axis=1)[:, None]
                    for table in range(TABLES):
                        axes = nearest_axes(x, table, probes)
                        width = axes.shape[1]
                        yield pd.DataFrame({"table": table, "dims": dims, "axis": axes.ravel(), "vector": np.repeat(same["vector"].to_numpy(), width), "least": np.repeat(same["least"].to_numpy(), width)})

        return buckets

    ddl = "table int, dims int, axis int, vector binary, least long"
    key = ["table", "dims", "axis"]
    named_index = index.select("vector", "dims", F.col("ids")[0].alias("least"))
    held = stored(named_index.mapInPandas(hashed(1), ddl), "index-buckets")
    parts = held.groupBy(*key).agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))  # a row for each axis and table
    held = held.join(F.broadcast(parts), key).withColumn("part", F.pmod(F.xxhash64("vector"), "parts").cast("int")).drop("parts")
    dealt = parts.select(*key, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    probes = asked.withColumn("least", F.lit(0).cast("long")).mapInPandas(hashed(PROBES), ddl).join(F.broadcast(dealt), key)

    def compare(found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if found.empty or wanted.empty:
            return pd.DataFrame({"query": [], "vector": [], "score": []})
        found = found.sort_values("least")
        x, y = _matrix(wanted["vector"]), _matrix(found["vector"])
        scores = (x @ y.T) / np.linalg.norm(x, axis=1)[:, None] / np.linalg.norm(y, axis=1)
        best = np.argsort(-scores.round(DECIMALS), axis=1, kind="stable")[:, : 2 * k + 2]
        row = np.repeat(np.arange(len(x)), best.shape[1])
        best = best.ravel()
        exact = (x[row] * y[best]).sum(1) / (np.sqrt((x[row] ** 2).sum(1)) * np.sqrt((y[best] ** 2).sum(1)))
        return pd.DataFrame({"query": wanted["vector"].to_numpy()[row], "vector": found["vector"].to_numpy()[best], "score": exact})

    where = [*key, "part"]
    compared = held.groupBy(*where).cogroup(probes.groupBy(*where)).applyInPandas(compare, "query binary, vector binary, score double").distinct()
    compared = stored(compared, "compared-vectors")

    found = compared.groupBy("query").count()
    short = stored(asked.join(found.where(F.col("count") > k).select(F.col("query").alias("vector")), "vector", "left_anti"), "short-queries")
    blocks = -(-short.count() // SHORT)
    for block in range(blocks):
        rest = short.where(F.pmod(F.xxhash64("vector"), F.lit(blocks)) == block).toPandas()

        def compare_all(batches: Iterator[pd.DataFrame], rest: pd.DataFrame = rest) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for dims, same in batch.groupby("dims"):
                    yield compare(same, rest[rest["dims"] == dims])

        compared = compared.unionByName(named_index.mapInPandas(compare_all, "query binary, vector binary, score double"))
    if blocks:
        compared = compared.dropDuplicates(["query", "vector"])
    candidates = compared.join(index.select("vector", "ids"), "vector").select("query", "score", F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("query").orderBy(F.desc(F.round("score", DECIMALS)), "vec_id")
    close = candidates.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))

    def to_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"query_id": batch["id"], "query": [(np.array(v, "f8") + 0.0).astype("<f8").tobytes() for v in batch["vector"]]})

    named = queries.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where("id IS NOT NULL AND vector IS NOT NULL").mapInPandas(to_bytes, "query_id long, query binary").distinct()
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    ranked = named.join(close, "query").select("query_id", F.posexplode(others).alias("rank", "hit"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")
