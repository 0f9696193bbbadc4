"""Run user-supplied models over text columns, batched inside tasks.

Models are loaded once per task from a factory the user passes in (a model
object cannot travel with the data); rows stream through in Arrow batches,
so no text passes through the driver. The library ships no model weights.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def unit_length(v: Column) -> Column:
    """Scale an array to Euclidean length 1 (all-zero arrays stay zero)."""
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return F.when(norm > 0, F.transform(v, lambda x: x.cast("double") / norm)).otherwise(
        F.transform(v, lambda x: x.cast("double")))


def embed_texts(df: DataFrame, text: str, keys: list[str], make_predict_fn: Callable, batch_size: int = 64,
                prefix: str = "") -> DataFrame:
    """(keys..., vector): the encoder's vector of ``prefix + text`` scaled to
    unit length. ``make_predict_fn()`` returns ``predict(texts) -> array of
    shape (n, d)``; a NULL text is encoded as ``prefix`` alone."""
    encode = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.DoubleType()), batch_size=batch_size)
    raw = encode(F.concat(F.lit(prefix), F.coalesce(F.col(text), F.lit(""))))
    return df.select(*keys, raw.alias("_v")).select(*keys, unit_length(F.col("_v")).alias("vector"))


def generate_replies(df: DataFrame, keys: list[str], make_generate_fn: Callable, batch_size: int = 8,
                     system: str = "system", user: str = "user") -> DataFrame:
    """(keys..., reply, generated_at): one reply per row's system and user
    message. ``make_generate_fn()`` returns ``generate(messages) -> replies``,
    where ``messages`` is a list of [{"role", "content"}, ...] conversations."""
    key_fields = [df.schema[k] for k in keys]
    schema = T.StructType(key_fields + [T.StructField("reply", T.StringType()),
                                        T.StructField("generated_at", T.TimestampType())])

    def run(batches):
        generate = make_generate_fn()
        for pdf in batches:
            for s in range(0, len(pdf), batch_size):
                part = pdf.iloc[s:s + batch_size]
                conv = [[{"role": "system", "content": a}, {"role": "user", "content": b}]
                        for a, b in zip(part[system], part[user])]
                replies = list(generate(conv))
                if len(replies) != len(conv):
                    raise ValueError(f"model returned {len(replies)} replies for {len(conv)} prompts")
                out = part[keys].copy()
                out["reply"] = replies
                out["generated_at"] = pd.Timestamp.now(tz="UTC").tz_localize(None)
                yield out

    return df.select(*keys, system, user).mapInPandas(run, schema)
