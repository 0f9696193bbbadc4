"""Token ids and attention masks from a user-supplied tokenizer.

The tokenizer is a ``tokenizers`` JSON file on any storage Spark can read.
Its text (bounded by the vocabulary size, not by the data) is broadcast once
and loaded once per task; texts are encoded in Arrow batches with
``encode_batch``. Every text becomes one or more windows of exactly
``max_len`` ids: the first window is the usual truncated encoding and
later windows carry on where it stopped (overlapping by ``stride`` tokens), so
no part of a text is dropped. A NULL text is encoded as the empty string.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def token_windows(df: DataFrame, text: str, keys: list[str], tokenizer_file: str, max_len: int = 128,
                  stride: int = 0) -> DataFrame:
    """(keys..., window, n_windows, input_ids, attention_mask) per text window."""
    spark = df.sparkSession
    text_of_file = spark.read.text(tokenizer_file, wholetext=True).first()[0]
    spec = spark.sparkContext.broadcast(text_of_file)
    key_fields = [df.schema[k] for k in keys]
    schema = T.StructType(key_fields + [
        T.StructField("window", T.IntegerType()),
        T.StructField("n_windows", T.IntegerType()),
        T.StructField("input_ids", T.ArrayType(T.IntegerType())),
        T.StructField("attention_mask", T.ArrayType(T.IntegerType())),
    ])

    def encode(batches):
        from tokenizers import Tokenizer
        tok = Tokenizer.from_str(spec.value)
        tok.enable_truncation(max_length=max_len, stride=stride)
        pad = tok.padding or {}
        tok.enable_padding(length=max_len, pad_id=pad.get("pad_id", 0), pad_token=pad.get("pad_token", "[PAD]"))
        for pdf in batches:
            if pdf.empty:
                continue
            texts = [t if isinstance(t, str) else "" for t in pdf[text]]
            out = {k: [] for k in keys}
            out.update(window=[], n_windows=[], input_ids=[], attention_mask=[])
            for i, enc in enumerate(tok.encode_batch(texts)):
                windows = [enc, *enc.overflowing]
                for w, e in enumerate(windows):
                    for k in keys:
                        out[k].append(pdf[k].iloc[i])
                    out["window"].append(w)
                    out["n_windows"].append(len(windows))
                    out["input_ids"].append(list(e.ids))
                    out["attention_mask"].append(list(e.attention_mask))
            yield pd.DataFrame(out)

    return df.select(*keys, text).mapInPandas(encode, schema)
