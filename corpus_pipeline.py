"""From raw documents to packed training sequences.

Each stage takes what the one before kept: documents that fail the quality rules go,
one document of each group of near copies stays, personal data is masked, and the
rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftlens.llm import outliers, packing, personal_data, signature_tree
from shiftlens.llm.encoding import tokenizer_file
from shiftlens.session import stored


def ordinary_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that keep the quality rules of their language and source."""
    return outliers.keep_ordinary(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return signature_tree.keep_one_of_each(docs)


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their personal data replaced."""
    return personal_data.mask_personal_data(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 2048, with each piece's place."""
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    return packing.pack_pieces(stored(pieces, "token-pieces"))


STAGES = [
    ("quality rules", ordinary_documents),
    ("near copies", distinct_documents),
    ("personal data", masked_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
