"""Jobs over a folder of Parquet tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm import decontamination, licenses, neighbours, outliers, packing, personal_data, piece_spans, signature_tree, token_store, web_archive, whitening
from shiftlens.llm.encoding import tokenizer_file
from shiftlens.session import new_folder, stored


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to binary shards and report what they hold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    store = new_folder(spark, "token-store")
    token_store.write_tokens(docs, store, tokenizer_file("byte_bpe_50k.json"))
    read = stored(token_store.read_tokens(spark, store, keep_ids=False), "stored-tokens")
    return token_store.with_corpus_start(read).select("doc_id", "start", "n_tokens", "ids_crc32")


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), keep_ids=False)
    return packing.pack_pieces(stored(pieces, "token-pieces"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, index the archives, and read each capture back through the index."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archives, index = new_folder(spark, "warc"), new_folder(spark, "warc-index")
    web_archive.write_archives(pages, archives)
    records = stored(web_archive.read_archives(spark, archives), "warc-records")
    web_archive.write_index(records, index)
    found = web_archive.read_index(spark, index).select("file", "offset")
    return records.join(found, ["file", "offset"]).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with a SentencePiece model."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return piece_spans.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"), keep_pieces=False)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]
    return outliers.judge_documents(docs).select(columns)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their five-word shingles."""
    return signature_tree.similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by form and by the words before it."""
    found = personal_data.find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"bigint(size(filter(base, s -> s.kind = '{kind}')))").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in documents."""
    return licenses.scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"), licenses.notices(spark))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    found = decontamination.find_benchmark_passages(docs, benchmark)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """Every embedding's leading components at variance one, a row for each, with how much of the spread each explains."""
    rows, fit, error = whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"), components)
    explained = F.array(*[F.lit(float(share)) for share in fit.values / fit.trace]) if len(fit.values) else F.array().cast("array<double>")
    spread = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return spread.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
