"""Each operator over its whole table in a folder of tables.

Every function takes (spark, tables_dir) and returns a DataFrame. Tokenizer files are read
from the folder that the environment variable TOKENIZER_DIR names on the driver.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import (decontamination, jaccard_join, piece_codec, sharding, substring_dedup, token_counts, token_files, toxicity,
                          url_filter, vector_dedup, warc, whitening)
from cinerank.session import fresh_output_dir, ship_package

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
SHARDS = [f"shard-{k:03d}" for k in range(64)]
#: Host, start of the path and verdict.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]
TOXIC_SCORE = 0.3


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back and describe each document's ids."""
    path = fresh_output_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_file(BYTE_BPE).read_text("utf-8"))
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), rules)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of documents whose five-word shingles overlap by 75 % or more."""
    return jaccard_join.similar_document_groups(_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id", "n_links")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it passes a context of 1,024."""
    return token_counts.token_counts(_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_BPE).read_text("utf-8"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document on one of 64 shards."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return sharding.assign_shards(docs, SHARDS).select("doc_id", "source", "slot", "shard")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return vector_dedup.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text decoded from them."""
    return piece_codec.encode_and_decode(_table(spark, tables_dir, "documents"), str(tokenizer_file(PIECE_BPE)))


def _held_out() -> Column:
    """A quarter of the documents, which no classifier learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labels outside a held-out quarter."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.train_classifier(docs, _table(spark, tables_dir, "labels"), ~_held_out(), thresholds=False)
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")).drop("item_ids")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when passages of earlier documents go."""
    return substring_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents"), digest=True).select(
        "doc_id", "n_words", "n_removed", F.col("kept").alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on its eight strongest uncorrelated directions, in standard deviations."""
    rows = _table(spark, tables_dir, "embeddings").select("vec_id", whitening.fixed_point(F.col("embedding"), 1024, 100_000).alias("vector"))
    return whitening.whiten_vectors(rows, "vec_id", "vector", 8).select(
        F.col("id").alias("vec_id"), "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained", "identity_error")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and describe each capture."""
    path = fresh_output_dir(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    return warc.read_captures(spark, path).select(F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
