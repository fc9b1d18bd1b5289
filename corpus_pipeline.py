"""Prepare a corpus for training: filter, deduplicate, decontaminate and encode documents.

Each stage takes (spark, docs, tables_dir) and works on all documents that the one before
kept. All but the last return the columns of ``docs``. Stages define results for nulls, empty
texts, repeated rows and empty tables through the operators they call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.decontamination import drop_contaminated
from cinerank.llm.jaccard_join import keep_one_of_each_group
from cinerank.llm.piece_codec import encode_and_decode
from cinerank.llm.queries import PIECE_BPE, tokenizer_file
from cinerank.llm.substring_dedup import drop_repeated_passages
from cinerank.llm.tables import written
from cinerank.llm.toxicity import drop_toxic, train_classifier
from cinerank.session import ship_package


#: Text that Spark hands to Python at a time. The JVM and Python each hold a whole batch.
BATCH_BYTES = 4 << 20


def prepare(spark: SparkSession) -> None:
    """Make the package importable on executors, and bound the memory that a batch of long texts takes there."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the ``labels`` table finds toxic."""
    prepare(spark)
    return drop_toxic(docs, train_classifier(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def drop_similar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    prepare(spark)
    return keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; ``n_chars`` follows the text."""
    prepare(spark)
    return drop_repeated_passages(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the ``benchmark`` table."""
    prepare(spark)
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document, with the text decoded from them."""
    prepare(spark)
    return encode_and_decode(docs, str(tokenizer_file(PIECE_BPE)))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("similar documents", drop_similar_documents),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_documents),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
