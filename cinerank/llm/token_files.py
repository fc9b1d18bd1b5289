"""Token-id files: each document compressed on its own with a shared Zstandard dictionary.

A file set is a folder with two Parquet tables, written by Spark so that it lies in any
store Spark reaches and survives retried tasks:

* ``blocks``: documents in id order. A row holds consecutive documents of one shard: their
  ids, token counts and token starts, the compressed frames end to end, the byte offset of
  each frame and the hash of the dictionary they need.
* ``dictionary``: one row, the hash and the bytes of the dictionary.

Frames hold ids as little-endian unsigned 32-bit integers. A single document is read by its
block's id range and its frame's offset, without touching other frames.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.byte_bpe import SLICE_BYTES, encode_texts
from cinerank.llm.tables import text_volume
from cinerank.llm.words import text_slices

DICTIONARY_BYTES = 1 << 16
#: Documents the dictionary is trained on, and the length from which they are left out.
SAMPLE_DOCUMENTS = 2000
SAMPLE_CHARS = 8000
SHARD_BYTES = 64 << 20
BLOCK_DOCUMENTS = 1024
_BLOCKS = ("shard int, block int, low_id long, high_id long, dictionary string, doc_ids array<long>, "
           "counts array<long>, starts array<long>, offsets array<long>, frames binary")


def _serialised(definition: str, part: pa.RecordBatch, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids with the end id after each text, and where each text's ids begin and end."""
    ids, counts = encode_texts(definition, part.column("text"))
    return np.insert(ids, np.cumsum(counts), end_id).astype("<u4"), np.r_[0, np.cumsum(counts + 1)]


def train_dictionary(docs: DataFrame, definition: str, end_id: int = 0) -> bytes:
    """A dictionary from serialised id arrays of at most SAMPLE_DOCUMENTS short documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            ids, ends = _serialised(definition, part, end_id)
            yield pa.record_batch([pa.array([ids[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())], names=["ids"])

    some = (docs.filter(F.length("text") < SAMPLE_CHARS).select("text", F.xxhash64("text").alias("at"))
            .orderBy("at").limit(SAMPLE_DOCUMENTS).select("text"))
    samples = [r.ids for r in some.mapInArrow(run, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: their bytes serve as they are
        return b"".join(samples)[-DICTIONARY_BYTES:]


@lru_cache(maxsize=4)
def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if len(content) >= 8 else None


def write_token_files(docs: DataFrame, path: str, definition: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 0) -> None:
    """Encode every whole text, end it with ``end_id`` and write the file set to ``path``.

    Null and empty texts are the end id alone. Documents stand in ascending id order, null
    ids first; rows that share an id are all kept, in no set order. Other columns are
    ignored. An empty table gives a file set without documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    content = train_dictionary(docs, definition, end_id)
    name = hashlib.sha256(content).hexdigest()
    shared = spark.sparkContext.broadcast((definition, content))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, content = shared.value
        press = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(content), write_content_size=True)
        shard, block, total = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                ids, ends = _serialised(definition, part, end_id)
                doc_ids = part.column("doc_id")
                for a in range(0, part.num_rows, BLOCK_DOCUMENTS):
                    own = ends[a:a + BLOCK_DOCUMENTS + 1]
                    frames = [press.compress(ids[x:y].tobytes()) for x, y in zip(own, own[1:])]
                    some = doc_ids.slice(a, len(frames))
                    known = some.drop_null()
                    yield pa.RecordBatch.from_pylist([{
                        "shard": shard, "block": block, "low_id": known[0].as_py() if len(known) else None,
                        "high_id": known[-1].as_py() if len(known) else None, "dictionary": name,
                        "doc_ids": some.to_pylist(), "counts": np.diff(own).tolist(), "starts": (total + own[:-1]).tolist(),
                        "offsets": np.cumsum([0, *map(len, frames)]).tolist(), "frames": b"".join(frames)}],
                        schema=_schema)
                    block += 1
                total += len(ids)

    lists = pa.list_(pa.int64())
    _schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("low_id", pa.int64()), ("high_id", pa.int64()),
                         ("dictionary", pa.string()), ("doc_ids", lists), ("counts", lists), ("starts", lists),
                         ("offsets", lists), ("frames", pa.binary())])
    shards = text_volume(docs, "text") // SHARD_BYTES + spark.sparkContext.defaultParallelism
    # The text breaks ties, so that rows without id or with one id still spread over shards.
    (docs.repartitionByRange(shards, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
     .mapInArrow(run, _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks"))
    (spark.range(1).select(F.lit(name).alias("dictionary"), F.lit(content).alias("content"))
     .write.parquet(f"{path}/dictionary"))


def _unpack(content: bytes, doc_id: int | None):
    """Rows of blocks with ``first`` (tokens before the shard) to a row for each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor(dict_data=_dictionary(content))
        for batch in batches:
            for row in range(batch.num_rows):
                one = {n: batch.column(n)[row] for n in batch.schema.names}
                ids, starts, offsets = one["doc_ids"].values, one["starts"].values.to_numpy(), one["offsets"].values.to_numpy()
                frames = memoryview(one["frames"].as_buffer())
                wanted = range(len(ids)) if doc_id is None else np.flatnonzero(ids.fill_null(doc_id - 1).to_numpy() == doc_id)
                yield pa.record_batch([
                    ids.take(pa.array(wanted, pa.int64())), pa.array(starts[wanted] + one["first"].as_py(), pa.int64()),
                    one["counts"].values.take(pa.array(wanted, pa.int64())),
                    pa.array([expand.decompress(frames[offsets[i]:offsets[i + 1]]) for i in wanted], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])
    return run


def read_token_files(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """doc_id, start, n_tokens and ids (little-endian unsigned 32-bit) of every document.

    ``start`` counts the ids of all documents before. With ``doc_id``, only the blocks whose
    id range holds it are read, and only its own frames are expanded.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    stored = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(stored.content).hexdigest() != stored.dictionary:
        raise ValueError(f"the dictionary in {path} doesn't match its hash")
    # One row for each shard, so a single window and a broadcast stay small.
    shards = blocks.groupBy("shard").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0).cast("long")).alias("first"))
    if doc_id is not None:
        blocks = blocks.filter((F.col("low_id") <= doc_id) & (F.col("high_id") >= doc_id))
    return (blocks.join(F.broadcast(first), "shard").select("first", "doc_ids", "counts", "starts", "offsets", "frames")
            .mapInArrow(_unpack(bytes(stored.content), doc_id), "doc_id long, start long, n_tokens long, ids binary"))
