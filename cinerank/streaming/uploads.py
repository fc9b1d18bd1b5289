"""Streaming ingestion of uploaded rating files.

Files land in a folder as they arrive; all lines of one file arrive in one file of the
stream, so each micro-batch can match lines against their own file's header. Every
micro-batch is handled by ``foreachBatch`` with the batch parser of
:mod:`cinerank.sources.uploads` and writes its outputs to folders named after the batch
id. The streaming checkpoint records which files each batch covered, so after a stop the
query resumes with the next files, and a batch that is re-run after a failure finds its
folders complete, or replaces only its own partial output. Readers take completed batch
folders only, so every line is landed or quarantined exactly once in effect.

The upsert into the ratings table is append-only: each batch adds its valid rows, and
the table is read as the current rating per key over the base table and all added rows.
The current-rating rule is a maximum, so the result does not depend on batch boundaries
or on files that arrive late with old ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.quality import merge_ratings
from ..operators.split import current_ratings
from ..sources import uploads as up
from ..sources.tables import UPLOADS_SCHEMA
from .batches import batch_folder, read_completed, write_once

LANDING = "landing"
QUARANTINE = "quarantine"
COUNTS = "file_counts"
CHANGES = "rating_changes"


def read_upload_files(spark: SparkSession, folder: str, files_per_trigger: int | None = None
                      ) -> DataFrame:
    reader = spark.readStream.schema(UPLOADS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def ingest_uploads(stream: DataFrame, output_dir: str, checkpoint_dir: str,
                   available_now: bool = True) -> StreamingQuery:
    """Land valid lines, quarantine invalid ones and count lines per file, per batch."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        classified = up.classify_lines(batch).persist()
        write_once(up.parsed_uploads(classified), batch_folder(output_dir, LANDING, batch_id))
        write_once(up.quarantined_uploads(classified),
                   batch_folder(output_dir, QUARANTINE, batch_id))
        write_once(up.file_counts(classified), batch_folder(output_dir, COUNTS, batch_id))
        classified.unpersist()

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def upsert_uploads(stream: DataFrame, output_dir: str, checkpoint_dir: str,
                   available_now: bool = True) -> StreamingQuery:
    """Add each batch's valid rows, reduced to one current row per key, to the change log."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = up.upload_ratings(up.parsed_uploads(up.classify_lines(batch)))
        write_once(current_ratings(rows), batch_folder(output_dir, CHANGES, batch_id))

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _read_output(spark: SparkSession, output_dir: str, name: str, schema: str) -> DataFrame:
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return read_completed(spark, f"{output_dir.rstrip('/')}/{name}", schema).select(*cols)


LANDING_SCHEMA = ("line_id BIGINT, file_name STRING, line_no INT, user_id BIGINT, "
                  "movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP, arrived_at TIMESTAMP")
QUARANTINE_SCHEMA = "line_id BIGINT, file_name STRING, line_no INT, line STRING, reason STRING"
COUNTS_SCHEMA = ("file_name STRING, arrived_at TIMESTAMP, n_lines BIGINT, n_dropped BIGINT, "
                 "n_valid BIGINT, n_quarantined BIGINT")
CHANGES_SCHEMA = ("user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP, "
                  "loaded_at TIMESTAMP")


def landed_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    return _read_output(spark, output_dir, LANDING, LANDING_SCHEMA)


def quarantined_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    return _read_output(spark, output_dir, QUARANTINE, QUARANTINE_SCHEMA)


def counted_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per-file counts summed over batches (a file normally falls in one batch)."""
    counts = _read_output(spark, output_dir, COUNTS, COUNTS_SCHEMA)
    return counts.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"), F.sum("n_lines").alias("n_lines"),
        F.sum("n_dropped").alias("n_dropped"), F.sum("n_valid").alias("n_valid"),
        F.sum("n_quarantined").alias("n_quarantined"))


def merged_table(spark: SparkSession, base: DataFrame, output_dir: str) -> DataFrame:
    """The ratings table after all upserted batches."""
    return merge_ratings(base, _read_output(spark, output_dir, CHANGES, CHANGES_SCHEMA))
