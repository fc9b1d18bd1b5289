"""Readers for the rating tables, each with its declared column types.

A table location is either a parquet file or folder, or a folder holding
``<name>.parquet`` for each table. Declared schemas mean no inference pass over the
data and a clear error when a file does not match.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RATINGS_SCHEMA = ("user_id BIGINT, movie_id BIGINT, rating DOUBLE, "
                  "rated_at TIMESTAMP, loaded_at TIMESTAMP")
PAIRS_SCHEMA = "user_id BIGINT, movie_id BIGINT"
MOVIES_SCHEMA = "movie_id BIGINT, title STRING, genres STRING"
UPLOADS_SCHEMA = ("line_id BIGINT, file_name STRING, line_no INT, line STRING, "
                  "arrived_at TIMESTAMP")

SCHEMAS = {
    "movie_ratings": RATINGS_SCHEMA,
    "holdout_pairs": PAIRS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "rating_uploads": UPLOADS_SCHEMA,
}


def table_path(location: str, name: str) -> str:
    """``location/name.parquet`` when ``location`` is a folder of tables, else ``location``."""
    if location.endswith(".parquet") or os.path.basename(location.rstrip("/")) == name:
        return location
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


def read_ratings(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "movie_ratings")


def read_pairs(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "holdout_pairs")


def read_movies(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "movies")


def read_uploads(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "rating_uploads")
