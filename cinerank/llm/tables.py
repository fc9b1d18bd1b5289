"""Intermediate tables of jobs in the shared folder, and small driver-side values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.session import fresh_output_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    several later steps can use the table. Parquet is smaller than a row checkpoint.
    """
    path = fresh_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_volume(docs: DataFrame, text_col: str) -> int:
    """Bytes of text in the whole table, to size sketches and task groups."""
    return docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
