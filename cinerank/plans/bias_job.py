"""Baseline of user and movie offsets over the hold-out split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import DEFAULT_RATING
from ..operators.evaluation import accuracy, error_histogram
from ..operators.offsets import learn_offsets
from ..session import freeze
from ..sources.csv_files import write_predictions
from .holdout import HoldoutSplit
from .item_cf import JobResult, write_reports

KEYS = ["user_id", "movie_id"]


def bias_rows(split: HoldoutSplit, penalty: float = 5.0) -> DataFrame:
    """Each held-out rating with the mean plus both offsets as its prediction; unknown users and movies have offset 0."""
    mean = split.train.agg(F.avg("rating")).first()[0]
    mean = DEFAULT_RATING if mean is None else mean
    users, movies = learn_offsets(split.train, mean, penalty)
    both = (split.truth.join(users.withColumnRenamed("offset", "generous"), "user_id", "left")
            .join(movies.withColumnRenamed("offset", "liked"), "movie_id", "left"))
    prediction = F.lit(mean) + F.coalesce("generous", F.lit(0.0)) + F.coalesce("liked", F.lit(0.0))
    return both.select(*KEYS, "rating", prediction.alias("prediction"), F.abs(F.col("rating") - prediction).alias("abs_error"))


def run_bias_job(split: HoldoutSplit, output_dir: str) -> DataFrame:
    """Predict the held-out ratings; write ``predictions``, ``metrics`` and ``histogram`` to ``output_dir``."""
    rows = freeze(bias_rows(split))
    path = f"{output_dir}/predictions"
    write_predictions(rows, path)
    write_reports(JobResult(rows=rows, metrics=accuracy(rows), histogram=error_histogram(rows), predictions_path=path), output_dir)
    return rows
