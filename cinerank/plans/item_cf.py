"""Item-based collaborative filtering: predictions, the hold-out job and its reports.

Plan shape for the prediction of a set of requests:

1. per-movie and per-user statistics of the training ratings (two aggregates);
2. requests with both user and movie known become warm requests; the rest take means;
3. candidates: each warm request and the other movies of its user meet where the ratings of the two
   movies are summed, so they get their similarity there (see :mod:`cinerank.operators.pair_sums`);
4. weights, top-k per request with a window, weighted average, outlier rules.

Nothing is collected to the driver; the only lineage cut is the scored table of the
job, which feeds the prediction file and the reports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import DEFAULT_K, DEFAULT_RATING, DEFAULT_RHO, ZERO_NORM_WEIGHT
from ..operators.evaluation import accuracy, error_histogram, prediction_errors
from ..operators.fallback import attach_means, cold_start_prediction, out_of_range
from ..operators.neighbors import top_k_neighbors, weighted_prediction, with_weights
from ..operators.profiles import item_stats, user_stats
from ..operators.similarity import DEFAULT_BLOCK_ROWS, request_similarities
from ..session import freeze
from ..sources.csv_files import write_predictions
from .holdout import HoldoutSplit, split_ratings

KEYS = ["user_id", "movie_id"]


@dataclass
class ItemCFParams:
    k: int = DEFAULT_K
    rho: float = DEFAULT_RHO
    zero_norm_weight: float = ZERO_NORM_WEIGHT
    default_rating: float = DEFAULT_RATING
    lower: float | None = 0.0
    upper: float | None = None
    block_rows: int = DEFAULT_BLOCK_ROWS


def statistics(train: DataFrame, materialize: bool = False
               ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(item statistics, user statistics, user means, item means) of the training ratings.

    With ``materialize`` both statistics tables (one row per movie, one per user) are
    checkpointed, so the many branches of the prediction plan read them instead of
    re-aggregating the training ratings.
    """
    istats = item_stats(train)
    ustats = user_stats(train)
    if materialize:
        istats, ustats = freeze(istats), freeze(ustats)
    um = ustats.select("user_id", (F.col("total") / F.col("n")).alias("mean_rating"))
    im = istats.select("movie_id", (F.col("total") / F.col("n")).alias("mean_rating"))
    return istats, ustats, um, im


def means_of(train: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(item statistics, user means, item means) of the training ratings."""
    istats, _, um, im = statistics(train, materialize=True)
    return istats, um, im


def warm_candidates(train: DataFrame, requests: DataFrame,
                    params: ItemCFParams = ItemCFParams()) -> tuple[DataFrame, DataFrame]:
    """(requests with means, candidate rows with similarity) for the given requests."""
    istats, ustats, um, im = statistics(train, materialize=True)
    with_means = attach_means(requests.select(*KEYS), um, im)
    warm = with_means.where(F.col("user_mean").isNotNull() & F.col("item_mean").isNotNull())
    return with_means, request_similarities(warm, train, istats, params.block_rows, ustats)


def finish_predictions(with_means: DataFrame, raw: DataFrame, params: ItemCFParams,
                       ) -> DataFrame:
    """Combine warm raw predictions and cold-start means into one row per request."""
    warm = with_means.where(F.col("user_mean").isNotNull() & F.col("item_mean").isNotNull())
    scored = warm.join(raw.select(*KEYS, "raw_prediction"), KEYS, "left")
    p = F.col("raw_prediction")
    bad = out_of_range(p, params.lower, params.upper)
    model = scored.select(
        *KEYS, "raw_prediction",
        F.when(p.isNull() | bad, F.col("item_mean")).otherwise(p).alias("prediction"),
        F.when(p.isNull(), "no_signal").when(bad, "outlier").otherwise("model").alias("source"))
    cold = with_means.where(F.col("user_mean").isNull() | F.col("item_mean").isNull())
    pred, src = cold_start_prediction(params.default_rating)
    cold = cold.select(*KEYS, F.lit(None).cast("double").alias("raw_prediction"),
                       pred.alias("prediction"), src.alias("source"))
    return model.unionByName(cold)


def predict(train: DataFrame, requests: DataFrame, params: ItemCFParams = ItemCFParams()
            ) -> DataFrame:
    """Item-based prediction for each distinct request: user_id, movie_id,
    raw_prediction, prediction, source."""
    with_means, cands = warm_candidates(train, requests, params)
    top = top_k_neighbors(with_weights(cands, params.rho, params.zero_norm_weight), params.k)
    return finish_predictions(with_means, weighted_prediction(top), params)


def holdout_rows(split: HoldoutSplit, params: ItemCFParams = ItemCFParams()) -> DataFrame:
    """One row per held-out rating: rating, prediction, source, abs_error."""
    preds = predict(split.train, split.truth.select(*KEYS), params)
    return prediction_errors(split.truth, preds).select(
        *KEYS, "rating", "prediction", "source", "abs_error")


@dataclass
class JobResult:
    rows: DataFrame
    metrics: DataFrame
    histogram: DataFrame
    predictions_path: str | None


def run_holdout_job(ratings: DataFrame, pairs: DataFrame, output_dir: str | None = None,
                    params: ItemCFParams = ItemCFParams(), single_file: bool = False,
                    already_current: bool = False) -> JobResult:
    """The whole item-based job.

    The scored rows are checkpointed once; the prediction file, MSE/RMSE and the
    histogram are then read from the checkpoint instead of recomputing the plan.
    """
    split = split_ratings(ratings, pairs, already_current=already_current, materialize=True)
    rows = freeze(holdout_rows(split, params))
    path = None
    if output_dir is not None:
        path = f"{output_dir.rstrip('/')}/predictions"
        write_predictions(rows, path, single_file=single_file)
    return JobResult(rows=rows, metrics=accuracy(rows), histogram=error_histogram(rows),
                     predictions_path=path)


def read_and_run(spark: SparkSession, ratings_path: str, pairs_path: str, output_dir: str,
                 params: ItemCFParams = ItemCFParams(), single_file: bool = False) -> JobResult:
    """Read both tables with their declared types, then run :func:`run_holdout_job` and
    write the reports next to the predictions."""
    from ..sources.tables import read_pairs, read_ratings
    result = run_holdout_job(read_ratings(spark, ratings_path), read_pairs(spark, pairs_path),
                             output_dir, params, single_file)
    write_reports(result, output_dir)
    return result


def write_reports(result: JobResult, output_dir: str) -> None:
    base = output_dir.rstrip("/")
    result.metrics.coalesce(1).write.mode("errorifexists").json(f"{base}/metrics")
    result.histogram.coalesce(1).write.mode("errorifexists").json(f"{base}/histogram")
