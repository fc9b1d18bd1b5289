"""Model-based job: ALS on the training ratings, factor scores for known pairs and mean
fallbacks for cold starts; plus the hold-out baseline of mean imputation alone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import DEFAULT_RATING
from ..operators.als import FactorModel, fit_als, score_pairs
from ..operators.evaluation import accuracy, error_histogram, prediction_errors
from ..operators.fallback import (attach_means, cold_start_prediction, merge_predictions,
                                  out_of_range)
from ..operators.ranking import best_unseen
from ..session import freeze
from ..sources.csv_files import write_predictions
from .holdout import HoldoutSplit, split_ratings
from .item_cf import JobResult, means_of, write_reports

KEYS = ["user_id", "movie_id"]


@dataclass
class ALSParams:
    rank: int = 10
    max_iter: int = 10
    reg_param: float = 0.06
    seed: int = 42
    default_rating: float = DEFAULT_RATING
    lower: float | None = None
    upper: float | None = None


def requests_with_means(train: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests with the training means of their user and movie, NULL when unknown."""
    _, um, im = means_of(train)
    return attach_means(requests.select(*KEYS), um, im)


def predict_with_factors(fm: FactorModel, train: DataFrame, requests: DataFrame,
                         params: ALSParams = ALSParams(), with_means: DataFrame | None = None) -> DataFrame:
    """user_id, movie_id, prediction, source for each distinct request.

    ``with_means`` may pass the requests with their means (:func:`requests_with_means`).

    Known user and movie: the factor score (source model), or the movie's mean when the
    range rule is on and the score, rounded to six decimals, leaves [lower, upper]
    (source outlier). Otherwise the cold-start means.
    """
    with_means = requests_with_means(train, requests) if with_means is None else with_means
    warm = with_means.where(F.col("user_mean").isNotNull() & F.col("item_mean").isNotNull())
    scored = warm.join(score_pairs(fm, warm), KEYS)
    p = F.col("prediction")
    bad = out_of_range(p, params.lower, params.upper, round_lower=True)
    model = scored.select(*KEYS, F.when(bad, F.col("item_mean")).otherwise(p).alias("prediction"),
                          F.when(bad, "outlier").otherwise("model").alias("source"))
    cold = with_means.where(F.col("user_mean").isNull() | F.col("item_mean").isNull())
    pred, src = cold_start_prediction(params.default_rating)
    return merge_predictions(model, cold.select(*KEYS, pred.alias("prediction"),
                                                src.alias("source")))


def holdout_rows(split: HoldoutSplit, params: ALSParams = ALSParams(),
                 fm: FactorModel | None = None, with_means: DataFrame | None = None) -> tuple[DataFrame, FactorModel]:
    fm = fm or fit_als(split.train, params.rank, params.max_iter, params.reg_param, params.seed)
    preds = predict_with_factors(fm, split.train, split.truth, params, with_means)
    rows = prediction_errors(split.truth, preds).select(
        *KEYS, "rating", "prediction", "source", "abs_error")
    return rows, fm


def run_holdout_job(ratings: DataFrame, pairs: DataFrame, output_dir: str | None = None,
                    params: ALSParams = ALSParams(), single_file: bool = False,
                    already_current: bool = False) -> tuple[JobResult, FactorModel]:
    """The whole model-based job; the scored rows are checkpointed once and feed the
    prediction file and both reports."""
    split = split_ratings(ratings, pairs, already_current=already_current, materialize=True)
    rows, fm = holdout_rows(split, params)
    rows = freeze(rows)
    path = None
    if output_dir is not None:
        path = f"{output_dir.rstrip('/')}/predictions"
        write_predictions(rows, path, single_file=single_file)
    return JobResult(rows=rows, metrics=accuracy(rows), histogram=error_histogram(rows),
                     predictions_path=path), fm


def mean_imputation_rows(split: HoldoutSplit, default_rating: float = DEFAULT_RATING
                         ) -> DataFrame:
    """Every held-out rating predicted by the movie's mean, else the user's, else a default."""
    _, um, im = means_of(split.train)
    with_means = attach_means(split.truth, um, im)
    um_c, im_c = F.col("user_mean"), F.col("item_mean")
    pred = F.coalesce(im_c, um_c, F.lit(float(default_rating)))
    src = (F.when(im_c.isNotNull(), "item_mean").when(um_c.isNotNull(), "user_mean")
           .otherwise("default"))
    return with_means.select(*KEYS, "rating", pred.alias("prediction"), src.alias("source"),
                             F.abs(F.col("rating") - pred).alias("abs_error"))


def run_mean_imputation_job(split: HoldoutSplit, output_dir: str,
                            default_rating: float = DEFAULT_RATING) -> JobResult:
    """The baseline as a job: scored rows, with MSE, RMSE and the histogram written to ``output_dir``."""
    rows = freeze(mean_imputation_rows(split, default_rating))
    result = JobResult(rows=rows, metrics=accuracy(rows), histogram=error_histogram(rows),
                       predictions_path=None)
    write_reports(result, output_dir)
    return result


def recommend_unrated(fm: FactorModel, current: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` movies with factors that the user has not rated, by factor score.

    Rated movies are left out during the search, so a long history doesn't lengthen a list.
    """
    lists = best_unseen(freeze(fm.user_factors()), fm.movie_factors(), current.select(*KEYS), k)
    return lists.select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "score")
