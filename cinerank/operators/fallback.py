"""Fallback rules: outlier replacement and mean imputation for cold starts.

* Outliers: a model prediction outside the allowed range becomes the movie's training
  mean. The coded rule of the item-based method tests only ``< 0``; the documented rule
  also tests ``> 5`` (compared after rounding to six decimals, so 5.000000000000001 stays).
* An undefined neighbourhood prediction (all kept weights zero) also takes the movie mean.
* Cold starts: unknown user -> movie mean, unknown movie -> user mean, both -> a default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import DEFAULT_RATING, round6

KEYS = ["user_id", "movie_id"]


def out_of_range(pred: F.Column, lower: float | None = 0.0, upper: float | None = None,
                 round_lower: bool = False) -> F.Column:
    """True when ``pred`` breaks the range rule; the upper test uses six decimals."""
    cond = F.lit(False)
    if lower is not None:
        low = round6(pred) if round_lower else pred
        cond = cond | (low < F.lit(float(lower)))
    if upper is not None:
        cond = cond | (round6(pred) > F.lit(float(upper)))
    return cond


def attach_means(requests: DataFrame, user_means: DataFrame, item_means: DataFrame) -> DataFrame:
    """Requests with ``user_mean`` and ``item_mean`` from training (NULL when unknown)."""
    um = user_means.select("user_id", F.col("mean_rating").alias("user_mean"))
    im = item_means.select("movie_id", F.col("mean_rating").alias("item_mean"))
    return requests.join(um, "user_id", "left").join(im, "movie_id", "left")


def cold_start_prediction(default_rating: float = DEFAULT_RATING) -> tuple[F.Column, F.Column]:
    """(prediction, source) for a row with ``user_mean`` and ``item_mean`` columns, of
    which at least one is NULL."""
    um, im = F.col("user_mean"), F.col("item_mean")
    pred = (F.when(um.isNull() & im.isNotNull(), im)
            .when(um.isNotNull() & im.isNull(), um)
            .otherwise(F.lit(float(default_rating))))
    src = (F.when(um.isNull() & im.isNotNull(), "cold_user")
           .when(um.isNotNull() & im.isNull(), "cold_item")
           .otherwise("cold_both"))
    return pred, src


def impute_cold_start(requests: DataFrame, user_means: DataFrame, item_means: DataFrame,
                      default_rating: float = DEFAULT_RATING) -> DataFrame:
    """Mean predictions for requests whose user or movie (or both) lacks training rows."""
    with_means = attach_means(requests.select(*KEYS), user_means, item_means)
    cold = with_means.where(F.col("user_mean").isNull() | F.col("item_mean").isNull())
    pred, src = cold_start_prediction(default_rating)
    return cold.select(*KEYS, pred.alias("prediction"), src.alias("source"))


def replace_outliers(raw: DataFrame, item_means: DataFrame, lower: float | None = 0.0,
                     upper: float | None = None) -> DataFrame:
    """Raw neighbourhood predictions with the outlier and no-signal rules applied."""
    im = item_means.select("movie_id", F.col("mean_rating").alias("item_mean"))
    joined = raw.select(*KEYS, "raw_prediction").join(im, "movie_id")
    p = F.col("raw_prediction")
    bad = out_of_range(p, lower, upper)
    return joined.select(
        *KEYS, "raw_prediction", "item_mean",
        F.when(p.isNull() | bad, F.col("item_mean")).otherwise(p).alias("prediction"),
        F.when(p.isNull(), "no_signal").when(bad, "outlier").otherwise("model").alias("source"))


def merge_predictions(model: DataFrame, imputed: DataFrame) -> DataFrame:
    """Bag union of model and imputed predictions, by column name."""
    cols = ["user_id", "movie_id", "prediction", "source"]
    return model.select(*cols).unionByName(imputed.select(*cols))


def unscored_pairs(truth: DataFrame, scored: DataFrame) -> DataFrame:
    """Held-out ratings the model did not score."""
    return truth.join(scored.select(*KEYS), KEYS, "left_anti")
