"""Per-user and per-movie statistics of the training ratings.

One aggregate per side carries everything later steps need (count, sum, sum of squares,
min and max), so means, norms and the zero-norm test never re-read the ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import freeze


def item_stats(train: DataFrame) -> DataFrame:
    """movie_id, n, total, total_sq, lo, hi over the movie's training ratings."""
    r = F.col("rating")
    return train.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(r).alias("total"), F.sum(r * r).alias("total_sq"),
        F.min(r).alias("lo"), F.max(r).alias("hi"))


def user_stats(train: DataFrame) -> DataFrame:
    """user_id, n, total over the user's training ratings."""
    return train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"),
                                        F.sum("rating").alias("total"))


def scaled_norm() -> F.Column:
    """``sum over raters of (rating * n - total)^2``, the squared norm scaled by ``n^2``.

    It equals ``n * (n * total_sq - total^2)``: for half-step ratings every term is an
    exact binary fraction, so equal ratings give exactly 0. The min == max test makes the
    zero exact for any input.
    """
    n, total, total_sq = F.col("n"), F.col("total"), F.col("total_sq")
    raw = n * (n * total_sq - total * total)
    return F.when(F.col("lo") == F.col("hi"), F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), raw))


def item_means(train: DataFrame) -> DataFrame:
    return item_stats(train).select("movie_id", F.col("n").alias("n_ratings"),
                                    (F.col("total") / F.col("n")).alias("mean_rating"))


def user_means(train: DataFrame) -> DataFrame:
    return user_stats(train).select("user_id", F.col("n").alias("n_ratings"),
                                    (F.col("total") / F.col("n")).alias("mean_rating"))


def item_norms(train: DataFrame) -> DataFrame:
    """Squared norm of each movie's mean-centred vector over all of its raters."""
    stats = item_stats(train)
    ss = scaled_norm() / (F.col("n").cast("double") * F.col("n"))
    return stats.select("movie_id", F.col("n").alias("n_ratings"), ss.alias("ss"))


def zero_norm_items(train: DataFrame) -> DataFrame:
    """Movies whose training ratings are all equal (one rating included)."""
    return (item_stats(train).where(F.col("lo") == F.col("hi"))
            .select("movie_id", F.col("n").alias("n_ratings"), F.col("lo").alias("rating")))


def center_by_item(train: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Training ratings with the movie's mean subtracted.

    Computed as ``(rating * n - total) / n``: the numerator is exact for half-step ratings,
    so a movie with equal ratings centres to exactly 0 and the division rounds once.
    The per-movie statistics are checkpointed first. Adaptive execution can split a popular
    movie's partition of the ratings only when the other side isn't an unfinished aggregate.
    """
    stats = freeze(item_stats(train)) if stats is None else stats
    joined = train.join(stats.select("movie_id", "n", "total"), "movie_id")
    centered = (F.col("rating") * F.col("n") - F.col("total")) / F.col("n")
    return joined.select("user_id", "movie_id", "rating", (centered + F.lit(0.0)).alias("centered"))


def user_profiles(train: DataFrame) -> DataFrame:
    """One list of (movie_id, rating) per user, ordered by movie_id."""
    return (train.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.array_sort(F.collect_list(F.struct("movie_id", "rating"))).alias("ratings")))


def item_profiles(train: DataFrame) -> DataFrame:
    """One list of (user_id, rating) per movie, ordered by user_id."""
    return (train.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.array_sort(F.collect_list(F.struct("user_id", "rating"))).alias("ratings")))
