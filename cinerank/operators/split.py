"""Current ratings and the hold-out split.

Every prediction job starts from one current rating per (user, movie) and a set of
requested pairs. Requested pairs with a rating are the held-out truth; the remaining
ratings are the training set. All statistics come from the training set only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["user_id", "movie_id"]


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id) with a non-NULL rating: the latest ``rated_at``,
    then the latest ``loaded_at``, then the highest rating.

    A max over a struct compares field by field, so this is a single hash aggregate with
    map-side partial aggregation: replayed loads and hot keys collapse before the shuffle.
    """
    latest = F.max(F.struct("rated_at", "loaded_at", "rating")).alias("cur")
    return (ratings.where(F.col("rating").isNotNull())
            .groupBy(*KEYS).agg(latest)
            .select(*KEYS, "cur.rating", "cur.rated_at", "cur.loaded_at"))


def request_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct requested (user_id, movie_id) pairs."""
    return pairs.select(*KEYS).distinct()


def holdout_truth(current: DataFrame, pairs: DataFrame) -> DataFrame:
    """Current ratings whose key was requested; requested pairs without a rating drop out."""
    return current.join(pairs.select(*KEYS), KEYS, "left_semi").select(*KEYS, "rating")


def training_set(current: DataFrame, pairs: DataFrame) -> DataFrame:
    """Current ratings whose key was not requested."""
    return current.join(pairs.select(*KEYS), KEYS, "left_anti").select(*KEYS, "rating")


def query_pairs(scored: DataFrame) -> DataFrame:
    """The (user, movie) keys of labelled rows, as the pairs to score."""
    return scored.select(*KEYS)


def unrated_pairs(current_or_rated: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct requested pairs with no rating, flagged by whether the user and the movie
    are rated at all."""
    rated = current_or_rated.select(*KEYS)
    missing = request_pairs(pairs).join(rated, KEYS, "left_anti")
    users = rated.select("user_id").distinct().withColumn("user_rated", F.lit(True))
    movies = rated.select("movie_id").distinct().withColumn("movie_rated", F.lit(True))
    return (missing.join(users, "user_id", "left").join(movies, "movie_id", "left")
            .select(*KEYS,
                    F.coalesce("user_rated", F.lit(False)).alias("user_rated"),
                    F.coalesce("movie_rated", F.lit(False)).alias("movie_rated")))


def cold_start_classes(truth: DataFrame, train: DataFrame) -> DataFrame:
    """Each held-out rating with whether its user and movie have training rows."""
    users = train.select("user_id").distinct().withColumn("user_known", F.lit(True))
    movies = train.select("movie_id").distinct().withColumn("movie_known", F.lit(True))
    flagged = (truth.select(*KEYS).join(users, "user_id", "left").join(movies, "movie_id", "left")
               .select(*KEYS, F.coalesce("user_known", F.lit(False)).alias("user_known"),
                       F.coalesce("movie_known", F.lit(False)).alias("movie_known")))
    cls = (F.when(F.col("user_known") & F.col("movie_known"), "warm")
           .when(F.col("movie_known"), "cold_user")
           .when(F.col("user_known"), "cold_item")
           .otherwise("cold_both"))
    return flagged.withColumn("class", cls)


def split_summary(current: DataFrame, pairs: DataFrame) -> DataFrame:
    """Sizes of the split in one row, from one outer join of ratings and requests and a
    single aggregate over it."""
    rated = current.select(*KEYS).withColumn("rated", F.lit(True))
    requested = request_pairs(pairs).withColumn("requested", F.lit(True))
    both = rated.join(requested, KEYS, "full")
    is_rated = F.col("rated").isNotNull()
    is_req = F.col("requested").isNotNull()
    train = is_rated & ~is_req
    return (both.agg(
        F.count(F.when(is_rated, 1)).alias("n_ratings"),
        F.count(F.when(is_req, 1)).alias("n_pairs"),
        F.count(F.when(is_rated & is_req, 1)).alias("n_truth"),
        F.count_distinct(F.when(train, F.col("user_id"))).alias("known_users"),
        F.count_distinct(F.when(train, F.col("movie_id"))).alias("known_movies"))
        .select("n_ratings", "n_pairs", "n_truth",
                (F.col("n_pairs") - F.col("n_truth")).alias("n_unrated_pairs"),
                (F.col("n_ratings") - F.col("n_truth")).alias("n_train"),
                "known_users", "known_movies"))
