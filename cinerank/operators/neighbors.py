"""Neighbourhood prediction for a (user, movie) request.

The candidates of a request (u, i) are all other movies j the user rated in training.
Each carries the weight of the pair (i, j); the k candidates with the highest signed
weight (ties: smaller movie id) form the neighbourhood, and the raw prediction is
``sum r(u,j) w / sum |w|`` over it. Top-k is taken per request after restricting to
the user's own movies, so a precomputed per-movie neighbour list would not do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import (DEFAULT_K, DEFAULT_RHO, ZERO_NORM_WEIGHT, amplify,
                                     safe_divide)
from ..session import freeze
from .similarity import DEFAULT_BLOCK_ROWS, canonical_pairs, pair_similarities

KEYS = ["user_id", "movie_id"]


def known_requests(requests: DataFrame, train: DataFrame) -> DataFrame:
    """Requests whose user and movie both have training rows."""
    users = train.select("user_id").distinct()
    movies = train.select("movie_id").distinct()
    return (requests.select(*KEYS).join(users, "user_id", "left_semi")
            .join(movies, "movie_id", "left_semi"))


def candidate_rows(warm: DataFrame, train: DataFrame) -> DataFrame:
    """One row per request and other training movie of its user, with the user's rating.

    A join on user_id; a user with many held-out ratings and a long history is the one
    place this grows as their product, which adaptive skew handling splits across tasks.
    """
    history = train.select("user_id", F.col("movie_id").alias("neighbor_id"),
                           F.col("rating").alias("neighbor_rating"))
    return (warm.select(*KEYS).join(history, "user_id")
            .where(F.col("neighbor_id") != F.col("movie_id")))


def candidate_similarities(candidates: DataFrame, train: DataFrame, stats: DataFrame,
                           block_rows: int = DEFAULT_BLOCK_ROWS,
                           users: DataFrame | None = None,
                           materialize: bool = False) -> DataFrame:
    """Candidates with the similarity of (movie, neighbour): NULL for a zero norm, 0 without
    a common rater. Similarities are computed once per distinct unordered pair.

    The candidates feed two branches (the distinct pairs and the final join); with
    ``materialize`` they are checkpointed once instead of joined twice.
    """
    candidates = freeze(candidates) if materialize else candidates
    pairs = canonical_pairs(candidates, "movie_id", "neighbor_id")
    sims = pair_similarities(pairs, train, stats, block_rows=block_rows, users=users).select(
        "movie_a", "movie_b", "similarity")
    keyed = candidates.select("*", F.least("movie_id", "neighbor_id").alias("movie_a"),
                              F.greatest("movie_id", "neighbor_id").alias("movie_b"))
    return keyed.join(sims, ["movie_a", "movie_b"]).drop("movie_a", "movie_b")


def with_weights(cands: DataFrame, rho: float = DEFAULT_RHO,
                 zero_norm_weight: float = ZERO_NORM_WEIGHT) -> DataFrame:
    return cands.withColumn("weight", amplify("similarity", rho, zero_norm_weight))


def top_k_neighbors(weighted: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k candidates with the highest signed weight per request, ranked 1..k.

    ``row_number() <= k`` lets the optimizer insert a group limit before the shuffle, so
    at most k rows per request and map task cross the network.
    """
    order = Window.partitionBy(*KEYS).orderBy(F.col("weight").desc(), F.col("neighbor_id").asc())
    return (weighted.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k))


def weighted_prediction(top: DataFrame) -> DataFrame:
    """numerator = sum r w, denominator = sum |w|, raw_prediction = their ratio (NULL for 0)."""
    agg = top.groupBy(*KEYS).agg(
        F.count(F.lit(1)).cast("int").alias("n_neighbors"),
        F.sum(F.col("neighbor_rating") * F.col("weight")).alias("numerator"),
        F.sum(F.abs("weight")).alias("denominator"))
    return agg.withColumn("raw_prediction",
                          safe_divide(F.col("numerator"), F.col("denominator")))
