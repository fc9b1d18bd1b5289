"""The hold-out split shared by every prediction job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from pyspark.sql import functions as F

from ..operators.split import KEYS, current_ratings, holdout_truth, request_pairs, training_set
from ..session import freeze


@dataclass
class HoldoutSplit:
    """``current``: one rating per key; ``requests``: distinct requested pairs;
    ``truth``: requested pairs with a rating; ``train``: every other current rating."""

    current: DataFrame
    requests: DataFrame
    truth: DataFrame
    train: DataFrame


def _current_and_requested(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Current ratings with ``held_out``, true for requested keys and else NULL, from one aggregate of both tables."""
    rated = ratings.where(F.col("rating").isNotNull()).select(*KEYS, F.struct("rated_at", "loaded_at", "rating").alias("latest"))
    requested = pairs.select(*KEYS).dropna().withColumn("held_out", F.lit(True))
    return (rated.unionByName(requested, allowMissingColumns=True).repartition("user_id")
            .groupBy(*KEYS).agg(F.max("latest").alias("latest"), F.max("held_out").alias("held_out"))
            .where(F.col("latest").isNotNull()).select(*KEYS, "latest.rating", "held_out"))


def split_ratings(ratings: DataFrame, pairs: DataFrame, already_current: bool = False,
                  materialize: bool = False) -> HoldoutSplit:
    """Deduplicate raw ratings (unless ``already_current``) and split off the requests.

    The deduplicating aggregate leaves the ratings hash-partitioned by (user_id, movie_id),
    so the semi and anti joins with the requests shuffle only the requests.

    With ``materialize`` the ratings are tagged as held out or not and checkpointed once; truth
    and train are then filters of that checkpoint, so the many branches of a prediction plan start
    from it instead of re-running the deduplication. Ratings and requests are shuffled once, by user.
    """
    current = ratings if already_current else current_ratings(ratings)
    requests = request_pairs(pairs)
    if not materialize:
        return HoldoutSplit(current=current, requests=requests,
                            truth=holdout_truth(current, requests),
                            train=training_set(current, requests))
    if already_current:
        tagged = current.select(*KEYS, "rating").join(requests.withColumn("held_out", F.lit(True)), KEYS, "left")
    else:
        tagged = _current_and_requested(ratings, pairs)
    tagged = freeze(tagged)
    held = F.col("held_out").isNotNull()
    return HoldoutSplit(current=current, requests=requests,
                        truth=tagged.where(held).select(*KEYS, "rating"),
                        train=tagged.where(~held).select(*KEYS, "rating"))
