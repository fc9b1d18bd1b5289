"""How generous each user is and how liked each movie is, learned together.

The offsets b(u) and c(i) minimise the sum of ``(rating - mean - b(u) - c(i))^2`` plus
``penalty`` times the sum of all squared offsets. For given movie offsets the best user
offsets are plain averages, which leaves linear equations in the movie offsets. Conjugate
gradients solve them: each step joins the ratings with one number for each movie, adds up by
user, and adds up the results by movie. Only a few sums reach the driver.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import freeze

KEYS = ["user_id", "movie_id"]
#: Far more steps than rounding lets the method need.
MOST_STEPS = 500


def learn_offsets(train: DataFrame, mean: float, penalty: float = 5.0, tolerance: float = 0.001) -> tuple[DataFrame, DataFrame]:
    """(user_id, offset) and (movie_id, offset) of everyone and everything in ``train``.

    ``train`` has one rating for each (user_id, movie_id). The two offsets of a prediction add up to
    within ``tolerance`` of the minimum: all eigenvalues of the equations are at least ``penalty``, so
    the movie offsets are off by at most the length of what the equations leave over, divided by it, and
    the user offsets by no more.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    rated = train.select(*KEYS, (F.col("rating") - mean).alias("rest"))
    size = F.count(F.lit(1)) + penalty

    def by_movie(users: DataFrame) -> DataFrame:
        return rated.select(*KEYS).join(users, "user_id").groupBy("movie_id").agg(F.sum("share").alias("back"))

    def by_user(movies: DataFrame, value: str) -> DataFrame:
        return rated.join(movies.select("movie_id", value), "movie_id").groupBy("user_id").agg((F.sum(value) / size).alias("share"))

    own = rated.groupBy("movie_id").agg(size.alias("size"), F.sum("rest").alias("rest"))
    left = F.col("rest") - F.col("back")
    state = freeze(own.join(by_movie(rated.groupBy("user_id").agg((F.sum("rest") / size).alias("share"))), "movie_id")
                   .select("movie_id", "size", F.lit(0.0).alias("offset"), left.alias("left"), (left / F.col("size")).alias("way")))
    lengths = [F.sum(F.col("left") * F.col("left")), F.sum(F.col("left") * F.col("left") / F.col("size"))]
    over, scaled = state.agg(*lengths).first()
    for _ in range(MOST_STEPS):
        if over is None or 2 * sqrt(over) <= tolerance * penalty / 2:
            break
        moved = freeze(state.join(by_movie(by_user(state, "way")), "movie_id")
                       .withColumn("change", F.col("size") * F.col("way") - F.col("back")))
        step = scaled / moved.agg(F.sum(F.col("way") * F.col("change"))).first()[0]
        after = moved.select("movie_id", "size", (F.col("offset") + step * F.col("way")).alias("offset"),
                             (F.col("left") - step * F.col("change")).alias("left"), "way")
        before = scaled
        over, scaled = after.agg(*lengths).first()
        state = after.withColumn("way", F.col("left") / F.col("size") + F.col("way") * (scaled / before))
    else:
        raise RuntimeError(f"the offsets did not settle in {MOST_STEPS} steps")
    users = (rated.join(state.select("movie_id", "offset"), "movie_id").groupBy("user_id")
             .agg((F.sum(F.col("rest") - F.col("offset")) / size).alias("offset")))
    return users, state.select("movie_id", "offset")
