"""Item-item similarity of mean-centred rating vectors.

``d(u,i) = r(u,i) - mean(i)``, ``ss(i) = sum over all raters of d^2``,
``dot(i,j) = sum over common raters of d(u,i) d(u,j)`` and
``s(i,j) = dot / sqrt(ss(i) ss(j))``: a cosine of centred vectors in which the norms
cover every rater of an item, not only the common ones. Case amplification turns a
similarity into a weight ``s |s|^(rho-1)``; a pair with a zero norm gets a small
constant weight instead.

All products are taken on the scaled centred value ``c = rating * n - total``, which is
``n`` times ``d`` and exact for half-step ratings; the scales cancel in the cosine.

:func:`all_pair_dots` sums every co-rated pair, and :func:`request_similarities` those that the
requests of a prediction need, where the ratings of a pair meet (:mod:`cinerank.operators.pair_sums`).

:func:`pair_dots` takes a table of wanted pairs. Each rating travels once to its movie, together
with the user's ratings of all more popular movies as arrays, so that a popular movie makes no large
task. A long history is dealt into blocks, so that no task handles more than ``block_rows``
squared pairs of one user. A Bloom filter of the wanted pairs, whose size has a bound, drops nearly
all others before they are summed; an exact join follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import DEFAULT_RHO, ZERO_NORM_WEIGHT, amplify, bounded_similarity
from ..session import freeze
from .als import dense_index
from .pair_sums import MOST_AT_ONCE, pair_sums
from .profiles import item_stats, scaled_norm, user_stats

DEFAULT_BLOCK_ROWS = 4096
#: Bits of the pair filter for each wanted pair, in blocks of 8 KB. The blocks are broadcast, 64 MB
#: at most; beyond some fifty million pairs, more unwanted products pass and reach the exact join.
FILTER_BITS = 10
BLOCK_BITS = 1 << 16
MOST_FILTER_BLOCKS = 1 << 13
DOT_COLUMNS = ["movie_a", "movie_b", "n_common", "dot2"]
#: Pairs of ratings summed by one task, in a hash table of at most some 700 MB.
TASK_PAIRS = 4_000_000
#: Movies whose statistics are sent to all tasks (some 250 MB); those of a larger catalogue are shuffled.
MOST_SHARED_MOVIES = 4_000_000


def _blocks(n: F.Column, block_rows: int) -> F.Column:
    return F.greatest(F.lit(1), F.ceil(n / F.lit(block_rows)).cast("int"))


def _shared(movies: DataFrame) -> DataFrame:
    """A table of one row for each movie, to be broadcast unless the catalogue is too large."""
    return F.broadcast(movies) if movies.count() <= MOST_SHARED_MOVIES else movies


def norm_table(stats: DataFrame) -> DataFrame:
    """movie_id, n, total, scaled squared norm ``ss2 = n^2 * ss``."""
    return stats.select("movie_id", "n", "total", scaled_norm().alias("ss2"))


def canonical_pairs(df: DataFrame, left: str, right: str) -> DataFrame:
    """Distinct unordered pairs ``movie_a < movie_b`` from two movie columns."""
    return (df.select(F.least(left, right).alias("movie_a"), F.greatest(left, right).alias("movie_b"))
            .where(F.col("movie_a") != F.col("movie_b")).distinct())


def with_norms(pairs: DataFrame, norms: DataFrame) -> DataFrame:
    """Attach ``n``, ``total`` and ``ss2`` of both movies of each pair."""
    norms = _shared(norms)
    for side in ("a", "b"):
        pairs = pairs.join(norms.select(*[F.col(c).alias(f"{c.removesuffix('_id')}_{side}") for c in norms.columns]), f"movie_{side}")
    return pairs


def rated_pairs(train: DataFrame, stats: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS,
                users: DataFrame | None = None) -> DataFrame:
    """movie_a, movie_b and their ratings r_a and r_b, for each common rater.

    movie_a is the one with fewer ratings (ties: the smaller id), and all rows of a movie_a are
    in one partition. ``users`` may pass precomputed per-user statistics (user_id, n).
    """
    users = user_stats(train) if users is None else users
    n = F.col("n").cast("double")
    size = users.agg(F.coalesce(F.sum(n * (n - 1) / 2), F.lit(0.0)).alias("pairs"), F.max("n").alias("longest")).first()
    parts = max(train.sparkSession.sparkContext.defaultParallelism, 1 + int(size.pairs) // TASK_PAIRS)
    history = (train.join(_shared(stats.select("movie_id", "n")), "movie_id").repartition(parts, "user_id").groupBy("user_id")
               .agg(F.array_sort(F.collect_list(F.struct("n", "movie_id", "rating"))).alias("h"))
               .select("user_id", F.col("h.movie_id").alias("movies"), F.col("h.rating").alias("ratings")))
    dealt = (history.withColumn("m", _blocks(F.size("movies"), block_rows))
             .select("*", F.explode(F.sequence(F.lit(0), F.col("m") - 1)).alias("x"))
             .select("*", F.explode(F.sequence("x", F.col("m") - 1)).alias("y")))
    block = {f"{c}_{k}": F.slice(c, F.col(k) * block_rows + 1, F.lit(block_rows)) for c in ("movies", "ratings") for k in ("x", "y")}
    dealt = dealt.select("user_id", "x", "y", *[c.alias(name) for name, c in block.items()])
    if (size.longest or 0) > block_rows:
        dealt = dealt.repartition(parts, "user_id", "x", "y")
    first = F.when(F.col("x") == F.col("y"), F.col("at") + 2).otherwise(1)
    sent = (dealt.select("*", F.posexplode("movies_x").alias("at", "movie_a")).where(first <= F.size("movies_y"))
            .select("movie_a", F.get("ratings_x", "at").alias("r_a"),
                    *[F.slice(f"{c}_y", first, F.size("movies_y")).alias(c) for c in ("movies", "ratings")]))
    return (sent.repartition(parts, "movie_a").select("movie_a", "r_a", "ratings", F.posexplode("movies").alias("at", "movie_b"))
            .select("movie_a", "movie_b", "r_a", F.get("ratings", "at").alias("r_b")))


def _summed(rated: DataFrame) -> DataFrame:
    return rated.groupBy("movie_a", "movie_b").agg(
        F.count(F.lit(1)).alias("n_common"), F.sum(F.col("r_a") * F.col("r_b")).alias("sum_ab"),
        F.sum("r_a").alias("sum_a"), F.sum("r_b").alias("sum_b"))


def _with_dots(sums: DataFrame, norms: DataFrame) -> DataFrame:
    """Sums of rating pairs with ``dot2``, its ``scale`` n_a n_b and the columns of ``norms`` for both movies.

    ``dot2`` is the sum of ``(r_a n_a - total_a) (r_b n_b - total_b)``, multiplied out.
    """
    c = F.col
    scale = c("n_a").cast("double") * c("n_b")
    dot2 = (scale * c("sum_ab") - c("n_a") * c("total_b") * c("sum_a")
            - c("n_b") * c("total_a") * c("sum_b") + c("n_common") * c("total_a") * c("total_b"))
    return with_norms(sums, norms).select("*", dot2.alias("dot2"), scale.alias("scale"))


def _ordered(dots: DataFrame, movie: str = "movie") -> DataFrame:
    """Dot products with movie_a < movie_b; their norms stay in either order."""
    ends = f"{movie}_a", f"{movie}_b"
    return dots.select(F.least(*ends).alias("movie_a"), F.greatest(*ends).alias("movie_b"), "n_common", "dot2", "scale", "ss2_a", "ss2_b")


def _numbered(stats: DataFrame) -> DataFrame:
    """The norm table with movies numbered by falling popularity: movie_id (the number), name (the id), n, total, ss2."""
    keyed = norm_table(stats).select(F.struct((-F.col("n")).alias("_order"), F.col("movie_id").alias("name"), "n", "total", "ss2").alias("movie"))
    return freeze(dense_index(keyed, "movie", "movie_id").select("movie_id", *[f"movie.{c}" for c in ("name", "n", "total", "ss2")]))


def _summed_in_parts(train: DataFrame, norms: DataFrame, block_rows: int, users: DataFrame | None, requests: DataFrame | None = None) -> DataFrame:
    """Sums of all pairs or, with ``requests``, those of each request and rating of its user."""
    n = F.col("n").cast("double")
    users = user_stats(train) if users is None else users
    size = users.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("ratings"), F.coalesce(F.sum(n * (n - 1) / 2), F.lit(0.0)).alias("pairs")).first()
    ratings = train.select("user_id", "movie_id", "rating", F.lit(False).alias("asked"))
    if requests is not None:
        ratings = ratings.unionByName(requests.select("user_id", "movie_id", F.lit(0.0).alias("rating"), F.lit(True).alias("asked")))
    numbers = _shared(norms.select(F.col("movie_id").alias("movie"), F.col("name").alias("movie_id")))
    return pair_sums(ratings.join(numbers, "movie_id"), size.ratings, size.pairs, min(MOST_AT_ONCE, block_rows ** 2), requests is not None)


def _filter_places(blocks: int) -> list[F.Column]:
    """The filter block of a pair in either order, and a hash that holds its three bits there."""
    low, high = F.least("movie_a", "movie_b"), F.greatest("movie_a", "movie_b")
    return [F.pmod(F.xxhash64(low, high), F.lit(blocks)).alias("block"), F.xxhash64(high, low, F.lit(1)).alias("spread")]


def _filter_bits() -> list[F.Column]:
    return [F.shiftrightunsigned("spread", 16 * k).bitwiseAND(BLOCK_BITS - 1) for k in range(3)]


def pair_filter(pairs: DataFrame, blocks: int) -> DataFrame:
    """A Bloom filter of the pairs: ``block`` and its ``words`` of 64 bits, for blocks in use."""
    words = BLOCK_BITS // 64
    used = (pairs.select(*_filter_places(blocks)).select("block", F.explode(F.array(*_filter_bits())).alias("bit"))
            .groupBy(F.expr(f"block * {words} + (bit >> 6)").alias("id"))
            .agg(F.bit_or(F.expr("1L << cast(bit & 63 as int)")).alias("word")))
    every = pairs.sparkSession.range(blocks * words).join(used, "id", "left")
    return (every.groupBy(F.expr(f"id div {words}").alias("block"))
            .agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0).cast("long")).alias("word")))).alias("w"))
            .select("block", F.col("w.word").alias("words")))


def maybe_wanted(products: DataFrame, pairs: DataFrame) -> DataFrame:
    """The products of ``pairs``, and few others."""
    blocks = min(MOST_FILTER_BLOCKS, 1 + pairs.count() * FILTER_BITS // BLOCK_BITS)
    held = F.lit(True)
    for k in range(3):
        bit = f"(spread >>> {16 * k})"
        held = held & F.expr(f"(get(words, cast({bit} & {BLOCK_BITS - 1} as int) >> 6) >> cast({bit} & 63 as int)) & 1 = 1")
    return (products.select("*", *_filter_places(blocks))
            .join(F.broadcast(pair_filter(pairs, blocks)), "block").where(held).select(*products.columns))


def _filtered_dots(pairs: DataFrame, train: DataFrame, stats: DataFrame, block_rows: int,
                   users: DataFrame | None) -> DataFrame:
    """Dot products of ``pairs`` and of the few others that pass the filter."""
    return _ordered(_with_dots(_summed(maybe_wanted(rated_pairs(train, stats, block_rows, users), pairs)), norm_table(stats)))


def pair_dots(pairs: DataFrame, train: DataFrame, stats: DataFrame,
              block_rows: int = DEFAULT_BLOCK_ROWS, users: DataFrame | None = None) -> DataFrame:
    """Scaled dot products over common raters for the given pairs (movie_a < movie_b).

    Returns movie_a, movie_b, n_common and dot2 (the dot product scaled by n_a * n_b) for
    pairs with a common rater only. ``pairs`` is read several times, so pass a materialised table.
    """
    pairs = pairs.select("movie_a", "movie_b")
    return _filtered_dots(pairs, train, stats, block_rows, users).join(
        pairs, ["movie_a", "movie_b"], "left_semi").select(*DOT_COLUMNS)


def all_pair_dots(train: DataFrame, stats: DataFrame | None = None,
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Scaled dot products for every pair of movies with a common rater."""
    stats = freeze(item_stats(train)) if stats is None else stats
    norms = _numbered(stats)
    return _ordered(_with_dots(_summed_in_parts(train, norms, block_rows, None), norms), "name")


def request_similarities(requests: DataFrame, train: DataFrame, stats: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS,
                         users: DataFrame | None = None) -> DataFrame:
    """user_id, movie_id, neighbor_id, neighbor_rating and similarity for each distinct request and other
    training movie of its user. The similarity is NULL for a zero norm and 0 without a common rater.

    The users and movies of all requests have training ratings.
    """
    norms = _numbered(stats)
    found = _with_dots(_summed_in_parts(train, norms, block_rows, users, requests), norms)
    return found.select("user_id", F.col("name_a").alias("movie_id"), F.col("name_b").alias("neighbor_id"), "neighbor_rating",
                        bounded_similarity(F.col("dot2"), F.col("ss2_a"), F.col("ss2_b")).alias("similarity"))


def similarity_columns(rho: float = DEFAULT_RHO, zero_norm_weight: float = ZERO_NORM_WEIGHT
                       ) -> list:
    """similarity and weight from ``dot2`` (NULL meaning no common rater), ss2_a, ss2_b."""
    sim = bounded_similarity(F.coalesce(F.col("dot2"), F.lit(0.0)), F.col("ss2_a"), F.col("ss2_b"))
    return [sim.alias("similarity"), amplify(sim, rho, zero_norm_weight).alias("weight")]


def pair_similarities(pairs: DataFrame, train: DataFrame, stats: DataFrame | None = None,
                      rho: float = DEFAULT_RHO, zero_norm_weight: float = ZERO_NORM_WEIGHT,
                      block_rows: int = DEFAULT_BLOCK_ROWS,
                      users: DataFrame | None = None) -> DataFrame:
    """Similarity and weight for the given unordered pairs (movie_a < movie_b).

    Pairs without a common rater are kept, with dot 0: similarity 0 and weight 0, or the
    zero-norm weight when either norm is 0.
    """
    stats = freeze(item_stats(train)) if stats is None else stats
    pairs = freeze(pairs.select("movie_a", "movie_b"))
    # This join also drops the others that passed the filter.
    dots = _filtered_dots(pairs, train, stats, block_rows, users).select(*DOT_COLUMNS)
    joined = with_norms(pairs.join(dots, ["movie_a", "movie_b"], "left"), norm_table(stats))
    return joined.select("movie_a", "movie_b", F.coalesce("n_common", F.lit(0)).alias("n_common"),
                         *similarity_columns(rho, zero_norm_weight))


def dot_product_table(train: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """movie_id < other_movie_id, n_common and the dot product of centred ratings."""
    stats = freeze(item_stats(train))
    return (all_pair_dots(train, stats, block_rows)
            .select(F.col("movie_a").alias("movie_id"), F.col("movie_b").alias("other_movie_id"),
                    "n_common", (F.col("dot2") / F.col("scale") + F.lit(0.0)).alias("dot")))


def all_pair_similarities(train: DataFrame, rho: float = DEFAULT_RHO,
                          zero_norm_weight: float = ZERO_NORM_WEIGHT,
                          block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Similarity and weight for every co-rated pair, movie_id < other_movie_id."""
    stats = freeze(item_stats(train))
    return all_pair_dots(train, stats, block_rows).select(
        F.col("movie_a").alias("movie_id"), F.col("movie_b").alias("other_movie_id"), "n_common",
        *similarity_columns(rho, zero_norm_weight))
