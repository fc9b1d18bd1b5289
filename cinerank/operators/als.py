"""Explicit-feedback matrix factorisation with ``pyspark.ml`` ALS.

MLlib's ALS needs 32-bit ids, while ratings carry BIGINT ids. :func:`dense_index` maps
ids to 0..n-1 without any single-task step: ids are range-partitioned, each partition
numbers its own ids, and a table of partition offsets (one row per partition, the only
broadcast) shifts them into one range. The mapping is checkpointed so both uses of it see
the same numbering.

Scores are dot products of the exported factor vectors, computed with built-in array
functions after equi-joins on the BIGINT ids, so scoring needs no id mapping at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import freeze

KEYS = ["user_id", "movie_id"]


def dense_index(ids: DataFrame, id_col: str, index_col: str, partitions: int | None = None
                ) -> DataFrame:
    """``id_col`` BIGINT -> ``index_col`` INT, dense from 0, ordered by id."""
    spark = ids.sparkSession
    n_parts = partitions or spark.sparkContext.defaultParallelism
    distinct = ids.select(F.col(id_col).alias("_id")).distinct()
    ranged = freeze(distinct.repartitionByRange(n_parts, "_id")
                    .withColumn("_part", F.spark_partition_id()))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    local = ranged.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_part").orderBy("_id")) - 1)
    return (local.join(F.broadcast(offsets), "_part")
            .select(F.col("_id").alias(id_col),
                    (F.col("_offset") + F.col("_pos")).cast("int").alias(index_col)))


@dataclass
class FactorModel:
    model: ALSModel
    user_index: DataFrame
    movie_index: DataFrame

    def user_factors(self) -> DataFrame:
        """user_id, features ARRAY<FLOAT>."""
        f = self.model.userFactors.select(F.col("id").alias("_u"), "features")
        return self.user_index.join(f, "_u").select("user_id", "features")

    def movie_factors(self) -> DataFrame:
        """movie_id, features ARRAY<FLOAT>."""
        f = self.model.itemFactors.select(F.col("id").alias("_i"), "features")
        return self.movie_index.join(f, "_i").select("movie_id", "features")

    def save(self, path: str) -> None:
        """Save the fitted model and both id mappings under ``path``."""
        self.model.write().save(f"{path}/model")
        self.user_index.write.parquet(f"{path}/user_index")
        self.movie_index.write.parquet(f"{path}/movie_index")


def load_factor_model(spark, path: str) -> FactorModel:
    return FactorModel(model=ALSModel.load(f"{path}/model"),
                       user_index=spark.read.parquet(f"{path}/user_index"),
                       movie_index=spark.read.parquet(f"{path}/movie_index"))


@dataclass
class IndexedRatings:
    """Ratings with 32-bit ids (_u, _i, rating), and both id mappings."""

    ratings: DataFrame
    users: DataFrame
    movies: DataFrame


def index_ratings(train: DataFrame) -> IndexedRatings:
    """Map the ids of (user_id, movie_id, rating) for ALS.

    The result is checkpointed: ALS makes many passes over it, and a fixed input
    order makes a rerun with the same seed give the same factors.
    """
    users = dense_index(train, "user_id", "_u")
    movies = dense_index(train, "movie_id", "_i")
    mapped = freeze(train.join(users, "user_id").join(movies, "movie_id")
                    .select("_u", "_i", "rating").orderBy("_u", "_i"))
    return IndexedRatings(mapped, users, movies)


def fit_als(train: DataFrame | IndexedRatings, rank: int = 10, max_iter: int = 10, reg_param: float = 0.06,
            seed: int = 42, num_blocks: int | None = None) -> FactorModel:
    """Fit explicit ALS on (user_id, movie_id, rating). For several fits, index the ratings once."""
    indexed = train if isinstance(train, IndexedRatings) else index_ratings(train)
    # One block per core of the cluster: ALS shuffles factor blocks every iteration, and
    # more blocks than cores only add tasks.
    blocks = num_blocks or indexed.ratings.sparkSession.sparkContext.defaultParallelism
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, userCol="_u", itemCol="_i",
              ratingCol="rating", implicitPrefs=False, nonnegative=False,
              coldStartStrategy="drop", seed=seed, numUserBlocks=blocks,
              numItemBlocks=blocks, checkpointInterval=5)
    return FactorModel(model=als.fit(indexed.ratings), user_index=indexed.users, movie_index=indexed.movies)


def dot(a: F.Column, b: F.Column) -> F.Column:
    """Dot product of two equal-length float arrays, accumulated in double."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


def score_pairs(fm: FactorModel, pairs: DataFrame) -> DataFrame:
    """Factor score of each pair whose user and movie both have factors."""
    uf = fm.user_factors().select("user_id", F.col("features").alias("uf"))
    mf = fm.movie_factors().select("movie_id", F.col("features").alias("mf"))
    return (pairs.select(*KEYS).join(uf, "user_id").join(mf, "movie_id")
            .select(*KEYS, dot(F.col("uf"), F.col("mf")).alias("prediction")))


def factor_table(fm: FactorModel) -> DataFrame:
    """side ('user' or 'movie'), id, features."""
    users = fm.user_factors().select(F.lit("user").alias("side"),
                                     F.col("user_id").alias("id"), "features")
    movies = fm.movie_factors().select(F.lit("movie").alias("side"),
                                       F.col("movie_id").alias("id"), "features")
    return users.unionByName(movies)
