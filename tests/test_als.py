"""Matrix factorisation on a planted low-rank matrix."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.operators.als import dense_index, factor_table, fit_als, score_pairs
from cinerank.plans.als_job import ALSParams, predict_with_factors


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    users, items, rank = 60, 40, 3
    u = rng.normal(size=(users, rank))
    v = rng.normal(size=(items, rank))
    full = 3.0 + u @ v.T * 0.5
    cells = [(int(a) * 1_000_000_007, int(b) + 3_000_000_000, float(full[a, b]))
             for a in range(users) for b in range(items) if rng.random() < 0.5]
    rng.shuffle(cells)
    held = cells[: len(cells) // 10]
    train = cells[len(cells) // 10:]
    schema = "user_id bigint, movie_id bigint, rating double"
    return spark.createDataFrame(train, schema), spark.createDataFrame(held, schema)


def test_dense_index_of_large_ids(spark):
    ids = spark.createDataFrame([(x,) for x in [5, 2**40, 7, 2**40, 3**30, 5]], "id bigint")
    mapped = {r.id: r.ix for r in dense_index(ids, "id", "ix", partitions=3).collect()}
    assert sorted(mapped) == sorted({5, 7, 2**40, 3**30})
    assert [mapped[k] for k in sorted(mapped)] == list(range(4))


def test_factors_and_scores(spark, planted):
    train, held = planted
    fm = fit_als(train, rank=3, max_iter=10, reg_param=0.01, seed=3)
    factors = factor_table(fm)
    assert factors.select(F.min(F.size("features")), F.max(F.size("features"))).first() == (3, 3)
    n_users = train.select("user_id").distinct().count()
    n_movies = train.select("movie_id").distinct().count()
    assert factors.where("side = 'user'").count() == n_users
    assert factors.where("side = 'movie'").count() == n_movies
    scores = score_pairs(fm, held)
    one = scores.first()
    uf = factors.where(f"side = 'user' AND id = {one.user_id}").first().features
    mf = factors.where(f"side = 'movie' AND id = {one.movie_id}").first().features
    assert one.prediction == pytest.approx(float(np.dot(np.float32(uf), np.float32(mf))), rel=1e-5)
    known = held.join(train.select("user_id").distinct(), "user_id", "left_semi") \
                .join(train.select("movie_id").distinct(), "movie_id", "left_semi")
    assert scores.count() == known.count()


def test_beats_item_means_and_repeats_with_seed(spark, planted):
    train, held = planted
    params = ALSParams(rank=3, reg_param=0.01, seed=11)
    fm = fit_als(train, params.rank, params.max_iter, params.reg_param, params.seed)
    preds = predict_with_factors(fm, train, held, params).join(held, ["user_id", "movie_id"])
    err = preds.select(F.avg((F.col("prediction") - F.col("rating")) ** 2)).first()[0]
    means = train.groupBy("movie_id").agg(F.avg("rating").alias("m"))
    base = held.join(means, "movie_id").select(F.avg((F.col("m") - F.col("rating")) ** 2)).first()[0]
    assert err < base
    again = fit_als(train, params.rank, params.max_iter, params.reg_param, params.seed)
    a = {r.id: r.features for r in factor_table(fm).where("side = 'movie'").collect()}
    b = {r.id: r.features for r in factor_table(again).where("side = 'movie'").collect()}
    assert a == b
