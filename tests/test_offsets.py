"""User and movie offsets against a direct solution of the same least-squares problem."""

import numpy as np
import pytest

from cinerank.plans import table_queries as tq
from cinerank.plans.bias_job import bias_rows
from cinerank.plans.holdout import HoldoutSplit

RATINGS = "user_id bigint, movie_id bigint, rating double"


def solved(train, truth, penalty=5.0):
    users, movies = ({x: k for k, x in enumerate(sorted(set(train[c])))} for c in ("user_id", "movie_id"))
    mean = train.rating.mean() if len(train) else 2.5
    total = np.eye(len(users) + len(movies)) * penalty
    right = np.zeros(len(total))
    for u, m, r in zip(train.user_id, train.movie_id, train.rating):
        at = [users[u], len(users) + movies[m]]
        total[np.ix_(at, at)] += 1
        right[at] += r - mean
    x = np.linalg.solve(total, right) if len(total) else right
    return {(u, m): mean + (x[users[u]] if u in users else 0) + (x[len(users) + movies[m]] if m in movies else 0)
            for u, m in zip(truth.user_id, truth.movie_id)}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_job_matches_direct_solution(spark, data_root, tables):
    rows = tq.rating_bias_holdout_job(spark, str(data_root / tables)).toPandas()
    split = tq._split(spark, str(data_root / tables))
    want = solved(split.train.toPandas(), split.truth.toPandas())
    assert {(u, m): p for u, m, p in zip(rows.user_id, rows.movie_id, rows.prediction)} == pytest.approx(want, abs=1e-3)


def test_no_training_ratings(spark):
    truth = spark.createDataFrame([(1, 2, 4.0)], RATINGS)
    split = HoldoutSplit(current=truth, requests=truth.select("user_id", "movie_id"), truth=truth, train=truth.limit(0))
    assert [tuple(r) for r in bias_rows(split).collect()] == [(1, 2, 4.0, 2.5, 1.5)]
