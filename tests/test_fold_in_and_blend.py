"""Users folded into a fitted model, and blended predictions, against numpy."""

import numpy as np
import pytest

from cinerank.operators.als import load_factor_model
from cinerank.plans import table_queries as tq

RATINGS = "user_id bigint, movie_id bigint, rating double"


def solved(own, factors, reg_param=0.06):
    y = np.array([factors[m] for m, _ in own], float)
    r = np.array([x for _, x in own])
    return np.linalg.solve(y.T @ y + reg_param * len(own) * np.eye(y.shape[1]), y.T @ r)


def test_fold_in_job(spark, data_root):
    tables = str(data_root / "sf0.001")
    rows = tq.als_fold_in_users(spark, tables).collect()
    movies = {r.id: r.features for r in rows if r.side == "movie"}
    users = {r.id: r.features for r in rows if r.side == "user"}
    known = {r.user_id for r in tq.dedupe_ratings(spark, tables).select("user_id").distinct().collect()}
    own = {}
    for r in tq.merge_rating_uploads(spark, tables).collect():
        if r.user_id not in known and r.movie_id in movies:
            own.setdefault(r.user_id, []).append((r.movie_id, r.rating))
    assert set(users) == set(own) and len(own) > 3
    for u, rs in own.items():
        np.testing.assert_allclose(users[u], solved(rs, movies), atol=1e-3)


def test_blend_job_covers_every_held_out_rating(spark, data_root):
    tables = str(data_root / "sf0.001")
    rows = tq.blend_holdout_job(spark, tables)
    assert rows.columns == ["user_id", "movie_id", "rating", "fold", "item_cf", "als", "prediction", "abs_error"]
    want = {(r.user_id, r.movie_id): r.prediction for r in tq.item_cf_rows(spark, tables).collect()}
    got = {(r.user_id, r.movie_id): r.item_cf for r in rows.collect()}
    assert got == pytest.approx(want)
