"""Hand-checkable item-based predictions covering every prediction route."""

import pytest
from pyspark.sql import functions as F

from cinerank.operators.evaluation import accuracy, error_histogram, source_counts
from cinerank.operators.neighbors import candidate_rows, candidate_similarities
from cinerank.operators.profiles import item_stats
from cinerank.plans import item_cf
from cinerank.plans.holdout import HoldoutSplit

# (movie, user, rating) training cells and (user, movie, rating) held-out ratings.
TRAIN = [(10, 1, 5.0), (10, 2, 3.5), (10, 3, 2.0), (20, 1, 4.0), (20, 3, 2.0), (20, 4, 5.0),
         (20, 5, 1.0), (30, 1, 2.0), (30, 3, 3.0), (30, 4, 1.0), (30, 6, 4.0), (40, 7, 4.0),
         (50, 4, 2.0), (50, 8, 4.5)]
TRUTH = [(1, 60, 3.5), (4, 10, 4.0), (5, 10, 5.0), (6, 10, 2.0), (7, 10, 1.0), (8, 10, 3.0),
         (9, 10, 4.5), (9, 60, 5.0)]
EXPECTED = {
    (1, 60): (3.666667, "cold_item"), (4, 10): (3.224019, "model"), (5, 10): (1.0, "model"),
    (6, 10): (3.5, "outlier"), (7, 10): (4.0, "model"), (8, 10): (3.5, "no_signal"),
    (9, 10): (3.5, "cold_user"), (9, 60): (2.5, "cold_both"),
}
SCHEMA = "user_id bigint, movie_id bigint, rating double"


@pytest.fixture(scope="module")
def split(spark):
    train = spark.createDataFrame([(u, i, r) for i, u, r in TRAIN], SCHEMA)
    truth = spark.createDataFrame(TRUTH, SCHEMA)
    pairs = truth.select("user_id", "movie_id").unionByName(
        spark.createDataFrame([(2, 99)], "user_id bigint, movie_id bigint"))
    return HoldoutSplit(current=train.unionByName(truth), requests=pairs, truth=truth, train=train)


def test_predictions_and_sources(split):
    rows = {(r.user_id, r.movie_id): r for r in item_cf.holdout_rows(split).collect()}
    assert set(rows) == set(EXPECTED)
    for key, (pred, source) in EXPECTED.items():
        assert rows[key].prediction == pytest.approx(pred, abs=1e-6), key
        assert rows[key].source == source, key


def test_accuracy_and_histogram(split):
    rows = item_cf.holdout_rows(split)
    acc = accuracy(rows).first()
    assert acc.n == 8
    assert acc.mse == pytest.approx(4.422491, abs=1e-6)
    assert acc.rmse == pytest.approx(2.102972, abs=1e-6)
    hist = [r.n for r in error_histogram(rows).orderBy("bucket_order").collect()]
    assert hist == [3, 2, 1, 1, 1]
    counts = {r.source: r.n for r in source_counts(rows).collect()}
    assert counts == {"model": 3, "outlier": 1, "no_signal": 1, "cold_user": 1,
                      "cold_item": 1, "cold_both": 1}


def test_zero_weight_displaces_negative_at_k2(split):
    rows = item_cf.holdout_rows(split, item_cf.ItemCFParams(k=2))
    r = rows.where("user_id = 4 AND movie_id = 10").first()
    assert r.prediction == pytest.approx(5.0, abs=1e-9)


def test_similarities_use_all_raters_for_norms(split, spark):
    warm = spark.createDataFrame([(4, 10)], "user_id bigint, movie_id bigint")
    cands = candidate_similarities(candidate_rows(warm, split.train), split.train,
                                   item_stats(split.train))
    sims = {r.neighbor_id: r.similarity for r in cands.collect()}
    assert sims[20] == pytest.approx(0.447214, abs=1e-6)
    assert sims[30] == pytest.approx(-0.316228, abs=1e-6)
    assert sims[50] == 0.0
    w = item_cf.with_weights(cands).where(F.col("neighbor_id") == 20).first().weight
    assert w == pytest.approx(0.133748, abs=1e-6)


def test_norms_of_billions_of_ratings(spark, monkeypatch):
    """Made-up statistics whose squared count passes the largest BIGINT."""
    from cinerank.operators import profiles
    stats = spark.createDataFrame([(1, 4_000_000_000, 1.2e10, 4.0e10, 1.0, 5.0)],
                                  "movie_id long, n long, total double, total_sq double, lo double, hi double")
    monkeypatch.setattr(profiles, "item_stats", lambda train: stats)
    assert profiles.item_norms(None).first().ss == pytest.approx(4.0e10 - 1.2e10 ** 2 / 4e9)
