"""The whole model-based job on a small table: each route to a prediction, and a saved model."""

import math
from types import SimpleNamespace

import pytest

from cinerank.operators.als import FactorModel, load_factor_model, score_pairs
from cinerank.plans.als_job import ALSParams, recommend_unrated, run_holdout_job

SCHEMA = "user_id bigint, movie_id bigint, rating double"
GRID = {(u, m): 2.0 + u % 3 + m % 2 * 0.5 for u in range(1, 13) for m in range(1, 9)}
#: Held out: a known pair, a new user, a new movie, and both new.
HELD = {(1, 1): 3.5, (99, 2): 4.0, (3, 77): 1.0, (98, 76): 5.0}
TRAIN = {k: r for k, r in GRID.items() if k not in HELD}


def mean(part, key):
    found = [r for k, r in TRAIN.items() if k[part] == key]
    return sum(found) / len(found)


def run(spark, params, out=None):
    ratings = spark.createDataFrame([(*k, r) for k, r in {**GRID, **HELD}.items()], SCHEMA)
    pairs = spark.createDataFrame([*HELD, (500, 500)], "user_id bigint, movie_id bigint")
    result, model = run_holdout_job(ratings, pairs, out, params, already_current=True)
    return result, model, {(r.user_id, r.movie_id): r for r in result.rows.collect()}


def test_sources_reports_and_saved_model(spark, tmp_path):
    result, model, rows = run(spark, ALSParams(rank=2), str(tmp_path / "out"))
    assert {k: r.source for k, r in rows.items()} == {
        (1, 1): "model", (99, 2): "cold_user", (3, 77): "cold_item", (98, 76): "cold_both"}
    assert rows[1, 1].prediction == pytest.approx(GRID[1, 1], abs=0.5)
    assert rows[99, 2].prediction == pytest.approx(mean(1, 2))
    assert rows[3, 77].prediction == pytest.approx(mean(0, 3))
    assert rows[98, 76].prediction == 2.5
    errors = [HELD[k] - r.prediction for k, r in rows.items()]
    report = result.metrics.first()
    assert report.n == 4
    assert report.rmse == pytest.approx(math.sqrt(sum(e * e for e in errors) / 4))
    written = spark.read.option("header", True).csv(result.predictions_path)
    assert {(int(r.UserId), int(r.MovieId)): float(r.Pred_Rating) for r in written.collect()} == {
        k: r.prediction for k, r in rows.items()}

    model.save(str(tmp_path / "model"))
    known = spark.createDataFrame([(1, 1), (5, 8), (99, 2)], "user_id bigint, movie_id bigint")
    scores = {tuple(r) for r in score_pairs(load_factor_model(spark, str(tmp_path / "model")), known).collect()}
    assert scores == {tuple(r) for r in score_pairs(model, known).collect()}
    assert {s[:2] for s in scores} == {(1, 1), (5, 8)}


def test_scores_outside_the_range_become_the_movie_mean(spark):
    _, _, rows = run(spark, ALSParams(rank=2, lower=4.9, upper=5.0))
    assert rows[1, 1].source == "outlier"
    assert rows[1, 1].prediction == pytest.approx(mean(1, 1))
    assert rows[98, 76].source == "cold_both"


def test_long_histories_do_not_lengthen_the_search(spark):
    # Factors alone: lists of all movies, as the model's own search returns them, are not asked for.
    factors = {"userFactors": [(0, [1.0]), (1, [2.0])], "itemFactors": [(i, [float(i // 2)]) for i in range(8)]}
    model = FactorModel(SimpleNamespace(**{k: spark.createDataFrame(v, "id int, features array<float>") for k, v in factors.items()}),
                        spark.createDataFrame([(10, 0), (11, 1)], "user_id bigint, _u int"),
                        spark.createDataFrame([(100 + i, i) for i in range(8)], "movie_id bigint, _i int"))
    seen = spark.createDataFrame([(10, 100 + i, 3.0) for i in range(1, 8)] + [(11, 107, 3.0)], SCHEMA)
    assert sorted(map(tuple, recommend_unrated(model, seen, 3).collect())) == [
        (10, 1, 100, 0.0), (11, 1, 106, 6.0), (11, 2, 104, 4.0), (11, 3, 105, 4.0)]
