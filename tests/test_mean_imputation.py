"""The mean baseline on a table small enough to work out by hand."""

from cinerank.plans.als_job import run_mean_imputation_job
from cinerank.plans.holdout import split_ratings


def test_rows_and_reports(spark, tmp_path):
    ratings = spark.createDataFrame([(1, 10, 4.0), (2, 10, 2.0), (3, 10, 5.0), (1, 20, 1.0), (4, 30, 4.5)],
                                    "user_id bigint, movie_id bigint, rating double")
    pairs = spark.createDataFrame([(3, 10), (1, 20), (4, 30)], "user_id bigint, movie_id bigint")
    out = str(tmp_path / "report")
    result = run_mean_imputation_job(split_ratings(ratings, pairs, already_current=True), out)
    got = {(r.user_id, r.movie_id): (r.prediction, r.source) for r in result.rows.collect()}
    assert got == {(3, 10): (3.0, "item_mean"), (1, 20): (4.0, "user_mean"), (4, 30): (2.5, "default")}
    metrics = spark.read.json(f"{out}/metrics").first()
    assert metrics.n == 3
    assert abs(metrics.mse - 17 / 3) < 1e-12 and abs(metrics.rmse - (17 / 3) ** 0.5) < 1e-12
