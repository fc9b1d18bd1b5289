"""Sweeps share the work that doesn't depend on the setting."""

import pytest

from cinerank.operators import als
from cinerank.plans.table_queries import als_rank_sweep, item_cf_neighbourhood_sweep


@pytest.fixture()
def tables(spark, tmp_path):
    ratings = spark.range(600).selectExpr("id div 10 as user_id", "(id * 7 + id div 10) % 23 as movie_id", "double(1 + id % 5) as rating",
                                          "timestamp_seconds(id) as rated_at", "timestamp_seconds(id) as loaded_at")
    ratings.write.parquet(f"{tmp_path}/movie_ratings.parquet")
    ratings.where("rated_at < timestamp_seconds(600) and unix_seconds(rated_at) % 6 = 0").select("user_id", "movie_id").write.parquet(
        f"{tmp_path}/holdout_pairs.parquet")
    return str(tmp_path)


def test_candidates_are_computed_once_for_all_exponents(spark, tables):
    grid = item_cf_neighbourhood_sweep(spark, tables, ks=(2, 5), rhos=(1.0, 2.5))
    plan = grid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 2  # one that deals ratings out and one that sums pairs
    assert {(r.k, r.rho) for r in grid.collect()} == {(k, rho) for k in (2, 5) for rho in (1.0, 2.5)}


def test_ids_are_mapped_once_for_all_fits(spark, tables, monkeypatch):
    calls, dense_index = [], als.dense_index
    monkeypatch.setattr(als, "dense_index", lambda *args: calls.append(args[1]) or dense_index(*args))
    grid = als_rank_sweep(spark, tables, ranks=(2,), reg_params=(0.1, 0.3))
    assert sorted(calls) == ["movie_id", "user_id"]
    assert [(r.rank, r.reg_param, r.n) for r in grid.orderBy("reg_param").collect()] == [(2, 0.1, 100), (2, 0.3, 100)]
