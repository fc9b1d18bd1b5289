"""A refresh after merging uploads equals a full rerun on the merged ratings."""

from cinerank.operators import split as sp
from cinerank.plans import item_cf
from cinerank.plans import table_queries as tq

from helpers import frames_equal


def test_refresh_equals_full_rerun(spark, data_root):
    tables = str(data_root / "sf0.001")
    refreshed = tq.incremental_prediction_refresh(spark, tables)
    merged = tq.merged_ratings(spark, tables)
    requests = sp.request_pairs(tq.read_pairs(spark, tables))
    full = item_cf.predict(sp.training_set(merged, requests), requests).select(
        "user_id", "movie_id", "prediction", "source")
    got = refreshed.toPandas()
    assert 0 < int(got["refreshed"].sum()) <= len(got)
    frames_equal(got.drop(columns=["refreshed"]), full.toPandas(), ["user_id", "movie_id"])
