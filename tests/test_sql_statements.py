"""Each table query against its plain-SQL statement run in DuckDB over the same tables."""

import duckdb
import pytest

from cinerank.plans import table_queries as tq
from cinerank.plans.sql_statements import statements

from helpers import frames_equal

QUERY_FUNCTIONS = {
    "dedupe_ratings": tq.dedupe_ratings,
    "holdout_truth": tq.holdout_truth,
    "training_set": tq.training_set,
    "holdout_split_summary": tq.holdout_split_summary,
    "unrated_test_pairs": tq.unrated_test_pairs,
    "cold_start_classes": tq.cold_start_classes,
    "user_means": tq.user_means,
    "item_means": tq.item_means,
    "center_by_item": tq.center_by_item,
    "item_norms": tq.item_norms,
    "zero_norm_items": tq.zero_norm_items,
    "item_dot_products": tq.item_dot_products,
    "item_similarity_all_pairs": tq.item_similarity_all_pairs,
    "item_cf_holdout_job": tq.item_cf_holdout_job,
    "item_cf_holdout_metrics": tq.item_cf_holdout_metrics,
    "item_cf_error_histogram": tq.item_cf_error_histogram,
    "item_cf_prediction_export": tq.item_cf_prediction_export,
    "prediction_source_counts": tq.prediction_source_counts,
    "rmse_by_source": tq.rmse_by_source,
    "mean_imputation_holdout_job": tq.mean_imputation_holdout_job,
    "impute_cold_start": tq.impute_cold_start_query,
    "rating_quality_report": tq.rating_quality_report,
    "orphan_ratings": tq.orphan_ratings,
    "movie_rating_summary": tq.movie_rating_summary,
    "candidate_neighbors": tq.candidate_neighbors,
    "top_k_neighbors": tq.top_k_neighbors,
    "weighted_prediction": tq.weighted_prediction_query,
    "replace_outliers": tq.replace_outliers_query,
    "item_similarity": tq.item_similarity,
    "item_cf_range_rule_job": tq.item_cf_range_rule_job,
    "item_cf_score_pairs": tq.item_cf_score_pairs,
    "similar_movies_top20": tq.similar_movies_top20,
    "parse_rating_uploads": tq.parse_rating_uploads,
    "quarantine_rating_uploads": tq.quarantine_rating_uploads,
    "merge_rating_uploads": tq.merge_rating_uploads,
}
KEY_COLUMNS = ["line_id", "user_id", "movie_id", "other_movie_id", "neighbor_id",
               "similar_movie_id", "rank", "issue", "source", "bucket_order", "UserId",
               "MovieId", "rated_at", "loaded_at", "rating"]
ON_ODD_DATA = ["dedupe_ratings", "holdout_split_summary", "item_cf_holdout_job",
               "rating_quality_report", "orphan_ratings", "unrated_test_pairs",
               "parse_rating_uploads", "quarantine_rating_uploads", "merge_rating_uploads"]


def duck(folder):
    con = duckdb.connect()
    for t in ["movie_ratings", "holdout_pairs", "movies", "rating_uploads"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def check(spark, folder, name):
    expected = duck(folder).execute(statements()[name]).df()
    actual = QUERY_FUNCTIONS[name](spark, str(folder)).toPandas()
    if name == "item_cf_prediction_export":
        assert list(actual["UserId"]) == list(expected["UserId"])
        assert list(actual["MovieId"]) == list(expected["MovieId"])
    keys = [c for c in KEY_COLUMNS if c in actual.columns] or list(actual.columns)
    frames_equal(actual, expected, keys)


def test_every_statement_has_a_query():
    assert set(statements()) == set(QUERY_FUNCTIONS)


@pytest.mark.parametrize("name", sorted(QUERY_FUNCTIONS))
def test_smallest_tables(spark, data_root, name):
    check(spark, data_root / "sf0.001", name)


@pytest.mark.parametrize("name", ON_ODD_DATA)
def test_tables_with_nulls_and_repeats(spark, data_root, name):
    check(spark, data_root / "odd", name)
