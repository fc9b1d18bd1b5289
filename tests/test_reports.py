"""Profiles, rankings, estimates and the versioned ratings table on small tables made here."""

import pytest

from cinerank.operators import profiles
from cinerank.operators.evaluation import error_quantiles

RATINGS = "user_id bigint, movie_id bigint, rating double"


def test_profiles_list_each_rating_once_in_order(spark):
    train = spark.createDataFrame([(1, 9, 4.0), (1, 2, 3.5), (2, 9, 1.0)], RATINGS)
    users = {r.user_id: (r.n_ratings, [tuple(x) for x in r.ratings]) for r in profiles.user_profiles(train).collect()}
    assert users == {1: (2, [(2, 3.5), (9, 4.0)]), 2: (1, [(9, 1.0)])}
    items = {r.movie_id: (r.n_ratings, [tuple(x) for x in r.ratings]) for r in profiles.item_profiles(train).collect()}
    assert items == {2: (1, [(1, 3.5)]), 9: (2, [(1, 4.0), (2, 1.0)])}
