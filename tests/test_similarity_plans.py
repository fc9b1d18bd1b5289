"""Dot products of all pairs and of wanted pairs against direct sums."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cinerank.operators.profiles import center_by_item, item_stats
from cinerank.operators.similarity import all_pair_dots, maybe_wanted, pair_dots, rated_pairs
from cinerank.plans.table_queries import similar_movies_top20


def random_train(seed):
    rng = random.Random(seed)
    rows = []
    for u in range(1, 12):
        deg = rng.choice([1, 2, 5, 9])
        for i in rng.sample(range(1, 15), deg):
            rows.append((u, i, rng.choice([1.0, 2.5, 3.0, 4.5, 5.0])))
    return rows


def direct(rows):
    by_item = defaultdict(dict)
    for u, i, r in rows:
        by_item[i][u] = r
    n = {i: len(v) for i, v in by_item.items()}
    tot = {i: sum(v.values()) for i, v in by_item.items()}
    out = {}
    for a, b in itertools.combinations(sorted(by_item), 2):
        common = set(by_item[a]) & set(by_item[b])
        if common:
            out[(a, b)] = (len(common), sum((by_item[a][u] * n[a] - tot[a]) *
                                            (by_item[b][u] * n[b] - tot[b]) for u in common))
    return out


@pytest.mark.parametrize("seed,block", [(1, 2), (2, 3), (3, 1000)])
def test_all_pairs_blocked(spark, seed, block):
    rows = random_train(seed)
    train = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    got = {(r.movie_a, r.movie_b): (r.n_common, r.dot2)
           for r in all_pair_dots(train, block_rows=block).collect()}
    want = direct(rows)
    assert set(got) == set(want)
    for k, (n, d) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(d, abs=1e-9)


def test_tasks_are_bounded_and_each_sums_its_own_pairs(spark, monkeypatch):
    monkeypatch.setattr("cinerank.operators.similarity.TASK_PAIRS", 1000)
    train = spark.range(3000).selectExpr("id div 30 as user_id", "if(id % 30 = 0, 7, 100 + (id * 7) % 600) as movie_id",
                                         "double(1 + id % 5) as rating").dropDuplicates(["user_id", "movie_id"])
    rated = rated_pairs(train, item_stats(train)).withColumn("part", F.spark_partition_id())
    by_movie = rated.groupBy("movie_a").agg(F.count_distinct("part").alias("parts"), F.min("part").alias("part"), F.count("*").alias("n")).collect()
    assert all(r.parts == 1 for r in by_movie) and len({r.part for r in by_movie}) > 20
    assert 7 not in {r.movie_a for r in by_movie}  # all users rated it, so it always comes second
    assert sum(r.n for r in by_movie) == 100 * 30 * 29 // 2


@pytest.mark.parametrize("most_blocks", [1 << 13, 3])
def test_filter_keeps_wanted_pairs_and_few_others(spark, monkeypatch, most_blocks):
    monkeypatch.setattr("cinerank.operators.similarity.MOST_FILTER_BLOCKS", most_blocks)
    pairs = spark.range(40_000).selectExpr("id * 3 as movie_a", "id * 3 + 1 as movie_b")
    products = spark.range(120_000).selectExpr("id as movie_a", "id + 1 as movie_b", "1.0 as p")
    kept = {r.movie_a for r in maybe_wanted(products, pairs).collect()}
    assert kept >= set(range(0, 120_000, 3))
    assert len(kept) - 40_000 < 0.06 * 80_000 * (1 if most_blocks > 3 else 5)  # a filter that is too small still drops some


@pytest.mark.parametrize("block", [2, 4096])
def test_wanted_pairs(spark, block):
    rows = random_train(5)
    train = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    want = direct(rows)
    wanted = sorted(want)[::2] + [(1, 14), (2, 13)]
    pairs = spark.createDataFrame(wanted, "movie_a bigint, movie_b bigint")
    got = {(r.movie_a, r.movie_b): (r.n_common, r.dot2)
           for r in pair_dots(pairs, train, item_stats(train), block).collect()}
    assert set(got) == {k for k in wanted if k in want}
    for k in got:
        assert got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1], abs=1e-9)


def test_long_history(spark):
    rows = [(1, i, 1.0 + i % 7 / 2) for i in range(5200)] + [(2, i, 1.0 + i % 3) for i in range(0, 5200, 13)]
    train = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    wanted = [(i, i + 13) for i in range(0, 5187, 7)]
    pairs = spark.createDataFrame(wanted, "movie_a bigint, movie_b bigint")
    by_item = defaultdict(dict)
    for u, i, r in rows:
        by_item[i][u] = r
    got = {(r.movie_a, r.movie_b): (r.n_common, r.dot2) for r in pair_dots(pairs, train, item_stats(train)).collect()}
    assert set(got) == set(wanted)
    for a, b in wanted:
        x, y = by_item[a], by_item[b]
        common = x.keys() & y.keys()
        dot = sum((x[u] * len(x) - sum(x.values())) * (y[u] * len(y) - sum(y.values())) for u in common)
        assert got[a, b] == (len(common), pytest.approx(dot))


def test_popular_movie_is_split(spark):
    """With statistics too large to broadcast, the rows of one movie spread over tasks."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        train = spark.range(200_000).selectExpr("id as user_id", "if(id % 2 = 0, 7, id % 500) as movie_id",
                                                "double(1 + id % 5) as rating").repartition(8)
        centered = center_by_item(train)
        centered.collect()
        assert "skew=true" in centered._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_similar_movies_sum_all_pairs_once(spark, tmp_path):
    rows = random_train(4)
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double").withColumns(
        {c: F.lit("2020-01-01").cast("timestamp") for c in ("rated_at", "loaded_at")})
    ratings.write.parquet(f"{tmp_path}/movie_ratings.parquet")
    ratings.select("user_id", "movie_id").limit(0).write.parquet(f"{tmp_path}/holdout_pairs.parquet")
    similar = similar_movies_top20(spark, str(tmp_path))
    assert "Union" not in similar._jdf.queryExecution().executedPlan().toString()
    assert {(r.movie_id, r.similar_movie_id) for r in similar.collect()} == {p for a, b in direct(rows) for p in ((a, b), (b, a))}
