"""Sums of movie pairs where their ratings meet, and what travels there."""

from collections import defaultdict

import numpy as np
import pyarrow as pa

from cinerank.operators import pair_sums as ps
from cinerank.plans.holdout import split_ratings


def ratings(users, seed=1):
    """Made-up ratings and requests, sorted by user and movie number."""
    rng, rows = np.random.default_rng(seed), []
    for u in range(users):
        for m in sorted(set((rng.pareto(0.7, 30) * 5).astype(int) % 3000)):
            rows.append((u * 11, m, float(rng.integers(1, 11)) / 2, bool(rng.random() < 0.1)))
    return rows


def batches(rows, size=700):
    kinds = pa.int64(), pa.int32(), pa.float64(), pa.bool_()
    return iter([pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows[a:a + size]), kinds)], ["user_id", "movie", "rating", "asked"])
                 for a in range(0, len(rows), size)])


def test_pairs_and_requests_meet_once_and_travel_small(monkeypatch):
    monkeypatch.setattr(ps, "PACKED_ROWS", 9000)
    rows, parts = ratings(1500), 5
    packs = [p for b in ps._deal(parts)(batches(rows)) for p in b.to_pylist()]
    by_user = defaultdict(list)
    for u, m, r, asked in rows:
        by_user[u].append((m, r, asked))
    want, requests = defaultdict(lambda: [0, 0.0]), {}
    for u, own in by_user.items():
        for m, r, asked in own:
            for m2, r2, asked2 in own:
                if m > m2 and not asked and not asked2:
                    want[m, m2][0] += 1
                    want[m, m2][1] += r * r2
                if asked and not asked2:
                    requests[u, m, m2] = r2
    assert sum(len(p["pack"]) for p in packs) < 4 * sum(len(own) * (len(own) - 1) // 2 for own in by_user.values())

    def of_parts(wanted):
        for part in range(parts):
            mine = [pa.RecordBatch.from_pylist([p for p in packs if p["part"] == part], packs_schema)]
            for b in ps._sum_pairs(parts, 1000, wanted)(iter(mine)):
                yield from b.to_pylist()

    packs_schema = pa.schema([("part", pa.int32()), ("users", pa.int32()), ("ratings", pa.int32()), ("pack", pa.binary())])
    sums = [(r["movie_a"], r["movie_b"], r["n_common"], r["sum_ab"]) for r in of_parts(False)]
    assert sorted(sums) == sorted((*k, *v) for k, v in want.items())
    found = [((r["user_id"], r["movie_a"], r["movie_b"]), r["neighbor_rating"], r["n_common"]) for r in of_parts(True)]
    assert len(found) == len(requests)
    assert all(requests[k] == rating and n == want.get((max(k[1:]), min(k[1:])), [0])[0] for k, rating, n in found)


def test_split_shuffles_ratings_once_and_keeps_null_keys(spark):
    rows = [(1, 7, 3.0, 1), (1, 7, 4.0, 2), (1, 8, 2.0, 1), (None, 7, 5.0, 1), (2, 7, None, 1)]
    table = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, day int").selectExpr(
        "user_id", "movie_id", "rating", "timestamp_seconds(day) as rated_at", "timestamp_seconds(day) as loaded_at")
    pairs = spark.createDataFrame([(1, 7), (1, 7), (None, 7), (2, 7), (3, 9)], "user_id bigint, movie_id bigint")
    split = split_ratings(table, pairs, materialize=True)
    assert [tuple(r) for r in split.truth.collect()] == [(1, 7, 4.0)]
    assert {tuple(r) for r in split.train.collect()} == {(1, 8, 2.0), (None, 7, 5.0)}
