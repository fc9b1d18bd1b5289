"""Item-based predictions against a direct evaluation of the definitions on small random
rating matrices, including equal ratings, single raters and off-scale values."""

import math
import random
from collections import defaultdict

import pytest

from cinerank.plans import item_cf

ZERO_W = 0.000001


def brute_force(train, requests, k=20, rho=2.5, default=2.5, lower=0.0, upper=None):
    by_item = defaultdict(dict)
    by_user = defaultdict(dict)
    for u, i, r in train:
        by_item[i][u] = r
        by_user[u][i] = r
    mean = {i: sum(v.values()) / len(v) for i, v in by_item.items()}
    d = {i: {u: r - mean[i] for u, r in v.items()} for i, v in by_item.items()}
    ss = {i: (0.0 if len(set(by_item[i].values())) == 1 else sum(x * x for x in d[i].values()))
          for i in by_item}
    out = {}
    for u, i in requests:
        if u not in by_user and i not in by_item:
            out[(u, i)] = (default, "cold_both")
        elif u not in by_user:
            out[(u, i)] = (mean[i], "cold_user")
        elif i not in by_item:
            out[(u, i)] = (sum(by_user[u].values()) / len(by_user[u]), "cold_item")
        else:
            cands = []
            for j, r in by_user[u].items():
                if j == i:
                    continue
                if ss[i] == 0 or ss[j] == 0:
                    w = ZERO_W
                else:
                    dot = sum(d[i][v] * d[j][v] for v in d[i] if v in d[j])
                    s = max(-1.0, min(1.0, dot / math.sqrt(ss[i] * ss[j])))
                    w = s * abs(s) ** (rho - 1)
                cands.append((-w, j, r, w))
            top = sorted(cands)[:k]
            den = sum(abs(w) for _, _, _, w in top)
            if den == 0:
                out[(u, i)] = (mean[i], "no_signal")
                continue
            p = sum(r * w for _, _, r, w in top) / den
            bad = p < lower or (upper is not None and round(p, 6) > upper)
            out[(u, i)] = (mean[i], "outlier") if bad else (p, "model")
    return out


def random_case(seed):
    rng = random.Random(seed)
    users, items = rng.randint(3, 14), rng.randint(3, 12)
    cells = {}
    for u in range(1, users + 1):
        for i in range(1, items + 1):
            if rng.random() < 0.45:
                cells[(u, i)] = rng.choice([0.5, 1.0, 2.0, 3.0, 3.5, 4.0, 5.0, 4.25, 10.0, -1.0])
    keys = list(cells)
    rng.shuffle(keys)
    held = set(keys[: max(1, len(keys) // 5)])
    train = [(u, i, r) for (u, i), r in cells.items() if (u, i) not in held]
    requests = sorted(held) + [(users + 1, 1), (1, items + 1), (users + 1, items + 1)]
    return train, requests


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("k,rho,block_rows", [(20, 2.5, 4096), (2, 1.0, 2)])
def test_matches_definition(spark, seed, k, rho, block_rows):
    train, requests = random_case(seed)
    tdf = spark.createDataFrame(train, "user_id bigint, movie_id bigint, rating double")
    rdf = spark.createDataFrame(requests, "user_id bigint, movie_id bigint")
    params = item_cf.ItemCFParams(k=k, rho=rho, block_rows=block_rows)
    got = {(r.user_id, r.movie_id): (r.prediction, r.source)
           for r in item_cf.predict(tdf, rdf, params).collect()}
    want = brute_force(train, requests, k=k, rho=rho)
    assert set(got) == set(want)
    for key, (p, src) in want.items():
        assert got[key][1] == src, key
        assert got[key][0] == pytest.approx(p, abs=1e-9), key


def test_range_rule_keeps_values_equal_to_five_after_rounding(spark):
    train, requests = random_case(11)
    tdf = spark.createDataFrame(train, "user_id bigint, movie_id bigint, rating double")
    rdf = spark.createDataFrame(requests, "user_id bigint, movie_id bigint")
    params = item_cf.ItemCFParams(lower=0.0, upper=5.0)
    got = {(r.user_id, r.movie_id): (r.prediction, r.source)
           for r in item_cf.predict(tdf, rdf, params).collect()}
    want = brute_force(train, requests, upper=5.0)
    for key, (p, src) in want.items():
        assert got[key][1] == src
        assert got[key][0] == pytest.approx(p, abs=1e-9)
