"""URL rules, shard placement, vector duplicates and the classifier on rows made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cinerank.llm.sharding import assign_shards, fill_table, write_shards
from cinerank.llm.toxicity import Classifier, drop_toxic, score_toxicity, train_classifier, word_buckets
from cinerank.llm.url_filter import judge_urls
from cinerank.llm.vector_dedup import near_duplicate_vectors

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("b.net", "", "allow"), ("", "/x", "block"), (None, "/", "block")]


def judge(url):
    rest = (url or "").partition("://")[2]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), re.match(r"[^/?#]*", rest)[0])
    path = re.match(r"[^/?#]*([^?#]*)", rest)[1]
    fit = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if h and path.startswith(p) and ("." + host).endswith("." + h)]
    return (host, path, *(max(fit)[2:] if fit else (None, "allow")))


@pytest.mark.parametrize("part_rules", [5_000_000, 2])
def test_url_rules(spark, monkeypatch, part_rules):
    monkeypatch.setattr("cinerank.llm.url_filter.PART_RULES", part_rules)
    rng = random.Random(1)
    hosts = ["com", "Example.com", "www.example.com", "a.www.example.com", "myexample.com", "a.net", "b.net", "c.B.net", "x.org", "", ".com"]
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/en', '/es/a?b', '#/en/', '?x/es/', '/é/', '/en/://'])}"
            for _ in range(300)] + [None, "", "no scheme/en/", "://", "a\nb://com/\nx"]
    pages = spark.createDataFrame([(k, u, "x", 1) for k, u in enumerate(urls)], "page_id long, url string, rule string, best int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert got == {k: judge(u) for k, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}


def test_many_rules_need_several_levels(spark):
    rules = spark.range(3000).selectExpr("concat('h', id, '.org') host", "'' path", "if(id % 2 = 0, 'allow', 'block') verdict")
    pages = spark.range(20000).selectExpr("id page_id", "concat('http://h', id, '.org/') url")
    for r in judge_urls(pages, rules, "none").collect():
        assert r.verdict == ("none" if r.page_id >= 3000 else "block" if r.page_id % 2 else "allow")


def test_shards(spark, tmp_path):
    names = [f"s{k}" for k in range(7)]
    table = fill_table(names, 1009)
    counts = np.bincount(table)
    assert counts.max() - counts.min() <= 1
    fewer = fill_table(names[:-1], 1009)
    assert sum(a != b for a, b in zip(table, fewer) if a != 6) < 0.1 * 1009
    rows = spark.createDataFrame([(k if k % 3 else None, f"t{k}", "old") for k in range(6000)] + [(None, None, "x")],
                                 "doc_id long, text string, shard string")
    got = assign_shards(rows, names)
    assert got.columns == ["doc_id", "text", "slot", "shard"] and got.count() == 6001
    assert got.groupBy("shard").count().toPandas()["count"].between(700, 1020).all()
    full = fill_table(names)
    assert all(r.shard == names[full[r.slot]] for r in got.collect())
    write_shards(rows, f"{tmp_path}/out", names)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 6001
    assert assign_shards(rows.limit(0), names).collect() == []


@pytest.mark.parametrize("block", [1024, 16])
def test_vector_groups(spark, monkeypatch, block):
    monkeypatch.setattr("cinerank.llm.vector_dedup.BLOCK_VECTORS", block)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 32))
    near = base[rng.integers(0, 60, 240)] + rng.normal(size=(240, 32)) * rng.uniform(0, 0.3, (240, 1))
    vectors = [*base.tolist(), *near.tolist(), *[base[0].tolist()] * 40]
    rows = [(int(i), v, int(k % 2), "x") for k, (i, v) in enumerate(zip(rng.permutation(len(vectors)), vectors))]
    odd = [(900, None, 1, ""), (901, [0.0] * 32, 1, ""), (902, [None] + [1.0] * 31, 1, ""), (903, [float("nan")] * 32, 1, ""),
           (904, base[0].tolist(), None, ""), (905, [1.0, 2.0], 0, ""), (906, [float("inf")] + [0.0] * 31, 1, "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, name string").repartition(3)
    got = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    found = np.array([got[r[0]].n_links for r in rows])
    assert (found <= linked.sum(1)).all() and found.sum() >= 0.9 * linked.sum() > 0
    for r in odd:
        assert tuple(got[r[0]]) == (r[0], 0, r[0], True)
    by_id = {r[0]: k for k, r in enumerate(rows)}
    assert all(label[by_id[i]] == label[by_id[got[i].component_id]] for i in by_id)
    assert all(got[i].kept == (got[i].component_id == i) for i in by_id)
    assert near_duplicate_vectors(table.limit(0)).collect() == []


@pytest.mark.parametrize("shared", [0.8, 0.93])
def test_vectors_that_share_a_direction(spark, shared):
    """Unrelated vectors have a cosine of ``shared``, pairs to find one of 0.93 to 0.95."""
    rng = np.random.default_rng(8)
    common = np.eye(96)[0]

    def apart(rows):
        rows = rows - np.outer(rows @ common, common)
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    base = np.sqrt(shared) * common + np.sqrt(1 - shared) * apart(rng.normal(size=(900, 96)))
    away = rng.normal(size=(900, 96))
    away -= base * (away * base).sum(1, keepdims=True)
    cosine = rng.uniform(0.93, 0.95, (900, 1))
    near = cosine * base + np.sqrt(1 - cosine ** 2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    vectors = np.concatenate([base, near])
    linked = vectors @ vectors.T >= 0.93
    np.fill_diagonal(linked, False)
    table = spark.createDataFrame([(k, v, 0) for k, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    found = np.array([got[k].n_links for k in range(len(vectors))])
    assert (found <= linked.sum(1)).all() and found.sum() >= 0.9 * linked.sum() > 1500


def test_common_vector_does_not_fill_the_sample(spark, monkeypatch):
    monkeypatch.setattr("cinerank.llm.vector_dedup.SAMPLE_VECTORS", 200)
    rng = np.random.default_rng(6)
    base = rng.normal(size=(400, 32))
    table = spark.createDataFrame([(k, v, 0) for k, v in enumerate(base.tolist())], "vec_id long, embedding array<double>, label int")
    first = table.selectExpr("vec_id", "abs(xxhash64(label, embedding)) name").orderBy("name").first().vec_id
    near = base[first] + rng.normal(size=(60, 32)) * 0.2
    more = [*[base[first].tolist()] * 300, *near.tolist()]
    table = table.unionByName(spark.createDataFrame([(400 + k, v, 0) for k, v in enumerate(more)], table.schema))
    vectors = np.array([*base.tolist(), *more])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit[700:].T >= 0.93).sum() - 60
    assert sum(r.n_links for r in near_duplicate_vectors(table).collect() if r.vec_id >= 700) >= 0.9 * linked > 0


def test_vectors_of_every_length_link(spark):
    long, short = [[1.0, 2.0, 3.0, k / 100] for k in range(6)], [[1.0, 2.0], [1.0, 2.0], [2.0, 4.0], [-2.0, 1.0]]
    table = spark.createDataFrame([(k, v, 0) for k, v in enumerate(long + short)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table.coalesce(1)).collect()}
    assert [got[k] for k in range(6, 10)] == [(2, 6), (2, 6), (2, 6), (0, 9)]
    assert all(got[k][1] < 6 for k in range(6))


def test_scores_equal_a_plain_convolution(monkeypatch):
    """Filters slide over whole texts, however the words are dealt into parts."""
    model, rng = Classifier.fresh(3, 0.2), random.Random(3)
    texts = pa.array([" ".join(f"w{rng.randrange(50)}" for _ in range(n)) for n in (1, 2, 3, 70, 0, 200, 5)] + [None, "?!"])
    rows, starts = word_buckets(texts)
    want = []
    for a, b in zip(starts, starts[1:]):
        words, best = model.embed[rows[0, a:b]] + model.embed[rows[1, a:b]], []
        for taps in model.taps:  # a filter starts on any word, or on the blank after the last one
            best.append(np.max([sum(words[k + j] @ taps[j] for j in range(len(taps))) for k in range(b - a - 2)], axis=0))
        want.append(1 / (1 + np.exp(-(np.maximum(np.concatenate(best) + model.bias, 0) @ model.out + model.base))))
    table = model.embed @ model.by_tap()
    for part in (1, 7, 64, 1 << 17):
        monkeypatch.setattr("cinerank.llm.toxicity.SCORED_WORDS", part)
        np.testing.assert_allclose(model.scores(texts, table), want, atol=1e-5)


@pytest.mark.parametrize("most", [1_000_000, 0])
def test_long_documents_set_thresholds(spark, monkeypatch, most):
    """Made-up words; the documents of one language are all too long for the fit."""
    monkeypatch.setattr("cinerank.llm.toxicity.MOST_BROADCAST", most)
    rng = random.Random(3)
    rows = []
    for k in range(640):
        lang, n = ("en", 40) if k < 600 else ("fr", 2100)
        words = [f"w{rng.randrange(300)}" for _ in range(n)]
        if k % 2:
            words[rng.randrange(n)] = "badone"
        rows.append((k, " ".join(words), lang, k % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = train_classifier(table.drop("toxic"), table.select("doc_id", "toxic"))
    assert set(model.thresholds) == {"en", "fr"}
    left = {r.doc_id for r in drop_toxic(table, model).collect()}
    assert np.mean([(k in left) != k % 2 for k in range(600, 640)]) > 0.9


def test_classifier_on_held_out_rows(spark):
    """Made-up words stand for toxic ones; a stem with varying endings marks one language."""
    rng = random.Random(2)
    rows = []
    for k in range(1500):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(5, 80))]
        toxic, lang = int(rng.random() < 0.3), rng.choice(["en", "de"])
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["badone", "badtwo"]) if lang == "en" else f"schlimm{rng.randrange(90)}")
        rows.append((k, " ".join(words), lang, toxic, "x"))
    docs = spark.createDataFrame([(*r[:3], r[4]) for r in rows] + [(None, "w1", None, ""), (9999, None, "en", ""), (9998, "", "fr", "")],
                                 "doc_id long, text string, lang string, score string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows if r[0] < 1200] + [(5, None), (None, 1)], "doc_id long, toxic int")
    model = train_classifier(docs, labels)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    right = [(scores[r[0]] >= 0.3) == r[3] for r in rows if r[0] >= 1200]
    assert np.mean(right) > 0.95 and all(0 <= s <= 1 for s in scores.values())
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns
    left = {r.doc_id for r in kept.collect()}
    assert {None, 9999, 9998} <= left and np.mean([(r[0] in left) != r[3] for r in rows if r[0] >= 1200]) > 0.95
    assert train_classifier(docs, labels.limit(0)).thresholds == {} and drop_toxic(docs.limit(0), model).collect() == []
