"""Joins on word windows against brute force over small rows made up for the tests."""

import hashlib
import random
import re

import pytest

from cinerank.llm.decontamination import find_contamination
from cinerank.llm.jaccard_join import similar_document_groups
from cinerank.llm.substring_dedup import remove_repeated_passages

SPACE = r"[^\x20\x09-\x0D]+"
ALNUM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, odd spacing, empty and null ones."""
    rng = random.Random(5)
    word = lambda: rng.choice(["the", "Of", "é", "x.y", "naïve", " z"] + [f"w{i}" for i in range(400)])
    texts = [" ".join(word() for _ in range(rng.choice([0, 1, 4, 5, 12, 13, 14, 40, 90]))) for _ in range(60)]
    passage = " ".join(f"p{i}" for i in range(30))
    for i in range(60):
        base = texts[rng.randrange(60)].split(" ")
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            base[rng.randrange(len(base))] = word()
        if i % 4 == 0:
            base[len(base) // 2:len(base) // 2] = passage.split()
        texts.append((" " if i % 3 else "\t\n ").join(base))
    texts += [None, "", "  \n", "\x00 a", texts[8], "p3 " * 40, "A a A a A a A a"]
    ids = list(range(1000, 1000 + len(texts)))
    rng.shuffle(ids)
    out = list(zip(ids, texts))
    return out + out[:3] + [(None, texts[8]), (ids[5], texts[70])]


def frame(spark, rows):
    """The rows with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows],
                                 "doc_id long, text string, part string, token int, name int").repartition(3)


def test_similar_groups_match_all_pairs(spark, rows):
    sets = []
    for _, text in rows:
        w = re.findall(SPACE, lower(text))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group, links = list(range(len(rows))), [0] * len(rows)
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    want = sorted(((i, len(s), min([r[0] for r, h in zip(rows, group) if h == g and r[0] is not None], default=None), n)
                   for (i, _), s, g, n in zip(rows, sets, group, links)), key=str)
    got = similar_document_groups(frame(spark, rows)).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id, r.n_links) for r in got), key=str) == want


def test_repeated_rows_count_once(spark):
    """Two equal rows in different partitions and a near copy are three linked rows."""
    words = [f"v{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:-1] + ["new"])), (1, " ".join(words))]
    table = frame(spark, rows[:1]).unionByName(frame(spark, rows[1:2])).unionByName(frame(spark, rows[2:]))
    assert [(r.component_id, r.n_links) for r in similar_document_groups(table).collect()] == [(1, 2)] * 3


def test_large_group_is_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr("cinerank.llm.jaccard_join.BLOCK_NGRAMS", 300)
    words = [f"v{i}" for i in range(60)]
    near = [(k, " ".join(words[:k] + ["new"] + words[k:])) for k in range(40)]
    near.append((40, near[7][1]))
    got = similar_document_groups(frame(spark, near + [(99, "other words stand here alone today")])).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(k, 0) for k in range(41)} | {(99, 99)}
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (text.split() for _, text in near)]
    links = {k: sum(100 * len(a & b) >= 75 * len(a | b) for b in sets) - 1 for k, a in enumerate(sets)}
    assert {r.doc_id: r.n_links for r in got} == links | {99: 0}


def test_repeated_passages_match_brute_force(spark, rows):
    lowest = {}
    for i, text in rows:
        w = re.findall(SPACE, text or "")
        for k in range(len(w) - 12 if i is not None else 0):
            key = tuple(w[k:k + 13])
            lowest[key] = min(i, lowest.get(key, i))
    want = []
    for i, text in rows:
        w = re.findall(SPACE, text or "")
        gone = {j for k in range(len(w) - 12) if i is not None and lowest[tuple(w[k:k + 13])] < i for j in range(k, k + 13)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        want.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    got = remove_repeated_passages(frame(spark, rows), digest=True).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got), key=str) == sorted(want, key=str)
    assert sum(w[2] for w in want) > 100
    texts = {(r.doc_id, r.kept) for r in remove_repeated_passages(frame(spark, rows)).collect() if not r.n_removed}
    assert texts <= set(rows)


def contamination(rows, items):
    windows = [(str(i), w[k:k + 10]) for i, t in items if (w := re.findall(ALNUM, lower(t)))
               for k in range(max(1, len(w) - 9))]
    for i, text in rows:
        w = re.findall(ALNUM, lower(text))
        hit, names = set(), set()
        for item, win in windows:
            for k in range(len(w) - len(win) + 1):
                if w[k:k + len(win)] == win:
                    hit |= set(range(k, k + len(win)))
                    names.add(item)
        yield i, len(w), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("part_windows", [2_000_000, 20])
def test_contamination_matches_brute_force(spark, rows, monkeypatch, part_windows):
    monkeypatch.setattr("cinerank.llm.decontamination.PART_WINDOWS", part_windows)
    items = [(1, " ".join(f"P{i}" for i in range(4, 24))), (20, "naïve"), (3, ""), (4, None), (5, "a; A"),
             (6, rows[30][1]), (7, " ".join(f"p{i}," for i in range(12)))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r)[:6] for r in find_contamination(frame(spark, rows), bench).collect()]
    want = list(contamination(rows, items))
    assert sorted(got, key=str) == sorted(want, key=str)
    assert 10 < sum(w[5] for w in want) < len(rows)


def test_empty_tables(spark):
    none = frame(spark, [])
    assert similar_document_groups(none).collect() == []
    assert remove_repeated_passages(none).collect() == []
    bench = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(none, bench).collect() == []
    assert not find_contamination(frame(spark, [(1, "a b")]), bench).first().contaminated
