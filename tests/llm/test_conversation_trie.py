"""The conversation trie against a dictionary of all openings. All chat turns are made up."""

import hashlib
import random

import pytest

from cinerank.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, name string, n int"


def digest(role, text):
    return hashlib.md5((hashlib.md5(role.encode()).hexdigest() + text).encode()).hexdigest()


def plain_trie(turns, silent=()):
    conversations = {c: [] for c in silent}
    for c, turn, role, text, *_ in turns:
        if c is not None:
            conversations.setdefault(c, []).append((turn is not None, turn or 0, digest(role or "", text or ""), role or "", text or ""))
    conversations = {c: tuple(t[3:] for t in sorted(ts)) for c, ts in conversations.items()}
    members, children, result = {}, {}, {}
    for c, run in conversations.items():
        for d in range(len(run) + 1):
            members.setdefault(run[:d], []).append(c)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        below = [sums[x] for x in children.get(node, [])]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        sums[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
        ends = ",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node))))
        row = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below), *sums[node],
               hashlib.sha256(ends.encode()).hexdigest())
        result[row] = result.get(row, 0) + 1
    return result


def counted(trie):
    rows = {}
    for r in trie.collect():
        rows[tuple(r)] = rows.get(tuple(r), 0) + 1
    return rows


@pytest.mark.parametrize("turns_per_task", [100_000, 300, 40])
def test_matches_all_openings(spark, turns_per_task):
    rng = random.Random(turns_per_task)
    turns = []
    for c in range(400):
        # A third of the conversations are copies of one; the others share openings of any length.
        words = "abababa" if c % 3 == 0 else "".join(rng.choice("aab") for _ in range(rng.randrange(1, 12)))
        turns += [(c * 7 - 50, t, "user" if t % 2 else None, w * 3 if w == "a" else "é" * 5, "x", 1) for t, w in enumerate(words)]
    turns += [(9001, None, "user", "first", "x", 1), (9001, 0, "user", None, "x", 1), (9001, 0, "user", "tie", "x", 1), (9001, 0, "user", "tie", "x", 1),
              (None, 0, "user", "nobody's", "x", 1), (9002, 0, "user", "long " * 200_000, "x", 1), (9003, 0, "user", "long " * 200_000, "x", 1)]
    turns += [(9004, t, "user", "a" * 3, "x", 1) for t in range(500)]  # one long conversation
    rng.shuffle(turns)
    silent = spark.createDataFrame([(-999,), (-50,), (None,), (-999,)], "conv_id long")
    got = conversation_trie(spark.createDataFrame(turns, SCHEMA), silent, turns_per_task)
    assert counted(got) == plain_trie(turns, [-999])


def test_edges(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(none).collect() == []
    silent = conversation_trie(none, spark.createDataFrame([(4,), (3,)], "conv_id long"))
    assert counted(silent) == plain_trie([], [3, 4])
    one = [(5, 0, "user", "hi", "x", 1)]
    assert counted(conversation_trie(spark.createDataFrame(one, SCHEMA))) == plain_trie(one)
