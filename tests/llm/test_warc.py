"""WARC archives: exact round trips, and the merged index against a plain sort."""

import base64
import hashlib
import random
from datetime import datetime, timedelta

import pytest

from cinerank.llm.warc import LoserTree, merge_runs, parse_archive, read_captures, write_archives

SCHEMA = "page_id long, url string, html string, seen timestamp, digest string, first int"


def sha1(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def pages(rng):
    bodies = [None, "", "\r\n\r\n", "WARC/1.1\r\n\r\n", "a\r\n", "é" * 50, "<p>x</p>" * 300_000] + [f"page {k}\r\n\r\n\r\n" for k in range(40)]
    hosts = ["http://A.example.com/x?q=1#top", "https://example.com/", "http://example.com", None, "no scheme", "http://b.org/a\r\nb"]
    rows = [(k * 3, rng.choice(hosts), "hot copy" if k % 3 == 0 else rng.choice(bodies),
             datetime(2020, 1, 1) + timedelta(hours=rng.randrange(50)) if k % 7 else None, "clash", 1) for k in range(300)]
    return rows + [(None, "http://example.com", "lost", None, "clash", 1), rows[3], rows[3]]


@pytest.mark.parametrize("least_bytes,captures_per_task", [(0, 250_000), (3, 40)])
def test_round_trip(spark, tmp_path, least_bytes, captures_per_task):
    rows = pages(random.Random(5))
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(5), f"{tmp_path}/out", time_col="seen", least_bytes=least_bytes, archive_bytes=100_000)
    found = sorted(read_captures(spark, f"{tmp_path}/out", captures_per_task).collect(), key=lambda r: r.position)
    first = {}
    for i, _, html, *_ in rows:
        if len((html or "").encode()) >= least_bytes and i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    want = [(i, url and url.replace("\r", "%0D").replace("\n", "%0A"), len((html or "").encode()), sha1(html),
             *(("response", None) if first.get(html or "", i) == i else ("revisit", first[html or ""]))) for i, url, html, *_ in rows]
    got = [(r.capture_id, r.url, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert len({r.position for r in found}) == len(rows)
    times = {i: t for i, _, _, t, *_ in rows if t}
    assert all(r.captured_at == times[r.capture_id] for r in found if r.capture_id in times)
    keys = [(r.url_key or "", r.captured_at, r.capture_id is not None, r.capture_id or 0) for r in found]
    assert keys == sorted(keys)
    assert {r.url_key for r in found} >= {"com,example)", "com,example)/", "com,example,a)/x?q=1", None}
    r = found[100]  # a record can be read alone from its place
    content = open(r.archive.removeprefix("file:"), "rb").read()[r.offset:r.offset + r.length]
    assert [x["payload_digest"] for x in parse_archive(content)] == [r.payload_digest]


def test_empty_table_and_damage(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/none")
    assert read_captures(spark, f"{tmp_path}/none").collect() == []
    write_archives(spark.createDataFrame([(1, "http://x.org", "sound", None, "", 1)], SCHEMA), f"{tmp_path}/one")
    part = max((tmp_path / "one").glob("part-*"), key=lambda p: p.stat().st_size)
    with pytest.raises(ValueError):  # a payload corrupted for the test
        list(parse_archive(part.read_bytes().replace(b"sound", b"wrong")))


def test_merging_runs():
    rng = random.Random(2)
    for k in (1, 2, 3, 7, 50):
        runs = [sorted((rng.randrange(20), rng.random()) for _ in range(rng.randrange(1, 30))) for _ in range(k)]
        keys = [x for run in runs for x in run]
        assert [keys[i] for i in merge_runs(keys)] == sorted(keys)
    tree = LoserTree([3, 1, 2])
    assert tree.winner == 1
    tree.replace(None)
    assert tree.winner == 2
