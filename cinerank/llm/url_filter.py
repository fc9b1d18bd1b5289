"""URL rules by a cascade of Bloom filters, exact for the keys that occur.

A rule is a host and the start of a path. A url could only match a rule under a few keys:
for each shape in the rule list (labels of the host, length of the path), its own last
labels and the start of its path. These keys are the universe. Level 0 of the cascade holds
the listed keys. Level 1 holds the keys of the universe that level 0 wrongly admits, level 2
the listed keys that level 1 wrongly admits, and so on until a level admits none wrongly. A
key of the universe is listed if the first level that lacks it is odd. Urls are thus judged
without a join, in one pass.

Level 0 is made so precise for the size of the universe that it admits about as many keys
wrongly as are listed. All levels then take a few bytes for each listed key and factor of
two between universe and list, however large the corpus. Lists whose filters would pass
``PART_RULES`` keys are judged in parts, one pass each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.tables import written
from cinerank.llm.words import mix

PART_RULES = 5_000_000
BLOOM_ROWS = 1 << 16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of urls with ``://``; both are empty without it."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


class Bloom:
    """A Bloom filter of 64-bit keys, for ``n`` keys and a share of wrong answers."""

    def __init__(self, n: int, wrong: float, seed: int):
        self.size = max(64, math.ceil(n * -math.log(wrong) / math.log(2) ** 2))
        self.tests = max(1, round(-math.log2(wrong)))
        self.seed = seed
        self.bits = np.zeros(self.size // 8 + 1, np.uint8)

    def places(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        for k in range(self.tests):
            yield mix(keys, self.seed * 64 + k) % np.uint64(self.size)

    def add(self, keys: np.ndarray) -> None:
        for at in self.places(keys):
            np.bitwise_or.at(self.bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))

    def has(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for at in self.places(keys):
            found &= (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def listed(levels: Sequence[Bloom], keys: np.ndarray) -> np.ndarray:
    """Exact membership of keys that belong to the universe of the cascade."""
    out, open_ = np.zeros(len(keys), bool), np.arange(len(keys))
    for depth, level in enumerate(levels):
        inside = level.has(keys[open_])
        out[open_[~inside]] = depth % 2 == 1
        open_ = open_[inside]
    out[open_] = len(levels) % 2 == 1
    return out


def _fill(spark: SparkSession, keys: DataFrame, bloom: Bloom) -> Bloom:
    """Add a table of keys: each task fills a filter of its own, and the filters are merged."""
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Bloom.__new__(Bloom)
        own.__dict__ = dict(bloom.__dict__, bits=np.zeros_like(bloom.bits))
        for batch in batches:
            own.add(batch.column("key").to_numpy().view(np.uint64))
        for a in range(0, len(own.bits), BLOOM_ROWS):
            if own.bits[a:a + BLOOM_ROWS].any():
                yield pa.record_batch([pa.array([a]), pa.array([own.bits[a:a + BLOOM_ROWS].tobytes()])], names=["at", "bits"])

    def merge(table: pa.Table) -> pa.Table:
        bits = np.bitwise_or.reduce([np.frombuffer(x.as_buffer(), np.uint8) for x in table["bits"]])
        return pa.table({"at": table["at"].slice(0, 1), "bits": pa.array([bits.tobytes()])})

    for row in (keys.select("key").mapInArrow(part, "at long, bits binary").groupBy("at")
                .applyInArrow(merge, "at long, bits binary").toLocalIterator()):
        bloom.bits[row.at:row.at + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return bloom


def build_cascade(rules: DataFrame, universe: DataFrame) -> list[Bloom]:
    """Filters that separate the ``key`` column of ``rules`` from all other keys of ``universe``."""
    spark = rules.sparkSession
    n = rules.count()
    if not n:
        return []
    size = max(n, universe.count())
    levels = [_fill(spark, rules, Bloom(n, min(0.5, math.sqrt(0.5) * n / size), 0))]

    def admitted(keys: DataFrame, level: Bloom) -> DataFrame:
        shared = spark.sparkContext.broadcast(level)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(shared.value.has(batch.column("key").to_numpy().view(np.uint64))))
        return written(keys.select("key").mapInArrow(run, "key long"), "cascade")

    outside = written(admitted(universe, levels[0]).distinct().join(rules, "key", "left_anti"), "cascade")
    inside = rules
    while wrong := outside.count():
        levels.append(_fill(spark, outside, Bloom(wrong, 0.5, len(levels))))
        # The next level holds what this one wrongly admits of the other side.
        inside, outside = outside, admitted(inside, levels[-1])
    return levels


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule, verdict.

    ``rules`` has host, path and verdict (allow or block). A rule fits its host and all
    subdomains if the path starts with the rule's; the longest fitting rule (host and path
    together, then host) decides, and ``default`` without one. ``rule`` is its host and path
    end to end. Null urls and urls without ``://`` have an empty host and path and fit no
    rule. Rules with a null or empty host are ignored; of two with one host and path, block
    wins. Repeated rows are judged alike; other columns are ignored.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url_col))
    pages = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    key = F.xxhash64("host", "path")
    rules = written(rules.select("host", F.coalesce("path", F.lit("")).alias("path"), "verdict").filter("host <> ''")
                    .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
                    .select("*", key.alias("key"), F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")),
                    "url-rules")
    shapes = [tuple(r) for r in rules.groupBy("labels", "chars").agg(F.max(F.length("host"))).select("labels", "chars").distinct().collect()]
    parts = max(1, -(-rules.count() // PART_RULES))
    own = [F.struct(F.substring_index("host", ".", -labels).alias("host"), F.substring("path", 1, chars).alias("path"))
           for labels, chars in shapes]
    fits = [(F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= chars) & (F.col("host") != "") for labels, chars in shapes]
    keys = F.array_compact(F.array(*[F.when(fit, F.struct(
        (F.length(k.host) + F.length(k.path)).alias("size"), F.length(k.host).alias("of_host"),
        F.xxhash64(k.host, k.path).alias("key"), k.host.alias("host"), k.path.alias("path"))) for fit, k in zip(fits, own)])) if shapes else None
    if keys is None:
        return pages.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    # Longest first, so that the first listed key decides.
    pages = pages.withColumns({"keys": F.sort_array(keys, asc=False), "rule": F.lit(None).cast("string"),
                               "verdict": F.lit(None).cast("string"), "best": F.lit(-1).cast("long")})
    universe = pages.select(F.explode("keys.key").alias("key")).distinct()
    for part in range(parts):
        some = rules.filter(F.pmod("key", F.lit(parts)) == part)
        cascades = {}
        for verdict in ("allow", "block"):
            cascades[verdict] = build_cascade(some.filter(F.col("verdict") == verdict).select("key"), universe)
        pages = pages.mapInArrow(_judge(spark.sparkContext.broadcast(cascades)), pages.schema)
        if part < parts - 1:
            pages = written(pages, "judged")
    return pages.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def _judge(shared):
    """Give each page its first listed key, unless an earlier part found a longer one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("keys")
            flat = lists.flatten()
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            keys = flat.field("key").to_numpy().view(np.uint64)
            rank = flat.field("size").to_numpy().astype(np.int64) << 32 | flat.field("of_host").to_numpy()
            rule, verdict = batch.column("rule").to_pylist(), batch.column("verdict").to_pylist()
            best = batch.column("best").to_numpy().copy()
            for name, levels in shared.value.items():
                for k in np.flatnonzero(listed(levels, keys)).tolist() if levels else ():
                    if rank[k] > best[row[k]]:
                        best[row[k]], verdict[row[k]] = rank[k], name
                        rule[row[k]] = flat.field("host")[k].as_py() + flat.field("path")[k].as_py()
            columns = {**dict(zip(batch.schema.names, batch.columns)), "rule": pa.array(rule, pa.string()),
                       "verdict": pa.array(verdict, pa.string()), "best": pa.array(best)}
            yield pa.record_batch([columns[n] for n in batch.schema.names], names=batch.schema.names)
    return run
