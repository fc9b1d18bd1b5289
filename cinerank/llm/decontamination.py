"""Benchmark decontamination by a prefix-filtered set join.

An item is the set of its windows: ``size`` consecutive words, or all words of a shorter
item. A window is contained in a document when all its shingles (runs of ``SHINGLE`` words)
are, in place. Full containment needs every shingle, so the prefix to join on is a single
one, the shingle that is rarest in the corpus. Its place in the window says where the window
would start in the document, which must leave room for it on both sides; the whole window is
then compared there.

The benchmark side is broadcast in parts of at most ``PART_WINDOWS`` windows (about 60 bytes
each). A larger benchmark takes more passes over the documents, each by the same steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.llm.tables import written
from cinerank.llm.words import NOT_ALPHANUMERIC, Words, find_words, run_hashes, text_slices

SHINGLE = 3
PART_WINDOWS = 2_000_000
_WINDOW = "item string, first long, second long, length int, shingles array<long>"


def _windows(size: int):
    """All windows of benchmark items with two hashes of their words and their shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = find_words(part.column("text"), NOT_ALPHANUMERIC, lower=True)
                text, first, end = words.windows(size, short=True)
                hashes = words.hashes()
                width = np.minimum(end - first, SHINGLE)
                count = end - first - width + 1
                at = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                shingles = run_hashes(hashes, at, at + np.repeat(width, count)).view(np.int64)
                yield pa.record_batch([
                    part.column("item").take(pa.array(text)),
                    pa.array(run_hashes(hashes, first, end).view(np.int64)),
                    pa.array(run_hashes(words.hashes(1), first, end, 1).view(np.int64)),
                    pa.array((end - first).astype(np.int32)),
                    pa.ListArray.from_arrays(np.r_[0, np.cumsum(count)].astype(np.int32), pa.array(shingles))],
                    names=["item", "first", "second", "length", "shingles"])
    return run


def _find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value in a sorted table without repeats, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    # A bit for each 20-bit prefix turns nearly all values away before the binary search.
    filled = np.zeros(1 << 20, bool)
    filled[table >> np.uint64(44)] = True
    out = np.full(len(values), -1)
    some = np.flatnonzero(filled[values >> np.uint64(44)])
    at = np.minimum(np.searchsorted(table, values[some]), len(table) - 1)
    out[some] = np.where(table[at] == values[some], at, -1)
    return out


def _document_shingles(words: Words, hashes: np.ndarray, widths: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, first word, hash) of a text's shingles for each width in use."""
    for width in widths:
        text, first, end = words.windows(width)
        yield text, first, run_hashes(hashes, first, end)


def _shingle_counts(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """How often each benchmark shingle occurs in all documents."""
    rows = windows.select(F.explode("shingles").alias("shingle"), F.least("length", F.lit(SHINGLE)).alias("width")).distinct().toPandas()
    table = docs.sparkSession.sparkContext.broadcast(np.unique(rows["shingle"].to_numpy(np.int64).view(np.uint64)))
    widths = sorted(set(rows["width"].tolist()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(table.value), np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = find_words(part.column("text"), NOT_ALPHANUMERIC, lower=True)
                for _, _, shingles in _document_shingles(words, words.hashes(), widths):
                    at = _find(table.value, shingles)
                    total += np.bincount(at[at >= 0], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch([table.value[seen].view(np.int64), total[seen]], names=["shingle", "n"])

    return docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


class _Index:
    """Windows in the order of their prefix shingle."""

    def __init__(self, windows, counts: dict[int, int]):
        lists = windows["shingles"].tolist()
        place = np.array([min(range(len(s)), key=lambda k: (counts.get(s[k], 0), s[k])) for s in lists], np.int64)
        prefix = np.array([s[k] for s, k in zip(lists, place)], np.int64).view(np.uint64)
        order = np.argsort(prefix, kind="stable")
        self.place = place[order]
        self.length = windows["length"].to_numpy(np.int64)[order]
        self.first = windows["first"].to_numpy(np.int64).view(np.uint64)[order]
        self.second = windows["second"].to_numpy(np.int64).view(np.uint64)[order]
        self.items, number = np.unique(windows["item"].fillna("").to_numpy(str), return_inverse=True)
        self.item = np.where(windows["item"].isna(), -1, number)[order]
        self.prefixes, self.start, self.count = np.unique(prefix[order], return_index=True, return_counts=True)
        self.widths = sorted(set(np.minimum(self.length, SHINGLE).tolist()))

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text, first word, end word, item number) of all windows found in some texts."""
        hashes, found = words.hashes(), []
        for text, first, shingles in _document_shingles(words, hashes, self.widths):
            at = _find(self.prefixes, shingles)
            hit = np.flatnonzero(at >= 0)
            n = self.count[at[hit]]
            window = np.repeat(self.start[at[hit]], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            text, begin = np.repeat(text[hit], n), np.repeat(first[hit], n) - self.place[window]
            fits = (begin >= words.offsets[text]) & (begin + self.length[window] <= words.offsets[text + 1])
            text, begin, window = text[fits], begin[fits], window[fits]
            same = run_hashes(hashes, begin, begin + self.length[window]) == self.first[window]
            found.append((text[same], begin[same], window[same]))
        text, begin, window = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        if len(text):
            same = run_hashes(words.hashes(1), begin, begin + self.length[window], 1) == self.second[window]
            text, begin, window = text[same], begin[same], window[same]
        return text, begin, begin + self.length[window], self.item[window]


def _mark(index, last: bool):
    """Add this part's occurrences to each row; the last part sums them up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = find_words(part.column("text"), NOT_ALPHANUMERIC, lower=True)
                text, begin, end, item = index.value.occurrences(words)
                spans = [set(x or ()) for x in part.column("spans").to_pylist()]
                items = [set(x or ()) for x in part.column("items").to_pylist()]
                base = words.offsets[text]
                for t, a, b, i in zip(text.tolist(), (begin - base).tolist(), (end - base).tolist(), item.tolist()):
                    spans[t].add(a << 32 | b)
                    if i >= 0:
                        items[t].add(str(index.value.items[i]))
                if not last:
                    yield pa.record_batch([part.column("doc_id"), part.column("text"),
                                           pa.array([sorted(x) for x in spans], pa.list_(pa.int64())),
                                           pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                                          names=["doc_id", "text", "spans", "items"])
                    continue
                hits = []
                for runs in spans:
                    n = reach = 0
                    for run_ in sorted(runs):
                        a, b = run_ >> 32, run_ & 0xFFFFFFFF
                        n += max(0, b - max(a, reach))
                        reach = max(reach, b)
                    hits.append(n)
                yield pa.record_batch([
                    part.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(hits, pa.int64()),
                    pa.array([len(x) for x in items], pa.int64()),
                    pa.array([hashlib.sha256(",".join(sorted(x)).encode()).hexdigest() for x in items]),
                    pa.array([n > 0 for n in hits]), pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                    names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "item_ids"])
    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", size: int = 10) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, item_ids.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased. ``n_hit``
    counts the words inside any occurrence of an item's window. ``item_ids`` lists the items
    found, as strings in order. Null and wordless texts have no words, hit nothing and, as
    items, match nothing. Items without id mark words but are not listed. Repeated rows are
    judged alike; an empty benchmark leaves every document clean. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    windows = written(benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
                      .mapInArrow(_windows(size), _WINDOW).dropDuplicates(["item", "first", "second"]), "benchmark-windows")
    parts = max(1, -(-windows.count() // PART_WINDOWS))
    marked = docs.withColumns({"spans": F.lit(None).cast("array<long>"), "items": F.lit(None).cast("array<string>")})
    for k in range(parts):
        some = windows.filter(F.pmod(F.xxhash64("first"), F.lit(parts)) == k)
        counts = {r.shingle: r.n for r in _shingle_counts(docs, some).toLocalIterator()}
        index = spark.sparkContext.broadcast(_Index(some.toPandas(), counts))
        if k == parts - 1:
            return marked.mapInArrow(_mark(index, True), T.StructType([
                docs.schema["doc_id"], *[T.StructField(c, T.LongType()) for c in ("n_words", "n_hit", "n_items")],
                T.StructField("items_sha256", T.StringType()), T.StructField("contaminated", T.BooleanType()),
                T.StructField("item_ids", T.ArrayType(T.StringType()))]))
        marked = written(marked.mapInArrow(_mark(index, False), marked.schema), "marked")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no window of any item, columns unchanged."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    return find_contamination(rows, benchmark, id_col="row").filter("not contaminated").select("doc_id.*")
