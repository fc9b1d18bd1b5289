"""Removal of passages that an earlier document already holds.

A window is ``size`` consecutive words of one document. A word goes when it is covered by a
window whose word sequence also starts in a document with a smaller id.

1. Each task counts its windows in a count-min sketch, and the partition sketches are
   merged. A window is counted by its anchor, the run of a few of its words whose hash is
   lowest, because neighbouring windows share it; a window never occurs more often than its
   anchor. Estimates are never too low, so no repeated window is missed.
2. Only windows estimated to repeat are grouped exactly, by hash. They travel as packed
   arrays, and within a slice of text a repeated window leaves once, however common it is.
3. The repeated windows meet the texts again, which lose the covered words.

The sketch has ``MOST_SKETCH_BITS`` as its upper bound. A corpus that outgrows it sends
more windows through the exact grouping; the result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.llm.sketch import cells_for, count_min
from cinerank.llm.tables import text_volume
from cinerank.llm.words import Words, find_words, mix, run_hashes, text_slices

MOST_SKETCH_BITS = 30
#: Text bytes of the documents that one task finishes together.
GROUP_BYTES = 16 << 20
#: Windows that one task groups exactly, about.
GROUP_WINDOWS = 2_000_000
_RESOLVED = "part long, gone binary"


def _anchored(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, window hash, anchor hash, anchor position) of every window."""
    run = max(1, size - 5)
    hashes = words.hashes()
    text, first, end = words.windows(size)
    starts = np.arange(max(0, len(hashes) - run + 1))
    runs = run_hashes(hashes, starts, starts + run)
    best = first.copy()
    for k in range(1, size - run + 1):
        best = np.where(runs[first + k] < runs[best], first + k, best)
    return text, first, run_hashes(hashes, first, end), runs[best], best


def _occurrence(windows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """One value for a window in a document."""
    return mix(windows + mix(ids.view(np.uint64), 3), 4)


def _resolve(parts: int):
    """For all occurrences of some windows, name those in other than the lowest document."""
    def resolve(table: pa.Table) -> pa.Table:
        if table["share"][0].as_py() < 0:  # decided where they were found
            keys = [x.as_buffer() for x in table["windows"]]
            return pa.table({"part": pa.array([-1 - table["share"][0].as_py()], pa.int64()),
                             "gone": pa.array([b"".join(keys)], pa.binary())})
        windows = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table["windows"]])
        ids = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table["ids"]])
        order = np.lexsort((ids, windows))
        windows, ids = windows[order], ids[order]
        new = np.r_[True, windows[1:] != windows[:-1]]
        later = ids > ids[new][np.cumsum(new) - 1]
        return _by_part(windows[later], ids[later], parts)
    return resolve


def _by_part(windows: np.ndarray, ids: np.ndarray, parts: int) -> pa.Table:
    part = np.mod(ids, parts)
    order = np.argsort(part, kind="stable")
    part, keys = part[order], _occurrence(windows, ids)[order]
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else np.zeros(1, int)
    return pa.table({"part": pa.array(part[cuts[:-1]], pa.int64()),
                     "gone": pa.array([keys[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})


def _cut(size: int, keep_text: bool):
    """Drop the covered words of a group of documents."""
    names = ["row", "doc_id", "n_words", "n_removed", "kept"]

    def cut(docs: pa.Table, removals: pa.Table) -> pa.Table:
        gone = np.unique(np.concatenate([np.zeros(0, np.uint64)] + [
            np.frombuffer(x.as_buffer(), np.uint64) for x in removals["gone"]]))
        out = []
        for batch in docs.combine_chunks().to_batches():
            for part in text_slices(batch, "text"):
                out.append(_cut_slice(part, gone, size, keep_text))
        return pa.Table.from_batches(out) if out else pa.table(
            [pa.array([], docs.schema.field("row").type), *[pa.array([], pa.int64())] * 3, pa.array([], pa.string())], names)
    return cut


def _cut_slice(part: pa.RecordBatch, gone: np.ndarray, size: int, keep_text: bool) -> pa.RecordBatch:
    words = find_words(part.column("text"))
    covered = np.zeros(len(words.starts) + 1, np.int32)
    if len(gone):
        text, first, end = words.windows(size)
        has_id = part.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
        ids = part.column("doc_id").fill_null(0).to_numpy()
        keys = _occurrence(run_hashes(words.hashes(), first, end), ids[text])
        hit = (gone[np.minimum(np.searchsorted(gone, keys), len(gone) - 1)] == keys) & has_id[text]
        covered += np.bincount(first[hit], minlength=len(covered)).astype(np.int32)
        covered -= np.bincount(end[hit], minlength=len(covered)).astype(np.int32)
    lost = np.cumsum(covered)[:-1] > 0
    removed = np.r_[0, np.cumsum(lost)][words.offsets]
    raw, kept = words.data.tobytes(), []
    texts = part.column("text")
    for i, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
        if keep_text and removed[i + 1] == removed[i]:
            kept.append(texts[i].as_py())  # untouched, spacing included
            continue
        if keep_text:  # whole stretches, with their spacing
            edge = np.diff(np.r_[True, lost[a:b], True].astype(np.int8))
            first, last = a + np.flatnonzero(edge < 0), a + np.flatnonzero(edge > 0) - 1
            kept.append(b"\n".join([raw[s:e] for s, e in zip(words.starts[first], words.ends[last])]).decode())
        else:
            left = a + np.flatnonzero(~lost[a:b])
            text = b" ".join([raw[s:e] for s, e in zip(words.starts[left].tolist(), words.ends[left].tolist())])
            kept.append(hashlib.sha256(text).hexdigest())
    return pa.record_batch([part.column("row"), part.column("doc_id"), pa.array(words.counts, pa.int64()),
                            pa.array(np.diff(removed), pa.int64()), pa.array(kept, pa.string())],
                           names=["row", "doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             size: int = 13, digest: bool = False, row_col: str | None = None) -> DataFrame:
    """One row per row of ``docs``: row, doc_id, n_words, n_removed, kept.

    ``kept`` is the text that is left: whole stretches with their spacing, on lines of their
    own. With ``digest`` it is the SHA-256 of the kept words joined by one space instead.
    ``row`` is ``row_col`` passed through, or null. Words are runs of anything but ASCII
    white space. Rows that share an id are one document to each other: neither is
    smaller. Rows without id keep all words and take none. Null texts have no words and stay
    null. Other columns are ignored.
    """
    spark = docs.sparkSession
    row = F.col(row_col) if row_col else F.lit(None).cast("string")
    docs = docs.select(row.alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    volume = text_volume(docs, "text")
    parts = _prime(volume // GROUP_BYTES + 1)
    shares = 1 << max(0, (volume // 12 // GROUP_WINDOWS).bit_length())
    bits = cells_for(volume // 20, MOST_SKETCH_BITS)
    known = docs.filter("doc_id is not null and text is not null").select("doc_id", "text")

    def anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in text_slices(batch, "text"):
            _, _, _, anchor, at = _anchored(find_words(part.column("text")), size)
            yield anchor[np.r_[True, at[1:] != at[:-1]]] if len(at) else anchor

    repeated = spark.sparkContext.broadcast(count_min(known.select("text"), anchors, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                text, _, windows, anchor, _ = _anchored(find_words(part.column("text")), size)
                maybe = repeated.value.has(anchor)
                windows, ids = windows[maybe], part.column("doc_id").to_numpy()[text[maybe]]
                order = np.lexsort((ids, windows))
                windows, ids = windows[order], ids[order]
                if not len(windows):
                    continue
                new = np.r_[True, windows[1:] != windows[:-1]]
                later = ids > ids[new][np.cumsum(new) - 1]
                local = _by_part(windows[later], ids[later], parts)
                yield pa.record_batch([pa.array(-1 - local["part"].to_numpy()), local["gone"].combine_chunks(),
                                       pa.nulls(len(local), pa.binary())], names=["share", "windows", "ids"])
                windows, ids = windows[new], ids[new]
                share = (windows >> np.uint64(40)).astype(np.int64) % shares
                order = np.argsort(share, kind="stable")
                share, windows, ids = share[order], windows[order], ids[order]
                cuts = np.flatnonzero(np.r_[True, share[1:] != share[:-1], True])
                spans = list(zip(cuts[:-1], cuts[1:]))
                yield pa.record_batch([pa.array(share[cuts[:-1]]),
                                       pa.array([windows[a:b].tobytes() for a, b in spans], pa.binary()),
                                       pa.array([ids[a:b].tobytes() for a, b in spans], pa.binary())],
                                      names=["share", "windows", "ids"])

    removals = (known.mapInArrow(suspects, "share long, windows binary, ids binary")
                .groupBy("share").applyInArrow(_resolve(parts), _RESOLVED))
    # Rows without id are dealt out by text; any part can finish them.
    part = F.pmod(F.coalesce("doc_id", F.xxhash64("text")), F.lit(parts))
    return (docs.withColumn("part", part).groupBy("part").cogroup(removals.groupBy("part"))
            .applyInArrow(_cut(size, not digest), T.StructType([
                docs.schema["row"], *[T.StructField(c, T.LongType()) for c in ("doc_id", "n_words", "n_removed")],
                T.StructField("kept", T.StringType())])))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 13) -> DataFrame:
    """``docs`` without the words that an earlier document holds, other columns unchanged.

    Rows of which nothing is left go.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("others")
    cut = remove_repeated_passages(docs.select(others, F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
                                   size=size, row_col="others").filter("n_removed = 0 or kept <> ''")
    return cut.select(*[F.col("kept").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])


def _prime(least: int) -> int:
    """The first prime from ``least`` on, so that regular ids spread evenly."""
    n = max(2, least)
    while any(n % d == 0 for d in range(2, int(n ** 0.5) + 1)):
        n += 1
    return n
