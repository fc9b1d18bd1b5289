"""Similarity join of documents on word n-grams, with a count-vector R-tree.

A document is the set of its distinct word n-grams. Two documents link when
``100 * |A and B| >= percent * |A or B|``. The join returns each document's number of links
and its group of linked documents, never all pairs:

1. Two linked sets must share one of the first quarter of their n-grams, in any order that
   is the same for all sets. The order is by rarity in a merged sketch of the whole table.
   n-grams that occur once can't be shared and are left out; the other rare ones deal the
   sets into neighbourhoods. Few sets have any, unless most of their text occurs elsewhere.
2. Inside a neighbourhood, n-grams are hashed into ``GROUPS`` groups and the counts of the
   groups make each set a point. The points are packed into an R-tree. The summed minima of
   a set's counts and a box's upper corner bound the overlap with any set in the box.
3. Every pair that survives is verified on the sets. Tasks return sums of links and the
   links of a spanning forest.

Neighbourhoods larger than a task's share are cut into blocks, and each pair of blocks is
a task of its own. Copies with equal sets are one set with a weight from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.llm.components import connected_components, spanning_links
from cinerank.llm.sketch import Sketch, cells_for, count_min
from cinerank.llm.tables import text_volume, written
from cinerank.llm.words import find_words, mix, run_hashes, text_slices

GROUPS = 256
FAN_OUT = 16
#: n-grams that one task of the join holds, about 8 bytes each.
BLOCK_NGRAMS = 1_000_000
#: Bound of the sketch, 128 MB. A table that outgrows it sends more n-grams to step 1.
MOST_SKETCH_BITS = 30
#: Sets, 64 bytes each, up to which their places are broadcast.
MOST_BROADCAST = 1_000_000
PLACE = ["row_key", "name", "component", "n", "weight", "blocks", "own", "home"]


def ngram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, n-gram hash) of all distinct n-grams, by text, and each text's set size."""
    words = find_words(texts, lower=True)
    text, first, end = words.windows(size, short=True)
    grams = run_hashes(words.hashes(), first, end)
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (grams[1:] != grams[:-1])
    return text[new], grams[new], np.bincount(text[new], minlength=len(texts))


def _names(grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set, equal for equal sets."""
    total = np.r_[np.uint64(0), np.cumsum(mix(grams, 7), dtype=np.uint64)]
    ends = np.cumsum(sizes)
    return mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _rare_ngrams(text: np.ndarray, grams: np.ndarray, sizes: np.ndarray, names: np.ndarray,
                 repeated: Sketch, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(n-gram, set name) of the rarest n-grams that may repeat; linked sets share one.

    Sets of one slice that share a rare n-gram are tied by a token of their own, so that a
    very common one leaves a slice once instead of once for each set.
    """
    common = repeated.has(grams)
    order = np.lexsort((grams, np.where(common, repeated.peak(grams), 0), text))
    text, grams, common = text[order], grams[order], common[order]
    rank = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rare = common & (rank <= (sizes - (percent * sizes + 99) // 100)[text])
    token, name = grams[rare].view(np.int64), names[text[rare]]
    order = np.lexsort((name, token))
    token, name = token[order], name[order]
    new = np.r_[True, token[1:] != token[:-1]] if len(token) else np.zeros(0, bool)
    low = name[new][np.cumsum(new) - 1]
    tied = np.unique(np.stack([low[name != low], name[name != low]]), axis=1)
    tie = mix(tied[0].view(np.uint64), 11).view(np.int64)
    return np.concatenate([token[new], tie, tie]), np.concatenate([name[new], tied[0], tied[1]])


def count_links(sets: list[np.ndarray], weights: np.ndarray, percent: int,
                side: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Summed weights of the sets similar to each set, and links (a, b) that join their groups.

    ``sets`` holds arrays of distinct n-gram hashes; similar sets should stand close together.
    With ``side``, only pairs of sets on different sides count.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    group = np.concatenate(sets) % np.uint64(GROUPS)
    points = np.bincount(np.repeat(np.arange(n), sizes) * GROUPS + group.astype(np.int64),
                         minlength=n * GROUPS).reshape(n, GROUPS).astype(np.int32)
    levels = [(points, sizes)]
    while len(levels[-1][0]) > 1:
        corner, least = levels[-1]
        starts = np.arange(0, len(corner), FAN_OUT)
        levels.append((np.maximum.reduceat(corner, starts), np.minimum.reduceat(least, starts)))
    grams = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    own = np.split(grams, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(grams), bool)
    links = np.zeros(n, np.int64)
    low = high = np.zeros(0, np.int64)
    for begin in range(0, n, 256):  # bounds the pairs held at a time
        query = np.arange(begin, min(n, begin + 256))
        node = np.zeros(len(query), np.int64)
        for depth in range(len(levels) - 1, -1, -1):
            corner, least = levels[depth]
            keep = np.zeros(len(query), bool)
            for a in range(0, len(query), 8192):
                q, b = query[a:a + 8192], node[a:a + 8192]
                most = np.minimum(points[q], corner[b]).sum(1)
                smallest = np.maximum(least[b], -(-percent * sizes[q] // 100))
                keep[a:a + 8192] = (100 + percent) * most >= percent * (sizes[q] + smallest)
            query, node = query[keep], node[keep]
            if depth:
                child = node[:, None] * FAN_OUT + np.arange(FAN_OUT)
                query = np.repeat(query, FAN_OUT)[(child < len(levels[depth - 1][0])).ravel()]
                node = child[child < len(levels[depth - 1][0])]
        keep = node < query if side is None else (node < query) & (side[node] != side[query])
        order = np.argsort(query[keep], kind="stable")
        query, node = query[keep][order], node[keep][order]
        cuts = np.flatnonzero(np.r_[True, query[1:] != query[:-1], True]) if len(query) else [0]
        similar = np.zeros(len(query), bool)
        for x, y in zip(cuts[:-1], cuts[1:]):
            one, others = query[x], node[x:y]
            marked[own[one]] = True
            shared = marked[np.concatenate([own[k] for k in others.tolist()])]
            both = np.add.reduceat(shared, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            marked[own[one]] = False
            similar[x:y] = 100 * both >= percent * (sizes[one] + sizes[others] - both)
        query, node = query[similar], node[similar]
        np.add.at(links, query, weights[node])
        np.add.at(links, node, weights[query])
        low, high = spanning_links(np.r_[low, node], np.r_[high, query], n)
    return links, low, high


def _link_block(percent: int):
    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("n", "ascending")])
        # Rows that repeat an id and its text bring their set once from each partition.
        table = table.take(pa.array(np.sort(np.unique(table["name"].to_numpy(), return_index=True)[1])))
        names = table["name"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["grams"]]
        # A pair of blocks counts links between them; those inside a block count in its own task.
        side = table["own"].to_numpy() if table["own"][0] != table["other"][0] else None
        links, low, high = count_links(sets, table["weight"].to_numpy(), percent, side)
        some = np.flatnonzero(links)
        return pa.table({"a": np.r_[names[some], names[high]],
                         "b": pa.array(np.r_[names[some], names[low]], mask=np.arange(len(some) + len(low)) < len(some)),
                         "n": np.r_[links[some], np.zeros(len(low), np.int64)]})
    return link


def similar_document_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            size: int = 5, percent: int = 75) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, n_links, group_name, row_key.

    ``n_links`` counts the other rows whose text is similar, copies included.
    ``component_id`` is the smallest id that links lead to, the row's own included. Words
    are runs of anything but ASCII white space, A-Z lower-cased. Texts with fewer than
    ``size`` words are one n-gram. Null and wordless texts have 0 n-grams and link with
    nothing; their group_name is null. ``group_name`` tells groups apart even where ids
    repeat, and ``row_key`` is a hash of id and text. Rows without id take part; a group in which no row has
    one gets a null component_id. Repeated rows stay rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       _row_key(id_col, text_col).alias("row_key"))

    def all_grams(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in text_slices(batch, "text"):
            yield ngram_sets(part.column("text"), size)[1]

    bits = cells_for(text_volume(docs, "text") // 6, MOST_SKETCH_BITS, per_item=2)
    repeated = spark.sparkContext.broadcast(count_min(docs.select("text"), all_grams, bits))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                _, grams, sizes = ngram_sets(part.column("text"), size)
                yield pa.record_batch([part.column("doc_id"), part.column("row_key"), pa.array(sizes, pa.int64()),
                                       pa.array(_names(grams, sizes), mask=sizes == 0)],
                                      names=["doc_id", "row_key", "n_shingles", "set_name"])

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                text, grams, sizes = ngram_sets(part.column("text"), size)
                token, name = _rare_ngrams(text, grams, sizes, _names(grams, sizes), repeated.value, percent)
                yield pa.record_batch([token, name], names=["token", "name"])

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                part = part.take(pa.array(np.unique(part.column("name").to_numpy(), return_index=True)[1]))
                _, grams, sizes = ngram_sets(part.column("text"), size)
                ends = np.cumsum(sizes)
                sets = pa.array([grams[e - n:e].tobytes() for e, n in zip(ends, sizes)], pa.binary())
                yield pa.record_batch([*map(part.column, PLACE), sets], names=[*PLACE, "grams"])

    facts = written(docs.mapInArrow(rows, "doc_id long, row_key long, n_shingles long, set_name long"), "ngram-sets")
    by_token = Window.partitionBy("token")
    near = (docs.select("text").mapInArrow(tokens, "token long, name long")
            .withColumn("low", F.min("name").over(by_token)).filter("name > low")
            .select(F.col("name").alias("a"), F.col("low").alias("b")))
    sets = facts.filter("set_name is not null").groupBy(F.col("set_name").alias("name")).agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.min("row_key").alias("row_key"),
        F.count("*").alias("weight"))
    members = written(connected_components(near).withColumnRenamed("node", "name").join(sets, "name"), "neighbours")
    shares = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_NGRAMS).alias("blocks"))
    total = members.agg(F.count("*").alias("sets"), F.coalesce(F.sum("n"), F.lit(0)).alias("ngrams")).first()
    # Small neighbourhoods share a task; a large one has a task for each pair of its blocks.
    placed = members.join(shares, "component").withColumns({
        "own": F.pmod(F.xxhash64("name"), "blocks"),
        "home": F.when(F.col("blocks") > 1, F.col("component"))
        .otherwise(F.pmod(F.xxhash64("component"), F.lit(total.ngrams // BLOCK_NGRAMS + 1)))}).select(*PLACE)
    # One text for each set. Beyond the bound, the texts are shuffled to the sets instead.
    wanted = F.broadcast(placed) if total.sets <= MOST_BROADCAST else placed
    grams = docs.select("row_key", "text").join(wanted, "row_key").select(*PLACE, "text").mapInArrow(
        full_sets, T.StructType([*placed.schema, T.StructField("grams", T.BinaryType())]))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    links = written(grams.withColumn("other", other)
                    .groupBy(F.col("blocks") > 1, "home", F.least("own", "other"), F.greatest("own", "other"))
                    .applyInArrow(_link_block(percent), "a long, b long, n long"), "set-links")
    counts = links.groupBy(F.col("a").alias("name")).agg(F.sum("n").alias("links"))
    groups = connected_components(links.filter("b is not null").select("a", "b")).withColumnRenamed("node", "name")
    ids = groups.join(sets, "name").groupBy("component").agg(F.min("doc_id").alias("low_id"))
    lowest = sets.join(groups, "name", "left").join(ids, "component", "left").join(counts, "name", "left").select(
        F.col("name").alias("set_name"), F.coalesce("component", "name").alias("group_name"),
        F.coalesce("low_id", "doc_id").alias("low_id"),
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    return (facts.join(written(lowest, "groups"), "set_name", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("set_name").isNull(), F.col("doc_id")).otherwise(F.col("low_id")).alias("component_id"),
                    F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), "group_name", "row_key"))


def _row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col).cast("long"), F.col(text_col))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                           percent: int = 75) -> DataFrame:
    """One row of each group of similar documents, the one with the smallest id; columns unchanged.

    Texts without words are similar to nothing, so all of them stay.
    """
    groups = similar_document_groups(docs, id_col, text_col, size, percent)
    first = groups.filter(F.col("group_name").isNotNull() & F.col("doc_id").eqNullSafe(F.col("component_id")))
    first = first.groupBy("group_name").agg(F.min("row_key").alias("_row_key")).select("_row_key")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    has_words = F.coalesce(F.col(text_col).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = (docs.filter(has_words).withColumn("_row_key", _row_key(id_col, text_col))
            .join(first, "_row_key", "left_semi").dropDuplicates(["_row_key"]).select(*columns))
    return kept.unionByName(docs.filter(~has_words))
