"""Near-duplicate vectors by balanced binary codes and several Hamming tables.

1. On a bounded sample of the distinct vectors of each length, principal axes are rotated until
   the signs along them lose least (iterative quantisation). Each vector's signs are its code.
2. The code is cut into parts, each with a table of its own. Two vectors of one label and length
   meet in a table if that part is equal; close vectors differ in few bits, so some part nearly
   always is. Parts grow with the number of vectors, which keeps the buckets small. Pairs just as
   close as links must be are made from the sample, and further rotations add tables until nearly
   all of them meet: vectors that share a strong direction need more tables than others.
3. Vectors that meet are compared by cosine on the original values. A pair that meets in
   several tables counts in the first.

Equal vectors are one vector with a weight. Crowded buckets are cut into blocks, and each
pair of blocks is compared on its own. Tasks return sums and the links of a spanning forest,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.components import connected_components, spanning_links
from cinerank.llm.tables import written

SAMPLE_VECTORS = 20_000
ROTATIONS = 50
CODE_BITS = 64
#: Bits of a part for small tables.
PART_BITS = 8
#: Share of the pairs with the least cosine that must meet, and how many are tried.
RECALL = 0.95
PROBES = 5000
#: Rotations after which parts become shorter instead.
MOST_CODES = 8
BLOCK_VECTORS = 1024
#: Rows, about, that one task compares.
TASK_VECTORS = 20_000


@dataclass
class Codes:
    """Signs along ``axes`` from ``centre``, and the signs that make up each part."""

    centre: np.ndarray
    axes: np.ndarray
    parts: list[np.ndarray]

    def of(self, unit: np.ndarray) -> np.ndarray:
        """(vector, table) parts of the codes of unit vectors, as integers."""
        signs = (unit - self.centre) @ self.axes >= 0
        return np.stack([signs[:, p] @ (1 << np.arange(len(p))) for p in self.parts], axis=1).astype(np.int32)


def balanced_axes(flat: np.ndarray, seed: int) -> np.ndarray:
    """A rotation of centred vectors after which their signs lose least."""
    bits = flat.shape[1]
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))
    for _ in range(ROTATIONS):
        u, _, v = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (u @ v).T
    return turn


def close_pairs(sample: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of unit vectors with that cosine, each apart in the direction of another vector of the sample."""
    rng = np.random.default_rng(0)
    one, other = sample[rng.integers(0, len(sample), (2, PROBES))]
    away = other - one * (one * other).sum(1, keepdims=True)
    size = np.linalg.norm(away, axis=1)
    one, away = one[size > 1e-6], away[size > 1e-6] / size[size > 1e-6, None]
    return one, cosine * one + np.sqrt(1 - cosine ** 2) * away


def learn_codes(sample: np.ndarray, cosine: float, part_bits: int = PART_BITS) -> Codes:
    """Balanced codes for unit vectors like the sample's, in as many parts as ``RECALL`` takes."""
    centre = sample.mean(0)
    x = sample - centre
    bits = min(CODE_BITS, x.shape[1])
    _, axes = np.linalg.eigh(x.T @ x)
    axes = axes[:, ::-1][:, :bits]
    one, other = close_pairs(sample, cosine)
    turns: list[np.ndarray] = []
    while part_bits:
        cuts = np.array_split(np.arange(bits), max(1, bits // part_bits))
        missed = np.ones(len(one), bool)
        for k in range(MOST_CODES):
            if k == len(turns):
                turns.append(axes @ balanced_axes(x @ axes, k + 1))
            code = Codes(centre, turns[k], cuts)
            missed &= (code.of(one) != code.of(other)).all(1)
            if missed.sum() <= (1 - RECALL) * len(missed):
                return Codes(centre, np.concatenate(turns[:k + 1], axis=1), [p + j * bits for j in range(k + 1) for p in cuts])
        part_bits //= 2
    return Codes(centre, axes, [np.arange(0)])  # nothing tells close vectors apart from others: all of them meet


def _compare(least: float):
    """Compare the rows of each bucket: weights of linked vectors, and links to join groups."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("bucket", "i", "j", "name")])
        name, weight, block, i, j, part = (table[c].to_numpy() for c in ("name", "weight", "block", "i", "j", "part"))
        code = np.frombuffer(b"".join(table["code"].to_pylist()), np.int32).reshape(len(name), -1)
        unit = np.frombuffer(b"".join(table["unit"].to_pylist()), np.float64).reshape(len(name), -1)
        group = np.stack([table["bucket"].to_numpy(), i, j])
        cuts = np.flatnonzero(np.r_[True, (group[:, 1:] != group[:, :-1]).any(0), True])
        out = []
        for x, y in zip(cuts[:-1], cuts[1:]):
            if y - x < 2:
                continue
            left, right = x + np.flatnonzero(block[x:y] == i[x]), x + np.flatnonzero(block[x:y] == j[x])
            a, b = np.nonzero(unit[left] @ unit[right].T >= least)
            a, b = left[a], right[b]
            keep = (a < b) if i[x] == j[x] else np.ones(len(a), bool)
            if part[x]:
                keep &= ~(code[a, :part[x]] == code[b, :part[x]]).any(1)
            a, b = a[keep], b[keep]
            if len(a):
                links = np.bincount(a - x, weight[b], y - x) + np.bincount(b - x, weight[a], y - x)
                some = np.flatnonzero(links)
                low, high = spanning_links(a - x, b - x, y - x)
                out.append((np.r_[name[x:y][some], name[x:y][high]], np.r_[np.full(len(some), -1), name[x:y][low]],
                            np.r_[links[some], np.zeros(len(high))].astype(np.int64)))
        a, b, n = (np.concatenate(c) for c in zip(*out)) if out else [np.zeros(0, np.int64)] * 3
        return pa.table({"a": a.astype(np.int64), "b": pa.array(b.astype(np.int64), mask=n > 0), "n": n})
    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id, kept.

    ``n_links`` counts the other rows of the label with a cosine of at least ``least``;
    ``component_id`` is the smallest id that links lead to, the row's own included, and
    ``kept`` marks the row that has it. Vectors that are null or zero, hold null or
    non-finite values, or have no label link with nothing; others link with vectors of their
    own length. Rows without id take part; a group of only such rows has a null component_id,
    and none of them is kept. Repeated rows are links of each other. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"),
                          F.col(label_col).alias("label"))
    sound = (F.col("label").isNotNull() & F.exists("v", lambda x: x != 0)
             & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = rows.withColumn("name", F.when(F.coalesce(sound, F.lit(False)), F.abs(F.xxhash64("label", "v"))))
    named = rows.filter("name is not null")
    single = written(named.groupBy("name").agg(
        F.count("*").alias("weight"), F.min("vec_id").alias("low"), F.first("label").alias("label"), F.first("v").alias("v")), "vectors")
    sizes = {r.size: r["count"] for r in single.groupBy(F.size("v").alias("size")).count().collect()}
    if not sizes:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.col("vec_id").isNotNull().alias("kept"))
    learned = {}
    for size, count in sizes.items():
        sample = single.filter(F.size("v") == size).select("v", "name").orderBy("name").limit(SAMPLE_VECTORS).collect()
        part_bits = max(PART_BITS, int(count // BLOCK_VECTORS).bit_length())
        learned[size] = learn_codes(_unit(np.array([r.v for r in sample])), least, part_bits)
    shared = spark.sparkContext.broadcast(learned)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("v").value_lengths().to_numpy()
            for size in np.unique(lengths).tolist():
                some = batch.filter(pa.array(lengths == size))
                unit = _unit(some.column("v").flatten().to_numpy().reshape(-1, size))
                code = shared.value[size].of(unit)
                raw, own = [x.tobytes() for x in unit], [x.tobytes() for x in code]
                for part in range(code.shape[1]):
                    yield pa.record_batch([some.column("name"), some.column("weight"), some.column("label"),
                                           pa.array(np.full(len(raw), size, np.int32)),
                                           pa.array(np.full(len(raw), part, np.int32)), pa.array(code[:, part]),
                                           pa.array(own, pa.binary()), pa.array(raw, pa.binary())],
                                          names=["name", "weight", "label", "size", "part", "bits", "code", "unit"])

    kind = single.schema["label"].dataType.simpleString()
    found = single.select("name", "weight", "label", "v").mapInArrow(
        index, f"name long, weight long, label {kind}, size int, part int, bits int, code binary, unit binary")
    found = written(found.withColumn("bucket", F.xxhash64("label", "size", "part", "bits")), "hamming-tables")
    blocks = found.groupBy("bucket").agg(F.count("*").alias("n")).select("bucket", "n", F.ceil(F.col("n") / BLOCK_VECTORS).alias("blocks"))
    tasks = blocks.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] // TASK_VECTORS + 1
    spread = (found.join(blocks.drop("n"), "bucket").withColumn("block", F.pmod(F.xxhash64("name"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
              .withColumn("task", F.pmod(F.xxhash64("bucket", "i", "j"), F.lit(tasks))))
    links = written(spread.groupBy("size", "task").applyInArrow(_compare(least), "a long, b long, n long"), "vector-links")
    counts = links.groupBy(F.col("a").alias("name")).agg(F.sum("n").alias("n"))
    groups = connected_components(links.filter("b is not null").select("a", "b")).withColumnRenamed("node", "name")
    lows = groups.join(single, "name").groupBy("component").agg(F.min("low").alias("group_low"))
    facts = (single.select("name", "weight", "low").join(counts, "name", "left").join(groups, "name", "left")
             .join(lows, "component", "left")
             .select("name", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                     F.coalesce("group_low", "low").alias("low")))
    found = rows.drop("v", "label").join(written(facts, "vector-groups"), "name", "left")
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("low"))
    return found.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
                        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # squares can't overflow or vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
