"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.tables import written


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from the lowest member of each group of linked rows to the others."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            rest = np.flatnonzero(label != np.arange(n))
            return label[rest], rest
        label = new


def _to_lowest(pairs: DataFrame) -> DataFrame:
    """Each node's lowest neighbour or itself, beside each of its neighbours."""
    low = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return pairs.join(low, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long); the smallest node names it.

    Each round hangs the larger neighbours of a node, then the smaller ones, onto the
    lowest node known, which shortens paths geometrically. Rounds end when no link changed.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a <> b").distinct(), "links")
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_lowest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _to_lowest(large)
        links = written(small.select("a", F.col("low").alias("b"))
                        .unionByName(small.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                        .distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
