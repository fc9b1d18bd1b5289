"""Whitening of vectors against a dense calculation in numpy."""

import numpy as np
import pytest

from cinerank.llm.whitening import fixed_point, whiten_vectors
from pyspark.sql import functions as F

SCHEMA = "key long, v array<double>, index int, component string"


def rows(vectors):
    return [(k, v, 1, "clashing name") for k, v in enumerate(vectors)]


@pytest.mark.parametrize("block_bytes", [4 << 20, 240])
def test_matches_numpy(spark, monkeypatch, block_bytes):
    monkeypatch.setattr("cinerank.llm.whitening.BLOCK_BYTES", block_bytes)  # many blocks of few rows
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 5).tolist()
    vectors += [vectors[0]] * 90  # repeated rows
    odd = [None, [], [1.0, None] + [1.0] * 4, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    table = spark.createDataFrame(rows(vectors + odd), SCHEMA).repartition(7)
    got = whiten_vectors(table.withColumn("v", fixed_point(F.col("v"), 1000, 7)), "key", "v", 4).toPandas()
    x = np.floor(np.array(vectors) * 1000).astype(np.int64) + 7
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    white = got.pivot(index="id", columns="component", values="whitened").sort_index()
    assert list(white.index) == list(range(len(x))) and list(white.columns) == [1, 2, 3, 4]
    signs = np.sign((white.to_numpy() * want).sum(0))
    np.testing.assert_allclose(white.to_numpy() * signs, want, atol=1e-8)
    first = got[got.component == 1].sort_values("id")
    assert [int(d) for d in first.deviation] == ((len(x) * x - x.sum(0)) ** 2).sum(1).tolist()
    np.testing.assert_allclose(got.groupby("component").explained.first(), values[::-1][:4] / values.sum(), rtol=1e-9)
    assert (got.n == len(x)).all() and got.identity_error.max() < 1e-9


def test_lengths_constant_directions_and_empty_tables(spark):
    vectors = [[0, 0, 5], [2, 1, 5], [0, 3, 5], [1, 1], [3, 9], None, [7], [7]]
    table = spark.createDataFrame([(f"k{i}", v) for i, v in enumerate(vectors)], "key string, v array<long>")
    got = {(r.id, r.component, r.n) for r in whiten_vectors(table, "key", "v").collect()}
    # The third entry never varies, two vectors span one direction, and equal ones none.
    assert got == {(f"k{i}", c, 3) for i in range(3) for c in (1, 2)} | {("k3", 1, 2), ("k4", 1, 2)}
    assert whiten_vectors(table.limit(0), "key", "v").collect() == []
