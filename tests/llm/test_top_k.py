"""Exact search against the scores of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from nimbus.llm import top_k as module
from nimbus.llm.top_k import ImpactIndex, nearest_vectors, quantised, top_k
from nimbus.sources.tables import read_table
from pyspark.sql import functions as F


def expected(vectors: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    out = []
    for q, a in queries:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), v) for v, b in vectors if v != q and len(b) == len(a))
        out += [(q, n, v, -s) for n, (s, v) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_nearest_vectors(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = read_table(spark, folder, "embeddings").collect()
    whole = [(r["vec_id"], [math.floor(256 * x) for x in r["embedding"]]) for r in rows if r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    got = nearest_vectors(spark, folder)
    assert sorted(map(tuple, got.collect())) == expected(whole, [v for v in whole if v[0] % 50 == 0], 5)


def test_ties_signs_and_blocks(spark, monkeypatch):
    dice = random.Random(8)
    rows = [(k, [dice.randrange(-3, 4) for _ in range(6)]) for k in range(300)] + [(k, [2, -2, 1, 0, 0, 3]) for k in range(300, 500)]
    rows += [(600, [0] * 6), (601, [1, 2]), (602, [3, 4]), (603, [5])]
    frame = spark.createDataFrame([*rows, (700, None), (None, [1] * 6)], "vec_id long, values array<int>")
    monkeypatch.setattr(module, "BLOCK_VECTORS", 90)
    got = top_k(frame.repartition(3), frame.where("vec_id % 7 = 0 or vec_id >= 600"), k=7)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, [r for r in rows if r[0] % 7 == 0 or r[0] >= 600], 7)
    assert top_k(frame.limit(0), frame.limit(0)).collect() == []


def test_empty_vectors_and_large_components(spark):
    rows = [(1, []), (2, []), (3, [1.0e7, 2.0]), (4, [9.0e6, -1.0]), (5, [-8388608.0, 0.5])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", quantised(F.col("embedding")).alias("values"))
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    assert sorted(map(tuple, top_k(frame, frame).collect())) == expected(whole, whole, 5)
    # products beyond a long end at its range
    far = spark.createDataFrame([(1, [3.0e38]), (2, [3.0e38]), (3, [-3.0e38])], "vec_id long, embedding array<float>")
    far = far.select("vec_id", quantised(F.col("embedding")).alias("values"))
    got = {tuple(r) for r in top_k(far, far.where("vec_id = 1")).collect()}
    assert got == {(1, 1, 2, (1 << 63) - 1), (1, 2, 3, -(1 << 63))}


def test_few_vectors_are_scored_exactly(spark, sf001):
    vectors = np.array([r["embedding"] for r in read_table(spark, sf001, "embeddings").collect()])
    index = ImpactIndex(np.floor(256 * vectors).astype(np.int64))
    rows = np.arange(len(vectors))
    shares = sorted(len(index.possible(index.values[q], 5, rows)) / len(rows) for q in range(0, len(rows), 50))
    assert shares[len(shares) // 2] <= 0.1
