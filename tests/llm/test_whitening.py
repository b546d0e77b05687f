"""Whitening against plain numpy over all vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from nimbus.llm.whitening import Spectrum, whitened, whitened_embeddings
from nimbus.sources.tables import read_table


def check(rows, vectors: dict[int, list[int]], components: int) -> None:
    ids = sorted(vectors)
    x = np.array([vectors[i] for i in ids], dtype=object)
    n, total = len(ids), x.sum(axis=0)
    centred = (x * n - total).astype(float) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    got = np.full((n, components), np.nan)
    for r in rows:
        k = ids.index(r["vec_id"])
        got[k, r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["identity_error"] <= 1e-6
        assert r["deviation"] == sum((n * v - t) ** 2 for v, t in zip(x[k], total))
        assert math.isclose(r["explained"], values[r["component"] - 1] / centred.var(axis=0).sum(), rel_tol=1e-9)
    assert len(rows) == got.size and np.abs(got.T @ got / n - np.eye(components)).max() < 1e-6
    want = centred @ axes / np.sqrt(values)
    signs = np.sign((want * got).sum(axis=0))
    assert np.abs(got * signs - want).max() < 1e-6


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_embeddings(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = read_table(spark, folder, "embeddings").collect()
    vectors = {r["vec_id"]: [math.floor(64 * v) + 1_000_000 for v in r["embedding"]] for r in rows if r["embedding"] and all(v is not None and math.isfinite(v) for v in r["embedding"])}
    check(whitened_embeddings(spark, folder).collect(), vectors, 32)


def test_large_values_and_unusable_rows(spark):
    dice = np.random.default_rng(3)
    vectors = {k: [int(v) for v in dice.integers(-9, 9, 3) * [1, 1 << 12, 1 << 40]] for k in range(60)}
    rows = [*vectors.items(), (100, None), (101, []), (102, [1, None, 2]), (103, [1, 2])]
    small = {k: v[:2] for k, v in vectors.items()}
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, x array<long>").repartition(3)
    check(whitened(frame([*small.items(), *rows[60:63]]), 2).collect(), small, 2)
    # the smallest variance is lost next to one 2**80 times as large
    wide = whitened(frame(rows)).collect()
    assert {r["component"] for r in wide} == {1} and {r["vec_id"] for r in wide} == set(vectors)
    total = [sum(v[d] for v in vectors.values()) for d in range(3)]
    assert next(r for r in wide if r["vec_id"] == 5)["deviation"] == sum((60 * v - t) ** 2 for v, t in zip(vectors[5], total))


def test_equal_vectors_have_no_components(spark):
    frame = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id long, x array<long>")
    assert whitened(frame).collect() == [] and whitened(frame.limit(0)).collect() == []
    line = spark.createDataFrame([(k, [k, 2 * k, 7]) for k in range(9)], "vec_id long, x array<long>")
    assert {(r["component"], round(r["explained"], 9)) for r in whitened(line).collect()} == {(1, 1.0)}


@pytest.mark.parametrize("values", [[3, 3, 3, 1, 0, 0], [5, 4.9999999999, 4.9999999998, 2, 1], [1e9, 1, 1e-3], [7], [0, 0]])
def test_eigenvalues_that_lie_close(values):
    n = len(values)
    axes, _ = np.linalg.qr(np.random.default_rng(n).standard_normal((n, n)))
    matrix = axes @ np.diag(values) @ axes.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = Spectrum(matrix).leading(n)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-12 * max(1, values[0]) * n)
    assert np.abs(vectors.T @ vectors - np.eye(n)).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-12 * max(1, values[0]) * n
