"""Whitened embeddings and their eigenvectors against numpy's own decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from reelstat.llm import eigen, whitening

VECTORS = "vec_id long, embedding array<float>, row string"


def test_eigenvectors_of_many_kinds_of_matrices():
    random = np.random.default_rng(3)
    flat, falling = random.standard_normal((2000, 64)), random.standard_normal((1000, 150)) * 0.9 ** np.arange(150)
    for matrix in (flat.T @ flat / 2000, falling.T @ falling / 1000, np.eye(10), np.zeros((6, 6)), np.array([[2.0]]), np.diag([3.0, 3, 3, 1, 0, 0, 0]), np.diag([5.0, *[0] * 20])):
        values, vectors = eigen.leading(lambda x: matrix @ x, len(matrix), 4)
        assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:4], rel=1e-12, abs=1e-12)
        assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-13 * max(values[0], 1)
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def test_minres_solves_each_column():
    random = np.random.default_rng(1)
    matrix, right = random.standard_normal((12, 12)), random.standard_normal((12, 3))
    matrix = matrix + matrix.T  # indefinite
    assert matrix @ eigen.minres(lambda x: matrix @ x, right, 12) == pytest.approx(right, abs=1e-6)


def test_whitened_rows(spark):
    random = np.random.default_rng(2)
    vectors = (random.standard_normal((300, 9)) * [5, 4, 3, 2, 1, 1, 1, 1, 1]).astype(np.float32)
    vectors[100:250] = vectors[0]  # a large group of copies counts once
    odd = [None, [], [None] * 9, [float("nan")] * 9, [float("inf")] * 9, [1.0] * 8]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    found = whitening.whitened(spark, spark.createDataFrame(rows, VECTORS), "embedding", 4).select("row.vec_id", "*").orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in found] == [(i, c) for i in range(300) for c in (1, 2, 3, 4)]
    x = np.floor(vectors.astype(float) * 256).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centred = distinct - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = (x - sums / n) @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])
    got = np.array([r.whitened for r in found]).reshape(-1, 4)
    assert np.abs(got) == pytest.approx(np.abs(want), abs=1e-9) and np.abs(got.T @ want / np.linalg.norm(want, axis=0) ** 2 - np.diag(np.sign((got * want).sum(0)))).max() < 1
    assert [int(r.deviation) for r in found[::4]] == [int(((n * v - sums) ** 2).sum()) for v in x]
    assert {r.n for r in found} == {n} and found[0].identity_error < 1e-12
    assert [r.explained for r in found[:4]] == pytest.approx(values[:-5:-1] / values.sum())


def test_squared_distances_beyond_64_bits():
    x, sums = np.array([[5, -7], [1 << 20, 3]]), np.array([11, 13])
    for n in (3, 1 << 40):
        assert whitening._squared(x, n, sums).tolist() == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for v in x]


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], None) for i in range(5)], VECTORS)
    assert whitening.whitened(spark, same, "embedding", 4).count() == 0
    assert whitening.whitened(spark, same.limit(0), "embedding", 4).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], None) for i in range(5)], VECTORS)
    assert {r.component for r in whitening.whitened(spark, line, "embedding", 4).collect()} == {1}
