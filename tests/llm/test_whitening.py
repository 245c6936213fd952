"""Embedding whitening against numpy on small made-up vectors."""

import math

import numpy as np
import pytest

from llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int"


def test_polynomial_and_roots(spark):
    rng = np.random.default_rng(1)
    a = rng.integers(-9, 9, (7, 4)).tolist()
    matrix = [[sum(x * y for x, y in zip(r, s)) for s in a] for r in a]  # rank 4, so three roots are 0
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial[:3] == [0, 0, 0] and polynomial[7] == 1 and -polynomial[6] == sum(matrix[i][i] for i in range(7))
    roots = whitening.largest_roots(polynomial, 9)
    assert list(map(float, roots)) == pytest.approx(np.linalg.eigvalsh(np.array(matrix, dtype=float))[::-1][:4])
    assert list(map(float, whitening.largest_roots(polynomial, 2))) == pytest.approx(list(map(float, roots[:2])))


def test_close_and_repeated_roots():
    roots = [10**12 + 1, 10**12, 10**12, 7, 0]
    polynomial = [1]
    for r in roots:
        polynomial = [a - r * b for a, b in zip([0, *polynomial], [*polynomial, 0])]
    assert [whitening.roots_above(polynomial, 2 * x + 1, 1) for x in (10**12, 10**12 - 1, 0)] == [1, 3, 4]
    assert list(map(round, whitening.largest_roots(polynomial, 5))) == roots[:4]
    matrix = [[r if i == j else 0 for j in range(5)] for i, r in enumerate(roots)]
    vectors = whitening.eigenvectors(matrix, whitening.largest_roots(polynomial, 4))
    assert np.abs(vectors.T @ vectors - np.eye(4)).max() < 1e-15
    assert np.abs(np.array(matrix, dtype=float) @ vectors - vectors * roots[:4]).max() < 1e-3


def test_whitened_rows(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 20)) * np.linspace(1, 3, 20)).astype(np.float32).tolist()
    odd = [None, [], [1.0], [math.nan] * 20, [math.inf] + [0.0] * 19, [None] + [0.0] * 19]
    rows = [(k, v, 1) for k, v in enumerate(vectors + vectors[:40] + odd)]
    got = whitening.whitened(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    x = np.floor(np.array(vectors) * 64).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 340 * 16 and {r.n for r in got} == {n} and got[0].identity_error < 1e-9
    for r in got:
        row = x[r.vec_id % 300]
        want = (row - total / n) @ axes[:, -r.component] / values[-r.component] ** 0.5
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-8)
        assert r.explained == pytest.approx(values[-r.component] / values.sum()) and r.deviation == ((n * row - total) ** 2).sum()


@pytest.mark.parametrize("vectors, rows", [([], 0), ([None], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [3.0, 5.0]], 2), ([[1e30, 0.0], [0.0, 3e38]], 2)])
def test_few_vectors(spark, vectors, rows):
    assert whitening.whitened(spark.createDataFrame([(k, v, 0) for k, v in enumerate(vectors)], SCHEMA)).count() == rows
