"""Whitening against numpy's dense eigensolver."""

import numpy as np
import pytest

from stocktally.llm.whitening import fit_whitening, leading_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, x string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "other") for i, v in enumerate(vectors)], SCHEMA)


def grid(vectors):
    return np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 1_000_000


@pytest.mark.parametrize("size, rank", [(1, 1), (12, 12), (60, 60), (200, 30)])
def test_eigenpairs_equal_a_dense_solver(size, rank):
    rng = np.random.default_rng(size)
    half = rng.standard_normal((size, rank)) * np.linspace(1, 2, rank)
    matrix = half @ half.T
    values, vectors = leading_eigenpairs(lambda block: matrix @ block, size, 8)
    dense = np.linalg.eigvalsh(matrix)[::-1][:8]
    assert np.allclose(values, dense, rtol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * dense[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_whitened_vectors_equal_a_dense_computation(spark):
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((300, 20)) * np.linspace(0.5, 4, 20)).tolist()
    odd = [None, [None] + [1.0] * 19, [float("nan")] * 20, [float("inf")] + [0.0] * 19]
    rows = table(spark, good + good[:50] + odd + [good[0]] * 100)
    fitted = fit_whitening(rows, components=16)
    x = grid(good)
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    assert fitted.n == len(fit) and fitted.identity_error < 1e-9
    assert np.allclose(fitted.values, values, rtol=1e-12)
    assert fitted.trace == pytest.approx(np.square(centred).sum() / len(fit), rel=1e-12)

    got = {r.vec_id: r for r in whiten(rows, fitted).collect()}
    assert len(got) == 450 and not set(range(350, 354)) & set(got)
    expected = (x - fit.mean(axis=0)) @ vectors / np.sqrt(values)
    found = np.array([got[i].whitened for i in range(300)])
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-8)
    away = [[int(v) for v in row] for row in len(fit) * x - fit.sum(axis=0)]
    assert [got[i].deviation for i in range(300)] == [sum(v * v for v in row) for row in away]


def test_few_or_equal_vectors_have_no_more_components_than_directions(spark):
    assert len(fit_whitening(table(spark, [[1.0, 2.0]] * 5)).values) == 0
    line = table(spark, [[float(i), 2.0 * i, 0.0] for i in range(9)])
    fitted = fit_whitening(line)
    assert len(fitted.values) == 1
    assert all(len(r.whitened) == 1 for r in whiten(line, fitted).collect())


@pytest.mark.parametrize("vectors", [[], [None, None]])
def test_tables_without_usable_vectors(spark, vectors):
    rows = table(spark, vectors)
    assert whiten(rows, fit_whitening(rows)).collect() == []
