"""Components, variances and exact deviations of whitened embeddings."""

from fractions import Fraction

import numpy as np
import pytest

from firmlake.llm.whitening import orthogonal_columns, pivoted_cholesky, whitened


def _rows(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")


def test_equals_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) * 0.3).astype(np.float32)
    rows = vectors.tolist() + vectors[:50].tolist() * 3
    got = whitened(_rows(spark, rows), 5).toPandas()
    x = np.floor(np.array(rows, np.float64) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    mean = fit.mean(axis=0)
    values, parts = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, parts = values[::-1][:5], parts[:, ::-1][:, :5]
    expected = (x - mean) @ parts / np.sqrt(values)
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert table.shape == (450, 5)
    signs = np.sign((table * expected).sum(axis=0))
    assert np.allclose(table * signs, expected, atol=1e-8)
    assert np.allclose(got.explained[:5], values / np.trace(np.cov(fit.T, bias=True)), rtol=1e-9)
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9
    n, sums = len(fit), fit.sum(axis=0)
    assert got.n[0] == n
    exact = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in x]
    assert got[got.component == 1].sort_values("vec_id").deviation.tolist() == exact


def test_small_variances_keep_their_accuracy():
    scales = 10.0 ** -np.arange(8)
    mixed = np.linalg.qr(np.random.default_rng(1).normal(size=(8, 8)))[0]
    matrix = np.diag(scales) @ (mixed @ np.diag(np.arange(1.0, 9.0)) @ mixed.T) @ np.diag(scales)
    columns = orthogonal_columns(pivoted_cholesky(matrix))
    exact = [[Fraction(float(v)) for v in row] for row in matrix]
    determinant = Fraction(1)
    for k in range(8):  # Gaussian elimination in fractions
        determinant *= exact[k][k]
        for i in range(k + 1, 8):
            ratio = exact[i][k] / exact[k][k]
            exact[i] = [a - ratio * b for a, b in zip(exact[i], exact[k])]
    assert np.prod((columns**2).sum(axis=0)) == pytest.approx(float(determinant), rel=1e-9)
    assert np.allclose(columns @ columns.T, matrix, rtol=1e-9, atol=0)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    flat = [[1.0, 1.0, 0.5], [2.0, 2.0, 0.5], None, [], [None, 1.0, 1.0], [nan, 0.0, 0.0], [inf, 0.0, 0.0], [1.0, 1.0, 0.5]]
    got = whitened(_rows(spark, flat)).toPandas()
    assert got.vec_id.tolist() == [0, 1, 7] and got.component.tolist() == [1, 1, 1]
    assert np.allclose(np.abs(got.whitened), 1.0) and np.allclose(got.explained, 1.0)
    assert whitened(_rows(spark, [[1.0, 2.0]] * 4)).count() == 0
    assert whitened(_rows(spark, [None])).count() == 0


def test_vectors_of_different_lengths_are_refused(spark):
    with pytest.raises(ValueError):
        whitened(_rows(spark, [[1.0, 2.0], [3.0]]))
