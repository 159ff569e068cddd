"""Whitening and its eigenvalue updates against a plain eigendecomposition."""

import numpy as np
import pytest

from meridian.llm import whitening


@pytest.mark.parametrize("dims, n", [(1, 4), (6, 3), (12, 200)])
def test_updates_and_merges_equal_the_whole_decomposition(dims, n):
    rng = np.random.default_rng(dims)
    rows = rng.integers(-50, 50, (n, dims)) * (1 + np.arange(dims) % 3)
    rows[:, dims // 2] = rows[:, 0]  # equal and constant dimensions leave equal eigenvalues
    rows[:, -1] = 7
    one, two = whitening.Spectrum(dims), whitening.Spectrum(dims)
    for k, row in enumerate(rows):
        (one if k % 3 else two).add(row.astype(float))
    one.merge(whitening.Spectrum.of(two.row(0)))
    away = rows - rows.mean(0)
    scatter = away.T @ away
    size = max(1.0, np.abs(scatter).max())
    assert one.n == n and np.allclose(one.mean, rows.mean(0))
    assert np.abs(one.basis * one.values @ one.basis.T - scatter).max() < 1e-12 * size
    assert np.abs(one.basis.T @ one.basis - np.eye(dims)).max() < 1e-12


def test_roots_next_to_a_pole_keep_their_digits():
    poles, weights = np.array([0.0, 1.0, 1.0 + 1e-9, 5.0]), np.array([1e-18, 0.5, 1e-14, 2.0])
    away = whitening.secular_roots(poles, weights)
    assert np.abs(1 + (weights[:, None] / away).sum(0)).max() < 1e-6
    roots = poles[:, None] - away
    assert (roots.diagonal() >= poles).all() and (roots.diagonal()[:-1] <= poles[1:]).all()


def rows_of(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, v array<double>")


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) + 100
    odd = [None, [], [1.0, None, 2.0, 3.0, 4.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    rows = rows_of(spark, [*vectors.tolist(), *odd]).repartition(5)
    model = whitening.fit(rows, "v")
    assert model.n == 300 and (np.diff(model.variance) <= 0).all()
    assert np.allclose(model.variance, np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1])
    found = {r.vec_id: r.whitened for r in whitening.whiten(rows, "v", model, 3).collect()}
    assert len(found) == 306 and all(found[300 + i] is None for i in range(len(odd)))
    white = np.array([found[i] for i in range(300)])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(3)).max() < 1e-9
    assert whitening.identity_error(rows, "v", model, 3) < 1e-9


def test_without_vectors_or_variance(spark):
    assert whitening.fit(rows_of(spark, [None, []]), "v") is None
    same = rows_of(spark, [[1.0, 2.0]] * 3).withColumnRenamed("vec_id", "whitened")
    model = whitening.fit(same, "v")
    out = whitening.whiten(same, "v", model, 4)
    assert out.columns == ["v", "whitened"] and {tuple(r.whitened) for r in out.collect()} == {(0.0, 0.0)}
    assert whitening.identity_error(same, "v", model, 4) == 0.0
