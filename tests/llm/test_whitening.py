"""Whitening against numpy, on vectors made up for the test."""

import numpy as np
import pytest

from vitrine.llm import whitening

SCHEMA = "whitened string, at int, vector array<double>, vec_id long"


def frame(spark, rows):
    return spark.createDataFrame([("own", 1, None if v is None else [None if c is None else float(c) for c in v], i)
                                  for i, v in enumerate(rows)], SCHEMA).repartition(3)


def test_matches_numpy_far_from_zero_and_skips_unusable_vectors(spark):
    rnd = np.random.default_rng(1)
    x = rnd.standard_normal((300, 60)) * np.linspace(3, 1, 60) + 1e5
    odd = [None, [], [None] * 60, [float("nan")] * 60, [float("inf")] * 60, [1.0, 2.0]]
    vectors = frame(spark, [*x, *odd])
    model = whitening.fit(vectors, components=5)
    centred = x - x.mean(axis=0)
    e, u = np.linalg.eigh(centred.T @ centred / len(x))
    assert model.n == len(x)
    assert model.variances == pytest.approx(e[::-1][:5], rel=1e-9)
    assert model.total_variance == pytest.approx(e.sum(), rel=1e-9)
    assert np.abs(np.abs(np.diag(model.components.T @ u[:, ::-1][:, :5])) - 1).max() < 1e-10
    found = whitening.whiten(vectors, model)
    assert found.columns == ["at", "vector", "vec_id", "whitened"]
    got = {r.vec_id: r.whitened for r in found.collect()}
    assert all(got[i] is None for i in range(len(x), len(x) + len(odd)))
    assert np.abs(np.array([got[i] for i in range(len(x))]) - centred @ model.components / np.sqrt(model.variances)
                  ).max() < 1e-9
    assert whitening.identity_error(found) < 1e-9


def test_more_equal_eigenvalues_than_the_block_holds():
    """The search has to widen its block, or equal eigenvalues keep it from finding any of them."""
    spectrum = np.append(np.full(40, 7.0), np.linspace(6.9, 1, 60))
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((100, 100)))[0]
    matrix = turn @ np.diag(spectrum) @ turn.T
    values, vectors = whitening._components(lambda q: matrix @ q, 100, 4, 12, 4)
    assert values == pytest.approx(np.full(4, 7.0), rel=1e-12)
    assert np.abs(matrix @ vectors - 7 * vectors).max() < 1e-8


@pytest.mark.parametrize("rows, n, components", [([], 0, 0), ([None, []], 0, 0), ([[1, 2, 3]] * 4, 4, 0),
                                                 ([[0, 0, 0], [1, 1, 1], [2, 2, 2]], 3, 1)])
def test_vectors_without_variance(spark, rows, n, components):
    vectors = frame(spark, rows)
    model = whitening.fit(vectors)
    assert (model.n, len(model.variances)) == (n, components)
    found = whitening.whiten(vectors, model)
    assert all(r.whitened is None or len(r.whitened) == components for r in found.collect())
    assert whitening.identity_error(found) < 1e-9
