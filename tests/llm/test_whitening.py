"""Components and deviations against the eigenvectors of the whole covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from skyfold.llm.whitening import Whitening, bidiagonalize, fit_whitening, fixed_point, whiten

SCHEMA = "vec_id long, embedding array<float>"


def test_small_matrix_has_the_same_singular_values():
    rng = np.random.default_rng(2)
    spread = np.array([9.0, 5.0, 5.0, 5.0, 2.0, 1.0, 1.0, 0.5])  # equal ones too
    left, right = np.linalg.qr(rng.standard_normal((50, 8)))[0], np.linalg.qr(rng.standard_normal((8, 8)))[0]
    X = left * spread @ right.T
    V, B = bidiagonalize(lambda z: (X.T @ (X @ z), float((X @ z) @ (X @ z))), 8)
    assert np.allclose(V.T @ V, np.eye(8), atol=1e-13)
    assert np.allclose(np.linalg.svd(B)[1], spread, atol=1e-12)
    assert np.allclose(np.triu(np.tril(B, 1)), B)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors with a few strong directions, repeated ones and unusable ones."""
    rng = np.random.default_rng(4)
    x = (rng.standard_normal((700, 12)) * np.linspace(3, 0.2, 12) @ rng.standard_normal((12, 12)) / 3).astype("f4")
    good = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, x[0].tolist()) for i in range(300)] + [(5, x[5].tolist())]
    odd = [None, [None] + [0.5] * 11, [float("nan")] * 12, [float("inf")] * 12, [float("-inf")] + [0.0] * 11]
    return good, [(2000 + i, v) for i, v in enumerate(odd)]


def test_agrees_with_the_covariance_matrix(spark, rows):
    good, odd = rows
    vectors = fixed_point(spark.createDataFrame(good + odd, SCHEMA).repartition(5))
    fit = fit_whitening(vectors)
    x = {i: np.floor(256 * np.array(v)).astype("i8") for i, v in good}
    distinct = np.unique(np.array(list(x.values())), axis=0)
    assert fit.n == len(distinct) and (fit.sums == distinct.sum(0)).all()
    values, directions = np.linalg.eigh(np.cov(distinct.T.astype(float), bias=True))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    assert fit.variances == pytest.approx(values, rel=1e-10)
    assert fit.total_variance == pytest.approx(distinct.var(0).sum(), rel=1e-12)
    assert np.abs((fit.components * directions).sum(0)) == pytest.approx(np.ones(4), abs=1e-12)
    assert fit.identity_error < 1e-9
    found = whiten(vectors, fit).collect()
    assert len(found) == 4 * len(good)
    sign = np.sign((fit.components * directions).sum(0))
    for r in found:
        offset = x[r.vec_id] - distinct.mean(0)
        c = r.component - 1
        assert r.whitened == pytest.approx(sign[c] * offset @ directions[:, c] / np.sqrt(values[c]), abs=1e-9)
        assert r.deviation == sum(int(d) ** 2 for d in fit.n * x[r.vec_id] - fit.sums)


def test_tables_without_deviation(spark):
    for vectors in ([], [(1, None)], [(1, [])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        table = fixed_point(spark.createDataFrame(vectors, SCHEMA))
        fit = fit_whitening(table)
        assert fit is None or whiten(table, fit).collect() == []
    short = fixed_point(spark.createDataFrame([(1, [1.0]), (2, [0.0, 1.0]), (3, [0.0, 0.0, 0.0])], SCHEMA))
    assert whiten(short, fit_whitening(short)).count() == 6  # three points spread along two directions


def test_deviations_beyond_a_long_are_null(spark):
    table = spark.createDataFrame([(1, [2**40]), (2, [3])], "vec_id long, x array<long>")
    fit = Whitening(10, np.array([7]), np.ones((1, 1)), np.ones(1), 1.0, 0.0)
    assert {r.vec_id: r.deviation for r in whiten(table, fit).collect()} == {1: None, 2: 23**2}
