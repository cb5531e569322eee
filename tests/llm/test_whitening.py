"""Whitening against numpy's dense eigenvectors, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np

from procurelens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, component int"


def spectrum(seed, length, values):
    rng = np.random.default_rng(seed)
    axes = np.linalg.qr(rng.standard_normal((length, length)))[0]
    return axes @ np.diag(values) @ axes.T, axes


def test_eigenpairs_reach_double_precision():
    for seed, values in enumerate([np.linspace(1, 90, 90), np.r_[np.ones(60), 2, 2.001, 2.002, 9], np.r_[np.zeros(40), 5, 5, 5], [3.0]]):
        matrix, _ = spectrum(seed, len(values), values)
        found, vectors = whitening.leading_eigenpairs(lambda v: matrix @ v, len(values), 4, matrix.trace())
        assert np.allclose(found, sorted(values)[::-1][:4], rtol=1e-12, atol=1e-12)
        assert np.abs(matrix @ vectors - found * vectors).max() < 1e-12 * matrix.trace()
        assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-13)


def test_whitened_vectors_equal_the_dense_result(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((500, 12)) * np.linspace(0.1, 3, 12)).astype(np.float32)
    rows = [(i, v.tolist(), "", 1) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0].tolist(), "", 1) for i in range(400)]
    rows += [(2000, None, "", 1), (2001, [None] * 12, "", 1), (2002, [math.nan] * 12, "", 1), (2003, [math.inf] * 12, "", 1), (2004, [1.0], "", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = whitening.whiten(df, 4).collect()

    x = np.floor(256 * vectors.astype(float))
    fit = np.unique(x, axis=0)
    n, centred = len(fit), fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    expected = (x - fit.mean(axis=0)) @ axes[:, :4] / np.sqrt(values[:4])
    got = np.zeros((500, 4))
    for row in found:
        if row["vec_id"] < 500:
            got[row["vec_id"], row["component"] - 1] = row["whitened"]
    signs = np.sign((got * expected).sum(axis=0))
    assert np.allclose(got * signs, expected, atol=1e-10)
    assert len(found) == 4 * 900 and {r["vec_id"] for r in found if r["vec_id"] >= 500} == set(range(1000, 1400))
    for row in found:
        assert row["n"] == n and row["identity_error"] < 1e-10
        assert math.isclose(row["explained"], values[row["component"] - 1] / values.sum(), rel_tol=1e-10)
        whole = [int(v) for v in x[row["vec_id"] if row["vec_id"] < 500 else 0]]
        assert row["deviation"] == sum((n * v - int(s)) ** 2 for v, s in zip(whole, fit.sum(axis=0)))


def test_vectors_that_do_not_vary(spark):
    flat = spark.createDataFrame([(i, [1.0, float(i % 3)], "", 1) for i in range(30)], SCHEMA)
    assert {r["component"] for r in whitening.whiten(flat).collect()} == {1}
    assert whitening.whiten(flat.where("vec_id % 3 = 0")).count() == 0
    assert whitening.whiten(flat.limit(0)).count() == 0
