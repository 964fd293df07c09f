"""Decompositions from matrix products against dense solutions, on made-up matrices."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortlens.operators.matrix import RowMatrix, leading_eigenpairs


def rows_of(spark, x):
    return spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "hadm_id long, x array<double>").repartition(5)


def long_of(spark, x):
    return rows_of(spark, x).select("hadm_id", F.posexplode("x").alias("j", "value"))


def factors(seed, n, d, k=2):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(n, k)) @ rng.normal(size=(k, d)) * 2 + rng.normal(size=(n, d)) * rng.uniform(0.5, 2, d) + 3


def test_products_use_centred_rows(spark):
    x = factors(1, 50, 7) + 1e6
    matrix = RowMatrix(rows_of(spark, x))
    vectors = np.random.default_rng(2).normal(size=(7, 3))
    assert matrix.n == 50 and np.allclose(matrix.mean, x.mean(axis=0)) and np.allclose(matrix.variance, x.var(axis=0, ddof=1))
    assert np.allclose(matrix.covariance_times(vectors), np.cov(x, rowvar=False) @ vectors)


@pytest.mark.parametrize("size,rank", [(1, 1), (2, 2), (40, 40), (200, 200), (60, 1), (60, 3)])
def test_eigenpairs_match_a_dense_solution(size, rank):
    rng = np.random.default_rng(size)
    turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
    values = np.r_[np.sort(rng.uniform(1, 2, rank))[::-1], np.zeros(size - rank)]
    dense = turn * values @ turn.T
    found, vectors = leading_eigenpairs(lambda v: dense @ v, size, 2)
    assert np.allclose(found, values[:2], atol=1e-9)
    assert np.allclose(dense @ vectors, vectors * found, atol=1e-9)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-9)


def test_eigenpairs_give_up_openly():
    dense = np.diag(1 + np.arange(3000) / 3e9)
    with pytest.raises(ArithmeticError):
        leading_eigenpairs(lambda v: dense @ v, 3000, 2, passes=3, tolerance=1e-15)


def dense_factors(cov, k, rounds=5000):
    """Plain expectation-maximisation on the whole covariance matrix."""
    w = np.linalg.qr(np.random.default_rng(0).normal(size=(len(cov), k)))[0]
    psi = np.diag(cov).copy()
    for _ in range(rounds):
        beta = np.linalg.solve(w @ w.T + np.diag(psi), w).T
        w = cov @ beta.T @ np.linalg.inv(np.eye(k) - beta @ w + beta @ cov @ beta.T)
        psi = np.diag(cov - w @ beta @ cov).copy()
    return w, psi


def likelihood(cov, w, psi):
    model = w @ w.T + np.diag(psi)
    return -0.5 * (np.linalg.slogdet(model)[1] + np.trace(np.linalg.solve(model, cov)))
