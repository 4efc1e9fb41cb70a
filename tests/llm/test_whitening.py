"""Whitening against a plain eigenvalue decomposition, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.llm.whitening import fit_whitening, identity_error, with_whitened


def _frame(spark, vectors):
    rows = [(i, [float(x) for x in v] if v is not None else None, "own") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "id long, vector array<double>, whitened string").repartition(3)


def _check(model, vectors, components):
    x = np.array(vectors, float)
    x = x - x.mean(axis=0)
    variances = np.linalg.eigvalsh(x.T @ x / len(x))[::-1]
    real = variances[:components][variances[:components] > 1e-9 * variances[0]]
    assert np.allclose(model.variances, real, rtol=1e-9)
    assert np.isclose(model.total_variance, variances.sum())
    assert np.allclose(model.components @ model.components.T, np.eye(len(real)), atol=1e-10)
    assert np.allclose((x.T @ x / len(x)) @ model.components.T, model.components.T * real, atol=1e-8 * variances[0])


@pytest.mark.parametrize("kind", ["plain", "far from zero", "equal variances", "few rows", "copies", "steep"])
def test_components(spark, kind):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((200, 12)) * np.linspace(1, 9, 12)
    if kind == "far from zero":
        vectors = np.floor(vectors * 64) + 1_000_000
    elif kind == "equal variances":
        vectors = np.vstack([np.eye(12), -np.eye(12)]) * 3
    elif kind == "few rows":
        vectors = vectors[:5]
    elif kind == "copies":
        vectors = np.hstack([vectors[:, :6]] * 2)
    elif kind == "steep":
        vectors = vectors * 10.0 ** -np.arange(0, 4, 4 / 12)[:12]
    df = _frame(spark, vectors)
    model = fit_whitening(df, "vector", 8)
    _check(model, vectors, 8)
    whitened = with_whitened(df, "vector", model)
    assert whitened.columns == ["id", "vector", "whitened"]
    assert identity_error(whitened) < 1e-8


def test_odd_rows(spark):
    rng = np.random.default_rng(6)
    good = list(rng.standard_normal((30, 4)))
    odd = [None, [], [1.0, float("nan"), 0.0, 0.0], [float("inf"), 0.0, 0.0, 0.0]]
    df = _frame(spark, good + odd)
    model = fit_whitening(df, "vector")
    _check(model, good, 32)
    assert with_whitened(df, "vector", model).count() == 30
    holes = df.select(F.array(F.lit(None).cast("double")).alias("vector"))
    assert fit_whitening(holes, "vector") is None


def test_no_variance(spark):
    assert fit_whitening(_frame(spark, []).where("id is null"), "vector") is None
    same = _frame(spark, [[2.0, 3.0]] * 4)
    model = fit_whitening(same, "vector")
    assert len(model.variances) == 0
    rows = with_whitened(same, "vector", model)
    assert [r.whitened for r in rows.collect()] == [[]] * 4
    assert identity_error(rows) is None
