"""Whitening against NumPy's full eigendecomposition of the same vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm.whitening import fit_whitening, on_grid, whiten


def _vectors(spark, values, ids=None):
    ids = range(len(values)) if ids is None else ids
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "extra") for i, v in zip(ids, values)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string")
    return table.select("vec_id", on_grid(F.col("embedding")).alias("x"))


@pytest.mark.parametrize("dimensions, components", [(60, 16), (60, 3), (9, 16), (1, 4)])
def test_components_equal_a_full_decomposition(spark, dimensions, components):
    random = np.random.default_rng(dimensions)
    spread = random.standard_normal((dimensions, dimensions)) * np.linspace(3, 0.5, dimensions)
    values = random.standard_normal((700, dimensions)) @ spread.T
    values = np.concatenate([values, values[:200], values[:1].repeat(150, 0)])  # repeats do not weigh more
    vectors = _vectors(spark, values)
    fit = fit_whitening(vectors, components)

    grid = np.floor(64 * values).astype(np.int64) + 1_000_000
    once = np.unique(grid, axis=0)
    centred = once - once.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(once))
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    assert fit.n == len(once) and np.array_equal(fit.sums, once.sum(axis=0))
    assert np.allclose(fit.variances, variances, rtol=1e-9)
    assert np.allclose(fit.total_variance, centred.var(axis=0).sum(), rtol=1e-9)
    assert fit.identity_error < 1e-8
    expected = (grid - once.mean(axis=0)) @ directions / np.sqrt(variances)
    rows = {r.vec_id: r.whitened for r in whiten(vectors, fit).collect()}
    got = np.array([rows[i] for i in range(len(values))])
    assert np.allclose(got * np.sign(got[0]), expected * np.sign(expected[0]), atol=1e-6)


def test_unusable_and_odd_vectors_are_left_out(spark):
    good = [[1.0, 2.0], [2.0, 1.0], [5.0, 5.0], [5.0, 5.0]]
    odd = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0], [7.0]]
    vectors = _vectors(spark, good + odd, [1, 1, 3, None] + list(range(10, 10 + len(odd))))
    fit = fit_whitening(vectors)
    assert fit.n == 3 and len(fit.variances) == 2
    assert sorted(r.vec_id or 0 for r in whiten(vectors, fit).collect()) == [0, 1, 1, 3]


def test_flat_directions_give_no_component(spark):
    line = _vectors(spark, [[i, 2 * i, 7.0] for i in range(50)])
    fit = fit_whitening(line)
    assert len(fit.variances) == 1 and fit.identity_error < 1e-8
    same = _vectors(spark, [[1.0, 2.0]] * 5)
    assert [list(r.whitened) for r in whiten(same, fit_whitening(same)).collect()] == [[]] * 5
    assert fit_whitening(_vectors(spark, [])) is None
