"""Whitening against exact sums and a direct eigendecomposition."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from churnyard.llm.storage import RunFolder
from churnyard.llm.whitening import refined_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, component int"


def test_eigenvectors_are_right_to_double_precision():
    draw = np.random.default_rng(1)
    basis = np.linalg.qr(draw.normal(size=(24, 24)))[0]
    # Far apart, close together, nearly equal and equal eigenvalues.
    wanted = np.sort(np.concatenate((np.geomspace(1e6, 1, 12), 5 + np.arange(6) * 1e-7, [3, 3 + 1e-12, 2, 2, 2, 1e-9])))[::-1]
    a = (basis * wanted) @ basis.T
    a = (a + a.T) / 2
    values, vectors = refined_eigenvectors(a)
    assert np.abs(values - np.linalg.eigvalsh(a)[::-1]).max() < 1e-9
    wide = vectors.astype(np.longdouble)
    assert np.abs(wide.T @ wide - np.eye(24)).max() < 1e-15
    assert np.abs(a.astype(np.longdouble) @ wide - wide * values).max() < 1e-15 * wanted[0]


def test_equals_exact_sums_and_has_unit_covariance(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(700, 12)) * np.linspace(0.2, 3, 12) + 5).astype(np.float32)
    vectors[1] = vectors[0]
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    odd = [(900, None, None, 1), (901, [float("nan")] * 12, "", 1), (902, [1.0, None], "", 1), (903, [float("inf")] * 12, "", 1)]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(4), RunFolder(spark, "whitening")).collect()
    x = np.floor(vectors.astype(float) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    assert len(found) == n * 8 and {r.id for r in found} == set(range(n))
    assert all(r.n == n and r.deviation == sum(int(n * c - s) ** 2 for c, s in zip(x[r.id], sums)) for r in found if r.component == 1)
    covariance = np.cov(x.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    whitened = np.zeros((n, 8))
    for r in found:
        whitened[r.id, r.component - 1] = r.whitened
        assert math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-9)
    wanted = (x - sums / n) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.abs(np.abs(whitened) - np.abs(wanted)).max() < 1e-8
    assert np.abs(np.cov(whitened.T, bias=True) - np.eye(8)).max() < 1e-9
    assert max(r.identity_error for r in found) < 1e-9


def test_shorter_vectors_and_directions_without_variance(spark):
    rows = [(1, [1.0], "", 1), (1, [1.0], "", 1), (2, [1.0, 2.0], "", 1), (3, [], "", 1), (None, [1.0, 0.0], "", 1)]
    found = whiten(spark.createDataFrame(rows, SCHEMA), RunFolder(spark, "whitening")).collect()
    assert {r.component for r in found} == {1, 2} and len(found) == 10
    x = [(1, 0), (1, 0), (1, 2), (0, 0), (1, 0)]
    means = [Fraction(sum(c), 5) for c in zip(*x)]
    wanted = {sum((25 * (c - m) ** 2 for c, m in zip(row, means)), Fraction(0)) * 1024**2 for row in x}
    assert {r.deviation for r in found} == wanted


def test_no_variance_or_no_rows_give_an_empty_result(spark):
    for rows in ([], [(1, [1.0, 2.0], "", 1)], [(i, [1.0, 2.0], "", 1) for i in range(5)], [(1, None, "", 1)], [(1, [], "", 1)]):
        assert whiten(spark.createDataFrame(rows, SCHEMA), RunFolder(spark, "whitening")).count() == 0
