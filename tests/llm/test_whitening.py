"""Whitening against numpy's eigenvalues and exact whole-number arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from traitlens.llm.whitening import eigenvectors, fit_whitening, leading_eigenvalues, tridiagonalise, whiten

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def test_whitened_vectors_are_uncorrelated_and_exact(spark):
    random = np.random.default_rng(3)
    directions = random.normal(size=(12, 12)) * np.geomspace(3, 0.01, 12)[:, None]
    vectors = (random.normal(size=(400, 12)) @ directions).astype(np.float32).tolist()
    vectors += [vectors[0]] * 50
    odd = [None, [], [1.0] * 11 + [None], [math.nan] * 12, [math.inf] * 12, [1.0, 2.0]]
    rows = [(at, vector, "clash") for at, vector in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    model = fit_whitening(table)
    found = whiten(table, model).orderBy("vec_id").collect()
    assert [row.vec_id for row in found] == list(range(len(vectors)))

    whole = [[math.floor(1024 * x) + 100_000 for x in vector] for vector in vectors]
    n, sums = len(whole), [sum(x) for x in zip(*whole)]
    assert (model.n, model.sums) == (n, sums)
    assert [int(row.deviation) for row in found] == [
        sum((n * x - total) ** 2 for x, total in zip(vector, sums)) for vector in whole
    ]
    centred = np.array(whole) - np.array(sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    np.testing.assert_allclose(model.explained, values[::-1][:8] / values.sum(), rtol=1e-9)
    whitened = np.array([row.whitened for row in found])
    expected = centred @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    np.testing.assert_allclose(np.abs(whitened), np.abs(expected), atol=1e-6)
    np.testing.assert_allclose(whitened.T @ whitened / n, np.eye(8), atol=1e-9)
    assert model.identity_error < 1e-9


@pytest.mark.parametrize("values", [[5, 5, 5, 2, 1, 0], [1, 1 - 1e-9, 1 - 2e-9, 0.5], [3], [7, 7]])
def test_close_eigenvalues_have_orthogonal_vectors(values):
    turned, _ = np.linalg.qr(np.random.default_rng(4).normal(size=(len(values),) * 2))
    for matrix in (np.diag(np.array(values, float)), turned @ np.diag(values) @ turned.T):
        matrix = (matrix + matrix.T) / 2
        diagonal, beside, basis = tridiagonalise(matrix)
        found = leading_eigenvalues(diagonal, beside, len(values))
        np.testing.assert_allclose(found, values, atol=1e-13)
        vectors = eigenvectors(diagonal, beside, found) @ basis.T
        np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
        np.testing.assert_allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12)


def test_vectors_without_variation(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert whiten(nothing, fit_whitening(nothing)).count() == 0
    equal = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)
    model = fit_whitening(equal)
    assert len(model.components) == 0
    assert [(row.whitened, row.deviation) for row in whiten(equal, model).collect()] == [([], 0)] * 2
    line = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [3e30, 2.0], "")], SCHEMA)
    assert len(fit_whitening(line).components) == 1
    assert whiten(line, fit_whitening(line)).count() == 2
