"""Whitened vectors against a direct computation, and eigenvectors of hard matrices."""

from __future__ import annotations

import numpy as np
import pytest

from billwatch.llm import whitening


@pytest.mark.parametrize("values", [[5, 5 + 1e-9, 5 + 2e-9, 1, 1, 3], [2, 2, 2], [1, 1e-9, 1e-9, 0, 0], [3, 3 + 1e-15, 2], [0, 0], [7]])
def test_eigenvectors_of_close_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(len(values), len(values))))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigenvectors(matrix)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14
    assert found == pytest.approx(sorted(values, reverse=True), abs=1e-14)


def whitened_rows(spark, vectors: list, kind: str, components: int = 16):
    table = spark.createDataFrame(list(enumerate(vectors)), f"id int, vector array<{kind}>").repartition(3)
    fitted = whitening.fit_whitening(table, "vector", components)
    rows = table.select("id", whitening.whitened("vector", fitted).alias("w")).collect()
    return fitted, {r["id"]: r["w"] for r in rows}


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_whitened_vectors(spark, kind):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(300, 6)) * [9, 7, 5, 4, 3, 2] + 1_000_000
    data = data.astype(int if kind == "bigint" else float)
    odd = [None, [None] * 6, [], data[0].tolist()[:5]]
    fitted, rows = whitened_rows(spark, data.tolist() + [data[0].tolist()] * 50 + odd, kind, 4)
    fit = np.unique(data, axis=0)
    apart = (data - 1_000_000) - (fit - 1_000_000).mean(axis=0)
    spread = np.cov((fit - 1_000_000).T, bias=True)
    values, vectors = np.linalg.eigh(spread)
    expected = apart @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([rows[i] for i in range(300)])
    assert np.abs(found * np.sign((found * expected).sum(axis=0)) - expected).max() < 1e-8
    assert fitted.explained == pytest.approx(values[::-1][:4] / spread.trace()) and fitted.identity_error < 1e-10
    assert all(rows[i] == rows[0] for i in range(300, 350)) and all(rows[i] is None for i in range(350, 354))


def test_vectors_without_spread(spark):
    assert whitened_rows(spark, [[1.0, 2.0]] * 3, "double")[1] == {0: [], 1: [], 2: []}
    assert len(whitened_rows(spark, [[1.0, 2.0, 4.0], [2.0, 1.0, 0.0]], "double")[1][0]) == 1
    assert whitened_rows(spark, [None, [float("nan")], [float("inf")]], "double")[1] == {0: None, 1: None, 2: None}
    assert whitened_rows(spark, [], "double")[1] == {}
