"""Whitening against numpy's eigenvectors and whole-number arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from custlens.llm.whitening import leading_directions, squared_singular_values, whiten

SCHEMA = "vec_id long, embedding array<double>, n string"



@pytest.mark.parametrize("size", [1, 2, 3, 10, 64])
def test_singular_values_of_bidiagonal_matrices(size):
    rng = np.random.default_rng(size)
    for spread in (0, 3):
        diagonal, beside = (10 ** rng.uniform(-spread, spread, k) for k in (size, size - 1))
        wanted = np.linalg.svd(np.diag(diagonal) + np.diag(beside, 1), compute_uv=False)
        found = np.sqrt(squared_singular_values(diagonal, beside))
        assert np.allclose(np.sort(found), np.sort(wanted), rtol=1e-12, atol=1e-13 * wanted.max())


def test_small_singular_values_are_relatively_exact():
    # The product of the singular values is that of the diagonal.
    diagonal, beside = np.array([1.0, 1e-5, 1e-9, 1e-14]), np.array([1.0, 1.0, 1.0])
    found = squared_singular_values(diagonal, beside)
    assert math.isclose(math.prod(found), math.prod(diagonal**2), rel_tol=1e-12)


@pytest.mark.parametrize("kind", ["plain", "equal", "near", "flat", "few"])
def test_directions_are_eigenvectors(kind):
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    values = {"plain": np.arange(12, 0, -1.0), "equal": np.array([3.0] * 3 + [1] * 9), "near": 1 + np.arange(12)[::-1] * 1e-15, "flat": np.array([5.0, 2] + [0] * 10), "few": np.array([7.0] + [0] * 11)}[kind]
    matrix = np.linalg.qr(rng.normal(size=(12, 12)))[0] @ np.diag(values) @ turn.T
    squares, found = leading_directions(matrix, 4)
    assert len(found) == min(4, np.count_nonzero(values))
    assert np.allclose(squares, values[: len(found)] ** 2, rtol=1e-12)
    assert np.allclose(found @ found.T, np.eye(len(found)), atol=1e-13)
    assert np.allclose(matrix.T @ matrix @ found.T, found.T * squares, atol=1e-12 * squares[0])


def test_whitening_equals_plain_version(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(500, 9)) * np.arange(1, 10) - 0.3).tolist()
    odd = [None, [1.0] * 8 + [None], [math.nan] * 9, [math.inf] * 9, [1.0], []]
    rows = [(i, v, "") for i, v in enumerate(vectors + vectors[:50] + odd)] + [(7, vectors[0], ""), (None, vectors[1], "")]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(7)).toPandas()

    x = np.floor(np.array(vectors) * 256).astype(np.int64)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1].T
    assert len(found) == 4 * 552 and set(found.n) == {500} and found.identity_error.max() < 1e-12
    for row in found[found.vec_id >= 0].itertuples():
        own = x[int(row.vec_id) % 500] if row.vec_id != 7 else None
        if own is None:
            continue
        assert row.deviation == sum((500 * int(a) - int(s)) ** 2 for a, s in zip(own, x.sum(axis=0)))
        k = row.component - 1
        assert math.isclose(abs(row.whitened), abs((own - x.mean(axis=0)) @ axes[k]) / math.sqrt(values[k]), rel_tol=1e-9, abs_tol=1e-11)
        assert math.isclose(row.explained, values[k] / values.sum(), rel_tol=1e-12)


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [], "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]])
def test_nothing_to_whiten(spark, rows):
    assert whiten(spark.createDataFrame(rows, SCHEMA)).isEmpty()


def test_huge_deviation_is_null(spark):
    found = whiten(spark.createDataFrame([(1, [1e15, 0.0], ""), (2, [-1e15, 1.0], "")], SCHEMA)).collect()
    assert {(r.component, r.deviation) for r in found} == {(1, None)}
    assert {round(abs(r.whitened), 9) for r in found} == {1.0}
