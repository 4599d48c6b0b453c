"""Whitening against a dense eigensolver, on random vectors."""

from __future__ import annotations

import numpy as np
import pytest

from claimlens.llm.whitening import count_above, fit_whitening, identity_error, leading_eigenpairs, tridiagonal, whiten


@pytest.mark.parametrize("matrix", [np.eye(10), np.diag([5.0, 5, 5, 4, 4, 0, 0]), np.diag([3.0, 3 + 1e-9, 3 + 1e-12, 1]), np.ones((6, 6)), np.zeros((4, 4)), np.array([[2.0]]),
                                    *(np.cov(np.random.default_rng(d).normal(size=(d, 2 * d + 3))) for d in (2, 3, 17, 64))])
def test_leading_eigenpairs(matrix):
    values, vectors = leading_eigenpairs(matrix, 8)
    want = np.linalg.eigvalsh(matrix)[::-1]
    want = want[want > 1e-12 * max(want[0], 1e-300)][:8]
    assert values == pytest.approx(want, rel=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-13 * max(want, default=0))
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)


def test_counts_of_eigenvalues():
    matrix = np.cov(np.random.default_rng(1).normal(size=(20, 50)))
    want = np.linalg.eigvalsh(matrix)
    assert [count_above(*tridiagonal(matrix), s) for s in (-1, *(want[:-1] + want[1:]) / 2, 99)] == list(range(20, -1, -1))


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) + 50
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [(900, None, 0), (901, [], 0), (902, [None] + [1.0] * 11, 0), (903, [float("nan")] * 12, 0), (904, [float("inf")] + [0.0] * 11, 0), (905, [1.0, 2.0], 0), rows[3]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, id int").repartition(4)
    model = fit_whitening(vectors)
    white = whiten(vectors, model)
    got = {r.vec_id: r for r in white.collect()}
    assert white.count() == 401 and set(got) == set(range(400))

    steps = np.floor(1024 * np.vstack([x, x[3]])).astype(np.int64)
    values, directions = np.linalg.eigh(np.cov(steps.T, bias=True))
    want = (steps - steps.mean(0)) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.abs(np.abs([got[i].whitened for i in range(400)]) - np.abs(want[:400])).max() < 1e-9
    assert [int(got[i].deviation) for i in range(400)] == ((401 * steps - steps.sum(0)) ** 2).sum(1)[:400].tolist()
    assert identity_error(white) < 1e-9


def test_huge_entries_and_tables_without_spread(spark):
    kind = "vec_id long, embedding array<float>"
    wide = spark.createDataFrame([(1, [1e30, 0.0]), (2, [-1e30, 5.0]), (3, [7.0, 7.0])], kind)
    assert whiten(wide, fit_whitening(wide)).count() == 3
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        flat = spark.createDataFrame(rows, kind)
        white = whiten(flat, fit_whitening(flat))
        assert [r.whitened for r in white.collect()] == [[] for _, v in rows if v]
        assert identity_error(white) == 0
