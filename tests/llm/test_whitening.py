"""Whitening against exact sums, and eigenvectors that lie close together."""

from fractions import Fraction

import numpy as np
import pytest

from prlens.llm import whitening

ROWS = "vec_id long, whitened double, vector array<long>, n int"


def with_values(values, seed=3):
    """A symmetric matrix with these eigenvalues, and its eigenvectors."""
    rng = np.random.default_rng(seed)
    turn = rng.normal(size=(len(values),) * 2).astype(np.longdouble)
    for _ in range(3):  # orthogonal to the last digit
        for i in range(len(values)):
            turn[:, i] -= turn[:, :i] @ (turn[:, :i].T @ turn[:, i])
            turn[:, i] /= np.sqrt(turn[:, i] @ turn[:, i])
    return (turn * np.array(values, np.longdouble)) @ turn.T, turn


@pytest.mark.parametrize("values", [
    np.linspace(9, 1, 40), np.r_[5, 5 - 1e-8, 5 - 2e-8, 4, 4 - 1e-6, np.linspace(3, 1, 20)], np.r_[100, np.geomspace(1, 1e-3, 15)]])
def test_single_precision_vectors_are_corrected(values):
    matrix, truth = with_values(values)
    start = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.longdouble)
    found, vectors = whitening.refined(matrix, start)
    assert np.abs(found - values).max() < 1e-15 * values[0]
    assert np.abs(np.abs(np.sum(vectors * truth, axis=0)) - 1).max() < 1e-15
    gap = np.abs(np.diff(values)).min() / values[0]
    assert np.abs(vectors * np.sign(np.sum(vectors * truth, axis=0)) - truth).max() < 1e-17 / gap + 1e-16


def test_equal_eigenvalues_have_some_orthogonal_vectors():
    matrix, _ = with_values([4, 4, 4, 2, 2, 1])
    found, vectors = whitening.refined(matrix, np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.longdouble))
    assert np.abs(found - [4, 4, 4, 2, 2, 1]).max() < 1e-15
    assert np.abs(vectors.T @ vectors - np.eye(6)).max() < 1e-16


def test_report_equals_exact_sums(spark):
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(300, 5)) * [9, 7, 5, 3, 0] + 1_000_000).astype(int)
    points[:, 4] = 1_000_000  # never varies
    vectors = [*points.tolist(), *[points[0].tolist()] * 200, None]
    docs = spark.createDataFrame([(i // 2, None, v, 1) for i, v in enumerate(vectors)], ROWS)
    got = whitening.whitening_report(docs.select("vec_id", "vector")).collect()
    fitted = np.unique(points, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    assert len(got) == 500 * 4 and {r.component for r in got} == {1, 2, 3, 4} and {r.n for r in got} == {n}
    off = (fitted * n - sums).astype(object)
    assert max(r.identity_error for r in got) < 1e-12
    total = [[Fraction(int(a), n**3) for a in row] for row in off.T @ off]
    values = np.linalg.eigvalsh(np.array(total, float))[::-1][:4]
    assert np.allclose(sorted({r.explained for r in got}, reverse=True), values / np.trace(np.array(total, float)), rtol=1e-12)
    want = sorted(int(x) for v in vectors[:-1] for x in [sum((n * a - int(s)) ** 2 for a, s in zip(v, sums))] * 4)
    assert sorted(r.deviation for r in got) == want
    coordinates = np.array([r.whitened for r in got if r.vec_id < 150]).reshape(-1, 4)
    assert np.allclose(np.cov(np.unique(coordinates.round(9), axis=0).T, bias=True), np.eye(4), atol=1e-6)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None, None, 1), (2, None, [], 1)], ROWS)
    for rows in (docs, docs.limit(1), docs.limit(0)):
        assert whitening.whitening_report(rows).collect() == []
    same = spark.createDataFrame([(1, None, [5, 6], 1), (2, None, [5, 6], 1)], ROWS)
    assert whitening.whitening_report(same).collect() == []
