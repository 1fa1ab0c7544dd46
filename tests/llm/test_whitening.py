"""Whitening against a full eigendecomposition, and on odd rows."""

import numpy as np
import pytest

from strata.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, component int"


def table(spark, vectors):
    return spark.createDataFrame(
        [(i, None if v is None else [None if c is None else float(c)
                                     for c in v], "x", 9)
         for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("width", [3, 40])
def test_matches_a_full_eigendecomposition(spark, width):
    rng = np.random.default_rng(width)
    vectors = (rng.normal(size=(400, width)) * np.linspace(1, 2, width) ** 2
               + 30).astype(np.float32)
    vectors[100:230] = vectors[0]      # a third of the rows are copies
    rows = sorted(whitening.whiten(table(spark, vectors)).collect())
    x = np.floor(256 * vectors.astype(float)).astype(int)
    once = np.unique(x, axis=0)
    n = len(once)
    e, u = np.linalg.eigh(np.cov(once.T, bias=True))
    e, u = e[::-1][:4], u[:, ::-1][:, :4]
    want = (x - once.mean(axis=0)) @ u / np.sqrt(e)
    got = np.array([r.whitened for r in rows]).reshape(len(x), -1)
    got *= np.sign((got * want).sum(axis=0))
    assert np.abs(got - want).max() < 1e-9
    far = ((n * x - once.sum(axis=0)) ** 2).sum(axis=1)
    k = len(e)
    assert [r.deviation for r in rows] == np.repeat(far, k).tolist()
    assert {r.n for r in rows} == {n}
    share = e / np.trace(np.cov(once.T, bias=True))
    assert np.allclose([r.explained for r in rows[:k]], share, rtol=1e-9)
    assert rows[0].identity_error < 1e-9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    flat = [[i, 2 * i, 5] for i in range(6)]       # vary in one direction
    rows = whitening.whiten(table(spark, flat + [
        None, [], [None, 1, 2], [nan, 1, 2], [1, inf, 2], [1, 2]])).collect()
    assert sorted((r.vec_id, r.component) for r in rows) == [
        (i, 1) for i in range(6)]
    assert rows[0].explained == pytest.approx(1)
    assert np.var([r.whitened for r in rows]) == pytest.approx(1)
    assert whitening.whiten(table(spark, [[1, 2]] * 3)).count() == 0
    assert whitening.whiten(table(spark, [None])).count() == 0
    # Too far apart for an exact distance in 64 bits
    far = whitening.whiten(table(spark, [[0, 1], [1e17, 1], [3, 2]])).collect()
    assert len(far) >= 3 and far[0].deviation is None
