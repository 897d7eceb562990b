"""Whitened vectors against numpy's, on random vectors."""

import numpy as np

from panelfit.llm.whitening import whiten


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(8)
    x = rng.integers(-50, 50, (300, 6)) @ rng.integers(-3, 4, (6, 6)) + 1_000_000
    rows = [(i, v.tolist(), "other") for i, v in enumerate(x)]
    rows += [(900, None, ""), (901, [1, None, 2, 3, 4, 5], ""), (None, [1] * 6, "")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<long>, whitened string")
    got = sorted(whiten(vectors, components=4).collect(), key=lambda r: r.id)
    centred = x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(x))
    want = (centred @ directions / np.sqrt(variances))[:, ::-1][:, :4]
    found = np.array([r.whitened for r in got])
    assert found.shape == want.shape and np.allclose(np.abs(found), np.abs(want), atol=1e-9)
    assert np.allclose(found.T @ found / len(x), np.eye(4), atol=1e-9) and got[0].identity_error < 1e-9
    assert np.allclose(got[0].explained, variances[::-1][:4] / variances.sum())
    assert [r.scaled for r in got] == (x * len(x) - x.sum(axis=0)).tolist()


def test_lengths_apart_and_flat_directions(spark):
    rows = [(1, [1.0, 2.0]), (2, [3.0, 2.0]), (2, [3.0, 2.0]), (3, [1.0]), (4, [5.0]), (5, [7.0, 7.0, 7.0]), (6, []), (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.id: (r.n, len(r.whitened)) for r in whiten(vectors).collect()}
    # A lone vector varies in no direction.
    assert got == {1: (3, 1), 2: (3, 1), 3: (2, 1), 4: (2, 1), 5: (1, 0)}
    assert whiten(vectors.limit(0)).count() == 0
