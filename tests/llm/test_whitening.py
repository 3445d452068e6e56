"""Components equal those of a full eigenvalue solver."""

from __future__ import annotations

import numpy as np
import pytest

from larkspur.llm.whitening import strongest, whiten


@pytest.mark.parametrize("spectrum", [np.linspace(1, 2, 300), np.geomspace(1e-8, 1, 300), np.array([0.0] * 290 + [1.0] * 10), np.arange(1.0, 6)])
def test_strongest_of_any_spectrum(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum),) * 2))[0]
    matrix = turn * spectrum @ turn.T
    found = strongest(lambda q: matrix @ q, len(spectrum), min(8, len(spectrum)))
    expected = np.sort(spectrum)[::-1][: len(found.values)]
    assert np.allclose(found.values, expected, rtol=1e-10)
    assert np.allclose(matrix @ found.vectors, found.vectors * found.values, atol=1e-10 * expected[0])
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(len(expected)), atol=1e-12)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    kept = (rng.standard_normal((900, 40)) * np.linspace(1, 3, 40)).astype(np.float32)
    odd = [(None, kept[0].tolist()), (7, None), (8, []), (9, [None] * 40), (10, [float("nan")] * 40), (11, [float("inf")] + [0.0] * 39), (12, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(kept)] + odd
    found = whiten(spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<float>, n string").repartition(5)).collect()
    fit = np.vstack((kept, kept[:1])).astype(float)
    x = np.floor(1024 * fit).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    assert len(found) == n * 8
    covariance = np.cov(x.T, bias=True)
    values, vectors = (a[..., ::-1] for a in np.linalg.eigh(covariance))
    expected = (x - sums / n) @ vectors[:, :8] / np.sqrt(values[:8])
    white = np.zeros((n, 8))
    for r in found:
        i = n - 1 if r["vec_id"] is None else r["vec_id"]
        white[i, r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["deviation"] == ((n * x[i] - sums) ** 2).sum()
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / np.trace(covariance), rel=1e-9)
        assert r["identity_error"] < 1e-9
    assert np.allclose(white * np.sign(white[0]), expected * np.sign(expected[0]), atol=1e-7)


def test_vectors_without_variance(spark):
    def count(rows):
        return whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count()

    assert count([]) == count([(1, None)]) == count([(1, [1.0, 2.0])]) == count([(1, [1.0, 2.0])] * 3) == 0
    assert count([(1, [1.0, 2.0]), (1, [2.0, 2.0])]) == 2
