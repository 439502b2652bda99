"""Whitening against a dense eigenvalue solver and exact integers."""

from __future__ import annotations

import numpy as np
import pytest

from wattgrid.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, x string"


@pytest.mark.parametrize("values", [
    np.linspace(1, 5, 24), np.r_[np.ones(8), 3 * np.ones(8)], np.r_[1e6, np.ones(5), 1e-6], np.array([2.0]),
    np.r_[1, 1 + 1e-9, 1 + 2e-9, 4], np.zeros(4), np.geomspace(1e-8, 1e4, 64)])
def test_spectrum_matches_the_solver(values):
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values), len(values))))
    a = turn * values @ turn.T
    a = (a + a.T) / 2
    found, vectors = whitening.split_spectrum(a)
    assert np.abs(np.sort(found) - np.linalg.eigvalsh(a)).max() <= 1e-13 * max(values.max(), 1e-300) * len(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
    assert np.abs(a @ vectors - vectors * found).max() <= 1e-12 * max(values.max(), 1e-300) * len(values)


def test_whitened_embeddings_match_plain_numbers(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 20)) * np.linspace(0.2, 3, 20)).astype(np.float32)
    rows = [(i, v.tolist(), "") for i, v in enumerate(vectors)] + [(900 + i, vectors[0].tolist(), "") for i in range(40)]
    odd = [(1000, None, ""), (1001, [], ""), (1002, [float("nan")] * 20, ""), (1003, [None] * 20, ""),
           (1004, [float("-inf")] + [0.0] * 19, "")]
    found = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(3)).toPandas()
    assert len(found) == 16 * len(rows) and set(found.vec_id) == {r[0] for r in rows}

    x = np.floor(64 * vectors.astype(np.float64)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    assert (found.n == n).all() and found.identity_error.max() < 1e-9
    for component, rows_of in found.groupby("component"):
        value, axis = values[-component], basis[:, -component]
        own = rows_of[rows_of.vec_id < n].sort_values("vec_id")
        expected = centred @ axis / np.sqrt(value)
        sign = np.sign(expected @ own.whitened)
        assert np.abs(sign * own.whitened - expected).max() < 1e-8
        assert np.allclose(own.explained, value / values.sum(), rtol=1e-9)
        assert own.deviation.tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]])
def test_tables_without_variance_give_nothing(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
