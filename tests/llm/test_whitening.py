"""Whitening against a direct eigendecomposition, on made-up vectors."""

import numpy as np
import pytest

from shiftlens.llm.whitening import count_above, leading_components, whiten

COLUMNS = "vec_id long, embedding array<float>, x string, n int"


def covariance(rng, values):
    q, _ = np.linalg.qr(rng.normal(size=(len(values), len(values))))
    return (q * values) @ q.T


@pytest.mark.parametrize("values", [
    np.arange(1, 65.0), np.geomspace(1e-6, 1e3, 40), [5.0], [2.0, 2.0, 2.0], [*np.ones(30), 4, 4, 4, 9], [0, 0, 0, 1, 2], [*np.full(20, 1.0), *np.full(20, 1 + 1e-9), 3],
])
def test_components_equal_a_direct_solution(values):
    values = np.sort(values)[::-1]
    matrix = covariance(np.random.default_rng(1), np.array(values, float))
    for shift in (-1.0, 0.5, 2.5, 1e9):
        assert count_above(matrix, shift) == (values > shift).sum()
    found, vectors = leading_components(matrix, 32)
    want = values[:32][values[:32] > 0]
    assert len(found) == len(want) and np.abs(found - want).max() < 1e-12 * values[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(want))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * values[0]


def test_whitened_rows(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(500, 12)) * np.geomspace(0.05, 1, 12)).astype("float32")
    rows = [(i, [float(c) for c in v], "a", 1) for i, v in enumerate(vectors)] + [(0, [float(c) for c in vectors[0]], "a", 1)]
    odd = [(900, None, "a", 1), (901, [None] * 12, "a", 1), (902, [float("nan")] * 12, "a", 1), (903, [float("-inf")] * 12, "a", 1), (904, [], "a", 1), (905, [1.0], "a", 1)]
    found, fit, error = whiten(spark.createDataFrame(rows + odd, COLUMNS), 5)
    got = sorted((r.vec_id, r.deviation, list(r.whitened)) for r in found.collect())
    x = np.floor(np.array([v for _, v, _, _ in rows], float) * 64).astype(int) + 1_000_000
    order = sorted(range(len(rows)), key=lambda i: rows[i][0])
    assert [(i, d) for i, d, _ in got] == [(rows[i][0], sum((len(x) * int(c) - int(s)) ** 2 for c, s in zip(x[i], x.sum(0)))) for i in order]
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred[order] @ directions[:, :-6:-1] / np.sqrt(values[:-6:-1])
    own = np.array([w for _, _, w in got])
    assert np.abs(own * np.sign((own * want).sum(0)) - want).max() < 1e-6 and error < 1e-9
    assert np.allclose(fit.values / fit.trace, values[:-6:-1] / values.sum(), rtol=1e-9)


def test_tables_without_spread(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], "a", 1)] * 2, COLUMNS)
    found, fit, error = whiten(rows)
    assert [(r.deviation, list(r.whitened)) for r in found.collect()] == [(0, [])] * 2 and error == 0
    assert whiten(rows.limit(0))[0].count() == 0
