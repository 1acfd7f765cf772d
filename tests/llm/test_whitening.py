"""Principal components from products alone against a full eigendecomposition."""

import math

import numpy as np
import pytest

from absentia.llm.eigenpairs import largest_eigenpairs
from absentia.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<double>, whitened string"


def expected(rows, components):
    """{(id, component): (n, deviation, |whitened|, explained)} from the full covariance matrix."""
    usable = [(i, x) for i, x, _ in rows if x is not None and all(v is not None and math.isfinite(v) for v in x)]
    size = max(len(x) for _, x in usable)
    whole = [(i, [math.floor(256 * v) for v in x] + [0] * (size - len(x))) for i, x in usable]
    fit = np.array(sorted({tuple(x) for _, x in whole}))
    n, sums = len(fit), [int(s) for s in fit.sum(0)]
    centred = fit - fit.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    out = {}
    for i, x in whole:
        deviation = sum((n * v - s) ** 2 for v, s in zip(x, sums))
        for k in range(1, min(components, size) + 1):
            if values[-k] > 1e-9 * values[-1]:
                score = abs((np.array(x) - fit.mean(0)) @ axes[:, -k]) / math.sqrt(values[-k])
                out[i, k] = (n, deviation, score, values[-k] / values.sum())
    return out


def check(spark, rows, components=4):
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), components).collect()
    want = expected(rows, components)
    assert {(r.vec_id, r.component) for r in got} == set(want)
    for r in got:
        n, deviation, score, explained = want[r.vec_id, r.component]
        assert (r.n, int(r.deviation)) == (n, deviation)
        assert abs(r.whitened) == pytest.approx(score, abs=1e-8)
        assert r.explained == pytest.approx(explained, rel=1e-9)
        assert r.identity_error < 1e-9
    return got


def test_equals_full_decomposition_with_odd_rows(spark):
    rng = np.random.default_rng(3)
    spread = np.linspace(3, 0.5, 20)
    rows = [(i, (rng.normal(size=20) * spread + 1).tolist(), None) for i in range(600)]
    rows += [(1000 + i, rows[5][1], "copy") for i in range(300)]  # copies carry no weight
    rows += [(2000, None, None), (2001, [None] * 20, None), (2002, [math.nan] * 20, None), (2003, [math.inf] * 20, None)]
    rows += [(2004, [1.0, 2.0], "short"), (2005, [-0.0] * 20, None), (2006, [0.0] * 20, None)]
    got = check(spark, rows)
    signs = {k: {np.sign(r.whitened) for r in got if r.component == k and r.vec_id in (5, 1000, 1299)} for k in range(1, 5)}
    assert all(len(s) == 1 for s in signs.values())


def test_fewer_dimensions_or_less_variance_than_components(spark):
    line = [(i, [float(i), 2.0 * i, 3.0 * i], None) for i in range(40)]
    assert {r.component for r in check(spark, line)} == {1}
    assert {r.component for r in check(spark, [(i, [float(i % 7), float(i % 5)], None) for i in range(40)])} == {1, 2}
    assert whiten(spark.createDataFrame([(1, [1.0], None), (2, [1.0], None)], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("size,gap", [(30, 1.0), (150, 0.01), (400, 0.05)])
def test_eigenpairs_of_known_matrices(size, gap):
    """Leading eigenvalues that lie close together, up to 400 dimensions."""
    rng = np.random.default_rng(size)
    axes = np.linalg.qr(rng.normal(size=(size, size)))[0]
    values = np.sort(rng.uniform(0, 1, size))[::-1] + np.where(np.arange(size) < 4, 1 + gap * np.arange(4, 4 - size, -1), 0)
    values = np.sort(values)[::-1]
    matrix = (axes * values) @ axes.T
    got, vectors = largest_eigenpairs(lambda w: matrix @ w, size, 4)
    assert np.allclose(got, values[:4], rtol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * got, atol=1e-11)
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)
