"""Whitening against NumPy's covariance and eigenvectors over all rows."""

from __future__ import annotations

import numpy as np
import pytest

from starledger.llm.whitening import fit, whiten

VECTORS = "id int, v array<double>"


@pytest.fixture(scope="module")
def sample() -> np.ndarray:
    rng = np.random.default_rng(4)
    some = rng.normal(size=(60, 5)) * [9, 4, 2, 1, 0.1] + 1e6
    return np.concatenate((some, np.repeat(some[:1], 40, axis=0), some[5:15]))


@pytest.mark.parametrize("weights", ["rows", "distinct"])
def test_matches_numpy(spark, sample, weights):
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(sample)], VECTORS).repartition(4)
    fitted = fit(df, "v", components=4, weights=weights)
    fit_on = sample if weights == "rows" else np.unique(sample, axis=0)
    variances, directions = np.linalg.eigh(np.cov(fit_on.T, bias=True))
    variances, directions = variances[::-1][:4], directions[:, ::-1][:, :4]
    assert fitted.n == len(fit_on) and fitted.identity_error < 1e-8
    np.testing.assert_allclose(fitted.variances, variances, rtol=1e-8)
    np.testing.assert_allclose(fitted.explained, variances / np.trace(np.cov(fit_on.T, bias=True)), rtol=1e-8)
    found = {r.id: r.whitened for r in whiten(df, "v", fitted).collect()}
    expected = (sample - fit_on.mean(axis=0)) @ directions / np.sqrt(variances)
    mine = np.array([found[i] for i in range(len(sample))])
    np.testing.assert_allclose(mine * np.sign((mine * expected).sum(axis=0)), expected, atol=1e-5)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[0.0, 0.0], [2.0, 0.0], [0.0, 0.0], [2.0, 0.0], None, [None, 1.0], [nan, 1.0], [inf, 1.0], [1.0], []]
    df = spark.createDataFrame([(i, v, i) for i, v in enumerate(vectors)], VECTORS + ", key_a int")
    fitted = fit(df, "v")
    assert fitted.n == 4 and fitted.variances.tolist() == [1.0]  # the second dimension never varies
    rows = whiten(df, "v", fitted).collect()
    assert {r.id: abs(r.whitened[0]) for r in rows} == {0: 1.0, 1: 1.0, 2: 1.0, 3: 1.0} and all(r.key_a == r.id for r in rows)
    alone = fit(df.filter("id = 0"), "v")
    assert [r.whitened for r in whiten(df.filter("id = 0"), "v", alone).collect()] == [[]]
    nothing = fit(df.limit(0), "v")
    assert nothing.n == 0 and whiten(df.limit(0), "v", nothing).count() == 0
    with pytest.raises(ValueError, match="weights"):
        fit(df, "v", weights="some")
