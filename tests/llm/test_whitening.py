"""Whitening against plain NumPy statistics of the same vectors."""

import numpy as np
import pytest

from sluice.llm.whitening import cross_products, whiten_embeddings, whitened_embeddings

SCHEMA = "vec_id long, embedding array<double>, n string"


def plain(vectors):
    """Grid numbers, and covariance of the distinct ones."""
    x = np.floor(np.array(vectors, float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    return x, fit, np.cov(fit.astype(float).T, bias=True).reshape(x.shape[1], -1)


def check(rows, ids, vectors, components):
    x, fit, covariance = plain(vectors)
    n, sums = len(fit), fit.sum(axis=0)
    values = np.sort(np.linalg.eigvalsh(covariance))[::-1]
    by_id = dict(zip(ids, x))
    white = {}
    for r in rows:
        white.setdefault(r.vec_id, {})[r.component] = r.whitened
        assert r.n == n and r.identity_error < 1e-4
        assert r.deviation == int(((n * by_id[r.vec_id] - sums) ** 2).sum())
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-6)
    assert all(sorted(w) == list(range(1, components + 1)) for w in white.values())
    first = {tuple(by_id[i]): [w[k] for k in sorted(w)] for i, w in white.items()}
    # projections of the distinct vectors are uncorrelated and give the distances back
    matrix = np.array([first[tuple(v)] for v in fit])
    assert np.allclose(matrix.T @ matrix / n, np.eye(components), atol=1e-6)
    if components == x.shape[1]:
        assert np.allclose((matrix ** 2 * values[:components]).sum(axis=1), ((fit - fit.mean(axis=0)) ** 2).sum(axis=1))


def test_common_bits_give_exact_products():
    rng = np.random.default_rng(1)
    x = rng.integers(0, [2, 1000, 1 << 40], (1000, 3))
    expected = np.array([[sum(int(a) * int(b) for a, b in zip(x[:, i], x[:, j])) for j in range(3)] for i in range(3)])
    assert (cross_products(x, np.array([1, 10, 40])) == expected).all()


def test_small_table_with_odd_rows(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(60, 3)) * [3, 1, 0.2] + [0, 500, -7]).tolist()
    vectors += vectors[:10]
    ids = list(range(len(vectors)))
    odd = [(900, None, "x"), (901, [1.0, None, 2.0], "x"), (902, [1.0, float("nan"), 2.0], "x"),
           (903, [float("inf"), 0.0, 0.0], "x"), (904, [], "x"), (905, [1.0, 2.0], "x")]
    df = spark.createDataFrame([(i, v, "x") for i, v in zip(ids, vectors)] + odd, SCHEMA)
    rows = whiten_embeddings(df).collect()
    assert {r.vec_id for r in rows} == set(ids)
    check(rows, ids, vectors, 3)


def test_huge_entries_and_flat_directions(spark):
    df = spark.createDataFrame([(1, [1e300, 1.0], ""), (2, [-1e300, 1.0], ""), (3, [0.0, 1.0], "")], SCHEMA)
    rows = whiten_embeddings(df).collect()
    assert [r.component for r in rows] == [1, 1, 1]
    assert all(r.deviation is None for r in rows if r.vec_id != 3)
    assert sorted(round(abs(r.whitened), 6) for r in rows) == [0, 1.224745, 1.224745]


def test_nothing_to_whiten(spark):
    assert whiten_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whiten_embeddings(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)).collect() == []


def test_whole_table(spark, odd_dir):
    rows = whitened_embeddings(spark, odd_dir).collect()
    table = [r for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect() if r.embedding
             and all(c is not None and np.isfinite(c) for c in r.embedding)]
    assert len(rows) == 16 * len(table)
    if len({r.vec_id for r in table}) == len(table):
        check(rows, [r.vec_id for r in table], [r.embedding for r in table], 16)
