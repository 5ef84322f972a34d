"""Whitening against a plain eigendecomposition of all vectors at once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyweave.llm import whitening as w


@pytest.mark.parametrize("dim", [1, 2, 5, 40])
def test_rank_one_update_equals_direct_decomposition(dim):
    rng = np.random.default_rng(dim)
    for _ in range(30):
        values = np.sort(rng.choice([0, 1, 1, 2, 1e-9, 5e6], dim) * rng.choice([1, 1 + 1e-14, 3], dim))
        basis = np.linalg.qr(rng.normal(size=(dim, dim)))[0]
        u = rng.normal(size=dim) * rng.choice([0, 1, 1e3, 1e-9], dim)
        whole = (basis * values) @ basis.T + np.outer(u, u)
        e, q = w.rank_one_update(values, basis, u)
        assert abs(q.T @ q - np.eye(dim)).max() < 1e-12
        assert abs((q * e) @ q.T - whole).max() < 1e-12 * max(1, abs(whole).max())


def test_merged_spectra_equal_that_of_all_vectors():
    x = (np.random.default_rng(1).normal(size=(500, 6)) * [1, 5, 9, 40, 40, 900]).astype(np.int64)
    parts = [w.Spectrum.empty(6) for _ in range(3)]
    for part, rows in zip(parts, (x[:1], x[1:300], x[300:]), strict=True):
        part.add(rows)
        if part is not parts[0]:
            parts[0].merge(part)
    centred = x - x.mean(0)
    assert parts[0].n == 500 and (parts[0].sums == x.sum(0)).all()
    assert np.allclose(parts[0].values, np.linalg.eigvalsh(centred.T @ centred), rtol=1e-9)


def test_query_equals_numpy(spark, odd):
    got = w.whitened_embeddings(spark, odd).toPandas().sort_values(["vec_id", "component"])
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").toPandas()
    rows = rows[[v is not None and all(c is not None and np.isfinite(c) for c in v) for v in rows.embedding]]
    x = np.array([np.floor(256 * np.array(v, float)) for v in rows.embedding])[np.argsort(rows.vec_id, kind="stable")]
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    e, q = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - sums / n) @ q[:, :-5:-1] / np.sqrt(e[:-5:-1])
    assert abs(abs(got.whitened.to_numpy().reshape(-1, 4)) - abs(want)).max() < 1e-9
    assert (got.deviation.to_numpy()[::4] == ((n * x - sums) ** 2).sum(1)).all()
    assert set(got.n) == {n} and got.identity_error.max() < 1e-12
    assert np.allclose(got.explained.to_numpy()[:4], e[:-5:-1] / e.sum())


def test_odd_rows(spark):
    """Copies don't weigh, unusable vectors go, other columns stay, each length is whitened on its own."""
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [3.0, 1.0]), (4, [0.0, 0.5]), (5, None), (6, []), (7, [None, 1.0]),
            (8, [float("nan"), 1.0]), (9, [float("inf"), 1.0]), (10, [5.0]), (None, [2.0, 2.0])]
    df = spark.createDataFrame([(*r, "mine", 1) for r in rows], "vec_id long, embedding array<double>, whitened string, n int")
    x = w.integer_vectors(df)
    fitted = w.fit_whitening(x)
    out = w.whiten(x, fitted)
    assert fitted[2].n == 4 and fitted[1].n == 1 and out.columns.count("whitened") == 1 and "n" in out.columns
    got = {r.vec_id: r.whitened for r in out.collect()}
    assert set(got) == {1, 2, 3, 4, 10, None} and got[1] == got[2] and got[10] == [None]
    empty = x.limit(0)
    assert w.fit_whitening(empty) == {} and w.whiten(empty, {}).count() == 0


def test_deviation_beyond_64_bits_is_null():
    x = np.array([[2**40], [0]])
    one = w.Whitener(2, x.sum(0), np.eye(1), np.ones(1), np.ones(1), 0.0)
    assert one.deviation(x) == [None, None]
    assert w.Whitener(2, np.array([4]), np.eye(1), np.ones(1), np.ones(1), 0.0).deviation(np.array([[3], [1]])) == [4, 4]


def test_query_on_empty_table(spark, tmp_path):
    spark.range(0).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding")).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert w.whitened_embeddings(spark, str(tmp_path)).count() == 0
