"""Principal components against LAPACK, and whitened vectors against a version that holds all of them in one array."""

import numpy as np
import pytest

from contrail.llm import queries, whitening


@pytest.mark.parametrize("size", [1, 2, 5, 64])
def test_components_of_odd_spectra(size):
    rng = np.random.default_rng(size)
    basis, _ = np.linalg.qr(rng.standard_normal((size, size)))
    for values in (rng.random(size), np.exp(-30 * rng.random(size)), np.round(3 * rng.random(size)), np.ones(size), np.zeros(size)):
        matrix = (basis * values) @ basis.T
        matrix = (matrix + matrix.T) / 2
        for most in (None, 4):
            found, vectors = whitening.principal_components(matrix, most)
            assert np.allclose(found, np.sort(values)[::-1][: len(found)], atol=1e-12) and len(found) == min(size, most or size)
            assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12) and np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whitened_table(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()
    good = [(r.vec_id, np.floor(256 * np.array(r.embedding, dtype=float)).astype(int)) for r in rows if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)]
    x = np.array([v for _, v in good])
    fit = np.unique(x, axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    want = (x - fit.mean(axis=0)) @ vectors / np.sqrt(values)
    deviation = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    got = sorted(queries.whitened_vectors(spark, f"{data_root}/{folder}").collect())
    got = np.array(got, dtype=float).reshape(-1, 4, 7)
    order = np.lexsort([want[:, 0] * np.sign(want[:, 0] @ want[:, 0]), [i for i, _ in good]])
    assert got.shape[0] == len(good) and (got[:, :, 2] == len(fit)).all() and (got[:, 0, 1] == 1).all()
    assert sorted(got[:, 0, 3]) == sorted(deviation.astype(float))
    assert np.allclose(got[0, :, 5], values / np.trace(covariance)) and got[0, 0, 6] < 1e-9
    assert np.allclose(np.abs(got[:, :, 4]).sum(axis=0), np.abs(want[order]).sum(axis=0), rtol=1e-9)


def test_odd_vectors(spark):
    rows = [(1, [1, 2], "a"), (2, [3, 2], "b"), (2, [3, 2], "b"), (3, None, "c"), (4, [5], "d"), (5, [], "e"), (6, [1 << 62, -(1 << 62)], "f"), (7, [1, 3], None)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened string")
    model = whitening.fit_whitening(table)
    assert model.n == 4 and model.sums == [(1 << 62) + 5, 7 - (1 << 62)] and len(model.explained) <= 2
    got = whitening.whiten(table, model).collect()
    assert len(got) == len(rows) and all((r.whitened is None) == (r.vec_id in (3, 4, 5)) for r in got)
    assert next(r.deviation for r in got if r.vec_id == 6) is None
    for few in (table.where("vec_id = 2"), table.where("vec_id > 90"), table.where("vec_id = 3")):
        assert whitening.fit_whitening(few) is None
