"""Exact cross-products and whitening against plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from cargopulse.llm import embedding_whitening as ew
from cargopulse.llm import jobs

SCHEMA = "vec_id long, embedding array<float>, deviation string"


@pytest.mark.parametrize("limit", [1, 2, 40, 3000, 2**39])
def test_cross_products_are_exact(limit):
    x = np.random.default_rng(limit).integers(-limit, limit, (6, 131))
    whole = x.astype(object)
    assert (ew.cross_products(x) == whole @ whole.T).all()


def _rows(spark, n=700, n_dims=7):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(n, n_dims)) @ random.normal(size=(n_dims, n_dims))
    vectors[::5] = vectors[0]  # many equal vectors
    odd = [None, [], [1.0] * 3, [None] + [1.0] * (n_dims - 1), [float("nan")] * n_dims, [float("-inf")] * n_dims, [1e30] * n_dims]
    rows = [(i, v, "clash") for i, v in enumerate(odd, n)] + [(i, v.tolist(), None) for i, v in enumerate(vectors)]
    return vectors.astype(np.float32).astype(float), spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_whitening_equals_numpy(spark):
    vectors, rows = _rows(spark)
    model = ew.fit_whitening(rows, max_components=5)
    x = np.floor(64 * vectors).astype(int)
    sums = x.sum(axis=0)
    variances, components = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - sums / len(x)) @ components[:, ::-1][:, :5] / np.sqrt(variances[::-1][:5])
    found = {r["vec_id"]: r for r in ew.whiten(rows, model).collect()}
    assert model.n == len(x) and set(found) == set(range(len(x)))
    assert [int(found[i]["deviation"]) for i in range(len(x))] == ((len(x) * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(np.abs([found[i]["whitened"] for i in range(len(x))]), np.abs(expected))
    assert ew.identity_error(rows, model) < 1e-9


def test_large_entries_and_constant_dimensions(spark):
    rows = spark.createDataFrame([(1, [1e9, 2.0]), (1, [-1e9, 2.0]), (None, [0.0, 2.0])], "vec_id long, embedding array<double>")
    model = ew.fit_whitening(rows)
    assert model.n == 3 and len(model.variances) == 1
    found = ew.whiten(rows, model).collect()
    assert sorted(int(r["deviation"]) for r in found) == [0, (3 * 64 * 10**9) ** 2, (3 * 64 * 10**9) ** 2]
    assert sorted(abs(r["whitened"][0]) for r in found) == pytest.approx([0, 1.5**0.5, 1.5**0.5])


@pytest.mark.parametrize("condition", ["false", "embedding is null or size(embedding) = 0"])
def test_job_without_usable_vectors(spark, tmp_path, condition):
    _rows(spark)[1].where(condition).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.whitened_embeddings(spark, str(tmp_path)).count() == 0


def test_job_returns_a_row_for_each_component(spark, tmp_path):
    _rows(spark)[1].write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = jobs.whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(rows) == 700 * 7 and {r["component"] for r in rows} == set(range(1, 8))
    explained = {r["component"]: r["explained"] for r in rows}
    assert sum(explained.values()) == pytest.approx(1) and sorted(explained.values(), reverse=True) == [explained[i] for i in range(1, 8)]
