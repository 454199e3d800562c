"""Vector search and whitening against plain numpy, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import exact_search, jobs, whitening

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors():
    """Made up: clusters, one vector many times, far outliers, zeros, and one vector of another length."""
    rng = np.random.default_rng(3)
    centres = rng.integers(-5000, 5000, (6, 12))
    rows = [centres[i % 6] + rng.integers(-40, 40, 12) for i in range(700)]
    rows += [centres[0]] * 300 + [np.zeros(12, int)] * 20 + [rng.integers(-(10**6), 10**6, 12) for _ in range(5)]
    ids = rng.permutation(len(rows)) * 3
    return {int(i): row.tolist() for i, row in zip(ids, rows)} | {100_000: [1, 2, 3]}


@pytest.mark.parametrize("block_rows", [64, 100_000])
def test_search_matches_all_products(spark, vectors, block_rows):
    table = spark.createDataFrame(list(vectors.items()), "id long, vector array<long>").repartition(5)
    found = exact_search.most_similar(table, F.col("id") % 10 == 0, 5, block_rows).collect()
    same = [i for i in vectors if len(vectors[i]) == 12]
    matrix, ids = np.array([vectors[i] for i in same]), np.array(same)
    expected = set()
    for i in same:
        if i % 10 == 0:
            scores = matrix @ np.array(vectors[i])
            best = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:5]
            expected |= {(i, rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(best, 1)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_search_with_few_repeated_and_missing_rows(spark):
    rows = [(0, [1, 2]), (0, [1, 2]), (1, [3, 0]), (None, [9, 9]), (2, None), (3, [None, 1]), (4, [])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    found = sorted(tuple(r) for r in exact_search.most_similar(table, F.col("id") == 0, 5).collect())
    assert found == [(0, 1, 0, 5), (0, 1, 0, 5), (0, 2, 1, 3), (0, 2, 1, 3)]
    assert exact_search.most_similar(table.limit(0), F.col("id") == 0, 5).collect() == []


@pytest.fixture(scope="module")
def embeddings():
    rng = np.random.default_rng(4)
    mixed = rng.normal(size=(400, 10)) @ rng.normal(size=(10, 10)) * np.geomspace(1, 0.01, 10)
    return {i: row.astype(np.float32).tolist() for i, row in enumerate(np.vstack([mixed, mixed[:50]]))}


def write_embeddings(spark, folder, rows) -> str:
    # Made up: a column named like a result, and rows that take no part.
    odd = [(-1, None, 0.0), (-2, [NAN] * 10, 0.0), (-3, [INF] + [0.0] * 9, 0.0), (-4, [None] * 10, 0.0), (-5, [], 0.0)]
    table = spark.createDataFrame([(i, v, 1.0) for i, v in rows.items()] + odd, "vec_id long, embedding array<float>, whitened double")
    table.write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_whitened_embeddings_match_an_eigenvalue_solver(spark, tmp_path, embeddings):
    found = {(r["vec_id"], r["component"]): r for r in jobs.whiten_embeddings(spark, write_embeddings(spark, tmp_path, embeddings)).collect()}
    steps = np.floor(1024 * np.array(list(embeddings.values()), dtype=float)).astype(np.int64) + 100_000
    n, sums = len(steps), steps.sum(0)
    centred = steps - sums / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    white = centred @ components[:, ::-1] / np.sqrt(values[::-1])
    assert len(found) == 8 * n
    for component in range(8):
        own = np.array([found[i, component + 1]["whitened"] for i in embeddings])
        assert np.allclose(own * np.sign(own @ white[:, component]), white[:, component], atol=1e-8)
    first = found[0, 1]
    assert first["n"] == n and first["identity_error"] < 1e-9
    assert np.isclose(first["explained"], values[-1] / values.sum())
    assert [found[i, 3]["deviation"] for i in embeddings] == ((n * steps - sums) ** 2).sum(1).tolist()


def test_search_and_whitening_without_usable_embeddings(spark, tmp_path):
    folder = write_embeddings(spark, tmp_path, {})
    assert jobs.whiten_embeddings(spark, folder).collect() == []
    assert jobs.find_similar_vectors(spark, folder).collect() == []


def test_directions_without_variance_have_no_component(spark):
    rows = [([i, 2 * i, 5],) for i in range(50)] + [([1, 2],)]
    table = spark.createDataFrame(rows, "vector array<long>")
    model = whitening.fit(table, 3)
    assert model.count == 50 and len(model.variances) == 1
    assert np.allclose(np.abs(model.components[:, 0]), np.array([1, 2, 0]) / np.sqrt(5))
    white = [r[0] for r in table.select(whitening.whiten(F.col("vector"), model)).collect()]
    assert white[-1] is None and np.isclose(np.var([w[0] for w in white[:-1]]), 1)
    assert whitening.fit(table.limit(1), 3).variances.size == 0


def test_deviation_beyond_64_bits_is_null(spark):
    table = spark.createDataFrame([([0],), ([10**9],), ([4 * 10**9],)], "vector array<long>")
    model = whitening.fit(table, 1)
    found = [r[0] for r in table.select(whitening.squared_deviation(F.col("vector"), model)).collect()]
    assert found == [None, (3 * 10**9 - 5 * 10**9) ** 2, None]


def test_principal_components_keep_small_variances():
    scale = np.geomspace(1, 1e-5, 6)
    turned, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(6, 6)))
    values, components = whitening.principal_components(turned @ np.diag(scale) @ turned.T)
    assert np.allclose(values, scale, rtol=1e-9)
    assert np.allclose(np.abs(components.T @ turned), np.eye(6), atol=1e-9)
