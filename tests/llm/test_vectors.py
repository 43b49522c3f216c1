"""Whitening and neighbour search against NumPy on small made-up vectors, odd ones included."""

from __future__ import annotations

import numpy as np
import pytest

from fieldwork.llm import neighbours, whitening

NAN, INF = float("nan"), float("inf")
ODD = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [NAN] * 6, [1.0, INF, 0.0, 0.0, 0.0, 0.0], [1.0, 2.0]]


def folder_of(spark, tmp_path, vectors):
    rows = [(i, v, "clashing") for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string").write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("gap", [1.0, 1e-6, 1e-12, 0.0])
def test_eigenvectors_of_clustered_values(gap):
    rng = np.random.default_rng(3)
    basis = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    values = np.array([5 + 2 * gap, 5 + gap, 5, 3, 3 - gap, 1, 1, 1, 0.5, 0.1, 0, 0])
    matrix = (basis * values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.refined_eigenvectors(matrix)
    assert np.allclose(found, values, atol=1e-14)
    assert np.abs(vectors.T @ vectors - np.eye(12)).max() < 1e-15
    residual = matrix.astype(np.longdouble) @ vectors - vectors * found
    assert np.abs(residual).max() < 3e-15


def test_whitening(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 6)) * [1, 2, 3, 4, 5, 6] + 1000
    vectors = [*vectors.astype(np.float32).tolist(), *ODD]
    vectors += [vectors[0]] * 200  # copies must not bend the result
    folder = folder_of(spark, tmp_path, vectors)
    grid = {i: np.floor(256 * np.array(v, dtype=np.float32).astype(float)).astype(int) for i, v in enumerate(vectors) if v not in ODD}
    fit = np.unique(list(grid.values()), axis=0)
    values, basis = np.linalg.eigh(np.cov(fit.T, bias=True))
    found = {}
    for row in whitening.whiten_embeddings(spark, folder).collect():
        found.setdefault(row.vec_id, {})[row.component] = row
    assert found.keys() == grid.keys()
    for i, x in grid.items():
        assert sorted(found[i]) == [1, 2, 3, 4]
        for k, row in found[i].items():
            assert abs(abs(row.whitened) - abs((x - fit.mean(axis=0)) @ basis[:, -k]) / np.sqrt(values[-k])) < 1e-9
            assert row.n == len(fit) and row.deviation == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum()
            assert row.explained == pytest.approx(values[-k] / values.sum()) and row.identity_error < 1e-9


def test_neighbours_are_mostly_the_true_ones(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32)
    vectors[1000:1900] = vectors[50]  # one vector holds a third of all rows
    folder = folder_of(spark, tmp_path, [*vectors.tolist(), [0.0] * 24, None])
    exact = vectors.astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    found = {}
    for row in neighbours.find_neighbours(spark, folder).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row)
    assert sorted(found) == list(range(0, 3000, 50))
    hits = 0
    for query, rows in found.items():
        cosines = exact @ exact[query]
        true = [i for i in np.lexsort((np.arange(3000), -cosines.round(12))).tolist() if i != query][:5]
        hits += len({r.vec_id for r in rows} & set(true))
        assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5] and all(abs(r.score - cosines[r.vec_id]) < 1e-12 for r in rows)
    assert hits >= 0.9 * 5 * len(found)
    assert [r.vec_id for r in found[50]] == [1000, 1001, 1002, 1003, 1004]
    assert [r.vec_id for r in found[1050]] == [50, 1000, 1001, 1002, 1003]


def test_every_code_within_the_radius_is_found():
    rng = np.random.default_rng(4)
    codes = rng.integers(0, 256, size=(2000, 5), dtype=np.uint8)
    for radius in (0, 3, 7, 11, 20, 40):
        index = neighbours.Index(codes, radius)
        for code in codes[:20] ^ rng.integers(0, 4, size=(20, 5), dtype=np.uint8):
            apart = np.bitwise_count(codes ^ code).sum(axis=1)
            assert index.within(code).tolist() == np.flatnonzero(apart <= radius).tolist()


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0, 3.0]], [[1.0, 0.0], [0.0, 1.0], [2.0, 0.0]]])
def test_few_vectors(spark, tmp_path, vectors):
    folder = folder_of(spark, tmp_path, vectors)
    whitened = whitening.whiten_embeddings(spark, folder).collect()
    assert len({r.vec_id for r in whitened}) in (0, len(vectors))
    usable = [v for v in vectors if v]
    near = neighbours.find_neighbours(spark, folder).orderBy("rank").collect()
    assert [r.vec_id for r in near] == ([2, 1] if len(usable) == 3 else [])
