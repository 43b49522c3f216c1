"""Boosted trees on cells against a plain search over all rows and splits."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors

from fieldwork.operators.boosting import BoostedTrees


def plain_tree(x, y, depth, min_split, min_leaf):
    """Predictions of a greedy regression tree for its own rows."""
    best = (1e-9, None)
    if depth and len(y) >= min_split:
        for f in range(x.shape[1]):
            for cut in np.unique(x[:, f])[:-1]:
                low = x[:, f] <= cut
                if min(low.sum(), (~low).sum()) >= min_leaf:
                    drop = y.var() * len(y) - y[low].var() * low.sum() - y[~low].var() * (~low).sum()
                    best = max(best, (drop, (f, cut)), key=lambda b: b[0])
    out = np.full(len(y), y.mean())
    if best[1]:
        low = x[:, best[1][0]] <= best[1][1]
        for part in (low, ~low):
            out[part] = plain_tree(x[part], y[part], depth - 1, min_split, min_leaf)
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.integers(0, 20, 300), rng.integers(0, 2, 300), rng.integers(0, 2, 300), np.ones(300)]).astype(float)
    return x, x[:, 0] * (1 + x[:, 1]) + rng.normal(size=300)


@pytest.mark.parametrize(("depth", "min_split", "min_leaf"), [(1, 2, 1), (4, 30, 7), (50, 2, 3)])
def test_same_trees_as_over_rows(spark, tmp_path, rows, depth, min_split, min_leaf):
    x, y = rows
    numbered = [(i, Vectors.dense(v.tolist()), float(t)) for i, (v, t) in enumerate(zip(x, y))]
    table = spark.createDataFrame(numbered, ["i", "features", "label"])
    model = BoostedTrees(rounds=6, learningRate=0.3, maxDepth=depth, minSplit=min_split, minLeaf=min_leaf).fit(table)
    want = np.full(len(y), y.mean())
    for _ in range(6):
        want += 0.3 * plain_tree(x, y - want, depth, min_split, min_leaf)
    found = [r.prediction for r in model.transform(table).orderBy("i").collect()]
    assert np.allclose(found, want)
    PipelineModel([model]).save(f"{tmp_path}/model")
    again = PipelineModel.load(f"{tmp_path}/model").transform(table).orderBy("i").collect()
    assert [r.prediction for r in again] == found


def test_feature_subsets_differ_by_seed_only(spark, rows):
    x, y = rows
    table = spark.createDataFrame([(Vectors.dense(v.tolist()), float(t)) for v, t in zip(x, y)], ["features", "label"])
    fits = [BoostedTrees(rounds=5, featureSubset="sqrt", seed=s).fit(table.repartition(p)) for s, p in ((1, 1), (1, 5), (2, 1))]
    one, same, other = ([r.prediction for r in f.transform(table).collect()] for f in fits)
    assert np.allclose(one, same) and not np.allclose(one, other)
