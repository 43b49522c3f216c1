"""Random forests on cells: the trees of the rows themselves, any depth, and predictions within the labels."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors

from fieldwork.operators import forests
from fieldwork.operators.boosting import TreeGrower
from fieldwork.operators.forests import RandomTrees
from fieldwork.plans import modeling as MD
from test_boosting import plain_tree


def table_of(spark, x, y):
    numbered = [(i, Vectors.dense(v.tolist()), float(t)) for i, (v, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(numbered, ["i", "features", "label"])


def predictions(model, table, column="prediction"):
    return [r[column] for r in model.transform(table).orderBy("i").collect()]


@pytest.mark.parametrize(("depth", "min_split", "min_leaf"), [(2, 2, 1), (100, 30, 2)])
def test_without_samples_each_tree_is_that_of_all_rows(spark, tmp_path, depth, min_split, min_leaf):
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.integers(0, 20, 300), rng.integers(0, 2, 300), np.ones(300)]).astype(float)
    y = x[:, 0] * (1 + x[:, 1]) + rng.normal(size=300)
    params = {"n_estimators": 3, "max_depth": depth, "min_samples_split": min_split, "min_samples_leaf": min_leaf, "bootstrap": False}
    table = table_of(spark, x, y)
    model = MD.build_regressor(MD.ModelSpec("Forest", "forest", params), "features", "label", "prediction").fit(table)
    found = predictions(model, table)
    assert np.allclose(found, plain_tree(x, y, depth, min_split, min_leaf))
    first, second, constant = model.importances()
    assert np.isclose(first + second, 1) and first > second > 0 and constant == 0
    PipelineModel([model]).save(f"{tmp_path}/model")
    assert np.allclose(predictions(PipelineModel.load(f"{tmp_path}/model"), table), found, rtol=1e-12)


def test_depth_has_no_cap(spark):
    # The best split always parts off the largest label, so the tree is as deep as there are rows.
    x = np.arange(45.0)[:, None]
    y = 3.0 ** x[:, 0]
    table = table_of(spark, x, y)
    assert np.allclose(predictions(RandomTrees(numTrees=1, maxDepth=100, bootstrap=False).fit(table), table), y)


def test_samples_differ_by_tree_and_stay_the_same_by_seed(spark):
    rng = np.random.default_rng(2)
    x, y = rng.normal(size=(200, 4)), rng.normal(size=200)
    table = table_of(spark, x, y)
    fits = [RandomTrees(numTrees=n, featureSubset="sqrt", seed=s).fit(table.repartition(p)) for n, s, p in ((20, 1, 1), (20, 1, 5), (20, 2, 1))]
    one, same, other = (predictions(f, table) for f in fits)
    assert np.allclose(one, same) and not np.allclose(one, other)
    assert fits[0].trees.distinct().count() == 20


def test_an_empty_sample_predicts_the_mean(spark):
    table = table_of(spark, np.zeros((1, 2)), np.array([5.0]))
    assert predictions(RandomTrees(numTrees=20).fit(table), table) == [5.0]


def test_many_tasks_draw_the_samples(spark, monkeypatch):
    monkeypatch.setattr(forests, "ROWS_PER_DRAW", 20)
    table = table_of(spark, np.arange(200.0)[:, None], np.arange(200.0)).coalesce(1)
    context = spark.sparkContext
    context.setJobGroup("draws", "samples of a forest")
    RandomTrees(numTrees=8).fit(table)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("draws") for s in tracker.getJobInfo(j).stageIds]
    assert 10 in {info.numTasks for info in map(tracker.getStageInfo, stages) if info}


def test_levels_with_many_nodes_take_little_memory():
    rng = np.random.default_rng(3)
    bins = np.unique(rng.integers(0, 60, (20_000, 4)), axis=0).astype(np.int16)
    y = rng.normal(size=len(bins))
    grower = TreeGrower(bins, np.full(4, 59), max_depth=100, min_split=2, min_leaf=1, features_per_split=4)
    tracemalloc.start()
    tree, leaf = grower.grow(np.ones(len(bins)), y, rng)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(tree["value"][leaf], y)
    assert peak < 12e6


def test_few_tasks_predict_with_many_trees(spark):
    x = np.arange(30.0)[:, None]
    table = table_of(spark, x, x[:, 0])
    model = RandomTrees(numTrees=80, maxDepth=2).fit(table)
    assert model.trees.rdd.getNumPartitions() == 10
    context = spark.sparkContext
    context.setJobGroup("predictions", "predictions of a forest")
    found = predictions(model, table)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("predictions") for s in tracker.getJobInfo(j).stageIds]
    assert max(info.numTasks for info in map(tracker.getStageInfo, stages) if info) < 10
    assert len(found) == 30 and min(found) >= 0 and max(found) <= 29


def test_a_saved_forest_has_few_files(spark, tmp_path):
    x = np.arange(30.0)[:, None]
    table = table_of(spark, x, x[:, 0])
    model = RandomTrees(numTrees=80, maxDepth=2).fit(table)
    model.save(f"{tmp_path}/forest")
    assert len(list((tmp_path / "forest" / "trees").glob("part-*"))) <= 2
    assert spark.read.parquet(f"{tmp_path}/forest/trees").count() == 80
