"""Random forests of regression trees, grown side by side on cells of equal rows.

As in boosting, rows between the same thresholds are alike to a tree. A tree's
bootstrap sample draws each row a Poisson number of times, so all it needs of a
cell is how many rows were drawn and the sum of their labels. Spark draws these
for all trees while it adds up the rows, and then sends each task the cells of a
few trees to grow. A task holds as many cells as lie between the thresholds,
however many rows there are.

The trees stay a table. To predict, each distinct cell is led through all trees
once, again in many tasks, and its mean is joined to the rows.
"""

from __future__ import annotations

import json
import posixpath
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators.boosting import TreeGrower, TreeParams, candidate_thresholds, cell

#: Trees that one task grows.
TREES_PER_TASK = 8
#: Trees that one task leads cells through. It adds up what they say, so fewer tasks have fewer sums to exchange.
TREES_PER_WALK = 40
#: Rows whose samples one task draws, and the most tasks that draw.
ROWS_PER_DRAW = 5_000
DRAWING_TASKS = 64
DRAWN = "part int, bins binary, n binary, total binary, n_rows long, label_sum double"
GROWN = "feature array<short>, bin array<short>, left array<int>, value array<double>, importance array<double>"
NODE_TYPES = {"feature": np.int16, "bin": np.int16, "left": np.int32, "value": np.float64}


class RandomTrees(Estimator, TreeParams, DefaultParamsReadable, DefaultParamsWritable):
    """A forest for squared loss. ``maxDepth`` and the least rows of a split and of a leaf hold exactly.

    ``featureSubset`` is ``all`` or ``sqrt``. Labels and features must not be null.
    """

    labelCol = Param(Params._dummy(), "labelCol", "label", TypeConverters.toString)
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "levels of splits", TypeConverters.toInt)
    minSplit = Param(Params._dummy(), "minSplit", "least rows of a node to split", TypeConverters.toInt)
    minLeaf = Param(Params._dummy(), "minLeaf", "least rows of a leaf", TypeConverters.toInt)
    featureSubset = Param(Params._dummy(), "featureSubset", "features tried for a split", TypeConverters.toString)
    bootstrap = Param(Params._dummy(), "bootstrap", "whether each tree has its own sample", TypeConverters.toBoolean)
    maxBins = Param(Params._dummy(), "maxBins", "bins of a feature", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of samples and features tried", TypeConverters.toInt)

    @keyword_only
    def __init__(
        self, *, featuresCol="features", labelCol="label", predictionCol="prediction", numTrees=100, maxDepth=30,
        minSplit=2, minLeaf=1, featureSubset="all", bootstrap=True, maxBins=64, seed=42,
    ):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(
            labelCol="label", numTrees=100, maxDepth=30, minSplit=2, minLeaf=1, featureSubset="all", bootstrap=True,
            maxBins=64, seed=42,
        )

    def _fit(self, dataset: DataFrame) -> "RandomTreesModel":
        get = self.getOrDefault
        rows = dataset.select(
            vector_to_array(get(self.featuresCol)).alias("x"), F.col(get(self.labelCol)).cast("double").alias("y")
        )
        first = rows.first()
        if first is None:
            raise ValueError("no rows to fit")
        size, n_trees, seed, bootstrap = len(first["x"]), get(self.numTrees), get(self.seed), get(self.bootstrap)
        thresholds = candidate_thresholds(rows, F.col("x"), size, get(self.maxBins))
        cuts = np.array([len(own) for own in thresholds])
        settings = (
            get(self.maxDepth),
            get(self.minSplit),
            get(self.minLeaf),
            size if get(self.featureSubset) == "all" else max(1, int(size**0.5)),
        )
        parts = -(-n_trees // TREES_PER_TASK)
        # The samples of all trees are many numbers from few rows, so the rows' size must not decide on the tasks.
        drawing = min(DRAWING_TASKS, -(-rows.count() // ROWS_PER_DRAW))

        def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                bins = np.array(batch["bins"].tolist(), dtype=np.int16).reshape(len(batch), size)
                y, count = batch["y"].to_numpy(), batch["count"].to_numpy()
                starts = np.flatnonzero(np.append(True, (bins[1:] != bins[:-1]).any(axis=1)))
                # Rows arrive sorted, so the first one tells batches apart, whatever task they are in.
                rng = np.random.default_rng([seed, zlib.crc32(bins[0].tobytes() + y[:1].tobytes())])
                written, found = bins[starts].tobytes(), []
                for part in range(parts):
                    shape = len(batch), min(TREES_PER_TASK, n_trees - part * TREES_PER_TASK)
                    times = rng.poisson(count[:, None], shape) if bootstrap else np.broadcast_to(count[:, None], shape)
                    n = np.add.reduceat(times, starts).astype(np.int32)
                    total = np.add.reduceat(times * y[:, None], starts)
                    found.append((part, written, n.tobytes(), total.tobytes(), int(count.sum()), float(count @ y)))
                yield pd.DataFrame(found, columns=["part", "bins", "n", "total", "n_rows", "label_sum"])

        def grow(drawn: pd.DataFrame) -> pd.DataFrame:
            part = int(drawn["part"].iloc[0])
            width = min(TREES_PER_TASK, n_trees - part * TREES_PER_TASK)
            bins = np.frombuffer(b"".join(drawn["bins"]), dtype=np.int16).reshape(-1, size)
            order = np.lexsort(bins.T)  # cells arrive in no fixed order
            n = np.frombuffer(b"".join(drawn["n"]), dtype=np.int32).reshape(-1, width)[order]
            total = np.frombuffer(b"".join(drawn["total"])).reshape(-1, width)[order]
            grower = TreeGrower(bins[order], cuts, *settings)
            found = []
            for k in range(width):
                own = n[:, k].astype(float)
                if own.any():
                    tree, _ = grower.grow(own, total[:, k], np.random.default_rng([seed, part, k]))
                else:  # a sample of few rows may be empty
                    mean = drawn["label_sum"].sum() / drawn["n_rows"].sum()
                    tree = {"feature": [-1], "bin": [0], "left": [0], "value": [mean], "gain": [0.0]}
                inner = np.asarray(tree["feature"]) >= 0
                gains = np.bincount(np.asarray(tree["feature"])[inner], np.asarray(tree.pop("gain"))[inner], size)
                # Arrays of a column's own type are handed to Spark whole, others number by number.
                tree = {name: np.asarray(of, dtype=NODE_TYPES[name]) for name, of in tree.items()}
                found.append(tree | {"importance": gains})
            return pd.DataFrame(found)

        alike = rows.groupBy(cell(F.col("x"), thresholds).alias("bins"), "y").count()
        drawn = alike.repartition(drawing, "bins").sortWithinPartitions("bins", "y").mapInPandas(draw, DRAWN)
        trees = drawn.repartition(parts, "part").groupBy("part").applyInPandas(grow, GROWN).checkpoint()
        model = RandomTreesModel(featuresCol=get(self.featuresCol), predictionCol=get(self.predictionCol))
        model._set(thresholds=json.dumps(thresholds), numTrees=n_trees)
        model.trees = trees
        return model


class RandomTreesModel(Model, TreeParams, MLReadable, MLWritable):
    """``trees`` is a table with one row per tree, saved beside the other settings."""

    thresholds = Param(Params._dummy(), "thresholds", "thresholds of each feature as JSON", TypeConverters.toString)
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    trees: DataFrame

    @keyword_only
    def __init__(self, *, featuresCol="features", predictionCol="prediction"):
        super().__init__()
        self._set(**self._input_kwargs)

    def importances(self) -> list[float]:
        """Each feature's share of the drop in squared error over all splits."""
        found = self.trees.select(F.posexplode("importance")).groupBy("pos").agg(F.sum("col")).collect()
        drops = [drop for _, drop in sorted(map(tuple, found))]
        return [drop / (sum(drops) or 1.0) for drop in drops]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        thresholds, n_trees = json.loads(self.getOrDefault(self.thresholds)), self.getOrDefault(self.numTrees)
        size, name = len(thresholds), self.getOrDefault(self.predictionCol)

        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                bins = np.array(batch["__cell"].tolist(), dtype=np.int16)
                yield pd.DataFrame({"cells": [bins.tobytes()]})

        def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums: dict[bytes, np.ndarray] = {}
            for batch in batches:
                for cells, *tree in zip(*(batch[c] for c in ("cells", "feature", "bin", "left", "value"))):
                    feature, cut, left, value = tree
                    bins = np.frombuffer(cells, dtype=np.int16)
                    node = np.zeros(len(bins) // size, dtype=np.int64)
                    live = np.arange(len(node)) if feature[0] >= 0 else np.zeros(0, dtype=np.int64)
                    at = node[live]
                    while len(live):
                        at = left[at] + (bins[live * size + feature[at]] > cut[at])
                        node[live] = at
                        inner = feature[at] >= 0
                        live, at = live[inner], at[inner]
                    sums[cells] = sums.get(cells, 0) + value[node]
            for cells, total in sums.items():
                bins = np.frombuffer(cells, dtype=np.int16).reshape(-1, size)
                yield pd.DataFrame({"__cell": list(bins), "__sum": total})

        rows = dataset.withColumn("__cell", cell(vector_to_array(self.getOrDefault(self.featuresCol)), thresholds))
        asked = rows.select("__cell").distinct().mapInPandas(pack, "cells binary")
        trees = self.trees.drop("importance").coalesce(-(-n_trees // TREES_PER_WALK))
        sums = asked.crossJoin(trees).mapInPandas(walk, "__cell array<short>, __sum double")
        means = sums.groupBy("__cell").agg((F.sum("__sum") / n_trees).alias(name))
        return rows.join(means, "__cell", "left").select(*dataset.columns, name)

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader(cls)


class _ForestWriter(MLWriter):
    def __init__(self, model: RandomTreesModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter(self.model).saveImpl(path)
        # The tasks that grew the trees would each leave a small file, all to be opened again to predict.
        trees = self.model.trees.coalesce(-(-self.model.getOrDefault(self.model.numTrees) // TREES_PER_WALK))
        trees.write.parquet(posixpath.join(path, "trees"))


class _ForestReader(MLReader):
    def __init__(self, cls: type[RandomTreesModel]):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> RandomTreesModel:
        model = DefaultParamsReader(self.cls).load(path)
        model.trees = SparkSession.active().read.parquet(posixpath.join(path, "trees"))
        return model
