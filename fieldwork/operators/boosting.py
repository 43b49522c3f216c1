"""Gradient-boosted regression trees on cells of equal rows.

Trees split each feature at a limited number of thresholds, so rows that lie
between the same thresholds in every feature are alike to them. Spark adds such
rows up to one cell with their number and the sum of their labels, which is all
that squared loss needs. Hundreds of rounds then run over the cells in a single
task, without a Spark job for each round or level, and give the trees that the
rows themselves would. The number of cells is bounded by the thresholds, not by
the number of rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNLIMITED_DEPTH = 1 << 20
TREES = "feature array<int>, threshold array<double>, left array<int>, value array<double>"


def candidate_thresholds(rows: DataFrame, values: Column, size: int, max_bins: int) -> list[list[float]]:
    """For each position of the array ``values``, at most ``max_bins - 1`` thresholds between its values.

    They lie halfway between neighbouring quantiles, so a feature with few values
    is split wherever they differ. The smallest and largest value always count.
    """
    steps = F.array(*(F.lit(i / (max_bins - 2)) for i in range(1, max_bins - 2)))
    row = rows.select(values.alias("x")).agg(
        *(
            F.array_sort(F.array_distinct(F.concat(F.array(F.min(x), F.max(x)), F.percentile_approx(x, steps))))
            for x in (F.col("x")[i] for i in range(size))
        )
    ).first()
    return [[(a + b) / 2 for a, b in zip(found, found[1:])] if found and found[0] is not None else [] for found in row]


def cell(values: Column, thresholds: Sequence[Sequence[float]]) -> Column:
    """For each position of ``values``, the number of its thresholds that the value exceeds."""
    return F.array(
        *(sum(((values[i] > t).cast("int") for t in own), F.lit(0)).cast("short") for i, own in enumerate(thresholds))
    )


def cells(rows: DataFrame, values: Column, label: str, thresholds: Sequence[Sequence[float]]) -> DataFrame:
    """``bins, n, total``: rows between the same thresholds, their number and the sum of their labels."""
    return rows.groupBy(cell(values, thresholds).alias("bins")).agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("total"))


class TreeGrower:
    """Grows trees over cells, a level at a time, by the largest drop in squared error.

    A node is split only if it has ``min_split`` rows and both parts keep
    ``min_leaf``. ``features_per_split`` features, drawn anew for each node, are
    tried. ``cuts`` holds the number of thresholds of each feature.
    """

    #: Sums held at once for the nodes of a level, few enough to stay in a processor's cache.
    SUMS = 1 << 17

    def __init__(self, bins: np.ndarray, cuts: np.ndarray, max_depth, min_split, min_leaf, features_per_split):
        self.bins = bins
        self.max_depth, self.min_split, self.min_leaf = max_depth, min_split, min_leaf
        self.per_split = features_per_split
        # The thresholds of all features stand side by side.
        self.starts = np.cumsum(cuts) - cuts
        self.width = int(cuts.sum())
        self.feature = np.repeat(np.arange(len(cuts)), cuts)
        self.bin = np.arange(self.width) - self.starts[self.feature]
        self.long = [slice(a, a + n) for a, n in zip(self.starts.tolist(), cuts.tolist()) if n > 1]
        # A cell counts at the last threshold that it exceeds. Most features are indicators that are mostly 0,
        # so few places have to be kept for each cell; the column after the last one takes the empty ones.
        row, column = np.nonzero(bins)
        each = np.bincount(row, minlength=len(bins))
        self.places = np.full((len(bins), max(1, each.max(initial=0))), self.width)
        self.places[row, np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)] = (
            self.starts[column] + bins[row, column] - 1
        )

    def _above(self, at: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
        """By node and threshold, the sum of ``weights`` of the cells above it."""
        sums = np.bincount(at, weights, count * (self.width + 1)).reshape(count, -1)[:, :-1]
        for own in self.long:
            sums[:, own] = sums[:, own][:, ::-1].cumsum(axis=1)[:, ::-1]
        return sums

    def _best(self, node, live, n, total, rows, sums, tried) -> tuple[np.ndarray, np.ndarray]:
        """The best threshold of each node and the drop in squared error that it brings."""
        at = (node[:, None] * (self.width + 1) + self.places[live]).ravel()
        k = self.places.shape[1]
        n_high = self._above(at, np.repeat(n[live], k), len(rows))
        high = self._above(at, np.repeat(total[live], k), len(rows))
        allowed = (n_high >= self.min_leaf) & (n_high <= (rows - self.min_leaf)[:, None])
        if tried is not None:
            allowed &= tried[:, self.feature]
        # Deep in a tree few thresholds leave rows on both sides, so the drop is worked out for those only.
        at = np.flatnonzero(allowed)
        of = at // self.width
        n_high, in_all = n_high.ravel()[at], rows[of]
        # The drop follows from how far the upper part's sum is off the node's mean.
        off = high.ravel()[at] - n_high * (sums / rows)[of]
        gain = np.zeros(allowed.shape)
        gain.ravel()[at] = off * off * in_all / ((in_all - n_high) * n_high)
        best = gain.argmax(axis=1)
        return best, gain[np.arange(len(rows)), best]

    def grow(self, n: np.ndarray, total: np.ndarray, rng: np.random.Generator) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """A tree for cells of ``n`` rows whose labels add up to ``total``, as arrays by node, and each cell's leaf.

        ``feature`` is -1 in a leaf. Cells whose bin exceeds ``bin`` go to the node
        after ``left``, the others to ``left``. ``gain`` is the drop in squared error.
        Cells without rows take no part.
        """
        n_features = self.bins.shape[1]
        leaf, live = np.zeros(len(total), dtype=np.int64), np.flatnonzero(n)
        levels: list[tuple[np.ndarray, ...]] = []
        first, count = 0, 1  # the nodes of this level
        for depth in range(self.max_depth + 1):
            node = leaf[live] - first
            rows = np.bincount(node, n[live], count)
            sums = np.bincount(node, total[live], count)
            feature, cut, left, drop = np.full(count, -1), *np.zeros((2, count), dtype=np.int64), np.zeros(count)
            levels.append((feature, cut, left, sums / rows, drop))
            may = np.flatnonzero(rows >= max(self.min_split, 2 * self.min_leaf))
            if depth == self.max_depth or not len(may) or not self.width:
                break
            tried = None
            if self.per_split < n_features:
                tried = rng.random((len(may), n_features)).argsort(axis=1).argsort(axis=1) < self.per_split
            place = np.full(count, -1)
            place[may] = np.arange(len(may))
            stays = place[node] >= 0
            live, node = live[stays], place[node[stays]]
            best, gain = np.zeros(len(may), dtype=np.int64), np.zeros(len(may))
            step = max(1, self.SUMS // self.width)
            for low in range(0, len(may), step):
                part = slice(low, low + step)
                of = slice(None) if len(may) <= step else (node >= low) & (node < low + step)
                best[part], gain[part] = self._best(
                    node[of] - low, live[of], n, total, rows[may[part]], sums[may[part]], None if tried is None else tried[part]
                )
            split = gain > 1e-12 * rows[may]
            if not split.any():
                break
            follow = first + count + 2 * (np.cumsum(split) - 1)
            at = may[split]
            feature[at], cut[at], left[at], drop[at] = self.feature[best[split]], self.bin[best[split]], follow[split], gain[split]
            moves = split[node]
            live, node = live[moves], node[moves]
            leaf[live] = follow[node] + (self.bins[live, self.feature[best[node]]] > self.bin[best[node]])
            first, count = first + count, 2 * int(split.sum())
        arrays = map(np.concatenate, zip(*levels))
        return dict(zip(("feature", "bin", "left", "value", "gain"), arrays)), leaf


def boost(of: pd.DataFrame, thresholds: Sequence[Sequence[float]], p: dict) -> Iterator[dict]:
    """The trees of all rounds. The first is a single leaf, the mean of all labels; the others are already shrunk."""
    bins, n = np.array(of["bins"].tolist(), dtype=np.int64), of["n"].to_numpy(dtype=float)
    order = np.lexsort(bins.T)  # cells arrive in no fixed order
    bins, n, total = bins[order], n[order], of["total"].to_numpy(dtype=float)[order]
    grower = TreeGrower(
        bins, np.array([len(own) for own in thresholds]), p["max_depth"], p["min_split"], p["min_leaf"], p["per_split"]
    )
    rng = np.random.default_rng(p["seed"])
    mean = total.sum() / n.sum()
    yield {"feature": [-1], "threshold": [0.0], "left": [0], "value": [mean]}
    left_over = total - n * mean
    for _ in range(p["rounds"]):
        tree, leaf = grower.grow(n, left_over, rng)
        value = tree["value"] * p["rate"]
        left_over = left_over - n * value[leaf]
        cuts = [thresholds[f][b] if f >= 0 else 0.0 for f, b in zip(tree["feature"].tolist(), tree["bin"].tolist())]
        yield {"feature": tree["feature"], "threshold": cuts, "left": tree["left"], "value": value}


class TreeParams(Params):
    featuresCol = Param(Params._dummy(), "featuresCol", "vector of features", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "column to add", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(featuresCol="features", predictionCol="prediction")


class BoostedTrees(Estimator, TreeParams, DefaultParamsReadable, DefaultParamsWritable):
    """Boosting with squared loss. ``maxDepth`` and the least rows of a split and of a leaf hold exactly.

    ``featureSubset`` is ``all`` or ``sqrt``. Labels and features must not be null.
    """

    labelCol = Param(Params._dummy(), "labelCol", "label", TypeConverters.toString)
    rounds = Param(Params._dummy(), "rounds", "number of trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "levels of splits", TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "share of each tree that is added", TypeConverters.toFloat)
    minSplit = Param(Params._dummy(), "minSplit", "least rows of a node to split", TypeConverters.toInt)
    minLeaf = Param(Params._dummy(), "minLeaf", "least rows of a leaf", TypeConverters.toInt)
    featureSubset = Param(Params._dummy(), "featureSubset", "features tried for a split", TypeConverters.toString)
    maxBins = Param(Params._dummy(), "maxBins", "bins of a feature", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the features tried", TypeConverters.toInt)

    @keyword_only
    def __init__(
        self, *, featuresCol="features", labelCol="label", predictionCol="prediction", rounds=100, maxDepth=3,
        learningRate=0.1, minSplit=2, minLeaf=1, featureSubset="all", maxBins=64, seed=42,
    ):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(
            labelCol="label", rounds=100, maxDepth=3, learningRate=0.1, minSplit=2, minLeaf=1, featureSubset="all",
            maxBins=64, seed=42,
        )

    def _fit(self, dataset: DataFrame) -> "BoostedTreesModel":
        get, label = self.getOrDefault, self.getOrDefault(self.labelCol)
        rows = dataset.select(vector_to_array(get(self.featuresCol)).alias("x"), F.col(label).cast("double").alias("y"))
        first = rows.first()
        if first is None:
            raise ValueError("no rows to fit")
        size = len(first["x"])
        thresholds = candidate_thresholds(rows, F.col("x"), size, get(self.maxBins))
        settings = {
            "rounds": get(self.rounds),
            "rate": get(self.learningRate),
            "max_depth": get(self.maxDepth),
            "min_split": get(self.minSplit),
            "min_leaf": get(self.minLeaf),
            "per_split": size if get(self.featureSubset) == "all" else max(1, int(size**0.5)),
            "seed": get(self.seed),
        }

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            parts = list(batches)
            if parts:
                yield pd.DataFrame(boost(pd.concat(parts, ignore_index=True), thresholds, settings))

        trees = cells(rows, F.col("x"), "y", thresholds).repartition(1).mapInPandas(run, TREES).collect()
        model = BoostedTreesModel(featuresCol=get(self.featuresCol), predictionCol=get(self.predictionCol))
        return model._set(trees=json.dumps([list(tree) for tree in trees]))


class BoostedTreesModel(Model, TreeParams, DefaultParamsReadable, DefaultParamsWritable):
    """``trees`` is JSON: for each tree the lists ``feature, threshold, left, value`` by node."""

    trees = Param(Params._dummy(), "trees", "trees as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, featuresCol="features", predictionCol="prediction", trees=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        written = self.getOrDefault(self.trees)

        def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            trees = [[np.array(part) for part in tree] for tree in json.loads(written)]
            for batch in batches:
                x, rows = np.array(batch.tolist(), dtype=float), np.arange(len(batch))
                out = np.zeros(len(batch))
                for feature, threshold, left, value in trees:
                    node = np.zeros(len(batch), dtype=np.int64)
                    inner = feature[node] >= 0
                    while inner.any():
                        further = left[node] + (x[rows, feature[node]] > threshold[node])
                        node = np.where(inner, further, node)
                        inner = feature[node] >= 0
                    out += value[node]
                yield pd.Series(out)

        column = F.pandas_udf(predict, "double")(vector_to_array(self.getOrDefault(self.featuresCol)))
        return dataset.withColumn(self.getOrDefault(self.predictionCol), column)
