"""Feature stages that are learned from data and saved with a model.

``IndicatorEncoder`` learns the levels of categorical columns and adds one
0/1 column ``<prefix>_<level>`` per level, keeping every level (none is
dropped) and the source column. A null or unseen value is all zeros. Levels
are sorted numerically for numeric columns and in binary order for strings.
The vocabulary is collected with a cap: more levels than ``maxLevels`` is an
error, never a silent truncation.

``PopulationScaler`` standardises numeric columns with the mean and the
population deviation of the rows it is fitted on; a constant column becomes
0. Both are pure column expressions at transform time, so scoring stays in
whole-stage code generation, and both save and load with an MLlib
``Pipeline``.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_LEVELS = 1000


def indicator_name(prefix: str, level) -> str:
    return f"{prefix}_{level}"


class _EncoderParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "categorical columns", TypeConverters.toListString)
    prefixes = Param(Params._dummy(), "prefixes", "name prefix per column", TypeConverters.toListString)
    maxLevels = Param(Params._dummy(), "maxLevels", "largest vocabulary allowed per column", TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(maxLevels=DEFAULT_MAX_LEVELS, prefixes=[])

    def _prefixes(self) -> list[str]:
        cols = self.getOrDefault(self.inputCols)
        given = self.getOrDefault(self.prefixes)
        return given if given else list(cols)


class IndicatorEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, prefixes=None, maxLevels=DEFAULT_MAX_LEVELS):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "IndicatorEncoderModel":
        levels = []
        cap = self.getOrDefault(self.maxLevels)
        for c in self.getOrDefault(self.inputCols):
            distinct = dataset.where(F.col(c).isNotNull()).select(c).distinct().limit(cap + 1)
            values = [r[0] for r in distinct.collect()]
            if len(values) > cap:
                raise ValueError(f"column {c} has more than {cap} levels; index it instead of naming each level")
            numeric = isinstance(dataset.schema[c].dataType, T.NumericType)
            values = sorted(values) if numeric else sorted(values, key=lambda v: str(v).encode("utf-8"))
            levels.append([str(v) for v in values])
        model = IndicatorEncoderModel(
            inputCols=self.getOrDefault(self.inputCols),
            prefixes=self._prefixes(),
            levelsJson=json.dumps(levels),
        )
        return self._copyValues(model)


class IndicatorEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    levelsJson = Param(Params._dummy(), "levelsJson", "levels per column, as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, prefixes=None, levelsJson=None, maxLevels=DEFAULT_MAX_LEVELS):
        super().__init__()
        self._set(**self._input_kwargs)

    def levels(self) -> list[list[str]]:
        return json.loads(self.getOrDefault(self.levelsJson))

    def output_names(self) -> list[str]:
        names = []
        for prefix, levels in zip(self._prefixes(), self.levels()):
            names.extend(indicator_name(prefix, level) for level in levels)
        return names

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = {}
        for c, prefix, levels in zip(self.getOrDefault(self.inputCols), self._prefixes(), self.levels()):
            as_text = F.col(c).cast("string")
            for level in levels:
                columns[indicator_name(prefix, level)] = F.when(as_text == F.lit(level), F.lit(1.0)).otherwise(
                    F.lit(0.0)
                )
        return dataset.withColumns(columns)


class _ScalerParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "numeric columns", TypeConverters.toListString)
    outputPrefix = Param(Params._dummy(), "outputPrefix", "prefix of the scaled columns", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(outputPrefix="z_")

    def output_names(self) -> list[str]:
        prefix = self.getOrDefault(self.outputPrefix)
        return [f"{prefix}{c}" for c in self.getOrDefault(self.inputCols)]


class PopulationScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, outputPrefix="z_"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "PopulationScalerModel":
        cols = self.getOrDefault(self.inputCols)
        aggs = []
        for i, c in enumerate(cols):
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
        row = dataset.agg(*aggs).collect()[0]
        means = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(cols))]
        stds = [float(row[f"s{i}"]) if row[f"s{i}"] is not None else 0.0 for i in range(len(cols))]
        model = PopulationScalerModel(inputCols=cols, outputPrefix=self.getOrDefault(self.outputPrefix))
        model._set(means=means, stds=stds)
        return model


class PopulationScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "training means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "training population deviations", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputPrefix="z_", means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.inputCols)
        means = self.getOrDefault(self.means)
        stds = self.getOrDefault(self.stds)
        out = {}
        for name, c, m, s in zip(self.output_names(), cols, means, stds):
            x = F.col(c).cast("double")
            out[name] = (x - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0)
        return dataset.withColumns(out)
