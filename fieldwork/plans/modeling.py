"""Duration models: feature sets, model presets, fitting and evaluation.

A model is an MLlib ``Pipeline``: the indicator encoder (vocabulary learned
on all prepared rows, so every level keeps its column), a population
scaler fitted on the training rows, a ``VectorAssembler`` and a regressor.
The fitted ``PipelineModel`` carries all of its preprocessing, so it can be
saved and reloaded to score exactly as before.

Evaluation runs on one prepared table that is checkpointed once with its
split and fold columns; every fit then reads the same small, stable input.
Fits are independent MLlib jobs, so they are submitted from a thread pool and
run concurrently on the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
import threading
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators.boosting import UNLIMITED_DEPTH, BoostedTrees
from fieldwork.operators.cleaning import bounded_broadcast
from fieldwork.operators.encoding import IndicatorEncoder, IndicatorEncoderModel, PopulationScaler
from fieldwork.operators.forests import RandomTrees
from fieldwork.operators.splitting import assign_folds, assign_test_rows
from fieldwork.session import checkpoint_dir

LABEL = "workTime"
SEED = 42
# Candidate thresholds per continuous feature.
MAX_BINS = 64
# Rows per partition of the evaluation table.
ROWS_PER_PARTITION = 20_000

MODEL_NAMES = ["Linear", "Lasso", "Random Forest", "Gradient Boosting"]
BASELINE = "Baseline"


@dataclass(frozen=True)
class FeatureSet:
    """Numeric columns plus categorical columns encoded as 0/1 indicators."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    def without(self, *names: str) -> "FeatureSet":
        return FeatureSet(
            tuple(c for c in self.numeric if c not in names), tuple(c for c in self.categorical if c not in names)
        )


SLICKLINE_FEATURES = FeatureSet(("amount",), ("businessEquipmentID", "region", "job_month"))
WATER_FEATURES = FeatureSet(("volume",), ("businessEquipmentID",))
COMBINED_FEATURES = FeatureSet(("amount", "volume"), ("businessEquipmentID", "region", "job_month"))
MEASURED_FEATURES = FeatureSet(("volume", "quantity", "amount"), ("businessEquipmentID",))


@dataclass(frozen=True)
class ModelSpec:
    """A regressor and its settings, named as in the comparison tables.

    ``kind`` is ``linear``, ``lasso``, ``forest`` or ``boosting``. Tree
    settings follow the usual names: ``n_estimators``, ``max_depth`` (None
    for unlimited), ``max_features`` (``all``/``auto``/``none`` or
    ``sqrt``), ``min_samples_split``, ``min_samples_leaf``, ``bootstrap``,
    ``learning_rate``; ``alpha`` is the lasso penalty.
    """

    name: str
    kind: str
    params: dict = field(default_factory=dict)


LINEAR = ModelSpec("Linear", "linear")
LASSO = ModelSpec("Lasso", "lasso", {"alpha": 0.1})

SLICKLINE_MODELS = [
    LINEAR,
    LASSO,
    ModelSpec(
        "Random Forest",
        "forest",
        {
            "n_estimators": 600,
            "max_depth": 100,
            "max_features": "all",
            "min_samples_split": 10,
            "min_samples_leaf": 2,
            "bootstrap": True,
        },
    ),
    ModelSpec(
        "Gradient Boosting",
        "boosting",
        {
            "n_estimators": 600,
            "max_depth": 7,
            "learning_rate": 0.005,
            "max_features": "all",
            "min_samples_split": 15,
            "min_samples_leaf": 8,
        },
    ),
]

WATER_MODELS = [
    LINEAR,
    LASSO,
    ModelSpec(
        "Random Forest",
        "forest",
        {
            "n_estimators": 500,
            "max_depth": None,
            "max_features": "sqrt",
            "min_samples_split": 8,
            "min_samples_leaf": 4,
            "bootstrap": True,
        },
    ),
    ModelSpec(
        "Gradient Boosting",
        "boosting",
        {
            "n_estimators": 500,
            "max_depth": 5,
            "learning_rate": 0.1,
            "max_features": "sqrt",
            "min_samples_split": 8,
            "min_samples_leaf": 4,
        },
    ),
]


def _subset_strategy(max_features) -> str:
    if max_features in (None, "all", "auto", "none"):
        return "all"
    return str(max_features)


def build_regressor(spec: ModelSpec, features_col: str, label: str, prediction_col: str, seed: int = SEED):
    """The estimator for ``spec``.

    Lasso minimises RSS/2n + alpha * L1 on the already standardised
    features (``standardization=False``). Forests and boosting keep to all settings.
    """
    p = spec.params
    common = {"featuresCol": features_col, "labelCol": label, "predictionCol": prediction_col}
    if spec.kind == "linear":
        return LinearRegression(regParam=0.0, solver="normal", fitIntercept=True, **common)
    if spec.kind == "lasso":
        return LinearRegression(
            regParam=float(p.get("alpha", 0.1)),
            elasticNetParam=1.0,
            standardization=False,
            fitIntercept=True,
            maxIter=1000,
            tol=1e-10,
            **common,
        )
    if spec.kind == "forest":
        return RandomTrees(
            numTrees=int(p.get("n_estimators", 100)),
            maxDepth=UNLIMITED_DEPTH if p.get("max_depth") is None else int(p["max_depth"]),
            featureSubset=_subset_strategy(p.get("max_features", "all")),
            minSplit=int(p.get("min_samples_split", 2)),
            minLeaf=int(p.get("min_samples_leaf", 1)),
            bootstrap=bool(p.get("bootstrap", True)),
            maxBins=MAX_BINS,
            seed=seed,
            **common,
        )
    if spec.kind == "boosting":
        return BoostedTrees(
            rounds=int(p.get("n_estimators", 100)),
            maxDepth=UNLIMITED_DEPTH if p.get("max_depth", 3) is None else int(p.get("max_depth", 3)),
            learningRate=float(p.get("learning_rate", 0.1)),
            featureSubset=_subset_strategy(p.get("max_features", "all")),
            minSplit=int(p.get("min_samples_split", 2)),
            minLeaf=int(p.get("min_samples_leaf", 1)),
            maxBins=MAX_BINS,
            seed=seed,
            **common,
        )
    raise ValueError(f"unknown model kind: {spec.kind}")


def prediction_column(name: str, label: str = LABEL) -> str:
    return f"{label}_pred_{name.replace(' ', '_')}"


# ---------------------------------------------------------------------------
# Encoding and the shared evaluation table


def fit_encoder(prepared: DataFrame, features: FeatureSet) -> IndicatorEncoderModel:
    """Vocabulary of the categorical features over all prepared rows."""
    return IndicatorEncoder(inputCols=list(features.categorical)).fit(prepared)


def feature_names(features: FeatureSet, encoder: IndicatorEncoderModel) -> list[str]:
    """Model input names: numeric columns, then ``prefix_level`` indicators."""
    return list(features.numeric) + encoder.output_names()


def feature_pipeline(names: Sequence[str]) -> Pipeline:
    """Scaler and assembler: from named columns to one standardised ``features`` vector."""
    scaler = PopulationScaler(inputCols=list(names), outputPrefix="z_")
    return Pipeline(stages=[scaler, VectorAssembler(inputCols=scaler.output_names(), outputCol="features")])


def model_pipeline(
    spec: ModelSpec, names: Sequence[str], label: str = LABEL, encoder: IndicatorEncoderModel | None = None
) -> Pipeline:
    """Scaler, assembler and regressor (preceded by a fitted encoder if given)."""
    regressor = build_regressor(spec, "features", label, prediction_column(spec.name, label))
    stages = ([encoder] if encoder is not None else []) + [*feature_pipeline(names).getStages(), regressor]
    return Pipeline(stages=stages)


@dataclass
class Evaluation:
    """A prepared table with indicators, ``is_test`` and ``fold`` (training rows)."""

    data: DataFrame
    encoder: IndicatorEncoderModel
    features: FeatureSet
    names: list[str]
    label: str

    @property
    def train(self) -> DataFrame:
        return self.data.where(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.data.where(F.col("is_test"))

    def with_features(self, features: FeatureSet) -> "Evaluation":
        """The same rows and split with a subset of the features."""
        prefixes = tuple(f"{c}_" for c in features.categorical)
        indicators = [n for n in self.encoder.output_names() if n.startswith(prefixes)]
        return Evaluation(self.data, self.encoder, features, list(features.numeric) + indicators, self.label)


def evaluation_table(
    prepared: DataFrame,
    features: FeatureSet,
    label: str = LABEL,
    test_fraction: float = 0.25,
    folds: int = 5,
    seed: int = SEED,
    encoder: IndicatorEncoderModel | None = None,
) -> Evaluation:
    """Split, fold and encode the prepared rows, then checkpoint the result.

    The checkpoint writes the table to the shared checkpoint folder, cutting
    the lineage back to the raw tables: every later fit re-reads these rows
    instead of recomputing the preparation.
    """
    checkpoint_dir(prepared.sparkSession)
    # Vocabulary, split and folds each take passes of their own, so the rows are prepared once for all of them.
    prepared = prepared.checkpoint()
    encoder = encoder or fit_encoder(prepared, features)
    split = assign_test_rows(prepared, "jobID", test_fraction, seed)
    train_folds = assign_folds(split.where(~F.col("is_test")).select("jobID"), "jobID", folds, seed)
    # Every fit reads these rows several times: partitions sized to the data spare
    # small tables near-empty tasks, and no task of a large one reads much.
    partitions = max(1, -(-prepared.count() // ROWS_PER_PARTITION))
    # Rows arrive from a shuffle in no fixed order; bootstrap sampling and
    # split candidates follow row order, so sort within partitions to make
    # every seeded fit reproducible.
    joined = split.join(train_folds, "jobID", "left").repartition(partitions, "jobID").sortWithinPartitions("jobID")
    # Indicators are added last: there can be hundreds, which the shuffles above needn't carry.
    data = encoder.transform(joined).checkpoint(eager=True)
    return Evaluation(data, encoder, features, feature_names(features, encoder), label)


def keep_split(rows: DataFrame, features: FeatureSet, label: str = LABEL) -> Evaluation:
    """An evaluation of prepared rows that already tell their part in ``is_test``."""
    checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    encoder = fit_encoder(rows, features)
    partitions = max(1, rows.rdd.getNumPartitions())
    sorted_rows = rows.withColumn("fold", F.lit(None).cast("int")).repartition(partitions, "jobID").sortWithinPartitions("jobID")
    data = encoder.transform(sorted_rows).checkpoint(eager=True)
    return Evaluation(data, encoder, features, feature_names(features, encoder), label)


# ---------------------------------------------------------------------------
# Baseline: the training mean per equipment type


def group_mean_predictions(train: DataFrame, rows: DataFrame, key: str, label: str, out: str) -> DataFrame:
    """Add ``out``: the training mean of ``label`` in the row's ``key`` group,
    or the overall training mean for a group unseen in training."""
    means = train.groupBy(key).agg(F.avg(label).alias("__group_mean"))
    overall = train.agg(F.avg(label).alias("__overall"))
    return (
        rows.join(bounded_broadcast(means), key, "left")
        .crossJoin(F.broadcast(overall))
        .withColumn(out, F.coalesce(F.col("__group_mean"), F.col("__overall")))
        .drop("__group_mean", "__overall")
    )


# ---------------------------------------------------------------------------
# Metrics


def rmse(label: str, prediction: str) -> F.Column:
    return F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2)))


def r2(label: str, prediction: str) -> F.Column:
    return F.lit(1.0) - F.try_divide(F.avg(F.pow(F.col(label) - F.col(prediction), 2)), F.var_pop(label))


# ---------------------------------------------------------------------------
# Fitting


def default_parallelism(spark: SparkSession) -> int:
    """Concurrent fits: one per core, at most 8 (more was measured slower)."""
    return max(1, min(8, spark.sparkContext.defaultParallelism))


def _spec_key(spec: ModelSpec) -> tuple:
    return (spec.kind, tuple(sorted((k, repr(v)) for k, v in spec.params.items())))


class FitCache:
    """Fitted pipelines of one evaluation table, shared by the jobs that use it.

    ``fit(spec, fold)`` trains on the training rows (``fold=None``) or on the
    training rows outside ``fold``. Concurrent requests for the same fit wait
    for one computation instead of repeating it. The regressors of one training
    part read the same checkpointed vectors: each job of a fit carries the plan of
    its input along.
    """

    def __init__(self, ev: Evaluation):
        self.ev = ev
        self._futures: dict[tuple, Future] = {}
        self._lock = threading.Lock()

    def vectors(self, fold: int | None = None) -> tuple[PipelineModel, DataFrame]:
        """The fitted preprocessing of a training part, and its ``features`` and label."""
        return self._once(("vectors", fold), lambda: self._vectors(fold))

    def _vectors(self, fold: int | None) -> tuple[PipelineModel, DataFrame]:
        train = self.ev.train if fold is None else self.ev.train.where(F.col("fold") != fold)
        prepare = feature_pipeline(self.ev.names).fit(train)
        return prepare, prepare.transform(train).select("features", self.ev.label).checkpoint()

    def _fit(self, spec: ModelSpec, fold: int | None) -> PipelineModel:
        prepare, rows = self.vectors(fold)
        regressor = build_regressor(spec, "features", self.ev.label, prediction_column(spec.name, self.ev.label))
        return PipelineModel(stages=[*prepare.stages, regressor.fit(rows)])

    def fit(self, spec: ModelSpec, fold: int | None = None) -> PipelineModel:
        return self._once((_spec_key(spec), fold), lambda: self._fit(spec, fold))

    def _once(self, key: tuple, compute: Callable):
        with self._lock:
            future = self._futures.get(key)
            owner = future is None
            if owner:
                future = Future()
                self._futures[key] = future
        if owner:
            try:
                future.set_result(compute())
            except BaseException as exc:
                with self._lock:
                    self._futures.pop(key, None)
                future.set_exception(exc)
        return future.result()

    def fit_all(self, requests: Sequence[tuple[ModelSpec, int | None]], parallelism: int | None = None):
        """Fit several (spec, fold) pairs concurrently; returns them in order."""
        return fit_many([(self, spec, fold) for spec, fold in requests], parallelism)


def concurrently(tasks: Sequence[Callable], spark: SparkSession, parallelism: int | None = None) -> list:
    """The results of ``tasks``, some of which run their Spark jobs at once."""
    with ThreadPoolExecutor(max_workers=parallelism or default_parallelism(spark)) as pool:
        return [f.result() for f in [pool.submit(task) for task in tasks]]


def fit_many(requests: Sequence[tuple["FitCache", ModelSpec, int | None]], parallelism: int | None = None) -> list:
    """Fit (cache, spec, fold) requests from several evaluation tables at once; returns them in order.

    Boosting goes first: its rounds follow each other in one task, which would
    otherwise wait for the many tasks of the forests and then run on its own.
    """
    if not requests:
        return []
    parallelism = parallelism or default_parallelism(requests[0][0].ev.data.sparkSession)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        first = sorted(range(len(requests)), key=lambda i: requests[i][1].kind != "boosting")
        futures = {i: pool.submit(requests[i][0].fit, *requests[i][1:]) for i in first}
        return [futures[i].result() for i in range(len(requests))]


def least_norm_coefficients(rows: DataFrame, label: str) -> list[float]:
    """Least-squares coefficients of standardised ``features``, the shortest vector among equal fits.

    Indicators of every level are collinear, so many vectors fit equally well.
    Spark computes the correlations of all columns, one small matrix whatever
    the number of rows, and its pseudo-inverse picks the shortest solution.
    """
    joined = VectorAssembler(inputCols=["features", label], outputCol="all").transform(rows)
    matrix = np.nan_to_num(Correlation.corr(joined, "all").first()[0].toArray())
    spread = rows.agg(F.stddev_pop(label)).first()[0] or 0.0
    return (np.linalg.pinv(matrix[:-1, :-1], rcond=1e-10, hermitian=True) @ matrix[:-1, -1] * spread).tolist()


def full_model(ev: Evaluation, fitted: PipelineModel) -> PipelineModel:
    """The fitted pipeline with the encoder in front: scores prepared rows."""
    return PipelineModel(stages=[ev.encoder, *fitted.stages])


def score(rows: DataFrame, models: dict[str, PipelineModel], label: str = LABEL) -> DataFrame:
    """Add one prediction column per model to ``rows``.

    Each pipeline's intermediate columns (scaled inputs, feature vector) are
    dropped after it has scored, so the next pipeline starts clean.
    """
    out = rows
    for model in models.values():
        scored = model.transform(out)
        out = scored.drop("features", *[c for c in scored.columns if c.startswith("z_")])
    return out


def folds_of(ev: Evaluation) -> list[int]:
    return sorted(r[0] for r in ev.train.select("fold").distinct().collect())


FOLD_SCHEMA = "model string, fold int, n_rows bigint, rmse double"


def fold_errors(
    cache: FitCache,
    specs: Sequence[ModelSpec],
    baseline_key: str = "businessEquipmentID",
    parallelism: int | None = None,
) -> list[tuple[str, int, int, float]]:
    """``model, fold, n_rows, rmse`` of each model, and the baseline, fitted on the other folds."""
    ev, label = cache.ev, cache.ev.label
    requests = [(s, k) for s in specs for k in folds_of(ev)]
    fitted = dict(zip([(s.name, k) for s, k in requests], cache.fit_all(requests, parallelism)))
    columns = {name: prediction_column(name, label) for name in [*(s.name for s in specs), BASELINE]}

    def errors(k: int) -> list[tuple[str, int, int, float]]:
        rest, held = ev.train.where(F.col("fold") != k), ev.train.where(F.col("fold") == k)
        held = group_mean_predictions(rest, held, baseline_key, label, columns[BASELINE])
        held = score(held, {s.name: fitted[(s.name, k)] for s in specs}, label)
        found = held.agg(F.count(F.lit(1)).alias("__n"), *[rmse(label, c).alias(n) for n, c in columns.items()]).first()
        return [(name, int(k), int(found["__n"]), found[name]) for name in columns]

    return sum(concurrently([lambda k=k: errors(k) for k in folds_of(ev)], ev.data.sparkSession, parallelism), [])


@dataclass
class Comparison:
    metrics: DataFrame
    fold_metrics: DataFrame | None
    models: dict[str, PipelineModel]
    scored_train: DataFrame
    scored_test: DataFrame


def compare_models(
    cache: FitCache,
    specs: Sequence[ModelSpec],
    with_cv: bool = True,
    baseline_key: str = "businessEquipmentID",
    parallelism: int | None = None,
) -> Comparison:
    """Train, test and k-fold RMSE of each model beside the group-mean baseline.

    ``metrics`` has one row per model (``model, n_train, n_test, train_rmse,
    test_rmse, cv_rmse``); ``cv_rmse`` is the unweighted mean of the per-fold
    RMSEs in ``fold_metrics`` (``model, fold, n_rows, rmse``). Preprocessing
    is refitted with each model on each fold's training part.
    """
    ev = cache.ev
    label = ev.label
    spark = ev.data.sparkSession
    # Every fit is submitted at once; the fold errors below then read theirs.
    folds = folds_of(ev) if with_cv else []
    requests = [(s, None) for s in specs] + [(s, k) for s in specs for k in folds]
    fitted = dict(zip([(s.name, k) for s, k in requests], cache.fit_all(requests, parallelism)))
    models = {s.name: fitted[(s.name, None)] for s in specs}

    base_col = prediction_column(BASELINE, label)
    pred_cols = {s.name: prediction_column(s.name, label) for s in specs}
    pred_cols[BASELINE] = base_col
    # The metrics and both scored tables come from one pass through all models.
    scored = score(group_mean_predictions(ev.train, ev.data, baseline_key, label, base_col), models, label).checkpoint()

    by_split = {
        r["is_test"]: r
        for r in scored.groupBy("is_test")
        .agg(F.count(F.lit(1)).alias("__n"), *[rmse(label, c).alias(n) for n, c in pred_cols.items()])
        .collect()
    }
    n_train = by_split[False]["__n"] if False in by_split else 0
    n_test = by_split[True]["__n"] if True in by_split else 0

    fold_rows = fold_errors(cache, specs, baseline_key, parallelism) if with_cv else []
    cv = {}
    for name in pred_cols:
        values = [row[3] for row in fold_rows if row[0] == name]
        if values:
            cv[name] = sum(values) / len(values)

    rows = [
        (
            name,
            int(n_train),
            int(n_test),
            by_split[False][name] if False in by_split else None,
            by_split[True][name] if True in by_split else None,
            cv.get(name),
        )
        for name in [s.name for s in specs] + [BASELINE]
    ]
    metrics = spark.createDataFrame(
        rows, "model string, n_train bigint, n_test bigint, train_rmse double, test_rmse double, cv_rmse double"
    )
    fold_metrics = (
        spark.createDataFrame(fold_rows, FOLD_SCHEMA) if fold_rows else None
    )
    return Comparison(
        metrics=metrics,
        fold_metrics=fold_metrics,
        models=models,
        scored_train=scored.where(~F.col("is_test")),
        scored_test=scored.where(F.col("is_test")),
    )
