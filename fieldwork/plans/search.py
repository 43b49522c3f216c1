"""Random hyperparameter search for the slickline forest and boosting models.

Settings are drawn with a seed, without repetition, from the full grid. Each
drawn setting is mapped to the MLlib settings that train it (depth capped
at 30, feature-subset names mapped, no separate split minimum); settings
that map to the same MLlib settings share their fits. Every distinct
setting is scored by the mean R squared over three folds of the training
rows, fits running concurrently; the best is refitted on all training rows,
saved, and reported with its train and test RMSE. Every tried setting is
recorded with its score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators.splitting import assign_folds
from fieldwork.plans import modeling as MD
from fieldwork.session import table_path
from fieldwork.sources.models import save_model
from fieldwork.sources.tables import write_table

# Forest grid: trees 100..2000 step 100; depths as listed (None: unlimited).
FOREST_GRID = {
    "n_estimators": list(range(100, 2001, 100)),
    "max_features": ["auto", "sqrt"],
    "max_depth": [5, 12, 20, 27, 35, 42, 50, 57, 65, 72, 80, 87, 95, 102, 110, None],
    "min_samples_split": [2, 5, 10, 15],
    "min_samples_leaf": [1, 2, 4, 8],
    "bootstrap": [True, False],
}

# Boosting grid: trees 200..2000 step 200; depths 1..10, 15, 20 or unlimited.
BOOSTING_GRID = {
    "n_estimators": list(range(200, 2001, 200)),
    "max_features": ["auto", "sqrt", "none"],
    "max_depth": [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 15, 20, None],
    "min_samples_split": [2, 5, 10, 15],
    "min_samples_leaf": [1, 2, 4, 8],
    "learning_rate": [0.0001, 0.001, 0.005, 0.01, 0.02, 0.03, 0.04, 0.05, 0.075, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5],
}

SEARCH_FOLDS = 3
N_ITER = 1000


def sample_settings(grid: dict[str, list], n_iter: int, seed: int = MD.SEED) -> list[dict]:
    """``n_iter`` distinct settings drawn uniformly from the grid's product."""
    names = list(grid)
    sizes = [len(grid[n]) for n in names]
    total = math.prod(sizes)
    picks = np.random.default_rng(seed).choice(total, size=min(n_iter, total), replace=False)
    settings = []
    for flat in picks.tolist():
        setting = {}
        for name, size in zip(reversed(names), reversed(sizes)):
            flat, i = divmod(flat, size)
            setting[name] = grid[name][i]
        settings.append({n: setting[n] for n in names})
    return settings


def _mllib_key(kind: str, setting: dict) -> tuple:
    """The MLlib settings a drawn setting trains with."""
    spec = MD.ModelSpec(kind, kind, setting)
    reg = MD.build_regressor(spec, "features", MD.LABEL, "prediction")
    keep = [
        "numTrees",
        "rounds",
        "maxDepth",
        "bootstrap",
        "learningRate",
        "featureSubset",
        "minSplit",
        "minLeaf",
    ]
    return tuple((k, reg.getOrDefault(k)) for k in keep if reg.hasParam(k))


@dataclass
class SearchResult:
    best: dict
    cv_r2: float
    train_rmse: float
    test_rmse: float
    trials: DataFrame
    n_tried: int


def random_search(
    cache: MD.FitCache,
    kind: str,
    grid: dict[str, list],
    n_iter: int = N_ITER,
    seed: int = MD.SEED,
    parallelism: int | None = None,
) -> tuple[SearchResult, object]:
    """Search ``grid`` for model ``kind`` on ``cache``'s training rows."""
    ev = cache.ev
    spark = ev.data.sparkSession
    train_ids = ev.train.select("jobID")
    folds = assign_folds(train_ids, "jobID", SEARCH_FOLDS, seed).withColumnRenamed("fold", "search_fold")
    partitions = max(1, ev.data.rdd.getNumPartitions())
    data = (
        ev.data.join(folds, "jobID", "left")
        .repartition(partitions, "jobID")
        .sortWithinPartitions("jobID")
        .checkpoint(eager=True)
    )
    search_ev = MD.Evaluation(data, ev.encoder, ev.features, ev.names, ev.label)
    search_cache = MD.FitCache(search_ev)

    settings = sample_settings(grid, n_iter, seed)
    distinct: dict[tuple, dict] = {}
    for s in settings:
        distinct.setdefault(_mllib_key(kind, s), s)
    keys = list(distinct)
    specs = {key: MD.ModelSpec(f"trial{i}", kind, distinct[key]) for i, key in enumerate(keys)}

    def fit_fold(key, k):
        spec = specs[key]
        train = search_ev.train.where(F.col("search_fold") != k)
        return MD.model_pipeline(spec, search_ev.names, search_ev.label).fit(train)

    requests = [(key, k) for key in keys for k in range(1, SEARCH_FOLDS + 1)]
    fitted = MD.concurrently([lambda key=key, k=k: fit_fold(key, k) for key, k in requests], spark, parallelism)
    scores = []
    for (key, k), model in zip(requests, fitted):
        held = search_ev.train.where(F.col("search_fold") == k)
        col = MD.prediction_column(specs[key].name, search_ev.label)
        r2 = MD.score(held, {specs[key].name: model}, search_ev.label).agg(MD.r2(search_ev.label, col)).collect()[0][0]
        scores.append((key, r2))
    cv = {}
    for key, r2 in scores:
        cv.setdefault(key, []).append(r2 if r2 is not None else float("-inf"))
    cv_mean = {key: sum(v) / len(v) for key, v in cv.items()}

    best_key = max(keys, key=lambda key: (cv_mean[key], -keys.index(key)))
    best = distinct[best_key]
    best_spec = MD.ModelSpec("Best", kind, best)
    model = search_cache.fit(best_spec)
    col = MD.prediction_column("Best", ev.label)
    errors = {
        r["is_test"]: r["rmse"]
        for r in MD.score(search_ev.data, {"Best": model}, ev.label)
        .groupBy("is_test")
        .agg(MD.rmse(ev.label, col).alias("rmse"))
        .collect()
    }
    trial_rows = [
        (
            i + 1,
            int(s["n_estimators"]),
            str(s["max_features"]),
            None if s["max_depth"] is None else int(s["max_depth"]),
            int(s["min_samples_split"]),
            int(s["min_samples_leaf"]),
            s.get("bootstrap"),
            s.get("learning_rate"),
            float(cv_mean[_mllib_key(kind, s)]),
        )
        for i, s in enumerate(settings)
    ]
    trials = spark.createDataFrame(
        trial_rows,
        "trial int, n_estimators int, max_features string, max_depth int, min_samples_split int, "
        "min_samples_leaf int, bootstrap boolean, learning_rate double, cv_r2 double",
    )
    result = SearchResult(best, cv_mean[best_key], errors.get(False), errors.get(True), trials, len(settings))
    return result, MD.full_model(ev, model)


def _report(spark: SparkSession, name: str, kind: str, result: SearchResult, model) -> DataFrame:
    save_model(spark, model, table_path(spark, "models", f"search_{name}"))
    write_table(result.trials, table_path(spark, "search", name))
    b = result.best
    row = [
        int(b["n_estimators"]),
        str(b["max_features"]),
        None if b["max_depth"] is None else int(b["max_depth"]),
        int(b["min_samples_split"]),
        int(b["min_samples_leaf"]),
    ]
    if kind == "forest":
        row.append(bool(b["bootstrap"]))
        schema = "bootstrap boolean"
    else:
        row.append(float(b["learning_rate"]))
        schema = "learning_rate double"
    row += [result.n_tried, float(result.cv_r2), float(result.train_rmse), float(result.test_rmse)]
    return spark.createDataFrame(
        [tuple(row)],
        "n_estimators int, max_features string, max_depth int, min_samples_split int, min_samples_leaf int, "
        f"{schema}, n_tried int, cv_r2 double, train_rmse double, test_rmse double",
    )


def search_forest(spark: SparkSession, data_dir: str, n_iter: int = N_ITER) -> DataFrame:
    """Random search over forest settings for slickline hours (3-fold R squared)."""
    from fieldwork.plans.model_jobs import slickline_models

    result, model = random_search(slickline_models(spark, data_dir), "forest", FOREST_GRID, n_iter)
    return _report(spark, "forest", "forest", result, model)


def search_boosting(spark: SparkSession, data_dir: str, n_iter: int = N_ITER) -> DataFrame:
    """Random search over gradient-boosting settings for slickline hours."""
    from fieldwork.plans.model_jobs import slickline_models

    result, model = random_search(slickline_models(spark, data_dir), "boosting", BOOSTING_GRID, n_iter)
    return _report(spark, "boosting", "boosting", result, model)
