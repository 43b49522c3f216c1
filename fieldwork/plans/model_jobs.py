"""Model jobs over a data folder: comparisons, diagnostics, saved models.

Each job takes ``(spark, data_dir)``. The evaluation tables (prepared rows
with indicators, split and folds) and the fitted pipelines are shared within
a session through a registry keyed by the data folder and its files'
modification times, so the jobs that look at the same slickline models -
comparison, fold errors, coefficients, importances, diagnostics - fit each
model once.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Sequence

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.columns import not_equal_null_safe
from fieldwork.operators.profiling import bucket_by_vocabulary
from fieldwork.operators.durations import reconcile
from fieldwork.operators.forests import RandomTreesModel
from fieldwork.plans import modeling as MD
from fieldwork.plans.prepare import (
    COMPLETE,
    PREPARED_COLUMNS,
    SLICKLINE,
    WATER,
    prepare_jobs,
    prepare_measured,
    top_regions,
)
from fieldwork.session import checkpoint_dir, table_path
from fieldwork.sources.models import latest_model_folder, load_model, save_model
from fieldwork.sources.tables import SCHEMAS, Tables, write_and_reload

FOREST = "Random Forest"
BOOSTING = "Gradient Boosting"
SLICKLINE_FOREST_MODEL = ("models", "slickline_forest")


# ---------------------------------------------------------------------------
# Shared evaluation tables

_REGISTRY: dict[tuple, MD.FitCache | DataFrame] = {}
_REGISTRY_LOCK = threading.Lock()


def _stamp(spark: SparkSession, data_dir: str) -> tuple:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamp = []
    for name in SCHEMAS:
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            # Folders may keep no time or length of their own, so their files are stamped.
            files = sorted((f.getPath().getName(), f.getModificationTime(), f.getLen()) for f in fs.listStatus(path))
            stamp.append((name, tuple(files)))
    return tuple(stamp)


def forest_location(spark: SparkSession, data_dir: str) -> str:
    """Where the forest trained on these very tables is saved; changed tables have another place."""
    trained_on = hashlib.sha256(repr((data_dir, _stamp(spark, data_dir))).encode()).hexdigest()[:16]
    return table_path(spark, *SLICKLINE_FOREST_MODEL, trained_on)


def _shared(spark: SparkSession, data_dir: str, variant: str, build):
    key = (spark.sparkContext.applicationId, data_dir, variant, _stamp(spark, data_dir))
    with _REGISTRY_LOCK:
        found = _REGISTRY.get(key)
    if found is None:
        found = build()
        with _REGISTRY_LOCK:
            found = _REGISTRY.setdefault(key, found)
    return found


def _registered(spark: SparkSession, data_dir: str, variant: str, build) -> MD.FitCache:
    return _shared(spark, data_dir, variant, lambda: MD.FitCache(build()))


def _prepared_slickline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared slickline rows, stored once for the models and for those that score them."""

    def build():
        t = Tables(spark, data_dir)
        checkpoint_dir(spark)
        return prepare_jobs(t.jobs, t.time_segments, SLICKLINE).checkpoint()

    return _shared(spark, data_dir, "prepared slickline", build)


def slickline_models(spark: SparkSession, data_dir: str) -> MD.FitCache:
    """Prepared slickline rows, split 75/25 with five training folds."""

    def build():
        return MD.evaluation_table(_prepared_slickline(spark, data_dir), MD.SLICKLINE_FEATURES)

    return _registered(spark, data_dir, "slickline", build)


def water_models(spark: SparkSession, data_dir: str) -> MD.FitCache:
    """Prepared water rows, split 75/25 with five training folds."""

    def build():
        t = Tables(spark, data_dir)
        return MD.evaluation_table(prepare_jobs(t.jobs, t.time_segments, WATER), MD.WATER_FEATURES)

    return _registered(spark, data_dir, "water", build)


def slickline_and_water_models(spark: SparkSession, data_dir: str) -> list[MD.FitCache]:
    """Both job types' rows, prepared at the same time."""
    return MD.concurrently([lambda: slickline_models(spark, data_dir), lambda: water_models(spark, data_dir)], spark)


def combined_models(spark: SparkSession, data_dir: str) -> MD.FitCache:
    """Slickline and water rows together, each keeping its own split."""

    def build():
        parts = []
        for cache in (slickline_models(spark, data_dir), water_models(spark, data_dir)):
            parts.append(cache.ev.data.select(*PREPARED_COLUMNS, "is_test"))
        union = parts[0].unionByName(parts[1])
        return MD.keep_split(union, MD.COMBINED_FEATURES)

    return _registered(spark, data_dir, "combined", build)


def reconciled_measured(jobs: DataFrame, segments: DataFrame, equipment_types: DataFrame) -> DataFrame:
    """Measured-time rows whose reported hours exceed measured hours by less
    than 0.25 (one-sided: any measured excess passes)."""
    rows = prepare_measured(jobs, segments, equipment_types)
    return reconcile(rows).where(F.col("reconciled")).drop("total_time_hrs", "delta", "reconciled")


def measured_models(spark: SparkSession, data_dir: str, label: str) -> MD.FitCache:
    """Reconciled measured-time rows split 80/20; ``label`` is ``total_time``
    (minutes) or ``workTime`` (hours). Both labels share rows and split."""

    def build_data():
        t = Tables(spark, data_dir)
        rows = reconciled_measured(t.jobs, t.time_segments, t.equipment_types)
        return MD.evaluation_table(rows, MD.MEASURED_FEATURES, label="total_time", test_fraction=0.2)

    base = _registered(spark, data_dir, "measured", build_data)
    if label == "total_time":
        return base
    ev = base.ev
    return _registered(
        spark,
        data_dir,
        f"measured:{label}",
        lambda: MD.Evaluation(ev.data, ev.encoder, ev.features, ev.names, label),
    )


def _spec(specs, name: str) -> MD.ModelSpec:
    return next(s for s in specs if s.name == name)


# ---------------------------------------------------------------------------
# Comparisons


def _store_comparison(spark: SparkSession, name: str, cmp: MD.Comparison, cache: MD.FitCache) -> None:
    keep = [*PREPARED_COLUMNS, *[c for c in cmp.scored_train.columns if "_pred_" in c]]
    write_and_reload(cache.ev.data.select(*PREPARED_COLUMNS), table_path(spark, "prepared", name))
    write_and_reload(cmp.scored_train.select(*keep), table_path(spark, "scored", f"{name}_train"))
    write_and_reload(cmp.scored_test.select(*keep), table_path(spark, "scored", f"{name}_test"))


def model_slickline_jobs(
    spark: SparkSession, data_dir: str, models: Sequence[MD.ModelSpec] = MD.SLICKLINE_MODELS
) -> DataFrame:
    """Four regressors for slickline hours against the equipment-mean baseline.

    Writes the prepared table and the scored train and test tables, and
    saves the forest with its preprocessing and vocabulary.
    """
    cache = slickline_models(spark, data_dir)
    cmp = MD.compare_models(cache, models)
    _store_comparison(spark, "slickline", cmp, cache)
    save_model(spark, MD.full_model(cache.ev, cmp.models[FOREST]), forest_location(spark, data_dir))
    return cmp.metrics


def model_water_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four regressors for water-hauling hours against the baseline.

    Writes the scored tables and saves every fitted model with its
    preprocessing.
    """
    cache = water_models(spark, data_dir)
    cmp = MD.compare_models(cache, MD.WATER_MODELS)
    _store_comparison(spark, "water", cmp, cache)
    for name, model in cmp.models.items():
        folder = "water_" + name.lower().replace(" ", "_")
        save_model(spark, MD.full_model(cache.ev, model), table_path(spark, "models", folder))
    return cmp.metrics


def kfold_rmse(
    spark: SparkSession, data_dir: str, models: Sequence[MD.ModelSpec] = MD.SLICKLINE_MODELS
) -> DataFrame:
    """Five-fold RMSE of each slickline model per fold, plus fold 0: the
    unweighted mean of the five fold RMSEs over all training rows."""
    rows = MD.fold_errors(slickline_models(spark, data_dir), models)
    folds = spark.createDataFrame(rows, MD.FOLD_SCHEMA).where(F.col("model") != MD.BASELINE)
    mean = folds.groupBy("model").agg(
        F.lit(0).cast("int").alias("fold"), F.sum("n_rows").alias("n_rows"), F.avg("rmse").alias("rmse")
    )
    return folds.unionByName(mean)


def rank_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised least-squares and lasso coefficients of the slickline
    model, ranked by signed value (ties by feature name, descending)."""
    cache = slickline_models(spark, data_dir)
    lasso = cache.fit(MD.LASSO).stages[-1]
    assert isinstance(lasso, LinearRegressionModel)
    found = {
        MD.LINEAR.name: MD.least_norm_coefficients(cache.vectors()[1], cache.ev.label),
        MD.LASSO.name: lasso.coefficients.toArray().tolist(),
    }
    rows = []
    for model, coefficients in found.items():
        pairs = sorted(zip(coefficients, cache.ev.names), reverse=True)
        rows += [(model, name, float(coef), rank) for rank, (coef, name) in enumerate(pairs, start=1)]
    return spark.createDataFrame(rows, "model string, feature string, coefficient double, rank int")


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most important features of the slickline forest."""
    cache = slickline_models(spark, data_dir)
    forest = cache.fit(_spec(MD.SLICKLINE_MODELS, FOREST)).stages[-1]
    assert isinstance(forest, RandomTreesModel)
    ranked = sorted(zip(forest.importances(), cache.ev.names), key=lambda p: (-p[0], p[1]))[:5]
    rows = [(rank, name, float(v)) for rank, (v, name) in enumerate(ranked, start=1)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def _forest_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with the forest's and the baseline's predictions, stored once for all diagnostics."""

    def build():
        cache = slickline_models(spark, data_dir)
        forest = cache.fit(_spec(MD.SLICKLINE_MODELS, FOREST))
        base_col = MD.prediction_column(MD.BASELINE)
        rows = MD.group_mean_predictions(cache.ev.train, cache.ev.test, "businessEquipmentID", MD.LABEL, base_col)
        predicted = MD.score(rows, {FOREST: forest}).select(
            "jobID",
            "businessEquipmentID",
            F.col(MD.LABEL).alias("actual"),
            F.col(MD.prediction_column(FOREST)).alias("predicted"),
            F.col(base_col).alias("baseline"),
        )
        return predicted.checkpoint()

    return _shared(spark, data_dir, "forest test rows", build)


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slickline forest's test-set predictions beside actual hours."""
    return _forest_test_rows(spark, data_dir).select("jobID", "actual", "predicted")


def residual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's test residuals summarised per quarter-hour of prediction."""
    rows = _forest_test_rows(spark, data_dir).withColumn("residual", F.col("actual") - F.col("predicted"))
    return rows.groupBy((F.floor(F.col("predicted") / 0.25) * 0.25).cast("double").alias("bin_start")).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("residual").alias("mean_residual"),
        F.stddev_samp("residual").alias("std_residual"),
        F.min("residual").alias("min_residual"),
        F.max("residual").alias("max_residual"),
    )


def forest_error_by_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the slickline forest and of the baseline per equipment type."""
    rows = _forest_test_rows(spark, data_dir)
    return rows.groupBy("businessEquipmentID").agg(
        F.count(F.lit(1)).alias("n_test"),
        MD.rmse("actual", "predicted").alias("forest_rmse"),
        MD.rmse("actual", "baseline").alias("baseline_rmse"),
        F.avg(F.col("actual") - F.col("predicted")).alias("mean_residual"),
    )


# ---------------------------------------------------------------------------
# Saved model


def _saved_forest(spark: SparkSession, data_dir: str):
    location = forest_location(spark, data_dir)
    if latest_model_folder(spark, location) is None:
        cache = slickline_models(spark, data_dir)
        forest = cache.fit(_spec(MD.SLICKLINE_MODELS, FOREST))
        save_model(spark, MD.full_model(cache.ev, forest), location)
    return load_model(spark, location)


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved slickline forest with its preprocessing and score the
    prepared slickline jobs."""
    scored = _saved_forest(spark, data_dir).transform(_prepared_slickline(spark, data_dir))
    return scored.select("jobID", F.col(MD.prediction_column(FOREST)).alias("prediction"))


def open_slickline_jobs(jobs: DataFrame) -> DataFrame:
    """Slickline jobs not yet complete, with what the models use of them."""
    open_jobs = jobs.where((F.col("equipmentName") == F.lit(SLICKLINE)) & not_equal_null_safe("status", COMPLETE))
    return bucket_by_vocabulary(
        open_jobs.select("jobID", "amount", "businessEquipmentID", "businessRegionID", "createdDate"),
        "businessRegionID",
        top_regions(jobs).select("businessRegionID"),
        "region",
    ).withColumn("job_month", F.month("createdDate"))


def predict_open_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted hours for slickline jobs not yet complete, from facts known
    at creation (amount, equipment, region, month). Writes the predictions."""
    model = _saved_forest(spark, data_dir)
    rows = open_slickline_jobs(Tables(spark, data_dir).jobs)
    known = F.col("amount").isNotNull() & F.col("businessEquipmentID").isNotNull()
    scored = model.transform(rows.where(known)).select(
        "jobID", F.col(MD.prediction_column(FOREST)).alias("predicted_hours")
    )
    unknown = rows.where(~known).select("jobID", F.lit(None).cast("double").alias("predicted_hours"))
    return write_and_reload(scored.unionByName(unknown), table_path(spark, "predictions", "open_slickline_jobs"))


# ---------------------------------------------------------------------------
# Snapshots


def write_job_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save raw, prepared and scored job tables as snapshots; report the rows
    written to each."""
    t = Tables(spark, data_dir)
    slick, water = slickline_and_water_models(spark, data_dir)
    cmp = MD.compare_models(slick, MD.SLICKLINE_MODELS, with_cv=False)
    keep = [*PREPARED_COLUMNS, *[c for c in cmp.scored_train.columns if "_pred_" in c]]
    sources = {
        "jobs_raw": t.jobs,
        "slickline_prepared": slick.ev.data.select(*PREPARED_COLUMNS),
        "water_prepared": water.ev.data.select(*PREPARED_COLUMNS),
        "slickline_scored_train": cmp.scored_train.select(*keep),
        "slickline_scored_test": cmp.scored_test.select(*keep),
    }

    def write(name: str) -> tuple[str, int]:
        return name, write_and_reload(sources[name], table_path(spark, "snapshots", name)).count()

    rows = MD.concurrently([lambda name=name: write(name) for name in sources], spark)
    return spark.createDataFrame(rows, "snapshot string, rows bigint")


# ---------------------------------------------------------------------------
# Feature sets and combined models

SLICKLINE_SETS = {
    "all": MD.SLICKLINE_FEATURES,
    "no_region": MD.SLICKLINE_FEATURES.without("region"),
    "no_month": MD.SLICKLINE_FEATURES.without("job_month"),
    "no_amount": MD.SLICKLINE_FEATURES.without("amount"),
}
WATER_SETS = {"with_volume": MD.WATER_FEATURES, "no_volume": MD.WATER_FEATURES.without("volume")}


def errors_on_test_rows(cache: MD.FitCache, specs) -> dict[str, float]:
    models = dict(zip([s.name for s in specs], cache.fit_all([(s, None) for s in specs])))
    base_col = MD.prediction_column(MD.BASELINE)
    rows = MD.group_mean_predictions(cache.ev.train, cache.ev.test, "businessEquipmentID", MD.LABEL, base_col)
    scored = MD.score(rows, models)
    cols = {s.name: MD.prediction_column(s.name) for s in specs}
    cols[MD.BASELINE] = base_col
    r = scored.agg(*[MD.rmse(MD.LABEL, c).alias(n) for n, c in cols.items()]).collect()[0]
    return {n: r[n] for n in cols}


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the four models and the baseline across feature subsets,
    on one shared split per job type."""
    plans = []
    slick, water = slickline_and_water_models(spark, data_dir)
    for job_type, base, sets, specs in (
        (SLICKLINE, slick, SLICKLINE_SETS, MD.SLICKLINE_MODELS),
        (WATER, water, WATER_SETS, MD.WATER_MODELS),
    ):
        for set_name, features in sets.items():
            ev = base.ev.with_features(features)
            cache = base if ev.names == base.ev.names else _registered(
                spark, data_dir, f"{job_type}:{set_name}", lambda ev=ev: ev
            )
            plans.append((job_type, set_name, cache, specs))
    # Every fit of every set is submitted at once; each set then reads its own.
    MD.fit_many([(cache, s, None) for _, _, cache, specs in plans for s in specs])
    errors = MD.concurrently([lambda c=cache, s=specs: errors_on_test_rows(c, s) for _, _, cache, specs in plans], spark)
    rows = []
    for (job_type, set_name, cache, _), found in zip(plans, errors):
        for model, value in found.items():
            rows.append((job_type, set_name, model, len(cache.ev.names), value))
    return spark.createDataFrame(rows, "job_type string, feature_set string, model string, n_features int, test_rmse double")


COMBINED_KINDS = ["Linear", FOREST, BOOSTING]


def combined_vs_separate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE per job type of separate models against one combined model
    of each kind trained on both job types (slickline presets)."""
    combined = combined_models(spark, data_dir)
    separate = [
        (slickline_models(spark, data_dir), MD.SLICKLINE_MODELS),
        (water_models(spark, data_dir), MD.WATER_MODELS),
    ]
    approaches = [("combined", combined, [_spec(MD.SLICKLINE_MODELS, k) for k in COMBINED_KINDS])]
    approaches += [("separate", cache, [_spec(specs, k) for k in COMBINED_KINDS]) for cache, specs in separate]
    fitted = MD.fit_many([(cache, s, None) for _, cache, specs in approaches for s in specs])
    frames = []
    position = 0
    for approach, cache, specs in approaches:
        models = dict(zip(COMBINED_KINDS, fitted[position : position + len(specs)]))
        position += len(specs)
        scored = MD.score(cache.ev.test, models)
        for name in COMBINED_KINDS:
            frames.append(
                scored.select(
                    F.col("equipmentName").alias("job_type"),
                    F.lit(name).alias("model"),
                    F.lit(approach).alias("approach"),
                    MD.LABEL,
                    F.col(MD.prediction_column(name)).alias("__p"),
                )
            )
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.groupBy("job_type", "model", "approach").agg(
        F.count(F.lit(1)).alias("n_test"), MD.rmse(MD.LABEL, "__p").alias("test_rmse")
    )


# ---------------------------------------------------------------------------
# Measured-time models


def _linear_test_metrics(cache: MD.FitCache) -> DataFrame:
    ev = cache.ev
    model = cache.fit(MD.LINEAR)
    scored = MD.score(ev.data, {"Linear": model}, ev.label)
    pred = MD.prediction_column("Linear", ev.label)
    test = scored.where(F.col("is_test"))
    counts = scored.agg(
        F.count_if(~F.col("is_test")).alias("n_train"), F.count_if(F.col("is_test")).alias("n_test")
    )
    metrics = test.agg(MD.r2(ev.label, pred).alias("test_r2"), MD.rmse(ev.label, pred).alias("test_rmse"))
    return counts.crossJoin(metrics)


def model_measured_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on measured Work minutes of reconciled jobs: held-out
    R squared and RMSE in minutes."""
    return _linear_test_metrics(measured_models(spark, data_dir, "total_time"))


def model_reported_time_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on reported hours over the same reconciled rows and
    split, for comparison with the measured-time model."""
    out = _linear_test_metrics(measured_models(spark, data_dir, "workTime"))
    return out.withColumn("test_rmse_minutes", F.col("test_rmse") * 60.0)


# ---------------------------------------------------------------------------
# Splits and encodings on their own


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prepared slickline job with ``is_test`` (exactly ceil(0.25 n))."""
    return slickline_models(spark, data_dir).ev.data.select("jobID", "is_test")


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each slickline training job with its fold, 1 to 5."""
    return slickline_models(spark, data_dir).ev.train.select("jobID", "fold")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared slickline rows with a 0/1 column per observed level of
    equipment, region and month (``prefix_value``), every level kept."""
    t = Tables(spark, data_dir)
    prepared = prepare_jobs(t.jobs, t.time_segments, SLICKLINE)
    return MD.fit_encoder(prepared, MD.SLICKLINE_FEATURES).transform(prepared)
