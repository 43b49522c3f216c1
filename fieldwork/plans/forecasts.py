"""Forests put to use: tried on later months than they learnt from, and chosen for each job type."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.columns import not_equal_null_safe
from fieldwork.operators.profiling import bucket_by_vocabulary
from fieldwork.plans import modeling as MD
from fieldwork.plans.prepare import COMPLETE, SLICKLINE, prepare_job_types, prepare_jobs, top_regions
from fieldwork.session import checkpoint_dir, table_path
from fieldwork.sources.models import save_model
from fieldwork.sources.tables import Tables, write_and_reload, write_table

FOREST = next(s for s in MD.SLICKLINE_MODELS if s.kind == "forest")
PREDICTION = MD.prediction_column(FOREST.name)


def backtest_slickline_forest(spark: SparkSession, data_dir: str, forest: MD.ModelSpec = FOREST) -> DataFrame:
    """Each month's slickline jobs predicted by a forest that has seen earlier months only.

    Scaling and categories are learnt from the earlier months too. One row per
    month with jobs, but for the first.
    """
    t = Tables(spark, data_dir)
    checkpoint_dir(spark)
    created = t.jobs.select("jobID", F.trunc(F.to_date("createdDate"), "month").alias("month"))
    rows = prepare_jobs(t.jobs, t.time_segments, SLICKLINE).join(created, "jobID")
    # Seeded fits follow the order of rows.
    rows = rows.repartition("jobID").sortWithinPartitions("jobID").checkpoint()
    months = sorted(r[0] for r in rows.select("month").distinct().collect())
    found = []
    for month, fitted in zip(months[1:], MD.concurrently([lambda m=m: _fit_before(rows, m, forest) for m in months[1:]], spark)):
        earlier, tested = rows.where(F.col("month") < month), rows.where(F.col("month") == month)
        scored = fitted.transform(MD.group_mean_predictions(earlier, tested, "businessEquipmentID", MD.LABEL, "baseline"))
        errors = scored.agg(
            F.count(F.lit(1)), MD.rmse(MD.LABEL, PREDICTION), MD.rmse(MD.LABEL, "baseline"), F.avg(F.col(MD.LABEL) - F.col(PREDICTION))
        ).first()
        found.append((month, earlier.count(), *errors))
    return spark.createDataFrame(
        found, "month date, n_train bigint, n_test bigint, forest_rmse double, baseline_rmse double, mean_residual double"
    )


def _fit_before(rows: DataFrame, month, forest: MD.ModelSpec):
    earlier = rows.where(F.col("month") < month)
    encoder = MD.fit_encoder(earlier, MD.SLICKLINE_FEATURES)
    return MD.model_pipeline(forest, MD.feature_names(MD.SLICKLINE_FEATURES, encoder), encoder=encoder).fit(earlier)


def predict_every_job_type(spark: SparkSession, data_dir: str, forest: MD.ModelSpec = FOREST) -> DataFrame:
    """Expected hours of every job that isn't complete, whatever its type.

    Each type has its own forest, which is used where its test error is below that
    of the training means by equipment. A job without amount or equipment, and a
    type whose forest is no better, gets the mean; a type without training rows
    gets nothing. Also writes both errors of each type, the chosen models and the
    predictions.
    """
    t = Tables(spark, data_dir)
    checkpoint_dir(spark)
    types = sorted(r[0] for r in t.jobs.where("equipmentName is not null").select("equipmentName").distinct().collect())
    prepared = prepare_job_types(t.jobs, t.time_segments, types).checkpoint()
    with_rows = {r[0] for r in prepared.groupBy("equipmentName").count().where("count > 1").collect()}
    modelled = [of for of in types if of in with_rows]

    def split(of: str) -> MD.FitCache:
        return MD.FitCache(MD.evaluation_table(prepared.where(F.col("equipmentName") == of), MD.SLICKLINE_FEATURES))

    # Most types have few jobs, so their steps are short and wait for each other unless they run side by side.
    caches = dict(zip(modelled, MD.concurrently([lambda of=of: split(of) for of in modelled], spark)))
    fits = dict(zip(caches, MD.fit_many([(cache, forest, None) for cache in caches.values()])))

    open_jobs = t.jobs.where(not_equal_null_safe("status", COMPLETE))
    rows = bucket_by_vocabulary(
        open_jobs.select("jobID", "equipmentName", "amount", "businessEquipmentID", "businessRegionID", "createdDate"),
        "businessRegionID",
        top_regions(t.jobs).select("businessRegionID"),
        "region",
    ).withColumn("job_month", F.month("createdDate"))
    rows = rows.checkpoint()
    found = MD.concurrently(
        [
            lambda of=of: _predict_type(of, caches[of].ev, forest, fits[of], rows.where(F.col("equipmentName") == of))
            for of in modelled
        ],
        spark,
    )
    write_table(
        spark.createDataFrame(
            [errors for errors, _ in found], "job_type string, forest_rmse double, baseline_rmse double, method string"
        ),
        table_path(spark, "models", "job_type_errors"),
    )
    unknown = rows.where(F.col("equipmentName").isNull() | ~F.col("equipmentName").isin(modelled))
    result = _predictions(unknown.withColumn("none", F.lit(None).cast("double")), None, "none")
    for _, part in found:
        result = result.unionByName(part)
    return write_and_reload(result, table_path(spark, "predictions", "open_jobs"))


def _predict_type(of: str, ev: MD.Evaluation, forest: MD.ModelSpec, fitted: PipelineModel, rows: DataFrame) -> tuple[tuple, DataFrame]:
    """The test errors of one job type with the better method, which is saved, and that method's predictions of ``rows``."""
    spark = rows.sparkSession
    tested = MD.group_mean_predictions(ev.train, ev.test, "businessEquipmentID", MD.LABEL, "baseline")
    low, high = ev.train.agg(F.min(MD.LABEL), F.max(MD.LABEL)).first()
    # With a handful of rows, a tree's bootstrap sample may be empty, and such a tree predicts 0.
    within = F.greatest(F.lit(low), F.least(F.lit(high), F.col(MD.prediction_column(forest.name))))
    by_forest, by_mean = (
        MD.score(tested, {forest.name: fitted})
        .withColumn("forest", within)
        .agg(MD.rmse(MD.LABEL, "forest"), MD.rmse(MD.LABEL, "baseline"))
        .first()
    )
    better = by_forest < by_mean
    asked = MD.group_mean_predictions(ev.train, rows, "businessEquipmentID", MD.LABEL, "baseline")
    folder = table_path(spark, "models", "job_types", "".join(c if c.isalnum() else "_" for c in of.lower()))
    if not better:
        write_table(ev.train.groupBy("businessEquipmentID").agg(F.avg(MD.LABEL).alias("mean_hours")), folder)
        predicted = _predictions(asked, MD.BASELINE, "baseline")
    else:
        model = MD.full_model(ev, fitted)
        save_model(spark, model, folder)
        known = F.col("amount").isNotNull() & F.col("businessEquipmentID").isNotNull()
        predicted = _predictions(model.transform(asked.where(known)).withColumn("forest", within), forest.name, "forest")
        predicted = predicted.unionByName(_predictions(asked.where(~known), MD.BASELINE, "baseline"))
    return (of, by_forest, by_mean, forest.name if better else MD.BASELINE), predicted.checkpoint()


def _predictions(rows: DataFrame, method: str | None, column: str) -> DataFrame:
    return rows.select(
        "jobID", F.col("equipmentName").alias("job_type"), F.lit(method).cast("string").alias("method"), F.col(column).alias("predicted_hours")
    )
