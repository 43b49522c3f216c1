"""What to expect of single jobs: hours that remain, ranges of hours, and whether recovered hours help."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.columns import duration_micros
from fieldwork.operators.cleaning import bounded_broadcast
from fieldwork.operators.spans import DAY_MICROS
from fieldwork.plans import modeling as MD
from fieldwork.plans.bookings import recover_missing_hours
from fieldwork.plans.model_jobs import errors_on_test_rows, open_slickline_jobs, slickline_and_water_models, slickline_models
from fieldwork.plans.prepare import (
    MODELLED_JOB_TYPES,
    PREPARED_COLUMNS,
    SLICKLINE,
    WATER,
    prepare_job_types,
    shape_jobs,
    top_regions,
)
from fieldwork.plans.reports import PREPARED_CTES_SQL
from fieldwork.sources.tables import Tables

HOUR_MICROS = 3_600_000_000
#: A range holds the hours of this share of jobs; equal shares lie below and above.
RANGE_SHARE = 0.9
BOOSTING = next(s for s in MD.SLICKLINE_MODELS if s.kind == "boosting")
FORESTS = {
    SLICKLINE: next(s for s in MD.SLICKLINE_MODELS if s.kind == "forest"),
    WATER: next(s for s in MD.WATER_MODELS if s.kind == "forest"),
}


def worked_hours(segments: DataFrame, jobs: DataFrame) -> DataFrame:
    """``jobID, worked_hours`` of those ``jobs`` with work rows, open rows running until the latest arrival.

    Repeated rows count once. Rows that don't end after they start, or last over a day, count nothing.
    """
    latest = segments.agg(F.max("recordedAt").alias("latest"))
    rows = segments.where(F.col("timeType") == "Work").join(jobs.select("jobID"), "jobID", "left_semi").distinct()
    length = duration_micros("startTime", F.coalesce("endTime", "latest"))
    return (
        rows.crossJoin(F.broadcast(latest))
        .groupBy("jobID")
        .agg((F.sum(F.when((length > 0) & (length <= DAY_MICROS), length).otherwise(0)) / HOUR_MICROS).alias("worked_hours"))
    )


def predict_remaining_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much longer jobs in progress will take: the mean of like jobs that took longer than the time worked so far.

    Finished jobs are first counted by equipment and reported hours. Hours are
    reported in quarters, so a job in progress meets a few hundred counts at most,
    not every finished job.
    """
    t = Tables(spark, data_dir)
    started = t.jobs.where((F.col("status") == "in progress") & F.col("equipmentName").isin(list(MODELLED_JOB_TYPES)))
    started = started.select("jobID", "equipmentName", "businessEquipmentID")
    worked = started.join(worked_hours(t.time_segments, started), "jobID", "left").fillna(0.0, ["worked_hours"])
    finished = (
        prepare_job_types(t.jobs, t.time_segments)
        .groupBy("equipmentName", "businessEquipmentID", "workTime")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    like = worked.join(bounded_broadcast(finished), ["equipmentName", "businessEquipmentID"]).where("workTime > worked_hours")
    means = like.groupBy("jobID").agg(F.sum("n").alias("n_like"), (F.sum(F.col("workTime") * F.col("n")) / F.sum("n")).alias("mean"))
    return worked.join(means, "jobID", "left").select(
        "jobID",
        "worked_hours",
        F.coalesce("n_like", F.lit(0)).cast("long").alias("n_like"),
        (F.col("mean") - F.col("worked_hours")).alias("remaining_hours"),
    )


PREDICT_REMAINING_HOURS_SQL = (
    PREPARED_CTES_SQL
    + """,
booked AS (
  SELECT DISTINCT *, epoch_us(coalesce(endTime, (SELECT max(recordedAt) FROM time_segments))) - epoch_us(startTime) AS length
  FROM time_segments WHERE timeType = 'Work'
),
worked AS (
  SELECT j.jobID, j.equipmentName, j.businessEquipmentID,
         coalesce(sum(CASE WHEN length BETWEEN 1 AND 86400000000 THEN length END), 0) / 3600000000 AS worked_hours
  FROM jobs j LEFT JOIN booked b ON j.jobID = b.jobID
  WHERE j.status = 'in progress' AND j.equipmentName IN ('Slickline', 'Production Water-Bbl') GROUP BY ALL
)
SELECT w.jobID, worked_hours, count(p.jobID) AS n_like, avg(p.workTime) - worked_hours AS remaining_hours
FROM worked w LEFT JOIN prepared p
  ON p.equipmentName = w.equipmentName AND p.businessEquipmentID = w.businessEquipmentID AND p.workTime > worked_hours
GROUP BY w.jobID, worked_hours
"""
)


def predict_hour_ranges(spark: SparkSession, data_dir: str, model: MD.ModelSpec = BOOSTING) -> DataFrame:
    """The range of hours that holds nine in ten slickline jobs like each unfinished one, and each test job.

    Every training job is predicted by a model that has not seen it. The spread of
    these errors, for each equipment type, is laid around the prediction of the
    model of all training jobs. Equipment without training jobs takes the spread of all.
    """
    cache = slickline_models(spark, data_dir)
    ev, predicted = cache.ev, F.col(MD.prediction_column(model.name))
    folds = MD.folds_of(ev)
    *by_fold, whole = cache.fit_all([(model, fold) for fold in folds] + [(model, None)])
    tail = (1 - RANGE_SHARE) / 2
    errors = None
    for fold, fitted in zip(folds, by_fold):
        unseen = fitted.transform(ev.train.where(F.col("fold") == fold))
        part = unseen.select("businessEquipmentID", (F.col(MD.LABEL) - predicted).alias("error"))
        errors = part if errors is None else errors.unionByName(part)
    errors = errors.checkpoint()
    spread = F.percentile_approx("error", [tail, 1 - tail])
    own = errors.groupBy("businessEquipmentID").agg(spread.alias("own"))
    overall = errors.agg(spread.alias("overall"))

    facts = ["jobID", *ev.features.numeric, *ev.features.categorical]
    asked = (
        open_slickline_jobs(Tables(spark, data_dir).jobs)
        .select(*facts, F.lit("open").alias("kind"))
        .unionByName(ev.test.select(*facts, F.lit("test").alias("kind")))
    )
    is_known = F.col("amount").isNotNull() & F.col("businessEquipmentID").isNotNull()
    known = MD.full_model(ev, whole).transform(asked.where(is_known))
    around = F.coalesce("own", "overall")
    ranges = (
        known.join(bounded_broadcast(own), "businessEquipmentID", "left")
        .crossJoin(F.broadcast(overall))
        .select("jobID", "kind", (predicted + around[0]).alias("low_hours"), (predicted + around[1]).alias("high_hours"))
    )
    nothing = F.lit(None).cast("double")
    return ranges.unionByName(asked.where(~is_known).select("jobID", "kind", nothing.alias("low_hours"), nothing.alias("high_hours")))


def recovered_rows(jobs: DataFrame, segments: DataFrame, recovered: DataFrame, prepared: DataFrame) -> DataFrame:
    """Jobs without reported hours as prepared rows, with their recovered hours in place of reported ones.

    Hours have to lie within three deviations of the mean of the prepared rows with the same equipment.
    """
    hours = recovered.where("recovered_hours is not null").select("jobID", F.col("recovered_hours").alias("workTime"))
    usual = prepared.groupBy("equipmentName", "businessEquipmentID").agg(
        F.first("workTime_mean").alias("workTime_mean"), F.first("workTime_std").alias("workTime_std")
    )
    rows = jobs.drop("workTime").join(hours, "jobID").join(bounded_broadcast(usual), ["equipmentName", "businessEquipmentID"])
    within = F.abs(F.col("workTime") - F.col("workTime_mean")) <= 3 * F.col("workTime_std")
    return shape_jobs(rows.where(within), segments, top_regions(jobs))


def train_on_recovered_hours(spark: SparkSession, data_dir: str, forests: dict[str, MD.ModelSpec] | None = None) -> DataFrame:
    """Test errors of each job type's forest and baseline, with and without recovered hours among the training rows.

    Both training sets meet the same test rows, none of which has recovered hours.
    """
    t = Tables(spark, data_dir)
    recovered = recover_missing_hours(spark, data_dir)
    caches = dict(zip((SLICKLINE, WATER), slickline_and_water_models(spark, data_dir)))

    def with_recovered(job_type: str) -> MD.FitCache:
        cache = caches[job_type]
        reported = cache.ev.data.select(*PREPARED_COLUMNS, "is_test")
        added = recovered_rows(t.jobs, t.time_segments, recovered.where(F.col("job_type") == job_type), reported)
        return MD.FitCache(MD.keep_split(reported.unionByName(added.withColumn("is_test", F.lit(False))), cache.ev.features))

    def errors(job_type: str, training_set: str) -> list[tuple]:
        trained = caches[job_type] if training_set == "reported" else with_recovered(job_type)
        sizes = trained.ev.train.count(), trained.ev.test.count()
        by_model = errors_on_test_rows(trained, [(forests or FORESTS)[job_type]])
        return [(job_type, training_set, name, *sizes, error) for name, error in by_model.items()]

    pairs = [(job_type, training_set) for job_type in caches for training_set in ("reported", "with_recovered")]
    found = sum(MD.concurrently([lambda p=p: errors(*p) for p in pairs], spark), [])
    return spark.createDataFrame(
        found, "job_type string, training_set string, model string, n_train bigint, n_test bigint, test_rmse double"
    )
