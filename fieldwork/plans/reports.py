"""Reports over jobs and segments: summaries, counts, profiles, reconciliation.

Every report is a function of ``(spark, data_dir)`` returning a DataFrame,
built from the operators on the tables in ``data_dir``. A ``*_SQL`` constant
beside a report states the same result as plain SQL over views named after
the tables (``jobs``, ``time_segments``, ``job_revisions``,
``equipment_types``); the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions.columns import duration_micros, not_equal_null_safe, site_area
from fieldwork.operators import durations as D
from fieldwork.operators.cleaning import removed_by_trim
from fieldwork.operators.profiling import (
    bucket_by_vocabulary,
    category_counts,
    correlation_pairs,
    equal_width_histogram,
)
from fieldwork.plans.prepare import (
    COMPLETE,
    MODELLED_JOB_TYPES,
    cleaned_jobs,
    prepare_job_types,
    top_regions,
    trimmed_jobs,
)
from fieldwork.sources.tables import Tables

# ---------------------------------------------------------------------------
# Shared SQL fragments: the cleaned and trimmed jobs of both modelled types.

TRIMMED_CTES_SQL = """
cleaned AS (
  SELECT * FROM jobs
  WHERE status = 'complete' AND workTime IS DISTINCT FROM 0
    AND equipmentName IN ('Slickline', 'Production Water-Bbl')
),
trim_stats AS (
  SELECT equipmentName, businessEquipmentID,
         avg(workTime) AS m, stddev_samp(workTime) AS s
  FROM cleaned WHERE businessEquipmentID IS NOT NULL
  GROUP BY equipmentName, businessEquipmentID
),
trimmed AS (
  SELECT c.* FROM cleaned c JOIN trim_stats t
    ON c.equipmentName = t.equipmentName AND c.businessEquipmentID = t.businessEquipmentID
  WHERE c.workTime >= t.m - 3 * t.s AND c.workTime <= t.m + 3 * t.s
)"""

TOP_REGIONS_CTES_SQL = """
region_counts AS (
  SELECT businessRegionID, count(*) AS n_jobs FROM jobs
  WHERE businessRegionID IS NOT NULL GROUP BY businessRegionID
),
top_regions AS (
  SELECT * FROM region_counts ORDER BY n_jobs DESC, businessRegionID LIMIT 5
)"""

WORK_MINUTES_CTES_SQL = """
work_minutes AS (
  SELECT jobID,
         CAST(floor(sum(coalesce(epoch_us(endTime) - epoch_us(startTime), 0)) / 60000000.0) AS BIGINT) AS total_time
  FROM time_segments WHERE timeType = 'Work' GROUP BY jobID
)"""

PREPARED_CTES_SQL = (
    "WITH"
    + TRIMMED_CTES_SQL
    + ","
    + TOP_REGIONS_CTES_SQL
    + ","
    + WORK_MINUTES_CTES_SQL
    + """,
kept_stats AS (
  SELECT equipmentName, businessEquipmentID,
         avg(workTime) AS workTime_mean, stddev_samp(workTime) AS workTime_std
  FROM trimmed GROUP BY equipmentName, businessEquipmentID
),
shaped AS (
  SELECT t.jobID, t.businessEquipmentID, t.equipmentName, t.quantity, t.amount, t.volume, t.workTime,
         t.businessRegionID,
         CASE WHEN r.businessRegionID IS NOT NULL THEN r.businessRegionID ELSE 'OTHER' END AS region,
         CASE WHEN t.wellSite IS NULL THEN NULL
              WHEN strpos(t.wellSite, ' ') = 0 THEN t.wellSite
              ELSE substr(t.wellSite, 1, strpos(t.wellSite, ' ') - 1) END AS wellSite_loc1,
         CASE WHEN t.wellSite IS NULL OR strpos(t.wellSite, ' ') = 0 THEN NULL
              ELSE split_part(substr(t.wellSite, strpos(t.wellSite, ' ') + 1), '-', 1) END AS wellSite_loc2,
         w.total_time, CAST(month(t.createdDate) AS INTEGER) AS job_month,
         k.workTime_mean, k.workTime_std
  FROM trimmed t
  JOIN kept_stats k ON t.equipmentName = k.equipmentName AND t.businessEquipmentID = k.businessEquipmentID
  LEFT JOIN work_minutes w ON t.jobID = w.jobID
  LEFT JOIN top_regions r ON t.businessRegionID = r.businessRegionID
),
prepared AS (
  SELECT * FROM shaped
  WHERE jobID IS NOT NULL AND businessEquipmentID IS NOT NULL AND equipmentName IS NOT NULL
    AND quantity IS NOT NULL AND amount IS NOT NULL AND volume IS NOT NULL AND workTime IS NOT NULL
    AND businessRegionID IS NOT NULL AND region IS NOT NULL AND wellSite_loc1 IS NOT NULL
    AND wellSite_loc2 IS NOT NULL AND total_time IS NOT NULL AND job_month IS NOT NULL
    AND workTime_mean IS NOT NULL AND workTime_std IS NOT NULL
)"""
)

PREPARED_COLUMN_LIST = (
    "jobID, businessEquipmentID, equipmentName, quantity, amount, volume, workTime, businessRegionID, "
    "region, wellSite_loc1, wellSite_loc2, total_time, job_month, workTime_mean, workTime_std"
)

PREPARE_SLICKLINE_SQL = PREPARED_CTES_SQL + f"\nSELECT {PREPARED_COLUMN_LIST} FROM prepared WHERE equipmentName = 'Slickline'"
PREPARE_WATER_SQL = (
    PREPARED_CTES_SQL + f"\nSELECT {PREPARED_COLUMN_LIST} FROM prepared WHERE equipmentName = 'Production Water-Bbl'"
)


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# ---------------------------------------------------------------------------
# Work minutes


def work_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole minutes of Work booked to each job (no wrap at 24 hours)."""
    return D.work_minutes(_tables(spark, data_dir).time_segments)


WORK_MINUTES_SQL = "WITH" + WORK_MINUTES_CTES_SQL + "\nSELECT jobID, total_time FROM work_minutes"


def work_minutes_wrapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work minutes per job read as a time of day (modulo 1440), reproducing
    totals computed from a time-of-day reading of the summed duration."""
    return D.work_minutes(_tables(spark, data_dir).time_segments, wrap_24h=True)


WORK_MINUTES_WRAPPED_SQL = (
    "WITH" + WORK_MINUTES_CTES_SQL + "\nSELECT jobID, CAST(((total_time % 1440) + 1440) % 1440 AS BIGINT) AS total_time "
    "FROM work_minutes"
)


def time_type_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments, open segments and whole minutes per job and time-type code."""
    return D.time_type_minutes(_tables(spark, data_dir).time_segments)


TIME_TYPE_MINUTES_SQL = """
SELECT jobID, timeTypeID, count(*) AS segments,
       count(*) FILTER (WHERE endTime IS NULL) AS open_segments,
       CAST(floor(sum(coalesce(epoch_us(endTime) - epoch_us(startTime), 0)) / 60000000.0) AS BIGINT) AS minutes
FROM time_segments GROUP BY jobID, timeTypeID
"""


def exclude_open_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs with no segment left open; their measured time can be trusted."""
    t = _tables(spark, data_dir)
    return D.exclude_open_jobs(t.jobs.select("jobID"), t.time_segments)


EXCLUDE_OPEN_JOBS_SQL = """
SELECT jobID FROM jobs
WHERE jobID NOT IN (SELECT jobID FROM time_segments WHERE endTime IS NULL)
"""


def reconcile_work_time_table(jobs: DataFrame, segments: DataFrame) -> DataFrame:
    """Reported against measured hours for complete water and slickline jobs.

    Jobs with reported hours (not 0, not null), no open segment and at least
    one Work row; ``reconciled`` is ``delta < 0.25``, strict and one-sided.
    """
    rows = (
        cleaned_jobs(jobs.select("jobID", "status", "equipmentName", "businessEquipmentID", "workTime"))
        .where(F.col("workTime").isNotNull())
        .select("jobID", F.col("equipmentName").alias("job_type"), "businessEquipmentID", "workTime")
    )
    trusted = D.exclude_open_jobs(rows, segments)
    joined = trusted.join(D.work_minutes(segments), "jobID", "inner")
    return D.reconcile(joined).select(
        "jobID", "job_type", "businessEquipmentID", "workTime", "total_time", "total_time_hrs", "delta", "reconciled"
    )


def reconcile_work_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported work hours with hours measured from Work segments."""
    t = _tables(spark, data_dir)
    return reconcile_work_time_table(t.jobs, t.time_segments)


RECONCILE_CTES_SQL = (
    "WITH"
    + WORK_MINUTES_CTES_SQL
    + """,
reconciled AS (
  SELECT j.jobID, j.equipmentName AS job_type, j.businessEquipmentID, j.workTime, w.total_time,
         w.total_time / 60.0 AS total_time_hrs, j.workTime - w.total_time / 60.0 AS delta,
         (j.workTime - w.total_time / 60.0) < 0.25 AS reconciled
  FROM jobs j JOIN work_minutes w ON j.jobID = w.jobID
  WHERE j.status = 'complete' AND j.workTime <> 0 AND j.workTime IS NOT NULL
    AND j.equipmentName IN ('Slickline', 'Production Water-Bbl')
    AND j.jobID NOT IN (SELECT jobID FROM time_segments WHERE endTime IS NULL)
)"""
)

RECONCILE_WORK_TIME_SQL = RECONCILE_CTES_SQL + "\nSELECT * FROM reconciled"


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many complete jobs per job type and equipment reconcile."""
    t = _tables(spark, data_dir)
    rec = reconcile_work_time_table(t.jobs, t.time_segments)
    return rec.groupBy("job_type", "businessEquipmentID").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.count_if("reconciled").alias("n_reconciled"),
        (F.count(F.lit(1)) - F.count_if("reconciled")).alias("n_unreconciled"),
        (F.count_if("reconciled") / F.count(F.lit(1))).alias("share_reconciled"),
        F.avg("delta").alias("mean_delta"),
    )


RECONCILIATION_SUMMARY_SQL = (
    RECONCILE_CTES_SQL
    + """
SELECT job_type, businessEquipmentID, count(*) AS n_jobs,
       count(*) FILTER (WHERE reconciled) AS n_reconciled,
       count(*) - count(*) FILTER (WHERE reconciled) AS n_unreconciled,
       (count(*) FILTER (WHERE reconciled)) / count(*) AS share_reconciled,
       avg(delta) AS mean_delta
FROM reconciled GROUP BY job_type, businessEquipmentID
"""
)


# ---------------------------------------------------------------------------
# Duration summaries over the cleaned and trimmed jobs


def duration_summary_table(jobs: DataFrame) -> DataFrame:
    """Count, mean and sample deviation of reported hours by job type and
    equipment type, plus one total row per job type (equipment null)."""
    kept = trimmed_jobs(jobs.select("status", "equipmentName", "businessEquipmentID", "workTime"))
    return (
        kept.rollup("equipmentName", "businessEquipmentID")
        .agg(
            F.count(F.lit(1)).alias("n_jobs"),
            F.avg("workTime").alias("mean_hours"),
            F.stddev_samp("workTime").alias("std_hours"),
            F.grouping_id().alias("__level"),
        )
        .where(F.col("__level") < 3)
        .select(
            F.col("equipmentName").alias("job_type"),
            "businessEquipmentID",
            "n_jobs",
            "mean_hours",
            "std_hours",
        )
    )


def duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long does each kind of job take once bad records are removed?"""
    return duration_summary_table(_tables(spark, data_dir).jobs)


DURATION_SUMMARY_SQL = (
    "WITH"
    + TRIMMED_CTES_SQL
    + """
SELECT equipmentName AS job_type, businessEquipmentID, count(*) AS n_jobs,
       avg(workTime) AS mean_hours, stddev_samp(workTime) AS std_hours
FROM trimmed GROUP BY ROLLUP (equipmentName, businessEquipmentID)
HAVING grouping(equipmentName) = 0
"""
)


def duration_by_site_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reported hours per well-site area (first word of the site name)."""
    jobs = _tables(spark, data_dir).jobs
    kept = trimmed_jobs(jobs.select("status", "equipmentName", "businessEquipmentID", "workTime", "wellSite"))
    return kept.groupBy(
        F.col("equipmentName").alias("job_type"), site_area("wellSite").alias("wellSite_loc1")
    ).agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.avg("workTime").alias("mean_hours"),
        F.stddev_samp("workTime").alias("std_hours"),
    )


DURATION_BY_SITE_AREA_SQL = (
    "WITH"
    + TRIMMED_CTES_SQL
    + """
SELECT equipmentName AS job_type,
       CASE WHEN wellSite IS NULL THEN NULL
            WHEN strpos(wellSite, ' ') = 0 THEN wellSite
            ELSE substr(wellSite, 1, strpos(wellSite, ' ') - 1) END AS wellSite_loc1,
       count(*) AS n_jobs, avg(workTime) AS mean_hours, stddev_samp(workTime) AS std_hours
FROM trimmed GROUP BY 1, 2
"""
)


def duration_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reported hours by job type, region bucket and month."""
    jobs = _tables(spark, data_dir).jobs
    kept = trimmed_jobs(
        jobs.select("status", "equipmentName", "businessEquipmentID", "workTime", "businessRegionID", "createdDate")
    )
    bucketed = bucket_by_vocabulary(kept, "businessRegionID", top_regions(jobs).select("businessRegionID"), "region")
    return bucketed.groupBy(
        F.col("equipmentName").alias("job_type"), "region", F.month("createdDate").alias("job_month")
    ).agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.avg("workTime").alias("mean_hours"),
        F.stddev_samp("workTime").alias("std_hours"),
    )


DURATION_BY_REGION_MONTH_SQL = (
    "WITH"
    + TRIMMED_CTES_SQL
    + ","
    + TOP_REGIONS_CTES_SQL
    + """
SELECT t.equipmentName AS job_type, coalesce(r.businessRegionID, 'OTHER') AS region,
       CAST(month(t.createdDate) AS INTEGER) AS job_month,
       count(*) AS n_jobs, avg(t.workTime) AS mean_hours, stddev_samp(t.workTime) AS std_hours
FROM trimmed t LEFT JOIN top_regions r ON t.businessRegionID = r.businessRegionID
GROUP BY 1, 2, 3
"""
)


def contractor_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contractor's mean duration against its job type's mean, ranked
    fastest first within the job type."""
    jobs = _tables(spark, data_dir).jobs
    kept = trimmed_jobs(jobs.select("status", "equipmentName", "businessEquipmentID", "workTime", "companyID"))
    kept = kept.withColumnRenamed("equipmentName", "job_type")
    per_company = kept.groupBy("job_type", "companyID").agg(
        F.count(F.lit(1)).alias("n_jobs"), F.avg("workTime").alias("mean_hours")
    )
    per_type = kept.groupBy("job_type").agg(F.avg("workTime").alias("type_mean_hours"))
    rank = F.row_number().over(Window.partitionBy("job_type").orderBy(F.asc("mean_hours"), F.asc("companyID")))
    return (
        per_company.join(F.broadcast(per_type), "job_type", "inner")
        .withColumn("diff_hours", F.col("mean_hours") - F.col("type_mean_hours"))
        .withColumn("rank", rank.cast("int"))
        .select("job_type", "companyID", "n_jobs", "mean_hours", "type_mean_hours", "diff_hours", "rank")
    )


CONTRACTOR_BENCHMARK_SQL = (
    "WITH"
    + TRIMMED_CTES_SQL
    + """,
per_company AS (
  SELECT equipmentName AS job_type, companyID, count(*) AS n_jobs, avg(workTime) AS mean_hours
  FROM trimmed GROUP BY 1, 2
),
per_type AS (SELECT equipmentName AS job_type, avg(workTime) AS type_mean_hours FROM trimmed GROUP BY 1)
SELECT c.job_type, c.companyID, c.n_jobs, c.mean_hours, p.type_mean_hours,
       c.mean_hours - p.type_mean_hours AS diff_hours,
       CAST(row_number() OVER (PARTITION BY c.job_type ORDER BY c.mean_hours, c.companyID) AS INTEGER) AS rank
FROM per_company c JOIN per_type p ON c.job_type = p.job_type
"""
)


def trimmed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slickline and water jobs the one-pass trim removes, with the group
    statistics that removed them and the reason."""
    jobs = _tables(spark, data_dir).jobs
    rows = cleaned_jobs(jobs.select("jobID", "status", "equipmentName", "businessEquipmentID", "workTime"))
    removed = removed_by_trim(rows, ["equipmentName", "businessEquipmentID"], "workTime", "jobID")
    return removed.select(
        "jobID",
        F.col("equipmentName").alias("job_type"),
        "businessEquipmentID",
        "workTime",
        "group_mean",
        "group_std",
        "z",
        "reason",
    )


TRIMMED_OUTLIERS_SQL = (
    "WITH"
    + TRIMMED_CTES_SQL
    + """,
labelled AS (
  SELECT c.jobID, c.equipmentName AS job_type, c.businessEquipmentID, c.workTime,
         t.m AS group_mean, t.s AS group_std,
         CASE WHEN t.s IS NULL OR t.s = 0 THEN NULL ELSE (c.workTime - t.m) / t.s END AS z,
         CASE WHEN c.businessEquipmentID IS NULL THEN 'null_group'
              WHEN c.workTime IS NULL THEN 'null_value'
              WHEN t.s IS NULL THEN 'single_row'
              WHEN NOT (c.workTime >= t.m - 3 * t.s AND c.workTime <= t.m + 3 * t.s) THEN 'outside'
         END AS reason
  FROM cleaned c LEFT JOIN trim_stats t
    ON c.equipmentName = t.equipmentName AND c.businessEquipmentID = t.businessEquipmentID
)
SELECT * FROM labelled WHERE reason IS NOT NULL
"""
)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slickline and water jobs left after each cleaning stage."""
    t = _tables(spark, data_dir)
    jobs = t.jobs.where(F.col("equipmentName").isin(list(MODELLED_JOB_TYPES)))
    stages = jobs.groupBy(F.col("equipmentName").alias("job_type")).agg(
        F.count(F.lit(1)).alias("s1"),
        F.count_if(F.col("status") == F.lit(COMPLETE)).alias("s2"),
        F.count_if((F.col("status") == F.lit(COMPLETE)) & not_equal_null_safe("workTime", 0)).alias("s3"),
    )
    trimmed = (
        trimmed_jobs(t.jobs.select("status", "equipmentName", "businessEquipmentID", "workTime"))
        .groupBy(F.col("equipmentName").alias("job_type"))
        .agg(F.count(F.lit(1)).alias("s4"))
    )
    prepared = (
        prepare_job_types(t.jobs, t.time_segments)
        .groupBy(F.col("equipmentName").alias("job_type"))
        .agg(F.count(F.lit(1)).alias("s5"))
    )
    types = jobs.sparkSession.createDataFrame([(jt,) for jt in MODELLED_JOB_TYPES], "job_type string")
    wide = (
        types.join(stages, "job_type", "left")
        .join(trimmed, "job_type", "left")
        .join(prepared, "job_type", "left")
    )
    entries = [
        F.struct(F.lit(i).alias("stage_no"), F.lit(name).alias("stage"), F.coalesce(F.col(f"s{i}"), F.lit(0)).alias("rows"))
        for i, name in enumerate(["all", "complete", "nonzero", "trimmed", "prepared"], start=1)
    ]
    return wide.select("job_type", F.explode(F.array(*entries)).alias("e")).select(
        "job_type",
        F.col("e.stage_no").cast("int").alias("stage_no"),
        F.col("e.stage").alias("stage"),
        F.col("e.rows").cast("bigint").alias("rows"),
    )


CLEANING_FUNNEL_SQL = (
    PREPARED_CTES_SQL
    + """,
types AS (SELECT * FROM (VALUES ('Slickline'), ('Production Water-Bbl')) v(job_type)),
counts AS (
  SELECT ty.job_type,
    (SELECT count(*) FROM jobs j WHERE j.equipmentName = ty.job_type) AS s1,
    (SELECT count(*) FROM jobs j WHERE j.equipmentName = ty.job_type AND j.status = 'complete') AS s2,
    (SELECT count(*) FROM cleaned c WHERE c.equipmentName = ty.job_type) AS s3,
    (SELECT count(*) FROM trimmed t WHERE t.equipmentName = ty.job_type) AS s4,
    (SELECT count(*) FROM prepared p WHERE p.equipmentName = ty.job_type) AS s5
  FROM types ty
)
SELECT job_type, 1 AS stage_no, 'all' AS stage, s1 AS rows FROM counts
UNION ALL SELECT job_type, 2, 'complete', s2 FROM counts
UNION ALL SELECT job_type, 3, 'nonzero', s3 FROM counts
UNION ALL SELECT job_type, 4, 'trimmed', s4 FROM counts
UNION ALL SELECT job_type, 5, 'prepared', s5 FROM counts
"""
)


# ---------------------------------------------------------------------------
# Counts and profiles over the whole extract


def job_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and share of jobs per job type, all rows and statuses."""
    return category_counts(_tables(spark, data_dir).jobs.select("equipmentName"), "equipmentName", "job_type")


JOB_TYPE_COUNTS_SQL = """
SELECT equipmentName AS job_type, count(*) AS n_jobs, count(*) / (SELECT count(*) FROM jobs) AS share
FROM jobs GROUP BY equipmentName
"""


def region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and share of jobs per region code, compared exactly."""
    return category_counts(_tables(spark, data_dir).jobs.select("businessRegionID"), "businessRegionID")


REGION_COUNTS_SQL = """
SELECT businessRegionID, count(*) AS n_jobs, count(*) / (SELECT count(*) FROM jobs) AS share
FROM jobs GROUP BY businessRegionID
"""


def top_regions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five commonest region codes; the cleaning buckets all others as OTHER."""
    return top_regions(_tables(spark, data_dir).jobs.select("businessRegionID"))


TOP_REGIONS_SQL = (
    "WITH"
    + TOP_REGIONS_CTES_SQL
    + """
SELECT CAST(row_number() OVER (ORDER BY n_jobs DESC, businessRegionID) AS INTEGER) AS rank,
       businessRegionID, n_jobs
FROM top_regions
"""
)


def monthly_job_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs created per month and job type, with completed and with-hours counts."""
    jobs = _tables(spark, data_dir).jobs
    complete = F.col("status") == F.lit(COMPLETE)
    with_hours = complete & not_equal_null_safe("workTime", 0) & F.col("workTime").isNotNull()
    return jobs.groupBy(
        F.trunc(F.to_date("createdDate"), "month").alias("month"), F.col("equipmentName").alias("job_type")
    ).agg(
        F.count(F.lit(1)).alias("created"),
        F.count_if(complete).alias("complete"),
        F.count_if(with_hours).alias("with_hours"),
    )


MONTHLY_JOB_COUNTS_SQL = """
SELECT CAST(date_trunc('month', createdDate) AS DATE) AS month, equipmentName AS job_type,
       count(*) AS created,
       count(*) FILTER (WHERE status = 'complete') AS complete,
       count(*) FILTER (WHERE status = 'complete' AND workTime <> 0 AND workTime IS NOT NULL) AS with_hours
FROM jobs GROUP BY 1, 2
"""


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row count of the data problems the cleaning has to handle."""
    t = _tables(spark, data_dir)
    jobs, segments = t.jobs, t.time_segments
    complete = F.col("status") == F.lit(COMPLETE)
    job_counts = jobs.agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.count_if(complete).alias("complete_jobs"),
        F.count_if(complete & (F.col("workTime") == 0)).alias("complete_zero_worktime"),
        F.count_if(complete & F.col("workTime").isNull()).alias("complete_null_worktime"),
        F.count_if(
            (F.lower(F.trim(F.col("status"))) == F.lit(COMPLETE)) & (F.col("status") != F.lit(COMPLETE))
        ).alias("status_variants"),
        F.count_if(F.col("businessRegionID").isNull()).alias("null_region"),
    )
    # One shuffle by jobID gives both the distinct and the repeated keys.
    duplicates = (
        jobs.groupBy("jobID")
        .agg(F.count(F.lit(1)).alias("__rows"))
        .agg(
            F.count("jobID").alias("distinct_job_ids"),
            F.count_if(F.col("__rows") > 1).alias("duplicate_job_ids"),
        )
    )
    without_work = (
        jobs.where(complete)
        .select("jobID")
        .join(D.work_minutes(segments).select("jobID"), "jobID", "left_anti")
        .agg(F.count(F.lit(1)).alias("complete_without_work"))
    )
    seg_counts = segments.agg(
        F.count(F.lit(1)).alias("__segments"), F.count_if(F.col("endTime").isNull()).alias("open_segment_rows")
    )
    distinct_segments = segments.distinct().agg(F.count(F.lit(1)).alias("__distinct_segments"))
    row = (
        job_counts.crossJoin(duplicates)
        .crossJoin(without_work)
        .crossJoin(seg_counts)
        .crossJoin(distinct_segments)
    )
    return row.select(
        "total_jobs",
        "distinct_job_ids",
        "duplicate_job_ids",
        "complete_jobs",
        "complete_zero_worktime",
        "complete_null_worktime",
        "status_variants",
        "null_region",
        "complete_without_work",
        (F.col("__segments") - F.col("__distinct_segments")).alias("repeated_segment_rows"),
        "open_segment_rows",
    )


DATA_QUALITY_PROFILE_SQL = (
    "WITH"
    + WORK_MINUTES_CTES_SQL
    + """
SELECT
  (SELECT count(*) FROM jobs) AS total_jobs,
  (SELECT count(DISTINCT jobID) FROM jobs) AS distinct_job_ids,
  (SELECT count(*) FROM (SELECT jobID FROM jobs GROUP BY jobID HAVING count(*) > 1)) AS duplicate_job_ids,
  (SELECT count(*) FROM jobs WHERE status = 'complete') AS complete_jobs,
  (SELECT count(*) FROM jobs WHERE status = 'complete' AND workTime = 0) AS complete_zero_worktime,
  (SELECT count(*) FROM jobs WHERE status = 'complete' AND workTime IS NULL) AS complete_null_worktime,
  (SELECT count(*) FROM jobs WHERE lower(trim(status)) = 'complete' AND status <> 'complete') AS status_variants,
  (SELECT count(*) FROM jobs WHERE businessRegionID IS NULL) AS null_region,
  (SELECT count(*) FROM jobs WHERE status = 'complete'
     AND jobID NOT IN (SELECT jobID FROM work_minutes)) AS complete_without_work,
  (SELECT count(*) FROM time_segments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM time_segments))
     AS repeated_segment_rows,
  (SELECT count(*) FROM time_segments WHERE endTime IS NULL) AS open_segment_rows
"""
)


def segment_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late segments reach the server, per time type and lag bucket."""
    segments = _tables(spark, data_dir).time_segments.distinct()
    hour = 3600 * 1_000_000
    lag = duration_micros(F.coalesce(F.col("endTime"), F.col("startTime")), F.col("recordedAt"))
    bucket = (
        F.when(F.col("__lag") < F.lit(hour), F.lit("under_1h"))
        .when(F.col("__lag") < F.lit(24 * hour), F.lit("1h_to_1d"))
        .when(F.col("__lag") < F.lit(7 * 24 * hour), F.lit("1d_to_7d"))
        .otherwise(F.lit("over_7d"))
    )
    return (
        segments.select("timeTypeID", lag.alias("__lag"))
        .withColumn("bucket", bucket)
        .groupBy("timeTypeID", "bucket")
        .agg(F.count(F.lit(1)).alias("rows"), (F.max("__lag") / F.lit(float(hour))).alias("max_lag_hours"))
    )


SEGMENT_ARRIVAL_LAG_SQL = """
WITH d AS (SELECT DISTINCT * FROM time_segments),
l AS (SELECT timeTypeID, epoch_us(recordedAt) - epoch_us(coalesce(endTime, startTime)) AS lag FROM d)
SELECT timeTypeID,
       CASE WHEN lag < 3600000000 THEN 'under_1h' WHEN lag < 86400000000 THEN '1h_to_1d'
            WHEN lag < 604800000000 THEN '1d_to_7d' ELSE 'over_7d' END AS bucket,
       count(*) AS rows, max(lag) / 3600000000.0 AS max_lag_hours
FROM l GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# Approximate statistics (sketches), for planning at scale

# Relative accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
# log2 of the number of HLL buckets: relative standard error about 0.4%.
HLL_LG_CONFIG_K = 16


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of reported hours per job
    type and equipment type (no trimming), with exact job counts."""
    jobs = _tables(spark, data_dir).jobs
    rows = cleaned_jobs(jobs.select("status", "equipmentName", "businessEquipmentID", "workTime")).where(
        F.col("workTime").isNotNull()
    )
    q = F.percentile_approx("workTime", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        rows.groupBy(F.col("equipmentName").alias("job_type"), "businessEquipmentID")
        .agg(F.count(F.lit(1)).alias("n_jobs"), q.alias("__q"))
        .select(
            "job_type",
            "businessEquipmentID",
            "n_jobs",
            F.col("__q")[0].alias("p50"),
            F.col("__q")[1].alias("p90"),
            F.col("__q")[2].alias("p99"),
        )
    )


def approx_segment_minutes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of segment minutes per time type,
    over distinct closed segments."""
    segments = _tables(spark, data_dir).time_segments.where(F.col("endTime").isNotNull()).distinct()
    minutes = duration_micros("startTime", "endTime") / F.lit(60_000_000.0)
    q = F.percentile_approx(minutes, [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        segments.groupBy("timeTypeID")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("__q"))
        .select("timeTypeID", "n_rows", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"))
    )


def approx_sites_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct well sites per region (HLL sketch), exact job counts."""
    jobs = _tables(spark, data_dir).jobs.select("businessRegionID", "wellSite")
    site = F.concat(F.lit("site:"), F.col("wellSite"))  # the sketch would skip an empty name
    return jobs.groupBy("businessRegionID").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg(site, HLL_LG_CONFIG_K)), F.lit(0)
        ).alias("approx_sites"),
    )


# ---------------------------------------------------------------------------
# Prepared-table profiles

CORRELATION_COLUMNS = [
    "amount",
    "volume",
    "quantity",
    "workTime",
    "total_time",
    "job_month",
    "workTime_mean",
    "workTime_std",
]


def correlation_matrix_table(prepared: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of the numeric prepared
    columns, per job type."""
    pairs = correlation_pairs(
        prepared.withColumnRenamed("equipmentName", "job_type"), CORRELATION_COLUMNS, ["job_type"]
    )
    # The diagonal is exactly 1 unless the column is constant (null).
    return pairs.withColumn(
        "corr",
        F.when((F.col("col_a") == F.col("col_b")) & F.col("corr").isNotNull(), F.lit(1.0)).otherwise(F.col("corr")),
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between numeric columns of the prepared tables."""
    t = _tables(spark, data_dir)
    return correlation_matrix_table(prepare_job_types(t.jobs, t.time_segments))


def _correlation_matrix_sql() -> str:
    cols = CORRELATION_COLUMNS
    parts = []
    for a in cols:
        for b in cols:
            expr = (
                f"CASE WHEN count(*) < 2 OR stddev_samp({a}) = 0 OR stddev_samp({b}) = 0 THEN NULL "
                + ("ELSE 1.0 END" if a == b else f"ELSE greatest(-1.0, least(1.0, corr({a}, {b}))) END")
            )
            parts.append(
                f"SELECT equipmentName AS job_type, '{a}' AS col_a, '{b}' AS col_b, {expr} AS corr "
                f"FROM prepared GROUP BY equipmentName"
            )
    return PREPARED_CTES_SQL + "\n" + "\nUNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _correlation_matrix_sql()


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric prepared columns ranked by signed correlation with workTime."""
    t = _tables(spark, data_dir)
    matrix = correlation_matrix_table(prepare_job_types(t.jobs, t.time_segments))
    rows = matrix.where((F.col("col_b") == "workTime") & (F.col("col_a") != "workTime"))
    rank = F.row_number().over(
        Window.partitionBy("job_type").orderBy(F.desc_nulls_last("corr"), F.asc("col_a"))
    )
    return rows.select("job_type", F.col("col_a").alias("column"), "corr", rank.cast("int").alias("rank"))


RANK_CORRELATIONS_SQL = (
    "WITH m AS (\n"
    + CORRELATION_MATRIX_SQL
    + "\n)\nSELECT job_type, col_a AS \"column\", corr, "
    "CAST(row_number() OVER (PARTITION BY job_type ORDER BY corr DESC NULLS LAST, col_a) AS INTEGER) AS rank "
    "FROM m WHERE col_b = 'workTime' AND col_a <> 'workTime'"
)


def work_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of reported hours per job type over the
    prepared tables; empty bins are kept."""
    t = _tables(spark, data_dir)
    prepared = prepare_job_types(t.jobs, t.time_segments).select(
        F.col("equipmentName").alias("job_type"), "workTime"
    )
    return equal_width_histogram(prepared, "workTime", 50, ["job_type"])


WORK_TIME_HISTOGRAM_SQL = (
    PREPARED_CTES_SQL
    + """,
bounds AS (
  SELECT equipmentName AS job_type,
         CASE WHEN min(workTime) = max(workTime) THEN min(workTime) - 0.5 ELSE min(workTime) END AS lo,
         CASE WHEN min(workTime) = max(workTime) THEN max(workTime) + 0.5 ELSE max(workTime) END AS hi
  FROM prepared GROUP BY 1
),
b AS (SELECT job_type, lo, (hi - lo) / 50 AS w FROM bounds),
bins AS (SELECT b.job_type, b.lo, b.w, g.bin FROM b, (SELECT range AS bin FROM range(1, 51)) g),
assigned AS (
  SELECT p.equipmentName AS job_type, bins.bin
  FROM prepared p JOIN bins ON p.equipmentName = bins.job_type
  WHERE (p.workTime >= bins.lo + (bins.bin - 1) * bins.w AND p.workTime < bins.lo + bins.bin * bins.w)
     OR (bins.bin = 50 AND p.workTime >= bins.lo + 49 * bins.w)
)
SELECT bins.job_type, CAST(bins.bin AS INTEGER) AS bin, bins.lo + (bins.bin - 1) * bins.w AS bin_start,
       bins.lo + bins.bin * bins.w AS bin_end,
       (SELECT count(*) FROM assigned a WHERE a.job_type = bins.job_type AND a.bin = bins.bin) AS count
FROM bins
"""
)


def group_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of predicting each prepared job's hours by its equipment mean.

    One row per job type and equipment type (``mean_hours`` is that mean),
    plus a total row per job type with equipment and ``mean_hours`` null.
    """
    t = _tables(spark, data_dir)
    prepared = prepare_job_types(t.jobs, t.time_segments)
    sq_err = F.pow(F.col("workTime") - F.col("workTime_mean"), 2)
    return (
        prepared.rollup("equipmentName", "businessEquipmentID")
        .agg(
            F.count(F.lit(1)).alias("n_jobs"),
            F.max("workTime_mean").alias("__mean"),
            F.sqrt(F.avg(sq_err)).alias("rmse"),
            F.grouping_id().alias("__level"),
        )
        .where(F.col("__level") < 3)
        .select(
            F.col("equipmentName").alias("job_type"),
            "businessEquipmentID",
            "n_jobs",
            F.when(F.col("__level") == 0, F.col("__mean")).alias("mean_hours"),
            "rmse",
        )
    )


GROUP_MEAN_BASELINE_SQL = (
    PREPARED_CTES_SQL
    + """
SELECT equipmentName AS job_type, businessEquipmentID, count(*) AS n_jobs,
       CASE WHEN grouping(businessEquipmentID) = 0 THEN max(workTime_mean) END AS mean_hours,
       sqrt(avg((workTime - workTime_mean) * (workTime - workTime_mean))) AS rmse
FROM prepared GROUP BY ROLLUP (equipmentName, businessEquipmentID)
HAVING grouping(equipmentName) = 0
"""
)


PREPARE_MEASURED_SQL = (
    "WITH"
    + WORK_MINUTES_CTES_SQL
    + """,
codes AS (
  SELECT businessEquipmentID FROM equipment_types
  WHERE equipmentName IN ('Slickline', 'Production Water-Bbl')
),
rows AS (
  SELECT j.*, w.total_time FROM jobs j LEFT JOIN work_minutes w ON j.jobID = w.jobID
  WHERE j.status = 'complete' AND j.workTime IS DISTINCT FROM 0
    AND j.businessEquipmentID IN (SELECT businessEquipmentID FROM codes)
),
s1 AS (
  SELECT businessEquipmentID, avg(total_time) AS m, stddev_samp(total_time) AS s
  FROM rows GROUP BY businessEquipmentID
),
kept AS (
  SELECT r.* FROM rows r JOIN s1 ON r.businessEquipmentID = s1.businessEquipmentID
  WHERE r.total_time >= s1.m - 3 * s1.s AND r.total_time <= s1.m + 3 * s1.s
),
s2 AS (
  SELECT businessEquipmentID, avg(total_time) AS total_time_mean, stddev_samp(total_time) AS total_time_std
  FROM kept GROUP BY businessEquipmentID
),
shaped AS (
  SELECT k.jobID, k.businessEquipmentID, k.equipmentName, k.quantity, k.amount, k.volume, k.workTime,
         k.businessRegionID,
         CASE WHEN k.wellSite IS NULL THEN NULL
              WHEN strpos(k.wellSite, ' ') = 0 THEN k.wellSite
              ELSE substr(k.wellSite, 1, strpos(k.wellSite, ' ') - 1) END AS wellSite_loc1,
         CASE WHEN k.wellSite IS NULL OR strpos(k.wellSite, ' ') = 0 THEN NULL
              ELSE split_part(substr(k.wellSite, strpos(k.wellSite, ' ') + 1), '-', 1) END AS wellSite_loc2,
         k.total_time, CAST(month(k.createdDate) AS INTEGER) AS job_month,
         s2.total_time_mean, s2.total_time_std
  FROM kept k JOIN s2 ON k.businessEquipmentID = s2.businessEquipmentID
)
SELECT * FROM shaped
WHERE jobID IS NOT NULL AND businessEquipmentID IS NOT NULL AND equipmentName IS NOT NULL
  AND quantity IS NOT NULL AND amount IS NOT NULL AND volume IS NOT NULL AND workTime IS NOT NULL
  AND businessRegionID IS NOT NULL AND wellSite_loc1 IS NOT NULL AND wellSite_loc2 IS NOT NULL
  AND total_time IS NOT NULL AND job_month IS NOT NULL AND total_time_mean IS NOT NULL
  AND total_time_std IS NOT NULL
"""
)
