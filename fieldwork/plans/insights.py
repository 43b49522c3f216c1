"""Further duration reports: crew workload, drift of job durations, overruns and what drives hours.

``worker_work_minutes`` totals Work minutes per crew member and week over
distinct segments (re-sent rows count once), with how many Work segments
were left open, to spot crews whose bookings need attention.

``equipment_duration_drift`` follows the trimmed mean reported hours of
each equipment type month by month, with the change from the previous
month present, to spot equipment whose jobs are getting slower.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions.columns import duration_micros, floor_minutes, site_area
from fieldwork.operators.cleaning import bounded_broadcast
from fieldwork.operators.durations import work_minutes, work_rows
from fieldwork.operators.profiling import bucket_by_vocabulary
from fieldwork.plans.prepare import COMPLETE, SLICKLINE, top_regions, trimmed_jobs
from fieldwork.plans.reports import PREPARED_CTES_SQL, TOP_REGIONS_CTES_SQL, TRIMMED_CTES_SQL
from fieldwork.sources.tables import Tables
from fieldwork.streaming.jobs import RED_FACTOR, watched_jobs


def worker_work_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work minutes per crew member and week (Monday), over distinct rows."""
    segments = work_rows(Tables(spark, data_dir).time_segments).distinct()
    micros = F.coalesce(duration_micros("startTime", "endTime"), F.lit(0))
    return (
        segments.groupBy("workerID", F.to_date(F.date_trunc("week", "startTime")).alias("week"))
        .agg(
            F.count(F.lit(1)).alias("work_segments"),
            F.count_if(F.col("endTime").isNull()).alias("open_segments"),
            floor_minutes(F.sum(micros)).alias("work_minutes"),
        )
        .withColumn("open_share", F.col("open_segments") / F.col("work_segments"))
    )


WORKER_WORK_MINUTES_SQL = """
WITH d AS (SELECT DISTINCT * FROM time_segments WHERE timeType = 'Work')
SELECT workerID, CAST(date_trunc('week', startTime) AS DATE) AS week,
       count(*) AS work_segments,
       count(*) FILTER (WHERE endTime IS NULL) AS open_segments,
       CAST(floor(sum(coalesce(epoch_us(endTime) - epoch_us(startTime), 0)) / 60000000.0) AS BIGINT) AS work_minutes,
       (count(*) FILTER (WHERE endTime IS NULL)) / count(*) AS open_share
FROM d GROUP BY 1, 2
"""


def equipment_duration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed mean hours per job type, equipment type and month, with the
    change from the previous month that has jobs."""
    jobs = Tables(spark, data_dir).jobs
    kept = trimmed_jobs(jobs.select("status", "equipmentName", "businessEquipmentID", "workTime", "createdDate"))
    monthly = kept.groupBy(
        F.col("equipmentName").alias("job_type"),
        "businessEquipmentID",
        F.trunc(F.to_date("createdDate"), "month").alias("month"),
    ).agg(F.count(F.lit(1)).alias("n_jobs"), F.avg("workTime").alias("mean_hours"))
    # One row per equipment type and month: the window sorts a few rows per group.
    w = Window.partitionBy("job_type", "businessEquipmentID").orderBy("month")
    previous = F.lag("mean_hours").over(w)
    return monthly.withColumn("previous_mean_hours", previous).withColumn(
        "change_hours", F.col("mean_hours") - F.col("previous_mean_hours")
    )


EQUIPMENT_DURATION_DRIFT_SQL = (
    "WITH"
    + TRIMMED_CTES_SQL
    + """,
monthly AS (
  SELECT equipmentName AS job_type, businessEquipmentID, CAST(date_trunc('month', createdDate) AS DATE) AS month,
         count(*) AS n_jobs, avg(workTime) AS mean_hours
  FROM trimmed GROUP BY 1, 2, 3
)
SELECT *, lag(mean_hours) OVER (PARTITION BY job_type, businessEquipmentID ORDER BY month) AS previous_mean_hours,
       mean_hours - lag(mean_hours) OVER (PARTITION BY job_type, businessEquipmentID ORDER BY month) AS change_hours
FROM monthly
"""
)


def contractor_overrun_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each contractor's complete jobs, by month, that took over 1.5 times their expected duration.

    A job counts once its equipment has an expected duration and it has Work
    minutes, over distinct rows. The month is that in which it was created.
    """
    t = Tables(spark, data_dir)
    complete = t.jobs.where(F.col("status") == COMPLETE)
    expected = watched_jobs(t.jobs, t.time_segments)
    minutes = work_minutes(work_rows(t.time_segments).distinct())
    return (
        complete.select("jobID", "companyID", F.trunc(F.to_date("createdDate"), "month").alias("month"))
        .join(expected.select("jobID", "predicted_minutes"), "jobID")
        .join(minutes, "jobID")
        .groupBy("companyID", "month")
        .agg(
            F.count(F.lit(1)).alias("n_jobs"),
            F.count_if(F.col("total_time") > F.col("predicted_minutes") * RED_FACTOR).alias("n_over"),
        )
        .withColumn("overrun_share", F.col("n_over") / F.col("n_jobs"))
    )


CONTRACTOR_OVERRUN_SHARE_SQL = (
    PREPARED_CTES_SQL
    + """,
expected AS (
  SELECT equipmentName, businessEquipmentID, max(workTime_mean) * 60.0 AS minutes FROM prepared GROUP BY ALL
),
d AS (SELECT DISTINCT * FROM time_segments WHERE timeType = 'Work'),
booked AS (
  SELECT jobID, floor(sum(coalesce(epoch_us(endTime) - epoch_us(startTime), 0)) / 60000000.0) AS total FROM d GROUP BY jobID
)
SELECT companyID, CAST(date_trunc('month', createdDate) AS DATE) AS month, count(*) AS n_jobs,
       count(*) FILTER (WHERE total > 1.5 * minutes) AS n_over, count(*) FILTER (WHERE total > 1.5 * minutes) / count(*) AS overrun_share
FROM jobs JOIN expected USING (equipmentName, businessEquipmentID) JOIN booked USING (jobID)
WHERE status = 'complete' GROUP BY 1, 2
"""
)


def _squares_within(rows: DataFrame, groups: list[str]) -> DataFrame:
    """By ``groups``: rows, mean hours and the squared deviations from that mean."""
    return rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("workTime").alias("mean"),
        (F.var_pop("workTime") * F.count(F.lit(1))).alias("squares"),
    )


def duration_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the spread of job hours each factor explains beyond equipment type.

    ``share_explained`` is the drop in squared deviations when means are taken by
    equipment type and factor together; ``adjusted_share`` allows for the number
    of means. The amount of slickline jobs is fitted with one slope instead.
    """
    jobs = Tables(spark, data_dir).jobs
    kept = bucket_by_vocabulary(
        trimmed_jobs(jobs), "businessRegionID", top_regions(jobs).select("businessRegionID"), "region"
    )
    factors = {
        "contractor": F.col("companyID"),
        "crew": F.col("workerID"),
        "region": F.col("region"),
        "month": F.month("createdDate"),
        "site_area": site_area("wellSite"),
    }
    listed = F.array(*(F.struct(F.lit(name).alias("factor"), c.cast("string").alias("level")) for name, c in factors.items()))
    equipment = ["job_type", "factor", "businessEquipmentID"]
    rows = kept.select(F.col("equipmentName").alias("job_type"), "businessEquipmentID", "workTime", F.inline(listed))
    levels = _squares_within(rows.where("level is not null"), [*equipment, "level"])
    # The deviations of all rows of an equipment type follow from those of its levels and of their means.
    means = levels.groupBy(*equipment).agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("overall"))
    by_equipment = (
        levels.join(bounded_broadcast(means), equipment)
        .groupBy(*equipment)
        .agg(
            F.sum("n").alias("n"),
            F.sum("squares").alias("left_over"),
            F.sum(F.col("squares") + F.col("n") * F.pow(F.col("mean") - F.col("overall"), 2)).alias("squares"),
            F.count(F.lit(1)).alias("fitted"),
        )
    )
    has_amount = (F.col("equipmentName") == SLICKLINE) & F.col("amount").isNotNull() & ~F.isnan("amount")
    n = F.count(F.lit(1))
    slopes = kept.where(has_amount).groupBy("businessEquipmentID").agg(
        n.alias("n"),
        (F.var_pop("workTime") * n).alias("squares"),
        (F.var_pop("amount") * n).alias("amounts"),
        (F.covar_pop("workTime", "amount") * n).alias("products"),
    )
    explained = F.coalesce(F.try_divide(F.pow(F.sum("products"), F.lit(2)), F.sum("amounts")), F.lit(0.0))
    by_amount = slopes.agg(
        F.lit(SLICKLINE).alias("job_type"), F.lit("amount").alias("factor"), F.sum("n").alias("n_jobs"),
        F.sum("squares").alias("E"), (F.sum("squares") - explained).alias("F"),
        n.alias("e"), (n + 1).alias("f"),
    ).where("n_jobs > 0")
    by_level = by_equipment.groupBy("job_type", "factor").agg(
        F.sum("n").alias("n_jobs"), F.sum("squares").alias("E"), F.sum("left_over").alias("F"),
        F.count(F.lit(1)).alias("e"), F.sum("fitted").alias("f"),
    )
    left_over = F.greatest(F.lit(0.0), F.least("left_over", "total"))  # rounding must not pass either end
    share = F.lit(1.0) - F.try_divide(left_over, "total")
    per_row = F.try_divide(left_over, F.col("n_jobs") - F.col("fitted"))
    total_per_row = F.try_divide(F.col("total"), F.col("n_jobs") - F.col("types"))
    return (
        by_level.union(by_amount)
        .toDF("job_type", "factor", "n_jobs", "total", "left_over", "types", "fitted")
        .select(
            "job_type", "factor", "n_jobs", share.alias("share_explained"),
            (F.lit(1.0) - F.try_divide(per_row, total_per_row)).alias("adjusted_share"),
        )
    )


DURATION_DRIVERS_SQL = (
    "WITH"
    + TRIMMED_CTES_SQL
    + ","
    + TOP_REGIONS_CTES_SQL
    + """,
kept AS (
  SELECT t.* REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount), coalesce(r.businessRegionID, 'OTHER') AS region
  FROM trimmed t LEFT JOIN top_regions r USING (businessRegionID)
),
long AS (
  SELECT equipmentName AS job_type, businessEquipmentID AS q, workTime AS y, amount AS x, unnest([
    {'factor': 'contractor', 'level': CAST(companyID AS VARCHAR)}, {'factor': 'crew', 'level': CAST(workerID AS VARCHAR)},
    {'factor': 'region', 'level': region}, {'factor': 'month', 'level': CAST(month(createdDate) AS VARCHAR)},
    {'factor': 'site_area', 'level': split_part(wellSite, ' ', 1)},
    {'factor': 'amount', 'level': CASE WHEN equipmentName = 'Slickline' THEN CAST(amount AS VARCHAR) END}], recursive := true)
  FROM kept
),
centred AS (
  SELECT *, y - avg(y) OVER (PARTITION BY job_type, factor, q) AS dy, x - avg(x) OVER (PARTITION BY job_type, factor, q) AS dx,
         y - avg(y) OVER (PARTITION BY job_type, factor, q, level) AS own
  FROM long WHERE level IS NOT NULL
),
summed AS (
  SELECT job_type, factor, count(*) AS n, sum(dy * dy) AS total, count(DISTINCT q) AS e,
         CASE WHEN factor = 'amount' THEN sum(dy * dy) - coalesce(sum(dx * dy) ** 2 / nullif(sum(dx * dx), 0), 0) ELSE sum(own * own) END AS rest,
         CASE WHEN factor = 'amount' THEN count(DISTINCT q) + 1 ELSE count(DISTINCT (q, level)) END AS f
  FROM centred GROUP BY job_type, factor
)
SELECT job_type, factor, n AS n_jobs, 1 - rest / nullif(total, 0) AS share_explained,
       1 - (rest / nullif(n - f, 0)) / nullif(total / nullif(n - e, 0), 0) AS adjusted_share
FROM summed
"""
)


PHRASE_WORDS = 3
MIN_PHRASE_JOBS = 10


def phrases(words: Column, longest: int = PHRASE_WORDS) -> Column:
    """The distinct runs of one to ``longest`` consecutive words, joined by single spaces."""

    def of_length(n: int) -> Column:
        starting = F.transform(words, lambda _, i: F.array_join(F.slice(words, i + 1, n), " "))
        return F.slice(starting, 1, F.greatest(F.size(words) - (n - 1), F.lit(0)))

    return F.array_distinct(F.flatten(F.array(*(of_length(n) for n in range(1, longest + 1)))))


def delay_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and short phrases in crew notes, with how much longer than usual their jobs took.

    Usual is the mean of the job's type and equipment. A phrase counts once for each
    job, so only partial sums for each phrase are shuffled, however common it is.
    """
    jobs = Tables(spark, data_dir).jobs.select("status", "equipmentName", "businessEquipmentID", "workTime", "notes")
    noted = trimmed_jobs(jobs).where("notes is not null")
    words = F.regexp_extract_all(F.lower("notes"), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    rows = noted.select((F.col("workTime") - F.col("workTime_mean")).alias("excess"), words.alias("words"))
    found = rows.select("excess", F.explode(phrases(F.col("words"))).alias("phrase")).groupBy("phrase")
    n_jobs = F.count(F.lit(1))
    return found.agg(
        n_jobs.alias("n_jobs"),
        F.avg("excess").alias("excess_hours"),
        (F.stddev_samp("excess") / F.sqrt(n_jobs)).alias("std_error"),
    ).where(F.col("n_jobs") >= MIN_PHRASE_JOBS)


DELAY_PHRASES_SQL = (
    "WITH"
    + TRIMMED_CTES_SQL
    + r""",
usual AS (
  SELECT equipmentName, businessEquipmentID, avg(workTime) AS mean_hours FROM trimmed GROUP BY ALL
),
noted AS (
  SELECT jobID, workTime - mean_hours AS excess, regexp_extract_all(lower(notes), '[\p{L}\p{M}\p{Nd}]+') AS words
  FROM trimmed JOIN usual USING (equipmentName, businessEquipmentID) WHERE notes IS NOT NULL
),
placed AS (SELECT jobID, excess, words, unnest(range(1, len(words) + 1)) AS i FROM noted),
phrased AS (
  SELECT DISTINCT jobID, excess, array_to_string(words[i : i + n - 1], ' ') AS phrase
  FROM placed, (SELECT unnest([1, 2, 3]) AS n) WHERE i + n - 1 <= len(words)
)
SELECT phrase, count(*) AS n_jobs, avg(excess) AS excess_hours, stddev_samp(excess) / sqrt(count(*)) AS std_error
FROM phrased GROUP BY phrase HAVING count(*) >= 10
"""
)
