"""Reports on how crew time was booked: repaired work time, double bookings, shifts and geofences.

Time segments are booked by hand, so some overlap, stay open or run a day too
long. These reports count time that was really covered, which repeated or split
rows don't change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions.columns import MICROS_PER_MINUTE, duration_micros, floor_minutes, not_equal_null_safe
from fieldwork.operators.durations import work_minutes, work_rows
from fieldwork.operators.spans import DAY_MICROS, by_day, covered, covered_twice, exact_medians, micros, timestamp
from fieldwork.plans.prepare import COMPLETE, MODELLED_JOB_TYPES
from fieldwork.session import table_path
from fieldwork.sources.tables import Tables, write_and_reload

WORK_TYPE = 3
#: Reported and measured hours agree when they differ by less.
TOLERANCE_HOURS = 0.25
#: A pause from which on a person's next booking begins another shift.
REST_MICROS = 8 * 3_600_000_000
GEOFENCE_METRES, EARTH_METRES = 500.0, 6_371_000.0


def repaired_minutes(segments: DataFrame) -> DataFrame:
    """``jobID, repaired_time``: whole minutes covered by a job's work rows, with booking errors repaired.

    Work rows are those with the time type's number, whatever its name says. Rows
    that are open or don't end after they start are left out. Whole days are taken
    off a row that is a day too long. Jobs without any row left have no result.
    """
    length = duration_micros("startTime", "endTime")
    rows = segments.where((F.col("timeTypeID") == WORK_TYPE) & (length > 0))
    spans = rows.select("jobID", micros("startTime").alias("start"), (micros("startTime") + length % DAY_MICROS).alias("end"))
    return covered(by_day(spans), ["jobID"]).select("jobID", floor_minutes("covered").alias("repaired_time"))


def _complete(jobs: DataFrame, hours: Column) -> DataFrame:
    wanted = (F.col("status") == COMPLETE) & F.col("equipmentName").isin(list(MODELLED_JOB_TYPES)) & hours
    return jobs.where(wanted).select("jobID", F.col("equipmentName").alias("job_type"), "workTime")


def explain_unreconciled_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why reported and measured hours of complete jobs disagree: repairable bookings, no work rows, or open ones."""
    t = Tables(spark, data_dir)
    jobs = _complete(t.jobs, F.col("workTime").isNotNull() & not_equal_null_safe("workTime", 0))
    booked = (
        t.time_segments.where(F.col("timeTypeID") == WORK_TYPE)
        .groupBy("jobID")
        .agg(F.bool_or(F.col("endTime").isNull()).alias("open"))
    )

    def agrees(minutes: str) -> Column:
        return F.abs(F.col("workTime") - F.col(minutes) / 60) < TOLERANCE_HOURS

    outcome = (
        F.when(agrees("total_time"), "agrees")
        .when(agrees("repaired_time"), "repaired")
        .when(F.col("open").isNull(), "no_work")
        .when(F.col("open"), "open")
        .otherwise("unexplained")
    )
    return (
        jobs.join(work_minutes(t.time_segments), "jobID", "left")
        .join(repaired_minutes(t.time_segments), "jobID", "left")
        .join(booked, "jobID", "left")
        .select("jobID", "job_type", "workTime", "total_time", "repaired_time", outcome.alias("outcome"))
    )


REPAIRED_CTES_SQL = """
repairable AS (
  SELECT jobID, epoch_us(startTime) AS s,
         epoch_us(startTime) + (epoch_us(endTime) - epoch_us(startTime)) % 86400000000 AS e
  FROM time_segments WHERE timeTypeID = 3 AND endTime > startTime
),
reached AS (
  SELECT *, max(e) OVER (PARTITION BY jobID ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM repairable
),
islands AS (
  SELECT *, sum(CASE WHEN before >= s THEN 0 ELSE 1 END) OVER (PARTITION BY jobID ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS island
  FROM reached
),
repaired AS (
  SELECT jobID, CAST(sum(length) // 60000000 AS BIGINT) AS repaired_time
  FROM (SELECT jobID, island, max(e) - min(s) AS length FROM islands GROUP BY ALL) GROUP BY jobID
)"""

EXPLAIN_UNRECONCILED_JOBS_SQL = (
    "WITH"
    + REPAIRED_CTES_SQL
    + """,
work AS (
  SELECT jobID, CAST(floor(sum(coalesce(epoch_us(endTime) - epoch_us(startTime), 0)) / 60000000.0) AS BIGINT) AS total_time
  FROM time_segments WHERE timeType = 'Work' GROUP BY jobID
)
SELECT j.jobID, equipmentName AS job_type, workTime, total_time, repaired_time,
       CASE WHEN abs(workTime - total_time / 60) < 0.25 THEN 'agrees'
            WHEN abs(workTime - repaired_time / 60) < 0.25 THEN 'repaired'
            WHEN j.jobID NOT IN (SELECT jobID FROM time_segments WHERE timeTypeID = 3) THEN 'no_work'
            WHEN j.jobID IN (SELECT jobID FROM time_segments WHERE timeTypeID = 3 AND endTime IS NULL) THEN 'open'
            ELSE 'unexplained' END AS outcome
FROM jobs j LEFT JOIN work USING (jobID) LEFT JOIN repaired USING (jobID)
WHERE status = 'complete' AND workTime <> 0 AND equipmentName IN ('Slickline', 'Production Water-Bbl')
"""
)


def recover_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of complete jobs that report none, taken from their work rows in quarter hours.

    A job with any open row has no trustworthy measure, so its hours stay null.
    """
    t = Tables(spark, data_dir)
    missing = F.col("workTime").isNull() | F.isnan("workTime") | (F.col("workTime") == 0)
    unfinished = t.time_segments.where("endTime is null").select("jobID", F.lit(True).alias("open")).distinct()
    quarters = F.greatest(F.round(F.col("measured_minutes") / 15), F.lit(1))
    return (
        _complete(t.jobs, missing)
        .join(repaired_minutes(t.time_segments).withColumnRenamed("repaired_time", "measured_minutes"), "jobID", "left")
        .join(unfinished, "jobID", "left")
        .select(
            "jobID",
            "job_type",
            "measured_minutes",
            F.when((F.col("measured_minutes") > 0) & F.col("open").isNull(), quarters / 4).alias("recovered_hours"),
        )
    )


RECOVER_MISSING_HOURS_SQL = (
    "WITH"
    + REPAIRED_CTES_SQL
    + """
SELECT j.jobID, equipmentName AS job_type, repaired_time AS measured_minutes,
       CASE WHEN repaired_time > 0 AND j.jobID NOT IN (SELECT jobID FROM time_segments WHERE endTime IS NULL)
            THEN greatest(0.25, round(repaired_time / 60.0 * 4) / 4) END AS recovered_hours
FROM jobs j LEFT JOIN repaired USING (jobID)
WHERE status = 'complete' AND (workTime IS NULL OR isnan(workTime) OR workTime = 0)
  AND equipmentName IN ('Slickline', 'Production Water-Bbl')
"""
)


def booked_spans(segments: DataFrame) -> DataFrame:
    """``workerID, jobID, start, end`` of the rows that end after they start and last at most a day."""
    rows = segments.where(duration_micros("startTime", "endTime").between(1, DAY_MICROS))
    return rows.select("workerID", "jobID", micros("startTime").alias("start"), micros("endTime").alias("end"))


def crew_double_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each crew member was booked at all, and to two or more jobs at once."""
    spans = booked_spans(Tables(spark, data_dir).time_segments)
    jobs = spans.groupBy("workerID").agg(F.count_distinct("jobID").alias("n_jobs"))
    times = covered_twice(by_day(spans), "workerID", "jobID")
    return jobs.join(times, "workerID").select(
        "workerID",
        "n_jobs",
        (F.col("covered") / MICROS_PER_MINUTE).alias("booked_minutes"),
        (F.col("twice") / MICROS_PER_MINUTE).alias("double_minutes"),
    )


BOOKED_CTE_SQL = """
booked AS (
  SELECT DISTINCT workerID, jobID, epoch_us(startTime) AS s, epoch_us(endTime) AS e
  FROM time_segments WHERE endTime > startTime AND epoch_us(endTime) - epoch_us(startTime) <= 86400000000
)"""

CREW_DOUBLE_BOOKING_SQL = (
    "WITH"
    + BOOKED_CTE_SQL
    + """,
bounds AS (SELECT workerID, s AS t FROM booked UNION SELECT workerID, e FROM booked),
slices AS (SELECT *, lead(t) OVER (PARTITION BY workerID ORDER BY t) AS u FROM bounds),
held AS (
  SELECT x.workerID, x.t, x.u, count(DISTINCT b.jobID) AS n
  FROM slices x JOIN booked b ON b.workerID = x.workerID AND b.s <= x.t AND b.e >= x.u GROUP BY ALL
)
SELECT workerID, (SELECT count(DISTINCT jobID) FROM booked b WHERE b.workerID = held.workerID) AS n_jobs,
       sum(u - t) / 60000000 AS booked_minutes, coalesce(sum(u - t) FILTER (WHERE n > 1), 0) / 60000000 AS double_minutes
FROM held GROUP BY workerID
"""
)


def crew_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crew member's bookings cut into shifts, with the rest before each.

    Bookings are first joined to stretches within a day, at most a few for each
    person, and only these are put in order over the whole time.
    """
    parts = by_day(booked_spans(Tables(spark, data_dir).time_segments))
    in_day = Window.partitionBy("workerID", "day").orderBy("start", "end")
    so_far = F.max("end").over(in_day.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("so_far", so_far).withColumns({
        "stretch": F.sum((F.col("start") - F.col("so_far") >= REST_MICROS).cast("int")).over(in_day),
        "new": F.greatest(F.col("end") - F.greatest("start", "so_far"), F.lit(0)),
    })
    parts = parts.withColumn("stretch", F.coalesce("stretch", F.lit(0)))
    stretches = parts.groupBy("workerID", "day", "stretch").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("new").alias("covered")
    )
    by_time = Window.partitionBy("workerID").orderBy("start")
    pause = F.col("start") - F.lag("end").over(by_time)
    stretches = stretches.withColumn("pause", pause).withColumn(
        "shift", F.coalesce(F.sum((F.col("pause") >= REST_MICROS).cast("int")).over(by_time), F.lit(0))
    )
    jobs = (
        parts.select("workerID", "day", "stretch", "jobID")
        .distinct()
        .join(stretches.select("workerID", "day", "stretch", "shift"), ["workerID", "day", "stretch"])
        .groupBy("workerID", "shift")
        .agg(F.count_distinct("jobID").alias("n_jobs"))
    )
    shifts = stretches.groupBy("workerID", "shift").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("covered").alias("covered"),
        F.min_by("pause", "start").alias("rest"),
    )
    return shifts.join(jobs, ["workerID", "shift"]).select(
        "workerID",
        timestamp("start").alias("shift_start"),
        timestamp("end").alias("shift_end"),
        "n_jobs",
        (F.col("covered") / MICROS_PER_MINUTE).alias("booked_minutes"),
        (F.col("rest") / (60 * MICROS_PER_MINUTE)).alias("rest_hours"),
    )


CREW_SHIFTS_SQL = (
    "WITH"
    + BOOKED_CTE_SQL
    + """,
reached AS (
  SELECT *, max(e) OVER (PARTITION BY workerID ORDER BY s, e, jobID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM booked
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR s - before >= 28800000000)
            OVER (PARTITION BY workerID ORDER BY s, e, jobID ROWS UNBOUNDED PRECEDING) AS shift
  FROM reached
),
shifts AS (
  SELECT workerID, shift, min(s) AS s, max(e) AS e, count(DISTINCT jobID) AS n_jobs,
         sum(greatest(e - greatest(s, coalesce(before, s)), 0)) AS covered
  FROM numbered GROUP BY ALL
)
SELECT workerID, make_timestamp(s) AS shift_start, make_timestamp(e) AS shift_end, n_jobs, covered / 60000000 AS booked_minutes,
       (s - lag(e) OVER (PARTITION BY workerID ORDER BY s)) / 3600000000 AS rest_hours
FROM shifts
"""
)


def site_positions(jobs: DataFrame, segments: DataFrame) -> DataFrame:
    """``wellSite, site_latitude, site_longitude``: the medians over all located bookings at a site."""
    located = segments.where(_is_located()).join(jobs.where("wellSite is not null").select("jobID", "wellSite"), "jobID")
    latitude = exact_medians(located, "wellSite", "latitude").withColumnRenamed("median", "site_latitude")
    return latitude.join(exact_medians(located, "wellSite", "longitude").withColumnRenamed("median", "site_longitude"), "wellSite")


def _is_located() -> Column:
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("latitude", "longitude")]
    return F.coalesce(known[0] & known[1] & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)), F.lit(False))


def geofence_work_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes of work booked within 500 m of a job's well site, farther away, and without a position.

    Also writes the table of site positions, which the result reads.
    """
    t = Tables(spark, data_dir)
    columns = t.time_segments.columns
    segments = t.time_segments.distinct().join(t.jobs.select("jobID"), "jobID", "left_semi").select(*columns)
    sites = write_and_reload(site_positions(t.jobs, segments), table_path(spark, "sites", "positions"))
    south, north = F.radians("latitude"), F.radians("site_latitude")
    chord = F.pow(F.sin((north - south) / 2), 2) + F.cos(south) * F.cos(north) * F.pow(
        F.sin(F.radians(F.col("site_longitude") - F.col("longitude")) / 2), 2
    )
    near = 2 * EARTH_METRES * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))) <= GEOFENCE_METRES
    place = F.when(_is_located() & F.col("site_latitude").isNotNull(), F.when(near, "inside").otherwise("outside"))
    minutes = duration_micros("startTime", "endTime") / MICROS_PER_MINUTE
    return (
        work_rows(segments)
        .where("endTime > startTime")
        .join(t.jobs.select("jobID", "wellSite"), "jobID")
        .join(sites, "wellSite", "left")
        .withColumn("place", F.coalesce(place, F.lit("unlocated")))
        .groupBy("jobID")
        .agg(
            *(
                F.sum(F.when(F.col("place") == p, minutes).otherwise(0.0)).alias(f"{p}_minutes")
                for p in ("inside", "outside", "unlocated")
            )
        )
    )


GEOFENCE_WORK_MINUTES_SQL = """
WITH s AS (SELECT DISTINCT t.*, j.wellSite FROM time_segments t JOIN jobs j USING (jobID)),
located AS (
  SELECT *, coalesce(NOT isnan(latitude) AND NOT isnan(longitude) AND NOT (latitude = 0 AND longitude = 0), false) AS known FROM s
),
sites AS (
  SELECT wellSite, median(latitude) AS y, median(longitude) AS x FROM located WHERE known AND wellSite IS NOT NULL GROUP BY 1
),
placed AS (
  SELECT jobID, (epoch_us(endTime) - epoch_us(startTime)) / 60000000 AS m,
         CASE WHEN NOT known OR y IS NULL THEN 'unlocated'
              WHEN 2 * 6371000 * asin(sqrt(pow(sin(radians(y - latitude) / 2), 2) +
                   cos(radians(y)) * cos(radians(latitude)) * pow(sin(radians(x - longitude) / 2), 2))) <= 500 THEN 'inside'
              ELSE 'outside' END AS place
  FROM located LEFT JOIN sites USING (wellSite) WHERE timeType = 'Work' AND endTime > startTime
)
SELECT jobID, coalesce(sum(m) FILTER (WHERE place = 'inside'), 0) AS inside_minutes,
       coalesce(sum(m) FILTER (WHERE place = 'outside'), 0) AS outside_minutes,
       coalesce(sum(m) FILTER (WHERE place = 'unlocated'), 0) AS unlocated_minutes
FROM placed GROUP BY jobID
"""
