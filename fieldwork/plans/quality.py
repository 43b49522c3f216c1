"""Validation jobs: tag rows with their first data problem and quarantine them.

``validate_jobs`` writes flagged jobs with their issue to a quarantine table.
``validate_time_segments`` collapses repeated segment rows, writes the clean
distinct rows to a segments table and the flagged ones to quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators.validation import job_issues, segment_issues
from fieldwork.session import table_path
from fieldwork.sources.tables import Tables, read_table, write_table


def validate_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job with its first data problem (null when clean)."""
    t = Tables(spark, data_dir)
    tagged = job_issues(t.jobs, t.equipment_types)
    location = table_path(spark, "quality", "tagged_jobs")
    write_table(tagged, location)
    tagged = read_table(spark, location)
    write_table(tagged.where(F.col("issue").isNotNull()), table_path(spark, "quarantine", "jobs"))
    return tagged


VALIDATE_JOBS_SQL = """
SELECT j.jobID,
  CASE
    WHEN j.status IS NULL THEN 'status_null'
    WHEN lower(trim(j.status)) IN ('complete', 'open', 'in progress', 'cancelled', 'scheduled')
         AND j.status <> lower(trim(j.status)) THEN 'status_variant'
    WHEN j.status NOT IN ('complete', 'open', 'in progress', 'cancelled', 'scheduled') THEN 'unknown_status'
    WHEN j.businessEquipmentID IS NULL OR e.businessEquipmentID IS NULL THEN 'unknown_equipment'
    WHEN e.equipmentName IS DISTINCT FROM j.equipmentName THEN 'equipment_mismatch'
    WHEN j.workTime < 0 THEN 'negative_worktime'
    WHEN j.status = 'complete' AND (j.workTime IS NULL OR j.workTime = 0) THEN 'zero_worktime'
    WHEN j.businessRegionID IS NULL THEN 'null_region'
  END AS issue
FROM jobs j LEFT JOIN equipment_types e ON j.businessEquipmentID = e.businessEquipmentID
"""


def validate_time_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct segment rows with their number of copies and first issue."""
    t = Tables(spark, data_dir)
    tagged = segment_issues(t.time_segments, t.jobs)
    location = table_path(spark, "quality", "tagged_segments")
    write_table(tagged, location)
    tagged = read_table(spark, location)
    write_table(tagged.where(F.col("issue").isNull()).drop("issue"), table_path(spark, "segments", "clean"))
    write_table(tagged.where(F.col("issue").isNotNull()), table_path(spark, "quarantine", "segments"))
    return tagged


VALIDATE_TIME_SEGMENTS_SQL = """
WITH d AS (
  SELECT jobID, timeTypeID, timeType, startTime, endTime, latitude, longitude, workerID, recordedAt,
         count(*) AS copies
  FROM time_segments GROUP BY ALL
)
SELECT d.*,
  CASE
    WHEN d.jobID NOT IN (SELECT jobID FROM jobs) THEN 'unknown_job'
    WHEN d.endTime IS NULL THEN 'open'
    WHEN d.endTime < d.startTime THEN 'negative'
    WHEN epoch_us(d.endTime) - epoch_us(d.startTime) > 86400000000 THEN 'too_long'
    WHEN d.timeType IS NULL OR d.timeType NOT IN ('En Route', 'Waiting', 'Work', 'Haul') THEN 'bad_type'
    WHEN d.timeType IS DISTINCT FROM (CASE d.timeTypeID WHEN 1 THEN 'En Route' WHEN 2 THEN 'Waiting'
                                       WHEN 3 THEN 'Work' WHEN 4 THEN 'Haul' END) THEN 'type_mismatch'
  END AS issue
FROM d
"""
