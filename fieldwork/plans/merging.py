"""Jobs that merge later extracts into the jobs table and keep its history.

``upsert_job_revisions`` writes the merged jobs table (a new version of it)
and sets revisions of unknown jobs aside in a quarantine table. Rerunning it
over the same inputs writes the same table: the newest revision of a job is
chosen by ``revisionNo`` alone, whatever the order the rows arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwork.operators.revisions import apply_revisions, orphan_revisions, status_history
from fieldwork.plans.prepare import MODELLED_JOB_TYPES, prepare_job_types, top_regions
from fieldwork.session import table_path
from fieldwork.sources.tables import JOBS_SCHEMA, Tables, write_and_reload, write_table

MERGED_JOBS = ("jobs", "merged")
ORPHAN_REVISIONS = ("quarantine", "orphan_revisions")


def merge_revisions(jobs: DataFrame, revisions: DataFrame) -> DataFrame:
    """The merged jobs table (jobs columns plus ``last_revision`` and
    ``last_extracted_at``)."""
    return apply_revisions(jobs, revisions)


def upsert_job_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge job revisions into jobs: newest revision wins, deletions remove
    jobs, revisions of unknown jobs are quarantined. Writes the merged table."""
    t = Tables(spark, data_dir)
    jobs, revisions = t.jobs, t.job_revisions
    write_table(orphan_revisions(jobs, revisions), table_path(spark, *ORPHAN_REVISIONS))
    return write_and_reload(merge_revisions(jobs, revisions), table_path(spark, *MERGED_JOBS))


UPSERT_JOB_REVISIONS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY jobID ORDER BY revisionNo DESC) AS rn FROM job_revisions
),
w AS (SELECT * FROM ranked WHERE rn = 1)
SELECT j.jobID, j.jobNo,
       CASE WHEN w.jobID IS NULL THEN j.status ELSE w.status END AS status,
       j.equipmentName, j.businessEquipmentID,
       CASE WHEN w.jobID IS NULL THEN j.workTime ELSE w.workTime END AS workTime,
       CASE WHEN w.jobID IS NULL THEN j.amount ELSE w.amount END AS amount,
       CASE WHEN w.jobID IS NULL THEN j.volume ELSE w.volume END AS volume,
       j.quantity, j.businessRegionID, j.wellSite, j.createdDate, j.companyID, j.workerID, j.notes,
       w.revisionNo AS last_revision, w.extractedAt AS last_extracted_at
FROM jobs j LEFT JOIN w ON j.jobID = w.jobID
WHERE w.isDeleted IS NOT TRUE
"""


def job_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each job's status and hours with its valid span.
    Writes the history table."""
    t = Tables(spark, data_dir)
    history = status_history(t.jobs, t.job_revisions)
    return write_and_reload(history, table_path(spark, "jobs", "status_history"))


JOB_STATUS_HISTORY_SQL = """
WITH versions AS (
  SELECT jobID, 0 AS version, status, workTime, volume, amount, false AS is_deleted, createdDate AS valid_from
  FROM jobs
  UNION ALL
  SELECT DISTINCT r.jobID, r.revisionNo, r.status, r.workTime, r.volume, r.amount, r.isDeleted, r.extractedAt
  FROM job_revisions r WHERE r.jobID IN (SELECT jobID FROM jobs)
)
SELECT jobID, CAST(version AS INTEGER) AS version, status, workTime, volume, amount, is_deleted, valid_from,
       lead(valid_from) OVER (PARTITION BY jobID ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY jobID ORDER BY version) IS NULL AS is_current
FROM versions
"""


def prepare_merged(jobs: DataFrame, revisions: DataFrame, segments: DataFrame) -> DataFrame:
    """Prepared slickline and water rows computed on the merged jobs table,
    with the region vocabulary counted on the merged table too."""
    merged = merge_revisions(jobs, revisions).select(*JOBS_SCHEMA.fieldNames())
    return prepare_job_types(merged, segments, MODELLED_JOB_TYPES, top_regions(merged))


def prepare_from_merged_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the prepared slickline and water tables after merging the
    latest revisions; writes the refreshed prepared table."""
    t = Tables(spark, data_dir)
    prepared = prepare_merged(t.jobs, t.job_revisions, t.time_segments)
    return write_and_reload(prepared, table_path(spark, "prepared", "merged"))


def _prepare_from_merged_sql() -> str:
    from fieldwork.plans.reports import PREPARED_COLUMN_LIST, PREPARED_CTES_SQL

    merged = UPSERT_JOB_REVISIONS_SQL.strip()
    return (
        f"WITH jobs AS (\n{merged}\n),"
        + PREPARED_CTES_SQL[len("WITH"):]
        + f"\nSELECT {PREPARED_COLUMN_LIST} FROM prepared"
    )


PREPARE_FROM_MERGED_JOBS_SQL = _prepare_from_merged_sql()
