"""Structured Streaming jobs over time segments and job revisions.

Each job reads its table as a stream of files, keeps its running state in
Spark's state store (under the checkpoint folder), and upserts the keys a
micro-batch changed into a per-key table with ``foreachBatch``. The stateful
operators emit full values for the changed keys (update mode), never deltas,
so replaying a micro-batch after a failure rewrites the same rows: the
upsert is idempotent and a restart neither loses nor double-counts a row.

* ``work_minutes`` - distinct Work segments per job. Re-sent rows are
  dropped by a streaming de-duplication over all columns, whose state is
  spread by the hash of the whole row (not by job), so the standing yard job
  is no hot key. No watermark evicts that state: a row re-sent weeks later
  must still count once, and no late row may be dropped.
* ``job_revisions`` - the newest revision per job (``max_by`` in a streaming
  aggregate), applied to the jobs table after every batch; revisions of
  unknown jobs go to a quarantine folder through the exactly-once file sink.
* ``overrun_alerts`` - per-job Work minutes against the expected duration
  of the job's equipment; an alert is emitted again only when a job's level
  rises.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.columns import duration_micros, floor_minutes
from fieldwork.operators.durations import WORK
from fieldwork.operators.revisions import REVISED_FIELDS, apply_revisions
from fieldwork.session import checkpoint_dir, stream_state_path, table_path, table_root
from fieldwork.sources.tables import (
    JOB_REVISIONS_SCHEMA,
    TIME_SEGMENTS_SCHEMA,
    Tables,
    latest_version,
    read_table,
    write_table,
)

YELLOW_FACTOR = 1.0
RED_FACTOR = 1.5


def table_stream(spark: SparkSession, data_dir: str, name: str, schema, max_files_per_trigger: int | None = None):
    """Stream the files of table ``name`` in ``data_dir`` (a ``<name>.parquet``
    file or folder of files); new files are picked up as they arrive."""
    reader = spark.readStream.schema(schema).option("basePath", data_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob keeps a single-file table streamable: the source lists files.
    return reader.parquet(posixpath.join(data_dir, f"{name}.parque[t]"))


def _run_key(spark: SparkSession, data_dir: str) -> str:
    return hashlib.sha1(f"{data_dir}|{table_root(spark)}".encode()).hexdigest()[:16]


def upsert_by_key(updates: DataFrame, location: str, key: str) -> DataFrame:
    """Replace the rows of ``key`` present in ``updates`` in the table at
    ``location`` (insert new keys) and write the result as a new version."""
    spark = updates.sparkSession
    if latest_version(spark, location) is None:
        merged = updates
    else:
        current = read_table(spark, location)
        merged = current.join(updates.select(key), key, "left_anti").unionByName(updates)
    write_table(merged, location)
    return read_table(spark, location)


def _run(query_builder, trigger_once: bool = True):
    writer = query_builder
    query = (writer.trigger(availableNow=True) if trigger_once else writer).start()
    if trigger_once:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------------------
# Per-job Work minutes


def work_minutes_updates(segments: DataFrame) -> DataFrame:
    """Streaming per-job sums over distinct Work segments (update mode)."""
    work = segments.where(F.col("timeType") == F.lit(WORK)).dropDuplicates()
    return work.groupBy("jobID").agg(
        F.sum(F.coalesce(duration_micros("startTime", "endTime"), F.lit(0))).alias("work_micros"),
        F.count(F.lit(1)).alias("work_segments"),
    )


def _minutes_table(df: DataFrame) -> DataFrame:
    return df.select("jobID", floor_minutes("work_micros").alias("total_time"), "work_segments")


def start_work_minutes(
    spark: SparkSession,
    data_dir: str,
    output: str,
    state: str,
    max_files_per_trigger: int | None = None,
    on_batch=None,
    trigger_once: bool = True,
):
    """Run the per-job Work minutes stream into the table at ``output``."""
    source = table_stream(spark, data_dir, "time_segments", TIME_SEGMENTS_SCHEMA, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        current = upsert_by_key(batch, output, "jobID")
        if on_batch is not None:
            on_batch(batch, current, batch_id)

    writer = (
        work_minutes_updates(source)
        .writeStream.outputMode("update")
        .option("checkpointLocation", state)
        .foreachBatch(each_batch)
    )
    return _run(writer, trigger_once)


def stream_work_minutes(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-job Work minutes kept current from the segment stream."""
    key = _run_key(spark, data_dir)
    output = table_path(spark, "streams", "work_minutes", key)
    start_work_minutes(spark, data_dir, output, stream_state_path(spark, "work_minutes", key), max_files_per_trigger)
    return _minutes_table(read_table(spark, output))


# ---------------------------------------------------------------------------
# Job revisions


def revision_winner_updates(revisions: DataFrame) -> DataFrame:
    """Streaming newest revision per job (update mode)."""
    payload = F.struct("revisionNo", "extractedAt", *REVISED_FIELDS, "isDeleted")
    return revisions.groupBy("jobID").agg(F.max_by(payload, F.col("revisionNo")).alias("w")).select("jobID", "w.*")


def stream_job_revisions(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The merged jobs table kept current from the revision stream."""
    key = _run_key(spark, data_dir)
    jobs = Tables(spark, data_dir).jobs
    winners_at = table_path(spark, "streams", "revision_winners", key)
    merged_at = table_path(spark, "streams", "jobs_merged", key)
    orphans_at = table_path(spark, "streams", "orphan_revisions", key)
    source = table_stream(spark, data_dir, "job_revisions", JOB_REVISIONS_SCHEMA, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        winners = upsert_by_key(batch, winners_at, "jobID")
        as_revisions = winners.select("jobID", "revisionNo", "extractedAt", *REVISED_FIELDS, "isDeleted")
        write_table(apply_revisions(jobs, as_revisions), merged_at)

    _run(
        revision_winner_updates(source)
        .writeStream.outputMode("update")
        .option("checkpointLocation", stream_state_path(spark, "revisions", key))
        .foreachBatch(each_batch)
    )
    orphan_source = table_stream(spark, data_dir, "job_revisions", JOB_REVISIONS_SCHEMA, max_files_per_trigger)
    _run(
        orphan_source.join(jobs.select("jobID"), "jobID", "left_anti")
        .writeStream.format("parquet")
        .option("path", orphans_at)
        .option("checkpointLocation", stream_state_path(spark, "orphan_revisions", key))
    )
    if latest_version(spark, merged_at) is None:
        # No revision has arrived yet: the merged table is the jobs table.
        empty = spark.createDataFrame([], JOB_REVISIONS_SCHEMA)
        write_table(apply_revisions(jobs, empty), merged_at)
    return read_table(spark, merged_at)


# ---------------------------------------------------------------------------
# Overrun alerts


def expected_minutes(jobs: DataFrame, segments: DataFrame) -> DataFrame:
    """Expected minutes per job type and equipment: 60 times the trimmed mean
    of reported hours in the prepared tables."""
    from fieldwork.plans.prepare import prepare_job_types

    prepared = prepare_job_types(jobs, segments)
    return prepared.groupBy("equipmentName", "businessEquipmentID").agg(
        (F.max("workTime_mean") * 60.0).alias("predicted_minutes")
    )


def alert_levels(minutes: DataFrame, watched: DataFrame) -> DataFrame:
    """Jobs whose Work minutes pass their expected minutes, with the level."""
    rows = watched.join(minutes, "jobID", "inner")
    level = F.when(F.col("work_minutes") > F.col("predicted_minutes") * RED_FACTOR, F.lit("red")).when(
        F.col("work_minutes") > F.col("predicted_minutes") * YELLOW_FACTOR, F.lit("yellow")
    )
    return rows.withColumn("level", level).where(F.col("level").isNotNull()).select(
        "jobID", "status", "businessEquipmentID", "predicted_minutes", "work_minutes", "level"
    )


def watched_jobs(jobs: DataFrame, segments: DataFrame) -> DataFrame:
    """Water and slickline jobs, any status, whose equipment has an expected duration."""
    from fieldwork.plans.prepare import MODELLED_JOB_TYPES

    expected = expected_minutes(jobs, segments)
    return (
        jobs.where(F.col("equipmentName").isin(list(MODELLED_JOB_TYPES)))
        .select("jobID", "status", "equipmentName", "businessEquipmentID")
        .join(F.broadcast(expected), ["equipmentName", "businessEquipmentID"], "inner")
        .drop("equipmentName")
    )


def _rank(level_col: str) -> F.Column:
    return F.when(F.col(level_col) == "red", F.lit(2)).when(F.col(level_col) == "yellow", F.lit(1)).otherwise(F.lit(0))


def overrun_alerts(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Jobs whose booked Work time passes their expected duration, from the
    segment stream; each batch emits a job only when its level rises."""
    key = _run_key(spark, data_dir)
    t = Tables(spark, data_dir)
    checkpoint_dir(spark)
    # The watched jobs are read by every micro-batch: materialise them once.
    watched = watched_jobs(t.jobs, t.time_segments).checkpoint(eager=True)
    minutes_at = table_path(spark, "streams", "alert_minutes", key)
    state_at = table_path(spark, "streams", "alert_state", key)
    log_at = table_path(spark, "streams", "alert_log", key)

    def on_batch(batch: DataFrame, current: DataFrame, batch_id: int) -> None:
        updated = _minutes_table(batch).select("jobID", F.col("total_time").alias("work_minutes"))
        levels = alert_levels(updated, watched)
        if latest_version(spark, state_at) is None:
            rising = levels
        else:
            last = read_table(spark, state_at).select("jobID", F.col("level").alias("__last"))
            rising = levels.join(last, "jobID", "left").where(_rank("level") > _rank("__last")).drop("__last")
        rising = rising.withColumn("batch_id", F.lit(batch_id)).checkpoint(eager=True)
        if not rising.isEmpty():
            write_table(rising, posixpath.join(log_at, f"batch={batch_id}"))
            upsert_by_key(rising.drop("batch_id"), state_at, "jobID")

    start_work_minutes(
        spark, data_dir, minutes_at, stream_state_path(spark, "alert_minutes", key), max_files_per_trigger, on_batch
    )
    if latest_version(spark, minutes_at) is None:
        return spark.createDataFrame(
            [], "jobID bigint, status string, businessEquipmentID int, predicted_minutes double, work_minutes bigint, level string"
        )
    final = _minutes_table(read_table(spark, minutes_at)).select("jobID", F.col("total_time").alias("work_minutes"))
    return alert_levels(final, watched)


# ---------------------------------------------------------------------------
# The same results stated as SQL over the whole tables.

STREAM_WORK_MINUTES_SQL = """
WITH d AS (SELECT DISTINCT * FROM time_segments WHERE timeType = 'Work')
SELECT jobID,
       CAST(floor(sum(coalesce(epoch_us(endTime) - epoch_us(startTime), 0)) / 60000000.0) AS BIGINT) AS total_time,
       count(*) AS work_segments
FROM d GROUP BY jobID
"""


def _overrun_alerts_sql() -> str:
    from fieldwork.plans.reports import PREPARED_CTES_SQL

    return (
        PREPARED_CTES_SQL
        + """,
expected AS (
  SELECT equipmentName, businessEquipmentID, max(workTime_mean) * 60.0 AS predicted_minutes
  FROM prepared GROUP BY 1, 2
),
d AS (SELECT DISTINCT * FROM time_segments WHERE timeType = 'Work'),
minutes AS (
  SELECT jobID,
         CAST(floor(sum(coalesce(epoch_us(endTime) - epoch_us(startTime), 0)) / 60000000.0) AS BIGINT) AS work_minutes
  FROM d GROUP BY jobID
),
levels AS (
  SELECT j.jobID, j.status, j.businessEquipmentID, e.predicted_minutes, m.work_minutes,
         CASE WHEN m.work_minutes > e.predicted_minutes * 1.5 THEN 'red'
              WHEN m.work_minutes > e.predicted_minutes THEN 'yellow' END AS level
  FROM jobs j
  JOIN expected e ON j.equipmentName = e.equipmentName AND j.businessEquipmentID = e.businessEquipmentID
  JOIN minutes m ON j.jobID = m.jobID
)
SELECT * FROM levels WHERE level IS NOT NULL
"""
    )


OVERRUN_ALERTS_SQL = _overrun_alerts_sql()
