"""Streaming jobs: several batches, a restart with new files, SQL results."""

from __future__ import annotations

import os
import tempfile

import duckdb
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import compare_with_sql, data_dir
from fieldwork.plans.merging import UPSERT_JOB_REVISIONS_SQL
from fieldwork.sources.tables import load_table
from fieldwork.streaming import jobs as S


def _split_table(spark, name, order_col, target, parts, keep=None):
    """Write ``name`` of the odd tables as ``parts`` files in arrival order."""
    df = load_table(spark, data_dir("odd"), name)
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col)))
    chosen = range(1, parts + 1) if keep is None else keep
    for p in chosen:
        ranked.where(F.col("__part") == p).drop("__part").coalesce(1).write.mode("append").parquet(
            os.path.join(target, f"{name}.parquet")
        )


def _duck(folder):
    con = duckdb.connect()
    for t in ["jobs", "time_segments", "job_revisions", "equipment_types"]:
        path = os.path.join(folder, f"{t}.parquet")
        if not os.path.exists(path):
            continue
        src = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{src}')")
    return con


def _folder(spark):
    folder = tempfile.mkdtemp(prefix="fieldwork-stream-")
    for t in ["jobs", "equipment_types"]:
        load_table(spark, data_dir("odd"), t).write.parquet(os.path.join(folder, f"{t}.parquet"))
    return folder


def test_work_minutes_stream_survives_restart(spark):
    folder = _folder(spark)
    _split_table(spark, "time_segments", "recordedAt", folder, 4, keep=[1, 2])
    first = S.stream_work_minutes(spark, folder, max_files_per_trigger=1)
    assert first.count() > 0
    _split_table(spark, "time_segments", "recordedAt", folder, 4, keep=[3, 4])
    # Re-send a slice of rows that were already counted.
    load_table(spark, data_dir("odd"), "time_segments").limit(500).write.mode("append").parquet(
        os.path.join(folder, "time_segments.parquet")
    )
    final = S.stream_work_minutes(spark, folder, max_files_per_trigger=1)
    compare_with_sql(final, _duck(folder), S.STREAM_WORK_MINUTES_SQL)


def test_revision_stream_equals_batch_merge(spark):
    folder = _folder(spark)
    _split_table(spark, "job_revisions", "extractedAt", folder, 3, keep=[1])
    S.stream_job_revisions(spark, folder, max_files_per_trigger=1)
    _split_table(spark, "job_revisions", "extractedAt", folder, 3, keep=[2, 3])
    final = S.stream_job_revisions(spark, folder, max_files_per_trigger=1)
    compare_with_sql(final, _duck(folder), UPSERT_JOB_REVISIONS_SQL)


def test_overrun_alerts_match_sql(spark):
    folder = _folder(spark)
    _split_table(spark, "time_segments", "recordedAt", folder, 3)
    final = S.overrun_alerts(spark, folder, max_files_per_trigger=1)
    compare_with_sql(final, _duck(folder), S.OVERRUN_ALERTS_SQL)
