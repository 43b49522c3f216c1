"""Revision merging, status history and validation against SQL and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, compare_with_sql, data_dir, duck_for
from fieldwork.operators.revisions import apply_revisions, latest_revisions, merge_latest
from fieldwork.plans import merging as M
from fieldwork.plans import prepare as P
from fieldwork.plans import quality as Q
from fieldwork.session import table_path
from fieldwork.sources.tables import Tables, read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merging_and_validation_match_sql(spark, folder):
    con = duck_for(data_dir(folder))
    d = data_dir(folder)
    compare_with_sql(M.upsert_job_revisions(spark, d), con, M.UPSERT_JOB_REVISIONS_SQL)
    compare_with_sql(M.job_status_history(spark, d), con, M.JOB_STATUS_HISTORY_SQL)
    compare_with_sql(M.prepare_from_merged_jobs(spark, d), con, M.PREPARE_FROM_MERGED_JOBS_SQL)
    compare_with_sql(Q.validate_jobs(spark, d), con, Q.VALIDATE_JOBS_SQL)
    compare_with_sql(Q.validate_time_segments(spark, d), con, Q.VALIDATE_TIME_SEGMENTS_SQL)


def test_upsert_is_idempotent_and_order_free(spark):
    t = Tables(spark, data_dir("odd"))
    jobs, revs = t.jobs, t.job_revisions
    once = apply_revisions(jobs, revs)
    twice = apply_revisions(jobs, revs.unionByName(revs))
    cols = once.columns
    assert_same_rows([tuple(r) for r in once.collect()], [tuple(r) for r in twice.select(*cols).collect()])


@pytest.mark.parametrize("first", [0, 1])
def test_batches_in_any_order_give_the_one_pass_table(spark, first):
    t = Tables(spark, data_dir("odd"))
    once = apply_revisions(t.jobs, t.job_revisions)
    early = t.job_revisions.where(F.col("revisionNo") % 2 == first)
    late = t.job_revisions.where(F.col("revisionNo") % 2 != first)
    latest = merge_latest(merge_latest(latest_revisions(early), late), early)
    staged = apply_revisions(t.jobs, latest)
    assert_same_rows([tuple(r) for r in once.collect()], [tuple(r) for r in staged.collect()])


def test_late_lower_revision_does_not_revive_a_deleted_job(spark):
    schema = "jobID long, revisionNo int, extractedAt timestamp, status int, workTime double, amount double, volume double, isDeleted boolean"
    deleted = spark.createDataFrame([(1, 2, None, 3, 1.0, None, None, True)], schema)
    late = spark.createDataFrame([(1, 1, None, 4, 2.0, None, None, False)], schema)
    latest = merge_latest(latest_revisions(deleted), late).collect()
    assert [(r.jobID, r.revisionNo, r.isDeleted) for r in latest] == [(1, 2, True)]


def test_merged_without_revisions_equals_prepared(spark):
    t = Tables(spark, data_dir("sf0.01"))
    empty = t.job_revisions.limit(0)
    merged = M.prepare_merged(t.jobs, empty, t.time_segments)
    direct = P.prepare_job_types(t.jobs, t.time_segments)
    cols = direct.columns
    assert_same_rows([tuple(r) for r in merged.select(*cols).collect()], [tuple(r) for r in direct.collect()])


def test_segment_copies_sum_to_rows_and_quarantine_written(spark):
    d = data_dir("odd")
    tagged = Q.validate_time_segments(spark, d)
    total = tagged.agg(F.sum("copies")).collect()[0][0]
    assert total == Tables(spark, d).time_segments.count()
    clean = read_table(spark, table_path(spark, "segments", "clean"))
    flagged = read_table(spark, table_path(spark, "quarantine", "segments"))
    assert clean.count() + flagged.count() == tagged.count()
    orphans = read_table(spark, table_path(spark, *M.ORPHAN_REVISIONS))
    assert orphans.join(Tables(spark, d).jobs, "jobID", "left_semi").count() == 0
