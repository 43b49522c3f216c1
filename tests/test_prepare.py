"""Prepared tables against SQL, plus the edge cases of the cleaning steps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, compare_with_sql, data_dir, duck_for
from fieldwork.functions.columns import site_area, site_block
from fieldwork.operators.cleaning import filter_nonzero, removed_by_trim, trim_and_restat, trim_outliers
from fieldwork.operators.durations import work_minutes
from fieldwork.plans import prepare as P
from fieldwork.plans import reports as R
from fieldwork.sources.tables import read_table
from fieldwork.session import table_path


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_prepared_tables_match_sql(spark, folder):
    con = duck_for(data_dir(folder))
    slick = P.prepare_slickline_jobs(spark, data_dir(folder))
    compare_with_sql(slick, con, R.PREPARE_SLICKLINE_SQL, rel_tol=1e-9)
    water = P.prepare_water_jobs(spark, data_dir(folder))
    compare_with_sql(water, con, R.PREPARE_WATER_SQL, rel_tol=1e-9)
    assert slick.columns == P.PREPARED_COLUMNS
    # The region vocabulary is stored beside the prepared table.
    vocab = read_table(spark, table_path(spark, "prepared", "slickline_regions"))
    assert vocab.count() <= 5


def test_site_split_edge_cases(spark):
    rows = [("NBU 921-20D",), ("Ute Tribal 3-5-A",), ("NBU 921",), ("Yard",), (None,), ("A  1-2",)]
    df = spark.createDataFrame(rows, "w string")
    got = [(r[0], r[1]) for r in df.select(site_area("w"), site_block("w")).collect()]
    assert got == [("NBU", "921"), ("Ute", "Tribal 3"), ("NBU", "921"), ("Yard", None), (None, None), ("A", " 1")]


def test_nonzero_keeps_null_and_negative(spark):
    df = spark.createDataFrame([(0.0,), (None,), (-1.0,), (1.5,)], "workTime double")
    kept = sorted((r[0] is None, r[0] or 0) for r in filter_nonzero(df, "workTime").collect())
    assert kept == [(False, -1.0), (False, 1.5), (True, 0)]


def test_trim_edge_cases(spark):
    ten_and_outlier = [(1, 1.0)] * 10 + [(1, 100.0)]
    nine_and_outlier = [(2, 1.0)] * 9 + [(2, 100.0)]
    single = [(3, 5.0)]
    null_key = [(None, 1.0), (None, 1.0)]
    null_value = [(4, None), (4, 2.0), (4, 2.0)]
    constant = [(5, 7.0), (5, 7.0)]
    df = spark.createDataFrame(
        ten_and_outlier + nine_and_outlier + single + null_key + null_value + constant, "k int, v double"
    )
    kept = trim_and_restat(df, ["k"], "v")
    by_group = {r["k"]: r for r in kept.groupBy("k").agg(F.count("*").alias("n"), F.max("v_mean").alias("m"), F.max("v_std").alias("s")).collect()}
    assert by_group[1]["n"] == 10 and by_group[1]["m"] == 1.0 and by_group[1]["s"] == 0.0
    assert by_group[2]["n"] == 10
    assert 3 not in by_group and None not in by_group
    assert by_group[4]["n"] == 2
    assert by_group[5]["n"] == 2
    assert trim_outliers(df, ["k"], "v").count() == 24

    removed = removed_by_trim(df.withColumn("id", F.monotonically_increasing_id()), ["k"], "v", "id")
    reasons = sorted((r["k"] if r["k"] is not None else -1, r["reason"]) for r in removed.collect())
    assert reasons == [(-1, "null_group"), (-1, "null_group"), (1, "outside"), (3, "single_row"), (4, "null_value")]


def test_work_minutes_edge_cases(spark):
    # Made-up segments: 20m40s + 10m30s, 25 hours, -10m30s, a lone open row.
    rows = [
        (1, "Work", "2026-01-01 08:00:00", "2026-01-01 08:20:40"),
        (1, "Work", "2026-01-01 09:00:00", "2026-01-01 09:10:30"),
        (2, "Work", "2026-01-01 00:00:00", "2026-01-02 01:00:00"),
        (3, "Work", "2026-01-01 10:10:30", "2026-01-01 10:00:00"),
        (4, "Work", "2026-01-01 10:00:00", None),
        (5, "work", "2026-01-01 10:00:00", "2026-01-01 11:00:00"),
    ]
    df = spark.createDataFrame(rows, "jobID long, timeType string, s string, e string").select(
        "jobID",
        "timeType",
        F.to_timestamp_ntz("s").alias("startTime"),
        F.to_timestamp_ntz("e").alias("endTime"),
    )
    plain = {r[0]: r[1] for r in work_minutes(df).collect()}
    assert plain == {1: 31, 2: 1500, 3: -11, 4: 0}
    wrapped = {r[0]: r[1] for r in work_minutes(df, wrap_24h=True).collect()}
    assert wrapped == {1: 31, 2: 60, 3: 1429, 4: 0}


def test_prepare_multiple_types_equals_single(spark):
    from fieldwork.sources.tables import Tables

    t = Tables(spark, data_dir("odd"))
    both = P.prepare_job_types(t.jobs, t.time_segments)
    one = P.prepare_jobs(t.jobs, t.time_segments, P.SLICKLINE)
    cols = both.columns
    assert_same_rows(
        [tuple(r) for r in both.where(F.col("equipmentName") == P.SLICKLINE).select(*cols).collect()],
        [tuple(r) for r in one.select(*cols).collect()],
    )
