"""Values that rounding, empty names and file layouts used to get wrong."""

from __future__ import annotations

import pytest

from fieldwork.functions.columns import floor_minutes
from fieldwork.operators.cleaning import removed_by_trim, trim_outliers
from fieldwork.plans.model_jobs import forest_location
from fieldwork.plans.reports import approx_sites_per_region
from fieldwork.sources.ingest import read_csv_text


def test_a_group_of_equal_values_survives_the_trim(spark):
    rows = spark.createDataFrame([(i, "a", 0.1) for i in range(3)], "k int, g string, v double")
    assert trim_outliers(rows, ["g"], "v").count() == 3
    assert removed_by_trim(rows, ["g"], "v", "k").count() == 0


def test_an_empty_site_name_counts(spark, tmp_path):
    jobs = spark.createDataFrame([("R", ""), ("R", "a"), ("R", "b"), ("R", None)], "businessRegionID string, wellSite string")
    jobs.write.parquet(str(tmp_path / "jobs.parquet"))
    assert approx_sites_per_region(spark, str(tmp_path)).first().approx_sites == 3


def test_minutes_of_very_long_sums_are_exact(spark):
    micros = 60_000_000 * (2**36) + 59_999_999
    row = spark.createDataFrame([(micros, -1)], "a long, b long").select(floor_minutes("a"), floor_minutes("b")).first()
    assert tuple(row) == (2**36, -1)


def test_csv_columns_match_by_name_in_every_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("latitude,longitude\n1,2\n")
    (tmp_path / "b.csv").write_text("longitude,latitude\n4,3\n")
    rows = read_csv_text(spark, str(tmp_path)).select("latitude", "longitude").collect()
    assert sorted(tuple(r) for r in rows) == [("1", "2"), ("3", "4")]
    (tmp_path / "c.csv").write_text("longitude\n4\n")
    with pytest.raises(Exception, match="latitude"):
        read_csv_text(spark, str(tmp_path)).collect()


def test_a_saved_model_belongs_to_its_tables(spark, tmp_path):
    for name in ("x", "y"):
        spark.range(3).write.parquet(str(tmp_path / name / "jobs.parquet"))
    x, y = (forest_location(spark, str(tmp_path / name)) for name in ("x", "y"))
    spark.range(9).write.mode("append").parquet(str(tmp_path / "x" / "jobs.parquet"))
    assert len({x, y, forest_location(spark, str(tmp_path / "x"))}) == 3
