"""Operator edge cases on small rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldwork.operators import cleaning
from fieldwork.operators.profiling import equal_width_histogram, top_categories
from fieldwork.operators.validation import job_issues


def test_group_stats_join_without_broadcast_gives_same_rows(spark, monkeypatch):
    rows = [(1, 1.0)] * 10 + [(1, 100.0), (2, 3.0), (2, 5.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "k int, v double")
    broadcast = sorted(tuple(r) for r in cleaning.trim_and_restat(df, ["k"], "v").collect())
    original = cleaning.bounded_broadcast
    monkeypatch.setattr(cleaning, "bounded_broadcast", lambda small, max_rows=0: original(small, max_rows=0))
    shuffled = sorted(tuple(r) for r in cleaning.trim_and_restat(df, ["k"], "v").collect())
    assert broadcast == shuffled
    assert len(shuffled) == 12


def test_histogram_closes_last_bin_and_widens_constant_range(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 3, 4]], "v double")
    bins = {r["bin"]: r["count"] for r in equal_width_histogram(df, "v", 2).collect()}
    assert bins == {1: 2, 2: 3}
    const = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    rows = equal_width_histogram(const, "v", 4).orderBy("bin").collect()
    assert rows[0]["bin_start"] == 1.5 and rows[-1]["bin_end"] == 2.5
    assert sum(r["count"] for r in rows) == 2


def test_top_categories_breaks_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,), (None,), (None,)], "r string")
    got = [(r["rank"], r["r"], r["n_jobs"]) for r in top_categories(df, "r", 2).collect()]
    assert got == [(1, "c", 2), (2, "a", 1)]


def test_job_issues_in_order(spark):
    catalogue = spark.createDataFrame(
        [(204, "Production Water-Bbl", "Truck", 120.0, True), (312, "Slickline", "Unit", None, True)],
        "businessEquipmentID int, equipmentName string, description string, capacityBbl double, active boolean",
    )
    # Made-up job rows, one per issue and one clean row.
    jobs = spark.createDataFrame(
        [
            (1, None, "Slickline", 312, 1.0, "R"),
            (2, "Complete ", "Slickline", 312, 1.0, "R"),
            (3, "done", "Slickline", 312, 1.0, "R"),
            (4, "complete", "Slickline", 999, 1.0, "R"),
            (5, "complete", "Slickline", None, 1.0, "R"),
            (6, "complete", None, 312, 1.0, "R"),
            (7, "open", "Slickline", 312, -1.0, "R"),
            (8, "complete", "Slickline", 312, 0.0, "R"),
            (9, "complete", "Slickline", 312, None, "R"),
            (10, "open", "Slickline", 312, 0.0, None),
            (11, "complete", "Production Water-Bbl", 204, 2.5, "R"),
        ],
        "jobID long, status string, equipmentName string, businessEquipmentID int, workTime double, businessRegionID string",
    )
    got = {r["jobID"]: r["issue"] for r in job_issues(jobs, catalogue).collect()}
    assert got == {
        1: "status_null",
        2: "status_variant",
        3: "unknown_status",
        4: "unknown_equipment",
        5: "unknown_equipment",
        6: "equipment_mismatch",
        7: "negative_worktime",
        8: "zero_worktime",
        9: "zero_worktime",
        10: "null_region",
        11: None,
    }
