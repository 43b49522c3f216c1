"""Sketch-based reports against exact answers computed by brute force."""

from __future__ import annotations

import pytest

from conftest import data_dir, duck_for
from fieldwork.plans import reports as R


def _rank_ok(values, v, q, n):
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    target = q * n
    return v in values and below - 0.01 * n <= target <= at_most + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duration_quantiles_within_rank_error(spark, folder):
    con = duck_for(data_dir(folder))
    exact = {}
    for job_type, eq, wt in con.sql(
        "SELECT equipmentName, businessEquipmentID, workTime FROM jobs WHERE status = 'complete' "
        "AND workTime <> 0 AND workTime IS NOT NULL AND equipmentName IN ('Slickline', 'Production Water-Bbl')"
    ).fetchall():
        exact.setdefault((job_type, eq), []).append(wt)
    got = R.approx_duration_quantiles(spark, data_dir(folder)).collect()
    assert {(r["job_type"], r["businessEquipmentID"]) for r in got} == set(exact)
    for r in got:
        values = exact[(r["job_type"], r["businessEquipmentID"])]
        n = len(values)
        assert r["n_jobs"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, r[col], q, n), (r, col)
        assert r["p50"] <= r["p90"] <= r["p99"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segment_minute_quantiles_within_rank_error(spark, folder):
    con = duck_for(data_dir(folder))
    exact = {}
    for tt, minutes in con.sql(
        "SELECT timeTypeID, (epoch_us(endTime) - epoch_us(startTime)) / 60000000.0 FROM "
        "(SELECT DISTINCT * FROM time_segments) WHERE endTime IS NOT NULL"
    ).fetchall():
        exact.setdefault(tt, []).append(minutes)
    got = R.approx_segment_minutes_quantiles(spark, data_dir(folder)).collect()
    assert {r["timeTypeID"] for r in got} == set(exact)
    for r in got:
        values = exact[r["timeTypeID"]]
        values_rounded = [round(v, 9) for v in values]
        n = len(values)
        assert r["n_rows"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            assert _rank_ok(values_rounded, round(r[col], 9), q, n), (r, col)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_sites_per_region_within_five_percent(spark, folder):
    con = duck_for(data_dir(folder))
    exact = {
        region: (n, sites)
        for region, n, sites in con.sql(
            "SELECT businessRegionID, count(*), count(DISTINCT wellSite) FROM jobs GROUP BY 1"
        ).fetchall()
    }
    got = R.approx_sites_per_region(spark, data_dir(folder)).collect()
    assert len(got) == len(exact)
    for r in got:
        n, sites = exact[r["businessRegionID"]]
        assert r["n_jobs"] == n
        if sites < 100:
            assert r["approx_sites"] == sites
        else:
            assert abs(r["approx_sites"] - sites) <= 0.05 * sites
