"""Booking reports against their SQL, and the laws that hold for odd bookings."""

from __future__ import annotations

import datetime
import random
import statistics

import pytest

from conftest import compare_with_sql, data_dir, duck_for
from fieldwork.operators.spans import by_day, covered, covered_twice, exact_medians
from fieldwork.plans import bookings as B

CASES = [
    (B.explain_unreconciled_jobs, B.EXPLAIN_UNRECONCILED_JOBS_SQL),
    (B.recover_missing_hours, B.RECOVER_MISSING_HOURS_SQL),
    (B.crew_double_booking, B.CREW_DOUBLE_BOOKING_SQL),
    (B.crew_shifts, B.CREW_SHIFTS_SQL),
    (B.geofence_work_minutes, B.GEOFENCE_WORK_MINUTES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, report, sql):
    found = report(spark, data_dir(folder))
    assert not found.isEmpty()
    compare_with_sql(found, duck_for(data_dir(folder)), sql, rel_tol=1e-7)


def test_covered_time_by_the_minute(spark):
    """Spans of minutes, over several days, against a count of each minute; splits and repeats change nothing."""
    rng, minute = random.Random(1), 60_000_000
    spans = []
    for key in range(8):
        for _ in range(rng.randint(1, 12)):
            start = rng.randrange(-2000, 6000)
            end = start + rng.randint(1, 1440)
            spans.append((key, rng.randrange(3), start, end))
    whole = [(k, m, a * minute, b * minute) for k, m, a, b in spans]
    cut = [part for k, m, a, b in whole for part in ((k, m, a, (a + b) // 2), (k, m, (a + b) // 2, b), (k, m, (a + b) // 2, b))]
    held = {}
    for key, member, start, end in spans:
        for at in range(start, end):
            held.setdefault(key, {}).setdefault(at, set()).add(member)
    want = {k: (len(m) * minute, sum(len(s) > 1 for s in m.values()) * minute) for k, m in held.items()}
    for rows in (whole, cut):
        parts = by_day(spark.createDataFrame(rows, "k long, m long, start long, end long"))
        assert {r.k: (r.covered, r.twice) for r in covered_twice(parts, "k", "m").collect()} == want
        assert {r.k: r.covered for r in covered(parts.drop("m").distinct(), ["k"]).collect()} == {k: w[0] for k, w in want.items()}


def test_exact_medians(spark):
    rng = random.Random(2)
    groups = {k: [rng.choice([0.5, 1.0, rng.gauss(40, 1e-5), -3.0]) for _ in range(k)] for k in range(1, 40)}
    rows = [(k, v) for k, values in groups.items() for v in values] + [(1, None), (99, None)]
    found = {r.k: r["median"] for r in exact_medians(spark.createDataFrame(rows, "k long, v double"), "k", "v").collect()}
    assert found == {k: statistics.median(v) for k, v in groups.items()}


def test_a_row_a_day_too_long_is_repaired(spark):
    start = datetime.datetime(2026, 3, 1, 23)
    hours = [(1, 25), (1, 25), (2, 24), (3, 1), (3, -1), (4, None)]
    rows = [(job, 3, start, h and start + datetime.timedelta(hours=h)) for job, h in hours]
    segments = spark.createDataFrame(rows, "jobID long, timeTypeID int, startTime timestamp_ntz, endTime timestamp_ntz")
    assert {tuple(r) for r in B.repaired_minutes(segments).collect()} == {(1, 60), (2, 0), (3, 60)}
