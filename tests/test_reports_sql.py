"""Reports against their SQL statements, run in DuckDB over the same tables.

Each report runs on the regular tables and on the odd copy, which carries
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from conftest import compare_with_sql, data_dir, duck_for
from fieldwork.plans import insights as I
from fieldwork.plans import prepare as P
from fieldwork.plans import reports as R

CASES = [
    ("work_minutes", R.work_minutes, R.WORK_MINUTES_SQL),
    ("work_minutes_wrapped", R.work_minutes_wrapped, R.WORK_MINUTES_WRAPPED_SQL),
    ("time_type_minutes", R.time_type_minutes, R.TIME_TYPE_MINUTES_SQL),
    ("exclude_open_jobs", R.exclude_open_jobs, R.EXCLUDE_OPEN_JOBS_SQL),
    ("reconcile_work_time", R.reconcile_work_time, R.RECONCILE_WORK_TIME_SQL),
    ("reconciliation_summary", R.reconciliation_summary, R.RECONCILIATION_SUMMARY_SQL),
    ("duration_summary", R.duration_summary, R.DURATION_SUMMARY_SQL),
    ("duration_by_site_area", R.duration_by_site_area, R.DURATION_BY_SITE_AREA_SQL),
    ("duration_by_region_month", R.duration_by_region_month, R.DURATION_BY_REGION_MONTH_SQL),
    ("contractor_benchmark", R.contractor_benchmark, R.CONTRACTOR_BENCHMARK_SQL),
    ("trimmed_outliers", R.trimmed_outliers, R.TRIMMED_OUTLIERS_SQL),
    ("cleaning_funnel", R.cleaning_funnel, R.CLEANING_FUNNEL_SQL),
    ("job_type_counts", R.job_type_counts, R.JOB_TYPE_COUNTS_SQL),
    ("region_counts", R.region_counts, R.REGION_COUNTS_SQL),
    ("top_regions", R.top_regions_report, R.TOP_REGIONS_SQL),
    ("monthly_job_counts", R.monthly_job_counts, R.MONTHLY_JOB_COUNTS_SQL),
    ("data_quality_profile", R.data_quality_profile, R.DATA_QUALITY_PROFILE_SQL),
    ("segment_arrival_lag", R.segment_arrival_lag, R.SEGMENT_ARRIVAL_LAG_SQL),
    ("correlation_matrix", R.correlation_matrix, R.CORRELATION_MATRIX_SQL),
    ("rank_correlations", R.rank_correlations, R.RANK_CORRELATIONS_SQL),
    ("work_time_histogram", R.work_time_histogram, R.WORK_TIME_HISTOGRAM_SQL),
    ("group_mean_baseline", R.group_mean_baseline, R.GROUP_MEAN_BASELINE_SQL),
    ("prepare_measured_jobs", P.prepare_measured_jobs, R.PREPARE_MEASURED_SQL),
    ("worker_work_minutes", I.worker_work_minutes, I.WORKER_WORK_MINUTES_SQL),
    ("contractor_overrun_share", I.contractor_overrun_share, I.CONTRACTOR_OVERRUN_SHARE_SQL),
    ("duration_drivers", I.duration_drivers, I.DURATION_DRIVERS_SQL),
    ("equipment_duration_drift", I.equipment_duration_drift, I.EQUIPMENT_DURATION_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,report,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, folder, name, report, sql):
    con = duck_for(data_dir(folder))
    df = report(spark, data_dir(folder))
    compare_with_sql(df, con, sql, rel_tol=1e-7, abs_tol=1e-9)
