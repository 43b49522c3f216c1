"""Preparation of the tables the duration models train on.

For one job type: keep complete jobs with reported hours not equal to 0 and
the job type exactly; trim ``workTime`` once per equipment type at the mean
+/- three sample deviations; recompute mean and deviation on the survivors;
add measured Work minutes, the month, the well-site parts and the region
bucket; finally drop rows with any null output column. The statistics are
computed before that last drop, so they include rows it removes.

The trim needs only job columns, so it runs on the (column-pruned) job rows
before the join with the per-job Work minutes; the join is one row per job
on each side, so its position does not change any row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.columns import not_equal_null_safe, site_area, site_block
from fieldwork.operators.cleaning import attach_group_stats, drop_incomplete, trim_and_restat
from fieldwork.operators.durations import work_minutes
from fieldwork.operators.profiling import bucket_by_vocabulary, top_categories
from fieldwork.session import table_path
from fieldwork.sources.tables import Tables, write_and_reload, write_table

SLICKLINE = "Slickline"
WATER = "Production Water-Bbl"
COMPLETE = "complete"
MODELLED_JOB_TYPES = (SLICKLINE, WATER)
TOP_REGION_COUNT = 5

PREPARED_COLUMNS = [
    "jobID",
    "businessEquipmentID",
    "equipmentName",
    "quantity",
    "amount",
    "volume",
    "workTime",
    "businessRegionID",
    "region",
    "wellSite_loc1",
    "wellSite_loc2",
    "total_time",
    "job_month",
    "workTime_mean",
    "workTime_std",
]

MEASURED_COLUMNS = [
    "jobID",
    "businessEquipmentID",
    "equipmentName",
    "quantity",
    "amount",
    "volume",
    "workTime",
    "businessRegionID",
    "wellSite_loc1",
    "wellSite_loc2",
    "total_time",
    "job_month",
    "total_time_mean",
    "total_time_std",
]

_JOB_COLUMNS = [
    "jobID",
    "businessEquipmentID",
    "equipmentName",
    "quantity",
    "amount",
    "volume",
    "workTime",
    "businessRegionID",
    "wellSite",
    "createdDate",
]


def cleaned_jobs(jobs: DataFrame, job_types=MODELLED_JOB_TYPES) -> DataFrame:
    """Complete jobs (status exactly 'complete') of the given job types whose
    ``workTime`` is not 0 (null and negative values pass)."""
    return jobs.where(
        (F.col("status") == F.lit(COMPLETE))
        & F.col("equipmentName").isin(list(job_types))
        & not_equal_null_safe("workTime", 0)
    )


def trimmed_jobs(jobs: DataFrame, job_types=MODELLED_JOB_TYPES) -> DataFrame:
    """Cleaned jobs after the one-pass trim per job type and equipment type,
    with ``workTime_mean`` and ``workTime_std`` of the survivors."""
    rows = cleaned_jobs(jobs, job_types)
    return trim_and_restat(rows, ["equipmentName", "businessEquipmentID"], "workTime")


def top_regions(jobs: DataFrame, n: int = TOP_REGION_COUNT) -> DataFrame:
    """The ``n`` commonest region codes over all jobs: ``rank, businessRegionID, n_jobs``."""
    return top_categories(jobs, "businessRegionID", n)


def prepare_jobs(
    jobs: DataFrame,
    segments: DataFrame,
    job_type: str,
    regions: DataFrame | None = None,
    wrap_24h: bool = False,
) -> DataFrame:
    """The prepared table of one job type (columns ``PREPARED_COLUMNS``).

    ``regions`` is the kept region vocabulary (default: top five of ``jobs``).
    """
    return prepare_job_types(jobs, segments, [job_type], regions, wrap_24h)


def prepare_job_types(
    jobs: DataFrame,
    segments: DataFrame,
    job_types=MODELLED_JOB_TYPES,
    regions: DataFrame | None = None,
    wrap_24h: bool = False,
) -> DataFrame:
    """Prepared rows of several job types in one plan.

    Trimming groups by job type and equipment type, so each job type is
    trimmed exactly as when it is prepared alone; ``equipmentName`` tells
    the types apart.
    """
    if regions is None:
        regions = top_regions(jobs)
    rows = cleaned_jobs(jobs.select(*_JOB_COLUMNS, "status"), list(job_types)).drop("status")
    kept = trim_and_restat(rows, ["equipmentName", "businessEquipmentID"], "workTime")
    return shape_jobs(kept, segments, regions, wrap_24h)


def shape_jobs(kept: DataFrame, segments: DataFrame, regions: DataFrame, wrap_24h: bool = False) -> DataFrame:
    """Chosen job rows, with the statistics of their group, as complete rows of the prepared table."""
    minutes = work_minutes(segments, wrap_24h=wrap_24h)
    joined = kept.join(minutes, "jobID", "left")
    shaped = joined.select(
        "jobID",
        "businessEquipmentID",
        "equipmentName",
        "quantity",
        "amount",
        "volume",
        "workTime",
        "businessRegionID",
        site_area("wellSite").alias("wellSite_loc1"),
        site_block("wellSite").alias("wellSite_loc2"),
        "total_time",
        F.month("createdDate").alias("job_month"),
        "workTime_mean",
        "workTime_std",
    )
    bucketed = bucket_by_vocabulary(shaped, "businessRegionID", regions.select("businessRegionID"), "region")
    return drop_incomplete(bucketed.select(*PREPARED_COLUMNS))


def modelled_equipment(equipment_types: DataFrame, job_types=MODELLED_JOB_TYPES) -> DataFrame:
    """Equipment codes that serve the given job types (a small catalogue)."""
    return equipment_types.where(F.col("equipmentName").isin(list(job_types))).select("businessEquipmentID")


def prepare_measured(
    jobs: DataFrame,
    segments: DataFrame,
    equipment_types: DataFrame,
    wrap_24h: bool = False,
) -> DataFrame:
    """Complete water and slickline jobs trimmed on measured Work minutes.

    Jobs are selected by equipment code (the catalogue's codes for the two
    job types), trimmed once per equipment code on ``total_time``; the
    statistics are recomputed on the survivors (``MEASURED_COLUMNS``).
    """
    codes = modelled_equipment(equipment_types)
    rows = (
        jobs.select(*_JOB_COLUMNS, "status")
        .where((F.col("status") == F.lit(COMPLETE)) & not_equal_null_safe("workTime", 0))
        .join(F.broadcast(codes), "businessEquipmentID", "left_semi")
        .drop("status")
    )
    joined = rows.join(work_minutes(segments, wrap_24h=wrap_24h), "jobID", "left")
    kept = trim_and_restat(joined, ["businessEquipmentID"], "total_time")
    shaped = kept.select(
        "jobID",
        "businessEquipmentID",
        "equipmentName",
        "quantity",
        "amount",
        "volume",
        "workTime",
        "businessRegionID",
        site_area("wellSite").alias("wellSite_loc1"),
        site_block("wellSite").alias("wellSite_loc2"),
        "total_time",
        F.month("createdDate").alias("job_month"),
        "total_time_mean",
        "total_time_std",
    )
    return drop_incomplete(shaped)


# ---------------------------------------------------------------------------
# Jobs over a data folder


def _prepare_and_store(spark: SparkSession, data_dir: str, job_type: str, name: str) -> DataFrame:
    t = Tables(spark, data_dir)
    jobs = t.jobs
    regions = top_regions(jobs)
    prepared = prepare_jobs(jobs, t.time_segments, job_type, regions)
    write_table(regions, table_path(spark, "prepared", f"{name}_regions"))
    return write_and_reload(prepared, table_path(spark, "prepared", name))


def prepare_slickline_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared slickline table; writes it, with its region vocabulary beside it."""
    return _prepare_and_store(spark, data_dir, SLICKLINE, "slickline")


def prepare_water_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared water-hauling table; writes it, with its region vocabulary."""
    return _prepare_and_store(spark, data_dir, WATER, "water")


def prepare_measured_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete water and slickline jobs trimmed on measured Work minutes."""
    t = Tables(spark, data_dir)
    return prepare_measured(t.jobs, t.time_segments, t.equipment_types)


def prepared_table(spark: SparkSession, data_dir: str, job_type: str) -> DataFrame:
    """The prepared table of ``job_type`` computed from the tables in ``data_dir``."""
    t = Tables(spark, data_dir)
    return prepare_jobs(t.jobs, t.time_segments, job_type)


__all__ = [
    "COMPLETE",
    "MEASURED_COLUMNS",
    "MODELLED_JOB_TYPES",
    "PREPARED_COLUMNS",
    "SLICKLINE",
    "WATER",
    "attach_group_stats",
    "cleaned_jobs",
    "prepare_job_types",
    "prepare_jobs",
    "prepare_measured",
    "prepare_measured_jobs",
    "prepare_slickline_jobs",
    "prepare_water_jobs",
    "prepared_table",
    "shape_jobs",
    "top_regions",
    "trimmed_jobs",
]
