"""Tagging rows with their first data problem, for quarantine.

Each check is a column expression; the first that applies wins, in a fixed
order, through one ``CASE``. The only shuffles are the joins with the keys
a check needs (known jobs, the equipment catalogue) and, for segments, the
collapse of repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.columns import duration_micros
from fieldwork.operators.cleaning import bounded_broadcast
from fieldwork.operators.durations import TIME_TYPES

# Statuses a job record may carry, exactly as written.
JOB_STATUSES = ["complete", "open", "in progress", "cancelled", "scheduled"]

DAY_MICROS = 24 * 3600 * 1_000_000


def first_issue(checks: list[tuple[str, F.Column]]) -> F.Column:
    """The name of the first check whose condition is true, else null."""
    expr = None
    for name, cond in checks:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def job_issues(jobs: DataFrame, equipment_types: DataFrame) -> DataFrame:
    """``jobID`` and ``issue`` for every job row."""
    catalogue = equipment_types.select(
        F.col("businessEquipmentID").alias("__code"), F.col("equipmentName").alias("__catalogue_name")
    )
    rows = jobs.join(bounded_broadcast(catalogue), F.col("businessEquipmentID") == F.col("__code"), "left")
    status = F.col("status")
    folded = F.lower(F.trim(status))
    issue = first_issue(
        [
            ("status_null", status.isNull()),
            ("status_variant", folded.isin(JOB_STATUSES) & (status != folded)),
            ("unknown_status", ~status.isin(JOB_STATUSES)),
            ("unknown_equipment", F.col("businessEquipmentID").isNull() | F.col("__code").isNull()),
            ("equipment_mismatch", ~F.col("__catalogue_name").eqNullSafe(F.col("equipmentName"))),
            ("negative_worktime", F.col("workTime") < 0),
            (
                "zero_worktime",
                (status == F.lit("complete")) & (F.col("workTime").isNull() | (F.col("workTime") == 0)),
            ),
            ("null_region", F.col("businessRegionID").isNull()),
        ]
    )
    return rows.select("jobID", issue.alias("issue"))


def segment_issues(segments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Distinct segment rows with ``copies`` and the first ``issue``."""
    columns = segments.columns
    distinct = segments.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    # Unknown jobs are found on one row per job on each side, so a job with
    # very many segments is no hot key; the (few) unknown ids are then
    # broadcast, after a size check, to tag the segment rows in place.
    segment_jobs = distinct.select("jobID").distinct()
    unknown = segment_jobs.join(jobs.select("jobID"), "jobID", "left_anti").select(F.col("jobID").alias("__unknown"))
    rows = distinct.join(bounded_broadcast(unknown), F.col("jobID").eqNullSafe(F.col("__unknown")), "left")
    length = duration_micros("startTime", "endTime")
    type_names = F.create_map(*[x for code, name in sorted(TIME_TYPES.items()) for x in (F.lit(code), F.lit(name))])
    issue = first_issue(
        [
            ("unknown_job", F.col("__unknown").isNotNull() | F.col("jobID").isNull()),
            ("open", F.col("endTime").isNull()),
            ("negative", F.col("endTime") < F.col("startTime")),
            ("too_long", length > F.lit(DAY_MICROS)),
            ("bad_type", F.col("timeType").isNull() | ~F.col("timeType").isin(list(TIME_TYPES.values()))),
            ("type_mismatch", ~F.col("timeType").eqNullSafe(F.try_element_at(type_names, F.col("timeTypeID")))),
        ]
    )
    return rows.select(*columns, "copies", issue.alias("issue"))
