"""Measured time per job from time-tracking segments.

Segments are aggregated to one row per job before any join, with partial
aggregation on the map side: the standing yard job, which collects a large
share of all segments, costs one partial row per task instead of a hot
shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.columns import duration_micros, floor_minutes, minute_of_day

WORK = "Work"

# Time-type codes and their names.
TIME_TYPES = {1: "En Route", 2: "Waiting", 3: "Work", 4: "Haul"}


def work_rows(segments: DataFrame, type_col: str = "timeType", work_value: str = WORK) -> DataFrame:
    """Segments whose ``timeType`` is exactly ``'Work'`` (case and spaces count)."""
    return segments.where(F.col(type_col) == F.lit(work_value))


def summed_micros(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of ``endTime - startTime`` per group in microseconds.

    An open segment (null ``endTime``) adds 0; negative segments subtract;
    repeated rows each count.
    """
    return segments.groupBy(*keys).agg(
        F.sum(F.coalesce(duration_micros("startTime", "endTime"), F.lit(0))).alias("__micros")
    )


def work_minutes(segments: DataFrame, wrap_24h: bool = False) -> DataFrame:
    """Whole minutes of Work per job: ``jobID, total_time``.

    The summed duration is floored toward minus infinity after summing. With
    ``wrap_24h`` the minutes are taken modulo one day, reproducing totals
    read as a time of day.
    """
    minutes = floor_minutes(F.col("__micros"))
    if wrap_24h:
        minutes = minute_of_day(minutes)
    return summed_micros(work_rows(segments).select("jobID", "startTime", "endTime"), ["jobID"]).select(
        "jobID", minutes.alias("total_time")
    )


def time_type_minutes(segments: DataFrame) -> DataFrame:
    """Per job and time-type code: segments, open segments and whole minutes."""
    return segments.groupBy("jobID", "timeTypeID").agg(
        F.count(F.lit(1)).alias("segments"),
        F.count_if(F.col("endTime").isNull()).alias("open_segments"),
        floor_minutes(F.sum(F.coalesce(duration_micros("startTime", "endTime"), F.lit(0)))).alias("minutes"),
    )


def exclude_open_jobs(jobs: DataFrame, segments: DataFrame) -> DataFrame:
    """Jobs that have no segment left open (null ``endTime``), any time type.

    Open segments are reduced to distinct job keys first (a map-side
    aggregate), so a job with very many open rows is one key in the join.
    """
    open_jobs = segments.where(F.col("endTime").isNull()).select("jobID").distinct()
    return jobs.join(open_jobs, "jobID", "left_anti")


def reconcile(rows: DataFrame, tolerance: float = 0.25, two_sided: bool = False) -> DataFrame:
    """Add ``total_time_hrs``, ``delta`` and ``reconciled`` to rows with
    ``workTime`` and ``total_time`` (minutes).

    ``delta = workTime - total_time / 60``; a job is reconciled when
    ``delta < tolerance`` (strict). One-sided by default: any measured excess
    passes; ``two_sided`` also bounds ``-delta``.
    """
    hrs = F.col("total_time") / F.lit(60.0)
    delta = F.col("workTime") - F.col("total_time_hrs")
    ok = F.col("delta") < F.lit(tolerance)
    if two_sided:
        ok = ok & (F.col("delta") > F.lit(-tolerance))
    return rows.withColumn("total_time_hrs", hrs).withColumn("delta", delta).withColumn("reconciled", ok)
