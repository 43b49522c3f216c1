"""Merging later job extracts (revisions) into the jobs table.

The newest revision of a job is found with one ``max_by`` aggregate per
job, which combines on the map side, so a job with very many revisions does
not become a hot group. Repeated revision rows are identical, so they need
no separate de-duplication before the aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Job fields a revision states, in the order they appear in the jobs table.
REVISED_FIELDS = ["status", "workTime", "amount", "volume"]


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """One row per job: the revision with the largest ``revisionNo``.

    Columns: ``jobID``, ``revisionNo``, ``extractedAt``, the revised fields
    and ``isDeleted``.
    """
    payload = F.struct("revisionNo", "extractedAt", *REVISED_FIELDS, "isDeleted")
    winners = revisions.groupBy("jobID").agg(F.max_by(payload, F.col("revisionNo")).alias("w"))
    return winners.select("jobID", "w.*")


def merge_latest(latest: DataFrame, batch: DataFrame) -> DataFrame:
    """The newest revision of each job after another batch arrived.

    ``latest`` is an earlier result of this function or of ``latest_revisions``.
    It keeps deletions, so a lower revision that arrives late changes nothing
    and batches may come in any order and more than once.
    """
    return latest_revisions(latest.unionByName(batch.select(latest.columns)))


def apply_revisions(jobs: DataFrame, revisions: DataFrame) -> DataFrame:
    """Jobs, as first extracted, with their newest revision applied.

    ``revisions`` are all revision rows or the result of ``merge_latest``.

    A deleted winner removes the job; otherwise its revised fields replace
    the job's, nulls included. Adds ``last_revision`` and
    ``last_extracted_at`` (null for jobs without revisions). Revisions of
    unknown jobs add nothing.
    """
    winners = latest_revisions(revisions).select(
        "jobID",
        F.col("revisionNo").alias("__rev"),
        F.col("extractedAt").alias("__at"),
        F.col("isDeleted").alias("__deleted"),
        *[F.col(c).alias(f"__{c}") for c in REVISED_FIELDS],
    )
    merged = jobs.join(winners, "jobID", "left").where(~F.coalesce(F.col("__deleted"), F.lit(False)))
    revised = F.col("__rev").isNotNull()
    columns = []
    for name in jobs.columns:
        if name in REVISED_FIELDS:
            columns.append(F.when(revised, F.col(f"__{name}")).otherwise(F.col(name)).alias(name))
        else:
            columns.append(F.col(name))
    return merged.select(
        *columns,
        F.col("__rev").alias("last_revision"),
        F.col("__at").alias("last_extracted_at"),
    )


def orphan_revisions(jobs: DataFrame, revisions: DataFrame) -> DataFrame:
    """Revision rows whose job is not in the jobs table."""
    return revisions.join(jobs.select("jobID"), "jobID", "left_anti")


def status_history(jobs: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every version of each job with the span it was valid.

    Version 0 is the job row (valid from ``createdDate``); each distinct
    revision is version ``revisionNo`` (valid from ``extractedAt``).
    ``valid_to`` is the next version's start; the last version is current.
    """
    base = jobs.select(
        "jobID",
        F.lit(0).alias("version"),
        *REVISED_FIELDS,
        F.lit(False).alias("is_deleted"),
        F.col("createdDate").alias("valid_from"),
    )
    revs = (
        revisions.dropDuplicates(["jobID", "revisionNo"])
        .join(jobs.select("jobID"), "jobID", "left_semi")
        .select(
            "jobID",
            F.col("revisionNo").alias("version"),
            *REVISED_FIELDS,
            F.col("isDeleted").alias("is_deleted"),
            F.col("extractedAt").alias("valid_from"),
        )
    )
    versions = base.unionByName(revs)
    w = Window.partitionBy("jobID").orderBy("version")
    valid_to = F.lead("valid_from").over(w)
    return versions.withColumn("valid_to", valid_to).select(
        "jobID",
        F.col("version").cast("int").alias("version"),
        "status",
        "workTime",
        "volume",
        "amount",
        "is_deleted",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
