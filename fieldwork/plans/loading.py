"""Loading job extracts and time-tracking sheets into their tables.

The jobs read the given table files, conform them to the declared schema
by column name with strict casts, and write a new version of the table. A
missing column or a value of the wrong type fails the load before any
version commits.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldwork.session import table_path
from fieldwork.sources.ingest import ingest, load_extract
from fieldwork.sources.tables import table_file, write_tables_together

TIME_SHEET = "time and latlong"


def ingest_job_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the job extract into the jobs table, values unchanged."""
    return ingest(spark, table_file(data_dir, "jobs"), "jobs", table_path(spark, "ingested", "jobs"), fmt="parquet")


def ingest_time_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the time-tracking rows into the time_segments table, every row kept."""
    return ingest(
        spark,
        table_file(data_dir, "time_segments"),
        "time_segments",
        table_path(spark, "ingested", "time_segments"),
        fmt="parquet",
    )


def ingest_csv_extracts(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Load CSV job extracts, whatever the order of their columns, into one jobs table.

    All files load together as a new version of the table, so a file that lacks a
    column or holds a value of the wrong type leaves the earlier version in place,
    and loading again never adds rows.
    """
    return ingest(spark, paths, "jobs", table_path(spark, "ingested", "jobs_from_csv"), fmt="csv")


def ingest_workbooks(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Load workbooks into both tables: jobs from each first sheet, time tracking from the sheet named for it.

    ``paths`` are workbooks or folders of them. Both tables become current at the
    same moment; a missing sheet or column, or a value of the wrong type, leaves
    both earlier ones in place. Returns the loaded time segments.
    """
    tables = {
        "jobs": load_extract(spark, paths, "jobs", "xlsx"),
        "time_segments": load_extract(spark, paths, "time_segments", "xlsx", TIME_SHEET),
    }
    return spark.read.parquet(posixpath.join(write_tables_together(tables, table_path(spark, "ingested", "workbooks")), "time_segments"))
