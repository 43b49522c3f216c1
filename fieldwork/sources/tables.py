"""Declared schemas of the job tables, loaders, and versioned table writes.

Tables are Parquet folders. Loading applies the declared schema, so column
pruning and filter pushdown reach the Parquet scan and a file whose columns
do not fit fails early instead of producing silently mistyped data.

Written tables are versioned: each write goes to a fresh ``v-<id>`` folder
and readers take the newest version whose write has committed, so a rewrite
replaces a table whole and a reader never sees a half-written or appended-to
table. Nothing is deleted.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

JOBS_SCHEMA = T.StructType(
    [
        T.StructField("jobID", T.LongType()),
        T.StructField("jobNo", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("equipmentName", T.StringType()),
        T.StructField("businessEquipmentID", T.IntegerType()),
        T.StructField("workTime", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("businessRegionID", T.StringType()),
        T.StructField("wellSite", T.StringType()),
        T.StructField("createdDate", T.TimestampNTZType()),
        T.StructField("companyID", T.LongType()),
        T.StructField("workerID", T.LongType()),
        T.StructField("notes", T.StringType()),
    ]
)

TIME_SEGMENTS_SCHEMA = T.StructType(
    [
        T.StructField("jobID", T.LongType()),
        T.StructField("timeTypeID", T.IntegerType()),
        T.StructField("timeType", T.StringType()),
        T.StructField("startTime", T.TimestampNTZType()),
        T.StructField("endTime", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("workerID", T.LongType()),
        T.StructField("recordedAt", T.TimestampNTZType()),
    ]
)

JOB_REVISIONS_SCHEMA = T.StructType(
    [
        T.StructField("jobID", T.LongType()),
        T.StructField("revisionNo", T.IntegerType()),
        T.StructField("extractedAt", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("workTime", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("isDeleted", T.BooleanType()),
    ]
)

EQUIPMENT_TYPES_SCHEMA = T.StructType(
    [
        T.StructField("businessEquipmentID", T.IntegerType()),
        T.StructField("equipmentName", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("capacityBbl", T.DoubleType()),
        T.StructField("active", T.BooleanType()),
    ]
)

SCHEMAS = {
    "jobs": JOBS_SCHEMA,
    "time_segments": TIME_SEGMENTS_SCHEMA,
    "job_revisions": JOB_REVISIONS_SCHEMA,
    "equipment_types": EQUIPMENT_TYPES_SCHEMA,
}

# Columns that are never null, per table; checked by the ingest jobs.
REQUIRED_NOT_NULL = {
    "jobs": ["jobID", "jobNo", "quantity", "createdDate", "companyID", "workerID"],
    "time_segments": ["jobID", "timeTypeID", "startTime", "workerID", "recordedAt"],
    "job_revisions": ["jobID", "revisionNo", "extractedAt", "isDeleted"],
    "equipment_types": ["businessEquipmentID", "equipmentName", "description", "active"],
}


def table_file(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_file(data_dir, name))


class Tables:
    """The four job tables of one data folder, loaded lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @property
    def jobs(self) -> DataFrame:
        return load_table(self.spark, self.data_dir, "jobs")

    @property
    def time_segments(self) -> DataFrame:
        return load_table(self.spark, self.data_dir, "time_segments")

    @property
    def job_revisions(self) -> DataFrame:
        return load_table(self.spark, self.data_dir, "job_revisions")

    @property
    def equipment_types(self) -> DataFrame:
        return load_table(self.spark, self.data_dir, "equipment_types")


# ---------------------------------------------------------------------------
# Versioned writes

_VERSION_PREFIX = "v-"
_COMMITTED = "_SUCCESS"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def write_table(df: DataFrame, location: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``location``.

    Versions are folders named ``v-<millis>-<id>``; Spark's committer writes
    ``_SUCCESS`` into a version only once all of its files are in place, and
    readers take the newest committed version. A rewrite therefore replaces
    the table whole and a reader never sees a partial or appended table.
    Returns the folder written.
    """
    version = f"{_VERSION_PREFIX}{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    folder = posixpath.join(location, version)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


def write_tables_together(tables: dict[str, DataFrame], location: str) -> str:
    """Write several tables as one new version at ``location``, each in a folder of its name.

    The version commits once all of them are written, so readers find the new
    tables together or the earlier ones. Returns the folder written.
    """
    folder = posixpath.join(location, f"{_VERSION_PREFIX}{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}")
    for name, rows in tables.items():
        rows.write.mode("errorifexists").parquet(posixpath.join(folder, name))
    spark = next(iter(tables.values())).sparkSession
    fs, root, jvm = _hadoop_fs(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(root, _COMMITTED)).close()
    return folder


def latest_version(spark: SparkSession, location: str) -> str | None:
    """Folder of the newest committed version at ``location``, if any."""
    fs, root, jvm = _hadoop_fs(spark, location)
    if not fs.exists(root):
        return None
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith(_VERSION_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(root, f"{name}/{_COMMITTED}")):
            return posixpath.join(location, name)
    return None


def read_table(spark: SparkSession, location: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the current version of a table written by :func:`write_table`."""
    folder = latest_version(spark, location)
    if folder is None:
        raise FileNotFoundError(f"no table has been written at {location}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(folder)


def write_and_reload(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as a table and return the table read back.

    The result's lineage starts at the written files, so later actions do not
    recompute the plan and a lost executor costs a re-read, not a re-run.
    """
    write_table(df, location)
    return read_table(df.sparkSession, location)
