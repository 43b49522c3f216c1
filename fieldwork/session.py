"""Session helpers: building a session, and the shared folders jobs write to.

On a cluster the session is built by the platform; these helpers only read
its settings. ``spark.checkpoint.dir`` names the shared folder used to cut
lineage and to keep streaming progress; ``fieldwork.tableDir`` (or, when
unset, the SQL warehouse folder) is where written tables go.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

TABLE_DIR_CONF = "fieldwork.tableDir"


def build_session(
    master: str = "local[*]",
    app_name: str = "fieldwork",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    Adaptive execution re-plans joins from runtime sizes and splits skewed
    shuffle partitions; the UI stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def checkpoint_root(spark: SparkSession) -> str:
    """The stable shared checkpoint folder: ``spark.checkpoint.dir``.

    When it is unset (a bare local session), a ``_checkpoints`` folder under
    the table folder stands in.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured or posixpath.join(table_root(spark), "_checkpoints")


def checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the context has a checkpoint folder and return it.

    ``DataFrame.checkpoint()`` and long MLlib fits (``checkpointInterval``)
    write there, so lineage is cut on shared storage that survives the loss
    of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(checkpoint_root(spark))
    return sc.getCheckpointDir() or checkpoint_root(spark)


def table_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write (prepared tables, models, ...)."""
    configured = spark.conf.get(TABLE_DIR_CONF, None)
    if configured:
        return configured
    return posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "fieldwork")


def table_path(spark: SparkSession, *parts: str) -> str:
    return posixpath.join(table_root(spark), *parts)


def stream_state_path(spark: SparkSession, *parts: str) -> str:
    """Folder for a streaming query's checkpoint, under the shared folder."""
    return posixpath.join(_strip_scheme(checkpoint_root(spark)), "fieldwork-streams", *parts)
