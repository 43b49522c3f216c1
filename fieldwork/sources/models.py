"""Saving and loading fitted pipelines as versions under one location.

A model is saved into a fresh ``v-<millis>-<id>`` folder; a ``_COMMITTED``
marker is written after MLlib has written every stage, and loading takes the
newest committed version. Saving again never overwrites or deletes.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

_PREFIX = "v-"
_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def save_model(spark: SparkSession, model: PipelineModel, location: str) -> str:
    folder = posixpath.join(location, f"{_PREFIX}{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}")
    model.save(folder)
    fs, _, jvm = _fs(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(posixpath.join(folder, _MARKER)), False).close()
    return folder


def latest_model_folder(spark: SparkSession, location: str) -> str | None:
    fs, root, jvm = _fs(spark, location)
    if not fs.exists(root):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()), reverse=True)
    for name in names:
        if name.startswith(_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(root, f"{name}/{_MARKER}")):
            return posixpath.join(location, name)
    return None


def load_model(spark: SparkSession, location: str) -> PipelineModel:
    folder = latest_model_folder(spark, location)
    if folder is None:
        raise FileNotFoundError(f"no model has been saved at {location}")
    return PipelineModel.load(folder)
