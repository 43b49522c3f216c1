"""Stable shards by jump consistent hashing.

A document's shard follows from its key and the number of shards alone (Lamping
and Veach, 2014): there is no ring table to store or send, and when a shard is
appended only the documents that it takes over move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.llm.texts import read_table
from fieldwork.session import checkpoint_dir

N_SHARDS = 8
#: Runs into which each shard is cut to number its rows.
RUNS = 4096


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard, from 0, of each 64-bit key."""
    keys = keys.astype(np.int64).view(np.uint64).copy()
    shard, jump = np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = jump[moving]
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        stretch = float(1 << 31) / ((keys[moving] >> np.uint64(33)).astype(np.float64) + 1)
        jump[moving] = ((shard[moving] + 1) * stretch).astype(np.int64)
        moving = moving[jump[moving] < n_shards]
    return shard


def shard_of(key: str, n_shards: int):
    """A column with the shard of ``key``, a column of any type; null keys share a shard."""

    def of(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(), n_shards))

    return F.pandas_udf(of, "int")(F.xxhash64(key))


def number_rows(rows: DataFrame, shard: str, order: list[str], runs: int = RUNS) -> DataFrame:
    """Add ``slot``: 0, 1, 2 and so on within each shard, without sorting a shard in one task.

    Each shard is cut into ``runs`` by a hash of ``order``. Rows are numbered
    within their run, and a table of at most shards times runs counts says where
    each run begins. ``rows`` is read twice.
    """
    cut = rows.withColumn("run", F.pmod(F.xxhash64(*order), F.lit(runs)).cast("int"))
    sizes = cut.groupBy(shard, "run").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(shard).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select(shard, "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    within = F.row_number().over(Window.partitionBy(shard, "run").orderBy(*order)) - 1
    numbered = cut.withColumn("within", within).join(F.broadcast(begins), [shard, "run"])
    return numbered.withColumn("slot", F.col("begin") + F.col("within")).drop("run", "within", "begin")


def write_shards(docs: DataFrame, path: str, key: str = "doc_id", n_shards: int = N_SHARDS) -> None:
    """Write ``docs`` to one folder per shard under ``path``; no shuffle is needed."""
    docs.withColumn("shard", shard_of(key, n_shards)).write.partitionBy("shard").parquet(path)


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document, its place there, and its shard once another one is appended.

    One row per row of ``documents``. A null text has no bytes. Rows without a
    ``doc_id`` share a shard. Equal rows are numbered in any order.
    """
    checkpoint_dir(spark)
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    placed = rows.select(
        "*",
        F.lit("key").alias("law"),
        shard_of("doc_id", N_SHARDS).alias("shard"),
        shard_of("doc_id", N_SHARDS + 1).alias("grown_shard"),
    ).checkpoint()
    numbered = number_rows(placed, "shard", ["doc_id", "text_crc32", "size"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
