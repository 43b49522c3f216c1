"""Reproducible train/test splits and cross-validation folds of exact size.

Rows are ordered by a seeded 64-bit hash of their key (ties, which need a
hash collision, broken by the key). A row's position in that order is its
global rank, computed without a single-partition sort:

1. the top bits of the hash name one of ``2**bucket_bits`` buckets, in hash
   order; a small aggregate counts rows per bucket and a running sum over
   those (few) counts gives each bucket's offset;
2. a window partitioned by bucket ranks rows within it; buckets are hash
   ranges, so they are balanced whatever the keys look like.

The rank depends only on the seed and the keys, never on row order or
partitioning. The first ``ceil(f * n)`` ranks are the test set; folds take
``rank mod k``, so folds ``1 .. n mod k`` hold one row more than the others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_BITS = 12


def seeded_hash(key: str | Column, seed: int, salt: str) -> Column:
    """A 64-bit hash of ``key`` that depends on ``seed`` and ``salt``."""
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(f"{salt}:{seed}"), k)


def hash_rank(df: DataFrame, key: str, seed: int, salt: str, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Add ``__rank`` (0-based position in seeded-hash order) and ``__n`` (row count)."""
    h = seeded_hash(key, seed, salt)
    hashed = df.withColumn("__h", h).withColumn("__bucket", F.shiftrightunsigned(F.col("__h"), 64 - bucket_bits))
    counts = hashed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__c"))
    # At most 2**bucket_bits rows: a window over them in one task is cheap.
    running = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(
        "__bucket",
        (F.sum("__c").over(running) - F.col("__c")).alias("__offset"),
        F.sum("__c").over(Window.partitionBy()).alias("__n"),
    )
    within = F.row_number().over(Window.partitionBy("__bucket").orderBy("__h", key)) - F.lit(1)
    ranked = hashed.join(F.broadcast(offsets), "__bucket", "inner")
    return ranked.withColumn("__rank", F.col("__offset") + within).drop("__h", "__bucket", "__offset")


def assign_test_rows(
    df: DataFrame, key: str = "jobID", test_fraction: float = 0.25, seed: int = 42
) -> DataFrame:
    """Add ``is_test``: exactly ``ceil(test_fraction * n)`` rows are test rows."""
    ranked = hash_rank(df, key, seed, "split")
    # Decimal arithmetic, so ceil(0.2 * n) is exact for every n.
    fraction = F.lit(str(test_fraction)).cast("decimal(12,10)")
    n_test = F.ceil(F.col("__n").cast("decimal(20,0)") * fraction)
    return ranked.withColumn("is_test", F.col("__rank") < n_test).drop("__rank", "__n")


def assign_folds(df: DataFrame, key: str = "jobID", k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` (1..k): folds 1..(n mod k) hold floor(n/k)+1 rows, the
    others floor(n/k)."""
    ranked = hash_rank(df, key, seed, f"fold{k}")
    return ranked.withColumn("fold", (F.pmod(F.col("__rank"), F.lit(k)) + 1).cast("int")).drop("__rank", "__n")


def expected_test_rows(n: int, test_fraction: float) -> int:
    from decimal import Decimal

    return math.ceil(Decimal(n) * Decimal(str(test_fraction)))
