"""Profiling operators: category counts, top-k, histograms, correlations.

Each is one aggregate (or a handful) over the whole input; only small
results - counts per category, bin counts, one row of moments - leave the
executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def category_counts(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Rows per distinct value of ``column`` (null is its own value) and share.

    ``share`` divides by the total row count, obtained in the same plan by a
    global aggregate that is broadcast (one row).
    """
    alias = alias or column
    counts = df.groupBy(F.col(column).alias(alias)).agg(F.count(F.lit(1)).alias("n_jobs"))
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    return counts.crossJoin(F.broadcast(total)).select(
        alias, "n_jobs", (F.col("n_jobs") / F.col("__total")).alias("share")
    )


def top_categories(df: DataFrame, column: str, n: int = 5) -> DataFrame:
    """The ``n`` commonest non-null values: ``rank, <column>, n_jobs``.

    Ties go to the smaller value in binary order. The sort is a top-k
    (``TakeOrderedAndProject``): each task keeps ``n`` rows, so it never
    gathers the distinct values in one place.
    """
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_jobs"))
        .orderBy(F.desc("n_jobs"), F.asc(column))
        .limit(n)
    )
    # At most n rows remain, so a window without partitioning is harmless.
    rank = F.row_number().over(Window.orderBy(F.desc("n_jobs"), F.asc(column))).cast("int")
    return counts.select(rank.alias("rank"), column, "n_jobs")


def bucket_by_vocabulary(df: DataFrame, column: str, vocabulary: DataFrame, out: str, other: str = "OTHER") -> DataFrame:
    """Add ``out``: ``column`` when it is in ``vocabulary`` (one column, small), else ``other``.

    ``vocabulary`` must have a proven small size, such as a top-k result; it
    is broadcast.
    """
    vocab = vocabulary.select(F.col(vocabulary.columns[0]).alias("__kept")).distinct()
    joined = df.join(F.broadcast(vocab), F.col(column) == F.col("__kept"), "left")
    return joined.withColumn(out, F.coalesce(F.col("__kept"), F.lit(other))).drop("__kept")


def equal_width_histogram(
    df: DataFrame, value: str, bins: int, group: Sequence[str] = ()
) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins from min to max, per group.

    Bin ``b`` (1..bins) covers ``[lo + (b-1)w, lo + bw)``; the last bin also
    holds the maximum. When min equals max the range is widened by 0.5 on
    each side. Empty bins are kept with count 0. Rows with a null value are
    not counted.
    """
    group = list(group)
    rows = df.where(F.col(value).isNotNull())
    bounds = rows.groupBy(*group).agg(F.min(value).alias("__min"), F.max(value).alias("__max"))
    bounds = bounds.select(
        *group,
        F.when(F.col("__min") == F.col("__max"), F.col("__min") - 0.5).otherwise(F.col("__min")).alias("lo"),
        F.when(F.col("__min") == F.col("__max"), F.col("__max") + 0.5).otherwise(F.col("__max")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    # One row per group; broadcast is bounded by the number of groups.
    binned = rows.join(F.broadcast(bounds), group, "inner") if group else rows.crossJoin(F.broadcast(bounds))
    # Estimate the bin by division, then settle it with the same boundary
    # expressions that define bin_start and bin_end, so rounding in the
    # division cannot move a value across a boundary.
    v, lo, w = F.col(value), F.col("lo"), F.col("w")
    guess = F.floor((v - lo) / w).cast("int") + F.lit(1)
    settled = (
        F.when(v < lo + (F.col("__b") - 1) * w, F.col("__b") - 1)
        .when(v >= lo + F.col("__b") * w, F.col("__b") + 1)
        .otherwise(F.col("__b"))
    )
    binned = (
        binned.withColumn("__b", guess)
        .withColumn("bin", F.least(F.greatest(settled, F.lit(1)), F.lit(bins)))
        .drop("__b")
    )
    counts = binned.groupBy(*group, "bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = bounds.select(*group, "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        all_bins.join(counts, [*group, "bin"], "left")
        .select(
            *group,
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_start"),
            (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_end"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def correlation_pairs(df: DataFrame, columns: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``, per group.

    One aggregate computes all pair moments. A pair's coefficient is null
    when either column is constant or fewer than two rows exist; values are
    clamped to [-1, 1] against rounding. Output: ``*group, col_a, col_b, corr``.
    """
    columns = list(columns)
    group = list(group)
    aggs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            cov = F.covar_samp(F.col(a).cast("double"), F.col(b).cast("double"))
            sa = F.stddev_samp(F.col(a).cast("double"))
            sb = F.stddev_samp(F.col(b).cast("double"))
            denom = F.when((sa > 0) & (sb > 0), sa * sb)
            aggs.append(F.try_divide(cov, denom).alias(f"{i}__{columns.index(b)}"))
    wide = df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)
    entries = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            key = f"{min(i, j)}__{max(i, j)}"
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(key).alias("corr")))
    pairs = wide.select(*group, F.explode(F.array(*entries)).alias("p"))
    # greatest/least skip nulls, so clamp only values that are present.
    clamp = F.when(F.col("p.corr").isNotNull(), F.least(F.greatest(F.col("p.corr"), F.lit(-1.0)), F.lit(1.0)))
    return pairs.select(*group, F.col("p.col_a").alias("col_a"), F.col("p.col_b").alias("col_b"), clamp.alias("corr"))
