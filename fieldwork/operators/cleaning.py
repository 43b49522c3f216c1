"""Row filters, per-group statistics and the one-pass outlier trim.

Group statistics are computed with one aggregate (partial aggregation on the
map side, so a hot group costs one row per partition in the shuffle) and
joined back onto the rows. The statistics table has one row per group, so it
is broadcast once its size has been checked; a ``Window.partitionBy`` over
a few skewed groups would instead send most rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.columns import not_equal_null_safe

# Largest small side that is broadcast after its rows have been counted.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``small`` when it holds at most ``max_rows`` rows.

    The side is persisted and counted first, so the broadcast never carries
    an unchecked amount of data. A larger side is returned as is and joins
    by shuffle, where adaptive execution splits skewed partitions.
    """
    small = small.persist()
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose ``column`` equals ``value`` exactly (null does not)."""
    return df.where(F.col(column) == F.lit(value))


def filter_nonzero(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is 0; null and negative values pass."""
    return df.where(not_equal_null_safe(column, 0))


def filter_in(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    return df.where(F.col(column).isin(list(values)))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``subset`` (default: every column)."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def group_stats(df: DataFrame, keys: Sequence[str], value: str, prefix: str | None = None) -> DataFrame:
    """Mean and sample deviation of ``value`` per group, in one aggregate.

    Nulls are skipped; a group with one non-null value has a null deviation.
    Rows with a null key form no group.
    """
    prefix = prefix or value
    non_null_keys = F.lit(True)
    for k in keys:
        non_null_keys = non_null_keys & F.col(k).isNotNull()
    # A group of equal values has that value as its mean and no deviation. Summing
    # them, as avg does, can round the mean away from the values.
    constant, std = F.min(value) == F.max(value), F.stddev_samp(value)
    return (
        df.where(non_null_keys)
        .groupBy(*keys)
        .agg(
            F.when(constant, F.min(value).cast("double")).otherwise(F.avg(value)).alias(f"{prefix}_mean"),
            F.when(constant & std.isNotNull(), F.lit(0.0)).otherwise(std).alias(f"{prefix}_std"),
        )
    )


def attach_group_stats(df: DataFrame, keys: Sequence[str], value: str, prefix: str | None = None) -> DataFrame:
    """Add ``<value>_mean`` and ``<value>_std`` of each row's group.

    A row with a null key gets null statistics.
    """
    stats = group_stats(df, keys, value, prefix)
    return df.join(bounded_broadcast(stats), list(keys), "left")


def within_sigmas(value: Column, mean: Column, std: Column, k: float) -> Column:
    """``mean - k*std <= value <= mean + k*std``; false or null when any is null."""
    return (value >= mean - F.lit(k) * std) & (value <= mean + F.lit(k) * std)


def trim_outliers(df: DataFrame, keys: Sequence[str], value: str, k: float = 3.0) -> DataFrame:
    """One-pass trim: keep rows within the group mean +/- ``k`` sample deviations.

    Bounds are inclusive. Rows with a null key or value, and groups with a
    single value (null deviation), are dropped. The trim is not repeated.
    """
    prefix = f"__trim_{value}"
    with_stats = attach_group_stats(df, keys, value, prefix)
    keep = within_sigmas(F.col(value), F.col(f"{prefix}_mean"), F.col(f"{prefix}_std"), k)
    return with_stats.where(F.coalesce(keep, F.lit(False))).drop(f"{prefix}_mean", f"{prefix}_std")


def trim_and_restat(df: DataFrame, keys: Sequence[str], value: str, k: float = 3.0) -> DataFrame:
    """Trim once, then attach ``<value>_mean``/``<value>_std`` of the survivors."""
    kept = trim_outliers(df, keys, value, k)
    return attach_group_stats(kept, keys, value)


def removed_by_trim(df: DataFrame, keys: Sequence[str], value: str, key_col: str, k: float = 3.0) -> DataFrame:
    """Rows the one-pass trim removes, with the statistics that removed them.

    Adds ``group_mean``, ``group_std``, ``z`` and ``reason``: ``null_group``,
    ``null_value``, ``single_row`` or ``outside``.
    """
    stats = group_stats(df, keys, value, "__g")
    rows = df.join(bounded_broadcast(stats), list(keys), "left")
    m, s, v = F.col("__g_mean"), F.col("__g_std"), F.col(value)
    null_key = F.lit(False)
    for key in keys:
        null_key = null_key | F.col(key).isNull()
    reason = (
        F.when(null_key, F.lit("null_group"))
        .when(v.isNull(), F.lit("null_value"))
        .when(s.isNull(), F.lit("single_row"))
        .when(~within_sigmas(v, m, s, k), F.lit("outside"))
    )
    return (
        rows.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .withColumn("group_mean", m)
        .withColumn("group_std", s)
        .withColumn("z", F.try_divide(v - m, s))
        .drop("__g_mean", "__g_std")
    )
