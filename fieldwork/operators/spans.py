"""Time covered by overlapping spans, and exact medians, for groups of any size.

Spans are cut at midnight and handled by day, so one person or job with very
many bookings is spread over many tasks. Cutting a span changes neither the time
it covers nor what it overlaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.functions.columns import duration_micros

DAY_MICROS = 86_400_000_000
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def micros(time: str | Column) -> Column:
    """Microseconds since 1970 of a timestamp without a zone."""
    return duration_micros(F.expr(EPOCH), time)


def timestamp(of: str) -> Column:
    """The timestamp without a zone of a count of microseconds since 1970."""
    return F.expr(f"{EPOCH} + make_dt_interval(0, 0, 0, CAST({of} AS DECIMAL(20, 0)) / 1000000)")


def by_day(spans: DataFrame) -> DataFrame:
    """Distinct parts of ``spans``, cut at midnight, with their ``day``.

    ``start`` and ``end`` are microseconds; a span covers the time up to its end.
    A span without length stays one part.
    """
    last = F.greatest("start", F.col("end") - 1)
    days = F.sequence(F.floor(F.col("start") / DAY_MICROS), F.floor(last / DAY_MICROS))
    cut = spans.withColumn("day", F.explode(days)).withColumns({
        "start": F.greatest("start", F.col("day") * DAY_MICROS),
        "end": F.least("end", (F.col("day") + 1) * DAY_MICROS),
    })
    return cut.distinct()


def covered(parts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``covered``: the time that at least one of a group's parts (see ``by_day``) covers."""
    earlier = Window.partitionBy(*keys, "day").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.greatest("start", F.max("end").over(earlier))  # greatest skips the null of a first part
    new = F.greatest(F.col("end") - begins, F.lit(0))
    return parts.select(*keys, new.alias("new")).groupBy(*keys).agg(F.sum("new").alias("covered"))


def covered_twice(parts: DataFrame, key: str, member: str) -> DataFrame:
    """``key, covered, twice``: the time covered by a group's parts, and by those of two or more of its members."""

    def changes(of: DataFrame, keys: list[str]) -> DataFrame:
        """How many parts cover the time from ``at`` to ``next``."""
        by_time = Window.partitionBy(*keys, "day").orderBy("at")
        return of.groupBy(*keys, "day", "at").agg(F.sum("step").alias("step")).select(
            *keys, "day", "at", F.sum("step").over(by_time).alias("depth"), F.lead("at").over(by_time).alias("next")
        )

    def ends(of: DataFrame, start: str, end: str, keys: list[str]) -> DataFrame:
        steps = (F.struct(F.col(at).alias("at"), F.lit(step).alias("step")) for at, step in ((start, 1), (end, -1)))
        return of.select(*keys, "day", F.inline(F.array(*steps)))

    # A member's own overlaps count once: only the time it is busy goes on.
    busy = changes(ends(parts, "start", "end", [key, member]), [key, member]).where("depth > 0")
    length = F.col("next") - F.col("at")
    return (
        changes(ends(busy, "at", "next", [key]), [key])
        .groupBy(key)
        .agg(
            F.sum(F.when(F.col("depth") > 0, length).otherwise(0)).alias("covered"),
            F.sum(F.when(F.col("depth") > 1, length).otherwise(0)).alias("twice"),
        )
    )


def exact_medians(rows: DataFrame, key: str, value: str, step: float = 1e-6) -> DataFrame:
    """``key, median`` of the non-null values; the mean of the middle two for an even number.

    Values are first counted in steps of ``step``. Only those in the steps that
    hold the middle are then looked at one by one, so no group is sorted whole.
    """
    rows = rows.where(F.col(value).isNotNull()).select(key, F.col(value).alias("value"), F.floor(F.col(value) / step).alias("cell"))
    by_cell = Window.partitionBy(key).orderBy("cell")
    counted = rows.groupBy(key, "cell").agg(F.count(F.lit(1)).alias("n")).select(
        key,
        "cell",
        (F.sum("n").over(by_cell) - F.col("n")).alias("before"),
        "n",
        F.sum("n").over(Window.partitionBy(key)).alias("all"),
    )
    low, high = F.expr("(all + 1) div 2"), F.expr("all div 2 + 1")
    middle = counted.where((F.col("before") < high) & (low <= F.col("before") + F.col("n")))
    upto = F.sum("times").over(Window.partitionBy(key, "cell").orderBy("value")) + F.col("before")
    ranked = (
        rows.join(middle, [key, "cell"])
        .groupBy(key, "cell", "value", "before", "all")
        .agg(F.count(F.lit(1)).alias("times"))
        .withColumn("upto", upto)
    )
    first = F.col("upto") - F.col("times")
    picked = ((first < low) & (low <= F.col("upto"))).cast("int") + ((first < high) & (high <= F.col("upto"))).cast("int")
    return ranked.groupBy(key).agg((F.sum(F.col("value") * picked) / 2).alias("median"))
