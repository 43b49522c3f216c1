"""Column expressions used by the job-cleaning and duration operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MINUTES_PER_DAY = 1440


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def site_area(site: str | Column) -> Column:
    """Text before the first space; all of it without a space; null for null.

    ``'NBU 921-20D'`` gives ``'NBU'``, ``'Yard'`` gives ``'Yard'``. Nothing is
    trimmed, so two spaces leave the second one in the next part.
    """
    return F.get(F.split(_col(site), " ", 2), 0)


def site_block(site: str | Column) -> Column:
    """Text after the first space up to the first hyphen; null when absent.

    ``'NBU 921-20D'`` gives ``'921'``, ``'Ute Tribal 3-5-A'`` gives
    ``'Tribal 3'`` and ``'Yard'`` gives null. ``get`` returns null for a short
    array, where indexing would raise under ANSI mode.
    """
    rest = F.get(F.split(_col(site), " ", 2), 1)
    return F.get(F.split(rest, "-", 2), 0)


def duration_micros(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in microseconds; null when either side is null."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def floor_minutes(micros: str | Column) -> Column:
    """Whole minutes of a microsecond count, rounded toward minus infinity.

    Exact integer arithmetic: ``(m - pmod(m, 60e6)) div 60e6``.
    """
    m = _col(micros)
    return F.call_function("div", m - F.pmod(m, F.lit(MICROS_PER_MINUTE)), F.lit(MICROS_PER_MINUTE))


def minute_of_day(minutes: str | Column) -> Column:
    """Minutes taken modulo one day, in 0..1439.

    This is how a summed duration reads when it is taken as a time of day:
    25 hours become 60 minutes and -10 minutes become 1430.
    """
    return F.pmod(_col(minutes), F.lit(MINUTES_PER_DAY)).cast("bigint")


def not_equal_null_safe(c: str | Column, value) -> Column:
    """``c != value`` where null counts as different, so null rows pass."""
    return ~_col(c).eqNullSafe(F.lit(value))


def bucket_other(c: str | Column, keep_col: str | Column, other: str = "OTHER") -> Column:
    """``keep_col`` when it matched (not null), else ``other``.

    Used after a left join with the kept vocabulary: a value outside it,
    null included, becomes ``other``.
    """
    return F.coalesce(_col(keep_col), F.lit(other))
