"""Column expressions shared by the operators."""

from fieldwork.functions.columns import (
    MINUTES_PER_DAY,
    duration_micros,
    floor_minutes,
    minute_of_day,
    not_equal_null_safe,
    site_area,
    site_block,
)

__all__ = [
    "MINUTES_PER_DAY",
    "duration_micros",
    "floor_minutes",
    "minute_of_day",
    "not_equal_null_safe",
    "site_area",
    "site_block",
]
