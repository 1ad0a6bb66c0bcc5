"""Duration and calendar expressions for TIMESTAMP_NTZ, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from buyerscope.sources.schemas import DELIVERED, PURCHASED, TIME

MICROSECONDS_PER_DAY = 86_400_000_000

# In calendar order, three months each, starting with December.
SEASONS = ("winter", "spring", "summer", "autumn")


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return F.lit(value and value.isoformat()).cast(TIME)


def _elapsed_microseconds(start: str, end: str) -> Column:
    return F.expr(f"({end} - {start}) DIV INTERVAL '0.000001' SECOND")


def elapsed_days(start: str, end: str) -> Column:
    """Return elapsed 24-hour days, floored: 23 hours across midnight is 0, and -1 hour is -1."""
    elapsed_micros = _elapsed_microseconds(start, end)
    micros_per_day = F.lit(MICROSECONDS_PER_DAY)
    return F.call_function(
        "div", elapsed_micros - F.pmod(elapsed_micros, micros_per_day), micros_per_day
    )


def elapsed_seconds(start: str, end: str) -> Column:
    """Return the total seconds from ``start`` to ``end``, including fractional seconds."""
    return _elapsed_microseconds(start, end) / 1e6


def delivery_days() -> Column:
    """Return the number of whole days from an order's purchase to its delivery."""
    return elapsed_days(PURCHASED, DELIVERED)


def order_month(alias: str = "order_month") -> Column:
    """Return the first day of an order's purchase month."""
    return F.trunc(PURCHASED, "month").alias(alias)


def month_diff(start: str, end: str) -> Column:
    """Return the number of calendar months between two month-start dates."""
    return F.months_between(end, start).cast("int")


def month_range(start: Column | str, end: Column | str) -> Column:
    """Return an array of month-start dates from ``start`` to ``end``, inclusive."""
    return F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))


def season_index(timestamp: str) -> Column:
    """Return the 1-based index of a timestamp's season in ``SEASONS``."""
    return F.quarter(F.add_months(timestamp, 1))
