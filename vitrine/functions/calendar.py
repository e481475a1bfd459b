"""Calendar parts of a sale time, computed without relying on the session time zone.

Sale times are TIMESTAMP_NTZ (wall-clock, no zone), so every part below is the same on any
cluster whatever `spark.sql.session.timeZone` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.schemas import WEEKDAY_DISPLAY_ORDER, WEEKDAY_NAMES


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_number(ts: str | Column) -> Column:
    """0 for Sunday to 6 for Saturday."""
    return (F.dayofweek(_c(ts)) - 1).cast("int")


def weekday_name(day_number: str | Column) -> Column:
    """Unaccented Portuguese weekday name for a 0-6 day number, null otherwise."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.get(names, _c(day_number))


def weekday_display_position(name: str | Column) -> Column:
    """1-based Monday-first position of a weekday name, 0 if unknown."""
    order = F.array(*[F.lit(n) for n in WEEKDAY_DISPLAY_ORDER])
    return F.array_position(order, _c(name))


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def month_index(year: str | Column, month: str | Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by exactly 1."""
    return _c(year) * 12 + _c(month) - 1
