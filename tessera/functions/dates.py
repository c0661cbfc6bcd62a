"""Weekday expressions over dates and timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _day(c: str | Column) -> Column:
    return F.to_date(F.col(c) if isinstance(c, str) else c)


# English day names, Monday first, in the order of ``weekday`` (0 = Monday).
WEEKDAY_NAMES = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def weekday_name(c: str | Column) -> Column:
    """Lower-case English day name (``monday`` .. ``sunday``); null for a null date.

    A lookup by weekday index, so no locale data is loaded to format names.
    """
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    index = weekday_index(c)
    return F.when(index.isNotNull(), F.element_at(names, index + 1))


def weekday_index(c: str | Column) -> Column:
    """Day of the week as 0 for Monday up to 6 for Sunday; null for a null date."""
    return F.weekday(_day(c))
