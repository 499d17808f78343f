"""Month calendars between two dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_starts(start: Column, end: Column) -> Column:
    """Array of first days of each month from ``start``'s month to ``end``'s month.

    A start after the end, or a null bound, gives an empty array rather than
    an error, so callers can explode it safely.
    """
    first = F.trunc(start, "MM")
    last = F.trunc(end, "MM")
    months = F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    return F.when(first <= last, months).otherwise(F.array().cast("array<date>"))
