"""Time arithmetic on zone-less timestamps.

Invoice times are wall-clock ``TIMESTAMP_NTZ`` values.  Elapsed time is taken
by subtracting timestamps and extracting whole days from the interval, which
ignores the session time zone; ``datediff`` would count midnights instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def elapsed_days(start: Column, end: Column) -> Column:
    """Completed 24-hour periods from ``start`` to ``end`` (partial days dropped)."""
    return F.extract(F.lit("DAY"), end - start).cast("bigint")


def elapsed_fractional_days(start: Column, end: Column) -> Column:
    """Days from ``start`` to ``end`` as a double, fractions kept (1 hour = 1/24).

    Taken from the parts of the interval ``end - start``, so the session time
    zone plays no part, also across daylight-saving changes.
    """
    gap = end - start
    seconds = (
        F.extract(F.lit("DAY"), gap).cast("decimal(20,6)") * 86400
        + F.extract(F.lit("HOUR"), gap).cast("decimal(20,6)") * 3600
        + F.extract(F.lit("MINUTE"), gap).cast("decimal(20,6)") * 60
        + F.extract(F.lit("SECOND"), gap).cast("decimal(20,6)")
    )
    return seconds.cast("double") / F.lit(86_400.0)


def add_one_day(ts: Column) -> Column:
    return ts + F.expr("INTERVAL 1 DAY")


def month_start(ts: Column) -> Column:
    """First day of the calendar month of ``ts`` as a date."""
    return F.trunc(F.to_date(ts), "month")


def month_index(ts: Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return F.year(ts) * 12 + F.month(ts) - 1


def period_label(year: Column, month: Column) -> Column:
    """``YYYY-MM`` label of a year and month."""
    return F.concat_ws("-", year.cast("string"), F.lpad(month.cast("string"), 2, "0"))


def iso_weekday(ts: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(ts) + 5) % 7 + 1).cast("int")
