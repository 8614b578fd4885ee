"""Scalar column expressions: day intervals, elapsed whole days, group codes, scores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as a Java regular-expression class.
_WS = r"[\p{IsWhite_Space}]"


def days(n: int) -> Column:
    """A day-time interval of ``n`` whole days (never calendar months)."""
    return F.make_dt_interval(days=F.lit(int(n)))


def ntz(value: datetime | None) -> Column:
    """A zone-less timestamp as a constant. ``lit`` of a datetime would shift it by the session's time zone."""
    return F.lit(value and value.isoformat(" ")).cast("timestamp_ntz")


def whole_days(start: Column, end: Column) -> Column:
    """Elapsed time from ``start`` to ``end`` in whole days, between zone-less timestamps.

    Elapsed 24-hour periods count: from noon to the next midnight is 0, where a calendar-date
    difference would give 1. Subtracting the timestamps keeps the session zone, and so its
    daylight saving, out of the result.
    """
    return F.extract(F.lit("DAY"), end - start).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, independent of the session zone."""
    since = ts - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    part = lambda unit, seconds: F.extract(F.lit(unit), since).cast("bigint") * F.lit(seconds * 1_000_000)
    seconds = (F.extract(F.lit("SECOND"), since) * F.lit(1_000_000)).cast("bigint")
    return part("DAY", 86_400) + part("HOUR", 3_600) + part("MINUTE", 60) + seconds


def reciprocal_rank(rank: Column, k: int | float) -> Column:
    """``1 / (rank + k)`` as a double."""
    return F.lit(1.0) / (rank.cast("double") + F.lit(float(k)))


def group_code(c: Column) -> Column:
    """Normalised payment-group code: Unicode white space trimmed at both ends, upper-cased."""
    return F.upper(F.regexp_replace(c, f"^{_WS}+|{_WS}+$", ""))


def month_start(ts: Column) -> Column:
    """Midnight of the first day of the calendar month of ``ts``, without a time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def nan_to_null(c: Column) -> Column:
    """NaN counts as missing: map it to null (for floating-point columns)."""
    return F.when(~F.isnan(c), c)
