"""Pairing timed rows with the snapshot dates whose windows hold them.

A window of snapshot T is the half-open interval (T + lo, T + hi] in whole days: the 180-day
history is (T - 180 d, T], the 5-day label horizon (T, T + 5 d].

The calendar is small and bounded by the caller (tens to thousands of dates). Its window edges cut time
into days with a known number of edges before them, so one lookup by day tells a row the numbers of the
first and last date whose window holds it, and only these pairs are made. The lookup tables are broadcast
after their size is checked, which leaves the rows where they are.

Aggregates over windows need no such pairs of rows and dates. The windows' edges cut time into
intervals that lie wholly inside or outside any window, so rows are aggregated per interval first
(``with_edges_before``) and only those aggregates are spread over the dates (``window_intervals``).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payfeat.functions import ntz

BROADCAST_LIMIT = 2_000_000


@dataclass(frozen=True)
class Calendar:
    """Distinct non-null snapshot dates, as a table and in order."""

    dates: DataFrame
    times: tuple[datetime, ...]


def calendar(dates: DataFrame, col: str = "target_date") -> Calendar:
    """Distinct snapshot dates: a date listed twice counts once."""
    d = dates.select(F.col(col).alias("target_date")).where(F.col("target_date").isNotNull()).distinct()
    return Calendar(d, tuple(sorted(r[0] for r in d.collect())))


def _with_checked_size(table: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(table) if rows <= BROADCAST_LIMIT else table


def with_edges_before(rows: DataFrame, ts: Column, **edges: Sequence[datetime]) -> DataFrame:
    """``rows`` with one column per keyword: how many of these distinct edges lie before ``ts``.

    A table with one row per day between the first and last edge answers this with one lookup per row.
    Times on days outside it, and null times, get null.
    """
    inside = {name: defaultdict(list) for name in edges}
    for name, found in edges.items():
        for e in sorted(found):
            inside[name][e.date()].append(e)
    used = sorted({day for days_ in inside.values() for day in days_})
    span = (used[-1] - used[0]).days + 1 if used else 0
    table = [(used[0] + timedelta(days=k),) for k in range(span)]
    for name in edges:
        today = [inside[name].get(row[0], []) for row in table]
        before = accumulate(map(len, today), initial=0)
        table = [(*row, n, found) for row, n, found in zip(table, before, today)]
    columns = "".join(f", _{n}_before int, _{n}_inside array<timestamp_ntz>" for n in edges)
    by_day = rows.sparkSession.createDataFrame(table, f"_day date{columns}")
    found = rows.join(_with_checked_size(by_day, len(table)), F.to_date(ts) == F.col("_day"), "left")
    for name in edges:
        found = found.withColumn(name, F.col(f"_{name}_before") + F.size(F.filter(f"_{name}_inside", lambda e: e < ts)))
    return found.drop("_day", *[f"_{n}_{part}" for n in edges for part in ("before", "inside")])


def window_intervals(spark, dates: Sequence[datetime], edges: Sequence[datetime], lo_days: int, hi_days: int) -> DataFrame:
    """Intervals of each date's window (T + lo, T + hi]: ``target_date``, ``_date_no`` (its position among
    the dates), ``_interval`` (as numbered by ``with_edges_before``) and ``_past``, true up to T."""
    number = {e: k for k, e in enumerate(sorted(edges))}
    table = [
        (t, k, number[t + timedelta(days=lo_days)] + 1, number[t], number[t + timedelta(days=hi_days)])
        for k, t in enumerate(sorted(dates))
    ]
    spans = spark.createDataFrame(table, "target_date timestamp_ntz, _date_no int, _first int, _now int, _last int")
    spans = spans.withColumn("_interval", F.explode(F.sequence("_first", "_last")))
    spans = spans.select("target_date", "_date_no", "_interval", (F.col("_interval") <= F.col("_now")).alias("_past"))
    return _with_checked_size(spans, sum(last - first + 1 for _, _, first, _, last in table))


PAIRS_PER_TASK = 1_000_000
SUMS_PER_TASK = 250_000


def tasks_for_pairs(spark, pairs: int) -> int:
    """Number of tasks for a step that makes ``pairs`` rows from fewer, which their size in a shuffle does not show."""
    return max(spark.sparkContext.defaultParallelism, -(-pairs // PAIRS_PER_TASK))


def tasks_for_sums(spark, rows: int) -> int:
    """Number of tasks for adding up ``rows`` rows of which few share a key: each task keeps a sum per key in memory."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // SUMS_PER_TASK))


def pair_with_dates(events: DataFrame, cal: Calendar, lo_days: int, hi_days: int, ts: str = "event_ts") -> DataFrame:
    """Every (event, T) with ``T + lo < ts <= T + hi``; events keep all their columns plus ``target_date``.

    Events with a null time match no date. The event scan is bounded to the calendar's
    reach, so Parquet row groups outside it are skipped.
    """
    if hi_days <= lo_days:
        raise ValueError("window must have hi_days > lo_days")
    if not cal.times:
        return events.where(F.lit(False)).withColumn("target_date", ntz(None))
    opened, closed = ([t + timedelta(days=d) for t in cal.times] for d in (lo_days, hi_days))
    bounded = events.where((F.col(ts) > ntz(opened[0])) & (F.col(ts) <= ntz(closed[-1])))
    # Windows open and close in the order of their dates: those closed before a time come first.
    numbered = with_edges_before(bounded, F.col(ts), _opened=opened, _closed=closed).where("_closed < _opened")
    pairs = numbered.withColumn("_date_no", F.explode(F.sequence(F.col("_closed"), F.col("_opened") - 1)))
    dates = events.sparkSession.createDataFrame(list(enumerate(cal.times)), "_date_no int, target_date timestamp_ntz")
    return pairs.join(_with_checked_size(dates, len(cal.times)), "_date_no").drop("_date_no", "_opened", "_closed")
