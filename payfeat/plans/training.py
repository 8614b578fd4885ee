"""Point-in-time training set: for each client, snapshot T and payment group seen in the
history (T - lookback, T], the amount total, payment count and recency, their ranks among
the client's groups, reciprocal-rank scores 1 / (rank + k) and a label saying whether the
group is paid again within (T, T + horizon].

Plan: one scan of the payment log, bounded to the calendar's reach, is aggregated per client, group
and interval between window edges. Rows are dealt by all three, which splits a very busy client, to as
many tasks as their number asks for, so that no task holds more sums as the log grows. What is left, at most one row per group
and interval of a client, is partitioned by client and only then spread over the snapshots. The
grouping per snapshot and the rank windows over (client, T) reuse that partitioning.

Rules: an event exactly at T is history, exactly at T - lookback
is not, exactly at T + horizon is a label; null clients, groups and times take no part;
repeated rows all count; group text is compared exactly; a sum of only null amounts is 0;
the count skips null event ids; only groups with history get a row; a repeated snapshot
date counts once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payfeat.functions import ntz, reciprocal_rank, whole_days
from payfeat.operators.ranking import min_rank
from payfeat.operators.snapshots import Calendar, calendar, pair_with_dates, tasks_for_pairs, tasks_for_sums, window_intervals, with_edges_before

KEYS = ["client_id", "target_date", "group_id"]

TRAINING_COLUMNS = [
    "group_id",
    "total_amount",
    "payment_count",
    "last_payment_date",
    "days_since_last",
    "rank_sum",
    "rank_freq",
    "rank_recency",
    "sum_score",
    "freq_score",
    "recency_score",
    "target",
    "client_id",
    "target_date",
]


def _as_calendar(dates: DataFrame | Calendar) -> Calendar:
    return dates if isinstance(dates, Calendar) else calendar(dates)


def usable_payments(payments: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Payment rows that can take part: client, group and time all present."""
    cols = ["client_id", "group_id", "event_id", "amount", "event_ts"] + list(extra or [])
    return payments.select(*cols).where(
        F.col("client_id").isNotNull() & F.col("group_id").isNotNull() & F.col("event_ts").isNotNull()
    )


def history_pairs(payments: DataFrame, dates: DataFrame | Calendar, lookback_days: int = 180) -> DataFrame:
    """Every payment (with a client) paired with each snapshot whose history (T - lookback, T] holds it."""
    p = payments.select("client_id", "group_id", "event_id", "amount", "event_ts").where(
        F.col("client_id").isNotNull()
    )
    pairs = pair_with_dates(p, _as_calendar(dates), -lookback_days, 0)
    return pairs.select("client_id", "target_date", "group_id", "event_id", "amount", "event_ts")


def horizon_pairs(payments: DataFrame, dates: DataFrame | Calendar, horizon_days: int = 5) -> DataFrame:
    """Every payment (with a client) paired with each snapshot whose horizon (T, T + horizon] holds it."""
    p = payments.select("client_id", "group_id", "event_id", "amount", "event_ts").where(
        F.col("client_id").isNotNull()
    )
    pairs = pair_with_dates(p, _as_calendar(dates), 0, horizon_days)
    return pairs.select("client_id", "target_date", "group_id", "event_id", "amount", "event_ts")


def future_groups(payments: DataFrame, dates: DataFrame | Calendar, horizon_days: int = 5) -> DataFrame:
    """Distinct (client, T, group) paid within (T, T + horizon]; no history needed."""
    pairs = pair_with_dates(usable_payments(payments), _as_calendar(dates), 0, horizon_days)
    return pairs.select(*KEYS).distinct()


def group_features(
    payments: DataFrame,
    dates: DataFrame | Calendar,
    lookback_days: int = 180,
    horizon_days: int = 5,
    with_label: bool = True,
    known_at_snapshot: bool = False,
) -> DataFrame:
    """Per (client, T, group) with history: total_amount, payment_count, last_payment_date,
    days_since_last and, with ``with_label``, the 0/1 ``target`` and ``next_amount``, the amount paid in
    the group within the horizon (0 if none).

    With ``known_at_snapshot`` a row is history of T only if it was also loaded by T
    (``loaded_at <= T``); the label still uses every row of the horizon.
    """
    cal = _as_calendar(dates)
    times = cal.times
    hi = horizon_days if with_label else 0
    edges = {t + timedelta(days=d) for t in times for d in (-lookback_days, 0, hi)}
    p = usable_payments(payments, ["loaded_at"] if known_at_snapshot else [])
    reach = (F.col("event_ts") > ntz(min(edges))) & (F.col("event_ts") <= ntz(max(edges))) if edges else F.lit(False)
    p = p.where(reach)
    most = p.count() if times else 0
    p = with_edges_before(p, F.col("event_ts"), _interval=edges)
    by = ["client_id", "group_id", "_interval"]
    if known_at_snapshot:
        # Number of the first date that knows a row; null if none does.
        first, last = ntz(min(times, default=None)), ntz(max(times, default=None))
        loaded = F.when(F.col("loaded_at") <= last, F.greatest("loaded_at", first))
        p = with_edges_before(p.withColumn("_loaded", loaded), F.col("_loaded"), _known=times)
        by.append("_known")
    per_interval = p.repartition(tasks_for_sums(p.sparkSession, most), *by).groupBy(*by).agg(
        F.sum("amount").alias("_total"),
        F.count("event_id").alias("_events"),
        F.max("event_ts").alias("_latest"),
    )
    return _features_of_intervals(per_interval, most, times, edges, lookback_days, hi, with_label, known_at_snapshot)


def features_of_days(daily: DataFrame, dates: DataFrame | Calendar, lookback_days: int = 180, horizon_days: int = 5) -> DataFrame:
    """``group_features`` from sums per client, group and day: ``client_id``, ``group_id``, ``total``, ``events``
    and ``latest``. Days run from after one midnight to the next, so all dates must be midnights."""
    times = _as_calendar(dates).times
    if any(t != datetime(t.year, t.month, t.day) for t in times):
        raise ValueError("sums per day only serve snapshot dates at midnight")
    edges = {t + timedelta(days=d) for t in times for d in (-lookback_days, 0, horizon_days)}
    inside = daily.where((F.col("latest") > ntz(min(edges))) & (F.col("latest") <= ntz(max(edges)))) if edges else daily.where("false")
    most = inside.count() if times else 0
    by = ["client_id", "group_id", "_interval"]
    numbered = with_edges_before(inside, F.col("latest"), _interval=edges).repartition(tasks_for_sums(daily.sparkSession, most), *by)
    per_interval = numbered.groupBy(*by).agg(
        F.sum("total").cast(daily.schema["total"].dataType).alias("_total"), F.sum("events").alias("_events"), F.max("latest").alias("_latest")
    )
    return _features_of_intervals(per_interval, most, times, edges, lookback_days, horizon_days, True, False)


def _features_of_intervals(
    per_interval: DataFrame, most: int, times: Sequence[datetime], edges: set[datetime], lookback_days: int, hi: int, with_label: bool, known_at_snapshot: bool
) -> DataFrame:
    """Sums per client, group and interval between window edges, ``most`` rows at most, spread over the dates and added up."""
    # At most one row per group and interval is left of a client, so the dates and ranks can stay with it.
    spans = window_intervals(per_interval.sparkSession, times, edges, -lookback_days, hi)
    # Each row is repeated for every date whose window holds it, so the number of tasks follows the repeated rows.
    reach = timedelta(days=lookback_days + hi)
    dates_per_row = max((bisect_left(times, t + reach) - k for k, t in enumerate(times)), default=0)
    tasks = tasks_for_pairs(per_interval.sparkSession, most * dates_per_row)
    pairs = per_interval.repartition(tasks, "client_id").join(spans, "_interval")
    t = F.col("target_date")
    in_hist = F.col("_past")
    if known_at_snapshot:
        in_hist = in_hist & (F.col("_known") <= F.col("_date_no"))
    aggs = [
        F.count_if(in_hist).alias("_hist_rows"),
        F.sum(F.when(in_hist, F.col("_total"))).cast(per_interval.schema["_total"].dataType).alias("total_amount"),
        F.coalesce(F.sum(F.when(in_hist, F.col("_events"))), F.lit(0)).alias("payment_count"),
        F.max(F.when(in_hist, F.col("_latest"))).alias("last_payment_date"),
    ]
    if with_label:
        future = F.sum(F.when(~F.col("_past"), F.col("_total"))).cast(per_interval.schema["_total"].dataType)
        aggs += [F.max((~F.col("_past")).cast("int")).alias("target"), future.alias("next_amount")]
    g = pairs.groupBy(*KEYS).agg(*aggs).where(F.col("_hist_rows") > 0)
    total_type = g.schema["total_amount"].dataType
    out = [
        *KEYS,
        F.coalesce(F.col("total_amount"), F.lit(0).cast(total_type)).alias("total_amount"),
        "payment_count",
        "last_payment_date",
        whole_days(F.col("last_payment_date"), t).alias("days_since_last"),
    ]
    if with_label:
        out += [F.col("target").cast("int").alias("target"), F.coalesce("next_amount", F.lit(0).cast(total_type)).alias("next_amount")]
    return g.select(*out)


def window_digests(payments: DataFrame, dates: DataFrame, lookback_days: int = 180, horizon_days: int = 5) -> DataFrame:
    """Per date (``target_date``): a ``digest`` of the payments in (T - lookback, T + horizon]."""
    times = [r[0] for r in dates.collect()]
    edges = {t + timedelta(days=d) for t in times for d in (-lookback_days, 0, horizon_days)}
    p = with_edges_before(usable_payments(payments), F.col("event_ts"), _interval=edges)
    content = F.xxhash64("client_id", "group_id", "event_id", "amount", "event_ts").cast("decimal(20,0)")
    per_interval = p.groupBy("_interval").agg(F.count("*").alias("_n"), F.sum(content).alias("_sum"))
    spans = window_intervals(payments.sparkSession, times, edges, -lookback_days, horizon_days)
    per_date = spans.join(per_interval, "_interval", "left").groupBy("target_date").agg(F.sum("_n").alias("n"), F.sum("_sum").alias("s"))
    return per_date.select("target_date", F.concat_ws(":", F.col("n").cast("string"), F.col("s").cast("string")).alias("digest"))


def add_ranks(features: DataFrame) -> DataFrame:
    """Ranks of each group within its (client, T): larger amount, larger count, fewer days first; ties 1, 1, 3."""
    part = ["client_id", "target_date"]
    return features.select(
        "*",
        min_rank(part, F.col("total_amount").desc()).alias("rank_sum"),
        min_rank(part, F.col("payment_count").desc()).alias("rank_freq"),
        min_rank(part, F.col("days_since_last").asc()).alias("rank_recency"),
    )


def add_scores(ranked: DataFrame, k: int | float = 60) -> DataFrame:
    """Three separate reciprocal-rank scores ``1 / (rank + k)``; they are not summed."""
    return ranked.select(
        "*",
        reciprocal_rank(F.col("rank_sum"), k).alias("sum_score"),
        reciprocal_rank(F.col("rank_freq"), k).alias("freq_score"),
        reciprocal_rank(F.col("rank_recency"), k).alias("recency_score"),
    )


def training_set(
    payments: DataFrame,
    dates: DataFrame | Calendar,
    lookback_days: int = 180,
    horizon_days: int = 5,
    k: int | float = 60,
    known_at_snapshot: bool = False,
) -> DataFrame:
    """The labelled training set, 14 columns in a fixed order (see module docstring)."""
    feats = group_features(payments, dates, lookback_days, horizon_days, True, known_at_snapshot)
    return add_scores(add_ranks(feats), k).select(*TRAINING_COLUMNS)



def training_set_in_batches(
    payments: DataFrame,
    dates: DataFrame | Calendar,
    batch_months: int = 3,
    lookback_days: int = 180,
    horizon_days: int = 5,
    k: int | float = 60,
) -> DataFrame:
    """The training set built per batch of snapshot dates and combined with ``unionByName``.

    Dates fall into batches of ``batch_months`` consecutive calendar months (quarters by
    default). Every output row depends only on its own snapshot date, so the union holds
    exactly the rows of one build over the whole calendar. Each batch pairs the log with
    its own dates only, which bounds the pairing stage of each part when a calendar is
    long; the scans stay bounded to each batch's reach. The calendar is small, so only
    the batch numbers (one row per batch) reach the driver.
    """
    if batch_months < 1:
        raise ValueError("batch_months must be at least 1")
    cal = _as_calendar(dates)
    t = F.col("target_date")
    month_no = F.year(t) * 12 + F.month(t) - 1
    keyed = cal.dates.withColumn("_batch", F.floor(month_no / F.lit(batch_months)))
    batches = sorted(r[0] for r in keyed.select("_batch").distinct().collect())
    if not batches:
        return training_set(payments, cal, lookback_days, horizon_days, k)
    parts = [
        training_set(
            payments,
            calendar(keyed.where(F.col("_batch") == F.lit(b)).select("target_date")),
            lookback_days,
            horizon_days,
            k,
        )
        for b in batches
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

def label_base_rate(payments: DataFrame, dates: DataFrame | Calendar, lookback_days: int = 180, horizon_days: int = 5) -> DataFrame:
    """Per distinct snapshot date: training rows, positives and their share (null when no rows)."""
    cal = _as_calendar(dates)
    feats = group_features(payments, cal, lookback_days, horizon_days)
    per_date = feats.groupBy("target_date").agg(
        F.count("*").alias("rows"), F.sum("target").cast("bigint").alias("positives")
    )
    j = cal.dates.join(per_date, "target_date", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    pos = F.coalesce(F.col("positives"), F.lit(0)).cast("bigint")
    return j.select(
        "target_date",
        rows.alias("rows"),
        pos.alias("positives"),
        F.when(rows > 0, pos / rows).alias("rate"),
    )


def top_group_hits(payments: DataFrame, dates: DataFrame | Calendar) -> DataFrame:
    """Per distinct snapshot date: how often clients pay their top group within the label horizon.

    A client's top groups have its highest sum of the three reciprocal-rank scores (sums less than
    1e-12 apart are equal). A date without training rows has zero counts and a null rate.
    """
    cal = _as_calendar(dates)
    fused = training_set(payments, cal).withColumn("_fused", F.col("sum_score") + F.col("freq_score") + F.col("recency_score"))
    best = F.max("_fused").over(Window.partitionBy("client_id", "target_date"))
    per_client = fused.withColumn("_top", best - F.col("_fused") < 1e-12).groupBy("client_id", "target_date").agg(
        F.max("target").alias("pays"), F.max(F.when(F.col("_top"), F.col("target"))).alias("hit")
    )
    per_date = per_client.groupBy("target_date").agg(
        F.count("*").alias("clients"), F.sum("pays").alias("paying_clients"), F.sum("hit").alias("hits")
    )
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    return cal.dates.join(per_date, "target_date", "left").select(
        "target_date",
        *map(count, ["clients", "paying_clients", "hits"]),
        F.when(F.col("paying_clients") > 0, F.col("hits") / F.col("paying_clients")).alias("hit_rate"),
    )


def late_arrival_profile(payments: DataFrame, dates: DataFrame | Calendar, lookback_days: int = 180) -> DataFrame:
    """Per distinct snapshot date: history rows, those loaded only after T, their share and
    the longest whole-day delay from event to load among them."""
    cal = _as_calendar(dates)
    p = payments.select("client_id", "group_id", "event_ts", "loaded_at").where(
        F.col("client_id").isNotNull() & F.col("group_id").isNotNull()
    )
    pairs = pair_with_dates(p, cal, -lookback_days, 0)
    late = F.col("loaded_at") > F.col("target_date")
    per_date = pairs.groupBy("target_date").agg(
        F.count("*").alias("history_rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, whole_days(F.col("event_ts"), F.col("loaded_at")))).alias("max_delay_days"),
    )
    j = cal.dates.join(per_date, "target_date", "left")
    hist = F.coalesce(F.col("history_rows"), F.lit(0)).cast("bigint")
    late_rows = F.coalesce(F.col("late_rows"), F.lit(0)).cast("bigint")
    return j.select(
        "target_date",
        hist.alias("history_rows"),
        late_rows.alias("late_rows"),
        F.when(hist > 0, late_rows / hist).alias("late_share"),
        F.col("max_delay_days").cast("bigint").alias("max_delay_days"),
    )


def snapshot_horizon_coverage(payments: DataFrame, dates: DataFrame, horizon_days: int = 5) -> DataFrame:
    """Per distinct snapshot date: whether the label horizon ends within the data, and how
    often the date is listed. ``data_end`` is a scalar subquery over the log."""
    from payfeat.functions import days

    data_end = payments.agg(F.max("event_ts")).scalar()
    per_date = dates.where(F.col("target_date").isNotNull()).groupBy("target_date").agg(
        F.count("*").alias("listed")
    )
    horizon_end = F.col("target_date") + days(horizon_days)
    return per_date.select(
        "target_date",
        horizon_end.alias("horizon_end"),
        data_end.alias("data_end"),
        F.coalesce(data_end >= horizon_end, F.lit(False)).alias("complete"),
        F.col("listed").cast("bigint").alias("listed"),
    )
