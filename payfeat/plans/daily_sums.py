"""A stored training set that is kept up to date from sums per client, group and day.

The payment log only grows. Its rows are added up once per month in which they were loaded, and stored by
that month and the month they were paid in. When a load month has gained rows, that month alone is read and
added up again. A snapshot date is built from the sums of the months its windows touch, and built again
once those windows hold more payments than when it was built. The log itself is then never read for a date.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payfeat import schemas
from payfeat.plans import training
from payfeat.sources.store import CommitLog, SnapshotStore, snapshot_key

_SUMS = "client_id bigint, group_id string, day date, total decimal(28,2), events bigint, latest timestamp_ntz, rows bigint, loaded string, paid string"
_DAYS = "day date, rows bigint, loaded string"


def _month(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


class DailySums:
    """Sums of the usable payments per client, group and day; a day runs from after one midnight to the next."""

    def __init__(self, spark, root: str):
        self.spark, self.root = spark, root
        self.log = CommitLog(spark, f"{root}/log")

    def _write(self, rows: DataFrame, name: str, *by: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(f"{self.root}/{name}")

    def update(self, payments: DataFrame) -> list[str]:
        """Add up the load months that have gained rows since the last call; returns these months.

        A month counts as done once it is logged, so a stopped call leaves it to the next one, which
        replaces what was written."""
        loaded = F.coalesce(_month(F.col("loaded_at")), F.lit("unknown"))
        sizes = payments.groupBy(loaded.alias("loaded")).count().collect()
        done = self.log.states()
        grown = {r["loaded"]: f"{r['loaded']}:{r['count']}" for r in sizes if f"{r['loaded']}:{r['count']}" not in done}
        if not grown:
            return []
        day = F.to_date(F.col("event_ts") - F.make_dt_interval(secs=F.lit(0.000001)))
        rows = training.usable_payments(payments, ["loaded_at"]).where(loaded.isin(*grown))
        sums = rows.groupBy("client_id", "group_id", day.alias("day"), loaded.alias("loaded")).agg(
            F.sum("amount").cast("decimal(28,2)").alias("total"),
            F.count("event_id").alias("events"),
            F.max("event_ts").alias("latest"),
            F.count("*").alias("rows"),
        )
        sums = sums.withColumn("paid", _month(F.col("day")))
        self._write(sums.repartition("loaded", "paid").sortWithinPartitions("loaded", "paid", "day"), "sums", "loaded", "paid")
        written = self.spark.read.schema(_SUMS).parquet(f"{self.root}/sums").where(F.col("loaded").isin(*grown))
        self._write(written.groupBy("day", "loaded").agg(F.sum("rows").alias("rows")).coalesce(1), "days", "loaded")
        self.log.record(grown.values(), "complete")
        return sorted(grown)

    def read(self, first: date, last: date) -> DataFrame:
        """Sums of the days from ``first`` to ``last``; other months' files are not opened."""
        sums = self.spark.read.schema(_SUMS).parquet(f"{self.root}/sums")
        months = F.col("paid").between(f"{first:%Y-%m}", f"{last:%Y-%m}")
        return sums.where(months & F.col("day").between(F.lit(first), F.lit(last)))

    def rows_between(self, spans: Sequence[tuple[date, date]]) -> list[int]:
        """Number of payments from the first day of each span to its last, from one small row per day."""
        found = self.spark.read.schema(_DAYS).parquet(f"{self.root}/days").groupBy("day").agg(F.sum("rows").alias("n"))
        counted = sorted((r["day"], r["n"]) for r in found.collect())
        days, before = [d for d, _ in counted], list(accumulate((n for _, n in counted), initial=0))
        return [before[bisect_left(days, last + timedelta(days=1))] - before[bisect_left(days, first)] for first, last in spans]


def keep_training_set(payments: DataFrame, dates: DataFrame, root: str, lookback_days: int = 180, horizon_days: int = 5) -> DataFrame:
    """Bring the training set stored at ``root`` up to date with the log and the calendar, and return it.

    It equals ``training_set`` over the same log and dates. All dates must be midnights."""
    spark = payments.sparkSession
    store = SnapshotStore(spark, f"{root}/dates", training.training_set(payments, dates.limit(0)).schema)
    wanted = dates.select("target_date").where(F.col("target_date").isNotNull()).distinct()
    keyed = sorted(map(tuple, wanted.select("target_date", snapshot_key(F.col("target_date"))).collect()))
    daily = DailySums(spark, f"{root}/daily")
    if not daily.update(payments) and not daily.log.states():
        return store.read()
    spans = [(_first_day(t, lookback_days), t.date() + timedelta(days=horizon_days - 1)) for t, _ in keyed]
    built = store.complete()
    stale = [(t, key, str(n), span) for (t, key), n, span in zip(keyed, daily.rows_between(spans), spans) if built.get(key) != str(n)]
    if stale:
        some = spark.createDataFrame([(t,) for t, *_ in stale], schemas.SNAPSHOT_DATES)
        sums = daily.read(min(s[0] for *_, s in stale), max(s[1] for *_, s in stale))
        features = training.features_of_days(sums, some, lookback_days, horizon_days)
        rows = training.add_scores(training.add_ranks(features)).select(*training.TRAINING_COLUMNS)
        store.write(rows.withColumn("snapshot", snapshot_key(F.col("target_date"))), {key: n for _, key, n, _ in stale})
    return store.read()


def _first_day(t: datetime, lookback_days: int) -> date:
    return t.date() - timedelta(days=lookback_days)
