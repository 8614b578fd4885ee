import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payfeat import schemas
from payfeat.functions import group_code
from payfeat.plans import reports
from payfeat.sources import SchemaMismatch, feed, read_payments

T0 = dt.datetime(2024, 1, 1)


def _row(eid, amount, loaded, group="A"):
    return (eid, 1, group, None if amount is None else Decimal(amount), T0, "APP", "", loaded)


def test_group_code_trims_unicode_space(spark):
    df = spark.createDataFrame([(" mobile\t",), ("MOBILE",), ("Mobile ",)], "g string")
    assert {r[0] for r in df.select(group_code(F.col("g"))).collect()} == {"MOBILE"}


def test_read_payments_rejects_mistyped_and_missing(spark, tmp_path):
    good = spark.createDataFrame([_row(1, "1.00", T0)], schemas.PAYMENTS)
    bad = good.withColumn("amount", F.col("amount").cast("double"))
    path = str(tmp_path / "bad")
    bad.write.parquet(path)
    with pytest.raises(SchemaMismatch, match="amount"):
        read_payments(spark, path)
    path2 = str(tmp_path / "missing")
    good.drop("loaded_at").write.parquet(path2)
    with pytest.raises(SchemaMismatch, match="loaded_at"):
        read_payments(spark, path2)


def test_feed_rules_and_relanding(spark):
    # Made-up feed lines for the test, covering each rule.
    lines = [
        (1, "f.csv", 1, " 12 ", "mobile", "", "-1.5", "2024-02-29T23:59:59"),
        (2, "f.csv", 1, " 12 ", "mobile", "", "-1.5", "2024-02-29T23:59:59"),  # re-landed
        (3, "f.csv", 2, "1x", "A", "1", "1", "2024-01-01 00:00:00"),
        (4, "f.csv", 3, "1", "  ", "1", "1", "2024-01-01 00:00:00"),
        (5, "f.csv", 4, "1", "A", "-1", "1", "2024-01-01 00:00:00"),
        (6, "f.csv", 5, "1", "A", "1", "1.234", "2024-01-01 00:00:00"),
        (7, "f.csv", 6, "1", "A", "1", "1.2", "2023-02-29 00:00:00"),
        (8, "f.csv", 7, "1", "A", "1", "1.2", "2024-01-01 24:00:00"),
        (9, "g.csv", 1, "1234567890123456789", "A", None, "3", "2024-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(lines, schemas.PAYMENT_FEED)
    parsed = feed.parse_feed(df).collect()
    assert len(parsed) == 1
    p = parsed[0]
    assert (p.feed_line_id, p.client_id, p.group_id, p.event_id, p.amount) == (1, 12, "MOBILE", None, Decimal("-1.50"))
    assert p.event_ts == dt.datetime(2024, 2, 29, 23, 59, 59)
    rej = {r.feed_line_id: r.reason for r in feed.feed_rejects(df).collect()}
    assert rej == {3: "bad_client_id", 4: "bad_group_id", 5: "bad_event_id", 6: "bad_amount",
                   7: "bad_event_ts", 8: "bad_event_ts", 9: "bad_client_id"}
    summary = {r.source_file: r for r in feed.feed_file_summary(df).collect()}
    f = summary["f.csv"]
    assert (f.landed, f.lines, f.relanded, f.valid, f.rejected) == (8, 7, 1, 1, 6)


def test_land_feed_is_idempotent(spark, tmp_path):
    lines = [(1, "f.csv", 1, "12", "A", "5", "1.00", "2024-01-01 00:00:00"),
             (2, "f.csv", 2, "x", "A", "6", "1.00", "2024-01-01 00:00:00")]
    df = spark.createDataFrame(lines, schemas.PAYMENT_FEED)
    log, quarantine = str(tmp_path / "log"), str(tmp_path / "q")
    feed.land_feed(df, log, quarantine)
    feed.land_feed(df, log, quarantine)
    assert spark.read.parquet(log).count() == 1
    assert spark.read.parquet(quarantine).count() == 1


def test_approx_reports_within_bounds(spark, data_root):
    from payfeat import jobs

    p = jobs.payments(spark, f"{data_root}/sf0.01")
    approx = {(r.group_code, r.month): r.clients for r in reports.approx_distinct_clients(p).collect()}
    usable = p.where("client_id is not null and group_id is not null and event_ts is not null")
    exact = usable.groupBy(group_code(F.col("group_id")).alias("g"), F.trunc("event_ts", "month").alias("m")).agg(
        F.count_distinct("client_id").alias("n")
    )
    for r in exact.collect():
        got = approx[(r.g, dt.datetime.combine(r.m, dt.time()))]
        assert got == r.n if r.n <= 100 else abs(got - r.n) <= 0.05 * r.n
    q = reports.approx_amount_quantiles(p).collect()
    amounts = {}
    for r in p.where("group_id is not null and amount is not null").select(group_code(F.col("group_id")).alias("g"), "amount").collect():
        amounts.setdefault(r.g, []).append(r.amount)
    import math

    for r in q:
        vals = sorted(amounts[r.group_code])
        n = len(vals)
        assert r.rows == n
        for qq, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(qq * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n
