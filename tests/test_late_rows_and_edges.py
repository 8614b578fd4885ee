"""Rows that arrive late, repeated deliveries, and values at the edge of what doubles and zones hold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payfeat import schemas
from payfeat.functions import epoch_micros, whole_days
from payfeat.plans import selection, stored
from payfeat.sources import feed


def _payments(spark, rows):
    """rows: (event_id, amount, hour at which the row was loaded on one day)."""
    day = dt.datetime(2024, 3, 1)
    full = [(e, 1, "MOBILE", a, day, "APP", None, day + dt.timedelta(hours=h)) for e, a, h in rows]
    names = ["event_id", "client_id", "group_id", "amount", "event_ts", "channel", "purpose", "loaded_at"]
    df = spark.createDataFrame(
        full,
        "event_id long, client_id long, group_id string, amount int, event_ts timestamp_ntz, channel string, purpose string, loaded_at timestamp_ntz",
    )
    assert set(names) == set(schemas.PAYMENTS.fieldNames())
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.PAYMENTS])


def test_rows_loaded_later_on_a_merged_day_are_stored(spark, tmp_path):
    first = [(1, 10, 1), (None, 5, 1)]
    stored.upsert_payments(_payments(spark, first), str(tmp_path))
    table = stored.upsert_payments(_payments(spark, [*first, (2, 20, 5), (1, 11, 6), (None, 6, 7)]), str(tmp_path))
    assert sorted((r.event_id or 0, int(r.amount)) for r in table.read().collect()) == [(0, 5), (0, 6), (1, 11), (2, 20)]


def test_partial_second_delivery_keeps_the_other_lines(spark, tmp_path):
    # Made-up payment lines; the third has a malformed amount.
    lines = [(k, "pay_a.csv", k, "7", "MOBILE", str(k), "x" if k == 3 else "1.50", "2024-03-01 10:00:00") for k in (1, 2, 3)]
    again = [(9, *lines[1][1:])]
    names = "feed_line_id long, source_file string, line_no long, client_id_raw string, group_id_raw string, event_id_raw string, amount_raw string, event_ts_raw string"
    for rows in (lines, again, again):
        feed.land_feed(spark.createDataFrame(rows, names), f"{tmp_path}/log", f"{tmp_path}/rejects")
    assert sorted((r.line_no, r.feed_line_id) for r in spark.read.parquet(f"{tmp_path}/log").collect()) == [(1, 1), (2, 2)]
    assert [r.line_no for r in spark.read.parquet(f"{tmp_path}/rejects").collect()] == [3]


def test_elapsed_time_ignores_daylight_saving_of_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("select timestamp_ntz'2024-03-10 02:30:00' a, timestamp_ntz'2024-03-10 03:30:00' b, timestamp_ntz'2024-03-11 03:00:00' c")
        a, b, days = row.select(epoch_micros(F.col("a")), epoch_micros(F.col("b")), whole_days(F.col("a"), F.col("c"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert b - a == 3_600_000_000 and days == 1
    assert a == int(dt.datetime(2024, 3, 10, 2, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_times_before_1970_count_backwards(spark):
    row = spark.sql("select timestamp_ntz'1969-12-31 23:59:58.5' a")
    assert row.select(epoch_micros(F.col("a"))).first()[0] == -1_500_000


def test_missing_numbers_are_filled_below_very_large_values(spark):
    df = spark.createDataFrame([(1e17,), (2e17,), (None,)], "x double")
    assert sorted(r.x for r in selection.encode_features(df, ["x"], []).collect())[0] < 1e17


def test_two_fits_over_several_partitions_agree(spark, monkeypatch):
    monkeypatch.setattr(selection, "ROWS_PER_FIT_TASK", 100)
    rows = [(k, float(k * 37 % 101), float(k * 17 % 89), int(k * 37 % 101 > 50)) for k in range(400)]

    def scores(parts):
        df = spark.createDataFrame(rows, "row_id long, a double, b double, label int").repartition(parts)
        enc = selection.prepare(df, ["a", "b"], [], "label", "row_id", "row_id", 3, keep=["row_id"])
        model = selection.fit(enc, ["a", "b"], None, selection.default_estimator(max_iter=3))
        return sorted((r.row_id, r.probability) for r in selection.predict(model, enc, ["a", "b"], enc.frame).collect())

    assert scores(3) == scores(7)
