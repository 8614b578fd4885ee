import datetime as dt
from decimal import Decimal

import pytest

from payfeat.operators import snapshots
from payfeat.operators.snapshots import calendar
from payfeat.plans import training
from tests.helpers import dates_df, payments_df, rows_by

# One snapshot at 2024-07-01 with rows on every window edge.
GOLDEN = [
    (1, "A", 1, 999, "2024-01-03 00:00:00"),  # exactly T - 180 d: out
    (1, "A", 2, 60, "2024-01-03 00:00:01"),  # just inside
    (1, "A", 3, 40, "2024-07-01 00:00:00"),  # exactly T: history
    (1, "B", 4, 100, "2024-06-30 12:00:00"),  # zero whole days
    (1, "B", 5, 7, "2024-07-06 00:00:00"),  # exactly T + 5 d: label
    (1, "C", 6, None, "2024-06-01 00:00:00"),  # only null amounts: total 0
    (1, "C", 7, 7, "2024-07-06 00:00:01"),  # past the horizon
    (1, "D", None, -5, "2024-06-21 00:00:00"),  # count 0, still a row
    (1, "E", 9, 50, "2024-07-02 00:00:00"),  # future only: no row
    (1, None, 10, 500, "2024-06-15 00:00:00"),  # null group: no row
    (None, "A", 11, 500, "2024-06-15 00:00:00"),  # null client: dropped
    (2, "A", 12, 10, "2024-07-03 00:00:00"),  # no history for client 2
    (1, "A", 13, 500, None),  # null time: in no window
]

EXPECTED = {
    # group: total, count, last, days, rank_sum, rank_freq, rank_recency, target
    "A": (100, 2, "2024-07-01 00:00:00", 0, 1, 1, 1, 0),
    "B": (100, 1, "2024-06-30 12:00:00", 0, 1, 2, 1, 1),
    "C": (0, 1, "2024-06-01 00:00:00", 30, 3, 2, 4, 0),
    "D": (-5, 0, "2024-06-21 00:00:00", 10, 4, 4, 3, 0),
}


def test_golden_training_rows(spark):
    p = payments_df(spark, GOLDEN)
    d = dates_df(spark, ["2024-07-01 00:00:00", "2024-07-01 00:00:00"])  # listed twice
    out = training.training_set(p, d)
    assert out.columns == training.TRAINING_COLUMNS
    got = rows_by(out, "group_id")
    assert set(got) == {("A",), ("B",), ("C",), ("D",)}
    for g, (total, count, last, days, rs, rf, rr, target) in EXPECTED.items():
        r = got[(g,)]
        assert r["client_id"] == 1
        assert r["target_date"] == dt.datetime(2024, 7, 1)
        assert r["total_amount"] == Decimal(total)
        assert r["payment_count"] == count
        assert r["last_payment_date"] == dt.datetime.fromisoformat(last)
        assert r["days_since_last"] == days
        assert (r["rank_sum"], r["rank_freq"], r["rank_recency"]) == (rs, rf, rr)
        assert r["sum_score"] == pytest.approx(1 / (rs + 60))
        assert r["freq_score"] == pytest.approx(1 / (rf + 60))
        assert r["recency_score"] == pytest.approx(1 / (rr + 60))
        assert r["target"] == target


def test_training_set_types(spark):
    p = payments_df(spark, GOLDEN)
    d = dates_df(spark, ["2024-07-01 00:00:00"])
    types = dict(training.training_set(p, d).dtypes)
    assert types == {
        "group_id": "string",
        "total_amount": "decimal(28,2)",
        "payment_count": "bigint",
        "last_payment_date": "timestamp_ntz",
        "days_since_last": "bigint",
        "rank_sum": "bigint",
        "rank_freq": "bigint",
        "rank_recency": "bigint",
        "sum_score": "double",
        "freq_score": "double",
        "recency_score": "double",
        "target": "int",
        "client_id": "bigint",
        "target_date": "timestamp_ntz",
    }


def test_empty_calendar_keeps_schema(spark):
    p = payments_df(spark, GOLDEN)
    d = dates_df(spark, [])
    out = training.training_set(p, d)
    assert out.columns == training.TRAINING_COLUMNS
    assert out.count() == 0


def test_as_known_uses_loaded_rows_only(spark):
    rows = [
        (1, "A", 1, 10, "2024-06-20 00:00:00", "2024-06-20 01:00:00"),
        (1, "A", 2, 20, "2024-06-25 00:00:00", "2024-07-10 00:00:00"),  # loaded after T
        (1, "B", 3, 30, "2024-06-26 00:00:00", "2024-07-15 00:00:00"),  # only late history
        (1, "B", 4, 5, "2024-07-03 00:00:00", "2024-09-01 00:00:00"),  # late label still counts
    ]
    p = payments_df(spark, rows)
    d = dates_df(spark, ["2024-07-01 00:00:00"])
    got = rows_by(training.training_set(p, d, known_at_snapshot=True), "group_id")
    assert set(got) == {("A",)}
    assert got[("A",)]["total_amount"] == Decimal(10)
    full = rows_by(training.training_set(p, d), "group_id")
    assert full[("B",)]["target"] == 1


def test_features_ignore_rows_after_snapshot(spark):
    base = [r for r in GOLDEN]
    later = base + [(1, "A", 99, 12345, "2024-07-03 00:00:00"), (1, "F", 98, 1, "2024-08-01 00:00:00")]
    d = dates_df(spark, ["2024-07-01 00:00:00"])
    cols = ["group_id", "total_amount", "payment_count", "days_since_last", "rank_sum", "rank_freq", "rank_recency"]
    a = training.training_set(payments_df(spark, base), d).select(*cols)
    b = training.training_set(payments_df(spark, later), d).select(*cols)
    assert sorted(a.collect()) == sorted(b.collect())


def test_calendar_counts_distinct(spark):
    cal = calendar(dates_df(spark, ["2024-07-01 00:00:00", "2024-07-01 00:00:00", "2024-07-15 00:00:00"]))
    assert cal.times == (dt.datetime(2024, 7, 1), dt.datetime(2024, 7, 15))


@pytest.mark.parametrize("batch_months", [1, 3, 12])
def test_batched_union_equals_one_build(spark, batch_months):
    rows = GOLDEN + [
        (1, "A", 20, 30, "2024-09-15 10:00:00"),
        (1, "B", 21, 30, "2024-09-30 23:59:59"),  # exactly the later snapshot
        (2, "B", 22, 5, "2024-10-02 00:00:00"),  # label of the later snapshot only
        (2, "B", 22, 5, "2024-10-02 00:00:00"),  # repeated row counts twice
    ]
    p = payments_df(spark, rows)
    # Snapshots in three different quarters, one listed twice.
    d = dates_df(
        spark,
        ["2024-07-01 00:00:00", "2024-09-30 23:59:59", "2024-09-30 23:59:59", "2024-03-31 00:00:00"],
    )
    whole = training.training_set(p, d)
    batched = training.training_set_in_batches(p, d, batch_months=batch_months)
    assert batched.columns == whole.columns
    assert sorted(batched.collect()) == sorted(whole.collect())
    assert batched.count() == whole.count() > 0


def test_batched_union_rejects_empty_batches(spark):
    p = payments_df(spark, GOLDEN)
    with pytest.raises(ValueError):
        training.training_set_in_batches(p, dates_df(spark, ["2024-07-01 00:00:00"]), batch_months=0)


def test_top_group_hits(spark):
    p = payments_df(
        spark,
        [
            (1, "A", 1, 90, "2024-06-30"),  # top group of client 1, paid again
            (1, "B", 2, 10, "2024-06-01"),
            (1, "A", 3, 5, "2024-07-02"),
            (2, "A", 4, 90, "2024-06-30"),  # client 2 pays its other group
            (2, "B", 5, 10, "2024-06-01"),
            (2, "B", 6, 5, "2024-07-02"),
            (3, "A", 7, 5, "2024-06-02"),  # client 3 pays nothing
            (4, "A", 8, 5, "2024-06-02"),  # both groups of client 4 are top
            (4, "B", 9, 5, "2024-06-02"),
            (4, "B", 10, 5, "2024-07-06"),
        ],
    )
    got = rows_by(training.top_group_hits(p, dates_df(spark, ["2024-07-01", "2020-01-01", "2024-07-01"])), "target_date")
    assert len(got) == 2
    some, none = got[(dt.datetime(2024, 7, 1),)], got[(dt.datetime(2020, 1, 1),)]
    assert (some["clients"], some["paying_clients"], some["hits"]) == (4, 3, 2)
    assert some["hit_rate"] == pytest.approx(2 / 3)
    assert (none["clients"], none["paying_clients"], none["hits"], none["hit_rate"]) == (0, 0, 0, None)


def test_snapshots_within_a_day_and_loads_at_the_edges(spark):
    rows = [
        (1, "A", 1, 10, "2024-06-30 09:00:00", "2024-07-01 06:00:00"),
        (1, "A", 2, 20, "2024-07-01 06:00:00", "2024-07-01 18:30:00"),
        (1, "A", 3, 40, "2024-07-01 06:00:01", "2024-07-01 06:00:01"),
        (1, "A", 4, 80, "2024-07-06 18:30:00", "2025-01-01 00:00:00"),
        (1, "A", 5, 160, "2024-01-03 06:00:00", "2024-01-03 06:00:00"),
    ]
    dates = dates_df(spark, ["2024-07-01 06:00:00", "2024-07-01 18:30:00"])
    early, late = (dt.datetime(2024, 7, 1, 6), dt.datetime(2024, 7, 1, 18, 30))
    found = lambda known: {
        r["target_date"]: (int(r["total_amount"]), r["payment_count"], r["target"])
        for r in training.training_set(payments_df(spark, rows), dates, known_at_snapshot=known).collect()
    }
    assert found(False) == {early: (30, 2, 1), late: (70, 3, 1)}
    assert found(True) == {early: (10, 1, 1), late: (70, 3, 1)}


def test_tasks_follow_the_rows_repeated_for_each_date(spark, monkeypatch):
    monkeypatch.setattr(snapshots, "PAIRS_PER_TASK", 2)
    log = payments_df(spark, [(c, "A", c, "1.00", "2024-05-01") for c in range(20)])
    out = training.group_features(log, dates_df(spark, ["2024-06-01", "2024-06-11", "2024-06-21"]))
    assert "hashpartitioning(client_id" in (plan := out._jdf.queryExecution().executedPlan().toString())
    assert ", 30), REPARTITION_BY_NUM" in plan
    assert out.count() == 60


def test_tasks_that_add_up_payments_follow_their_number(spark, monkeypatch):
    monkeypatch.setattr(snapshots, "SUMS_PER_TASK", 4)
    rows = [(k % 7, "AB"[k % 2], k, k, "2024-06-15 00:00:00") for k in range(200)]
    features = training.group_features(payments_df(spark, rows), dates_df(spark, ["2024-07-01"]))
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert any("hashpartitioning(client_id" in line and ", 50)" in line for line in plan.splitlines())
    assert sum(r.payment_count for r in features.collect()) == 200
