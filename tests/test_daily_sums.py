import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from payfeat.plans import daily_sums, training
from tests.helpers import dates_df, payments_df

DATES = ["2024-03-04 00:00:00", "2024-07-01 00:00:00", "2024-11-04 00:00:00", "2024-11-04 00:00:00"]


def _log(n, seed=1, first=dt.datetime(2023, 10, 1), days=420):
    """Payments that are often exactly at midnight and sometimes loaded months later."""
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        t = first + dt.timedelta(days=rng.randrange(days), seconds=rng.choice([0, 0, 1, 40_000, 86_399]))
        loaded = t + dt.timedelta(days=rng.choice([0, 0, 1, 70]))
        rows.append((rng.choice([None, 1, 2, 3]), rng.choice(["A", "B ", None]), None if k % 9 == 0 else k, None if k % 7 == 0 else k - 50, t.isoformat(" "), loaded.isoformat(" ")))
    return rows


def _same(found, expected):
    assert found.dtypes == expected.dtypes
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="payfeat-test-")


def test_equals_a_full_build_and_follows_the_log(spark, root):
    rows = _log(500)
    start, dates = payments_df(spark, rows), dates_df(spark, DATES[:2])
    _same(daily_sums.keep_training_set(start, dates, root), training.training_set(start, dates))
    # A new date, a new month and a late payment for an old date.
    late = [(1, "A", 9001, 77, "2024-02-29 12:00:00", "2024-12-30 00:00:00"), (2, "C", 9002, 5, "2024-11-05 00:00:00", "2024-12-30 00:00:00")]
    grown, more = payments_df(spark, rows + late), dates_df(spark, DATES)
    _same(daily_sums.keep_training_set(grown, more, root), training.training_set(grown, more))


def test_only_new_rows_and_touched_dates_are_read(spark, root, monkeypatch):
    rows = _log(300)
    payments, dates = payments_df(spark, rows), dates_df(spark, DATES)
    daily_sums.keep_training_set(payments, dates, root)
    daily = daily_sums.DailySums(spark, f"{root}/daily")
    assert daily.update(payments) == []
    late = payments_df(spark, [*rows, (1, "A", 9001, 77, "2024-10-30 12:00:00", "2025-01-30 00:00:00")])
    built = []
    features = training.features_of_days
    monkeypatch.setattr(training, "features_of_days", lambda sums, some, *a: built.extend([sums, some]) or features(sums, some, *a))
    _same(daily_sums.keep_training_set(late, dates, root), training.training_set(late, dates))
    sums, some = built
    assert [r.target_date for r in some.collect()] == [dt.datetime(2024, 11, 4)]
    assert sums.agg(F.min("day")).first()[0] >= dt.date(2024, 5, 8)
    built.clear()
    daily_sums.keep_training_set(late, dates, root)
    assert not built


def test_a_stopped_update_is_done_again(spark, root, monkeypatch):
    payments, dates = payments_df(spark, _log(200)), dates_df(spark, DATES)
    with monkeypatch.context() as m:
        m.setattr(daily_sums.CommitLog, "record", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            daily_sums.keep_training_set(payments, dates, root)
    _same(daily_sums.keep_training_set(payments, dates, root), training.training_set(payments, dates))


def test_empty_tables_and_other_times(spark, root):
    payments, dates = payments_df(spark, _log(50)), dates_df(spark, DATES)
    assert daily_sums.keep_training_set(payments.limit(0), dates, root).count() == 0
    assert daily_sums.keep_training_set(payments, dates.limit(0), root).count() == 0
    with pytest.raises(ValueError):
        daily_sums.keep_training_set(payments, dates_df(spark, ["2024-07-01 12:00:00"]), root)
