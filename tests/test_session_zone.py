"""Jobs over zone-less times give the same rows whatever the session's time zone is."""

import datetime as dt
import random

import pytest

from payfeat.operators.snapshots import calendar, pair_with_dates
from payfeat.plans import training
from tests.helpers import dates_df, payments_df

DATES = ["2024-03-11 00:00:00", "2024-07-01 00:00:00", "2024-07-01 12:00:00", "2024-11-04 00:00:00"]


def _payments(spark):
    rng = random.Random(3)
    rows = []
    for k in range(400):
        # Many times lie exactly on or next to a window's edge.
        t = dt.datetime.fromisoformat(rng.choice(DATES)) + dt.timedelta(days=rng.choice([-181, -180, -30, 0, 4, 5, 6]), hours=rng.choice([0, 0, 1, 23]))
        loaded = t + dt.timedelta(hours=rng.choice([0, 2, 50]))
        rows.append((rng.randrange(9), rng.choice("AB"), k, k, t.isoformat(" "), loaded.isoformat(" ")))
    return payments_df(spark, [*rows, (1, "A", 9999, 1, None)])


@pytest.fixture
def zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda name: spark.conf.set("spark.sql.session.timeZone", name)
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", ["UTC", "America/New_York", "Asia/Tokyo"])
@pytest.mark.parametrize("lo, hi", [(-180, 0), (0, 5), (-200, -150)])
def test_pairs_match_plain_comparison(spark, zone, name, lo, hi):
    zone(name)
    p = _payments(spark)
    times = [dt.datetime.fromisoformat(d) for d in DATES]
    day = dt.timedelta(days=1)
    expected = sorted((r.event_id, t) for r in p.collect() for t in times if r.event_ts and t + lo * day < r.event_ts <= t + hi * day)
    found = pair_with_dates(p, calendar(dates_df(spark, DATES)), lo, hi)
    assert found.columns == [*p.columns, "target_date"]
    assert sorted((r.event_id, r.target_date) for r in found.collect()) == expected


@pytest.mark.parametrize("known", [False, True])
def test_training_set_is_the_same_in_every_zone(spark, zone, known):
    found = []
    for name in ("UTC", "America/New_York", "Asia/Tokyo"):
        zone(name)
        rows = training.training_set(_payments(spark), dates_df(spark, DATES), known_at_snapshot=known)
        found.append(sorted(map(tuple, rows.collect())))
    assert found[0] and any(r[11] for r in found[0])
    assert found[0] == found[1] == found[2]
