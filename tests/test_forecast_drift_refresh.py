"""The group forecast, feature drift and the refresh of stored snapshot dates."""

from __future__ import annotations

import random
import tempfile

import pytest
from payfeat.operators.drift import feature_drift
from payfeat.plans import stored
from tests.helpers import dates_df, payments_df, ts


def test_drift_equals_brute_force(spark):
    rng = random.Random(4)
    days = ["2024-01-01", "2024-01-15", "2024-02-01"]
    rows = [(ts(rng.choice(days)), rng.choice([None, float("nan"), 0.0, -0.0, 1.5, 2.0, -3.0, 7.0]), 1.0) for _ in range(300)]
    rows += [(ts("2024-03-01"), None, 2.0)]
    got = feature_drift(spark.createDataFrame(rows, "obs_time timestamp_ntz, a double, b double"), ["a", "b"]).collect()
    assert len(got) == 6
    for r in got:
        at = 1 if r["feature"] == "a" else 2
        present = [(x[0], x[at]) for x in rows if x[at] is not None and x[at] == x[at]]
        new = [v for t, v in present if t == r["obs_time"]]
        old = [v for t, v in present if t < r["obs_time"]]
        assert (r["new_values"], r["earlier_values"]) == (len(new), len(old))
        share = lambda values, v: sum(x <= v for x in values) / len(values)
        want = max(abs(share(new, v) - share(old, v)) for v in new + old) if new and old else None
        assert r["drift"] == (None if want is None else pytest.approx(want))


def test_late_payments_refresh_stored_dates(spark):
    log = [(1, "A", 1, 5, "2024-01-20"), (1, "A", 2, 5, "2024-03-20")]
    dates = dates_df(spark, ["2020-01-01", "2024-02-01", "2024-04-01"])
    root = tempfile.mkdtemp(prefix="payfeat-test-")
    target = lambda df: {r["target_date"]: r["target"] for r in df.collect()}
    assert target(stored.extend_training_set(payments_df(spark, log), dates, root)) == {ts("2024-02-01"): 0, ts("2024-04-01"): 0}
    runs = spark.read.parquet(f"{root}/_log").count()
    late = payments_df(spark, log + [(1, "A", 3, 5, "2024-04-03")])
    assert target(stored.extend_training_set(late, dates, root)) == {ts("2024-02-01"): 0, ts("2024-04-01"): 1}
    assert spark.read.parquet(f"{root}/_log").count() == runs + 1
    stored.extend_training_set(late, dates, root)
    assert spark.read.parquet(f"{root}/_log").count() == runs + 1
