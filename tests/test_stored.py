import datetime as dt
import tempfile
from collections import Counter
from decimal import Decimal

import pytest

from payfeat import schemas
from payfeat.plans import stored, training
from tests.helpers import dates_df, payments_df


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _fresh():
    return tempfile.mkdtemp(prefix="payfeat-test-")


PAY = [
    (1, "A", 1, 10, "2024-06-20 00:00:00"),
    (1, "B", 2, 20, "2024-06-25 00:00:00"),
    (1, "A", 3, 5, "2024-07-03 00:00:00"),
    (2, "A", 4, 7, "2024-07-10 00:00:00"),
    (2, "C", 5, 1, "2024-07-14 00:00:00"),
]
DATES = ["2024-07-01 00:00:00", "2024-07-08 00:00:00", "2024-07-15 00:00:00", "2024-07-15 00:00:00"]


def test_roundtrip_keeps_rows_and_types(spark):
    p, d = payments_df(spark, PAY), dates_df(spark, DATES)
    path = _fresh() + "/ts"
    back = stored.training_set_roundtrip(p, d, path)
    direct = training.training_set(p, d)
    assert back.dtypes == direct.dtypes
    first = _rows(back)
    again = stored.training_set_roundtrip(p, d, path)  # replaces, does not append
    assert first == _rows(direct) == _rows(again)


def test_snapshot_batches_resume(spark):
    p, d = payments_df(spark, PAY), dates_df(spark, DATES)
    root = _fresh()
    part = stored.build_snapshot_batches(p, d, root, max_batches=1)  # stopped after one date
    assert {r.target_date for r in part.collect()} == {dt.datetime(2024, 7, 1)}
    full = stored.build_snapshot_batches(p, d, root)
    assert _rows(full) == _rows(training.training_set(p, d))
    assert _rows(stored.build_snapshot_batches(p, d, root)) == _rows(full)  # nothing rebuilt or doubled


def _log(spark):
    t = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(60):
        loaded = t + dt.timedelta(days=i % 9, hours=i)
        rows.append((i % 25, 1, "A", Decimal(i), t, "APP", "", loaded))  # re-sent events, later loads win
    rows.append((None, 1, "A", Decimal(1), t, "APP", "", t))
    rows.append((None, 1, "A", Decimal(1), t, "APP", "", t))
    return spark.createDataFrame(rows, schemas.PAYMENTS)


def _files(root):
    import os

    out = {}
    for folder in sorted(os.listdir(f"{root}/data")):
        if folder.startswith("_bucket="):
            out[folder] = sorted(f for f in os.listdir(f"{root}/data/{folder}") if f.endswith(".parquet"))
    return out


def test_merge_steps_grow_with_the_table():
    steps = stored.growing_steps([(k, "10:x") for k in range(100)], stored=0, at_least=3)
    assert [len(step) for step in steps] == [3, 3, 6, 12, 24, 48, 4]
    assert [len(step) for step in stored.growing_steps([(k, "10:x") for k in range(4)], stored=900, at_least=3)] == [4]
