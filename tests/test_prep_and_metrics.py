import math

import pytest
from pyspark.sql import functions as F

from payfeat.operators import folds, profiling, sampling


def test_sample_size_rounds_half_to_even():
    assert sampling.sample_size(10, 0.15) == 2  # 1.5 -> 2
    assert sampling.sample_size(30, 0.15) == 4  # 4.5 -> 4
    assert sampling.sample_size(500, 0.15) == 75
    assert sampling.sample_size(0, 0.15) == 0


@pytest.mark.parametrize("limit", [sampling.DIRECT_LIMIT, 7])
def test_exact_sample_size_seed_and_spread(spark, monkeypatch, limit):
    monkeypatch.setattr(sampling, "DIRECT_LIMIT", limit)
    df = spark.range(0, 2001).withColumnRenamed("id", "row_id")
    a = {r.row_id for r in sampling.exact_sample(df, 0.15, seed=1).collect()}
    b = {r.row_id for r in sampling.exact_sample(df, 0.15, seed=1).collect()}
    c = {r.row_id for r in sampling.exact_sample(df, 0.15, seed=2).collect()}
    assert len(a) == sampling.sample_size(2001, 0.15) == 300
    assert a == b and a != c
    # Picks are spread over the range, not a prefix.
    assert min(a) < 200 and max(a) > 1800


def test_exact_sample_matches_sorted_hash(spark, monkeypatch):
    monkeypatch.setattr(sampling, "DIRECT_LIMIT", 5)
    df = spark.range(0, 700).withColumnRenamed("id", "row_id")
    hashed = df.select("row_id", sampling.seeded_hash("row_id", 9).alias("h")).collect()
    expected = {r.row_id for r in sorted(hashed, key=lambda r: (r.h, r.row_id))[:105]}
    got = {r.row_id for r in sampling.exact_sample(df, 0.15, seed=9).collect()}
    assert got == expected


def test_mask_values_counts_and_independence(spark):
    df = spark.range(0, 1000).select(
        F.col("id").alias("row_id"), (F.col("id") * 0.5).alias("a"), F.col("id").cast("string").alias("b")
    )
    out = sampling.mask_values(df, {"a": 53, "b": 50}, 0.15)
    rows = out.collect()
    na = {r.row_id for r in rows if r.a is None}
    nb = {r.row_id for r in rows if r.b is None}
    assert len(na) == len(nb) == 150 and na != nb
    assert all(r.a == r.row_id * 0.5 for r in rows if r.a is not None)


def test_equal_width_bins_golden(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([0.0, 1.0, 1.5, 2.0, 3.0, 4.0, None, float("nan")])], "row_id long, x double")
    got = {r.row_id: r.bin for r in profiling.equal_width_bins(df, "x").collect()}
    assert [got[i] for i in range(8)] == ["c0", "c0", "c1", "c1", "c2", "c3", None, None]
    const = spark.createDataFrame([(0, 5.0), (1, 5.0)], "row_id long, x double")
    assert {r.bin for r in profiling.equal_width_bins(const, "x").collect()} == {"c0"}


def test_null_profile_counts_nan(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, float("nan"), None), (3, 1.0, "b")], "id long, x double, s string")
    got = {r.column_name: r.missing for r in profiling.null_profile(df).collect()}
    assert got == {"x": 2, "s": 1}


def test_fold_plan_golden():
    f = folds.plan_folds(500, 5)
    assert [(b[2], b[3]) for b in f.bounds()] == [(85, 168), (168, 251), (251, 334), (334, 417), (417, 500)]


def test_positions_ignore_partitioning(spark):
    import datetime as dt

    rows = [(i, dt.datetime(2024, 1, 1 + (i * 7) % 20, (i * 5) % 24)) for i in range(300)]
    df = spark.createDataFrame(rows, "row_id long, obs_time timestamp_ntz")
    a = folds.with_position(df.repartition(7), "obs_time", "row_id").collect()
    expect = {r[0]: p for p, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert {r.row_id: r.position for r in a} == expect


def test_positions_with_one_heavy_time(spark):
    import datetime as dt

    heavy = dt.datetime(2024, 3, 1)
    rows = [(i, heavy if i % 3 == 0 else dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)) for i in range(900)]
    df = spark.createDataFrame(rows, "row_id long, obs_time timestamp_ntz")
    got = folds.with_position(df.repartition(5), "obs_time", "row_id")
    expect = {r[0]: p for p, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert {r.row_id: r.position for r in got.collect()} == expect
    assert got.count() == 900


def _scores(spark, rows):
    return spark.createDataFrame(rows, "g string, label int, probability double, prediction int")
