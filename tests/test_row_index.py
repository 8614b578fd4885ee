import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from payfeat.operators.row_index import ordered_index


def _rows():
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(1200):
        # Client 1 holds about a third of the rows, many of them at one time.
        client = 1 if i % 3 == 0 else (None if i % 97 == 0 else 2 + i % 40)
        t = base if (client == 1 and i % 2 == 0) else base + dt.timedelta(minutes=(i * 37) % 5000)
        rows.append((i, client, t))
    return rows


def _brute(rows):
    by_client = defaultdict(list)
    for r in rows:
        by_client[r[1]].append(r)
    out = {}
    for group in by_client.values():
        for pos, r in enumerate(sorted(group, key=lambda r: (r[2], r[0])), start=1):
            out[r[0]] = pos
    return out


def test_partitioned_positions_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, client long, t timestamp_ntz").repartition(6)
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # runs cross batches
    try:
        out = ordered_index(df, [F.col("t").asc(), F.col("id").asc()], name="seq", start=1, partition=["client"])
        got = {r.id: r.seq for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert out.columns == ["id", "client", "t", "seq"]
    assert got == _brute(rows)


def test_global_positions_with_repeated_rows(spark):
    rows = [(i % 50, dt.datetime(2024, 1, 1)) for i in range(300)]  # each row six times
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz")
    out = ordered_index(df, [F.col("t").asc(), F.col("k").asc()], name="pos")
    got = sorted((r.k, r.pos) for r in out.collect())
    assert sorted(p for _, p in got) == list(range(300))
    for k in range(50):
        assert sorted(p for kk, p in got if kk == k) == list(range(k * 6, k * 6 + 6))
