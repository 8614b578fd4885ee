"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from payfeat import schemas


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    return dt.datetime.fromisoformat(text)


def payments_df(spark, rows):
    """rows: (client_id, group_id, event_id, amount, event_ts[, loaded_at]) with text times."""
    out = []
    for r in rows:
        client, group, eid, amount, when = r[:5]
        loaded = r[5] if len(r) > 5 else when or "2030-01-01"
        out.append(
            (
                eid,
                client,
                group,
                None if amount is None else Decimal(str(amount)),
                ts(when),
                "APP",
                "",
                ts(loaded),
            )
        )
    return spark.createDataFrame(out, schemas.PAYMENTS)


def dates_df(spark, texts):
    return spark.createDataFrame([(ts(t),) for t in texts], schemas.SNAPSHOT_DATES)


def rows_by(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def ntz_schema(*fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])
