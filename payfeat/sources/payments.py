"""The payment log and the snapshot calendar.

``as_payments`` maps any table onto the canonical payment columns, so the training-set and
rank jobs run on logs whose columns are named differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payfeat import schemas
from payfeat.sources.tables import read_declared


def read_payments(spark: SparkSession, path: str) -> DataFrame:
    """The payment log with its declared schema; fails on a missing or mistyped column."""
    return read_declared(spark, path, schemas.PAYMENTS)


def read_snapshot_dates(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, schemas.SNAPSHOT_DATES)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_payments(
    df: DataFrame,
    client: str | Column = "client_id",
    group: str | Column = "group_id",
    event_id: str | Column = "event_id",
    amount: str | Column = "amount",
    ts: str | Column = "event_ts",
    extra: dict[str, str | Column] | None = None,
) -> DataFrame:
    """Project ``df`` onto the canonical payment columns.

    Arguments name a source column or give an expression; a text timestamp can be passed
    as ``F.to_timestamp_ntz(col)``, which fails on malformed text under ANSI mode.
    """
    cols = [
        _col(client).alias("client_id"),
        _col(group).alias("group_id"),
        _col(event_id).alias("event_id"),
        _col(amount).alias("amount"),
        _col(ts).alias("event_ts"),
    ]
    for name, c in (extra or {}).items():
        cols.append(_col(c).alias(name))
    return df.select(*cols)
