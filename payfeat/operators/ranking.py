"""Ranking a client's payment groups against each other.

All ranks are window functions partitioned by the comparison unit, e.g. (client, snapshot):
the partitions are small (one row per group) however skewed the raw log is, because ranks
are taken after aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def min_rank(partition: Sequence[str], order: Column) -> Column:
    """Competition rank: 1 + number of rows ordered strictly before; ties share it (1, 1, 3)."""
    return F.rank().over(Window.partitionBy(*partition).orderBy(order)).cast("bigint")


def masked_dense_rank(partition: Sequence[str], value: str | Column) -> Column:
    """Dense rank, largest first (1, 1, 2), over the non-null, non-zero values only.

    Zero and null values get a null rank and take no rank position, so a zero never pushes a
    negative value down; each statistic is masked on its own.
    """
    v = F.col(value) if isinstance(value, str) else value
    masked = F.nullif(v, F.lit(0))
    ranked = F.dense_rank().over(Window.partitionBy(*partition).orderBy(masked.desc_nulls_last()))
    return F.when(masked.isNotNull(), ranked.cast("bigint"))
