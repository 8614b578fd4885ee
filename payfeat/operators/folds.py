"""Expanding-window cross-validation folds by time order.

With n rows ordered by the order columns, k splits and s = n div (k + 1), fold i (0-based)
tests the s rows from position n - (k - i) * s and trains on every earlier position. The
first n - k * s positions are never tested. The test size can also be given, a gap of rows can be left
out before each test block, and training can be limited to the latest rows. Positions come from ``ordered_index`` (range
partitions with running offsets), so ordering the rows needs no single-task sort, even
when one time value holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payfeat.operators.row_index import ordered_index


@dataclass(frozen=True)
class Folds:
    n: int
    k: int
    size: int
    gap: int = 0
    max_train_size: int | None = None

    def test_start(self, i: int) -> int:
        return self.n - (self.k - i) * self.size

    def train_start(self, i: int) -> int:
        """First training position of fold ``i``: 0 unless ``max_train_size`` cuts it short."""
        end = self.test_start(i) - self.gap
        return 0 if self.max_train_size is None else max(0, end - self.max_train_size)

    def bounds(self):
        """(fold, train_end, test_start, test_end) with half-open position ranges."""
        starts = [(i, self.test_start(i)) for i in range(self.k)]
        return [(i, start - self.gap, start, start + self.size) for i, start in starts]


def plan_folds(n: int, k: int, test_size: int | None = None, gap: int = 0, max_train_size: int | None = None) -> Folds:
    """Folds over ``n`` rows; without ``test_size`` a test block has n div (k + 1) rows."""
    if k < 2:
        raise ValueError("need at least 2 splits")
    if gap < 0 or (max_train_size is not None and max_train_size < 1):
        raise ValueError("gap must not be negative and max_train_size must be at least 1")
    s = n // (k + 1) if test_size is None else test_size
    if s < 1 or n - k * s - gap < 1:
        raise ValueError(f"{n} rows cannot make {k} folds")
    return Folds(n, k, s, gap, max_train_size)


def with_position(df: DataFrame, order_time: str, tiebreak: str, name: str = "position") -> DataFrame:
    """0-based position by (order_time, tiebreak), both ascending with nulls last; unique together."""
    order = [F.col(order_time).asc_nulls_last(), F.col(tiebreak).asc_nulls_last()]
    return ordered_index(df, order, name=name, start=0)


def test_fold(position: Column, folds: Folds) -> Column:
    """The fold whose test block holds ``position``; null for the never-tested first rows."""
    first = folds.n - folds.k * folds.size
    return F.when(position >= F.lit(first), F.floor((position - F.lit(first)) / F.lit(folds.size)).cast("int"))


def time_series_folds(df: DataFrame, order_time: str, tiebreak: str, k: int = 5) -> tuple[DataFrame, Folds]:
    """Rows with ``position`` and ``test_fold``, and the fold plan."""
    positioned = with_position(df, order_time, tiebreak)
    folds = plan_folds(positioned.count(), k)
    return positioned.withColumn("test_fold", test_fold(F.col("position"), folds)), folds


def fold_class_balance(df: DataFrame, order_time: str, tiebreak: str, label: str = "label", k: int = 5) -> DataFrame:
    """Per fold: training and test rows and positives, first and last test time, and whether
    both blocks hold both classes (only then is a score such as ROC AUC defined)."""
    rows, folds = time_series_folds(df, order_time, tiebreak, k)
    per_block = rows.groupBy(F.coalesce(F.col("test_fold"), F.lit(-1)).alias("block")).agg(
        F.count("*").alias("rows"),
        F.sum(F.col(label)).alias("positives"),
        F.min(order_time).alias("first_time"),
        F.max(order_time).alias("last_time"),
    )
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    cum = per_block.select(
        "*",
        F.sum("rows").over(before).alias("train_rows"),
        F.sum("positives").over(before).alias("train_positives"),
    ).where(F.col("block") >= 0)
    scorable = (
        (F.col("train_positives") > 0)
        & (F.col("train_positives") < F.col("train_rows"))
        & (F.col("positives") > 0)
        & (F.col("positives") < F.col("rows"))
    )
    return cum.select(
        F.col("block").cast("int").alias("fold"),
        F.col("train_rows").cast("bigint").alias("train_rows"),
        F.col("train_positives").cast("bigint").alias("train_positives"),
        F.col("rows").cast("bigint").alias("test_rows"),
        F.col("positives").cast("bigint").alias("test_positives"),
        F.col("first_time").alias("first_test_time"),
        F.col("last_time").alias("last_test_time"),
        scorable.alias("scorable"),
    )
