"""Categories as the label rate of their earlier rows, for columns with any number of values.

An index of all values does not fit columns such as the client. The label rate does, but must not see the
row's own label, nor labels that were still open: only rows at least ``gap_days`` earlier count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payfeat.functions import epoch_micros

_DAY_US = 86_400_000_000


def smoothed_rate(positives: Column, rows: Column) -> Column:
    """(positives + 0.5) / (rows + 1): 0.5 for a value that was not seen before."""
    return (F.coalesce(positives, F.lit(0)) + 0.5) / (F.coalesce(rows, F.lit(0)) + 1.0)


def add_earlier_label_rate(df: DataFrame, column: str, name: str, label: str, time: str, gap_days: int = 5) -> DataFrame:
    """``df`` with ``name``: the smoothed label rate of rows with the same value of ``column`` and a ``time``
    at least ``gap_days`` earlier.

    Null is a value of its own, and so is a null time, which is later than nothing. Rows are counted per
    value and time before anything is shuffled, and running totals go over these counts alone.
    """
    counts = df.groupBy(F.col(column).alias("_value"), F.col(time).alias("_time")).agg(
        F.count("*").alias("_rows"), F.sum(F.col(label).cast("long")).alias("_positives")
    )
    known = counts.where(F.col("_time").isNotNull()).withColumn("_at", epoch_micros(F.col("_time")))
    earlier = Window.partitionBy("_value").orderBy("_at").rangeBetween(Window.unboundedPreceding, -gap_days * _DAY_US)
    rate = smoothed_rate(F.sum("_positives").over(earlier), F.sum("_rows").over(earlier))
    rates = known.select("_value", "_time", rate.alias("_rate"))
    joined = df.join(rates, F.col(column).eqNullSafe(F.col("_value")) & (F.col(time) == F.col("_time")), "left")
    return joined.select(*[df[c] for c in df.columns], F.coalesce("_rate", F.lit(0.5)).alias(name))
