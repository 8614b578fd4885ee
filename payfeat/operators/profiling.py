"""Column profiles and binning of feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payfeat.functions import nan_to_null


def _missing(df: DataFrame, c: str):
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, missing) for each column with at least one null (or NaN in a float column)."""
    counts = df.agg(*[F.count_if(_missing(df, c)).alias(c) for c in df.columns])
    rows = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias("missing")) for c in df.columns])
        ).alias("m")
    ).select("m.*")
    return rows.where(F.col("missing") > 0)


def equal_width_bins(df: DataFrame, column: str, bins: int = 4, prefix: str = "c") -> DataFrame:
    """Label each value by its equal-width, right-closed bin over the column's range.

    With lo, hi the smallest and largest non-null values and w = (hi - lo) / bins, the inner
    edges are lo + j * w; the bin is the number of inner edges strictly below the value, so
    lo is in the first bin, hi in the last and an edge value in the lower bin. Null (and
    NaN) stay null; a constant column is all in the first bin. lo and hi are scalar
    subqueries, evaluated once.
    """
    v = nan_to_null(F.col(column))
    rng = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi"))
    lo = rng.select("lo").scalar()
    hi = rng.select("hi").scalar()
    w = (hi - lo) / F.lit(float(bins))
    below = sum((v > lo + w * F.lit(float(j))).cast("int") for j in range(1, bins))
    label = F.when(v.isNotNull(), F.concat(F.lit(prefix), F.when(hi > lo, below).otherwise(F.lit(0)).cast("string")))
    return df.select("*", label.alias("bin"))
