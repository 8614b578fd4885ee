"""Distributed row numbering without a single-task sort.

``row_number()`` over a window moves a whole window partition (or, with no partition, the
whole table) into one task, so one busy client or one heavy timestamp would be numbered by a
single task. ``ordered_index`` instead range-partitions the rows on the full ordering, with
bounds from a sample, so a heavy value is split by the later order columns over many tasks;
each range is sorted locally and positions are local positions plus small, broadcast
offset tables.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payfeat.sources.tables import work_root


def _range_tagged(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, tagged with partition id ``_pid`` and a
    per-partition increasing ``_mid``, stored once as a checkpoint so the ranges stay fixed."""
    spark = df.sparkSession
    work_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )


def _positions_within_groups(batches):
    """Arrow batches of one sorted partition -> the same batches plus ``_local``, the 0-based
    position of each row within its run of equal ``_gk`` (runs continue across batches)."""
    last, run = None, 0
    for batch in batches:
        n = batch.num_rows
        keys = batch.column("_gk").to_numpy(zero_copy_only=False)
        idx = np.arange(n, dtype=np.int64)
        starts = np.empty(n, dtype=bool)
        if n:
            starts[0] = keys[0] != last
            starts[1:] = keys[1:] != keys[:-1]
        start_at = np.maximum.accumulate(np.where(starts, idx, -1)) if n else idx
        local = np.where(start_at >= 0, idx - start_at, run + idx)
        if n:
            last = keys[-1]
            run = int(local[-1]) + 1
        yield batch.append_column("_local", pa.array(local, pa.int64()))


def ordered_index(
    df: DataFrame, order: Sequence[Column], name: str = "position", start: int = 0, partition: Sequence[str] = ()
) -> DataFrame:
    """Add ``name``: the position (from ``start``) of each row in ``order``, within
    ``partition`` when given (null partition values form one group).

    The partition and order columns must be unique together, so the numbering is well
    defined. Rows are range-partitioned on (partition, order) with bounds from a sample, so
    a heavy partition value or a heavy leading order value is split over many tasks. Each
    range is sorted and stored once as a checkpoint. Without ``partition`` the per-range row
    counts (one row per range) give running offsets that are broadcast. With ``partition``,
    each range numbers its runs of equal partition values in one streaming pass over Arrow
    batches, and only a group that began in an earlier range needs an offset: at most one
    group per range, so that table too is bounded by the range count and broadcast.
    """
    order = list(order)
    part = list(partition)
    if not part:
        tagged = _range_tagged(df, order)
        counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
        earlier = F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
        offsets = counts.select("_pid", F.coalesce(earlier, F.lit(0)).alias("_offset"))
        local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
        joined = tagged.join(F.broadcast(offsets), "_pid")
        return joined.select(
            *[tagged[c] for c in df.columns],
            (F.col("_offset") + local + F.lit(start)).cast("bigint").alias(name),
        )
    keyed = df.withColumn("_gk", F.to_json(F.struct(*[F.col(c) for c in part])))
    tagged = _range_tagged(keyed, [F.col(c).asc_nulls_last() for c in part] + order)
    schema = T.StructType(tagged.schema.fields + [T.StructField("_local", T.LongType(), False)])
    local = tagged.mapInArrow(_positions_within_groups, schema)
    counts = tagged.groupBy("_pid", "_gk").agg(F.count("*").alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("_gk").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_pid", "_gk", earlier.alias("_offset")).where(F.col("_offset") > 0)
    joined = local.join(F.broadcast(offsets), ["_pid", "_gk"], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + F.lit(start)).cast("bigint").alias(name),
    )
