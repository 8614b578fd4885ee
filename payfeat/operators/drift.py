"""How far the values of numeric features move from one snapshot to the next.

The measure is the two-sample Kolmogorov-Smirnov distance between a snapshot's values and all
earlier ones. Rows are first counted per feature, value and time, then split into ranges of values,
so neither a busy snapshot nor a frequent value lands in one task. Each range continues the running
counts of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfeat.functions import nan_to_null
from payfeat.sources.tables import work_root


def feature_drift(rows: DataFrame, features: Sequence[str], time: str = "obs_time") -> DataFrame:
    """Per distinct ``time`` but the first, and per feature: ``new_values``, ``earlier_values`` and ``drift``.

    ``drift`` is the largest difference, over all values v, between the shares of new and of earlier
    values up to v; null if either side has no values. Nulls and NaN are no values. The driver holds
    one count per range, feature and time.
    """
    spark = rows.sparkSession
    work_root(spark)
    times = sorted(r[0] for r in rows.select(time).where(F.col(time).isNotNull()).distinct().collect())
    numbers = spark.createDataFrame([(t, k) for k, t in enumerate(times)], f"{time} timestamp_ntz, _time int")
    values = F.array(*[F.struct(F.lit(k).alias("f"), nan_to_null(F.col(c).cast("double")).alias("v")) for k, c in enumerate(features)])
    counted = rows.join(F.broadcast(numbers), time).select("_time", F.inline(values)).where("v is not null")
    counted = counted.groupBy("f", "v", "_time").agg(F.count("*").alias("n"))
    per_value = counted.groupBy("f", "v").agg(F.collect_list("_time").alias("at"), F.collect_list("n").alias("n"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = per_value.repartitionByRange(parts, "f", "v").sortWithinPartitions("f", "v")
    ranges = ranges.withColumn("part", F.spark_partition_id()).checkpoint()

    held = np.zeros((parts, len(features), len(times)), np.int64)
    per_range = ranges.select("part", "f", F.explode(F.arrays_zip("at", "n")).alias("c")).groupBy("part", "f", "c.at")
    for part, f, at, n in per_range.agg(F.sum("c.n")).collect():
        held[part, f, at] = n
    before = spark.sparkContext.broadcast(np.cumsum(held, axis=0) - held)
    new = held.sum(axis=0)
    earlier = np.cumsum(new, axis=1) - new

    def furthest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if running is None:
                running = before.value[batch.column("part")[0].as_py()].copy()
            feature, at = batch.column("f").to_numpy(), batch.column("at")
            for f in np.unique(feature):
                own = np.flatnonzero(feature == f)
                lists, n = at.take(pa.array(own)), batch.column("n").take(pa.array(own))
                upto = np.zeros((len(own), len(times)), np.int64)
                upto[np.repeat(np.arange(len(own)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()] = n.flatten().to_numpy()
                upto = running[f] + np.cumsum(upto, axis=0)
                running[f] = upto[-1]
                past = np.cumsum(upto, axis=1) - upto
                gap = np.abs(upto / np.maximum(new[f], 1) - past / np.maximum(earlier[f], 1)).max(axis=0)
                made = [np.full(len(times), f, np.int32), np.arange(len(times), dtype=np.int32), gap]
                yield pa.RecordBatch.from_arrays([pa.array(m) for m in made], ["f", "_time", "gap"])

    gaps = ranges.mapInArrow(furthest, "f int, _time int, gap double").groupBy("f", "_time").agg(F.max("gap").alias("gap"))
    grid = [
        (t, name, int(new[f, k]), int(earlier[f, k]), f, k) for f, name in enumerate(features) for k, t in enumerate(times) if k
    ]
    grid = spark.createDataFrame(grid, f"{time} timestamp_ntz, feature string, new_values long, earlier_values long, f int, _time int")
    drift = F.when((F.col("new_values") > 0) & (F.col("earlier_values") > 0), F.col("gap"))
    return grid.join(gaps, ["f", "_time"], "left").select(time, "feature", "new_values", "earlier_values", drift.alias("drift"))
