"""Connected components over links, and joins that keep large texts where they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfeat.sources.tables import work_root

BROADCAST_IDS = 2_000_000


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that lost executors cost no rework."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def only_ids(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` occurs in the one-column table ``ids``.

    Up to ``BROADCAST_IDS`` ids (16 MB) travel to the rows; beyond that both sides are shuffled."""
    ids = ids.select(F.col(ids.columns[0]).alias("_wanted")).distinct()
    small = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return df.join(F.broadcast(ids) if small else ids, F.col(column) == F.col("_wanted"), "left_semi")


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: columns ``node`` and ``component``.

    ``links`` has two id columns; order, repeats and self-links do not matter. Alternates the
    large-star and small-star steps (Kiveris et al., 2014) until every node hangs directly on
    the smallest id of its component. Each round is a partial aggregate and a join, so a node
    with very many links is combined before the shuffle and split by adaptive execution.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct())
    while True:
        parents = edges.groupBy("u").agg(F.count("*").alias("n"))
        if parents.where("n > 1").isEmpty() and edges.join(edges.select(F.col("v").alias("u")), "u", "left_semi").isEmpty():
            roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = stored(small.where("u > v").distinct())
