"""Exact top-k search by inner product: queries and data indexed together, pruned by covering radii.

The top of the index is a set of centres from a bounded sample (``SAMPLE_ROWS``), sent to every
task; all vectors, queries included, hang below their nearest centre. Each query first searches the
block of its own centre, which gives a lower limit for its k-th score. It then goes only to the
centres whose covering radius leaves room for a better one. Within a task, a cover tree over the
queries and one over the data are walked together (``cover_tree``). Queries and data are cut into
blocks, so a crowded centre is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payfeat.llm.cover_tree import Search
from payfeat.llm.embedding_dedup import as_matrix, usable
from payfeat.llm.linking import stored

SAMPLE_ROWS = 4096
CENTRES = 16
BLOCK_ROWS = 8192
QUERY_ROWS = 8192


def _centres(x: np.ndarray) -> np.ndarray:
    """Points of ``x`` chosen farthest first."""
    chosen = [0]
    away = np.linalg.norm(x - x[0], axis=1)
    while len(chosen) < min(CENTRES, len(x)) and away.max() > 0:
        chosen.append(int(np.argmax(away)))
        away = np.minimum(away, np.linalg.norm(x - x[chosen[-1]], axis=1))
    return x[chosen]


def _search(k: int):
    """Local search of one block; rows with ``query`` true are queries, the others data."""

    def search(rows: pa.Table) -> pa.Table:
        is_query = rows["query"].to_numpy()
        x, ids, floor = as_matrix(rows["x"]), rows["id"].to_numpy(), rows["floor"].to_numpy()
        found = Search(x[is_query], ids[is_query], x[~is_query], ids[~is_query], k, floor[is_query])
        q, place = np.nonzero(np.isfinite(found.score))
        return pa.table({"query_id": ids[is_query][q], "vec_id": found.id[q, place], "score": found.score[q, place]})

    return search


_FOUND = "query_id long, vec_id long, score double"


def highest_products(
    vectors: DataFrame, is_query, vec_id: str = "vec_id", vector: str = "embedding", k: int = 20, scale: int = 64
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` highest scores.

    Every component x counts as floor(``scale`` * x). ``is_query`` is a condition on the columns of
    ``vectors``; each such row is compared with every other row. Ties go to the smaller id; with fewer
    than ``k`` other vectors all are returned. Vectors that are null, empty or hold null or
    non-finite components take no part, nor do rows with a null id; vectors of different length are
    never compared. Rows that repeat an id are one vector's copies and not compared with each other.
    Scores are exact up to 2**53. Ids must be integers; other columns are ignored.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(usable(vector) & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("query"), whole.alias("x")
    )
    rows = rows.withColumn("size", F.size("x"))
    sample = rows.orderBy(F.xxhash64("id"), "id", "size").limit(SAMPLE_ROWS).select("x", "size").toArrow()
    size = int(np.median(sample["size"].to_numpy())) if len(sample) else 0
    centres = _centres(as_matrix(sample.filter(pa.array(sample["size"].to_numpy() == size))["x"])) if len(sample) else np.zeros((1, 0))

    def away(x: np.ndarray) -> np.ndarray:
        square = (x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1)[None, :]
        return np.sqrt(np.maximum(square, 0))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.flatnonzero(batch.column("size").to_numpy() == size)
            node, dist = np.zeros(batch.num_rows, np.int32), np.full(batch.num_rows, np.inf)
            if len(own):
                gap = away(as_matrix(batch.column("x").take(pa.array(own))))
                node[own], dist[own] = np.argmin(gap, axis=1), gap.min(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(node), pa.array(dist)], [*batch.schema.names, "node", "dist"])

    placed = stored(rows.mapInArrow(place, "id long, query boolean, x array<double>, size int, node int, dist double"))
    nodes = placed.groupBy("size", "node").agg(
        F.max("dist").alias("radius"),
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"),
    )
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    data = placed.join(F.broadcast(nodes), ["size", "node"]).withColumn("block", block).withColumn("floor", F.lit(float("-inf")))
    key = ["size", "node", "block", "part"]
    own = data.withColumn("part", F.lit(0))
    columns = [*key, "id", "query", "x", "floor"]
    first = own.withColumn("query", F.lit(False)).select(columns).unionByName(own.where("query").select(columns))
    first = first.groupBy(*key).applyInArrow(_search(k), _FOUND)
    limits = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("kth"))

    known = {(r["size"], r["node"]): r["radius"] for r in nodes.where(F.col("size") == size).collect()}
    radius = np.array([known.get((size, n), -np.inf) for n in range(len(centres))])
    norm = np.linalg.norm(centres, axis=1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with the centres that may hold one of its ``k`` best."""
        for batch in batches:
            goes = np.zeros((batch.num_rows, len(centres)), bool)
            own = batch.column("size").to_numpy() == size
            goes[~own, 0] = True
            if own.any():
                x = as_matrix(batch.column("x").filter(pa.array(own)))
                length = np.linalg.norm(x, axis=1)[:, None]
                most = x @ centres.T + length * radius + 1e-9 * length * (norm + np.maximum(radius, 0))
                goes[own] = (most >= batch.column("floor").to_numpy()[own][:, None]) & np.isfinite(radius)
            row, node = np.nonzero(goes)
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row)).columns, pa.array(node.astype(np.int32))], [*batch.schema.names, "node"])

    queries = placed.where("query").join(limits, F.col("id") == F.col("query_id"), "left")
    queries = queries.select("id", "query", "x", "size", F.coalesce("kth", F.lit(float("-inf"))).alias("floor"))
    queries = queries.mapInArrow(send, "id long, query boolean, x array<double>, size int, floor double, node int")
    total = placed.where("query").groupBy("size").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("parts"))
    queries = queries.join(F.broadcast(total), "size").withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts")).cast("int"))
    queries = queries.join(F.broadcast(nodes.select("size", "node", "blocks")), ["size", "node"])
    queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = data.withColumn("query", F.lit(False)).join(F.broadcast(total), "size")
    spread = spread.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    found = spread.select(columns).unionByName(queries.select(columns))
    found = found.groupBy(*key).applyInArrow(_search(k), _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))
