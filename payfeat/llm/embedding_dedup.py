"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products, one kept per group.

Centres are fitted on a bounded sample (``SAMPLE_ROWS``); every vector is then assigned to the
centre with the largest cosine. Two vectors within the threshold can fall on different sides of
a cell border, so a vector is also sent to each neighbouring cell whose border is close enough
for such a partner to exist. The result therefore does not depend on the centres: every pair
within the threshold meets in exactly one task, whatever the clustering. The number of centres
grows with the rows for as long as the sample shows that vectors are sent to fewer tasks by it.

Exact copies are counted once and carried as a weight. A crowded cell is split into blocks of
``BLOCK_ROWS`` vectors and each pair of blocks is one task. A task returns a count and the
smallest locally connected id per vector, never the list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payfeat.llm.linking import components, stored

SAMPLE_ROWS = 10_000
CELLS = 24
BLOCK_ROWS = 2048


def as_matrix(column: pa.Array) -> np.ndarray:
    """Equally long Arrow lists as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, safe for very large and very small components."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def usable(vector: str):
    """True for a vector that is not null or empty and holds only finite, non-null components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def spherical_kmeans(x: np.ndarray, cells: int, rounds: int = 15) -> np.ndarray:
    """Unit centres that maximise the summed cosine of the unit rows ``x`` to their own centre."""
    centres = x[np.linspace(0, len(x) - 1, min(cells, len(x))).astype(int)]
    for _ in range(rounds):
        home = np.argmax(x @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, x)
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norm > 1e-9, sums / np.maximum(norm, 1e-9), centres)
    return centres


def _reached(dots: np.ndarray, gaps: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Own cell of each vector, and all cells it is sent to: its own and those before it that are
    close enough to hold a partner. ``dots`` are cosines to the centres, ``gaps`` distances of centres."""
    home = np.argmax(dots, axis=1)
    goes = np.take_along_axis(dots, home[:, None], 1) - dots <= reach * gaps[home]
    goes &= np.arange(dots.shape[1])[None, :] < home[:, None]
    goes[np.arange(len(dots)), home] = True
    return home, goes


def _gaps(centres: np.ndarray) -> np.ndarray:
    """Distances between unit centres, rounded up so that no border is missed."""
    return np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T)) + 1e-7


def fitted_centres(x: np.ndarray, rows: int, reach: float) -> np.ndarray:
    """Centres for ``rows`` vectors of which the unit rows ``x`` are a sample.

    Starts with ``CELLS`` centres and takes four times as many while some cell needs several blocks
    and the sample is sent to fewer tasks with them, up to one centre per ten sampled vectors.
    """
    cells, best, fewest = CELLS, None, np.inf
    while best is None or cells <= len(x) // 10:
        centres = spherical_kmeans(x, cells)
        _, goes = _reached(x @ centres.T, _gaps(centres), reach)
        blocks = np.ceil(goes.mean(axis=0) * rows / BLOCK_ROWS)
        tasks = (goes @ blocks).mean()
        if tasks >= fewest:
            break
        best, fewest = centres, tasks
        if blocks.max() <= 1:
            break
        cells *= 4
    return best


def _local_groups(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id reachable from each row over the links of one task."""
    low = ids
    while True:
        near = np.where(linked, low[None, :], np.iinfo(np.int64).max).min(axis=1)
        new = np.minimum(low, near)
        if np.array_equal(new, low):
            return low
        low = new


def _compare_blocks(threshold: float):
    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        ids, weight = rows["rep"].to_numpy(), rows["w"].to_numpy()
        guest, block = rows["guest"].to_numpy(), rows["block"].to_numpy()
        x = unit_rows(as_matrix(rows["v"]))
        first, second = key[-2].as_py(), key[-1].as_py()
        linked = x @ x.T >= threshold
        linked &= ~(guest[:, None] & guest[None, :])
        if first != second:
            linked &= block[:, None] != block[None, :]
        np.fill_diagonal(linked, False)
        some = np.flatnonzero(linked.any(axis=1))
        linked, ids, weight = linked[np.ix_(some, some)], ids[some], weight[some]
        return pa.table({"rep": ids, "links": linked @ weight, "low": _local_groups(linked, ids) if len(ids) else ids})

    return compare


def near_duplicate_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", threshold: float = 0.98
) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with the same non-null label link when their cosine, in double precision, is at
    least ``threshold`` (above 0). ``component_id`` is the smallest id reachable over links and
    ``kept`` marks that row. Vectors that are null, empty, zero or hold null or non-finite
    components, and those without a label, link with nothing; vectors of different length never
    link. A null id stays unlinked. Ids must be integers and should be unique: rows that repeat an id
    are all returned, but share the links found under it. Other columns are ignored.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v"), F.col(label).alias("label"))
    can_link = usable("v") & F.exists("v", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull()
    can_link = F.coalesce(can_link, F.lit(False))
    good = rows.where(can_link)
    distinct = stored(good.groupBy("label", "v").agg(F.min("id").alias("rep"), F.count("*").alias("w")))
    sample = distinct.orderBy(F.xxhash64("rep"), "rep", "label").limit(SAMPLE_ROWS).select("v").toArrow()["v"].combine_chunks()
    length = int(np.median(sample.value_lengths().to_numpy())) if len(sample) else 0
    sample = sample.filter(pc.equal(sample.value_lengths(), length))
    reach = np.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9
    centres = fitted_centres(unit_rows(as_matrix(sample)), distinct.count(), reach) if len(sample) else np.zeros((1, 0))
    gaps = _gaps(centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("v").value_lengths().to_numpy()
            row, cell, guest = [], [], []
            for n in np.unique(lengths):
                at = np.flatnonzero(lengths == n)
                if n != length:
                    row.append(at), cell.append(np.zeros(len(at), int)), guest.append(np.zeros(len(at), bool))
                    continue
                dots = unit_rows(as_matrix(batch.column("v").take(pa.array(at)))) @ centres.T
                home, goes = _reached(dots, gaps, reach)
                r, c = np.nonzero(goes)
                row.append(at[r]), cell.append(c), guest.append(c != home[r])
            row = pa.array(np.concatenate(row))
            made = [pa.array(np.concatenate(cell), pa.int32()), pa.array(np.concatenate(guest))]
            yield pa.RecordBatch.from_arrays([*batch.take(row).columns, *made], [*batch.schema.names, "cell", "guest"])

    schema = T.StructType([*distinct.schema, T.StructField("cell", T.IntegerType()), T.StructField("guest", T.BooleanType())])
    placed = stored(distinct.mapInArrow(assign, schema).withColumn("size", F.size("v")))
    key = ["label", "size", "cell"]
    blocks = placed.groupBy(key).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    dealt = placed.join(blocks, key).withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
    found = dealt.select(*key, "i", "j", "rep", "w", "v", "guest", "block").groupBy(*key, "i", "j")
    found = stored(found.applyInArrow(_compare_blocks(threshold), "rep long, links long, low long"))

    groups = components(found.select("rep", "low"))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    per_rep = distinct.join(links, "rep", "left").join(groups, F.col("rep") == F.col("node"), "left")
    per_rep = per_rep.select("label", "v", "w", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "rep").alias("c"))
    members = good.join(per_rep, ["label", "v"]).select("id", (F.col("links") + F.col("w") - 1).alias("n_links"), "c")
    others = rows.where(~can_link).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("c"))
    return members.unionByName(others).select(
        F.col("id").alias("vec_id"), "n_links", F.col("c").alias("component_id"), (F.col("id") == F.col("c")).alias("kept")
    )
