"""Sources mixed to target weights through a splitting tree of block quotas.

Every source is put in a seeded random order and cut into blocks of documents. The mix takes each
source's words in that order, starting again at the end, until its target is met; at most one
document per source is cut. How many of a source's blocks go to each output shard is drawn by
halving the shards again and again: each half gets a multivariate-hypergeometric share of the exact
quotas. A shard then takes the next blocks in order, so no draw is used twice, and shuffles locally.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payfeat.llm.linking import stored

BLOCK_DOCUMENTS = 512
MOST_BLOCKS = 1 << 16
SHARD_WORDS = 1 << 24
SHARDS = (64, 4096)
TOLERANCE = 1e-4
_HASHES = float(1 << 32)


def fill_targets(sizes: np.ndarray, weights: np.ndarray, total: float, most_repeats: float) -> np.ndarray:
    """``total`` shared by weight, with no target above ``most_repeats`` times its size."""
    limit = sizes * most_repeats
    target = np.zeros(len(sizes))
    open_ = limit > 0
    while open_.any():
        share = (total - limit[~open_].sum()) * weights / weights[open_].sum()
        over = open_ & (share > limit)
        if not over.any():
            target[open_] = share[open_]
            break
        open_ &= ~over
    target[~open_] = limit[~open_]
    return target


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks per shard (rows) and source (columns); columns add up to ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (1, 2, 3),
    most_repeats: int = 3,
    shards: int | None = None,
    seed: int = 17,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken`` and
    ``copies``, the times it enters the mix, each with its ``shard`` and ``words``.

    Sources, in code point order with null last, weigh ``weights`` in turn and share the words of
    the whole table; a target stops at ``most_repeats`` times its source's size and the excess is
    reshared. A null or empty text has size 0 and is never taken. Rows that repeat an id count one
    by one; other columns are ignored. One row per source reaches the Spark driver. Unless given, the
    number of shards grows with the words, one per ``SHARD_WORDS`` between the two ``SHARDS``.
    """
    plan = _mix_plan(docs, F.monotonically_increasing_id(), doc_id, text, source, weights, most_repeats, shards, seed)
    return plan.drop("row", "h")


def _mix_plan(
    docs: DataFrame, row: Column, doc_id: str, text: str, source: str, weights: tuple[float, ...], most_repeats: int, shards: int | None, seed: int
) -> DataFrame:
    """``mix_sources`` with the key ``row`` of each input row and ``h``, its place in the seeded order.

    The text counts towards the order, so rows without an id are mixed as well as others."""
    body = F.coalesce(F.col(text), F.lit(""))
    size = F.regexp_count(body, F.lit(r"\S+")).cast("long")
    order = F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), body), F.lit(1 << 32))
    rows = stored(docs.select(row.alias("row"), F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), size.alias("size"), order.alias("h")))
    found = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = np.array([r["size"] for r in found], float)
    weight = np.array([weights[k % len(weights)] for k in range(len(found))], float)
    target = fill_targets(sizes, weight, sizes.sum(), most_repeats)
    shards = shards or int(np.clip(sizes.sum() // SHARD_WORDS, *SHARDS))
    blocks = np.array([min(MOST_BLOCKS, -(-r["n"] // BLOCK_DOCUMENTS)) for r in found], np.int64)
    share = np.divide(target, sizes, out=np.zeros_like(target), where=sizes > 0)
    quotas = np.ceil(share * blocks).astype(np.int64)
    bounds = np.cumsum(split_quotas(quotas, shards, np.random.default_rng(seed)), axis=0).T if len(found) else []
    table = [
        (r["source"], int(r["size"]), float(t), int(round(t)) // max(1, r["size"]), int(round(t)) % max(1, r["size"]), int(b), [int(x) for x in c])
        for r, t, b, c in zip(found, target, blocks, bounds)
    ]
    kind = rows.schema["source"].dataType.simpleString()
    per_source = docs.sparkSession.createDataFrame(
        table, f"s {kind}, source_size long, target double, passes long, rest long, blocks long, bounds array<long>"
    )
    dealt = rows.join(F.broadcast(per_source), F.col("source").eqNullSafe(F.col("s")))
    dealt = dealt.withColumn("block", F.floor(F.col("h") * F.col("blocks") / _HASHES))
    block = dealt.groupBy("s", "block").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("s").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    block = block.select(F.col("s").alias("bs"), F.col("block").alias("b"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy("s", "block").orderBy("h", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    dealt = dealt.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    dealt = dealt.join(block, F.col("s").eqNullSafe(F.col("bs")) & (F.col("block") == F.col("b")))
    last = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("ahead") - F.col("before")))
    times = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("passes")),
        lambda p: F.struct(
            F.least(
                F.size(F.filter("bounds", lambda b: b <= p * F.col("blocks") + F.col("block"))), F.lit(shards - 1)
            ).alias("shard"),
            F.when(p < F.col("passes"), F.col("size")).otherwise(last).alias("words"),
        ),
    )
    return dealt.select(
        "row",
        "h",
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("passes") * F.col("size") + last).alias("taken"),
        F.filter(times, lambda c: c["words"] > 0).alias("copies"),
    )


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: each as often as it is taken, dealt
    to shards and shuffled within them. The document at which a source reaches its target is taken
    or left whole, whichever is nearer, if that misses the target by ``TOLERANCE`` of it at most. Else
    it keeps its first words and their white space. Rows that repeat an id, or have none, count one by one."""
    kept = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))
    inside = lambda column: f"doc.`{column}`"
    plan = _mix_plan(kept, F.col("row"), inside(doc_id), inside(text), inside(source), (1, 2, 3), 3, None, seed)
    plan = plan.select("row", "h", "size", "target", F.explode("copies").alias("copy"))
    words, missing = F.col("copy.words"), F.col("size") - F.col("copy.words")
    nearer = F.when(words < missing, F.lit(0)).otherwise(F.col("size"))
    plan = plan.withColumn("words", F.when(F.least(words, missing) <= F.col("target") * TOLERANCE, nearer).otherwise(words)).where("words > 0")
    rows = kept.join(plan, "row")
    whole = F.col("doc").getField(text)
    cut = F.array_join(F.slice(F.regexp_extract_all(whole, F.lit(r"\s*\S+"), 0), F.lit(1), F.col("words").cast("int")), "")
    new = F.when(F.col("words") < F.col("size"), cut).otherwise(whole)
    rows = rows.withColumn("doc", F.col("doc").withField(f"`{text}`", new)).withColumn("shard", F.col("copy.shard"))
    order = F.xxhash64(F.lit(seed), "shard", "h")
    return rows.repartition("shard").sortWithinPartitions("shard", order, "row").select("doc.*")
