"""Documents whose sets of word n-grams have a high Jaccard similarity.

An exact similarity join with adaptive multi-match prefixes (Wang, Li and Feng, 2012). The
n-grams of every document are put in one global order, rare ones first. Two documents that
are similar enough share at least ``m`` of the first ``size - least overlap + m`` n-grams for
every ``m``. Each document picks its own ``m``: a longer prefix costs more index entries, but
a pair then needs more shared entries before its texts are compared. Pairs that pass are
verified on the whole texts, so no similar pair is missed and no dissimilar one is linked.

How often an n-gram occurs is read from a count sketch over all documents. Its size is
fixed (``SLOTS``), so it can be sent to every task; it only steers the order, never the result.
Groups of near copies are first joined through a common member, and only documents that are
not yet connected are paired. Crowded groups, whose members share a min-hash band, are compared in
blocks within a task, which returns one link per row instead of one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from payfeat.llm.linking import BROADCAST_IDS, components, only_ids, stored
from payfeat.llm.textbytes import mix, steps, word_hashes

SLOTS = 1 << 22
CHUNKS = 64
BANDS = 6
LONGEST_MATCH = 4
VERIFY_COST = 8.0
CROWD_ROWS = 32
BLOCK_ROWS = 1024
STRIP_ROWS = 128
COLUMNS = 1024
_SEEDS = mix(np.arange(1, 2 * BANDS + 1, dtype=np.uint64)) | np.uint64(1)


def ngram_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Distinct hashed word n-grams of every text; a text with fewer words counts as one n-gram."""
    words, first = word_hashes(column)
    n = max(0, len(words) - width + 1)
    grams = np.zeros(n, np.uint64)
    for k in range(width):
        grams = mix(grams + words[k : k + n]) if n else grams
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            sets.append(np.unique(grams[a : b - width + 1]))
        elif b > a:
            one = np.full(1, b - a, np.uint64)
            for w in words[a:b]:
                one = mix(one + w)
            sets.append(one)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(42)).astype(np.int64)


def frequency_levels(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """Logarithm of how many documents hold the n-grams of each sketch slot, as one byte per slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.uint32)
        for batch in batches:
            for part in steps(batch, text):
                slots, found = np.unique(_slot(np.concatenate(ngram_sets(part.column(0), width))), return_counts=True)
                total[slots] += found.astype(np.uint32)
        if total.any():
            for k, part in enumerate(total.reshape(CHUNKS, -1)):
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([part.tobytes()], pa.binary())], ["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(part.as_buffer(), np.uint32).astype(np.int64)
                total[k] = total[k] + part if k in total else part
        for k, part in total.items():
            level = np.log2(1 + part).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([level.tobytes()], pa.binary())], ["chunk", "levels"])

    counts = docs.select(text).mapInArrow(count, "chunk int, counts binary")
    levels = np.zeros((CHUNKS, SLOTS // CHUNKS), np.uint8)
    for k, part in counts.repartition(CHUNKS, "chunk").mapInArrow(add, "chunk int, levels binary").collect():
        levels[k] = np.frombuffer(part, np.uint8)
    return levels.reshape(-1)


def least_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """N-grams that a set of ``size`` shares with any set at least ``percent`` similar to it."""
    return -(-size * percent // 100)


def choose_prefix(grams: np.ndarray, levels: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """Matches to require, and the prefix for it, at the lowest estimated cost.

    An index entry costs its expected partners; a pair that reaches verification costs
    ``VERIFY_COST`` partners, and at most a share 1/m of the partners reaches it."""
    level = levels[_slot(grams)]
    longest = min(len(grams), len(grams) - least_overlap(len(grams), percent) + LONGEST_MATCH)
    order = np.lexsort((grams, level))[:longest]
    partners = np.cumsum(np.exp2(level[order].astype(float)))
    matches = np.arange(1, LONGEST_MATCH + 1)
    length = len(grams) - least_overlap(len(grams), percent) + matches
    matches, length = matches[length <= len(grams)], length[length <= len(grams)]
    cost = partners[length - 1] * (1 + VERIFY_COST / matches)
    best = int(np.argmin(cost))
    return int(matches[best]), grams[order[: length[best]]]


def _signed(docs: DataFrame, doc_id: str, text: str, width: int, percent: int, levels) -> DataFrame:
    """Per document: set size, set fingerprint, min-hash bands, matches to require and prefix."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, text):
                rows = {k: [] for k in ("n", "f1", "f2", "bands", "need", "prefix")}
                for grams in ngram_sets(part.column(text), width):
                    rows["n"].append(len(grams))
                    rows["f1"].append(int(grams.sum(dtype=np.uint64).astype(np.int64)))
                    rows["f2"].append(int(mix(grams + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64)))
                    if not len(grams):
                        rows["bands"].append(None), rows["need"].append(0), rows["prefix"].append(None)
                        continue
                    low = np.array([(grams * s).min() for s in _SEEDS])
                    rows["bands"].append(mix(low[::2] + mix(low[1::2])).astype(np.int64))
                    need, prefix = choose_prefix(grams, levels.value, percent)
                    rows["need"].append(need), rows["prefix"].append(prefix.astype(np.int64))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.list_(pa.int64())]
                made = [pa.array(v, t) for v, t in zip(rows.values(), kinds)]
                yield pa.RecordBatch.from_arrays([part.column(doc_id), *made], ["id", *rows])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        sign, f"id {kind}, n bigint, f1 bigint, f2 bigint, bands array<bigint>, need int, prefix array<bigint>"
    )


def verified(pairs: DataFrame, docs: DataFrame, doc_id: str, text: str, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole texts are at least ``percent`` similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text_b"):
                left, right = (ngram_sets(part.column(c), width) for c in ("text_a", "text_b"))
                both = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)]
                keep = [100 * i >= percent * (len(x) + len(y) - i) for i, x, y in zip(both, left, right)]
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    texts = only_ids(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), ids, "id")
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    kind = docs.schema[doc_id].dataType.simpleString()
    joined = pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(compare, f"a {kind}, b {kind}").distinct()


def strips(rows: int) -> list[slice]:
    """Consecutive slices of a matrix's rows, so that intermediate results stay small."""
    return [slice(a, a + STRIP_ROWS) for a in range(0, rows, STRIP_ROWS)]


def _local_links(width: int, percent: int):
    """For two blocks of a crowd, a link from each row to the smallest id it reaches over similar pairs."""

    def link(key: tuple, rows: pa.Table) -> pa.Table:
        ids, block = rows["id"].to_numpy(), rows["part"].to_numpy()
        texts = (part for batch in rows.select(["text"]).to_batches() for part in steps(batch, "text"))
        sets = [grams for part in texts for grams in ngram_sets(part.column(0), width)]
        size = np.array([len(x) for x in sets])
        _, place, rows_with = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = rows_with[place] > 1
        owner, column = np.repeat(np.arange(len(sets)), size)[shared], (np.cumsum(rows_with > 1) - 1)[place[shared]]
        both = np.zeros((len(sets), len(sets)), np.float32)
        for a in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
            own = (column >= a) & (column < a + COLUMNS)
            holds = np.zeros((len(sets), COLUMNS), np.float32)
            holds[owner[own], column[own] - a] = 1
            for strip in strips(len(sets)):
                both[strip] += holds[strip] @ holds.T
        similar = np.zeros(both.shape, bool)
        for strip in strips(len(sets)):
            similar[strip] = 100 * both[strip] >= percent * (size[strip, None] + size[None, :] - both[strip])
            if key[-1].as_py() != key[-2].as_py():
                similar[strip] &= block[strip, None] != block[None, :]
        del both
        np.fill_diagonal(similar, False)
        low = ids
        while True:
            reached = [np.where(similar[strip], low[None, :], np.iinfo(np.int64).max).min(axis=1) for strip in strips(len(sets))]
            near = np.minimum(low, np.concatenate(reached))
            if np.array_equal(near, low):
                break
            low = near
        apart = low != ids
        return pa.table({"a": ids[apart], "b": low[apart]})

    return link


def _crowd_links(crowds: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links among the members of each crowd compared block by block."""
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    texts = only_ids(docs.select(F.col("doc_id").alias("id"), "text"), crowds.select("rep"), "id")
    dealt = crowds.withColumn("part", F.pmod(F.xxhash64("rep"), blocks).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.select("crowd", "rep", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    dealt = dealt.join(texts, F.col("rep") == F.col("id")).select("crowd", "i", "j", "id", "part", "text")
    return dealt.groupBy("crowd", "i", "j").applyInArrow(_local_links(width, percent), "a long, b long")


def _sizes_fit(x: str, y: str, percent: int):
    return (F.col(x) * 100 >= F.col(y) * percent) & (F.col(y) * 100 >= F.col(x) * percent)


def similar_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles`` (distinct word n-grams) and
    ``component_id``, the smallest id reachable over links of at least ``percent`` similarity.

    A document without words or text has 0 n-grams and links with nothing; one with fewer than
    ``width`` words has one n-gram, its whole word sequence. Rows that repeat an id are one
    document linked by any of their texts. Ids must be integers. A null id keeps its row, with a null component.
    Other columns are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    levels = spark.sparkContext.broadcast(frequency_levels(docs, "text", width))
    signed = stored(_signed(docs, "doc_id", "text", width, percent, levels))
    filled = signed.where("n > 0 and id is not null")
    sets = stored(
        filled.groupBy("n", "f1", "f2").agg(
            F.min("id").alias("rep"), F.min_by(F.struct("bands", "need", "prefix"), "id").alias("s")
        )
    )
    copies = filled.select("id", "n", "f1", "f2").join(sets.select("n", "f1", "f2", "rep"), ["n", "f1", "f2"])
    copies = copies.where("id <> rep").select(F.col("id").alias("a"), F.col("rep").alias("b"))

    bands = sets.select("rep", "n", F.posexplode("s.bands").alias("k", "band"))
    hubs = bands.groupBy("k", "band").agg(F.min(F.struct("rep", "n")).alias("hub"), F.count("*").alias("rows"))
    stars = bands.join(hubs.where("rows > 1"), ["k", "band"]).where(_sizes_fit("n", "hub.n", percent))
    stars = stars.where("rep <> hub.rep").select(F.col("rep").alias("a"), F.col("hub.rep").alias("b")).distinct()
    stars = verified(stored(stars), docs, "doc_id", "text", width, percent)
    # Two overlapping divisions by size: any two sets of fitting size share a class of one of them.
    step = 2 * np.log(100 / percent) if percent < 100 else 1.0
    classes = F.array(*[F.struct(F.lit(k).alias("way"), F.floor(F.log("n") / step + k / 2).alias("size")) for k in (0, 1)])
    crowds = bands.join(hubs.where(F.col("rows") >= CROWD_ROWS).select("k", "band"), ["k", "band"])
    crowds = crowds.withColumn("class", F.explode(classes))
    crowds = stored(crowds.select("rep", F.xxhash64("k", "band", "class.way", "class.size").alias("crowd")))
    large = crowds.groupBy("crowd").agg(F.count("*").alias("rows")).where(F.col("rows") >= CROWD_ROWS)
    crowds = stored(crowds.join(large, "crowd"))
    stars = stored(stars.unionByName(_crowd_links(crowds, docs, width, percent)))
    member = crowds.groupBy("rep").agg(F.collect_list("crowd").alias("crowds"))
    known = stored(components(stars))

    groups = sets.join(known, F.col("rep") == F.col("node"), "left").join(member, "rep", "left")
    entries = groups.select(
        "rep", "n", F.coalesce("component", "rep").alias("c"), "s.need", "crowds", F.explode("s.prefix").alias("gram")
    ).repartition("gram")
    same = Window.partitionBy("gram")
    entries = entries.withColumn("low", F.min("c").over(same)).withColumn("high", F.max("c").over(same))
    entries = entries.where("low < high").drop("low", "high")
    x, y = (entries.select("gram", *[F.col(c).alias(c + s) for c in ("rep", "n", "c", "need", "crowds")]) for s in "xy")
    compared = F.coalesce(F.arrays_overlap("crowdsx", "crowdsy"), F.lit(False))
    pairs = x.join(y, (x["gram"] == y["gram"]) & (F.col("cx") < F.col("cy")) & _sizes_fit("nx", "ny", percent) & ~compared)
    pairs = pairs.groupBy(F.col("repx").alias("a"), F.col("repy").alias("b")).agg(
        F.count("*").alias("shared"), F.min(F.least("needx", "needy")).alias("need")
    )
    rest = verified(stored(pairs.where("shared >= need").select("a", "b")), docs, "doc_id", "text", width, percent)

    found = components(copies.unionByName(stars).unionByName(rest))
    out = signed.select("id", F.col("n").alias("n_shingles")).join(found, F.col("id") == F.col("node"), "left")
    return out.select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without near copies: of each group of linked documents the smallest id stays.

    Rows with a null id stay; of rows that repeat an id all stay, as they are one document."""
    found = stored(similar_documents(docs, doc_id, text))
    drop = found.where("doc_id <> component_id").select("doc_id").distinct()
    small = drop.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return docs.join(F.broadcast(drop) if small else drop, docs[doc_id] == drop["doc_id"], "left_anti")
