"""Long byte strings that occur more than once in a collection, and documents without them.

A suffix-order search that never sorts the whole collection. Each start of a ``length``-byte string
is filed under the string's *anchor*, the ``GRAM``-byte piece with the smallest hash, which depends
on the string alone; equal strings therefore meet in one bucket. Neighbouring starts with one anchor
form a run, so a bucket holds one row per run. Runs whose anchor is unique have no repeats, runs
that are equal as a whole repeat everywhere; only buckets with different runs need sorting. They are
sorted a few megabytes at a time; a bucket above ``BUCKET_BYTES`` is first split by the strings'
distance to the anchor and a hash of the bytes they share, which equal strings have in common, down
to single strings if need be (``BANDS``). Long ties are settled by ranks of a difference cover (Burkhardt and
Kärkkäinen, 2003): positions 0, 1 and 3 of every 7 are ranked by doubling, and any other position
needs a few explicit bytes besides the rank of the next covered one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfeat.llm.linking import BROADCAST_IDS, stored
from payfeat.llm.textbytes import mix, running_hash, span_hash, steps, text_bytes

GRAM = 64
PERIOD = 7
COVER = (0, 1, 3)
BUCKET_BYTES = 1 << 21
BANDS = (24, 1)
SPLIT_RUNS = 1000
_TO_COVER = np.array([min((c - r) % PERIOD for c in COVER) for r in range(PERIOD)])


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def anchor_runs(column: pa.Array, length: int) -> dict[str, np.ndarray]:
    """Runs of starts with a common anchor in every text: ``row``, first and last start (``lo``,
    ``hi``), ``anchor`` hash, ``whole`` (hash of the run's bytes and the anchor's place) and ``left``."""
    data, at = text_bytes(column)
    made: dict[str, list[np.ndarray]] = {k: [] for k in ("row", "lo", "hi", "anchor", "whole", "left")}
    reach = 1 << 23
    for first in range(0, max(0, len(data) - length + 1), reach):
        part = data[first : first + reach + length - 1]
        sums = running_hash(part)
        x = np.arange(len(part) - GRAM + 1)
        grams = span_hash(sums, x, x + GRAM)
        low = np.uint64((1 << 24) - 1)
        anchor = (_window_minimum((grams & ~low) | x.astype(np.uint64), length - GRAM + 1) & low).astype(np.int64)
        start = np.arange(len(anchor))
        row = np.searchsorted(at, start + first, "right") - 1
        whole = start + first + length <= at[row + 1]
        start, row, anchor = start[whole], row[whole], anchor[whole]
        if not len(start):
            continue
        new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])])
        last = np.r_[new[1:], len(start)] - 1
        lo, hi, a, r = start[new], start[last], anchor[new], row[new]
        made["row"].append(r)
        made["lo"].append(lo + first - at[r])
        made["hi"].append(hi + first - at[r])
        made["anchor"].append(grams[a])
        made["whole"].append(mix(span_hash(sums, lo, hi + length) + (a - lo).astype(np.uint64)))
        made["left"].append(a - lo)
    return {k: np.concatenate(v) if v else np.zeros(0, np.int64) for k, v in made.items()}


def split_runs(pieces: list[bytes], left: np.ndarray, length: int, band: int) -> dict[str, np.ndarray]:
    """Runs cut into shorter ones, of starts whose distances to the anchor fall into one band.

    ``piece`` is the index of the run, the other columns are those of ``anchor_runs``, with ``lo`` and
    ``hi`` counted from the run's first start. All strings of a band hold the same stretch around the
    anchor, so its hash is the new ``anchor``; in bands of one distance it covers the whole string."""
    sums = running_hash(np.frombuffer(b"".join(pieces), np.uint8))
    size = np.array([len(p) for p in pieces], np.int64)
    begin, count = np.cumsum(size) - size, size - length + 1
    piece = np.repeat(np.arange(len(pieces)), count)
    start = np.arange(len(piece)) - (np.cumsum(count) - count)[piece]
    bands = (left[piece] - start) // band
    new = np.flatnonzero(np.r_[True, (piece[1:] != piece[:-1]) | (bands[1:] != bands[:-1])])
    lo, hi, piece, bands = start[new], start[np.r_[new[1:], len(start)] - 1], piece[new], bands[new]
    at = begin[piece] + left[piece] - bands * band
    shared = span_hash(sums, at, at + length - band + 1)
    whole = span_hash(sums, begin[piece] + lo, begin[piece] + hi + length)
    away = left[piece] - lo
    return {
        "piece": piece, "lo": lo, "hi": hi, "left": away,
        "anchor": mix(shared + bands.astype(np.uint64)), "whole": mix(whole + away.astype(np.uint64)),
    }


def _classes(*keys: np.ndarray) -> np.ndarray:
    """Equal rank for equal combinations of keys below 2**32."""
    out = keys[0].astype(np.uint64)
    for k in keys[1:]:
        out = np.unique((out << np.uint64(32)) | k.astype(np.uint64), return_inverse=True)[1].astype(np.uint64)
    return out


def _packed(data: np.ndarray, at: np.ndarray, count: int) -> np.ndarray:
    out = np.zeros(len(at), np.uint64)
    for k in range(count):
        out = (out << np.uint64(8)) | data[at + k]
    return out


def repeated_starts(pieces: list[bytes], left: np.ndarray, length: int) -> list[np.ndarray]:
    """For each piece, which of its ``length``-byte strings also starts in another piece.

    Equal strings must lie at the same distance from their piece's anchor, ``left`` bytes into the
    piece. Pieces are laid out with anchors at multiples of the cover's period, so equal strings have
    equal residues and share the distance to the next covered position."""
    begin, parts, end = [], [], 0
    for p, a in zip(pieces, left):
        gap = (-end - int(a)) % PERIOD
        parts += [bytes(gap), p]
        begin.append(end + gap)
        end += gap + len(p)
    data = np.frombuffer(b"".join(parts) + bytes(2 * length), np.uint8)
    begin, size = np.array(begin), np.array([len(p) - length + 1 for p in pieces])
    ranked = PERIOD * ((length - PERIOD + 1) // PERIOD)
    covered = np.flatnonzero(np.isin(np.arange(end + PERIOD) % PERIOD, COVER))
    place = np.zeros(end + PERIOD + ranked, np.int64)
    place[covered] = np.arange(len(covered))
    rank = np.unique(_packed(data, covered, PERIOD), return_inverse=True)[1]
    width = PERIOD
    while width < ranked:
        shift = min(width, ranked - width)
        rank = _classes(rank, rank[place[covered + shift]])
        width += shift
    start = np.repeat(begin - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum())
    head = _TO_COVER[start % PERIOD]
    key = rank[place[start + head]].astype(np.uint64)
    maybe = np.flatnonzero(np.bincount(key.astype(np.int64))[key.astype(np.int64)] > 1)
    start, head, key = start[maybe], head[maybe], key[maybe]
    # The bytes outside the ranked stretch: ``head`` before it, the others behind it.
    for k in range(0, length - ranked, 4):
        rest = np.zeros(len(start), np.uint64)
        for j in range(k, min(k + 4, length - ranked)):
            rest = (rest << np.uint64(8)) | data[np.where(j < head, start + j, start + j + ranked)]
        key = _classes(key, rest)
    key = np.unique(key * np.uint64(PERIOD) + (start % PERIOD).astype(np.uint64), return_inverse=True)[1]
    found = np.zeros(size.sum(), bool)
    found[maybe] = np.bincount(key)[key] > 1 if len(key) else False
    return np.split(found, np.cumsum(size)[:-1])


def _true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.diff(np.r_[0, flags.astype(np.int8), 0])
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1


def _sort_buckets(length: int):
    """Streams rows sorted by anchor; sorts whole buckets, a few megabytes at a time."""

    def solve(rows: pa.Table) -> pa.RecordBatch:
        found = repeated_starts(rows["piece"].to_pylist(), rows["left"].to_numpy(), length)
        runs = [_true_runs(f) for f in found]
        at = np.repeat(np.arange(len(runs)), [len(a) for a, _ in runs])
        table = rows.select(["anchor", "whole"]).take(pa.array(at))
        ends = [pa.array(np.concatenate([r[k] for r in runs]), pa.int64()) for k in (0, 1)]
        return table.append_column("from", ends[0]).append_column("to", ends[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            for part in steps(batch, "piece", BUCKET_BYTES):
                held.append(part)
                size += part.nbytes
                if size > BUCKET_BYTES:
                    rows = pa.Table.from_batches(held)
                    anchor = rows["anchor"].to_numpy()
                    cut = int(np.flatnonzero(anchor != anchor[-1])[-1] + 1) if (anchor != anchor[-1]).any() else 0
                    if cut:
                        yield from solve(rows.slice(0, cut)).to_batches()
                        held = rows.slice(cut).combine_chunks().to_batches()
                        size = sum(b.nbytes for b in held)
        if held and sum(b.num_rows for b in held):
            yield from solve(pa.Table.from_batches(held)).to_batches()

    return run


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_bytes``, ``spans`` (removed byte runs as start and end,
    end exclusive) and ``kept``, the remaining bytes.

    A byte goes if a string of ``length`` UTF-8 bytes covers it that also starts anywhere else in the
    input, the same text included. Every occurrence goes, and strings never cross texts. A null text
    is empty; texts shorter than ``length`` stay whole. Rows that repeat an id count one by one, so
    long texts in equal rows go. Other columns are ignored.
    """
    if length < GRAM + PERIOD:
        raise ValueError(f"length must be at least {GRAM + PERIOD}")
    body = F.coalesce(F.col(text), F.lit("")).cast("string")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(doc_id), body).alias("key"), body.alias("text"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                r = anchor_runs(part.column("text"), length)
                key = part.column("key").take(pa.array(r["row"]))
                made = [pa.array(r[k].astype(np.int32)) for k in ("lo", "hi", "left")]
                hashes = [pa.array(r[k].astype(np.int64)) for k in ("anchor", "whole")]
                yield pa.RecordBatch.from_arrays([key, *made, *hashes], ["key", "lo", "hi", "left", "anchor", "whole"])

    found = rows.where(F.octet_length("text") >= length).select("key", "text")
    run_schema = "key bigint, lo int, hi int, left int, anchor bigint, whole bigint"

    def filed(table: DataFrame) -> DataFrame:
        """Runs whose anchor is not unique, with what else their bucket holds.

        Equal runs are counted first and buckets from these counts, so a passage that very many texts share
        is combined before it is shuffled."""
        table = stored(table)
        same = table.groupBy("anchor", "whole").agg(
            F.count("*").alias("copies"), F.min(F.struct("key", "lo")).alias("first"), (F.max(F.col("hi") - F.col("lo")) + length).alias("size")
        )
        bucket = same.groupBy("anchor").agg(
            F.sum("copies").alias("rows"), (F.count("*") > 1).alias("mixed"), F.sum("size").alias("bytes")
        )
        bucket = bucket.where("rows > 1").select("anchor", "mixed", (F.col("mixed") & (F.col("bytes") > BUCKET_BYTES)).alias("crowded"))
        counted = table.join(same.join(bucket, "anchor").drop("size"), ["anchor", "whole"])
        return stored(counted.withColumn("leads", F.struct("key", "lo") == F.col("first")).drop("first"))

    def by_key(table: DataFrame) -> DataFrame:
        return table.where("leads").groupBy("key").agg(F.collect_set(F.struct("anchor", "whole", "left", "lo", "hi")).alias("runs"))

    def split(band: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (p for batch in batches for p in steps(batch, "text")):
                made = [
                    (key, r["lo"], r["left"], body_[r["lo"] : r["hi"] + length])
                    for key, runs_, body_ in zip(*(part.column(c).to_pylist() for c in ("key", "runs")), part.column("text").cast(pa.binary()).to_pylist())
                    for r in runs_
                ]
                for k in range(0, len(made), SPLIT_RUNS):
                    key, lo, left, pieces = zip(*made[k : k + SPLIT_RUNS])
                    r = split_runs(list(pieces), np.array(left, np.int64), length, band)
                    first = np.array(lo, np.int64)[r["piece"]]
                    ends = [pa.array(x.astype(np.int32)) for x in (first + r["lo"], first + r["hi"], r["left"])]
                    hashes = [pa.array(r[c].astype(np.int64)) for c in ("anchor", "whole")]
                    keys = pa.array(np.array(key, np.int64)[r["piece"]])
                    yield pa.RecordBatch.from_arrays([keys, *ends, *hashes], ["key", "lo", "hi", "left", "anchor", "whole"])

        return run

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made: list[tuple] = []
            for runs_, body_ in zip(batch.column("runs").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                made += [(r["anchor"], r["whole"], r["left"], body_[r["lo"] : r["hi"] + length]) for r in runs_]
            types = [pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), types)], ["anchor", "whole", "left", "piece"])

    def with_text(table: DataFrame) -> DataFrame:
        """``table`` (one row per key) joined to the texts; a table of checked size travels to them."""
        small = table.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
        keys = F.broadcast(table.select("key")) if small else table.select("key")
        return rows.join(keys, "key", "left_semi").join(table, "key")

    found = level = filed(found.mapInArrow(runs, run_schema))
    for band in BANDS:
        crowded = level.where("crowded")
        if crowded.isEmpty():
            break
        texts = with_text(stored(by_key(crowded))).dropDuplicates(["key"]).select("key", "runs", "text")
        level = filed(texts.mapInArrow(split(band), run_schema))
        found = found.unionByName(level)

    pieces = with_text(stored(by_key(found.where("mixed and not crowded")))).dropDuplicates(["key"]).select("runs", "text")
    pieces = pieces.mapInArrow(cut, "anchor bigint, whole bigint, left int, piece binary")
    partial = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _sort_buckets(length), "anchor bigint, whole bigint, from bigint, to bigint"
    )
    spans = found.where("copies > 1").select("key", F.col("lo").cast("long").alias("a"), (F.col("hi") + length).cast("long").alias("b"))
    some = found.where("copies = 1 and mixed and not crowded").join(partial, ["anchor", "whole"])
    spans = spans.unionByName(some.select("key", (F.col("lo") + F.col("from")).alias("a"), (F.col("lo") + F.col("to") + length).alias("b")))
    spans = stored(spans.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("a", "b"))).alias("found")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged, kept = [], []
            for found_, body_ in zip(batch.column("found").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                out: list[dict] = []
                for s in found_:
                    if out and s["a"] <= out[-1]["end"]:
                        out[-1]["end"] = max(out[-1]["end"], s["b"])
                    else:
                        out.append({"start": s["a"], "end": s["b"]})
                edges = [0, *(e for s in out for e in (s["start"], s["end"])), len(body_)]
                kept.append(b"".join(body_[a:b] for a, b in zip(edges[::2], edges[1::2])))
                merged.append(out)
            size = [len(b) for b in batch.column("text").cast(pa.binary()).to_pylist()]
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            made = [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(merged, span), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(made, ["doc_id", "n_bytes", "spans", "kept"])

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"
    changed = with_text(spans).select("doc_id", "text", "found").mapInArrow(remove, schema)
    small = spans.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    whole = rows.join(F.broadcast(spans.select("key")) if small else spans.select("key"), "key", "left_anti")
    none = F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)")
    whole = whole.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), none.alias("spans"), F.col("text").cast("binary").alias("kept"))
    return changed.unionByName(whole)
