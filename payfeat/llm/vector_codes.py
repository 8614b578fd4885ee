"""Vectors compressed to one codebook entry per part (product quantisation), trained by Lloyd's method.

Every vector is cut into parts, and each part becomes a member of the nearest entry at its position.
Members are dealt over the cluster once, by position, entry and salt, so that a crowded entry has several
owners. In each round the owners add up their resident members, and the sums give the new entries. The
members then look for their nearest entry again, and only those that change it move to other owners.
Codebooks have a fixed size and travel with the tasks; sums reach the driver as one row per entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfeat.llm.embedding_dedup import usable
from payfeat.llm.linking import stored

LARGEST = 1 << 16
MEMBERS_PER_OWNER = 1_000_000
_MEMBER = "row long, position int, entry int, part binary"


def _numbers(column: pa.Array, width: int) -> np.ndarray:
    """One row of integers per member."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, width).astype(np.int64)


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the closest entry, the lowest on a tie, and its squared distance."""
    entry, error = np.zeros(len(parts), np.int32), np.zeros(len(parts), np.int64)
    for k in range(0, len(parts), 4096):
        distance = ((parts[k : k + 4096, None] - codebook[None]) ** 2).sum(axis=2)
        entry[k : k + 4096] = distance.argmin(axis=1)
        error[k : k + 4096] = distance.min(axis=1)
    return entry, error


def _reassigned(codebooks: np.ndarray):
    """Members with their nearest entry as ``nearest`` and its squared distance as ``error``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, position = _numbers(batch.column("part"), codebooks.shape[2]), batch.column("position").to_numpy()
            entry, error = np.zeros(len(parts), np.int32), np.zeros(len(parts), np.int64)
            for p in np.unique(position):
                at = np.flatnonzero(position == p)
                entry[at], error[at] = nearest(parts[at], codebooks[p])
            yield batch.append_column("nearest", pa.array(entry)).append_column("error", pa.array(error))

    return run


def _added_up(width: int, entries: int):
    """One row per position and entry of a task's members: how many there are, and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(0, np.int64), np.zeros((0, width), np.int64)
        for batch in batches:
            if batch.num_rows:
                owner = batch.column("position").to_numpy().astype(np.int64) * entries + batch.column("entry").to_numpy()
                more = max(0, int(owner.max()) + 1 - len(count))
                count, total = np.pad(count, (0, more)), np.pad(total, ((0, more), (0, 0)))
                np.add.at(total, owner, _numbers(batch.column("part"), width))
                count += np.bincount(owner, minlength=len(count))
        owner = np.flatnonzero(count)
        total = pa.array(total[owner].tolist(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(count[owner]), total], ["owner", "n", "total"])

    return run


def _new_entries(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Floor of the mean of each entry's members; entries without members stay."""
    _, entries, width = codebooks.shape
    sums = members.select("position", "entry", "part").mapInArrow(_added_up(width, entries), "owner long, n long, total array<long>")
    sums = sums.groupBy("owner").agg(F.sum("n").alias("n"), *[F.sum(F.get("total", F.lit(k))).alias(f"x{k}") for k in range(width)])
    changed = codebooks.copy()
    for owner, n, *total in sums.collect():
        changed[owner // entries, owner % entries] = [t // n for t in total]
    return changed


def vector_codes(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> DataFrame:
    """One row per usable vector: ``vec_id``, ``code`` (two hex digits per part), ``error`` (squared distance to
    the coded vector), ``label_error`` (summed over equal labels, nulls together) and ``codebooks_sha256``.

    Components x count as floor(scale * x). The codebooks start from the vectors with the smallest ids, each
    round assigns all parts and moves every entry to the floor of its members' mean, and a last assignment
    gives the codes. Vectors are left out if they are null or hold null or non-finite components, and also
    if a component reaches ``LARGEST`` either way, since errors might then not fit, or if their length is not
    that of the first vector or cannot be cut into equal parts. Repeated ids are coded one by one, rows
    without an id come last among the first vectors, and other columns are ignored.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must lie between 1 and 256")
    v = F.col("v")
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("v"))
    rows = rows.where(usable("v") & F.forall(v, lambda x: F.abs(x) < LARGEST) & (F.size(v) % parts == 0))
    ordered = rows.orderBy(F.col("vec_id").asc_nulls_last(), "v")
    first = ordered.limit(1).select(F.size(v)).first()
    size = first[0] if first else parts
    rows = rows.where(F.size(v) == size)
    whole = F.transform(v, lambda x: F.floor(x * scale).cast("int"))
    rows = stored(rows.select(F.monotonically_increasing_id().alias("row"), "vec_id", "label", whole.alias("v")))
    start = rows.orderBy(F.col("vec_id").asc_nulls_last(), "v").limit(entries).select("v").collect()
    width = size // parts
    codebooks = np.array([r[0] for r in start], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch.column("v").flatten().to_numpy().astype("<i4").reshape(-1, width)
            position = np.tile(np.arange(parts, dtype=np.int32), batch.num_rows)
            entry = np.zeros(len(data), np.int32)
            for p in range(parts):
                entry[p::parts] = nearest(data[p::parts].astype(np.int64), codebooks[p])[0]
            row = np.repeat(batch.column("row").to_numpy(), parts)
            piece = pa.array([d.tobytes() for d in data], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(position), pa.array(entry), piece], ["row", "position", "entry", "part"])

    salts = max(1, rows.count() // MEMBERS_PER_OWNER)
    to_owners = lambda members: members.repartition("position", "entry", F.pmod(F.xxhash64("row"), F.lit(salts)))
    members = stored(to_owners(rows.select("row", "v").mapInArrow(cut, _MEMBER)))
    for _ in range(rounds):
        codebooks = _new_entries(members, codebooks)
        found = stored(members.mapInArrow(_reassigned(codebooks), f"{_MEMBER}, nearest int, error long"))
        stay = found.where("nearest = entry")
        move = to_owners(found.where("nearest <> entry").withColumn("entry", F.col("nearest")))
        members = stay.unionByName(move).drop("nearest", "error")

    codes = found.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("position", "nearest"))).alias("code"), F.sum("error").alias("error")
    )
    digits = F.transform("code", lambda c: F.lpad(F.lower(F.hex(c["nearest"])), 2, "0"))
    coded = stored(rows.select("row", "vec_id", "label").join(codes, "row").withColumn("code", F.array_join(digits, "")))
    per_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = coded.join(per_label, F.col("label").eqNullSafe(F.col("_label")))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
