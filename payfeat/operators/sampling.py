"""Seeded exact-size sampling and masking without a global sort.

Each row gets a 53-bit hash of (seed, key). The sample of size k is the k rows with the
smallest (hash, key). The k-th smallest is found by radix selection: rows are counted per
12-bit hash prefix (a table of at most 4,096 rows), the prefix holding the k-th row is
kept, and the search refines inside it until that prefix holds few rows, which are then
ordered directly. Each step is one aggregate with map-side combining; the sample itself
is a plain filter, so nothing passes through one task or the driver but small counts.
"""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BITS = 53
RADIX_BITS = 12
DIRECT_LIMIT = 50_000


def sample_size(n: int, fraction: float) -> int:
    """round(fraction * n) with halves to even, computed exactly from the decimal fraction."""
    return int((Decimal(str(fraction)) * n).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


def seeded_hash(key: str, seed: int) -> Column:
    """A 53-bit non-negative hash of (seed, key)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), F.col(key)), 64 - HASH_BITS)


def _threshold(df: DataFrame, key: str, seed: int, k: int, n: int):
    """The (hash, key) of the k-th smallest row of ``n``, or None when k is 0."""
    if k <= 0:
        return None
    h = df.select(seeded_hash(key, seed).alias("_h"), F.col(key).alias("_k"))
    known, prefix, need, size = 0, 0, k, n
    while True:
        rest = HASH_BITS - known
        scoped = h if known == 0 else h.where(F.shiftright("_h", rest) == F.lit(prefix))
        if size <= DIRECT_LIMIT or rest == 0:
            last = scoped.orderBy("_h", "_k").limit(need).collect()[need - 1]
            return last["_h"], last["_k"]
        step = min(RADIX_BITS, rest)
        shift = rest - step
        counts = sorted(
            (r["_b"], r["count"]) for r in scoped.groupBy(F.shiftright("_h", shift).alias("_b")).count().collect()
        )
        below = 0
        for bucket, count in counts:
            if below + count >= need:
                prefix, need, size = bucket, need - below, count
                break
            below += count
        known += step


def picked(df: DataFrame, key: str, seed: int, k: int, n: int) -> Column:
    """True on exactly the k rows of the seeded sample (keys must be unique and non-null)."""
    thr = _threshold(df, key, seed, k, n)
    if thr is None:
        return F.lit(False)
    th, tk = thr
    h = seeded_hash(key, seed)
    return (h < F.lit(th)) | ((h == F.lit(th)) & (F.col(key) <= F.lit(tk)))


def exact_sample(df: DataFrame, fraction: float, seed: int, key: str = "row_id") -> DataFrame:
    """Exactly round(fraction * n) distinct rows (halves to even), the same for the same seed."""
    n = df.count()
    return df.where(picked(df, key, seed, sample_size(n, fraction), n))


def mask_values(df: DataFrame, columns: dict[str, int], fraction: float, key: str = "row_id") -> DataFrame:
    """Set each named column to null on its own seeded exact sample of rows; other values unchanged."""
    n = df.count()
    k = sample_size(n, fraction)
    masks = {c: picked(df, key, seed, k, n) for c, seed in columns.items()}
    return df.select(*[F.when(~masks[c], F.col(c)).alias(c) if c in masks else F.col(c) for c in df.columns])
