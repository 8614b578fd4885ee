"""Training sets and payment tables kept in storage: written, resumed and extended.

* ``training_set_roundtrip`` writes the training set as a Parquet folder and reads it back.
* ``build_snapshot_batches`` builds one snapshot date per batch into a ``SnapshotStore``:
  each date is computed from the whole payment log, written whole and then committed, so a
  rerun after a stop builds only the dates not yet committed.
* ``extend_training_set`` adds all missing dates of the calendar in one job.
* Both also rebuild the dates whose history or label horizon has gained payments since.
* ``upsert_payments`` merges the log into an ``UpsertTable`` in batches by load day, oldest
  first; a backlog can merge several consecutive days per step, which gives the same
  table because the latest load of each event wins whatever the grouping.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfeat import schemas
from payfeat.operators.snapshots import calendar
from payfeat.plans import training
from payfeat.sources.store import ID_SPAN, SnapshotStore, UpsertTable, snapshot_key
from payfeat.sources.tables import write_table


def training_set_roundtrip(payments: DataFrame, dates: DataFrame, path: str) -> DataFrame:
    """Write the training set to ``path`` (replacing earlier output) and return it read back."""
    ts = training.training_set(payments, dates)
    write_table(ts, path)
    return ts.sparkSession.read.schema(ts.schema).parquet(path).select(*training.TRAINING_COLUMNS)


def _store(payments: DataFrame, dates: DataFrame, root: str) -> SnapshotStore:
    schema = training.training_set(payments, dates.limit(0)).schema
    return SnapshotStore(payments.sparkSession, root, schema)


def _pending(payments: DataFrame, dates: DataFrame, done: dict[str, str]) -> list[tuple[str, object, str]]:
    """Key, date and content digest of each date that is missing or was built from other payments."""
    d = dates.select("target_date").where(F.col("target_date").isNotNull()).distinct()
    found = training.window_digests(payments, d).withColumn("k", snapshot_key(F.col("target_date"))).collect()
    return sorted((r["k"], r["target_date"], r["digest"]) for r in found if done.get(r["k"]) != r["digest"])


def build_snapshot_batches(payments: DataFrame, dates: DataFrame, root: str, max_batches: int | None = None) -> DataFrame:
    """Build the training set one snapshot date per batch; return the committed table.

    ``max_batches`` stops after that many batches (a later call resumes).
    """
    store = _store(payments, dates, root)
    pending = _pending(payments, dates, store.complete())
    spark = payments.sparkSession
    for i, (key, t, digest) in enumerate(pending):
        if max_batches is not None and i >= max_batches:
            break
        one = spark.createDataFrame([(t,)], schemas.SNAPSHOT_DATES)
        rows = training.training_set(payments, calendar(one)).withColumn("snapshot", F.lit(key))
        store.write(rows, {key: digest})
    return store.read()


def extend_training_set(payments: DataFrame, dates: DataFrame, root: str) -> DataFrame:
    """Build every date the store lacks, holds only partly or built from other payments; return the table."""
    store = _store(payments, dates, root)
    pending = _pending(payments, dates, store.complete())
    if pending:
        spark = payments.sparkSession
        missing = spark.createDataFrame([(t,) for _, t, _ in pending], schemas.SNAPSHOT_DATES)
        rows = training.training_set(payments, missing).withColumn("snapshot", snapshot_key(F.col("target_date")))
        store.write(rows, {k: digest for k, _, digest in pending})
    return store.read()


def load_days(payments: DataFrame, version: str = "loaded_at") -> list[tuple]:
    """Calendar days of ``version``, oldest first, each with a digest of its rows (one row per day: small)."""
    rows = payments.where(F.col(version).isNotNull()).select(F.to_date(version).alias("day"), F.xxhash64(*payments.columns).alias("h"))
    content = F.sum(F.col("h").cast("decimal(20,0)")).cast("string")
    return sorted((r[0], f"{r[1]}:{r[2]}") for r in rows.groupBy("day").agg(F.count("*"), content).collect())


def _day_unit(day, content: str) -> str:
    return f"day-{day:%Y%m%d}-{content}"


def growing_steps(days: list[tuple], stored: int, at_least: int) -> list[list[tuple]]:
    """Consecutive ``days`` to merge together: ``at_least`` of them, and as many rows as are ``stored`` by then.

    The table at least doubles with each step but the last, so a backlog rewrites it a few times, not once
    for every few days."""
    steps, step, rows = [], [], 0
    for day, content in days:
        step.append((day, content))
        rows += int(content.split(":")[0])
        if len(step) >= at_least and rows >= stored:
            steps.append(step)
            stored, step, rows = stored + rows, [], 0
    return steps + [step] if step else steps


def upsert_payments(
    payments: DataFrame,
    root: str,
    days_per_merge: int = 1,
    buckets: int = 4,
    max_merges: int | None = None,
    totals=None,
    id_span: int = ID_SPAN,
    growing: bool = False,
) -> UpsertTable:
    """Merge the log into the table at ``root`` by load day, oldest first; reruns resume.

    A batch is named by its days and their content, so rows that reach a merged day later are
    merged too, while unchanged days are skipped. With ``growing`` a step takes more than
    ``days_per_merge`` days once the table is large (``growing_steps``), and merged days are noted one by one, so that
    a later call merges only new ones."""
    table = UpsertTable(
        payments.sparkSession, root, schemas.PAYMENTS, buckets=buckets, totals=totals, id_span=id_span
    )
    days = load_days(payments)
    if growing:
        merged = table.log.states()
        new = [d for d in days if _day_unit(*d) not in merged]
        stored = sum(int(content.split(":")[0]) for day, content in days if _day_unit(day, content) in merged)
        chunks = growing_steps(new, stored, days_per_merge)
    else:
        chunks = [days[i : i + days_per_merge] for i in range(0, len(days), days_per_merge)]
    for i, chunk in enumerate(chunks):
        if max_merges is not None and i >= max_merges:
            break
        lo, hi = chunk[0][0], chunk[-1][0]
        content = hashlib.sha1(repr(chunk).encode()).hexdigest()[:16]
        unit = f"{lo:%Y%m%d}-{hi:%Y%m%d}-{content}"
        day = F.to_date("loaded_at")
        table.merge(unit, payments.where((day >= F.lit(lo)) & (day <= F.lit(hi))))
        if growing:
            table.log.record([_day_unit(*d) for d in chunk], "complete")
    return table
