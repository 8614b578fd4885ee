"""Reports over the payment log: size, data quality, code variants, client and group activity.

Every report is one or a few grouped aggregates; partial aggregation runs before each
shuffle, so a client holding a large share of the log is combined inside the scan tasks.
Reports "over the current log" first resolve re-delivered rows with ``current_log``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payfeat.functions import group_code, month_start
from payfeat.operators.current_log import current_log
from payfeat.operators.row_index import ordered_index

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def dataset_summary(payments: DataFrame) -> DataFrame:
    """One row: all rows, distinct non-null clients and event ids, and the column count."""
    return payments.agg(
        F.count("*").alias("rows"),
        F.count_distinct("client_id").alias("clients"),
        F.count_distinct("event_id").alias("events"),
    ).select("rows", "clients", "events", F.lit(len(payments.columns)).cast("int").alias("columns"))


def quality_report(payments: DataFrame, late_days: int = 7) -> DataFrame:
    """One (metric, value) row per data-quality figure of the log."""
    cols = payments.columns
    counts = payments.agg(
        F.count("*").alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols],
        F.count_if(
            F.col("event_ts").isNotNull()
            & F.col("loaded_at").isNotNull()
            & (F.col("loaded_at") > F.col("event_ts") + F.make_dt_interval(days=F.lit(late_days)))
        ).alias("late_rows"),
        F.count_if(F.col("amount") == 0).alias("zero_amounts"),
        F.count_if(F.col("amount") < 0).alias("negative_amounts"),
        F.count_distinct("group_id").alias("_raw_codes"),
        F.count_distinct(group_code(F.col("group_id"))).alias("_codes"),
    )
    distinct_rows = payments.distinct()
    repeats = distinct_rows.agg(F.count("*").alias("_distinct"))
    resent = (
        distinct_rows.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .count()
        .agg(F.count_if(F.col("count") >= 2).alias("resent_event_ids"))
    )
    names = ["rows"] + [f"null_{c}" for c in cols] + ["late_rows", "zero_amounts", "negative_amounts"]
    first = counts.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(n).alias("metric"), F.col(n).cast("bigint").alias("value")) for n in names],
                F.struct(
                    F.lit("group_variants").alias("metric"),
                    (F.col("_raw_codes") - F.col("_codes")).cast("bigint").alias("value"),
                ),
            )
        ).alias("m")
    ).select("m.*")
    exact = repeats.select(
        F.lit("exact_repeats").alias("metric"),
        (counts.select("rows").scalar() - F.col("_distinct")).cast("bigint").alias("value"),
    )
    resent_row = resent.select(F.lit("resent_event_ids").alias("metric"), F.col("resent_event_ids").cast("bigint").alias("value"))
    return first.unionByName(exact).unionByName(resent_row)


def group_code_variants(payments: DataFrame) -> DataFrame:
    """Each distinct raw group code with its normalised form, its rows and how many raw codes share the form."""
    per_code = payments.where(F.col("group_id").isNotNull()).groupBy("group_id").agg(F.count("*").alias("rows"))
    per_code = per_code.withColumn("normalized", group_code(F.col("group_id")))
    variants = F.count("*").over(Window.partitionBy("normalized"))
    return per_code.select("group_id", "normalized", "rows", variants.cast("bigint").alias("variants"))


def client_activity_summary(payments: DataFrame) -> DataFrame:
    """Per client over the current log: events, total paid, refunds, groups used, first and last payment."""
    cur = current_log(payments).where(F.col("client_id").isNotNull())
    g = cur.groupBy("client_id").agg(
        F.count("*").alias("events"),
        F.sum("amount").alias("total_amount"),
        F.count_if(F.col("amount") < 0).alias("refunds"),
        F.count_distinct(group_code(F.col("group_id"))).alias("groups"),
        F.min("event_ts").alias("first_payment"),
        F.max("event_ts").alias("last_payment"),
    )
    return g.select(
        "client_id",
        "events",
        F.coalesce(F.col("total_amount"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("total_amount"),
        F.col("refunds").cast("bigint").alias("refunds"),
        F.col("groups").cast("bigint").alias("groups"),
        "first_payment",
        "last_payment",
    )


def client_group_monthly(payments: DataFrame) -> DataFrame:
    """Per client, normalised group and calendar month over the current log: payments, total, refunds."""
    cur = current_log(payments).where(
        F.col("client_id").isNotNull() & F.col("group_id").isNotNull() & F.col("event_ts").isNotNull()
    )
    g = cur.groupBy(
        "client_id", group_code(F.col("group_id")).alias("group_code"), month_start(F.col("event_ts")).alias("month")
    ).agg(
        F.count("*").alias("payments"),
        F.sum("amount").alias("total_amount"),
        F.count_if(F.col("amount") < 0).alias("refunds"),
    )
    return g.select(
        "client_id",
        "group_code",
        "month",
        "payments",
        F.coalesce(F.col("total_amount"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("total_amount"),
        F.col("refunds").cast("bigint").alias("refunds"),
    )


def refund_summary(payments: DataFrame) -> DataFrame:
    """Per normalised group over the current log: payments, refunds, zero amounts, refunded total and share."""
    cur = current_log(payments).where(F.col("group_id").isNotNull())
    g = cur.groupBy(group_code(F.col("group_id")).alias("group_code")).agg(
        F.count("*").alias("payments"),
        F.count_if(F.col("amount") < 0).alias("refunds"),
        F.count_if(F.col("amount") == 0).alias("zero_amounts"),
        F.sum(F.when(F.col("amount") < 0, F.col("amount"))).alias("refund_total"),
    )
    return g.select(
        "group_code",
        "payments",
        F.col("refunds").cast("bigint").alias("refunds"),
        F.col("zero_amounts").cast("bigint").alias("zero_amounts"),
        F.coalesce(F.col("refund_total"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("refund_total"),
        (F.col("refunds") / F.col("payments")).alias("refund_share"),
    )


def top_clients(payments: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` clients with the most distinct event ids (ties by client id), with their share of all ids."""
    ev = payments.select("client_id", "event_id").where(F.col("client_id").isNotNull() & F.col("event_id").isNotNull())
    per_client = ev.distinct().groupBy("client_id").agg(F.count("*").alias("events"))
    total = payments.agg(F.count_distinct("event_id")).scalar()
    top = per_client.orderBy(F.col("events").desc(), F.col("client_id").asc()).limit(n)
    pos = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("client_id").asc()))
    return top.select(pos.cast("int").alias("position"), "client_id", "events", (F.col("events") / total).alias("share"))


def approx_distinct_clients(payments: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct clients per normalised group and month, from mergeable HLL sketches.

    The sketches are built map-side and merged in the shuffle, so the cost does not grow
    with distinct clients; small counts are exact (the sketch keeps a list below its capacity).
    """
    p = payments.where(F.col("client_id").isNotNull() & F.col("group_id").isNotNull() & F.col("event_ts").isNotNull())
    g = p.groupBy(group_code(F.col("group_id")).alias("group_code"), month_start(F.col("event_ts")).alias("month")).agg(
        F.hll_sketch_agg(F.col("client_id"), lg_k).alias("_sketch")
    )
    return g.select("group_code", "month", F.hll_sketch_estimate("_sketch").cast("bigint").alias("clients"))


def approx_amount_quantiles(payments: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per normalised group (values from the data)."""
    p = payments.where(F.col("group_id").isNotNull() & F.col("amount").isNotNull())
    g = p.groupBy(group_code(F.col("group_id")).alias("group_code")).agg(
        F.count("*").alias("rows"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "group_code",
        "rows",
        *[F.col("_q")[i].cast("decimal(18,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def payment_sequence(payments: DataFrame) -> DataFrame:
    """All rows with a client, numbered 1.. per client in time order (ties broken by the other columns).

    Numbered with ``ordered_index`` on range partitions of (client, order), so even a client
    holding a large share of the log is spread over many tasks.
    """
    order = [
        F.col(c).asc_nulls_last()
        for c in ["event_ts", "event_id", "loaded_at", "group_id", "amount", "channel", "purpose"]
    ]
    p = payments.where(F.col("client_id").isNotNull())
    return ordered_index(p, order, name="seq", start=1, partition=["client_id"])
