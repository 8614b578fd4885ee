"""Raw payment-file lines: validation, typed parsing, quarantine and landing.

A line is identified by (source_file, line_no); a line landed again under a new
``feed_line_id`` counts once, represented by its smallest id. Fields are trimmed of white
space at both ends, then checked in this order (the first failure is the reject reason):

* ``bad_client_id``  client id is 1 to 18 ASCII digits
* ``bad_group_id``   group code is not blank
* ``bad_event_id``   event id is blank or 1 to 18 ASCII digits
* ``bad_amount``     an optional minus, digits, optionally a point and one or two digits
* ``bad_event_ts``   ``YYYY-MM-DD`` then a space or ``T`` then ``HH:MM:SS``, a real date and time

Valid lines become typed payments (group code upper-cased, blank event id null).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payfeat.sources.tables import work_root

_WS = r"[\p{IsWhite_Space}]"
_TS = r"^(\d{4})-(\d{2})-(\d{2})[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)$"

RULES = ["bad_client_id", "bad_group_id", "bad_event_id", "bad_amount", "bad_event_ts"]
RAW = ["client_id_raw", "group_id_raw", "event_id_raw", "amount_raw", "event_ts_raw"]


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")


def _digits(c: Column) -> Column:
    return c.rlike(r"^[0-9]{1,18}$")


def _parse_ts(c: Column) -> Column:
    part = [F.regexp_extract(c, _TS, i).cast("int") for i in range(1, 7)]
    return F.when(c.rlike(_TS), F.try_make_timestamp_ntz(*part))


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): the landed copy with the smallest feed_line_id."""
    rest = [c for c in feed.columns if c not in ("source_file", "line_no", "feed_line_id")]
    g = feed.groupBy("source_file", "line_no").agg(
        F.min(F.struct("feed_line_id", *rest)).alias("_first")
    )
    return g.select(
        F.col("_first.feed_line_id").alias("feed_line_id"), "source_file", "line_no", *[F.col(f"_first.{c}") for c in rest]
    )


def validate(lines: DataFrame) -> DataFrame:
    """Lines with trimmed fields, the parsed time and ``reason`` (null when the line is valid)."""
    t = lines.select(
        "feed_line_id", "source_file", "line_no", *[_trim(F.col(c)).alias(c) for c in RAW]
    ).withColumn("_ts", _parse_ts(F.col("event_ts_raw")))
    c, g, e, a, ts = (F.col(x) for x in RAW)
    reason = (
        F.when(~F.coalesce(_digits(c), F.lit(False)), F.lit("bad_client_id"))
        .when(g.isNull() | (g == ""), F.lit("bad_group_id"))
        .when(~(e.isNull() | (e == "") | F.coalesce(_digits(e), F.lit(False))), F.lit("bad_event_id"))
        .when(~F.coalesce(a.rlike(r"^-?[0-9]+(\.[0-9]{1,2})?$"), F.lit(False)), F.lit("bad_amount"))
        .when(F.col("_ts").isNull(), F.lit("bad_event_ts"))
    )
    return t.withColumn("reason", reason)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Typed payments from the valid, distinct lines of the feed."""
    v = validate(distinct_lines(feed)).where(F.col("reason").isNull())
    e = F.col("event_id_raw")
    return v.select(
        "feed_line_id",
        "source_file",
        "line_no",
        F.col("client_id_raw").cast("bigint").alias("client_id"),
        F.upper(F.col("group_id_raw")).alias("group_id"),
        F.when(e.isNotNull() & (e != ""), e.cast("bigint")).alias("event_id"),
        F.col("amount_raw").try_cast("decimal(18,2)").alias("amount"),
        F.col("_ts").alias("event_ts"),
    )


def feed_rejects(feed: DataFrame) -> DataFrame:
    """The distinct lines failing validation, each with the first rule it breaks."""
    v = validate(distinct_lines(feed)).where(F.col("reason").isNotNull())
    return v.select("feed_line_id", "source_file", "line_no", "reason")


def feed_file_summary(feed: DataFrame) -> DataFrame:
    """Per source file: landed rows, distinct lines, re-landed rows, valid and rejected lines."""
    landed = feed.groupBy("source_file").agg(F.count("*").alias("landed"))
    v = validate(distinct_lines(feed)).groupBy("source_file").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    j = landed.join(v, "source_file")
    return j.select(
        "source_file",
        "landed",
        "lines",
        (F.col("landed") - F.col("lines")).alias("relanded"),
        F.col("valid").cast("bigint").alias("valid"),
        F.col("rejected").cast("bigint").alias("rejected"),
    )


def land_feed(feed: DataFrame, log_path: str, quarantine_path: str) -> None:
    """Append the valid lines to the payment log and the rejects to the quarantine table.

    Both tables are partitioned by source file. Lines of a file that has landed before are merged
    with the stored ones by line number, keeping the smallest ``feed_line_id``: a repeated
    delivery doubles nothing and a partial one removes nothing.
    """
    _merge_lines(parse_feed(feed), log_path)
    _merge_lines(feed_rejects(feed), quarantine_path)


def _merge_lines(lines: DataFrame, path: str) -> None:
    spark = lines.sparkSession
    try:
        landed = spark.read.schema(lines.schema).parquet(path).select(*lines.columns)
        lines = lines.unionByName(landed.join(lines.select("source_file").distinct(), "source_file", "left_semi"))
    except AnalysisException:
        pass  # nothing has landed yet
    rest = [c for c in lines.columns if c not in ("source_file", "line_no")]
    first = lines.groupBy("source_file", "line_no").agg(F.min_by(F.struct(*rest), "feed_line_id").alias("_line"))
    work_root(spark)
    # Stored first, as the write below replaces the partitions that are read here.
    merged = first.select("source_file", "line_no", "_line.*").select(*lines.columns).checkpoint()
    writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("source_file").parquet(path)
