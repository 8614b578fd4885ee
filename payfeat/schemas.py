"""Declared schemas of the tables the jobs read."""

from pyspark.sql import types as T

PAYMENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("group_id", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("purpose", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

SNAPSHOT_DATES = T.StructType([T.StructField("target_date", T.TimestampNTZType())])

PAYMENT_FEED = T.StructType(
    [
        T.StructField("feed_line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("client_id_raw", T.StringType()),
        T.StructField("group_id_raw", T.StringType()),
        T.StructField("event_id_raw", T.StringType()),
        T.StructField("amount_raw", T.StringType()),
        T.StructField("event_ts_raw", T.StringType()),
    ]
)

PAYMENT_PROFILES = T.StructType(
    [
        T.StructField("profile_row_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("payment_group", T.StringType()),
        T.StructField("payment_date", T.TimestampNTZType()),
        T.StructField("payment_5_days_ago", T.TimestampNTZType()),
        T.StructField("total_6month", T.DecimalType(18, 2)),
        T.StructField("count_6month", T.LongType()),
        T.StructField("avg_6month", T.DecimalType(18, 2)),
        T.StructField("min_6month", T.DecimalType(18, 2)),
        T.StructField("max_6month", T.DecimalType(18, 2)),
    ]
)

TERMINAL_LOG = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("payer_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("paid_at", T.TimestampNTZType()),
    ]
)

FEATURE_MATRIX = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("obs_time", T.TimestampNTZType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_count", T.DoubleType()),
        T.StructField("days_since_last", T.DoubleType()),
        T.StructField("rank_sum", T.DoubleType()),
        T.StructField("noise_1", T.DoubleType()),
        T.StructField("noise_2", T.DoubleType()),
        T.StructField("noise_3", T.DoubleType()),
        T.StructField("noise_4", T.DoubleType()),
        T.StructField("main_channel", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("label", T.IntegerType()),
    ]
)

SCORED_ROWS = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
    ]
)

PAYMENT_COLUMNS = [f.name for f in PAYMENTS.fields]
