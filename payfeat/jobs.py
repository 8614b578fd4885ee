"""One function per job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the tables as ``<name>.parquet``. Each function reads
what it needs with the declared schema and returns a lazy DataFrame; jobs that store
tables or checkpoints keep them under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfeat import schemas
from payfeat.operators import drift, folds, lagged, metrics, profiling, sampling, trailing
from payfeat.operators.current_log import current_log
from payfeat.plans import backtest, daily_sums, forecast, importance, model_jobs, ranks, reports, spend, stored, training, training_selection
from payfeat.sources import feed, read_declared, read_payments, read_snapshot_dates, table_path
from payfeat.sources.store import upsert_layout


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_payments(spark, _path(data_dir, "payments"))


def snapshot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_snapshot_dates(spark, _path(data_dir, "snapshot_dates"))


def payment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, _path(data_dir, "payment_profiles"), schemas.PAYMENT_PROFILES)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, _path(data_dir, "feature_matrix"), schemas.FEATURE_MATRIX)


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, _path(data_dir, "scored_rows"), schemas.SCORED_ROWS)


def terminal_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, _path(data_dir, "terminal_log"), schemas.TERMINAL_LOG)


def payment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, _path(data_dir, "payment_feed"), schemas.PAYMENT_FEED)


# --- point-in-time training set -------------------------------------------------------


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """180-day history, 5-day label, k = 60, written as a new Parquet table and read from there."""
    p, d = _path(data_dir, "payments"), _path(data_dir, "snapshot_dates")
    target = f"{table_path(spark, 'training_set', p, d)}/{uuid.uuid4().hex}"
    return stored.training_set_roundtrip(payments(spark, data_dir), snapshot_dates(spark, data_dir), target)


def training_set_custom_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set with a 90-day history, a 7-day horizon and score constant 30."""
    return training.training_set(
        payments(spark, data_dir), snapshot_dates(spark, data_dir), lookback_days=90, horizon_days=7, k=30
    )


def training_set_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set built per calendar quarter of snapshot dates and combined by union."""
    return training.training_set_in_batches(payments(spark, data_dir), snapshot_dates(spark, data_dir))

def training_set_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set from rows already loaded at each snapshot time."""
    return training.training_set(payments(spark, data_dir), snapshot_dates(spark, data_dir), known_at_snapshot=True)


def history_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.history_pairs(payments(spark, data_dir), snapshot_dates(spark, data_dir))


def horizon_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.horizon_pairs(payments(spark, data_dir), snapshot_dates(spark, data_dir))


def rfm_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    f = training.group_features(payments(spark, data_dir), snapshot_dates(spark, data_dir), with_label=False)
    return f.select(*training.KEYS, "total_amount", "payment_count", "last_payment_date")


def days_since_last(spark: SparkSession, data_dir: str) -> DataFrame:
    f = training.group_features(payments(spark, data_dir), snapshot_dates(spark, data_dir), with_label=False)
    return f.select(*training.KEYS, "last_payment_date", "days_since_last")


def rfm_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    f = training.group_features(payments(spark, data_dir), snapshot_dates(spark, data_dir), with_label=False)
    return training.add_ranks(f).select(*training.KEYS, "rank_sum", "rank_freq", "rank_recency")


def rrf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    f = training.group_features(payments(spark, data_dir), snapshot_dates(spark, data_dir), with_label=False)
    s = training.add_scores(training.add_ranks(f))
    return s.select(*training.KEYS, "sum_score", "freq_score", "recency_score")


def future_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.future_groups(payments(spark, data_dir), snapshot_dates(spark, data_dir))


def future_label(spark: SparkSession, data_dir: str) -> DataFrame:
    f = training.group_features(payments(spark, data_dir), snapshot_dates(spark, data_dir))
    return f.select(*training.KEYS, "target")


def label_base_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.label_base_rate(payments(spark, data_dir), snapshot_dates(spark, data_dir))


def top_group_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the three reciprocal-rank scores, added up, name a group that the client pays next."""
    return training.top_group_hits(payments(spark, data_dir), snapshot_dates(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.late_arrival_profile(payments(spark, data_dir), snapshot_dates(spark, data_dir))


def snapshot_horizon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.snapshot_horizon_coverage(payments(spark, data_dir), snapshot_dates(spark, data_dir))


# --- lagged group ranks ---------------------------------------------------------------


def lagged_group_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enriched payment with the ranks of its own group in its lagged 180-day window."""
    return lagged.lagged_group_ranks(payment_profiles(spark, data_dir))


def lagged_group_ranks_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranks merged back on (client, group, payment date), duplicate keys multiplying."""
    return lagged.lagged_group_ranks(payment_profiles(spark, data_dir), fanout=True)


def lagged_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return lagged.lagged_window(payment_profiles(spark, data_dir))


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return lagged.window_stats(payment_profiles(spark, data_dir))


def dense_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return lagged.dense_ranks(lagged.window_stats(payment_profiles(spark, data_dir)))


def payment_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments enriched with anchor times and trailing 180-day amount statistics."""
    return trailing.trailing_stats(payments(spark, data_dir))


def lagged_group_ranks_from_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing statistics from the raw log, then each payment's lagged group ranks."""
    ranked = ranks.ranks_from_payments(payments(spark, data_dir))
    return ranked.select(
        "event_id", "client_id", "payment_group", "payment_date", *[f"{s}_rank" for s in lagged.STATS]
    )


def terminal_group_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged group ranks for every payment of the card-terminal log."""
    return ranks.ranks_in_log(terminal_log(spark, data_dir), "entry_id", "payer_id", "category", "amount", "paid_at")


# --- payment log and reports ----------------------------------------------------------


def payments_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment log read with its declared schema; every row unchanged."""
    return payments(spark, data_dir)


def payments_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current log: each event once, in its latest loaded version."""
    return current_log(payments(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dataset_summary(payments(spark, data_dir))


def payments_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quality_report(payments(spark, data_dir))


def group_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.group_code_variants(payments(spark, data_dir))


def client_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.client_activity_summary(payments(spark, data_dir))


def client_group_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.client_group_monthly(payments(spark, data_dir))


def refund_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.refund_summary(payments(spark, data_dir))


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_clients(payments(spark, data_dir))


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_clients(payments(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_amount_quantiles(payments(spark, data_dir))


def payment_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_sequence(payments(spark, data_dir))


# --- raw payment files ----------------------------------------------------------------


def payment_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid landed lines as typed payments, each line once; they are added to the stored log of
    parsed payments, and the invalid ones to the quarantine beside it."""
    lines = payment_feed(spark, data_dir)
    root = table_path(spark, "payment_feed", _path(data_dir, "payment_feed"))
    feed.land_feed(lines, f"{root}/payments", f"{root}/quarantine")
    return feed.parse_feed(lines)


def payment_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines failing validation, with the first rule broken."""
    return feed.feed_rejects(payment_feed(spark, data_dir))


def payment_feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_file_summary(payment_feed(spark, data_dir))


# --- evaluation of held-out scores ----------------------------------------------------

_MODEL_FOLD = ["model_version", "fold"]


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(scored_rows(spark, data_dir), _MODEL_FOLD)


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc_binned(scored_rows(spark, data_dir), _MODEL_FOLD)


def neg_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.neg_rmse(scored_rows(spark, data_dir), _MODEL_FOLD)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_metrics(scored_rows(spark, data_dir), _MODEL_FOLD)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.model_comparison(scored_rows(spark, data_dir))


# --- feature-matrix preparation -------------------------------------------------------

ORDER_TIME, ORDER_TIEBREAK = "obs_time", "row_id"


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_profile(feature_matrix(spark, data_dir))


def equal_width_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    fm = feature_matrix(spark, data_dir)
    return profiling.equal_width_bins(fm.select("row_id", "total_amount"), "total_amount")


def exact_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly 15% of feature-matrix rows (halves to even), seeded."""
    return sampling.exact_sample(feature_matrix(spark, data_dir), 0.15, seed=42).select("row_id")


def mask_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """15% of noise_1, noise_3 and segment blanked, each on its own seeded rows."""
    fm = feature_matrix(spark, data_dir).select("row_id", "noise_1", "noise_3", "segment")
    return sampling.mask_values(fm, {"noise_1": 53, "noise_3": 49, "segment": 50}, 0.15)


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = folds.time_series_folds(feature_matrix(spark, data_dir), ORDER_TIME, ORDER_TIEBREAK, k=5)
    return rows.select("row_id", "position", "test_fold")


def fold_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return folds.fold_class_balance(feature_matrix(spark, data_dir), ORDER_TIME, ORDER_TIEBREAK, k=5)


# --- models over the feature matrix ----------------------------------------------------


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each numeric feature moved, per snapshot, from everything before it."""
    return drift.feature_drift(feature_matrix(spark, data_dir), model_jobs.NUMERIC)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_jobs.encoded_columns(feature_matrix(spark, data_dir))


def gbt_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_jobs.gbt_predictions(feature_matrix(spark, data_dir))


def cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_jobs.cv_scores(feature_matrix(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_jobs.feature_importance(feature_matrix(spark, data_dir))


def elimination_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_jobs.elimination_path(feature_matrix(spark, data_dir))


def elimination_path_by_threes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive elimination that drops three features a round and ends at the minimum."""
    return model_jobs.elimination_path(feature_matrix(spark, data_dir), step=3)


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_jobs.rolling_backtest(feature_matrix(spark, data_dir))


def next_payment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups each client is likely to pay within five days of the newest snapshot."""
    return forecast.next_payment_groups(payments(spark, data_dir), snapshot_dates(spark, data_dir))


def next_spend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features best predict the amount a client pays in a group within five days."""
    return spend.next_spend_features(payments(spark, data_dir), snapshot_dates(spark, data_dir))


def prediction_change_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature changes the classifier's prediction, with the splits behind the figure."""
    return importance.prediction_change_importance(feature_matrix(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment classifier against the reciprocal-rank baseline on whole snapshot dates."""
    return backtest.forecast_backtest(payments(spark, data_dir), snapshot_dates(spark, data_dir))


def client_history_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment forecast that knows each client by its earlier label rate."""
    return backtest.client_history_forecast(feature_matrix(spark, data_dir))


def selected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_jobs.selected_features(spark, _path(data_dir, "feature_matrix"), feature_matrix(spark, data_dir))


def training_set_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set from payments, then its best feature subset by time-ordered elimination."""
    return training_selection.select_training_features(payments(spark, data_dir), snapshot_dates(spark, data_dir))


# --- stored and incremental tables -------------------------------------------------------

UPSERT_DAYS_PER_MERGE = 30


def training_set_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set written to a Parquet folder (replacing earlier output) and read back."""
    p, d = _path(data_dir, "payments"), _path(data_dir, "snapshot_dates")
    target = table_path(spark, "training_set_roundtrip", p, d)
    return stored.training_set_roundtrip(payments(spark, data_dir), snapshot_dates(spark, data_dir), target)


def training_set_snapshot_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set built one snapshot date per batch into a stored table; reruns resume."""
    p, d = _path(data_dir, "payments"), _path(data_dir, "snapshot_dates")
    root = table_path(spark, "training_set_batches", p, d)
    return stored.build_snapshot_batches(payments(spark, data_dir), snapshot_dates(spark, data_dir), root)


def training_set_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored training set, brought up to date from daily sums of the payments that are new."""
    p, d = _path(data_dir, "payments"), _path(data_dir, "snapshot_dates")
    root = table_path(spark, "training_set_from_days", p, d)
    return daily_sums.keep_training_set(payments(spark, data_dir), snapshot_dates(spark, data_dir), root)


def payments_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log merged by load day into a table keyed by event id (a backlog merges 30 days or more per step)."""
    p = _path(data_dir, "payments")
    root = table_path(spark, "payments_upsert", p, upsert_layout())
    table = stored.upsert_payments(payments(spark, data_dir), root, days_per_merge=UPSERT_DAYS_PER_MERGE, growing=True)
    return table.read()
