"""Jobs over a folder of typed payments tables: cleaning, checks and metrics.

Each job takes a Spark session and the folder holding ``users``, ``transactions`` and
``app_events`` (one Parquet table each) and returns a lazy DataFrame; nothing runs until
the caller acts on it. Jobs that publish tables take an output folder too, which
defaults to a folder under the session's shared storage root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas
from ledgerlens.operators import adoption, cleaning, journeys, ledger, metrics, quality, sessions, windows
from ledgerlens.sources.tables import read_table, read_tables


def _typed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = read_tables(spark, data_dir)
    return t[schemas.USERS], t[schemas.TRANSACTIONS], t[schemas.APP_EVENTS]


def clean_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three trusted tables of a folder, as lazy DataFrames."""
    users, txns, events = _typed(spark, data_dir)
    return {
        "clean_users": cleaning.clean_users(users),
        "clean_transactions": cleaning.clean_transactions(txns, users),
        "clean_app_events": cleaning.clean_app_events(events, users, txns),
    }


# Cleaning


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_users(read_table(spark, data_dir, schemas.USERS))


def transactions_with_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    txns = read_table(spark, data_dir, schemas.TRANSACTIONS)
    return cleaning.require_fields(txns, cleaning.TRANSACTION_REQUIRED)


def transactions_with_valid_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    users, txns, _ = _typed(spark, data_dir)
    return cleaning.valid_parties(txns, "created_at", cleaning.PARTIES, cleaning.clean_users(users))


def dedupe_transactions_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedupe_by_priority(read_table(spark, data_dir, schemas.TRANSACTIONS))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    users, txns, _ = _typed(spark, data_dir)
    return cleaning.clean_transactions(txns, users)


def app_events_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    _, txns, events = _typed(spark, data_dir)
    return windows.keep_in_window(events, "event_ts", windows.infer_month_window(txns, "created_at"))


def clean_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    users, txns, events = _typed(spark, data_dir)
    return cleaning.clean_app_events(events, users, txns)


def transaction_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    users, txns, _ = _typed(spark, data_dir)
    return cleaning.transaction_rejections(txns, users)


def app_event_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    users, txns, events = _typed(spark, data_dir)
    return cleaning.app_event_rejections(events, users, txns)


# Windows


def infer_month_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.infer_month_window(read_table(spark, data_dir, schemas.TRANSACTIONS), "created_at")


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.date_spine(infer_month_window(spark, data_dir))


# Checks


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(read_table(spark, data_dir, schemas.TRANSACTIONS), "transaction_id")


def duplicate_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_summary(read_table(spark, data_dir, schemas.TRANSACTIONS), "transaction_id")


def lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    users, txns, _ = _typed(spark, data_dir)
    return quality.lifecycle_violations(txns, dim=users)


def orphan_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    users, _, events = _typed(spark, data_dir)
    return quality.orphan_rows(events, "user_id", users).select("event_id", "user_id", "event_ts")


def out_of_window_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    _, txns, events = _typed(spark, data_dir)
    window = windows.infer_month_window(txns, "created_at")
    return windows.out_of_window_rows(events, "event_ts", window).select("event_id", "user_id", "event_ts", "side")


def orphan_transaction_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    users, txns, _ = _typed(spark, data_dir)
    roles = {"sender": "sender_user_id", "receiver": "receiver_user_id"}
    return quality.orphan_references(txns, roles, users)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(read_tables(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    names = schemas.TYPED_TABLES + schemas.RAW_TABLES
    return quality.row_counts(spark, {n: read_table(spark, data_dir, n) for n in names})


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    users, txns, events = _typed(spark, data_dir)
    return quality.anomaly_report(users, txns, events)


def anomaly_audit(spark: SparkSession, data_dir: str, month: str = "2026-01") -> DataFrame:
    users, txns, events = _typed(spark, data_dir)
    return quality.audit_counts(users, txns, events, windows.month_window(spark, month))


# Metrics


def volume_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.volume_by_currency(clean_transactions(spark, data_dir))


def total_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.total_volume(clean_transactions(spark, data_dir))


def daily_completed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_completed_volume(clean_transactions(spark, data_dir))


def volume_by_sender_country(spark: SparkSession, data_dir: str) -> DataFrame:
    users, txns, _ = _typed(spark, data_dir)
    return metrics.volume_by_sender_country(cleaning.clean_transactions(txns, users), users)


def sender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.sender_stats(clean_transactions(spark, data_dir))


def avg_transaction_size_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.avg_transaction_size_per_user(clean_transactions(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    users, txns, events = _typed(spark, data_dir)
    return metrics.daily_active_users(cleaning.active_days(events, users, txns))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_daily_active_users(clean_app_events(spark, data_dir))


def daily_active_users_series(spark: SparkSession, data_dir: str) -> DataFrame:
    users, txns, events = _typed(spark, data_dir)
    return metrics.daily_active_users_series(
        cleaning.active_days(events, users, txns), cleaning.clean_transactions(txns, users)
    )


def dau_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    users, txns, events = _typed(spark, data_dir)
    return metrics.dau_summary(cleaning.active_days(events, users, txns), cleaning.clean_transactions(txns, users))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    users, txns, events = _typed(spark, data_dir)
    return metrics.session_summary(cleaning.session_visits(events, users, txns))


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    users, txns, events = _typed(spark, data_dir)
    resumed = read_table(spark, data_dir, schemas.RESUMED_EVENTS)
    return sessions.session_gaps(events.unionByName(resumed), users, txns)


def account_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.account_ledger(clean_transactions(spark, data_dir))


def feature_adoption_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return adoption.feature_adoption_curve(clean_transactions(spark, data_dir), read_table(spark, data_dir, schemas.USERS))


# Journeys


def transfer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = clean_tables(spark, data_dir)
    return journeys.transfer_funnel(t["clean_app_events"], t["clean_transactions"])


def event_transaction_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = clean_tables(spark, data_dir)
    return journeys.event_transaction_attribution(t["clean_transactions"], t["clean_app_events"])


def nonstandard_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.nonstandard_code_values(read_tables(spark, data_dir))


def suspicious_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.suspicious_transfers(clean_transactions(spark, data_dir))


def duplicate_user_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_user_emails(read_table(spark, data_dir, schemas.USERS))
