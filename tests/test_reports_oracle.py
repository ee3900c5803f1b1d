"""Each report job returns what the same question, asked of DuckDB in SQL, returns."""

from __future__ import annotations

import pytest

from ledgerlens.operators import adoption, cleaning, ledger, metrics, quality, sessions, windows
from ledgerlens.plans import reports

from oracle import assert_same, duck

CASES = [
    ("clean_users", reports.clean_users, cleaning.CLEAN_USERS_SQL, False),
    ("transactions_with_required_fields", reports.transactions_with_required_fields, cleaning.TRANSACTIONS_WITH_REQUIRED_FIELDS_SQL, False),
    ("transactions_with_valid_parties", reports.transactions_with_valid_parties, cleaning.TRANSACTIONS_WITH_VALID_PARTIES_SQL, False),
    ("dedupe_transactions_by_status", reports.dedupe_transactions_by_status, cleaning.DEDUPE_TRANSACTIONS_BY_STATUS_SQL, False),
    ("clean_transactions", reports.clean_transactions, cleaning.CLEAN_TRANSACTIONS_SQL, False),
    ("app_events_in_window", reports.app_events_in_window, cleaning.APP_EVENTS_IN_WINDOW_SQL, False),
    ("clean_app_events", reports.clean_app_events, cleaning.CLEAN_APP_EVENTS_SQL, False),
    ("transaction_rejections", reports.transaction_rejections, cleaning.TRANSACTION_REJECTIONS_SQL, False),
    ("app_event_rejections", reports.app_event_rejections, cleaning.APP_EVENT_REJECTIONS_SQL, False),
    ("infer_month_window", reports.infer_month_window, windows.INFER_MONTH_WINDOW_SQL, False),
    ("date_spine", reports.date_spine, windows.DATE_SPINE_SQL, False),
    ("duplicate_transaction_ids", reports.duplicate_transaction_ids, quality.DUPLICATE_TRANSACTION_IDS_SQL, False),
    ("duplicate_transaction_summary", reports.duplicate_transaction_summary, quality.DUPLICATE_TRANSACTION_SUMMARY_SQL, False),
    ("lifecycle_violations", reports.lifecycle_violations, quality.LIFECYCLE_VIOLATIONS_SQL, False),
    ("orphan_app_events", reports.orphan_app_events, quality.ORPHAN_APP_EVENTS_SQL, False),
    ("out_of_window_app_events", reports.out_of_window_app_events, quality.OUT_OF_WINDOW_APP_EVENTS_SQL, False),
    ("orphan_transaction_parties", reports.orphan_transaction_parties, quality.ORPHAN_TRANSACTION_PARTIES_SQL, False),
    ("null_profile", reports.null_profile, quality.NULL_PROFILE_SQL, False),
    ("table_row_counts", reports.table_row_counts, quality.TABLE_ROW_COUNTS_SQL, False),
    ("anomaly_report", reports.anomaly_report, quality.ANOMALY_REPORT_SQL, True),
    ("anomaly_audit", reports.anomaly_audit, quality.ANOMALY_AUDIT_SQL, False),
    ("volume_by_currency", reports.volume_by_currency, metrics.VOLUME_BY_CURRENCY_SQL, True),
    ("total_volume", reports.total_volume, metrics.TOTAL_VOLUME_SQL, False),
    ("daily_completed_volume", reports.daily_completed_volume, metrics.DAILY_COMPLETED_VOLUME_SQL, False),
    ("volume_by_sender_country", reports.volume_by_sender_country, metrics.VOLUME_BY_SENDER_COUNTRY_SQL, False),
    ("sender_stats", reports.sender_stats, metrics.SENDER_STATS_SQL, False),
    ("avg_transaction_size_per_user", reports.avg_transaction_size_per_user, metrics.AVG_TRANSACTION_SIZE_PER_USER_SQL, False),
    ("daily_active_users", reports.daily_active_users, metrics.DAILY_ACTIVE_USERS_SQL, False),
    ("daily_active_users_series", reports.daily_active_users_series, metrics.DAILY_ACTIVE_USERS_SERIES_SQL, False),
    ("dau_summary", reports.dau_summary, metrics.DAU_SUMMARY_SQL, False),
    ("session_summary", reports.session_summary, metrics.SESSION_SUMMARY_SQL, False),
    ("session_gaps", reports.session_gaps, sessions.SESSION_GAPS_SQL, False),
    ("account_ledger", reports.account_ledger, ledger.ACCOUNT_LEDGER_SQL, False),
    ("feature_adoption_curve", reports.feature_adoption_curve, adoption.FEATURE_ADOPTION_CURVE_SQL, False),
    ("nonstandard_code_values", reports.nonstandard_code_values, quality.NONSTANDARD_CODE_VALUES_SQL, False),
    ("suspicious_transfers", reports.suspicious_transfers, quality.SUSPICIOUS_TRANSFERS_SQL, False),
    ("duplicate_user_emails", reports.duplicate_user_emails, quality.DUPLICATE_USER_EMAILS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder, name, job, sql, ordered):
    path = request.getfixturevalue(folder)
    n = assert_same(job(spark, path), duck(path), sql, ordered=ordered)
    assert n >= 0
