"""Laws that hold whatever the data: unique clean keys, idempotent cleaning, totals
that add up, report and audit in agreement, and results that ignore partitioning and
the session time zone."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, metrics, quality, windows
from ledgerlens.plans import reports
from ledgerlens.sources.tables import read_tables

from oracle import rows_of_spark


def _same(a, b):
    key = lambda r: tuple((x is None, str(x)) for x in r)
    return sorted(rows_of_spark(a), key=key) == sorted(rows_of_spark(b), key=key)


def test_clean_keys_are_unique(spark, odd_dir):
    t = reports.clean_tables(spark, odd_dir)
    for name, key in (("clean_transactions", "transaction_id"), ("clean_app_events", "event_id"), ("clean_users", "user_id")):
        df = t[name]
        assert df.count() == df.select(key).distinct().count(), name


def test_cleaning_is_idempotent(spark, odd_dir):
    t = read_tables(spark, odd_dir)
    users = cleaning.clean_users(t["users"])
    assert _same(cleaning.clean_users(users), users)
    clean = cleaning.clean_transactions(t["transactions"], t["users"])
    assert _same(cleaning.clean_transactions(clean, t["users"]), clean)


def test_currency_volumes_add_up_to_the_total(spark, sf01):
    by_currency = reports.volume_by_currency(spark, sf01).agg(F.sum("total_volume_transacted"), F.sum("completed_txn_count")).first()
    total = reports.total_volume(spark, sf01).first()
    assert by_currency[0] == total[0] and by_currency[1] == total[1]
    by_sender = reports.sender_stats(spark, sf01).agg(F.sum("total_sent_amount"), F.sum("completed_txn_count")).first()
    assert by_sender[0] == total[0] and by_sender[1] == total[1]


def test_report_agrees_with_audit_for_the_same_month(spark, sf01):
    t = read_tables(spark, sf01)
    window = windows.infer_month_window(t["transactions"], "created_at").first()
    month = f"{window['window_start']:%Y-%m}"
    report = {r["anomaly"]: r for r in reports.anomaly_report(spark, sf01).collect()}
    audit = {r["counter"]: r["value"] for r in reports.anomaly_audit(spark, sf01, month).collect()}
    same = {
        "users_missing_email": "users_missing_email",
        "users_missing_signup_at": "users_missing_signup_at",
        "transactions_before_signup_or_unknown_signup": "transactions_before_signup_or_unknown_signup",
        "transactions_missing_amount": "transactions_missing_amount",
        "app_events_orphan_user_id": "events_orphan_user_id",
        "app_events_missing_event_type": "events_missing_event_type",
        "app_events_out_of_intended_month_window": "events_out_of_window",
    }
    for a, c in same.items():
        assert report[a]["bad_rows"] == audit[c], a
    dup = report["transactions_duplicate_transaction_id"]
    assert dup["bad_rows"] == audit["transactions_duplicate_rows_total"]
    assert dup["distinct_ids"] == audit["transactions_duplicate_distinct_ids"]


def test_results_ignore_partitioning(spark, odd_dir):
    t = read_tables(spark, odd_dir)
    users, txns, events = t["users"], t["transactions"], t["app_events"]
    a = cleaning.clean_transactions(txns, users)
    b = cleaning.clean_transactions(txns.repartition(7, "created_at"), users.repartition(3))
    assert _same(a, b)
    ev_a = metrics.daily_active_users(cleaning.clean_app_events(events, users, txns))
    ev_b = metrics.daily_active_users(cleaning.clean_app_events(events.repartition(5), users, txns.repartition(2)))
    assert _same(ev_a, ev_b)
    assert _same(quality.anomaly_report(users, txns, events), quality.anomaly_report(users.repartition(4), txns.repartition(9), events.repartition(6)))


def test_results_ignore_the_session_time_zone(spark, odd_dir):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        a = [rows_of_spark(reports.dau_summary(spark, odd_dir)), rows_of_spark(reports.daily_completed_volume(spark, odd_dir).orderBy("date", "currency"))]
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        b = [rows_of_spark(reports.dau_summary(spark, odd_dir)), rows_of_spark(reports.daily_completed_volume(spark, odd_dir).orderBy("date", "currency"))]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert a == b
