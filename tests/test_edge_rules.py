"""Hand-derived results on a small made-up fixture that pins the rules: status beats
recency, filters run before deduplication, three windows, and empty months."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from ledgerlens import schemas
from ledgerlens.operators import cleaning, metrics, quality, windows

D = decimal.Decimal
T = dt.datetime

# Made-up users, transfers and events for the tests.
USERS = [
    (1, "Ana", "Reis", "ana@example.com", "PT", T(2026, 1, 1, 0, 0, 0)),
    (2, "Bo", "Lind", None, "FR", T(2026, 1, 5, 12, 0, 0)),
    (3, "Cy", "Marsh", "cy@example.com", "FR", None),
    (4, "Di", "Novak", None, "CH", T(2026, 1, 20, 8, 0, 0)),
    (5, "Ed", "Ortiz", "ed@example.com", "DE", T(2026, 1, 2, 9, 30, 0)),
]
TXNS = [
    ("t01", 1, 2, D("10.00"), "EUR", "completed", T(2026, 1, 5, 12, 0, 0)),
    ("t02", 1, 2, D("20.00"), "EUR", "completed", T(2026, 1, 5, 11, 59, 59)),
    ("t03", 4, 1, D("30.00"), "BTC", "completed", T(2026, 1, 10)),
    ("t04", 3, 1, D("40.00"), "BTC", "completed", T(2026, 1, 15)),
    ("t05", 1, 5, D("50.00"), "BTC", "completed", T(2026, 1, 10, 10)),
    ("t05", 1, 5, D("55.00"), "BTC", "pending", T(2026, 1, 11, 10)),
    ("t06", 2, 1, D("60.00"), "USD", "completed", T(2026, 1, 12, 10)),
    ("t06", 2, 1, D("66.00"), "USD", "completed", T(2026, 1, 13, 10)),
    ("t07", 5, 1, None, "BTC", "completed", T(2026, 1, 14, 10)),
    ("t07", 5, 1, D("70.00"), "BTC", "failed", T(2026, 1, 14, 9)),
    ("t07", 5, 1, D("77.00"), "BTC", "reversed", T(2026, 1, 14, 11)),
    ("t08", 1, 4, D("90.00"), None, "completed", T(2026, 2, 2)),
    (None, 1, 2, D("5.00"), "EUR", "completed", T(2026, 1, 21)),
    ("t09", None, 2, D("6.00"), "EUR", "completed", T(2026, 1, 22)),
    ("t10", 3, 2, D("7.00"), "EUR", "completed", None),
]
EVENTS = [
    ("e01", 1, "login", T(2026, 1, 1, 0, 0, 0), "s01", "/home", None, "ios", "iOS 18", "192.0.2.1"),
    ("e02", 1, "button_click", T(2026, 1, 1, 10), "s02", "/send", "confirm", "ios", "iOS 18", "192.0.2.1"),
    ("e03", 2, "login", T(2026, 1, 1, 11), "s03", "/home", None, "web", "macOS 14", "192.0.2.2"),
    ("e04", 5, "logout", T(2026, 1, 31, 23, 59, 59), "s04", "/home", None, "web", "macOS 14", "192.0.2.5"),
    ("e05", 5, "login", T(2026, 2, 1), "s05", "/home", None, "web", "macOS 14", "192.0.2.5"),
    ("e06", 1, "login", T(2025, 12, 31, 23, 59, 59), "s06", "/home", None, "ios", "iOS 18", "192.0.2.1"),
    ("e07", 99, "login", T(2026, 1, 10), "s07", "/home", None, "web", "macOS 14", "192.0.2.9"),
    ("e08", 3, "login", T(2026, 1, 10), "s08", "/home", None, "web", "macOS 14", "192.0.2.3"),
    ("e09", 1, None, T(2026, 1, 11), "s09", "/home", None, "ios", "iOS 18", "192.0.2.1"),
    ("e10", None, "login", T(2026, 1, 12), "s10", "/home", None, "web", "macOS 14", "192.0.2.9"),
    ("e11", 1, "login", None, "s11", "/home", None, "ios", "iOS 18", "192.0.2.1"),
    ("e12", 98, None, T(2026, 2, 3), "s12", "/home", None, "web", "macOS 14", "192.0.2.9"),
]


@pytest.fixture(scope="module")
def edge(spark):
    users = spark.createDataFrame(USERS, schemas.USERS_SCHEMA)
    txns = spark.createDataFrame(TXNS, schemas.TRANSACTIONS_SCHEMA)
    events = spark.createDataFrame(EVENTS, schemas.APP_EVENTS_SCHEMA)
    return users, txns, events


def test_anomaly_report(edge):
    users, txns, events = edge
    got = [tuple(r) for r in quality.anomaly_report(users, txns, events).collect()]
    assert got == [
        ("users_missing_email", 2, None),
        ("users_missing_signup_at", 1, None),
        ("transactions_before_signup_or_unknown_signup", 4, None),
        ("transactions_duplicate_transaction_id", 7, 3),
        ("transactions_missing_amount", 1, None),
        ("app_events_orphan_user_id", 2, None),
        ("app_events_missing_event_type", 2, None),
        ("app_events_out_of_intended_month_window", 3, None),
    ]
    ids = {r[0] for r in quality.lifecycle_violations(txns, dim=users).collect()}
    assert ids == {"t02", "t03", "t04", "t09"}


def test_duplicate_summary_and_window(edge, spark):
    _, txns, _ = edge
    assert tuple(quality.duplicate_summary(txns, "transaction_id").first()) == (3, 7, 4)
    assert tuple(windows.infer_month_window(txns, "created_at").first()) == (dt.date(2026, 1, 1), dt.date(2026, 2, 1))


def test_clean_tables(edge):
    users, txns, events = edge
    assert sorted(r[0] for r in cleaning.clean_users(users).collect()) == [1, 2, 4, 5]
    clean = cleaning.clean_transactions(txns, users)
    assert sorted((r["transaction_id"], r["amount"]) for r in clean.collect()) == [
        ("t01", D("10.00")), ("t05", D("50.00")), ("t06", D("66.00")), ("t07", D("70.00")), ("t08", D("90.00")),
    ]
    assert sorted(r[0] for r in cleaning.clean_app_events(events, users, txns).collect()) == ["e01", "e02", "e03", "e04"]


def test_sessions_count_trusted_events_of_all_their_users(edge, spark):
    users, txns, _ = edge
    day = lambda second: T(2026, 1, 6, 9, 0, second)
    rest = ("/home", None, "web", "macOS 14", "192.0.2.1")
    rows = [
        ("a", 1, "login", day(5), "shared", *rest), ("b", 1, "logout", day(50), "shared", *rest),
        ("c", 2, "login", day(2), "shared", *rest), ("d", 99, "login", day(1), "shared", *rest),
        ("e", 1, "login", day(3), None, *rest), ("f", 99, "login", day(4), "unknown", *rest),
        ("g", 5, "page_view", day(7), "single", *rest), ("h", 5, "login", T(2026, 2, 1), "single", *rest),
    ]
    events = spark.createDataFrame(rows, schemas.APP_EVENTS_SCHEMA)
    got = metrics.session_summary(cleaning.session_visits(events, users, txns))
    assert sorted(map(tuple, got.collect())) == [
        ("shared", 2, 3, day(2), day(50), 48, 2), ("single", 1, 1, day(7), day(7), 0, 0),
    ]


def test_metrics(edge):
    users, txns, events = edge
    clean = cleaning.clean_transactions(txns, users)
    ev = cleaning.clean_app_events(events, users, txns)
    assert [tuple(r) for r in metrics.volume_by_currency(clean).collect()] == [
        (None, D("90.00"), 1), ("USD", D("66.00"), 1), ("BTC", D("50.00"), 1), ("EUR", D("10.00"), 1),
    ]
    assert tuple(metrics.total_volume(clean).first()) == (D("216.00"), 4)
    series = metrics.daily_active_users_series(ev, clean).orderBy("date").collect()
    assert len(series) == 31 and series[0]["dau"] == 2 and series[-1]["dau"] == 1
    assert sum(r["dau"] for r in series) == 3
    s = metrics.dau_summary(ev, clean).first()
    assert (s[0], s[1]) == (dt.date(2026, 1, 1), dt.date(2026, 1, 31))
    assert s[2] == pytest.approx(3 / 31) and s[3] == 0.0
    assert sorted(tuple(r) for r in metrics.sender_stats(clean).collect()) == [(1, 3, D("150.00"), 50.0), (2, 1, D("66.00"), 66.0)]
    assert tuple(metrics.avg_transaction_size_per_user(clean).first()) == (58.0, 2)


def test_even_length_median(spark):
    # February 2026: one user active on 14 of 28 days.
    txns = spark.createDataFrame([("x", 1, 1, D("1.00"), "EUR", "completed", T(2026, 2, 3))], schemas.TRANSACTIONS_SCHEMA)
    ev = spark.createDataFrame(
        [(f"e{d}", 1, "login", T(2026, 2, d), "s", "/", None, "web", "w", "ip") for d in range(1, 15)],
        schemas.APP_EVENTS_SCHEMA,
    )
    s = metrics.dau_summary(ev, txns).first()
    assert (s[1], s[2], s[3]) == (dt.date(2026, 2, 28), 0.5, 0.5)


def test_leap_month(spark):
    txns = spark.createDataFrame([("x", 1, 1, D("1.00"), "EUR", "completed", T(2024, 2, 10))], schemas.TRANSACTIONS_SCHEMA)
    ev = spark.createDataFrame([], schemas.APP_EVENTS_SCHEMA)
    s = metrics.dau_summary(ev, txns).first()
    assert s[1] == dt.date(2024, 2, 29)
    assert windows.date_spine(windows.infer_month_window(txns, "created_at")).count() == 29


def test_two_windows(edge, spark):
    users, txns, events = edge
    early = spark.createDataFrame([("t11", 1, 2, D("1.00"), "EUR", "completed", T(2025, 12, 15))], schemas.TRANSACTIONS_SCHEMA)
    raw = txns.unionByName(early)
    # The raw window moves to December; the clean window stays in January (t11 is
    # before user 1 signed up, so it is not clean).
    assert [r[0] for r in cleaning.clean_app_events(events, users, raw).collect()] == ["e06"]
    clean = cleaning.clean_transactions(raw, users)
    ev = cleaning.clean_app_events(events, users, raw)
    s = metrics.dau_summary(ev, clean).first()
    assert (s[0], s[2], s[3]) == (dt.date(2026, 1, 1), 0.0, 0.0)


def test_no_transactions(edge, spark):
    users, _, events = edge
    none = spark.createDataFrame([], schemas.TRANSACTIONS_SCHEMA)
    report = {r[0]: r[1] for r in quality.anomaly_report(users, none, events).collect()}
    assert report["app_events_out_of_intended_month_window"] == 0
    clean = cleaning.clean_transactions(none, users)
    assert cleaning.clean_app_events(events, users, none).count() == 0
    assert metrics.volume_by_currency(clean).count() == 0
    assert tuple(metrics.total_volume(clean).first()) == (None, 0)
    assert tuple(metrics.dau_summary(cleaning.clean_app_events(events, users, none), clean).first()) == (None, None, 0.0, 0.0)
    assert tuple(metrics.avg_transaction_size_per_user(clean).first()) == (None, 0)
    assert [tuple(r) for r in metrics.daily_active_users_series(events.limit(0), clean).collect()] == [(None, 0)]


def test_full_tie_is_partition_independent(spark):
    rows = [("t1", 1, 2, D("5.00"), "EUR", "completed", T(2026, 1, 3))] * 2 + [
        ("t1", 1, 2, D("4.00"), "EUR", "completed", T(2026, 1, 3)),
        ("t1", 1, 2, D("4.00"), None, "completed", T(2026, 1, 3)),
    ]
    df = spark.createDataFrame(rows, schemas.TRANSACTIONS_SCHEMA)
    a = cleaning.dedupe_by_priority(df).collect()
    b = cleaning.dedupe_by_priority(df.repartition(5)).collect()
    assert a == b and len(a) == 1 and a[0]["amount"] == D("4.00") and a[0]["currency"] == "EUR"


def test_rejections_law_on_edge(edge):
    users, txns, _ = edge
    rej = cleaning.transaction_rejections(txns, users)
    clean = cleaning.clean_transactions(txns, users)
    assert rej.drop("reason").unionByName(clean).exceptAll(txns).count() == 0
    assert txns.exceptAll(rej.drop("reason").unionByName(clean)).count() == 0
    reasons = {(r["transaction_id"], r["amount"]): r["reason"] for r in rej.collect()}
    assert reasons[("t07", None)] == "missing_field"
    assert reasons[("t05", D("55.00"))] == "lower_priority_duplicate"
    assert reasons[("t03", D("30.00"))] == "invalid_party"
    assert reasons[("t07", D("77.00"))] == "lower_priority_duplicate"


def test_shared_mailboxes_fold_case_space_and_tags(spark):
    # Made-up addresses for the test.
    df = spark.createDataFrame(
        [(1, "Ana+promo@x.test"), (2, " ana@x.test"), (3, "bo@x.test"), (4, "BO@X.TEST"), (4, "bo@x.test"), (5, None)],
        "user_id long, email string",
    )
    got = sorted(tuple(r) for r in quality.duplicate_user_emails(df).collect())
    assert got == [("ana@x.test", 2, 2), ("bo@x.test", 2, 3)]


def test_nonstandard_codes_and_suspicious_transfers(spark, edge):
    users, txns, events = edge
    odd = spark.createDataFrame(
        [("x1", 1, 1, D("0.00"), "btc", "Completed ", T(2026, 1, 9)), ("x2", 1, 2, D("-1.00"), "EUR", "COMPLETED", T(2026, 1, 9))],
        schemas.TRANSACTIONS_SCHEMA,
    )
    codes = {(r["column_name"], r["raw_value"]): r["canonical_value"] for r in quality.nonstandard_code_values(
        {"users": users, "transactions": txns.unionByName(odd), "app_events": events}).collect()}
    assert codes == {("currency", "btc"): "BTC", ("status", "Completed "): "completed", ("status", "COMPLETED"): "completed"}
    sus = {r["transaction_id"]: (r["self_transfer"], r["non_positive_amount"]) for r in quality.suspicious_transfers(
        cleaning.clean_transactions(txns.unionByName(odd), users)).collect()}
    assert sus == {"x1": (True, True), "x2": (False, True)}
