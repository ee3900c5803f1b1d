"""The as-of attribution agrees with a brute-force search, and the funnel narrows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators import journeys
from ledgerlens.plans import reports


def _brute(txns, events):
    best = {}
    for t in txns:
        cands = [e for e in events if e[1] == t[1] and e[2] is not None and t[2] is not None and e[2] <= t[2]]
        best[t[0]] = max(cands, key=lambda e: (e[2], e[0]))[0] if cands else None
    return best


def test_asof_matches_brute_force(spark):
    base = dt.datetime(2026, 1, 10, 12, 0, 0)
    # Made-up activity: one busy user, one quiet user, a user with no events, and ties.
    events = [
        ("e1", 1, base - dt.timedelta(days=3)),
        ("e2", 1, base - dt.timedelta(minutes=5)),
        ("e3", 1, base - dt.timedelta(seconds=20)),
        ("e4", 1, base + dt.timedelta(seconds=10)),
        ("e5", 2, base - dt.timedelta(days=1, hours=2)),
        ("e6", 1, base - dt.timedelta(seconds=20)),
        ("e7", 2, None),
        ("e8", None, base),
    ] + [(f"m{i}", 1, base - dt.timedelta(minutes=30, seconds=i)) for i in range(50)]
    txns = [
        ("t1", 1, base),
        ("t2", 1, base - dt.timedelta(seconds=30)),
        ("t3", 1, base - dt.timedelta(days=2)),
        ("t4", 2, base),
        ("t5", 3, base),
        ("t6", 1, base - dt.timedelta(days=4)),
        ("t7", 1, base + dt.timedelta(seconds=10)),
        ("t8", 2, None),
    ]
    e = spark.createDataFrame(events, "event_id string, user_id long, event_ts timestamp_ntz")
    t = spark.createDataFrame(txns, "transaction_id string, sender_user_id long, created_at timestamp_ntz")
    got = {
        r["transaction_id"]: r["event_id"]
        for r in journeys.asof_latest(t, "transaction_id", "sender_user_id", "created_at", e, "user_id", "event_ts", ["event_id"], "event_id").collect()
    }
    assert got == _brute(txns, events)


def test_attribution_on_tables(spark, sf01):
    t = reports.clean_tables(spark, sf01)
    out = reports.event_transaction_attribution(spark, sf01)
    assert out.count() == t["clean_transactions"].count()
    assert out.where(F.col("seconds_before") < 0).count() == 0
    txns = [tuple(r) for r in t["clean_transactions"].select("transaction_id", "sender_user_id", "created_at").collect()]
    events = [tuple(r) for r in t["clean_app_events"].select("event_id", "user_id", "event_ts").collect()]
    want = _brute(txns, events)
    got = {r["transaction_id"]: r["event_id"] for r in out.select("transaction_id", "event_id").collect()}
    assert got == want


def test_funnel_narrows(spark, sf01):
    rows = reports.transfer_funnel(spark, sf01).collect()
    assert [r["step_name"] for r in rows] == list(journeys.FUNNEL_STEPS)
    users = [r["users"] for r in rows]
    assert all(a >= b for a, b in zip(users, users[1:]))
    assert rows[0]["conversion_from_start"] == 1.0
