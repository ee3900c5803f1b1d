"""Account statements, session pauses and the adoption curve on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import adoption, ledger, sessions
from ledgerlens.plans import reports

START = dt.datetime(2026, 1, 1)


def _transactions(spark, rows):
    return spark.createDataFrame(rows, schemas.TRANSACTIONS_SCHEMA)


def _users(spark, rows):
    return spark.createDataFrame([(i, None, None, None, country, at) for i, country, at in rows], schemas.USERS_SCHEMA)


def test_ledger_of_a_busy_account(spark):
    rng = random.Random(1)
    rows = []
    for i in range(3_000):
        sender = 1 if i % 3 == 0 else rng.randint(1, 40)
        receiver = sender if i % 50 == 0 else rng.randint(1, 40)
        at = START + dt.timedelta(minutes=rng.choice([5, rng.randint(0, 5_000)]))
        rows.append((f"t{i:05}", sender, receiver, Decimal(rng.randint(-500, 90_000)) / 100, rng.choice(["EUR", "eur", None]), rng.choice(["completed"] * 4 + ["failed"]), at))
    entries = []
    for transaction, sender, receiver, amount, currency, status, at in rows:
        if status == "completed":
            entries += [(sender, currency, at, transaction, "out", -amount), (receiver, currency, at, transaction, "in", amount)]
    balances, expected = defaultdict(Decimal), []
    for entry in sorted(entries, key=lambda e: (e[2], e[3], e[4] == "in")):
        balances[entry[:2]] += entry[5]
        expected.append((*entry, balances[entry[:2]]))
    got = ledger.account_ledger(_transactions(spark, rows))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert {row[0] for row in got.groupBy("currency").agg(F.sum("amount")).select("sum(amount)").collect()} == {0}


def test_gaps_match_neighbouring_times(spark):
    rng = random.Random(2)
    times = {"large": [START + dt.timedelta(seconds=rng.randint(0, 2_600_000)) for _ in range(3_000)]}
    times["even"] = [START + dt.timedelta(minutes=30 * i) for i in range(5)]
    times["one second more"] = [START, START + dt.timedelta(seconds=1801), START]
    for i in range(40):
        times[f"s{i}"] = [START + dt.timedelta(seconds=rng.randint(0, 20_000)) for _ in range(rng.randint(1, 9))]
    rows = [(f"{s}{i}", 1 + i % 3, "login", at, s, None, None, None, None, None) for s, own in times.items() for i, at in enumerate(own)]
    rows += [("x", 9, "login", START + dt.timedelta(seconds=900), "one second more", None, None, None, None, None)]
    expected = set()
    for session, own in times.items():
        own = sorted(own)
        expected |= {(session, a, b, int((b - a).total_seconds())) for a, b in zip(own, own[1:]) if b - a > dt.timedelta(minutes=30)}
    got = sessions.session_gaps(
        spark.createDataFrame(rows, schemas.APP_EVENTS_SCHEMA).repartition(6),
        _users(spark, [(i, "PT", START) for i in range(1, 4)]),
        _transactions(spark, [("t", 1, 2, Decimal(1), None, None, START)]),
    ).collect()
    assert len(got) == len(expected) and {tuple(row) for row in got} == expected


def test_adoption_never_falls_nor_exceeds_the_users(spark, sf01):
    rows = reports.feature_adoption_curve(spark, sf01).orderBy("date").collect()
    last = {}
    for row in rows:
        users, adopters = last.get(row.country, (0, 0))
        assert row.adopters <= row.users and row.users >= users and row.adopters >= adopters
        last[row.country] = row.users, row.adopters
    assert len(rows) == 31 * len(last) and max(adopters for _, adopters in last.values()) > 0


def test_adoption_counts_earlier_days_on_the_first(spark):
    day = lambda n: START + dt.timedelta(days=n)
    users = _users(spark, [(1, "PT", day(-40)), (2, "PT", day(2)), (3, None, day(45)), (4, "FR", None)])
    txns = _transactions(spark, [("a", 1, 2, Decimal(1), "EUR", "failed", day(0)), ("b", 1, 2, Decimal(1), "EUR", "completed", day(4)), ("c", 2, 1, Decimal(1), "EUR", "completed", day(33))])
    got = {(row.date.day, row.country): tuple(row)[2:] for row in adoption.feature_adoption_curve(txns, users).collect()}
    assert len(got) == 62 and got[1, "PT"] == (1, 0, 0.0) and got[3, "PT"] == (2, 0, 0.0) and got[31, "PT"] == (2, 1, 0.5)
    assert got[31, None] == (0, 0, None)
    assert adoption.feature_adoption_curve(txns.limit(0), users).isEmpty()
