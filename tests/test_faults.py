"""Fault injectors change exactly the rows they promise, the same rows for the same
seed under any partitioning, and the quality checks find exactly those rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import faults, quality, windows
from ledgerlens.plans import drills, reports


def _k(n, rate):
    return min(n, max(1, math.floor(n * rate)))


@pytest.mark.parametrize("rate", [0.0, 0.01, 0.2, 1.0])
def test_sample_exact_marks_exactly_k(spark, sf001, rate):
    df = drills.sample_exact(spark, sf001, rate=rate, seed=7)
    n = df.count()
    assert df.where("selected").count() == _k(n, rate)
    assert df.select("user_id").distinct().count() == n


def test_sample_exact_ignores_partitioning_and_changes_with_seed(spark, sf001):
    users = spark.read.parquet(f"{sf001}/users.parquet").select("user_id")
    a = faults.sample_exact(users, "user_id", 0.1, 3).where("selected").select("user_id")
    b = faults.sample_exact(users.repartition(7), "user_id", 0.1, 3).where("selected").select("user_id")
    c = faults.sample_exact(users, "user_id", 0.1, 4).where("selected").select("user_id")
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(a.collect()) != sorted(c.collect())


def test_sample_exact_boundary_bucket_is_exact(spark, monkeypatch):
    # Few buckets force many rows into the boundary bucket.
    monkeypatch.setattr(faults, "BUCKETS", 4)
    df = spark.range(1000).withColumnRenamed("id", "k")
    out = faults.sample_exact(df, "k", 0.37, 11)
    assert out.where("selected").count() == 370
    assert out.count() == 1000


def test_sample_exact_empty_table(spark):
    df = spark.range(0).withColumnRenamed("id", "k")
    assert faults.sample_exact(df, "k", 0.5, 1).count() == 0


def test_missing_amounts_detected_exactly(spark, sf001):
    clean = reports.clean_transactions(spark, sf001)
    n = clean.count()
    out = drills.inject_missing_amounts(spark, sf001, rate=0.05, seed=9)
    assert out.count() == n
    assert out.where(F.col("amount").isNull()).count() == _k(n, 0.05)
    assert out.select("transaction_id").distinct().count() == n


def test_missing_event_types_keep_everything_else(spark, sf001):
    clean = reports.clean_app_events(spark, sf001)
    out = drills.inject_missing_event_types(spark, sf001, rate=0.02, seed=1)
    n = clean.count()
    assert out.where(F.col("event_type").isNull()).count() == _k(n, 0.02)
    rest = [c for c in clean.columns if c != "event_type"]
    assert clean.select(*rest).exceptAll(out.select(*rest)).count() == 0


def test_orphans_found_by_orphan_check(spark, sf001):
    users = spark.read.parquet(f"{sf001}/users.parquet")
    out = drills.inject_orphans(spark, sf001, rate=0.03, seed=5)
    n = out.count()
    orphans = quality.orphan_rows(out, "user_id", users)
    assert orphans.count() == _k(n, 0.03)
    top = users.agg(F.max("user_id")).first()[0]
    assert orphans.where((F.col("user_id") <= top) | (F.col("user_id") > top + 50)).count() == 0


def test_out_of_window_found_by_window_check(spark, sf001):
    out = drills.inject_out_of_window(spark, sf001, rate=0.03, seed=5)
    n = out.count()
    window = windows.month_window(spark, "2026-01")
    moved = windows.out_of_window_rows(out, "event_ts", window)
    assert moved.count() == _k(n, 0.03)
    lo = moved.agg(F.min("event_ts"), F.max("event_ts")).first()
    assert str(lo[0]) >= "2025-12-27" and str(lo[1]) < "2026-02-06"


def test_backdated_rows_are_lifecycle_violations(spark, sf001):
    users = spark.read.parquet(f"{sf001}/users.parquet")
    clean = reports.clean_transactions(spark, sf001)
    out = drills.inject_backdated(spark, sf001, rate=0.05, seed=2)
    n = clean.count()
    assert out.count() == n
    assert quality.lifecycle_violations(out, dim=users).count() == _k(n, 0.05)
    assert out.select("transaction_id").distinct().count() == n


def test_backdating_without_eligible_users_changes_nothing(spark, sf001):
    users = spark.read.parquet(f"{sf001}/users.parquet").where("signup_at < '2025-01-01'")
    txns = reports.clean_transactions(spark, sf001)
    out = faults.inject_backdated(
        txns, "transaction_id", "created_at", ("sender_user_id", "receiver_user_id"), users,
        windows.month_window(spark, "2026-01"), 0.1, 3,
    )
    assert out.exceptAll(txns).count() == 0 and txns.exceptAll(out).count() == 0


def test_duplicate_ids_bounded_by_k(spark, sf001):
    clean = reports.clean_transactions(spark, sf001)
    n = clean.count()
    out = drills.inject_duplicate_ids(spark, sf001, rate=0.05, seed=4)
    k = min(n - 1, max(1, math.floor(n * 0.05)))
    assert out.count() == n
    extra = quality.duplicate_summary(out, "transaction_id").first()["extra_rows"]
    assert 0 < extra <= k
    rest = [c for c in clean.columns if c != "transaction_id"]
    assert clean.select(*rest).exceptAll(out.select(*rest)).count() == 0
    # Every id in the output is an original id (copies add repeats, not new ids).
    assert out.select("transaction_id").distinct().exceptAll(clean.select("transaction_id")).count() == 0


def test_duplicate_ids_leave_tiny_tables(spark):
    df = spark.createDataFrame([("a", "2026-01-01 00:00:00"), ("b", "2026-01-02 00:00:00")], "transaction_id string, created_at string")
    out = faults.inject_duplicate_ids(df, "transaction_id", ["created_at", "transaction_id"], 0.5, 1)
    assert sorted(out.collect()) == sorted(df.collect())


def test_null_emails_rate_within_bounds(spark, sf01):
    users = spark.read.parquet(f"{sf01}/users.parquet")
    out = drills.inject_null_emails(spark, sf01, rate=0.1, seed=8)
    m = users.where(F.col("email").isNotNull()).count()
    newly = out.where(F.col("email").isNull()).count() - users.where(F.col("email").isNull()).count()
    assert abs(newly - m * 0.1) <= 4 * math.sqrt(m * 0.1 * 0.9) + 1


def test_drill_detects_what_it_injects(spark, sf001):
    rows = {r["fault"]: r for r in drills.fault_injection_drill(spark, sf001).collect()}
    assert len(rows) == 6
    for fault, r in rows.items():
        if fault == "transactions_duplicate_extra_rows":
            assert r["detected"] <= r["injected"]
        else:
            assert r["detected"] == r["injected"], fault


def test_targets_beside_observed(spark, sf001):
    rows = {r["fault"]: r for r in drills.fault_targets_vs_observed(spark, sf001).collect()}
    assert len(rows) == 8
    users = spark.read.parquet(f"{sf001}/users.parquet").count()
    assert rows["users_missing_email"]["target"] == max(1, math.floor(users * 0.01))
    dup = rows["transactions_duplicate_rows"]
    assert dup["duplicate_rows_total"] - dup["duplicate_distinct_ids"] == dup["observed"]
    assert rows["events_orphan_user_id"]["duplicate_rows_total"] is None
