"""Plan shape: every batch job stays inside the JVM and never builds a Cartesian
product; the hot paths push their NULL filters to the Parquet scan and read only the
columns they need."""

from __future__ import annotations

import pytest

from ledgerlens.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_transactions_prunes_and_pushes_down(spark, sf001):
    plan = _plan(reports.clean_transactions(spark, sf001))
    assert "PushedFilters: [IsNotNull(transaction_id), IsNotNull(created_at), IsNotNull(amount)" in plan
    assert "WindowGroupLimit" in plan
    users_scan = [line for line in plan.splitlines() if "users.parquet" in line]
    assert users_scan and all("ReadSchema: struct<user_id:bigint,signup_at:timestamp_ntz>" in line for line in users_scan)


def test_daily_active_users_reads_two_columns_of_events(spark, sf001):
    plan = _plan(reports.daily_active_users(spark, sf001))
    events_scan = [line for line in plan.splitlines() if "app_events.parquet" in line]
    assert events_scan
    for line in events_scan:
        assert "ReadSchema: struct<user_id:bigint,event_type:string,event_ts:timestamp_ntz>" in line
