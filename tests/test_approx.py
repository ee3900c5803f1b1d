"""The sketch-based daily active users stay within 5% of the exact counts, on exactly
the same dates."""

from __future__ import annotations

import pytest

from ledgerlens.plans import reports


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_estimates_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = {r["date"]: r["dau"] for r in reports.daily_active_users(spark, path).collect()}
    approx = {r["date"]: r["dau_estimate"] for r in reports.approx_daily_active_users(spark, path).collect()}
    assert set(exact) == set(approx)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n, d
