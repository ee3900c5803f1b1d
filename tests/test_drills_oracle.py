"""Seeded jobs agree row for row with the same draws written in DuckDB SQL."""

from __future__ import annotations

import pytest

from ledgerlens.operators import journeys
from ledgerlens.plans import drills, reports

from oracle import assert_same, duck

CASES = [
    ("sample_exact", drills.sample_exact, drills.SAMPLE_EXACT_SQL),
    ("inject_null_emails", drills.inject_null_emails, drills.INJECT_NULL_EMAILS_SQL),
    ("inject_missing_amounts", drills.inject_missing_amounts, drills.INJECT_MISSING_AMOUNTS_SQL),
    ("inject_missing_event_types", drills.inject_missing_event_types, drills.INJECT_MISSING_EVENT_TYPES_SQL),
    ("inject_orphans", drills.inject_orphans, drills.INJECT_ORPHANS_SQL),
    ("inject_out_of_window", drills.inject_out_of_window, drills.INJECT_OUT_OF_WINDOW_SQL),
    ("flag_adopters_by_country", drills.flag_adopters_by_country, drills.FLAG_ADOPTERS_BY_COUNTRY_SQL),
    ("assign_weighted_labels", drills.assign_weighted_labels, drills.ASSIGN_WEIGHTED_LABELS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck(path), sql)





MORE = [
    ("inject_duplicate_ids", drills.inject_duplicate_ids, drills.INJECT_DUPLICATE_IDS_SQL, False),
    ("inject_backdated", drills.inject_backdated, drills.INJECT_BACKDATED_SQL, False),
    ("sample_senders_weighted", drills.sample_senders_weighted, drills.SAMPLE_SENDERS_WEIGHTED_SQL, False),
    ("pair_with_peer", drills.pair_with_peer, drills.PAIR_WITH_PEER_SQL, False),
    ("fault_targets_vs_observed", drills.fault_targets_vs_observed, drills.FAULT_TARGETS_VS_OBSERVED_SQL, False),
    ("event_transaction_attribution", reports.event_transaction_attribution, journeys.EVENT_TRANSACTION_ATTRIBUTION_SQL, False),
    ("transfer_funnel", reports.transfer_funnel, journeys.TRANSFER_FUNNEL_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd_dir"])
@pytest.mark.parametrize("name,job,sql,ordered", MORE, ids=[c[0] for c in MORE])
def test_more_match_sql(spark, request, folder, name, job, sql, ordered):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck(path), sql, ordered=ordered)
