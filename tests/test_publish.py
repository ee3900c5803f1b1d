"""Published tables, month-close results and the CSV export."""

from __future__ import annotations

import tempfile
from ledgerlens.plans import publish, reports
from ledgerlens.sources import snapshots

from oracle import assert_same, duck


def test_build_clean_tables_counts_and_views(spark, sf001):
    out = tempfile.mkdtemp(prefix="ledgerlens-clean-")
    counts = publish.build_clean_tables(spark, sf001, out)
    assert_same(counts, duck(sf001), publish.BUILD_CLEAN_TABLES_SQL)
    assert spark.table("clean_transactions").count() == reports.clean_transactions(spark, sf001).count()
    first = sorted(spark.read.parquet(f"{out}/versions/{snapshots.current_version(spark, out)}/clean_app_events").collect())
    publish.build_clean_tables(spark, sf001, out)
    again = sorted(snapshots.read_published(spark, out, "clean_app_events").collect())
    assert first == again


def test_rejections_complete_the_clean_tables(spark, odd_dir):
    tx = spark.read.parquet(f"{odd_dir}/transactions.parquet")
    rejected = publish.transaction_rejections(spark, odd_dir, tempfile.mkdtemp(prefix="ledgerlens-rej-"))
    clean = reports.clean_transactions(spark, odd_dir)
    both = clean.unionByName(rejected.drop("reason"))
    assert both.exceptAll(tx).count() == 0 and tx.exceptAll(both).count() == 0
    ev = spark.read.parquet(f"{odd_dir}/app_events.parquet").select("event_id")
    rej_ev = publish.app_event_rejections(spark, odd_dir, tempfile.mkdtemp(prefix="ledgerlens-rej-"))
    clean_ev = reports.clean_app_events(spark, odd_dir).select("event_id")
    assert rej_ev.select("event_id").intersect(clean_ev).count() == 0
    assert rej_ev.select("event_id").unionByName(clean_ev).exceptAll(ev).count() == 0
    assert ev.exceptAll(rej_ev.select("event_id").unionByName(clean_ev)).count() == 0


def test_trusted_metrics_report(spark, sf001):
    out = tempfile.mkdtemp(prefix="ledgerlens-close-")
    row = publish.trusted_metrics_report(spark, sf001, out)
    assert_same(row, duck(sf001), publish.TRUSTED_METRICS_REPORT_SQL)
    for name in ("volume_by_currency", "total_volume", "dau_summary", "avg_transaction_size_per_user", "anomaly_report"):
        assert snapshots.read_published(spark, f"{out}/metrics", name).count() >= 1


def test_csv_quoting_survives(spark):
    from ledgerlens.sources import csv

    out = tempfile.mkdtemp(prefix="ledgerlens-csv-") + "/q"
    rows = [("a,b", 'say "hi"', "two\nlines", " pad "), (None, "", "x", "y")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string, c4 string")
    csv.csv_sink(df.coalesce(1), out)
    back = csv.csv_text_scan(spark, out, ["c1", "c2", "c3", "c4"]).collect()
    got = {tuple(r) for r in back}
    assert len(back) == 2
    assert ("a,b", 'say "hi"', "two\nlines", " pad ") in got
    # Empty text reads back as NULL, as blank fields load as NULL.
    assert (None, None, "x", "y") in got


def test_csv_scan_matches_columns_by_name(spark):
    from ledgerlens.sources import csv

    folder = tempfile.mkdtemp(prefix="ledgerlens-csvin-")
    with open(f"{folder}/users.csv", "w", encoding="utf-8") as f:
        f.write("signup_at,user_id,extra,first_name\n2026-01-01 00:00:00,1,zzz,Ana\n")
    df = csv.csv_text_scan(spark, folder, ["user_id", "first_name", "email", "signup_at"])
    assert df.collect()[0].asDict() == {"user_id": "1", "first_name": "Ana", "email": None, "signup_at": "2026-01-01 00:00:00"}


def _write(folder, name, text):
    import os

    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
        f.write(text)


# Made-up deliveries for the tests: padded fields, a reordered header with an extra
# column, a missing column, a repeated key and a dangling party.
USERS_CSV = (
    "signup_at,user_id,first_name,last_name,email,country,referral_code\n"
    "2026-01-01 00:00:00, 1 ,Ana,Reis,ana@example.com,PT,R1\n"
    "2026-01-05 12:00:00,2,Bo,Lind,,FR,R2\n"
    " 2026-01-05 12:00:00\t,2,Bo, Lind ,  ,FR,R2\n"
    ",3,Cy,Marsh,cy@example.com,FR,R3\n"
    "2026-01-02 09:30:00,1.0,Ed,Ortiz,ed@example.com, DE ,R4\n"
)
TXNS_CSV = (
    "transaction_id,sender_user_id,receiver_user_id,amount,currency,status,created_at\n"
    "t01,1,2, 10.5 ,EUR,completed,2026-01-05 12:00:00\n"
    "t02,1,9,20.00,EUR,completed,2026-01-06 00:00:00\n"
    "t03,1,2,\"12,50\",EUR,completed,2026-01-06 00:00:00\n"
)
EVENTS_CSV = (
    "event_id,user_id,event_type,event_ts,session_id,page,device,os,ip\n"
    "e01,1,login,2026-01-01 00:00:00,s01,/home,ios,iOS 18,192.0.2.1\n"
    "e02,1,logout,2026-01-01 01:00:00,s01,/home,ios,iOS 18,192.0.2.1\n"
    "e02,1,logout,2026-01-01 01:00:01,s01,/home,ios,iOS 18,192.0.2.1\n"
)
