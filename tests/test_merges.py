"""Merging deliveries into stored tables, and facts stored by day."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.plans import facts, merges
from ledgerlens.sources import snapshots
from ledgerlens.sources.tables import read_table

from oracle import assert_same, duck


def _folder():
    return tempfile.mkdtemp(prefix="ledgerlens-merge-")


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _tables(spark, out):
    return {name: snapshots.read_published(spark, out, name) for name in schemas.TYPED_TABLES}


def _delivery(spark, users, txns, events):
    """A made-up delivery; fields that are not given are missing."""
    text = lambda rows, names: spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names.split()))
    return {
        "raw_users": text(users, "user_id email signup_at"),
        "raw_transactions": text(txns, "transaction_id sender_user_id receiver_user_id amount"),
        "raw_app_events": text(events, "event_id user_id event_type"),
    }


def test_deliveries_follow_one_another(spark):
    out = _folder()
    empty = {name: spark.createDataFrame([], schemas.SCHEMAS[name]) for name in schemas.TYPED_TABLES}
    first = _delivery(spark, [("1", "a@x", None), ("2", "b@x", None)], [("t", "1", "2", "5")], [("e", "1", "login"), ("f", "9", None)])
    second = _delivery(
        spark, [("2", "new@x", None), ("3", None, None), ("3", "c@x", None)], [("t", "1", "2", "5"), ("u", "2", "1", "7"), ("v", "3", "1", "7")], [("e", "1", "logout"), ("g", "2", None)]
    )
    report = lambda raw: {row[0]: tuple(row)[1:] for row in merges.merge_tables(spark, empty, raw, out).collect()}
    assert report(first) == {"users": (0, 2, 0, 2), "transactions": (0, 1, 0, 1), "app_events": (0, 2, 0, 2)}
    expected = {"users": (2, 0, 1, 2), "transactions": (1, 2, 0, 3), "app_events": (2, 1, 1, 3)}
    assert report(second) == expected
    shuffled = {name: df.orderBy(F.desc(df.columns[1])).repartition(3) for name, df in second.items()}
    assert report(shuffled) == expected
    assert report(first) == {"users": (0, 2, 0, 2), "transactions": (0, 1, 0, 1), "app_events": (0, 2, 0, 2)}
    tables = _tables(spark, out)
    assert {(row.user_id, row.email) for row in tables["users"].collect()} == {(1, "a@x"), (2, "new@x")}
    assert sorted(row.transaction_id for row in tables["transactions"].collect()) == ["t", "t", "u"]
    assert {(row.event_id, row.event_type) for row in tables["app_events"].collect()} == {("e", "logout"), ("f", None), ("g", None)}
    reasons = [tuple(row) for row in snapshots.read_published(spark, out, "quarantine").select("table_name", "reason").collect()]
    assert sorted(reasons) == [("transactions", "unknown_party"), ("users", "conflicting_versions"), ("users", "conflicting_versions")]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_facts_by_day_keep_every_row(spark, request, folder):
    path, out = request.getfixturevalue(folder), _folder()
    assert_same(facts.publish_facts_by_day(spark, path, out), duck(path), facts.PUBLISH_FACTS_BY_DAY_SQL)
    for name in facts.FACT_TIMES:
        assert _same(facts.read_facts(spark, out, name).drop("date"), read_table(spark, path, name))


def test_a_question_about_one_day_reads_only_that_day(spark, sf001):
    out = _folder()
    facts.publish_facts_by_day(spark, sf001, out)
    events = read_table(spark, sf001, "app_events")
    day = "2026-01-15"
    # Damage the files of all other days, so that reading any of them fails.
    for file in glob.glob(f"{out}/versions/*/app_events/date=*/*.parquet"):
        if day not in file:
            with open(file, "wb") as damaged:
                damaged.write(b"damaged")
    stored = facts.read_facts(spark, out, "app_events").where(F.col("date") == day).drop("date")
    assert _same(stored, events.where(F.to_date("event_ts") == day)) and not stored.isEmpty()


def test_facts_without_any_time(spark, tmp_path):
    for name, ts in facts.FACT_TIMES.items():
        rows = spark.createDataFrame([("a",), ("a",)], f"{schemas.columns(name)[0]} string")
        columns = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.SCHEMAS[name].fields]
        rows.select(*columns).write.parquet(str(tmp_path / f"{name}.parquet"))
    counts = facts.publish_facts_by_day(spark, str(tmp_path), _folder())
    assert sorted(map(tuple, counts.collect())) == [("app_events", None, 2), ("transactions", None, 2)]
