"""Merging a later delivery into the stored payments tables.

The merged tables, the quarantine and the list of deliveries merged so far are committed as one
version. A delivery is recognised by its rows, so merging it again, after a failure or by
mistake, finds it in that list and changes nothing.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import ingest
from ledgerlens.plans.loads import check_strict
from ledgerlens.sources import snapshots
from ledgerlens.sources.tables import default_output, materialize, materialize_all, read_table, read_tables

KEYS = {schemas.USERS: "user_id", schemas.APP_EVENTS: "event_id"}
DELIVERIES = "deliveries"
QUARANTINE = "quarantine"
REPORT = "table_name string, rows_before bigint, rows_added bigint, rows_replaced bigint, rows_after bigint"


def delivery_digest(raw: dict[str, DataFrame]) -> str:
    """A digest of the rows of a delivery, whatever their order and files."""
    rows = [
        df.select(F.lit(name).alias("name"), F.xxhash64(F.to_json(F.struct(*sorted(df.columns)))).alias("row"))
        for name, df in raw.items()
    ]
    totals = reduce(DataFrame.unionByName, rows).groupBy("name").agg(F.count("row"), F.sum(F.col("row").cast("decimal(20)")), F.bit_xor("row"))
    return hashlib.sha256(repr(sorted(map(tuple, totals.collect()))).encode()).hexdigest()


def upsert(stored: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """``stored`` with every row of ``delivered``, which replaces the row with its key."""
    return stored.join(delivered.select(key), key, "left_anti").select(stored.columns).unionByName(delivered)


def merge_tables(
    spark: SparkSession, stored: dict[str, DataFrame], raw: dict[str, DataFrame], out_dir: str, strict: bool = False
) -> DataFrame:
    """Merge a raw delivery into the tables published under ``out_dir``, or into ``stored`` if
    there are none yet; return how each table changed.

    Users and app events replace the stored row with their key, transactions are all added.
    Parties must be merged users. The whole delivery is loaded and checked before a table is
    written; in strict mode a row to quarantine stops the merge. A delivery that was merged
    before is not merged again: its first report is returned.
    """
    digest = delivery_digest(raw)
    version = snapshots.current_version(spark, out_dir)
    done = None
    if version:
        done = snapshots.read_published(spark, out_dir, DELIVERIES, version)
        report = done.where(F.col("delivery") == digest).drop("delivery")
        if not report.isEmpty():
            return report
        stored = {name: snapshots.read_published(spark, out_dir, name, version) for name in schemas.TYPED_TABLES}

    users, bad_users = ingest.load_users(raw[schemas.RAW_USERS])
    users = materialize(users, "delivered-users")
    merged_users = upsert(stored[schemas.USERS], users, "user_id")
    txns, bad_txns = ingest.load_transactions(raw[schemas.RAW_TRANSACTIONS], merged_users)
    events, bad_events = ingest.load_app_events(raw[schemas.RAW_APP_EVENTS])
    checked = materialize_all({
        schemas.TRANSACTIONS: txns,
        schemas.APP_EVENTS: events,
        QUARANTINE: reduce(DataFrame.unionByName, [bad_users, bad_txns, bad_events]),
    })
    if strict:
        check_strict(checked[QUARANTINE])

    delivered = {schemas.USERS: users, schemas.TRANSACTIONS: checked[schemas.TRANSACTIONS], schemas.APP_EVENTS: checked[schemas.APP_EVENTS]}
    merged = {
        name: upsert(stored[name], rows, KEYS[name]) if name in KEYS else stored[name].unionByName(rows)
        for name, rows in delivered.items()
    }
    version = snapshots.new_version()
    snapshots.write_tables(out_dir, version, {**merged, QUARANTINE: checked[QUARANTINE]})
    counts = []
    for name, rows in delivered.items():
        replaced = rows.join(stored[name].select(KEYS[name]), KEYS[name], "left_semi").count() if name in KEYS else 0
        after = spark.read.parquet(snapshots.version_path(out_dir, version, name)).count()
        counts.append((name, stored[name].count(), rows.count() - replaced, replaced, after))
    report = spark.createDataFrame(counts, REPORT)
    merges = report.withColumn("delivery", F.lit(digest))
    snapshots.write_tables(out_dir, version, {DELIVERIES: merges.unionByName(done) if done else merges})
    snapshots.commit(spark, out_dir, version, [*merged, QUARANTINE, DELIVERIES])
    return report


def merge_delivery(spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Merge the raw delivery of a folder into its typed tables, see :func:`merge_tables`.

    The folder itself is not changed: the merged tables are published under ``out_dir``, where
    later deliveries are merged into them. Returns ``(table_name, rows_before, rows_added,
    rows_replaced, rows_after)``.
    """
    raw = {name: read_table(spark, data_dir, name) for name in schemas.RAW_TABLES}
    return merge_tables(spark, read_tables(spark, data_dir), raw, out_dir or default_output(spark, data_dir, "merged_tables"), strict)


MERGE_DELIVERY_SQL = f"""
WITH du AS ({ingest.LOAD_USERS_SQL}),
de AS ({ingest.LOAD_APP_EVENTS_SQL}),
dt AS ({ingest.load_transactions_sql(f"SELECT user_id FROM users UNION SELECT user_id FROM ({ingest.LOAD_USERS_SQL})")}),
c AS (
  SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS stored, (SELECT count(*) FROM du) AS delivered,
         (SELECT count(*) FROM du WHERE user_id IN (SELECT user_id FROM users)) AS replaced
  UNION ALL SELECT 'transactions', (SELECT count(*) FROM transactions), (SELECT count(*) FROM dt), 0
  UNION ALL SELECT 'app_events', (SELECT count(*) FROM app_events), (SELECT count(*) FROM de),
         (SELECT count(*) FROM de WHERE event_id IN (SELECT event_id FROM app_events))
)
SELECT table_name, CAST(stored AS BIGINT) AS rows_before, CAST(delivered - replaced AS BIGINT) AS rows_added,
       CAST(replaced AS BIGINT) AS rows_replaced, CAST(stored + delivered - replaced AS BIGINT) AS rows_after
FROM c
"""
