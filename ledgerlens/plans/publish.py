"""Jobs that publish trusted tables and month-close results.

Published tables are written as one version (see :mod:`ledgerlens.sources.snapshots`)
and read back, so every later step of the run reads the same stored rows instead of
recomputing the cleaning plan, and a lost executor cannot change them half way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import cleaning, metrics, quality
from ledgerlens.sources import csv, snapshots
from ledgerlens.sources.tables import default_output, read_tables

CLEAN_TABLES = ("clean_users", "clean_transactions", "clean_app_events")


def _counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register each table under its name so that SQL can query it."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def publish_clean_tables(
    spark: SparkSession, data_dir: str, out_dir: str, with_rejections: bool = False
) -> dict[str, DataFrame]:
    """Write the three trusted tables as one version under ``out_dir`` (and, if asked,
    what the cleaning of transactions and events rejected, beside them); register the
    trusted tables by name; return them as read back from storage."""
    t = read_tables(spark, data_dir)
    users, txns, events = t[schemas.USERS], t[schemas.TRANSACTIONS], t[schemas.APP_EVENTS]
    tables = {
        "clean_users": cleaning.clean_users(users),
        "clean_transactions": cleaning.clean_transactions(txns, users),
        "clean_app_events": cleaning.clean_app_events(events, users, txns),
    }
    if with_rejections:
        tables["transaction_rejections"] = cleaning.transaction_rejections(txns, users)
        tables["app_event_rejections"] = cleaning.app_event_rejections(events, users, txns)
    version = snapshots.publish(spark, out_dir, tables)
    published = {n: snapshots.read_published(spark, out_dir, n, version) for n in CLEAN_TABLES}
    register_views(published)
    return published


def build_clean_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish clean_users, clean_transactions and clean_app_events, register them by
    name, and return ``(table_name, row_count)`` of the rows written."""
    out_dir = out_dir or default_output(spark, data_dir, "clean_tables")
    return _counts(publish_clean_tables(spark, data_dir, out_dir))


def _publish_with_rejections(spark, data_dir, out_dir, clean_name, rejected_name, clean_df, rejected_df):
    version = snapshots.publish(spark, out_dir, {clean_name: clean_df, rejected_name: rejected_df})
    return snapshots.read_published(spark, out_dir, rejected_name, version)


def transaction_rejections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean transactions and, beside them, every dropped row with its reason;
    return the dropped rows."""
    out_dir = out_dir or default_output(spark, data_dir, "transaction_rejections")
    t = read_tables(spark, data_dir)
    users, txns = t[schemas.USERS], t[schemas.TRANSACTIONS]
    return _publish_with_rejections(
        spark, data_dir, out_dir, "clean_transactions", "transaction_rejections",
        cleaning.clean_transactions(txns, users), cleaning.transaction_rejections(txns, users),
    )


def app_event_rejections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean app events and, beside them, every dropped event with its reason;
    return the dropped events."""
    out_dir = out_dir or default_output(spark, data_dir, "app_event_rejections")
    t = read_tables(spark, data_dir)
    users, txns, events = t[schemas.USERS], t[schemas.TRANSACTIONS], t[schemas.APP_EVENTS]
    return _publish_with_rejections(
        spark, data_dir, out_dir, "clean_app_events", "app_event_rejections",
        cleaning.clean_app_events(events, users, txns), cleaning.app_event_rejections(events, users, txns),
    )


def trusted_metrics_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Month close: publish the clean tables, then write every metric result and the
    anomaly report of the same run, and return the headline metrics in one row."""
    out_dir = out_dir or default_output(spark, data_dir, "month_close")
    clean = publish_clean_tables(spark, data_dir, f"{out_dir}/clean")
    txns, events = clean["clean_transactions"], clean["clean_app_events"]
    t = read_tables(spark, data_dir)
    results = {
        "volume_by_currency": metrics.volume_by_currency(txns),
        "total_volume": metrics.total_volume(txns),
        "dau_summary": metrics.dau_summary(events, txns),
        "avg_transaction_size_per_user": metrics.avg_transaction_size_per_user(txns),
        "anomaly_report": quality.anomaly_report(t[schemas.USERS], t[schemas.TRANSACTIONS], t[schemas.APP_EVENTS]),
    }
    version = snapshots.publish(spark, f"{out_dir}/metrics", results)

    def stored(name):
        return snapshots.read_published(spark, f"{out_dir}/metrics", name, version)

    row = quality.one_row(spark, stored("total_volume"), stored("dau_summary"), stored("avg_transaction_size_per_user"))
    return row.select(
        F.col("total_volume_transacted_all_currencies").cast(schemas.SUM_TYPE).alias("total_volume"),
        "completed_txn_count",
        "month_start",
        "month_end",
        "mean_daily_dau",
        "median_daily_dau",
        "avg_transaction_size_per_user",
        "users_with_completed_txns",
    )


def export_clean_transactions_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean transactions as a headed CSV folder in the fixed column order and
    return the written files read back as text.

    Each export is a new version under ``out_dir`` that replaces the previous one as
    the current export once it is complete (see :func:`current_csv_export`); earlier
    exports are left in place, never deleted.
    """
    out_dir = out_dir or default_output(spark, data_dir, "clean_transactions_csv")
    t = read_tables(spark, data_dir)
    cols = schemas.columns(schemas.TRANSACTIONS)
    version = snapshots.new_version()
    path = snapshots.version_path(out_dir, version, "clean_transactions")
    csv.csv_sink(cleaning.clean_transactions(t[schemas.TRANSACTIONS], t[schemas.USERS]), path, cols)
    snapshots.commit(spark, out_dir, version, ["clean_transactions"])
    return csv.csv_text_scan(spark, path, cols)


def current_csv_export(spark: SparkSession, out_dir: str) -> str:
    """The folder of the latest complete CSV export under ``out_dir``."""
    return snapshots.version_path(out_dir, snapshots.current_version(spark, out_dir), "clean_transactions")


TRUSTED_METRICS_REPORT_SQL = f"""
SELECT tv.total_volume_transacted_all_currencies AS total_volume, tv.completed_txn_count,
       ds.month_start, ds.month_end, ds.mean_daily_dau, ds.median_daily_dau,
       av.avg_transaction_size_per_user, av.users_with_completed_txns
FROM ({metrics.TOTAL_VOLUME_SQL}) tv, ({metrics.DAU_SUMMARY_SQL}) ds, ({metrics.AVG_TRANSACTION_SIZE_PER_USER_SQL}) av
"""

BUILD_CLEAN_TABLES_SQL = f"""
SELECT 'clean_users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({cleaning.CLEAN_USERS_SQL})
UNION ALL SELECT 'clean_transactions', CAST(count(*) AS BIGINT) FROM ({cleaning.CLEAN_TRANSACTIONS_SQL})
UNION ALL SELECT 'clean_app_events', CAST(count(*) AS BIGINT) FROM ({cleaning.CLEAN_APP_EVENTS_SQL})
"""

EXPORT_CLEAN_TRANSACTIONS_CSV_SQL = f"""
SELECT transaction_id, CAST(sender_user_id AS VARCHAR) AS sender_user_id,
       CAST(receiver_user_id AS VARCHAR) AS receiver_user_id, CAST(amount AS VARCHAR) AS amount,
       currency, status, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at
FROM ({cleaning.CLEAN_TRANSACTIONS_SQL})
"""
