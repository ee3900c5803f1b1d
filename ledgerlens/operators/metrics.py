"""Trusted metrics over the clean tables: volume, daily active users, transaction size,
and session summaries.

Amounts are summed as exact decimals (never floats, whose distributed sums depend on
order); averages are computed as ``sum / count`` in double. Currencies are never
converted: each figure is a plain sum over whatever currencies the rows carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.status import COMPLETED
from ledgerlens.operators import windows
from ledgerlens.operators.cleaning import CLEAN_APP_EVENTS_SQL, CLEAN_TRANSACTIONS_SQL


def completed(txns: DataFrame) -> DataFrame:
    """Rows whose status is exactly ``'completed'`` (case and white space matter)."""
    return txns.where(F.col("status") == COMPLETED)


def _volume_aggs():
    return [
        F.sum("amount").cast(schemas.SUM_TYPE).alias("total_volume_transacted"),
        F.count(F.lit(1)).cast("bigint").alias("completed_txn_count"),
    ]


def volume_by_currency(clean_txns: DataFrame) -> DataFrame:
    """Completed volume and count per currency as stored (NULL is a group), largest
    volume first."""
    return (
        completed(clean_txns)
        .groupBy("currency")
        .agg(*_volume_aggs())
        .orderBy(F.col("total_volume_transacted").desc(), F.col("currency").asc_nulls_last())
    )


def total_volume(clean_txns: DataFrame) -> DataFrame:
    """One row: completed volume over all currencies (NULL if none) and the count."""
    return completed(clean_txns).agg(
        F.sum("amount").cast(schemas.SUM_TYPE).alias("total_volume_transacted_all_currencies"),
        F.count(F.lit(1)).cast("bigint").alias("completed_txn_count"),
    )


def daily_completed_volume(clean_txns: DataFrame) -> DataFrame:
    """Completed volume and count per calendar date of ``created_at`` and currency."""
    return (
        completed(clean_txns)
        .groupBy(F.to_date("created_at").alias("date"), "currency")
        .agg(*_volume_aggs())
    )


def volume_by_sender_country(clean_txns: DataFrame, users: DataFrame) -> DataFrame:
    """Completed volume and count by the sender's country (as stored) and currency.

    Rows are aggregated per sender and currency before the join to users, so the join
    carries one row per sender instead of one per transfer, and a sender responsible
    for a large share of rows is combined map-side.
    """
    per_sender = (
        completed(clean_txns)
        .groupBy("sender_user_id", "currency")
        .agg(F.sum("amount").alias("_v"), F.count(F.lit(1)).alias("_n"))
    )
    countries = users.select(F.col("user_id").alias("sender_user_id"), "country")
    return (
        per_sender.join(countries, "sender_user_id", "inner")
        .groupBy("country", "currency")
        .agg(
            F.sum("_v").cast(schemas.SUM_TYPE).alias("total_volume_transacted"),
            F.sum("_n").cast("bigint").alias("completed_txn_count"),
        )
    )


def sender_stats(clean_txns: DataFrame) -> DataFrame:
    """Per sender: completed count, exact total sent, and mean size (double)."""
    return (
        completed(clean_txns)
        .groupBy(F.col("sender_user_id").alias("user_id"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("completed_txn_count"),
            F.sum("amount").cast(schemas.SUM_TYPE).alias("total_sent_amount"),
        )
        .withColumn(
            "avg_txn_size_user",
            F.col("total_sent_amount").cast("double") / F.col("completed_txn_count"),
        )
    )


def avg_transaction_size_per_user(clean_txns: DataFrame) -> DataFrame:
    """The unweighted mean of each sender's mean completed amount, and the number of
    senders. Each sender weighs once; this is not the pooled mean of all amounts."""
    return sender_stats(clean_txns).agg(
        F.avg("avg_txn_size_user").alias("avg_transaction_size_per_user"),
        F.count(F.lit(1)).cast("bigint").alias("users_with_completed_txns"),
    )


def daily_active_users(clean_events: DataFrame) -> DataFrame:
    """Exact distinct users per calendar date of the zone-less ``event_ts``.

    Planned as a partial aggregate on (date, user) and a count per date, so a user
    with a large share of events is collapsed to one row per date in each task.
    """
    return clean_events.groupBy(F.to_date("event_ts").alias("date")).agg(
        F.count_distinct("user_id").cast("bigint").alias("dau")
    )


def approx_daily_active_users(clean_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct users per date estimated with HyperLogLog++ (relative error ``rsd``).

    The sketch is a fixed-size buffer per date, so the aggregate needs no shuffle of
    user ids at all: cheap for dashboards over very large event tables.
    """
    return clean_events.groupBy(F.to_date("event_ts").alias("date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("dau_estimate")
    )


def exact_median(df: DataFrame, col: str) -> DataFrame:
    """One row: the exact median of ``col``, the mean of the two middle values for an
    even count (``percentile_approx`` would return one of them instead)."""
    return df.agg(F.median(col).cast("double").alias("median"))


def daily_series(daily: DataFrame, window: DataFrame) -> DataFrame:
    """``(date, dau)`` for every day of the window, 0 on silent days; active dates
    outside the window are dropped. A NULL window yields one row (NULL, 0)."""
    spine = windows.date_spine(window)
    return spine.join(daily, "date", "left").select(
        "date", F.coalesce(F.col("dau"), F.lit(0)).cast("bigint").alias("dau")
    )


def daily_active_users_series(clean_events: DataFrame, clean_txns: DataFrame) -> DataFrame:
    """Daily active users over the month of the earliest clean transaction."""
    window = windows.infer_month_window(clean_txns, "created_at")
    return daily_series(daily_active_users(clean_events), window)


def dau_summary(clean_events: DataFrame, clean_txns: DataFrame) -> DataFrame:
    """One row: month_start, month_end (inclusive), mean and exact median of the daily
    series, silent days included. An empty month gives (NULL, NULL, 0.0, 0.0)."""
    window = windows.infer_month_window(clean_txns, "created_at")
    series = daily_series(daily_active_users(clean_events), window)
    stats = series.agg(
        F.coalesce(F.avg("dau"), F.lit(0.0)).alias("mean_daily_dau"),
        F.coalesce(F.median("dau").cast("double"), F.lit(0.0)).alias("median_daily_dau"),
    )
    return clean_events.sparkSession.range(1).select(
        window.select("window_start").scalar().alias("month_start"),
        F.date_sub(window.select("window_end").scalar(), 1).alias("month_end"),
        stats.select("mean_daily_dau").scalar().cast("double").alias("mean_daily_dau"),
        stats.select("median_daily_dau").scalar().cast("double").alias("median_daily_dau"),
    )


def session_summary(visits: DataFrame) -> DataFrame:
    """Per session id: distinct users, events, first and last time, whole seconds
    between them, and logins. Sessions are taken as given, never split by gaps.
    ``visits`` has one row per session and user, see ``cleaning.session_visits``."""
    return (
        visits.groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum("events").alias("events"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("logins").alias("logins"),
        )
        .withColumn("duration_seconds", F.timestamp_diff("SECOND", "first_ts", "last_ts").cast("bigint"))
        .select("session_id", "users", "events", "first_ts", "last_ts", "duration_seconds", "logins")
    )


def _with_clean(body: str) -> str:
    return f"WITH clean_transactions AS ({CLEAN_TRANSACTIONS_SQL}),\nclean_app_events AS ({CLEAN_APP_EVENTS_SQL})\n{body}"


_COMPLETED_BY = """SELECT {keys}, CAST(sum(amount) AS DECIMAL(28,2)) AS total_volume_transacted,
       CAST(count(*) AS BIGINT) AS completed_txn_count
FROM clean_transactions WHERE status = 'completed' GROUP BY {keys}"""

VOLUME_BY_CURRENCY_SQL = _with_clean(
    _COMPLETED_BY.format(keys="currency") + " ORDER BY total_volume_transacted DESC, currency NULLS LAST"
)

TOTAL_VOLUME_SQL = _with_clean(
    """SELECT CAST(sum(amount) AS DECIMAL(28,2)) AS total_volume_transacted_all_currencies,
       CAST(count(*) AS BIGINT) AS completed_txn_count
FROM clean_transactions WHERE status = 'completed'"""
)

DAILY_COMPLETED_VOLUME_SQL = _with_clean(
    """SELECT CAST(created_at AS DATE) AS date, currency,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_volume_transacted,
       CAST(count(*) AS BIGINT) AS completed_txn_count
FROM clean_transactions WHERE status = 'completed' GROUP BY 1, 2"""
)

VOLUME_BY_SENDER_COUNTRY_SQL = _with_clean(
    """SELECT u.country, t.currency, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_volume_transacted,
       CAST(count(*) AS BIGINT) AS completed_txn_count
FROM clean_transactions t JOIN users u ON u.user_id = t.sender_user_id
WHERE t.status = 'completed' GROUP BY 1, 2"""
)

SENDER_STATS_SQL = _with_clean(
    """SELECT sender_user_id AS user_id, CAST(count(*) AS BIGINT) AS completed_txn_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_sent_amount,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_txn_size_user
FROM clean_transactions WHERE status = 'completed' GROUP BY 1"""
)

AVG_TRANSACTION_SIZE_PER_USER_SQL = _with_clean(
    """SELECT avg(a) AS avg_transaction_size_per_user, CAST(count(*) AS BIGINT) AS users_with_completed_txns
FROM (SELECT CAST(sum(amount) AS DOUBLE) / count(*) AS a FROM clean_transactions
      WHERE status = 'completed' GROUP BY sender_user_id)"""
)

DAILY_ACTIVE_USERS_SQL = _with_clean(
    """SELECT CAST(event_ts AS DATE) AS date, CAST(count(DISTINCT user_id) AS BIGINT) AS dau
FROM clean_app_events GROUP BY 1"""
)

_SERIES = """w AS (
  SELECT CAST(date_trunc('month', min(created_at)) AS DATE) AS s,
         CAST(date_trunc('month', min(created_at)) + INTERVAL 1 MONTH AS DATE) AS e
  FROM clean_transactions
), spine AS (
  SELECT CAST(unnest(generate_series(w.s, w.e - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date
  FROM w WHERE w.s IS NOT NULL
  UNION ALL SELECT CAST(NULL AS DATE) FROM w WHERE w.s IS NULL
), daily AS (
  SELECT CAST(event_ts AS DATE) AS date, count(DISTINCT user_id) AS dau FROM clean_app_events GROUP BY 1
), series AS (
  SELECT spine.date, CAST(coalesce(daily.dau, 0) AS BIGINT) AS dau
  FROM spine LEFT JOIN daily ON daily.date = spine.date
)"""

DAILY_ACTIVE_USERS_SERIES_SQL = _with_clean(f", {_SERIES}\nSELECT date, dau FROM series")

DAU_SUMMARY_SQL = _with_clean(
    f""", {_SERIES}
SELECT w.s AS month_start, CAST(w.e - INTERVAL 1 DAY AS DATE) AS month_end,
       CAST(coalesce(avg(dau), 0.0) AS DOUBLE) AS mean_daily_dau,
       CAST(coalesce(median(dau), 0.0) AS DOUBLE) AS median_daily_dau
FROM series, w GROUP BY w.s, w.e"""
)

SESSION_SUMMARY_SQL = _with_clean(
    """SELECT session_id, CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS events,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       CAST(date_diff('second', min(event_ts), max(event_ts)) AS BIGINT) AS duration_seconds,
       CAST(count(*) FILTER (WHERE event_type = 'login') AS BIGINT) AS logins
FROM clean_app_events WHERE session_id IS NOT NULL GROUP BY session_id"""
)
